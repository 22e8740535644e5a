"""Incremental maintenance of stored tables, rewriting only the data affected by incoming rows.

Each function runs in a store transaction, so all of its changes become visible in one commit. Stored
tables are partitioned by week or by key hash, and only the partitions that the incoming rows fall in
are read. Those are then filtered by semi-joins on the incoming keys.
"""
