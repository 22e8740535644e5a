"""Batch jobs. Each takes a SparkSession and the source location, and returns its result.

Jobs that write tables also take `output`, the root of their `Store`. If it is omitted, they write to a new
directory under `spark.checkpoint.dir`.
"""
