"""Deduplicate incoming rows against stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.ordering import Order
from clickledger.functions.times import utc_literal
from clickledger.operators.keyed import first_per_key, anti_join
from clickledger.sources.sections import bucket_by_hash
from clickledger.sources.store import Transaction, Snapshot


def upsert_first_per_key(
    txn: Transaction, table: str, incoming: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Upsert and return the first row by `order` for each incoming key, across both stored and incoming rows."""
    deduplicated = first_per_key(txn.with_stored(table, incoming, keys), keys, order)
    return txn.upsert(
        table, deduplicated, keys, section=bucket_by_hash(incoming.sparkSession, *keys)
    )


def filter_new_events(snapshot: Snapshot, table: str, touches: DataFrame) -> DataFrame:
    """Return the distinct touches that are not yet in `table`.

    Duplicates are identical in all columns, so only files that overlap the incoming `loaded_at` range
    can contain one. The other files are skipped using Parquet statistics.
    """
    incoming = touches.distinct()
    if not snapshot.has(table):
        return incoming
    earliest, latest = touches.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if earliest is None:
        return incoming
    overlapping = snapshot.read(table).where(
        F.col("loaded_at").between(utc_literal(earliest), utc_literal(latest))
    )
    return anti_join(incoming, overlapping, ["event_id"])
