"""Load source tables into a store in incremental batches and track which data has been processed.

No high-water mark is used, since it could miss late-arriving rows. Instead, the store records a row
count and checksum per source and day, and a day is reprocessed whenever either changes.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickledger.functions.times import utc_date, utc_literal
from clickledger.operators.frames import union_by_name
from clickledger.sources.scratch import temporary_steps
from clickledger.sources.store import Transaction, Snapshot, Store


class IncrementalSources:
    """Source tables grouped into days by `time_column` and split at `cutoffs` into batches numbered from 0."""

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        time_column: str,
        cutoffs: Sequence[date] = (),
    ):
        self._tables = tables
        self._arrival = F.col(time_column)
        before_cutoff_flags = (
            (self._arrival < utc_literal(cutoff)).eqNullSafe(True).cast("int")
            for cutoff in cutoffs
        )
        batch_id = len(cutoffs) - sum(before_cutoff_flags, F.lit(0))
        self._day = F.concat_ws("/", batch_id, F.unix_date(utc_date(time_column)))
        daily_stats = (
            df.groupBy(
                F.lit(name).alias("feed"),
                batch_id.alias("delivery"),
                self._day.alias("day"),
            ).agg(
                F.concat_ws(" ", F.count("*"), F.sum(F.hash(*df.columns))).alias(
                    "content"
                ),
                F.min(time_column).alias("first"),
                F.max(time_column).alias("last"),
            )
            for name, df in tables.items()
        )
        self._days = union_by_name(*daily_stats).collect()

    def unapplied_days(self, snapshot: Snapshot, batch_id: int = 0) -> list[Row]:
        """Return the days in the batch that are new or have changed since they were last processed."""
        applied_days = snapshot.progress.get("applied_days", {})
        batch_days = (day for day in self._days if day.delivery == batch_id)
        return [
            day
            for day in batch_days
            if applied_days.get(day.feed, {}).get(day.day) != day.content
        ]

    def take(self, txn: Transaction, batch_id: int = 0) -> dict[str, DataFrame]:
        """Return each source's rows for the batch's pending days, and mark those days as applied in `txn`."""
        pending_days = self.unapplied_days(txn, batch_id)
        batch = {}
        for name, df in self._tables.items():
            days = [day for day in pending_days if day.feed == name]
            fingerprints = {day.day: day.content for day in days}
            txn.progress.setdefault("applied_days", {}).setdefault(name, {}).update(
                fingerprints
            )
            batch[name] = df.where(self._day.isin(*fingerprints))
            if days and all(day.first for day in days):
                # A simple range predicate on the time column enables file skipping.
                min_time = min(day.first for day in days)
                max_time = max(day.last for day in days)
                batch[name] = batch[name].where(
                    self._arrival.between(utc_literal(min_time), utc_literal(max_time))
                )
        return batch


def load_incrementally(
    store: Store,
    tables: Mapping[str, DataFrame],
    time_column: str,
    cutoffs: Sequence[date],
    process_batch: Callable[..., None],
) -> None:
    """Split new rows into batches by `time_column` at each cutoff, and process them in order, one commit each.

    `process_batch` receives a transaction and each table's rows as keyword arguments. It must be
    idempotent, since rows can be reprocessed. The tables may contain the full history or only newly
    arrived rows, in any order.
    """
    sources = IncrementalSources(tables, time_column, cutoffs)
    for batch_id in range(len(cutoffs) + 1):
        snapshot = store.snapshot()
        if "applied_days" not in snapshot.progress or sources.unapplied_days(
            snapshot, batch_id
        ):
            with temporary_steps(), store.commit() as txn:
                process_batch(txn, **sources.take(txn, batch_id))
