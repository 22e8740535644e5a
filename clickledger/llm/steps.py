"""Materialize intermediate results between the steps of an operator."""

from pyspark.sql import DataFrame

from clickledger.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store_step(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage, where they survive executor loss, and return a scan of the result.

    Upstream shuffle files are cleaned up immediately, so an operator only needs enough local disk for
    its largest step rather than for all steps combined.
    """
    conf = rows.sparkSession.conf
    was_enabled = conf.get(_SHUFFLE_CLEANUP) == "true"
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows, compression="zstd")
    finally:
        if not was_enabled:
            conf.unset(_SHUFFLE_CLEANUP)


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Materialize a narrow numeric table and add a broadcast hint if it has at most `max_rows` rows.

    Broadcasting avoids shuffling the corpus text. A larger table falls back to a shuffle join with the same result.
    """
    materialized = store_step(df)
    return (
        materialized.hint("broadcast")
        if materialized.count() <= max_rows
        else materialized
    )
