"""Deterministic, size-bounded sampling for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform_hash(key: str) -> Column:
    """Hash the `key` column to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(key), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the lowest hash of `key`, regardless of partitioning.

    A hash threshold filters rows at the scan, so only about `2 * max_rows` rows are sorted.
    """
    key_hash = uniform_hash(key)
    return (
        df.where(key_hash * df.count() < 2 * max_rows + 100)
        .orderBy(key_hash)
        .limit(max_rows)
    )
