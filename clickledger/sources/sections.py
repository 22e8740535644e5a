"""Bucketing strategies for stored tables, so that an update reads only the buckets containing its keys.

Each is a SQL expression over the table's keys, fixed when the table is created.
"""

import re

from pyspark.sql import SparkSession

HASH_BUCKETS_SETTING = "spark.clickledger.hashSections"
DEFAULT_HASH_BUCKETS = 8

_MAX_UNSHUFFLED_BUCKETS = 16


def bucket_by_week(column: str) -> str:
    """Return a seven-day bucket expression for a date or timestamp. Nulls map to the first week of 1970."""
    return f"coalesce(floor(unix_date(date({column})) / 7), 0)"


def bucket_by_hash(spark: SparkSession, *columns: str) -> str:
    """Return a hash bucket expression for ID columns, using the session's configured bucket count."""
    num_buckets = int(spark.conf.get(HASH_BUCKETS_SETTING, str(DEFAULT_HASH_BUCKETS)))
    return f"pmod(xxhash64({', '.join(columns)}), {num_buckets})"


def has_few_buckets(bucket_expr: str) -> bool:
    """Return whether there are few enough hash buckets to skip the shuffle and let each task write to all of them."""
    hash_match = re.fullmatch(r"pmod\(xxhash64\(.*\), (\d+)\)", bucket_expr)
    return hash_match is not None and int(hash_match[1]) <= _MAX_UNSHUFFLED_BUCKETS
