"""Skew-tolerant deduplication and joins by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.ordering import Order, sort_columns

_POSITION = "_position"
_SALT = "_salt"
_ROUTE = "_route"
_WORD, _BITS = "_word", "_bits"

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 20


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key according to `order_by`. Null keys form their own group.

    Spark also applies the limit before the shuffle, so each key shuffles one row per input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*sort_columns(order_by))
    )
    return (
        df.withColumn(_POSITION, row_number)
        .where(F.col(_POSITION) == 1)
        .drop(_POSITION)
    )


def mark_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` that is true for the rows `first_per_key` would keep.

    To limit skew, rows are ranked per input partition first, and only the top rows are compared in one task.
    """
    is_first = (
        F.row_number().over(
            Window.partitionBy(*keys, _SALT).orderBy(*sort_columns(order_by))
        )
        == 1
    )
    return (
        df.withColumn(_SALT, F.spark_partition_id())
        .withColumn(_SALT, F.when(~is_first, F.col(_SALT)))
        .withColumn(flag_column, F.isnull(_SALT) & is_first)
        .drop(_SALT)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join `df` to a lookup table that has one row, or a small bounded number of rows, per key.

    Adaptive query execution splits skewed partitions only when both join inputs come directly from
    a shuffle, which is not true of a table just grouped by the join key. Adding a hash of the key to
    the join condition forces a separate shuffle of `lookup_df`. Unless `match_nulls` is set, null keys
    match nothing and can be salted with the `spread_nulls_by` column to prevent skew.

    There is no broadcast hint: Spark broadcasts a side only when its size is under the threshold.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    key_hash = F.xxhash64(*keys)
    if spread_nulls_by and not match_nulls:
        key_hash = F.xxhash64(*(F.coalesce(key, spread_nulls_by) for key in keys))
    keys_equal = F.equal_null if match_nulls else lambda left, right: left == right
    conditions = [
        keys_equal(F.col(key), F.col(right_key))
        for key, right_key in right_keys.items()
    ]
    conditions.append(F.col(_ROUTE) == F.xxhash64(*right_keys.values()))
    right_df = lookup_df.toDF(
        *(right_keys.get(column, column) for column in lookup_df.columns)
    )
    return (
        df.withColumn(_ROUTE, key_hash)
        .join(right_df, conditions, how)
        .drop(_ROUTE, *right_keys.values())
    )


def semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows of `df` whose key exists in `other_df`."""
    return lookup_join(
        df, other_df.select(*keys).distinct(), keys, "left_semi", match_nulls
    )


def bloom_filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` to the keys in `other_df`, including nulls, without shuffling `df`. False positives are possible.

    Only a Bloom filter of bounded size is broadcast. Its false positive rate climbs beyond roughly ten million keys.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 32), F.lit(_BLOOM_FILTER_WORDS))
    bit_offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (14, 20, 26)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = other_df.groupBy(word_index.alias(_WORD)).agg(
        F.bit_or(mask).alias(_BITS)
    )
    return df.join(
        F.broadcast(bloom_df),
        (word_index == F.col(_WORD)) & (mask.bitwiseAND(F.col(_BITS)) == mask),
        "left_semi",
    )


def anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows of `df` whose key does not exist in `other_df`."""
    return lookup_join(
        df, other_df.select(*keys).distinct(), keys, "left_anti", match_nulls
    )
