"""Tests for operators that mitigate data skew by spreading hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickledger.functions.ordering import Descending, sort_columns
from clickledger.operators.keyed import first_per_key, lookup_join, mark_first_per_key
from clickledger.operators.sequences import MAX_GROUP_ROWS_SETTING, Sequences
from tests.comparing import assert_same_rows, get_physical_plan

NUM_ROWS = 60_000

# Disable broadcast joins and lower the partition size thresholds so AQE treats this small dataset as skewed.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which every third row has the same hot key."""
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(NUM_ROWS, numPartitions=16).select(
        "id", key.alias("key"), F.md5(F.col("id").cast("string")).alias("text")
    )


def max_rows_per_task(df) -> int:
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids)))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_with_aggregated_table_splits_hot_key(skewed, settings, how):
    lookup_df = skewed.groupBy("key").count()
    with settings(LARGE_SCALE_CONF):
        assert max_rows_per_task(skewed.join(lookup_df, "key", "left")) >= NUM_ROWS / 3
        assert (
            max_rows_per_task(lookup_join(skewed, lookup_df, ["key"], how))
            < NUM_ROWS / 10
        )


def test_lookup_join_spreads_null_keys_without_aqe(skewed, settings):
    df = skewed.withColumn("key", F.nullif("key", F.lit("hot")))
    with settings(LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": False}):
        joined = lookup_join(
            df, df.groupBy("key").count(), ["key"], spread_nulls_by="text"
        )
        assert max_rows_per_task(joined) < NUM_ROWS / 30
        assert joined.where(F.isnull("count")).count() == NUM_ROWS / 3


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        first_per_key(skewed, ["key"], [Descending("id")])
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_mark_first_per_key_flags_one_duplicate_without_skew(skewed, settings):
    marked = mark_first_per_key(
        skewed.select("key", F.length("key").alias("size")),
        ["key"],
        ["size"],
        "is_first",
    )
    with settings(LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": False}):
        assert max_rows_per_task(marked) < NUM_ROWS / 10
        assert marked.where("is_first and key = 'hot'").count() == 1


@pytest.mark.parametrize("order", ["text", "key"])
def test_hot_key_sequence_is_split_even_when_sort_keys_tie(skewed, settings, order):
    with settings(LARGE_SCALE_CONF | {MAX_GROUP_ROWS_SETTING: 1000}):
        numbered = (
            Sequences.of(skewed, ["key"], [order])
            .running(position=(F.sum, F.lit(1)))
            .rows()
        )
        assert max_rows_per_task(numbered) < NUM_ROWS / 10
        assert numbered.select("position").distinct().count() == NUM_ROWS / 3


@pytest.mark.parametrize("backwards", [False, True])
def test_split_sequences_match_native_window_functions(splitting_spark, backwards):
    rng = random.Random(0)
    keys = ["hot"] * 10 + [None] * 4 + ["small blocks"] * 2
    rows = [
        (
            rng.choice([*keys, f"k{i}"]),
            rng.choice([None, *range(9)]),
            rng.choice([None, 1, 20]),
        )
        for i in range(150)
    ]
    df = splitting_spark.createDataFrame(rows, "key string, at int, value long")
    order = [Descending("at"), "value"]
    value = F.col("value")

    sequences = Sequences.of(df, ["key"], order)
    assert sequences.hot is not None
    actual = (
        (sequences.reversed() if backwards else sequences)
        .running(total=(F.sum, value), highest=(F.max, value))
        .running(inclusive=False, lowest_before=(F.min, value))
        .trailing(7, recent=(F.collect_list, F.struct("at", "value")))
    )
    window = Window.partitionBy("key").orderBy(*sort_columns(order, backwards))
    expected = df.select(
        "*",
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)),
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, 0)),
        F.min(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.collect_list(F.struct("at", "value")).over(window.rowsBetween(-7, -1)),
    )
    assert_same_rows(actual.rows().collect(), expected.collect())
