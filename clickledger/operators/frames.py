"""Helpers for building and combining DataFrames without joins."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    combined_df = union_by_name(*summaries)
    return combined_df.agg(
        *(F.max(column).alias(column) for column in combined_df.columns)
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that expands each input row into one row per record.

    Values may be columns or literals. All records must have the same field names and types.
    """
    records = list(records)
    names = list(records[0])
    return F.stack(
        F.lit(len(records)),
        *(F.lit(record[name]) for record in records for name in names)
    ).alias(*names)


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literal rows, such as a default zero total for empty input."""
    return spark.range(1, numPartitions=1).select(explode_records(records))


def row_count(weight: Column | None = None, where: Column | None = None) -> Column:
    """Return a row count aggregate, optionally weighted by `weight` and filtered by `where`."""
    weight = F.lit(1) if weight is None else weight
    return F.coalesce(
        F.sum(weight if where is None else F.when(where, weight)), F.lit(0)
    )
