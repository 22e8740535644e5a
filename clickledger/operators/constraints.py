"""Data quality constraints that report violations without failing the build."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.frames import (
    create_literal_df,
    explode_records,
    union_by_name,
)

_NOT_NULL = "not_null"
_UNIQUE = "unique"
_ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Constraint:
    """A test on a single column. Create instances with `not_null`, `unique` and `accepted_values`."""

    column: str
    test: str
    accepted: tuple = ()

    def suspect(self) -> Column:
        """Return the potentially violating value as a string, or null if the row cannot fail this test."""
        value = F.col(self.column)
        if self.test == _NOT_NULL:
            return F.when(value.isNull(), "")
        if self.test == _ACCEPTED_VALUES:
            return F.when(~value.isin(*self.accepted), value.cast("string"))
        return value.cast("string")


def not_null(*columns: str) -> list[Constraint]:
    """Require non-null values. Each null counts as one failure."""
    return [Constraint(column, _NOT_NULL) for column in columns]


def unique(column: str) -> list[Constraint]:
    """Require unique values. Each duplicated non-null value counts as one failure."""
    return [Constraint(column, _UNIQUE)]


def primary_key(column: str) -> list[Constraint]:
    return not_null(column) + unique(column)


def accepted_values(column: str, values: Sequence[object]) -> list[Constraint]:
    """Restrict `column` to `values`. Each distinct non-null value outside them counts as one failure."""
    return [Constraint(column, _ACCEPTED_VALUES, tuple(values))]


def run_constraints(
    models: Mapping[str, DataFrame], suite: Mapping[str, Sequence[Constraint]]
) -> DataFrame:
    """Run `suite` against `models` and return one row per constraint with its failure count.

    Each model is scanned once and all tests share one shuffle, which includes only potential violations.
    """
    tests = list(
        enumerate((model, rule) for model in models for rule in suite.get(model, ()))
    )
    records_by_model = defaultdict(list)
    for test_id, (model, rule) in tests:
        records_by_model[model].append({"number": test_id, "value": rule.suspect()})
    candidates = union_by_name(
        *(
            models[model].select(explode_records(records))
            for model, records in records_by_model.items()
        )
    )

    def is_test_type(test_type: str) -> Column:
        return F.col("number").isin(
            [test_id for test_id, (_, rule) in tests if rule.test == test_type]
        )

    row_count = F.count("*")
    failures = (
        F.when(is_test_type(_NOT_NULL), row_count)
        .when(is_test_type(_UNIQUE), (row_count > 1).cast("long"))
        .otherwise(1)
    )
    failures_by_value = (
        candidates.where(F.isnotnull("value"))
        .groupBy("number", "value")
        .agg(failures.alias("failures"))
    )
    test_metadata = create_literal_df(
        candidates.sparkSession,
        (
            {"number": n, "model": model, "column_name": rule.column, "test": rule.test}
            for n, (model, rule) in tests
        ),
    )
    failures_by_test = failures_by_value.groupBy("number").agg(
        F.sum("failures").alias("failures")
    )
    results = (
        test_metadata.join(failures_by_test, "number", "left")
        .drop("number")
        .fillna({"failures": 0})
    )
    return results.withColumn("passed", F.col("failures") == 0)


def missing_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return rows with nulls in `required_columns`, once for each null `column_name`."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(column), column) for column in required_columns))
    )
    is_incomplete = F.expr(
        " OR ".join(f"`{column}` IS NULL" for column in required_columns)
    )
    return df.where(is_incomplete).withColumn("column_name", F.explode(null_columns))


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their total and distinct row counts, ignoring keys that contain a null.

    Rows are compared by a 128-bit fingerprint to avoid shuffling non-key columns.
    """
    # Spark's hash skips nulls, so include a null indicator for each column.
    hash_input = F.expr(
        "struct({})".format(
            ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
        )
    )
    fingerprint = (
        F.xxhash64(F.lit(salt), hash_input).alias(f"fingerprint_{salt}")
        for salt in range(2)
    )
    versions = df.dropna(subset=list(keys)).groupBy(*keys, *fingerprint).count()
    counts = versions.groupBy(*keys).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return counts.where(F.col("row_count") > 1)


def unaccepted_values(
    df: DataFrame, column: str, values: Sequence[object], *aggregates: Column
) -> DataFrame:
    """Return the non-null values of `column` outside `values`, with row counts and any extra `aggregates`."""
    invalid_df = df.where(~F.col(column).isin(*values))
    return invalid_df.groupBy(column).agg(F.count("*").alias("row_count"), *aggregates)


def check_expected_counts(counts: DataFrame, expected: Mapping[str, int]) -> DataFrame:
    """Compare each `metric`'s `observed` count with its expected count, where one is given."""
    cases = (
        F.when(F.col("metric") == metric, count) for metric, count in expected.items()
    )
    with_expected = counts.withColumn(
        "expected", F.coalesce(*cases, F.lit(None)).cast("long")
    )
    return with_expected.withColumn("passed", F.col("observed") == F.col("expected"))
