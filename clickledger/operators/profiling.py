"""Data profiling for raw tables. Each profile scans a table once, regardless of its column count."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.numbers import percent, safe_divide
from clickledger.functions.times import utc_date
from clickledger.operators.frames import explode_records, row_count, union_by_name


def profile_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_by_name(
        *(
            df.select(
                F.lit(source).alias("source"),
                F.count("*").alias("row_count"),
                F.lit(len(df.columns)).alias("column_count"),
            )
            for source, df in tables.items()
        )
    )


def profile_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null count and percentage for each table's columns. Empty strings count as non-null."""

    def count_non_nulls(source: str, df: DataFrame) -> DataFrame:
        counts = df.agg(
            F.count("*").alias("total"),
            F.array(*map(F.count, df.columns)).alias("filled"),
        )
        column_stats = (
            {
                "source": source,
                "column_name": column,
                "non_null": F.col("filled")[index],
            }
            for index, column in enumerate(df.columns)
        )
        return counts.select(explode_records(column_stats), "total")

    profile = union_by_name(
        *(count_non_nulls(source, df) for source, df in tables.items())
    )
    return profile.withColumn(
        "completeness_pct", percent(F.col("non_null"), F.col("total"))
    )


def null_profile(completeness: DataFrame) -> DataFrame:
    """List the columns with nulls from `profile_completeness` output, by descending null count per table."""
    null_count = F.col("total") - F.col("non_null")
    return (
        completeness.where(null_count > 0)
        .select(
            "source",
            "column_name",
            null_count.alias("null_count"),
            percent(null_count, F.col("total")).alias("null_pct"),
        )
        .orderBy("source", F.desc("null_count"), "column_name")
    )


def detect_daily_outages(
    dated_tables: Mapping[str, DataFrame],
    lookback_days: int = 14,
    min_rate_increase: float = 0.05,
    min_z_score: float = 4,
) -> DataFrame:
    """Compute each column's null rate per `day` and flag outages against the preceding `lookback_days`.

    An outage requires both a significant two-proportion z-test and an increase of at least `min_rate_increase`.
    The test filters out noise on low-volume days, and the minimum increase filters out small fluctuations
    that would be significant on high-volume days.
    """

    def count_daily_nulls(source: str, df: DataFrame) -> DataFrame:
        columns = [column for column in df.columns if column != "day"]
        null_counts = (F.count_if(F.isnull(column)).alias(column) for column in columns)
        counts = (
            df.where(F.isnotnull("day"))
            .groupBy("day")
            .agg(F.count("*").alias("total"), *null_counts)
        )
        column_stats = explode_records(
            {"source": source, "column_name": column, "missing": F.col(column)}
            for column in columns
        )
        return counts.select("day", column_stats, "total")

    baseline_window = (
        Window.partitionBy("source", "column_name")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    missing, total = F.col("missing"), F.col("total")
    baseline_missing = F.sum(missing).over(baseline_window)
    baseline_total = F.sum(total).over(baseline_window)
    rate = safe_divide(missing, total)
    baseline_rate = safe_divide(baseline_missing, baseline_total)
    pooled_rate = safe_divide(missing + baseline_missing, total + baseline_total)
    z_score = safe_divide(
        rate - baseline_rate,
        F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / total + 1 / baseline_total)),
    )
    is_outage = (F.col("z_score") >= min_z_score) & (
        F.col("missing_rate") - F.col("usual_rate") >= min_rate_increase
    )
    return (
        union_by_name(
            *(count_daily_nulls(source, df) for source, df in dated_tables.items())
        )
        .withColumns(
            {"missing_rate": rate, "usual_rate": baseline_rate, "z_score": z_score}
        )
        .withColumn("is_outage", is_outage.eqNullSafe(True))
    )


def date_coverage(dated_tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return the min date, max date and inclusive day span of each table's date or timestamp column."""
    date_ranges = (
        df.select(
            F.lit(source).alias("source"),
            F.min(utc_date(column)).alias("min_date"),
            F.max(utc_date(column)).alias("max_date"),
        )
        for source, (df, column) in dated_tables.items()
    )
    return union_by_name(*date_ranges).withColumn(
        "days_inclusive", F.datediff("max_date", "min_date") + 1
    )


def compute_key_overlap(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Return exact distinct counts for two key columns and their intersection, comparing values as strings."""
    key_values = union_by_name(
        *(
            df.select(
                F.col(key).cast("string").alias("value"),
                F.lit(is_left).alias("is_left"),
            )
            for df, key, is_left in ((left, left_key, True), (right, right_key, False))
        )
    )
    key_membership = (
        key_values.where(F.isnotnull("value"))
        .groupBy("value")
        .agg(
            F.bool_or("is_left").alias("in_left"),
            (~F.bool_and("is_left")).alias("in_right"),
        )
    )
    return key_membership.agg(
        F.count_if("in_left").alias("left_keys"),
        F.count_if("in_right").alias("right_keys"),
        F.count_if(F.col("in_left") & F.col("in_right")).alias("shared_keys"),
    )


def missingness_patterns(
    df: DataFrame,
    flags: Mapping[str, str],
    count_alias: str = "rows",
    weight: Column | None = None,
) -> DataFrame:
    """Count rows for each combination of null columns. `flags` maps output names to the columns to check."""
    patterns = df.groupBy(
        *(F.isnull(column).alias(flag) for flag, column in flags.items())
    )
    return patterns.agg(row_count(weight).alias(count_alias)).orderBy(
        F.desc(count_alias), *flags
    )


def profile_key(df: DataFrame, key: str, conditions: Mapping[str, Column]) -> DataFrame:
    """Return one row with counts of `rows`, non-null `repeated_keys`, and rows matching each named condition."""
    condition_counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    key_counts = df.groupBy(key).agg(F.count("*").alias("rows"), *condition_counts)
    duplicate_key_count = F.count_if(F.isnotnull(key) & (F.col("rows") > 1)).alias(
        "repeated_keys"
    )
    total, *condition_totals = (
        row_count(F.col(name)).alias(name) for name in ("rows", *conditions)
    )
    return key_counts.agg(total, duplicate_key_count, *condition_totals)
