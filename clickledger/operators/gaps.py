"""Attribution gap analysis for raw checkout rows that have no affiliate session.

These metrics describe the source feed, so they count raw rows, including duplicates.
Functions that take a `weight` also accept the output of `aggregate_checkouts`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.numbers import sum_money, coalesce_zero, percent, safe_divide
from clickledger.functions.ordering import Descending, sort_columns
from clickledger.functions.times import utc_date
from clickledger.operators.frames import (
    create_literal_df,
    explode_records,
    row_count,
    cross_join_summaries,
    union_by_name,
)
from clickledger.operators.keyed import lookup_join
from clickledger.operators.profiling import profile_key, compute_key_overlap

GAP_KEY = "affiliate_session_id"


def aggregate_checkouts(
    checkouts: DataFrame, id_columns: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Group by date, id presence and attributes, returning total commission and the row count as `weight`."""
    presence_flags = (
        F.when(F.isnotnull(name), True).alias(name) for name in id_columns
    )
    grouped = checkouts.groupBy(
        utc_date("created_at").alias("created_at"), *presence_flags, *attributes
    )
    return grouped.agg(
        F.sum("referral_bonus").alias("referral_bonus"), F.count("*").alias("weight")
    )


def gap_summary(
    checkouts: DataFrame, key: str = GAP_KEY, weight: Column | None = None
) -> DataFrame:
    """Return a single-row summary of the count and commission of rows with a null `key`."""
    total_rows = row_count(weight)
    gap_rows = row_count(weight, F.isnull(key))
    total_commission = sum_money("referral_bonus")
    gap_commission = sum_money(F.when(F.isnull(key), F.col("referral_bonus")))
    return checkouts.agg(
        total_rows.alias("order_rows"),
        gap_rows.alias("gap_rows"),
        safe_divide(gap_rows, total_rows).alias("gap_rate"),
        gap_commission.alias("gap_commission"),
        total_commission.alias("total_commission"),
        safe_divide(gap_commission, total_commission).alias("gap_share"),
    )


def gap_by_day(
    checkouts: DataFrame, key: str = GAP_KEY, weight: Column | None = None
) -> DataFrame:
    """Count gap rows and sum their commission per order date."""
    return (
        checkouts.where(F.isnull(key) & F.isnotnull("created_at"))
        .groupBy(utc_date("created_at").alias("order_date"))
        .agg(
            row_count(weight).alias("conversions"),
            sum_money("referral_bonus").alias("commission"),
        )
    )


def gap_orders(checkouts: DataFrame, key: str = GAP_KEY) -> DataFrame:
    """Return the gap rows for follow-up, sorted by date ascending, then commission descending."""
    gap_df = checkouts.where(F.isnull(key)).select(
        F.col("id").alias("order_id"),
        utc_date("created_at").alias("order_date"),
        "click_id",
        "affiliate_session_id",
        F.col("user_id").alias("affiliate_user_id"),
        "status",
        "referral_bonus",
        "first_order",
        "account_size",
    )
    return gap_df.orderBy(
        *sort_columns(["order_date", Descending("referral_bonus"), "order_id"])
    )


def count_gaps_before_cutoff(
    checkouts: DataFrame,
    cutoff_date: Column,
    key: str = GAP_KEY,
    weight: Column | None = None,
) -> DataFrame:
    """Return one row with the total and gap row counts before `cutoff_date`, a literal or scalar subquery."""
    before_cutoff = checkouts.where(utc_date("created_at") < cutoff_date)
    counts = before_cutoff.agg(
        row_count(weight).alias("order_rows"),
        row_count(weight, F.isnull(key)).alias("gap_rows"),
    )
    return counts.select(cutoff_date.alias("cutoff_date"), "*")


def gap_distribution(
    checkouts: DataFrame,
    dimensions: Mapping[str, Column],
    key: str = GAP_KEY,
    weight: Column | None = None,
) -> DataFrame:
    """Compute each dimension's category percentages, separately for gap and non-gap rows."""
    segments = explode_records(
        {
            "is_gap": is_gap,
            "order_rows": F.col(f"{segment}_rows"),
            "side_rows": F.col(f"all_{segment}_rows"),
        }
        for is_gap, segment in ((True, "gap"), (False, "other"))
    )
    counts = _build_contingency_table(checkouts, dimensions, key, weight).select(
        "dimension", "category", segments
    )
    pct = percent(F.col("order_rows"), F.col("side_rows")).alias("pct")
    return counts.where(F.col("side_rows") > 0).select(
        "dimension", "is_gap", "category", "order_rows", pct
    )


def compute_gap_associations(
    checkouts: DataFrame, dimensions: Mapping[str, Column], key: str = GAP_KEY
) -> DataFrame:
    """Measure each dimension's association with the gap using Pearson's chi-square and Cramer's V."""
    gap, non_gap, gap_total, non_gap_total = (
        F.col(name).cast("decimal(18,0)")
        for name in ("gap_rows", "other_rows", "all_gap_rows", "all_other_rows")
    )
    # With a binary outcome, a category's two chi-square terms reduce to one. The decimal subtraction is exact.
    cross_diff = (gap * non_gap_total - non_gap * gap_total).cast("double")
    term = safe_divide(
        cross_diff * cross_diff,
        (gap + non_gap).cast("double") * (gap_total * non_gap_total).cast("double"),
    )
    category_terms = _build_contingency_table(checkouts, dimensions, key).select(
        "dimension",
        "category",
        (gap + non_gap).cast("long").alias("order_rows"),
        term.alias("term"),
    )
    all_dimensions = create_literal_df(
        checkouts.sparkSession, ({"dimension": name} for name in dimensions)
    )
    return (
        union_by_name(category_terms, all_dimensions)
        .groupBy("dimension")
        .agg(
            coalesce_zero(F.sum("order_rows")).alias("order_rows"),
            F.count("category").alias("categories"),
            F.when(F.count("category") > 1, F.sum("term")).alias("chi_square"),
        )
        .withColumn("cramers_v", F.sqrt(safe_divide("chi_square", "order_rows")))
    )


def integrity_counts(
    checkouts: DataFrame, web_sessions: DataFrame, overlap: DataFrame
) -> DataFrame:
    """Return data integrity counts as (`metric`, `observed`) rows. `overlap` is the output of `click_id_overlap`."""
    null_checks = {
        "missing_affiliate_session": F.isnull(GAP_KEY),
        "missing_click_id": F.isnull("click_id"),
    }
    session_flags = {"converting_sessions": F.col("has_conversion")}
    counts = cross_join_summaries(
        profile_key(checkouts, "id", null_checks).toDF(
            "order_rows", "repeated_order_ids", *null_checks
        ),
        profile_key(web_sessions, "session_id", session_flags).toDF(
            "session_rows", "repeated_session_ids", *session_flags
        ),
        overlap.select("shared_click_ids"),
    )
    return counts.unpivot([], None, "metric", "observed")


def click_id_overlap(checkouts: DataFrame, web_sessions: DataFrame) -> DataFrame:
    """Return one row of overlap counts, to check whether order and landing page click ids share an id space."""
    overlap = compute_key_overlap(
        checkouts, "click_id", web_sessions, "click_id_from_url"
    )
    return overlap.toDF("order_click_ids", "landing_click_ids", "shared_click_ids")


def _build_contingency_table(
    checkouts: DataFrame,
    dimensions: Mapping[str, Column],
    key: str,
    weight: Column | None = None,
) -> DataFrame:
    """Count gap and non-gap rows per dimension and non-null category, and add the dimension totals."""
    categories = explode_records(
        {"dimension": name, "category": value.cast("string")}
        for name, value in dimensions.items()
    )
    is_gap = F.isnull(key)
    counts = (
        checkouts.select("*", categories)
        .where(F.isnotnull("category"))
        .groupBy("dimension", "category")
        .agg(
            row_count(weight, is_gap).alias("gap_rows"),
            row_count(weight, ~is_gap).alias("other_rows"),
        )
    )
    totals = counts.groupBy("dimension").agg(
        F.sum("gap_rows").alias("all_gap_rows"),
        F.sum("other_rows").alias("all_other_rows"),
    )
    return lookup_join(counts, totals, ["dimension"])
