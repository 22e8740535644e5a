"""Approximate aggregations using mergeable sketches, for metrics whose exact computation would shuffle every id.

Values are hashed before being added to a distinct-count sketch, which would otherwise ignore empty strings.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from clickledger.functions.numbers import MONEY, decimal_literal
from clickledger.operators.frames import explode_records, cross_join_summaries

# Sized for standard errors of 0.8% (HLL) and 0.4% (Theta) on distinct counts, and under 0.1% on ranks (KLL).
_HLL_BITS = 14
_THETA_BITS = 16
_KLL_K = 4000

_NUM_BATCHES = 256


def estimate_campaign_reach(sessions: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct visitors per campaign, both daily and over a trailing window of `days` days."""
    daily_sketches = (
        sessions.where(F.isnotnull("session_date"))
        .groupBy("channel", "utm_campaign", "session_date")
        .agg(
            F.count("*").alias("sessions"),
            F.hll_sketch_agg(_hash_non_null("visitor_id"), _HLL_BITS).alias("sketch"),
        )
    )
    campaign_window = Window.partitionBy("channel", "utm_campaign")
    trailing_window = campaign_window.orderBy(F.unix_date("session_date")).rangeBetween(
        1 - days, 0
    )
    estimates = {
        "daily_visitors": F.hll_sketch_estimate("sketch"),
        "trailing_visitors": F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(trailing_window)
        ),
    }
    return daily_sketches.withColumns(estimates).drop("sketch")


def estimate_column_overlaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct and shared value counts for every cross-table column pair, scanning each table once."""

    def build_sketches(table: str, df: DataFrame) -> DataFrame:
        batches = _group_by_partition_batch(df).agg(
            *(
                F.theta_sketch_agg(_hash_non_null(c), _THETA_BITS).alias(c)
                for c in df.columns
            )
        )
        return batches.agg(
            *(
                F.theta_union_agg(c, _THETA_BITS).alias(f"{table}/{c}")
                for c in df.columns
            )
        )

    sketches = cross_join_summaries(
        *(build_sketches(table, df) for table, df in tables.items())
    )
    pairs = explode_records(
        {
            "left_column": left.replace("/", "."),
            "right_column": right.replace("/", "."),
            "left": F.col(left),
            "right": F.col(right),
        }
        for left, right in combinations(sorted(sketches.columns), 2)
        if left.partition("/")[0] != right.partition("/")[0]
    )
    return sketches.select(pairs).select(
        "left_column",
        "right_column",
        F.theta_sketch_estimate("left").alias("left_distinct"),
        F.theta_sketch_estimate("right").alias("right_distinct"),
        F.theta_sketch_estimate(F.theta_intersection("left", "right")).alias(
            "shared_distinct"
        ),
    )


def estimate_commission_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of commission per order, by firm and overall. Each result is an observed amount.

    Amounts are sketched as integer thousandths, since a double cannot represent all of them exactly.
    """
    scale_factor = 10**MONEY.scale
    thousandths = (F.col("referral_bonus") * scale_factor).cast("long")
    firm_batches = _group_by_partition_batch(
        orders.where(F.isnotnull("referral_bonus")), "firm_id"
    )
    rollup_sketches = (
        firm_batches.agg(F.kll_sketch_agg_bigint(thousandths, _KLL_K).alias("sketch"))
        .rollup("firm_id")
        .agg(
            F.kll_merge_agg_bigint("sketch", _KLL_K).alias("sketch"),
            F.grouping("firm_id").alias("is_total"),
        )
    )
    return rollup_sketches.select(
        F.when(F.col("is_total") == 1, "total").otherwise("firm").alias("level"),
        "firm_id",
        F.kll_sketch_get_n_bigint("sketch").alias("orders"),
        *(
            (
                F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100))
                / decimal_literal(scale_factor)
            )
            .cast(MONEY)
            .alias(f"p{p}")
            for p in percentiles
        ),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: Decimal = Decimal("0.002")
) -> DataFrame:
    """Return the non-null values of each column that occur in at least `min_share` of all rows.

    A value that meets the threshold globally also meets it in at least one partition batch. Each batch's
    frequent-items sketch selects candidates with a lower threshold, and only those are then counted exactly.
    """
    top_k = int(2 / min_share)
    values = df.select(
        explode_records(
            {"column_name": column, "identifier": F.col(column)} for column in columns
        )
    )
    top_k_items = F.call_function(
        "approx_top_k", F.col("identifier"), F.lit(top_k), F.lit(4 * top_k)
    )
    batch_candidates = (
        _group_by_partition_batch(
            values.where(F.isnotnull("identifier")), "column_name"
        )
        .agg(top_k_items.alias("commonest"), F.count("*").alias("batch_rows"))
        .select("column_name", "batch_rows", F.inline("commonest"))
        .where(F.col("count") * top_k >= F.col("batch_rows"))
    )
    # Safe to broadcast: at most `top_k` values per column and batch, regardless of table size.
    candidates = F.broadcast(
        batch_candidates.select("column_name", F.col("item").alias("identifier"))
    )
    return (
        values.join(candidates, ["column_name", "identifier"], "left_semi")
        .groupBy("column_name", "identifier")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", df.agg(F.count("*")).scalar())
        .where(
            F.col("estimated_rows") >= decimal_literal(min_share) * F.col("total_rows")
        )
    )


def _group_by_partition_batch(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` and input partition batch, so that no single task merges every partition's sketch."""
    return df.withColumn("_batch", F.spark_partition_id() % _NUM_BATCHES).groupBy(
        *keys, "_batch"
    )


def _hash_non_null(column: str) -> Column:
    return F.when(F.isnotnull(column), F.xxhash64(column))
