"""Campaign and channel performance metrics.

`credited_orders` is the output of `attribution.attach_sessions`, and `sessions` holds the current sessions.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.numbers import sum_money, coalesce_zero, safe_divide
from clickledger.functions.times import epoch_micros, floor_divide, utc_date
from clickledger.operators.frames import create_literal_df, union_by_name
from clickledger.operators.sequences import Sequences
from clickledger.sources.scratch import materialize

# Rollup levels keyed by Spark's grouping id, where each set bit marks a rolled-up column.
_ROLLUP_LEVELS = {0b000: "ad", 0b001: "campaign", 0b011: "channel", 0b111: "total"}


def compute_campaign_performance(credited_orders: DataFrame) -> DataFrame:
    """Aggregate orders, sales and commission per ad, with campaign and channel subtotals and a grand total."""
    hierarchy = ("channel", "utm_campaign", "ad_id")
    is_active = F.col("conversion_status") == "active"
    level = F.coalesce(
        *(
            F.when(F.grouping_id() == grouping_id, name)
            for grouping_id, name in _ROLLUP_LEVELS.items()
        )
    )
    ad_totals = credited_orders.groupBy(*hierarchy, is_active.alias("is_active")).agg(
        F.count("*").alias("orders"),
        F.sum("order_price").alias("price"),
        F.sum("commission_gbp").alias("bonus"),
    )
    totals = (
        union_by_name(
            ad_totals, create_literal_df(credited_orders.sparkSession, [{"orders": 0}])
        )
        .rollup(*hierarchy)
        .agg(
            F.sum("orders").alias("conversions"),
            sum_money("price").alias("sales"),
            sum_money("bonus").alias("commission"),
            coalesce_zero(F.sum(F.when(F.col("is_active"), F.col("orders")))).alias(
                "active_conversions"
            ),
            sum_money(F.when(F.col("is_active"), F.col("bonus"))).alias(
                "active_commission"
            ),
            level.alias("level"),
        )
        .where((F.col("conversions") > 0) | (F.col("level") == "total"))
    )
    return totals.select("level", *totals.columns[:-1])


def compute_session_funnel(sessions: DataFrame) -> DataFrame:
    """Compute the session, checkout and conversion funnel per week, channel and country."""
    checkout_started = F.col("has_checkout_started")
    counts = sessions.groupBy(
        F.trunc("session_date", "week").alias("week_start"),
        "channel",
        F.upper("country_code").alias("country_code"),
    ).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.count_if(checkout_started).alias("checkouts_started"),
        F.count_if(checkout_started & F.col("has_conversion")).alias("converted"),
    )
    return counts.withColumns(
        {
            "checkout_rate": safe_divide("checkouts_started", "sessions"),
            "completion_rate": safe_divide("converted", "checkouts_started"),
        }
    )


def compute_conversion_lag(
    credited_orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Summarize the lag in seconds from credited session start to order, per channel and attribution method.

    Percentiles are exact. They are computed from a histogram of the lags because Spark's built-in
    exact percentile keeps all of a group's values in one task's memory.
    """
    group_keys = ["channel", "attribution_method"]
    lag = F.col("lag")
    order_count = F.col("count")
    lag_seconds = floor_divide(
        epoch_micros("conversion_at") - epoch_micros("session_start_at"), 1_000_000
    )
    histogram = materialize(
        credited_orders.groupBy(*group_keys, lag_seconds.alias("lag"))
        .count()
        .where(lag.isNotNull())
    )

    non_negative_count = F.when(lag >= 0, order_count)
    cumulative_df = (
        Sequences.of(histogram, group_keys, ["lag"])
        .running(up_to=(F.sum, non_negative_count))
        .reversed()
        .running(inclusive=False, beyond=(F.sum, non_negative_count))
        .rows()
    )
    cumulative_count = F.col("up_to")
    total = F.col("up_to") + coalesce_zero("beyond")
    month_seconds = int(timedelta(days=30).total_seconds())
    return cumulative_df.groupBy(*group_keys).agg(
        F.sum(order_count).alias("orders"),
        coalesce_zero(F.sum(F.when(lag < 0, order_count))).alias("negative_lags"),
        coalesce_zero(F.sum(F.when(lag > month_seconds, order_count))).alias(
            "beyond_30_days"
        ),
        *(
            F.min(F.when(cumulative_count * 100 >= total * p, lag)).alias(
                f"p{p}_seconds"
            )
            for p in percentiles
        ),
    )


def compute_cohort_value(credited_orders: DataFrame) -> DataFrame:
    """Compute cumulative commission per buyer, in cohorts by the month and channel of the first active order."""
    active_orders = credited_orders.where(
        F.col("conversion_status") == "active"
    ).dropna(subset=["affiliate_user_id", "conversion_at"])
    month = F.trunc(utc_date("conversion_at"), "month").alias("month")
    buyer_months = active_orders.groupBy("affiliate_user_id", month).agg(
        F.count("*").alias("orders"),
        F.sum("commission_gbp").alias("commission"),
        F.min(F.struct("conversion_at", "order_id", "channel"))["channel"].alias(
            "first_channel"
        ),
    )
    buyer_window = Window.partitionBy("affiliate_user_id").orderBy("month")
    cohort_months = (
        buyer_months.withColumns(
            {
                "cohort_month": F.first("month").over(buyer_window),
                "channel": F.first("first_channel").over(buyer_window),
            }
        )
        .groupBy(
            "cohort_month",
            "channel",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            F.count("*").alias("buyers"),
            F.sum("orders").alias("orders"),
            sum_money("commission").alias("commission"),
        )
    )
    # Every buyer orders in the cohort's first month, so that month's buyer count is the cohort size.
    cohort_window = Window.partitionBy("cohort_month", "channel").orderBy(
        "months_since"
    )
    cohort_size = F.first("buyers").over(cohort_window)
    return cohort_months.select(
        "cohort_month",
        "channel",
        "months_since",
        cohort_size.alias("cohort_size"),
        "buyers",
        "orders",
        "commission",
        safe_divide(F.sum("commission").over(cohort_window), cohort_size).alias(
            "value_per_buyer"
        ),
    )
