"""Commission restatements after month-end close, broken down by cause."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.numbers import sum_money, coalesce_zero
from clickledger.functions.ordering import sort_columns
from clickledger.functions.times import utc_date
from clickledger.operators.frames import explode_records
from clickledger.operators.keyed import first_per_key
from clickledger.operators.orders import VERSION_ORDER
from clickledger.operators.staging import REVERSED_STATUSES

CAUSES = ("late", "reversal", "moved", "corrected")


def compute_monthly_restatements(versions: DataFrame) -> DataFrame:
    """Return the closing and current commission per firm and month, with the difference split by cause.

    A month closes when the next begins. An order's full difference is assigned to the first applicable cause:
    it arrived after the close, it was reversed or reinstated, it changed firm or month, or otherwise its
    amount was corrected. Reversed orders earn no commission, and versions with no firm or timestamp
    contribute to no total.
    """
    closing = F.col("closing")
    current = F.col("current")

    def get_firm_in_month(version: Column) -> Column:
        return F.when(version["month"] == F.col("month_start"), version["firm_id"])

    firm_ids = F.array_distinct(
        F.array_compact(F.array(get_firm_in_month(closing), get_firm_in_month(current)))
    )
    in_closing_total, in_current_total = (
        get_firm_in_month(version).eqNullSafe(F.col("firm_id"))
        for version in (closing, current)
    )
    closing_amount = coalesce_zero(F.when(in_closing_total, closing["earned"]))
    current_amount = coalesce_zero(F.when(in_current_total, current["earned"]))
    cause = (
        F.when(closing.isNull(), "late")
        .when(closing["is_reversed"] != current["is_reversed"], "reversal")
        .when(in_closing_total != in_current_total, "moved")
        .otherwise("corrected")
    )
    deltas_by_cause = (
        sum_money(F.when(cause == name, current_amount - closing_amount)).alias(
            f"{name}_commission"
        )
        for name in CAUSES
    )
    return (
        _get_closing_and_current_versions(versions)
        .withColumn("firm_id", F.explode(firm_ids))
        .groupBy("firm_id", "month_start")
        .agg(
            sum_money(closing_amount).alias("closed_commission"),
            *deltas_by_cause,
            sum_money(current_amount).alias("current_commission"),
        )
    )


def _get_closing_and_current_versions(versions: DataFrame) -> DataFrame:
    """Return each order's `closing` and `current` version for every month it has been dated in.

    Only the latest version per load month can affect the result. The rest are dropped before the shuffle,
    so the windows receive one row per order and load month, regardless of how often it was delivered.
    """
    monthly_versions = first_per_key(
        versions.withColumn("arrival", _truncate_to_month("loaded_at")),
        ["order_id", "arrival"],
        VERSION_ORDER,
    )
    order_window = Window.partitionBy("order_id")
    is_reversed = F.col("status").isin(*REVERSED_STATUSES).eqNullSafe(True)
    version = F.struct(
        F.row_number()
        .over(order_window.orderBy(*sort_columns(VERSION_ORDER)))
        .alias("precedence"),
        "firm_id",
        _truncate_to_month("created_at").alias("month"),
        is_reversed.alias("is_reversed"),
        F.when(~is_reversed, F.col("referral_bonus")).alias("earned"),
    )
    # Each version emits an arrival event in its load month and an as-of lookup at the close of its order month.
    events = explode_records(
        [
            {"month_start": F.col("arrival"), "arrived": F.col("version")},
            {"month_start": F.col("version.month"), "arrived": None},
        ]
    )
    timeline = monthly_versions.withColumn("version", version).select(
        "order_id", events
    )
    latest_version = F.min("arrived")
    running_window = order_window.orderBy("month_start")
    snapshots = timeline.withColumns(
        {
            "closing": latest_version.over(running_window),
            "current": latest_version.over(order_window),
        }
    )
    return (
        snapshots.where(F.isnull("arrived") & F.isnotnull("month_start"))
        .drop("arrived")
        .distinct()
    )


def _truncate_to_month(timestamp_column: str) -> Column:
    return F.trunc(utc_date(timestamp_column), "month")
