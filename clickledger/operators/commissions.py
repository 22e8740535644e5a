"""Aggregate commission per firm from order data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.numbers import MONEY_TOTAL, sum_money, coalesce_zero
from clickledger.functions.ordering import Descending
from clickledger.functions.times import utc_date
from clickledger.operators.attribution import attach_firm_names
from clickledger.operators.keyed import lookup_join
from clickledger.operators.sequences import Sequences
from clickledger.operators.staging import REVERSED_STATUSES
from clickledger.sources.scratch import materialize

FIRM_DAY = ["commission_date", "firm_id"]


def by_firm_day(orders: DataFrame) -> DataFrame:
    """Filter to orders with a non-null `firm_id` and `created_at`, and add `commission_date`."""
    valid_orders = orders.where(F.isnotnull("firm_id") & F.isnotnull("created_at"))
    return valid_orders.withColumn("commission_date", utc_date("created_at"))


def with_firm_day(df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null `firm_id` and `commission_date`."""
    return df.where(F.isnotnull("firm_id") & F.isnotnull("commission_date"))


def booked_totals(ledger: DataFrame, output_column: str) -> DataFrame:
    """Sum ledger commission per firm-day into `output_column`, omitting days with only null amounts."""
    valid_entries = with_firm_day(ledger).where(F.isnotnull("commission_amount"))
    return valid_entries.groupBy("firm_id", "commission_date").agg(
        F.sum("commission_amount").alias(output_column)
    )


def daily_rollup(orders: DataFrame, firms: DataFrame) -> DataFrame:
    """Aggregate the given order rows into sales and commission per firm-day, using the ledger schema."""
    daily_totals = (
        by_firm_day(orders)
        .groupBy(*FIRM_DAY)
        .agg(
            sum_money("order_price").alias("sales_amount"),
            sum_money("referral_bonus").alias("commission_amount"),
        )
    )
    return attach_firm_names(daily_totals, firms).select(
        *FIRM_DAY, "firm_name", "sales_amount", "commission_amount"
    )


def firm_keys(orders: DataFrame, firms: DataFrame) -> DataFrame:
    """Return the distinct firm ids in `orders`, including null, with an `in_master` flag."""
    master_ids = firms.select("firm_id", F.lit(True).alias("in_master"))
    return (
        orders.select("firm_id")
        .distinct()
        .join(master_ids, "firm_id", "left")
        .fillna({"in_master": False})
    )


def monthly_statement(orders: DataFrame, firms: DataFrame) -> DataFrame:
    """Return gross, reversed and net commission per firm and month, with its rank and the previous month's net."""
    reversed_bonus = F.when(
        F.col("status").isin(*REVERSED_STATUSES), F.col("referral_bonus")
    )
    monthly_totals = materialize(
        by_firm_day(orders)
        .groupBy("firm_id", F.trunc("commission_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("orders"),
            sum_money("referral_bonus").alias("gross_commission"),
            sum_money(reversed_bonus).alias("reversed_commission"),
        )
        .withColumn(
            "net_commission",
            (F.col("gross_commission") - F.col("reversed_commission")).cast(
                MONEY_TOTAL
            ),
        )
    )

    # Rank with Sequences, because a window partitioned by month would send every firm to a single task.
    rank_keys = ["month_start", "net_commission"]
    ranks = (
        Sequences.of(
            monthly_totals.groupBy(*rank_keys).count(),
            ["month_start"],
            [Descending("net_commission")],
        )
        .running(inclusive=False, firms_ahead=(F.sum, F.col("count")))
        .rows()
        .select(*rank_keys, (coalesce_zero("firms_ahead") + 1).alias("net_rank"))
    )
    firm_window = Window.partitionBy("firm_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(firm_window) == F.add_months(
        "month_start", -1
    )
    monthly_totals = monthly_totals.withColumn(
        "previous_net",
        F.when(is_consecutive, F.lag("net_commission").over(firm_window)),
    )
    return attach_firm_names(
        lookup_join(monthly_totals, ranks, rank_keys), firms
    ).select(
        "firm_id",
        "month_start",
        "firm_name",
        "orders",
        "gross_commission",
        "reversed_commission",
        "net_commission",
        "previous_net",
        "net_rank",
    )
