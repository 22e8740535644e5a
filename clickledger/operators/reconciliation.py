"""Reconciliation of the finance ledger against accounting invoices, and analysis of mismatches."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.numbers import (
    MONEY_TOTAL,
    decimal_literal,
    exceeds_relative_threshold,
    sum_money,
    coalesce_zero,
    safe_divide,
)
from clickledger.functions.ordering import Descending, sort_columns
from clickledger.operators.commissions import FIRM_DAY, by_firm_day, with_firm_day
from clickledger.operators.frames import union_by_name
from clickledger.operators.keyed import first_per_key, lookup_join
from clickledger.sources.scratch import materialize

# Invoices with these statuses, or a null status, are excluded from billed amounts.
EXCLUDED_STATUSES = ("void", "cancelled")

# Newest first. The remaining columns are tie-breakers that make deduplication deterministic.
VERSION_ORDER = (
    Descending("updated_at"),
    "invoice_date",
    "firm_id",
    "invoice_amount_gbp",
    "currency",
    "status",
)


@dataclass(frozen=True)
class Tolerance:
    """Thresholds for comparing amounts: by default, 0.01 for `matched` and 2% for `within_tolerance`."""

    absolute: Decimal = Decimal("0.01")
    relative: Decimal = Decimal("0.02")

    def status(self, amount: Column, base: Column) -> Column:
        """Classify the difference as `matched`, `within_tolerance` or `mismatch`. Bounds are inclusive."""
        return (
            F.when(F.abs(amount - base) <= decimal_literal(self.absolute), "matched")
            .when(
                exceeds_relative_threshold(amount - base, base, self.relative),
                "mismatch",
            )
            .otherwise("within_tolerance")
        )


STANDARD_TOLERANCE = Tolerance()


def is_mismatch() -> Column:
    return F.col("reconciliation_status") == "mismatch"


def current_invoices(invoices: DataFrame) -> DataFrame:
    """Return the latest version of each staged invoice, regardless of status."""
    return first_per_key(invoices, ["invoice_id"], VERSION_ORDER)


def billed_amounts(
    invoices: DataFrame, excluded_statuses: Sequence[str] = EXCLUDED_STATUSES
) -> DataFrame:
    """Return billable staged invoice rows with the ledger's join key, including all versions and currencies."""
    return invoices.where(~F.col("status").isin(*excluded_statuses)).select(
        F.col("invoice_date").alias("commission_date"),
        "firm_id",
        "invoice_id",
        F.col("invoice_amount_gbp").alias("invoiced_commission"),
    )


def invoice_totals(billed: DataFrame) -> DataFrame:
    """Sum billed amounts, or pre-aggregated totals, per firm-day."""
    return billed.groupBy(*FIRM_DAY).agg(
        sum_money("invoiced_commission").alias("invoiced_commission")
    )


def reconcile(
    ledger: DataFrame, billed: DataFrame, tolerance: Tolerance = STANDARD_TOLERANCE
) -> DataFrame:
    """Compare each ledger row with its firm-day's invoice total, and include totals with no ledger row.

    This is equivalent to a full outer join in which null keys never match. Spark cannot split a skewed key
    in a full join, so both sides are first aggregated to one row per firm-day, then joined to the ledger.
    """
    daily_totals = (
        union_by_name(
            billed.select(
                *FIRM_DAY,
                coalesce_zero("invoiced_commission").alias("invoiced_commission"),
            ),
            with_firm_day(ledger).select(*FIRM_DAY, F.lit(1).alias("booking")),
        )
        .groupBy(*FIRM_DAY)
        .agg(
            F.sum("invoiced_commission").alias("invoiced_commission"),
            (F.count("booking") > 0).alias("booked"),
        )
        .where(F.isnotnull("invoiced_commission"))
    )
    # Booked days never have null keys, so a null-safe join gives the same result. It stops Spark from
    # filtering the two uses of `daily_totals` differently, which lets them reuse one shuffle.
    joined = union_by_name(
        lookup_join(ledger, daily_totals.where("booked"), FIRM_DAY, match_nulls=True),
        daily_totals.where("not booked"),
    )

    booked = coalesce_zero("commission_amount")
    invoiced = coalesce_zero("invoiced_commission").cast(MONEY_TOTAL)
    return joined.select(
        *FIRM_DAY,
        "firm_name",
        booked.alias("ledger_commission"),
        invoiced.alias("invoiced_commission"),
        (invoiced - booked).cast(MONEY_TOTAL).alias("variance"),
        safe_divide(invoiced - booked, booked).alias("variance_pct"),
        tolerance.status(invoiced, booked).alias("reconciliation_status"),
    )


def count_by_status(reconciled: DataFrame) -> DataFrame:
    """Count rows per reconciliation status, sorted by descending count."""
    counts = reconciled.groupBy("reconciliation_status").agg(
        F.count("*").alias("row_count")
    )
    return counts.orderBy(F.desc("row_count"), "reconciliation_status")


def sort_newest_first(reconciled: DataFrame) -> DataFrame:
    """Sort the reconciliation for finance reporting: newest date first, then by firm."""
    return reconciled.orderBy(
        *sort_columns([Descending("commission_date"), "firm_id", "variance"])
    )


def reconcile_three_way(
    orders: DataFrame,
    ledger: DataFrame,
    billed: DataFrame,
    tolerance: Tolerance = STANDARD_TOLERANCE,
) -> DataFrame:
    """Compare commission totals from active orders, the ledger and invoices per firm-day."""
    active_orders = by_firm_day(orders).where("is_active_conversion")
    sources = {
        "order_commission": active_orders.withColumnRenamed("referral_bonus", "amount"),
        "ledger_commission": ledger.withColumnRenamed("commission_amount", "amount"),
        "invoiced_commission": billed.withColumnRenamed(
            "invoiced_commission", "amount"
        ),
    }
    earned, booked, invoiced = map(F.col, sources)
    running_window = Window.partitionBy("firm_id").orderBy("commission_date")
    return _sum_by_firm_day(sources).withColumns(
        {
            "booking_status": tolerance.status(booked, earned),
            "billing_status": tolerance.status(invoiced, booked),
            "unbilled_balance": F.sum(booked - invoiced)
            .over(running_window)
            .cast(MONEY_TOTAL),
        }
    )


def compute_superseded_impact(
    ledger: DataFrame, invoices: DataFrame, tolerance: Tolerance = STANDARD_TOLERANCE
) -> DataFrame:
    """Return firm-days whose invoice total is affected by superseded versions, with the status with and without them."""
    sources = {
        "ledger_commission": ledger.withColumnRenamed("commission_amount", "amount"),
        "all_versions": billed_amounts(invoices).withColumnRenamed(
            "invoiced_commission", "amount"
        ),
        "current_only": billed_amounts(current_invoices(invoices)).withColumnRenamed(
            "invoiced_commission", "amount"
        ),
    }
    booked, all_versions, current_only = map(F.col, sources)
    affected_days = _sum_by_firm_day(sources).where(all_versions != current_only)
    return affected_days.withColumns(
        {
            "status_on_all_versions": tolerance.status(all_versions, booked),
            "status_on_current_only": tolerance.status(current_only, booked),
        }
    )


def classify_mismatches(
    reconciled: DataFrame, ledger: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Label each mismatch with its most likely cause, based on its firm-day's ledger and invoice rows."""
    is_billable = ~F.col("status").isin(*EXCLUDED_STATUSES)
    source_records = union_by_name(
        ledger.select(*FIRM_DAY, F.lit(True).alias("in_ledger"), "commission_amount"),
        invoices.select(
            F.col("invoice_date").alias("commission_date"),
            "firm_id",
            F.lit(False).alias("in_ledger"),
            F.when(is_billable, F.col("invoice_id")).alias("counted_id"),
            (is_billable & (F.col("currency") != "GBP")).alias("is_foreign"),
        ),
    )
    cause = (
        F.when(F.count_if("in_ledger") == 0, "no_ledger_row")
        .when(F.count_if("in_ledger") > 1, "repeated_ledger_row")
        .when(F.count("commission_amount") == 0, "no_ledger_amount")
        .when(F.bool_and("in_ledger"), "no_invoice")
        .when(F.count("counted_id") == 0, "only_excluded_invoices")
        .when(
            F.count("counted_id") > F.count_distinct("counted_id"), "repeated_invoice"
        )
        .when(F.bool_or("is_foreign"), "foreign_currency")
        .otherwise("amount_differs")
    )
    causes = source_records.groupBy(*FIRM_DAY).agg(cause.alias("cause"))
    mismatches = reconciled.where(is_mismatch()).select(*FIRM_DAY, "variance")
    return lookup_join(mismatches, causes, FIRM_DAY).fillna({"cause": "missing_key"})


def group_mismatch_incidents(reconciled: DataFrame) -> DataFrame:
    """Group each firm's consecutive mismatch days into incidents. Only a day that reconciles ends an incident."""
    daily_variances = (
        with_firm_day(reconciled)
        .groupBy(*FIRM_DAY)
        .agg(F.sum(F.when(is_mismatch(), F.abs("variance"))).alias("absolute_variance"))
    )
    has_mismatch = F.isnotnull("absolute_variance")
    day = F.col("commission_date")
    preceding_window = (
        Window.partitionBy("firm_id")
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Gaps and islands: an incident and its resolution day have the same number of preceding reconciled days.
    return (
        daily_variances.withColumn(
            "good_days_before", F.count_if(~has_mismatch).over(preceding_window)
        )
        .groupBy("firm_id", "good_days_before")
        .agg(
            F.min(F.when(has_mismatch, day)).alias("first_date"),
            F.max(F.when(has_mismatch, day)).alias("last_date"),
            F.count_if(has_mismatch).alias("bad_days"),
            sum_money("absolute_variance").alias("absolute_variance"),
            F.max(F.when(~has_mismatch, day)).alias("resolved_on"),
        )
        .where(F.col("bad_days") > 0)
        .drop("good_days_before")
    )


def match_shifted_invoices(
    ledger: DataFrame,
    billed: DataFrame,
    max_shift_days: int = 7,
    tolerance: Tolerance = STANDARD_TOLERANCE,
) -> DataFrame:
    """Match unbilled ledger days to unreconciled invoices for the same amount within `max_shift_days`.

    Only mutual best matches are returned. An invoice joins to at most one unbilled day per date
    offset, so the candidate count is linear rather than quadratic in the number of invoices.
    """
    firm_day_states = materialize(_compute_firm_day_states(ledger, billed, tolerance))
    shifts = [shift for shift in range(-max_shift_days, max_shift_days + 1) if shift]
    candidate_dates = (
        firm_day_states.where(~F.col("is_billed") & (F.col("ledger_commission") != 0))
        .select(
            *FIRM_DAY, "ledger_commission", F.explode(F.lit(shifts)).alias("shift_days")
        )
        .withColumn("invoice_date", F.date_add("commission_date", "shift_days"))
    )
    unreconciled_invoices = (
        lookup_join(
            billed, firm_day_states.where("has_mismatch"), FIRM_DAY, "left_semi"
        )
        .where(F.isnotnull("invoiced_commission"))
        .distinct()
        .withColumnsRenamed(
            {
                "commission_date": "invoice_date",
                "invoiced_commission": "invoice_amount_gbp",
            }
        )
    )

    invoice_window = Window.partitionBy(*unreconciled_invoices.columns).orderBy(
        "days_apart", "commission_date"
    )
    candidates = (
        lookup_join(
            unreconciled_invoices, candidate_dates, ["firm_id", "invoice_date"], "inner"
        )
        .where(
            F.abs(F.col("invoice_amount_gbp") - F.col("ledger_commission"))
            <= decimal_literal(tolerance.absolute)
        )
        .withColumn("days_apart", F.abs("shift_days"))
        .withColumn("is_invoices_choice", F.row_number().over(invoice_window) == 1)
    )
    best_match_per_day = first_per_key(
        candidates,
        FIRM_DAY,
        ["days_apart", "invoice_date", "invoice_id", "invoice_amount_gbp"],
    )
    return best_match_per_day.where("is_invoices_choice").select(
        "firm_id",
        "commission_date",
        "ledger_commission",
        "invoice_id",
        "invoice_date",
        "invoice_amount_gbp",
        "shift_days",
    )


def _sum_by_firm_day(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Sum `amount` into one column per source, for every firm-day present in any source."""
    amounts = union_by_name(
        *(
            df.select(*FIRM_DAY, F.col("amount").alias(source))
            for source, df in sources.items()
        )
    )
    grouped = with_firm_day(amounts).groupBy("firm_id", "commission_date")
    return grouped.agg(*(sum_money(source).alias(source) for source in sources))


def _compute_firm_day_states(
    ledger: DataFrame, billed: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Return each firm-day's ledger total, whether it is billed, and whether `reconcile` finds a mismatch.

    Amounts within tolerance of an invoice total form one interval, so only the minimum and maximum
    ledger amounts need checking.
    """
    amounts = union_by_name(
        ledger.select(*FIRM_DAY, coalesce_zero("commission_amount").alias("booked")),
        billed.select(
            *FIRM_DAY, coalesce_zero("invoiced_commission").alias("invoiced")
        ),
    )
    status_at_min, status_at_max = (
        tolerance.status(sum_money("invoiced"), coalesce_zero(agg_func("booked")))
        for agg_func in (F.min, F.max)
    )
    return (
        with_firm_day(amounts)
        .groupBy(*FIRM_DAY)
        .agg(
            F.sum("booked").alias("ledger_commission"),
            (F.count("invoiced") > 0).alias("is_billed"),
            ((status_at_min == "mismatch") | (status_at_max == "mismatch")).alias(
                "has_mismatch"
            ),
        )
    )
