"""Incrementally update invoices, firm-day totals, alerts and the reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.concurrency import run_in_parallel
from clickledger.functions.numbers import sum_money
from clickledger.maintenance.arrivals import upsert_first_per_key
from clickledger.operators import orders, reconciliation
from clickledger.operators.anomalies import (
    BASELINE_LENGTH,
    is_anomaly,
    score_commissions,
)
from clickledger.operators.commissions import FIRM_DAY, by_firm_day
from clickledger.operators.frames import union_by_name
from clickledger.operators.keyed import semi_join, lookup_join
from clickledger.sources.scratch import materialize
from clickledger.sources.sections import bucket_by_hash, bucket_by_week
from clickledger.sources.store import Transaction

ORDERS = "current_orders"
INVOICES = "current_invoices"
LEDGER = "ledger"
LEDGER_WEEKS = "ledger_weeks"
INVOICE_TOTALS = "invoice_totals"
RECONCILIATION = "commission_reconciliation_mart"
ALERTS = "commission_alerts"
FIRM_DAYS = "firm_day_commission"

_WEEK = bucket_by_week("commission_date")


def merge_invoices(draft: Transaction, invoices: DataFrame) -> None:
    """Upsert the latest version of each staged invoice, preserving its earliest `first_seen_at`."""
    versions = draft.with_stored(
        INVOICES,
        invoices.withColumn("first_seen_at", F.col("updated_at")),
        ["invoice_id"],
    )
    first_seen = versions.groupBy("invoice_id").agg(
        F.min("first_seen_at").alias("first_seen_at")
    )
    latest = reconciliation.current_invoices(versions.drop("first_seen_at"))
    bucket_expr = bucket_by_hash(invoices.sparkSession, "invoice_id")
    draft.upsert(
        INVOICES,
        latest.join(first_seen, "invoice_id"),
        ["invoice_id"],
        section=bucket_expr,
    )


def refresh_firm_days(draft: Transaction, versions: DataFrame) -> None:
    """Apply new order versions to the firm-day totals, retracting the contributions of the versions they replace."""
    deltas = []
    if draft.has(ORDERS):
        deltas.append(
            _firm_day_deltas(draft.read_matching(ORDERS, versions, ["order_id"]), -1)
        )
    deltas.append(
        _firm_day_deltas(
            upsert_first_per_key(
                draft, ORDERS, versions, ["order_id"], orders.VERSION_ORDER
            ),
            1,
        )
    )
    totals = materialize(
        draft.with_stored(FIRM_DAYS, union_by_name(*deltas), FIRM_DAY)
        .groupBy(*FIRM_DAY)
        .agg(
            *(F.sum(column).alias(column) for column in ("orders", "active_orders")),
            *(
                sum_money(column).alias(column)
                for column in ("active_sales", "active_commission")
            ),
        )
    )
    is_empty = F.col("orders") == 0
    draft.upsert(
        FIRM_DAYS,
        totals.where(~is_empty),
        FIRM_DAY,
        removed=totals.where(is_empty),
        section=_WEEK,
    )


def refresh_alerts(draft: Transaction, ledger: DataFrame) -> None:
    """Append new ledger rows, and recompute each affected firm's alerts from its earliest new date onwards."""
    dated_rows = draft.append(LEDGER, ledger, section=_WEEK).where(
        F.isnotnull("commission_date")
    )
    start_dates = materialize(
        dated_rows.groupBy("firm_id").agg(F.min("commission_date").alias("since"))
    )
    weeks = materialize(
        _weeks_to_score(_update_weekly_counts(draft, dated_rows), start_dates)
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        firm_rows = lookup_join(df, start_dates, ["firm_id"], "inner", match_nulls=True)
        return firm_rows.where(F.col("commission_date") >= F.col("since")).drop("since")

    history = draft.read(LEDGER, near=weeks).withColumn("week", F.expr(_WEEK))
    history = materialize(
        semi_join(history, weeks, ["firm_id", "week"], match_nulls=True)
    )
    alerts = score_commissions(history).where(is_anomaly()).drop("anomaly_flag")
    stale_alerts = (
        draft.read(ALERTS, only=filter_affected, near=weeks)
        if draft.has(ALERTS)
        else None
    )
    draft.upsert(
        ALERTS, filter_affected(alerts), FIRM_DAY, removed=stale_alerts, section=_WEEK
    )


def refresh_reconciliation(
    draft: Transaction, ledger: DataFrame, invoices: DataFrame
) -> None:
    """Add new ledger rows and staged invoices, and recompute the reconciliation for the affected firm-days."""
    billed = reconciliation.billed_amounts(invoices).drop("invoice_id")
    totals = reconciliation.invoice_totals(
        draft.with_stored(INVOICE_TOTALS, billed, FIRM_DAY)
    )
    changes = run_in_parallel(
        ledger.sparkSession,
        lambda: draft.append(LEDGER, ledger, section=_WEEK),
        lambda: draft.upsert(INVOICE_TOTALS, totals, FIRM_DAY, section=_WEEK),
    )
    affected_days = union_by_name(*(df.select(*FIRM_DAY) for df in changes))
    inputs = (
        draft.read_matching(table, affected_days, FIRM_DAY)
        for table in (LEDGER, INVOICE_TOTALS)
    )
    draft.upsert(
        RECONCILIATION, reconciliation.reconcile(*inputs), FIRM_DAY, section=_WEEK
    )


def _update_weekly_counts(draft: Transaction, dated_rows: DataFrame) -> DataFrame:
    """Add new ledger rows to the row counts per firm and week, and return all weeks of the affected firms."""
    incoming = dated_rows.select(
        *FIRM_DAY, F.expr(_WEEK).alias("week"), F.lit(1).alias("rows")
    )
    by_firm_week = draft.with_stored(LEDGER_WEEKS, incoming, ["firm_id"]).groupBy(
        "firm_id", "week"
    )
    counts = by_firm_week.agg(
        F.max("commission_date").alias("commission_date"), F.sum("rows").alias("rows")
    )
    return draft.upsert(
        LEDGER_WEEKS,
        counts,
        ["firm_id"],
        section=bucket_by_hash(dated_rows.sparkSession, "firm_id"),
    )


def _weeks_to_score(weeks: DataFrame, start_dates: DataFrame) -> DataFrame:
    """Return each firm's weeks from its earliest change onwards, plus the lookback weeks the baseline needs."""
    lookback_rows = F.when(
        F.col("commission_date") < F.col("since"), F.col("rows")
    ).otherwise(0)
    newer_rows = (
        F.sum(lookback_rows).over(Window.partitionBy("firm_id").orderBy(F.desc("week")))
        - lookback_rows
    )
    counts = lookup_join(
        weeks, start_dates, ["firm_id"], "inner", match_nulls=True
    ).withColumn("newer_rows", newer_rows)
    return counts.where(F.col("newer_rows") < BASELINE_LENGTH)


def _firm_day_deltas(order_versions: DataFrame, sign: int) -> DataFrame:
    active_sign = F.when(F.col("is_active_conversion"), sign).otherwise(0)
    return by_firm_day(order_versions).select(
        *FIRM_DAY,
        F.lit(sign).alias("orders"),
        active_sign.alias("active_orders"),
        (active_sign * F.col("order_price")).alias("active_sales"),
        (active_sign * F.col("referral_bonus")).alias("active_commission"),
    )
