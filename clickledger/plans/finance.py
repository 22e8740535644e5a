"""Finance jobs: commission reporting by firm, and reconciliation of the ledger, invoices and orders."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import (
    commissions,
    names,
    reconciliation,
    restatements,
    sketches,
)
from clickledger.plans.models import Models
from clickledger.sources.readers import Inputs
from clickledger.sources.store import Store


def daily_commission_rollup(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Aggregate all ingested order rows by firm and day in the ledger's format, and write the result."""
    models = Models(spark, inputs)
    with Store(spark, output).commit() as txn:
        return txn.replace(
            "daily_commission_rollup",
            commissions.daily_rollup(models.staged_checkouts, models.firms),
        )


def order_firm_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the firms referenced by orders, and whether each exists in the firm master."""
    models = Models(spark, inputs)
    return commissions.firm_keys(models.staged_checkouts, models.firms)


def firm_monthly_statement(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build each firm's monthly statement of gross, reversed and net commission, with rank and trend."""
    models = Models(spark, inputs)
    return commissions.monthly_statement(models.current_orders, models.firms)


def commission_restatements(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Break down post-close changes per firm and month into late orders, reversals, moved orders and corrections."""
    return restatements.compute_monthly_restatements(
        Models(spark, inputs).staged_checkouts
    )


def approx_commission_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate percentiles of commission per order, by firm and overall, for setting validation thresholds."""
    return sketches.estimate_commission_quantiles(Models(spark, inputs).current_orders)


def invoice_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Sum billed amounts per firm and day, excluding void and cancelled invoices."""
    return reconciliation.invoice_totals(Models(spark, inputs).billed_amounts)


def reconciliation_report(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Count reconciliation outcomes by status, and write the sorted `reconciliation_detail` table."""
    with Store(spark, output).commit() as txn:
        detail = txn.replace(
            "reconciliation_detail", reconciliation_detail(spark, inputs)
        )
    return reconciliation.count_by_status(detail)


def reconciliation_detail(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List every reconciled row, sorted by date descending and then by firm."""
    return reconciliation.sort_newest_first(
        Models(spark, inputs).commission_reconciliation
    )


def three_way_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile orders, ledger and invoices per firm and day, with each firm's running unbilled balance."""
    models = Models(spark, inputs)
    return reconciliation.reconcile_three_way(
        models.current_orders, models.staged_ledger, models.billed_amounts
    )


def mismatch_causes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify each reconciliation mismatch by likely cause, so that finance knows what to fix."""
    models = Models(spark, inputs)
    return reconciliation.classify_mismatches(
        models.commission_reconciliation, models.staged_ledger, models.staged_invoices
    )


def superseded_invoice_effects(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Show where superseded and duplicate invoices, which reconciliation includes, cause or mask a mismatch."""
    models = Models(spark, inputs)
    return reconciliation.compute_superseded_impact(
        models.staged_ledger, models.staged_invoices
    )


def mismatch_incidents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group each firm's consecutive mismatching days into incidents, so that each problem raises one alert."""
    return reconciliation.group_mismatch_incidents(
        Models(spark, inputs).commission_reconciliation
    )


def shifted_invoice_pairs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Match unbilled ledger days to invoices for the same amount dated within a week of them."""
    models = Models(spark, inputs)
    return reconciliation.match_shifted_invoices(
        models.staged_ledger, models.billed_amounts
    )


def ledger_firm_repair(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Suggest a firm for ledger rows that have only a free-text name, which reconciliation cannot match."""
    models = Models(spark, inputs)
    return names.suggest_firms(models.staged_ledger, models.firms)
