"""Standalone jobs for each of the warehouse's ten views."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators.staging import unreadable_invoices
from clickledger.plans.models import Models
from clickledger.sources.readers import Inputs
from clickledger.sources.store import Transaction, Store


def staged_checkouts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return all ingested order versions with standardized column names and an active flag."""
    return Models(spark, inputs).staged_checkouts


def staged_sessions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return all ingested web sessions with their acquisition channel."""
    return Models(spark, inputs).staged_sessions


def staged_touches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return all ingested first-party tracking events."""
    return Models(spark, inputs).staged_touches


def staged_ledger(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return all rows of the finance team's daily commission ledger."""
    return Models(spark, inputs).staged_ledger


def staged_invoices(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Return all invoice versions with typed dates and amounts, and report those that fail to parse."""
    models = Models(spark, inputs)
    with Store(spark, output).commit() as txn:
        report_malformed_invoices(txn, models)
    return models.staged_invoices


def latest_conversions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deduplicate conversions to the latest version of each order, regardless of status."""
    return Models(spark, inputs).latest_conversions


def session_channels(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return all session rows with their channel; `is_current` marks the version used for lookups."""
    return Models(spark, inputs).session_channels


def identity_bridge(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Link affiliate clicks to web sessions, keeping the latest touch for each pair."""
    return Models(spark, inputs).identity_bridge


def conversion_matches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each order with its attributed session and campaign, before firm names are joined."""
    return Models(spark, inputs).conversion_matches


def commission_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile the ledger with the invoice totals without writing the result."""
    return Models(spark, inputs).commission_reconciliation


def report_malformed_invoices(txn: Transaction, models: Models) -> None:
    """Write and report the invoices with an unparseable date or amount, for accounting to correct."""
    malformed_count = txn.replace(
        "unreadable_invoices", unreadable_invoices(models.source("invoices"))
    ).count()
    txn.report(
        "invoices", {"unreadable": malformed_count}, needs_attention=malformed_count > 0
    )
