"""Streaming jobs for ledger rows and invoices."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.maintenance.commissions import (
    ALERTS,
    RECONCILIATION,
    refresh_alerts,
    refresh_reconciliation,
)
from clickledger.operators import staging
from clickledger.sources.readers import Inputs, stream_source
from clickledger.sources.store import Transaction, Store
from clickledger.streaming.sink import (
    AVAILABLE_NOW,
    Pace,
    multiplex_streams,
    get_stream_rows,
    write_stream_to_store,
)


def stream_commission_anomalies(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Generate commission alerts as ledger rows arrive; a late row updates or retracts alerts dated after it."""
    ledger = staging.standardize_ledger(
        stream_source(spark, inputs, "ledger", trigger.files_per_batch)
    )
    store = Store(spark, output)
    write_stream_to_store(store, ledger, refresh_alerts, trigger)
    return store.read(ALERTS)


def stream_reconciliation(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Reconcile ledger rows and invoices incrementally, resolving a mismatch once the matching record arrives."""
    combined_stream = multiplex_streams(
        ledger=staging.standardize_ledger(
            stream_source(spark, inputs, "ledger", trigger.files_per_batch)
        ),
        invoices=staging.standardize_invoices(
            stream_source(spark, inputs, "invoices", trigger.files_per_batch)
        ),
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        refresh_reconciliation(
            txn, get_stream_rows(batch, "ledger"), get_stream_rows(batch, "invoices")
        )

    store = Store(spark, output)
    write_stream_to_store(store, combined_stream, process_batch, trigger)
    return store.read(RECONCILIATION)
