"""Streaming jobs for order versions."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.maintenance.attribution import ATTRIBUTION, refresh_attribution
from clickledger.maintenance.commissions import FIRM_DAYS, refresh_firm_days
from clickledger.operators import staging
from clickledger.sources.deliveries import IncrementalSources
from clickledger.sources.readers import Inputs, read_source, stream_source
from clickledger.sources.store import Transaction, Store
from clickledger.streaming.sink import (
    AVAILABLE_NOW,
    Pace,
    multiplex_streams,
    get_stream_rows,
    write_stream_to_store,
)


def stream_conversion_attribution(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Attribute orders to touches, regardless of which arrives first, and update earlier attributions.

    A stream-stream join cannot wait indefinitely or retract a match, so both streams update the stored
    identity bridge and attributions instead. Web sessions are ingested once per run, in the first batch.
    """
    sessions = staging.standardize_sessions(read_source(spark, inputs, "web_sessions"))
    lookups = IncrementalSources({"sessions": sessions}, "loaded_at")
    combined_stream = multiplex_streams(
        versions=staging.standardize_checkouts(
            stream_source(spark, inputs, "checkouts", trigger.files_per_batch)
        ),
        touches=staging.standardize_touches(
            stream_source(spark, inputs, "touches", trigger.files_per_batch)
        ),
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        refresh_attribution(
            txn,
            get_stream_rows(batch, "versions"),
            get_stream_rows(batch, "touches"),
            **lookups.take(txn)
        )

    store = Store(spark, output)
    write_stream_to_store(store, combined_stream, process_batch, trigger)
    return store.read(ATTRIBUTION).select(
        "order_id",
        "conversion_at",
        "conversion_status",
        "commission_gbp",
        "attribution_status",
        "attribution_method",
        "event_id",
        "web_session_id",
        "channel",
        "utm_campaign",
    )


def stream_firm_day_commission(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain live order, sales and commission totals per firm and day, subtracting refunded orders."""
    versions = staging.standardize_checkouts(
        stream_source(spark, inputs, "checkouts", trigger.files_per_batch)
    )
    store = Store(spark, output)
    write_stream_to_store(store, versions, refresh_firm_days, trigger)
    return store.read(FIRM_DAYS)
