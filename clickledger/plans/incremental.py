"""Jobs that update stored tables incrementally instead of rebuilding them.

Each step is a single commit that also records the job's progress. Rerunning a job with the same
`output` skips completed steps and resumes from there.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.times import utc_literal
from clickledger.maintenance.attribution import ATTRIBUTION, refresh_attribution
from clickledger.maintenance.commissions import INVOICES, merge_invoices
from clickledger.operators import orders, staging
from clickledger.operators.exports import CHECKOUT_EXPORT, validate_export
from clickledger.plans import period
from clickledger.plans.models import DAILY_MART, Models
from clickledger.sources.deliveries import load_incrementally
from clickledger.sources.readers import Inputs, read_source
from clickledger.sources.store import Transaction, Store


def merge_checkout_export(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Upsert the next order export into the `conversions` table, and return each order with its merge outcome.

    The table is initialized from the latest conversions. New orders and refunds are applied; a record
    older than the stored version is marked `stale` and skipped.
    """
    models = Models(spark, inputs)
    store = Store(spark, output)
    accepted, rejected = validate_export(
        models.source("checkout_export"), CHECKOUT_EXPORT
    )
    if not store.snapshot().has("conversions"):
        with store.commit() as txn:
            txn.replace("conversions", models.latest_conversions)

    with store.commit() as txn:
        outcomes = orders.merge_outcomes(
            txn.read("conversions"), staging.standardize_checkouts(accepted)
        )
        outcomes, _ = txn.replace_all(
            {"merge_outcomes": outcomes, "rejected_checkouts": rejected}
        ).values()
        txn.upsert(
            "conversions",
            outcomes.where(F.col("outcome") != "stale").drop("outcome"),
            ["order_id"],
        )
    merged = txn.read("conversions").join(
        outcomes.select("order_id", "outcome"), "order_id", "left"
    )
    return merged.fillna({"outcome": "untouched"})


def incremental_attribution_refresh(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    cutoffs: Sequence[date] = period.ATTRIBUTION_CUTOFFS,
) -> DataFrame:
    """Refresh the attribution mart one batch at a time, restating orders affected by late-arriving rows.

    Returns each order's attribution, and whether it is `new`, `restated` or the `same` since the initial build.
    """
    models = Models(spark, inputs)
    store = Store(spark, output)
    feeds = {
        "versions": models.staged_checkouts,
        "touches": models.source("touches"),
        "sessions": models.staged_sessions,
    }
    attribution_columns = (
        "attribution_method",
        "web_session_id",
        "channel",
        "commission_gbp",
        "conversion_status",
    )

    def process_batch(txn: Transaction, **batch: DataFrame) -> None:
        refresh_attribution(txn, **batch, firms=models.firms)
        if not txn.has("first_credit"):
            txn.replace(
                "first_credit",
                txn.read(ATTRIBUTION).select(
                    "order_id", F.struct(*attribution_columns).alias("first")
                ),
            )

    load_incrementally(store, feeds, "loaded_at", cutoffs, process_batch)

    outcome = (
        F.when(F.isnull("first"), "new")
        .when(F.struct(*attribution_columns) == F.col("first"), "same")
        .otherwise("restated")
    )
    joined = store.read(ATTRIBUTION).join(
        store.read("first_credit"), "order_id", "left"
    )
    return joined.select("order_id", *attribution_columns, outcome.alias("outcome"))


def merge_invoice_updates(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    cutoffs: Sequence[date] = period.INVOICE_CUTOFFS,
) -> DataFrame:
    """Merge updates from the accounting feed to maintain the current version of every invoice."""
    store = Store(spark, output)
    load_incrementally(
        store,
        {"invoices": Models(spark, inputs).staged_invoices},
        "updated_at",
        cutoffs,
        merge_invoices,
    )
    return store.read(INVOICES)


def backfill_commission_dates(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    first: date = period.BACKFILL_FIRST,
    last: date = period.BACKFILL_LAST,
    loaded_before: date = period.LEDGER_LOAD_CUTOFF,
) -> DataFrame:
    """Overwrite the daily mart's date partitions from `first` to `last` without rewriting other partitions.

    If the mart does not exist, it is initialized from the ledger rows loaded before `loaded_before`.
    """
    ledger = read_source(spark, inputs, "ledger")
    store = Store(spark, output)
    if not store.snapshot().has(DAILY_MART):
        initial_load = ledger.where(F.col("loaded_at") < utc_literal(loaded_before))
        with store.commit() as txn:
            txn.replace(
                DAILY_MART,
                staging.standardize_ledger(initial_load),
                partition_by="commission_date",
            )

    in_range = F.col("commission_date").between(first, last)
    with store.commit() as txn:
        reloaded = staging.standardize_ledger(ledger.where(in_range))
        txn.replace_range(DAILY_MART, reloaded, "commission_date", first, last)
    return txn.read(DAILY_MART).withColumn("reloaded", in_range.eqNullSafe(True))


def order_status_history(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the point-in-time history of each order's status and commission, for auditing restatements."""
    history = orders.build_status_history(Models(spark, inputs).staged_checkouts)
    with Store(spark, output).commit() as txn:
        return txn.replace("order_status_history", history)
