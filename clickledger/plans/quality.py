"""Data quality jobs: constraint violation reports and the five scheduled monitors."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.times import as_utc, utc_literal, utc_now
from clickledger.operators import constraints, monitoring
from clickledger.operators.frames import union_by_name
from clickledger.operators.staging import ORDER_STATUSES
from clickledger.plans.models import Models
from clickledger.plans.period import RUN_AT
from clickledger.sources.readers import Inputs, read_source, read_sources
from clickledger.sources.store import Store

# Per source: the column its owner uses to look up a record, and the required columns.
REQUIRED_VALUES = {
    "checkouts": ("id", ("id", "firm_id")),
    "web_sessions": ("session_id", ("session_id", "distinct_id", "session_date")),
    "touches": ("event_id", ("event_id", "event_at")),
    "ledger": ("firm_name", ("commission_date", "firm_id", "commission_amount")),
}
UNIQUE_KEYS = {
    "checkouts": ("id",),
    "web_sessions": ("session_id",),
    "touches": ("event_id",),
    "ledger": ("firm_id", "commission_date"),
    "invoices": ("invoice_id",),
    "firms": ("id",),
}
LOAD_TIME_COLUMNS = {
    "checkouts": "loaded_at",
    "web_sessions": "loaded_at",
    "touches": "loaded_at",
    "ledger": "loaded_at",
    "invoices": "updated_at",
}


def required_value_violations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the source records that are missing a required value, so that their owners can fix them."""
    sources = read_sources(spark, inputs, REQUIRED_VALUES)
    return union_by_name(
        *(
            constraints.missing_values(sources[source], required_columns).select(
                F.lit(source).alias("source"),
                "column_name",
                F.col(label_column).alias("record_label"),
                "loaded_at",
            )
            for source, (label_column, required_columns) in REQUIRED_VALUES.items()
        )
    )


def duplicate_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List unique key violations, distinguishing exact duplicates from conflicting versions."""
    sources = read_sources(spark, inputs, UNIQUE_KEYS)
    duplicates = (
        constraints.repeated_keys(sources[source], keys)
        .withColumnsRenamed(dict(zip(keys, ("key_value", "key_date"))))
        .withColumn("source", F.lit(source))
        for source, keys in UNIQUE_KEYS.items()
    )
    return union_by_name(*duplicates).select(
        "source", "key_value", "key_date", "row_count", "distinct_rows"
    )


def unaccepted_values(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the order statuses outside the accepted set, with their row and order counts."""
    checkouts = read_source(spark, inputs, "checkouts")
    return constraints.unaccepted_values(
        checkouts, "status", ORDER_STATUSES, F.count_distinct("id").alias("orders")
    )


def source_freshness_check(
    spark: SparkSession, inputs: Inputs, run_at: datetime | None = RUN_AT
) -> DataFrame:
    """Report a failure for each source whose latest row is more than a day old."""
    return _check_source_freshness(Models(spark, inputs), run_at)


def commission_completeness_check(
    spark: SparkSession, inputs: Inputs, run_at: datetime | None = RUN_AT
) -> DataFrame:
    """Report a failure for each firm and day with orders but no commission in the ledger."""
    models = Models(spark, inputs)
    return monitoring.commission_completeness(
        models.current_orders, models.staged_ledger, run_at
    )


def duplicate_conversion_check(
    spark: SparkSession, inputs: Inputs, run_at: datetime | None = RUN_AT
) -> DataFrame:
    """Report a failure if there are duplicate orders, with the commission that would be double-counted."""
    return monitoring.check_duplicate_conversions(
        Models(spark, inputs).staged_checkouts, run_at
    )


def attribution_completeness_check(
    spark: SparkSession,
    inputs: Inputs,
    run_at: datetime | None = RUN_AT,
    min_rate: Decimal = monitoring.MIN_ATTRIBUTED_RATE,
) -> DataFrame:
    """Report a failure if the order attribution rate is below `min_rate`, overall or on any day."""
    return monitoring.attribution_completeness(
        Models(spark, inputs).matched_orders, run_at, min_rate
    )


def quality_monitor_run(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_at: datetime | None = RUN_AT,
) -> DataFrame:
    """Run the five monitors, writing their results to `check_history` and their failures to `alerts`.

    Both tables are partitioned by run time, so a rerun overwrites only its own partition.
    """
    models = Models(spark, inputs)
    run_at = as_utc(run_at or utc_now())
    models.open(*LOAD_TIME_COLUMNS)
    checks = (
        monitoring.invoice_reconciliation(models.commission_reconciliation, run_at),
        _check_source_freshness(models, run_at),
        monitoring.commission_completeness(
            models.current_orders, models.staged_ledger, run_at
        ),
        monitoring.check_duplicate_conversions(models.staged_checkouts, run_at),
        monitoring.attribution_completeness(models.matched_orders, run_at),
    )
    results = union_by_name(
        *(check.select(*monitoring.RESULT_COLUMNS) for check in checks)
    )
    with Store(spark, output).commit() as txn:
        txn.replace_range("check_history", results, "check_run_at", run_at, run_at)
        results = txn.read("check_history").where(
            F.col("check_run_at") == utc_literal(run_at)
        )
        txn.replace_range(
            "alerts",
            results.where(F.col("status") == monitoring.FAIL),
            "check_run_at",
            run_at,
            run_at,
        )
    return monitoring.run_summary(results, run_at)


def _check_source_freshness(models: Models, run_at: datetime | None) -> DataFrame:
    models.open(*LOAD_TIME_COLUMNS)
    freshness_inputs = {
        name: (models.source(name), column)
        for name, column in LOAD_TIME_COLUMNS.items()
    }
    return monitoring.source_freshness(freshness_inputs, run_at)
