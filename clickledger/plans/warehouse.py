"""Jobs that build the four marts, individually or as part of a full warehouse build."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.concurrency import run_in_parallel
from clickledger.operators import attribution, monitoring, reconciliation
from clickledger.operators.constraints import run_constraints
from clickledger.operators.frames import union_by_name
from clickledger.operators.profiling import profile_table_sizes
from clickledger.plans.loading import RAW_SOURCES
from clickledger.plans.models import (
    ATTRIBUTION_MART,
    CHECKS_MART,
    CONSTRAINTS,
    CREDITED_ORDERS,
    DAILY_MART,
    MARTS,
    RECONCILIATION_MART,
    Models,
    report_constraints,
)
from clickledger.plans.period import RUN_AT
from clickledger.plans.views import report_malformed_invoices
from clickledger.sources.catalog import register_catalog_views, register_temp_views
from clickledger.sources.readers import (
    BUILT_FROM,
    Inputs,
    SourceError,
    get_persistent_locations,
    get_latest_snapshot,
)
from clickledger.sources.scratch import temporary_steps
from clickledger.sources.store import Store

VIEWS = (
    "staged_checkouts",
    "staged_sessions",
    "staged_touches",
    "staged_ledger",
    "staged_invoices",
    "latest_conversions",
    "session_channels",
    "identity_bridge",
    "conversion_matches",
    "commission_reconciliation",
)


def conversion_attribution_mart(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Attribute each order and its commission to a web session, channel, campaign and ad."""
    return _write_mart(
        Store(spark, output),
        ATTRIBUTION_MART,
        Models(spark, inputs, rebuild=True).conversion_fact,
    )


def commission_daily_mart(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish every row of the finance ledger as the base table for reconciliation and alerts."""
    return _write_mart(
        Store(spark, output),
        DAILY_MART,
        Models(spark, inputs, rebuild=True).staged_ledger,
    )


def commission_reconciliation_mart(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Reconcile the ledger with the invoices per firm and day, keeping unmatched rows from both sides."""
    models = Models(spark, inputs, rebuild=True)
    reconciled = models.commission_reconciliation
    with Store(spark, output).commit() as txn:
        mart, _ = run_in_parallel(
            spark,
            lambda: txn.replace(RECONCILIATION_MART, reconciled),
            lambda: report_malformed_invoices(txn, models),
        )
    return mart


def reconciliation_checks_mart(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_at: datetime | None = RUN_AT,
) -> DataFrame:
    """Write each reconciled row as a monitoring result with a severity."""
    reconciled = Models(spark, inputs, rebuild=True).commission_reconciliation
    return _write_mart(
        Store(spark, output),
        CHECKS_MART,
        monitoring.invoice_reconciliation(reconciled, run_at),
    )


def constraint_suite(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run all 34 declared constraints against models derived from the sources, without publishing any tables."""
    models = Models(spark, inputs, rebuild=True)
    models.open(*RAW_SOURCES)
    models.settle_bridge()
    marts = {
        ATTRIBUTION_MART: models.conversion_fact,
        DAILY_MART: models.staged_ledger,
        CHECKS_MART: monitoring.invoice_reconciliation(
            models.commission_reconciliation
        ),
    }
    return run_constraints(_get_views(models) | marts, CONSTRAINTS)


def warehouse_build(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_at: datetime | None = RUN_AT,
    database: str | None = None,
) -> DataFrame:
    """Publish the ten views, rebuild the four marts and check their constraints; return one row per model.

    The marts and `constraint_results` are committed atomically, so readers never see a partial build.
    Constraint failures are reported but do not block the commit. All models can then be queried by name
    in this session, or in another after calling `open_warehouse`. If `database` is set, they are also
    registered in the catalog, which requires materializing the views. Report jobs read the stored marts
    when given `output` as their `inputs`.
    """
    models = Models(spark, inputs, rebuild=True)
    views = _get_views(models)

    with temporary_steps(), Store(spark, output).commit() as txn:

        def build_attribution_mart() -> None:
            models.settle_bridge()
            credited_orders = txn.replace(CREDITED_ORDERS, models.credited_orders)
            txn.replace(
                ATTRIBUTION_MART,
                attribution.conversion_fact(credited_orders, models.firms),
            )

        def build_finance_marts() -> None:
            ledger = txn.replace(DAILY_MART, models.staged_ledger)
            reconciled = txn.replace(
                RECONCILIATION_MART,
                reconciliation.reconcile(ledger, models.billed_amounts),
            )
            txn.replace(
                CHECKS_MART, monitoring.invoice_reconciliation(reconciled, run_at)
            )

        run_in_parallel(
            spark,
            build_attribution_mart,
            build_finance_marts,
            lambda: report_malformed_invoices(txn, models),
        )
        # Two views have the same rows as the marts just written; validate those to avoid recomputing the joins.
        tables = _get_views(models) | {name: txn.read(name) for name in MARTS}
        tables["conversion_matches"] = tables[ATTRIBUTION_MART].drop("firm_name")
        tables["commission_reconciliation"] = tables[RECONCILIATION_MART]
        results, sizes = run_constraints(tables, CONSTRAINTS), profile_table_sizes(
            tables
        ).drop("column_count")
        results, sizes = txn.replace_all(
            {"constraint_results": results, "model_sizes": sizes}
        ).values()
        if database:
            txn.replace_all(
                {name: tables[name] for name in VIEWS}
                | {"identity_bridge": views["identity_bridge"]}
            )
        if str(inputs) != str(output):
            txn.progress[BUILT_FROM] = get_persistent_locations(inputs)

    register_temp_views(views | {name: tables[name] for name in MARTS})
    if database:
        register_catalog_views(txn, (*VIEWS, *MARTS), database)
    return _build_model_summary(sizes, results)


def open_warehouse(spark: SparkSession, location: str) -> None:
    """Register an existing warehouse's ten views and four marts as temporary views, without computing them.

    The marts are read as stored, and the views are defined over the stored tables or the build's sources.
    """
    snapshot = get_latest_snapshot(spark, location)
    if not (snapshot and all(map(snapshot.has, MARTS))):
        raise SourceError(f"No warehouse has been built at {location}")
    register_temp_views(
        _get_views(Models(spark, location))
        | {name: snapshot.read(name) for name in MARTS}
    )


def _build_model_summary(sizes: DataFrame, results: DataFrame) -> DataFrame:
    return (
        union_by_name(sizes.withColumnRenamed("source", "model"), results)
        .groupBy(
            "model",
            F.when(F.col("model").isin(*MARTS), "table")
            .otherwise("view")
            .alias("kind"),
        )
        .agg(
            F.max("row_count").alias("row_count"),
            F.count("passed").cast("int").alias("tests"),
            F.count_if(~F.col("passed")).cast("int").alias("failed_tests"),
        )
    )


def _get_views(models: Models) -> dict[str, DataFrame]:
    models.open(*RAW_SOURCES)
    return {name: getattr(models, name) for name in VIEWS}


def _write_mart(store: Store, name: str, df: DataFrame) -> DataFrame:
    with store.commit() as txn:
        mart = txn.replace(name, df)
        report_constraints(txn, {name: mart})
    return mart
