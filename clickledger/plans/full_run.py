"""End-to-end pipeline: load the sources and exports, build the warehouse and generate reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.numbers import coalesce_zero
from clickledger.functions.times import utc_now
from clickledger.operators import anomalies, attribution_audit, reconciliation
from clickledger.operators.frames import explode_records, union_by_name
from clickledger.operators.profiling import profile_table_sizes
from clickledger.plans.loading import RAW_SOURCES, load_with_exports
from clickledger.plans.models import ATTRIBUTION_MART, DAILY_MART, RECONCILIATION_MART
from clickledger.plans.period import EXPORTS_LOADED_AT
from clickledger.plans.warehouse import warehouse_build
from clickledger.sources.readers import Inputs
from clickledger.sources.scratch import temporary_steps
from clickledger.sources.store import Snapshot, Store

_ANOMALIES_TABLE = "commission_anomalies_latest"


def run_full_pipeline(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_at: datetime | None = EXPORTS_LOADED_AT,
    exports: Inputs | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the sources and both exports, build the warehouse from them, and generate reports from its marts.

    Exports are read from `exports`, which defaults to `inputs`. Each of the three steps is one commit to `output`
    and reads only the previous step's tables, so an interrupted run leaves no partial tables and a rerun does
    not duplicate the exports. Afterwards, `warehouse.open_warehouse` exposes the models by name in any session,
    and any report can run standalone with `output` as its `inputs`.

    Returns row counts per `section` and `label`, plus total amounts for the report sections.
    """
    store = Store(spark, output)
    run_at = run_at or utc_now()
    load_with_exports(store, inputs, exports or inputs, run_at)
    warehouse_build(spark, store.root.uri, store.root.uri, run_at, database)
    with temporary_steps(), store.commit() as txn:
        txn.replace_all(_build_reports(txn))
        return txn.replace("run_summary", _build_run_summary(txn))


def _build_reports(marts: Snapshot) -> dict[str, DataFrame]:
    orders = marts.read(ATTRIBUTION_MART)
    reconciled = marts.read(RECONCILIATION_MART)
    top_anomalies, all_anomalies = anomalies.top_and_all_anomalies(
        marts.read(DAILY_MART)
    )
    return {
        "attribution_report": attribution_audit.attribution_counts(orders),
        "attributed_orders": attribution_audit.attributed_orders(orders),
        "reconciliation_report": reconciliation.count_by_status(reconciled),
        "reconciliation_detail": reconciliation.sort_newest_first(reconciled),
        "top_anomalies_report": top_anomalies,
        _ANOMALIES_TABLE: all_anomalies,
    }


def _build_run_summary(snapshot: Snapshot) -> DataFrame:
    def format_counts(section: str, counts: DataFrame, label_column: str) -> DataFrame:
        return counts.select(
            F.lit(section).alias("section"),
            F.col(label_column).alias("label"),
            "row_count",
        )

    def summarize_table(
        table: str, amount_column: str, *group_columns: str
    ) -> DataFrame:
        sections = explode_records(
            {"section": column, "label": F.col(column)} for column in group_columns
        )
        totals = F.count("*").alias("row_count"), coalesce_zero(
            F.sum(amount_column)
        ).cast("decimal(38,3)").alias("amount")
        return (
            snapshot.read(table)
            .select(sections, amount_column)
            .groupBy("section", "label")
            .agg(*totals)
        )

    outcomes = F.count_if("passed").alias("passed"), F.count_if(~F.col("passed")).alias(
        "failed"
    )
    test_counts = (
        snapshot.read("constraint_results")
        .agg(*outcomes)
        .unpivot([], None, "outcome", "row_count")
    )
    return union_by_name(
        format_counts(
            "raw",
            profile_table_sizes({name: snapshot.read(name) for name in RAW_SOURCES}),
            "source",
        ),
        format_counts("model", snapshot.read("model_sizes"), "source"),
        format_counts("tests", test_counts, "outcome"),
        summarize_table(
            ATTRIBUTION_MART,
            "commission_gbp",
            "attribution_status",
            "attribution_method",
        ),
        summarize_table(RECONCILIATION_MART, "variance", "reconciliation_status"),
        summarize_table(_ANOMALIES_TABLE, "commission_today", "anomaly_flag"),
    )
