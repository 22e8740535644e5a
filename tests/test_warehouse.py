"""Tests for the views and tables produced by the warehouse-level jobs."""

from datetime import timedelta

from clickledger.operators.monitoring import RESULT_COLUMNS
from clickledger.plans import (
    anomalies,
    attribution,
    finance,
    loading,
    marketing,
    profiling,
    quality,
    views,
    warehouse,
)
from clickledger.plans.period import RUN_AT
from clickledger.sources.store import Store
from tests.comparing import assert_matches_definition, assert_same_rows
from tests.stopping import stopped_at


def test_restarted_build_publishes_all_views_marts_and_constraint_results(
    spark, messy, tmp_path
):
    spark = spark.newSession()
    store = Store(spark, tmp_path)
    with stopped_at(tmp_path, commit=1):
        warehouse.warehouse_build(spark, messy, tmp_path)
    assert store.snapshot().table_names() == []

    warehouse.warehouse_build(spark, messy, tmp_path, database="default")
    for view in warehouse.VIEWS:
        assert_matches_definition(spark.table(view), view, messy)
    for model in (*warehouse.VIEWS, *warehouse.MARTS):
        assert_matches_definition(
            spark.newSession().table(f"default.{model}"), model, messy
        )
    assert_matches_definition(
        store.read("constraint_results"), "constraint_suite", messy
    )
    assert store.read("constraint_results").count() == 34


def test_build_reads_loaded_tables_and_reports_read_only_marts(spark, messy, tmp_path):
    raw_dir = tmp_path / "raw"
    warehouse_dir = tmp_path / "built"
    loading.load_raw_sources(spark, messy, raw_dir)
    assert_matches_definition(
        warehouse.warehouse_build(spark, raw_dir, warehouse_dir),
        "warehouse_build",
        messy,
    )
    for report in (
        attribution.attributed_orders,
        marketing.campaign_performance_rollup,
        finance.reconciliation_detail,
        anomalies.commission_anomalies_latest,
    ):
        report_df = report(spark, warehouse_dir)
        assert report_df.inputFiles() and all(
            str(warehouse_dir) in file for file in report_df.inputFiles()
        )
        assert_matches_definition(report_df, report.__name__, messy)
    assert_matches_definition(
        attribution.attribution_gap_reasons(spark, warehouse_dir),
        "attribution_gap_reasons",
        messy,
    )


def test_loaded_exports_are_readable_as_sources(spark, messy, tmp_path):
    orders_df = loading.load_checkout_export(spark, messy, tmp_path)
    sessions_df = loading.load_session_export(spark, messy, tmp_path)
    assert views.staged_checkouts(spark, tmp_path).count() == orders_df.count() > 0
    assert (
        views.staged_sessions(spark, {"web_sessions": tmp_path}).count()
        == sessions_df.count()
        > 0
    )


def test_monitor_rerun_overwrites_only_its_own_results(spark, messy, empty, tmp_path):
    previous_run_at = RUN_AT - timedelta(days=1, microseconds=500)
    quality.quality_monitor_run(spark, empty, tmp_path, previous_run_at)
    quality.quality_monitor_run(spark, empty, tmp_path)
    summary_df = quality.quality_monitor_run(spark, messy, tmp_path)
    assert_matches_definition(summary_df, "quality_monitor_run", messy)

    history_df, alerts_df = map(
        Store(spark, tmp_path).read, ("check_history", "alerts")
    )
    assert tuple(history_df.columns) == RESULT_COLUMNS
    counts_per_run = history_df.groupBy("check_run_at").count().collect()
    assert_same_rows(
        counts_per_run,
        [
            (previous_run_at, 7),
            (RUN_AT, sum(row.results for row in summary_df.collect())),
        ],
    )
    assert_same_rows(alerts_df.collect(), history_df.where("status = 'FAIL'").collect())


def test_gap_investigation_stores_all_findings(spark, messy, tmp_path):
    counts_df = profiling.gap_investigation(
        spark, messy, tmp_path, expected={"order_rows": 304, "session_rows": 1}
    )
    passed_by_metric = {row.metric: row.passed for row in counts_df.collect()}
    assert (
        passed_by_metric.pop("order_rows"),
        passed_by_metric.pop("session_rows"),
        set(passed_by_metric.values()),
    ) == (True, False, {None})

    snapshot = Store(spark, tmp_path).snapshot()
    finding_tables = set(snapshot.table_names()) - {"integrity_counts"}
    assert len(finding_tables) == 10
    for table_name in finding_tables:
        assert_matches_definition(snapshot.read(table_name), table_name, messy)
