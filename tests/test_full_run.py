"""End-to-end tests for the load, build and report pipeline."""

import pytest

from clickledger.plans import attribution, finance, tracking
from clickledger.plans.full_run import run_full_pipeline
from clickledger.plans.loading import RAW_SOURCES
from clickledger.plans.warehouse import MARTS, VIEWS, open_warehouse
from clickledger.sources.readers import SourceError
from clickledger.sources.store import Store
from tests import brute_force
from tests.comparing import assert_matches_definition, assert_same_rows
from tests.stopping import stopped_at
from tests.tables import write_tables


def test_restarted_run_loads_exports_once_and_persists_across_sessions(
    spark, messy, tmp_path
):
    spark, store = spark.newSession(), Store(spark, tmp_path)
    with stopped_at(tmp_path, commit=2):
        run_full_pipeline(spark, messy, tmp_path)
    assert set(store.snapshot().table_names()) == {
        *RAW_SOURCES,
        "rejected_checkouts",
        "rejected_web_sessions",
    }
    with pytest.raises(SourceError, match="No warehouse"):
        open_warehouse(spark, tmp_path)

    summary = run_full_pipeline(spark, messy, tmp_path).collect()
    assert_same_rows(summary, brute_force.load_build_report(messy))
    for report in (
        "reconciliation_report",
        "reconciliation_detail",
        "top_anomalies_report",
    ):
        assert_matches_definition(store.read(report), report, messy)

    new_session = spark.newSession()
    open_warehouse(new_session, tmp_path)
    row_counts = {name: new_session.table(name).count() for name in (*VIEWS, *MARTS)}
    assert row_counts == {
        row.label: row.row_count for row in summary if row.section == "model"
    }
    for report in (attribution.attributed_orders, finance.reconciliation_detail):
        report_df = report(new_session, tmp_path)
        assert report_df.inputFiles() and all(
            "_mart/" in file for file in report_df.inputFiles()
        )
        assert_same_rows(report_df.collect(), store.read(report.__name__).collect())
    assert_matches_definition(
        tracking.click_loss_trace(new_session, tmp_path), "click_loss_trace", messy
    )

    with pytest.raises(SourceError, match="lies in the output"):
        run_full_pipeline(new_session, f"file:{tmp_path}/", tmp_path)
    assert store.snapshot().commit == 4


def test_loads_exports_from_separate_path_and_records_rejected_rows(
    spark, empty, tmp_path
):
    rows = [
        {"row_id": 1, "order_id": "o", "referral_bonus_gbp": "2.5"},
        {"row_id": 2, "referral_bonus_gbp": "£1"},
    ]
    exports = write_tables(tmp_path / "exports", checkout_export=rows)
    output = tmp_path / "output"
    summary = run_full_pipeline(
        spark.newSession(), empty, output, exports=exports
    ).where("amount IS NOT NULL")
    assert_same_rows(
        summary.selectExpr("section", "label", "row_count", "double(amount)").collect(),
        [
            ("attribution_status", "unattributed", 1, 2.5),
            ("attribution_method", None, 1, 2.5),
        ],
    )
    rejected = (
        Store(spark, output).read("rejected_checkouts").select("row_id", "reason")
    )
    assert_same_rows(
        rejected.collect(), [(2, "missing order_id; unreadable referral_bonus_gbp")]
    )
