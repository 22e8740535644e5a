"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

from datetime import date, datetime

import pytest

from clickledger.jobs import discover_jobs
from clickledger.sources.store import Store
from clickledger.streaming import finance, orders, touches
from tests.comparing import assert_same_rows
from tests.tables import add_file, booking, make_invoice, may_datetime, money

STREAMS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


def test_resume_fails_when_checkpoint_offsets_are_missing(spark, messy, tmp_path):
    with Store(spark, tmp_path).commit() as txn:
        txn.progress["batch_id"] = 7
    with pytest.raises(RuntimeError, match="offsets"):
        orders.stream_firm_day_commission(spark, messy, tmp_path)


def test_touches_without_event_time_are_quarantined_once(spark, tmp_path):
    invalid_touch = {"event_id": "e1"}
    valid_touch = {"event_id": "e2", "event_at": may_datetime(3)}
    for rows in (
        [invalid_touch, invalid_touch, valid_touch],
        [],
        [valid_touch, invalid_touch],
    ):
        add_file(tmp_path, "touches", rows)
        ingested_df = touches.stream_touch_ingest(spark, tmp_path, tmp_path / "out")
    assert [
        row.event_id
        for row in Store(spark, tmp_path / "out").read("quarantined_touches").collect()
    ] == ["e1"]
    assert ingested_df.count() == 1 and all(
        "event_date=2025-05-03" in file for file in ingested_df.inputFiles()
    )


def test_late_touch_merges_two_visits(spark, tmp_path):
    def ingest_and_get_visits(*event_times):
        add_file(
            tmp_path,
            "touches",
            [
                {"event_id": str(ts), "event_at": ts, "visitor_id": "v1"}
                for ts in event_times
            ],
        )
        return touches.stream_visitor_visits(spark, tmp_path, tmp_path / "out").select(
            "visit_start", "visit_end", "events"
        )

    assert ingest_and_get_visits(may_datetime(1, 10), may_datetime(1, 11)).count() == 2
    assert_same_rows(
        ingest_and_get_visits(may_datetime(1, 10, 30)).collect(),
        [(may_datetime(1, 10), may_datetime(1, 11), 3)],
    )


def test_client_clock_skew_does_not_make_other_events_late(spark, tmp_path):
    for event_id, event_at in (("fast", may_datetime(30)), ("honest", may_datetime(1))):
        add_file(
            tmp_path,
            "touches",
            [
                {
                    "event_id": event_id,
                    "event_at": event_at,
                    "loaded_at": may_datetime(1),
                }
            ],
        )
        windows_df = touches.stream_identifier_monitor(
            spark, tmp_path, tmp_path / "out"
        )
    assert windows_df.count() == 12


def test_monitor_counts_outlier_timestamps_and_late_files(spark, tmp_path):
    for ts in (
        datetime(1970, 1, 1),
        datetime(2999, 1, 1),
        may_datetime(20),
        may_datetime(1),
        may_datetime(20),
    ):
        add_file(
            tmp_path,
            "touches",
            [{"event_id": str(ts), "event_at": ts, "loaded_at": ts}],
        )
        windows_df = touches.stream_identifier_monitor(
            spark, tmp_path, tmp_path / "out"
        )
    assert [row.events for row in windows_df.collect()] == [1] * 24


def test_order_correction_removes_stale_firm_day_aggregate(spark, tmp_path):
    for firm_id, day in (("wrong", 1), ("right", 2)):
        version = {
            "id": "o1",
            "firm_id": firm_id,
            "created_at": may_datetime(day),
            "status": "active",
            "referral_bonus": money(5),
        }
        add_file(tmp_path, "checkouts", [version])
        totals_df = orders.stream_firm_day_commission(spark, tmp_path, tmp_path / "out")
    assert_same_rows(
        totals_df.collect(), [(date(2025, 5, 2), "right", 1, 1, money(0), money(5))]
    )


def test_late_touch_can_add_and_retract_attribution(spark, tmp_path):
    add_file(tmp_path, "web_sessions", [{"session_id": "s1"}])
    add_file(tmp_path, "checkouts", [{"id": "o1", "affiliate_session_id": "a1"}])
    matching_touch = {
        "event_id": "e1",
        "event_at": may_datetime(1),
        "web_session_id": "s1",
        "affiliate_session_id": "a1",
    }
    superseding_touch = {
        "event_id": "e2",
        "event_at": may_datetime(2),
        "web_session_id": "s1",
        "visitor_id": "v1",
    }
    attributed_session_ids = []
    for rows in ([], [matching_touch], [superseding_touch]):
        add_file(tmp_path, "touches", rows)
        attributed_session_ids += [
            row.web_session_id
            for row in orders.stream_conversion_attribution(
                spark, tmp_path, tmp_path / "out"
            ).collect()
        ]
    assert attributed_session_ids == [None, "s1", None]


def test_late_ledger_row_retracts_alert(spark, tmp_path):
    alert_counts = []
    for amounts_by_day in ({1: 100, 3: 150}, {2: 130}):
        add_file(
            tmp_path,
            "ledger",
            [
                booking("f1", date(2025, 5, day), amount)
                for day, amount in amounts_by_day.items()
            ],
        )
        alert_counts.append(
            finance.stream_commission_anomalies(
                spark, tmp_path, tmp_path / "out"
            ).count()
        )
    assert alert_counts == [1, 0]


def test_ledger_row_resolves_invoice_only_mismatch(spark, tmp_path):
    add_file(tmp_path, "invoices", [make_invoice("i1", "f1", "2025-05-01", 10)])
    statuses = []
    for rows in ([], [booking("f1", date(2025, 5, 1), 10)]):
        add_file(tmp_path, "ledger", rows)
        statuses += [
            row.reconciliation_status
            for row in finance.stream_reconciliation(
                spark, tmp_path, tmp_path / "out"
            ).collect()
        ]
    assert statuses == ["mismatch", "matched"]
