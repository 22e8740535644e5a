"""Tests for reconciliation rules against hand-calculated results."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from clickledger.plans import finance, warehouse
from clickledger.sources.store import Store
from tests.comparing import assert_same_rows
from tests.tables import booking, make_invoice, may_datetime, money, write_tables

DAY = date(2025, 5, 20)

# Firm ID -> (booked amount, invoiced amounts, expected variance, expected variance ratio, expected status).
CASES = {
    "split": (100, [60, 40], 0, 0.0, "matched"),
    "a penny": (100, [100.01], 0.01, 0.0001, "matched"),
    "a penny of little": (0.10, [0.11], 0.01, 0.1, "matched"),
    "zeros": (0, [0], 0, None, "matched"),
    "two percent": (100, [102], 2, 0.02, "within_tolerance"),
    "clawback": (-100, [-102], -2, 0.02, "within_tolerance"),
    "just over": (100, [102.01], 2.01, 0.0201, "mismatch"),
    "unbilled": (100, [], -100, -1.0, "mismatch"),
}


def on(day: int) -> date:
    return date(2025, 5, day)


def test_reconciliation_status_at_tolerance_boundaries(spark, tmp_path):
    write_tables(
        tmp_path,
        ledger=[booking(firm, DAY, case[0]) for firm, case in CASES.items()],
        invoices=[
            make_invoice("i", firm, DAY, amount)
            for firm, case in CASES.items()
            for amount in case[1]
        ]
        + [
            make_invoice("v", "unbilled", DAY, 100, status=status)
            for status in ("VOID", "Cancelled", None)
        ],
    )
    mart = warehouse.commission_reconciliation_mart(spark, tmp_path)
    assert_same_rows(
        mart.select(
            "firm_id", "variance", "variance_pct", "reconciliation_status"
        ).collect(),
        [(firm, money(case[2]), *case[3:]) for firm, case in CASES.items()],
    )


def test_unmatched_rows_are_retained_and_null_keys_never_match(spark, tmp_path):
    write_tables(
        tmp_path,
        ledger=[booking(None, DAY, 0.5)],
        invoices=[
            make_invoice("i1", None, DAY, 0.5),
            make_invoice("i2", "f1", "tbc", 1e7),
        ],
    )
    checks = warehouse.reconciliation_checks_mart(spark, tmp_path)
    assert_same_rows(
        checks.select("severity", "status", "observed_value", "details").collect(),
        [
            ("P1", "FAIL", 1.0, "Firm: , date: 2025-05-20, variance: -0.500"),
            ("P1", "FAIL", None, "Firm: , date: 2025-05-20, variance: 0.500"),
            ("P1", "FAIL", None, "Firm: f1, date: , variance: 10000000.000"),
        ],
    )


def test_unparseable_invoices_are_reported(spark, tmp_path):
    rows = [
        make_invoice("i1", "f1", "20/05/2025", 1),
        make_invoice("i2", "f1", DAY, float("nan")),
        make_invoice("i3", "f1", DAY, 1),
    ]
    warehouse.commission_reconciliation_mart(
        spark, write_tables(tmp_path, invoices=rows), tmp_path / "out"
    )
    snapshot = Store(spark, tmp_path / "out").snapshot()
    assert snapshot.reports["invoices"] == {"unreadable": 2}
    invalid_rows = (
        snapshot.read("unreadable_invoices")
        .select("invoice_id", "unreadable")
        .collect()
    )
    assert_same_rows(
        invalid_rows, [("i1", "invoice_date"), ("i2", "invoice_amount_gbp")]
    )


def test_reconciliation_detail_is_written_in_sorted_order(spark, messy, tmp_path):
    finance.reconciliation_report(spark, messy, tmp_path)
    (folder,) = Store(spark, tmp_path).snapshot().folders("reconciliation_detail")
    rows = [
        row
        for file in sorted(Path(folder).glob("*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    sort_keys = [
        (
            -(row["commission_date"] or date.min).toordinal(),
            row["firm_id"] is None,
            row["firm_id"] or "",
        )
        for row in rows
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_mismatch_incident_ends_only_on_reconciled_day(spark, tmp_path):
    write_tables(
        tmp_path,
        ledger=[booking("f1", on(day), 10) for day in (1, 2, 9, 10, 11)],
        invoices=[make_invoice("i1", "f1", on(10), 10)],
    )
    assert_same_rows(
        finance.mismatch_incidents(spark, tmp_path).collect(),
        [
            ("f1", on(1), on(9), 3, money(30), on(10)),
            ("f1", on(11), on(11), 1, money(10), None),
        ],
    )


def test_shifted_invoice_pairs_require_mutual_best_match(spark, tmp_path):
    write_tables(
        tmp_path,
        ledger=[booking("f1", on(day), 10) for day in (10, 14)],
        invoices=[
            make_invoice("between", "f1", on(12), 10.01),
            make_invoice("second choice", "f1", on(17), 10),
        ],
    )
    pairs = finance.shifted_invoice_pairs(spark, tmp_path).select(
        "commission_date", "invoice_id", "shift_days"
    )
    assert_same_rows(pairs.collect(), [(on(10), "between", 2)])


def test_invoice_is_shift_candidate_if_any_same_day_booking_mismatches(spark, tmp_path):
    bookings = {
        "all tolerated": [99, 101],
        "one low": [50, 100],
        "one high": [100, 150],
        "one blank": [100, None],
    }
    write_tables(
        tmp_path,
        ledger=[booking(firm, on(10), 100) for firm in bookings]
        + [
            booking(firm, on(11), amount)
            for firm, amounts in bookings.items()
            for amount in amounts
        ],
        invoices=[make_invoice("i1", firm, on(11), 100) for firm in bookings],
    )
    matched_firms = {
        row.firm_id for row in finance.shifted_invoice_pairs(spark, tmp_path).collect()
    }
    assert matched_firms == {"one low", "one high", "one blank"}


def test_superseded_invoices_cause_and_hide_mismatches(spark, tmp_path):
    first_version = {"updated_at": may_datetime(21)}
    write_tables(
        tmp_path,
        ledger=[
            booking(firm, DAY, 10)
            for firm in ("paid later", "voided later", "unchanged")
        ],
        invoices=[
            *(
                make_invoice(firm, firm, DAY, 10, status="open", **first_version)
                for firm in ("paid later", "voided later")
            ),
            make_invoice("paid later", "paid later", DAY, 10),
            make_invoice("voided later", "voided later", DAY, 10, status="void"),
            make_invoice("unchanged", "unchanged", DAY, 10),
        ],
    )
    effects = finance.superseded_invoice_effects(spark, tmp_path)
    assert_same_rows(
        effects.select(
            "firm_id", "status_on_all_versions", "status_on_current_only"
        ).collect(),
        [
            ("paid later", "mismatch", "matched"),
            ("voided later", "matched", "mismatch"),
        ],
    )
