"""Tests for data profiling and gap analysis against hand-calculated results."""

from datetime import date

from clickledger.plans import profiling
from tests.comparing import assert_same_rows
from tests.tables import may_datetime, money, write_tables


def test_outage_requires_large_and_significant_rise_in_missing_rate(spark, tmp_path):
    missing_and_total_by_day = {
        1: (10, 100),
        2: (12, 100),
        3: (1, 2),
        4: (60, 100),
        25: (90, 100),
    }
    checkouts = [
        {
            "id": "o1",
            "created_at": may_datetime(day),
            "click_id": None if i < missing else "c1",
        }
        for day, (missing, total) in missing_and_total_by_day.items()
        for i in range(total)
    ]
    outages = profiling.identifier_outages(
        spark, write_tables(tmp_path, checkouts=checkouts)
    ).where("is_outage")
    flagged = outages.select(
        "day", "column_name", "missing_rate", "usual_rate"
    ).collect()
    assert_same_rows(flagged, [(date(2025, 5, 4), "click_id", 0.6, 23 / 202)])


def test_cramers_v_is_one_for_perfect_predictor_and_zero_for_independent_column(
    spark, tmp_path
):
    checkouts = [
        {
            "id": "o1",
            "affiliate_session_id": identifier,
            "click_id": identifier,
            "first_order": is_first,
            "status": "x",
        }
        for identifier in (None, "", "a1")
        for is_first in (True, False)
    ]
    results = profiling.gap_association_tests(
        spark, write_tables(tmp_path, checkouts=checkouts)
    ).collect()
    cramers_v = {row.dimension: row.cramers_v for row in results}
    assert (
        cramers_v["missing_click_id"],
        cramers_v["first_order"],
        cramers_v["status"],
    ) == (1, 0, None)


def test_gap_orders_are_sorted_by_date_then_descending_commission(spark, tmp_path):
    expected = [
        (may_datetime(1), 9),
        (may_datetime(1), 2),
        (may_datetime(1), None),
        (may_datetime(2), 50),
        (None, 70),
    ]
    checkouts = [
        {"id": str(i), "created_at": ts, "referral_bonus": money(bonus)}
        for i, (ts, bonus) in enumerate(expected[::-1])
    ]
    rows = profiling.gap_orders(
        spark, write_tables(tmp_path, checkouts=checkouts)
    ).collect()
    assert [row.order_id for row in rows] == list("43210")
