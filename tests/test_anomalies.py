"""Tests for anomaly detection rules against hand-computed results."""

from datetime import date, timedelta

from clickledger.functions.times import utc_now
from clickledger.plans import anomalies
from tests.comparing import assert_same_rows, get_physical_plan
from tests.tables import booking, write_tables

LAST_DAY = date(2025, 6, 1)

# Maps each firm ID to its amounts in date order and the last row's expected mean, change, flag and impact.
CASES = {
    "first row": ([100], None, None, "normal", None),
    "on the threshold": ([100, 140], 100.0, 0.4, "normal", 40.0),
    "on the threshold, awkward in binary": (
        [0.1, 0.2, 0.21],
        0.15,
        0.4,
        "normal",
        0.06,
    ),
    "over the threshold": ([100, 141], 100.0, 0.41, "anomaly", 41.0),
    "zero baseline": ([0, 50], 0.0, None, "normal", 50.0),
    "negative baseline": ([-100, -10], -100.0, -0.9, "anomaly", 90.0),
    "blank between": ([100, None, 200], 100.0, 1.0, "anomaly", 100.0),
    "spike forgotten": ([1000] + [100] * 8, 100.0, 0.0, "normal", 0.0),
}


def series(
    firm: str, amounts: list, end_date: date = LAST_DAY, step: int = 1
) -> list[dict]:
    return [
        booking(firm, end_date - timedelta(days=lag * step), amount)
        for lag, amount in enumerate(amounts[::-1])
    ]


def test_commission_scores_match_expected_values(spark, tmp_path):
    write_tables(
        tmp_path,
        ledger=[row for firm, case in CASES.items() for row in series(firm, case[0])],
    )
    scores = anomalies.commission_scores(spark, tmp_path).where(
        f"commission_date = '{LAST_DAY}'"
    )
    assert_same_rows(
        scores.drop("commission_date", "firm_name", "commission_today").collect(),
        [(firm, *case[1:]) for firm, case in CASES.items()],
    )


def test_only_latest_report_has_unbounded_lookback(spark, tmp_path):
    write_tables(tmp_path, ledger=series("sparse", [100, 200], step=60))
    assert anomalies.commission_anomalies_latest(spark, tmp_path).count() == 1
    assert anomalies.commission_anomalies_as_of(spark, tmp_path).count() == 0


def test_as_of_report_pushes_down_date_filter(spark, messy, settings):
    with settings({"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(anomalies.commission_anomalies_as_of(spark, messy))
    assert "GreaterThanOrEqual(commission_date,2025-04-25)" in plan


def test_as_of_none_uses_current_date(spark, tmp_path):
    today = utc_now().date()
    write_tables(
        tmp_path,
        ledger=series("new", [1, 2], today)
        + series("old", [1, 2], today - timedelta(days=33)),
    )
    report = anomalies.commission_anomalies_as_of(spark, tmp_path, as_of=None)
    assert [row.firm_id for row in report.collect()] == ["new"]


def test_report_is_sorted_by_impact_descending(spark, messy):
    impacts = [
        row.revenue_impact
        for row in anomalies.commission_anomalies_latest(spark, messy).collect()
    ]
    assert len(impacts) > 10 and impacts == sorted(impacts, reverse=True)


def test_inactive_firm_is_flagged_for_seven_days(spark, tmp_path):
    last_active = LAST_DAY - timedelta(days=20)
    write_tables(
        tmp_path,
        ledger=series("silent", [70] * 7, last_active) + series("steady", [5] * 9),
    )
    flagged = anomalies.calendar_anomalies(spark, tmp_path).select(
        "commission_date", "has_ledger_row", "revenue_impact"
    )
    assert_same_rows(
        flagged.collect(),
        [
            (last_active + timedelta(days=day), False, 80.0 - 10 * day)
            for day in range(1, 8)
        ],
    )


def test_weekday_median_is_robust_to_past_outlier(spark, tmp_path):
    write_tables(tmp_path, ledger=series("f1", [100, 102, 98, 100, 900, 101], step=7))
    flagged = anomalies.weekday_robust_anomalies(spark, tmp_path).select(
        "commission_date", "baseline", "deviation", "score"
    )
    assert_same_rows(
        flagged.collect(), [(LAST_DAY - timedelta(days=7), 100.0, 1.0, 800.0)]
    )
