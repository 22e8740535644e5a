"""Tests that compare sketch estimates with exact results on dirty data and on inputs exceeding sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from clickledger.operators import sketches
from clickledger.plans import finance, marketing, profiling
from tests.comparing import assert_same_rows, run_sql_definition
from tests.tables import money, read_rows, write_tables


@pytest.fixture(params=["sample", "messy", "empty"])
def folder(request, sample_data):
    return (
        sample_data / "sf0.01"
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def test_campaign_reach(spark, folder):
    visitors = defaultdict(lambda: defaultdict(list))
    for row in run_sql_definition("current_sessions", folder):
        if row["session_date"]:
            visitors[row["channel"], row["utm_campaign"]][row["session_date"]].append(
                row["visitor_id"]
            )
    estimates = marketing.approx_campaign_reach(spark, folder).collect()
    assert len(estimates) == sum(map(len, visitors.values()))
    for row in estimates:
        ids_by_day = visitors[row.channel, row.utm_campaign]
        trailing_ids = {
            visitor
            for day, ids in ids_by_day.items()
            if 0 <= (row.session_date - day).days < 30
            for visitor in ids
        }
        assert row.sessions == len(ids_by_day[row.session_date])
        assert row.daily_visitors == pytest.approx(
            len(set(ids_by_day[row.session_date]) - {None}), rel=0.05
        )
        assert row.trailing_visitors == pytest.approx(
            len(trailing_ids - {None}), rel=0.05
        )


def test_identifier_overlap(spark, folder):
    def get_distinct_values(qualified_column: str) -> set:
        table, column = qualified_column.split(".")
        return {row[column] for row in tables[table]} - {None}

    tables = {name: read_rows(folder, name) for name in profiling.JOINABLE_IDENTIFIERS}
    pairs = profiling.approx_identifier_overlap(spark, folder).collect()
    assert (
        len(
            {
                (row.left_column, row.right_column)
                for row in pairs
                if row.left_column < row.right_column
            }
        )
        == 33
    )
    for row in pairs:
        left = get_distinct_values(row.left_column)
        right = get_distinct_values(row.right_column)
        assert (row.left_distinct, row.right_distinct) == pytest.approx(
            (len(left), len(right)), rel=0.03
        )
        assert row.shared_distinct == pytest.approx(
            len(left & right), abs=0.03 * len(left | right)
        )


def test_commission_quantiles(spark, folder):
    amounts = defaultdict(list)
    for row in run_sql_definition("latest_conversions", folder):
        if row["referral_bonus"] is not None:
            amounts["firm", row["firm_id"]].append(row["referral_bonus"])
            amounts["total", None].append(row["referral_bonus"])
    estimates = finance.approx_commission_quantiles(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*group, len(values)) for group, values in amounts.items()],
    )
    for row in estimates:
        ranked = sorted(amounts[row.level, row.firm_id])
        tolerance = 0.005 * row.orders + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in ranked
            assert (
                bisect_left(ranked, value) + 1 - tolerance
                <= quantile * row.orders
                <= bisect_right(ranked, value) + tolerance
            )


def test_heavy_hitter_identifiers(spark, folder):
    rows = read_rows(folder, "touches")
    counts = Counter(
        (column, row[column])
        for row in rows
        for column in profiling.JOINABLE_IDENTIFIERS["touches"]
    )
    heavy_hitters = [
        (*key, count, len(rows))
        for key, count in counts.items()
        if key[1] is not None and 500 * count >= len(rows)
    ]
    assert_same_rows(
        profiling.approx_heavy_identifiers(spark, folder).collect(), heavy_hitters
    )


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark, tmp_path):
    large_amount = money("999999999999999.997")
    write_tables(tmp_path, checkouts=[{"id": "o1", "referral_bonus": large_amount}])
    assert {
        row.p99
        for row in finance.approx_commission_quantiles(spark, tmp_path).collect()
    } == {large_amount}


def test_sketches_stay_within_error_bounds_on_large_inputs(spark):
    size = 600_000
    df = spark.range(size, numPartitions=8)
    id_col = F.col("id")

    overlap = sketches.estimate_column_overlaps(
        {"one": df, "other": df.select((id_col + size // 2).alias("id"))}
    ).first()
    assert overlap[2:] == pytest.approx((size, size, size / 2), rel=0.03)

    orders = df.select(
        F.lit("f1").alias("firm_id"),
        id_col.cast("decimal(18,3)").alias("referral_bonus"),
    )
    for row in sketches.estimate_commission_quantiles(orders).collect():
        assert [float(value) / size for value in row[3:]] == pytest.approx(
            [0.5, 0.9, 0.99], abs=0.005
        )

    day = F.date_add(F.lit(date(2025, 5, 1)), (id_col % 3).cast("int"))
    sessions = df.select(F.lit("google"), F.lit("spring"), day, F.floor(id_col / 2))
    reach = sketches.estimate_campaign_reach(
        sessions.toDF("channel", "utm_campaign", "session_date", "visitor_id")
    )
    assert max(reach.collect())[3:] == pytest.approx(
        (size / 3, size / 3, size / 2), rel=0.05
    )


def test_finds_heavy_hitter_at_threshold_in_high_cardinality_column(spark):
    value = "CASE id % 500 WHEN 0 THEN 'heavy' WHEN 1 THEN if(id > 1, 'one short', NULL) ELSE string(id) END AS value"
    df = spark.range(500_000, numPartitions=4).selectExpr(value)
    assert_same_rows(
        sketches.find_heavy_hitters(df, ["value"]).collect(),
        [("value", "heavy", 1000, 500_000)],
    )
