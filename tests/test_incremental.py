"""Incremental jobs survive stops and replays, and leave alone what they need not change."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clickledger.functions.times import utc_now
from clickledger.maintenance.attribution import ATTRIBUTION
from clickledger.operators.attribution import FACT_COLUMNS
from clickledger.plans import incremental
from clickledger.sources.readers import read_source
from clickledger.sources.store import Store
from tests.comparing import assert_matches_definition, assert_same_rows
from tests.stopping import stopped_at
from tests.tables import add_file, make_invoice, may_datetime, write_tables


@pytest.mark.parametrize(
    "job",
    [
        incremental.incremental_attribution_refresh,
        incremental.merge_invoice_updates,
        incremental.backfill_commission_dates,
    ],
)
def test_a_restart_completes_the_job_and_a_replay_changes_nothing(
    spark, messy, tmp_path, job
):
    with stopped_at(tmp_path, commit=2):
        job(spark, messy, tmp_path)
    for _ in range(2):
        assert_matches_definition(job(spark, messy, tmp_path), job.__name__, messy)


def test_a_merge_is_all_or_nothing_and_can_be_repeated(spark, messy, tmp_path):
    store = Store(spark, tmp_path)
    with stopped_at(tmp_path, commit=2):
        incremental.merge_checkout_export(spark, messy, tmp_path)
    assert_matches_definition(store.read("conversions"), "latest_conversions", messy)

    merged, again = (
        incremental.merge_checkout_export(spark, messy, tmp_path) for _ in range(2)
    )
    assert_matches_definition(merged, "merge_checkout_export", messy)
    assert_same_rows(again.drop("outcome").collect(), merged.drop("outcome").collect())
    assert store.read("rejected_checkouts").where("reason != ''").count() > 0


def test_a_backfill_keeps_the_files_of_other_dates(spark, messy, tmp_path):
    def outside_the_range(table) -> set[str]:
        return {
            file
            for file in table.inputFiles()
            if not "2025-05-12" <= file.split("commission_date=")[1] < "2025-06"
        }

    mart = incremental.backfill_commission_dates(spark, messy, tmp_path)
    first_load = Store(spark, tmp_path).snapshot(1).read("commission_daily_mart")
    assert outside_the_range(mart) == outside_the_range(first_load) != set()


def test_a_refresh_rewrites_only_the_affected_orders(spark, tmp_path):
    early = {"loaded_at": may_datetime(1)}
    late = {"loaded_at": may_datetime(20)}
    names = ("untouched", "late session", "late touch", "evicted")
    write_tables(
        tmp_path,
        checkouts=[{"id": name, "affiliate_session_id": name} | early for name in names]
        + [{"id": "new"} | late],
        touches=[
            *(
                {
                    "event_id": f"1 {name}",
                    "affiliate_session_id": name,
                    "web_session_id": name,
                }
                | early
                for name in names
            ),
            {
                "event_id": "2",
                "affiliate_session_id": "late touch",
                "web_session_id": "elsewhere",
            }
            | late,
            {"event_id": "3", "visitor_id": "v1", "web_session_id": "evicted"} | late,
        ],
        web_sessions=[
            {"session_id": name} | (late if name == "late session" else early)
            for name in (*names, "elsewhere")
        ],
    )
    result = incremental.incremental_attribution_refresh(
        spark, tmp_path, tmp_path / "out", [date(2025, 5, 10)]
    )
    assert_same_rows(
        result.select("order_id", "web_session_id", "outcome").collect(),
        [
            ("untouched", "untouched", "same"),
            ("late session", "late session", "restated"),
            ("late touch", "elsewhere", "restated"),
            ("evicted", None, "restated"),
            ("new", None, "new"),
        ],
    )
    last_write = spark.read.parquet(
        Store(spark, tmp_path / "out").snapshot().folders(ATTRIBUTION)[-1]
    )
    assert sorted(row.order_id for row in last_write.collect()) == [
        "evicted",
        "late session",
        "late touch",
        "new",
    ]


@pytest.mark.parametrize(
    "runs",
    [[[2], [1], [0]], [[0, 2], [0, 1, 2]]],
    ids=["newest first", "one held back"],
)
@pytest.mark.parametrize(
    "job",
    [incremental.merge_invoice_updates, incremental.incremental_attribution_refresh],
)
def test_deliveries_may_come_in_any_order(spark, messy, tmp_path, job, runs):
    def only(name: str, deliveries: list[int]):
        clock = "updated_at" if name == "invoices" else "loaded_at"
        delivery = F.expr(
            f"int({clock} >= '2025-05-01') + int({clock} >= '2025-05-16')"
        )
        return read_source(spark, messy, name).where(delivery.isin(deliveries))

    for deliveries in runs:
        inputs = {
            name: only(name, deliveries)
            for name in ("invoices", "checkouts", "touches", "web_sessions")
        }
        inputs["firms"] = messy / "firms.parquet"
        if deliveries == runs[-1]:
            with stopped_at(
                tmp_path, commit=Store(spark, tmp_path).snapshot().commit + 1
            ):
                job(spark, inputs, tmp_path)
        result = job(spark, inputs, tmp_path)
    if job is incremental.merge_invoice_updates:
        assert_matches_definition(result, job.__name__, messy)
    else:
        assert_matches_definition(
            Store(spark, tmp_path).read(ATTRIBUTION).select(*FACT_COLUMNS),
            ATTRIBUTION,
            messy,
        )


def test_a_later_run_picks_up_what_the_feed_has_gained(spark, tmp_path):
    write_tables(
        tmp_path,
        invoices=[make_invoice("i1", "f1", None, 1, updated_at=may_datetime(2))],
    )
    incremental.merge_invoice_updates(spark, tmp_path, tmp_path / "out")
    gained = [
        make_invoice("i1", "f1", None, 2, updated_at=may_datetime(3)),
        make_invoice("same moment", "f1", None, 3, updated_at=may_datetime(2)),
    ]
    add_file(
        tmp_path,
        "invoices",
        [
            *gained,
            make_invoice("long ago", "f1", None, 4, updated_at=datetime(2025, 2, 1)),
        ],
    )
    assert_matches_definition(
        incremental.merge_invoice_updates(spark, tmp_path, tmp_path / "out"),
        "merge_invoice_updates",
        tmp_path,
    )
    commits = Store(spark, tmp_path / "out").snapshot().commit
    incremental.merge_invoice_updates(spark, tmp_path, tmp_path / "out")
    assert Store(spark, tmp_path / "out").snapshot().commit == commits


def test_a_row_from_the_future_hides_no_later_ones(spark, tmp_path):
    for number, updated_at in (
        ("misdated", datetime(2999, 1, 1)),
        ("next", utc_now() + timedelta(days=1)),
    ):
        add_file(
            tmp_path,
            "invoices",
            [make_invoice(number, "f1", None, 1, updated_at=updated_at)],
        )
        current = incremental.merge_invoice_updates(
            spark, tmp_path, tmp_path / "out", cutoffs=[]
        )
    assert current.count() == 2
