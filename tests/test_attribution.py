"""Tests for attribution rules against hand-computed results."""

from datetime import timedelta

import pytest

from clickledger.plans import attribution, warehouse
from clickledger.sources.store import Store
from tests.tables import may_datetime, money, write_tables

NOON = may_datetime(20, 12)


def order(order_id, click_id=None, affiliate_session=None, **overrides):
    row = {
        "id": order_id,
        "created_at": NOON,
        "click_id": click_id,
        "affiliate_session_id": affiliate_session,
    }
    return (
        row
        | {"firm_id": "f1", "status": "active", "referral_bonus": money(10)}
        | overrides
    )


def touch(
    event_id,
    event_at,
    click_id=None,
    affiliate_session=None,
    web_session=None,
    visitor_id=None,
):
    ids = {
        "affiliate_click_id": click_id,
        "affiliate_session_id": affiliate_session,
        "web_session_id": web_session,
    }
    return {
        "event_id": event_id,
        "event_at": event_at,
        "visitor_id": visitor_id,
        "utm_campaign": "from the touch",
    } | ids


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    lookback_start = NOON - timedelta(days=30)
    return write_tables(
        tmp_path_factory.mktemp("attribution"),
        checkouts=[
            order("click beats newer session", "c1", "a1"),
            order("other click, same session", "unseen", "a2"),
            order("click without web session", "c3", "a3"),
            order("session not loaded", "c4"),
            order("no identifiers", user_id="u1", firm_id=None),
            order("evicted", None, "a6"),
            order("later touch", "c7"),
            order("tie", "c8"),
            order("misspelt", " C8"),
            order("refunded", "c1", firm_id="unlisted", created_at=may_datetime(19)),
            order("refunded", "c1", firm_id="unlisted", status="refunded"),
            order("thirty days", "c9"),
            order("just too old", "c10"),
        ],
        touches=[
            touch("e1", may_datetime(1), "c1", None, "s1"),
            touch("e2", may_datetime(2), None, "a1", "s2"),
            touch("e3", may_datetime(2), "c2", "a2", "s2"),
            touch("e4", may_datetime(1), "c3"),
            touch("e5", may_datetime(2), "another", "a3", "s1"),
            touch("e6", may_datetime(1), "c4", None, "missing"),
            touch("e7", may_datetime(1), None, "a6", "s1"),
            touch("e8", may_datetime(2), None, None, "s1", "v1"),
            touch("e9", may_datetime(25), "c7", None, "s1"),
            touch("e10", may_datetime(3), "c8", None, "s1"),
            touch("e11", may_datetime(3), "c8", None, "s2"),
            touch("e12", lookback_start, "c9", None, "s1"),
            touch("e13", lookback_start - timedelta(microseconds=1), "c10", None, "s1"),
        ],
        web_sessions=[
            {
                "session_id": "s1",
                "session_start_at": may_datetime(1),
                "gclid": "",
                "fbclid": "f",
                "utm_campaign": "spring",
            },
            {
                "session_id": "s2",
                "session_start_at": may_datetime(2),
                "utm_source": "BING",
            },
            {
                "session_id": "s2",
                "session_start_at": may_datetime(1),
                "utm_source": "superseded",
            },
        ],
        firms=[{"id": "f1", "name": "Alder"}],
        user_links=[
            {"user_id": "u1", "visitor_id": "v1", "linked_at": may_datetime(30)}
        ],
    )


def collect_by_order(df, *columns):
    return {
        row.order_id: tuple(row[column] for column in columns) for row in df.collect()
    }


def test_mart_has_one_attribution_row_per_order(spark, cases, tmp_path):
    mart = warehouse.conversion_attribution_mart(spark, cases, tmp_path)
    assert mart.count() == 12
    assert collect_by_order(
        mart, "attribution_method", "web_session_id", "channel"
    ) == {
        "click beats newer session": ("exact_click_id", "s1", "google"),
        "other click, same session": ("exact_affiliate_session", "s2", "bing"),
        "click without web session": ("exact_click_id", None, None),
        "session not loaded": ("exact_click_id", None, None),
        "no identifiers": (None, None, None),
        "evicted": (None, None, None),
        "later touch": ("exact_click_id", "s1", "google"),
        "tie": ("exact_click_id", "s2", "bing"),
        "misspelt": (None, None, None),
        "refunded": ("exact_click_id", "s1", "google"),
        "thirty days": ("exact_click_id", "s1", "google"),
        "just too old": ("exact_click_id", "s1", "google"),
    }
    details = collect_by_order(
        mart, "conversion_status", "commission_gbp", "firm_name", "utm_campaign"
    )
    assert details["refunded"] == ("refunded", money(10), None, "spring")
    assert details["tie"] == ("active", money(10), "Alder", None)
    assert Store(spark, tmp_path).snapshot().reports["constraint_failures"] == {
        "conversion_attribution_mart.firm_id not_null": 1,
        "conversion_attribution_mart.order_id not_null": 0,
        "conversion_attribution_mart.order_id unique": 0,
    }


def test_user_fallback_adds_matches_without_changing_exact_matches(spark, cases):
    exact = collect_by_order(
        warehouse.conversion_attribution_mart(spark, cases),
        "attribution_method",
        "web_session_id",
    )
    with_fallback = collect_by_order(
        attribution.attribution_with_user_fallback(spark, cases),
        "attribution_method",
        "web_session_id",
    )
    assert with_fallback == exact | {"no identifiers": ("user_fallback", "s1")}


def test_assigns_reason_to_each_attribution_gap(spark, cases):
    assert collect_by_order(
        attribution.attribution_gap_reasons(spark, cases), "reason"
    ) == {
        "click without web session": ("touch_without_session",),
        "session not loaded": ("session_not_loaded",),
        "no identifiers": ("no_identifiers",),
        "evicted": ("evicted_from_bridge",),
        "misspelt": ("click_id_spelling",),
    }


def test_lookback_window_is_inclusive_and_considers_all_touches(spark, cases):
    last_touches = collect_by_order(
        attribution.lookback_last_touch(spark, cases), "event_id"
    )
    assert last_touches["thirty days"] == ("e12",)
    assert last_touches["evicted"] == ("e7",)
    assert last_touches["just too old"] == last_touches["later touch"] == (None,)


def test_report_returns_counts_and_writes_attributed_orders(spark, cases, tmp_path):
    counts = attribution.attribution_report(spark, cases, tmp_path).collect()
    assert [tuple(row) for row in counts] == [
        ("attribution_status", "attributed", 9),
        ("attribution_status", "unattributed", 3),
        ("match_method", "exact_click_id", 8),
        ("match_method", None, 3),
        ("match_method", "exact_affiliate_session", 1),
    ]
    assert Store(spark, tmp_path).read("attributed_orders").count() == 9
