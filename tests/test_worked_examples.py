"""Tests of job output against hand-calculated results. All orders, firms and payloads are synthetic."""

from datetime import date, datetime, timedelta

from clickledger.plans import attribution, finance, incremental, marketing, tracking
from tests.comparing import assert_same_rows
from tests.tables import booking, make_invoice, may_datetime, money, write_tables

APRIL = datetime(2025, 4, 1)


def order(
    order_id: str,
    created_at: datetime | None,
    bonus: object = None,
    **overrides: object,
) -> dict:
    return {
        "id": order_id,
        "created_at": created_at,
        "referral_bonus": money(bonus),
        "status": "active",
    } | overrides


def touch(
    click_id: str,
    session_id: str,
    event_at: datetime | None = None,
    visitor_id: str | None = None,
) -> dict:
    ids = {
        "affiliate_click_id": click_id,
        "web_session_id": session_id,
        "visitor_id": visitor_id,
    }
    return {
        "event_id": f"{click_id} {session_id} {event_at}",
        "event_at": event_at,
    } | ids


def session(
    session_id: str, utm_source: str | None, start_at: datetime | None = None
) -> dict:
    return {
        "session_id": session_id,
        "utm_source": utm_source,
        "session_start_at": start_at,
        "distinct_id": "v",
    }


def log(*entries: tuple[str, str, str]) -> list[dict]:
    return [
        {
            "log_id": log_id,
            "logged_at": may_datetime(12, log_id),
            "trace_id": trace_id,
            "stage": stage,
            "body": body,
        }
        for log_id, (trace_id, stage, body) in enumerate(entries)
    ]


def test_channel_credit_for_each_attribution_model(spark, tmp_path):
    journey = [
        session("s1", "google", may_datetime(3)),
        session("s2", "meta", may_datetime(10)),
    ]
    write_tables(
        tmp_path,
        checkouts=[
            order("o", may_datetime(10), 30, click_id="c"),
            order("no journey", may_datetime(10), 99),
        ],
        touches=[touch("c", "s2")],
        web_sessions=[
            session("too old", "bing", APRIL),
            *journey,
            session("too late", "bing", may_datetime(11)),
        ],
    )
    assert_same_rows(
        marketing.multi_touch_channel_credit(spark, tmp_path).collect(),
        [
            ("first_touch", "google", 1.0, 30.0),
            ("first_touch", "meta", 0.0, 0.0),
            ("last_touch", "google", 0.0, 0.0),
            ("last_touch", "meta", 1.0, 30.0),
            ("linear", "google", 0.5, 15.0),
            ("linear", "meta", 0.5, 15.0),
            ("time_decay", "google", 1 / 3, 10.0),
            ("time_decay", "meta", 2 / 3, 20.0),
        ],
    )


def test_classifies_each_mismatch_cause(spark, tmp_path):
    day = date(2025, 5, 1)
    ledger_amounts = [
        (None, 10),
        ("b", 10),
        ("b", 20),
        ("c", None),
        *((firm_id, 10) for firm_id in "defgh"),
        ("tolerated", 100),
    ]
    invoice_amounts = [
        ("a", 10),
        ("b", 10),
        ("c", 10),
        ("f", 10),
        ("f", 10),
        ("h", 11),
        ("tolerated", 102),
    ]
    write_tables(
        tmp_path,
        ledger=[booking(firm_id, day, amount) for firm_id, amount in ledger_amounts],
        invoices=[
            make_invoice(firm_id, firm_id, day, amount)
            for firm_id, amount in invoice_amounts
        ]
        + [
            make_invoice("e", "e", day, 10, status="VOID"),
            make_invoice("g", "g", day, 12, currency="usd"),
        ],
    )
    causes = [
        (None, -10, "missing_key"),
        ("a", 10, "no_ledger_row"),
        ("b", -10, "repeated_ledger_row"),
        ("c", 10, "no_ledger_amount"),
        ("d", -10, "no_invoice"),
        ("e", -10, "only_excluded_invoices"),
        ("f", 10, "repeated_invoice"),
        ("g", 2, "foreign_currency"),
        ("h", 1, "amount_differs"),
    ]
    expected = [
        (day, firm_id, money(variance), cause) for firm_id, variance, cause in causes
    ]
    assert_same_rows(finance.mismatch_causes(spark, tmp_path).collect(), expected)


def test_unbilled_balance_accumulates_and_is_settled(spark, tmp_path):
    day_1, day_2, day_3 = (date(2025, 5, day) for day in (1, 2, 3))
    write_tables(
        tmp_path,
        checkouts=[
            order("o1", may_datetime(1, 23), 100, firm_id="f"),
            order("o2", may_datetime(1), 50, firm_id="f", status="refunded"),
        ],
        ledger=[
            booking("f", day_1, 100.01),
            *[booking("f", day_2, 10)] * 2,
            booking(None, day_1, 1),
        ],
        invoices=[
            make_invoice("i1", "f", day_1, 98.5),
            make_invoice("i2", "f", day_3, 21.51),
        ],
    )
    assert_same_rows(
        finance.three_way_reconciliation(spark, tmp_path).collect(),
        [
            (
                "f",
                day_1,
                money(100),
                money(100.01),
                money(98.5),
                "matched",
                "within_tolerance",
                money(1.51),
            ),
            (
                "f",
                day_2,
                money(0),
                money(20),
                money(0),
                "mismatch",
                "mismatch",
                money(21.51),
            ),
            (
                "f",
                day_3,
                money(0),
                money(0),
                money(21.51),
                "matched",
                "mismatch",
                money(0),
            ),
        ],
    )


def test_shared_click_id_makes_match_ambiguous(spark, tmp_path):
    shared_click_touches = [
        touch("c", "s1", may_datetime(2), "v1"),
        touch("c", "s2", may_datetime(6), "v2"),
        touch("c", "s3", None, "v2"),
    ]
    write_tables(
        tmp_path,
        checkouts=[
            order("shared", may_datetime(5), 7, click_id="c"),
            order("clear", may_datetime(5), 1, click_id="own"),
        ],
        touches=[
            touch("c", "s1", may_datetime(1), "evicted"),
            *shared_click_touches,
            touch("own", "s1"),
        ],
        web_sessions=[
            session("s1", "Google"),
            session("s2", "google"),
            session("s3", None),
        ],
    )
    expected = [("shared", "exact_click_id", money(7), 3, 2, 1, 1)]
    assert_same_rows(attribution.ambiguous_matches(spark, tmp_path).collect(), expected)


def test_lag_percentiles_exclude_negative_lags(spark, tmp_path):
    lag_seconds = (-0.5, 10, 20.9, 2_592_000, 2_592_001)
    orders = [
        order(str(lag), APRIL + timedelta(seconds=lag), click_id="c")
        for lag in lag_seconds
    ]
    write_tables(
        tmp_path,
        checkouts=[*orders, order("undated", None, click_id="c")],
        touches=[touch("c", "s")],
        web_sessions=[session("s", "bing", APRIL)],
    )
    expected = [("bing", "exact_click_id", 5, 1, 1, 20, 2_592_001, 2_592_001)]
    assert_same_rows(marketing.conversion_lag(spark, tmp_path).collect(), expected)


def test_status_history_ignores_duplicate_and_stale_versions(spark, tmp_path):
    loads = [
        (may_datetime(1), "active"),
        (may_datetime(1), "active"),
        (may_datetime(2), "refunded"),
        (APRIL, "denied"),
    ]
    versions = [
        order("o", created_at, 5, status=status, loaded_at=may_datetime(day))
        for day, (created_at, status) in enumerate(loads, 1)
    ]
    assert_same_rows(
        incremental.order_status_history(
            spark, write_tables(tmp_path, checkouts=versions)
        ).collect(),
        [
            ("o", 1, "active", money(5), may_datetime(1), may_datetime(3), False),
            ("o", 2, "refunded", money(5), may_datetime(3), None, True),
        ],
    )


def test_buyers_stay_in_the_cohort_of_their_first_order(spark, tmp_path):
    write_tables(
        tmp_path,
        checkouts=[
            order("1", APRIL, 10, user_id="u1", click_id="c"),
            order("2", may_datetime(9), 20, user_id="u1"),
            order("3", APRIL, 30, user_id="u2", click_id="c"),
            order("4", may_datetime(9), 99, user_id="u2", status="refunded"),
            order("5", may_datetime(9), None, user_id="u3"),
        ],
        touches=[touch("c", "s")],
        web_sessions=[session("s", "bing")],
    )
    assert_same_rows(
        marketing.acquisition_cohort_value(spark, tmp_path).collect(),
        [
            (date(2025, 4, 1), "bing", 0, 2, 2, 2, money(40), 20.0),
            (date(2025, 4, 1), "bing", 1, 2, 1, 1, money(20), 30.0),
            (date(2025, 5, 1), None, 0, 1, 1, 1, money(0), 0.0),
        ],
    )


def test_click_loss_is_reported_at_first_parseable_stage_missing_click_id(
    spark, tmp_path
):
    entries = log(
        ("lost", "landing", "https://site.example/?click_id=a"),
        ("lost", "persist", '{"click_id":"a","_end":"x"}'),
        ("lost", "handoff", "https://firm.example/?plan=1#click_id=a"),
        ("lost", "postback", '{"click_id":""}'),
        ("unreadable", "postback", '{"click_id":"a"'),
        ("no purchase", "landing", "https://site.example/"),
    )
    assert_same_rows(
        tracking.click_loss_trace(
            spark, write_tables(tmp_path, tracking_log=entries)
        ).collect(),
        [
            ("lost", may_datetime(12), True, True, False, False, "handoff"),
            ("unreadable", may_datetime(12, 4), *[None] * 5),
        ],
    )


def test_postback_audit_reports_each_finding_type(spark, tmp_path):
    payloads = [
        '{"order_id":"1","click_id":"c","commission":"5","_end":{"x":[]}}',
        '{"order_id":"2","click_id":null,"commission":"6"}',
        '{"order_id":"3","click_id":"c","commission":"5"}',
        '{"order_id":"3","click_id":"c","commission":"5.0001"}',
        '{"order_id":"4","commission":"-1.5"}',
    ]
    orders = [
        order(order_id, may_datetime(12), 5, click_id="c") for order_id in "1235"
    ] + [order("before the log", may_datetime(11))]
    write_tables(
        tmp_path,
        checkouts=orders,
        tracking_log=log(*(("t", "postback", payload) for payload in payloads)),
    )
    assert_same_rows(
        tracking.postback_order_audit(spark, tmp_path).collect(),
        [
            ("1", "c", "c", money(5), money(5), "agrees"),
            ("2", None, "c", money(6), money(5), "click_differs"),
            ("3", "c", "c", None, money(5), "commission_differs"),
            ("4", None, None, money(-1.5), None, "not_recorded"),
            ("5", None, "c", None, money(5), "no_postback"),
        ],
    )


def test_session_recovery_uses_first_identifier_with_unique_match(spark, tmp_path):
    def make_trace_entries(order_id: str, query: str) -> list[tuple]:
        return [
            (order_id, "landing", f"https://site.example/?{query}"),
            (order_id, "postback", f'{{"order_id":"{order_id}"}}'),
        ]

    entries = log(
        ("superseded", "postback", '{"order_id":"own"}'),
        *make_trace_entries("own", "click_id=c%31&gclid=g2"),
        ("own", "landing", "https://site.example/?click_id=later"),
        (None, "postback", '{"order_id":"own"}'),
        *make_trace_entries("shared link", "click_id=shared&gclid=g2"),
        *make_trace_entries("old gclid", "gclid=replaced&fbclid=f3"),
        *make_trace_entries("all shared", "click_id=shared&fbclid=f"),
        ("no landing", "postback", '{"order_id":"no landing"}'),
    )
    order_ids = (
        "own",
        "shared link",
        "old gclid",
        "all shared",
        "no landing",
        "no postback",
    )
    write_tables(
        tmp_path,
        tracking_log=entries,
        checkouts=[order(order_id, may_datetime(12), 5) for order_id in order_ids]
        + [order("credited", may_datetime(12), 5, click_id="shared")],
        touches=[
            touch("c1", "s1"),
            touch("c1", "never loaded"),
            touch("shared", "s1"),
            touch("shared", "s2"),
        ],
        web_sessions=[
            session("s1", None) | {"fbclid": "f", "utm_campaign": "spring"},
            session("s2", None) | {"gclid": "g2", "fbclid": "f"},
            session("s3", None, may_datetime(1)) | {"gclid": "replaced"},
            session("s3", None, may_datetime(2)) | {"fbclid": "f3"},
        ],
    )
    assert_same_rows(
        tracking.log_session_recovery(spark, tmp_path).drop("commission_gbp").collect(),
        [
            ("own", "own", "c1", "click_id", "s1", "meta", "spring"),
            ("shared link", "shared link", "shared", "gclid", "s2", "google", None),
            ("old gclid", "old gclid", None, "fbclid", "s3", "meta", None),
            ("all shared", "all shared", "shared", *[None] * 4),
            ("no landing", "no landing", *[None] * 5),
            ("no postback", *[None] * 6),
        ],
    )


def test_restatements_are_broken_down_by_cause(spark, tmp_path):
    def make_version(
        order_id: str,
        bonus: object,
        loaded_at: datetime,
        created_at: datetime = APRIL,
        **overrides: object,
    ) -> dict:
        return (
            order(order_id, created_at, bonus, loaded_at=loaded_at, firm_id="a")
            | overrides
        )

    month_close = may_datetime(1)
    versions = [
        make_version("steady", 1, month_close - timedelta(microseconds=1)),
        make_version("late", 2, month_close),
        *(
            make_version("refunded", 4, APRIL),
            make_version(
                "refunded", 4, month_close, may_datetime(2), status="refunded"
            ),
        ),
        *(
            make_version("other firm", 8, APRIL),
            make_version("other firm", 8, month_close, firm_id="b"),
        ),
        *(
            make_version("other month", 16, APRIL),
            make_version("other month", 16, may_datetime(3), may_datetime(2)),
        ),
        *(
            make_version("corrected", 32, APRIL),
            make_version("corrected", 96, month_close),
        ),
        *(
            make_version("old draft", 128, APRIL),
            make_version("old draft", 999, month_close, datetime(2025, 3, 1)),
        ),
        make_version("no firm", 256, APRIL, firm_id=None),
    ]
    assert_same_rows(
        finance.commission_restatements(
            spark, write_tables(tmp_path, checkouts=versions * 2)
        ).collect(),
        [
            ("a", date(2025, 4, 1), *map(money, (189, 2, -4, -24, 64, 227))),
            ("b", date(2025, 4, 1), *map(money, (0, 0, 0, 8, 0, 8))),
            ("a", date(2025, 5, 1), *map(money, (16, 0, 0, 0, 0, 16))),
        ],
    )
