"""Generate small synthetic test tables with a high proportion of edge cases.

IDs have low cardinality and timestamps use coarse intervals, producing key collisions, ties and rows exactly on
window boundaries. A third of the rows share one hot key, and any optional value may be null.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.tables import money

AMOUNTS = [0, 10, 10, 10.01, 10.2, 10.201, 14, 14.001, 6, 100, 100, -5, 0.001]
FIRM_NAMES = [
    "Alder Markets",
    "ALDER  MARKETS ",
    "Alder Market",
    "Älder Desk",
    "Birch",
    "Brich",
    "",
    "😀 Desk",
    "ﬁrm",
]


class _RandomDataGenerator(random.Random):
    def pick(self, values: list, null: float = 0.1):
        return None if self.random() < null else self.choice(values)

    def key(self, prefix: str, count: int, null: float = 0.15) -> str | None:
        edge_cases = [
            "",
            f"{prefix.upper()}1",
            f" {prefix}2",
            "same",
            f"{prefix}é",
            f"{prefix}😀",
            f"{prefix}￮",
        ]
        return self.pick(
            [f"{prefix}0"] * (count // 2 + 3)
            + [f"{prefix}{n}" for n in range(count)]
            + edge_cases,
            null,
        )

    def day(self, null: float = 0.05) -> date | None:
        return self.pick(
            [date(2025, 6, 2) - timedelta(days=offset) for offset in range(75)], null
        )

    def moment(self, null: float = 0.08) -> datetime | None:
        # 2025-03-09 covers a DST gap: 02:30 does not exist in New York on that date.
        days = [
            datetime(2025, *day)
            for day in ((3, 9), (4, 1), (4, 8), (5, 1), (5, 2), (5, 16), (5, 31))
        ]
        offset = timedelta(
            minutes=30 * self.randrange(7), microseconds=self.choice([0, 0, 0, 1, -1])
        )
        return self.pick([day + offset for day in days], null)

    def amount(self):
        return money(self.pick([*AMOUNTS, *AMOUNTS, "99999999999.999"]))

    def tags(self) -> dict:
        return {
            "gclid": self.pick(["g", ""], 0.85),
            "fbclid": self.pick(["f"], 0.85),
            "utm_source": self.pick(
                ["Bing", "bing ", "forum", "BÖRSE", "", "other", "none", "null"], 0.2
            ),
            "utm_medium": self.pick(["cpc", "email"]),
            "utm_campaign": self.pick(["spring", "Spring", ""]),
            "utm_content": self.pick(["ad1", "ad2", "x" * 3000]),
        }

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * 12
        return self.sample(rows, len(rows))


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    return {
        "checkouts": rng.repeated([_generate_checkout(rng) for _ in range(260)]),
        "web_sessions": rng.repeated([_generate_session(rng) for _ in range(240)]),
        "touches": rng.repeated([_generate_touch(rng, index) for index in range(260)]),
        "ledger": rng.repeated([_generate_ledger_entry(rng) for _ in range(420)]),
        "invoices": rng.repeated([_generate_invoice(rng) for _ in range(380)]),
        "firms": [
            {"id": f"f{index}", "name": rng.pick(FIRM_NAMES[::2])}
            for index in range(1, 9)
        ],
        "user_links": rng.repeated([_generate_sign_in(rng) for _ in range(45)]),
        "tracking_log": rng.repeated(
            [_generate_log_entry(rng, log_id) for log_id in range(300)]
        ),
        "checkout_export": [
            _generate_exported_checkout(rng, row_id) for row_id in range(150)
        ],
        "session_export": [
            _generate_exported_session(rng, row_id) for row_id in range(150)
        ],
    }


def _generate_checkout(rng: _RandomDataGenerator) -> dict:
    return {
        "id": rng.key("o", 160, null=0),
        "created_at": rng.moment(),
        "click_id": rng.key("c", 150, null=0.4),
        "affiliate_session_id": rng.key("a", 150, null=0.35),
        "user_id": rng.key("u", 60),
        "firm_id": rng.key("f", 4),
        "status": rng.pick(["active"] * 5 + ["refunded", "denied", "Active", ""]),
        "order_price": rng.amount(),
        "referral_bonus": rng.amount(),
        "coupon_used": rng.pick(["SAVE", "save", "two\nlines"]),
        "trading_platform": rng.pick(["web", "app"]),
        "first_order": rng.pick([True, False]),
        "account_size": rng.pick(["5k", "50k", ""]),
        "loaded_at": rng.moment(null=0),
    }


def _generate_session(rng: _RandomDataGenerator) -> dict:
    return rng.tags() | {
        "session_id": rng.key("s", 140, null=0),
        "distinct_id": rng.key("v", 50),
        "session_date": rng.day(),
        "session_start_at": rng.moment(),
        "session_duration_seconds": rng.pick([0, 30, -1, 2**62]),
        "events_in_session": rng.pick([1, 5]),
        "click_id_from_url": rng.key("c", 150, null=0.8),
        "country_code": rng.pick(["GB", "gb", "NA", " de"]),
        "session_entry_pathname": rng.pick(["/", "/firms/f0", "/firms/f1?x", ""]),
        "has_checkout_started": rng.pick([True, False]),
        "has_conversion": rng.pick([True, False, False]),
        "loaded_at": rng.moment(null=0),
    }


def _generate_touch(rng: _RandomDataGenerator, index: int) -> dict:
    event_at = rng.moment()
    load_delay = timedelta(hours=rng.choice([-3, 0, 1, 24, 24, 25, 700]))
    return rng.tags() | {
        "event_id": f"e{index}",
        "event_at": event_at,
        "event_type": rng.pick(
            ["landing", "page_view", "checkout_start", "Checkout_Start"]
        ),
        "visitor_id": rng.key("v", 120, null=0.25),
        "web_session_id": rng.key("s", 150),
        "affiliate_click_id": rng.key("c", 100, null=0.5),
        "affiliate_session_id": rng.key("a", 130, null=0.5),
        "loaded_at": (event_at or rng.moment(null=0)) + load_delay,
    }


def _generate_ledger_entry(rng: _RandomDataGenerator) -> dict:
    return {
        "commission_date": rng.day(),
        "firm_id": rng.key("f", 4),
        "firm_name": rng.pick(FIRM_NAMES),
        "sales_amount": rng.amount(),
        "commission_amount": rng.amount(),
        "loaded_at": rng.moment(null=0),
    }


def _generate_invoice(rng: _RandomDataGenerator) -> dict:
    day = rng.day(null=0)
    return {
        "invoice_id": rng.key("i", 200, null=0),
        "invoice_date": rng.pick(
            [str(day)] * 20
            + [f"{day}T10:00", f"{day} \n?", f"{day}x", f" {day}", "2025-02-30", ""],
            0.03,
        ),
        "firm_id": rng.key("f", 4),
        "invoice_amount_gbp": rng.pick(
            [
                *AMOUNTS,
                *AMOUNTS,
                0.1 + 0.2,
                1.0005,
                -2.0005,
                1e15,
                float("nan"),
                float("inf"),
            ]
        ),
        "currency": rng.pick(["GBP"] * 6 + ["gbp", "usd", "GBP "]),
        "status": rng.pick(["paid"] * 6 + ["VOID", "Cancelled", "canceled", " void"]),
        "updated_at": rng.moment(null=0),
    }


def _generate_sign_in(rng: _RandomDataGenerator) -> dict:
    return {
        "user_id": rng.key("u", 60, null=0),
        "visitor_id": rng.key("v", 140),
        "linked_at": rng.moment(null=0),
    }


def _generate_log_entry(rng: _RandomDataGenerator, log_id: int) -> dict:
    stage = rng.choice(
        ["landing", "persist", "handoff", "postback", "postback", "Postback"]
    )
    if stage in ("landing", "handoff"):
        query_parts = [
            "click_id=c1",
            "click_id=",
            "click_id",
            "xclick_id=1",
            "gclid=%41+",
            "fbclid=%zz+",
            "utm_source=B%C3%96",
            "#",
            "?",
        ]
        body = (
            "https://shop.example/"
            + rng.choice("??#")
            + "&".join(rng.sample(query_parts, 3))
        )
    else:
        commission = rng.pick(["10", "10.010", "10.0100", "-5", "1e1", 10])
        fields = {
            "order_id": rng.key("o", 200),
            "click_id": rng.choice([rng.key("c", 2), 7, {}]),
            "commission": commission,
        }
        text = json.dumps(
            dict(rng.sample(sorted(fields.items()), rng.choice([2, 3, 3])))
        )
        body = rng.choice(
            [text] * 8
            + [text[:-1], f"[{text}]", f"{text} x", f" {text}\n", "null", "7", "", "{}"]
        )
    entry = {
        "log_id": log_id,
        "logged_at": rng.moment(null=0) + timedelta(days=23),
        "stage": stage,
    }
    return entry | {"trace_id": rng.key("t", 50), "body": rng.pick([body])}


def _generate_exported_checkout(rng: _RandomDataGenerator, row_id: int) -> dict:
    ts = rng.moment(null=0).replace(microsecond=0)
    amounts = [
        "10",
        " 1.0005 ",
        "-1.0005",
        "0.00049",
        "99999999999999.9995",
        "",
    ] * 4 + ["£5", "1.", "1" * 15]
    return {
        "row_id": row_id,
        "order_id": rng.key("o", 200, null=0.05),
        "created_date": rng.pick(
            [str(ts), str(ts.date())] * 8 + ["2025-02-29", "2025-05-01 24:00:00", " "]
        ),
        "click_id": rng.key("c", 10),
        "affiliate_user_id": rng.key("u", 10),
        "firm_id": rng.key("f", 4),
        "status": rng.pick(["active", " active ", "refunded", "\tactive"]),
        "order_price_gbp": rng.pick(amounts),
        "referral_bonus_gbp": rng.pick(amounts),
        "first_order": rng.pick(["TRUE", "false", " True"] * 5 + ["yes"]),
    }


def _generate_exported_session(rng: _RandomDataGenerator, row_id: int) -> dict:
    start_at = rng.moment(null=0).isoformat(rng.choice("T ")) + rng.choice(
        ["", "Z", "+01:00", "-14:00", "+05:45"] * 3 + ["+14:01", "z"]
    )
    return {
        "row_id": row_id,
        "session_id": rng.key("s", 100, null=0.05),
        "visitor_id": rng.key("v", 10),
        "session_date": rng.pick(
            [str(rng.day(null=0))] * 15 + ["2025-6-1", "0000-01-01"]
        ),
        "session_start_at": rng.pick([start_at]),
        "session_duration_seconds": rng.pick(
            ["0", "007", "9" * 18] * 5 + ["9" * 19, "-1"]
        ),
        "events_in_session": rng.pick(["3", ""] * 8 + ["٣"]),
        "country_code": rng.pick(["NA", " GB "]),
        "has_checkout_started": rng.pick(["TRUE", "False"]),
        "has_conversion": rng.pick(["true", "false"] * 8 + ["1"]),
    }
