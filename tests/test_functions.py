"""Tests that compare column expressions with Python's parsers and exact arithmetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickledger.functions import numbers, parsing, payloads, times
from clickledger.plans.views import staged_invoices
from tests.brute_force import get_url_parameter
from tests.tables import make_invoice, money, write_tables


def evaluate(spark, function, values) -> list:
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-6-1", "2025-06-01\n", "0000-01-01"],
        ),
        (
            parsing.parse_leading_date,
            {"2025-06-01T?\n": date(2025, 6, 1)},
            ["2025-06-011", " 2025-06-01", "tbc"],
        ),
        (
            parsing.parse_date_or_time,
            {
                "2025-03-09": datetime(2025, 3, 9),
                "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
            },
            [
                "2025-03-09T02:30:00",
                "2025-03-09 23:59:60",
                "2025-03-09 24:00:00",
                "2025-03-09 02:30",
            ],
        ),
        (
            parsing.parse_zoned_time,
            {
                "2025-03-09 02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500000),
                "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
                "2025-03-09T02:30:00+14:00": datetime(2025, 3, 8, 12, 30),
                "2025-03-09T02:30:00-00:45": datetime(2025, 3, 9, 3, 15),
            },
            [
                "2025-03-09",
                "2025-03-09T02:30:00+14:01",
                "2025-03-09T02:30:00.1234567",
                "2025-02-30T02:30:00Z",
            ],
        ),
        (
            parsing.parse_money,
            {
                "-1.0005": money(-1.001),
                "0.0004" + "9" * 60: money(0),
                "9" * 14 + ".9995": money(10**14),
                "007": money(7),
            },
            ["£5", "1,000", "1e3", ".5", "5.", "+5", "1" * 15, "١"],
        ),
        (parsing.parse_exact_money, {"1.005": money(1.005)}, ["1.0050"]),
        (parsing.parse_count, {"9" * 18: 10**18 - 1}, ["9" * 19, "-1", "1.0"]),
        (
            parsing.parse_flag,
            {"TRUE": True, "False": False},
            ["yes", "1", "t", "falſe", "truefalse"],
        ),
    ],
)
def test_parsers_accept_valid_values_and_return_null_otherwise(
    spark, parse, readable, unreadable
):
    cases = readable | dict.fromkeys([*unreadable, "", None])
    assert evaluate(spark, parse, cases) == list(cases.values())


def test_invoice_amounts_are_rounded_from_shortest_float_repr(spark, tmp_path):
    rng = random.Random(0)
    amounts = [
        float(f"{rng.randrange(-(10**digits), 10**digits)}.{rng.randrange(1000):03d}5")
        for digits in list(range(16)) * 150
    ]
    amounts += [2.0**power for power in range(-20, 50)]
    write_tables(
        tmp_path,
        invoices=[make_invoice(repr(amount), "f1", None, amount) for amount in amounts],
    )
    for row in staged_invoices(spark, tmp_path).collect():
        assert row.invoice_amount_gbp == Decimal(row.invoice_id).quantize(
            Decimal("0.001"), ROUND_HALF_UP
        )


def test_percent_rounds_half_to_even(spark):
    pairs = [[part, 2000] for part in range(200)] + [[10**15 + 1, 16 * 10**15], [1, 3]]
    percents = evaluate(
        spark, lambda pair: numbers.percent(pair[0], pair[1]), [*pairs, [0, 0]]
    )
    assert percents == [
        *(float(round(Fraction(100 * part, total), 1)) for part, total in pairs),
        None,
    ]


def test_epoch_micros_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime.max,
        datetime.min,
    ]
    expected = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert (
        evaluate(
            spark,
            lambda col: times.epoch_micros(col.cast("timestamp_ntz")),
            map(str, timestamps),
        )
        == expected
    )


def test_url_parameter_parsing_matches_reference(spark):
    # Synthetic URLs, deliberately malformed.
    rng = random.Random(0)
    escapes = [
        "%41",
        "%25",
        "%C3",
        "%a9",
        "%E2",
        "%82",
        "%ED",
        "%ed",
        "%A0",
        "%F0",
        "%F4",
        "%90",
        "%E0",
        "%C0",
        "%FF",
    ]
    parts = [
        *escapes,
        *escapes,
        "%",
        "%+1",
        "+",
        "é",
        "😀",
        "=",
        "&",
        "&id=",
        "&id",
        "#",
        "?",
        "\n",
        "x",
    ]
    urls = [
        "/p?"
        + rng.choice(["id=", "id=", "ID=", ""])
        + "".join(rng.choices(parts, k=rng.randrange(7)))
        for _ in range(4000)
    ]
    actual = evaluate(
        spark,
        lambda url: payloads.decode_parameter(
            payloads.extract_raw_parameter(payloads.extract_query_string(url), "id")
        ),
        urls,
    )
    assert actual == [get_url_parameter(url, "id") for url in urls]


def test_json_parsing_matches_reference(spark):
    # Synthetic JSON, deliberately malformed.
    rng = random.Random(0)
    valid = [
        '{"id":"a","n":[1,{"id":"b"}]}',
        '{"id":1.5,"t":"\\u00e9\\n"}',
        '{"id":"a","id":"b"}',
        '{"n":null}',
        "{}",
    ]
    bodies = [
        *valid,
        '{"id":NaN}',
        "{'id':'a'}",
        '{},{"_end":0}]}',
        "[{}]",
        "null",
        '"{}"',
        "",
        " ",
    ]
    for text in valid * 600:
        pos = rng.randrange(len(text) + 1)
        bodies.append(
            text[:pos]
            + rng.choice(["", *'{}[],:"\\ 0x\t'])
            + text[pos + rng.choice([0, 1, 1, 99]) :]
        )

    def parse_with_python(body: str) -> tuple:
        try:
            parsed = json.loads(body, parse_constant=int)
        except ValueError:
            return False, None
        is_object = isinstance(parsed, dict)
        return is_object, (
            parsed["id"] if is_object and isinstance(parsed.get("id"), str) else None
        )

    def parse_with_spark(body):
        fields = payloads.parse_json_fields(body, "id")
        return F.struct(fields.isNotNull(), payloads.get_json_string(fields["id"]))

    assert dict(zip(bodies, map(tuple, evaluate(spark, parse_with_spark, bodies)))) == {
        body: parse_with_python(body) for body in bodies
    }
