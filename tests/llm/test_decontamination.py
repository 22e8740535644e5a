"""Test that benchmark items are detected despite changed numbers, names and units. All questions are synthetic."""

from random import Random

import pytest

from clickledger.llm import decontamination
from clickledger.llm.decontamination import find_contamination, flag_contamination
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table

QUESTION_TEMPLATE = (
    "{} walks {} {} to visit {}, and then {} walks {} {} back with {}. "
    "How many {} did {} walk in all, if {} stayed at home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ana", 3, "km", "Ben", "Ana", 4.5, "km", "Ben", "km", "Ana", "Ben"
)
SERIES_QUESTION = "Continue 1 1 2 3 5 8 13 21 34 55 89 144 233"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SERIES_QUESTION),
    (3, "who wrote the sky atlas"),
    (4, "yes"),
    (5, None),
    (6, ""),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("filter_rows", [1 << 22, 1])
def test_detects_only_copies_and_consistent_substitutions(spark, filter_rows):
    filler = prose(Random(0), 30_000)
    texts = {
        "verbatim": f"{filler} {ORIGINAL_QUESTION} {filler}",
        "lower case": ORIGINAL_QUESTION.lower().replace(" ", "\n"),
        "shouted": ORIGINAL_QUESTION.upper().replace(" ", "!! "),
        "renamed": QUESTION_TEMPLATE.format(
            "Zoë",
            12,
            "miles",
            "Li",
            "Zoë",
            "1,000",
            "miles",
            "Li",
            "miles",
            "Zoë",
            "Li",
        ),
        "excerpt": " ".join(ORIGINAL_QUESTION.split()[:14]),
        "series": SERIES_QUESTION,
        "short item": "I wonder who wrote the sky atlas.",
        "scrambled slots": QUESTION_TEMPLATE.format(
            "Al", 1, "kg", "Bo", "Cy", 2, "days", "Di", "watts", "Ed", "Flo"
        ),
        "passing phrase": " ".join(ORIGINAL_QUESTION.split()[:9]),
        "other numbers": "Totals 4 4 9 17 25 36 49 64 81 100 121 169 196",
        "too short an item": "yes",
    }
    docs_df = table(
        spark,
        [*texts.items(), *(("odd", text) for text in EDGE_CASE_TEXTS)],
        "doc_id string, text string",
    )
    matches_df = find_contamination(docs_df, benchmark(spark), filter_rows=filter_rows)
    assert "Python" not in get_physical_plan(
        matches_df
    ) and "Arrow" not in get_physical_plan(matches_df)
    assert_same_rows(
        matches_df.collect(),
        [
            ("verbatim", 1, 29, 1.0, False),
            ("lower case", 1, 29, 1.0, False),
            ("shouted", 1, 29, 1.0, False),
            ("renamed", 1, 29, 1.0, True),
            ("excerpt", 1, 14, 14 / 29, False),
            ("series", 2, 14, 1.0, False),
            ("short item", 3, 5, 1.0, False),
        ],
    )


def test_copy_detection_is_case_insensitive(spark):
    texts = [
        ORIGINAL_QUESTION.title(),
        ORIGINAL_QUESTION.replace("walks", "Walks"),
        "Who wrote the Sky Atlas?",
        "Who wrote the Sea Map?",
    ]
    assert_same_rows(
        find_contamination(table(spark, enumerate(texts)), benchmark(spark)).collect(),
        [(0, 1, 29, 1.0, False), (1, 1, 29, 1.0, False), (2, 3, 5, 1.0, False)],
    )


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    rng = Random(0)
    phrase = "read the following question and answer it briefly"
    items = [(item_id, f"{phrase} {prose(rng, 30)}") for item_id in range(300)]
    texts = [f"{prose(rng, doc_id % 7)} {phrase} please" for doc_id in range(2000)] + [
        items[7][1]
    ] * 2
    pair_counts = []
    plans = []
    original_passages = decontamination._passages
    original_store_step = decontamination.store_step
    monkeypatch.setattr(
        decontamination,
        "_passages",
        lambda pairs_df: pair_counts.append(pairs_df.count())
        or original_passages(pairs_df),
    )
    monkeypatch.setattr(
        decontamination,
        "store_step",
        lambda df: plans.append(get_physical_plan(df)) or original_store_step(df),
    )

    matches_df = find_contamination(
        table(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id").collect(), [(2000, 7), (2001, 7)]
    )
    assert pair_counts[0] < 3 * len(items)
    assert plans and not any("Python" in plan or "Arrow" in plan for plan in plans)


def test_every_row_gets_a_flag(spark):
    docs_df = table(
        spark,
        [
            (1, ORIGINAL_QUESTION),
            (1, ORIGINAL_QUESTION),
            (None, f"{SERIES_QUESTION} {ORIGINAL_QUESTION}"),
            (2, None),
        ],
    )
    assert_same_rows(
        flag_contamination(docs_df, benchmark(spark))
        .select("doc_id", "contaminated", "item_ids")
        .collect(),
        [(1, True, [1]), (1, True, [1]), (None, True, [1, 2]), (2, False, [])],
    )


def test_empty_tables_match_nothing(spark):
    assert flag_contamination(table(spark, []), benchmark(spark)).collect() == []
    flags_df = flag_contamination(
        table(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark, [])
    )
    assert flags_df.collect() == [(1, False, [], 0.0, False)]
