"""Test line deduplication against a brute-force comparison of each line with every earlier line."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from clickledger.llm.line_dedup import deduplicate_lines, within_edit_distance
from tests.brute_force import edit_distance
from tests.comparing import assert_same_rows
from tests.llm.corpus import prose, table


def apply_random_edits(rng: Random, units: list[str], alphabet: str) -> list[str]:
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(units) + 1)
        units = (
            units[:position]
            + rng.choices(alphabet, k=rng.randrange(2))
            + units[position + rng.randrange(2) :]
        )
    return units


def brute_force(
    texts: list[str], max_edits: int, unit: str, min_units: int = 5
) -> list[str]:
    seen_lines, results = [], []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            words = re.findall(r"[^ \t\r]+", line)
            units = words if unit == "word" else " ".join(words)
            candidates = (
                (seen, max_edits if min(len(units), len(seen)) >= min_units else 0)
                for seen in seen_lines
            )
            if not units or not any(
                edit_distance(units, seen) <= threshold
                for seen, threshold in candidates
            ):
                kept_lines.append(line)
            seen_lines.append(units)
        results.append("\n".join(kept_lines))
    return results


@pytest.mark.parametrize(
    ("max_edits", "unit"), [(0, "word"), (1, "word"), (2, "word"), (1, "character")]
)
def test_deduplication_matches_brute_force(spark, max_edits, unit):
    rng = Random(max_edits)
    alphabet = "abé😀"
    separator = " " if unit == "word" else ""
    base_lines = [rng.choices(alphabet, k=size) for size in (1, 4, 5, 6, 7, 8, 11, 16)]
    texts = [
        "\n".join(
            separator.join(apply_random_edits(rng, rng.choice(base_lines), alphabet))
            for _ in range(6)
        )
        for _ in range(45)
    ]
    deduped_df = deduplicate_lines(
        table(spark, enumerate(texts)), max_edits, unit
    ).orderBy("doc_id")
    assert [row.text for row in deduped_df.collect()] == brute_force(
        texts, max_edits, unit
    )


def test_lines_without_spaces_are_compared_by_character(spark):
    # The sentences are synthetic test data.
    kept_lines = [
        "今天的天气非常好",
        "きょうはとてもあつい",
        "วันนี้อากาศดี",
        "用 Spark 处理数据",
        "明日的天气非常好",
        "你好",
    ]
    kept_lines += ["您好", "unbrokenword", "unbrokenward"]
    near_duplicates = [
        "今天的天气非常差",
        "きょうはとてもあついね",
        "วันนี้อากาดี",
        "用 Arrow 处理数据",
    ]
    deduped_df = deduplicate_lines(
        table(spark, enumerate(kept_lines + near_duplicates))
    ).orderBy("doc_id")
    assert [row.text for row in deduped_df.collect()] == kept_lines + [""] * len(
        near_duplicates
    )


def test_within_edit_distance_matches_brute_force(spark):
    rng = Random(0)
    pairs = [
        (
            base := rng.choices("ab", k=rng.randrange(7)),
            apply_random_edits(rng, base, "abc"),
        )
        for _ in range(300)
    ]
    df = spark.createDataFrame(pairs, "one array<string>, other array<string>")
    results = df.select(
        *(
            within_edit_distance(F.col("one"), F.col("other"), max_edits)
            for max_edits in range(3)
        )
    ).collect()
    assert results == [
        tuple(edit_distance(*pair) <= max_edits for max_edits in range(3))
        for pair in pairs
    ]


def test_handles_edge_cases_long_lines_and_frequent_template(spark):
    long_text = prose(Random(0), 60_000)
    templated_text = "\n".join(f"posted by user{i} on a monday" for i in range(3000))
    rows = [
        (None, "first of all"),
        (1, None),
        (2, ""),
        (3, " spaced\t out \r\n\nfirst of all\n \nspaced out"),
        (4, "twice"),
        (4, "twice"),
        (5, f"{long_text} one {long_text}"),
        (6, f"{long_text} {long_text}\nown"),
        (7, templated_text),
    ]
    docs_df = table(spark, rows).withColumns(
        {"lines_kept": F.lit("stale"), "odd.name": F.lit(1)}
    )
    deduped_df = deduplicate_lines(docs_df)
    assert sorted(deduped_df.columns) == sorted([*docs_df.columns, "lines_removed"])
    assert_same_rows(
        deduped_df.select(
            "doc_id", "text", "lines_kept", "lines_removed", "kept"
        ).collect(),
        [
            (None, "first of all", 1, 0, "extra"),
            (1, None, 0, 0, "extra"),
            (2, "", 0, 0, "extra"),
            (3, " spaced\t out \r\n\n ", 1, 2, "extra"),
            (4, "twice", 1, 0, "extra"),
            (4, "twice", 1, 0, "extra"),
            (5, f"{long_text} one {long_text}", 1, 0, "extra"),
            (6, "own", 1, 1, "extra"),
            (7, "posted by user0 on a monday", 1, 2999, "extra"),
        ],
    )


def test_empty_table_returns_no_rows(spark):
    assert deduplicate_lines(table(spark, [])).collect() == []
