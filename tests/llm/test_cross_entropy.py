"""Test cross-entropy difference against two leave-one-out n-gram models rebuilt for every document."""

import math
import re
from collections import Counter
from random import Random
from statistics import mean

import pytest

from clickledger.llm.cross_entropy import cross_entropy_difference
from clickledger.llm.queries import quality_likeness, read_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, WORDS, table

SCHEMA = "doc_id long, text string, is_target boolean"


def brute_force(rows: list[tuple], order: int, smoothing: float) -> list[tuple]:
    words = [re.findall(r"\w+|[^\w\s]+", (text or "").lower()) for _, text, _ in rows]
    train_indices = [i for i, row in enumerate(rows) if row[2]], range(len(rows))
    vocabulary = {
        word
        for word, count in Counter(
            w for i in train_indices[0] for w in words[i]
        ).items()
        if count >= 2
    }
    texts = [
        [word if word in vocabulary else "<unknown>" for word in text] + ["<end>"]
        for text in words
    ]
    token_totals = [
        max(1, sum(len(texts[i]) for i in indices)) for indices in train_indices
    ]

    def ngrams(tokens: list[str]) -> list[list[tuple]]:
        padded = ["<start>"] * order + tokens
        return [
            [tuple(padded[i - offset : i + 1]) for offset in range(order)]
            for i in range(order, len(padded))
        ]

    def cross_entropy(doc_index: int, model: int) -> float:
        train_ngrams = [
            ngram
            for i in train_indices[model]
            if i != doc_index
            for token_ngrams in ngrams(texts[i])
            for ngram in token_ngrams
        ]
        counts = Counter(train_ngrams)
        context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
        bits = []
        for token_ngrams in ngrams(texts[doc_index]):
            probability = 1 / (len(vocabulary) + 2)
            scale = token_totals[0] / token_totals[model]
            for ngram in token_ngrams:
                total = scale * context_counts[ngram[:-1]] + smoothing
                probability = (scale * counts[ngram] + smoothing * probability) / total
            bits.append(-math.log2(probability))
        return mean(bits)

    scored = (
        (row[0], len(texts[i]), cross_entropy(i, 0), cross_entropy(i, 1))
        for i, row in enumerate(rows)
    )
    return [(*row, row[2] - row[3]) for row in scored]


@pytest.mark.parametrize(
    ("order", "has_target"), [(1, True), (2, True), (3, True), (2, False)]
)
def test_scores_match_brute_force(spark, order, has_target):
    rng = Random(order)
    words = [*WORDS[:30], "The", "the,", "end.\n"]
    texts = [
        " ".join(rng.choices(words, range(1, 34), k=size))
        for size in [*range(1, 25), 1500]
    ] + EDGE_CASE_TEXTS
    rows = [
        (doc_id, text, rng.choice([has_target, False, None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[5], (None, texts[6], has_target)]
    scores_df = cross_entropy_difference(
        table(spark, rows, SCHEMA), order, smoothing=5.0, block_bytes=300
    )
    assert_same_rows(scores_df.collect(), brute_force(rows, order, 5.0))


def test_good_sample_documents_score_lower_than_junk(spark, sample_data):
    folder = sample_data / "sf0.01"
    rows = (
        quality_likeness(spark, folder)
        .join(read_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    good_scores, junk_scores = (
        [row.score for row in rows if row.quality == quality] for quality in (1, 0)
    )
    assert mean(good < junk for good in good_scores for junk in junk_scores) >= 0.8


def test_empty_table_returns_no_rows(spark):
    assert cross_entropy_difference(table(spark, [], SCHEMA)).collect() == []
