"""Tests that per-word tokenization produces the same token IDs as tokenizing the full text."""

import json
from random import Random

import numpy as np
import pytest

from clickledger.llm.tokenization import Vocabulary, tokenize
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, encode_texts


def assert_same_ids(spark, vocabulary):
    rng = Random(0)
    symbols = [
        *"   \n\n\t\r\xa0 　\x85\x1f",
        "a",
        "B",
        "é",
        "́",
        "7",
        ".",
        "'",
        "s",
        "'ll",
        "字",
        "я",
        "—",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000),
        *("".join(rng.choices(symbols, k=30)) for _ in range(1500)),
    ]
    rows = (
        tokenize(table(spark, enumerate(texts)).select("doc_id", "text"), vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (row.n_tokens, np.frombuffer(row.ids, vocabulary.dtype).tolist())
        for row in rows
    ]
    assert actual == [(len(ids), ids) for ids in encode_texts(vocabulary, texts)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_on_whitespace_edge_cases(spark, name):
    assert_same_ids(spark, Vocabulary.load(name, end_id=1))


def test_supports_prefix_space_tokenizer_and_32_bit_ids(spark):
    definition = json.loads(Vocabulary.load("byte_bpe_50k.json", end_id=1).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert_same_ids(spark, Vocabulary(json.dumps(definition), end_id=70_000))
