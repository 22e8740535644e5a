"""Tests that packing preserves all tokens, leaves no gaps, and maintains the source mixture in every window."""

from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm.packing import assemble_sequences, pack_mixture
from clickledger.llm.round_robin import DeficitRoundRobin
from clickledger.llm.tokenization import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, encode_texts


def vocabulary() -> Vocabulary:
    return Vocabulary.load("byte_bpe_50k.json", end_id=1)


def count_tokens_by_source(pieces, window: int) -> list[Counter]:
    """Return token counts by source for each sequence, asserting that none has gaps and all but the last are full."""
    sequences = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            piece.offset == sequences[piece.sequence_id].total()
            and 4 * piece.length == len(piece.ids) > 0
        )
        sequences[piece.sequence_id][piece.source] += piece.length
    assert list(sequences) == list(range(len(sequences)))
    *full, last = sequences.values()
    assert (
        all(sequence.total() == window for sequence in full) and last.total() <= window
    )
    return [*full, last]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(1, 16)), max_size=5),
    st.integers(1, 30),
)
def test_schedule_matches_reference_deficit_round_robin(queues, length):
    lengths, shares = map(np.array, zip(*queues, (length, 16)))
    sent = [0] * len(lengths)
    deficits = [Fraction(0)] * len(lengths)
    history = [list(sent)]
    while sum(sent) < lengths.sum():
        for queue, share in enumerate(shares):
            deficits[queue] += Fraction(int(share), 16)
            while deficits[queue] >= 1 and sent[queue] < lengths[queue]:
                deficits[queue], sent[queue] = deficits[queue] - 1, sent[queue] + 1
                history.append(list(sent))
    assert DeficitRoundRobin(lengths, shares).sent(
        np.arange(len(history) + 2)
    ).tolist() == [*history, sent, sent]


def test_packs_each_token_once_and_preserves_corpus_mixture(spark):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 20_000),
        *(prose(rng, rng.randrange(200)) for _ in range(150)),
    ]
    rows = [
        (doc_id, text, rng.choice(["hot", "hot", "hot", "rare", "", None]))
        for doc_id, text in enumerate(texts)
    ]
    pieces = pack_mixture(
        table(spark, rows, "doc_id long, text string, source string"), vocabulary(), 100
    ).collect()

    tokens_by_doc = defaultdict(list)
    expected = encode_texts(vocabulary(), texts)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            len(tokens_by_doc[piece.doc_id]),
            len(expected[piece.doc_id]),
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == dict(enumerate(expected))

    windows = count_tokens_by_source(pieces, 100)
    cumulative = Counter()
    corpus_counts = sum(windows, Counter())
    for window in windows:
        cumulative += window
        for source, count in corpus_counts.items():
            assert cumulative[source] == pytest.approx(
                cumulative.total() * count / corpus_counts.total(), abs=3
            )


@pytest.mark.parametrize(("sources", "limit"), [(9, {"max_queues": 2}), (300, {})])
def test_preserves_small_source_shares_with_many_sources(spark, sources, limit):
    rng = Random(2)
    source_names = [None, *map(str, range(1, sources))]
    rows = [
        (doc_id, prose(rng, 10 + doc_id % sources % 40), source_names[doc_id % sources])
        for doc_id in range(600)
    ]
    docs = table(spark, rows, "doc_id long, text string, source string")
    pieces = pack_mixture(docs, vocabulary(), 1000, **limit).collect()
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == dict(
        enumerate(encode_texts(vocabulary(), (row[1] for row in rows)))
    )

    windows, cumulative = count_tokens_by_source(pieces, 1000), Counter()
    corpus_counts = sum(windows, Counter())
    for window in windows:
        cumulative += window
        progress = cumulative.total() / corpus_counts.total()
        assert (
            max(
                abs(cumulative[source] - progress * count)
                for source, count in corpus_counts.items()
            )
            <= 3
        )


def test_target_shares_hold_until_source_is_exhausted(spark):
    rng = Random(1)
    rows = [
        (doc_id, prose(rng, 30), ["code", "web", "a", "b", "c"][doc_id % 5])
        for doc_id in range(100)
    ]
    docs = table(spark, rows, "doc_id long, text string, source string")
    windows = count_tokens_by_source(
        pack_mixture(
            docs, vocabulary(), 64, {"code": 0.5, "web": 0.25}, max_queues=1
        ).collect(),
        64,
    )
    code_windows = [window for window in windows if window["code"]]
    assert 10 < len(code_windows) < len(windows)
    assert all(
        abs(window["code"] - 32) <= 2 and abs(window["web"] - 16) <= 2
        for window in code_windows[:-1]
    )
    assert sum(windows, Counter()).total() == sum(
        map(len, encode_texts(vocabulary(), (row[1] for row in rows)))
    )
    with pytest.raises(ValueError, match="positive share"):
        pack_mixture(docs, vocabulary(), 64, {"code": 1.0})


def test_duplicate_rows_and_null_ids_are_packed_and_padded(spark):
    docs = table(
        spark,
        [(7, "a", None), (7, "a", None), (None, "a", None)],
        "doc_id long, text string, source string",
    )
    ((token_id, end_id),) = encode_texts(vocabulary(), ["a"])
    for window, expected in (
        (7, [[token_id, end_id] * 3 + [9]]),
        (4, [[token_id, end_id] * 2, [token_id, end_id]]),
    ):
        sequences = assemble_sequences(
            pack_mixture(docs, vocabulary(), window), window, pad_id=9
        )
        assert [
            np.frombuffer(row.ids, "<u4").tolist()
            for row in sorted(sequences.collect())
        ] == expected


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_mixture(
            table(spark, [], "doc_id long, text string, source string"), vocabulary()
        ).collect()
        == []
    )
