"""Tests that token files preserve content and order through a write/read round trip."""

from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm import stream_vbyte
from clickledger.llm.token_files import (
    decode_frame,
    encode_frame,
    read_token_files,
    write_token_files,
)
from clickledger.llm.tokenization import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, encode_texts


def vocabulary() -> Vocabulary:
    return Vocabulary.load("word_bpe_49k.json", end_id=2)


def test_control_and_data_bytes_match_stream_vbyte_spec():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 0]))
    assert (control.tolist(), data.tolist()) == (
        [0b11_10_01_00, 0],
        [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 0],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_stream_vbyte_round_trips_uint32_values(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


def test_rejects_corrupt_frame():
    frame = encode_frame(pa.array([1]), np.array([2]), np.array([5, 6]))
    with pytest.raises(ValueError, match="Damaged"):
        decode_frame(frame[:-1] + b"\x07")


def test_corpus_round_trips_in_doc_id_order(spark, tmp_path):
    rng = Random(0)
    output_dir = tmp_path / "token files"
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 20_000),
        *(prose(rng, rng.randrange(100)) for _ in range(200)),
    ]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *((3 * index, text) for index, text in enumerate(texts)),
    ]
    write_token_files(
        table(spark, rng.sample(rows, len(rows))),
        str(output_dir),
        vocabulary(),
        tokens_per_frame=500,
    )
    (output_dir / "frames" / "00000001-lost.svb").write_bytes(
        b"made up: what a lost task left behind"
    )

    expected = encode_texts(vocabulary(), (text for _, text in rows))
    stored = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == expected
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(map(len, expected))
    )

    token_counts = Counter(token for ids in expected for token in ids)
    tokens_by_rank = np.fromfile(output_dir / "ranks.u32", "<u4").tolist()
    assert tokens_by_rank == sorted(
        range(vocabulary().size), key=lambda token: (-token_counts[token], token)
    )
    assert (
        sum(file.stat().st_size for file in (output_dir / "frames").iterdir())
        < 1.5 * token_counts.total()
    )


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), vocabulary())
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, []), str(tmp_path), vocabulary())
