"""Tokenize whole documents using a vocabulary file from the `tokenizers` library."""

import json
import os
from array import array
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from clickledger.executors import Batches, map_batches
from clickledger.llm.arrays import pack, slice_batches, unpack
from clickledger.llm.words import WordEncoder

_SLICE_BYTES, _TEXTS_PER_CALL = 4 << 20, 4096

# The word-level BPE split pattern, and the normalizers that need no context across word boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from `folder` (default `$TOKENIZER_DIR`). Executors do not need the file."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    @cached_property
    def size(self) -> int:
        """The vocabulary size: the highest token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


def tokenize(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the `text` column with `n_tokens` and `ids`, a binary-packed array of `vocabulary.dtype`.

    The end-of-document token is appended to every document, so null or empty text has exactly one token.
    Special token strings are encoded as plain text, so a document cannot inject special tokens.
    """
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    dtype = vocabulary.dtype

    def encode(batches: Batches) -> Batches:
        encoder = _build_encoder(vocabulary.definition, dtype)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ids, offsets = encoder(batch["text"])
            ids = np.insert(ids, offsets[1:], vocabulary.end_id)
            offsets = offsets + np.arange(len(offsets))
            columns = {field.name: batch[field.name] for field in passthrough_fields}
            yield pa.record_batch(
                columns | {"n_tokens": np.diff(offsets), "ids": pack(ids, offsets)}
            )

    passthrough_ddl = "".join(
        f"`{field.name}` {field.dataType.simpleString()}, "
        for field in passthrough_fields
    )
    return map_batches(df, encode, f"{passthrough_ddl}n_tokens long, ids binary")


@lru_cache(maxsize=1)
def _build_encoder(definition: str, dtype: np.dtype):
    # Each task gets one core; by default the library would start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[bytes]:
        chunks = (
            texts[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encodings = (
            enc
            for chunk in chunks
            for enc in tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
        )
        return [array(dtype.char, encoding.ids).tobytes() for encoding in encodings]

    if _supports_per_word_encoding(json.loads(definition)):
        return WordEncoder(encode, dtype)
    return lambda texts: unpack(
        pa.array(encode(texts.fill_null("").to_pylist()), pa.large_binary()), dtype
    )


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether the tokenizer is known to encode a word identically in isolation and in context."""
    normalizer = definition.get("normalizer") or {"normalizers": []}
    splitter = definition.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer])
    splitters = splitter.get("pretokenizers", [splitter])
    first = splitters[0]
    uses_byte_level_regex = first.get("type") == "ByteLevel" and first.get(
        "use_regex", True
    )
    uses_word_regex = first == {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return bool(
        (
            uses_byte_level_regex
            and not normalizers
            or uses_word_regex
            and all(step in _WORD_LOCAL_NORMALIZERS for step in normalizers)
        )
        and all(
            step.get("type") in ("Split", "ByteLevel")
            and not step.get("add_prefix_space")
            for step in splitters
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
