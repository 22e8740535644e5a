"""Word-level text encoding that encodes each distinct word only once."""

from collections.abc import Callable
from itertools import islice
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from clickledger.llm.arrays import pack, unpack

# UTF-8 lead bytes that never start a whitespace character.
_WORD_START_BYTES = [
    byte for byte in range(0x21, 256) if byte not in (0xC2, 0xE1, 0xE2, 0xE3)
]
_BOUNDARY_TABLE = np.zeros((256, 256), bool)
_BOUNDARY_TABLE[np.ix_(list(b" \n"), _WORD_START_BYTES)] = True
_BOUNDARY_TABLE[
    np.ix_(list(ascii_letters.encode()), list(punctuation.replace("_", "").encode()))
] = True

_MAX_REMEMBERED_WORDS = 1_000_000
_MAX_REMEMBERED_LENGTH = 40


class WordEncoder:
    """Encodes each text as a numeric array by concatenating the encodings of its words.

    Texts are split before each space or line feed that precedes a word, and between an ASCII letter and
    punctuation. Splitting is lossless: words keep their surrounding whitespace. `encode_words` takes a list
    of such words and returns each one's encoding as bytes. A bounded cache avoids repeated work and never
    affects the result.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], list[bytes]], dtype: DTypeLike
    ):
        self._translate, self._dtype = encode_words, dtype
        self._remembered: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded values of all texts as one flat array, and each text's offset into it."""
        content, text_offsets = unpack(texts)
        split_offsets = _word_offsets(content, text_offsets)
        words = pack(content, split_offsets, pa.large_binary()).dictionary_encode()
        distinct_words = (
            words.dictionary.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoded = pa.array(self._look_up(distinct_words), pa.large_binary()).take(
            words.indices
        )
        values, word_offsets = unpack(encoded, self._dtype)
        return values, word_offsets[np.searchsorted(split_offsets, text_offsets)]

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self._remembered) > _MAX_REMEMBERED_WORDS:
            # Evict the newest entries, since common words tend to be cached first.
            self._remembered = dict(
                islice(self._remembered.items(), _MAX_REMEMBERED_WORDS // 2)
            )
        encodings = list(map(self._remembered.get, words))
        cache_misses = [i for i, encoding in enumerate(encodings) if encoding is None]
        for i, encoding in zip(
            cache_misses, self._translate([words[i] for i in cache_misses])
        ):
            encodings[i] = encoding
            if len(words[i]) <= _MAX_REMEMBERED_LENGTH:
                self._remembered[words[i]] = encoding
        return encodings


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into one, using the SplitMix64 mixing constants."""
    mixed = first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.view(
        np.uint64
    )
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ mixed >> 27).view(np.int64)


def _word_offsets(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each word, followed by the end offset of the last."""
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = _BOUNDARY_TABLE.take(
        content[:-1].astype(np.uint16) << 8 | content[1:]
    )
    is_boundary[text_offsets] = False
    boundaries = np.flatnonzero(is_boundary)
    is_split = np.zeros_like(is_boundary)
    is_split[boundaries - (content[boundaries - 1] <= ord(" "))] = is_split[
        text_offsets
    ] = True
    return np.flatnonzero(is_split)
