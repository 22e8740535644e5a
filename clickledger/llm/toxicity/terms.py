"""Extract hashed terms from text, for lexicon lookups and classifier features."""

import re
import unicodedata
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from clickledger.llm.arrays import parent_indices
from clickledger.llm.words import WordEncoder, combine_hashes

# Bytes of text to extract terms from at a time.
SLICE_BYTES = 2 << 20

_WORD = re.compile(r"\w+")
_KIND_MASK = 3


class TermKind(IntEnum):
    """The kind of a term, stored in the two lowest bits of its hash."""

    WORD = 0
    SHORT_STEM = 1
    LONG_STEM = 2
    WORD_PAIR = 3


_STEM_LENGTHS = {
    4: TermKind.SHORT_STEM,
    5: TermKind.SHORT_STEM,
    6: TermKind.LONG_STEM,
    7: TermKind.LONG_STEM,
}


@dataclass(frozen=True)
class Occurrences:
    """A sparse document-term matrix, stored as parallel `rows` and `terms` arrays."""

    rows: np.ndarray
    terms: np.ndarray

    def among(self, vocabulary: np.ndarray) -> "Occurrences":
        """Filter to terms in `vocabulary`, deduplicate per row, and replace each term with its vocabulary index."""
        term_indices = (
            pc.index_in(self.terms, pa.array(vocabulary, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(term_indices >= 0)
        flat_indices = np.sort(
            self.rows[matched] * len(vocabulary) + term_indices[matched]
        )
        return Occurrences(
            *np.divmod(
                flat_indices[np.diff(flat_indices, prepend=-1) > 0],
                max(len(vocabulary), 1),
            )
        )


def extract_terms(texts: pa.Array) -> Occurrences:
    """Extract all case-folded words, stems and bigrams. Stems are word prefixes, so they match inflected forms."""
    terms, offsets = _build_hasher()(texts)
    rows = parent_indices(offsets)
    is_word = get_term_kinds(terms) == TermKind.WORD
    words, word_rows = terms[is_word], rows[is_word]
    same_row = word_rows[:-1] == word_rows[1:]
    bigrams = combine_hashes(words[:-1], words[1:])[same_row] | TermKind.WORD_PAIR
    return Occurrences(
        np.concatenate([rows, word_rows[1:][same_row]]),
        np.concatenate([terms, bigrams]),
    )


def hash_word_terms(words: Iterable[str]) -> np.ndarray:
    return np.array(
        [_hash_term(_normalize_text(word), TermKind.WORD) for word in words], np.int64
    )


def get_term_kinds(terms: np.ndarray) -> np.ndarray:
    return terms & _KIND_MASK


def _hash_term(text: str, kind: TermKind) -> int:
    return xxh64_intdigest(text.encode()) >> 1 & ~_KIND_MASK | kind


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


@cache
def _build_hasher() -> WordEncoder:
    def hash_words_and_stems(text: str) -> bytes:
        terms = array("q")
        for word in _WORD.findall(_normalize_text(text)):
            terms.append(_hash_term(word, TermKind.WORD))
            terms.extend(
                _hash_term(word[:length], kind)
                for length, kind in _STEM_LENGTHS.items()
                if length <= len(word)
            )
        return terms.tobytes()

    return WordEncoder(lambda words: list(map(hash_words_and_stems, words)), np.int64)
