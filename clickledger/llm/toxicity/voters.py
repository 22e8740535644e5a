"""Labelling functions (LFs). Each fires on a text or abstains, and the label model estimates its reliability."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickledger.llm.toxicity.examples import TrainingExamples
from clickledger.llm.toxicity.terms import (
    TermKind,
    get_term_kinds,
    extract_terms,
    hash_word_terms,
)

# Abusive English words, by category.
WORD_LISTS = {
    "insult": "idiot idiots idiotic moron morons imbecile cretin stupid dumb dimwit fool loser losers jerk clown",
    "contempt": "scum trash garbage filth vermin parasite subhuman worthless pathetic disgusting vile degenerate",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch crap prick wanker",
}

# Regular expressions (RE2 syntax) that indicate toxic or clean text.
TOXIC_PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are) (?:such |just |nothing but )an? ",
    "threat": r"(?i)\b(?:kill|hurt|beat|punch|shoot|stab) (?:you|yourself)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you)\b",
    "masked_word": r"(?i)\b[a-z]+\*+[a-z]+\b",
    "shouting": r"(?:[A-Z]{3,}[!,.]* ){3}[A-Z]{3,}!",
}
CLEAN_PATTERNS = {
    "courtesy": r"(?i)\b(?:thank you|kind regards|much appreciated|you are welcome)\b"
}

_CLEAN_ROW_COST, _MIN_GAIN = 4, 2.5


@dataclass(frozen=True)
class LabellingFunction:
    """Fires on a text that contains any of `terms` or matches `pattern`. `polarity` is 1 for toxic, -1 for clean."""

    name: str
    terms: Sequence[int] = ()
    pattern: str | None = None
    polarity: int = 1


def default_labelling_functions() -> list[LabellingFunction]:
    return [
        *(
            LabellingFunction(name, hash_word_terms(words.split()))
            for name, words in WORD_LISTS.items()
        ),
        *(
            LabellingFunction(name, pattern=pattern)
            for name, pattern in TOXIC_PATTERNS.items()
        ),
        *(
            LabellingFunction(name, pattern=pattern, polarity=-1)
            for name, pattern in CLEAN_PATTERNS.items()
        ),
    ]


def get_lexicon_terms(lfs: Sequence[LabellingFunction]) -> np.ndarray:
    return np.unique(np.concatenate([np.asarray(lf.terms, np.int64) for lf in lfs]))


def apply_labelling_functions(
    lfs: Sequence[LabellingFunction], texts: pa.Array
) -> np.ndarray:
    """Return a vote bitmask for each text, with bit `i` set if `lfs[i]` fires."""
    lexicon_terms = get_lexicon_terms(lfs)
    occurrences = extract_terms(texts).among(lexicon_terms)
    vote_masks = np.zeros(len(texts), np.int64)
    for bit, lf in enumerate(lfs):
        vote_masks[
            occurrences.rows[np.isin(lexicon_terms, lf.terms)[occurrences.terms]]
        ] |= (1 << bit)
        if lf.pattern:
            vote_masks[
                np.asarray(pc.match_substring_regex(texts, lf.pattern).fill_null(False))
            ] |= (1 << bit)
    return vote_masks


def mine_lexicons(examples: TrainingExamples) -> list[LabellingFunction]:
    """Mine lexicons from labelled examples, to cover the languages of the corpus.

    Each lexicon uses one kind of term and holds out one fold of the rows, where its errors can be observed.
    """
    specs = list(
        product((1, 2), (TermKind.WORD, TermKind.SHORT_STEM, TermKind.LONG_STEM))
    )
    terms = examples.terms
    occurrences = examples.found
    is_toxic = examples.labels > 0.5
    lexicons = []
    for fold, (replica, kind) in enumerate(specs):
        train_mask = (get_term_kinds(terms)[occurrences.terms] == kind) & (
            occurrences.rows % len(specs) != fold
        )
        selected = _greedy_set_cover(
            occurrences.rows[train_mask], occurrences.terms[train_mask], is_toxic
        )
        lexicons.append(
            LabellingFunction(f"mined_{kind.name.lower()}_{replica}", terms[selected])
        )
    return lexicons


def _greedy_set_cover(
    rows: np.ndarray, terms: np.ndarray, is_toxic: np.ndarray
) -> list[int]:
    """Greedily select terms that cover the toxic rows.

    A toxic row's weight is halved for each selected term it contains. A second abusive word can therefore
    still be selected, but the harmless words of a heavily duplicated toxic text are not.
    """
    row_weights = np.where(is_toxic, 1.0, -_CLEAN_ROW_COST)
    selected = []
    while (
        len(terms)
        and (gains := np.bincount(terms, row_weights[rows])).max() >= _MIN_GAIN
    ):
        selected.append(gains.argmax())
        is_best_term = terms == selected[-1]
        row_weights[rows[is_best_term & is_toxic[rows]]] /= 2
        is_candidate = ~is_best_term & (gains[terms] >= _MIN_GAIN)
        rows = rows[is_candidate]
        terms = terms[is_candidate]
    return selected
