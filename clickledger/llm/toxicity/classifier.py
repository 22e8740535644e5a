"""Train a linear toxicity classifier on the label model's posteriors, and score a corpus with it."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.executors import Batches, map_batches
from clickledger.llm.arrays import slice_batches
from clickledger.llm.steps import store_step
from clickledger.llm.toxicity.examples import SampleBounds, sample_examples
from clickledger.llm.toxicity.label_model import LabelModel, fit_label_model
from clickledger.llm.toxicity.terms import SLICE_BYTES, Occurrences, extract_terms
from clickledger.llm.toxicity.voters import (
    LabellingFunction,
    apply_labelling_functions,
    get_lexicon_terms,
    mine_lexicons,
    default_labelling_functions,
)
from clickledger.operators.keyed import lookup_join
from clickledger.sources.scratch import temporary_steps

# The label model collects one row per distinct vote bitmask, so this caps it at about a million rows.
MAX_LABELLING_FUNCTIONS = 20

_TRAINING_STEPS = 300

# L1 penalties. Terms outside every lexicon are penalised more, so they need stronger evidence to get a weight.
_LISTED_TERM_PENALTY = 0.01
_OTHER_TERM_PENALTY = 0.4

# Labels of a few pseudo-examples with no terms, which keep the bias finite under perfect separation.
_BLANK_TARGETS = [1, 0, 0, 0, 0]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the presence of `terms`, with the labelling functions and label model used to train it."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    voters: list[LabellingFunction]
    label_model: LabelModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lfs: Sequence[LabellingFunction] | None = None,
    bounds: SampleBounds = SampleBounds(),
) -> ToxicityModel:
    """Fit a toxicity model to documents (`doc_id`, `text`), given `labels` (`doc_id`, `toxic`) for any subset.

    Lexicons mined from labelled documents are added to the labelling functions `lfs`, or to the defaults if
    `lfs` is None. All are applied to every document, and the label model is fitted to their votes. Its
    posteriors are then used as soft labels to train a logistic regression. Lexicon mining and the regression
    each use one sample limited by `bounds`. Labelling and scoring run on the full input.

    Null labels and rows with a null id are ignored. An id with conflicting labels is treated as toxic, and a
    duplicated id is sampled once. Without labels, training relies on the labelling functions alone; without
    documents, the model gives every text the same low score. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).where(F.isnotnull("doc_id"))
    gold_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean").cast("double")).alias("label"))
        .dropna()
    )
    with temporary_steps():
        gold_labels = store_step(gold_labels)
        mined_lfs = mine_lexicons(sample_examples(texts, gold_labels, bounds))
        lfs = [*(default_labelling_functions() if lfs is None else lfs), *mined_lfs]
        if len(lfs) > MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"There can be at most {MAX_LABELLING_FUNCTIONS} voters, the mined lexicons included"
            )
        label_model, posteriors = _infer_soft_labels(
            store_step(
                lookup_join(_compute_votes(texts, lfs), gold_labels, ["doc_id"])
            ),
            lfs,
        )
        examples = sample_examples(texts, posteriors, bounds)
    penalties = np.where(
        np.isin(examples.terms, get_lexicon_terms(lfs)),
        _LISTED_TERM_PENALTY,
        _OTHER_TERM_PENALTY,
    )
    weights, bias = _fit_logistic_regression(examples.found, examples.labels, penalties)
    return ToxicityModel(
        examples.terms[weights > 0], weights[weights > 0], bias, lfs, label_model
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the document as a whole is toxic.

    Term features are binary and independent of text length, so surrounding clean text does not dilute them.
    A null or empty text scores the same as one with no weighted terms. Every row is scored independently,
    regardless of its id. Other columns are ignored, and an empty input returns no rows.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            occurrences = extract_terms(batch["text"]).among(model.terms)
            scores = _predict_probabilities(
                occurrences, len(batch), model.weights, model.bias
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(texts, score_batches, "doc_id long, score double")


def _compute_votes(texts: DataFrame, lfs: list[LabellingFunction]) -> DataFrame:
    def label_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ballot": apply_labelling_functions(lfs, batch["text"]),
                }
            )

    return map_batches(texts, label_batches, "doc_id long, ballot long")


def _infer_soft_labels(
    votes: DataFrame, lfs: list[LabellingFunction]
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and each document's `label`: the gold label if known, else the posterior."""
    count_exprs = (
        F.count_if(F.col("label").eqNullSafe(label)) for label in (None, 0, 1)
    )
    counts_by_mask = (
        votes.groupBy("ballot").agg(*count_exprs).toArrow().sort_by("ballot")
    )
    vote_masks, *counts = (column.to_numpy() for column in counts_by_mask.columns)
    model = fit_label_model(vote_masks, *counts, np.array([lf.polarity for lf in lfs]))
    posteriors = votes.sparkSession.createDataFrame(
        pa.table({"ballot": vote_masks, "belief": model.posterior(vote_masks)})
    )
    scored = votes.join(F.broadcast(posteriors), "ballot")
    return model, scored.groupBy("doc_id").agg(
        F.max(F.coalesce("label", "belief")).alias("label")
    )


def _fit_logistic_regression(
    features: Occurrences, targets: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative, L1-penalised weights and a bias by minimising cross-entropy against soft `targets`.

    Uses Rprop (Riedmiller and Braun, 1993), which adapts each step size from the sign of the gradient
    and so suits terms with widely varying frequencies.
    """
    num_terms = len(penalties)
    targets = np.append(targets, _BLANK_TARGETS)
    params = np.zeros(num_terms + 1)
    step_sizes = np.full(num_terms + 1, 0.1)
    directions = np.zeros(num_terms + 1)
    for _ in range(_TRAINING_STEPS):
        errors = (
            _predict_probabilities(features, len(targets), params[:-1], params[-1])
            - targets
        )
        gradient = np.append(
            np.bincount(features.terms, errors[features.rows], num_terms) + penalties,
            errors.sum(),
        )
        sign_flipped = np.sign(gradient) * directions < 0
        step_sizes = np.minimum(step_sizes * np.where(sign_flipped, 0.5, 1.2), 1.0)
        directions = np.where(sign_flipped, 0, np.sign(gradient))
        params -= step_sizes * directions
        params[:-1].clip(0, out=params[:-1])
    return params[:-1], float(params[-1])


def _predict_probabilities(
    features: Occurrences, num_rows: int, weights: np.ndarray, bias: float
) -> np.ndarray:
    return np.exp(
        -np.logaddexp(
            0, -bias - np.bincount(features.rows, weights[features.terms], num_rows)
        )
    )
