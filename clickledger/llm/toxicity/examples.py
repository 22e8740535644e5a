"""Bounded sampling of labelled documents for lexicon mining and classifier training."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.executors import Batches, map_batches
from clickledger.llm.arrays import slice_batches
from clickledger.llm.sampling import bounded_sample
from clickledger.llm.steps import store_step
from clickledger.llm.toxicity.terms import SLICE_BYTES, Occurrences, extract_terms


@dataclass(frozen=True)
class SampleBounds:
    """Sample limits: `rows` labelled documents, chosen by id hash, and total `occurrences` of discriminative terms.

    Both are enforced by sampling fewer documents. A sampled document keeps all of its discriminative terms.
    """

    rows: int = 20_000
    occurrences: int = 4_000_000


@dataclass(frozen=True)
class TrainingExamples:
    """A vocabulary (`terms`), its occurrences by row and term index (`found`), and a label in [0, 1] per row."""

    terms: np.ndarray
    found: Occurrences
    labels: np.ndarray


def sample_examples(
    texts: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> TrainingExamples:
    """Sample the `texts` that have a `label` and extract their discriminative terms.

    A term is discriminative if it occurs in more than one toxic document, and in more toxic than clean ones.
    """
    sampled_labels = store_step(
        bounded_sample(labels.join(texts, "doc_id", "left_semi"), "doc_id", bounds.rows)
    )
    sampled_docs = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    sampled_docs = store_step(sampled_docs)

    vocabulary = _select_discriminative_terms(sampled_docs)
    while (vocabulary.agg(F.sum("rows")).first()[0] or 0) > bounds.occurrences:
        sampled_labels = store_step(
            bounded_sample(sampled_labels, "doc_id", sampled_labels.count() // 2)
        )
        sampled_docs = sampled_docs.join(
            F.broadcast(sampled_labels), "doc_id", "left_semi"
        )
        vocabulary = _select_discriminative_terms(sampled_docs)

    terms = (
        vocabulary.toArrow()
        .sort_by([("toxic", "descending"), ("term", "ascending")])["term"]
        .to_numpy()
    )
    pairs = map_batches(
        sampled_docs, partial(_find_terms, terms=terms), "doc_id long, place long"
    ).toArrow()
    pairs = pairs.sort_by([("doc_id", "ascending"), ("place", "ascending")])
    sample = sampled_labels.toArrow().sort_by("doc_id")
    rows = np.searchsorted(sample["doc_id"].to_numpy(), pairs["doc_id"].to_numpy())
    return TrainingExamples(
        terms, Occurrences(rows, pairs["place"].to_numpy()), sample["label"].to_numpy()
    )


def _select_discriminative_terms(sampled_docs: DataFrame) -> DataFrame:
    counts = map_batches(
        sampled_docs, _count_terms, "term long, toxic long, rows long"
    ).groupBy("term")
    totals = counts.agg(F.sum("toxic").alias("toxic"), F.sum("rows").alias("rows"))
    return store_step(totals.where("toxic > 1 AND 2 * toxic > rows"))


def _count_terms(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        occurrences = extract_terms(batch["text"])
        vocabulary = pa.array(occurrences.terms).unique().to_numpy()
        occurrences = occurrences.among(vocabulary)
        toxic_counts = np.bincount(
            occurrences.terms[batch["label"].to_numpy()[occurrences.rows] > 0.5],
            minlength=len(vocabulary),
        )
        yield pa.record_batch(
            {
                "term": vocabulary,
                "toxic": toxic_counts,
                "rows": np.bincount(occurrences.terms),
            }
        )


def _find_terms(batches: Batches, terms: np.ndarray) -> Batches:
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        occurrences = extract_terms(batch["text"]).among(terms)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(occurrences.rows),
                "place": occurrences.terms,
            }
        )
