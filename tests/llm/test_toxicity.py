"""Tests for the label model against ground truth and the classifier on held-out labels. All toxic text is synthetic."""

from random import Random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from clickledger.llm.queries import read_table, toxicity_scores
from clickledger.llm.toxicity.classifier import fit_toxicity_model, score_toxicity
from clickledger.llm.toxicity.examples import SampleBounds, sample_examples
from clickledger.llm.toxicity.label_model import fit_label_model
from clickledger.llm.toxicity.terms import extract_terms
from clickledger.llm.toxicity.voters import (
    apply_labelling_functions,
    default_labelling_functions,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table

LABEL_SCHEMA = "doc_id long, toxic int"


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.2
    rates = np.where(
        is_toxic[:, None], [0.9, 0.7, 0.6, 0.8, 0.5], [0.02, 0.05, 0.01, 0.03, 0.1]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.02)])
    vote_masks, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)
    model = fit_label_model(vote_masks, counts, 0 * counts, 0 * counts, np.ones(6))

    assert model.toxic_shares == pytest.approx(
        [is_toxic[fired].mean() for fired in votes.T], abs=0.04
    )
    assert (
        model.parents[5] == 4
        and model.correlations[4, 5] > 0.8
        and abs(model.correlations[0, 1]) < 0.05
    )
    correlated_posterior, independent_posterior = model.posterior([0b110000, 0b000011])
    assert correlated_posterior < 0.1 and independent_posterior > 0.7


def test_each_default_labelling_function_matches_only_its_category():
    examples = {
        "insult": "What an IDIOT.",
        "contempt": "utter filth",
        "profanity": "this is crap",
        "personal_attack": "you are such a potato",
        "threat": "I will punch you",
        "dismissal": "oh shut up",
        "masked_word": "what the h**k",
        "shouting": "STOP DOING THAT NOW!",
        "courtesy": "Thank you",
    }
    assert list(examples) == [
        function.name for function in default_labelling_functions()
    ]
    vote_masks = apply_labelling_functions(
        default_labelling_functions(),
        pa.array([*examples.values(), "scrap the idiom", None]),
    )
    assert vote_masks.tolist() == [1 << bit for bit in range(len(examples))] + [0, 0]


def test_learns_out_of_lexicon_terms_without_bias_from_duplicates(spark):
    rng = Random(0)
    duplicate_text = prose(rng, 20) + " lighthouse grumpkin"
    texts = [
        prose(rng, 30) + (doc_id % 5 == 0) * rng.choice([" idiot", " grumpkin"])
        for doc_id in range(400)
    ]
    texts += [duplicate_text] * 200
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(0, 600, 2)
    ]
    docs = table(
        spark,
        [
            *enumerate(texts),
            (0, texts[0]),
            (None, "no id"),
            *enumerate(EDGE_CASE_TEXTS, 600),
        ],
    )
    model = fit_toxicity_model(
        docs,
        table(spark, [*labels, labels[0], (1, None), (None, 1), (-7, 0)], LABEL_SCHEMA),
    )

    toxic = ["a GRUMPKIN!", f"{prose(rng, 100_000)} idiot", duplicate_text]
    clean = [*EDGE_CASE_TEXTS, "lighthouse", prose(rng, 100_000)]
    scores = dict(
        score_toxicity(table(spark, enumerate(toxic + clean)), model).collect()
    )
    assert [scores[doc_id] >= 0.5 for doc_id in sorted(scores)] == [True] * len(
        toxic
    ) + [False] * len(clean)


def test_oversized_sample_drops_documents_not_terms(spark):
    text = prose(Random(0), 500)
    terms = set(extract_terms(pa.array([text])).terms)
    docs = spark.createDataFrame(
        [(doc_id, text) for doc_id in range(40)], "doc_id long, text string"
    )
    labels = docs.selectExpr("doc_id", "1D AS label")
    examples = sample_examples(
        docs, labels, SampleBounds(rows=32, occurrences=10 * len(terms))
    )
    assert set(examples.terms) == terms
    assert (
        np.bincount(examples.found.rows).tolist() == [len(terms)] * 8
        and len(examples.labels) == 8
    )


def test_trains_with_weak_supervision_only(spark):
    rng = Random(1)
    toxic_terms = [" idiot", " scum", " crap", " shut up"]
    suffixes = [
        "".join(term for term in toxic_terms if doc_id % 5 == 0 and rng.random() < 0.6)
        for doc_id in range(500)
    ]
    docs = table(spark, enumerate(prose(rng, 20) + suffix for suffix in suffixes))
    scores = score_toxicity(
        docs, fit_toxicity_model(docs, table(spark, [], LABEL_SCHEMA))
    ).collect()
    assert all((row.score >= 0.5) == bool(suffixes[row.doc_id]) for row in scores)


def test_recall_and_false_positive_rate_on_held_out_labels(spark, sample_data):
    input_dir = sample_data / "sf0.1"
    scored = toxicity_scores(spark, input_dir).where("held_out")
    rows = scored.join(read_table(spark, input_dir, "labels"), "doc_id").collect()
    assert mean(row.predicted for row in rows if row.toxic) >= 0.9
    assert mean(row.predicted for row in rows if not row.toxic) <= 0.01


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = fit_toxicity_model(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert score_toxicity(table(spark, []), model).collect() == []
    assert (
        0 <= score_toxicity(table(spark, [(None, "idiot")]), model).first().score < 0.5
    )
