"""Test language identification on held-out text, text that should be rejected, and edge-case rows."""

from random import Random
from statistics import mean

import pytest

from clickledger.llm.language import fit_language_model, identify_languages
from clickledger.llm.queries import document_languages, read_table
from tests.llm.corpus import table

# Synthetic languages. The last uses two scripts, so a single centroid would fit neither.
SYLLABLES = {
    "aa": ["ka lo mi nu pe ra"],
    "bb": ["sch ung ei ver tz öl"],
    "cc": ["qui eau ré ç oi ment", "да не жи шу бо ля"],
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_text(rng: Random, syllables: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def generate_examples(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    labels = enumerate(rng.choices(list(SYLLABLES), k=count))
    return [
        (
            doc_id,
            generate_text(rng, rng.choice(SYLLABLES[lang]), rng.randint(4, 90)),
            lang,
        )
        for doc_id, lang in labels
    ]


def test_classifies_unseen_text_and_rejects_unknown_languages(spark):
    invalid_rows = [
        (1, None, "aa"),
        (2, "123", "digits"),
        (3, "kalo", None),
        (None, "", None),
    ]
    model = fit_language_model(
        table(spark, generate_examples(0, 300) + invalid_rows, LABELLED_SCHEMA),
        rows_per_language=80,
    )
    assert (
        set(model.languages) == set(SYLLABLES) and list(model.languages).count("cc") > 1
    )

    rng, unseen = Random(2), generate_examples(1, 100)
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, "1 + 2 😀"),
        (-4, generate_text(rng, "xy wz gj fh dd yx", 200)),
        (-5, "数据处理" * 50),
    ]
    long_docs = [
        (
            -6,
            generate_text(rng, SYLLABLES["aa"][0], 500)
            + " "
            + generate_text(rng, SYLLABLES["bb"][0], 100_000),
        )
    ]
    rows = (
        [row[:2] for row in unseen]
        + edge_cases
        + long_docs
        + [(None, unseen[0][1].upper()), unseen[0][:2]]
    )
    results = identify_languages(table(spark, rows), model).collect()
    predictions = {row.doc_id: row for row in results}
    assert len(results) == len(rows) and all(0 <= row.score <= 1 for row in results)
    assert all(
        (predictions[doc_id].lang_pred, predictions[doc_id].rejected) == (lang, False)
        for doc_id, _, lang in unseen
    )
    assert {predictions[doc_id][1:] for doc_id in (-1, -2, -3)} == {("und", 0.0, True)}
    assert all(
        predictions[doc_id].rejected and predictions[doc_id].lang_pred in SYLLABLES
        for doc_id in (-4, -5)
    )
    assert (
        predictions[-6].lang_pred == "bb"
        and predictions[None][1:] == predictions[0][1:]
    )


def test_classifies_and_accepts_held_out_sample_documents(spark, sample_data):
    folder = sample_data / "sf0.01"
    rows = (
        document_languages(spark, folder)
        .join(read_table(spark, folder, "documents"), "doc_id")
        .collect()
    )
    assert mean(row.lang_pred == row.lang for row in rows if row.held_out) >= 0.97
    assert mean(row.rejected for row in rows) <= 0.01


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert identify_languages(table(spark, [(1, "text")]), model).collect() == [
        (1, "und", 0.0, True)
    ]
    assert identify_languages(table(spark, []), model).collect() == []


def test_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            table(spark, generate_examples(0, 30), LABELLED_SCHEMA), max_languages=2
        )
