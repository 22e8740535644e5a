"""Test each pipeline stage's filtering and its handling of edge cases and empty tables. All text is synthetic."""

from random import Random

import corpus_pipeline
from clickledger.llm.steps import store_step
from tests.llm.corpus import prose, table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(
    spark, folder, documents: list[tuple], benchmark_items: list[str]
) -> str:
    table(spark, documents, DOCUMENT_SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    table(spark, enumerate(benchmark_items), "item_id long, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = Random(0)
    long_text = prose(rng, 5000)
    footer = prose(rng, 12)
    benchmark_item = prose(rng, 30)
    texts = {doc_id: prose(rng, 80) for doc_id in range(30)} | {
        30: long_text,
        31: f"{prose(rng, 50)}\n{footer}",
        32: f"{(unique_line := prose(rng, 50))}\n{footer} again",
        40: None,
        41: "数据处理" * 100,
        50: long_text,
        60: f"{prose(rng, 2)} {long_text}",
        None: prose(rng, 80),
        70: f"{prose(rng, 40)} {benchmark_item} {prose(rng, 40)}",
    }
    rows = [
        (doc_id, text, "aa" if doc_id in range(30) else None, None, None)
        for doc_id, text in texts.items()
    ]
    folder = write_tables(spark, tmp_path, [*rows, rows[0]], [benchmark_item])

    docs_df, expected_ids = spark.read.parquet(f"{folder}/documents.parquet"), set(
        texts
    )
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{40, 41}, {50}, {60, None}, {70}]
    ):
        docs_df, expected_ids = (
            store_step(stage(spark, docs_df, folder)),
            expected_ids - dropped_ids,
        )
        assert docs_df.dtypes == [
            tuple(column.split()) for column in DOCUMENT_SCHEMA.split(", ")
        ]
        assert {row.doc_id for row in docs_df.collect()} == expected_ids
    assert docs_df.count() == len(expected_ids)
    assert docs_df.where("doc_id = 32").select("text", "n_chars").first() == (
        unique_line,
        len(unique_line),
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect()
    } == expected_ids


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = table(
        spark,
        [(1, "some words", None, None, None), (2, "123", None, None, None)],
        DOCUMENT_SCHEMA,
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs_df, "").collect()
    ] == [1]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
