"""From raw documents to packed training sequences, in five stages.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All but the last
return exactly the columns of `documents`. Every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.decontamination import find_contamination
from clickledger.llm.line_dedup import deduplicate_lines
from clickledger.llm.packing import assemble_sequences
from clickledger.llm.queries import held_out_languages, read_table, training_pieces
from clickledger.llm.simhash import simhash_components
from clickledger.llm.steps import broadcast_if_small, store_step
from clickledger.operators.keyed import lookup_join
from clickledger.session import build_session
from clickledger.sources.scratch import new_scratch_path, temporary_steps

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in `lang`.

    Rows with the same ID, including null, are dropped together. If no document has a `lang` label
    to train on, only documents without letters are dropped.
    """
    predictions = store_step(held_out_languages(docs))
    if predictions.where(F.col("score") > 0).isEmpty():
        return docs.select(*DOCUMENT_COLUMNS).where(F.col("text").rlike(r"\p{L}"))
    return _exclude_documents(docs, predictions.where("rejected"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, and drop documents that lose every line."""
    deduplicated = deduplicate_lines(docs.select(*DOCUMENT_COLUMNS)).where(
        "lines_kept > 0 OR lines_removed = 0"
    )
    return deduplicated.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row for the smallest ID in each SimHash cluster. Null IDs are dropped."""
    docs = docs.select(*DOCUMENT_COLUMNS).where(F.isnotnull("doc_id"))
    components = simhash_components(docs, shingle_words=4, max_distance=4)
    deduplicated = _exclude_documents(docs, components.where("doc_id != component_id"))
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return deduplicated
    return (
        deduplicated.groupBy("doc_id")
        .agg(F.max(F.struct(*DOCUMENT_COLUMNS)).alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Rows with the same ID are dropped together."""
    return _exclude_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per chunk with its token IDs."""
    return training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with temporary_steps():
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line, and write the padded sequences."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--inputs",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline"), args.inputs)
    ).write.parquet(args.output)


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = broadcast_if_small(excluded_docs.select("doc_id").distinct())
    return lookup_join(
        docs.select(*DOCUMENT_COLUMNS),
        excluded_ids,
        ["doc_id"],
        "left_anti",
        match_nulls=True,
    )


if __name__ == "__main__":
    main()
