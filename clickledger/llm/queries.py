"""Queries that run each operator with its production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.cross_entropy import cross_entropy_difference
from clickledger.llm.decontamination import flag_contamination
from clickledger.llm.html.extraction import (
    generate_synthetic_pages,
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from clickledger.llm.language import fit_language_model, identify_languages
from clickledger.llm.line_dedup import deduplicate_lines
from clickledger.llm.packing import pack_mixture
from clickledger.llm.sampling import bounded_sample
from clickledger.llm.simhash import simhash_components
from clickledger.llm.steps import broadcast_if_small, store_step
from clickledger.llm.token_files import read_token_files, write_token_files
from clickledger.llm.tokenization import Vocabulary
from clickledger.llm.top_k import quantize, top_inner_products
from clickledger.llm.toxicity.classifier import fit_toxicity_model, score_toxicity
from clickledger.operators.keyed import lookup_join
from clickledger.sources.scratch import new_scratch_path

# Brute-force DuckDB equivalent of `nearest_embeddings`.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences that match the corpus's source mixture and return each piece's position."""
    return training_pieces(read_table(spark, folder, "documents")).drop("ids")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines that differ from an earlier line by at most one word."""
    return deduplicate_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def quality_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by cross-entropy under the subset labelled high quality, minus that under the full corpus."""
    labels = (
        read_table(spark, folder, "labels")
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("is_target"))
    )
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return cross_entropy_difference(
        lookup_join(docs, broadcast_if_small(labels.where("is_target")), ["doc_id"])
    )


def page_main_texts(
    spark: SparkSession, folder: str, own_pages: int = 300, layouts: int = 2000
) -> DataFrame:
    """Extract main text with a tree model trained on `own_pages` sampled pages and `layouts` synthetic pages."""
    pages = read_table(spark, folder, "pages")
    sampled_ids = F.broadcast(
        bounded_sample(pages.select("page_id"), "page_id", own_pages)
    )
    labelled = label_by_markup(pages.join(sampled_ids, "page_id", "left_semi")).union(
        generate_synthetic_pages(spark, layouts)
    )
    texts = extract_main_text(pages, fit_extractor(store_step(labelled)))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document holds a benchmark item, word for word or with other numbers, names and units."""
    return flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of them from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs.where(~held_out), read_table(spark, folder, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours by inner product for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def token_file_contents(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read back each document's offset, length and checksum."""
    output_path = output_path or new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_path,
        Vocabulary.load("word_bpe_49k.json", end_id=2),
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, holding out one third of them from training."""
    return held_out_languages(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute SimHash fingerprints over four-word shingles and group documents linked within Hamming distance 4."""
    groups = simhash_components(
        read_table(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` into sequences of 2,048 byte-level BPE tokens and return each piece with its ids and checksum."""
    pieces = pack_mixture(
        docs, Vocabulary.load("byte_bpe_50k.json", end_id=1), window=2048
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of all `docs` with a model trained on those that are not `held_out`."""
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
