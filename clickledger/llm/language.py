"""Nearest-centroid language identification, with multiple TF-IDF centroids per language."""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.executors import Batches, map_batches, map_groups
from clickledger.llm.arrays import lengths_to_offsets, parent_indices, slice_batches
from clickledger.llm.sampling import uniform_hash

UNDETERMINED = "und"

_SLICE_BYTES = 1 << 18
_LONGEST_NGRAM = 3
_CLUSTERING_PASSES = 10
# Oversample so that sampling variance does not leave a language with no rows.
_OVERSAMPLE_ROWS = 50
_PADDING = " " * (_LONGEST_NGRAM - 1)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalized centroids over hashed character n-grams. Model size is independent of corpus size.

    `usual` maps each language to log2 text lengths and the mean similarity of training texts at each length.
    The baseline depends on length because short texts are far from every centroid, regardless of language.
    """

    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    usual: dict[str, tuple[list[float], list[float]]]

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid's language and cosine similarity for each row of n-gram counts."""
        if not len(self.languages):
            return np.full(len(counts), UNDETERMINED, object), np.zeros(len(counts))
        similarities = _tfidf_vectors(counts, self.idf) @ self.centroids.T
        return self.languages[similarities.argmax(axis=1)], similarities.max(
            axis=1
        ).clip(0, 1).round(9)

    def usual_similarity(
        self, languages: np.ndarray, letter_counts: np.ndarray
    ) -> np.ndarray:
        """Interpolate the baseline centroid similarity for each text's language and length."""
        baselines = np.ones(len(languages))
        for language in self.usual.keys() & set(languages):
            lengths, similarities = self.usual[language]
            mask = languages == language
            baselines[mask] = np.interp(
                np.log2(1 + letter_counts[mask]), [0, *lengths], [0, *similarities]
            )
        return baselines


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    rows_per_language: int = 1000,
    hash_bits: int = 13,
    max_languages: int = 1000,
) -> LanguageModel:
    """Fit a language identification model on labelled documents (`text`, `lang`).

    Document frequencies and baseline similarities use all rows. Each language's centroids are fitted with
    spherical k-means on at most `rows_per_language` distinct texts, sampled by hash.
    To bound the model size, more than `max_languages` distinct labels raise a ValueError.

    Rows with a null `lang`, or a text that is null or has no letters, are skipped. If no rows remain,
    the model has no languages. Other columns are ignored.
    """
    train_df = docs.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    train_df = train_df.where(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    if docs.select("lang").dropna().distinct().count() > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    idf = _compute_idf(train_df, 1 << hash_bits)
    fit_centroids = partial(
        _cluster_language,
        idf=idf,
        clusters=centroids_per_language,
        max_rows=rows_per_language,
    )
    centroid_rows = map_groups(
        _sample_per_language(train_df, rows_per_language),
        "lang",
        fit_centroids,
        "lang string, centroid binary",
    ).collect()
    centroid_rows.sort()
    centroids = np.array(
        [np.frombuffer(row.centroid) for row in centroid_rows]
    ).reshape(-1, len(idf))
    model = LanguageModel(
        idf, np.array([row.lang for row in centroid_rows], object), centroids, {}
    )
    return replace(model, usual=_baseline_similarities(train_df, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_relative_similarity: float = 0.4
) -> DataFrame:
    """Predict the language of each document (`doc_id`, `text`).

    Returns `doc_id`, `lang_pred`, `score` and `rejected`. `lang_pred` is the language of the nearest
    centroid, with ties broken alphabetically, and `score` is the cosine similarity to it. A text is `rejected`
    if its score is below `min_relative_similarity` times the baseline for its language and length.

    A text that is null or has no letters is labelled `und`, scored 0 and rejected, as is every text if the
    model has no languages. Long texts are not truncated. Each row is scored independently of its id.
    Other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Batches) -> Batches:
        for batch, counts, letter_counts in _ngram_counts(
            batches, len(broadcast_model.value.idf)
        ):
            languages, scores = broadcast_model.value.nearest(counts)
            meets_threshold = (
                scores
                >= min_relative_similarity
                * broadcast_model.value.usual_similarity(languages, letter_counts)
            )
            labels = pa.array(
                np.where(letter_counts > 0, languages, UNDETERMINED), pa.string()
            )
            columns = [
                batch["doc_id"],
                labels,
                scores * (letter_counts > 0),
                ~(meets_threshold & (letter_counts > 0) & (scores > 0)),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "lang_pred", "score", "rejected"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(
        texts,
        predict_batches,
        "doc_id long, lang_pred string, score double, rejected boolean",
    )


def _compute_idf(train_df: DataFrame, dimensions: int) -> np.ndarray:
    def count_doc_frequencies(batches: Batches) -> Batches:
        doc_counts = np.zeros(dimensions + 1, np.int64)
        for _, counts, _ in _ngram_counts(batches, dimensions):
            doc_counts += np.append(np.count_nonzero(counts, axis=0), len(counts))
        yield pa.record_batch(
            {"ngram": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    # The extra entry at the end holds the total document count.
    doc_frequencies = np.zeros(dimensions + 1)
    partial_counts = map_batches(
        train_df.select("text"), count_doc_frequencies, "ngram long, texts long"
    )
    for ngram, doc_count in partial_counts.groupBy("ngram").sum("texts").collect():
        doc_frequencies[ngram] = doc_count
    return 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1]))


def _sample_per_language(train_df: DataFrame, rows_per_language: int) -> DataFrame:
    """Sample roughly `rows_per_language` distinct texts per language by hash. Only sampled texts are shuffled."""
    hashed = train_df.withColumn("draw", uniform_hash("text"))
    language_counts = F.broadcast(
        hashed.groupBy("lang").agg(F.count_distinct("draw").alias("texts"))
    )
    sampled = hashed.join(language_counts, "lang").where(
        F.col("draw") * F.col("texts") < rows_per_language + _OVERSAMPLE_ROWS
    )
    return sampled.select("lang", "draw", "text").distinct()


def _cluster_language(
    sample: pa.Table, idf: np.ndarray, clusters: int, max_rows: int
) -> pa.Table:
    ngram_batches = _ngram_counts(
        sample.sort_by("draw").slice(0, max_rows).to_batches(), len(idf)
    )
    vectors = np.concatenate(
        [
            _tfidf_vectors(counts, idf).astype(np.float32)
            for _, counts, _ in ngram_batches
        ]
    )
    assignments = np.arange(len(vectors)) % min(clusters, 1 + len(vectors) // 10)
    for _ in range(_CLUSTERING_PASSES):
        centroids = _l2_normalize(
            (np.unique(assignments)[:, None] == assignments).astype(np.float32)
            @ vectors
        )
        assignments = (vectors @ centroids.T).argmax(axis=1)
    serialized = [centroid.astype(float).tobytes() for centroid in centroids]
    return pa.table(
        {"lang": [sample["lang"][0].as_py()] * len(serialized), "centroid": serialized}
    )


def _baseline_similarities(
    train_df: DataFrame, model: LanguageModel
) -> dict[str, tuple[list[float], list[float]]]:
    broadcast_model = train_df.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for _, counts, letter_counts in _ngram_counts(
            batches, len(broadcast_model.value.idf)
        ):
            languages, scores = broadcast_model.value.nearest(counts)
            columns = [
                pa.array(languages, pa.string()),
                np.log2(1 + letter_counts).round(),
                scores,
            ]
            yield pa.record_batch(columns, names=["lang", "length", "score"])

    scores_df = map_batches(
        train_df.select("text"),
        score_batches,
        "lang string, length double, score double",
    )
    baselines = {}
    for language, length, score in sorted(
        scores_df.groupBy("lang", "length").avg("score").collect()
    ):
        lengths, scores = baselines.setdefault(language, ([], []))
        lengths.append(length)
        scores.append(round(score, 6))
    return baselines


def _ngram_counts(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batch slices with the hashed character n-gram counts and letter count of each text."""
    for batch in slice_batches(
        batches, "text", _SLICE_BYTES, bytes_per_row=dimensions // 4
    ):
        texts = [
            f"{_PADDING}{text or ''}{_PADDING}" for text in batch["text"].to_pylist()
        ]
        joined = "".join([*texts, _PADDING])
        offsets = lengths_to_offsets(list(map(len, texts)))
        counts = np.zeros((len(batch), dimensions))
        letter_counts = np.zeros(len(batch))
        for start in range(0, offsets[-1], _SLICE_BYTES):
            end = min(start + _SLICE_BYTES, offsets[-1])
            _add_ngrams(
                counts,
                letter_counts,
                joined[start : end + len(_PADDING)],
                offsets.clip(start, end) - start,
            )
        # N-grams with no letters, including those that span two texts, all hash to bucket zero.
        counts[:, 0] = 0
        yield batch, counts, letter_counts


def _add_ngrams(
    counts: np.ndarray, letter_counts: np.ndarray, chunk: str, offsets: np.ndarray
) -> None:
    """Update the counts in place with the n-grams and letters starting between `offsets` in concatenated text."""
    lowercase, is_letter = _code_point_tables()
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    dimensions = counts.shape[1]
    letter_counts += np.diff(lengths_to_offsets(is_letter.take(code_points))[offsets])
    symbols = lowercase.take(code_points)
    row_starts = parent_indices(offsets) * dimensions
    hashes = np.zeros(len(row_starts), np.uint32)
    for position in range(_LONGEST_NGRAM):
        hashes = (
            hashes ^ hashes >> 15 ^ symbols[position:][: len(hashes)] << position
        ) * _GOLDEN_RATIO
        flat_indices = row_starts + (hashes >> (33 - dimensions.bit_length()))
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)


def _tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-12)[:, None]
    return vectors


@cache
def _code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables by code point: the lowercase form (zero unless a letter or mark) and a letter mask."""
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(sys.maxunicode + 1)
        ]
    )
    letters_and_marks = np.flatnonzero((categories == "L") | (categories == "M"))
    lowercase = np.zeros(len(categories), np.uint32)
    lowercase[letters_and_marks] = [
        ord(chr(code_point).lower()[0]) for code_point in letters_and_marks.tolist()
    ]
    return lowercase, categories == "L"
