"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

The n-gram counts are as large as the corpus, so they are never collected to the driver. Documents are
encoded in blocks. Each block sends partial counts of its distinct n-grams to the shards that own them and
receives the corpus-wide totals. Each n-gram is therefore shuffled once per block, regardless of frequency.
"""

import re
from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from clickledger.executors import Batches, map_batches, map_groups
from clickledger.llm.arrays import (
    compress,
    decompress,
    lengths_to_offsets,
    parent_indices,
    pack,
    slice_batches,
    unpack,
)
from clickledger.llm.steps import store_step
from clickledger.llm.words import WordEncoder, combine_hashes
from clickledger.operators.frames import union_by_name
from clickledger.operators.keyed import lookup_join
from clickledger.session import get_shuffle_partitions
from clickledger.sources.scratch import temporary_steps

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_START, _END, _UNKNOWN = 1, 2, 3
_NGRAMS_PER_SHARD, _PASSES = 1 << 22, 3

# One row per block: its documents, its distinct word hashes, and each token's index into them (compressed).
_BLOCKS_SCHEMA = (
    "doc_ids array<long>, is_target array<boolean>, lengths array<long>,"
    " words array<long>, target_uses array<long>, codes binary"
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, target_entropy double, background_entropy double"
)


@dataclass(frozen=True)
class _ModelParams:
    """Parameters of both models, excluding their n-gram counts. Tuples are (target, background)."""

    order: int
    smoothing: float
    vocabulary: int
    tokens: tuple[int, int]
    documents: tuple[int, int]

    @property
    def count_type(self) -> np.dtype:
        return np.min_scalar_type(self.tokens[1])


def cross_entropy_difference(
    docs: DataFrame,
    order: int = 2,
    min_target_count: int = 2,
    smoothing: float = 200.0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Score each document (`doc_id`, `text`, `is_target`) by its similarity to the target set versus the corpus.

    Two n-gram models of the given `order` are trained, one on the target documents and one on all documents.
    They are otherwise identical. Their shared vocabulary contains the lowercased words and punctuation runs
    that occur at least `min_target_count` times in the target, plus an unknown and an end-of-text token.
    Background counts are scaled to the target size, and each order is smoothed towards the next lower order
    with a weight of `smoothing` tokens. Scoring is leave-one-out: a document's own n-grams are excluded.

    Returns `doc_id`, `n_tokens`, `target_entropy` and `background_entropy` in bits per token, and `score`,
    the target entropy minus the background entropy. Lower scores are more similar to the target.

    Null or empty text yields only the end token, and long text is not truncated. A null `is_target` is false;
    without target documents, every word is unknown. Every row is counted and scored regardless of its id.
    Other columns are ignored, and empty input returns no rows.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order and smoothing must be positive")
    is_target = F.col("is_target").eqNullSafe(True).alias("is_target")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), is_target
    )
    # Steps stored in the caller's context outlive the temporary steps below, which are only intermediates.
    caller_context = copy_context()
    with temporary_steps():
        encoded = map_batches(
            texts, partial(_encode_blocks, block_bytes=block_bytes), _BLOCKS_SCHEMA
        )
        encoded = store_step(
            encoded.withColumn("block", F.monotonically_increasing_id())
        )
        vocab_size, known_indices = _build_shared_vocabulary(encoded, min_target_count)
        models = _ModelParams(
            order, smoothing, vocab_size + len({_END, _UNKNOWN}), *_model_sizes(encoded)
        )
        blocks = caller_context.run(
            store_step, encoded.drop("target_uses").join(known_indices, "block", "left")
        )

    counts = _collect_ordered_counts(
        union_by_name(
            *(_count_corpus_ngrams(blocks, models, part) for part in range(_PASSES))
        ),
        "part",
    )
    # Force a sort-merge join: Spark assumes a table with few rows is small, but these rows are megabytes each.
    scored = map_batches(
        blocks.join(counts.hint("merge"), "block"),
        partial(_score_blocks, models=models),
        _SCORES_SCHEMA,
    )
    return scored.withColumn(
        "score", F.col("target_entropy") - F.col("background_entropy")
    )


def _build_shared_vocabulary(
    blocks: DataFrame, min_target_count: int
) -> tuple[int, DataFrame]:
    """Return the vocabulary size and, per block, the indices of its in-vocabulary words as `known`."""
    exploded = blocks.select(
        "block", F.posexplode(F.arrays_zip(F.col("words").alias("word"), "target_uses"))
    )
    word_counts = exploded.select("block", "pos", "col.*").where(F.col("word") != _END)
    totals = (
        word_counts.where("target_uses > 0")
        .groupBy("word")
        .agg(F.sum("target_uses").alias("uses"))
    )
    vocabulary = store_step(
        totals.where(F.col("uses") >= min_target_count).select("word")
    )
    known_indices = (
        lookup_join(word_counts, vocabulary, ["word"], "left_semi")
        .groupBy("block")
        .agg(F.collect_list("pos").alias("known"))
    )
    return vocabulary.count(), store_step(known_indices)


def _model_sizes(blocks: DataFrame) -> tuple[tuple[int, int], tuple[int, int]]:
    """Return the token counts and the document counts, each as (target, background)."""
    documents = blocks.select(F.inline(F.arrays_zip("is_target", "lengths")))
    token_counts = F.sum(F.when(F.col("is_target"), F.col("lengths"))), F.sum("lengths")
    sizes = tuple(
        size or 0
        for size in documents.agg(
            *token_counts, F.count_if("is_target"), F.count("*")
        ).first()
    )
    return sizes[:2], sizes[2:]


def _count_corpus_ngrams(
    blocks: DataFrame, models: _ModelParams, part: int
) -> DataFrame:
    """Return both models' `counts` for each block's distinct n-grams in key range `part`, sorted by key.

    Processing one key range at a time limits shuffle data on disk to a fraction of the corpus size.
    """
    ngrams_per_pass = models.order * models.tokens[1] // _PASSES
    shards = max(
        2 * get_shuffle_partitions(blocks.sparkSession),
        ngrams_per_pass // _NGRAMS_PER_SHARD,
    )
    emit_counts = partial(_emit_partial_counts, models=models, part=part, shards=shards)
    partial_counts = map_batches(
        blocks, emit_counts, "shard long, block long, keys binary, counts binary"
    )
    sum_counts = partial(_sum_shard_counts, count_type=models.count_type)
    totals = _collect_ordered_counts(
        map_groups(
            partial_counts, "shard", sum_counts, "block long, shard long, counts binary"
        ),
        "shard",
    )
    merged = map_batches(
        totals,
        partial(_merge_block_counts, count_type=models.count_type),
        "block long, counts binary",
    )
    return store_step(merged.withColumn("part", F.lit(part)))


def _collect_ordered_counts(count_chunks: DataFrame, order_col: str) -> DataFrame:
    sorted_chunks = F.sort_array(F.collect_list(F.struct(order_col, "counts")))
    return (
        count_chunks.repartition("block")
        .groupBy("block")
        .agg(sorted_chunks["counts"].alias("counts"))
    )


def _encode_blocks(batches: Batches, block_bytes: int) -> Batches:
    hasher = WordEncoder(lambda words: list(map(_token_hashes, words)), np.int64)
    for batch in slice_batches(batches, "text", block_bytes):
        hashes, offsets = hasher(batch["text"])
        encoded = pa.array(np.insert(hashes, offsets[1:], _END)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        lengths = np.diff(offsets) + 1
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        list_columns = {
            "doc_ids": batch["doc_id"],
            "is_target": is_target,
            "lengths": lengths,
            "words": encoded.dictionary,
            "target_uses": np.bincount(
                codes[np.repeat(is_target, lengths)], minlength=len(encoded.dictionary)
            ),
        }
        row = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            }
        )
        yield row.append_column("codes", pa.array([compress(codes)]))


def _emit_partial_counts(
    batches: Batches, models: _ModelParams, part: int, shards: int
) -> Batches:
    for block in _rows(batches):
        ngrams, offsets = _ngram_keys(block, models.order)
        in_part = _range_partition_ids(ngrams, _PASSES) == part
        in_target = np.broadcast_to(
            np.repeat(_flatten_column(block, "is_target"), np.diff(offsets)),
            ngrams.shape,
        )[in_part]
        keys, key_indices = np.unique(ngrams[in_part], return_inverse=True)
        counts = [
            np.bincount(indices, minlength=len(keys))
            for indices in (key_indices[in_target], key_indices)
        ]
        shard_ids, sizes = np.unique(
            _range_partition_ids(keys, _PASSES * shards), return_counts=True
        )
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "block": pa.repeat(block["block"][0], len(shard_ids)),
                "keys": pack(keys, lengths_to_offsets(sizes)),
                "counts": pack(
                    np.stack(counts, axis=1).astype(models.count_type).ravel(),
                    2 * lengths_to_offsets(sizes),
                ),
            }
        )


def _sum_shard_counts(sent: pa.Table, count_type: np.dtype) -> pa.Table:
    keys, offsets = unpack(sent["keys"].combine_chunks(), np.int64)
    counts = unpack(sent["counts"].combine_chunks(), count_type)[0].reshape(-1, 2)
    key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.stack(
        [np.bincount(key_indices, column) for column in counts.T], axis=1
    ).astype(count_type)
    return sent.select(["block", "shard"]).append_column(
        "counts", pack(totals[key_indices].ravel(), 2 * offsets)
    )


def _merge_block_counts(batches: Batches, count_type: np.dtype) -> Batches:
    for block in _rows(batches):
        counts, _ = unpack(block["counts"].flatten(), count_type)
        yield pa.record_batch({"block": block["block"], "counts": [compress(counts)]})


def _score_blocks(batches: Batches, models: _ModelParams) -> Batches:
    for block in _rows(batches):
        ngrams, offsets = _ngram_keys(block, models.order)
        keys, key_indices = np.unique(ngrams, return_inverse=True)
        parts = [
            decompress(part, models.count_type) for part in block["counts"][0].as_py()
        ]
        counts = np.concatenate(parts).reshape(-1, 2)
        doc_indices, lengths, starts = (
            parent_indices(offsets),
            np.diff(offsets),
            offsets[:-1],
        )
        in_doc_counts_by_order = [
            _occurrence_counts(doc_indices * len(keys) + indices)
            for indices in key_indices
        ]
        entropies = []
        for model, is_member in enumerate(
            (_flatten_column(block, "is_target"), np.ones(len(lengths), bool))
        ):
            weight = (
                models.smoothing
                * max(models.tokens[model], 1)
                / max(models.tokens[0], 1)
            )
            probability = 1 / models.vocabulary
            context_counts = (models.tokens[model] - lengths * is_member)[doc_indices]
            for indices, in_doc_counts in zip(key_indices, in_doc_counts_by_order):
                leave_one_out_counts = (
                    counts[indices, model] - in_doc_counts * is_member[doc_indices]
                )
                probability = (leave_one_out_counts + weight * probability) / (
                    context_counts + weight
                )
                context_counts = np.roll(leave_one_out_counts, 1)
                context_counts[starts] = models.documents[model] - is_member
            entropies.append(np.add.reduceat(-np.log2(probability), starts) / lengths)
        columns = [block["doc_ids"].flatten(), lengths, *entropies]
        yield pa.record_batch(
            columns,
            names=["doc_id", "n_tokens", "target_entropy", "background_entropy"],
        )


def _ngram_keys(block: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each token (one row per order) and the document offsets."""
    words = _flatten_column(block, "words")
    offsets = lengths_to_offsets(_flatten_column(block, "lengths"))
    is_known = words == _END
    is_known[_flatten_column(block, "known")] = True
    tokens = np.where(is_known, words, _UNKNOWN)[
        decompress(block["codes"][0].as_py(), np.int32)
    ]
    keys, contexts = [], np.zeros_like(tokens)
    for context_length in range(order):
        keys.append(combine_hashes(contexts + context_length, tokens))
        contexts = np.roll(keys[-1], 1)
        contexts[offsets[:-1]] = _START
    return np.stack(keys), offsets


def _range_partition_ids(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign each key to one of `num_partitions` equal-width, ascending ranges."""
    return ((keys >> 33) + (1 << 30)) * num_partitions >> 31


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return the number of times each element occurs in `values`."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _flatten_column(block: pa.RecordBatch, column: str) -> np.ndarray:
    return block[column].flatten().to_numpy(zero_copy_only=False)


def _token_hashes(word: str) -> bytes:
    return b"".join(
        xxh64_digest(token.encode()) for token in _TOKEN.findall(word.lower())
    )
