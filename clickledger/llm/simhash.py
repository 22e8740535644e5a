"""Near-duplicate detection with 64-bit SimHash fingerprints and one-wildcard segment signatures."""

from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.executors import Batches, map_batches
from clickledger.llm.arrays import (
    list_offsets,
    parent_indices,
    pack,
    slice_batches,
    unpack,
)
from clickledger.llm.steps import store_step
from clickledger.operators.graphs import connected_components
from clickledger.operators.keyed import lookup_join
from clickledger.session import get_shuffle_partitions

BITS = 64

_SLICE_BYTES = 4 << 20


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Group documents (`doc_id`, `text`) into connected components, linking fingerprints within `max_distance` bits.

    Returns `doc_id`, `fingerprint` and `component_id`, the smallest id in the component. Fingerprints are
    deduplicated before the search. `bucket_rows` bounds the work per task and does not affect the result.

    Text that is null or has no words gets fingerprint zero, which is matched like any other. Rows sharing an id
    count as one document, so duplicate rows have no effect, and rows with a null id are dropped. Text is never
    truncated. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    fingerprints = store_step(compute_fingerprints(docs, shingle_words))
    distinct = store_step(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance, bucket_rows)
    )
    nodes = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = nodes.withColumn("root", F.coalesce("root", "fingerprint"))
    components = lookup_join(
        nodes,
        nodes.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    doc_components = lookup_join(
        fingerprints, components.select("fingerprint", "component_id"), ["fingerprint"]
    )
    return doc_components.select("doc_id", "fingerprint", "component_id")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return `doc_id` and its SimHash `fingerprint`, made of the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Each shingle is joined with spaces and
    hashed with XXH64 (seed 42). Repeated shingles count each time, and text shorter than a shingle is hashed whole.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).where(F.isnotnull("doc_id"))
    normalized = map_batches(texts, _normalize_ascii, "doc_id long, text string")
    words = normalized.select(
        "doc_id", F.array_remove(F.split("text", " "), "").alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    )
    shingle = F.concat_ws(" ", F.slice("words", F.col("start"), shingle_words))
    shingles = words.withColumn("start", F.explode(starts))
    hashes = shingles.select(
        "doc_id",
        F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0).alias("hash"),
    )

    # Each sum packs two 32-bit counters, for bits i and i + 32; no text has enough words to overflow a counter.
    sums = [
        F.sum(F.shiftright("hash", bit).bitwiseAND(1 << 32 | 1)).alias(f"sum{bit}")
        for bit in range(32)
    ]
    bit_counts = hashes.groupBy("doc_id").agg(F.count("*").alias("shingles"), *sums)

    def majority_bit_sql(bit: int) -> str:
        votes = f"(shiftright(sum{bit % 32}, {bit // 32 * 32}) & {(1 << 32) - 1})"
        return f"shiftleft(bigint(2 * {votes} > shingles), {bit})"

    return bit_counts.select(
        "doc_id",
        F.expr(" | ".join(map(majority_bit_sql, range(BITS)))).alias("fingerprint"),
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 4, bucket_rows: int = 1024
) -> DataFrame:
    """Return edges between distinct `fingerprints` that give the same components as all pairs within `max_distance`.

    The bits are split into `max_distance // 2 + 1` segments, so near-duplicate fingerprints differ by at most
    one bit in some segment. Each segment is indexed once per bit with that bit as a wildcard, so near-duplicates
    share a bucket key. Each bucket's candidate pairs are verified by Hamming distance in a single task, which
    emits only a spanning forest, so a large cluster of near-duplicates never produces all of its pairs.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    segments = np.array_split(np.arange(BITS), max_distance // 2 + 1)
    masks = [
        _bitmask(segment[segment != wildcard])
        for segment in segments
        for wildcard in segment
    ]
    # Repartition first: Spark sizes scan partitions by the input, ignoring the 64 variants exploded per fingerprint.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    variants = repartitioned.select(
        "fingerprint",
        F.posexplode(_long_array_literal(masks)).alias("wildcard", "mask"),
    )
    key = F.xxhash64("wildcard", F.col("fingerprint").bitwiseAND(F.col("mask")))
    index = variants.select("fingerprint", "wildcard", key.alias("key"))

    hot_keys = store_step(
        index.groupBy("key").count().where(F.col("count") > bucket_rows).select("key")
    )
    members = index.select("key", "fingerprint")
    if not hot_keys.isEmpty():
        refined = _refine_bucket_keys(
            lookup_join(index, hot_keys, ["key"], "left_semi"), segments, max_distance
        )
        members = lookup_join(members, hot_keys, ["key"], "left_anti").unionByName(
            _split_oversized_buckets(refined, bucket_rows)
        )
    buckets = (
        members.repartition("key")
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    candidates = buckets.where(F.size("members") > 1).select("members")
    return map_batches(
        candidates,
        partial(_emit_bucket_edges, max_distance=max_distance),
        "node long, root long",
    )


def _refine_bucket_keys(
    index: DataFrame, segments: list[np.ndarray], max_distance: int
) -> DataFrame:
    """Extend each key with each of `max_distance + 1` blocks of the other bits; near-duplicates share at least one."""
    other_bits = [
        np.setdiff1d(np.arange(BITS), segment) for segment in segments for _ in segment
    ]
    masks = F.array(
        *(
            _long_array_literal(map(_bitmask, np.array_split(bits, max_distance + 1)))
            for bits in other_bits
        )
    )
    extended = index.select(
        "key", "fingerprint", F.explode(masks[F.col("wildcard")]).alias("part")
    )
    key = F.xxhash64("key", "part", F.col("fingerprint").bitwiseAND(F.col("part")))
    return extended.select(key.alias("key"), "fingerprint")


def _split_oversized_buckets(members: DataFrame, bucket_rows: int) -> DataFrame:
    """Salt buckets that are still too large, creating one bucket for each pair of salt values."""
    sizes = members.groupBy("key").agg(
        F.ceil(F.count("*") / bucket_rows).alias("hands")
    )
    salted = lookup_join(members, sizes, ["key"]).withColumn(
        "hand", F.pmod(F.xxhash64("fingerprint"), F.col("hands"))
    )
    paired = salted.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("hands") - 1))
    )
    key = F.xxhash64("key", F.least("hand", "other"), F.greatest("hand", "other"))
    return paired.where(
        (F.col("hand") != F.col("other")) | (F.col("hands") == 1)
    ).select(key.alias("key"), "fingerprint")


def _emit_bucket_edges(batches: Batches, max_distance: int) -> Batches:
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        offsets = list_offsets(batch["members"])
        distinct, node_ids = np.unique(members, return_inverse=True)
        bits = members.view(np.uint64)
        bucket_end = offsets[1:][parent_indices(offsets)]
        parent = np.arange(len(distinct))
        left = np.arange(len(members))
        gap = 1
        while len(left := left[left + gap < bucket_end[left]]):
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + gap]) <= max_distance
            ]
            _union_sets(parent, node_ids[matches], node_ids[matches + gap])
            gap += 1
        non_roots = np.flatnonzero(parent != np.arange(len(distinct)))
        yield pa.record_batch(
            {"node": distinct[non_roots], "root": distinct[parent[non_roots]]}
        )


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place. `parent` is fully path-compressed on entry and on exit."""
    while (disjoint := parent[left] != parent[right]).any():
        left = parent[left[disjoint]]
        right = parent[right[disjoint]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent[:] = grandparent


def _normalize_ascii(batches: Batches) -> Batches:
    """Lowercase A to Z and map whitespace to spaces with a byte lookup table; SQL's `translate` is far slower."""
    table = np.frombuffer(bytes.maketrans(b"\t\n\v\f\r", b"     ").lower(), np.uint8)
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        content, offsets = unpack(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pack(table[content], offsets, pa.string()),
            }
        )


def _bitmask(bits: np.ndarray) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    unsigned = reduce(or_, (1 << int(bit) for bit in bits), 0)
    return unsigned - (unsigned >> (BITS - 1) << BITS)


def _long_array_literal(values) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
