"""Tests for SimHash connected components against a brute-force pairwise comparison."""

import re
from random import Random

import pytest
from xxhash import xxh64_intdigest

from clickledger.llm.simhash import simhash_components, find_spanning_edges
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table

ALL_BITS = 2**64 - 1


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(1, len(words) - 3) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return to_signed_int64(
        sum(
            (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


def find_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def is_within_hamming_distance(left: int, right: int, max_distance: int) -> bool:
    return ((left ^ right) & ALL_BITS).bit_count() <= max_distance


def test_components_match_brute_force(spark):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE two",
        "one\vTWO\f",
        "É",
        "é",
        "a b c d e",
        prose(Random(1), 20_000),
    ]
    for _ in range(6):
        words = prose(rng, 400).split()
        for _ in range(12):
            words[rng.randrange(400)] = "changed"
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    edges = [
        (i, j)
        for i in fingerprints
        for j in range(i)
        if is_within_hamming_distance(fingerprints[i], fingerprints[j], 4)
    ]
    assert any(fingerprints[i] != fingerprints[j] for i, j in edges)

    actual = simhash_components(
        table(spark, [*enumerate(texts), (20, texts[20]), (None, "no id")])
    )
    expected = [
        (i, fingerprints[i], root)
        for i, root in find_component_roots(fingerprints, edges).items()
    ]
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(1, 1024), (4, 1024), (4, 6), (7, 1024)]
)
def test_bucket_splitting_preserves_connectivity(spark, distance, bucket_rows):
    rng, fingerprints = Random(distance), set()
    for _ in range(25):
        bits = rng.getrandbits(64)
        for _ in range(8):
            bits ^= sum(
                1 << bit
                for bit in rng.sample(range(64), distance + (rng.random() < 0.3))
            )
            fingerprints.add(to_signed_int64(bits))
    fingerprints |= {to_signed_int64(ALL_BITS ^ rng.getrandbits(18)) for _ in range(60)}
    similar_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if is_within_hamming_distance(a, b, distance)
    ]
    fingerprints_df = spark.createDataFrame(sorted(fingerprints), "long").toDF(
        "fingerprint"
    )
    edges = find_spanning_edges(fingerprints_df, distance, bucket_rows).collect()
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, similar_pairs
    )


def test_near_duplicate_cluster_avoids_quadratic_edge_count(spark):
    fingerprints = sorted({1 << i | 1 << j for i in range(0, 63, 2) for j in range(63)})
    edges = find_spanning_edges(
        spark.createDataFrame(fingerprints, "long").toDF("fingerprint")
    ).collect()
    assert set(find_component_roots(fingerprints, edges).values()) == {1}
    assert len(edges) < 20 * len(fingerprints)


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(table(spark, [])).collect() == []
