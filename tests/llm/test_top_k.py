"""Tests for top-k search against brute-force pairwise scoring."""

from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.llm.ball_tree import BallTreeNode, TopKMatches, search
from clickledger.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from clickledger.llm.top_k import quantize, top_inner_products
from tests.comparing import assert_same_rows
from tests.llm.corpus import table

SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scored = (
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        top_matches = sorted(match for match in scored if match[1] != query_id)[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        ]
    return rows


@pytest.mark.parametrize("largest", [2, 10**9])
def test_matches_brute_force_with_ties_and_large_scores(spark, largest):
    rng = Random(0)
    vectors = [
        [rng.choice([-largest, 0, 1, largest - 1, largest]) for _ in range(5)]
        for _ in range(300)
    ]
    rows = list(
        enumerate(rng.sample(vectors + [vectors[0]] * 150 + [[0] * 5], 451), -20)
    )
    actual = top_inner_products(
        table(spark, rows[::3], SCHEMA),
        table(spark, rows, SCHEMA),
        5,
        4,
        task_values=500,
    )
    assert_same_rows(actual.collect(), brute_force(rows[::3], rows, 5))


def test_nearest_embeddings_match_reference_sql(spark, sample_data):
    input_dir = sample_data / "sf0.1"
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM read_parquet('{input_dir}/embeddings.parquet')"
    )
    assert_same_rows(
        nearest_embeddings(spark, input_dir).collect(),
        connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall(),
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [(1, [0.5, -0.001]), (2, [1.0]), (3, [])]
    invalid = [
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (8, [3e38]),
        (None, [1.0]),
    ]
    embeddings = table(
        spark, [*valid, valid[0], *invalid], "vec_id long, embedding array<float>"
    )
    vectors = embeddings.withColumn("vector", quantize(F.col("embedding")))
    quantized = [(1, [128, -1]), (2, [256]), (3, [])]
    assert_same_rows(
        top_inner_products(vectors, vectors).collect(),
        brute_force(quantized, quantized, 5),
    )


def test_empty_input_returns_no_rows(spark):
    one_row_df = table(spark, [(1, [1])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert (
        top_inner_products(one_row_df, empty_df).collect()
        == top_inner_products(empty_df, one_row_df).collect()
        == []
    )


def test_ball_tree_prunes_more_with_shared_score_threshold():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(32, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (centroids.repeat(128, axis=0) + rng.normal(0, 5, (4096, 16))).astype(
        np.int64
    )
    tree = BallTreeNode(np.arange(4096), vectors, leaf_rows=32)

    def count_inner_products(threshold: int) -> int:
        top_matches = TopKMatches(np.full((8, 5), threshold), np.full((8, 5), -1))
        return search(tree, np.arange(0, 4096, 512), vectors[::512], top_matches)

    assert (
        count_inner_products(1_500_000) < count_inner_products(-(2**62)) < 8 * 4096 / 2
    )
