"""Exact top-k inner product search, using one ball tree per shard of the candidate vectors."""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.executors import map_groups
from clickledger.llm.arrays import list_offsets
from clickledger.llm.ball_tree import BallTreeNode, TopKMatches, search
from clickledger.llm.steps import store_step
from clickledger.session import get_shuffle_partitions

_MATCHES_SCHEMA = "query_id long, vec_id long, score long"
_INT64_MAX = (1 << 63) - 1
_WAVE_GROWTH = 4


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to `floor(scale * x)`. Null and non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        return F.when(
            F.abs(value) < float("inf"), F.floor(value.cast("double") * scale)
        )

    return F.transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    leaf_rows: int = 128,
    task_values: int = 1 << 22,
) -> DataFrame:
    """Find each query's top `k` candidates by inner product. Both inputs have `vec_id` and an integer array `vector`.

    Candidates are hash-partitioned into shards and queries into blocks, each of at most about `task_values`
    components. A task searches one shard's ball tree for one block. Shards are processed in waves of
    increasing size. Each query's kth score carries over between waves, so later trees prune from the start.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties go to the smaller id, self-matches are
    excluded, and a query with fewer than `k` candidates gets all of them.

    Rows are dropped if their id, vector or any component is null, or if their squared norm would overflow
    64 bits. Duplicate ids are resolved by keeping the greatest vector. Shorter vectors are zero-padded.
    Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    queries = store_step(_clean_vectors(queries))
    candidates = store_step(_clean_vectors(candidates))
    num_rows, dimensions = candidates.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    num_shards = max(
        ceil(num_rows * dimensions / task_values),
        min(get_shuffle_partitions(spark), ceil(num_rows / leaf_rows)),
    )
    num_blocks = max(1, ceil(queries.count() * (dimensions + k) / task_values))
    queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )
    candidates = candidates.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
    )

    search_shard = partial(
        _search_shard, k=k, dimensions=dimensions, leaf_rows=leaf_rows
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k = spark.createDataFrame([], f"{_MATCHES_SCHEMA}, rank int")
    first = 0
    while first < num_shards:
        last = min(num_shards - 1, _WAVE_GROWTH * first)
        kth = F.struct("score", "vec_id").alias("kth")
        thresholds = top_k.where(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id"), kth
        )
        wave_queries = queries.join(thresholds, "vec_id", "left").select(
            "*", _each("shard", first, last)
        )
        wave_candidates = candidates.where(F.col("shard").between(first, last)).select(
            "*", _each("block", 0, num_blocks - 1)
        )
        tasks = wave_queries.withColumn("is_query", F.lit(True)).unionByName(
            wave_candidates, allowMissingColumns=True
        )
        tasks = tasks.withColumn("task", F.col("block") * num_shards + F.col("shard"))
        matches = top_k.drop("rank").unionByName(
            map_groups(tasks, "task", search_shard, _MATCHES_SCHEMA)
        )
        top_k = store_step(matches.withColumn("rank", rank).where(F.col("rank") <= k))
        first = last + 1
    return top_k.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid = typed.where(F.isnotnull("vec_id") & (squared_norm < 0.999 * _INT64_MAX))
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _each(name: str, first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name)


def _search_shard(task: pa.Table, k: int, dimensions: int, leaf_rows: int) -> pa.Table:
    queries = task.filter(task["is_query"].is_valid())
    candidates = task.filter(task["is_query"].is_null())
    query_ids = queries["vec_id"].to_numpy()
    # Initialise all k slots with the kth match from earlier waves: the threshold a new match must beat.
    kth_score = (
        pc.struct_field(queries["kth"], "score")
        .fill_null(-_INT64_MAX)
        .to_numpy()[:, None]
    )
    kth_id = (
        pc.struct_field(queries["kth"], "vec_id")
        .fill_null(_INT64_MAX)
        .to_numpy()[:, None]
    )
    top_k = TopKMatches(kth_score.repeat(k, axis=1), kth_id.repeat(k, axis=1))
    if len(queries) and len(candidates):
        tree = BallTreeNode(
            candidates["vec_id"].to_numpy(),
            _to_matrix(candidates, dimensions),
            leaf_rows,
        )
        search(tree, query_ids, _to_matrix(queries, dimensions), top_k)
    updated = query_idx, _ = np.nonzero(
        (top_k.scores != kth_score) | (top_k.ids != kth_id)
    )
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": top_k.ids[updated],
            "score": top_k.scores[updated],
        }
    )


def _to_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(table), max(dimensions, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]
