"""Tests for graph search, Markov chains and fuzzy name matching on pathological inputs."""

import random
from itertools import pairwise
from string import ascii_lowercase
from unittest.mock import Mock

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.operators import graphs
from clickledger.operators.chains import compute_absorption
from clickledger.operators.graphs import connected_components, find_nearest_sources
from clickledger.operators.names import generate_candidate_pairs, find_fuzzy_matches
from tests.brute_force import edit_distance
from tests.comparing import assert_same_rows


def test_connected_components_handles_long_chain_hub_and_self_loop(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1500, spoke) for spoke in range(1000, 2000)),
        (5000, 5000),
    ]
    roots = connected_components(spark.createDataFrame(edges, "one long, other long"))
    assert_same_rows(
        roots.collect(),
        [(node, 0) for node in range(1, 300)]
        + [(node, 1000) for node in range(1001, 2000)],
    )


def test_finds_nearest_source_at_any_distance(spark):
    edges = spark.createDataFrame(
        [*pairwise(range(21)), (3, 30), (30, 4), (50, 51)], "one long, other long"
    )
    sources, targets = (
        spark.createDataFrame(nodes, "long")
        for nodes in ([20, 0], [0, 10, 10, 11, 30, 50])
    )
    result = find_nearest_sources(edges, sources, targets).select(
        "node", "source", "hops"
    )
    assert_same_rows(
        result.collect(), [(0, 0, 0), (10, 0, 10), (11, 20, 9), (30, 0, 4)]
    )


@pytest.mark.parametrize(
    "targets", [[1], [1, 1050, 7777]], ids=["all settled", "some unreachable"]
)
def test_long_irrelevant_chains_add_no_bfs_iterations(spark, monkeypatch, targets):
    monkeypatch.setattr(
        graphs, "_next_level", next_level_spy := Mock(wraps=graphs._next_level)
    )
    edges = spark.createDataFrame(
        [*pairwise(range(60)), *pairwise(range(1000, 1060))], "one long, other long"
    )
    result = find_nearest_sources(
        edges, *(spark.createDataFrame(nodes, "long") for nodes in ([0], targets))
    )
    assert (result.select("node", "hops").collect(), next_level_spy.call_count) == (
        [(1, 1)],
        1,
    )


def test_later_bfs_iterations_use_numeric_ids_and_prune_dead_ends(spark, monkeypatch):
    monkeypatch.setattr(
        graphs, "_next_level", next_level_spy := Mock(wraps=graphs._next_level)
    )
    input_edges = [
        *pairwise(["source", "near", "far", "target"]),
        *(("far", f"dead end {n}") for n in range(100)),
    ]
    endpoints = (
        spark.createDataFrame([node], "string") for node in ("source", "target")
    )
    result = find_nearest_sources(
        spark.createDataFrame(input_edges, "one string, other string"), *endpoints
    )
    assert result.select("node", "source", "hops").collect() == [
        ("target", "source", 3)
    ]
    edges, levels = next_level_spy.call_args.args
    assert {dtype for df in (edges, *levels) for _, dtype in df.dtypes} == {"bigint"}
    assert edges.select("neighbour").distinct().count() == 2


def test_hash_collisions_do_not_merge_nodes(spark, monkeypatch):
    monkeypatch.setattr(
        graphs, "_odd_hash", lambda name: 2 * F.length(name).cast("long") + 1
    )
    edges = spark.createDataFrame(
        [("b", "x"), ("aaa", "x"), ("c", "yy"), ("d", "z")], "one string, other string"
    )
    endpoints = (
        spark.createDataFrame(nodes, "string")
        for nodes in (["c", "b", "aaa"], ["x", "yy", "z", "q"])
    )
    result = find_nearest_sources(edges, *endpoints).select("node", "source", "hops")
    assert_same_rows(result.collect(), [("x", "aaa", 1), ("yy", "c", 1)])


def solved_chain(spark, transitions, states):
    return compute_absorption(
        spark.createDataFrame(transitions, "source string, target string, steps long"),
        spark.createDataFrame(states, "state string, visits long, wins long"),
    ).collect()


def test_absorption_for_small_chain_with_dead_end(spark):
    transitions = [
        ("a", "b", 10),
        ("b", "a", 10),
        ("a", "dead end", 5),
        ("dead end", "dead end", 5),
    ]
    result = solved_chain(
        spark, transitions, [("a", 20, 0), ("b", 20, 6), ("dead end", 10, 0)]
    )
    assert_same_rows(
        result, [("a", 0.2, 4 / 3), ("b", 0.4, 4 / 3), ("dead end", 0.0, 2.0)]
    )
    assert min(row.absorbed for row in result) == 0


def test_absorption_for_large_chain_with_hub_and_crawler_matches_dense_solution(spark):
    rng, size = random.Random(0), 1200
    walks = [
        [rng.choice([0, rng.randrange(size)]) for _ in range(rng.randrange(8))]
        for _ in range(5000)
    ]
    walks = [[i % size, *walk] for i, walk in enumerate(walks)] + [[1, 2, 3] * 20_000]
    steps = np.zeros((size, size), int)
    visits = np.zeros(size, int)
    conversions = np.zeros(size, int)
    for walk in walks:
        np.add.at(steps, (walk[:-1], walk[1:]), 1)
        np.add.at(visits, walk, 1)
        conversions[walk[-1]] += rng.random() < 0.2
    transitions = [
        (str(source), str(target), int(steps[source, target]))
        for source, target in np.argwhere(steps)
    ]
    names = list(map(str, range(size)))
    fundamental_matrix = np.linalg.inv(np.eye(size) - steps / visits[:, None])
    assert_same_rows(
        solved_chain(
            spark, transitions, list(zip(names, visits.tolist(), conversions.tolist()))
        ),
        zip(
            names,
            (fundamental_matrix @ (conversions / visits)).tolist(),
            fundamental_matrix.diagonal().tolist(),
        ),
    )


def test_long_common_suffix_does_not_cause_quadratic_candidate_pairs(spark):
    rng = random.Random(0)

    def make_name_dfs(count: int):
        entries = [
            "".join(rng.choices(ascii_lowercase, k=6)) + " capital trading limited"
            for _ in range(count)
        ]
        texts = [
            name[:2] + rng.choice(["", "x", "xy", "xyz"]) + name[3:] for name in entries
        ]
        columns = {"text": texts, "entry": entries}
        return [
            spark.createDataFrame(sorted(set(values)), "string").toDF(name)
            for name, values in columns.items()
        ]

    texts, entries = make_name_dfs(2000)
    assert (
        generate_candidate_pairs(texts, entries).count()
        < 2.5 * generate_candidate_pairs(*make_name_dfs(1000)).count()
        < 1_000_000
    )
    connection = duckdb.connect()
    connection.register("texts", texts.toArrow())
    connection.register("entries", entries.toArrow())
    # A common suffix does not affect edit distance, so the brute-force query can strip it.
    distance = "levenshtein(text[:-23], entry[:-23])"
    all_pairs = connection.sql(
        f"SELECT text, entry, {distance} AS distance FROM texts, entries WHERE distance <= 2"
    )
    assert_same_rows(find_fuzzy_matches(texts, entries).collect(), all_pairs.fetchall())


def test_fuzzy_matching_finds_all_pairs_within_max_edit_distance(spark):
    rng, alphabet = random.Random(0), "abé😀 "

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    entries = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(20), *range(20), 90]
    }
    texts = {add_typos(entry) for entry in sorted(entries) * 12}
    matches = find_fuzzy_matches(
        *(
            spark.createDataFrame(sorted(values), "string").toDF(name)
            for name, values in (("text", texts), ("entry", entries))
        )
    )
    distances = (
        (text, entry, edit_distance(text, entry)) for text in texts for entry in entries
    )
    assert_same_rows(matches.collect(), [pair for pair in distances if pair[2] <= 2])
