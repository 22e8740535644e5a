"""Undirected graph algorithms on DataFrames. Neighbours of high-degree nodes are aggregated, never collected."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.frames import explode_records, union_by_name
from clickledger.operators.keyed import semi_join, anti_join, lookup_join
from clickledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has two columns. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The edge count never increases, and the
    number of iterations is logarithmic in the length of the longest path.
    """
    endpoint_columns = edges.columns
    parent_edges = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    parent_edges = materialize(
        parent_edges.where(F.col("node") != F.col("root")).distinct()
    )
    while True:
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
        if parent_edges.where("moved").isEmpty():
            return parent_edges.drop("moved")


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the nearest `source` (smallest on ties) and its distance in `hops` for each reachable target `node`.

    `edges` has two columns; `sources` and `targets` have one each. A multi-source breadth-first search
    advances one hop per iteration and stops once all reachable targets have been visited.
    """
    edges = edges.toDF("left", "right").dropna()
    sources = sources.toDF("name")
    targets = targets.toDF("name").dropna()
    # Compare sources by a numeric id that preserves the sort order of their names.
    sources = materialize(
        sources.dropna()
        .orderBy("name")
        .withColumn("source", F.monotonically_increasing_id())
    )
    encode = _build_node_encoder(
        union_by_name(
            edges.select(F.explode(F.array("left", "right")).alias("name")),
            sources,
            targets,
        )
    )
    targets = materialize(encode(targets.distinct(), "name", "node"))
    encoded_edges = encode(encode(edges, "left", "left"), "right", "right").distinct()
    nearest = _multi_source_bfs(
        encoded_edges,
        encode(sources, "name", "node").select("node", "source"),
        targets.select("node"),
    )
    decoded = lookup_join(
        nearest.join(targets, "node"),
        sources.withColumnRenamed("name", "source_name"),
        ["source"],
        "inner",
    )
    return decoded.select(
        F.col("name").alias("node"), F.col("source_name").alias("source"), "hops"
    )


def _build_node_encoder(nodes: DataFrame) -> Callable[[DataFrame, str, str], DataFrame]:
    """Return a function that encodes each `name` in `nodes` as a unique integer, to reduce shuffle size.

    Names map to an odd hash, which needs no join. Names with hash collisions get even ids from a lookup table.
    """
    hashed_names = nodes.select("name").distinct().withColumn("hash", _odd_hash("name"))
    collisions = materialize(
        hashed_names.groupBy("hash").count().where(F.col("count") > 1)
    )
    if collisions.isEmpty():
        return lambda df, name, output_column: df.withColumn(
            output_column, _odd_hash(name)
        )
    colliding_names = semi_join(hashed_names, collisions, ["hash"])
    fallback_ids = materialize(
        colliding_names.select(
            "name", (2 * F.monotonically_increasing_id()).alias("spare")
        )
    )

    def encode(df: DataFrame, name: str, output_column: str) -> DataFrame:
        joined = lookup_join(df, fallback_ids.toDF(name, "spare"), [name])
        return joined.withColumn(
            output_column, F.coalesce("spare", _odd_hash(name))
        ).drop("spare")

    return encode


def _odd_hash(name: str) -> Column:
    return F.xxhash64(name).bitwiseOR(1)


def _multi_source_bfs(
    edges: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Run the `find_nearest_sources` search on encoded nodes, breaking ties by the numeric `source` id."""
    left, right = map(F.col, edges.columns)
    bidirectional = explode_records(
        [{"node": left, "neighbour": right}, {"node": right, "neighbour": left}]
    )
    search_edges = materialize(edges).select(bidirectional)
    levels = [materialize(sources)]
    pending_count = anti_join(
        semi_join(targets, search_edges, ["node"]), levels[0], ["node"]
    ).count()
    while pending_count:
        levels.append(materialize(_next_level(search_edges, levels)))
        pending_count -= levels[-1].join(targets, "node", "left_semi").count()
        # Prune after the first hop, when much less of the graph remains to be searched.
        if pending_count and len(levels) == 2:
            search_edges = materialize(_prune_edges(search_edges, levels, targets))
            pending_count = semi_join(
                targets.toDF("neighbour"), search_edges, ["neighbour"]
            ).count()
    visited = union_by_name(
        *(level.withColumn("hops", F.lit(hops)) for hops, level in enumerate(levels))
    )
    return visited.join(targets, "node", "left_semi")


def _next_level(edges: DataFrame, levels: list[DataFrame]) -> DataFrame:
    neighbours = lookup_join(edges, levels[-1], ["node"], "inner").select(
        F.col("neighbour").alias("node"), "source"
    )
    # In an undirected graph, an already visited neighbour must be in one of the last two levels.
    visited = (level.select("node", F.lit(True).alias("seen")) for level in levels[-2:])
    candidates = (
        union_by_name(neighbours, *visited)
        .groupBy("node")
        .agg(F.min("source").alias("source"), F.max("seen").alias("seen"))
    )
    return candidates.where(F.isnull("seen")).drop("seen")


def _prune_edges(
    edges: DataFrame, levels: list[DataFrame], targets: DataFrame
) -> DataFrame:
    """Keep the edges into unvisited components that are adjacent to the frontier and contain a target.

    Non-target leaf nodes are dropped, since a node of degree one cannot be on a path to another node.
    """
    node_flags = union_by_name(
        edges.select("node", F.lit(1).alias("edge")),
        targets.withColumn("target", F.lit(1)),
        union_by_name(*levels).select("node", F.lit(1).alias("reached")),
    )
    is_candidate = (F.count("reached") == 0) & (
        (F.count("edge") > 1) | (F.count("target") > 0)
    )
    candidate_nodes = materialize(
        node_flags.groupBy("node")
        .agg(is_candidate.alias("is_open"))
        .where("is_open")
        .select("node")
    )
    candidate_edges = materialize(
        lookup_join(
            edges, candidate_nodes.toDF("neighbour"), ["neighbour"], "left_semi"
        )
    )
    roots = connected_components(
        lookup_join(candidate_edges, candidate_nodes, ["node"], "left_semi")
    ).toDF("neighbour", "root")
    labelled_edges = materialize(
        lookup_join(candidate_edges, roots, ["neighbour"]).withColumn(
            "root", F.coalesce("root", "neighbour")
        )
    )
    frontier_edges = semi_join(labelled_edges, levels[-1], ["node"])
    target_edges = semi_join(labelled_edges, targets.toDF("neighbour"), ["neighbour"])
    return semi_join(
        labelled_edges, semi_join(target_edges, frontier_edges, ["root"]), ["root"]
    ).drop("root")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its current root, if that neighbour is smaller."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    needs_relink = F.col("root") != F.col("lowest")
    relinked_node = F.when(needs_relink, F.col("root")).otherwise(F.col("node"))
    return (
        lookup_join(edges, _get_min_neighbours(edges), ["node"])
        .groupBy(relinked_node.alias("node"), F.col("lowest").alias("root"))
        .agg(F.bool_or(F.col("moved") | needs_relink).alias("moved"))
    )
