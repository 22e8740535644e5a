"""Identity resolution: link cookies to each other and buyers to visitors through shared identifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.ordering import Descending
from clickledger.functions.payloads import PAID_CHANNELS
from clickledger.operators.frames import union_by_name
from clickledger.operators.graphs import connected_components, find_nearest_sources
from clickledger.operators.keyed import first_per_key, lookup_join
from clickledger.sources.scratch import materialize

# Node ids are prefixed with their type so that equal values of different id types do not collide.
_VISITOR = "v"
_USER = "u"
_WEB_SESSION = "w"
_AFFILIATE_SESSION = "a"


def cluster_visitors(touches: DataFrame, user_links: DataFrame) -> DataFrame:
    """Assign each visitor id to a cluster of visitors connected by shared sessions or sign-ins.

    Click ids are ignored because unrelated visitors can share a URL. Visitors of the same session or
    user are linked to their minimum visitor id, which gives the same components as linking all pairs.
    """
    session_nodes = F.array(
        _build_node_id(_WEB_SESSION, "web_session_id"),
        _build_node_id(_AFFILIATE_SESSION, "affiliate_session_id"),
    )
    visitor_links = union_by_name(
        touches.select("visitor_id", F.explode(session_nodes).alias("shared")),
        user_links.select(
            "visitor_id", _build_node_id(_USER, "user_id").alias("shared")
        ),
    )
    visitor_links = materialize(
        visitor_links.where(F.col("visitor_id") != "").distinct()
    )
    hubs = visitor_links.groupBy("shared").agg(
        F.min("visitor_id").alias("hub"), F.count("*").alias("visitors")
    )
    edges = lookup_join(
        visitor_links, hubs.where(F.col("visitors") > 1), ["shared"], "inner"
    ).select("visitor_id", "hub")

    components = connected_components(edges).toDF("visitor_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered = lookup_join(
        visitor_links.select("visitor_id").distinct(), components, ["visitor_id"]
    ).withColumn("cluster_id", F.coalesce("cluster_id", "visitor_id"))
    return lookup_join(clustered, cluster_sizes, ["cluster_id"]).fillna(
        {"cluster_size": 1}
    )


def find_nearest_paid_visitors(
    matched_orders: DataFrame,
    touches: DataFrame,
    sessions: DataFrame,
    user_links: DataFrame,
) -> DataFrame:
    """For each unattributed order, find the nearest visitor in the identity graph who has a paid session."""
    orders = materialize(
        matched_orders.select(
            "order_id",
            "attribution_status",
            _build_node_id(_USER, "affiliate_user_id").alias("node"),
            _build_node_id(_AFFILIATE_SESSION, "affiliate_session_id").alias(
                "session_node"
            ),
        )
    )
    edge_dfs = (
        user_links.select(
            _build_node_id(_USER, "user_id"), _build_node_id(_VISITOR, "visitor_id")
        ),
        touches.select(
            _build_node_id(_VISITOR, "visitor_id"),
            _build_node_id(_AFFILIATE_SESSION, "affiliate_session_id"),
        ),
        orders.select("node", "session_node"),
    )
    edges = union_by_name(*(df.toDF("left", "right") for df in edge_dfs))

    paid_sessions = sessions.where(
        F.col("channel").isin(*PAID_CHANNELS) & (F.col("visitor_id") != "")
    )
    latest_sessions = first_per_key(
        paid_sessions,
        ["visitor_id"],
        [Descending("session_start_at"), Descending("web_session_id")],
    )
    paid_visitors = materialize(
        latest_sessions.select(
            _build_node_id(_VISITOR, "visitor_id").alias("source"),
            "visitor_id",
            "channel",
        )
    )

    unattributed = orders.where(F.col("attribution_status") == "unattributed")
    nearest = lookup_join(
        find_nearest_sources(
            edges, paid_visitors.select("source"), unattributed.select("node")
        ),
        paid_visitors,
        ["source"],
    )
    joined = lookup_join(unattributed, nearest, ["node"], spread_nulls_by="order_id")
    return joined.select("order_id", "hops", "visitor_id", "channel")


def _build_node_id(prefix: str, column: str) -> Column:
    return F.when(F.col(column) != "", F.concat(F.lit(prefix), column))
