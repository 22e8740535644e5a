"""Incrementally update attribution as orders, touches and sessions arrive in any order.

Every lookup uses a table partitioned by its key, which avoids full scans of the bridge and the mart.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.concurrency import run_in_parallel
from clickledger.maintenance.arrivals import upsert_first_per_key
from clickledger.operators import attribution, orders
from clickledger.operators.attribution import (
    BRIDGE_KEY,
    CANDIDATE_COLUMNS,
    EXACT_TIERS,
    IDENTIFIER,
)
from clickledger.operators.frames import union_by_name
from clickledger.operators.keyed import first_per_key, bloom_filter_by_keys
from clickledger.operators.sessions import VERSION_ORDER, rename_session_key
from clickledger.sources.scratch import materialize
from clickledger.sources.sections import bucket_by_hash
from clickledger.sources.store import Transaction

ATTRIBUTION = "conversion_attribution_mart"
BRIDGE = "bridge_identifiers"
BRIDGE_BY_IDENTIFIER = "bridge_by_identifier"
ORDERS_BY_IDENTIFIER = "orders_by_identifier"
SESSIONS = "current_sessions"

_TOUCH_IDENTIFIERS = [tier.touch_column for tier in EXACT_TIERS]


def refresh_attribution(
    txn: Transaction,
    versions: DataFrame,
    touches: DataFrame,
    sessions: DataFrame,
    firms: DataFrame | None = None,
) -> None:
    """Apply new order `versions`, `touches` and staged `sessions`, and re-attribute every order they may affect.

    A stored order is affected if it has a new version, if the session of its attributed touch has a new
    row, or if one of its identifiers is on a bridge row that is incoming or may be evicted.
    """
    spark, sessions = versions.sparkSession, rename_session_key(sessions)
    changed_bridge, _ = run_in_parallel(
        spark,
        lambda: _refresh_bridge(txn, touches),
        lambda: upsert_first_per_key(
            txn, SESSIONS, sessions, ["web_session_id"], VERSION_ORDER
        ),
    )
    affected_orders = materialize(
        _find_affected_orders(txn, versions, changed_bridge, sessions)
    )

    candidates = _read_lookup_rows(
        txn,
        BRIDGE_BY_IDENTIFIER,
        attribution.explode_order_identifiers(affected_orders),
        IDENTIFIER,
    )
    matched = materialize(
        attribution.match_candidates(affected_orders, materialize(candidates))
    )
    session_ids = matched.select(
        F.col("touch_session_id").alias("web_session_id")
    ).dropna()
    attributed = attribution.attach_sessions(
        matched, _read_lookup_rows(txn, SESSIONS, session_ids, ["web_session_id"])
    )
    if firms is not None:
        attributed = attribution.attach_firm_names(attributed, firms)
    index_rows = _explode_id_hashes(
        matched, "touch_session_id", *(tier.order_column for tier in EXACT_TIERS)
    )
    index_rows = index_rows.select("hash", "order_id")
    run_in_parallel(
        spark,
        lambda: txn.upsert(
            ATTRIBUTION,
            attributed,
            ["order_id"],
            section=bucket_by_hash(spark, "order_id"),
        ),
        lambda: txn.upsert(
            ORDERS_BY_IDENTIFIER,
            index_rows,
            index_rows.columns,
            section=bucket_by_hash(spark, "hash"),
        ),
    )


def _refresh_bridge(txn: Transaction, touches: DataFrame) -> DataFrame:
    """Upsert the touches into both bridge tables, and return the before and after bridge rows for their keys."""

    def explode_identifiers(df: DataFrame) -> DataFrame:
        return attribution.explode_touch_identifiers(
            df, *CANDIDATE_COLUMNS, "affiliate_click_id"
        )

    spark = touches.sparkSession
    incoming = attribution.bridge_candidates(touches).select(
        *CANDIDATE_COLUMNS, *_TOUCH_IDENTIFIERS
    )
    before = (
        materialize(txn.read_matching(BRIDGE, incoming, BRIDGE_KEY))
        if txn.has(BRIDGE)
        else incoming.limit(0)
    )
    latest_touches = first_per_key(
        incoming.unionByName(before), BRIDGE_KEY, attribution.LATEST_TOUCH_ORDER
    )
    after = txn.upsert(
        BRIDGE, latest_touches, BRIDGE_KEY, section=bucket_by_hash(spark, *BRIDGE_KEY)
    )
    identifier_bucket = bucket_by_hash(spark, "identifier")
    txn.upsert(
        BRIDGE_BY_IDENTIFIER,
        explode_identifiers(after),
        [*IDENTIFIER, *BRIDGE_KEY],
        explode_identifiers(before),
        identifier_bucket,
    )
    return union_by_name(before, after)


def _read_lookup_rows(
    txn: Transaction, table: str, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the rows of `table` that pass a Bloom filter on `keys_df`. The downstream join drops false positives."""
    return txn.read(
        table,
        only=lambda stored: bloom_filter_by_keys(stored, keys_df, keys),
        near=keys_df,
    )


def _find_affected_orders(
    txn: Transaction, versions: DataFrame, bridge: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the current version of each incoming order, and of each stored order sharing an id with the changes."""
    if not txn.has(ATTRIBUTION):
        return orders.current_orders(versions)
    changes = _explode_id_hashes(bridge, *_TOUCH_IDENTIFIERS), _explode_id_hashes(
        sessions, "web_session_id"
    )
    changed_hashes = union_by_name(*(df.select("hash") for df in changes))
    dependent_orders = txn.read_matching(ORDERS_BY_IDENTIFIER, changed_hashes, ["hash"])
    affected_ids = materialize(
        union_by_name(versions.select("order_id"), dependent_orders.select("order_id"))
    )
    stored = txn.read_matching(ATTRIBUTION, affected_ids, ["order_id"]).select(
        *(
            F.col(attribution.BUSINESS_NAMES.get(name, name)).alias(name)
            for name in versions.columns
        )
    )
    return orders.current_orders(versions.unionByName(stored))


def _explode_id_hashes(df: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per non-null id in `columns`, with its `hash`.

    A hash collision only causes an order to be recomputed unnecessarily.
    """
    exploded = df.withColumn("hash", F.explode(F.array(*columns))).where(
        F.isnotnull("hash")
    )
    return exploded.withColumn("hash", F.xxhash64("hash"))
