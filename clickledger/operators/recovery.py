"""Recovery of missing web sessions for orders, using the raw tracking log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.attribution import BRIDGE_KEY
from clickledger.operators.frames import explode_records
from clickledger.operators.keyed import first_per_key, semi_join, lookup_join
from clickledger.operators.tracking import get_first_landings, get_latest_postbacks
from clickledger.sources.schemas import AD_CLICK_IDS
from clickledger.sources.scratch import materialize

# Landing URL identifiers, in match priority order.
METHODS = ("click_id", *AD_CLICK_IDS)

_MATCH_KEY = ["priority", "identifier"]


def recover_sessions(
    attributed_orders: DataFrame,
    tracking_log: DataFrame,
    touches: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Return each order that has no web session, with the session recovered from the tracking log.

    The order's latest postback with a trace id identifies a visit, whose first landing URL holds up to three
    identifiers. The first to match exactly one of the current `sessions` is used, so ambiguous identifiers from
    shared links are skipped. Unmatched orders are retained, with nulls for the fields that were not recovered.
    """
    unattributed_orders = attributed_orders.where(F.isnull("web_session_id")).select(
        "order_id", "commission_gbp"
    )
    traces = get_latest_postbacks(tracking_log.where(F.isnotnull("trace_id"))).select(
        "order_id", "trace_id"
    )
    landings = get_first_landings(tracking_log).select("trace_id", *METHODS)
    order_traces = unattributed_orders.join(traces, "order_id", "left")
    order_landings = materialize(
        lookup_join(order_traces, landings, ["trace_id"], spread_nulls_by="order_id")
    )

    match_keys = _explode_match_keys(order_landings, "order_id")
    matches = lookup_join(
        match_keys,
        _find_unambiguous_sessions(match_keys, touches, sessions),
        _MATCH_KEY,
        "inner",
    )
    return order_landings.join(
        first_per_key(matches, ["order_id"], ["priority"]), "order_id", "left"
    ).select(
        "order_id",
        "commission_gbp",
        "trace_id",
        F.col("click_id").alias("recovered_click_id"),
        F.get(F.lit(list(METHODS)), "priority").alias("recovery_method"),
        "session.*",
    )


def _find_unambiguous_sessions(
    match_keys: DataFrame, touches: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the `session` for each match key that identifies exactly one session.

    Each key is aggregated to its min and max session before the join to orders, which avoids a
    many-to-many join between the orders and sessions of a shared link.
    """
    click_ids = match_keys.where(F.col("priority") == 0).select(
        F.col("identifier").alias("click_id")
    )
    click_session_pairs = (
        touches.select(*BRIDGE_KEY)
        .withColumnRenamed("affiliate_click_id", "click_id")
        .dropna()
    )
    sessions_with_clicks = sessions.join(
        semi_join(click_session_pairs, click_ids, ["click_id"]).distinct(),
        "web_session_id",
        "left",
    )
    session_keys = _explode_match_keys(
        sessions_with_clicks.withColumn(
            "session", F.struct("web_session_id", "channel", "utm_campaign")
        ),
        "session",
    )
    min_max_exprs = F.min("session").alias("session"), F.max(
        "session.web_session_id"
    ).alias("greatest")
    session_bounds = (
        semi_join(session_keys, match_keys, _MATCH_KEY)
        .groupBy(*_MATCH_KEY)
        .agg(*min_max_exprs)
    )
    return session_bounds.where(
        F.col("session.web_session_id") == F.col("greatest")
    ).drop("greatest")


def _explode_match_keys(df: DataFrame, passthrough_column: str) -> DataFrame:
    match_keys = explode_records(
        {"priority": priority, "identifier": F.col(method)}
        for priority, method in enumerate(METHODS)
    )
    return df.select(passthrough_column, match_keys).where(F.isnotnull("identifier"))
