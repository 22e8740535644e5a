"""Audit attribution quality: unattributed orders, ambiguous matches and discrepancies with other signals.

`matched_orders` comes from `attribution.match_orders` and `credited_orders` from `attribution.attach_sessions`.
`sessions` are the current sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.numbers import sum_money, coalesce_zero
from clickledger.operators.attribution import (
    BUSINESS_NAMES,
    CANDIDATE_COLUMNS,
    IDENTIFIER,
    explode_touch_identifiers,
    explode_order_identifiers,
)
from clickledger.operators.frames import explode_records, union_by_name
from clickledger.operators.keyed import first_per_key, semi_join, lookup_join
from clickledger.operators.lookback import Lookback
from clickledger.operators.sequences import Sequences
from clickledger.sources.scratch import materialize

LISTED_COLUMNS = (
    "order_id",
    "attribution_status",
    "attribution_method",
    "affiliate_session_id",
    "affiliate_user_id",
)


def attribution_counts(matched_orders: DataFrame) -> DataFrame:
    """Count orders by attribution status and by method, sorted by descending count within each section."""
    sections = explode_records(
        [
            {"section": "attribution_status", "label": F.col("attribution_status")},
            {"section": "match_method", "label": F.col("attribution_method")},
        ]
    )
    counts = (
        matched_orders.select(sections)
        .groupBy("section", "label")
        .agg(F.count("*").alias("conversions"))
    )
    return counts.orderBy("section", F.desc("conversions"), "label")


def attributed_orders(matched_orders: DataFrame) -> DataFrame:
    """Return orders that matched a touch, with their affiliate network identifiers."""
    return matched_orders.where(F.col("attribution_status") == "attributed").select(
        *LISTED_COLUMNS
    )


def unattributed_reasons(
    matched_orders: DataFrame, touches: DataFrame, staged_sessions: DataFrame
) -> DataFrame:
    """Report the first attribution step that failed for each order without a web session."""
    loaded_session_ids = staged_sessions.select(
        F.col("session_id").alias("touch_session_id")
    )
    normalized_click_ids = touches.select(
        F.lower(F.trim("affiliate_click_id")).alias("spelling")
    )
    uncredited_orders = (
        _flag_known(matched_orders, loaded_session_ids, "is_loaded")
        .where(F.isnull("is_loaded"))
        .withColumn("spelling", F.lower(F.trim("click_id")))
        .transform(_flag_known, touches.select("affiliate_session_id"), "session_seen")
        .transform(_flag_known, normalized_click_ids, "spelling_seen")
    )
    is_attributed = F.col("attribution_status") == "attributed"
    reason = (
        F.when(is_attributed & F.isnull("touch_session_id"), "touch_without_session")
        .when(is_attributed, "session_not_loaded")
        .when(F.isnull("click_id") & F.isnull("affiliate_session_id"), "no_identifiers")
        .when(F.col("session_seen"), "evicted_from_bridge")
        .when(F.col("spelling_seen"), "click_id_spelling")
        .otherwise("never_captured")
    )
    return uncredited_orders.withColumnsRenamed(BUSINESS_NAMES).select(
        "order_id",
        "conversion_at",
        "attribution_status",
        reason.alias("reason"),
        "commission_gbp",
    )


def ambiguous_matches(
    orders: DataFrame, bridge: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return orders with multiple candidate bridge rows, with distinct visitor and channel counts.

    Candidates are aggregated per identifier, and those later than an order are found with a running
    count over the identifier's timeline. This avoids joining orders to individual candidates.
    """
    candidates = materialize(
        explode_touch_identifiers(bridge, *CANDIDATE_COLUMNS, "visitor_id")
    )
    candidate_counts = candidates.groupBy(*IDENTIFIER).agg(
        F.count("*").alias("candidates")
    )
    probes = explode_order_identifiers(
        orders, "order_id", F.col("created_at").alias("at"), "referral_bonus"
    )
    best_matches = first_per_key(
        lookup_join(probes, candidate_counts, IDENTIFIER, "inner"),
        ["order_id"],
        ["priority"],
    )
    ambiguous_orders = materialize(best_matches.where(F.col("candidates") > 1))

    ambiguous_candidates = semi_join(candidates, ambiguous_orders, IDENTIFIER)
    channels = sessions.select("web_session_id", "channel")
    ambiguous_candidates = materialize(
        lookup_join(
            ambiguous_candidates,
            channels,
            ["web_session_id"],
            spread_nulls_by="event_id",
        )
    )
    distinct_counts = ambiguous_candidates.groupBy(*IDENTIFIER).agg(
        F.count_distinct("visitor_id").alias("visitors"),
        F.count_distinct("channel").alias("channels"),
    )

    is_order = F.isnotnull("order_id")
    events = union_by_name(
        ambiguous_orders,
        ambiguous_candidates.select(
            *IDENTIFIER, F.col("event_at").alias("at")
        ).dropna(),
    )
    timeline = Sequences.of(
        events.withColumn("is_order", is_order), IDENTIFIER, ["at", "is_order"]
    )
    running_counts = (
        timeline.reversed()
        .running(later_candidates=(F.sum, (~is_order).cast("long")))
        .rows()
    )
    return lookup_join(
        running_counts.where(is_order), distinct_counts, IDENTIFIER
    ).select(
        "order_id",
        "attribution_method",
        F.col("referral_bonus").alias("commission_gbp"),
        "candidates",
        "visitors",
        "channels",
        "later_candidates",
    )


def timestamp_only_matches(
    credited_orders: DataFrame,
    sessions: DataFrame,
    lookback: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Match each order by timestamp alone to checkout sessions that started in the preceding `lookback` window."""
    probes = credited_orders.select(
        "order_id",
        F.col("conversion_at").alias("at"),
        F.col("web_session_id").alias("credited_session_id"),
    )
    events = sessions.where("has_checkout_started").select(
        F.col("session_start_at").alias("at"), "web_session_id"
    )
    probes = materialize(probes)
    events = materialize(events)
    window_aggregates = Lookback.of(probes, events, [], lookback).gather(
        candidates=(F.sum, F.lit(1)), nearest=(F.max, F.struct("at", "web_session_id"))
    )
    nearest_session_id = F.col("nearest.web_session_id")
    return union_by_name(
        window_aggregates.rows().where("is_probe"), probes.where(F.isnull("at"))
    ).select(
        "order_id",
        coalesce_zero("candidates").alias("candidates"),
        nearest_session_id.alias("nearest_session_id"),
        (nearest_session_id == F.col("credited_session_id")).alias("agrees"),
    )


def conversion_flag_audit(matched_orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Reconcile web analytics conversion flags with the sessions credited with orders, by day and channel."""
    orders_by_session = matched_orders.groupBy(
        F.col("touch_session_id").alias("web_session_id")
    )
    session_commissions = orders_by_session.agg(
        sum_money("referral_bonus").alias("earned")
    )
    is_flagged = F.col("has_conversion").eqNullSafe(True)
    is_credited = F.isnotnull("earned")
    return (
        sessions.join(session_commissions, "web_session_id", "left")
        .groupBy("session_date", "channel")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(is_flagged & is_credited).alias("flagged_and_credited"),
            F.count_if(is_flagged & ~is_credited).alias("flagged_only"),
            F.count_if(~is_flagged & is_credited).alias("credited_only"),
            sum_money(F.when(~is_flagged, F.col("earned"))).alias(
                "unflagged_commission"
            ),
        )
    )


def _flag_known(orders: DataFrame, values: DataFrame, flag: str) -> DataFrame:
    """Set `flag` on orders that match a row in `values`, using its columns as the join key."""
    return lookup_join(
        orders,
        values.distinct().withColumn(flag, F.lit(True)),
        values.columns,
        spread_nulls_by="order_id",
    )
