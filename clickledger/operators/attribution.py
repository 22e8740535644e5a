"""Attribute orders to web sessions.

Orders use the affiliate network's identifiers and sessions use the analytics tool's, so they share no
join key. First-party touches carry both and are used to build the identity bridge.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.ordering import Descending
from clickledger.operators.frames import explode_records
from clickledger.operators.keyed import first_per_key, lookup_join, bloom_filter_by_keys
from clickledger.operators.lookback import latest_before
from clickledger.sources.schemas import AD_CLICK_IDS, CAMPAIGN_TAGS
from clickledger.sources.scratch import materialize


@dataclass(frozen=True)
class MatchTier:
    """A rule for matching an order to a touch. Lower priority values are tried first."""

    method: str
    priority: int
    order_column: str
    touch_column: str


BY_CLICK = MatchTier("exact_click_id", 1, "click_id", "affiliate_click_id")
BY_AFFILIATE_SESSION = MatchTier(
    "exact_affiliate_session", 2, "affiliate_session_id", "affiliate_session_id"
)
BY_USER = MatchTier("user_fallback", 3, "affiliate_user_id", "visitor_id")
EXACT_TIERS = (BY_CLICK, BY_AFFILIATE_SESSION)
ALL_TIERS = (*EXACT_TIERS, BY_USER)

IDENTIFIER = ("identifier", "attribution_method")
CANDIDATE_COLUMNS = ("event_at", "event_id", "web_session_id")
LATEST_TOUCH_ORDER = (Descending("event_at"), Descending("event_id"))
BRIDGE_KEY = ("affiliate_click_id", "web_session_id")
BRIDGE_TOUCH_COLUMNS = (
    "event_id",
    "event_at",
    "affiliate_click_id",
    "affiliate_session_id",
    "web_session_id",
    "visitor_id",
    *AD_CLICK_IDS,
    *CAMPAIGN_TAGS,
)

SESSION_CREDIT_COLUMNS = (
    "web_session_id",
    "visitor_id",
    "channel",
    *AD_CLICK_IDS,
    *CAMPAIGN_TAGS,
)
BUSINESS_NAMES = {
    "created_at": "conversion_at",
    "referral_bonus": "commission_gbp",
    "status": "conversion_status",
    "utm_content": "ad_id",
}
FACT_COLUMNS = (
    "order_id",
    "conversion_at",
    "firm_id",
    "firm_name",
    "click_id",
    "affiliate_session_id",
    "affiliate_user_id",
    *(BUSINESS_NAMES.get(column, column) for column in SESSION_CREDIT_COLUMNS),
    "order_price",
    "commission_gbp",
    "conversion_status",
    "attribution_status",
    "attribution_method",
)


def identity_bridge(touches: DataFrame) -> DataFrame:
    """Return the latest identifiable touch for each (affiliate click, web session) pair."""
    return first_per_key(bridge_candidates(touches), BRIDGE_KEY, LATEST_TOUCH_ORDER)


def bridge_candidates(touches: DataFrame) -> DataFrame:
    """Return touches with at least one identifier, labelled with their highest-precedence match tier."""

    def coalesce_by_tier(values: Sequence[object]) -> Column:
        return F.coalesce(
            *(
                F.when(F.isnotnull(t.touch_column), value)
                for t, value in zip(ALL_TIERS, values)
            )
        )

    return touches.dropna(
        "all", subset=[tier.touch_column for tier in ALL_TIERS]
    ).select(
        *BRIDGE_TOUCH_COLUMNS,
        coalesce_by_tier([tier.method for tier in ALL_TIERS]).alias("match_method"),
        coalesce_by_tier([tier.priority for tier in ALL_TIERS]).alias("match_priority"),
    )


def explode_touch_identifiers(
    touches: DataFrame, *columns: str, tiers: Sequence[MatchTier] = EXACT_TIERS
) -> DataFrame:
    """Unpivot touches to one row per non-null `identifier`, with its `attribution_method` and `columns`."""
    identifiers = explode_records(
        {"attribution_method": t.method, "identifier": F.col(t.touch_column)}
        for t in tiers
    )
    return touches.select(identifiers, *columns).where(F.isnotnull("identifier"))


def explode_order_identifiers(orders: DataFrame, *columns: Column | str) -> DataFrame:
    """Unpivot orders to one row per non-null `identifier`, with its `attribution_method`, `priority` and `columns`."""
    identifiers = explode_records(
        {
            "attribution_method": tier.method,
            "priority": tier.priority,
            "identifier": F.col(tier.order_column),
        }
        for tier in EXACT_TIERS
    )
    return orders.select(identifiers, *columns).where(F.isnotnull("identifier"))


def match_orders(
    orders: DataFrame, bridge: DataFrame, user_links: DataFrame | None = None
) -> DataFrame:
    """Return every order with the `event_id` and `touch_session_id` of its best-matching bridge row, if any.

    Match on click id first, then affiliate session and, only when `user_links` is given, the visitor
    ids linked to the buyer by sign-in. Within a tier, the latest bridge row is selected.

    An OR join condition would run as a nested loop join and pair every order on a shared link with
    every touch on it. Instead, the bridge is deduplicated to one row per identifier, so each tier is
    an equi-join that cannot fan out.
    """
    tiers = EXACT_TIERS if user_links is None else ALL_TIERS
    return match_candidates(
        orders,
        explode_touch_identifiers(bridge, *CANDIDATE_COLUMNS, tiers=tiers),
        user_links,
    )


def match_candidates(
    orders: DataFrame, candidates: DataFrame, user_links: DataFrame | None = None
) -> DataFrame:
    """Like `match_orders`, but for bridge rows already unpivoted by `explode_touch_identifiers`."""
    tiers = EXACT_TIERS if user_links is None else ALL_TIERS
    match_struct = F.struct(
        "attribution_method",
        "event_id",
        F.col("web_session_id").alias("touch_session_id"),
    )

    matched_orders = orders
    for tier in tiers:
        tier_candidates = candidates.where(F.col("attribution_method") == tier.method)
        latest_touches = first_per_key(
            tier_candidates, ["identifier"], LATEST_TOUCH_ORDER
        )
        if tier is BY_USER:
            latest_touches = _latest_touch_per_user(latest_touches, user_links)
        latest_touches = latest_touches.select(
            F.col("identifier").alias(tier.order_column),
            match_struct.alias(tier.method),
        )
        matched_orders = lookup_join(
            matched_orders,
            latest_touches,
            [tier.order_column],
            spread_nulls_by="order_id",
        )

    # Coalesce whole structs so that a match with no web session cannot inherit one from a later tier.
    matched_orders = matched_orders.withColumn(
        "winner", F.coalesce(*(tier.method for tier in tiers))
    )
    status = F.when(F.isnull("winner"), "unattributed").otherwise("attributed")
    return matched_orders.select(
        *orders.columns, status.alias("attribution_status"), "winner.*"
    )


def attach_sessions(
    matched_orders: DataFrame, sessions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Enrich matched orders with their web session's attributes and apply the business column names.

    Campaign details come from the current session and never from the touch, whose tags are often
    lost. They stay null until that session has been loaded.
    """
    session_attributes = sessions.select(
        F.col("web_session_id").alias("touch_session_id"),
        *SESSION_CREDIT_COLUMNS,
        *extra_columns,
    )
    credited_orders = lookup_join(
        matched_orders,
        session_attributes,
        ["touch_session_id"],
        spread_nulls_by="order_id",
    )
    return credited_orders.withColumnsRenamed(BUSINESS_NAMES)


def detach_sessions(credited_orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Reverse `attach_sessions` by restoring the original column names and dropping the session attributes."""
    renamed_df = credited_orders.withColumnsRenamed(
        {business_name: name for name, business_name in BUSINESS_NAMES.items()}
    )
    return renamed_df.drop(*SESSION_CREDIT_COLUMNS, *extra_columns)


def attach_firm_names(df: DataFrame, firms: DataFrame) -> DataFrame:
    """Add `firm_name` from the firm master table, leaving it null for unmatched firms."""
    return lookup_join(df, firms.select("firm_id", "firm_name"), ["firm_id"])


def conversion_fact(credited_orders: DataFrame, firms: DataFrame) -> DataFrame:
    """Build the business-facing fact table of orders and their attribution."""
    return attach_firm_names(credited_orders, firms).select(*FACT_COLUMNS)


def last_touch_within(
    orders: DataFrame, touches: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Like `match_orders`, but select the latest of all touches in the `lookback` window before each order."""
    orders = materialize(orders)
    probes = explode_order_identifiers(
        orders, "order_id", F.col("created_at").alias("at")
    )
    events = explode_touch_identifiers(touches, *CANDIDATE_COLUMNS).withColumnRenamed(
        "event_at", "at"
    )
    asof_matches = latest_before(
        probes, bloom_filter_by_keys(events, probes, IDENTIFIER), IDENTIFIER, "touch"
    )
    recent_matches = asof_matches.where(
        F.col("touch.at") >= F.col("at") - F.lit(lookback)
    )
    best_matches = first_per_key(recent_matches, ["order_id"], ["priority"]).select(
        "order_id",
        "attribution_method",
        "touch.event_id",
        F.col("touch.at").alias("event_at"),
        F.col("touch.web_session_id").alias("touch_session_id"),
    )
    return orders.join(best_matches, "order_id", "left")


def _latest_touch_per_user(
    visitor_touches: DataFrame, user_links: DataFrame
) -> DataFrame:
    """Given the latest touch per visitor, return the latest per user across their linked visitor ids."""
    links = user_links.select(
        "user_id", F.col("visitor_id").alias("identifier")
    ).distinct()
    user_touches = lookup_join(
        links, visitor_touches, ["identifier"], "inner"
    ).withColumn("identifier", F.col("user_id"))
    return first_per_key(user_touches, ["identifier"], LATEST_TOUCH_ORDER)
