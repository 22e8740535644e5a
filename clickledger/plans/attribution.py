"""Jobs for attribution reporting, alternative attribution rules and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import attribution, attribution_audit, identity
from clickledger.plans.models import Models
from clickledger.sources.readers import Inputs
from clickledger.sources.scratch import materialize
from clickledger.sources.store import Store


def attribution_report(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Count orders by attribution status and by method, and write the `attributed_orders` table."""
    matched = Models(spark, inputs).attribution_outcomes
    matched = materialize(matched.select(*attribution_audit.LISTED_COLUMNS))
    with Store(spark, output).commit() as txn:
        txn.replace("attributed_orders", attribution_audit.attributed_orders(matched))
    return attribution_audit.attribution_counts(matched)


def attributed_orders(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the attributed orders with their method and the network's identifiers."""
    return attribution_audit.attributed_orders(
        Models(spark, inputs).attribution_outcomes
    )


def attribution_with_user_fallback(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Attribute by click id, falling back to affiliate session, then to visitor ids from the buyer's sign-ins."""
    models = Models(spark, inputs)
    matched = attribution.match_orders(
        models.current_orders, models.identity_bridge, models.source("user_links")
    )
    return attribution.attach_sessions(matched, models.current_sessions).select(
        "order_id",
        "attribution_status",
        "attribution_method",
        "event_id",
        "web_session_id",
        "channel",
        "utm_campaign",
        "commission_gbp",
    )


def lookback_last_touch(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Attribute each order to its last touch in a 30-day lookback window, excluding later and stale touches."""
    models = Models(spark, inputs)
    matched = attribution.last_touch_within(
        models.current_orders, models.staged_touches
    )
    return attribution.attach_sessions(matched, models.current_sessions).select(
        "order_id",
        "attribution_method",
        "event_id",
        "event_at",
        F.col("touch_session_id").alias("web_session_id"),
        "channel",
        "commission_gbp",
    )


def timestamp_only_matches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure the ambiguity and error rate of matching orders to sessions by timestamp alone."""
    models = Models(spark, inputs)
    return attribution_audit.timestamp_only_matches(
        models.credited_orders, models.current_sessions
    )


def attribution_gap_reasons(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report why matching failed for each order without a web session."""
    models = Models(spark, inputs)
    return attribution_audit.unattributed_reasons(
        models.matched_orders, models.staged_touches, models.staged_sessions
    )


def ambiguous_matches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find orders whose attribution depends on a tie-break, such as those from widely shared links."""
    models = Models(spark, inputs)
    return attribution_audit.ambiguous_matches(
        models.current_orders, models.identity_bridge, models.current_sessions
    )


def conversion_flag_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare sessions flagged as converted by web analytics with sessions that have attributed orders."""
    models = Models(spark, inputs)
    return attribution_audit.conversion_flag_audit(
        models.matched_orders, models.current_sessions
    )


def identity_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve identities across cookie resets by transitively linking shared sessions and sign-ins."""
    models = Models(spark, inputs)
    return identity.cluster_visitors(models.staged_touches, models.source("user_links"))


def multi_hop_attribution(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the nearest paid-channel visitor for each unattributed order, with no hop limit."""
    models = Models(spark, inputs)
    return identity.find_nearest_paid_visitors(
        models.matched_orders,
        models.staged_touches,
        models.current_sessions,
        models.source("user_links"),
    )
