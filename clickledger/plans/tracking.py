"""Jobs that process the raw tracking log."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import recovery, tracking
from clickledger.plans.models import Models
from clickledger.sources.readers import Inputs, read_source


def landing_url_capture(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract affiliate click ids, ad click ids and campaign tags from raw landing URLs."""
    return tracking.parse_landings(read_source(spark, inputs, "tracking_log"))


def click_loss_trace(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Trace each purchase from landing to postback and identify the stage that dropped its click id."""
    return tracking.trace_click_id_loss(read_source(spark, inputs, "tracking_log"))


def postback_order_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile the network's orders with postbacks to find missing orders or clicks and commission mismatches."""
    models = Models(spark, inputs)
    return tracking.audit_postbacks(
        models.source("tracking_log"), models.current_orders
    )


def log_session_recovery(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Recover the click, session and campaign for orders without a session by tracing postbacks to landing events."""
    models = Models(spark, inputs)
    return recovery.recover_sessions(
        models.credited_orders,
        models.source("tracking_log"),
        models.staged_touches,
        models.current_sessions,
    )
