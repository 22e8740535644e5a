"""Deduplication and change history for order versions: drafts, refunds, corrections and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.ordering import Descending
from clickledger.operators.keyed import first_per_key, lookup_join
from clickledger.operators.sequences import Sequences
from clickledger.sources.scratch import materialize

CONVERSION_COLUMNS = (
    "order_id",
    "created_at",
    "click_id",
    "affiliate_session_id",
    "firm_id",
    "status",
    "order_price",
    "referral_bonus",
    "coupon_used",
    "trading_platform",
    "first_order",
    "affiliate_user_id",
    "is_active_conversion",
)

# Newest first. The remaining columns are tie-breakers that make deduplication deterministic.
VERSION_ORDER = (
    Descending("created_at"),
    Descending("loaded_at"),
    "click_id",
    "affiliate_session_id",
    "affiliate_user_id",
    "firm_id",
    "status",
    "order_price",
    "referral_bonus",
    "coupon_used",
    "trading_platform",
    "first_order",
    "account_size",
)


def current_orders(versions: DataFrame) -> DataFrame:
    """Return the latest staged checkout row for each order, regardless of status."""
    return first_per_key(versions, ["order_id"], VERSION_ORDER)


def latest_conversions(versions: DataFrame) -> DataFrame:
    """Return one canonical conversion per order."""
    return current_orders(versions).select(*CONVERSION_COLUMNS)


def build_status_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's status and commission, with one row per change.

    A load changes the state only if its version is at least as new as all previously loaded versions.
    """
    loads = first_per_key(versions, ["order_id", "loaded_at"], VERSION_ORDER).select(
        "order_id",
        F.col("loaded_at").alias("valid_from"),
        F.struct(
            "created_at",
            "loaded_at",
            F.struct("status", "referral_bonus").alias("state"),
        ).alias("load"),
    )
    load = F.col("load")
    previous_latest = F.col("best_before")
    is_state_change = previous_latest.isNull() | (
        (load > previous_latest) & (load["state"] != previous_latest["state"])
    )
    changes = (
        Sequences.of(materialize(loads), ["order_id"], ["valid_from"])
        .running(inclusive=False, best_before=(F.max, load))
        .where(is_state_change)
        .running(version=(F.sum, F.lit(1)))
        .reversed()
        .running(inclusive=False, valid_to=(F.min, F.col("valid_from")))
    )
    return changes.rows().select(
        "order_id",
        F.col("version").cast("int"),
        "load.state.*",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def merge_outcomes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return each order in `source` as a conversion, with the outcome of upserting it into `target`.

    The outcome is `inserted`, `updated`, or `stale` when the target version is newer.
    """
    incoming = first_per_key(
        source, ["order_id"], [Descending("created_at"), Descending("row_id")]
    )
    existing = target.select("order_id", F.struct("created_at").alias("known"))
    # Struct comparison is null-safe: null timestamps are equal and sort before all other values.
    outcome = (
        F.when(F.isnull("known"), "inserted")
        .when(F.struct("created_at") >= F.col("known"), "updated")
        .otherwise("stale")
    )
    return lookup_join(incoming, existing, ["order_id"]).select(
        *CONVERSION_COLUMNS, outcome.alias("outcome")
    )
