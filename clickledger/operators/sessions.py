"""Deduplication of web sessions, which are re-sent with corrections. Lookups use the current row per session."""

from pyspark.sql import DataFrame

from clickledger.functions.ordering import Descending
from clickledger.operators.keyed import first_per_key, mark_first_per_key
from clickledger.sources.schemas import AD_CLICK_IDS, CAMPAIGN_TAGS

_DETAIL_COLUMNS = (
    *AD_CLICK_IDS,
    *CAMPAIGN_TAGS,
    "country_code",
    "session_entry_pathname",
    "has_checkout_started",
    "has_conversion",
)

# Newest first. The remaining columns are tie-breakers that make deduplication deterministic.
VERSION_ORDER = (
    Descending("session_start_at"),
    Descending("loaded_at"),
    "visitor_id",
    "session_date",
    "session_duration_seconds",
    "events_in_session",
    "click_id_from_url",
    *_DETAIL_COLUMNS,
)


def current_sessions(sessions: DataFrame) -> DataFrame:
    """Return the current row for each staged session, keyed by `web_session_id`."""
    return first_per_key(
        rename_session_key(sessions), ["web_session_id"], VERSION_ORDER
    )


def session_channels(sessions: DataFrame) -> DataFrame:
    """Return the marketing attributes of every staged session row, flagging one per session as `is_current`."""
    flagged_sessions = mark_first_per_key(
        rename_session_key(sessions), ["web_session_id"], VERSION_ORDER, "is_current"
    )
    return flagged_sessions.select(
        "web_session_id",
        "visitor_id",
        "session_date",
        "session_start_at",
        "channel",
        *_DETAIL_COLUMNS,
        "events_in_session",
        "is_current",
    )


def rename_session_key(sessions: DataFrame) -> DataFrame:
    """Rename `session_id` to `web_session_id`, the join key used by touches and orders."""
    return sessions.withColumnRenamed("session_id", "web_session_id")
