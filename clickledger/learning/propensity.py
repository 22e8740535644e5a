"""Session and order classifiers. Each trains on rows before a cutoff date and scores the remaining rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.payloads import PAID_CHANNELS
from clickledger.functions.times import utc_literal
from clickledger.learning.classifier import (
    Classifier,
    Features,
    log_scale,
    normalize_category,
)
from clickledger.operators.staging import ORDER_STATUSES, REVERSED_STATUSES
from clickledger.sources.scratch import materialize

CHANNEL_GROUPS = (*PAID_CHANNELS, "other")

_SESSION_CATEGORICAL_COLUMNS = (
    "channel",
    "utm_medium",
    "utm_campaign",
    "country_code",
    "session_entry_pathname",
)
_SESSION_NUMERIC_COLUMNS = ("session_duration_seconds", "events_in_session")
_ORDER_CATEGORICAL_COLUMNS = (
    "firm_id",
    "coupon_used",
    "trading_platform",
    "account_size",
)
_ORDER_NUMERIC_COLUMNS = ("order_price", "referral_bonus")
_ORDER_FEATURE_COLUMNS = (
    *_ORDER_CATEGORICAL_COLUMNS,
    *_ORDER_NUMERIC_COLUMNS,
    "first_order",
)


def predict_conversion_probability(
    sessions_df: DataFrame, held_out_from: date
) -> DataFrame:
    """Predict conversion probability for current sessions on or after `held_out_from`, from source and engagement.

    Features include the full entry path and its site section, which generalizes to unseen pages.
    """
    sessions_df = materialize(
        sessions_df.select(
            "web_session_id",
            "session_date",
            "has_conversion",
            *_SESSION_CATEGORICAL_COLUMNS,
            *_SESSION_NUMERIC_COLUMNS,
            F.regexp_extract("session_entry_pathname", "^/([^/?]*)", 1).alias(
                "site_section"
            ),
        )
    )
    features = Features(
        categories={
            name: normalize_category(name)
            for name in (*_SESSION_CATEGORICAL_COLUMNS, "site_section")
        },
        numbers={name: log_scale(name) for name in _SESSION_NUMERIC_COLUMNS},
    )
    is_train = F.col("session_date") < held_out_from
    classifier = Classifier.fit(
        sessions_df.where(is_train), features, F.col("has_conversion")
    )
    scored_df = classifier.score(sessions_df.where(~is_train), "probability")
    return scored_df.select("web_session_id", "has_conversion", "probability")


def predict_reversal_risk(orders_df: DataFrame, held_out_from: date) -> DataFrame:
    """Predict refund or denial probability and commission at risk for current orders on or after `held_out_from`."""
    status = F.col("status")
    is_reversed = F.when(status.isin(*ORDER_STATUSES), status.isin(*REVERSED_STATUSES))
    orders_df = materialize(
        orders_df.select(
            "order_id",
            "created_at",
            is_reversed.alias("is_reversed"),
            *_ORDER_FEATURE_COLUMNS,
        )
    )
    is_train = F.col("created_at") < utc_literal(held_out_from)
    classifier = Classifier.fit(
        orders_df.where(is_train), _order_features(), F.col("is_reversed")
    )
    return classifier.score(orders_df.where(~is_train), "probability").select(
        "order_id",
        "is_reversed",
        "referral_bonus",
        "probability",
        (F.col("probability") * F.col("referral_bonus")).alias("commission_at_risk"),
    )


def impute_channels(attributed_df: DataFrame, held_out_from: date) -> DataFrame:
    """Predict the most likely channel group for each order outside the training set, using order features only.

    `commonest_group` is the majority-class baseline from the training set.
    """
    channel_group = F.when(
        F.col("channel").isin(*PAID_CHANNELS), F.col("channel")
    ).otherwise("other")
    has_session = F.isnotnull("web_session_id")
    is_train = (
        has_session & (F.col("conversion_at") < utc_literal(held_out_from))
    ).eqNullSafe(True)
    orders_df = materialize(
        attributed_df.withColumnRenamed("commission_gbp", "referral_bonus").select(
            "order_id",
            F.when(has_session, channel_group).alias("known_group"),
            is_train.alias("is_example"),
            *_ORDER_FEATURE_COLUMNS,
        )
    )
    train_df = orders_df.where("is_example")
    classifier = Classifier.fit(
        train_df,
        _order_features(),
        *(F.col("known_group") == name for name in CHANNEL_GROUPS),
    )
    predictions = (
        F.struct(F.col(name).alias("chance"), F.lit(name).alias("group"))
        for name in CHANNEL_GROUPS
    )
    top_prediction = F.greatest(*predictions)
    return classifier.score(orders_df.where("not is_example"), *CHANNEL_GROUPS).select(
        "order_id",
        "known_group",
        top_prediction["group"].alias("predicted_group"),
        (top_prediction["chance"] / sum(map(F.col, CHANNEL_GROUPS))).alias(
            "confidence"
        ),
        train_df.agg(F.mode("known_group", deterministic=True))
        .scalar()
        .alias("commonest_group"),
    )


def _order_features() -> Features:
    return Features(
        categories={
            name: normalize_category(name) for name in _ORDER_CATEGORICAL_COLUMNS
        }
        | {"first_order": F.col("first_order")},
        numbers={name: log_scale(name) for name in _ORDER_NUMERIC_COLUMNS},
    )
