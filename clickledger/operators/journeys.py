"""Multi-touch attribution across all sessions in a visitor's journey, not only the matched session.

`matched_orders` is the output of `attribution.match_orders`, and `sessions` holds the current sessions.
"""

from datetime import timedelta
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.numbers import coalesce_zero, safe_divide
from clickledger.functions.payloads import PAID_CHANNELS
from clickledger.functions.times import to_micros
from clickledger.operators.chains import compute_absorption
from clickledger.operators.frames import (
    create_literal_df,
    explode_records,
    union_by_name,
)
from clickledger.operators.keyed import lookup_join
from clickledger.operators.lookback import Lookback
from clickledger.operators.sequences import Sequences
from clickledger.sources.scratch import materialize

CHANNEL_GROUPS = (*PAID_CHANNELS, "other", "none")


def compute_multi_touch_credit(
    matched_orders: DataFrame,
    sessions: DataFrame,
    lookback: timedelta = timedelta(days=30),
    half_life: timedelta = timedelta(days=7),
) -> DataFrame:
    """Attribute conversions and commission to channels using first-touch, last-touch, linear and time-decay models.

    An order's journey is its visitor's sessions in the preceding `lookback` window. Session counts and
    weights are aggregated per order, then each session sums its credit from subsequent orders. This
    keeps the cost linear even when one visitor has millions of orders and sessions.
    """
    session_events = materialize(
        sessions.select(
            "visitor_id",
            F.col("session_start_at").alias("at"),
            "web_session_id",
            "channel",
        )
    )
    session_visitors = session_events.select(
        F.col("web_session_id").alias("touch_session_id"), "visitor_id"
    )
    visitor_orders = lookup_join(
        matched_orders, session_visitors, ["touch_session_id"], "inner"
    )
    order_events = materialize(
        visitor_orders.select(
            "visitor_id", F.col("created_at").alias("at"), "referral_bonus"
        )
    )

    commission = coalesce_zero("referral_bonus").cast("double")
    weight = F.pow(2, F.col("elapsed") / to_micros(half_life))
    sort_key = F.struct("at", "web_session_id", "channel")
    allocations = (
        Lookback.of(order_events, session_events, ["visitor_id"], lookback)
        .gather(
            size=(F.sum, F.lit(1)),
            weights=(F.sum, weight),
            first=(F.min, sort_key),
            last=(F.max, sort_key),
        )
        .scatter(
            linear_orders=(F.sum, 1 / F.col("size")),
            linear_commission=(F.sum, commission / F.col("size")),
            orders_per_weight=(F.sum, 1 / F.col("weights")),
            commission_per_weight=(F.sum, commission / F.col("weights")),
        )
        .rows()
    )

    def build_credit(
        model: str, channel_column: str, conversions: Column, amount: Column
    ) -> dict:
        return {
            "model": model,
            "channel": F.col(channel_column),
            "conversions": conversions,
            "commission": amount,
        }

    full_credit = F.when(F.isnotnull("size"), 1.0)
    # Keep channels that only appear mid-journey in the output, with zero credit.
    zero_credit = F.when(F.isnotnull("linear_orders"), 0.0)
    credits = [
        build_credit("first_touch", "first.channel", full_credit, commission),
        build_credit("first_touch", "channel", zero_credit, zero_credit),
        build_credit("last_touch", "last.channel", full_credit, commission),
        build_credit("last_touch", "channel", zero_credit, zero_credit),
        build_credit(
            "linear", "channel", F.col("linear_orders"), F.col("linear_commission")
        ),
        build_credit(
            "time_decay",
            "channel",
            weight * F.col("orders_per_weight"),
            weight * F.col("commission_per_weight"),
        ),
    ]
    return (
        allocations.select(explode_records(credits))
        .where(F.isnotnull("conversions"))
        .groupBy("model", "channel")
        .agg(
            F.sum("conversions").alias("conversions"),
            F.sum("commission").alias("commission"),
        )
    )


def compute_markov_credit(sessions: DataFrame) -> DataFrame:
    """Compute each channel's removal effect and credited conversions from a first-order Markov chain of journeys.

    Removing a channel loses the journeys that reach it and would then have converted. A chain fitted
    to transition counts reproduces the observed visit counts, so the number of journeys reaching a
    channel is its session count divided by the expected number of visits once it is reached.
    """
    state = F.to_json(F.array("channel"))
    transitions = materialize(
        _build_session_sequences(sessions)
        .trailing(1, source=(F.max, F.when(~F.col("converted"), state)))
        .rows()
        .groupBy("source", "channel")
        .agg(F.count("*").alias("steps"), F.count_if("converted").alias("conversions"))
        .withColumn("target", state)
    )
    channel_totals = transitions.groupBy(F.col("target").alias("state"), "channel").agg(
        F.sum("steps").alias("sessions"), F.sum("conversions").alias("conversions")
    )
    absorption = compute_absorption(
        transitions.where(F.isnotnull("source")).select("source", "target", "steps"),
        channel_totals.select(
            "state",
            F.col("sessions").alias("visits"),
            F.col("conversions").alias("wins"),
        ),
    )

    lost_conversions = F.col("sessions") / F.col("expected_visits") * F.col("absorbed")
    removal_losses = channel_totals.join(absorption, "state").withColumn(
        "lost", lost_conversions
    )
    total_conversions = removal_losses.agg(F.sum("conversions")).scalar()
    total_lost = removal_losses.agg(F.sum("lost")).scalar()
    return removal_losses.select(
        "channel",
        "sessions",
        safe_divide("lost", total_conversions).alias("removal_effect"),
        (total_conversions * safe_divide("lost", total_lost)).alias(
            "credited_conversions"
        ),
    )


def compute_shapley_credit(sessions: DataFrame) -> DataFrame:
    """Compute each channel group's exact Shapley value for the journey conversion rate.

    A coalition's value is the conversion rate of journeys that use only its channel groups. Coalitions
    are encoded as bitmasks, so journeys aggregate to at most 31 rows before any weights are applied.
    """
    group_bits = {group: 1 << index for index, group in enumerate(CHANNEL_GROUPS)}
    num_groups = len(group_bits)
    full_mask = sum(group_bits.values())
    paid_bit = F.coalesce(
        *(
            F.when(F.col("channel") == channel, group_bits[channel])
            for channel in PAID_CHANNELS
        )
    )
    channel_bit = F.when(F.isnull("channel"), group_bits["none"]).otherwise(
        F.coalesce(paid_bit, F.lit(group_bits["other"]))
    )
    counts_by_mask = (
        _build_session_sequences(sessions)
        .running(inclusive=False, journey=(F.sum, F.col("converted").cast("long")))
        .rows()
        .groupBy("visitor_id", coalesce_zero("journey"))
        .agg(
            F.bit_or(channel_bit).alias("used"),
            F.bool_or("converted").alias("converted"),
        )
        .groupBy("used")
        .agg(F.count("*").alias("journeys"), F.count_if("converted").alias("converted"))
    )
    zero_counts = create_literal_df(
        sessions.sparkSession, [{"used": 0, "journeys": 0, "converted": 0}]
    )
    coalition = F.col("coalition")
    journey_mask = F.col("used")
    coalitions = (
        union_by_name(counts_by_mask, zero_counts)
        .withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(full_mask))))
        .where(coalition.bitwiseAND(journey_mask) == journey_mask)
        .groupBy("coalition")
        .agg(F.sum("journeys").alias("journeys"), F.sum("converted").alias("converted"))
    )

    # To sum marginal contributions, add a coalition's value for its members and subtract it for non-members.
    weights = F.lit(
        [
            factorial(size) * factorial(num_groups - size - 1) / factorial(num_groups)
            for size in range(num_groups)
        ]
    )
    other_members = coalition.bitwiseAND(F.bitwise_not("bit"))
    sign = F.when(other_members == coalition, -1).otherwise(1)
    has_all_others = other_members == full_mask - F.col("bit")
    return (
        coalitions.select(
            "*",
            explode_records(
                {"channel_group": group, "bit": value}
                for group, value in group_bits.items()
            ),
        )
        .groupBy("channel_group")
        .agg(
            F.sum(F.when(has_all_others, sign * F.col("journeys"))).alias("journeys"),
            F.sum(F.when(has_all_others, sign * F.col("converted"))).alias(
                "converted_journeys"
            ),
            F.sum(
                sign
                * F.get(weights, F.bit_count(other_members))
                * coalesce_zero(safe_divide("converted", "journeys"))
            ).alias("shapley_value"),
        )
    )


def _build_session_sequences(sessions: DataFrame) -> Sequences:
    """Order each visitor's sessions by start time. Each `converted` session ends a journey."""
    valid_sessions = sessions.dropna(subset=["visitor_id", "session_start_at"]).select(
        "visitor_id",
        "session_start_at",
        "web_session_id",
        "channel",
        F.col("has_conversion").eqNullSafe(True).alias("converted"),
    )
    return Sequences.of(
        materialize(valid_sessions),
        ["visitor_id"],
        ["session_start_at", "web_session_id"],
    )
