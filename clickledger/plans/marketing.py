"""Marketing jobs that measure channel and campaign performance."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import journeys, marketing, sketches
from clickledger.plans.models import Models
from clickledger.sources.readers import Inputs


def campaign_performance_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report orders, sales and commission by channel, campaign and ad, with subtotals."""
    return marketing.compute_campaign_performance(Models(spark, inputs).credited_orders)


def session_funnel(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the funnel from session to checkout to conversion, by week, channel and country."""
    return marketing.compute_session_funnel(Models(spark, inputs).current_sessions)


def conversion_lag(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure the time from the attributed session to the order, to help choose an attribution window."""
    return marketing.compute_conversion_lag(Models(spark, inputs).credited_orders)


def acquisition_cohort_value(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the value of buyer cohorts month by month, grouped by acquisition month and channel."""
    return marketing.compute_cohort_value(Models(spark, inputs).credited_orders)


def multi_touch_channel_credit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each channel's earnings under first-touch, last-touch, linear and time-decay attribution."""
    models = Models(spark, inputs)
    return journeys.compute_multi_touch_credit(
        models.matched_orders, models.current_sessions
    )


def markov_channel_credit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Credit channels by their Markov removal effect: the conversions that would be lost without them."""
    return journeys.compute_markov_credit(Models(spark, inputs).current_sessions)


def shapley_channel_credit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Split the conversion rate among channel groups by Shapley value (average marginal contribution)."""
    return journeys.compute_shapley_credit(Models(spark, inputs).current_sessions)


def approx_campaign_reach(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each campaign's distinct visitors per day and over the trailing 30 days."""
    return sketches.estimate_campaign_reach(Models(spark, inputs).current_sessions)
