"""Jobs that detect commission anomalies in the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import anomalies
from clickledger.plans.models import Models
from clickledger.plans.period import AS_OF
from clickledger.sources.readers import Inputs


def commission_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score every dated ledger row against the mean of its firm's previous seven rows."""
    return anomalies.score_commissions(Models(spark, inputs).staged_ledger)


def commission_anomalies_as_of(
    spark: SparkSession, inputs: Inputs, as_of: date | None = AS_OF
) -> DataFrame:
    """List deviations above 40% starting 30 days before `as_of`, reading only 37 days of history."""
    return anomalies.anomalies_as_of(Models(spark, inputs).staged_ledger, as_of)


def commission_anomalies_latest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List deviations above 40% in the ledger's last 30 days, scored using the full history."""
    return anomalies.anomalies_latest(Models(spark, inputs).staged_ledger)


def top_anomalies_report(
    spark: SparkSession, inputs: Inputs, top: int = 10
) -> DataFrame:
    """Report the latest anomalies with the largest monetary impact, along with the total anomaly count."""
    return anomalies.top_anomalies(Models(spark, inputs).staged_ledger, top)


def calendar_anomalies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag deviations from the previous seven calendar days, which also detects firms that stop reporting."""
    return anomalies.calendar_anomalies(Models(spark, inputs).staged_ledger)


def weekday_robust_anomalies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag outliers against the same weekday's median to avoid false positives from weekends and past spikes."""
    return anomalies.weekday_anomalies(Models(spark, inputs).staged_ledger)


def anomaly_channel_drivers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Break down the order changes behind each of the latest anomalies by channel."""
    models = Models(spark, inputs)
    return anomalies.channel_order_changes(
        anomalies.anomalies_latest(models.staged_ledger), models.credited_orders
    )
