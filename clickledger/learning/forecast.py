"""Daily commission forecasts per firm."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.numbers import coalesce_zero, safe_divide
from clickledger.operators.anomalies import BASELINE_LENGTH
from clickledger.operators.commissions import booked_totals

# Residuals are clipped to this many median absolute deviations, and their weights decay with a one-week half-life.
_SPIKE_LIMIT = 4
_HALF_LIFE_DAYS = 7


def forecast_commission(
    ledger_df: DataFrame, first_day: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast each firm's daily commission for `horizon_days` days from `first_day`, training on earlier dates.

    Each firm has a median-based seasonal level for weekdays and another for weekends. The forecast adjusts
    that level by exponentially weighted residuals, clipped to limit the effect of spikes and clawbacks.
    The output also includes the booked total as `actual`, if any, and the trailing average as `baseline`.
    Windows run over daily totals, so each partition has one row per date regardless of the firm's volume.
    """
    totals_df = booked_totals(ledger_df, "actual")
    day = F.col("commission_date")
    amount = F.col("actual").cast("double")
    window = Window.partitionBy("firm_id")
    is_weekend = F.weekday(day) >= 5

    def estimate_level(mask: Column) -> Column:
        # Smooth with the firm's overall median as one extra observation, which handles firms with no matching days.
        count = F.count_if(mask).over(window)
        median = coalesce_zero(F.median(F.when(mask, amount)).over(window))
        return (count * median + F.median(amount).over(window)) / (count + 1)

    level = F.when(is_weekend, F.col("usual_weekend")).otherwise(F.col("usual_weekday"))
    clipped_residual = F.greatest(
        -F.col("limit"), F.least(F.col("limit"), amount - level)
    )
    weight = F.pow(0.5, F.datediff("last_day", day) / _HALF_LIFE_DAYS)
    recent_amount = F.when(F.col("recency") <= BASELINE_LENGTH, F.col("actual"))
    fitted_df = (
        totals_df.where(day < first_day)
        .withColumns(
            {
                "usual_weekday": estimate_level(~is_weekend),
                "usual_weekend": estimate_level(is_weekend),
            }
        )
        .withColumns(
            {
                "limit": _SPIKE_LIMIT * F.median(F.abs(amount - level)).over(window),
                "last_day": F.max(day).over(window),
                "recency": F.row_number().over(window.orderBy(day.desc())),
            }
        )
        .groupBy("firm_id", "usual_weekday", "usual_weekend")
        .agg(
            coalesce_zero(
                safe_divide(
                    F.sum(weight * clipped_residual), F.sum(weight * F.abs(level))
                )
            ).alias("drift"),
            safe_divide(F.sum(recent_amount), F.count(recent_amount)).alias("baseline"),
        )
    )
    forecast_dates = F.sequence(
        F.lit(first_day), F.lit(first_day + timedelta(days=horizon_days - 1))
    )
    return (
        fitted_df.withColumn("commission_date", F.explode(forecast_dates))
        .join(totals_df.where(day >= first_day), ["firm_id", "commission_date"], "left")
        .select(
            "firm_id",
            day,
            "actual",
            "baseline",
            (level + F.abs(level) * F.col("drift")).alias("forecast"),
        )
    )
