"""Detect anomalies in daily firm commission relative to each firm's recent baseline."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.numbers import (
    MONEY_TOTAL,
    exceeds_relative_threshold,
    median,
    sum_money,
    coalesce_zero,
    safe_divide,
)
from clickledger.functions.ordering import Descending, sort_columns
from clickledger.functions.times import utc_date, utc_now
from clickledger.operators.commissions import FIRM_DAY, booked_totals, with_firm_day
from clickledger.operators.keyed import lookup_join
from clickledger.operators.sequences import Sequences
from clickledger.sources.scratch import materialize

# Flag deviations of more than 40% from the mean of the previous seven values, and report them for 30 days.
THRESHOLD = Decimal("0.40")
BASELINE_LENGTH = 7
REPORT_DAYS = 30

SCORE_COLUMNS = (
    "commission_date",
    "firm_id",
    "firm_name",
    "commission_today",
    "commission_7d_avg",
    "pct_change_vs_7d_avg",
    "anomaly_flag",
    "revenue_impact",
)

_IMPACT_ORDER = (
    Descending("exact_impact"),
    "commission_date",
    "firm_id",
    "commission_today",
    "commission_7d_avg",
    "firm_name",
)


def is_anomaly() -> Column:
    return F.col("anomaly_flag") == "anomaly"


def score_commissions(
    ledger: DataFrame,
    window_size: int = BASELINE_LENGTH,
    threshold: Decimal = THRESHOLD,
) -> DataFrame:
    """Score each dated ledger row against the mean of its firm's previous `window_size` rows, regardless of age."""
    return _score_against_baseline(ledger, window_size, threshold).select(
        *SCORE_COLUMNS
    )


def anomalies_as_of(
    ledger: DataFrame,
    as_of: date | None = None,
    report_days: int = REPORT_DAYS,
    threshold: Decimal = THRESHOLD,
) -> DataFrame:
    """Return anomalies since `report_days` before `as_of` (default: today), sorted by descending impact.

    Baselines read only one extra week of history, so the cost does not grow with the ledger's age.
    """
    report_start = (as_of or utc_now().date()) - timedelta(days=report_days)
    recent_ledger = ledger.where(
        F.col("commission_date") >= report_start - timedelta(days=BASELINE_LENGTH)
    )
    return _sorted_report(
        _anomalies_since(recent_ledger, F.lit(report_start), threshold)
    )


def anomalies_latest(
    ledger: DataFrame, report_days: int = REPORT_DAYS, threshold: Decimal = THRESHOLD
) -> DataFrame:
    """Return anomalies since `report_days` before the ledger's latest date, scored using the full history."""
    return _sorted_report(_latest_anomalies(ledger, report_days, threshold))


def top_anomalies(
    ledger: DataFrame,
    top_n: int = 10,
    report_days: int = REPORT_DAYS,
    threshold: Decimal = THRESHOLD,
) -> DataFrame:
    """Return the `top_n` rows of `anomalies_latest` with their impact rank and the total anomaly count."""
    return top_and_all_anomalies(ledger, top_n, report_days, threshold)[0]


def top_and_all_anomalies(
    ledger: DataFrame,
    top_n: int = 10,
    report_days: int = REPORT_DAYS,
    threshold: Decimal = THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Return the results of both `top_anomalies` and `anomalies_latest`, scoring the ledger only once."""
    anomalies = materialize(
        _latest_anomalies(ledger, report_days, threshold).select(
            *SCORE_COLUMNS, "exact_impact"
        )
    )
    sort_order = sort_columns(_IMPACT_ORDER)
    top_df = (
        anomalies.orderBy(*sort_order)
        .limit(top_n)
        .withColumn("total_anomalies", anomalies.agg(F.count("*")).scalar())
    )
    rank = F.row_number().over(
        Window.partitionBy("total_anomalies").orderBy(*sort_order)
    )
    return top_df.select(
        rank.alias("impact_rank"), *SCORE_COLUMNS, "total_anomalies"
    ), _sorted_report(anomalies)


def calendar_anomalies(
    ledger: DataFrame,
    baseline_days: int = BASELINE_LENGTH,
    threshold: Decimal = THRESHOLD,
) -> DataFrame:
    """Return firm-days that deviate from the mean of the previous `baseline_days` calendar days.

    Days without rows count as zero. Only the first `baseline_days` of each gap are filled, because
    after that the firm's mean is zero and it cannot be flagged.
    """
    dated_ledger = with_firm_day(ledger)
    daily_totals = dated_ledger.groupBy(*FIRM_DAY).agg(
        sum_money("commission_amount").alias("amount")
    )
    firm_window = Window.partitionBy("firm_id")
    commission_date = F.col("commission_date")
    filled_until = F.least(
        F.date_sub(
            F.lead(commission_date).over(firm_window.orderBy(commission_date)), 1
        ),
        F.date_add(commission_date, baseline_days),
        dated_ledger.agg(F.max(commission_date)).scalar(),
    )
    daily_series = (
        daily_totals.withColumns(
            {
                "filled_until": filled_until,
                "first_date": F.min(commission_date).over(firm_window),
            }
        )
        .withColumn(
            "day",
            F.explode(
                F.sequence(F.unix_date(commission_date), F.unix_date("filled_until"))
            ),
        )
        .withColumn("has_ledger_row", F.col("day") == F.unix_date(commission_date))
        .withColumn(
            "commission_today",
            coalesce_zero(F.when(F.col("has_ledger_row"), F.col("amount"))),
        )
    )
    baseline_total = F.sum("commission_today").over(
        firm_window.orderBy("day").rangeBetween(-baseline_days, -1)
    )
    with_baseline = daily_series.withColumns(
        {
            "baseline_total": baseline_total.cast(MONEY_TOTAL),
            "baseline_count": F.lit(baseline_days),
        }
    )
    return (
        with_baseline.withColumns(_deviation_columns(threshold))
        .where(
            is_anomaly() & (F.col("day") >= F.unix_date("first_date") + baseline_days)
        )
        .select(
            "firm_id",
            F.date_from_unix_date("day").alias("commission_date"),
            "has_ledger_row",
            "commission_today",
            "commission_7d_avg",
            "pct_change_vs_7d_avg",
            "revenue_impact",
        )
    )


def weekday_anomalies(
    ledger: DataFrame,
    baseline_weeks: int = 8,
    min_history: int = 4,
    mad_multiplier: int = 5,
    threshold: Decimal = THRESHOLD,
) -> DataFrame:
    """Return firm-days that deviate from the same weekday's median over the previous `baseline_weeks`.

    The difference must exceed both `threshold` relative to the median and `mad_multiplier` times the median
    absolute deviation (MAD). Medians are robust to one-off spikes, which would distort a mean for a week.
    """
    weekday_window = (
        Window.partitionBy("firm_id", F.weekday("commission_date"))
        .orderBy(F.unix_date("commission_date"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    commission, baseline, mad = map(
        F.col, ("commission_today", "baseline", "deviation")
    )
    return (
        booked_totals(ledger, "commission_today")
        .withColumn("history", F.collect_list(commission).over(weekday_window))
        .where(F.size("history") >= min_history)
        .withColumn("baseline", median(F.col("history")))
        .where(exceeds_relative_threshold(commission - baseline, baseline, threshold))
        .withColumn(
            "distances", F.transform("history", lambda amount: F.abs(amount - baseline))
        )
        .withColumn("deviation", median(F.col("distances")))
        .where(exceeds_relative_threshold(commission - baseline, mad, mad_multiplier))
        .select(
            "firm_id",
            "commission_date",
            commission,
            F.size("history").alias("history_days"),
            baseline.cast("double"),
            mad.cast("double"),
            safe_divide(commission - baseline, mad).alias("score"),
        )
    )


def channel_order_changes(
    anomalies: DataFrame,
    credited_orders: DataFrame,
    baseline_days: int = BASELINE_LENGTH,
) -> DataFrame:
    """Compare active-order commission per channel on each anomalous firm-day with the previous `baseline_days`."""
    lookback_dates = (
        with_firm_day(anomalies)
        .select(*FIRM_DAY)
        .distinct()
        .withColumn("days_before", F.explode(F.lit(list(range(baseline_days + 1)))))
        .withColumn("order_date", F.date_sub("commission_date", "days_before"))
    )
    daily_totals = (
        credited_orders.where("is_active_conversion")
        .groupBy("firm_id", utc_date("conversion_at").alias("order_date"), "channel")
        .agg(F.sum("commission_gbp").alias("commission"))
    )
    is_anomaly_date = F.col("days_before") == 0
    commission = F.col("commission")
    channel_totals = (
        lookup_join(daily_totals, lookback_dates, ["firm_id", "order_date"], "inner")
        .groupBy("firm_id", "commission_date", "channel")
        .agg(
            sum_money(F.when(is_anomaly_date, commission)).alias("day_commission"),
            sum_money(F.when(~is_anomaly_date, commission)).alias("prior_commission"),
        )
    )
    scaled_change = F.col("day_commission") * baseline_days - F.col("prior_commission")
    rank_window = Window.partitionBy(*FIRM_DAY).orderBy(F.abs(scaled_change).desc())
    return channel_totals.withColumns(
        {
            "movement": safe_divide(scaled_change, F.lit(baseline_days)),
            "driver_rank": F.rank().over(rank_window),
        }
    )


def _score_against_baseline(
    ledger: DataFrame, window_size: int, threshold: Decimal
) -> DataFrame:
    dated_ledger = ledger.where(F.isnotnull("commission_date")).select(
        *FIRM_DAY, "firm_name", F.col("commission_amount").alias("commission_today")
    )
    history = Sequences.of(
        dated_ledger, ["firm_id"], ["commission_date", "commission_today", "firm_name"]
    )
    amount = F.col("commission_today")
    baselines = history.trailing(
        window_size, baseline_total=(F.sum, amount), baseline_count=(F.count, amount)
    )
    return baselines.rows().withColumns(_deviation_columns(threshold))


def _deviation_columns(threshold: Decimal) -> dict[str, Column]:
    """Build the columns that compare `commission_today` with the baseline mean.

    The mean is given as a total and a count, so rounding from division cannot affect the anomaly flag.
    """
    total = F.col("baseline_total")
    count = F.col("baseline_count").cast("decimal(4,0)")
    scaled_change = F.col("commission_today") * count - total
    exceeds_threshold = (total != 0) & exceeds_relative_threshold(
        scaled_change, total, threshold
    )
    return {
        "commission_7d_avg": _mean_amount(total, count),
        "pct_change_vs_7d_avg": safe_divide(scaled_change, total),
        "anomaly_flag": F.when(exceeds_threshold, "anomaly").otherwise("normal"),
        "revenue_impact": _mean_amount(F.abs(scaled_change), count),
        "exact_impact": F.try_divide(F.abs(scaled_change), count),
    }


def _mean_amount(amount: Column, count: Column) -> Column:
    """Divide in whole thousandths, which doubles represent exactly, so equal quotients give identical doubles."""
    return safe_divide(amount * 1000, count * 1000)


def _anomalies_since(
    ledger: DataFrame, start_date: Column, threshold: Decimal
) -> DataFrame:
    return _score_against_baseline(ledger, BASELINE_LENGTH, threshold).where(
        is_anomaly() & (F.col("commission_date") >= start_date)
    )


def _latest_anomalies(
    ledger: DataFrame, report_days: int, threshold: Decimal
) -> DataFrame:
    latest_date = ledger.agg(F.max("commission_date")).scalar()
    return _anomalies_since(ledger, F.date_sub(latest_date, report_days), threshold)


def _sorted_report(anomalies: DataFrame) -> DataFrame:
    return anomalies.orderBy(*sort_columns(_IMPACT_ORDER)).select(*SCORE_COLUMNS)
