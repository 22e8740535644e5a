"""Scheduled data quality checks. All checks output `RESULT_COLUMNS`, so they can share one history table.

`run_at` is the run timestamp in UTC and defaults to the current time.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.numbers import (
    MONEY_TOTAL,
    decimal_literal,
    sum_money,
    coalesce_zero,
    safe_divide,
)
from clickledger.functions.times import (
    epoch_micros,
    to_micros,
    utc_date,
    utc_literal,
    utc_now,
)
from clickledger.operators.commissions import FIRM_DAY, by_firm_day
from clickledger.operators.frames import (
    create_literal_df,
    cross_join_summaries,
    union_by_name,
)
from clickledger.operators.keyed import anti_join
from clickledger.operators.orders import current_orders
from clickledger.operators.reconciliation import (
    STANDARD_TOLERANCE,
    Tolerance,
    is_mismatch,
)

RESULT_COLUMNS = (
    "check_name",
    "check_run_at",
    "severity",
    "observed_value",
    "threshold",
    "status",
    "details",
)

# Severities: P1 = incorrect or missing amounts, P2 = metrics may be inaccurate, P3 = no action needed.
CRITICAL, WARNING, INFORMATION = "P1", "P2", "P3"
PASS, FAIL = "PASS", "FAIL"

MIN_ATTRIBUTED_RATE = Decimal("0.70")

INVOICE_RECONCILIATION = "invoice_reconciliation"
SOURCE_FRESHNESS = "source_freshness"
COMMISSION_COMPLETENESS = "commission_completeness"
DUPLICATE_CONVERSION = "duplicate_conversion"
ATTRIBUTION_COMPLETENESS = "attribution_completeness"
CHECK_NAMES = (
    INVOICE_RECONCILIATION,
    SOURCE_FRESHNESS,
    COMMISSION_COMPLETENESS,
    DUPLICATE_CONVERSION,
    ATTRIBUTION_COMPLETENESS,
)


def invoice_reconciliation(
    reconciled_df: DataFrame,
    run_at: datetime | None = None,
    tolerance: Tolerance = STANDARD_TOLERANCE,
) -> DataFrame:
    """Return one result per reconciled row. Mismatched rows fail the check."""
    firm_id, commission_date, variance = map(
        F.col, ("firm_id", "commission_date", "variance")
    )
    result_columns = _build_result_columns(
        INVOICE_RECONCILIATION,
        run_at,
        failed=is_mismatch(),
        severity=CRITICAL,
        observed=F.abs("variance_pct"),
        threshold=tolerance.relative,
        details=[
            "Firm: ",
            firm_id,
            ", date: ",
            commission_date,
            ", variance: ",
            variance,
        ],
    )
    return reconciled_df.select(*result_columns)


def source_freshness(
    sources: Mapping[str, tuple[DataFrame, str]],
    run_at: datetime | None = None,
    max_age_hours: float = 24,
) -> DataFrame:
    """Return one result per source, based on its load timestamp column. Stale or empty sources fail the check."""
    run_at = run_at or utc_now()
    now = utc_literal(run_at)
    latest_loads = union_by_name(
        *(
            df.where(F.col(column) <= now).select(
                F.lit(source).alias("source"), F.max(column).alias("newest_at")
            )
            for source, (df, column) in sources.items()
        )
    )
    age_hours = (epoch_micros(now) - epoch_micros("newest_at")) / to_micros(
        timedelta(hours=1)
    )
    result_columns = _build_result_columns(
        SOURCE_FRESHNESS,
        run_at,
        failed=age_hours.isNull() | (age_hours > max_age_hours),
        severity=WARNING,
        observed=age_hours,
        threshold=max_age_hours,
        details=["Source: ", F.col("source"), ", newest row: ", F.col("newest_at")],
    )
    return latest_loads.select("*", *result_columns)


def commission_completeness(
    orders: DataFrame, ledger: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Return one failure for each firm and date that has orders but no commission amount in the ledger."""
    daily_totals = (
        by_firm_day(orders)
        .groupBy(*FIRM_DAY)
        .agg(
            F.count("*").alias("orders"),
            sum_money("referral_bonus").alias("order_commission"),
        )
    )
    firm_id, commission_date, commission = map(
        F.col, ("firm_id", "commission_date", "order_commission")
    )
    result_columns = _build_result_columns(
        COMMISSION_COMPLETENESS,
        run_at,
        failed=F.lit(True),
        severity=CRITICAL,
        observed=F.col("orders"),
        threshold=0,
        details=[
            "Firm: ",
            firm_id,
            ", date: ",
            commission_date,
            ", unbooked commission: ",
            commission,
        ],
    )
    unbooked = anti_join(
        daily_totals, ledger.where(F.isnotnull("commission_amount")), FIRM_DAY
    )
    return unbooked.select(commission_date, firm_id, commission, *result_columns)


def check_duplicate_conversions(
    order_versions: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Return one result with the number of duplicated orders and the commission overcounted without deduplication."""
    per_order = order_versions.groupBy("order_id").agg(
        F.count("*").alias("rows"), F.sum("referral_bonus").alias("bonus")
    )
    totals = cross_join_summaries(
        per_order.agg(
            F.count_if(F.col("rows") > 1).alias("repeated"),
            coalesce_zero(F.sum(F.col("rows") - 1)).alias("surplus_rows"),
            sum_money("bonus").alias("delivered"),
        ),
        current_orders(order_versions).agg(
            sum_money("referral_bonus").alias("counted")
        ),
    )
    duplicated_orders = F.col("repeated")
    duplicate_rows = F.col("surplus_rows")
    result_columns = _build_result_columns(
        DUPLICATE_CONVERSION,
        run_at,
        failed=duplicated_orders > 0,
        severity=WARNING,
        observed=duplicated_orders,
        threshold=0,
        details=[
            "Orders delivered more than once: ",
            duplicated_orders,
            ", surplus rows: ",
            duplicate_rows,
        ],
    )
    duplicate_commission = (F.col("delivered") - F.col("counted")).cast(MONEY_TOTAL)
    return totals.select(
        *result_columns,
        duplicate_rows,
        duplicate_commission.alias("surplus_commission")
    )


def attribution_completeness(
    matched_orders: DataFrame,
    run_at: datetime | None = None,
    min_rate: Decimal = MIN_ATTRIBUTED_RATE,
) -> DataFrame:
    """Check that the attribution rate meets `min_rate`, per order date and overall (reported with a null date)."""
    daily_counts = matched_orders.groupBy(
        utc_date("created_at").alias("order_date")
    ).agg(
        F.count("*").alias("orders"), F.count("attribution_method").alias("attributed")
    )
    orders, attributed, order_date = map(F.col, ("orders", "attributed", "order_date"))
    rollup_df = (
        union_by_name(
            daily_counts,
            create_literal_df(
                matched_orders.sparkSession, [{"orders": 0, "attributed": 0}]
            ),
        )
        .rollup(order_date)
        .agg(
            F.sum(orders).alias("orders"),
            F.sum(attributed).alias("attributed"),
            F.grouping(order_date).alias("overall"),
        )
        .where(order_date.isNotNull() | (F.col("overall") == 1))
    )
    result_columns = _build_result_columns(
        ATTRIBUTION_COMPLETENESS,
        run_at,
        failed=(orders == 0) | (attributed < decimal_literal(min_rate) * orders),
        severity=WARNING,
        observed=safe_divide(attributed, orders),
        threshold=min_rate,
        details=[
            "Date: ",
            F.coalesce(order_date.cast("string"), F.lit("all")),
            ", attributed: ",
            attributed,
            " of ",
            orders,
        ],
    )
    return rollup_df.select(order_date, orders, attributed, *result_columns)


def run_summary(results: DataFrame, run_at: datetime) -> DataFrame:
    """Count the results and failures per check for one run. A check with no results passes."""
    all_checks = create_literal_df(
        results.sparkSession, ({"check_name": name} for name in CHECK_NAMES)
    )
    failure_count = F.count_if(F.col("status") == FAIL)
    return (
        union_by_name(results, all_checks)
        .groupBy("check_name")
        .agg(
            utc_literal(run_at).alias("check_run_at"),
            F.count("status").alias("results"),
            failure_count.alias("failures"),
            F.when(failure_count > 0, FAIL).otherwise(PASS).alias("status"),
        )
    )


def _build_result_columns(
    check_name: str,
    run_at: datetime | None,
    failed: Column,
    severity: str,
    observed: Column,
    threshold: float | Decimal,
    details: list[Column | str],
) -> list[Column]:
    values = (
        F.lit(check_name),
        utc_literal(run_at or utc_now()),
        F.when(failed, severity).otherwise(INFORMATION),
        observed.cast("double"),
        F.lit(float(threshold)),
        F.when(failed, FAIL).otherwise(PASS),
        F.concat_ws("", *(F.lit(part).cast("string") for part in details)),
    )
    return [value.alias(column) for column, value in zip(RESULT_COLUMNS, values)]
