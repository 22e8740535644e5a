"""Jobs that profile the raw orders and sessions for missing identifiers."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.concurrency import run_in_parallel
from clickledger.functions.times import utc_date
from clickledger.operators import gaps, profiling, sketches
from clickledger.operators.constraints import check_expected_counts
from clickledger.sources.readers import Inputs, read_source, read_sources
from clickledger.sources.scratch import materialize, temporary_steps
from clickledger.sources.store import Store

TRACKING_IDENTIFIERS = {
    "checkouts": ("click_id", "affiliate_session_id", "user_id"),
    "web_sessions": ("distinct_id", "click_id_from_url", "gclid", "fbclid"),
}
JOINABLE_IDENTIFIERS = {
    "checkouts": TRACKING_IDENTIFIERS["checkouts"],
    "touches": (
        "affiliate_click_id",
        "affiliate_session_id",
        "visitor_id",
        "web_session_id",
    ),
    "web_sessions": ("session_id", "distinct_id", "click_id_from_url"),
}
EVENT_TIME_COLUMNS = {
    "checkouts": "created_at",
    "touches": "event_at",
    "web_sessions": "session_date",
}
ORDER_ATTRIBUTES = ("status", "first_order", "account_size")
MISSING_FLAGS = {
    "missing_click_id": "click_id",
    "missing_affiliate_session": "affiliate_session_id",
    "missing_user_id": "user_id",
}

# Expected counts for an audit sample of 100 orders and 200 sessions.
SAMPLE_EXPECTATIONS = MappingProxyType(
    {
        "order_rows": 100,
        "session_rows": 200,
        "shared_click_ids": 0,
        "repeated_order_ids": 0,
        "repeated_session_ids": 0,
    }
)


def source_sizes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the rows and columns of the raw orders and sessions."""
    return profiling.profile_table_sizes(_read_orders_and_sessions(spark, inputs))


def null_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the raw order and session columns that contain nulls, with their null counts."""
    return profiling.null_profile(
        profiling.profile_completeness(_read_orders_and_sessions(spark, inputs))
    )


def identifier_completeness(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure the completeness of each of the seven tracking identifiers."""
    return profiling.profile_completeness(
        _read_source_columns(spark, inputs, TRACKING_IDENTIFIERS)
    )


def identifier_outages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Track missing identifiers per day across touches, sessions and orders, and flag days with a spike."""
    sources = read_sources(spark, inputs, JOINABLE_IDENTIFIERS)
    return profiling.detect_daily_outages(
        {
            name: df.select(
                utc_date(EVENT_TIME_COLUMNS[name]).alias("day"),
                *JOINABLE_IDENTIFIERS[name],
            )
            for name, df in sources.items()
        }
    )


def gap_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize the attribution gap: order rows without an affiliate session, and their commission."""
    return gaps.gap_summary(read_source(spark, inputs, "checkouts"))


def click_id_overlap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure the overlap of affiliate and landing-page click ids to check whether they are the same identifier."""
    return gaps.click_id_overlap(**_read_orders_and_sessions(spark, inputs))


def date_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the date ranges that orders and sessions cover."""
    return _profile_date_coverage(**_read_orders_and_sessions(spark, inputs))


def orders_before_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the order rows and gap rows that predate session tracking and cannot be verified."""
    tracking_start = (
        read_source(spark, inputs, "web_sessions").agg(F.min("session_date")).scalar()
    )
    return gaps.count_gaps_before_cutoff(
        read_source(spark, inputs, "checkouts"), tracking_start
    )


def missingness_patterns(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count order rows by combination of missing affiliate identifiers."""
    return profiling.missingness_patterns(
        read_source(spark, inputs, "checkouts"), MISSING_FLAGS, "conversions"
    )


def gap_distribution(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the distributions of status, first-order flag and account size between gap and non-gap rows."""
    dimensions = {name: F.col(name) for name in ORDER_ATTRIBUTES}
    return gaps.gap_distribution(read_source(spark, inputs, "checkouts"), dimensions)


def gap_by_day(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the daily count and commission of order rows without an affiliate session."""
    return gaps.gap_by_day(read_source(spark, inputs, "checkouts"))


def gap_orders(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List every order row without an affiliate session, for follow-up with the affiliate network."""
    return gaps.gap_orders(read_source(spark, inputs, "checkouts"))


def gap_association_tests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Test which order attributes are associated with a missing affiliate session, to rank possible causes."""
    dimensions = {
        "missing_click_id": F.isnull("click_id"),
        "missing_user_id": F.isnull("user_id"),
        **{name: F.col(name) for name in (*ORDER_ATTRIBUTES, "trading_platform")},
        "order_date": utc_date("created_at"),
    }
    return gaps.compute_gap_associations(
        read_source(spark, inputs, "checkouts"), dimensions
    )


def gap_investigation(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    expected: Mapping[str, int] = SAMPLE_EXPECTATIONS,
) -> DataFrame:
    """Write all findings on missing identifiers and validate the integrity counts against `expected`.

    Findings share source scans where possible: six are derived from one pre-aggregated orders table.
    """
    sources = _read_orders_and_sessions(spark, inputs)
    with temporary_steps(), Store(spark, output).commit() as txn:

        def check_integrity() -> DataFrame:
            overlap = txn.replace("click_id_overlap", gaps.click_id_overlap(**sources))
            counts = gaps.integrity_counts(**sources, overlap=overlap)
            return txn.replace(
                "integrity_counts", check_expected_counts(counts, expected)
            )

        integrity_results, *_ = run_in_parallel(
            spark,
            check_integrity,
            lambda: txn.replace_all(_build_completeness_findings(sources)),
            lambda: txn.replace_all(_build_gap_findings(**sources)),
            lambda: txn.replace("gap_orders", gaps.gap_orders(sources["checkouts"])),
        )
    return integrity_results


def approx_identifier_overlap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the overlap between identifier columns across sources to find usable join keys."""
    return sketches.estimate_column_overlaps(
        _read_source_columns(spark, inputs, JOINABLE_IDENTIFIERS)
    )


def approx_heavy_identifiers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find heavy hitters: identifiers in at least 0.2% of touches, such as those of shared links and crawlers."""
    return sketches.find_heavy_hitters(
        read_source(spark, inputs, "touches"), JOINABLE_IDENTIFIERS["touches"]
    )


def _build_completeness_findings(
    sources: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    completeness = materialize(profiling.profile_completeness(sources))
    identifiers = [
        f"{source}.{column}"
        for source, columns in TRACKING_IDENTIFIERS.items()
        for column in columns
    ]
    return {
        "null_profile": profiling.null_profile(completeness),
        "identifier_completeness": completeness.where(
            F.concat_ws(".", "source", "column_name").isin(identifiers)
        ),
    }


def _build_gap_findings(
    checkouts: DataFrame, web_sessions: DataFrame
) -> dict[str, DataFrame]:
    orders = materialize(
        gaps.aggregate_checkouts(
            checkouts, TRACKING_IDENTIFIERS["checkouts"], ORDER_ATTRIBUTES
        )
    )
    weight = F.col("weight")
    tracking_start = web_sessions.agg(F.min("session_date")).scalar()
    dimensions = {name: F.col(name) for name in ORDER_ATTRIBUTES}
    return {
        "gap_summary": gaps.gap_summary(orders, weight=weight),
        "date_coverage": _profile_date_coverage(
            checkouts=orders, web_sessions=web_sessions
        ),
        "orders_before_coverage": gaps.count_gaps_before_cutoff(
            orders, tracking_start, weight=weight
        ),
        "missingness_patterns": profiling.missingness_patterns(
            orders, MISSING_FLAGS, "conversions", weight
        ),
        "gap_distribution": gaps.gap_distribution(orders, dimensions, weight=weight),
        "gap_by_day": gaps.gap_by_day(orders, weight=weight),
    }


def _profile_date_coverage(**sources: DataFrame) -> DataFrame:
    return profiling.date_coverage(
        {name: (df, EVENT_TIME_COLUMNS[name]) for name, df in sources.items()}
    )


def _read_orders_and_sessions(
    spark: SparkSession, inputs: Inputs
) -> dict[str, DataFrame]:
    return read_sources(spark, inputs, ("checkouts", "web_sessions"))


def _read_source_columns(
    spark: SparkSession, inputs: Inputs, columns: Mapping[str, tuple[str, ...]]
) -> dict[str, DataFrame]:
    return {
        name: df.select(*columns[name])
        for name, df in read_sources(spark, inputs, columns).items()
    }
