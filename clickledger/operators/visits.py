"""Sessionize each visitor's touches into visits separated by an inactivity gap.

Visits are stored as mergeable aggregates, so late-arriving touches can extend or merge existing
visits without rereading earlier touches.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from clickledger.functions.times import epoch_micros, floor_divide, to_micros

VISIT_GAP = timedelta(minutes=30)


def to_visit_fragments(touches: DataFrame) -> DataFrame:
    """Convert already deduplicated touches to single-event visits, dropping those with no visitor or timestamp."""
    click = F.when(
        F.isnotnull("affiliate_click_id"),
        F.struct("event_at", "event_id", "affiliate_click_id"),
    )
    return touches.dropna(subset=["visitor_id", "event_at"]).select(
        "visitor_id",
        F.col("event_at").alias("visit_start"),
        F.col("event_at").alias("visit_end"),
        F.lit(1).cast("long").alias("events"),
        click.alias("last_click"),
        F.col("event_type").eqNullSafe("checkout_start").alias("reached_checkout"),
    )


def merge_fragments(fragments: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Merge each visitor's fragments that are at most `gap` apart.

    Fragments that start in the same time bucket of width `gap` always belong to the same visit and are
    pre-aggregated. The window then processes at most one row per bucket, even for a crawler.
    """
    buckets = _aggregate_fragments(
        fragments.groupBy(
            "visitor_id", floor_divide(epoch_micros("visit_start"), to_micros(gap))
        )
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("visit_start")
    max_previous_end = F.max("visit_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = buckets.withColumn(
        "is_new", F.col("visit_start") > max_previous_end + F.lit(gap)
    ).withColumn("visit", F.count_if("is_new").over(visitor_window))
    return _aggregate_fragments(numbered.groupBy("visitor_id", "visit")).select(
        *fragments.columns
    )


def finalize_visits(visits: DataFrame) -> DataFrame:
    """Project merged fragments to the output schema."""
    last_click_id = F.col("last_click.affiliate_click_id").alias("last_click_id")
    return visits.select(
        "visitor_id",
        "visit_start",
        "visit_end",
        "events",
        last_click_id,
        "reached_checkout",
    )


def _aggregate_fragments(fragments: GroupedData) -> DataFrame:
    return fragments.agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("events").alias("events"),
        F.max("last_click").alias("last_click"),
        F.bool_or("reached_checkout").alias("reached_checkout"),
    )
