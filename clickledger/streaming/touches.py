"""Streaming jobs for first-party touches."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.concurrency import run_in_parallel
from clickledger.functions.numbers import safe_divide
from clickledger.functions.times import utc_date
from clickledger.maintenance.arrivals import filter_new_events
from clickledger.operators import attribution, visits
from clickledger.sources.readers import Inputs, stream_source
from clickledger.sources.sections import bucket_by_hash, bucket_by_week
from clickledger.sources.store import Transaction, Store
from clickledger.streaming.sink import AVAILABLE_NOW, Pace, write_stream_to_store

LATENESS_THRESHOLD = timedelta(hours=24)


def stream_touch_ingest(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest deduplicated touches into a table partitioned by event date, flagging late arrivals.

    Touches without an event time go to `quarantined_touches`. Deduplication uses the stored tables instead
    of streaming state, so duplicates are caught however late they arrive and no state accumulates.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        valid_touches = filter_new_events(
            txn, "touches", batch.where(F.isnotnull("event_at"))
        )
        valid_touches = valid_touches.withColumns(
            {"event_date": utc_date("event_at"), "is_late": _is_late()}
        )
        quarantined_touches = filter_new_events(
            txn, "quarantined_touches", batch.where(F.isnull("event_at"))
        )
        run_in_parallel(
            spark,
            lambda: txn.append("touches", valid_touches, partition_by="event_date"),
            lambda: txn.append("quarantined_touches", quarantined_touches),
        )

    store = Store(spark, output)
    write_stream_to_store(
        store,
        stream_source(spark, inputs, "touches", trigger.files_per_batch),
        process_batch,
        trigger,
    )
    return store.read("touches")


def stream_identity_bridge(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest touch for each identifier pair into the identity bridge.

    The latest touches are held in streaming state, so a batch reads and writes only its own pairs.
    There is no watermark, because a pair may receive a newer touch at any time.
    """
    candidates = attribution.bridge_candidates(
        stream_source(spark, inputs, "touches", trigger.files_per_batch)
    )
    sort_columns = ("event_at", "event_id")
    value_columns = (
        column
        for column in candidates.columns
        if column not in (*sort_columns, *attribution.BRIDGE_KEY)
    )
    latest_touches = (
        candidates.groupBy(*attribution.BRIDGE_KEY)
        .agg(F.max(F.struct(*sort_columns, *value_columns)).alias("newest"))
        .select("*", "newest.*")
        .select(*candidates.columns)
    )
    store = Store(spark, output)
    write_stream_to_store(
        store,
        latest_touches,
        lambda txn, batch: txn.upsert("identity_bridge", batch, attribution.BRIDGE_KEY),
        trigger,
    )
    return store.read("identity_bridge")


def stream_identifier_monitor(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count the identifiers captured by on-time touches in six-hour windows that slide hourly.

    Each batch's new events are added to the stored window counts. There is no watermark, so files may
    arrive out of order and a row with a bad timestamp cannot cause other rows to be dropped.
    """
    metric_columns = {
        "events": "event_id",
        "with_click_id": "affiliate_click_id",
        "with_affiliate_session": "affiliate_session_id",
        "with_web_session": "web_session_id",
    }

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_touches = txn.append(
            "counted_touches", filter_new_events(txn, "counted_touches", batch)
        )
        batch_counts = (
            new_touches.groupBy(F.window("event_at", "6 hours", "1 hour"))
            .agg(
                *(
                    F.count(column).alias(name)
                    for name, column in metric_columns.items()
                )
            )
            .select(
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                *metric_columns
            )
            .withColumn("click_rate", safe_divide("with_click_id", "events"))
        )
        window_totals = (
            txn.with_stored("identifier_capture", batch_counts, ["window_start"])
            .groupBy("window_start", "window_end")
            .agg(*(F.sum(name).alias(name) for name in metric_columns))
            .withColumn("click_rate", safe_divide("with_click_id", "events"))
        )
        txn.upsert(
            "identifier_capture",
            window_totals,
            ["window_start"],
            section=bucket_by_week("window_start"),
        )

    on_time_touches = stream_source(
        spark, inputs, "touches", trigger.files_per_batch
    ).where(~_is_late())
    store = Store(spark, output)
    write_stream_to_store(
        store,
        on_time_touches.select("event_at", "loaded_at", *metric_columns.values()),
        process_batch,
        trigger,
    )
    return store.read("identifier_capture")


def stream_visitor_visits(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize touches into visits, to cover dates and visitors that have no web analytics session.

    Touches may arrive arbitrarily late and merge two visits, which rules out Spark's session
    windows: they require a watermark and cannot retract an emitted visit.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_touches = txn.append(
            "counted_touches", filter_new_events(txn, "counted_touches", batch)
        )
        fragments = txn.with_stored(
            "visits", visits.to_visit_fragments(new_touches), ["visitor_id"]
        )
        txn.upsert(
            "visits",
            visits.merge_fragments(fragments),
            ["visitor_id"],
            section=bucket_by_hash(spark, "visitor_id"),
        )

    touches = stream_source(spark, inputs, "touches", trigger.files_per_batch).select(
        "event_id",
        "event_at",
        "event_type",
        "visitor_id",
        "affiliate_click_id",
        "loaded_at",
    )
    store = Store(spark, output)
    write_stream_to_store(store, touches, process_batch, trigger)
    return visits.finalize_visits(store.read("visits"))


def _is_late() -> Column:
    return F.col("loaded_at") > F.col("event_at") + F.lit(LATENESS_THRESHOLD)
