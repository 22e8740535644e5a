"""Jobs that load the warehouse's raw layer. Their `output` can be used as the `inputs` of any job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickledger.concurrency import run_in_parallel
from clickledger.functions.times import utc_literal, utc_now
from clickledger.operators.exports import (
    CHECKOUT_EXPORT,
    SESSION_EXPORT,
    validate_export,
)
from clickledger.operators.profiling import profile_table_sizes
from clickledger.plans.period import RUN_AT
from clickledger.sources.readers import (
    BUILT_FROM,
    Inputs,
    SourceError,
    get_persistent_locations,
    read_source,
    read_sources,
)
from clickledger.sources.store import Store

RAW_SOURCES = ("checkouts", "web_sessions", "touches", "ledger", "invoices", "firms")

# Maps each raw table to its export's source name and layout.
_EXPORTS = {
    "checkouts": ("checkout_export", CHECKOUT_EXPORT),
    "web_sessions": ("session_export", SESSION_EXPORT),
}


def load_checkout_export(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_at: datetime | None = RUN_AT,
) -> DataFrame:
    """Load the network's order export as the typed table `checkouts`; invalid rows go to `rejected_checkouts`."""
    return _load_export(Store(spark, output), inputs, "checkouts", run_at)


def load_session_export(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_at: datetime | None = RUN_AT,
) -> DataFrame:
    """Load the analytics export as `web_sessions`, with UTC start times; invalid rows go to `rejected_web_sessions`."""
    return _load_export(Store(spark, output), inputs, "web_sessions", run_at)


def load_raw_sources(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Copy the six sources into the raw layer unchanged, and return the sizes of the stored tables."""
    sources = read_sources(spark, inputs, RAW_SOURCES)
    with Store(spark, output).commit() as txn:
        stored_tables = txn.replace_all(sources)
    return profile_table_sizes(stored_tables)


def load_with_exports(
    store: Store, sources: Inputs, exports: Inputs, run_at: datetime
) -> None:
    """Replace the raw layer with the six sources and the accepted rows of both exports, in one commit.

    `sources` must not point to the target raw layer, or each run would append the exports again.
    """
    spark = store.root.spark
    tables = read_sources(spark, sources, RAW_SOURCES)
    for table in _EXPORTS:
        if store.holds(tables[table]):
            raise SourceError(
                f"Source {table} lies in the output, where it would gain the export once more"
            )
        accepted, tables[f"rejected_{table}"] = _read_export(
            spark, exports, table, run_at
        )
        tables[table] = tables[table].unionByName(accepted.drop("row_id"))
    with store.commit() as txn:
        stored_tables = txn.replace_all(tables)
        rejected_counts = run_in_parallel(
            spark, *(stored_tables[f"rejected_{table}"].count for table in _EXPORTS)
        )
        txn.report(
            "rejected_rows",
            dict(zip(_EXPORTS, rejected_counts)),
            needs_attention=any(rejected_counts),
        )
        txn.progress[BUILT_FROM] = get_persistent_locations(sources)


def _load_export(
    store: Store, inputs: Inputs, table: str, run_at: datetime | None
) -> DataFrame:
    accepted, rejected = _read_export(
        store.root.spark, inputs, table, run_at or utc_now()
    )
    with store.commit() as txn:
        loaded, rejected = txn.replace_all(
            {table: accepted, f"rejected_{table}": rejected}
        ).values()
        counts = {"loaded": loaded.count(), "rejected": rejected.count()}
        txn.report(table, counts, needs_attention=counts["rejected"] > 0)
    return loaded.drop("loaded_at")


def _read_export(
    spark: SparkSession, inputs: Inputs, table: str, run_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return accepted and rejected rows. Accepted rows get `run_at` as `loaded_at` to complete the source schema."""
    source, layout = _EXPORTS[table]
    accepted, rejected = validate_export(read_source(spark, inputs, source), layout)
    return accepted.withColumn("loaded_at", utc_literal(run_at)), rejected
