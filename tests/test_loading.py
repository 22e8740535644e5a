"""Tests for reading sources with their declared schemas and loading the raw layer."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from clickledger.functions.times import to_instant
from clickledger.plans import loading
from clickledger.sources.readers import SourceError, read_source, stream_source
from clickledger.sources.store import Store
from tests.comparing import assert_same_rows
from tests.tables import may_datetime, money, write_tables


@pytest.mark.parametrize("reader", [read_source, stream_source])
def test_missing_source_error_includes_source_name(spark, tmp_path, reader):
    with pytest.raises(SourceError, match="Source ledger cannot be read"):
        reader(spark, tmp_path, "ledger")
    with pytest.raises(SourceError, match="No location is given for source ledger"):
        reader(spark, {}, "ledger")


def test_schema_error_lists_missing_columns_and_type_mismatches(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "firms.parquet"))
    with pytest.raises(
        SourceError, match="column id is bigint, not string; column name is missing"
    ):
        read_source(spark, tmp_path, "firms")


def test_loads_nothing_if_any_source_is_invalid(spark, messy, tmp_path):
    locations = {name: messy / f"{name}.parquet" for name in loading.RAW_SOURCES} | {
        "firms": messy / "ledger.parquet"
    }
    with pytest.raises(SourceError):
        loading.load_raw_sources(spark, locations, tmp_path)
    assert Store(spark, tmp_path).snapshot().table_names() == []


def test_read_source_is_consistent_across_input_formats_and_timestamp_types(
    spark, messy, tmp_path
):
    ledger = read_source(spark, messy, "ledger")
    reordered = ledger.select(F.lit(1).alias("extra"), *reversed(ledger.columns))
    reordered.write.saveAsTable("ledger")
    reordered.write.orc(str(tmp_path / "ledger.orc"))
    reordered.withColumn("loaded_at", to_instant("loaded_at")).write.parquet(
        str(tmp_path / "zoned")
    )
    for inputs in (
        "table:default",
        {"ledger": tmp_path / "ledger.orc"},
        {"ledger": tmp_path / "zoned"},
        {"ledger": reordered},
    ):
        assert_same_rows(
            read_source(spark, inputs, "ledger").collect(), ledger.collect()
        )


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    csv_path = tmp_path / "ledger.csv"
    csv_path.write_text(
        "firm_name,firm_id,commission_date,note,commission_amount,sales_amount,loaded_at\n"
        '"Alder, ""the first""\nLtd",f1,2025-05-01,x,1.5,,2025-05-02T03:00:00\n'
    )
    rows = read_source(spark, {"ledger": csv_path}, "ledger").collect()
    assert_same_rows(
        rows,
        [
            (
                date(2025, 5, 1),
                "f1",
                'Alder, "the first"\nLtd',
                None,
                money(1.5),
                may_datetime(2, 3),
            )
        ],
    )


def test_rejected_rows_keep_raw_values_and_list_all_reasons(spark, tmp_path):
    export = [
        {"row_id": 1, "order_id": " o1 ", "order_price_gbp": "5"},
        {"row_id": 2, "order_id": "  ", "order_price_gbp": "£5"},
        {"row_id": 3, "order_id": "o3", "created_date": "2025-06-31"},
    ]
    write_tables(tmp_path, checkout_export=export)
    for _ in range(2):
        loaded = loading.load_checkout_export(spark, tmp_path, tmp_path / "out")
    snapshot = Store(spark, tmp_path / "out").snapshot()
    assert_same_rows(loaded.select("id", "order_price").collect(), [("o1", money(5))])
    assert_same_rows(
        snapshot.read("rejected_checkouts")
        .select("row_id", "order_price_gbp", "reason")
        .collect(),
        [
            (2, "£5", "missing order_id; unreadable order_price_gbp"),
            (3, None, "unreadable created_date"),
        ],
    )
    assert snapshot.reports == {"checkouts": {"loaded": 1, "rejected": 2}}


def test_raw_tables_match_sources_after_reload(spark, messy, tmp_path):
    for _ in range(2):
        loading.load_raw_sources(spark, messy, tmp_path)
    for name in loading.RAW_SOURCES:
        stored = Store(spark, tmp_path).read(name)
        source = read_source(spark, messy, name)
        assert stored.schema == source.schema
        assert sorted(map(repr, stored.collect())) == sorted(
            map(repr, source.collect())
        )
