"""Tests that table commits are atomic and intermediate data is written to shared storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from clickledger.concurrency import run_in_parallel
from clickledger.sources import store as store_module
from clickledger.sources.scratch import new_scratch_path, materialize, temporary_steps
from clickledger.sources.sections import HASH_BUCKETS_SETTING, bucket_by_hash
from clickledger.sources.store import Store
from tests.comparing import assert_same_rows, get_physical_plan, count_shuffled_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "out put")


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    with store.commit() as txn:
        txn.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"), store.commit() as txn:
        txn.replace("numbers", spark.range(50))
        txn.progress["done"] = True
        txn.replace("broken", spark.range(9).selectExpr("1 / (id - 7) AS value"))

    snapshot = store.snapshot()
    assert (
        snapshot.table_names(),
        snapshot.progress,
        snapshot.read("numbers").count(),
    ) == (["numbers"], {}, 3)


def test_replaced_data_stays_readable_and_is_listed_as_unused(spark, store):
    for row_count in (3, 5):
        with store.commit() as txn:
            txn.replace("numbers", spark.range(row_count))
    assert (
        store.snapshot(1).read("numbers").count(),
        store.read("numbers").count(),
    ) == (3, 5)
    assert store.unused_folders() == store.snapshot(1).folders("numbers")


def test_conflicting_concurrent_commit_is_rejected(store):
    with pytest.raises(
        FileExistsError
    ), store.commit(), store.commit() as concurrent_txn:
        concurrent_txn.progress["winner"] = "faster"
    assert store.snapshot().progress == {"winner": "faster"}


@pytest.mark.parametrize("rewrite_after", [2, 16])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(
    spark, store, monkeypatch, rewrite_after
):
    monkeypatch.setattr(store_module, "WRITES_BEFORE_MERGE", rewrite_after)
    batches = [
        (
            [
                ("kept", 1),
                ("group", 1),
                ("group", 2),
                ("gone", 1),
                ("back", 1),
                (None, 1),
            ],
            [],
        ),
        ([("group", 3), ("group", 3)], ["gone", "back", "group"]),
        ([(None, 2), ("new", 1)], []),
        ([("back", 2), ("new", 2)], ["unknown"]),
    ]
    for rows, deleted_keys in batches:
        with store.commit() as txn:
            written_df = txn.upsert(
                "table",
                pairs(spark, *rows),
                ["key"],
                pairs(spark, *((key, 0) for key in deleted_keys)),
            )
        assert_same_rows(written_df.collect(), rows)
    assert_same_rows(
        store.read("table").collect(),
        [("kept", 1), ("group", 3), ("group", 3), (None, 2), ("back", 2), ("new", 2)],
    )
    assert len(store.snapshot().folders("table")) <= rewrite_after


def test_small_upserts_do_not_rewrite_a_large_table(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "WRITES_BEFORE_MERGE", 2)
    with store.commit() as txn:
        txn.replace(
            "table", spark.range(100_000).selectExpr("string(id) AS key", "0 AS value")
        )
        (base_folder,) = txn.folders("table")
        for batch_id in (1, 2, 3):
            txn.upsert(
                "table",
                pairs(spark, ("0", batch_id)),
                ["key"],
                removed=pairs(spark, (str(batch_id), 0)),
            )
    assert txn.folders("table")[:-1] == [base_folder]
    assert_same_rows(
        store.read("table").where("int(key) < 5").collect(), [("0", 3), ("4", 0)]
    )


def test_appends_are_compacted_into_fewer_folders(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "WRITES_BEFORE_MERGE", 2)
    folder_counts = []
    for i in range(5):
        with store.commit() as txn:
            txn.append("table", pairs(spark, ("ab"[i % 2], i)), partition_by="key")
        folder_counts.append(len(store.snapshot().folders("table")))
    assert folder_counts == [1, 1, 2, 1, 2]
    assert_same_rows(store.read("table").collect(), zip("ababa", range(5)))


@pytest.mark.parametrize("first_layout", ["day", None])
def test_replace_range_deletes_dates_missing_from_new_data(spark, store, first_layout):
    def make_daily_df(value: int, *days: int | None):
        return spark.createDataFrame(
            [(day and date(2025, 5, day), value) for day in days], "day date, value int"
        )

    with store.commit() as txn:
        txn.replace(
            "table", make_daily_df(1, 1, 2, 3, 4, None), partition_by=first_layout
        )
        txn.replace_range(
            "table", make_daily_df(2, 3), "day", date(2025, 5, 2), date(2025, 5, 3)
        )
    assert_same_rows(
        store.read("table").collect(),
        make_daily_df(1, 1, 4, None).union(make_daily_df(2, 3)).collect(),
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_steps_deletes_only_files_created_in_its_scope(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    outer_df = materialize(spark.range(3))
    with temporary_steps():
        temp_dfs = [
            materialize(outer_df),
            *run_in_parallel(spark, lambda: materialize(outer_df)),
        ]
        assert all(map(exists_on_disk, temp_dfs))
    assert exists_on_disk(outer_df) and not any(map(exists_on_disk, temp_dfs))


@pytest.mark.parametrize("master", ["local[2]", "yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_outside_local_mode(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    if master == "local[2]":
        assert Path(new_scratch_path(session, "step")).parents[1].is_dir()
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_scratch_path(session, "step")


def test_small_key_lookup_does_not_shuffle_the_table(spark, store, settings):
    source_df = spark.range(20_000).selectExpr(
        "nullif(string(id), '0') AS key", "int(id) AS value"
    )
    expected = [(None, 0), *((str(i), i) for i in range(1, 100))]
    with store.commit() as txn:
        txn.upsert("pairs", source_df, ["key"], section=bucket_by_hash(spark, "key"))
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        matched_df = txn.read_matching(
            "pairs", pairs(spark, *expected, ("absent", 1)), ["key"]
        )
        assert_same_rows(matched_df.collect(), expected)
    assert 0 < count_shuffled_rows(matched_df) < 1000


@pytest.mark.parametrize(("sections", "is_gathered"), [(8, False), (100, True)])
def test_write_repartitions_only_when_bucket_count_is_high(
    spark, store, settings, monkeypatch, sections, is_gathered
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with settings({HASH_BUCKETS_SETTING: sections}), store.commit() as txn:
        written_df = txn.upsert(
            "numbers", spark.range(20), ["id"], section=bucket_by_hash(spark, "id")
        )
    assert_same_rows(written_df.collect(), spark.range(20).collect())
    assert ["Exchange" in plan for plan in plans] == [is_gathered]
