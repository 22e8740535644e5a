"""Intermediate results, written to the cluster's shared scratch directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from clickledger.sources.paths import SharedPath

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_temp_paths: ContextVar[list[SharedPath]] = ContextVar("temporary_steps")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return (
        f"{_get_scratch_dir(spark).rstrip('/')}/clickledger/{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to the scratch directory as Parquet and read it back.

    Besides truncating the lineage, this gives Spark size statistics for planning broadcast joins
    and enables column pruning in later steps.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path, mode="errorifexists", compression=compression)
    _temp_paths.get([]).append(SharedPath(spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the directories that `materialize` created inside the block.

    Results not saved elsewhere by then become unreadable. Results materialized outside such a block are kept.
    """
    paths: list[SharedPath] = []
    token = _temp_paths.set(paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in paths:
            path.remove()


def _get_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return _get_local_scratch_dir()


@cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="clickledger-")
