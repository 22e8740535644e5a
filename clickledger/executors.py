"""Run this library's Python code on executors that do not have it installed."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickledger.sources.paths import SharedPath
from clickledger.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply `func` with `applyInArrow`. The caller must bound group size."""
    ship_library(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: func(group), schema)


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on every executor, including those added later."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = SharedPath(spark, f"{new_scratch_path(spark, 'library')}.zip")
        zip_path.create_bytes(buffer.getvalue())
        sc.addPyFile(zip_path.qualified())
        _shipped_app_ids.add(sc.applicationId)
