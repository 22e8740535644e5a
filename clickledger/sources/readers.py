"""Batch and streaming readers that validate every source against its declared schema."""

import os
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from clickledger.concurrency import run_in_parallel
from clickledger.sources.paths import SharedPath
from clickledger.sources.schemas import SCHEMAS, TIMESTAMP
from clickledger.sources.store import Snapshot, Store

# Source locations: a directory of `<source>.parquet`, the output of a loader or of the warehouse build,
# `table:<database>`, or a mapping from source name to a Parquet, ORC or CSV path, a loader's output,
# `table:<name>` or an existing DataFrame.
Inputs = str | os.PathLike | Mapping[str, str | os.PathLike | DataFrame]

# Progress key under which a store records its upstream inputs.
BUILT_FROM = "built_from"

# Multiline CSV files cannot be split across tasks. Set this to false if no field contains a line break.
CSV_LINE_BREAKS_SETTING = "spark.clickledger.csvLineBreaks"

_TABLE_PREFIX = "table:"
_CSV_OPTIONS = {"header": "true", "escape": '"', "mode": "FAILFAST"}


class SourceError(ValueError):
    """Raised when a source is missing or does not match its declared schema."""


def read_source(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read the declared columns of a source, ignoring any extra columns."""
    location = _resolve_source(spark, inputs, name)
    if isinstance(location, DataFrame):
        return _select_declared_columns(name, location)
    with _wrap_read_errors(name, location):
        if location.startswith(_TABLE_PREFIX):
            return _select_declared_columns(
                name, spark.table(location.removeprefix(_TABLE_PREFIX))
            )
        df = spark.read.load(
            location,
            schema=_resolve_file_schema(spark, name, location),
            **_get_file_options(spark, location),
        )
        return df.select(*SCHEMAS[name].names)


def read_sources(
    spark: SparkSession, inputs: Inputs, names: Collection[str]
) -> dict[str, DataFrame]:
    """Read several sources, listing files and validating schemas in parallel."""
    return dict(
        zip(
            names,
            run_in_parallel(
                spark, *(partial(read_source, spark, inputs, name) for name in names)
            ),
        )
    )


def stream_source(
    spark: SparkSession, inputs: Inputs, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source as a stream from files, a table or an existing streaming DataFrame."""
    location = _resolve_source(spark, inputs, name)
    if isinstance(location, DataFrame):
        if not location.isStreaming:
            raise SourceError(
                f"Source {name} is a fixed table and cannot be read as a stream"
            )
        return _select_declared_columns(name, location)
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    with _wrap_read_errors(name, location):
        if location.startswith(_TABLE_PREFIX):
            return _select_declared_columns(
                name, reader.table(location.removeprefix(_TABLE_PREFIX))
            )
        # File streams reject a path to a single file, but accept a glob that matches only that file.
        path_glob = (
            f"{location[:-1]}[{location[-1]}]"
            if SharedPath(spark, location).is_file()
            else location
        )
        df = reader.load(
            path_glob,
            schema=_resolve_file_schema(spark, name, location),
            **_get_file_options(spark, location),
        )
        return df.select(*SCHEMAS[name].names)


def get_latest_snapshot(
    spark: SparkSession, location: Inputs | DataFrame
) -> Snapshot | None:
    """Return the latest snapshot at `location`, or None if it is not a store with a commit."""
    if isinstance(location, Mapping | DataFrame) or str(location).startswith(
        _TABLE_PREFIX
    ):
        return None
    snapshot = Store(spark, str(location)).snapshot()
    return snapshot if snapshot.commit else None


def get_persistent_locations(inputs: Inputs) -> str | dict[str, str]:
    """Return the locations in `inputs` that another process could read, excluding DataFrames."""
    if not isinstance(inputs, Mapping):
        return str(inputs)
    return {
        name: str(location)
        for name, location in inputs.items()
        if not isinstance(location, DataFrame)
    }


def _resolve_source(
    spark: SparkSession, inputs: Inputs, name: str, visited: tuple[str, ...] = ()
) -> str | DataFrame:
    source = inputs.get(name) if isinstance(inputs, Mapping) else inputs
    if isinstance(source, DataFrame):
        return source
    location = str(source).rstrip("/")
    if source is None or location in visited:
        raise SourceError(f"No location is given for source {name}")
    if snapshot := get_latest_snapshot(spark, location):
        if snapshot.has(name):
            return snapshot.read(name)
        return _resolve_source(
            spark, snapshot.progress.get(BUILT_FROM, {}), name, (*visited, location)
        )
    if isinstance(inputs, Mapping):
        return location
    return (
        f"{location}.{name}"
        if location.startswith(_TABLE_PREFIX)
        else f"{location}/{name}.parquet"
    )


@contextmanager
def _wrap_read_errors(name: str, location: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        raise SourceError(
            f"Source {name} cannot be read from {location}: {error.getMessage()}"
        ) from error


def _get_file_options(spark: SparkSession, location: str) -> dict[str, str]:
    if location.endswith((".csv", ".csv.gz")):
        return {
            "format": "csv",
            "multiLine": spark.conf.get(CSV_LINE_BREAKS_SETTING, "true"),
            **_CSV_OPTIONS,
        }
    return {"format": "orc" if location.endswith(".orc") else "parquet"}


def _select_declared_columns(name: str, df: DataFrame) -> DataFrame:
    _check_columns(name, df.schema)
    return df.select(*SCHEMAS[name].names)


def _resolve_file_schema(spark: SparkSession, name: str, location: str) -> StructType:
    """Return the validated read schema in file column order, using the declared types where compatible."""
    options = _get_file_options(spark, location)
    declared_fields = {field.name: field for field in SCHEMAS[name]}

    def resolve_field(field: StructField) -> StructField:
        # CSV fields are untyped until read, and Parquet stores timezone-aware timestamps as UTC.
        expected = declared_fields.get(field.name, field)
        is_tz_aware = (field.dataType, expected.dataType) == (
            TimestampType(),
            TIMESTAMP,
        )
        return (
            expected
            if options["format"] == "csv"
            or (options["format"] == "parquet" and is_tz_aware)
            else field
        )

    schema = StructType(
        [resolve_field(field) for field in spark.read.load(location, **options).schema]
    )
    _check_columns(name, schema)
    return schema


def _check_columns(name: str, schema: StructType) -> None:
    """Raise SourceError if a declared column is missing or has the wrong type.

    Spark would otherwise fill a missing column with nulls, which would look like lost identifiers.
    """
    actual_types = {field.name: field.dataType for field in schema}
    errors = [
        (
            f"column {field.name} is missing"
            if field.name not in actual_types
            else f"column {field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        )
        for field in SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType
    ]
    if errors:
        raise SourceError(
            f"Source {name} does not have its declared schema: {'; '.join(errors)}"
        )
