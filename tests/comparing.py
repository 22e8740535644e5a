"""Helpers to compare results regardless of row order and to run SQL definitions in DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from clickledger.definitions import definition
from clickledger.sources.schemas import SCHEMAS

SPARK_TYPE_NAMES = {"varchar": "string", "timestamp": "timestamp_ntz", "integer": "int"}


def database(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each source table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql_definition(name: str, folder: str | Path) -> list[dict]:
    """Run a SQL definition in DuckDB and return its rows as dicts."""
    result = database(folder).sql(definition(name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_definition(df: DataFrame, name: str, folder: str | Path) -> None:
    """Assert that `df` has the same column names, types and rows as the SQL definition run on `folder`."""
    expected = database(folder).sql(definition(name))
    types = [
        SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets. Doubles are compared with a tolerance, other values exactly."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After a `collect`, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written for a DataFrame that has already been collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        "" if isinstance(value, float) or value is None else repr(value)
        for value in row
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
