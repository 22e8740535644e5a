import inspect
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, SparkSession

from clickledger.operators.sequences import MAX_GROUP_ROWS_SETTING
from clickledger.session import build_session
from clickledger.sources.paths import SharedPath
from tests.messy import generate_messy_tables
from tests.stopping import create_text_or_stop
from tests.tables import write_tables

pytest.register_assert_rewrite("tests.comparing")

READ_ONLY_FIXTURES = {
    "spark",
    "splitting_spark",
    "sample_data",
    "messy",
    "empty",
    "opened_paths",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            # Use a zone with daylight saving time to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(overrides: dict[str, object]) -> Iterator[None]:
        original_values = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        try:
            yield
        finally:
            for key, value in original_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_settings


@pytest.fixture(scope="session")
def splitting_spark(spark) -> SparkSession:
    """Return a session that treats any key with more than a few rows as a hot (skewed) key."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "6")
    return session


@pytest.fixture(scope="session", autouse=True)
def stoppable_commits() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SharedPath, "create_text", create_text_or_stop)
        yield


@pytest.fixture(scope="session")
def opened_paths(stoppable_commits) -> Iterator[list[str]]:
    """Record every Parquet path read and every commit file written, in order."""
    paths = []
    original_read = DataFrameReader.parquet
    original_create = SharedPath.create_text
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameReader,
            "parquet",
            lambda reader, *args: paths.extend(args) or original_read(reader, *args),
        )
        patch.setattr(
            SharedPath,
            "create_text",
            lambda path, text: paths.append(path.uri) or original_create(path, text),
        )
        yield paths


@pytest.fixture(scope="session", autouse=True)
def head_start(request, tmp_path_factory, stoppable_commits) -> Iterator[None]:
    """Run the independent tests concurrently in a thread pool, since small Spark jobs mostly wait.

    When pytest reaches one of these tests, it reports the result of the background run.
    """

    def resolve_fixture(name: str) -> object:
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(6)
    for test in filter(_is_independent, request.session.items):
        future = pool.submit(
            test.obj,
            **_get_parameters(test),
            **{name: resolve_fixture(name) for name in _get_fixtures(test)}
        )
        test.obj = lambda future=future, **_kwargs: future.result()
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    """Order independent tests first so they finish before any test changes settings or patches modules."""
    items.sort(key=lambda test: not _is_independent(test))


def _is_independent(test: pytest.Function) -> bool:
    unavailable = set() if "TEST_DATA_DIR" in os.environ else {"sample_data"}
    fixtures = _get_fixtures(test)
    in_test_dir = test.path.is_relative_to(Path(__file__).parent)
    return (
        in_test_dir
        and bool(fixtures)
        and fixtures <= READ_ONLY_FIXTURES - unavailable | {"tmp_path"}
    )


def _get_parameters(test: pytest.Function) -> dict:
    return test.callspec.params if test.get_closest_marker("parametrize") else {}


def _get_fixtures(test: pytest.Function) -> set[str]:
    return set(inspect.signature(test.obj).parameters) - set(_get_parameters(test))
