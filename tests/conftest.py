"""Shared pytest fixtures, including the Spark session used by all tests."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a non-UTC time zone with DST to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="module")
def tiny_data_files() -> Iterator[None]:
    """Lower the minimum rows per file so small tables are dumped to as many files as large ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("rowcask.dump.layout.MIN_ROWS_PER_FILE", 1)
        yield


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Provide a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
