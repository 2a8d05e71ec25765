"""Shared fixtures for the Spark session and the input table folders."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests import odd_tables
from tests.support import make_arrow_table, write_tables

REPO_ROOT = Path(__file__).resolve().parents[1]

# Queries on small test data never run long enough to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Force large-data code paths: no broadcasts, a low hot-key threshold and no partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.erario.broadcastBytes": "0",
    "spark.erario.hotKeyRows": "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("session")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
        )
        .config("spark.executorEnv.PYTHONPATH", str(REPO_ROOT))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from a schema and rows."""

    def create_df(schema: StructType | str, rows) -> DataFrame:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return spark.createDataFrame(make_arrow_table(struct_type, rows), struct_type)

    return create_df


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings until the end of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request, configure) -> None:
    configure(LARGE_DATA_SETTINGS if request.param == "as_if_large" else {})


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.build(), [])
    )
