"""Shared fixtures for the Spark session and raw table directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.helpers import sample_data_dir
from tests.made_up_tables import write_dirty_tables, write_empty_tables
from tests.random_tables import write_random_tables
from tillhouse.operators.skew import HOT_KEY_SETTING
from tillhouse.session import get_session
from tillhouse.sources.folder import ParquetStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a zone with daylight saving to expose expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Low enough that the dirty tables trigger every hot-key code path, while the random tables trigger none.
            HOT_KEY_SETTING: "100",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Tests run many tiny plans once each, so the optimising JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_tables(
        sample_data_dir("sf0.001"), tmp_path_factory.mktemp("dirty")
    )


@pytest.fixture(scope="session")
def random_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_random_tables(
        sample_data_dir("sf0.001"), tmp_path_factory.mktemp("random"), seed=1
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(
        sample_data_dir("sf0.001"), tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def folder(spark: SparkSession, tmp_path) -> ParquetStore:
    return ParquetStore(spark, str(tmp_path / "tables"))
