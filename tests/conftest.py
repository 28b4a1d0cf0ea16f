import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from playtide.config import Config
from playtide.session import build_session
from tests.tables import EdgeCaseGenerator, arrow_table, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session whose time zone has a half-hour offset and DST; results must not depend on the time zone.

    Failed tasks are retried once to mimic task retries on a cluster.
    """
    spark_conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    session = build_session("playtide tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list]:
    return EdgeCaseGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward_tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture
def config(tmp_path) -> Config:
    """Return a config with empty input tables (populate with `append_rows`) and fresh output and state directories."""
    source = write_tables(tmp_path / "source", {})
    return Config(source, source, str(tmp_path / "output"), str(tmp_path / "state"))


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: spark.createDataFrame(arrow_table(schema, rows))


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Provide a function that overrides Spark session settings until the end of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
