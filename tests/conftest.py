import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from matchloom.session import build_session
from tests.awkward import awkward_tables
from tests.support import with_settings, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The tests run many small queries, which do not benefit from the optimizing JIT compiler or large memory pages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseSerialGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        # Use a time zone with daylight saving time to expose jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("matchloom-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_tables(), [])
    )


@pytest.fixture
def without_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins so that small tables use the same join strategies as large ones."""
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
