import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tillstream.session import build_session, scoped_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session whose time zone has a half-hour UTC offset and a DST transition in March.

    Results must not depend on the session time zone.
    """
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.log.level": "OFF",
    }
    with build_session("local[*, 2]", settings) as session:
        yield session


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate query planning on a large dataset."""
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def hadoop_only(spark: SparkSession, tmp_path: Path) -> str:
    """Return a ViewFS URI for ``tmp_path``. Like an HDFS URI, it cannot be opened with Python's file APIs."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./shared", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/shared"


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})
