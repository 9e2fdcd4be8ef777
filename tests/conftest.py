"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from sessionscore.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from sessionscore.sources.schemas import RECORDED_SCHEMAS
from tests import made_up

# Reduce compilation and memory allocation overhead without affecting query plans or results.
SMALL_JOB_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=SMALL_JOB_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Force the large-input code paths on small data: disable broadcasts and split hot keys."""
    configure(BROADCAST_BYTES.key, 0)
    configure(HOT_KEY_ROWS.key, 40)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def vectors(spark):
    """Return vectors for two products, with energies 2 and 4."""
    return made_up.vector_table(spark, {"101": [1.0, -1.0], "102": [0.5, -3.5]})


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(RECORDED_SCHEMAS, [])
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize over sample data (default config) and edge-case data (large-input code paths)."""
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)
