import os
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dealmart.common import joins
from dealmart.sources.keyed_table import BUCKETS_SETTING
from tests import awkward, business
from tests.tables import create_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with Spark defaults and a non-UTC time zone to expose UTC assumptions."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", tmp_path_factory.mktemp("warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterward."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small inputs span all shuffle partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def large_deltas(monkeypatch, configure):
    """Disable broadcast joins and use multiple buckets to simulate large upserts."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", BUCKETS_SETTING: "2"})


@pytest.fixture(params=["small", "large"])
def any_delta_size(request):
    if request.param == "large":
        request.getfixturevalue("large_deltas")


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def business_dir(tmp_path_factory):
    return business.write(tmp_path_factory.mktemp("business"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return create_data_folder(tmp_path_factory.mktemp("empty"))
