import os
from pathlib import Path

import pytest

from pagesift.operators.skew import HOT_KEY_SETTING
from pagesift.session import ARROW_BATCH_SETTING, build_session
from pagesift.storage.scratch import BROADCAST_SETTING
from tests import made_up
from tests.support import session_settings

# Exercise the large-scale code paths on small inputs by disabling broadcasts and lowering the hot-key threshold.
LARGE_SCALE_SETTINGS = {
    BROADCAST_SETTING: "-1",
    HOT_KEY_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "pagesift-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def no_batch_size(spark):
    """Unset the Arrow batch size to simulate a session started without the recommended settings."""
    original_size = spark.conf.get(ARROW_BATCH_SETTING)
    spark.conf.unset(ARROW_BATCH_SETTING)
    yield
    spark.conf.set(ARROW_BATCH_SETTING, original_size)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd tables"), made_up.make_edge_case_tables()
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Provide the sample tables, then the synthetic edge-case tables with the large-scale settings applied."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
