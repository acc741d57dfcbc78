import os

import pandas as pd
import pytest
from podium.plans.training import fixed_split_design
from podium.session import build_session
from tests import brute_force
from tests.helpers import learnable_runners, make_runners_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": 2,
        "spark.default.parallelism": 2,
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxPlanStringLength": 4096,
        "spark.ui.showConsoleProgress": False,
        "spark.driver.memory": "4g",
        # The tests run many small plans once each, so the optimising JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("podium tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def many_ranges(spark):
    """Force small shuffles to use many partitions, so groups span partition boundaries."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "13",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def design(spark):
    """Build the fixed-split design from the synthetic `learnable_runners` rows."""
    return fixed_split_design(make_runners_df(spark, learnable_runners()))


@pytest.fixture(scope="session")
def by_hand():
    """Preprocess the same rows as `design` with the pandas reference implementation."""
    return brute_force.prepare(pd.DataFrame(learnable_runners()))
