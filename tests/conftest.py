import logging
import os

import pytest

from tests.samples import SMALL_BATCH_CONF, write_synthetic_tables
from widescore.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        # Retry failed tasks once to mimic a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start Spark outside the project directory so that workers, like cluster executors, cannot import the package.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("spark"))
        session = build_session("widescore-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    return write_synthetic_tables(tmp_path_factory.mktemp("planted"))


@pytest.fixture
def configure(spark):
    """Override Spark config options for one test and restore them afterwards."""
    original_conf = {}

    def set_option(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_pieces(configure):
    for name, value in SMALL_BATCH_CONF.items():
        configure(name, value)


@pytest.fixture
def job_log(caplog):
    caplog.set_level(logging.INFO, logger="widescore")
    return caplog
