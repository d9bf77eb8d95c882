import os
from pathlib import Path

import pytest

from tastebridge.session import TILE_ROWS_SETTING, build_session
from tastebridge.sources.scratch import scratch_scope

TINY_TILES = {TILE_ROWS_SETTING: 3}

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session", autouse=True)
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # On a few hundred rows, code generation takes longer than execution.
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def tidy_scratch():
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_tiles(configure):
    """Treat any key with more than three rows as a hot key, so that small inputs exercise the skew-handling paths."""
    configure(TINY_TILES)


@pytest.fixture(scope="session")
def tiny_tile_session(spark):
    """Return a separate session configured with ``TINY_TILES``."""
    session = spark.newSession()
    for name, value in TINY_TILES.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def compiling_session(spark):
    """Return a separate session with code generation enabled, as in production."""
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", True)
    session.conf.set("spark.sql.codegen.factoryMode", "FALLBACK")
    return session


@pytest.fixture
def many_partitions(configure):
    """Keep small inputs spread over several partitions and use shuffle joins instead of automatic broadcasts."""
    configure(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
