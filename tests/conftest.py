import os
import time

import pytest

from leadlake.cli import main
from leadlake.lakehouse import Lakehouse
from leadlake.operators.sequences import SPLIT_THRESHOLD_CONF
from leadlake.session import build_session, default_settings
from tests import tables

# The tests run many short queries, for which the optimizing JIT compiler costs more than it saves.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark():
    # Python's local time zone would otherwise leak into the timestamps that tests pass to Spark.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "leadlake tests",
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def run(lake):
    """Return a function that runs a CLI command on the lakehouse, as a scheduler would."""
    return lambda command, *args: main([command, "--lake", lake.root, *map(str, args)])


@pytest.fixture
def cut_keys(spark):
    """Set the split threshold to zero so that hot keys are split even in tiny tables."""
    with default_settings(spark, {SPLIT_THRESHOLD_CONF: "0"}):
        yield


@pytest.fixture
def compact_often(monkeypatch):
    """Compact tables after every write instead of periodically."""
    monkeypatch.setattr("leadlake.sources.layout.COMPACT_AFTER", 1)


def _get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    return _get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), tables.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write_tables(tmp_path_factory.mktemp("empty"), {})
