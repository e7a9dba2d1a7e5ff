import itertools
import os

import pytest

from tallygrid import Tables
from tallygrid.operators.skew import BROADCAST_LIMIT_SETTING
from tallygrid.session import open_session
from tallygrid.sources.store import Store
from tests import awkward, worked_example
from tests.support import write_tables

# Maps each test scenario to its Spark session and data directory fixtures.
SETTINGS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "large": ("large_spark", "awkward_dir"),
    "silent": ("spark", "silent_dir"),
}


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # DST used to skip midnight in this time zone. Results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    # Retry failed tasks, as a cluster would.
    session = open_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that simulates large tables by disabling broadcasts and AQE coalescing."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def silent_dir(tmp_path_factory):
    """Write a dataset with a full catalogue but no active transactions that have a timestamp."""
    tables = awkward.tables() | {"proc_tx_changes": [], "proc_tx_lines": []}
    tables["proc_tx"] = [row for row in tables["proc_tx"] if not (row[2] and row[3])]
    return write_tables(tmp_path_factory.mktemp("silent"), **tables)


@pytest.fixture(scope="module", params=SETTINGS)
def setting(request):
    return request.param


@pytest.fixture(scope="module")
def any_input(request, setting):
    """Return the Spark session and data directory for each test scenario."""
    return tuple(map(request.getfixturevalue, SETTINGS[setting]))


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **worked_example.TABLES)


@pytest.fixture(scope="session")
def example(spark, example_dir):
    return Tables.in_folder(spark, example_dir)


@pytest.fixture(scope="session")
def awkward_tables(spark, awkward_dir):
    return Tables.in_folder(spark, awkward_dir)


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that builds input tables from lists of tuples; omitted tables are empty."""

    def build_tables(**rows_by_table):
        return Tables.in_folder(
            spark, write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)
        )

    return build_tables


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that simulates a crash just before or after the nth subsequent commit."""
    original_commit = Store.commit

    def inject_failure(nth, after=False):
        call_counter = itertools.count(1)

        def failing_commit(store, *writes, **progress):
            should_fail = next(call_counter) == nth
            if after or not should_fail:
                original_commit(store, *writes, **progress)
            if should_fail:
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Store, "commit", failing_commit)

    return inject_failure


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Capture DataFrames as they are checkpointed, since checkpointing truncates the query plan."""
    captured_dfs = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    return captured_dfs
