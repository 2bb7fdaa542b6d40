import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_rows
from tests.tables import build_arrow_table, write_tables
from zoneweave.operators import nearest
from zoneweave.scaling import components, joins, ordering
from zoneweave.session import build_session

# Tests run many short jobs, which are fastest with JIT compilation limited to the C1 tier.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables containing edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows using an input table's schema."""
    return lambda name, rows: spark.createDataFrame(build_arrow_table(name, rows))


@pytest.fixture(scope="class")
def as_if_huge(spark):
    """Lower all size thresholds so that small tables exercise the large-scale code paths."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        patch.setattr(joins, "ROWS_PER_TILE", 40)
        patch.setattr(joins, "COPIES_PER_ROW", 3)
        patch.setattr(components, "EDGES_PER_TASK", 150)
        patch.setattr(ordering, "SINGLE_SORT_ROWS", 0)
        patch.setattr(nearest, "CROWDED", 8)
        yield
    for key in settings:
        spark.conf.unset(key)
