import os
from pathlib import Path

import pytest

from refreshops.session import build_session
from refreshops.sources import TableStore
from tests.awkward import EdgeCaseTableGenerator
from tests.support import LARGE_DATA_CONF, configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "refreshops-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # This time zone has a DST transition within the test data, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return EdgeCaseTableGenerator(seed=1).all()


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def committed(monkeypatch) -> dict:
    """Capture the last DataFrame passed to ``commit`` for each table, preserving its query plan."""
    captured, original_commit = {}, TableStore.commit

    def capture_and_commit(store, **changes):
        captured.update(
            {name: getattr(change, "rows", change) for name, change in changes.items()}
        )
        original_commit(store, **changes)

    monkeypatch.setattr(TableStore, "commit", capture_and_commit)
    return captured


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield
