import os
from pathlib import Path

import pytest

from chandlery import scratch
from chandlery.session import BROADCAST_ROWS_KEY, CHUNK_ROWS_KEY, build_session
from tests.awkward_market import write_edge_case_market, write_empty_market
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with task retries, in a time zone whose DST transitions must not affect results."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_market(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    """Lower the chunk and broadcast thresholds so small tables use the large-table code paths."""
    with settings(spark, {CHUNK_ROWS_KEY: 90, BROADCAST_ROWS_KEY: 3}):
        yield


@pytest.fixture(params=[50_000, 3], ids=["whole", "chunked"])
def any_chunking(spark, request):
    """Run a test on unchunked series, and again on chunks shorter than its windows."""
    with settings(spark, {CHUNK_ROWS_KEY: request.param}):
        yield


@pytest.fixture
def stagings(monkeypatch) -> list:
    """Record each DataFrame the test stages, paired with the DataFrame read back from storage."""
    staged_pairs = []
    original_write = scratch._written

    def write_spy(df, path):
        staged_pairs.append((df, original_write(df, path)))
        return staged_pairs[-1][1]

    monkeypatch.setattr(scratch, "_written", write_spy)
    return staged_pairs
