from __future__ import annotations

import os

import pytest

from fleetpulse import schemas
from fleetpulse.operators.retrieval import ActivityIndex
from fleetpulse.session import build_session, overriding
from tests import small_fleet
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_SCALE_CONF, create_df, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            # Disable the slow C2 JIT compiler, which does not help hundreds of short queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Use a DST zone to verify days and hours are UTC regardless of the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    with overriding(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request, spark):
    """Run a test with both the small-input and the large-input query plan."""
    with overriding(spark, LARGE_SCALE_CONF if request.param == "huge" else {}):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def registry(spark):
    return create_df(spark, schemas.REGISTRY, small_fleet.REGISTRY)


@pytest.fixture(scope="session")
def logs(spark):
    return create_df(spark, schemas.LOGS, small_fleet.LOGS)


@pytest.fixture(scope="session")
def index(logs, registry):
    return ActivityIndex(logs, registry)


@pytest.fixture
def csv_path(tmp_path) -> str:
    path = tmp_path / "logs.csv"
    path.write_text(small_fleet.CSV)
    return str(path)


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
