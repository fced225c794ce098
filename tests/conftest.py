from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.example import TABLES
from tests.support import get_physical_plan, write_warehouse
from tillboard import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset with DST: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster(spark: SparkSession) -> SparkSession:
    """A session that mimics large-input plans: no auto broadcast joins or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def stored_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame that a test writes or checkpoints."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(method):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return method(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    return plans


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def example(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("example"), TABLES)
