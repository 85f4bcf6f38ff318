from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up_tables
from tests.support import database, settings
from tilewright.plans import joins
from tilewright.plans.joins import BROADCAST_BYTES_SETTING
from tilewright.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "2000",
            # Use a time zone with daylight saving time to expose incorrect wall-clock conversions.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def release_databases() -> Iterator[None]:
    yield
    database.cache_clear()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up_tables.write(
        tmp_path_factory.mktemp("awkward"), made_up_tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that small inputs exercise the code paths for large inputs."""
    with settings(spark, {BROADCAST_BYTES_SETTING: "-1"}):
        yield


@pytest.fixture
def join_sizes(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the left, right and output row counts of every keyed join that is built."""
    original_join, row_counts = joins._join, []

    def join_and_count(left, right, *args):
        joined_df = original_join(left, right, *args)
        row_counts.extend(df.count() for df in (left, right, joined_df))
        return joined_df

    monkeypatch.setattr(joins, "_join", join_and_count)
    return row_counts
