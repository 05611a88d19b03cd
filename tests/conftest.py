from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import (
    data_dir,
    create_local_session,
    create_session_with_config,
    write_archive,
)
from trackwatch.operators.sequences import SLICE_SECONDS_CONF
from trackwatch.sources.archive import Archive
from trackwatch.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session with a non-UTC time zone and short time slices, so small datasets span many slices."""
    timezone_conf = {"spark.sql.session.timeZone": "America/St_Johns"}
    return create_session_with_config(
        spark, {**timezone_conf, SLICE_SECONDS_CONF: "17"}
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> Archive:
    return Archive(spark, data_dir("sf0.01"))


@pytest.fixture(scope="session")
def awkward(
    strained: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Archive:
    return Archive(
        strained,
        write_archive(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Archive:
    return Archive(spark, write_archive(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def archive(request: pytest.FixtureRequest) -> Archive:
    """Parametrize a test over the sample, edge-case and empty archives."""
    return request.getfixturevalue(request.param)
