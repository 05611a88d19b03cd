from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import documents, make_edge_case_documents
from tests.support import data_dir
from trackwatch.session import checkpoint


@pytest.fixture(scope="session")
def odd(spark: SparkSession) -> DataFrame:
    return checkpoint(make_edge_case_documents(spark))


@pytest.fixture(scope="session")
def nothing(spark: SparkSession) -> DataFrame:
    return checkpoint(documents(spark, []))


@pytest.fixture(scope="session")
def corpus() -> str:
    return data_dir("sf0.01")
