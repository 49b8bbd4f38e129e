from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from pergola.runtime import session_settings
from pergola.session import build_session
from pergola.store import FeatureStore
from tests.odd_tables import make_edge_case_rows
from tests.support import Query, PrefetchedResults, get_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "pergola tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> FeatureStore:
    return FeatureStore(spark, str(tmp_path / "store"))


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so small tables are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Provide a dataset large enough for meaningful accuracy and distribution checks."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request: pytest.FixtureRequest, tables: str) -> str:
    return request.getfixturevalue(f"{tables}_tables")


@pytest.fixture(scope="module")
def module_results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[PrefetchedResults]:
    """Prefetch query results for the module's selected tests that are parametrized by ``query`` and ``tables``."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    runs = [
        (params["query"], request.getfixturevalue(f"{params['tables']}_tables"))
        for params in selected_params
    ]
    with PrefetchedResults(spark, runs) as results:
        yield results


@pytest.fixture
def result(module_results: PrefetchedResults, query: Query, data_dir: str) -> pa.Table:
    return module_results.of(query, data_dir)
