import itertools
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from farelake.catalog import discover_queries
from farelake.operators.cleaning import clean
from farelake.plans.lake import Lake
from farelake.session import build_session
from tests.comparing import Result
from tests.records import (
    TRIP_COLUMNS,
    make_edge_case_tables,
    write_records,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "farelake-tests",
        {
            # Allow one retry per task, as on a cluster that loses an executor.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Hundreds of short queries run faster without the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 "
            "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so test with one that has DST.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables with about 36,000 published trips."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def all_results(request, spark) -> dict[tuple[str, str], Future]:
    """Run the queries of all selected tests that use `result` concurrently, once per dataset.

    A query on small tables uses barely more than one core, so this saves most of the run time.
    """
    query_cases = dict.fromkeys(
        (params["query"], request.getfixturevalue(f"{params['data_dir']}_dir"))
        for item in request.session.items
        if "result" in item.fixturenames
        for params in [item.callspec.params]
    )
    queries = discover_queries()

    def run_query(name: str, input_dir: str) -> Result:
        return Result.of(queries[name](spark, input_dir))

    with ThreadPoolExecutor(max_workers=os.cpu_count()) as pool:
        return {key: pool.submit(run_query, *key) for key in query_cases}


@pytest.fixture
def result(all_results, query, data_dir) -> Result:
    """Return the result on `data_dir` of the query named by the test's `query` parameter."""
    return all_results[query, data_dir].result()


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake.under(str(tmp_path / "lake"))


@pytest.fixture
def raw(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a factory that writes records to a new Parquet file and reads it as a DataFrame."""
    file_ids = itertools.count()

    def create_df(records, columns=TRIP_COLUMNS) -> DataFrame:
        path = tmp_path / f"records-{next(file_ids)}.parquet"
        return spark.read.parquet(write_records(path, records, columns))

    return create_df


@pytest.fixture
def silver(raw) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame of cleaned trips from raw records."""
    return lambda records: clean(raw(records))
