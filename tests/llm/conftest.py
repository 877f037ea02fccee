import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from farelake.llm import queries
from tests.comparing import Result
from tests.llm.corpus import COLUMNS, make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def corpus_dirs(tmp_path_factory, sample_dir) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "awkward": write_corpus(
            tmp_path_factory.mktemp("awkward corpus"), **make_edge_case_tables()
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty corpus")),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def corpus(request) -> str:
    return request.param


@pytest.fixture
def corpus_dir(corpus_dirs, corpus) -> str:
    """Return the directory of the current corpus: sample, edge-case or empty."""
    return corpus_dirs[corpus]


@pytest.fixture(scope="session")
def all_answers(request, spark, corpus_dirs) -> dict[tuple[str, str], Future]:
    """Run the queries of all selected tests that use `answer` concurrently, once per corpus."""
    query_cases = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["corpus"])
        for item in request.session.items
        if "answer" in item.fixturenames
    )

    def run_query(name: str, corpus: str) -> Result:
        return Result.of(getattr(queries, name)(spark, corpus_dirs[corpus]))

    with ThreadPoolExecutor(max_workers=os.cpu_count()) as pool:
        return {key: pool.submit(run_query, *key) for key in query_cases}


@pytest.fixture
def answer(all_answers, query, corpus) -> Result:
    """Return the result on `corpus_dir` of the query named by the test's `query` parameter."""
    return all_answers[query, corpus].result()


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from tuples using a corpus table's leading columns."""

    def create_df(table_name: str, rows: list[tuple]) -> DataFrame:
        schema = pa.schema(list(COLUMNS[table_name].items())[: len(rows[0])])
        return spark.createDataFrame(
            pa.table(list(zip(*rows)), schema=schema)
        ).coalesce(3)

    return create_df
