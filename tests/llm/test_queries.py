"""Tests for running corpus queries from the command line."""

import pytest

from farelake.llm.__main__ import main
from tests.comparing import assert_same_rows
from tests.llm.corpus import read_rows


def test_cli_writes_all_result_rows(spark, corpus_dirs, tmp_path):
    main(["benchmark_overlap", corpus_dirs["awkward"], str(tmp_path / "overlap")])
    output_df = spark.read.parquet(str(tmp_path / "overlap")).select("doc_id")
    assert_same_rows(
        output_df, read_rows(corpus_dirs["awkward"], "documents", "doc_id")
    )
