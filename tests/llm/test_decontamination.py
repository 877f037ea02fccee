"""Tests for the prefix-filtered join against a brute-force comparison of all window pairs."""

import pytest

from farelake.llm.decontamination import MatchConfig, find_contamination
from tests.llm import brute_force
from tests.llm.corpus import generate_text


@pytest.mark.parametrize(
    "matching, slice_bytes",
    [
        (MatchConfig(6, 3, 1.0), 1 << 20),
        (MatchConfig(8, 2, 0.5), 1 << 20),
        (MatchConfig(8, 1, 0.75), 100),
    ],
)
def test_prefix_filtered_join_matches_brute_force(table, matching, slice_bytes):
    texts = [generate_text(seed, seed, vocabulary=4) for seed in range(60)]
    items = [
        (size, generate_text(100 + size, size, vocabulary=4))
        for size in (4, 5, 7, 8, 9, 12, 20, 25)
    ]
    items += [(1, "rare"), (2, "w0 rare")]
    texts += ["w0", "rare w1", "w1 w0 rare"]
    docs_df = table("documents", list(enumerate(texts)))
    result_df = find_contamination(
        docs_df, table("benchmark", items), matching, slice_bytes
    )
    expected = [
        brute_force.measure_contamination(text, items, *vars(matching).values())
        for text in texts
    ]
    assert [
        (row.n_hit, row.item_ids) for row in result_df.orderBy("doc_id").collect()
    ] == expected
    assert len({n_hit for n_hit, _ in expected}) > 5


def test_reports_matched_spans_and_no_matches_for_empty_benchmark(table):
    docs_df = table(
        "documents", [(1, f"She asked: {generate_text(1, 12)}? Nobody knew.")]
    )
    benchmark_df = table("benchmark", [(7, generate_text(1, 30))])
    assert find_contamination(docs_df, benchmark_df).collect() == [
        (1, 16, 12, [(2, 14)], ["7"])
    ]
    assert find_contamination(docs_df, benchmark_df.limit(0)).collect() == [
        (1, 16, 0, [], [])
    ]
