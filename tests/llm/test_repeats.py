"""Both repeated-passage search algorithms, including their code paths for skewed data."""

import pytest
from pyspark.sql import functions as F

from farelake.llm import sparse_suffixes, suffix_trees
from farelake.llm.repeats import remove_repeats
from farelake.llm.tables import workspace
from tests.llm import brute_force
from tests.llm.corpus import replace_words, generate_text

PARAMETRIZE_SEARCH = pytest.mark.parametrize(
    "search", [suffix_trees, sparse_suffixes], ids=["tree", "sparse"]
)


@PARAMETRIZE_SEARCH
@pytest.mark.parametrize("min_words, limit", [(1, 900), (13, 60), (20, 10_000)])
def test_remove_repeats_matches_brute_force_on_skewed_prefixes(
    table, search, min_words, limit
):
    passage = generate_text(0, 30)
    long_text = generate_text(1, 9_000)
    texts = [generate_text(seed, 90, vocabulary=2) for seed in range(25)]
    texts += [
        f"{generate_text(seed, 8)} {passage} {generate_text(-seed, 8)}"
        for seed in range(100, 180)
    ]
    texts += [
        f"{generate_text(seed, 15)} a b c d e f g h i {generate_text(seed + 1, 15)}"
        for seed in range(200, 400, 2)
    ]
    texts += [
        replace_words(generate_text(2, 60), start, start + 14)
        for start in range(0, 45, 9)
    ]
    texts += (
        [long_text, replace_words(long_text, 4_090, 8_200)] if limit > 1_000 else []
    )
    docs = table("documents", list(enumerate(texts)))
    rows = (
        remove_repeats(docs, search.find_repeats(docs, min_words, limit))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text.split() for row in rows] == brute_force.remove_repeated_spans(
        texts, min_words
    )


@PARAMETRIZE_SEARCH
def test_removes_maximal_spans_and_preserves_surrounding_whitespace(table, search):
    docs = table(
        "documents",
        [(1, "Intro:\n a b c d e\n\tend"), (2, "a b c d e f"), (3, "a b x")],
    )
    first, second, third = sorted(
        remove_repeats(docs, search.find_repeats(docs, 3)).collect()
    )
    assert (first.spans, first.text) == ([(1, 6)], "Intro:\n \n\tend")
    assert (second.spans, second.n_removed, third.spans, third.text) == (
        [(0, 5)],
        5,
        [],
        "a b x",
    )


def test_duplicate_documents_are_covered_by_non_overlapping_windows(table):
    docs = table("documents", [(doc_id, generate_text(0, 350)) for doc_id in range(3)])
    starts = [row.start for row in suffix_trees.find_repeats(docs, 35).collect()]
    assert sorted(starts) == sorted([*range(0, 350, 35)] * 3)


def test_assign_subtrees_extends_prefixes_to_bound_subtree_size(spark):
    uniform_path = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    prefixed_path = F.concat(F.lit(b"sixteen"), F.substring(uniform_path, 1, 25))
    path = F.array(uniform_path, prefixed_path, F.lit(bytes(32)))[
        (F.col("id") % 3).cast("int")
    ]
    leaf_columns = {"stretch": F.col("id"), "offset": F.lit(0), "path": path}
    suffixes = spark.range(3_000).withColumns(leaf_columns)
    with workspace(spark) as materialize:
        subtrees = suffix_trees.assign_subtrees(suffixes, 100, materialize)
        sizes = subtrees.groupBy("prefix", "part", "repeated").count().collect()
    depths = {(len(row.prefix), row.repeated) for row in sizes}
    assert depths == {(2, False), (8, False), (16, True)}
    assert (
        sum(row["count"] for row in sizes) == 3_000
        and max(row["count"] for row in sizes) < 140
    )
