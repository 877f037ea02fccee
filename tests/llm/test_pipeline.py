"""Tests for the stages from documents to packed sequences, each checked against its own input."""

from collections import Counter

import corpus_pipeline
from farelake.llm.tables import read_table, store
from tests.llm import brute_force


def test_each_stage_transforms_edge_case_documents(spark, corpus_dirs):
    data_dir = corpus_dirs["awkward"]
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, decontaminated, mixed = (
        Counter(df.collect()) for df in stage_dfs[:-1]
    )

    assert raw - non_toxic == Counter(
        row for row in raw.elements() if "idiot" in (row.text or "")
    )

    rows = list(non_toxic.elements())
    adjacency = brute_force.build_hamming_adjacency(
        [brute_force.simhash(row.text) for row in rows], 3
    )
    group_ids = dict(zip(rows, brute_force.component_ids(range(len(rows)), adjacency)))
    canonical_ids = dict(
        zip(rows, brute_force.component_ids([row.doc_id for row in rows], adjacency))
    )
    assert sorted(group_ids[row] for row in deduplicated.elements()) == sorted(
        set(group_ids.values())
    )
    assert all(row.doc_id == canonical_ids[row] for row in deduplicated)

    assert {row.doc_id for row in deduplicated - decontaminated} == {
        3,
        4,
        7,
        11,
        14,
        16,
        None,
    }
    assert Counter() < mixed < decontaminated < deduplicated < non_toxic < raw

    packed_counts = Counter(
        doc_id for row in stage_dfs[-1].collect() for doc_id in row.doc_ids
    )
    assert packed_counts == Counter(row.doc_id for row in mixed.elements())


def test_empty_corpus_produces_no_sequences(spark, corpus_dirs):
    sequences_df = corpus_pipeline.run(spark, corpus_dirs["empty"])
    assert "input_ids" in sequences_df.columns and sequences_df.isEmpty()
