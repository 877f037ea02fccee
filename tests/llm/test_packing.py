"""Tests for best-fit sequence packing and the lossless round trip between texts and shards."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import packing
from tests.faults import inject_task_failures
from tests.llm.corpus import generate_text, read_rows


@settings(deadline=None)
@given(st.integers(1, 40), st.data())
def test_segment_tree_finds_the_best_fit(capacity, data):
    sizes = data.draw(st.lists(st.integers(1, capacity)))
    bin_ids = packing.best_fit_decreasing(sizes, capacity)
    free_space = {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        best_fit_space = min(
            (space for space in free_space.values() if space >= sizes[i]),
            default=capacity,
        )
        assert free_space.get(bin_ids[i], capacity) == best_fit_space
        free_space[bin_ids[i]] = best_fit_space - sizes[i]


@pytest.mark.parametrize("query", ["packed_sequences"])
def test_sequences_contain_every_token_exactly_once(answer, corpus, corpus_dir):
    encoding = packing.Vocabulary.load().encoding()
    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in answer.rows:
        segments, n_padding = list(pairwise(row.cu_seqlens)), 2048 - row.n_tokens
        assert (row.cu_seqlens[0], row.cu_seqlens[-1]) == (0, row.n_tokens)
        assert row.input_ids[row.n_tokens :] == [encoding.eot_token] * n_padding
        expected_positions = [
            position for start, end in segments for position in range(end - start)
        ]
        assert row.position_ids == expected_positions + [0] * n_padding
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, segments, strict=True
        ):
            actual[doc_id, offset].append(row.input_ids[start:end])
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        tokens = [*encoding.encode_ordinary(text or ""), encoding.eot_token]
        for offset in range(0, len(tokens), 2048):
            expected[doc_id, offset].append(tokens[offset : offset + 2048])
    assert actual.keys() == expected.keys()
    assert all(sorted(actual[key]) == sorted(expected[key]) for key in expected)
    if corpus == "sample":
        assert sum(row.n_tokens for row in answer.rows) > 0.99 * 2048 * len(answer.rows)


def test_shards_round_trip_despite_task_failures(spark, table, tmp_path):
    texts = {i: generate_text(i, 3 * i) + " ü😀" for i in range(40)}
    docs_df = inject_task_failures(table("documents", list(texts.items())))
    vocabulary = packing.Vocabulary.load()
    output_dir = tmp_path / "packed ids"
    manifest = packing.write_packed(
        docs_df, str(output_dir), vocabulary, 32, shard_tokens=500
    ).collect()
    assert len(manifest) > 6 and sum(row.n_documents for row in manifest) == len(texts)
    for row in manifest:
        matrix = np.load(output_dir / f"{row.shard}.ids.npy", mmap_mode="r")
        assert (matrix.shape, matrix.dtype) == ((row.n_sequences, 32), np.uint16)

    tokens_by_doc = defaultdict(list)
    segments = (
        (doc_id, offset, row.input_ids[start:end])
        for row in packing.read_packed(spark, str(output_dir)).collect()
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, pairwise(row.cu_seqlens)
        )
    )
    for doc_id, _, ids in sorted(segments):
        tokens_by_doc[doc_id] += ids
    encoding = vocabulary.encoding()
    assert {
        doc_id: encoding.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == texts
    with pytest.raises(FileExistsError):
        packing.write_packed(docs_df, str(output_dir), vocabulary)


def test_packs_very_long_runs_of_repeated_characters(table, tmp_path):
    docs_df = table("documents", [(1, " " * 1_200_000 + "x"), (2, "ab" * 300_000)])
    manifest = packing.write_packed(
        docs_df, str(tmp_path), packing.Vocabulary.load()
    ).collect()
    assert sum(row.n_tokens for row in manifest) == 1_200_000 + 300_000 + 2
