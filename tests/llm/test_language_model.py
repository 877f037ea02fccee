"""Tests for the log-frequency Bloom filter and the language model built on it."""

import math
import zlib

import numpy as np
import pytest

from farelake.llm import bloom, language_model
from farelake.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.corpus import generate_text, read_rows


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: (str(row[0]), *row[1:]))


@pytest.mark.parametrize("query", ["language_model_scores"])
def test_counts_and_base_scores_are_exact(answer, corpus_dir):
    rows = [
        (doc_id, doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2, text)
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    counts = brute_force.count_ngrams(
        [text for _, held_out, text in rows if not held_out], 1
    )
    total, expected = counts.total(), []
    for doc_id, held_out, text in rows:
        token_counts = [counts[token,] for token in brute_force.tokens(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                base_score,
            )
        )
    for actual_row, expected_row in zip(
        sort_rows(answer.rows), sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5] == pytest.approx(
            expected_row[5], rel=1e-11
        )
        assert -math.inf < actual_row[6] <= 0


@pytest.mark.parametrize("query, corpus", [("language_model_scores", "sample")])
def test_model_beats_unigram_baseline_on_held_out_documents(answer):
    held_out_rows = [row for row in answer.rows if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    levels = bloom.quantise(rng.zipf(1.7, len(keys)), 2.0)
    bit_array = bloom.build_shard(keys, levels, 12)
    bloom_filter = bloom.LogFrequencyFilter(bit_array, np.array([0, len(bit_array)]))
    assert (bloom_filter.levels(keys) >= levels).all()
    assert np.mean(bloom_filter.levels(keys) > levels) < 0.02
    assert np.mean(bloom_filter.levels(absent_keys) > 0) < 0.02
    assert (
        bloom_filter.levels(bloom.to_short_keys(keys).astype(np.uint64))
        == bloom_filter.levels(keys)
    ).all()
    assert bloom.quantise(np.array([0, 1, 2, 3, 4, 2**40]), 2.0).tolist() == [
        0,
        1,
        2,
        2,
        3,
        41,
    ]


def test_oversized_filter_matches_scores_from_exact_quantised_counts(table):
    texts = [generate_text(seed, seed, vocabulary=6) for seed in range(40)] + [
        "W1 unseen w2"
    ]
    docs_df = table("documents", list(enumerate(texts)))
    config = language_model.LanguageModelConfig(
        order=3, bits_per_entry=2_000, prior_strength=3.0
    )
    scores_df = language_model.score(
        docs_df, language_model.train(docs_df.where("doc_id < 30"), config)
    )
    counts = brute_force.count_ngrams(texts[:30], 3)
    unigram_counts = brute_force.count_ngrams(texts[:30], 1)

    def get_quantised_count(ngram: list[str]) -> float:
        lower_bound = counts[tuple(ngram)] and 2 ** int(math.log2(counts[tuple(ngram)]))
        return math.sqrt(lower_bound * (2 * lower_bound - 1))

    def compute_probability(ngram: list[str]) -> float:
        if len(ngram) == 1:
            return (get_quantised_count(ngram) + 1) / (
                unigram_counts.total() + len(unigram_counts) + 1
            )
        return (get_quantised_count(ngram) + 3 * compute_probability(ngram[1:])) / (
            get_quantised_count(ngram[:-1]) + 3
        )

    for row in scores_df.collect():
        tokens = [" end", *brute_force.tokens(texts[row.doc_id])]
        ngrams = (tokens[max(i - 2, 0) : i + 1] for i in range(1, len(tokens)))
        assert row.score == pytest.approx(
            sum(math.log10(compute_probability(ngram)) for ngram in ngrams)
        )


@pytest.mark.parametrize("per_replica", [1, 1_000])
def test_shuffle_scoring_matches_broadcast_scoring(
    spark, corpus_dirs, monkeypatch, per_replica
):
    monkeypatch.setattr(language_model, "_BUNDLES_PER_REPLICA", per_replica)
    docs_df = read_table(spark, corpus_dirs["awkward"], "documents").repartition(3)
    model = language_model.train(docs_df.where("doc_id < 30"), shard_bytes=10_000)
    assert model.n_shards > 5
    broadcast_rows = sort_rows(language_model.score(docs_df, model).collect())
    shuffle_rows = sort_rows(
        language_model.score(docs_df, model, max_broadcast_bytes=2_000).collect()
    )
    for actual, expected in zip(shuffle_rows, broadcast_rows, strict=True):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=1e-11
        )
