"""Tests for soft domain memberships and the sampling rates fitted to token targets."""

import json
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from farelake.llm import mixing
from tests.llm.corpus import read_rows


@pytest.mark.parametrize("query", ["language_mixture"])
def test_expected_tokens_match_temperature_scaled_targets(answer, corpus_dir):
    assert len(answer.rows) == len(read_rows(corpus_dir, "documents", "doc_id"))
    assert "Python" not in answer.plan and "Arrow" not in answer.plan
    available_tokens = Counter()
    sampled_tokens = Counter()
    for row in answer.rows:
        posteriors = json.loads(row.posteriors)
        assert sum(posteriors.values()) == pytest.approx(1, abs=1e-5)
        assert 0 <= row.rate <= 1 and row.n_copies in (0, 1)
        for domain, posterior in posteriors.items():
            available_tokens[domain] += posterior * row.n_tokens
            sampled_tokens[domain] += posterior * row.n_tokens * row.rate
    targets = mixing.max_token_targets(
        available_tokens, mixing.temperature_scaled_weights(available_tokens)
    )
    assert sampled_tokens == pytest.approx(targets, rel=1e-3)
    for domain, target, expected in {row[-3:] for row in answer.rows}:
        assert (target, expected) == pytest.approx(
            (targets[domain], sampled_tokens[domain]), rel=1e-4
        )


def test_scarcest_domain_limits_token_targets():
    tokens = {"news": 900.0, "code": 100.0, "spam": 50.0, "poetry": 0.0}
    targets = mixing.max_token_targets(tokens, {"news": 3, "code": 1}, top_rate=2)
    assert targets == {"news": 600, "code": 200, "spam": 0, "poetry": 0}
    with pytest.raises(ValueError, match="poetry"):
        mixing.max_token_targets(tokens, {"poetry": 1})


def test_negligible_domain_does_not_shrink_temperature_scaled_mixture():
    tokens = {"news": 1e9, "code": 2e8, "typo": 3.0, "poetry": 0.0}
    targets = mixing.max_token_targets(
        tokens, mixing.temperature_scaled_weights(tokens), top_rate=1
    )
    assert targets == pytest.approx(
        {"news": 5e8, "code": 5e8 * 0.2**0.7, "typo": 3, "poetry": 0}
    )


def test_samples_each_document_once_without_domain_labels(table):
    docs_df = table("documents", [(1, "some words", None), (2, None, None)])
    mixture = mixing.mix_to_weights(docs_df, table("labels", [(1, 0)]), "lang")
    assert sorted(
        row.doc_id for row in mixing.resample(docs_df, mixture).collect()
    ) == [1, 2]


@pytest.mark.parametrize("query, corpus", [("language_mixture", "sample")])
def test_posteriors_predict_language_of_unlabelled_documents(answer, corpus_dir):
    languages = dict(read_rows(corpus_dir, "documents", "doc_id", "lang"))
    labels = dict(read_rows(corpus_dir, "labels", "doc_id", "toxic"))
    unlabelled_rows = [row for row in answer.rows if row.doc_id not in labels]
    n_correct = sum(
        json.loads(row.posteriors)[languages[row.doc_id]] > 0.5
        for row in unlabelled_rows
    )
    assert n_correct > 0.9 * len(unlabelled_rows)


@pytest.fixture(scope="module")
def blended(spark) -> tuple[DataFrame, mixing.Memberships]:
    """Return short two-domain documents and their memberships, with no posterior near 0 or 1."""
    training_data = pa.table(
        {"text": ["a a a b", "b b b a", "a"], "domain": ["news", "code", None]}
    )
    texts = ["a " * (1 + i % 4) + "b " * (1 + i % 3) for i in range(1_200)]
    docs_df = spark.createDataFrame(
        pa.table({"doc_id": [i % 600 for i in range(1_200)], "text": texts})
    )
    return docs_df, mixing.predict_memberships(
        docs_df, mixing.train_classifier(spark.createDataFrame(training_data))
    )


def test_fitted_rates_meet_targets_and_determine_copy_counts(blended):
    docs_df, memberships = blended
    assert sum(memberships.tokens.values()) == pytest.approx(1_200 * 4.5)
    targets = {"news": 2_400.0, "code": 3_000.0}
    mixture = mixing.fit_rates(memberships, targets)
    assert mixture.expected_tokens == pytest.approx(targets, rel=1e-3)
    rates = {row.doc_id: row for row in mixture.rates.collect()}
    assert 0 <= min(row.rate for row in rates.values()) < 0.001
    assert max(row.rate for row in rates.values()) > 2
    copy_counts = Counter(
        row.doc_id for row in mixing.resample(docs_df, mixture).collect()
    )
    assert all(
        abs(copy_counts[doc_id] / row.n_rows - row.rate) < 1
        for doc_id, row in rates.items()
    )
    sampled_tokens = sum(
        copy_counts[doc_id] * row.n_tokens * row.posteriors["code"]
        for doc_id, row in rates.items()
    )
    assert sampled_tokens == pytest.approx(targets["code"], rel=0.05)


def test_infeasible_targets_return_closest_mixture(blended):
    _, memberships = blended
    mixture = mixing.fit_rates(memberships, {"news": 1e6, "code": 1e6}, max_rate=2.0)
    assert mixture.expected_tokens == pytest.approx(
        {domain: 2 * n_tokens for domain, n_tokens in memberships.tokens.items()}
    )
    with pytest.raises(ValueError, match="targets must be for"):
        mixing.fit_rates(memberships, {"poetry": 1.0})
