"""Resample documents to target domain weights using probabilistic domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains. A
document sampled at `rate` contributes `rate * n_tokens * posterior` expected tokens to each domain.
Projected gradient descent fits bounded sampling rates so that these totals match the targets.

Only built-in DataFrame operations are used, so no Python runs on the executors. The domain is never
a shuffle key, so a dominant domain does not cause skew.
"""

import math
import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.tables import (
    KEY_COLUMNS,
    bounded_sample,
    keyed_rows,
    keyed_texts,
    store,
    task_count,
    uniform,
    workspace,
)

# Step size 1 guarantees descent. Larger steps, tried in the same pass, help when domains overlap.
_STEP_SIZES = (1, 2, 8, 32)
_PASSES_PER_TABLE = 10
_DOCUMENTS_PER_TASK = 2_000_000


def _split_words(text_column: str) -> Column:
    return F.regexp_extract_all(F.col(text_column).cast("string"), F.lit(r"\S+"), 0)


def _total(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms, F.lit(0.0))


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model. `weights` maps each `word` to a log likelihood `weight_<i>` per domain."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame


@dataclass(frozen=True)
class Memberships:
    """Deduplicated documents with `n_rows`, `n_tokens` and a posterior `share_<i>` per domain.

    `tokens` holds each domain's expected token count over the corpus, in `share_<i>` column order.
    """

    documents: DataFrame
    tokens: dict[str, float]


@dataclass(frozen=True)
class Mixture:
    """Each distinct document's `posteriors` and sampling `rate`, with per-domain token totals."""

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    n_passes: int


def train_classifier(
    labelled: DataFrame, max_examples: int = 5_000, vocabulary_size: int = 4_096
) -> DomainClassifier:
    """Train on at most `max_examples` rows (`text`, `domain`), using their most frequent words.

    Rows with a null domain are ignored. Ties in word frequency are broken alphabetically.
    """
    spark = labelled.sparkSession
    rows = labelled.select("text", F.col("domain").cast("string")).dropna(
        subset="domain"
    )
    with workspace(spark) as materialize:
        examples = bounded_sample(rows, max_examples, "text", "domain")
        examples = materialize(
            examples.repartition(spark.sparkContext.defaultParallelism)
        )
        domain_sizes = dict(sorted(examples.groupBy("domain").count().collect()))
        weight_cols = [f"weight_{i}" for i in range(len(domain_sizes))]
        count_exprs = (
            F.count_if(F.col("domain") == domain).alias(name)
            for domain, name in zip(domain_sizes, weight_cols)
        )
        words = examples.select("domain", F.explode(_split_words("text")).alias("word"))
        counts = words.groupBy("word").agg(F.count("*").alias("n"), *count_exprs)
        counts = materialize(counts.orderBy(F.desc("n"), "word").limit(vocabulary_size))
        n_words, *totals = counts.agg(F.count("*"), *map(F.sum, weight_cols)).first()
        log_likelihoods = (
            F.log((F.col(name) + 1) / ((total or 0) + n_words + 1)).alias(name)
            for name, total in zip(weight_cols, totals)
        )
        weights = store(counts.select("word", *log_likelihoods))
    log_priors = [
        math.log(size / sum(domain_sizes.values())) for size in domain_sizes.values()
    ]
    return DomainClassifier(list(domain_sizes), log_priors, weights)


def predict_memberships(docs: DataFrame, classifier: DomainClassifier) -> Memberships:
    """Predict domain posteriors from each document's full text, tokenised on whitespace.

    Words are not independent, so the log likelihood is divided by the square root of the known word
    count. This gives multi-domain texts a mixed posterior. Texts that are null, empty or have no
    known words get the priors. Rows with the same id (including null) and text are deduplicated
    into one document weighted by `n_rows`.
    """
    domain_indices = range(len(classifier.domains))
    words = keyed_texts(docs).select(
        *KEY_COLUMNS,
        "doc_id",
        F.posexplode_outer(_split_words("text")).alias("place", "word"),
    )
    # Safe to broadcast: the weights table has at most `vocabulary_size` rows.
    weights = F.broadcast(classifier.weights.withColumn("known", F.lit(1)))
    weighted_words = words.join(weights, "word", "left")
    n_rows = F.count_if(F.zeroifnull("place") == 0)
    damping = n_rows * F.sqrt(F.greatest(F.count("known") / n_rows, F.lit(1)))
    logits = [
        (F.zeroifnull(F.sum(f"weight_{i}")) / damping + log_prior).alias(f"logit_{i}")
        for i, log_prior in enumerate(classifier.log_priors)
    ]
    count_exprs = n_rows.alias("n_rows"), (F.count("word") / n_rows).cast("long").alias(
        "n_tokens"
    )
    scored = weighted_words.groupBy(*KEY_COLUMNS, "doc_id").agg(*count_exprs, *logits)

    max_logit = F.array_max(F.array(*(f"logit_{i}" for i in domain_indices)))
    odds = [F.exp(F.col(f"logit_{i}") - max_logit) for i in domain_indices]
    shares = [(odds[i] / F.col("all_odds")).alias(f"share_{i}") for i in domain_indices]
    documents = scored.withColumn("all_odds", _total(odds))
    documents = documents.select(*KEY_COLUMNS, "doc_id", "n_rows", "n_tokens", *shares)
    n_tasks = task_count(docs.sparkSession, docs.count(), _DOCUMENTS_PER_TASK)
    documents = store(documents.coalesce(n_tasks))
    (tokens,) = _expected_tokens(documents, len(domain_indices), [F.lit(1.0)])
    return Memberships(documents, dict(zip(classifier.domains, tokens)))


def _expected_tokens(
    documents: DataFrame, n_domains: int, rates: list[Column]
) -> list[list[float]]:
    """Compute expected tokens per domain for each candidate in `rates`, in a single pass."""
    names = [f"taken_{i}" for i in range(len(rates))]
    tokens = F.col("n_rows") * F.col("n_tokens")
    weighted_docs = documents.withColumns(
        {name: rate * tokens for name, rate in zip(names, rates)}
    )
    shares = [F.col(f"share_{i}") for i in range(n_domains)]
    sums = (
        [F.zeroifnull(F.sum(F.col(name) * share)) for share in shares] for name in names
    )
    return list(weighted_docs.agg(*map(F.array, sums)).first())


def temperature_scaled_weights(
    tokens: Mapping[str, float], exponent: float = 0.7, max_boost: float = 2.0
) -> dict[str, float]:
    """Return weights proportional to `tokens ** exponent`, which upweights small domains.

    The boost relative to the largest domain is capped at `max_boost`. Otherwise an outlier label
    with very few tokens would force every other domain to be downsampled to stay in proportion.
    """
    max_size = max(tokens.values(), default=0.0)
    return {
        domain: size and size * min((max_size / size) ** (1 - exponent), max_boost)
        for domain, size in tokens.items()
    }


def max_token_targets(
    tokens: Mapping[str, float], weights: Mapping[str, float], top_rate: float = 0.95
) -> dict[str, float]:
    """Return the largest token targets proportional to `weights`, with no rate above `top_rate`."""
    nonzero_weights = {domain: weight for domain, weight in weights.items() if weight}
    if missing_domains := [
        domain for domain in nonzero_weights if not tokens.get(domain)
    ]:
        raise ValueError(f"the corpus has no tokens of {missing_domains}")
    scale = top_rate * min(
        (tokens[domain] / nonzero_weights[domain] for domain in nonzero_weights),
        default=0,
    )
    return {domain: scale * nonzero_weights.get(domain, 0.0) for domain in tokens}


def fit_rates(
    memberships: Memberships,
    targets: Mapping[str, float],
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_passes: int = 100,
) -> Mixture:
    """Fit sampling rates in [0, `max_rate`] so each domain's expected tokens match its target.

    Starts from uniform rates and minimises the sum of squared errors, each divided by its domain's
    size. Stops when every error is within `tolerance` relative to that size or, if the targets are
    infeasible, at the closest mixture; check `expected_tokens` to tell which. Domains without a
    target default to 0. If there are no domains or tokens, there is nothing to optimise and each
    document is sampled once.
    """
    sizes = list(memberships.tokens.values())
    if (
        targets.keys() - memberships.tokens.keys()
        or min([*targets.values(), max_rate]) < 0
    ):
        raise ValueError(
            f"targets must be for {list(memberships.tokens)}, and nothing negative"
        )
    target_totals = [targets.get(domain, 0.0) for domain in memberships.tokens]

    def residuals(totals: list[float]) -> list[float]:
        return [
            size and (target - total) / size
            for target, total, size in zip(target_totals, totals, sizes)
        ]

    def loss(totals: list[float]) -> float:
        return sum(size * error**2 for size, error in zip(sizes, residuals(totals)))

    initial_rate = min(sum(target_totals) / sum(sizes) if sum(sizes) else 1.0, max_rate)
    documents = memberships.documents.withColumn("rate", F.lit(float(initial_rate)))
    totals, n_passes = [initial_rate * size for size in sizes], 0
    with workspace(documents.sparkSession) as materialize:
        while n_passes < max_passes and any(
            abs(error) > tolerance for error in residuals(totals)
        ):
            # Use the per-token gradient so that document length does not affect the rate.
            direction = _total(
                F.col(f"share_{i}") * error for i, error in enumerate(residuals(totals))
            )
            candidates = (F.col("rate") + step * direction for step in _STEP_SIZES)
            projected = [
                F.least(F.greatest(rate, F.lit(0.0)), F.lit(max_rate))
                for rate in candidates
            ]
            candidate_totals = _expected_tokens(documents, len(sizes), projected)
            rate, best_totals = min(
                zip(projected, candidate_totals), key=lambda pair: loss(pair[1])
            )
            if loss(best_totals) > (1 - tolerance) * loss(totals):
                break
            documents, totals, n_passes = (
                documents.withColumn("rate", rate),
                best_totals,
                n_passes + 1,
            )
            if n_passes % _PASSES_PER_TABLE == 0:
                documents = materialize(documents)
        domains = F.lit(list(memberships.tokens)).cast("array<string>")
        shares = F.array(*(f"share_{i}" for i in range(len(sizes)))).cast(
            "array<double>"
        )
        posteriors = F.map_from_arrays(domains, shares).alias("posteriors")
        rates = store(
            documents.select(
                *KEY_COLUMNS, "doc_id", "n_rows", "n_tokens", posteriors, "rate"
            )
        )
    by_domain = (
        dict(zip(memberships.tokens, counts)) for counts in (target_totals, totals)
    )
    return Mixture(rates, *by_domain, n_passes)


def mix_to_weights(
    docs: DataFrame,
    labels: DataFrame,
    domain_column: str,
    weights: Mapping[str, float] | None = None,
    max_examples: int = 5_000,
) -> Mixture:
    """Fit a mixture of `docs` to domain `weights` (default: temperature-scaled) without upsampling.

    `domain_column` is treated as ground truth only for documents listed in `labels`. The classifier
    is trained on at most `max_examples` of these, then classifies every document from its text.
    """
    labelled_ids = bounded_sample(labels.select("doc_id"), max_examples, "doc_id")
    labelled = docs.join(F.broadcast(labelled_ids), "doc_id", "left_semi")
    labelled = labelled.select("text", F.col(domain_column).alias("domain"))
    memberships = predict_memberships(docs, train_classifier(labelled, max_examples))
    targets = max_token_targets(
        memberships.tokens, weights or temperature_scaled_weights(memberships.tokens)
    )
    return fit_rates(memberships, targets, max_rate=1.0)


def sample_copy_counts(mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add `n_copies` to the mixture's rates by unbiased stochastic rounding of `rate`."""
    return mixture.rates.withColumn(
        "n_copies", F.floor(F.col("rate") + uniform(*KEY_COLUMNS, F.lit(seed)))
    )


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Emit each row of `docs` `n_copies` times, as drawn by `sample_copy_counts`."""
    copy_counts = (
        sample_copy_counts(mixture, seed)
        .where(F.col("n_copies") > 0)
        .select(*KEY_COLUMNS, "n_copies")
    )
    sampled = keyed_rows(docs).join(copy_counts, KEY_COLUMNS)
    return sampled.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_copies"))
    ).select("row.*")
