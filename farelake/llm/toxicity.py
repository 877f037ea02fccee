"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The model is trained on a bounded sample of labelled texts, split into folds. A lexicon of words
and stems is learned from the sample, so the model works for any language that the labels cover.
Each example's features use an out-of-fold lexicon; otherwise target leakage would make the trees
rely too heavily on the lexicon for new text. One fold is held out from the trees for calibration.

Scoring is a single pass over the corpus without a shuffle, and depends only on the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import Batches, split_batches, to_list_array
from farelake.llm.tables import (
    KEY_COLUMNS,
    Materializer,
    bounded_sample,
    hash_bucket,
    keyed_rows,
    keyed_texts,
    store,
    workspace,
)
from farelake.llm.toxicity_features import (
    FEATURES,
    LEXICON_SCHEMA,
    LIKELY_EVIDENCE,
    count_terms,
    dense_features,
)

_N_FOLDS = 5
_CALIBRATION_FOLD = 0
_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_N_FOLDS)
]
_DIAGONAL_POINTS = 21
_MAX_TERMS = 100_000
_MIN_TOXIC_SHARE = 0.6
_COUNT_BATCH_BYTES = 1 << 22
# Subsample half of the features at each split so that no single threshold dominates.
_GBT_PARAMS = {
    "stepSize": 0.4,
    "featureSubsetStrategy": "0.5",
    "minInstancesPerNode": 5,
    "maxBins": 128,
    "seed": 0,
}


@dataclass(frozen=True)
class ToxicityModel:
    """The learned lexicon, plus the trees and calibration model if the labels had both classes."""

    lexicon: pa.Table
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _valid_texts(docs: DataFrame) -> DataFrame:
    return keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, materialize: Materializer
) -> DataFrame:
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("label")
    )
    sampled_labels = bounded_sample(
        typed_labels.where(F.col("label").isin(0, 1)), max_examples, "doc_id"
    )
    labelled = _valid_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    # Deduplicate texts to prevent leakage across folds.
    examples = labelled.groupBy("text").agg(F.max("label").alias("label"))
    examples = examples.withColumn("fold", hash_bucket(_N_FOLDS, "text"))
    return materialize(
        examples.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    )


def _count_partition_terms(batches: Batches) -> Batches:
    for batch in split_batches(batches, budget=_COUNT_BATCH_BYTES):
        classes = batch["label"].to_numpy() * _N_FOLDS + batch["fold"].to_numpy()
        for terms, counts in count_terms(batch["text"], classes, len(_COUNT_COLUMNS)):
            yield pa.record_batch([terms, *counts], ["term", *_COUNT_COLUMNS])
        totals_key = pa.array([None], pa.string())
        yield pa.record_batch(
            [totals_key, *counts.sum(axis=1, keepdims=True)], ["term", *_COUNT_COLUMNS]
        )


def _build_lexicon(
    terms: pa.Array, n_clean: np.ndarray, n_toxic: np.ndarray
) -> pa.Table:
    """Select terms with a high, significant toxic rate. Index 0 holds the totals for all words."""
    rates = (n_toxic + 0.01) / (n_clean + n_toxic + 0.02)
    evidence = n_toxic * np.log(rates / rates[0]) + n_clean * np.log(
        (1 - rates) / (1 - rates[0])
    )
    is_predictive = (evidence >= LIKELY_EVIDENCE) & (
        rates > max(_MIN_TOXIC_SHARE, rates[0])
    )
    return pa.table([terms, evidence], schema=LEXICON_SCHEMA).filter(is_predictive)


def _learn_lexicons(examples: DataFrame) -> list[pa.Table]:
    """Return an out-of-fold lexicon for each fold, followed by the lexicon from all folds."""
    schema = ", ".join(["term string", *(f"{name} long" for name in _COUNT_COLUMNS)])
    counts = examples.mapInArrow(_count_partition_terms, schema).groupBy("term")
    counts = counts.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    n_clean = sum(map(F.col, _COUNT_COLUMNS[:_N_FOLDS]))
    n_toxic = sum(map(F.col, _COUNT_COLUMNS[_N_FOLDS:]))
    candidates = counts.where(
        F.isnull("term") | (n_toxic >= F.greatest(n_clean / 2, F.lit(3)))
    )
    top_terms = (
        candidates.orderBy(F.isnotnull("term"), n_clean - n_toxic, "term")
        .limit(_MAX_TERMS)
        .toArrow()
    )
    fold_counts = np.array(
        [top_terms[name].to_numpy() for name in _COUNT_COLUMNS]
    ).reshape(2, _N_FOLDS, -1)
    totals = fold_counts.sum(axis=1)
    lexicon_counts = [
        *(totals - fold_counts[:, fold] for fold in range(_N_FOLDS)),
        totals,
    ]
    return [
        _build_lexicon(top_terms["term"], *class_counts)
        for class_counts in lexicon_counts
    ]


def _with_features(texts: DataFrame, lexicons: list[pa.Table]) -> DataFrame:
    """Replace `text` with `values` and `features`, computed using the lexicon at index `fold`."""
    broadcast_lexicons = texts.sparkSession.sparkContext.broadcast(lexicons)

    def extract_features(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                fold_batch = batch.filter(folds == fold)
                values = dense_features(
                    fold_batch["text"], broadcast_lexicons.value[fold]
                )
                offsets = len(FEATURES) * np.arange(len(fold_batch) + 1)
                yield fold_batch.drop_columns("text").append_column(
                    "values", to_list_array(offsets, values.ravel())
                )

    features_df = texts.mapInArrow(
        extract_features, f"{texts.drop('text').schema.toDDL()}, values array<double>"
    )
    return features_df.withColumn("features", array_to_vector("values"))


def _with_raw_scores(
    features_df: DataFrame, trees: GBTClassificationModel
) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw", vector_to_array("probability")[1]
    )


def _calibrate(holdout_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression from the trees' `raw` scores to the observed toxic rate."""
    spark = holdout_df.sparkSession
    # Pseudo-observations on the diagonal regularise the curve where examples are sparse or absent.
    probability = F.col("id") / (_DIAGONAL_POINTS - 1)
    diagonal = spark.range(_DIAGONAL_POINTS, numPartitions=1).select(
        probability, probability
    )
    # Most clean texts reach the same leaves, so aggregate equal scores before they are sorted.
    by_score = holdout_df.select("raw", "label").union(diagonal).groupBy("raw")
    points = by_score.agg(F.avg("label").alias("label"), F.count("*").alias("weight"))
    calibrator = IsotonicRegression(
        featuresCol="raw", weightCol="weight", predictionCol="score"
    )
    return calibrator.fit(points.coalesce(spark.sparkContext.defaultParallelism))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 16,
    max_depth: int = 2,
) -> ToxicityModel:
    """Train on the `docs` matching up to `max_examples` `labels` (`doc_id`, `toxic` as 0 or 1).

    Null labels and ids are ignored. Identical texts are deduplicated, and labelled toxic if their
    labels conflict. If either class is missing, the model falls back to scoring by seed words only.
    """
    spark = docs.sparkSession
    with workspace(spark) as materialize:
        examples = _build_training_examples(docs, labels, max_examples, materialize)
        is_train = F.col("fold") != _CALIBRATION_FOLD
        if tuple(
            examples.where(is_train).agg(F.min("label"), F.max("label")).first()
        ) != (0, 1):
            return ToxicityModel(LEXICON_SCHEMA.empty_table())
        *out_of_fold_lexicons, lexicon = _learn_lexicons(examples)
        features_df = materialize(_with_features(examples, out_of_fold_lexicons))
        classifier = GBTClassifier(maxIter=n_trees, maxDepth=max_depth, **_GBT_PARAMS)
        trees = classifier.fit(features_df.where(is_train))
        holdout_df = _with_raw_scores(features_df.where(~is_train), trees)
        return ToxicityModel(lexicon, trees, _calibrate(holdout_df))


def _score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    features_df = _with_features(
        _valid_texts(docs).withColumn("fold", F.lit(0)), [model.lexicon]
    )
    if model.trees is None:
        seeds_per_hundred_words = 100 * F.col("values")[FEATURES.index("seed_density")]
        return features_df.withColumn("score", 1 - F.pow(0.5, seeds_per_hundred_words))
    return model.calibration.transform(_with_raw_scores(features_df, model.trees))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its text as a whole is toxic.

    Null text is scored as empty text, whose features are all zero. Identical texts get identical
    scores, duplicate rows are preserved, and an empty table produces an empty result.
    """
    return _score_documents(docs, model).select("doc_id", "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` whose `score` is strictly below `threshold`."""
    toxic_df = _score_documents(docs, model).where(F.col("score") >= threshold)
    return (
        keyed_rows(docs)
        .join(store(toxic_df.select(*KEY_COLUMNS)), KEY_COLUMNS, "left_anti")
        .select("row.*")
    )
