"""Queries that run each corpus operator on a directory of Parquet tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.logic import map_lookup
from farelake.llm import (
    decontamination,
    grid_join,
    language_model,
    mixing,
    packing,
    simhash,
    sparse_suffixes,
    suffix_trees,
    toxicity,
    warc,
)
from farelake.llm.repeats import remove_repeats
from farelake.llm.tables import read_table
from farelake.sources.scratch import scratch_path


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _removal_report(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    deduped = remove_repeats(docs, repeats, keep_layout=False)
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences and read the shards back."""
    path = scratch_path(spark, "sequences")
    packing.write_packed(
        read_table(spark, data_dir, "documents"), path, packing.Vocabulary.load()
    )
    return packing.read_packed(spark, path)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files and summarise the records the fault-tolerant reader recovers."""
    folder = scratch_path(spark, "crawl")
    warc.write_archives(read_table(spark, data_dir, "pages"), f"{folder}/archives")
    headers = F.col("headers")
    payload_length = F.when(headers["warc-type"] == "response", F.length("payload"))
    content_length = F.col("http_headers")["content-length"].cast("long")
    columns = {
        "page_id": headers[warc.PAGE_ID_HEADER.lower()].cast("long"),
        "payload_bytes": F.coalesce(payload_length, content_length),
        "payload_digest": F.substring_index(headers["warc-payload-digest"], ":", -1),
        "record_type": headers["warc-type"],
        "refers_to": headers[warc.REFERS_TO_HEADER.lower()].cast("long"),
    }
    entries = warc.scan_archives(spark, f"{folder}/archives").withColumns(columns)
    metadata = entries.drop("headers", "http_headers", "payload")
    return warc.quarantine_gaps(metadata, f"{folder}/gaps").select(*columns)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and near-duplicate group (Hamming distance <= 3)."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    overlap = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def suffix_tree_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove words covered by duplicate 35-word windows and return a per-document report."""
    docs = read_table(spark, data_dir, "documents")
    return _removal_report(docs, suffix_trees.find_repeats(docs, min_words=35))


def sparse_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words and return a per-document report."""
    docs = read_table(spark, data_dir, "documents")
    return _removal_report(docs, sparse_suffixes.find_repeats(docs, min_words=50))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five label folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5).eqNullSafe(0)
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors and sampling rate, upweighting rare languages.

    The last columns give the most likely language and its target and expected token counts.
    """
    docs = read_table(spark, data_dir, "documents")
    mixture = mixing.mix_to_weights(docs, read_table(spark, data_dir, "labels"), "lang")
    probs = F.map_values("posteriors")
    argmax = F.array_position(probs, F.array_max(probs)).cast("int")
    domain = F.try_element_at(F.map_keys("posteriors"), argmax)
    posteriors = F.to_json(
        F.transform_values("posteriors", lambda _, prob: F.round(prob, 6))
    )
    row_index = F.explode(F.sequence(F.lit(1), "n_rows"))
    sampled = mixing.sample_copy_counts(mixture).withColumn("row", row_index)
    return sampled.select(
        "doc_id",
        "n_tokens",
        posteriors.alias("posteriors"),
        "rate",
        "n_copies",
        domain.alias("domain"),
        map_lookup(domain, mixture.target_tokens, 0.0).alias("domain_target_tokens"),
        map_lookup(domain, mixture.expected_tokens, 0.0).alias(
            "domain_expected_tokens"
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one of seven folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(7).eqNullSafe(2)
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches (cosine similarity >= 0.95), its group and a `kept` flag."""
    groups = grid_join.find_near_duplicate_groups(
        read_table(spark, data_dir, "embeddings")
    )
    return groups.withColumn("kept", F.equal_null("vec_id", "component_id"))
