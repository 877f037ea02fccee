"""Pipeline from raw documents to packed training sequences, built on `farelake.llm` operators.

Each stage consumes the full output of the previous one, and its result is materialized to shared
storage and read back. All stages except the last preserve the input schema. Null, empty, long and
duplicate rows are handled as documented by each operator, and empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from farelake.llm import decontamination, mixing, packing, simhash, toxicity
from farelake.llm.tables import read_table, store
from farelake.sources.scratch import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one document per SimHash group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps an item in the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented languages to target weights without reintroducing duplicates."""
    mixture = mixing.mix_to_weights(docs, read_table(spark, sf_dir, "labels"), "lang")
    return mixing.resample(docs, mixture)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as packed token IDs and return the stored sequences."""
    path = scratch_path(spark, "sequences")
    packing.write_packed(docs, path, packing.Vocabulary.load())
    return packing.read_packed(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("mixing", mix_languages),
    ("token_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, packing_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir))
    return packing_stage(spark, docs, sf_dir)
