"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Each text is tokenised into ASCII-lowercased words followed by an end token. All n-grams in the
training texts are counted, without pruning. Tasks pre-aggregate counts and shuffle packed arrays,
so frequent n-grams do not cause skew. Each filter shard is built by a single task.

For scoring, the filter is broadcast if it fits within the size limit. Otherwise it stays
distributed and lookup requests are shuffled to its shards. Both strategies give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm import bloom
from farelake.llm.arrays import (
    Batches,
    combine_hashes,
    from_blobs,
    split_batches,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    to_blobs,
)
from farelake.llm.tables import (
    Materializer,
    hash_bucket,
    group_round_robin,
    keyed_texts,
    store,
    workspace,
)
from farelake.llm.words import LOWERCASE_TABLE, Words, as_bytes

Probe = Callable[[np.ndarray], np.ndarray]

_END_TOKEN_HASH = np.uint64(0xE7037ED1A0B428DB)
# The low bits of an n-gram's key hold its length.
_LENGTH_BITS = np.uint64(7)
_KEYS_PER_CHUNK = 3_000_000
_BUNDLES_PER_REPLICA = 500_000
_MAX_REPLICAS = 4
_BUNDLE_BYTES = 1 << 22
_PARTIAL_SCORE_SCHEMA = "doc_id long, n_tokens long, score double, n_known long, log_counts double, rare array<long>"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Settings for n-gram order, count quantisation base, filter density and smoothing.

    Twelve bits per entry give a false positive rate of about 1%. A context seen `prior_strength`
    times has the same weight as its lower-order estimate (Dirichlet smoothing).
    """

    order: int = 2
    base: float = 2.0
    bits_per_entry: int = 12
    prior_strength: float = 500.0

    def __post_init__(self) -> None:
        if not (1 <= self.order <= 7 and self.base >= 1.2 and self.prior_strength > 0):
            raise ValueError(
                "order must be 1 to 7, base at least 1.2 and the prior positive"
            )


@dataclass(frozen=True)
class BloomModel:
    """A stored table of filter shards, with total and distinct training token counts."""

    settings: LanguageModelConfig
    shards: DataFrame
    n_shards: int
    n_bytes: int
    n_tokens: int
    n_distinct: int

    def vocabulary(self) -> DataFrame:
        """Return the key (`token`) and exact `count` of each distinct training token."""
        return self.shards.select(F.inline(F.arrays_zip("tokens", "counts"))).toDF(
            "token", "count"
        )


def ngram_keys(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text token offsets and a matrix of n-gram keys.

    Row `n - 1` holds the key of the n-gram ending at each token. An extra first column holds an end
    token that marks the start of the first text, just as each text's end token does for the next.
    N-grams that extend back past this boundary have key 0.
    """
    words = Words.of(texts, LOWERCASE_TABLE)
    tokens = np.insert(words.hashes(), words.bounds, _END_TOKEN_HASH)
    max_lengths = np.concatenate(
        ([1], concat_ranges(np.full(len(texts), 2), words.counts + 1))
    )
    keys = np.empty((order, len(tokens)), np.uint64)
    hashes = tokens
    for length in range(1, order + 1):
        if length > 1:
            hashes = combine_hashes(np.roll(hashes, 1), tokens)
        keys[length - 1] = np.where(
            length <= max_lengths, hashes & ~_LENGTH_BITS | length, 0
        )
    return sizes_to_offsets(words.counts + 1), keys


def _concat_in_chunks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(map(len, buffer)) >= _KEYS_PER_CHUNK:
            chunk, buffer = np.concatenate(buffer), []
            yield chunk
    if buffer:
        yield np.concatenate(buffer)


def _count_partition(batches: Batches, order: int, n_shards: int) -> Batches:
    batch_keys = (
        ngram_keys(as_bytes(batch["text"]), order)[1][:, 1:]
        for batch in split_batches(batches)
    )
    for keys in _concat_in_chunks(keys[keys != 0] for keys in batch_keys):
        keys.sort()
        key_offsets = run_offsets(keys)
        keys, counts = keys[key_offsets[:-1]], np.diff(key_offsets).astype(np.uint32)
        shards = bloom.get_shard_ids(keys, n_shards)
        offsets = run_offsets(shards)
        columns = (
            shards[offsets[:-1]],
            to_blobs(offsets, keys),
            to_blobs(offsets, counts),
        )
        yield pa.record_batch(list(columns), ["shard", "keys", "counts"])


def _build_shard(batches: Batches, settings: LanguageModelConfig) -> pa.RecordBatch:
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate((keys, from_blobs(batch["keys"], np.uint64)[1]))
        counts = np.concatenate((counts, from_blobs(batch["counts"], np.uint32)[1]))
        order = np.argsort(keys)
        run_starts = run_offsets(keys[order])[:-1]
        keys = keys[order[run_starts]]
        counts = np.add.reduceat(counts[order], run_starts)
    words = bloom.build_shard(
        keys, bloom.quantise(counts, settings.base), settings.bits_per_entry
    )
    is_unigram = keys & _LENGTH_BITS == 1
    return pa.record_batch(
        {
            "shard": batch["shard"][:1],
            "words": [words.tobytes()],
            "tokens": [keys[is_unigram].view(np.int64)],
            "counts": [counts[is_unigram]],
            "n_bytes": [words.nbytes],
            "n_tokens": [counts[is_unigram].sum()],
            "n_distinct": [is_unigram.sum()],
        }
    )


def train(
    docs: DataFrame,
    settings: LanguageModelConfig = LanguageModelConfig(),
    shard_bytes: int = 1 << 24,
) -> BloomModel:
    """Build a filter of all n-gram counts in `docs`, with `order` shards per `shard_bytes` of text.

    A null or empty text contributes only an end token, and duplicate rows are each counted. Empty
    input produces an empty model that assigns probability 1 to every token.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = n_bytes * settings.order // shard_bytes + 1

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _build_shard(batches, settings)

    count_ngrams = partial(_count_partition, order=settings.order, n_shards=n_shards)
    counts = texts.mapInArrow(count_ngrams, "shard long, keys binary, counts binary")
    shards = group_round_robin(counts, "shard", n_shards).applyInArrow(
        build_shard,
        "shard int, words binary, tokens array<long>, counts array<long>, "
        "n_bytes long, n_tokens long, n_distinct long",
    )
    shards = store(shards)
    totals = shards.agg(
        F.sum("n_bytes"), F.sum("n_tokens"), F.sum("n_distinct")
    ).first()
    return BloomModel(settings, shards, n_shards, *(total or 0 for total in totals))


class _Scorer:
    """Scores batches using the model's totals and the exact counts of its frequent tokens."""

    def __init__(
        self,
        settings: LanguageModelConfig,
        denominator: int,
        frequent_tokens: Broadcast,
    ) -> None:
        tokens, counts = frequent_tokens.value
        self._settings = settings
        self._denominator = denominator
        self._frequent = pd.Index(tokens)
        self._log_counts = np.log10(np.append(counts, 0) + 1)

    def _probabilities(self, keys: np.ndarray, probe: Probe) -> np.ndarray:
        codes, unique_keys = pd.factorize(keys.ravel())
        approx_counts = bloom.representative_counts(self._settings.base)[
            probe(unique_keys)
        ]
        counts = np.where(unique_keys == 0, 0, approx_counts)[codes].reshape(keys.shape)
        probabilities = (counts[0, 1:] + 1) / self._denominator
        prior = self._settings.prior_strength
        for (lower_order, higher_order), ngrams in zip(pairwise(counts), keys[1:]):
            context = np.where(ngrams[1:] == 0, 0, lower_order[:-1])
            # An n-gram's count cannot exceed its sub-grams', so capping cuts many false positives.
            higher_order[1:] = np.minimum(
                higher_order[1:], np.minimum(context, lower_order[1:])
            )
            probabilities = (higher_order[1:] + prior * probabilities) / (
                context + prior
            )
        return probabilities

    def __call__(
        self, doc_ids: pa.Array, texts: pa.Array, probe: Probe
    ) -> pa.RecordBatch:
        offsets, keys = ngram_keys(as_bytes(texts), self._settings.order)
        tokens = keys[0, 1:].view(np.int64)
        doc_starts = offsets[:-1]
        frequent_indices = self._frequent.get_indexer(tokens)
        rare_positions = np.flatnonzero(frequent_indices < 0)
        rare_offsets = np.searchsorted(rare_positions, offsets)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": np.diff(offsets),
                "score": np.add.reduceat(
                    np.log10(self._probabilities(keys, probe)), doc_starts
                ),
                "n_known": np.diff(offsets - rare_offsets),
                "log_counts": np.add.reduceat(
                    self._log_counts[frequent_indices], doc_starts
                ),
                "rare": to_list_array(rare_offsets, tokens[rare_positions]),
            }
        )


def _score_by_broadcast(
    texts: DataFrame, model: BloomModel, make_scorer: Callable[[], _Scorer]
) -> DataFrame:
    sizes = np.ones(model.n_shards, np.int64)
    for shard, n_bytes in model.shards.select("shard", "n_bytes").collect():
        sizes[shard] = n_bytes // 8
    offsets = sizes_to_offsets(sizes)
    words = np.zeros(sizes.sum(), np.uint64)
    for shard, blob in model.shards.select("shard", "words").toLocalIterator():
        words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(blob, np.uint64)
    broadcast_filter = texts.sparkSession.sparkContext.broadcast((words, offsets))

    def score_partition(batches: Batches) -> Batches:
        score_batch = make_scorer()
        probe = bloom.LogFrequencyFilter(*broadcast_filter.value).levels
        return (
            score_batch(rows["doc_id"], rows["text"], probe)
            for rows in split_batches(batches)
        )

    return texts.mapInArrow(score_partition, _PARTIAL_SCORE_SCHEMA)


def _bundle(batches: Batches) -> Batches:
    """Pack documents into compressed rows so that shared n-grams are looked up once per bundle."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in split_batches(batches, budget=_BUNDLE_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"documents": [sink.getvalue().to_pybytes()]})


def _unbundle(documents: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(documents.as_buffer()).read_next_batch()


def _build_lookup_requests(batches: Batches, order: int, n_shards: int) -> Batches:
    for batch in batches:
        for bundle, documents in zip(batch["bundle"], batch["documents"]):
            texts = as_bytes(_unbundle(documents)["text"])
            keys = np.sort(pd.unique(ngram_keys(texts, order)[1].ravel()))
            shards = bloom.get_shard_ids(keys, n_shards)
            offsets = run_offsets(shards)
            key_blobs = to_blobs(offsets, bloom.to_short_keys(keys))
            columns = (
                shards[offsets[:-1]],
                pa.repeat(bundle, len(offsets) - 1),
                key_blobs,
            )
            yield pa.record_batch(list(columns), ["shard", "bundle", "keys"])


def _probe_shards(batches: Batches) -> Batches:
    """Look up each request's `keys`. A shard's `words` row, if any, must precede its requests."""
    shard = words = None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, end in pairwise(run_offsets(shards)):
            if shards[start] != shard:
                shard = shards[start]
                words = np.frombuffer(
                    batch["words"][start].as_py() or bytes(8), np.uint64
                )
            requests = batch[start:end].select(["bundle", "shard", "keys"]).drop_null()
            if len(requests):
                offsets, keys = from_blobs(requests["keys"], np.uint32)
                shard_filter = bloom.LogFrequencyFilter(
                    words, np.array([0, len(words)])
                )
                levels = shard_filter.levels(keys.astype(np.uint64))
                yield requests.drop_columns("keys").append_column(
                    "levels", to_blobs(offsets, levels)
                )


def _align_levels_to_keys(levels: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Reorder `levels` to match a bundle's distinct `keys`.

    Lookup responses omit the keys and list the levels in sorted key order.
    """
    result = np.empty_like(levels)
    result[np.argsort(keys)] = levels
    return result


def _score_by_shuffle(
    texts: DataFrame,
    model: BloomModel,
    make_scorer: Callable[[], _Scorer],
    materialize: Materializer,
) -> DataFrame:
    bundles = texts.mapInArrow(_bundle, "documents binary")
    bundles = materialize(bundles.withColumn("bundle", F.monotonically_increasing_id()))
    build_requests = partial(
        _build_lookup_requests, order=model.settings.order, n_shards=model.n_shards
    )
    requests = bundles.mapInArrow(
        build_requests, "shard long, bundle long, keys binary"
    )
    # Every bundle looks up the most frequent words, so replicate shards to spread these hot keys
    # over more tasks when there are many bundles.
    n_replicas = min(bundles.count() // _BUNDLES_PER_REPLICA + 1, _MAX_REPLICAS)
    requests = requests.withColumn("replica", hash_bucket(n_replicas, "bundle"))
    replica = F.explode(F.lit(list(range(n_replicas)))).alias("replica")
    combined = model.shards.select("shard", "words", replica).unionByName(
        requests, True
    )
    combined = combined.repartition("shard", "replica").sortWithinPartitions(
        "shard", F.isnull("words")
    )
    responses = combined.mapInArrow(
        _probe_shards, "bundle long, shard long, levels binary"
    )
    by_bundle = responses.repartition("bundle").groupBy("bundle")
    sorted_levels = F.sort_array(F.collect_list(F.struct("shard", "levels")))["levels"]
    by_bundle = by_bundle.agg(sorted_levels.alias("answers"))

    def score_partition(batches: Batches) -> Batches:
        score_batch = make_scorer()
        for batch in batches:
            for documents, level_blobs in zip(batch["documents"], batch["answers"]):
                probe = partial(
                    _align_levels_to_keys, from_blobs(level_blobs.values, np.uint8)[1]
                )
                yield score_batch(*_unbundle(documents).columns, probe)

    return bundles.join(by_bundle, "bundle").mapInArrow(
        score_partition, _PARTIAL_SCORE_SCHEMA
    )


def score(
    docs: DataFrame, model: BloomModel, max_broadcast_bytes: int = 1 << 27
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `score` (the text's log10 probability) for each row.

    Two more columns give a baseline independent of the filter: `n_known` counts the tokens seen in
    training, and `base_score` is the log10 probability under exact unigram counts with add-one
    smoothing. The filter and the frequent token counts are each broadcast only up to
    `max_broadcast_bytes`; anything else is joined.

    A null or empty text is scored as a single end token, and long texts are not truncated.
    Duplicate rows are preserved with their ids unchanged. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs).select("doc_id", "text")
    denominator = model.n_tokens + model.n_distinct + 1
    # Bound the broadcast: fewer than k tokens can each exceed 1/k of the corpus, at 16 bytes each.
    is_frequent = F.col("count") * (max_broadcast_bytes / 16) > model.n_tokens
    frequent_tokens = model.vocabulary().where(is_frequent).toArrow()
    frequent_tokens = spark.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_tokens.columns]
    )
    make_scorer = partial(_Scorer, model.settings, denominator, frequent_tokens)
    with workspace(spark) as materialize:
        if model.n_bytes <= max_broadcast_bytes:
            scores = _score_by_broadcast(texts, model, make_scorer)
        else:
            scores = _score_by_shuffle(texts, model, make_scorer, materialize)
        scores = store(scores.withColumn("row", F.monotonically_increasing_id()))

    rare_tokens = scores.select("row", F.explode("rare").alias("token"))
    rare_stats = rare_tokens.join(
        model.vocabulary().where(~is_frequent), "token"
    ).groupBy("row")
    rare_stats = rare_stats.agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
    )
    log_counts = F.col("log_counts") + F.zeroifnull("log_rare")
    return scores.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
        (log_counts - F.col("n_tokens") * math.log10(denominator)).alias("base_score"),
        "score",
    )
