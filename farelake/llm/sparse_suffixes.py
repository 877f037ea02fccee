"""Find duplicate passages using a sparse suffix array over the corpus's minimiser positions.

Every window contains a minimiser, and identical windows have it at the same offset (see `repeats`).
Only suffixes that start at a minimiser, about one in sixteen, therefore need indexing (Grabowski
and Raniszewski, "Sampling the suffix array with minimizers", 2015). Suffixes are bucketed by their
leading n-gram, and context is extracted only for n-grams that occur more than once. Each bucket is
sorted forwards and backwards. Comparing adjacent suffixes in both orders determines how far a match
extends to the right and to the left.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import (
    BATCH_BYTES,
    Batches,
    is_duplicated,
    split_batches,
    chunk_slices,
)
from farelake.llm.repeats import (
    SPAN_SCHEMA,
    Minimisers,
    word_locations,
    with_unique_minimisers,
)
from farelake.llm.tables import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    Materializer,
    hash_bucket,
    store,
    task_count,
    workspace,
)
from farelake.llm.words import Words, as_bytes, window_hashes
from farelake.operators.joins import broadcast_if_small


def _sample_suffixes(batches: Batches, min_words: int) -> Batches:
    """Emit each shared minimiser's window text (`context`) and its word offset in it (`lead`)."""
    for batch in split_batches(batches):
        words = Words.of(as_bytes(batch["text"]))
        shared = Minimisers.of(words, words.hashes(), min_words).shared(
            words, batch["lone"]
        )
        last_word = shared.first + shared.n_windows + min_words - 2
        starts = words.starts[shared.first]
        ends = words.ends[last_word]
        lead = (shared.places - shared.first).astype(np.int32)
        columns = {
            **word_locations(batch, words, shared.first),
            "gram": shared.grams,
            "lead": lead,
        }
        # Chunk the output: in periodic text every word is a minimiser, so the contexts are much
        # larger than the input.
        for chunk in chunk_slices(ends - starts, 4 * BATCH_BYTES):
            byte_spans = map(slice, starts[chunk].tolist(), ends[chunk].tolist())
            contexts = pa.array([words.data[span] for span in byte_spans], pa.binary())
            yield pa.record_batch(columns)[chunk].append_column("context", contexts)


class _SortedSuffixes:
    """Suffix ranks and word-level longest common prefix (LCP) array for one scan direction."""

    def __init__(
        self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
    ):
        depths = np.arange(lengths.max() + 1)
        rows = hashes.take(starts[:, None] + step * depths, mode="clip")
        rows[depths >= lengths[:, None]] = 0
        order = np.argsort(rows.view(f"V{rows[0].nbytes}").ravel())
        rows = rows[order]
        mismatches = (rows[1:] != rows[:-1]) | (depths >= lengths[order[1:], None])
        self._ranks = np.argsort(order)
        self._shared = np.pad(mismatches.argmax(axis=1), (1, 0))

    def intervals(self, n_words: int) -> np.ndarray:
        """Return an interval id per suffix; suffixes with the same first `n_words` share an id."""
        return np.cumsum(self._shared < n_words)[self._ranks]


def _extend_matches(suffixes: pa.Table, min_words: int) -> pa.Table:
    """Return the span around each suffix start that is covered by matches of at least `min_words`."""
    words = Words.of(as_bytes(suffixes["context"]))
    lead = suffixes["lead"].to_numpy()
    hashes = words.hashes()
    starts = words.bounds[:-1] + lead
    forward = _SortedSuffixes(hashes, starts, words.counts - lead, 1)
    backward = _SortedSuffixes(hashes, starts - 1, lead, -1)
    left, right = np.zeros((2, len(lead)), np.int32)
    # The longest left and right matches may come from different suffixes, so try every split.
    for n_left in range(lead.max() + 1):
        match_keys = forward.intervals(min_words - n_left) << 32 | backward.intervals(
            n_left
        )
        matched = is_duplicated(match_keys)
        left[matched] = n_left
        right[matched & (right == 0)] = min_words - n_left
    positions = suffixes["start"].to_numpy() + lead
    spans = {
        **{name: suffixes[name] for name in KEY_COLUMNS},
        "start": positions - left,
        "end": positions + right,
    }
    return pa.table(spans).filter(right > 0)


def _extract_windows(batches: Batches, min_words: int) -> Batches:
    for batch in split_batches(batches, "context"):
        words = Words.of(as_bytes(batch["context"]))
        positions = words.window_starts(min_words)
        rows = words.text_of(positions)
        windows = word_locations(batch, words, positions)
        windows["start"] += batch["start"].to_numpy()[rows]
        hashes = window_hashes(words.hashes(), min_words)[positions].view(np.int64)
        yield pa.record_batch(
            {**windows, "gram": batch["gram"].take(rows), "content": hashes}
        )


def _repeats_by_counting(
    suffixes: DataFrame, min_words: int, materialize: Materializer
) -> DataFrame:
    """Find duplicate spans by counting window hashes, for buckets too large to sort in one task."""
    windows = suffixes.mapInArrow(
        partial(_extract_windows, min_words=min_words),
        f"{KEY_SCHEMA}, start int, gram long, content long",
    )
    duplicates = materialize(
        windows.groupBy("gram", "content").count().where(F.col("count") > 1)
    )
    matched = windows.join(duplicates, ["gram", "content"], "left_semi")
    return matched.select(
        *KEY_COLUMNS, "start", (F.col("start") + min_words).alias("end")
    )


def find_repeats(
    docs: DataFrame, min_words: int = 50, bucket_size: int = 15_000
) -> DataFrame:
    """Return spans of all duplicate passages of at least `min_words`, for `repeats.remove_repeats`.

    Words are split on ASCII whitespace and compared by 64-bit hash without normalisation. Every
    occurrence is reported, including those within one document, so no tie-breaking is needed.
    `bucket_size` is roughly the number of suffixes a task sorts at once and affects performance only.

    Null, empty and short texts produce no spans, and long texts are searched in full. Each row is a
    separate document regardless of id, so duplicate rows match each other. Empty input produces an
    empty result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    spark = docs.sparkSession
    sampled = with_unique_minimisers(docs, min_words).mapInArrow(
        partial(_sample_suffixes, min_words=min_words),
        f"{KEY_SCHEMA}, start int, gram long, lead int, context binary",
    )
    with workspace(spark) as materialize:
        suffixes = materialize(sampled)
        sizes = suffixes.groupBy("gram").count()
        oversized = materialize(
            sizes.where(F.col("count") > bucket_size).select("gram").hint("rebalance")
        )
        n_oversized = oversized.count()
        oversized = broadcast_if_small(oversized, n_oversized)
        group = hash_bucket(task_count(spark, suffixes.count(), bucket_size), "gram")
        groups = suffixes.join(oversized, "gram", "left_anti").withColumn(
            "group", group
        )
        spans = groups.groupBy("group").applyInArrow(
            lambda table: _extend_matches(table, min_words), SPAN_SCHEMA
        )
        if n_oversized:
            skewed_suffixes = suffixes.join(oversized, "gram", "left_semi")
            spans = spans.unionByName(
                _repeats_by_counting(skewed_suffixes, min_words, materialize)
            )
        return store(spans)
