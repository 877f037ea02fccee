"""Minimiser sampling and span removal shared by both substring deduplication algorithms.

A window is a fixed number of consecutive words in one document. Its minimiser is the position of
the n-gram with the smallest hash. Identical windows have the same minimiser at the same offset, so
a window whose minimiser is unique in the corpus cannot be a duplicate.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import Batches, split_batches, mix64, run_offsets
from farelake.llm.tables import KEY_COLUMNS, KEY_SCHEMA, keyed_texts
from farelake.llm.words import (
    WHITESPACE_TABLE,
    SPANS_TYPE,
    Words,
    as_bytes,
    window_hashes,
)

SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, end int"

_POSITION_MASK = np.uint64(0xFFFF_FFFF)


@dataclass(frozen=True)
class Minimisers:
    """Minimiser n-gram hashes (`grams`) and their word positions (`places`).

    Each is selected by `n_windows` consecutive windows, starting at word index `first`.
    """

    grams: np.ndarray
    places: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray

    @classmethod
    def of(cls, words: Words, hashes: np.ndarray, min_words: int) -> Minimisers:
        """Compute minimisers over n-grams of 2/5 the window size, taking the leftmost on ties."""
        ngram_size = max(1, 2 * min_words // 5)
        grams = mix64(window_hashes(hashes, ngram_size))
        minima = grams & ~_POSITION_MASK | np.arange(len(grams), dtype=np.uint64)
        width = 1
        target_width = min_words - ngram_size + 1
        while step := min(width, target_width - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        windows = words.window_starts(min_words)
        min_positions = (minima[windows] & _POSITION_MASK).view(np.int64)
        runs = run_offsets(min_positions)
        positions = min_positions[runs[:-1]]
        return cls(
            grams[positions].view(np.int64),
            positions,
            windows[runs[:-1]],
            np.diff(runs),
        )

    def shared(self, words: Words, unique: pa.ListArray) -> Minimisers:
        """Filter out the unique minimisers found by `with_unique_minimisers`."""
        doc_starts = np.repeat(
            words.bounds[:-1], unique.value_lengths().fill_null(0).to_numpy()
        )
        is_shared = ~np.isin(
            self.places, doc_starts + unique.flatten().to_numpy(), kind="table"
        )
        return Minimisers(*(column[is_shared] for column in vars(self).values()))


def word_locations(
    batch: pa.RecordBatch, words: Words, positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Map each word position to its document's `KEY_COLUMNS` and in-document offset `start`."""
    doc_indices = words.text_of(positions)
    keys = {name: batch[name].to_numpy()[doc_indices] for name in KEY_COLUMNS}
    return {**keys, "start": (positions - words.bounds[doc_indices]).astype(np.int32)}


def _minimiser_rows(batches: Batches, min_words: int) -> Batches:
    for batch in split_batches(batches):
        words = Words.of(as_bytes(batch["text"]))
        minimisers = Minimisers.of(words, words.hashes(), min_words)
        yield pa.record_batch(
            {
                **word_locations(batch, words, minimisers.places),
                "gram": minimisers.grams,
            }
        )


def with_unique_minimisers(docs: DataFrame, min_words: int) -> DataFrame:
    """Return each document's `KEY_COLUMNS`, `text` and globally unique minimiser offsets (`lone`).

    For an n-gram that occurs once, the aggregate already holds its location, so no join on the
    n-gram is needed. Map-side aggregation reduces hot keys before the shuffle, even for an n-gram
    that appears in a third of all documents.
    """
    texts = keyed_texts(docs).drop("doc_id")
    minimisers = texts.mapInArrow(
        partial(_minimiser_rows, min_words=min_words),
        f"{KEY_SCHEMA}, start int, gram long",
    )
    location = (F.min(name).alias(name) for name in (*KEY_COLUMNS, "start"))
    unique = (
        minimisers.groupBy("gram")
        .agg(F.count("*").alias("n"), *location)
        .where(F.col("n") == 1)
    )
    per_document = (
        unique.repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_list("start").alias("lone"))
    )
    return texts.join(per_document, KEY_COLUMNS, "left")


def _normalise_whitespace(text: bytes) -> bytes:
    translated = text.translate(WHITESPACE_TABLE)
    return b" ".join(filter(None, map(bytes.strip, translated.split(b"  "))))


def _remove_spans(batches: Batches, keep_layout: bool) -> Batches:
    for batch in split_batches(batches):
        texts = as_bytes(batch["text"])
        words = Words.of(texts)
        spans, n_removed = words.merge_spans(*words.locate(batch["spans"]))
        (starts, ends), offsets = words.locate(spans), spans.offsets.to_numpy()
        byte_ranges = np.column_stack((words.starts[starts], words.ends[ends - 1]))
        for row in np.flatnonzero(n_removed).tolist():
            doc_ranges = (
                byte_ranges[offsets[row] : offsets[row + 1]].ravel()
                - words.origins[row]
            )
            bounds = [0, *doc_ranges.tolist(), None]
            texts[row] = b"".join(
                texts[row][lo:hi] for lo, hi in zip(bounds[::2], bounds[1::2])
            )
        cleaned_texts = (
            texts if keep_layout else list(map(_normalise_whitespace, texts))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "spans": spans,
                "text": pa.array(cleaned_texts, pa.binary()),
            }
        )


def remove_repeats(
    docs: DataFrame, repeats: DataFrame, keep_layout: bool = True
) -> DataFrame:
    """Remove the duplicate spans found by either `find_repeats` implementation from `docs`.

    Returns `doc_id`, `n_words`, `n_removed`, the merged word `spans` that were removed and the
    remaining `text` for each row. Whitespace is preserved if `keep_layout` is set, and otherwise
    collapsed to single spaces. Null text has no words and is returned as an empty string.
    """
    spans = repeats.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    deduped = (
        keyed_texts(docs)
        .join(spans, KEY_COLUMNS, "left")
        .mapInArrow(
            partial(_remove_spans, keep_layout=keep_layout),
            f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text binary",
        )
    )
    return deduped.withColumn("text", F.col("text").cast("string"))
