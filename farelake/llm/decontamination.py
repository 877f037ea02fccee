"""Detect benchmark contamination in training documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of tokens: word shingles paired with their positions in the
window. A document span of the same length matches the window if it shares enough of these tokens.
By default all are required, which means an exact word match. With tokens ordered by corpus
frequency, a matching span must contain one of the rarest `size - required + 1`, so only that prefix
is joined with the document shingles. Length and positional filters prune the candidates, and the
rest are verified (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection").

The benchmark is broadcast, so the corpus is scanned twice (for the frequencies and for the join)
but not shuffled. A benchmark that exceeds the size limit is processed one slice at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.llm.arrays import (
    Batches,
    split_batches,
    to_list_array,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
)
from farelake.llm.tables import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    hash_bucket,
    keyed_rows,
    keyed_texts,
    store,
)
from farelake.llm.words import (
    ALPHANUMERIC_TABLE,
    SPANS_TYPE,
    Words,
    as_bytes,
    window_hashes,
)

SLICE_BYTES = 1 << 22

_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<string>"
)
_ITEM_SCHEMA = StructType().add("item_id", "string").add("text", "string")
_CANDIDATES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document span to a benchmark window."""

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "a shingle must fit into a window, and containment lie in (0, 1]"
            )


def _lookup_shingles(vocab: pd.Index, hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index in `vocab` of the shingle starting at each word, or -1 if it is absent."""
    shingle_ids = np.full(len(hashes), -1, np.int32)
    shingles = window_hashes(hashes, width)
    shingle_ids[: len(shingles)] = vocab.get_indexer(shingles)
    return shingle_ids


@dataclass(frozen=True)
class _BenchmarkWindows:
    """Deduplicated benchmark windows whose shingles have `width` words.

    Each row of `tokens` encodes one window as a sequence of indices into `shingles`, padded with
    -1. The items that contain window `i` are `items[item_offsets[i] : item_offsets[i + 1]]`.
    """

    width: int
    shingles: pd.Index
    tokens: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(cls, words: Words, config: MatchConfig) -> Iterator[_BenchmarkWindows]:
        """Yield one window set per width. An item shorter than a shingle is one narrower shingle."""
        lengths = np.minimum(words.counts, config.window_words)
        widths = np.minimum(lengths, config.shingle_words)
        hashes = words.hashes()
        for width in np.unique(widths[widths > 0]).tolist():
            n_windows = np.where(widths == width, words.counts - lengths + 1, 0)
            starts = concat_ranges(words.bounds[:-1], n_windows)
            items = words.text_of(starts)
            sizes = lengths[items] - width + 1
            n_shingles = np.where(widths == width, words.counts - width + 1, 0)
            shingle_hashes = window_hashes(hashes, width)[
                concat_ranges(words.bounds[:-1], n_shingles)
            ]
            vocab = pd.Index(np.unique(shingle_hashes))
            shingle_ids = _lookup_shingles(vocab, hashes, width)
            positions = np.arange(sizes.max())
            tokens = shingle_ids.take(starts[:, None] + positions, mode="clip")
            tokens[positions >= sizes[:, None]] = -1
            tokens, window_idx = np.unique(tokens, axis=0, return_inverse=True)
            yield cls(
                width,
                vocab,
                tokens,
                items[np.argsort(window_idx)],
                sizes_to_offsets(np.bincount(window_idx)),
            )


@dataclass(frozen=True)
class _PrefixIndex(_BenchmarkWindows):
    """Inverted index from each shingle to the windows that have it in their rare-token prefix.

    For each window, `sizes` is the token count, `required` is the minimum overlap, and `by_rarity`
    lists token positions from rarest to most frequent. `postings` holds each shingle's offsets into
    `owners` (window indices) and `ranks` (the shingle's rarity rank in each of those windows).
    """

    sizes: np.ndarray
    required: np.ndarray
    by_rarity: np.ndarray
    postings: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    @classmethod
    def over(
        cls, windows: _BenchmarkWindows, frequencies: np.ndarray, containment: float
    ) -> _PrefixIndex:
        tokens = windows.tokens
        positions = np.arange(windows.tokens.shape[1])
        sizes = (tokens >= 0).sum(axis=1)
        required = np.maximum(np.ceil(containment * sizes - 1e-9), 1).astype(int)
        token_freqs = np.where(tokens < 0, np.inf, frequencies[tokens])
        by_rarity = np.argsort(token_freqs, kind="stable").astype(
            np.min_scalar_type(len(positions))
        )

        window_idx, ranks = np.nonzero(positions <= (sizes - required)[:, None])
        prefix = tokens[window_idx, by_rarity[window_idx, ranks]]
        order = np.argsort(prefix)
        postings = sizes_to_offsets(
            np.bincount(prefix, minlength=len(windows.shingles))
        )
        index_fields = (
            sizes,
            required,
            by_rarity,
            postings,
            window_idx[order],
            ranks[order],
        )
        return cls(*vars(windows).values(), *index_fields)

    def ends(self, window_idx: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each window's exclusive end position in words, given its start position."""
        return starts + self.sizes[window_idx] + self.width - 1

    def occurrences(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield verified matches in chunks of (window indices, start word positions)."""
        shingle_ids = _lookup_shingles(self.shingles, hashes, self.width)
        matches = np.flatnonzero(shingle_ids >= 0)
        posting_starts = self.postings[shingle_ids[matches]]
        n_postings = self.postings[shingle_ids[matches] + 1] - posting_starts
        for chunk in chunk_slices(n_postings, _CANDIDATES_PER_BATCH):
            postings = concat_ranges(posting_starts[chunk], n_postings[chunk])
            yield self._verified(
                words,
                shingle_ids,
                np.repeat(matches[chunk], n_postings[chunk]),
                postings,
            )

    def _verified(
        self,
        words: Words,
        shingle_ids: np.ndarray,
        matches: np.ndarray,
        postings: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        window_idx = self.owners[postings]
        ranks = self.ranks[postings]
        doc_idx = words.text_of(matches)
        starts = matches - self.by_rarity[window_idx, ranks]

        # Length filter: the whole window around the match must fit within the document.
        in_bounds = (starts >= words.bounds[doc_idx]) & (
            self.ends(window_idx, starts) <= words.bounds[doc_idx + 1]
        )
        window_idx = window_idx[in_bounds]
        ranks = ranks[in_bounds]
        starts = starts[in_bounds]

        # Positional filter: beyond its rarest shared token, a span can only share tokens ranked
        # later. If the next one is missing, the rest must still be able to reach the minimum overlap.
        n_remaining = self.sizes[window_idx] - ranks - 1
        next_pos = self.by_rarity[window_idx, ranks + (n_remaining > 0)]
        is_next_missing = (
            shingle_ids[starts + next_pos] != self.tokens[window_idx, next_pos]
        )
        is_candidate = 1 + n_remaining - is_next_missing >= self.required[window_idx]
        window_idx = window_idx[is_candidate]
        starts = starts[is_candidate]

        expected = self.tokens[window_idx]
        actual = shingle_ids.take(
            starts[:, None] + np.arange(expected.shape[1]), mode="clip"
        )
        is_match = ((expected == actual) & (expected >= 0)).sum(
            axis=1
        ) >= self.required[window_idx]
        return window_idx[is_match], starts[is_match]


def _corpus_frequencies(
    texts_df: DataFrame, window_sets: list[_BenchmarkWindows]
) -> list[np.ndarray]:
    """Count the occurrences of each benchmark shingle across `texts_df`."""
    broadcast = texts_df.sparkSession.sparkContext.broadcast(
        {windows.width: windows.shingles for windows in window_sets}
    )

    def count_shingles(batches: Batches) -> Batches:
        vocabs = broadcast.value
        totals = {width: np.zeros(len(vocabs[width]), np.int64) for width in vocabs}
        for batch in split_batches(batches):
            words = Words.of(as_bytes(batch["text"]), ALPHANUMERIC_TABLE)
            hashes = words.hashes()
            for width, counts in totals.items():
                shingle_ids = _lookup_shingles(vocabs[width], hashes, width)
                starts = np.flatnonzero(shingle_ids >= 0)
                np.add.at(
                    counts,
                    shingle_ids[
                        starts[
                            words.text_of(starts) == words.text_of(starts + width - 1)
                        ]
                    ],
                    1,
                )
        for width, counts in totals.items():
            seen_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "width": np.full_like(seen_ids, width),
                    "token": seen_ids,
                    "n": counts[seen_ids],
                }
            )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_shingles, "width long, token long, n long"
    )
    counts_table = (
        partial_counts_df.groupBy("width", "token").agg(F.sum("n").alias("n")).toArrow()
    )
    widths, tokens, totals = (column.to_numpy() for column in counts_table.columns)
    return [
        np.bincount(
            tokens[widths == windows.width],
            totals[widths == windows.width],
            len(windows.shingles),
        )
        for windows in window_sets
    ]


def _match_batch(
    batch: pa.RecordBatch, indexes: list[_PrefixIndex], item_ids: pa.Array
) -> pa.RecordBatch:
    """Match a batch against the indexes and merge the results with its existing `spans`."""
    words = Words.of(as_bytes(batch["text"]), ALPHANUMERIC_TABLE)
    hashes = words.hashes()
    n_items = max(len(item_ids), 1)
    span_ends = np.zeros(len(hashes), np.int64)
    np.maximum.at(span_ends, *words.locate(batch["spans"]))
    doc_item_pairs = np.empty(0, np.int64)
    for index in indexes:
        offsets = index.item_offsets
        for window_idx, starts in index.occurrences(words, hashes):
            np.maximum.at(span_ends, starts, index.ends(window_idx, starts))
            doc_window_pairs = np.unique(
                words.text_of(starts) * len(offsets) + window_idx
            )
            doc_idx, window_idx = divmod(doc_window_pairs, len(offsets))
            sizes = offsets[window_idx + 1] - offsets[window_idx]
            for chunk in chunk_slices(sizes, _CANDIDATES_PER_BATCH):
                items = index.items[
                    concat_ranges(offsets[window_idx[chunk]], sizes[chunk])
                ]
                doc_item_pairs = np.union1d(
                    doc_item_pairs,
                    np.repeat(doc_idx[chunk], sizes[chunk]) * n_items + items,
                )
    span_starts = np.flatnonzero(span_ends)
    spans, n_hit = words.merge_spans(span_starts, span_ends[span_starts])
    doc_offsets = np.searchsorted(doc_item_pairs, n_items * np.arange(len(batch) + 1))
    return pa.record_batch(
        {
            **{name: batch[name] for name in (*KEY_COLUMNS, "doc_id")},
            "n_words": words.counts,
            "n_hit": n_hit,
            "spans": spans,
            "item_ids": to_list_array(
                doc_offsets, item_ids.take(doc_item_pairs % n_items)
            ),
            "earlier_ids": batch["item_ids"],
        }
    )


def _search_benchmark_slice(
    texts_df: DataFrame, annotated_df: DataFrame, items: pa.Table, config: MatchConfig
) -> DataFrame:
    """Match one benchmark slice against `annotated_df`, which is `texts_df` plus prior matches."""
    window_sets = list(
        _BenchmarkWindows.of(
            Words.of(as_bytes(items["text"]), ALPHANUMERIC_TABLE), config
        )
    )
    index_fields = [
        vars(_PrefixIndex.over(windows, frequencies, config.containment))
        for windows, frequencies in zip(
            window_sets, _corpus_frequencies(texts_df, window_sets)
        )
    ]
    broadcast = texts_df.sparkSession.sparkContext.broadcast(
        (index_fields, items["item_id"].combine_chunks())
    )

    def match_partition(batches: Batches) -> Batches:
        indexes = [_PrefixIndex(**fields) for fields in broadcast.value[0]]
        item_ids = broadcast.value[1]
        return (
            _match_batch(batch, indexes, item_ids) for batch in split_batches(batches)
        )

    schema = f"{KEY_SCHEMA}, doc_id long, {_FINDINGS_SCHEMA}, earlier_ids array<string>"
    all_ids = F.array_union("item_ids", F.coalesce("earlier_ids", F.array()))
    matches_df = annotated_df.mapInArrow(match_partition, schema)
    return matches_df.withColumn(
        "item_ids", F.sort_array(F.array_compact(all_ids))
    ).drop("earlier_ids")


def _split_benchmark(benchmark_df: DataFrame, slice_bytes: int) -> Iterator[pa.Table]:
    """Split distinct items into tables of at most `slice_bytes` of text plus their longest item."""
    items_df = benchmark_df.select("item_id", "text").to(_ITEM_SCHEMA).distinct()
    text_bytes, n_slices = F.coalesce(F.octet_length("text"), F.lit(0)), 1
    while True:
        bucket = hash_bucket(n_slices, "item_id", "text")
        sizes_df = items_df.groupBy(bucket).agg(
            (F.sum(text_bytes) - F.max(text_bytes)).alias("bytes")
        )
        max_bytes = sizes_df.agg(F.max("bytes")).first()[0] or 0
        if max_bytes <= slice_bytes:
            return (
                items_df.where(bucket == slice_id).toArrow()
                for slice_id in range(n_slices)
            )
        n_slices = math.ceil(n_slices * max_bytes / slice_bytes)


def _build_contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig, slice_bytes: int
) -> DataFrame:
    texts_df, report_df = keyed_texts(docs_df), None
    empty_matches = {
        "spans": F.array().cast(SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    for items in _split_benchmark(benchmark_df, slice_bytes):
        if report_df is None:
            annotated_df = texts_df.withColumns(empty_matches)
        else:
            prior_matches_df = (
                report_df.where(F.col("n_hit") > 0)
                .select(*KEY_COLUMNS, *empty_matches)
                .distinct()
            )
            annotated_df = texts_df.join(store(prior_matches_df), KEY_COLUMNS, "left")
        report_df = _search_benchmark_slice(texts_df, annotated_df, items, config)
    return report_df


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item.

    Returns `doc_id`, `n_words`, `n_hit`, the matched word `spans`, and `item_ids` as sorted strings.
    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. An item
    (`item_id`, `text`) shorter than a window is treated as a single window. `slice_bytes` limits
    task memory and does not affect the result.

    In both inputs, null and empty texts have no words, and long texts are not truncated. An item
    with a null id still matches but is omitted from `item_ids`; duplicate items are listed once.
    Duplicate documents each get a row with their original id. An empty benchmark matches nothing.
    """
    return _build_contamination_report(docs_df, benchmark_df, config, slice_bytes).drop(
        *KEY_COLUMNS
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the rows of `docs_df` for which `find_contamination` reports no matches."""
    contaminated_df = _build_contamination_report(
        docs_df, benchmark_df, config, slice_bytes
    ).where(F.col("n_hit") > 0)
    return (
        keyed_rows(docs_df)
        .join(store(contaminated_df.select(*KEY_COLUMNS)), KEY_COLUMNS, "left_anti")
        .select("row.*")
    )
