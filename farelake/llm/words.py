"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from farelake.llm.arrays import (
    combine_hashes,
    mix64,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)

# Translation tables for `bytes.translate`. Each one maps its separator bytes to spaces.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

SPANS_TYPE = "array<struct<start: int, end: int>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Text `i` covers word indices `bounds[i]:bounds[i + 1]`."""

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: list[bytes], translation_table: bytes = WHITESPACE_TABLE
    ) -> Words:
        """Tokenize `texts`. Text `origins` and word `starts` and `ends` are offsets into `data`."""
        data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        text_offsets = 1 + sizes_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        is_space = np.frombuffer(data, np.uint8) == 32
        transitions = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = transitions[0::2] + 1
        ends = transitions[1::2] + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every `length`-word window that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        sizes = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def read_chunk(indices: np.ndarray | slice, offset: int) -> np.ndarray:
            return (
                uint64_view[self.starts[indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(sizes[indices] - offset, 8)]
            )

        hashes = mix64(
            combine_hashes(sizes.view(np.uint64), read_chunk(slice(None), 0))
        )
        remaining = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[remaining] = mix64(hashes[remaining] + read_chunk(remaining, offset))
            remaining = remaining[sizes[remaining] > offset + 8]
        for i in remaining.tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def locate(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert each text's spans, if any, to batch-wide start and end word indices."""
        word_offsets = np.repeat(
            self.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = spans.flatten().flatten()
        return word_offsets + starts.to_numpy(), word_offsets + ends.to_numpy()

    def merge_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Merge overlapping or adjacent word ranges.

        Returns each text's spans as `SPANS_TYPE` and the number of words they cover. Spans are
        end-exclusive and relative to the text's first word.
        """
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        text_indices = self.text_of(starts)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        text_indices = text_indices[is_boundary[:-1]]
        span_starts = (starts[is_boundary[:-1]] - self.bounds[text_indices]).astype(
            np.int32
        )
        span_ends = (max_ends[is_boundary[1:]] - self.bounds[text_indices]).astype(
            np.int32
        )
        offsets = np.searchsorted(text_indices, np.arange(len(self.bounds)))
        spans = to_list_array(
            offsets,
            pa.StructArray.from_arrays([span_starts, span_ends], ["start", "end"]),
        )
        return spans, np.diff(sizes_to_offsets(span_ends - span_starts)[offsets])


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash of every full sliding window of `length` words."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        window_size += step
    return hashes
