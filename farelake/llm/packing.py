"""Pack token ids into fixed-length training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, and no tokens are dropped (Ding et al., "Fewer
Truncations Improve Language Modeling", 2024). Each task packs its own partition, a few million
tokens at a time, so there is no shuffle and no key skew. Shuffle the documents beforehand if
adjacent documents should not share a sequence.

A shard is a pair of NumPy files, and the Parquet table `manifest` lists the valid shards.

- `NAME.ids.npy`: the token id matrix, one sequence per row, ready to be memory-mapped.
- `NAME.layout.npz`: `position_ids`, a matrix that restarts at zero with every segment; per segment
  `cu_seqlens` (end offset in its row), `doc_ids`, `has_doc_id` and `doc_offsets` (start offset in
  its document); and `row_segments`, the index of each row's first segment.
"""

from __future__ import annotations

import base64
import io
import logging
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.arrays import (
    Batches,
    split_batches,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from farelake.llm.files import create_file, open_file
from farelake.llm.tables import keyed_texts
from farelake.sources.location import Location

log = logging.getLogger(__name__)

# Pre-tokenisation regex used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

MANIFEST_SCHEMA = "shard string, n_sequences long, n_documents long, n_tokens long"
SEQUENCE_SCHEMA = (
    "shard string, sequence int, n_tokens int, doc_ids array<long>, doc_offsets array<long>, "
    "cu_seqlens array<int>, input_ids array<int>, position_ids array<int>"
)
_TOKENS_PER_BATCH = 1 << 19
_MAX_CHUNK_CHARS = 1 << 14
_LAST_WORD = re.compile(r".+(?= \S)", re.DOTALL)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. The id after the last rank is the end-of-text and pad token."""

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a `.tiktoken` file, defaulting to `DEFAULT_VOCABULARY` under `TOKENIZER_DIR`."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    def encoding(self) -> tiktoken.Encoding:
        """Build the tokenizer. Its `eot_token` is the end-of-text (EOT) id."""
        lines = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
        return tiktoken.Encoding(
            "packing",
            pat_str=self.pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )


class _CapacityTree:
    """A max segment tree that indexes partially filled rows by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._rows: dict[int, list[int]] = {}

    def _set(self, remaining: int, value: int) -> None:
        node = self._first_leaf + remaining
        self._largest[node] = value
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def add(self, row: int, remaining: int) -> None:
        self._rows.setdefault(remaining, []).append(row)
        self._set(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit row for `size` as (row, remaining capacity), or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._first_leaf
        row = self._rows[remaining].pop()
        if not self._rows[remaining]:
            self._set(remaining, 0)
        return row, remaining


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """Assign a row to each segment of 1 to `capacity` tokens, breaking ties by input order."""
    open_rows = _CapacityTree(capacity)
    n_rows = 0
    rows = [0] * len(sizes)
    for segment in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        row, remaining = open_rows.take_tightest(sizes[segment]) or (n_rows, capacity)
        rows[segment], n_rows = row, max(n_rows, row + 1)
        if remaining > sizes[segment]:
            open_rows.add(row, remaining - sizes[segment])
    return rows


def _pack(
    doc_ids: list[int | None], tokens: list[np.ndarray], seq_len: int, pad_id: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Build the token id matrix and layout arrays for one shard."""
    doc_sizes = np.array([len(doc_tokens) for doc_tokens in tokens])
    n_segments = -(-doc_sizes // seq_len)
    docs = np.repeat(np.arange(len(tokens)), n_segments)
    offsets = seq_len * concat_ranges(np.zeros_like(n_segments), n_segments)
    sizes = np.minimum(doc_sizes[docs] - offsets, seq_len)
    rows = np.array(best_fit_decreasing(sizes.tolist(), seq_len))

    order = np.argsort(rows, kind="stable")
    docs = docs[order]
    offsets = offsets[order]
    sizes = sizes[order]
    rows = rows[order]
    row_segments = sizes_to_offsets(np.bincount(rows))
    cu_sizes = sizes_to_offsets(sizes)
    ends = cu_sizes[1:] - cu_sizes[row_segments[rows]]
    ids = np.full((rows[-1] + 1, seq_len), pad_id, tokens[0].dtype)
    position_range = np.arange(seq_len, dtype=np.min_scalar_type(seq_len))
    positions = np.zeros(ids.shape, position_range.dtype)
    for doc, offset, size, row, end in np.column_stack(
        (docs, offsets, sizes, rows, ends)
    ).tolist():
        ids[row, end - size : end] = tokens[doc][offset : offset + size]
        positions[row, end - size : end] = position_range[:size]
    return ids, {
        "position_ids": positions,
        "row_segments": row_segments,
        "cu_seqlens": ends.astype(np.int32),
        "doc_ids": np.array([doc_id or 0 for doc_id in doc_ids], np.int64)[docs],
        "has_doc_id": np.array([doc_id is not None for doc_id in doc_ids])[docs],
        "doc_offsets": offsets,
    }


def _split_text(text: str) -> Iterator[str]:
    """Split text into chunks small enough for the tokenizer, at word boundaries where possible.

    The pre-tokenisation regex splits at the same boundaries, so tokens only change for runs that
    exceed the chunk size without a word boundary.
    """
    start = 0
    while len(text) - start > _MAX_CHUNK_CHARS:
        match = _LAST_WORD.match(text, start, start + _MAX_CHUNK_CHARS)
        end = match.end() if match else start + _MAX_CHUNK_CHARS
        yield text[start:end]
        start = end
    if text:
        yield text[start:]


def _tokenised_shards(
    batches: Batches, encoding: tiktoken.Encoding, shard_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    eot = np.array([encoding.eot_token], np.uint32)
    id_dtype = np.min_scalar_type(encoding.eot_token)
    doc_ids, tokens, n_tokens = [], [], 0
    for batch in split_batches(batches):
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            encoded_parts = (
                encoding.encode_to_numpy(part, disallowed_special=())
                for part in _split_text(text)
            )
            doc_ids.append(doc_id)
            tokens.append(np.concatenate((*encoded_parts, eot), dtype=id_dtype))
            n_tokens += len(tokens[-1])
            if n_tokens >= shard_tokens:
                yield doc_ids, tokens
                doc_ids, tokens, n_tokens = [], [], 0
    if tokens:
        yield doc_ids, tokens


def _write_shard(
    folder: str, index: int, ids: np.ndarray, layout: dict[str, np.ndarray]
) -> str:
    # File names include a content hash, so task attempts cannot corrupt each other's output.
    digest = xxhash.xxh3_64()
    for array in (ids, *layout.values()):
        digest.update(array)
    name = f"{TaskContext.get().partitionId():06d}-{index:04d}-{digest.hexdigest()}"
    with create_file(folder, f"{name}.ids.npy") as file:
        np.save(file, ids)
    np.savez_compressed(archive := io.BytesIO(), **layout)
    with create_file(folder, f"{name}.layout.npz") as file:
        file.write(archive.getbuffer())
    return name


def write_packed(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    shard_tokens: int = 1 << 23,
) -> DataFrame:
    """Tokenise and pack `docs` into the new directory `path`, and return the manifest.

    Each input row is a document terminated by the EOT token, so null or empty text yields only that
    token. A literal EOT string in the input is encoded as ordinary text. A document longer than
    `sequence_length` fills whole sequences, and its remainder is packed normally. Duplicate rows
    are each packed, null ids stay null, and empty input produces an empty manifest.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    spark = docs.sparkSession
    target = Location.of(spark, path)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    folder, broadcast_vocab = str(target), spark.sparkContext.broadcast(
        vars(vocabulary)
    )

    def pack_partition(batches: Batches) -> Batches:
        encoding = Vocabulary(**broadcast_vocab.value).encoding()
        shards = _tokenised_shards(batches, encoding, shard_tokens)
        for shard_index, (doc_ids, tokens) in enumerate(shards):
            ids, layout = _pack(doc_ids, tokens, sequence_length, encoding.eot_token)
            manifest_row = {
                "shard": _write_shard(folder, shard_index, ids, layout),
                "n_sequences": len(ids),
                "n_documents": len(tokens),
                "n_tokens": sum(map(len, tokens)),
            }
            yield pa.RecordBatch.from_pylist([manifest_row])

    texts = keyed_texts(docs).select("doc_id", F.make_valid_utf8("text").alias("text"))
    texts.mapInArrow(pack_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    log.info("packed sequences are in %s", folder)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest under `path`, with one `MANIFEST_SCHEMA` row per shard."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def _read_shard_batches(folder: str, name: str) -> Batches:
    with open_file(f"{folder}/{name}.ids.npy") as file:
        ids = np.load(file)
    with open_file(f"{folder}/{name}.layout.npz") as file:
        layout = dict(np.load(io.BytesIO(file.read())))
    (n_rows, seq_len), segments, ends = (
        ids.shape,
        layout["row_segments"],
        layout["cu_seqlens"],
    )
    metadata = pa.record_batch(
        {
            "shard": pa.repeat(name, n_rows),
            "sequence": np.arange(n_rows, dtype=np.int32),
            "n_tokens": ends[segments[1:] - 1],
            "doc_ids": to_list_array(
                segments, pa.array(layout["doc_ids"], mask=~layout["has_doc_id"])
            ),
            "doc_offsets": to_list_array(segments, layout["doc_offsets"]),
            "cu_seqlens": to_list_array(
                segments + np.arange(n_rows + 1), np.insert(ends, segments[:-1], 0)
            ),
        }
    )
    batch_size = max(1, _TOKENS_PER_BATCH // seq_len)
    for start in range(0, n_rows, batch_size):
        batch = metadata[start : start + batch_size]
        row_starts = seq_len * np.arange(len(batch) + 1)
        for column, matrix in (
            ("input_ids", ids),
            ("position_ids", layout["position_ids"]),
        ):
            values = matrix[start : start + batch_size].astype(np.int32).ravel()
            batch = batch.append_column(column, to_list_array(row_starts, values))
        yield batch


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards under `path`, with one `SEQUENCE_SCHEMA` row per sequence.

    `cu_seqlens` starts with 0 and ends with `n_tokens`. Trailing padding has position id 0.
    """
    folder = str(Location.of(spark, path))

    def read_shards(batches: Batches) -> Batches:
        for batch in batches:
            for name in batch["shard"].to_pylist():
                yield from _read_shard_batches(folder, name)

    shards = read_manifest(spark, folder).select("shard")
    return shards.repartition(max(1, shards.count())).mapInArrow(
        read_shards, SEQUENCE_SCHEMA
    )
