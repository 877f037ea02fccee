"""Near-duplicate document detection using SimHash with a pigeonring filter.

A fingerprint is split into a ring of `d + 1` segments. If two fingerprints differ in at most `d`
bits, there is a starting segment from which every chain of `l` consecutive segments differs in at
most `l * d / (d + 1)` bits (Qin and Xiao, "Pigeonring", VLDB 2018). Bucket keys are derived from
the thresholds of the three shortest chains and have 32 bits for `d = 3`. Within a bucket, all chains
are tested, shortest first, and the full Hamming distance is computed only for pairs that pass.

The filter has no false negatives. Fingerprints are deduplicated first, oversized buckets are split
by applying the same principle to the bits not used in their key, and tasks emit spanning forests
instead of all matching pairs.
"""

import json
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.arrays import (
    Batches,
    split_batches,
    chunk_slices,
    concat_ranges,
    run_offsets,
)
from farelake.llm.components import label_components, union_links
from farelake.llm.tables import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    Materializer,
    hash_bucket,
    group_round_robin,
    keyed_rows,
    keyed_texts,
    store,
    task_count,
    workspace,
)
from farelake.llm.words import as_bytes
from farelake.operators.joins import broadcast_if_small, union_all

_SEED = 42
_ALL_BITS = -1
_FINGERPRINTS_PER_TASK = 2_000_000
_ENTRIES_PER_GROUP = 100_000
_PAIRS_PER_BATCH = 1 << 19


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute SimHash as the bitwise majority of the XXH64 hashes of the lower-cased shingles."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in split_batches(batches):
        fingerprints = [
            fingerprint(text, shingle_words) for text in as_bytes(batch["text"])
        ]
        yield batch.drop_columns("text").append_column(
            "node", pa.array(fingerprints, pa.int64())
        )


def _split_mask(mask: int, n_parts: int) -> list[int]:
    """Split the set bits of `mask` evenly into `n_parts` masks, signed to match Spark longs."""
    bits = [1 << i if i < 63 else -(1 << i) for i in range(64) if mask >> i & 1]
    bounds = [len(bits) * part // n_parts for part in range(n_parts + 1)]
    return [sum(bits[bounds[part] : bounds[part + 1]]) for part in range(n_parts)]


def ring_layouts(free_mask: int, max_distance: int) -> list[tuple[int, int]]:
    """Return bucket layouts as (chain start segment, bits of `free_mask` allowed to differ).

    A chain has no differing bits in its first segment, at most one in its first two and at most two
    in its first three. So at most two of the four halves of the second and third segments differ,
    and never both halves of the second segment.
    """
    ring = _split_mask(free_mask, max_distance + 1)
    layouts = []
    for start in range(len(ring)):
        following = ring[start + 1 :] + ring[:start]
        halves = [half for segment in following[:2] for half in _split_mask(segment, 2)]
        for differing in combinations(range(len(halves)), len(halves) // 2):
            if differing != (0, 1):
                layouts.append(
                    (start, sum(following[2:]) + sum(halves[i] for i in differing))
                )
    return layouts


def viable_chains(
    xors: np.ndarray, starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return indices of XORed pairs whose chains from `starts` all meet the distance thresholds."""
    ring = np.array(_split_mask(_ALL_BITS, max_distance + 1), np.int64)
    candidates = np.arange(len(xors))
    distances = np.zeros(len(xors), np.uint8)
    for length in range(1, len(ring)):
        segment = ring[(starts[candidates] + length - 1) % len(ring)]
        distances = distances + np.bitwise_count(
            (xors[candidates] & segment).view(np.uint64)
        )
        within_threshold = distances <= length * max_distance // len(ring)
        candidates = candidates[within_threshold]
        distances = distances[within_threshold]
    return candidates


def _spanning_links(entries: pa.Table, max_distance: int) -> pa.Table:
    buckets = entries["bucket"].to_numpy()
    order = np.argsort(buckets)
    fingerprints = entries["node"].to_numpy()[order]
    starts = entries["start"].to_numpy()[order]
    bucket_offsets = run_offsets(buckets[order])
    indices = np.arange(len(order))
    pair_counts = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets)) - indices - 1
    roots = indices.copy()
    for chunk in chunk_slices(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(indices[chunk], pair_counts[chunk])
        right = concat_ranges(indices[chunk] + 1, pair_counts[chunk])
        xors = fingerprints[left] ^ fingerprints[right]
        candidates = viable_chains(xors, starts[left], max_distance)
        matches = candidates[
            np.bitwise_count(xors[candidates].view(np.uint64)) <= max_distance
        ]
        roots = union_links(roots, left[matches], right[matches])
    non_root = roots != indices
    return pa.table(
        {"left": fingerprints[non_root], "right": fingerprints[roots[non_root]]}
    )


def _array_literal(values: list, data_type: str) -> Column:
    """Build an array literal from JSON; `lit` would call the JVM for each of thousands of values."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def _assign_buckets(
    entries: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Explode each entry into one bucketed row per layout of its `free` mask, listed in `masks`."""
    layouts = [ring_layouts(mask, max_distance) for mask in masks]
    starts = F.lit([start for start, _ in layouts[0]])
    submasks = _array_literal(
        [[free for _, free in pairs] for pairs in layouts], "array<array<long>>"
    )
    entry_masks = F.map_from_arrays(_array_literal(masks, "array<long>"), submasks)[
        F.col("free")
    ]
    exploded = entries.select(
        "node", "start", F.posexplode(entry_masks).alias("layout", "free")
    )
    # Preserve the original start segment: the chain filter always applies to the full fingerprint.
    start = F.coalesce("start", starts[F.col("layout")])
    bucket = F.xxhash64(start, "free", F.col("node").bitwiseOR(F.col("free")))
    return exploded.select("node", "free", start.alias("start"), bucket.alias("bucket"))


def hamming_links(
    nodes: DataFrame, max_distance: int, bucket_size: int, materialize: Materializer
) -> DataFrame:
    """Return edges (`left`, `right`) that connect near-duplicate `node` fingerprints.

    The edges form the same connected components as the set of all pairs within `max_distance`.
    """
    spark = nodes.sparkSession
    pending = nodes.select(
        "node",
        F.lit(None).cast("int").alias("start"),
        F.lit(_ALL_BITS).cast("long").alias("free"),
    )
    masks = [_ALL_BITS]
    n_pending = nodes.count()
    n_entries = 0
    completed = []
    while masks:
        entries = _assign_buckets(pending, masks, max_distance)
        n_entries += n_pending * len(ring_layouts(_ALL_BITS, max_distance))
        can_split = F.bit_count("free") >= 2 * (max_distance + 1)
        sizes = entries.where(can_split).groupBy("bucket").count()
        oversized = materialize(
            sizes.where(F.col("count") > bucket_size).select("bucket").hint("rebalance")
        )
        if not (n_oversized := oversized.count()):
            completed.append(entries)
            break
        oversized = broadcast_if_small(oversized, n_oversized)
        completed.append(entries.join(oversized, "bucket", "left_anti"))
        pending = materialize(entries.join(oversized, "bucket", "left_semi").distinct())
        n_pending, masks = pending.agg(F.count("*"), F.collect_set("free")).first()
    n_groups = task_count(spark, n_entries, _ENTRIES_PER_GROUP)
    grouped = (
        union_all(completed)
        .drop("free")
        .withColumn("group", hash_bucket(n_groups, "bucket"))
    )
    return group_round_robin(grouped, "group", n_groups).applyInArrow(
        lambda group: _spanning_links(group, max_distance), "left long, right long"
    )


def _label_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 31"
        )
    hash_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    fingerprints = store(
        keyed_texts(docs).mapInArrow(hash_fn, f"{KEY_SCHEMA}, doc_id long, node long")
    )
    with workspace(docs.sparkSession) as materialize:
        n_tasks = task_count(
            docs.sparkSession, fingerprints.count(), _FINGERPRINTS_PER_TASK
        )
        nodes = materialize(
            fingerprints.groupBy("node")
            .agg(F.min("doc_id").alias("first_id"))
            .coalesce(n_tasks)
        )
        edges = materialize(
            hamming_links(nodes, max_distance, bucket_size, materialize)
        )
        labels = store(
            label_components(nodes, edges, materialize)
            .drop("first_id")
            .coalesce(n_tasks)
        )
    return fingerprints.join(labels, "node")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 2048,
) -> DataFrame:
    """Return `doc_id`, signed 64-bit `fingerprint` and `component_id` for each row of `docs`.

    Documents match if their fingerprints differ in at most `max_distance` bits. `component_id` is
    the smallest id in the connected component. `bucket_size` affects performance only.

    Texts are hashed in full, and a text shorter than `shingle_words` is treated as one shingle.
    Null and blank texts have fingerprint zero and are matched normally. Tied bits are set to zero.
    Duplicate rows are preserved. Rows with null ids are also matched, but `component_id` is null
    only if every id in the component is null. Empty input produces an empty result.
    """
    groups = _label_near_duplicates(docs, shingle_words, max_distance, bucket_size)
    return groups.select("doc_id", F.col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 2048,
) -> DataFrame:
    """Deduplicate `docs` to one row per `near_duplicate_groups` group, keeping the smallest id."""
    groups = _label_near_duplicates(docs, shingle_words, max_distance, bucket_size)
    min_key = F.min(F.struct(F.isnull("doc_id"), *KEY_COLUMNS)).alias("first")
    canonical_keys = (
        groups.groupBy("root").agg(min_key).select("first.key_id", "first.key_hash")
    )
    row_num = F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy(*KEY_COLUMNS)
    )
    ranked = (
        keyed_rows(docs)
        .join(canonical_keys, KEY_COLUMNS, "left_semi")
        .withColumn("copy", row_num)
    )
    return ranked.where(F.col("copy") == 1).select("row.*")
