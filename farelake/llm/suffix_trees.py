"""Find repeated passages with a suffix tree that is partitioned by prefix and built in parallel.

Suffixes that share a prefix form a subtree. Prefixes are extended until their subtrees are small,
and the subtrees are assigned to groups that fit in memory (Mansour et al., "ERA", VLDB 2011).
An internal node at least `min_words` deep is a repeated window. A leaf below it starts a maximal
repeat if no sibling has the same preceding word, and ends one if it is a direct child of that node.

Three optimisations reduce the shuffle without changing the result. Suffixes that are provably
unique within `min_words` (see `repeats`) are pruned, so the tree indexes document segments.
Identical segments are deduplicated and flagged. Each suffix is encoded only to the required depth,
as a fixed-width `path`: one byte for each leading word, a hash of the whole window for the rest
of that edge, and a hash of the next word.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import (
    Batches,
    combine_hashes,
    from_blobs,
    is_duplicated,
    split_batches,
    sizes_to_offsets,
    concat_ranges,
    to_blobs,
)
from farelake.llm.repeats import Minimisers, word_locations, with_unique_minimisers
from farelake.llm.tables import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    Materializer,
    hash_bucket,
    group_round_robin,
    store,
    task_count,
    workspace,
)
from farelake.llm.words import Words, as_bytes, window_hashes
from farelake.operators.joins import broadcast_if_small

_HEAD_WORDS = 8
_WINDOW_DEPTH = _HEAD_WORDS + 8
_FULL_DEPTH = _WINDOW_DEPTH + 8
_PREFIX_DEPTHS = (2, 4, _HEAD_WORDS, _WINDOW_DEPTH)
_WINDOWS_PER_SEGMENT = 4096
# Sentinel for the word before or after a segment. Treated as unequal to everything, even itself.
_NO_WORD = 0


def _extract_candidate_segments(batches: Batches, min_words: int) -> Batches:
    """Yield the word hashes of each run of candidate windows, in segments of bounded length."""
    for batch in split_batches(batches):
        words = Words.of(as_bytes(batch["text"]))
        hashes = words.hashes()
        shared = Minimisers.of(words, hashes, min_words).shared(words, batch["lone"])
        windows = concat_ranges(shared.first, shared.n_windows)
        is_boundary = (
            windows - words.bounds[words.text_of(windows)]
        ) % _WINDOWS_PER_SEGMENT == 0
        starts = np.flatnonzero(is_boundary | (np.diff(windows, prepend=-2) > 1))
        sizes = np.diff(starts, append=len(windows)) + min_words - 1
        hash_blobs = to_blobs(
            sizes_to_offsets(sizes), hashes[concat_ranges(windows[starts], sizes)]
        )
        yield pa.record_batch(
            {**word_locations(batch, words, windows[starts]), "hashes": hash_blobs}
        )


def _extract_suffixes(batches: Batches, min_words: int) -> Batches:
    for batch in split_batches(batches, "hashes"):
        offsets, hashes = from_blobs(batch["hashes"], np.uint64)
        n_windows = np.diff(offsets) - min_words + 1
        segment_idx = np.repeat(np.arange(len(batch)), n_windows)
        starts = concat_ranges(offsets[:-1], n_windows)
        local_offsets = starts - offsets[segment_idx]
        ends = starts + min_words

        paths = np.zeros((len(starts), _FULL_DEPTH), np.uint8)
        head_len = min(_HEAD_WORDS, min_words)
        paths[:, :head_len] = sliding_window_view(hashes.astype(np.uint8), head_len)[
            starts
        ]
        paths.view(np.uint64)[:, -2] = window_hashes(hashes, min_words)[starts]
        next_hashes = np.where(
            ends < offsets[segment_idx + 1], hashes.take(ends, mode="clip"), _NO_WORD
        )
        paths.view(np.uint64)[:, -1] = next_hashes
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(segment_idx)
                    for name in ("stretch", "copied")
                },
                "offset": local_offsets.astype(np.int32),
                "before": np.where(
                    local_offsets > 0, hashes[starts - 1], _NO_WORD
                ).view(np.int64),
                "path": to_blobs(np.arange(len(paths) + 1), paths),
            }
        )


def assign_subtrees(
    suffixes: DataFrame, max_leaves: int, materialize: Materializer
) -> DataFrame:
    """Assign each suffix the shortest candidate `prefix` that has at most `max_leaves` leaves.

    A window with more occurrences than that cannot be split by prefix. Its node is known to be
    internal, so its leaves are flagged as `repeated` and salted across several values of `part`.
    """
    prefix = F.substring("path", 1, F.col("depth"))
    initial_columns = {
        "depth": F.lit(_PREFIX_DEPTHS[0]),
        "part": F.lit(0),
        "repeated": F.lit(False),
    }
    suffixes = suffixes.withColumns(initial_columns)
    for depth, next_depth in zip(_PREFIX_DEPTHS, (*_PREFIX_DEPTHS[1:], None)):
        prefix_counts = (
            suffixes.where(F.col("depth") == depth)
            .groupBy(prefix.alias("crowded"))
            .count()
        )
        oversized = materialize(
            prefix_counts.where(F.col("count") > max_leaves).hint("rebalance")
        )
        if not (n_oversized := oversized.count()):
            break
        is_oversized = F.isnotnull("crowded")
        if next_depth:
            updates = {
                "depth": F.when(is_oversized, next_depth).otherwise(F.col("depth"))
            }
        else:
            salt = F.pmod(
                F.xxhash64("stretch", "offset"), F.ceil(F.col("count") / max_leaves)
            )
            updates = {"part": F.coalesce(salt, F.lit(0)), "repeated": is_oversized}
        lookup = broadcast_if_small(oversized, n_oversized)
        joined = suffixes.join(lookup, prefix == F.col("crowded"), "left")
        suffixes = joined.withColumns(updates).drop("crowded", "count")
    return suffixes.withColumn("prefix", prefix).drop("depth")


def _maximal_repeats(group: pa.Table, min_words: int) -> pa.Table:
    """Return windows that cover each repeat: the first, the last and evenly spaced interior ones.

    Subtrees are represented by their sorted leaves and the longest common prefix (LCP) length of
    each leaf and its predecessor, which is the depth of the node where they branch.
    """
    leaves = group.combine_chunks().sort_by("path")
    paths = from_blobs(leaves["path"], np.uint8)[1].reshape(-1, _FULL_DEPTH)
    offsets = leaves["offset"].to_numpy()
    prev_hashes = leaves["before"].to_numpy().view(np.uint64)
    mismatches = paths[1:] != paths[:-1]
    lcp = np.pad(
        np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), _FULL_DEPTH), 1
    )
    parent_depth = np.maximum(lcp[:-1], lcp[1:])

    # A leaf of a duplicated segment represents several leaves with the same left and right context.
    has_copies = leaves["copied"].to_numpy()
    parent_depth[has_copies] = _FULL_DEPTH
    is_repeated = (parent_depth >= _WINDOW_DEPTH) | leaves["repeated"].to_numpy()
    node_ids = np.cumsum(lcp[:-1] < _WINDOW_DEPTH, dtype=np.uint64)
    left_maximal = ~(
        has_copies | is_duplicated(combine_hashes(node_ids, prev_hashes))
    ) | (prev_hashes == _NO_WORD)
    right_maximal = (parent_depth < _FULL_DEPTH) | (
        paths.view(np.uint64)[:, -1] == _NO_WORD
    )
    output_mask = is_repeated & (
        left_maximal | right_maximal | (offsets % min_words == 0)
    )
    return leaves.select(["stretch", "offset"]).filter(output_mask)


def _repeated_windows(
    segments: DataFrame,
    min_words: int,
    leaves_per_group: int,
    materialize: Materializer,
) -> DataFrame:
    """Build the suffix tree of `segments` in groups and apply `_maximal_repeats` to each group."""
    n_leaves = (
        segments.agg(F.sum(F.length("hashes") / 8 - min_words + 1)).first()[0] or 0
    )
    n_groups = task_count(segments.sparkSession, n_leaves, leaves_per_group)
    suffixes = segments.mapInArrow(
        partial(_extract_suffixes, min_words=min_words),
        "stretch long, copied boolean, offset int, before long, path binary",
    )
    subtrees = assign_subtrees(suffixes, max(1, leaves_per_group // 3), materialize)
    bucketed = subtrees.withColumn("group", hash_bucket(n_groups, "prefix", "part"))
    return group_round_robin(
        bucketed.drop("prefix", "part"), "group", n_groups
    ).applyInArrow(
        lambda group: _maximal_repeats(group, min_words), "stretch long, offset int"
    )


def find_repeats(
    docs: DataFrame, min_words: int = 35, leaves_per_group: int = 300_000
) -> DataFrame:
    """Return spans for `repeats.remove_repeats` covering every window that occurs more than once.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalisation. All
    occurrences are treated equally, including overlapping ones in the same document, so no
    tie-breaking is needed. `leaves_per_group` is roughly the number of leaves a task holds in
    memory at once and never affects the result.

    Null, empty and short texts have no windows, and long texts are searched in full. Every row is
    a separate document regardless of its id, so duplicate rows count as repeats of each other.
    An empty table has no repeats.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    spark = docs.sparkSession
    candidates = with_unique_minimisers(docs, min_words).mapInArrow(
        partial(_extract_candidate_segments, min_words=min_words),
        f"{KEY_SCHEMA}, start int, hashes binary",
    )
    with workspace(spark) as materialize:
        occurrences = materialize(
            candidates.withColumn("digest", F.unhex(F.sha1("hashes")))
        )
        deduplicated = occurrences.groupBy("digest", "hashes").agg(
            (F.count("*") > 1).alias("copied")
        )
        segments = materialize(
            deduplicated.withColumn("stretch", F.monotonically_increasing_id())
        )
        windows = _repeated_windows(
            segments.drop("digest"), min_words, leaves_per_group, materialize
        )
        offsets_by_segment = windows.groupBy("stretch").agg(
            F.collect_list("offset").alias("offsets")
        )
        offsets_by_digest = segments.select("stretch", "digest").join(
            offsets_by_segment, "stretch"
        )
        doc_windows = occurrences.join(offsets_by_digest, "digest").withColumn(
            "offset", F.explode("offsets")
        )
        start = F.col("start") + F.col("offset")
        return store(
            doc_windows.select(
                *KEY_COLUMNS, start.alias("start"), (start + min_words).alias("end")
            )
        )
