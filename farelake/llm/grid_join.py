"""Near-duplicate embedding detection with an epsilon grid order join (Böhm et al., SIGMOD 2001).

Two unit vectors have cosine similarity of at least `c` if and only if their distance is at most
`epsilon = sqrt(2 - 2c)`. Distinct vectors are projected onto the leading principal axes and sorted
by grid cell, with cell width epsilon. Intervals of the sorted sequence are then joined recursively.
Projection never increases a distance, so interval pairs whose bounding boxes are more than epsilon
apart can be pruned. The recursion runs as a few DataFrame joins down to block level, then continues
in one task per block pair.

The join is exact. Pruning is effective when a few axes explain most of the variance, but negligible
when the vectors are spread evenly over many dimensions.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import Batches, from_blobs, to_list_array, run_offsets
from farelake.llm.components import label_components, union_links
from farelake.llm.tables import Materializer, store, task_count, workspace
from farelake.operators.joins import broadcast_if_small, union_all

_FAN_OUT = 8
_LEAF_VECTORS = 512
_VECTORS_PER_TASK = 200_000
# Well above the rounding error of a squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-9
_CHUNK_SCHEMA = (
    "block long, rank long, low array<double>, high array<double>, "
    "node binary, n_copies binary, vector binary"
)
_MATCH_SCHEMA = "node long, root long, n_links long"


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled float64 vectors and their squared norms.

    Scaling by powers of two is exact and prevents overflow.
    """
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.einsum("ij,ij->i", vectors, vectors)


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors, squared_norms = _rescale_vectors(vectors)
    return vectors / np.sqrt(squared_norms)[:, None]


def _compute_moments(batches: Batches) -> Batches:
    """Sum the outer products of the unit vectors, each prefixed with a constant 1."""
    total = 0
    for batch in batches:
        augmented = np.pad(
            _normalise_vectors(_to_matrix(batch["vector"])),
            ((0, 0), (1, 0)),
            constant_values=1,
        )
        total = total + augmented.T @ augmented
    if np.ndim(total):
        yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})


def principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the top `n_axes` principal axes of the normalised vectors as matrix columns."""
    partials = vectors.select("vector").mapInArrow(
        _compute_moments, "place long, value double"
    )
    sums = (
        partials.groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    moments = sums["value"].to_numpy().reshape(math.isqrt(len(sums)), -1)
    mean = moments[0, 1:] / moments[0, 0]
    _, axes = np.linalg.eigh(moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean))
    return axes[:, ::-1][:, :n_axes]


def _assign_grid_cells(batches: Batches, axes: np.ndarray, epsilon: float) -> Batches:
    for batch in batches:
        cells = np.floor(
            _normalise_vectors(_to_matrix(batch["vector"])) @ axes / epsilon
        ).astype(np.int32)
        offsets = cells.shape[1] * np.arange(len(batch) + 1)
        yield batch.append_column("cell", to_list_array(offsets, cells.ravel()))


def _pack_chunks(batches: Batches, axes: np.ndarray) -> Batches:
    for batch in batches:
        for start, end in pairwise(run_offsets(batch["block"].to_numpy())):
            rows = batch[start:end]
            vectors = _to_matrix(rows["vector"])
            points = _normalise_vectors(vectors) @ axes
            yield pa.record_batch(
                {
                    **{name: rows[name][:1] for name in ("block", "rank")},
                    "low": [points.min(axis=0)],
                    "high": [points.max(axis=0)],
                    **{
                        name: [rows[name].to_numpy().tobytes()]
                        for name in ("node", "n_copies")
                    },
                    "vector": [vectors.tobytes()],
                }
            )


def build_grid_blocks(
    vectors: DataFrame,
    axes: np.ndarray,
    epsilon: float,
    block_size: int,
    materialize: Materializer,
) -> DataFrame:
    """Sort vectors in grid order and pack them into block chunks with bounds `low` and `high`.

    Blocks are split by rank, so a skewed cell is spread over many blocks. A block has a chunk from
    each partition it spans, which avoids a second shuffle of the vectors.
    """
    spark = vectors.sparkSession
    schema = f"{vectors.schema.toDDL()}, cell array<int>"
    with_cells = vectors.mapInArrow(
        partial(_assign_grid_cells, axes=axes, epsilon=epsilon), schema
    )
    ordered = with_cells.repartitionByRange("cell", "node").sortWithinPartitions(
        "cell", "node"
    )
    rank_columns = {
        "range": F.spark_partition_id(),
        "rank": F.monotonically_increasing_id(),
    }
    ordered = materialize(ordered.withColumns(rank_columns).drop("cell"))

    partitions = sorted(
        ordered.groupBy("range").agg(F.min("rank"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partitions), initial=0)
    shifts = [
        {"range": row[0], "shift": start - row[1]}
        for row, start in zip(partitions, starts)
    ]
    lookup = broadcast_if_small(
        spark.createDataFrame(pa.Table.from_pylist(shifts)), len(shifts)
    )
    block = F.floor((F.col("rank") + F.col("shift")) / block_size)
    with_blocks = ordered.join(lookup, "range").withColumn("block", block)
    return materialize(
        with_blocks.mapInArrow(partial(_pack_chunks, axes=axes), _CHUNK_SCHEMA)
    )


def find_candidate_block_pairs(
    blocks: DataFrame, n_axes: int, epsilon: float
) -> DataFrame:
    """Return block pairs (`one <= other`) whose bounding boxes are at most `epsilon` apart."""
    n_blocks = blocks.agg(F.max("block") + 1).first()[0]
    widths = [1]
    while widths[-1] * _FAN_OUT < n_blocks:
        widths.append(widths[-1] * _FAN_OUT)
    low = F.array(*(F.min(F.col("low")[axis]) for axis in range(n_axes)))
    high = F.array(*(F.max(F.col("high")[axis]) for axis in range(n_axes)))
    gaps_above = F.zip_with("one_low", "other_high", lambda lower, upper: lower - upper)
    gaps_below = F.zip_with("other_low", "one_high", lambda lower, upper: lower - upper)
    gaps = F.zip_with(gaps_above, gaps_below, lambda x, y: F.greatest(x, y, F.lit(0.0)))
    is_close = (
        F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap) <= epsilon**2
    )

    pairs = blocks.sparkSession.range(1).select("id", "id").toDF("one", "other")
    for width in reversed(widths):
        boxes = blocks.groupBy(F.floor(F.col("block") / width)).agg(low, high)
        for side in ("one", "other"):
            start = F.col(side) * _FAN_OUT
            pairs = pairs.withColumn(
                side, F.explode(F.sequence(start, start + _FAN_OUT - 1))
            )
            side_boxes = boxes.toDF(side, f"{side}_low", f"{side}_high")
            pairs = pairs.join(
                broadcast_if_small(side_boxes, n_axes * n_blocks // width), side
            )
        pairs = pairs.where((F.col("one") <= F.col("other")) & is_close).select(
            "one", "other"
        )
        pairs = pairs.hint("rebalance")
    return pairs


def find_candidate_intervals(
    points: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield leaf interval pairs from `left` and `right` with bounding boxes within `epsilon`."""
    lhs, rhs = points[left], points[right]
    gaps = np.maximum(
        lhs.min(axis=0) - rhs.max(axis=0), rhs.min(axis=0) - lhs.max(axis=0)
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    if max(len(lhs), len(rhs)) <= _LEAF_VECTORS:
        yield left, right
        return
    longer, shorter = (left, right) if len(lhs) >= len(rhs) else (right, left)
    middle = (longer.start + longer.stop) // 2
    head = slice(longer.start, middle)
    tail = slice(middle, longer.stop)
    self_join_pairs = [(head, head), (head, tail), (tail, tail)]
    for pair in (
        self_join_pairs if left == right else [(head, shorter), (tail, shorter)]
    ):
        yield from find_candidate_intervals(points, *pair, epsilon)


def _cosine_to_epsilon(min_cosine: float) -> float:
    return math.sqrt(2 - 2 * min_cosine + _ROUNDING_TOLERANCE)


def _join_blocks(chunks: pa.Table, axes: np.ndarray, min_cosine: float) -> pa.Table:
    """Join two blocks, or self-join one, on cosine similarity.

    Return each matched vector's local component root and the number of rows it links to.
    """
    chunks = chunks.sort_by("rank")
    offsets, nodes = from_blobs(chunks["node"], np.int64)
    n_copies = from_blobs(chunks["n_copies"], np.int64)[1]
    raw_bytes = from_blobs(chunks["vector"], np.uint8)[1].reshape(len(nodes), -1)
    vectors, squared_norms = _rescale_vectors(
        raw_bytes.view(f"f{raw_bytes.shape[1] // len(axes)}")
    )
    unit_vectors = vectors / np.sqrt(squared_norms)[:, None]
    block_offsets = offsets[run_offsets(chunks["block"].to_numpy())].tolist()
    left_block = slice(*block_offsets[:2])
    right_block = slice(*block_offsets[-2:])

    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    points = np.asfortranarray(unit_vectors @ axes)
    for left, right in find_candidate_intervals(
        points, left_block, right_block, _cosine_to_epsilon(min_cosine)
    ):
        is_close = (
            unit_vectors[left] @ unit_vectors[right].T
            >= min_cosine - _ROUNDING_TOLERANCE
        )
        if left == right:
            is_close = np.triu(is_close, 1)
        rows = np.flatnonzero(is_close.any(axis=1))
        cols = np.flatnonzero(is_close.any(axis=0))
        is_close = is_close[np.ix_(rows, cols)]
        rows = rows + left.start
        cols = cols + right.start
        # Normalisation adds rounding error, so verify candidates against the unnormalised vectors.
        norms = np.sqrt(np.outer(squared_norms[rows], squared_norms[cols]))
        cosines = vectors[rows] @ vectors[cols].T / norms
        is_match = is_close & (cosines >= min_cosine)
        n_links[rows] += is_match @ n_copies[cols]
        n_links[cols] += n_copies[rows] @ is_match
        row_idx, col_idx = np.nonzero(is_match & (roots[rows, None] != roots[cols]))
        roots = union_links(roots, rows[row_idx], cols[col_idx])
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _find_matches(
    vectors: DataFrame,
    min_cosine: float,
    n_axes: int,
    block_size: int,
    materialize: Materializer,
) -> DataFrame:
    axes = principal_axes(vectors, n_axes)
    epsilon = _cosine_to_epsilon(min_cosine)
    blocks = build_grid_blocks(
        vectors.select("node", "n_copies", "vector"),
        axes,
        epsilon,
        block_size,
        materialize,
    )
    pairs = find_candidate_block_pairs(blocks, axes.shape[1], epsilon)
    pair_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("one", "other")))
    )
    grouped = pair_blocks.join(blocks.drop("low", "high"), "block").groupBy(
        "one", "other"
    )
    return grouped.applyInArrow(
        lambda pair: _join_blocks(pair, axes, min_cosine), _MATCH_SCHEMA
    )


def find_near_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    n_axes: int = 16,
    block_size: int = 8192,
) -> DataFrame:
    """Return `vec_id`, `n_links` and `component_id` for each input row (`vec_id`, `embedding`).

    Two rows are linked if their double-precision cosine similarity is at least `min_cosine`
    (inclusive). `n_links` counts a row's direct links, and `component_id` is the smallest id in its
    connected component. The grid has `n_axes` dimensions. Neither `n_axes` nor `block_size` affects
    the result.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Vectors of different lengths are not linked to each other, while duplicate rows are. Rows with a
    null id can be linked, but are ignored when choosing the component id. Other columns are
    ignored, and empty input returns an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    spark = embeddings.sparkSession
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    with workspace(spark) as materialize:
        by_vector = rows.where(_is_valid_vector(F.col("vector"))).groupBy("vector")
        nodes = by_vector.agg(
            F.count("*").alias("n_copies"), F.min("vec_id").alias("first_id")
        )
        n_tasks = task_count(spark, rows.count(), _VECTORS_PER_TASK)
        nodes = materialize(
            nodes.coalesce(n_tasks).withColumn("node", F.monotonically_increasing_id())
        )
        dim_counts = (
            nodes.groupBy(F.size("vector")).count().where(F.col("count") > 1).collect()
        )
        match_dfs = [
            _find_matches(
                nodes.where(F.size("vector") == dim),
                min_cosine,
                n_axes,
                block_size,
                materialize,
            )
            for dim, _ in dim_counts
        ]
        matches = materialize(
            union_all(match_dfs or [spark.createDataFrame([], _MATCH_SCHEMA)])
        )
        labels = label_components(
            nodes.select("node", "first_id"),
            matches.toDF("left", "right", "n_links"),
            materialize,
        )
        degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        n_links = (F.zeroifnull("n_links") + F.col("n_copies") - 1).alias("n_links")
        linked = nodes.join(labels, "node").join(degrees, "node", "left")
        linked = store(
            linked.select("vector", n_links, "component_id")
            .where("n_links > 0")
            .coalesce(n_tasks)
        )
    return rows.join(linked, "vector", "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
