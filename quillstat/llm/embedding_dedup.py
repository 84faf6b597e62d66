"""Exact near-duplicate detection for embeddings using a subspace pigeonhole join.

Unit vectors with cosine similarity at least t are within a squared distance of 2 - 2t. When they
are split into low-dimensional blocks, at least one block must be within its proportional share of
that distance budget. Each block is range-joined on a grid, and candidate pairs are verified on the
full vectors. A random rotation first spreads the variance evenly, so that no block is nearly
constant across vectors.

Blocks and grid use integer coordinates, with the budget widened to cover the rounding error. All
tasks therefore agree on which one reports a pair, and pairs never need to be materialized or
shuffled: a task returns only each vector's degree and a spanning forest.
"""

import math
from dataclasses import dataclass
from functools import cached_property, lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    sign,
    size,
    struct,
    to_json,
    unhex,
    xxhash64,
    zeroifnull,
)

from quillstat.llm.arrays import sizes_to_offsets, prepare_tasks, splitmix64
from quillstat.llm.groups import with_component_id
from quillstat.operators.joins import repartition_for_fan_out, lookup_join
from quillstat.sources.scratch import stage

BLOCK_DIMENSIONS = 8
STRIPE_ROWS = 2048

_SCALE = 1 << 14
_SPLITS_PER_AXIS = 2
_CELL_BITS = BLOCK_DIMENSIONS * _SPLITS_PER_AXIS
# Fraction of a cell's vectors in each half after a split. Vectors near the boundary go to both.
_FRACTION_PER_SPLIT = 0.6
_ROWS_PER_BATCH = 256


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, stripe_rows: int = STRIPE_ROWS
) -> DataFrame:
    """Match ``vec_id, embedding, label`` rows with equal labels and cosine >= ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows it matches),
    ``component_id`` (minimum id in its connected component) and ``kept`` (whether that is its own
    id). A task holds at most about ``2 * stripe_rows`` vectors, but counting the edges in a dense
    cluster takes time quadratic in the cluster size.

    A row has no matches if its label is null, or its vector is null, empty, all zeros, or contains
    a null or non-finite value. Vectors of different lengths never match. Duplicate rows match each
    other. Rows with a null id match normally but are ignored when choosing the component id.
    """
    if not -1 < min_cosine <= 1:
        raise ValueError("min_cosine must be above -1 and at most 1")
    prepare_tasks(vectors.sparkSession)
    input_df = vectors.select("vec_id", "label", "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = input_df.filter(col("label").isNotNull() & is_finite)
    valid_df = valid_df.filter(exists("embedding", lambda x: x != 0))
    distinct_df = valid_df.groupBy("label", "embedding").agg(count("*").alias("copies"))
    distinct_df = stage(distinct_df.withColumn("node", monotonically_increasing_id()))

    tile_results = stage(
        _join_tiles(_assign_tiles(distinct_df, min_cosine, stripe_rows), min_cosine)
    )
    degrees = tile_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    edges = tile_results.filter("node != leader").select("node", "leader")

    row_nodes = lookup_join(input_df, distinct_df, ["label", "embedding"], "left")
    row_nodes = stage(row_nodes.select("vec_id", "node", "copies"))
    clustered_df = with_component_id(
        row_nodes.filter(col("node").isNotNull()), edges, "vec_id"
    )
    degree = (zeroifnull("n_links") + col("copies") - 1).alias("n_links")
    clustered_df = lookup_join(clustered_df, degrees, "node", "left").select(
        "vec_id", degree, "component_id"
    )
    invalid_df = row_nodes.filter(col("node").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    return clustered_df.union(invalid_df).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


@dataclass(frozen=True)
class _Subspaces:
    """Rotation, distance budget and grid for one vector length. The grid is bisected ``depth`` times."""

    dimensions: int
    min_cosine: float
    depth: int

    @cached_property
    def rotation(self) -> np.ndarray:
        """A Hadamard matrix with random signs, padded to whole blocks. Exact for integer inputs."""
        rows = np.arange(self.dimensions)[:, None]
        columns = np.arange(
            max(BLOCK_DIMENSIONS, 1 << (self.dimensions - 1).bit_length())
        )
        return 1.0 - 2.0 * ((np.bitwise_count(rows & columns) + splitmix64(rows)) & 1)

    @property
    def budget(self) -> float:
        """The per-block squared distance threshold, in the units of ``blocks``."""
        radius = (
            _SCALE * math.sqrt(2 - 2 * self.min_cosine) + math.sqrt(self.dimensions) + 1
        )
        return BLOCK_DIMENSIONS * radius**2

    @cached_property
    def edges(self) -> list[np.ndarray]:
        """Per-axis bin edges that split a rotated coordinate into equal-probability intervals."""
        bin_edges = []
        for axis in range(BLOCK_DIMENSIONS):
            n_bins = 2 ** len(range(axis, self.depth, BLOCK_DIMENSIONS))
            quantiles = [
                round(NormalDist(0, _SCALE).inv_cdf(i / n_bins))
                for i in range(1, n_bins)
            ]
            bin_edges.append(np.array([-math.inf, *quantiles, math.inf]))
        return bin_edges

    def blocks(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Quantize and rotate the vectors, returning an array indexed by block, vector and axis."""
        rotated = np.rint(unit_vectors * _SCALE) @ self.rotation
        return (
            rotated.reshape(len(unit_vectors), -1, BLOCK_DIMENSIONS)
            .swapaxes(0, 1)
            .copy()
        )

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the grid cell containing each point of a block."""
        cells = np.zeros(len(points), np.int64)
        for axis, bin_edges in enumerate(self.edges[: self.depth]):
            cells |= (
                np.searchsorted(bin_edges[1:], points[:, axis], "right")
                << axis * _SPLITS_PER_AXIS
            )
        return cells

    def cells_near(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point index with all cells within half the radius, where a pair's midpoint can be."""
        point_indices = np.arange(len(points))
        cells = np.zeros(len(points), np.int64)
        sq_distances = np.zeros(len(points))
        for axis, bin_edges in enumerate(self.edges[: self.depth]):
            coords = points[point_indices, axis, None]
            gaps = np.maximum(
                np.maximum(bin_edges[:-1] - coords, coords - bin_edges[1:]), 0
            )
            next_sq_distances = sq_distances[:, None] + gaps**2
            row, interval = np.nonzero(next_sq_distances <= self.budget / 4)
            point_indices = point_indices[row]
            sq_distances = next_sq_distances[row, interval]
            cells = cells[row] | interval << axis * _SPLITS_PER_AXIS
        return point_indices, cells

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the points in a block that are within the distance budget."""
        thresholds = (self.budget - (left**2).sum(axis=1))[:, None]
        return (right**2).sum(axis=1) - (2 * left) @ right.T <= thresholds


@lru_cache(maxsize=4)
def _get_subspaces(dimensions: int, min_cosine: float, depth: int) -> _Subspaces:
    return _Subspaces(dimensions, min_cosine, depth)


def _normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.sqrt((values**2).sum(axis=1, keepdims=True))


def _assign_tiles(
    distinct_df: DataFrame, min_cosine: float, stripe_rows: int
) -> DataFrame:
    """Replicate each vector to its cells in every block, splitting skewed cells into stripe pairs."""

    @arrow_udf("array<long>")
    def find_nearby_cells(embeddings: pa.Array, depths: pa.Array) -> pa.Array:
        shapes = np.stack(
            [pc.list_value_length(embeddings).to_numpy(), depths.to_numpy()], axis=1
        )
        parent_indices = [np.empty(0, np.int64)]
        cell_ids = [np.empty(0, np.int64)]
        for dimensions, depth in np.unique(shapes, axis=0).tolist():
            rows = np.flatnonzero((shapes == (dimensions, depth)).all(axis=1))
            subspaces = _get_subspaces(dimensions, min_cosine, depth)
            for block, points in enumerate(
                subspaces.blocks(_normalize_vectors(embeddings.take(rows)))
            ):
                point_indices, nearby_cells = subspaces.cells_near(points)
                parent_indices.append(rows[point_indices])
                cell_ids.append(block << _CELL_BITS | nearby_cells)
        parent_indices = np.concatenate(parent_indices)
        cell_ids = np.concatenate(cell_ids)
        offsets = sizes_to_offsets(
            np.bincount(parent_indices, minlength=len(embeddings))
        )
        return pa.ListArray.from_arrays(
            offsets, cell_ids[np.argsort(parent_indices, kind="stable")]
        )

    n_splits = ceil(log(1 / _FRACTION_PER_SPLIT, count("*") / stripe_rows))
    depth = least(greatest(n_splits, lit(0)), lit(_CELL_BITS)).alias("depth")
    with_depth_df = lookup_join(
        distinct_df, stage(distinct_df.groupBy("label").agg(depth)), "label"
    )
    assigned_df = stage(
        with_depth_df.withColumn("cells", find_nearby_cells("embedding", "depth"))
    )
    assigned_df = assigned_df.select(
        "*", size("embedding").alias("dimensions"), explode("cells")
    )
    assigned_df = assigned_df.withColumnRenamed("col", "cell").drop("cells")

    cell_keys = ["label", "dimensions", "cell"]
    cell_counts = assigned_df.groupBy(cell_keys).count().filter("count > 1")
    stripe_counts = stage(
        cell_counts.select(
            *cell_keys, ceil(col("count") / stripe_rows).alias("stripes")
        )
    )
    striped_df = lookup_join(assigned_df, stripe_counts, cell_keys).select(
        "*",
        pmod(xxhash64("node"), "stripes").alias("stripe"),
        explode(sequence(lit(0), col("stripes") - 1)).alias("partner"),
    )
    low = least("stripe", "partner")
    high = greatest("stripe", "partner")
    tile_key = md5(to_json(struct(*cell_keys, low.alias("low"), high.alias("high"))))
    side = sign(col("stripe") - col("partner")).cast("int")
    columns = "node", "copies", "embedding", "depth", "cell"
    return striped_df.select(
        unhex(tile_key).alias("tile"), side.alias("side"), *columns
    )


def _join_tiles(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``node, n_links, leader`` per tile for each vector with an edge in that tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        nodes, copies, side = (
            tile[name].to_numpy() for name in ("node", "copies", "side")
        )
        unit_vectors = _normalize_vectors(tile["embedding"])
        subspaces = _get_subspaces(
            unit_vectors.shape[1], min_cosine, tile["depth"][0].as_py()
        )
        blocks = subspaces.blocks(unit_vectors)
        cell = tile["cell"][0].as_py()

        degrees = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        for start in range(0, len(left), _ROWS_PER_BATCH):
            rows = left[start : start + _ROWS_PER_BATCH]
            columns = right if side[0] else right[start:]
            src, dst = _find_cell_edges(
                subspaces, unit_vectors, blocks, cell, rows, columns
            )
            if not side[0]:
                src, dst = src[src < dst], dst[src < dst]
            np.add.at(degrees, src, copies[dst])
            np.add.at(degrees, dst, copies[src])
            roots = _merge_components(roots, src, dst)
        result = pa.table({"node": nodes, "n_links": degrees, "leader": nodes[roots]})
        return result.filter(degrees > 0)

    grouped = repartition_for_fan_out(tiles, "tile").groupBy("tile")
    return grouped.applyInArrow(join_tile, "node long, n_links long, leader long")


def _find_cell_edges(
    subspaces: _Subspaces,
    unit_vectors: np.ndarray,
    blocks: np.ndarray,
    cell: int,
    rows: np.ndarray,
    columns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges whose midpoint is in this cell and that are close in its block but no earlier one."""
    block, cell = divmod(cell, 1 << _CELL_BITS)
    points = blocks[block]
    pair_mask = subspaces.are_close(points[rows], points[columns]) & (
        rows[:, None] != columns
    )
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    rows = rows[row_mask]
    columns = columns[column_mask]
    pair_mask = pair_mask[row_mask][:, column_mask]
    for earlier_block in blocks[:block]:
        if pair_mask.any():
            pair_mask &= ~subspaces.are_close(
                earlier_block[rows], earlier_block[columns]
            )
    if pair_mask.any():
        pair_mask &= (
            unit_vectors[rows] @ unit_vectors[columns].T >= subspaces.min_cosine
        )
    row, column = np.nonzero(pair_mask)
    src, dst = rows[row], columns[column]
    midpoint_in_cell = subspaces.cell_of((points[src] + points[dst]) / 2) == cell
    return src[midpoint_in_cell], dst[midpoint_in_cell]


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each vector's union-find root after adding the edges between ``src`` and ``dst``."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
