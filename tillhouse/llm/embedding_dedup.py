"""Find near-duplicate embeddings with an exact subspace pigeonhole join.

Unit vectors with cosine similarity at least t have a squared distance of at most 2 - 2t. After they are
rotated and split into low-dimensional blocks, at least one block must be within its share of that
bound. Each block is range-joined on a grid: a vector is a host (build side) in its own cell and probes
the cells within the search radius. Candidates are verified on the original values in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from tillhouse.functions.vectors import as_matrix, is_valid_vector
from tillhouse.llm.blocks import with_columns
from tillhouse.llm.linking import (
    find_skewed_buckets,
    salt_into_tiles,
    sample_for_skew,
    with_component_ids,
)
from tillhouse.operators.components import union_components
from tillhouse.operators.joins import join_lookup
from tillhouse.runtime import materialize, get_shuffle_partition_count

_CELL_COLUMNS = ["dimensions", "block", "cell"]
_CELL_SCHEMA = "dimensions int, block int, cell long, is_host boolean"
# Rotated coordinates are quantised to multiples of 1/_STEPS. This makes squared distances exact
# in single precision, so all tasks agree on the first block in which a pair is a candidate.
_STEPS = 1_024
_PROBES_PER_HOST = 4
_VALUES_PER_BATCH = 1 << 20


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    block_dimensions: int = 16,
    cell_rows: int = 8_192,
) -> DataFrame:
    """Link ``embedding`` vectors with cosine similarity of at least ``min_cosine`` into connected components.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the minimum id in its component) and ``kept`` (whether the two ids are equal).
    ``block_dimensions`` and ``cell_rows``, the target rows per grid cell, only affect performance.
    Identical vectors are deduplicated before the search, and skewed cells are split across tasks.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different lengths. Duplicate rows link to each other. A row with a null id
    can connect other rows, but never supplies a component id and is never kept.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    is_valid = coalesce(is_valid_vector("embedding"), lit(False))
    distinct = rows.filter(is_valid).groupBy("embedding")
    distinct = distinct.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(
        distinct.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    grid_bits = math.ceil(math.log2(max(nodes.count() / cell_rows, 1)))
    edges = materialize(
        _find_edges(
            nodes, _SubspaceJoin(min_cosine, block_dimensions, grid_bits), cell_rows
        ),
        "links",
    )
    neighbour_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = with_component_ids(
        nodes.select("node", "first_id"), edges.select("node", "root")
    )
    results = nodes.join(components, "node").join(neighbour_counts, "node", "left")
    n_links = col("copies") - 1 + coalesce("partners", lit(0))
    results = results.select("embedding", n_links.alias("n_links"), "component_id")

    valid_rows = join_lookup(rows.filter(is_valid), results, ["embedding"]).drop(
        "embedding"
    )
    invalid_rows = rows.filter(~is_valid).select(
        "vec_id", lit(0).alias("n_links"), col("vec_id").alias("component_id")
    )
    is_representative = coalesce(col("vec_id") == col("component_id"), lit(False))
    return valid_rows.unionByName(invalid_rows).withColumn("kept", is_representative)


def _find_edges(nodes: DataFrame, join: _SubspaceJoin, cell_rows: int) -> DataFrame:
    """Return the neighbour count (``partners``) and local component ``root`` of each linked ``node`` per tile."""
    node_vectors = nodes.select("node", "copies", "embedding")

    def assign_cells(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            join.deal_out, f"{node_vectors.schema.toDDL()}, {_CELL_SCHEMA}"
        )

    max_hosts = 2 * cell_rows
    sample, weight = sample_for_skew(node_vectors, max_hosts)
    skewed_cells = find_skewed_buckets(
        assign_cells(sample),
        weight,
        _CELL_COLUMNS,
        max_hosts,
        _PROBES_PER_HOST * max_hosts,
    )
    tiles = salt_into_tiles(
        assign_cells(node_vectors), skewed_cells, _CELL_COLUMNS
    ).repartition(
        get_shuffle_partition_count(nodes.sparkSession), *_CELL_COLUMNS, "tile"
    )
    return tiles.groupBy(*_CELL_COLUMNS, "tile").applyInArrow(
        lambda tile: join.search(tile), "node long, root long, partners long"
    )


@dataclass(frozen=True)
class _SubspaceJoin:
    """Executor-side cell assignment and tile search. Each block's grid has ``2 ** halvings`` cells."""

    min_cosine: float
    block_dimensions: int
    halvings: int

    def deal_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each vector to its own cell and the cells it probes, for every block."""
        for batch in batches:
            lengths = np.asarray(batch["embedding"].value_lengths())
            for dimensions in np.unique(lengths).tolist():
                length_group = batch.filter(lengths == dimensions)
                chunk_size = max(_VALUES_PER_BATCH // (dimensions << self.halvings), 1)
                for chunk in (
                    length_group[start : start + chunk_size]
                    for start in range(0, len(length_group), chunk_size)
                ):
                    for block, (points, max_sq_dist) in enumerate(
                        self._blocks(_rescale(chunk["embedding"]))
                    ):
                        rows, cells, is_host = self._visits(
                            points, max_sq_dist, dimensions
                        )
                        yield with_columns(
                            chunk.take(rows),
                            dimensions=np.full(len(rows), dimensions, np.int32),
                            block=np.full(len(rows), block, np.int32),
                            cell=cells,
                            is_host=is_host,
                        )

    def search(self, tile: pa.Table) -> pa.Table:
        """Compute a tile's neighbour counts and connected components without building its full edge list."""
        nodes = np.asarray(tile["node"])
        copies = np.asarray(tile["copies"])
        roots = np.arange(len(nodes))
        neighbour_counts = np.zeros(len(nodes), np.int64)
        for probes, hosts in self._linked_pairs(tile):
            np.add.at(neighbour_counts, probes, copies[hosts])
            np.add.at(neighbour_counts, hosts, copies[probes])
            roots = union_components(roots, probes, hosts)
        return pa.table(
            {"node": nodes, "root": nodes[roots], "partners": neighbour_counts}
        ).filter(neighbour_counts > 0)

    def _linked_pairs(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching pairs in bounded batches, skipping pairs that are candidates in an earlier block."""
        nodes = np.asarray(tile["node"])
        is_host = np.asarray(tile["is_host"])
        vectors = _rescale(tile["embedding"])
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        *earlier_blocks, (points, max_sq_dist) = self._blocks(vectors)[
            : tile["block"][0].as_py() + 1
        ]
        in_own_cell = (
            self._home_cells(points, vectors.shape[1]) == tile["cell"][0].as_py()
        )
        all_hosts = np.flatnonzero(is_host)
        all_probes = np.flatnonzero(tile["is_probe"])
        host_points = points[all_hosts]
        chunk_size = max(_VALUES_PER_BATCH // max(len(all_hosts), 1), 1)
        for start in range(0, len(all_probes), chunk_size):
            probes = all_probes[start : start + chunk_size]
            is_candidate = _within_distance(points[probes], host_points, max_sq_dist)
            # Pairs within the same cell appear in both directions, so keep only one.
            is_candidate &= ~in_own_cell[probes, None] | (
                nodes[probes, None] < nodes[all_hosts]
            )
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            probes = probes[rows]
            hosts = all_hosts[columns]
            is_candidate = is_candidate[rows][:, columns]
            for earlier_points, earlier_max_sq_dist in earlier_blocks:
                is_candidate &= ~_within_distance(
                    earlier_points[probes], earlier_points[hosts], earlier_max_sq_dist
                )
            cosines = (
                vectors[probes]
                @ vectors[hosts].T
                / np.outer(norms[probes], norms[hosts])
            )
            rows, columns = np.nonzero(is_candidate & (cosines >= self.min_cosine))
            yield probes[rows], hosts[columns]

    def _blocks(self, vectors: np.ndarray) -> list[tuple[np.ndarray, float]]:
        """Return each block's quantised coordinates and squared distance threshold, allowing for rounding error."""
        rotated = _hadamard_rotate(
            vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        )
        points = np.rint(rotated * _STEPS).astype(np.float32)
        axis_radius = (
            _STEPS * math.sqrt((2 - 2 * self.min_cosine) / points.shape[1]) + 1
        )
        blocks = np.hsplit(
            points, range(self.block_dimensions, points.shape[1], self.block_dimensions)
        )
        return [(block, math.ceil(block.shape[1] * axis_radius**2)) for block in blocks]

    def _grid(self, n_axes: int, dimensions: int) -> list[np.ndarray]:
        """Return a block's bin edges per axis, at the quantiles expected for uniformly distributed unit vectors."""
        distribution = NormalDist(0, _STEPS / math.sqrt(_next_power_of_two(dimensions)))
        bin_counts = [
            2 ** len(range(axis, self.halvings, n_axes))
            for axis in range(min(n_axes, self.halvings))
        ]
        return [
            np.array([-np.inf, *distribution.quantiles(count), np.inf])
            for count in bin_counts
        ]

    def _home_cells(self, points: np.ndarray, dimensions: int) -> np.ndarray:
        cells = np.zeros(len(points), np.int64)
        for axis, edges in enumerate(self._grid(points.shape[1], dimensions)):
            cells = (
                cells * (len(edges) - 1) + np.searchsorted(edges, points[:, axis]) - 1
            )
        return cells

    def _visits(
        self, points: np.ndarray, max_sq_dist: float, dimensions: int
    ) -> tuple[np.ndarray, ...]:
        """Return (row, cell, is_host) arrays for the cells each point must probe, including its own."""
        rows = np.arange(len(points))
        cells = np.zeros(len(points), np.int64)
        sq_dist = np.zeros(len(points))
        for axis, edges in enumerate(self._grid(points.shape[1], dimensions)):
            coords = points[rows, axis, None]
            sq_dist = (
                sq_dist[:, None]
                + (coords - np.clip(coords, edges[:-1], edges[1:])) ** 2
            )
            in_range, bins = np.nonzero(sq_dist <= max_sq_dist)
            rows = rows[in_range]
            cells = cells[in_range] * (len(edges) - 1) + bins
            sq_dist = sq_dist[in_range, bins]
        own_cells = self._home_cells(points, dimensions)[rows]
        # Probe each pair of cells in one direction only, chosen to balance the load across cells.
        should_probe = (cells == own_cells) | (
            (cells < own_cells) ^ (np.bitwise_count(cells ^ own_cells) % 2 == 1)
        )
        return (
            rows[should_probe],
            cells[should_probe],
            (cells == own_cells)[should_probe],
        )


def _rescale(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosine similarity and avoids overflow when squaring."""
    matrix = as_matrix(embeddings)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _next_power_of_two(dimensions: int) -> int:
    return 1 << (dimensions - 1).bit_length()


def _hadamard_rotate(vectors: np.ndarray) -> np.ndarray:
    """Apply a randomised Hadamard rotation to balance variance across axes. Results are bit-identical across tasks."""
    count, dimensions = vectors.shape
    width = _next_power_of_two(dimensions)
    columns = np.zeros((width, count))
    columns[:dimensions] = (
        vectors * np.random.default_rng(0).choice([-1.0, 1.0], dimensions)
    ).T
    for level in range(width.bit_length() - 1):
        pairs = columns.reshape(-1, 2, count << level)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
    return columns.T / math.sqrt(width)


def _within_distance(
    left: np.ndarray, right: np.ndarray, max_sq_dist: float
) -> np.ndarray:
    """Return a mask of the (``left``, ``right``) point pairs with squared distance at most ``max_sq_dist``."""
    return (
        2 * left @ right.T - np.vecdot(right, right)
        >= np.vecdot(left, left)[:, None] - max_sq_dist
    )
