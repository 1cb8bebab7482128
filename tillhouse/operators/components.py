"""Connected components using joins and aggregations.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). It converges in few iterations even on long paths, and never increases
the edge count. Between iterations, each task applies path compression to the edges in its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.runtime import materialize

# One million edges at Spark's default Arrow batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots have no row of their own.

    ``edge_list`` has two columns, the endpoints of each edge.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    edges = edges.filter(col("node") != col("root")).distinct()
    while True:
        edges = materialize(
            edges.mapInArrow(_compress_paths, edges.schema), "components"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run in-memory union-find over the given edges and return each node's updated root (its component's minimum)."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with direct edges to the minimum node reachable within that chunk."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = pa.chunked_array(
            [batch[column] for column in ("node", "root") for batch in chunk]
        )
        nodes = pc.unique(endpoints).sort()
        roots = union_components(
            np.arange(len(nodes)),
            *np.asarray(pc.index_in(endpoints, nodes)).reshape(2, -1),
        )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_lookup(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("edges") > 1)).isEmpty()
