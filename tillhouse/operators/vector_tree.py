"""Approximate nearest neighbour search using a hierarchical k-means tree on Spark.

Vectors are deduplicated before indexing. The root and every oversized node are split into clusters
whose centroids are computed from all of the node's vectors, so leaf size stays bounded as the table grows.

A search probes each query's nearest leaves and doubles the probe count until the results converge.
Well clustered data needs few probes, while poorly clustered data uses more to preserve recall.
Queries are routed to leaves map-side, so a query vector is shuffled only to the leaves that
it probes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count as counting

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.functions import vectors
from tillhouse.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_lookup,
)
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.similarity import find_top_matches, match_schema
from tillhouse.operators.tiles import (
    MAX_BROADCAST_BYTES,
    TILE_ROWS,
    apply_broadcast_or_tiled,
    apply_to_tiles,
)
from tillhouse.runtime import collect_if_small, materialize

SPLIT_SCHEMA = "node string, child string, centre array<float>"
LEAF_SCHEMA = "profile_id bigint, node string, width int, embedding binary"
DUPLICATE_SCHEMA = "first_id bigint, profile_id bigint"

_MAX_LEVELS = 32
_MAX_LISTED_LEAVES = 1_000
_SEARCH_TILE_ROWS = 4 * TILE_ROWS
# Sum coordinates as fixed-point integers so that centroids don't depend on row order.
_FIXED_POINT_SCALE = 2**22
# Measured as a squared distance, which is twice the corresponding difference in cosine similarity.
_CENTRE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class TreeConfig:
    """Settings for splitting nodes with more than ``max_leaf`` vectors into children of about half that limit.

    ``min_children`` and ``max_children`` bound the fan-out. ``passes`` is the number of k-means iterations.
    """

    max_leaf: int = 8_192
    min_children: int = 8
    max_children: int = 256
    passes: int = 2
    max_broadcast_centres: int = TILE_ROWS

    def children(self, size: Column) -> Column:
        return least(
            greatest(ceil(2 * size / self.max_leaf), lit(self.min_children)),
            lit(self.max_children),
        )


@dataclass(frozen=True)
class VectorTree:
    levels: list[DataFrame]
    """The children and centroids of the nodes split at each level."""
    leaves: DataFrame
    """One row per distinct packed vector, with its lowest profile id and its leaf ``node``."""
    copies: DataFrame
    """A mapping from every profile to ``first_id``, the lowest profile id with the same vector."""


def build_tree(
    profiles: DataFrame, config: TreeConfig = TreeConfig(), groups: tuple[str, ...] = ()
) -> VectorTree:
    """Index all valid profile vectors. Only vectors with the same dimension and ``groups`` values are compared."""
    vectors_df = _assign_root_nodes(profiles, "profile_id", *groups)
    fingerprint = sha2(concat(col("node").cast("binary"), "embedding"), 256).alias(
        "fingerprint"
    )
    vectors_df = materialize(vectors_df.select("*", fingerprint), "vectors")
    members = _deduplicate_vectors(vectors_df)
    first_ids = members.select("fingerprint", col("profile_id").alias("first_id"))
    id_mapping = join_lookup(vectors_df, first_ids, ["fingerprint"]).select(
        "first_id", "profile_id"
    )

    members = members.select("profile_id", "node", "width", "embedding")
    levels = []
    leaf_dfs = []
    while len(levels) <= _MAX_LEVELS:
        node_sizes = (
            members.groupBy("node")
            .count()
            .filter(col("count") > (config.max_leaf if levels else 0))
        )
        nodes_to_split = broadcast_if_small(
            node_sizes.select("node", config.children(col("count")).alias("children"))
        )
        if nodes_to_split.isEmpty():
            return VectorTree(
                levels,
                reduce(lambda left, right: left.union(right), leaf_dfs, members),
                id_mapping,
            )
        if levels:
            leaf_dfs.append(join_lookup(members, nodes_to_split, ["node"], "left_anti"))
        members = join_lookup(members, nodes_to_split, ["node"])
        levels.append(_fit_splits(members, config))
        members = members.drop("children")
        reassigned = apply_broadcast_or_tiled(
            members,
            levels[-1],
            "node",
            _assign_to_children,
            members.schema,
            config.max_broadcast_centres,
        )
        members = materialize(reassigned, "vectors")
    raise RuntimeError(
        f"Some nodes still have over {config.max_leaf} vectors after {_MAX_LEVELS} splits"
    )


def search_tree(
    tree: VectorTree,
    queries: DataFrame,
    count: int = 10,
    convergence_threshold: float = 0.02,
) -> DataFrame:
    """Return the approximate top ``count`` most similar profiles for each query.

    The search stops once doubling the probes changes at most a ``convergence_threshold`` fraction of all results.
    """
    root_queries = materialize(_assign_root_nodes(queries, "question_id"), "questions")
    return _expand_duplicates(
        _find_nearest_vectors(
            tree, root_queries, count, convergence_threshold, first_probes=2
        ),
        tree,
        count,
    )


def similar_profiles(
    profiles: DataFrame,
    count: int = 5,
    config: TreeConfig = TreeConfig(),
    convergence_threshold: float = 0.05,
) -> DataFrame:
    """Return each profile's approximate nearest neighbours of the same kind. Duplicate vectors are searched once."""
    tree = build_tree(profiles, config, groups=("kind",))
    root_vectors = tree.leaves.withColumn("node", substring_index("node", "/", 1))
    # Fetch one extra neighbour, since each profile also matches itself.
    nearest = _find_nearest_vectors(
        tree,
        root_vectors.withColumnRenamed("profile_id", "question_id"),
        count + 1,
        convergence_threshold,
    )
    top_matches = (
        _expand_duplicates(nearest, tree, count + 1)
        .drop("place")
        .toDF("first_id", "neighbor_id", "score")
    )
    pairs = (
        join_lookup(tree.copies, top_matches, ["first_id"])
        .filter("profile_id != neighbor_id")
        .drop("first_id")
    )
    return top_n_per_group(pairs, "profile_id", [desc("score"), "neighbor_id"], count)


def _assign_root_nodes(df: DataFrame, id_column: str, *groups: str) -> DataFrame:
    """Pack the valid vectors and assign each a root ``node`` based on its dimension and ``groups`` values."""
    dimension = F.size("embedding")
    root = concat_ws(":", dimension, *map(F.hex, groups))
    valid_df = df.filter(vectors.is_valid_vector("embedding"))
    vectors_df = valid_df.select(
        id_column,
        root.alias("node"),
        dimension.alias("width"),
        col("embedding").cast("array<float>"),
    )

    def pack_embeddings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("embedding").append_column(
                "embedding", vectors.pack_vectors(batch["embedding"])
            )

    return vectors_df.mapInArrow(
        pack_embeddings,
        vectors_df.withColumn("embedding", lit(None).cast("binary")).schema,
    )


def _deduplicate_vectors(vectors_df: DataFrame) -> DataFrame:
    """Keep the row with the lowest id per ``fingerprint``. If duplicates are few, only those rows are shuffled."""

    def keep_lowest_id(df: DataFrame) -> DataFrame:
        return materialize(
            top_n_per_group(df, "fingerprint", ["profile_id"], 1).drop("place"),
            "vectors",
        )

    duplicate_keys = (
        vectors_df.groupBy("fingerprint").count().filter(col("count") > 1).drop("count")
    )
    collected_keys = collect_if_small(duplicate_keys, MAX_BROADCAST_ROWS)
    if collected_keys is None:
        return keep_lowest_id(vectors_df)
    duplicate_keys = broadcast(vectors_df.sparkSession.createDataFrame(collected_keys))
    unique_df = vectors_df.join(duplicate_keys, "fingerprint", "left_anti")
    return unique_df.unionByName(
        keep_lowest_id(vectors_df.join(duplicate_keys, "fingerprint", "left_semi"))
    )


def _fit_splits(members: DataFrame, config: TreeConfig) -> DataFrame:
    """Seed each child's centroid with a vector from its parent, then run Lloyd's algorithm over all members."""
    row_hash = xxhash64("profile_id", "node")
    child = concat_ws("/", "node", pmod(row_hash, col("children"))).alias("child")
    centres = members.groupBy("node", child).agg(
        min_by("embedding", row_hash).alias("centre")
    )
    schema = StructType.fromDDL(
        "node string, child string, size bigint, sums array<bigint>"
    )
    mean = (
        (F.sum("col") / F.sum("size") / _FIXED_POINT_SCALE).cast("float").alias("mean")
    )
    for _ in range(max(config.passes, 1)):
        partial_sums = apply_broadcast_or_tiled(
            members,
            centres,
            "node",
            _sum_vectors_by_child,
            schema,
            config.max_broadcast_centres,
        )
        means = (
            partial_sums.select("*", posexplode("sums"))
            .groupBy("node", "child", "pos")
            .agg(mean)
        )
        mean_vector = sort_array(collect_list(struct("pos", "mean")))["mean"]
        centres = materialize(
            means.groupBy("node", "child").agg(mean_vector.alias("centre")), "splits"
        )
    return centres


def _find_nearest_vectors(
    tree: VectorTree,
    asking: DataFrame,
    count: int,
    convergence_threshold: float,
    first_probes: int = 1,
) -> DataFrame:
    """Return the nearest distinct vectors for each query in ``asking``. No query probes a leaf twice."""
    search_leaf = partial(_search_leaf, count=count)
    schema = match_schema(asking, tree.leaves).add("is_new", "integer")
    top_matches = asking.sparkSession.createDataFrame([], schema)
    probe_rounds = _iter_probe_rounds(tree, asking, first_probes)
    initial_keys, initial_queries = next(probe_rounds)
    for round_index, (probe_keys, routed_queries) in enumerate(probe_rounds):
        routed_queries = routed_queries.withColumn("is_new", lit(1))
        if not round_index:
            # Every search runs at least two rounds, so combine them to share one shuffle of the leaves.
            probe_keys = probe_keys.unionByName(initial_keys)
            routed_queries = routed_queries.unionByName(
                initial_queries.withColumn("is_new", lit(0))
            )
        leaves = tree.leaves
        nodes = collect_if_small(
            probe_keys.select("node").distinct(), _MAX_LISTED_LEAVES
        )
        if nodes is not None:
            if not nodes:
                break
            # A literal filter is pushed down to the scan, which then skips the other leaves.
            leaves = leaves.filter(col("node").isin(nodes["node"].to_pylist()))
        matches = apply_to_tiles(
            routed_queries,
            leaves,
            "node",
            search_leaf,
            schema,
            _SEARCH_TILE_ROWS,
            probe_keys,
        )
        candidates = matches.withColumn("score", F.round("score", 9)).unionByName(
            top_matches.withColumn("is_new", lit(0))
        )
        ranked = top_n_per_group(
            candidates, "question_id", [desc("score"), "profile_id"], count
        )
        top_matches = materialize(ranked.drop("place"), "best")
        if (top_matches.agg(avg("is_new")).first()[0] or 0) <= convergence_threshold:
            break
    return top_matches.drop("is_new")


def _iter_probe_rounds(
    tree: VectorTree, asking: DataFrame, first_probes: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Double the probes each round and yield the new (query, leaf) pairs, both as keys and with query vectors."""
    visited = asking.select("question_id", "node").limit(0)
    levels = _collect_routing_levels(tree, asking)
    broadcast_levels = asking.sparkSession.sparkContext.broadcast(levels)

    def route_queries(probes: list[int], schema: StructType) -> DataFrame:
        return asking.mapInArrow(
            lambda batches: _route_to_leaves(
                batches, broadcast_levels.value, probes, schema.names
            ),
            schema,
        )

    for round_index in counting():
        probes = [first_probes << step for step in range(round_index + 1)]
        if levels is not None:
            yield materialize(
                route_queries(probes, visited.schema), "visits"
            ), route_queries(probes, asking.schema)
        else:
            nearest_leaves = _find_nearest_leaves(tree, asking, probes[-1])
            probe_keys = materialize(
                nearest_leaves.join(visited, visited.columns, "left_anti"), "visits"
            )
            visited = visited.union(probe_keys)
            yield probe_keys, probe_keys.join(asking.drop("node"), "question_id")


def _collect_routing_levels(
    tree: VectorTree, asking: DataFrame
) -> list[pa.Table] | None:
    """Collect all centroids for map-side routing. Return None if they are too large to broadcast or query ids aren't unique."""
    if asking.agg(F.count("*") > count_distinct("question_id")).first()[0]:
        return None
    levels = []
    for splits in tree.levels:
        levels.append(collect_if_small(splits, TILE_ROWS))
        if (
            levels[-1] is None
            or sum(level.nbytes for level in levels) > MAX_BROADCAST_BYTES
        ):
            return None
    return levels


def _find_nearest_leaves(tree: VectorTree, asking: DataFrame, probes: int) -> DataFrame:
    """Find each query's nearest leaf nodes with a beam search of width ``probes``."""
    beam_with_vectors = asking.withColumn("distance", lit(0.0))
    query_vectors = asking.drop("node")
    beam = beam_with_vectors.select("question_id", "node", "distance")
    for splits in tree.levels:
        children = apply_broadcast_or_tiled(
            beam_with_vectors,
            splits,
            "node",
            partial(_expand_to_nearest_children, probes=probes),
            beam.schema,
        )
        beam = top_n_per_group(
            children, "question_id", ["distance", "node"], probes
        ).drop("place")
        beam_with_vectors = beam.join(query_vectors, "question_id")
    return beam.drop("distance")


def _expand_duplicates(nearest: DataFrame, tree: VectorTree, count: int) -> DataFrame:
    """Expand distinct vectors to profiles. Ties break by id, so only each vector's ``count`` lowest ids are needed."""
    matches = nearest.withColumnRenamed("profile_id", "first_id")
    matched_profiles = join_lookup(
        tree.copies, matches.select("first_id").distinct(), ["first_id"], "left_semi"
    )
    expanded = join_lookup(
        matches,
        top_n_per_group(matched_profiles, "first_id", ["profile_id"], count),
        ["first_id"],
    )
    results = expanded.select("question_id", "profile_id", "score")
    return top_n_per_group(results, "question_id", [desc("score"), "profile_id"], count)


def _search_leaf(visitors: pa.Table, leaf: pa.Table, count: int) -> pa.Table:
    matches = find_top_matches(visitors, leaf, count)
    return matches.append_column(
        "is_new", _lookup_question_column(matches, visitors, "is_new")
    )


def _route_to_leaves(
    batches: Iterator[pa.RecordBatch],
    levels: list[pa.Table],
    probes: list[int],
    column_names: list[str],
) -> Iterator[pa.RecordBatch]:
    """Yield a row per (query, leaf) pair reached with the last beam width in ``probes`` but no earlier one."""
    for queries in map(pa.table, vectors.slice_batches(batches)):
        new_leaves = _find_new_leaves(queries, levels, probes)
        for chunk in map(pa.table, vectors.slice_batches(new_leaves.to_batches())):
            columns = [
                (
                    chunk[name]
                    if name == "node"
                    else _lookup_question_column(chunk, queries, name)
                )
                for name in column_names
            ]
            yield from pa.table(columns, column_names).to_batches()


def _find_new_leaves(
    asking: pa.Table, levels: list[pa.Table], probes: list[int]
) -> pa.Table:
    """Task-local ``_find_nearest_leaves`` that returns the leaves reached only with the last beam width.

    Bit n of the ``searches`` bitmask marks the nodes in the beam of width ``probes[n]``.
    """
    initial_columns = {
        "distance": np.zeros(len(asking)),
        "searches": np.full(len(asking), -1),
    }
    beam = pa.table(
        {
            "question_id": asking["question_id"],
            "node": asking["node"],
            **initial_columns,
        }
    )
    for centres in levels:
        chunks = map(
            pa.table, vectors.slice_batches(beam.combine_chunks().to_batches())
        )
        chunks_with_vectors = (
            chunk.append_column(
                "embedding", _lookup_question_column(chunk, asking, "embedding")
            )
            for chunk in chunks
        )
        children = pa.concat_tables(
            _expand_to_nearest_children(chunk, centres, max(probes), ("searches",))
            for chunk in chunks_with_vectors
        )
        query_indices = np.asarray(
            pc.index_in(children["question_id"], asking["question_id"])
        )
        # Round distances so that a query's routing doesn't depend on the other rows in its batch.
        order = np.lexsort(
            (
                pc.rank(children["node"]),
                np.asarray(children["distance"]).round(9),
                query_indices,
            )
        )
        children = children.take(order)
        group_starts = np.searchsorted(query_indices[order], query_indices[order])
        beam_mask = np.zeros(len(children), np.int64)
        for bit, beam_width in enumerate(probes):
            is_candidate = np.asarray(children["searches"]) >> bit & 1
            prefix_counts = is_candidate.cumsum() - is_candidate
            beam_mask |= (
                is_candidate
                & (prefix_counts - prefix_counts[group_starts] < beam_width)
            ) << bit
        beam = (
            children.drop_columns("searches")
            .append_column("searches", pa.array(beam_mask))
            .filter(beam_mask > 0)
        )
    return beam.filter(pc.equal(beam["searches"], 1 << (len(probes) - 1)))


def _lookup_question_column(
    rows: pa.Table, asking: pa.Table, column_name: str
) -> pa.ChunkedArray:
    """Look up ``column_name`` in ``asking`` for each row, matching on ``question_id``."""
    return asking[column_name].take(
        pc.index_in(rows["question_id"], asking["question_id"])
    )


def _sum_vectors_by_child(members: pa.Table, centres: pa.Table) -> pa.Table:
    totals = []
    for rows, children, distances in _iter_split_node_distances(
        members, centres, "profile_id"
    ):
        scaled_vectors = np.rint(
            vectors.to_unit_matrix(rows["embedding"]) * _FIXED_POINT_SCALE
        )
        assignments = distances.argmin(axis=1)
        for child_index, size in zip(*np.unique(assignments, return_counts=True)):
            sums = (
                scaled_vectors[assignments == child_index].sum(axis=0).astype(np.int64)
            )
            totals.append(
                {
                    "node": rows["node"][0],
                    "child": children[child_index],
                    "size": size,
                    "sums": sums,
                }
            )
    schema = {
        "node": pa.string(),
        "child": pa.string(),
        "size": pa.int64(),
        "sums": pa.list_(pa.int64()),
    }
    return pa.Table.from_pylist(totals, pa.schema(schema))


def _assign_to_children(members: pa.Table, centres: pa.Table) -> pa.Table:
    """Assign each vector in a split node to its nearest child. Other vectors keep their node."""
    parts = [members.filter(pc.invert(pc.is_in(members["node"], centres["node"])))]
    for rows, children, distances in _iter_split_node_distances(
        members, centres, "profile_id"
    ):
        columns = dict(zip(rows.column_names, rows.columns)) | {
            "node": children.take(distances.argmin(axis=1))
        }
        parts.append(pa.table(columns, members.schema))
    return pa.concat_tables(parts)


def _expand_to_nearest_children(
    asking: pa.Table, centres: pa.Table, probes: int, carried: tuple[str, ...] = ()
) -> pa.Table:
    """Replace each split node in a query's beam with its nearest children, passing ``carried`` columns through."""
    leaf_rows = asking.filter(pc.invert(pc.is_in(asking["node"], centres["node"])))
    parts = [leaf_rows.select(["question_id", "node", "distance", *carried])]
    for rows, children, distances in _iter_split_node_distances(
        asking, centres, "question_id"
    ):
        row_indices, child_indices = vectors.top_k_per_row(-distances, probes)
        columns = [
            rows["question_id"].take(row_indices),
            children.take(child_indices),
            distances[row_indices, child_indices],
        ]
        columns += [rows[name].take(row_indices) for name in carried]
        parts.append(pa.table(columns, parts[0].schema))
    return pa.concat_tables(parts)


def _iter_split_node_distances(
    rows: pa.Table, centres: pa.Table, id_column: str
) -> Iterator[tuple[pa.Table, pa.ChunkedArray, np.ndarray]]:
    """Yield each split node's rows, its children, and the squared distances between them.

    Ties between duplicate centroids are broken by a hash of ``id_column``. This distributes vectors
    with the same direction, which are all equally good neighbours, across small leaves.
    """
    for node in pc.unique(rows["node"].filter(pc.is_in(rows["node"], centres["node"]))):
        node_rows, node_centres = (
            table.filter(pc.equal(table["node"], node)) for table in (rows, centres)
        )
        node_centres = node_centres.sort_by("child")
        are_seeds = pa.types.is_binary(node_centres["centre"].type)
        matrix = (
            vectors.to_unit_matrix(node_centres["centre"])
            if are_seeds
            else vectors.as_matrix(node_centres["centre"])
        )
        distances = vectors.squared_distances(
            vectors.to_unit_matrix(node_rows["embedding"]), matrix
        )
        squared_norms = np.vecdot(matrix, matrix)
        canonical_indices = (
            squared_norms[:, None] + squared_norms - 2 * matrix @ matrix.T
            < _CENTRE_TOLERANCE
        ).argmax(axis=1)
        is_same_centre = canonical_indices[:, None] == canonical_indices
        row_hashes = pd.util.hash_array(
            np.asarray(node_rows[id_column].cast(pa.string())) + node.as_py()
        ).astype(np.int64)
        is_preferred = row_hashes[:, None] % is_same_centre.sum(axis=1) == np.tril(
            is_same_centre, -1
        ).sum(axis=1)
        yield node_rows, node_centres["child"], distances[
            :, canonical_indices
        ] + _CENTRE_TOLERANCE * ~is_preferred
