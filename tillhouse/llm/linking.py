"""Shared similarity join helpers for salting skewed buckets and assigning connected component ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import broadcast_if_small, join_lookup
from tillhouse.runtime import materialize

# Approximate number of rows sampled per full tile when estimating bucket sizes.
_SAMPLES_PER_TILE = 128


def sample_for_skew(nodes: DataFrame, tile_rows: int) -> tuple[DataFrame, int]:
    """Sample by ``node`` to detect buckets larger than a tile. Return the sample and its weight (inverse sampling rate)."""
    weight = max(tile_rows // _SAMPLES_PER_TILE, 1)
    return nodes.filter(pmod(F.hash("node"), lit(weight)) == 0), weight


def find_skewed_buckets(
    sample: DataFrame, weight: int, bucket_cols: Sequence[str], hosts: int, probes: int
) -> DataFrame:
    """Return split counts for buckets whose estimated size exceeds the ``hosts`` or ``probes`` limit."""
    split_counts = sample.groupBy(*bucket_cols).agg(
        greatest(ceil(count_if("is_host") * weight / hosts), lit(1)).alias(
            "host_parts"
        ),
        ceil(count("*") * weight / probes).alias("probe_parts"),
    )
    return broadcast_if_small(
        materialize(split_counts.filter("host_parts > 1 OR probe_parts > 1"), "crowded")
    )


def salt_into_tiles(
    members: DataFrame, skewed_buckets: DataFrame, bucket_cols: Sequence[str]
) -> DataFrame:
    """Salt each skewed bucket into a grid of tiles so that it runs as many small tasks.

    All members are on the probe side, and those marked ``is_host`` are also on the build side. The
    result has one row for each ``tile`` a ``node`` is assigned to, with ``is_host`` and ``is_probe``
    giving its roles there. Each host-probe pair in a bucket appears in exactly one tile.
    """
    host_parts = col("host_parts")
    probe_parts = col("probe_parts")
    host_salt = pmod(xxhash64("node"), host_parts)
    probe_salt = pmod(xxhash64("node"), probe_parts)
    probe_tiles = sequence(
        probe_salt, probe_salt + (host_parts - 1) * probe_parts, probe_parts
    )
    host_tiles = sequence(host_salt * probe_parts, (host_salt + 1) * probe_parts - 1)
    tiles = when(col("is_host"), array_union(probe_tiles, host_tiles)).otherwise(
        probe_tiles
    )

    def default_to_true(condition: Column) -> Column:
        return coalesce(condition, lit(True))

    salted = join_lookup(members, skewed_buckets, bucket_cols, "left").withColumn(
        "tile", explode_outer(tiles)
    )
    roles = {
        "is_host": col("is_host")
        & default_to_true(floor(col("tile") / probe_parts) == host_salt),
        "is_probe": default_to_true(col("tile") % probe_parts == probe_salt),
    }
    return salted.withColumns(roles).drop("host_parts", "probe_parts")


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each ``node``."""
    with_roots = nodes.join(connected_components(edges), "node", "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "node")), "rooted"
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(with_roots, component_ids, ["root"])
