"""Cogroup two DataFrames by key into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.vectors import slice_batches
from tillhouse.operators.joins import broadcast_if_small, join_lookup
from tillhouse.runtime import collect_if_small, get_shuffle_partition_count

TILE_ROWS = 4_096
MAX_BROADCAST_BYTES = 32 * 2**20

TilePairFunction = Callable[[pa.Table, pa.Table], pa.Table]


def apply_broadcast_or_tiled(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: TilePairFunction,
    schema: StructType,
    max_broadcast_rows: int = TILE_ROWS,
) -> DataFrame:
    """Like ``apply_to_tiles``, but broadcast a small right side to avoid shuffling the left.

    When broadcasting, ``func`` may receive rows for several keys at once and must group them itself.
    """
    collected_right = collect_if_small(right, max_broadcast_rows)
    if collected_right is None or collected_right.nbytes > MAX_BROADCAST_BYTES:
        return apply_to_tiles(left, right, key, func, schema)
    broadcast_right = left.sparkSession.sparkContext.broadcast(collected_right)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from func(pa.table(batch), broadcast_right.value).to_batches()

    return left.mapInArrow(process_batches, schema)


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: TilePairFunction,
    schema: StructType,
    tile_rows: int = TILE_ROWS,
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to tiles that cover each pair of left and right rows with the same key exactly once.

    Rows within a key must have distinct ids. They are hashed into shards of about ``tile_rows`` rows,
    and each call receives one shard per side, which bounds task memory regardless of key skew.
    Unmatched left rows are passed with an empty right table. If ``left`` is expensive to compute,
    pass ``left_keys`` (the key of every left row) to be counted in its place.
    """
    left_keys_df = left if left_keys is None else left_keys
    tagged_keys = left_keys_df.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    shard_counts = broadcast_if_small(
        tagged_keys.groupBy(key)
        .agg(
            ceil(count_if("is_left") / tile_rows).alias("left_shards"),
            greatest(ceil(count_if(~col("is_left")) / tile_rows), lit(1)).alias(
                "right_shards"
            ),
        )
        .filter(col("left_shards") > 0)
    )
    shard_columns = ["left_shard", "right_shard"]

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            join_lookup(df, shard_counts, [key])
            .select(
                *(col(name).alias(name) for name in df.columns),
                pmod(xxhash64(*df.columns), f"{side}_shards").alias(f"{side}_shard"),
                explode(sequence(lit(0), col(f"{other_side}_shards") - 1)).alias(
                    f"{other_side}_shard"
                ),
            )
            .repartition(
                get_shuffle_partition_count(df.sparkSession), key, *shard_columns
            )
            .groupBy(key, *shard_columns)
        )

    empty_result = to_arrow_schema(schema).empty_table()

    def process_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        if not left_rows:
            return empty_result
        return func(
            left_rows.drop_columns(shard_columns),
            right_rows.drop_columns(shard_columns),
        )

    tiles = group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )
    return tiles.applyInArrow(process_tile, schema)
