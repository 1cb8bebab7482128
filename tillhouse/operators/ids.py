"""Surrogate IDs that are unique, increasing across batches and deterministic on retry.

A global ranking would shuffle the entire load. Since IDs may have gaps, each ID is instead an existing
index, such as ``ingestion_id``, plus an offset. To keep sparse indices from exhausting the bigint
range, they are grouped into blocks and the gaps between blocks are removed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, shiftright, when

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.runtime import collect_if_small

BLOCK_BITS = 24
# Limits the broadcast to a few megabytes while covering three trillion consecutive ingestion IDs.
MAX_BROADCAST_BLOCKS = 200_000
MAX_BATCHES_PER_RUN = 200_000
_MAX_BIGINT = 2**63 - 1


def allocate_id_ranges(sizes: Mapping[int, int], after: int) -> dict[int, range]:
    """Allocate ID ranges of the given sizes above ``after``, in ascending batch ID order."""
    id_ranges = {}
    for batch_id in sorted(sizes):
        id_ranges[batch_id] = range(after + 1, after + 1 + sizes[batch_id])
        after += sizes[batch_id]
    if after > _MAX_BIGINT:
        raise OverflowError("The table has run out of ids")
    return id_ranges


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame with a unique ``position`` per row, and the position range of each batch.

    ``fingerprints`` identifies each batch's source data, where a fingerprint has been computed.
    ``counts`` holds each batch's input row count, which can be far smaller than its position range.
    """

    rows: DataFrame
    positions: dict[int, range]
    fingerprints: dict[int, str] = field(default_factory=dict)
    counts: dict[int, int] = field(default_factory=dict)

    @property
    def sizes(self) -> dict[int, int]:
        """The number of IDs that each batch needs."""
        return {batch_id: len(span) for batch_id, span in self.positions.items()}

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> NumberedRows:
        """Apply a transformation that may drop rows but must preserve ``batch_id`` and ``position``."""
        return replace(self, rows=step(self.rows))

    def only(self, batch_ids: Collection[int]) -> NumberedRows:
        filtered_df = self.rows.filter(col("batch_id").isin(list(batch_ids)))
        return replace(
            self,
            rows=filtered_df,
            positions={batch_id: self.positions[batch_id] for batch_id in batch_ids},
        )

    def including(self, batch_id: int) -> NumberedRows:
        """Return a copy that records ``batch_id`` as delivered, even if the batch is empty."""
        return replace(self, positions={batch_id: range(0)} | self.positions)

    def with_ids(self, id_column: str, id_ranges: Mapping[int, range]) -> DataFrame:
        """Return the rows with ``id_column`` populated from each batch's ID range.

        Batches with contiguous ranges share an offset, so there is usually only one distinct offset.
        """
        offsets = {
            batch_id: id_ranges[batch_id].start - span.start
            for batch_id, span in self.positions.items()
        }
        branches = (
            when(col("batch_id") <= max(batch_ids), offset)
            for offset, batch_ids in groupby(sorted(offsets), key=offsets.get)
        )
        id_expr = col("position") + coalesce(*branches, lit(0))
        return self.rows.withColumn(id_column, id_expr).drop("position")


def number_rows(
    df: DataFrame,
    index: str = "ingestion_id",
    block: Column | None = None,
    max_broadcast: int = MAX_BROADCAST_BLOCKS,
) -> NumberedRows:
    """Assign each row a unique position using one scan of the ``batch_id`` and ``index`` columns.

    ``index`` must be unique, either globally or within each ``block`` (e.g. line numbers within a file).
    """
    df = df.withColumn(
        "_block", shiftright(index, BLOCK_BITS) if block is None else block
    )
    block_stats = df.groupBy("batch_id", "_block").agg(
        F.min(index).alias("_lowest"),
        (F.max(index) - F.min(index) + 1).alias("size"),
        count("*").alias("rows"),
    )
    local_stats = collect_if_small(block_stats, max_broadcast)
    if local_stats is not None:
        local_stats = local_stats.sort_by(
            [("batch_id", "ascending"), ("_block", "ascending")]
        )
        block_sizes = local_stats["size"].to_numpy()
        local_stats = local_stats.append_column(
            "_start", pa.array(block_sizes.cumsum() - block_sizes, pa.int64())
        )
        offsets_df = broadcast(df.sparkSession.createDataFrame(local_stats))
        batch_stats = local_stats.group_by("batch_id").aggregate(
            [("size", "sum"), ("rows", "sum")]
        )
    else:
        offsets_df = running_totals(
            block_stats, ["batch_id", "_block"], {"end": col("size")}
        )
        offsets_df = offsets_df.withColumn("_start", col("end") - col("size"))
        totals_df = offsets_df.groupBy("batch_id").agg(
            F.sum("size").alias("size_sum"), F.sum("rows").alias("rows_sum")
        )
        batch_stats = collect_if_small(totals_df, MAX_BATCHES_PER_RUN)
    if batch_stats is None:
        raise ValueError(f"One run can take at most {MAX_BATCHES_PER_RUN} batches")
    numbered_df = (
        join_lookup(
            df,
            offsets_df.select("batch_id", "_block", "_lowest", "_start"),
            ["batch_id", "_block"],
        )
        .withColumn("position", col(index) - col("_lowest") + col("_start"))
        .drop("_block", "_lowest", "_start")
    )
    batch_sizes = dict(
        zip(batch_stats["batch_id"].to_pylist(), batch_stats["size_sum"].to_pylist())
    )
    row_counts = dict(
        zip(batch_stats["batch_id"].to_pylist(), batch_stats["rows_sum"].to_pylist())
    )
    return NumberedRows(
        numbered_df, allocate_id_ranges(batch_sizes, after=-1), counts=row_counts
    )


def assign_ids(staged_df: DataFrame, id_column: str, after: int = 0) -> DataFrame:
    """Assign each staged row an ID greater than ``after``. Later batches do not change earlier IDs."""
    numbered = number_rows(staged_df)
    return numbered.with_ids(id_column, allocate_id_ranges(numbered.sizes, after))


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum value of ``id_column``, or 0 if it has no positive values."""
    return max(df.agg(F.max(id_column)).first()[0] or 0, 0)
