"""Load staged lines into the core and quarantine tables.

Loads are idempotent per batch: a retry writes only what a failed run left out. If a batch's lines
have changed since it was stored, it is rejected before anything is written.

Lines are parsed once and cached for both tables. Core lines are then rebalanced by batch and month,
so the number of output files scales with data volume rather than task count.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from tillhouse.functions.lines import sales_month
from tillhouse.operators import cleaning
from tillhouse.operators.constraints import apply_defaults
from tillhouse.operators.ids import NumberedRows, number_rows
from tillhouse.plans import replays
from tillhouse.rules import TEXT_FIELDS
from tillhouse.runtime import persisted, run_concurrently
from tillhouse.schemas import CORE, LINE_COLUMNS, QUARANTINE
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Loads with fewer lines per core than this are repartitioned, targeting at least MIN_TASK_LINES per partition.
SMALL_LOAD_LINES_PER_CORE = 150_000
MIN_TASK_LINES = 20_000
# About 60 MB when cached, where lines take roughly twenty times as much space as in Parquet.
MAX_TASK_LINES = 300_000

_CACHED_COLUMNS = (
    "batch_id",
    "ingestion_id",
    "position",
    "line_hash",
    *LINE_COLUMNS,
    "route",
    "rejection_reason",
)


@dataclass(frozen=True)
class LoadReport:
    """The batches written by a run and their line counts per route."""

    batch_ids: list[int]
    routes: dict[str, int]

    @property
    def extracted(self) -> int:
        return sum(self.routes.values())

    @property
    def valid(self) -> int:
        return self.routes[cleaning.CLEAN]

    @property
    def invalid(self) -> int:
        return sum(self.routes[route] for route in cleaning.REJECTED_ROUTES)

    def __str__(self) -> str:
        routes = ", ".join(f"{route} {count}" for route, count in self.routes.items())
        return f"{self.extracted} lines: {self.valid} valid, {self.invalid} invalid ({routes})"


@dataclass(frozen=True)
class PendingLoad:
    """Routed lines ready to be written, with route counts for each non-empty batch."""

    routed: NumberedRows
    tallies: dict[int, Row]
    run_time: datetime

    @classmethod
    @contextmanager
    def of(
        cls, staged: DataFrame | NumberedRows, run_time: datetime
    ) -> Iterator[PendingLoad]:
        """Number staged lines if needed, parse and route them, and cache the result until the context exits."""

        def parse_and_route(lines: DataFrame) -> DataFrame:
            routed = cleaning.route_lines(
                lines.withColumn("line_hash", replays.line_hash(*TEXT_FIELDS))
            )
            optional_columns = {"file_name"} & set(lines.columns)
            return cleaning.with_quarantine_records(routed, run_time).select(
                *_CACHED_COLUMNS, "original_data", *optional_columns
            )

        numbered = _repartition_by_position(
            staged if isinstance(staged, NumberedRows) else number_rows(staged)
        ).transform(parse_and_route)
        with persisted(numbered.rows) as cached_df:
            fingerprint = replays.fingerprint(col("line_hash"))
            batch_stats = (
                cached_df.groupBy("batch_id")
                .agg(fingerprint, *cleaning.route_count_aggregates())
                .collect()
            )
            yield cls(
                replays.with_fingerprints(numbered, batch_stats),
                {row.batch_id: row for row in batch_stats},
                run_time,
            )

    @property
    def batch_ids(self) -> list[int]:
        return sorted(self.routed.positions)

    @property
    def report(self) -> LoadReport:
        batch_stats = [
            stats
            for batch_id, stats in self.tallies.items()
            if batch_id in self.routed.positions
        ]
        return LoadReport(
            self.batch_ids,
            {
                route: sum(stats[route] for stats in batch_stats)
                for route in cleaning.ROUTES
            },
        )

    def only(self, batch_ids: Collection[int]) -> PendingLoad:
        """Return a copy of this load filtered to ``batch_ids``."""
        return replace(self, routed=self.routed.only(batch_ids))

    def core_rows(self) -> DataFrame:
        """Return the valid lines. Routing has already enforced the core table's types and constraints."""
        return apply_defaults(
            cleaning.select_valid(self.routed.rows), CORE, self.run_time
        )

    def quarantine_rows(self) -> DataFrame:
        return apply_defaults(
            cleaning.select_invalid(self.routed.rows), QUARANTINE, self.run_time
        )

    def write(self, *tables: Table, replacing: bool = False) -> LoadReport:
        """Write to the given core or quarantine tables, after checking all of them for replay conflicts."""
        core_df = (
            self.core_rows()
            .select("*", sales_month())
            .hint("rebalance", "batch_id", "sales_month")
        )
        rows_by_spec = {CORE: core_df, QUARANTINE: self.quarantine_rows()}
        pending_by_table = {
            table: replays.select_pending_batches(
                table.fingerprints(),
                replace(self.routed, rows=rows_by_spec[table.spec]),
                replacing,
            )
            for table in tables
        }
        if writes := [
            partial(table.write_numbered, lines)
            for table, lines in pending_by_table.items()
            if lines.positions
        ]:
            run_concurrently(tables[0].spark, *writes)
        log.info("Loaded %s", self.report)
        return self.report


def _repartition_by_position(lines: NumberedRows) -> NumberedRows:
    """Repartition by position to parse small loads in parallel and bound the partition size of large ones."""
    size = sum(lines.sizes.values())
    cores = lines.rows.sparkSession.sparkContext.defaultParallelism
    if 0 < size < cores * SMALL_LOAD_LINES_PER_CORE:
        num_partitions = min(cores, math.ceil(size / MIN_TASK_LINES))
        partition_id = (col("position") * num_partitions / size).cast("int")
        return lines.transform(
            lambda df: df.repartitionById(num_partitions, partition_id)
        )
    line_count = sum(lines.counts.get(batch_id, 0) for batch_id in lines.positions)
    if line_count <= MIN_TASK_LINES:
        return lines
    # Range partitioning samples the data, so partitions stay balanced even if positions have gaps.
    num_partitions = min(
        cores * math.ceil(line_count / (cores * MAX_TASK_LINES)),
        math.ceil(line_count / MIN_TASK_LINES),
    )
    return lines.transform(lambda df: df.repartitionByRange(num_partitions, "position"))


def load_lines(
    warehouse: Warehouse,
    staged: DataFrame | NumberedRows,
    run_time: datetime,
    replacing: bool = False,
) -> LoadReport:
    """Write valid lines to the core table and rejected lines to the quarantine table."""
    with PendingLoad.of(staged, run_time) as load:
        return load.write(warehouse.core, warehouse.quarantine, replacing=replacing)


def load_valid_batches(
    warehouse: Warehouse, staged: DataFrame, run_time: datetime
) -> DataFrame:
    """Load only the batches in which no line violates a core table constraint.

    Returns one row per batch with its row count, violation count, first violation id and load status.
    A rejected batch is logged with the columns that failed validation and doesn't block the others.
    """
    violation_reason = when(col("route") == cleaning.CONTRACT, col("rejection_reason"))
    with PendingLoad.of(staged, run_time) as load:
        # One row per batch and combination of invalid columns.
        validation_results = (
            load.routed.rows.groupBy("batch_id", violation_reason.alias("fault"))
            .agg(F.count("*").alias("lines"), F.min("ingestion_id").alias("first_id"))
            .toArrow()
        )
        violations_by_batch: dict[int, Counter] = {}
        for row in validation_results.drop_null().to_pylist():
            violations_by_batch.setdefault(row["batch_id"], Counter())[row["fault"]] = (
                row["lines"]
            )
        for batch_id, counts in sorted(violations_by_batch.items()):
            details = "; ".join(
                f"{reason} ({line_count})"
                for reason, line_count in counts.most_common()
            )
            log.warning("Refused batch %d. %s", batch_id, details)
        load.only(set(load.batch_ids) - violations_by_batch.keys()).write(
            warehouse.core, warehouse.quarantine
        )
    is_violation = isnotnull("fault")
    return (
        warehouse.spark.createDataFrame(validation_results)
        .groupBy("batch_id")
        .agg(
            F.sum("lines").alias("staged_rows"),
            F.sum(when(is_violation, col("lines")).otherwise(0)).alias("violations"),
            F.min(when(is_violation, col("first_id"))).alias("first_violation_id"),
        )
        .withColumn("loaded", col("violations") == 0)
    )
