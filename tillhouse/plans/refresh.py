"""Refresh the daily and product summaries from the core table.

Each summary records the core table version it was computed from. This makes a refresh safe to
repeat and lets an incremental refresh identify new lines, even if the run that loaded them failed
before its own refresh. Deleted lines are detected too, and days and products with no remaining
lines are removed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime, time

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnull, lit

from tillhouse.functions.lines import sales_date
from tillhouse.functions.times import instant
from tillhouse.operators import summaries
from tillhouse.operators.constraints import apply_defaults
from tillhouse.operators.merge import merged_rows, upsert
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import PRODUCT_METRICS
from tillhouse.sources.tables import TableChanges, Table
from tillhouse.sources.warehouse import Warehouse

DAILY_UPDATE_COLUMNS = (*summaries.DAILY_MEASURES, "last_updated_at")


def merge_into(
    table: Table,
    source: DataFrame,
    updated: Collection[str],
    run_time: datetime | None = None,
    based_on: int | None = None,
) -> None:
    """Upsert ``source`` on the table's key, filling missing columns with their defaults."""
    manifest = table.manifest()
    source_with_defaults = apply_defaults(source, table.spec, run_time)
    target = table.read_as_of(manifest).select(*table.spec.columns)
    table.replace(
        upsert(target, source_with_defaults, table.spec.key, updated),
        based_on,
        manifest,
    )


def patch_into(
    table: Table,
    source: DataFrame,
    updated: Collection[str],
    run_time: datetime | None = None,
    based_on: int | None = None,
) -> None:
    """Like ``merge_into``, but write only the upserted rows. Use when ``source`` is small relative to the table."""
    manifest = table.manifest()
    source_with_defaults = apply_defaults(source, table.spec, run_time)
    target = table.read_as_of(manifest).select(*table.spec.columns)
    table.patch(
        merged_rows(target, source_with_defaults, table.spec.key, updated),
        based_on,
        manifest,
    )


def upsert_daily_summary(
    warehouse: Warehouse,
    daily_df: DataFrame,
    run_time: datetime,
    based_on: int | None = None,
) -> None:
    """Upsert daily measures, timestamped with the run time. Other days are unchanged."""
    merge_into(
        warehouse.daily_summary, daily_df, DAILY_UPDATE_COLUMNS, run_time, based_on
    )


def upsert_product_metrics(warehouse: Warehouse, metrics_df: DataFrame) -> None:
    """Upsert product measures. Existing products keep their description and cancellation rate."""
    patch_into(warehouse.product_metrics, metrics_df, summaries.PRODUCT_MEASURES)


def refresh_summaries(
    warehouse: Warehouse, run_time: datetime, incremental: bool = False
) -> None:
    """Refresh both summaries, either fully or only where lines have changed since the last refresh."""
    refresh_metrics = refresh_touched_products if incremental else refresh_products
    run_concurrently(
        warehouse.spark,
        lambda: refresh_daily_summary(warehouse, run_time, incremental),
        lambda: refresh_metrics(warehouse),
    )


def refresh_daily_summary(
    warehouse: Warehouse, run_time: datetime, incremental: bool = False
) -> None:
    """Recompute and upsert the daily summary rows, timestamped with the run time.

    Distinct counts aren't additive across loads, so each changed day is recomputed from all its lines.
    Only the partitions for that day's month are read.
    """
    core = warehouse.core
    table = warehouse.daily_summary
    core_manifest = core.manifest()
    target_manifest = table.manifest()
    if incremental and target_manifest.based_on == core_manifest.version:
        return
    lines = core.read_as_of(core_manifest)
    changes = core.changes(target_manifest.based_on, core_manifest)
    if incremental and changes is not None:
        lines = filter_lines_by_days(
            lines, collect_distinct_days(changes.rows.select(sales_date()))
        )
    daily_df = apply_defaults(
        summaries.daily_sales_summary(lines), table.spec, run_time
    )
    target = _drop_emptied_keys(
        table.read_as_of(target_manifest), sales_date(), changes, lines
    )
    table.replace(
        upsert(target, daily_df, table.spec.key, DAILY_UPDATE_COLUMNS),
        core_manifest.version,
        target_manifest,
    )


def refresh_products(
    warehouse: Warehouse,
    figures: Callable[[DataFrame], DataFrame] = summaries.product_metrics,
    updated: Collection[str] = summaries.PRODUCT_MEASURES,
) -> None:
    """Recompute product metrics by applying ``figures`` to the full core table, and upsert them."""
    core = warehouse.core
    table = warehouse.product_metrics
    core_manifest = core.manifest()
    target_manifest = table.manifest()
    lines = core.read_as_of(core_manifest)
    target = table.read_as_of(target_manifest).withColumn("counted", lit(False))
    target = _drop_emptied_keys(
        target,
        col("stock_code"),
        core.changes(target_manifest.based_on, core_manifest),
        lines,
    )
    table.replace(
        _merge_product_metrics(target, figures(lines), updated),
        core_manifest.version,
        target_manifest,
    )


def refresh_touched_products(warehouse: Warehouse) -> None:
    """Update product metrics incrementally, reading only the lines added since the last refresh.

    Falls back to a full refresh if lines were replaced or the table has never been refreshed.
    """
    core = warehouse.core
    table = warehouse.product_metrics
    core_manifest = core.manifest()
    target_manifest = table.manifest()
    changes = core.changes(target_manifest.based_on, core_manifest)
    if changes is None or changes.removed is not None:
        refresh_products(warehouse)
    elif target_manifest.based_on != core_manifest.version:
        target = table.read_as_of(target_manifest)
        metrics_df = summaries.add_previous_measures(
            summaries.product_metrics(changes.added), target.filter("counted")
        )
        table.patch(
            _merge_product_metrics(
                target, metrics_df, summaries.PRODUCT_MEASURES, merged_rows
            ),
            core_manifest.version,
            target_manifest,
        )


def refresh_cancellation_rates(warehouse: Warehouse) -> None:
    """Refresh product metrics including cancellation rates, which the regular refresh doesn't update."""
    update_columns = (*summaries.PRODUCT_MEASURES, "cancellation_rate")
    refresh_products(warehouse, summaries.product_figures, update_columns)


def _merge_product_metrics(
    target: DataFrame,
    metrics_df: DataFrame,
    updated: Collection[str],
    merge_func: Callable[..., DataFrame] = upsert,
) -> DataFrame:
    source = apply_defaults(metrics_df, PRODUCT_METRICS).withColumn(
        "counted", lit(True)
    )
    return merge_func(target, source, PRODUCT_METRICS.key, (*updated, "counted"))


def _drop_emptied_keys(
    target: DataFrame, key: Column, changes: TableChanges | None, lines: DataFrame
) -> DataFrame:
    """Drop summary rows whose core lines have all been deleted. Keys that never had core lines are kept."""
    if changes is None or changes.removed is None:
        return target
    deleted_keys = (
        changes.removed.select(key).distinct().subtract(lines.select(key).distinct())
    )
    return target.join(deleted_keys, deleted_keys.columns, "left_anti")


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Return the distinct ``sales_date`` values. Dates have low cardinality, so they are safe to collect."""
    return [row.sales_date for row in df.select("sales_date").distinct().collect()]


def filter_by_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    """Keep rows whose ``sales_date`` is in ``days``, pruning month partitions if the table has them."""
    if "sales_month" in df.columns:
        months = sorted({day.replace(day=1) for day in days})
        # Rows that were attached to the table rather than loaded have no month partition.
        df = df.filter(col("sales_month").isin(months) | isnull("sales_month"))
    days_df = df.sparkSession.createDataFrame(
        pa.table({"sales_date": pa.array(days, pa.date32())})
    )
    return df.join(broadcast(days_df), "sales_date", "left_semi")


def filter_lines_by_days(lines: DataFrame, days: Collection[date]) -> DataFrame:
    """Apply ``filter_by_days`` to core lines, pushing down a timestamp range so scans can skip most attached history."""
    if not days:
        return lines.limit(0)
    start = datetime.combine(min(days), time.min)
    end = datetime.combine(max(days), time.max)
    lines_in_range = lines.filter(
        col("transaction_timestamp").between(instant(start), instant(end))
    )
    return filter_by_days(lines_in_range.select("*", sales_date()), days).drop(
        "sales_date"
    )
