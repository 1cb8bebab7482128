"""Jobs that repair the core table or derive smaller tables from it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators import sketches
from tillhouse.operators.reloads import reloaded_lines
from tillhouse.schemas import Field, TableSpec
from tillhouse.sources.files import Location
from tillhouse.sources.warehouse import Warehouse

DAILY_SKETCHES = TableSpec(
    "daily_sketches",
    (
        Field("sales_date", "date", required=True),
        Field("invoices", "binary"),
        Field("customers", "binary"),
    ),
)


def remove_reloaded_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Write a copy of the core table without duplicates caused by reruns, and return the removed lines.

    The source is not modified. Retained lines keep their ids and are written to ``repaired`` in the new
    directory ``output_path``, ready to be attached to a warehouse. Duplicates are written to ``removed``.
    """
    spark = lines.sparkSession
    output_dir = Location(spark, output_path)
    duplicates_df = reloaded_lines(lines)
    duplicates_df.write.parquet((output_dir / "removed").path)
    removed_df = spark.read.schema(duplicates_df.schema).parquet(
        (output_dir / "removed").path
    )
    deduplicated_df = lines.join(
        removed_df.select("transaction_id"), "transaction_id", "left_anti"
    )
    deduplicated_df.write.parquet((output_dir / "repaired").path)
    return removed_df


def store_daily_sketches(warehouse: Warehouse) -> None:
    """Store daily invoice and customer sketches, so distinct counts for a period need no core table scan."""
    warehouse.table(DAILY_SKETCHES).replace(
        sketches.daily_sketches(warehouse.core.read())
    )


def estimate_unique_counts(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct invoices and customers by day, by month and overall from the stored sketches."""
    return sketches.estimate_distinct_counts(warehouse.table(DAILY_SKETCHES).read())
