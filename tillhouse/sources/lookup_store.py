"""A copy of the core table optimized for lookups by time range, customer or invoice.

Parquet data skipping replaces database indexes: monthly partitions sorted by date serve time range
queries, and Bloom filters serve customer and invoice lookups.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.lines import sales_date, sales_month
from tillhouse.functions.times import instant, utc_month
from tillhouse.schemas import CORE, Field, TableSpec
from tillhouse.sources.warehouse import Warehouse

LOOKUP_STORE = TableSpec(
    "transaction_lookup",
    CORE.fields,
    lineage=(Field("sales_month", "date"),),
    partitions=("sales_month",),
)

_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#customer_id": "true",
    "parquet.bloom.filter.enabled#invoice_no": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def write_lookup_store(warehouse: Warehouse) -> None:
    """Write a copy of the core table, clustered by the lookup columns.

    Ending the sort key with ``transaction_id`` avoids skew by splitting high-volume customers
    across partitions.
    """
    sort_columns = (
        "sales_month",
        "sales_date",
        "customer_id",
        "invoice_no",
        "transaction_id",
    )
    lines_df = warehouse.core.read().select("*", sales_month(), sales_date())
    clustered_df = lines_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    warehouse.table(LOOKUP_STORE).replace(clustered_df, **_BLOOM_FILTER_OPTIONS)


def lookup_transactions(
    warehouse: Warehouse,
    between: tuple[datetime, datetime] | None = None,
    customer_id: str | None = None,
    invoice_no: str | None = None,
) -> DataFrame:
    """Return the stored lines that match all the given filters. ``between`` is end-exclusive."""
    lines_df = warehouse.table(LOOKUP_STORE).read_stored()
    if between is not None:
        start, end = map(instant, between)
        timestamp_col = col("transaction_timestamp")
        partition_filter = col("sales_month").between(utc_month(start), utc_month(end))
        lines_df = lines_df.filter(
            partition_filter & (timestamp_col >= start) & (timestamp_col < end)
        )
    if customer_id is not None:
        lines_df = lines_df.filter(col("customer_id") == customer_id)
    if invoice_no is not None:
        lines_df = lines_df.filter(col("invoice_no") == invoice_no)
    return lines_df.drop("sales_month")
