"""Queries that replay a dataset through a streaming job in batches, restarting the job between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit

from tillhouse.operators.joins import union_with_label
from tillhouse.queries.cleaning import ROUTED_LINES_SQL
from tillhouse.queries.summaries import DAILY_SALES_SUMMARY_SQL
from tillhouse.queries.trial import read_core_lines, create_empty_warehouse
from tillhouse.schemas import CORE
from tillhouse.sources.archive import restore_workbooks, with_archived_names
from tillhouse.sources.datasets import read_dataset
from tillhouse.streaming import duplicates, ingest, summaries
from tillhouse.streaming.replay import DEFAULT_DELIVERY_COUNT, replay_files, replay_rows


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged lines and return the core and quarantine rows, labeled by destination."""
    warehouse = create_empty_warehouse(spark)
    staged_df = read_dataset(spark, data_dir, "raw_transactions")
    replay_rows(staged_df, partial(ingest.ingest_staged, warehouse))
    output_columns = (
        "invoice_no",
        "customer_id",
        "transaction_timestamp",
        "total_amount",
    )
    null_reason = lit(None).cast("string").alias("rejection_reason")
    fields_ddl = ", ".join(
        f"{field.name} {field.type}"
        for field in CORE.fields
        if field.name in output_columns
    )
    parsed_record = from_json(
        "original_data", f"{fields_ddl}, raw struct<ingestion_id bigint>"
    )
    rejected_df = warehouse.quarantine.read().select(
        "rejection_reason", inline(array(parsed_record))
    )
    dfs_by_destination = {
        "core": warehouse.core.read_stored().select(
            "ingestion_id", null_reason, *output_columns
        ),
        "quarantine": rejected_df.select(
            "raw.ingestion_id", "rejection_reason", *output_columns
        ),
    }
    return union_with_label(dfs_by_destination, "destination").select(
        "ingestion_id", "destination", "rejection_reason", *output_columns
    )


STREAM_INGEST_SQL = f"""
SELECT ingestion_id, if(route = 'clean', 'core', 'quarantine') AS destination, rejection_reason,
       invoice_no, customer_id, transaction_timestamp, total_amount
FROM ({ROUTED_LINES_SQL}) WHERE route IN ('clean', 'missing', 'contract')
"""


def stream_workbook_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream workbooks from a watched directory and return the load status of each file."""
    warehouse = create_empty_warehouse(spark)
    workbooks_df = read_dataset(spark, data_dir, "workbooks")
    replay_files(
        spark,
        partial(restore_workbooks, workbooks_df, subfolders=DEFAULT_DELIVERY_COUNT),
        partial(ingest.ingest_workbooks, warehouse),
    )
    return with_archived_names(warehouse.table(ingest.LOADED_FILES).read())


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged lines and return the stored daily summary."""
    warehouse = create_empty_warehouse(spark)
    staged_df = read_dataset(spark, data_dir, "raw_transactions")
    replay_rows(staged_df, partial(summaries.keep_daily_summary, warehouse))
    return warehouse.daily_summary.read().drop("last_updated_at")


STREAM_DAILY_SUMMARY_SQL = DAILY_SALES_SUMMARY_SQL


def stream_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all core lines and return the stored product metrics."""
    warehouse = create_empty_warehouse(spark)
    replay_rows(
        read_core_lines(spark, data_dir),
        partial(summaries.keep_product_metrics, warehouse),
    )
    return warehouse.product_metrics.read().drop("cancellation_rate")


def stream_top_spender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all core lines and return the published top-spending customer for each day."""
    warehouse = create_empty_warehouse(spark)
    replay_rows(
        read_core_lines(spark, data_dir),
        partial(summaries.keep_top_spenders, warehouse),
    )
    return warehouse.table(summaries.TOP_SPENDERS).read()


STREAM_TOP_SPENDER_SQL = """
SELECT transaction_timestamp::DATE AS sales_date, customer_id,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS net_spend
FROM clean_transactions WHERE customer_id IS NOT NULL GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY sales_date ORDER BY net_spend DESC, customer_id) = 1
"""


def stream_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event IDs duplicated within or across batches, flagging those with conflicting rows."""
    warehouse = create_empty_warehouse(spark)
    events_df = read_dataset(spark, data_dir, "raw_events")
    replay_rows(events_df, partial(duplicates.watch_duplicate_events, warehouse))
    return warehouse.table(duplicates.DUPLICATE_EVENTS).read()


STREAM_DUPLICATE_EVENTS_SQL = """
SELECT event_id, sum(copies)::BIGINT AS occurrences, count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS copies FROM raw_events WHERE event_id IS NOT NULL GROUP BY ALL)
GROUP BY event_id HAVING occurrences > 1
"""
