"""Streaming ingestion of staged files and workbooks.

Each micro-batch is loaded as one warehouse batch. If a run fails partway, Spark replays the
micro-batch with the same batch id, which completes the missing writes. Earlier micro-batches are
compacted periodically, so the number of directories per table stays bounded however long a stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import money_sum_or_zero
from tillhouse.operators.cleaning import CLEAN, REJECTED_ROUTES
from tillhouse.plans.load import PendingLoad, load_lines
from tillhouse.plans.refresh import refresh_summaries
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import MONEY, STAGING, Field, TableSpec
from tillhouse.sources import workbooks
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.inbox import Clock, FileStreamSource, now

LOADED_FILES = TableSpec(
    "loaded_files",
    (
        Field("file_name", "string", required=True),
        Field("readable", "boolean"),
        Field("extracted_rows", "bigint"),
        Field("core_rows", "bigint"),
        Field("quarantine_rows", "bigint"),
        Field("revenue", MONEY),
    ),
    lineage=(Field("batch_id", "bigint"),),
    partitions=("batch_id",),
)


def ingest_staged(
    warehouse: Warehouse, inbox: FileStreamSource, clock: Clock = now
) -> StreamingQuery:
    """Load Parquet files of staged line items into the core and quarantine tables as they arrive.

    As in the staging table, ``ingestion_id`` must be unique.
    """

    def load_batch(staged_df: DataFrame, batch_id: int) -> None:
        load_lines(
            warehouse,
            staged_df.withColumn("batch_id", lit(batch_id).cast("bigint")),
            clock(),
        )
        for table in (warehouse.core, warehouse.quarantine):
            table.merge_batches(inbox.batches_before(batch_id))

    return inbox.start(inbox.read(warehouse.spark, STAGING.schema), load_batch)


def ingest_workbooks(
    warehouse: Warehouse, inbox: FileStreamSource, clock: Clock = now
) -> StreamingQuery:
    """Load each new xlsx export, regardless of file name, and refresh the summaries.

    The ``loaded_files`` table records the outcome of every file, including unreadable ones. Files must
    be moved into the inbox atomically.
    """
    spark = warehouse.spark
    audit_table = warehouse.table(LOADED_FILES)

    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        run_time = clock()
        records_df = workbooks.workbook_records(files_df)
        workbooks.log_unreadable(records_df)
        with PendingLoad.of(
            workbooks.as_batch(records_df, batch_id), run_time
        ) as pending_load:
            run_concurrently(
                spark,
                lambda: pending_load.write(warehouse.core, warehouse.quarantine),
                lambda: audit_table.write_batch(
                    summarize_file_outcomes(records_df, pending_load.routed.rows),
                    batch_id,
                ),
            )
        refresh_summaries(warehouse, run_time, incremental=True)
        for table in (warehouse.core, warehouse.quarantine, audit_table):
            table.merge_batches(inbox.batches_before(batch_id))

    incoming_df = workbooks.as_workbook_files(
        inbox.read(spark, workbooks.BINARY_FILE_SCHEMA, "binaryFile")
    )
    query = inbox.start(
        incoming_df.union(workbooks.fetch_files(inbox.read_passed_over(spark))),
        load_batch,
    )
    inbox.keep_sweeping(spark, query)
    return query


def summarize_file_outcomes(records_df: DataFrame, routed_df: DataFrame) -> DataFrame:
    """Return each file's read status, revenue, and extracted, core and quarantine row counts."""
    files_df = records_df.filter(isnull("sheet_row")).select("file_name", "error")
    lines_df = routed_df.select("file_name", "route", "total_amount")
    is_accepted = col("route") == CLEAN
    return (
        files_df.unionByName(lines_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            (count("error") == 0).alias("readable"),
            count("route").alias("extracted_rows"),
            count_if(is_accepted).alias("core_rows"),
            count_if(col("route").isin(*REJECTED_ROUTES)).alias("quarantine_rows"),
            money_sum_or_zero(when(is_accepted, col("total_amount"))).alias("revenue"),
        )
    )
