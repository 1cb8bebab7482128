"""Exact streaming aggregations of line items. There is no watermark, so late data is always included.

Each job aggregates the line items from its own inbox and must be the only writer to its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    current_timestamp,
    grouping,
    isnotnull,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.lines import is_cancelled, sales_date
from tillhouse.functions.money import money_sum
from tillhouse.operators.cleaning import accepted_lines
from tillhouse.operators.customers import spend_rank_order, daily_spend
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.summaries import DAILY_MEASURES, product_measures
from tillhouse.plans import refresh
from tillhouse.runtime import persisted
from tillhouse.schemas import CORE, MONEY, STAGING, Field, TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.inbox import Clock, FileStreamSource, now

_SPEND_FIELDS = (
    Field("sales_date", "date", required=True),
    Field("customer_id", "string"),
    Field("net_spend", MONEY),
)
TOP_SPENDERS = TableSpec("daily_top_spender", _SPEND_FIELDS)
# Including the month in the key lets month filters push down to the patch scans too.
DAILY_SPEND = TableSpec(
    "daily_spend",
    (Field("sales_month", "date"), *_SPEND_FIELDS),
    partitions=("sales_month",),
    key_width=3,
)


def keep_daily_summary(
    warehouse: Warehouse, inbox: FileStreamSource, clock: Clock = now
) -> StreamingQuery:
    """Upsert the days affected by each micro-batch of staged line items, without rereading earlier input.

    The summary is committed with the id of its latest micro-batch, so the write is idempotent when
    Spark replays that micro-batch after a failure.
    """
    table = warehouse.daily_summary

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.manifest().based_on == batch_id:
            # Spark only commits its state when the micro-batch is consumed.
            updates_df.write.format("noop").mode("append").save()
        else:
            daily_df = _compute_updated_daily_metrics(updates_df, table.read())
            refresh.upsert_daily_summary(
                warehouse, daily_df, clock(), based_on=batch_id
            )

    lines_df = accepted_lines(inbox.read(warehouse.spark, STAGING.schema))
    return inbox.start(_aggregate_daily_state(lines_df), upsert_batch, "update")


def _aggregate_daily_state(lines_df: DataFrame) -> DataFrame:
    """Aggregate running totals per day, plus one row for each of that day's invoices and customers.

    Streaming doesn't support exact distinct counts, so ``is_new`` flags the values first seen in
    the current micro-batch. Unlike ``dropDuplicates``, this partially aggregates the rows of a
    large invoice before the shuffle.
    """
    distinct_cols = ("invoice_no", "customer_id")
    grouping_sets = [
        ("sales_date",),
        *(("sales_date", col_name) for col_name in distinct_cols),
    ]
    return (
        lines_df.select("*", sales_date(), current_timestamp().alias("delivered_at"))
        .groupingSets(grouping_sets, "sales_date", *distinct_cols)
        .agg(
            (grouping("invoice_no") == grouping("customer_id")).alias("is_day"),
            (F.min("delivered_at") == F.max("delivered_at")).alias("is_new"),
            F.sum("total_amount").alias("amount"),
            count_if(is_cancelled()).alias("cancelled"),
        )
    )


def _compute_updated_daily_metrics(
    updates_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Compute metrics for the days in ``updates_df``, adding new distinct values to the existing counts."""
    is_day, is_new = col("is_day"), col("is_new")
    daily_df = updates_df.groupBy("sales_date").agg(
        bool_or(is_day & ~is_new).alias("seen_before"),
        money_sum(when(is_day, col("amount"))).alias("total_revenue"),
        F.sum(when(is_day, col("cancelled"))).alias("cancellation_count"),
        count_if(is_new & isnotnull("invoice_no")).alias("new_order_count"),
        count_if(is_new & isnotnull("customer_id")).alias("new_unique_customers"),
    )
    distinct_counts = {
        name: when(col("seen_before"), col(name)).otherwise(0) + col(f"new_{name}")
        for name in ("order_count", "unique_customers")
    }
    joined_df = daily_df.join(
        existing_df.select("sales_date", *distinct_counts), "sales_date", "left"
    )
    return joined_df.withColumns(distinct_counts).select("sales_date", *DAILY_MEASURES)


def keep_product_metrics(
    warehouse: Warehouse, inbox: FileStreamSource
) -> StreamingQuery:
    """Upsert lifetime metrics for the products affected by each micro-batch of core line items."""
    products_df = (
        inbox.read(warehouse.spark, CORE.schema)
        .groupBy("stock_code")
        .agg(F.max("description").alias("description"), *product_measures())
    )
    return inbox.start(
        products_df,
        lambda updates_df, _: refresh.upsert_product_metrics(warehouse, updates_df),
        "update",
    )


def keep_top_spenders(warehouse: Warehouse, inbox: FileStreamSource) -> StreamingQuery:
    """Maintain each day's highest-spending customer in ``daily_top_spender`` as core line items arrive.

    After a cancellation, the top spender may be a customer who isn't in the micro-batch. Updated totals
    are therefore upserted into ``daily_spend``, and the affected days are re-ranked from that table.
    """
    spend_table = warehouse.table(DAILY_SPEND)

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        with persisted(updates_df):
            affected_days = refresh.collect_distinct_days(updates_df)
            with_month_df = updates_df.withColumn(
                "sales_month", trunc("sales_date", "month")
            )
            spend_table.patch(with_month_df.hint("rebalance", "sales_month"))
        top_spenders_df = top_n_per_group(
            refresh.filter_by_days(spend_table.read_stored(), affected_days),
            "sales_date",
            spend_rank_order(),
            1,
        )
        refresh.merge_into(
            warehouse.table(TOP_SPENDERS), top_spenders_df, ("customer_id", "net_spend")
        )

    return inbox.start(
        daily_spend(inbox.read(warehouse.spark, CORE.schema)), upsert_batch, "update"
    )
