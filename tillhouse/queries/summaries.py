"""Queries that compute, upsert and refresh the daily and product summaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators import summaries
from tillhouse.operators.cleaning import accepted_lines
from tillhouse.plans import maintenance, refresh, runs
from tillhouse.queries import trial
from tillhouse.queries.cleaning import ACCEPTED_LINES_SQL
from tillhouse.queries.trial import (
    RUN_TIME,
    RUN_TIME_SQL,
    read_core_lines,
    read_staged_lines,
)

# Computed in basis points, using integer arithmetic to round half up.
CANCELLATION_RATE_SQL = """(
    (20000 * count(*) FILTER (is_cancellation) + count(*)) // (2 * count(*)) * 0.01
)::DECIMAL(5, 2)"""


def daily_summary_sql(lines_sql: str) -> str:
    return f"""
    SELECT transaction_timestamp::DATE AS sales_date,
           sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
           count(DISTINCT invoice_no) AS order_count,
           count(DISTINCT customer_id) AS unique_customers,
           count(*) FILTER (is_cancellation) AS cancellation_count
    FROM ({lines_sql}) GROUP BY 1"""


def product_metrics_sql(lines_sql: str) -> str:
    return f"""
    SELECT stock_code, max(description) AS description,
           sum(quantity)::BIGINT AS total_quantity_sold,
           sum(total_amount)::DECIMAL(18, 2) AS total_revenue, count(*) AS transaction_count,
           max(transaction_timestamp) AS last_sold_at
    FROM ({lines_sql}) GROUP BY 1"""


def upserted_products_sql(lines_sql: str) -> str:
    return f"""
    WITH fresh AS ({product_metrics_sql(lines_sql)})
    SELECT fresh.stock_code,
           if(kept.stock_code IS NULL, fresh.description, kept.description) AS description,
           fresh.total_quantity_sold, fresh.total_revenue, fresh.transaction_count,
           if(kept.stock_code IS NULL, 0.00, kept.cancellation_rate) AS cancellation_rate,
           fresh.last_sold_at
    FROM fresh LEFT JOIN stored_product_metrics kept ON kept.stock_code = fresh.stock_code
    UNION ALL
    SELECT * FROM stored_product_metrics ANTI JOIN fresh USING (stock_code)"""


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net revenue, orders, customers and cancellations from raw staged lines."""
    return summaries.daily_sales_summary(
        accepted_lines(read_staged_lines(spark, data_dir))
    )


DAILY_SALES_SUMMARY_SQL = daily_summary_sql(ACCEPTED_LINES_SQL)


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime metrics per product from raw staged lines."""
    return summaries.product_metrics(accepted_lines(read_staged_lines(spark, data_dir)))


PRODUCT_METRICS_SQL = product_metrics_sql(ACCEPTED_LINES_SQL)


def product_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each product's core lines that are cancellations."""
    return summaries.product_cancellation_rate(read_core_lines(spark, data_dir))


PRODUCT_CANCELLATION_RATE_SQL = f"""
SELECT stock_code, count(*) AS transaction_count,
       count(*) FILTER (is_cancellation) AS cancelled_lines,
       {CANCELLATION_RATE_SQL} AS cancellation_rate
FROM clean_transactions GROUP BY 1
"""


def upsert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the core table's daily aggregates into the daily summary and return the result."""
    warehouse = trial.create_seeded_warehouse(
        spark, data_dir, "clean_transactions", "stored_daily_summary"
    )
    refresh.refresh_daily_summary(warehouse, RUN_TIME)
    return warehouse.daily_summary.read()


UPSERT_DAILY_SUMMARY_SQL = f"""
WITH fresh AS ({daily_summary_sql("FROM clean_transactions")})
SELECT *, {RUN_TIME_SQL} AS last_updated_at FROM fresh
UNION ALL
SELECT * FROM stored_daily_summary ANTI JOIN fresh USING (sales_date)
"""


def upsert_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the core table's product aggregates into the product metrics and return the result."""
    warehouse = trial.create_seeded_warehouse(
        spark, data_dir, "clean_transactions", "stored_product_metrics"
    )
    refresh.refresh_products(warehouse)
    return warehouse.product_metrics.read()


UPSERT_PRODUCT_METRICS_SQL = upserted_products_sql("FROM clean_transactions")


def refresh_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the product metrics, including cancellation rates, and return the stored table."""
    warehouse = trial.create_seeded_warehouse(
        spark, data_dir, "clean_transactions", "stored_product_metrics"
    )
    refresh.refresh_cancellation_rates(warehouse)
    return warehouse.product_metrics.read()


REFRESH_CANCELLATION_RATES_SQL = f"""
SELECT merged.* REPLACE (
    coalesce(rates.cancellation_rate, merged.cancellation_rate) AS cancellation_rate)
FROM ({UPSERT_PRODUCT_METRICS_SQL}) merged
LEFT JOIN ({PRODUCT_CANCELLATION_RATE_SQL}) rates USING (stock_code)
"""


def incremental_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load earlier batches, then the latest batch incrementally, and return the daily summary."""
    staged_df = read_staged_lines(spark, data_dir)
    is_latest_batch = col("batch_id") == runs.latest_batch(staged_df)
    warehouse = trial.create_empty_warehouse(spark)
    runs.staged_run(
        warehouse, staged_df.filter(~is_latest_batch), RUN_TIME - timedelta(days=1)
    )
    runs.staged_run(
        warehouse, staged_df.filter(is_latest_batch), RUN_TIME, incremental=True
    )
    return warehouse.daily_summary.read()


INCREMENTAL_SUMMARY_REFRESH_SQL = f"""
WITH lines AS ({ACCEPTED_LINES_SQL}), touched AS (
    SELECT transaction_timestamp::DATE FROM lines
    WHERE batch_id = (SELECT max(batch_id) FROM raw_transactions)
)
SELECT *, {RUN_TIME_SQL} - to_days(if(sales_date IN (FROM touched), 0, 1)) AS last_updated_at
FROM ({daily_summary_sql("FROM lines")})
"""


def late_line_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each batch's late-arriving lines changed previously published daily metrics."""
    return summaries.late_line_restatement(
        accepted_lines(read_staged_lines(spark, data_dir))
    )


LATE_LINE_RESTATEMENT_SQL = f"""
WITH lines AS (SELECT *, transaction_timestamp::DATE AS sales_date FROM ({ACCEPTED_LINES_SQL})),
history AS (
    SELECT lines.* EXCLUDE (batch_id), arrival.batch_id, lines.batch_id < arrival.batch_id AS earlier
    FROM (SELECT DISTINCT sales_date, batch_id FROM lines) arrival
    JOIN lines ON lines.sales_date = arrival.sales_date AND lines.batch_id <= arrival.batch_id
)
SELECT sales_date, batch_id, count(*) FILTER (NOT earlier) AS late_lines,
       (sum(total_amount) FILTER (earlier))::DECIMAL(18, 2) AS revenue_before,
       sum(total_amount)::DECIMAL(18, 2) AS revenue_after,
       count(DISTINCT invoice_no) FILTER (earlier) AS orders_before,
       count(DISTINCT invoice_no) AS orders_after,
       count(DISTINCT customer_id) FILTER (earlier) AS customers_before,
       count(DISTINCT customer_id) AS customers_after
FROM history GROUP BY 1, 2 HAVING bool_or(earlier)
"""


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers by day, by month and overall from daily sketches."""
    warehouse = trial.create_seeded_warehouse(spark, data_dir, "clean_transactions")
    maintenance.store_daily_sketches(warehouse)
    return maintenance.estimate_unique_counts(warehouse)
