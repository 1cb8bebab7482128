"""Parsing, routing and table constraint queries for a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning, constraints, ids
from tillhouse.queries.trial import read_core_lines, read_staged_lines
from tillhouse.schemas import CORE, LINE_COLUMNS, PRODUCT_METRICS
from tillhouse.sources.datasets import read_dataset

LINE_COLUMNS_SQL = ", ".join(LINE_COLUMNS)
OPERATIONAL_SQL = (
    "stock_code IN ('POST', 'D', 'M', 'DOT', 'BANK CHARGES', 'ADJUST', 'ADJUST2')"
)


def parse_number_sql(column: str) -> str:
    return rf"""TRY_CAST(
        regexp_extract(trim({column}, ' '), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
        AS DECIMAL(38, 18))"""


def parse_price_sql(column: str) -> str:
    return f"TRY_CAST(round({parse_number_sql(column)}, 6) AS DECIMAL(24, 6))"


def parse_timestamp_sql(column: str) -> str:
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    return rf"""TRY_CAST(
        regexp_extract(trim({column}, ' '), '^\d\d\d\d-\d\d-\d\d([ T]{time_pattern})?$') AS TIMESTAMPTZ)"""


TYPED_LINES_SQL = f"""
WITH parsed AS (
    SELECT *, {parse_number_sql("quantity")} AS units, {parse_price_sql("price")} AS exact_price
    FROM raw_transactions
), rounded AS (
    SELECT *, TRY_CAST(CASE WHEN units = trunc(units) THEN units END AS INT) AS whole_units,
           TRY_CAST(round(exact_price, 2) AS DECIMAL(12, 2)) AS unit_price
    FROM parsed
)
SELECT ingestion_id, batch_id, invoice AS invoice_no, stock_code, description,
       whole_units AS quantity, unit_price,
       CASE WHEN unit_price IS NOT NULL
            THEN TRY_CAST(round(whole_units * exact_price, 2) AS DECIMAL(15, 2)) END AS total_amount,
       TRY_CAST(trunc({parse_number_sql("customer_id")}) AS BIGINT)::VARCHAR AS customer_id, country,
       {parse_timestamp_sql("invoice_date")} AS transaction_timestamp,
       starts_with(invoice, 'C') AS is_cancellation
FROM rounded
"""

ROUTED_LINES_SQL = f"""
WITH checked AS (
    SELECT *, concat_ws(', ',
        CASE WHEN invoice_no IS NULL OR length(invoice_no) > 20 THEN 'invoice_no' END,
        CASE WHEN length(stock_code) > 20 THEN 'stock_code' END,
        CASE WHEN quantity IS NULL THEN 'quantity' END,
        CASE WHEN unit_price IS NULL THEN 'unit_price' END,
        CASE WHEN total_amount IS NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
             THEN 'total_amount' END,
        CASE WHEN length(country) > 100 THEN 'country' END) AS broken
    FROM ({TYPED_LINES_SQL})
)
SELECT *,
       CASE WHEN stock_code IS NULL THEN 'null_code'
            WHEN {OPERATIONAL_SQL} THEN 'operational'
            WHEN customer_id IS NULL OR transaction_timestamp IS NULL THEN 'missing'
            WHEN broken <> '' THEN 'contract'
            ELSE 'clean' END AS route,
       CASE route WHEN 'missing' THEN 'Missing customer_id or transaction_timestamp'
                  WHEN 'contract' THEN 'Constraint violation: ' || broken END AS rejection_reason
FROM checked
"""

ACCEPTED_LINES_SQL = f"SELECT * FROM ({ROUTED_LINES_SQL}) WHERE route = 'clean'"


def type_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged lines into the core column names and types. Unparseable values become null."""
    return cleaning.parse_lines(read_staged_lines(spark, data_dir)).select(
        "ingestion_id", *LINE_COLUMNS
    )


TYPE_LINES_SQL = f"SELECT ingestion_id, {LINE_COLUMNS_SQL} FROM ({TYPED_LINES_SQL})"


def route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged line's route (excluded, rejected or accepted) and any rejection reason."""
    routed_lines = cleaning.route_lines(read_staged_lines(spark, data_dir))
    return routed_lines.select("ingestion_id", "route", "rejection_reason")


ROUTE_LINES_SQL = (
    f"SELECT ingestion_id, route, rejection_reason FROM ({ROUTED_LINES_SQL})"
)


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by counting the lines per route in each staged batch."""
    return cleaning.route_counts(
        cleaning.route_lines(read_staged_lines(spark, data_dir)), "batch_id"
    )


ROUTE_COUNTS_SQL = f"""
SELECT batch_id,
       count(*) FILTER (route = 'null_code') AS null_code,
       count(*) FILTER (route = 'operational') AS operational,
       count(*) FILTER (route = 'missing') AS missing,
       count(*) FILTER (route = 'contract') AS contract,
       count(*) FILTER (route = 'clean') AS clean
FROM ({ROUTED_LINES_SQL}) GROUP BY batch_id
"""


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged lines on any route that violate the core table's NOT NULL, length or range constraints."""
    parsed_lines = cleaning.parse_lines(read_staged_lines(spark, data_dir))
    return constraints.check_constraints(parsed_lines, CORE).select(
        "ingestion_id", "broken_columns"
    )


CHECK_CONSTRAINTS_SQL = f"""
SELECT ingestion_id, concat_ws(', ',
    CASE WHEN coalesce(length(invoice_no) > 20, true) THEN 'invoice_no' END,
    CASE WHEN coalesce(length(stock_code) > 20, true) THEN 'stock_code' END,
    CASE WHEN quantity IS NULL THEN 'quantity' END,
    CASE WHEN unit_price IS NULL THEN 'unit_price' END,
    CASE WHEN total_amount IS NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL THEN 'total_amount' END,
    CASE WHEN length(country) > 100 THEN 'country' END,
    CASE WHEN transaction_timestamp IS NULL THEN 'transaction_timestamp' END) AS broken_columns
FROM ({TYPED_LINES_SQL}) WHERE broken_columns <> ''
"""


def repair_dates_and_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged lines with an unparseable timestamp or price, repaired where a locale-specific format matches."""
    return cleaning.repair_dates_and_prices(read_staged_lines(spark, data_dir))


REPAIR_DATES_AND_PRICES_SQL = rf"""
WITH unread AS (
    SELECT ingestion_id, transaction_timestamp, unit_price, trim(invoice_date, ' ') AS day_text,
           regexp_replace(trim(price, ' '), '^£', '') AS bare,
           CASE WHEN regexp_full_match(bare, '[^,.]*,[^,.]*') THEN replace(bare, ',', '.')
                ELSE bare END AS price_text
    FROM ({TYPED_LINES_SQL}) JOIN raw_transactions USING (ingestion_id)
    WHERE transaction_timestamp IS NULL OR unit_price IS NULL
), tried AS (
    SELECT *, CASE
        WHEN regexp_full_match(day_text, '\d\d/\d\d/\d\d\d\d \d\d:\d\d')
            THEN try_strptime(day_text, '%d/%m/%Y %H:%M')
        WHEN regexp_full_match(day_text, '\d\d\.\d\d\.\d\d\d\d')
            THEN try_strptime(day_text, '%d.%m.%Y')
        WHEN regexp_full_match(day_text, '\d\d\d\d\d(\.\d+)?')
            THEN TIMESTAMP '1899-12-30'
                 + to_seconds(round(TRY_CAST(day_text AS DECIMAL(28, 20)) * 86400)::BIGINT)
        END::TIMESTAMPTZ AS local_time,
        TRY_CAST(round({parse_price_sql("price_text")}, 2) AS DECIMAL(12, 2)) AS local_price
    FROM unread
)
SELECT ingestion_id, coalesce(tried.transaction_timestamp, local_time) AS transaction_timestamp,
       coalesce(tried.unit_price, local_price) AS unit_price,
       tried.transaction_timestamp IS NULL AND local_time IS NOT NULL AS date_repaired,
       tried.unit_price IS NULL AND local_price IS NOT NULL AS price_repaired
FROM tried
"""


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each staged row a unique core ID above the stored maximum. IDs are stable across retries."""
    staged_lines = read_dataset(spark, data_dir, "raw_transactions").select(
        "ingestion_id", "batch_id"
    )
    max_id = ids.get_max_id(read_core_lines(spark, data_dir), CORE.key)
    return ids.assign_ids(staged_lines, CORE.key, after=max_id)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply column defaults to product rows that supply only stock code, description and revenue."""
    products = read_dataset(spark, data_dir, "stored_product_metrics")
    partial_rows = products.select("stock_code", "description", "total_revenue")
    return constraints.apply_defaults(
        constraints.cast_to_schema(partial_rows, PRODUCT_METRICS), PRODUCT_METRICS
    )


APPLY_DEFAULTS_SQL = """
SELECT stock_code, description, 0::BIGINT AS total_quantity_sold, total_revenue,
       0::BIGINT AS transaction_count, 0::DECIMAL(5, 2) AS cancellation_rate,
       NULL::TIMESTAMPTZ AS last_sold_at
FROM stored_product_metrics
"""
