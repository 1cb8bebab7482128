"""Data quality checks and audits for a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators import quality
from tillhouse.operators.constraints import check_primary_key
from tillhouse.operators.joins import union_with_label
from tillhouse.plans import maintenance
from tillhouse.queries.cleaning import LINE_COLUMNS_SQL, TYPED_LINES_SQL
from tillhouse.queries.summaries import product_metrics_sql
from tillhouse.queries.trial import read_core_lines
from tillhouse.runtime import create_scratch_dir
from tillhouse.sources.datasets import DATASETS, read_dataset

_EVENT_TABLES = ("raw_events", "clean_events", "invalid_events")
_KEYED_TABLES = (
    "raw_transactions",
    "clean_transactions",
    "invalid_transactions",
    "stored_daily_summary",
    "stored_product_metrics",
    "raw_events",
    "clean_events",
)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate primary keys in each warehouse and event table."""
    checks = {
        name: check_primary_key(
            read_dataset(spark, data_dir, name), [DATASETS[name].key]
        )
        for name in _KEYED_TABLES
    }
    return union_with_label(checks, "table_name")


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, count(*) - count(id) AS null_keys,
           count(DISTINCT id) FILTER (copies > 1) AS repeated_keys,
           null_keys + repeated_keys = 0 AS passed
    FROM (SELECT {DATASETS[name].key} AS id, count(*) OVER (PARTITION BY id) AS copies FROM {name})
    """ for name in _KEYED_TABLES)


def reconcile_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the clean and invalid event counts sum to the raw event count."""
    return quality.reconcile_counts(
        *(read_dataset(spark, data_dir, name) for name in _EVENT_TABLES)
    )


RECONCILE_EVENT_COUNTS_SQL = """
SELECT count(*) FILTER (is_raw) AS raw_total, count(*) FILTER (NOT is_raw) AS processed_total,
       raw_total = processed_total AS balanced
FROM (SELECT true AS is_raw FROM raw_events
      UNION ALL SELECT false FROM clean_events
      UNION ALL SELECT false FROM invalid_events)
"""


def find_unreconciled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event IDs with missing or surplus rows after loading."""
    tables = (read_dataset(spark, data_dir, name) for name in _EVENT_TABLES)
    return quality.find_unreconciled(*tables, keys=["event_id"])


FIND_UNRECONCILED_EVENTS_SQL = """
SELECT event_id, count(is_raw) AS raw_rows, count(is_clean) AS clean_rows,
       count(is_invalid) AS invalid_rows,
       if(raw_rows > clean_rows + invalid_rows, 'lost', 'surplus') AS finding
FROM (SELECT event_id, 1 AS is_raw FROM raw_events
      UNION ALL BY NAME SELECT event_id, 1 AS is_clean FROM clean_events
      UNION ALL BY NAME SELECT event_id, 1 AS is_invalid FROM invalid_events)
GROUP BY event_id HAVING raw_rows <> clean_rows + invalid_rows
"""


def find_null_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean events with a null IP address."""
    events = read_dataset(spark, data_dir, "clean_events")
    return quality.find_nulls(events, "ip_address", ["event_id", "user_id"])


FIND_NULL_ADDRESSES_SQL = (
    "SELECT event_id, user_id FROM clean_events WHERE ip_address IS NULL"
)


def find_unexpected_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean events with a negative amount and a non-null type other than ``refund``."""
    events = read_dataset(spark, data_dir, "clean_events")
    return quality.find_unexpected_negatives(
        events, "amount", col("event_type") == "refund"
    )


FIND_UNEXPECTED_NEGATIVES_SQL = """
SELECT event_id, user_id, ip_address, amount, event_type, country
FROM clean_events WHERE amount < 0 AND event_type <> 'refund'
"""


def find_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event IDs that were ingested more than once. Null IDs are grouped together."""
    return quality.find_duplicates(
        read_dataset(spark, data_dir, "raw_events"), ["event_id"]
    )


FIND_DUPLICATE_EVENTS_SQL = """
SELECT event_id, count(*) AS occurrences FROM raw_events GROUP BY 1 HAVING occurrences > 1
"""


def find_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate staged lines with their occurrence and batch counts."""
    return quality.find_duplicate_lines(
        read_dataset(spark, data_dir, "raw_transactions")
    )


FIND_DUPLICATE_LINES_SQL = """
SELECT min(ingestion_id) AS first_ingestion_id, invoice, stock_code, description, quantity,
       invoice_date, price, customer_id, country, count(*) AS occurrences,
       count(DISTINCT batch_id) AS batch_count
FROM raw_transactions GROUP BY ALL HAVING occurrences > 1
"""


def post_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run post-load checks on the core table and return one row per line and failed check."""
    return quality.validate_lines(read_core_lines(spark, data_dir))


POST_LOAD_VALIDATION_SQL = " UNION ALL ".join(
    f"""
    SELECT transaction_id, '{name}' AS check_name, invoice_no, total_amount
    FROM clean_transactions WHERE {failure_condition}
    """
    for name, failure_condition in {
        "null_country": "country IS NULL",
        "null_customer": "customer_id IS NULL",
        "unexpected_negative": "total_amount < 0 AND NOT is_cancellation",
        "wrong_flag": "is_cancellation IS DISTINCT FROM starts_with(invoice_no, 'C')",
        "wrong_total": """total_amount IS NULL
            OR abs(total_amount - quantity * unit_price::DECIMAL(24, 2))
               > 0.005 * (abs(quantity::BIGINT) + 1)""",
    }.items()
)


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each staged field, per batch."""
    return quality.profile_fields(read_dataset(spark, data_dir, "raw_transactions"))


RAW_FIELD_PROFILE_SQL = f"WITH typed AS ({TYPED_LINES_SQL}) " + " UNION ALL ".join(
    f"""
    SELECT staged.batch_id, '{raw_column}' AS field, count(*) AS row_count,
           count(*) - count(staged.{raw_column}) AS null_values,
           count(*) FILTER (trim(staged.{raw_column}, ' ') = '') AS blank_values,
           count(*) FILTER (trim(staged.{raw_column}, ' ') <> '' AND typed.{parsed_column} IS NULL)
               AS unreadable_values,
           count(DISTINCT staged.{raw_column}) AS distinct_values,
           max(length(staged.{raw_column}))::INT AS max_length
    FROM raw_transactions staged JOIN typed USING (ingestion_id) GROUP BY 1
    """
    for raw_column, parsed_column in {
        "invoice": "invoice_no",
        "stock_code": "stock_code",
        "description": "description",
        "quantity": "quantity",
        "invoice_date": "transaction_timestamp",
        "price": "unit_price",
        "customer_id": "customer_id",
        "country": "country",
    }.items()
)


def summary_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stored product metrics as current, stale, missing or orphaned (no core lines)."""
    stored_metrics = read_dataset(spark, data_dir, "stored_product_metrics")
    return quality.summary_drift(read_core_lines(spark, data_dir), stored_metrics)


SUMMARY_DRIFT_AUDIT_SQL = f"""
SELECT stock_code,
       CASE WHEN kept.stock_code IS NULL THEN 'missing'
            WHEN fresh.stock_code IS NULL THEN 'no_lines'
            WHEN fresh.total_quantity_sold = kept.total_quantity_sold
                 AND fresh.total_revenue IS NOT DISTINCT FROM kept.total_revenue
                 AND fresh.transaction_count = kept.transaction_count
                 AND fresh.last_sold_at = kept.last_sold_at THEN 'current'
            ELSE 'stale' END AS status,
       (coalesce(fresh.total_revenue, 0) - coalesce(kept.total_revenue, 0))::DECIMAL(18, 2)
           AS revenue_gap,
       coalesce(fresh.transaction_count, 0) - coalesce(kept.transaction_count, 0) AS line_gap
FROM ({product_metrics_sql("FROM clean_transactions")}) fresh
FULL JOIN stored_product_metrics kept USING (stock_code)
"""


def remove_reloaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the core table without duplicates from reruns and return the removed lines."""
    removed_lines = maintenance.remove_reloaded_lines(
        read_core_lines(spark, data_dir), create_scratch_dir(spark, "repair")
    )
    return removed_lines.select(
        "transaction_id",
        "invoice_no",
        "stock_code",
        "total_amount",
        "processed_at",
        "kept_run",
    )


REMOVE_RELOADED_LINES_SQL = f"""
SELECT transaction_id, invoice_no, stock_code, total_amount, processed_at,
       first_value(processed_at) OVER (
           PARTITION BY {LINE_COLUMNS_SQL} ORDER BY copies DESC, processed_at NULLS LAST
       ) AS kept_run
FROM (SELECT *, count(*) OVER (PARTITION BY {LINE_COLUMNS_SQL}, processed_at) AS copies
      FROM clean_transactions)
QUALIFY processed_at IS DISTINCT FROM kept_run
"""
