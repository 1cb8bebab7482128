"""Financial reports and transaction lookups over a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tillhouse.operators import cancellations, revenue
from tillhouse.operators.customers import filter_known_customers
from tillhouse.operators.joins import union_with_label
from tillhouse.queries.cleaning import OPERATIONAL_SQL, TYPED_LINES_SQL
from tillhouse.queries.trial import read_core_lines, create_seeded_warehouse
from tillhouse.sources import lookup_store
from tillhouse.sources.datasets import read_dataset

LOOKUP_PERIOD = (
    datetime(2023, 3, 25, 12, tzinfo=timezone.utc),
    datetime(2023, 4, 5, tzinfo=timezone.utc),
)
_LOOKUP_COLUMNS = (
    "transaction_id",
    "invoice_no",
    "stock_code",
    "quantity",
    "total_amount",
    "customer_id",
    "transaction_timestamp",
)


def top_countries_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by revenue from purchase events."""
    events_df = read_dataset(spark, data_dir, "clean_events")
    return revenue.top_countries_by_revenue(
        events_df, "amount", col("event_type") == "purchase"
    )


TOP_COUNTRIES_BY_REVENUE_SQL = """
SELECT row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, country NULLS LAST)::INT AS place,
       country, sum(amount)::DECIMAL(18, 2) AS revenue
FROM clean_events WHERE event_type = 'purchase' GROUP BY country QUALIFY place <= 5
"""


def operational_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staged postage, discounts, fees and adjustments by month."""
    return revenue.operational_charges(
        read_dataset(spark, data_dir, "raw_transactions")
    )


OPERATIONAL_CHARGES_SQL = f"""
SELECT date_trunc('month', transaction_timestamp)::DATE AS sales_month, stock_code,
       count(*) AS line_count, count(*) - count(total_amount) AS unvalued_lines,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS amount
FROM ({TYPED_LINES_SQL}) WHERE {OPERATIONAL_SQL} GROUP BY ALL
"""


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate core lines by invoice, flagging invoices with inconsistent customers or dates."""
    return revenue.invoice_totals(read_core_lines(spark, data_dir))


INVOICE_TOTALS_SQL = """
SELECT invoice_no, count(*) AS line_count, count(DISTINCT stock_code) AS product_count,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS net_amount,
       min(transaction_timestamp) AS invoiced_at,
       if(count(DISTINCT customer_id) = 1, min(customer_id), NULL) AS customer_id,
       count(DISTINCT customer_id) <= 1 AND count(DISTINCT transaction_timestamp::DATE) = 1
           AS consistent
FROM clean_transactions GROUP BY 1
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and cancellations by month and country, with subtotals."""
    return revenue.revenue_rollup(read_core_lines(spark, data_dir))


REVENUE_ROLLUP_SQL = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain,
           if({"month" in grain}, date_trunc('month', transaction_timestamp)::DATE, NULL)
               AS sales_month,
           if({"country" in grain}, country, NULL) AS country,
           coalesce(sum(total_amount) FILTER (is_cancellation IS NOT true), 0)::DECIMAL(18, 2)
               AS gross_revenue,
           coalesce(sum(total_amount) FILTER (is_cancellation), 0)::DECIMAL(18, 2)
               AS cancelled_amount,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS net_revenue,
           count(DISTINCT invoice_no) AS order_count,
           count(DISTINCT customer_id) AS unique_customers
    FROM clean_transactions GROUP BY 1, 2, 3
    """ for grain in ("month_country", "month", "country", "total"))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue on a date spine, with rolling revenue and active customer counts."""
    return revenue.revenue_trend(read_core_lines(spark, data_dir))


REVENUE_TREND_SQL = """
WITH lines AS (SELECT *, transaction_timestamp::DATE AS day FROM clean_transactions),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS sales_date FROM lines
)
SELECT sales_date,
       coalesce(sum(total_amount) FILTER (day = sales_date), 0)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(total_amount) FILTER (day > sales_date - 7), 0)::DECIMAL(18, 2) AS revenue_7d,
       count(DISTINCT customer_id) AS customers_28d
FROM calendar LEFT JOIN lines ON day BETWEEN sales_date - 27 AND sales_date GROUP BY 1
"""


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of order value for each month."""
    return revenue.invoice_quantiles(read_core_lines(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation in the core table to its most likely original purchase."""
    return cancellations.match_cancellations(read_core_lines(spark, data_dir))


MATCH_CANCELLATIONS_SQL = """
SELECT undo.transaction_id, sale.transaction_id AS purchase_id,
       (undo.transaction_timestamp::DATE - sale.transaction_timestamp::DATE)::INT AS days_between,
       abs(undo.quantity::BIGINT) > sale.quantity AS exceeds_purchase
FROM (FROM clean_transactions WHERE is_cancellation) undo
LEFT JOIN (FROM clean_transactions WHERE is_cancellation IS NOT true AND quantity > 0) sale
    ON sale.customer_id = undo.customer_id AND sale.stock_code = undo.stock_code
    AND sale.transaction_timestamp <= undo.transaction_timestamp
QUALIFY row_number() OVER (
    PARTITION BY undo.transaction_id ORDER BY sale.transaction_timestamp DESC, purchase_id DESC
) = 1
"""


def lookup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up core lines by time range, by customer and by invoice.

    The customer and invoice are taken from the latest line that has a customer ID.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, "clean_transactions")
    lookup_store.write_lookup_store(warehouse)
    conditions = {"time": {"between": LOOKUP_PERIOD}}
    known_customer_lines_df = filter_known_customers(warehouse.core.read()).orderBy(
        desc("transaction_id")
    )
    latest_row = known_customer_lines_df.select("customer_id", "invoice_no").first()
    if latest_row is not None:
        conditions["customer"] = {"customer_id": latest_row.customer_id}
        conditions["invoice"] = {"invoice_no": latest_row.invoice_no}
    results_by_lookup = {
        name: lookup_store.lookup_transactions(warehouse, **condition).select(
            *_LOOKUP_COLUMNS
        )
        for name, condition in conditions.items()
    }
    return union_with_label(results_by_lookup, "lookup")


LOOKUP_TRANSACTIONS_SQL = """
WITH newest AS (
    FROM clean_transactions WHERE customer_id IS NOT NULL ORDER BY transaction_id DESC LIMIT 1
)""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS lookup, {", ".join(_LOOKUP_COLUMNS)} FROM clean_transactions WHERE {condition}
    """
    for name, condition in {
        "time": f"""transaction_timestamp >= '{LOOKUP_PERIOD[0]}'
                    AND transaction_timestamp < '{LOOKUP_PERIOD[1]}'""",
        "customer": "customer_id = (SELECT customer_id FROM newest)",
        "invoice": "invoice_no = (SELECT invoice_no FROM newest)",
    }.items()
)
