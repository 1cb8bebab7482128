"""Customer reports on a data directory's core table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import customers
from tillhouse.operators.return_risk import predict_return_risk
from tillhouse.queries.trial import read_core_lines

RISK_CUTOFF = datetime(2023, 9, 1, tzinfo=timezone.utc)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by net spend."""
    return customers.top_customers(read_core_lines(spark, data_dir))


TOP_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY net_spend DESC, customer_id)::INT AS place, *
FROM (SELECT customer_id, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS net_spend,
             count(DISTINCT invoice_no) AS invoice_count
      FROM clean_transactions WHERE customer_id IS NOT NULL GROUP BY 1)
QUALIFY place <= 10
"""


def top_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 customers by net spend for each day."""
    return customers.top_customers_per_day(read_core_lines(spark, data_dir))


TOP_CUSTOMERS_PER_DAY_SQL = """
SELECT sales_date,
       row_number() OVER (PARTITION BY sales_date ORDER BY net_spend DESC, customer_id)::INT
           AS place,
       customer_id, net_spend
FROM (SELECT transaction_timestamp::DATE AS sales_date, customer_id,
             coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS net_spend
      FROM clean_transactions WHERE customer_id IS NOT NULL GROUP BY 1, 2)
QUALIFY place <= 3
"""


def return_prone_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 customers by line cancellation rate, among those with at least 20 lines."""
    return customers.return_prone_customers(read_core_lines(spark, data_dir))


RETURN_PRONE_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY cancel_share DESC, customer_id)::INT AS place, *
FROM (SELECT customer_id, count(*) AS line_count,
             count(*) FILTER (is_cancellation) AS cancelled_lines,
             cancelled_lines / line_count AS cancel_share
      FROM clean_transactions WHERE customer_id IS NOT NULL GROUP BY 1 HAVING line_count >= 20)
QUALIFY place <= 50
"""


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention and revenue by first-purchase month and month offset."""
    return customers.customer_cohorts(read_core_lines(spark, data_dir))


CUSTOMER_COHORTS_SQL = """
WITH purchases AS (
    SELECT customer_id, total_amount, date_trunc('month', transaction_timestamp)::DATE AS month,
           min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM clean_transactions WHERE customer_id IS NOT NULL AND is_cancellation IS NOT true
), sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM purchases GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS month_offset,
       count(DISTINCT customer_id) AS active_customers, active_customers / min(size) AS retention,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
FROM purchases JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer with a purchase from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(read_core_lines(spark, data_dir))


CUSTOMER_RFM_SCORES_SQL = """
WITH buyers AS (
    SELECT customer_id,
           ((SELECT max(transaction_timestamp)::DATE FROM clean_transactions)
            - (max(transaction_timestamp) FILTER (is_cancellation IS NOT true))::DATE)::INT
               AS recency_days,
           count(DISTINCT invoice_no) FILTER (is_cancellation IS NOT true) AS frequency,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS net_spend
    FROM clean_transactions WHERE customer_id IS NOT NULL GROUP BY 1 HAVING frequency > 0
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY net_spend) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
"""


def return_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = RISK_CUTOFF
) -> DataFrame:
    """Return each customer's predicted cancellation risk after ``cutoff`` and the actual outcome."""
    return predict_return_risk(read_core_lines(spark, data_dir), cutoff)
