"""Product reports on a data directory's core table."""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import baskets, products
from tillhouse.operators.demand import forecast_demand
from tillhouse.queries.trial import read_core_lines

FORECAST_CUTOFF = date(2023, 9, 4)


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent, latest and lexicographically greatest description for products with several."""
    return products.description_conflicts(read_core_lines(spark, data_dir))


DESCRIPTION_CONFLICTS_SQL = """
SELECT stock_code, count(DISTINCT description) AS variant_count,
       first(description ORDER BY uses DESC, description) AS usual_description,
       last(description ORDER BY transaction_timestamp, transaction_id) AS latest_description,
       max(description) AS greatest_description
FROM (SELECT *, count(*) OVER (PARTITION BY stock_code, description) AS uses
      FROM clean_transactions WHERE description IS NOT NULL)
GROUP BY 1 HAVING variant_count > 1
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose unit price is at least 5 times or at most 1/5 of the product's median."""
    return products.price_outliers(read_core_lines(spark, data_dir))


PRICE_OUTLIERS_SQL = """
WITH priced AS (FROM clean_transactions WHERE unit_price > 0), medians AS (
    SELECT stock_code, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY 1
)
SELECT transaction_id, stock_code, unit_price, median_price,
       if(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (stock_code)
WHERE unit_price >= 5 * median_price OR 5 * unit_price <= median_price
"""


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative share of net revenue."""
    return products.revenue_classes(read_core_lines(spark, data_dir))


PRODUCT_REVENUE_CLASSES_SQL = """
SELECT *, row_number() OVER ranked AS place,
       (sum(total_revenue) OVER ranked)::DECIMAL(18, 2) AS cumulative_revenue,
       CASE WHEN cumulative_revenue - total_revenue < 0.80 * sum(total_revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - total_revenue < 0.95 * sum(total_revenue) OVER () THEN 'B'
            ELSE 'C' END AS revenue_class
FROM (SELECT stock_code, sum(total_amount)::DECIMAL(18, 2) AS total_revenue
      FROM clean_transactions GROUP BY 1 HAVING total_revenue > 0)
WINDOW ranked AS (ORDER BY total_revenue DESC, stock_code)
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top 5 co-purchased products by shared invoice count."""
    return baskets.products_bought_together(read_core_lines(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
    SELECT invoice_no, stock_code, count(*) OVER (PARTITION BY stock_code) AS baskets
    FROM clean_transactions WHERE quantity > 0 AND is_cancellation IS NOT true GROUP BY 1, 2
), pairs AS (
    SELECT one.stock_code, other.stock_code AS other_code, count(*) AS shared_invoices,
           count(*) / min(one.baskets) AS confidence
    FROM items one JOIN items other USING (invoice_no)
    WHERE one.stock_code <> other.stock_code GROUP BY 1, 2 HAVING shared_invoices >= 2
)
SELECT stock_code,
       row_number() OVER (PARTITION BY stock_code ORDER BY shared_invoices DESC, other_code)::INT
           AS place,
       other_code, shared_invoices, confidence
FROM pairs QUALIFY place <= 5
"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that refer to the same product across code or description changes."""
    return products.product_families(read_core_lines(spark, data_dir))


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE names AS (
    SELECT DISTINCT stock_code,
           translate(regexp_replace(trim(description, ' '), ' +', ' ', 'g'),
                     '{string.ascii_lowercase}', '{string.ascii_uppercase}') AS name
    FROM clean_transactions WHERE name <> ''
), codes AS (SELECT stock_code, sum(total_amount) AS amount FROM clean_transactions GROUP BY 1),
reached (stock_code, relative) AS (
    SELECT stock_code, stock_code FROM codes
    UNION
    SELECT reached.stock_code, other.stock_code
    FROM reached JOIN names one ON one.stock_code = relative JOIN names other USING (name)
)
SELECT stock_code, family_code, count(*) OVER kin AS family_size,
       coalesce(sum(amount) OVER kin, 0)::DECIMAL(18, 2) AS family_revenue
FROM (SELECT stock_code, min(relative) AS family_code FROM reached GROUP BY 1)
JOIN codes USING (stock_code)
WINDOW kin AS (PARTITION BY family_code)
"""


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return each product's forecast and actual demand for the four weeks starting at ``cutoff``."""
    return forecast_demand(read_core_lines(spark, data_dir), cutoff)
