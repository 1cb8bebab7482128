"""Column expressions over the core table's line items, shared by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull

from tillhouse.functions.times import utc_date, utc_month
from tillhouse.rules import CUSTOMER_PLACEHOLDERS


def sales_date() -> Column:
    return utc_date("transaction_timestamp").alias("sales_date")


def sales_month() -> Column:
    return utc_month("transaction_timestamp").alias("sales_month")


def is_cancelled() -> Column:
    """Return whether a line is flagged as a cancellation, treating a null flag as false."""
    return col("is_cancellation").eqNullSafe(True)


def is_sale() -> Column:
    """Return whether a line is a sale: not cancelled and with a positive quantity."""
    return ~is_cancelled() & (col("quantity") > 0)


def is_customer_missing() -> Column:
    """Return whether a line's customer id is null or a placeholder."""
    return isnull("customer_id") | col("customer_id").isin(*CUSTOMER_PLACEHOLDERS)
