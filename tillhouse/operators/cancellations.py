"""Match cancellations to their original purchases with an as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    datediff,
    floor,
    isnotnull,
    max_by,
    struct,
    unix_seconds,
    when,
)

from tillhouse.functions.lines import is_cancelled, is_sale
from tillhouse.functions.times import utc_date
from tillhouse.operators.joins import join_lookup
from tillhouse.runtime import materialize

_CUSTOMER_PRODUCT_KEY = ("customer_id", "stock_code")
_AS_OF_KEY = (*_CUSTOMER_PRODUCT_KEY, "transaction_timestamp")
_TIME_BUCKET_SECONDS = 3_600


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Match each cancelled line to the customer's latest purchase of the product at or before that time."""
    cancellations = lines.filter(is_cancelled()).select(
        "transaction_id", *_AS_OF_KEY, "quantity"
    )
    matched = join_lookup(
        cancellations, _get_latest_purchases(lines), _AS_OF_KEY, "left"
    )
    days_between = datediff(
        utc_date("transaction_timestamp"), utc_date("purchase.transaction_timestamp")
    )
    return matched.select(
        "transaction_id",
        col("purchase.transaction_id").alias("purchase_id"),
        days_between.alias("days_between"),
        (F.abs(col("quantity").cast("bigint")) > col("purchase.quantity")).alias(
            "exceeds_purchase"
        ),
    )


def _get_latest_purchases(lines: DataFrame) -> DataFrame:
    """Return the latest purchase as of each transaction time, for customer-product pairs with a cancellation.

    A single window per customer and product would send a hot key to one task. To avoid that skew,
    lines with the same timestamp are aggregated and windows run within hourly buckets. A second
    window, over one row per bucket, carries forward the latest purchase from earlier buckets.
    """
    customer_lines = lines.filter(
        isnotnull("customer_id") & (is_cancelled() | is_sale())
    )
    cancelled_pairs = materialize(
        customer_lines.filter(is_cancelled()).select(*_CUSTOMER_PRODUCT_KEY).distinct(),
        "cancelled",
    )
    purchase_id = when(is_sale(), col("transaction_id"))
    purchase = struct("transaction_timestamp", "transaction_id", "quantity")
    events = (
        join_lookup(customer_lines, cancelled_pairs, _CUSTOMER_PRODUCT_KEY, "left_semi")
        .groupBy(*_AS_OF_KEY)
        .agg(
            F.max(purchase_id).alias("transaction_id"),
            max_by("quantity", purchase_id).alias("quantity"),
        )
        .select(
            *_AS_OF_KEY,
            when(isnotnull("transaction_id"), purchase).alias("purchase"),
            floor(unix_seconds("transaction_timestamp") / _TIME_BUCKET_SECONDS).alias(
                "slot"
            ),
        )
    )
    prior_buckets_window = (
        Window.partitionBy(*_CUSTOMER_PRODUCT_KEY)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        events.groupBy(*_CUSTOMER_PRODUCT_KEY, "slot")
        .agg(F.max("purchase").alias("purchase"))
        .withColumn("purchase", F.max("purchase").over(prior_buckets_window))
    )
    # Carried-forward rows have a null timestamp, so they sort first in their bucket.
    within_bucket_window = (
        Window.partitionBy(*_CUSTOMER_PRODUCT_KEY, "slot")
        .orderBy(asc_nulls_first("transaction_timestamp"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.unionByName(carried_forward, allowMissingColumns=True)
        .select(
            *_AS_OF_KEY, F.max("purchase").over(within_bucket_window).alias("purchase")
        )
        .filter(isnotnull("transaction_timestamp"))
    )
