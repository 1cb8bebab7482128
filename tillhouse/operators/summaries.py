"""Daily and per-product aggregates. All include cancellations and duplicate lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping,
    isnotnull,
    struct,
    when,
)

from tillhouse.functions.lines import is_cancelled, sales_date
from tillhouse.functions.money import money_sum, money_sum_or_zero, percentage
from tillhouse.schemas import MONEY

DAILY_MEASURES = (
    "total_revenue",
    "order_count",
    "unique_customers",
    "cancellation_count",
)
PRODUCT_MEASURES = (
    "total_quantity_sold",
    "total_revenue",
    "transaction_count",
    "last_sold_at",
)


def aggregate_daily_measures(lines: DataFrame) -> DataFrame:
    """Compute net revenue, distinct invoices and customers, and cancelled and total lines per UTC day.

    Spark expands every input row once per distinct count, so lines are pre-aggregated by invoice.
    """
    return (
        lines.groupBy(sales_date(), "invoice_no", "customer_id")
        .agg(
            F.sum("total_amount").alias("amount"),
            count_if(is_cancelled()).alias("cancelled"),
            count("*").alias("lines"),
        )
        .groupBy("sales_date")
        .agg(
            money_sum("amount").alias("total_revenue"),
            count_distinct("invoice_no").alias("order_count"),
            count_distinct("customer_id").alias("unique_customers"),
            F.sum("cancelled").alias("cancellation_count"),
            F.sum("lines").alias("line_count"),
        )
    )


def daily_sales_summary(lines: DataFrame) -> DataFrame:
    """Return ``DAILY_MEASURES`` for each day with lines, to merge into the daily table on refresh."""
    return aggregate_daily_measures(lines).drop("line_count")


def product_measures() -> list[Column]:
    """Return the aggregate expressions that compute ``PRODUCT_MEASURES`` from lines."""
    return [
        F.sum("quantity").alias("total_quantity_sold"),
        money_sum("total_amount").alias("total_revenue"),
        count("*").alias("transaction_count"),
        F.max("transaction_timestamp").alias("last_sold_at"),
    ]


def _combined_product_measures() -> list[Column]:
    return [
        F.sum("total_quantity_sold").alias("total_quantity_sold"),
        money_sum("total_revenue").alias("total_revenue"),
        F.sum("transaction_count").alias("transaction_count"),
        F.max("last_sold_at").alias("last_sold_at"),
    ]


def product_figures(lines: DataFrame) -> DataFrame:
    """Return the lifetime measures, max description and cancellation rate for each stock code.

    Taking the max of a string forces a sort-based aggregation. Pre-aggregating by description
    leaves only a few rows per product to sort.
    """
    return (
        lines.groupBy("stock_code", "description")
        .agg(*product_measures(), count_if(is_cancelled()).alias("cancelled"))
        .groupBy("stock_code")
        .agg(
            F.max("description").alias("description"),
            *_combined_product_measures(),
            percentage(F.sum("cancelled"), F.sum("transaction_count")).alias(
                "cancellation_rate"
            ),
        )
    )


def product_metrics(lines: DataFrame) -> DataFrame:
    """Return the description and ``PRODUCT_MEASURES`` to merge into the product table on refresh."""
    return product_figures(lines).drop("cancellation_rate")


def product_metrics_as_loaded(lines: DataFrame) -> DataFrame:
    """Return ``product_metrics`` using the description from each product's first batch.

    This matches the result of refreshing the product table after every batch, since a refresh never
    updates a description.
    """
    first_batch_max = F.max(struct(bitwise_not("batch_id"), "description"))
    return (
        lines.groupBy("stock_code", "batch_id", "description")
        .agg(*product_measures())
        .groupBy("stock_code")
        .agg(
            first_batch_max["description"].alias("description"),
            *_combined_product_measures(),
        )
    )


def add_previous_measures(
    products: DataFrame, previous_products: DataFrame
) -> DataFrame:
    """Combine the ``product_metrics`` of new lines with the measures of all previous lines."""
    previous_measures = previous_products.select(
        "stock_code", struct(*PRODUCT_MEASURES).alias("before")
    )

    def add_previous(name: str) -> Column:
        return coalesce(col(name) + col("before")[name], name, col("before")[name])

    return products.join(previous_measures, "stock_code", "left").select(
        "stock_code",
        "description",
        add_previous("total_quantity_sold").alias("total_quantity_sold"),
        add_previous("total_revenue").cast(MONEY).alias("total_revenue"),
        add_previous("transaction_count").alias("transaction_count"),
        greatest("last_sold_at", "before.last_sold_at").alias("last_sold_at"),
    )


def product_cancellation_rate(lines: DataFrame) -> DataFrame:
    """Compute the percentage of each product's lines that are cancellations."""
    return (
        lines.groupBy("stock_code")
        .agg(
            count("*").alias("transaction_count"),
            count_if(is_cancelled()).alias("cancelled_lines"),
        )
        .withColumn(
            "cancellation_rate",
            percentage(col("cancelled_lines"), col("transaction_count")),
        )
    )


def late_line_restatement(lines: DataFrame) -> DataFrame:
    """Return each day's measures before and after every batch that added late-arriving lines to it.

    Each invoice or customer is counted only in the first batch where it appears for that day, so
    the distinct counts can be computed as running totals across batches.
    """
    invoices = lines.groupBy(sales_date(), "batch_id", "invoice_no", "customer_id").agg(
        count("*").alias("lines"), F.sum("total_amount").alias("amount")
    )
    grouping_cols = ("batch_id", "invoice_no", "customer_id")
    first_seen = invoices.groupingSets(
        [("sales_date", column) for column in grouping_cols],
        "sales_date",
        *grouping_cols,
    ).agg(
        F.min("batch_id").alias("first_batch"),
        when(grouping("batch_id") == 0, F.sum("lines")).alias("lines"),
        when(grouping("batch_id") == 0, F.sum("amount")).alias("amount"),
    )
    batch_deltas = first_seen.groupBy(
        "sales_date", col("first_batch").alias("batch_id")
    ).agg(
        F.sum("lines").alias("late_lines"),
        money_sum_or_zero("amount").alias("revenue"),
        count("invoice_no").alias("orders"),
        count("customer_id").alias("customers"),
    )
    preceding_batches = (
        Window.partitionBy("sales_date")
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    measures = []
    for name, data_type in (
        ("revenue", MONEY),
        ("orders", "bigint"),
        ("customers", "bigint"),
    ):
        previous_total = F.sum(name).over(preceding_batches)
        measures.append(previous_total.cast(data_type).alias(f"{name}_before"))
        measures.append(
            (previous_total + col(name)).cast(data_type).alias(f"{name}_after")
        )
    return batch_deltas.select(
        "sales_date", "batch_id", "late_lines", *measures
    ).filter(isnotnull("orders_before"))
