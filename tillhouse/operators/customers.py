"""Customer rankings, cohorts and RFM scores. Lines with a null customer ID are not attributed to any customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    month,
    unix_date,
    when,
    year,
)

from tillhouse.functions.lines import is_cancelled, sales_date, sales_month
from tillhouse.functions.money import money_sum_or_zero
from tillhouse.functions.times import utc_date
from tillhouse.operators.ranking import quantile_boundaries, top_n, top_n_per_group
from tillhouse.runtime import materialize

RFM_SCORES = 5


def spend_rank_order() -> list[Column]:
    """Return the sort order for customer rankings: net spend descending, with ties broken by ID."""
    return [desc("net_spend"), asc("customer_id")]


def filter_known_customers(lines: DataFrame) -> DataFrame:
    return lines.filter(isnotnull("customer_id"))


def top_customers(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` customers by net spend."""
    customers = (
        filter_known_customers(lines)
        .groupBy("customer_id")
        .agg(
            money_sum_or_zero("total_amount").alias("net_spend"),
            count_distinct("invoice_no").alias("invoice_count"),
        )
    )
    return top_n(customers, spend_rank_order(), count)


def daily_spend(lines: DataFrame) -> DataFrame:
    """Aggregate net spend by customer and UTC day."""
    return (
        filter_known_customers(lines)
        .groupBy(sales_date(), "customer_id")
        .agg(money_sum_or_zero("total_amount").alias("net_spend"))
    )


def top_customers_per_day(lines: DataFrame, count: int = 3) -> DataFrame:
    """Return the top ``count`` customers by net spend for each UTC day."""
    return top_n_per_group(daily_spend(lines), "sales_date", spend_rank_order(), count)


def return_prone_customers(
    lines: DataFrame, min_lines: int = 20, count: int = 50
) -> DataFrame:
    """Return the top customers by line cancellation rate, among those with at least ``min_lines`` lines."""
    customers = (
        filter_known_customers(lines)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("line_count"),
            count_if(is_cancelled()).alias("cancelled_lines"),
        )
        .filter(col("line_count") >= min_lines)
        .withColumn("cancel_share", col("cancelled_lines") / col("line_count"))
    )
    return top_n(customers, [desc("cancel_share"), asc("customer_id")], count)


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue, with cohorts defined by first purchase month."""
    monthly_spend = (
        filter_known_customers(lines)
        .filter(~is_cancelled())
        .groupBy("customer_id", sales_month())
        .agg(F.sum("total_amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("sales_month").over(Window.partitionBy("customer_id"))
        )
    )
    year_offset = year("sales_month") - year("cohort_month")
    month_offset = year_offset * 12 + month("sales_month") - month("cohort_month")
    cohorts = monthly_spend.groupBy(
        "cohort_month", month_offset.alias("month_offset")
    ).agg(
        F.count("*").alias("active_customers"),
        money_sum_or_zero("amount").alias("revenue"),
    )
    # Every member is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "month_offset",
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def rfm_scores(lines: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary quintile scores (1 to 5) for customers with a purchase.

    A score is one plus the number of quintile boundaries the customer's value exceeds, so equal
    values get equal scores and no ranking of individual customers is needed.
    """
    is_purchase = ~is_cancelled()
    last_day = lines.agg(unix_date(utc_date(F.max("transaction_timestamp")))).first()[0]
    last_purchase = F.max(when(is_purchase, col("transaction_timestamp")))
    buyers = (
        filter_known_customers(lines)
        .groupBy("customer_id")
        .agg(
            (lit(last_day) - unix_date(utc_date(last_purchase))).alias("recency_days"),
            count_distinct(when(is_purchase, col("invoice_no"))).alias("frequency"),
            money_sum_or_zero("total_amount").alias("net_spend"),
        )
        .filter(col("frequency") > 0)
    )
    buyers = materialize(buyers, "buyers")
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("net_spend"),
    }
    boundaries = quantile_boundaries(buyers, metrics, RFM_SCORES)
    return buyers.withColumns(
        {
            name: sum(
                ((metric > lit(boundary)).cast("int") for boundary in boundaries[name]),
                lit(1),
            )
            for name, metric in metrics.items()
        }
    )
