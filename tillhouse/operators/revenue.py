"""Financial reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    desc_nulls_last,
    explode,
    grouping_id,
    isnull,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from tillhouse.functions.lines import is_cancelled, sales_date, sales_month
from tillhouse.functions.money import money_sum, money_sum_or_zero
from tillhouse.functions.times import utc_date, utc_month
from tillhouse.operators.cleaning import is_operational, parse_lines
from tillhouse.operators.ranking import top_n
from tillhouse.schemas import MONEY

REVENUE_WINDOW_DAYS = 7
CUSTOMER_WINDOW_DAYS = 28

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def top_countries_by_revenue(
    df: DataFrame, amount_col: str, is_purchase: Column, count: int = 5
) -> DataFrame:
    """Return the top countries by purchase revenue, breaking ties by name."""
    countries = (
        df.filter(is_purchase)
        .groupBy("country")
        .agg(money_sum(amount_col).alias("revenue"))
    )
    return top_n(
        countries, [desc_nulls_last("revenue"), asc_nulls_last("country")], count
    )


def operational_charges(staged: DataFrame) -> DataFrame:
    """Sum the postage, discounts, fees and adjustments excluded from loads, by month and stock code."""
    charges = parse_lines(staged.filter(is_operational(col("stock_code"))))
    return charges.groupBy(sales_month(), "stock_code").agg(
        F.count("*").alias("line_count"),
        count_if(isnull("total_amount")).alias("unvalued_lines"),
        money_sum_or_zero("total_amount").alias("amount"),
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Return totals per invoice, flagged ``consistent`` if its lines share one customer and date."""
    invoices = lines.groupBy("invoice_no").agg(
        F.count("*").alias("line_count"),
        count_distinct("stock_code").alias("product_count"),
        money_sum_or_zero("total_amount").alias("net_amount"),
        F.min("transaction_timestamp").alias("invoiced_at"),
        F.max("transaction_timestamp").alias("completed_at"),
        F.min("customer_id").alias("least_customer"),
        F.max("customer_id").alias("greatest_customer"),
    )
    same_customer = col("least_customer").eqNullSafe(col("greatest_customer"))
    same_day = utc_date("invoiced_at") == utc_date("completed_at")
    return invoices.select(
        "invoice_no",
        "line_count",
        "product_count",
        "net_amount",
        "invoiced_at",
        when(same_customer, col("least_customer")).alias("customer_id"),
        (same_customer & same_day).alias("consistent"),
    )


def revenue_rollup(lines: DataFrame) -> DataFrame:
    """Aggregate sales and cancellations by month and country, with subtotals and a grand total.

    The cube and distinct counts expand each input row into twelve, so lines are pre-aggregated by
    invoice.
    """
    amount = col("total_amount")
    invoices = lines.groupBy(sales_month(), "country", "invoice_no", "customer_id").agg(
        F.sum(when(~is_cancelled(), amount)).alias("gross"),
        F.sum(when(is_cancelled(), amount)).alias("cancelled"),
    )
    grain = lit(["month_country", "month", "country", "total"])[
        grouping_id().cast("int")
    ]
    gross = money_sum_or_zero("gross")
    cancelled = money_sum_or_zero("cancelled")
    report = invoices.cube("sales_month", "country").agg(
        grain.alias("grain"),
        gross.alias("gross_revenue"),
        cancelled.alias("cancelled_amount"),
        (gross + cancelled).cast(MONEY).alias("net_revenue"),
        count_distinct("invoice_no").alias("order_count"),
        count_distinct("customer_id").alias("unique_customers"),
    )
    return report.select("grain", *(name for name in report.columns if name != "grain"))


def revenue_trend(lines: DataFrame) -> DataFrame:
    """Return revenue, rolling 7-day revenue and 28-day active customers for every calendar day.

    Each visit starts an active interval that ends after 28 days or at the customer's next visit,
    whichever comes first. A customer's intervals never overlap, so counting the intervals that
    cover a day gives the exact number of active customers.
    """
    day = col("sales_date")
    visits = lines.groupBy("customer_id", sales_date()).agg(
        F.sum("total_amount").alias("amount")
    )
    next_visit = lead(day).over(Window.partitionBy("customer_id").orderBy(day))
    active_days = least(datediff(next_visit, day), lit(CUSTOMER_WINDOW_DAYS))
    intervals = (
        visits.withColumn("span", active_days)
        .groupBy("sales_date", "span")
        .agg(F.sum("amount").alias("amount"), F.count("customer_id").alias("customers"))
    )
    day_offset = col("age")
    daily_measures = (
        intervals.withColumn(
            "age", explode(sequence(lit(0), lit(CUSTOMER_WINDOW_DAYS - 1)))
        )
        .groupBy(date_add(day, day_offset).alias("sales_date"))
        .agg(
            money_sum_or_zero(when(day_offset == 0, col("amount"))).alias("revenue"),
            money_sum_or_zero(
                when(day_offset < REVENUE_WINDOW_DAYS, col("amount"))
            ).alias("revenue_7d"),
            F.sum(when(day_offset < col("span"), col("customers"))).alias(
                "customers_28d"
            ),
        )
    )
    calendar = (
        lines.select(sales_date())
        .agg(sequence(F.min(unix_date(day)), F.max(unix_date(day))).alias("days"))
        .select(explode("days").alias("day"))
        .select(date_from_unix_date("day").alias("sales_date"))
    )
    return calendar.join(daily_measures, "sales_date", "left").select(
        "sales_date",
        *(zeroifnull(name).alias(name) for name in daily_measures.columns[1:]),
    )


def invoice_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order values for each month."""
    invoices = (
        lines.filter(~is_cancelled())
        .groupBy("invoice_no")
        .agg(
            money_sum_or_zero("total_amount").alias("value"),
            utc_month(F.min("transaction_timestamp")).alias("sales_month"),
        )
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "value", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return invoices.groupBy("sales_month").agg(
        F.count("*").alias("invoice_count"),
        *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
    )
