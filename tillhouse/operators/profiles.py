"""Customer, product and daily profiles with natural-language summaries for retrieval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    format_string,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    lower,
    row_number,
    struct,
    trim,
    when,
    zeroifnull,
)

from tillhouse.functions.lines import is_cancelled, sales_date
from tillhouse.functions.money import money_sum_or_zero
from tillhouse.functions.times import utc_date
from tillhouse.operators.customers import filter_known_customers
from tillhouse.operators.summaries import aggregate_daily_measures, product_figures

CUSTOMER, PRODUCT, DAY = KINDS = ("customer", "product", "day")
ENTITY_KEY_COLUMNS = ("kind", "entity_key")

# Stop words from the templates below. Profiles of the same kind share them, so they carry no signal.
TEMPLATE_WORDS = """
    a and by cancellation cancelled customer customers for from has have in inclusive invoice invoices
    keep keeps line lines made net no of on order orders percent product purchase purchases rate revenue run
    shop sold spend the their they to took total unit units with
""".split()


def _format_sentence(template: str, *values: Column | str) -> Column:
    format_args = (
        (col(value) if isinstance(value, str) else value).cast("string")
        for value in values
    )
    return format_string(template, *format_args)


def _format_count(count_column: str, noun: str) -> Column:
    return concat_ws(
        " ", count_column, when(col(count_column) == 1, noun).otherwise(f"{noun}s")
    )


def customer_profiles(lines: DataFrame) -> DataFrame:
    """Summarize each customer's invoices, spend, cancellations and first and last purchase."""
    purchased_at = when(~is_cancelled(), col("transaction_timestamp"))
    metrics_text = _format_sentence(
        "Customer %s has %s with %s, %s and a net spend of %s in total.",
        "customer_id",
        _format_count("invoice_count", "invoice"),
        _format_count("line_count", "line"),
        _format_count("cancelled_lines", "cancelled line"),
        "net_spend",
    )
    date_range_text = _format_sentence(
        "Their purchases run from %s to %s inclusive.",
        utc_date("first_purchase_at"),
        utc_date("last_purchase_at"),
    )
    history_text = when(
        isnull("first_purchase_at"), "They have made no purchase."
    ).otherwise(date_range_text)
    return (
        filter_known_customers(lines)
        .groupBy("customer_id")
        .agg(
            count_distinct("invoice_no").alias("invoice_count"),
            count("*").alias("line_count"),
            money_sum_or_zero("total_amount").alias("net_spend"),
            count_if(is_cancelled()).alias("cancelled_lines"),
            F.min(purchased_at).alias("first_purchase_at"),
            F.max(purchased_at).alias("last_purchase_at"),
        )
        .withColumn("summary", concat_ws(" ", metrics_text, history_text))
    )


def product_profiles(lines: DataFrame) -> DataFrame:
    """Summarize each product's net sales and cancellation rate."""
    product_label = concat_ws(
        " ", "stock_code", concat(lit("("), "description", lit(")"))
    )
    summary = _format_sentence(
        "Product %s sold %s for a net revenue of %s on %s, with a cancellation rate of %s percent.",
        product_label,
        _format_count("total_quantity_sold", "unit"),
        "total_revenue",
        _format_count("transaction_count", "line"),
        "cancellation_rate",
    )
    return (
        product_figures(lines)
        .drop("last_sold_at")
        .withColumn("total_revenue", zeroifnull("total_revenue"))
        .withColumn("summary", summary)
    )


def daily_narratives(lines: DataFrame) -> DataFrame:
    """Summarize each trading day's revenue, orders, customers, cancellations and lines."""
    summary = _format_sentence(
        "On %s the shop took a net revenue of %s from %s by %s, with %s.",
        "sales_date",
        "total_revenue",
        _format_count("order_count", "order"),
        _format_count("unique_customers", "customer"),
        _format_count("cancellation_count", "cancelled line"),
    )
    return (
        aggregate_daily_measures(lines)
        .withColumn("total_revenue", zeroifnull("total_revenue"))
        .withColumn("summary", summary)
    )


def entity_key(kind: str) -> Column:
    """Return the key expression that maps a core transaction line to its profile of the given ``kind``."""
    keys_by_kind = {
        CUSTOMER: col("customer_id"),
        PRODUCT: col("stock_code"),
        DAY: sales_date(),
    }
    return keys_by_kind[kind].cast("string").alias("entity_key")


def entity_profiles(lines: DataFrame, kind: str) -> DataFrame:
    """Build profiles of the given ``kind`` using the schema shared by all kinds."""
    build_profiles, key_column, count_column, amount_column = {
        CUSTOMER: (customer_profiles, "customer_id", "line_count", "net_spend"),
        PRODUCT: (product_profiles, "stock_code", "transaction_count", "total_revenue"),
        DAY: (daily_narratives, "sales_date", "line_count", "total_revenue"),
    }[kind]
    return build_profiles(lines).select(
        col(key_column).cast("string").alias("entity_key"),
        col(count_column).alias("line_count"),
        col(amount_column).alias("net_amount"),
        "summary",
    )


def with_entities(lines: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Explode each line into one row per associated entity of the given ``kinds``, adding ``ENTITY_KEY_COLUMNS``."""
    entities = array(
        *(struct(lit(kind).alias("kind"), entity_key(kind)) for kind in kinds)
    )
    return lines.select("*", inline(entities)).filter(isnotnull("entity_key"))


def describe_buying_habits(
    lines: DataFrame, products_per_passage: int = 3
) -> DataFrame:
    """Generate passages listing all products that each customer orders or returns, most frequent first.

    Each ``context`` lists only a few products, so that a single product can still strongly influence
    its embedding, and has a ``passage`` name that is unique per customer.
    """
    verb = when(is_cancelled(), "sending back").otherwise("ordering")
    product_counts = (
        filter_known_customers(lines)
        .filter(trim("description") != "")
        .groupBy(
            "customer_id", verb.alias("verb"), lower(trim("description")).alias("name")
        )
        .count()
    )
    window = Window.partitionBy("customer_id", "verb").orderBy(desc("count"), "name")
    next_names = (
        lead("name", offset).over(window) for offset in range(1, products_per_passage)
    )
    passage = concat_ws(" ", "verb", ceil(col("place") / products_per_passage)).alias(
        "passage"
    )
    sentence = concat_ws(
        " ", lit("Customer"), "customer_id", lit("keeps"), "verb", lit("the"), "names"
    )
    context = concat(sentence, lit(".")).alias("context")
    return (
        product_counts.withColumns(
            {
                "place": row_number().over(window),
                "names": concat_ws(", ", "name", *next_names),
            }
        )
        .filter((col("place") - 1) % products_per_passage == 0)
        .select("customer_id", passage, context)
    )
