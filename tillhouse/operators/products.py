"""Product reports: description conflicts, prices, ABC revenue classes and product families."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    max_by,
    min_by,
    nullif,
    regexp_replace,
    shiftright,
    struct,
    translate,
    trim,
    when,
)

from tillhouse.functions.money import money_sum_or_zero
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.runtime import materialize
from tillhouse.schemas import MONEY

# Cumulative revenue percentages at which classes A and B end.
CLASS_A_SHARE = 80
CLASS_B_SHARE = 95

# Splits the unit price range into a million buckets of a million cents each.
_PRICE_BUCKET_WIDTH = 10_000


def description_conflicts(lines: DataFrame) -> DataFrame:
    """Return the most frequent, latest and lexicographically greatest description for products that have several."""
    latest_line = F.max(struct("transaction_timestamp", "transaction_id"))
    return (
        lines.filter(isnotnull("description"))
        .groupBy("stock_code", "description")
        .agg(count("*").alias("lines"), latest_line.alias("latest_line"))
        .groupBy("stock_code")
        .agg(
            count("*").alias("variant_count"),
            min_by("description", struct(-col("lines"), "description")).alias(
                "usual_description"
            ),
            max_by("description", "latest_line").alias("latest_description"),
            F.max("description").alias("greatest_description"),
        )
        .filter(col("variant_count") > 1)
    )


def median_prices(lines: DataFrame) -> DataFrame:
    """Compute each product's exact lower median price from its distinct prices and their counts.

    Cumulative counts are computed across price buckets and within each bucket, so no window
    partition exceeds a million rows, regardless of how many lines and prices a product has.
    """
    product_window = Window.partitionBy("stock_code")
    bucket_window = Window.partitionBy("stock_code", "band")
    price_counts = (
        lines.groupBy("stock_code", "unit_price")
        .count()
        .withColumn("band", floor(col("unit_price") / _PRICE_BUCKET_WIDTH))
        .withColumn(
            "up_to_price", F.sum("count").over(bucket_window.orderBy("unit_price"))
        )
    )
    median_rank = shiftright(F.sum("lines").over(product_window) + 1, 1)
    preceding_count = F.sum("lines").over(product_window.orderBy("band")) - col("lines")
    # Position of the median relative to the start of each bucket.
    median_positions = (
        price_counts.groupBy("stock_code", "band")
        .agg(F.max("up_to_price").alias("lines"))
        .withColumn("position", median_rank - preceding_count)
    )
    cumulative_count = col("up_to_price")
    return (
        price_counts.join(median_positions, ["stock_code", "band"])
        .filter(
            col("position").between(
                cumulative_count - col("count") + 1, cumulative_count
            )
        )
        .select("stock_code", col("unit_price").alias("median_price"))
    )


def price_outliers(lines: DataFrame, factor: int = 5) -> DataFrame:
    """Return lines priced at least ``factor`` times above or below their product's median."""
    price = col("unit_price")
    median = col("median_price")
    priced_lines = lines.filter(price > 0).select(
        "transaction_id", "stock_code", "unit_price"
    )
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        join_lookup(
            priced_lines,
            materialize(median_prices(priced_lines), "medians"),
            ["stock_code"],
        )
        .withColumn("direction", direction)
        .filter(isnotnull("direction"))
    )


def revenue_classes(lines: DataFrame) -> DataFrame:
    """Rank products with positive net revenue and assign ABC classes by cumulative revenue share."""
    revenue = col("total_revenue")
    products = lines.groupBy("stock_code").agg(
        money_sum_or_zero("total_amount").alias("total_revenue")
    )
    ranked = running_totals(
        products.filter(revenue > 0),
        [revenue.desc(), asc("stock_code")],
        {"place": lit(1), "cumulative": revenue},
    )
    scaled_preceding_revenue = (col("cumulative") - revenue) * 100
    grand_total = col("cumulative_overall")
    revenue_class = (
        when(scaled_preceding_revenue < grand_total * CLASS_A_SHARE, "A")
        .when(scaled_preceding_revenue < grand_total * CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stock_code",
        "total_revenue",
        "place",
        col("cumulative").cast(MONEY).alias("cumulative_revenue"),
        revenue_class.alias("revenue_class"),
    )


def normalize_product_name(description: Column) -> Column:
    """Trim and collapse spaces and uppercase ASCII letters. Return null if the result is empty."""
    cleaned = regexp_replace(trim(description), " +", " ")
    return nullif(
        translate(cleaned, string.ascii_lowercase, string.ascii_uppercase), lit("")
    )


def product_families(lines: DataFrame) -> DataFrame:
    """Group stock codes transitively linked by shared names into families, with each family's size and revenue.

    Each code is linked only to the minimum code with the same name, so a very common name
    produces one edge per code instead of one per pair.
    """
    variants = materialize(
        lines.groupBy("stock_code", "description")
        .agg(F.sum("total_amount").alias("amount"))
        .select(
            "stock_code",
            normalize_product_name(col("description")).alias("name"),
            "amount",
        ),
        "variants",
    )
    named_variants = variants.filter(isnotnull("name"))
    min_codes = named_variants.groupBy("name").agg(
        F.min("stock_code").alias("least_code")
    )
    edges = join_lookup(named_variants, min_codes, ["name"]).select(
        "stock_code", "least_code"
    )
    components = connected_components(edges).withColumnRenamed("node", "stock_code")
    members = (
        variants.groupBy("stock_code")
        .agg(F.sum("amount").alias("amount"))
        .join(components, "stock_code", "left")
        .select(
            "stock_code", coalesce("root", "stock_code").alias("family_code"), "amount"
        )
    )
    families = members.groupBy("family_code").agg(
        count("*").alias("family_size"),
        money_sum_or_zero("amount").alias("family_revenue"),
    )
    return join_lookup(members.drop("amount"), families, ["family_code"])
