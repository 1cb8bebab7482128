"""Approximate distinct counts for any period, using small, mergeable daily sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from tillhouse.functions.lines import sales_date
from tillhouse.operators.joins import union_with_label

# A theta sketch keeps the 2**14 smallest hashes: at most 128 kB, with a standard error of 0.8%.
# Unlike HyperLogLog, its estimate depends only on the set of values, not on insertion order.
SKETCH_BITS = 14


def daily_sketches(lines: DataFrame) -> DataFrame:
    """Build ``invoices`` and ``customers`` theta sketches for each UTC day."""
    return lines.groupBy(sales_date()).agg(
        _theta_sketch("invoice_no").alias("invoices"),
        _theta_sketch("customer_id").alias("customers"),
    )


def _theta_sketch(column: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return theta_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct invoice and customer counts per day, per month and overall."""
    estimates = [
        theta_sketch_estimate(theta_union_agg(sketch, SKETCH_BITS)).alias(name)
        for name, sketch in (
            ("order_count", "invoices"),
            ("unique_customers", "customers"),
        )
    ]
    grains = {
        "day": sketches.groupBy(col("sales_date").alias("period_start")).agg(
            *estimates
        ),
        "month": sketches.groupBy(
            trunc("sales_date", "month").alias("period_start")
        ).agg(*estimates),
        "total": sketches.agg(lit(None).cast("date").alias("period_start"), *estimates),
    }
    return union_with_label(grains, "grain")
