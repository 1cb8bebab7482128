"""Pre-load and post-load data quality checks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.money import money_sum_or_zero, parse_price, unit_price
from tillhouse.functions.numbers import normalize_id, parse_quantity
from tillhouse.functions.times import parse_timestamp
from tillhouse.operators.cleaning import flag_cancellation, is_operational
from tillhouse.operators.joins import join_lookup, union_with_label
from tillhouse.operators.summaries import PRODUCT_MEASURES, product_measures
from tillhouse.rules import CONSTRAINT_REASON, TEXT_FIELDS
from tillhouse.runtime import materialize
from tillhouse.schemas import MONEY

_HALF_CENT = Decimal("0.005")


def _count_rows_per_table(
    raw: DataFrame, clean: DataFrame, invalid: DataFrame, keys: Sequence[str]
) -> DataFrame:
    tables = {"raw": raw, "clean": clean, "invalid": invalid}
    return (
        union_with_label(
            {name: df.select(*keys) for name, df in tables.items()}, "origin"
        )
        .groupBy(*keys)
        .agg(
            *(count_if(col("origin") == name).alias(f"{name}_rows") for name in tables)
        )
    )


def reconcile_counts(raw: DataFrame, clean: DataFrame, invalid: DataFrame) -> DataFrame:
    """Return one row indicating whether the clean and invalid row counts sum to the raw count."""
    processed_count = col("clean_rows") + col("invalid_rows")
    return _count_rows_per_table(raw, clean, invalid, []).select(
        col("raw_rows").alias("raw_total"),
        processed_count.alias("processed_total"),
        (col("raw_rows") == processed_count).alias("balanced"),
    )


def find_unreconciled(
    raw: DataFrame, clean: DataFrame, invalid: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys with missing or extra rows, which can cancel out in the overall counts."""
    count_diff = col("raw_rows") - col("clean_rows") - col("invalid_rows")
    return (
        _count_rows_per_table(raw, clean, invalid, keys)
        .filter(count_diff != 0)
        .withColumn("finding", when(count_diff > 0, "lost").otherwise("surplus"))
    )


def find_nulls(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Return the keys of rows where ``column`` is null."""
    return df.filter(isnull(column)).select(*keys)


def find_unexpected_negatives(
    df: DataFrame, amount_col: str, is_refund: Column
) -> DataFrame:
    """Return rows with a negative amount where ``is_refund`` is false (not null)."""
    return df.filter((col(amount_col) < 0) & ~is_refund)


def find_duplicates(
    df: DataFrame, keys: Iterable[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their ``occurrences`` and any extra aggregates."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("occurrences"), *extra_aggs)
    return key_counts.filter(col("occurrences") > 1)


def prefilter_groups(
    df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return all rows of groups that meet an aggregate ``condition``, with rare false positives.

    Grouping by a hash shuffles eight bytes per key instead of the full strings. The condition must
    remain true when a hash collision adds rows to a group.
    """
    hashed = df.withColumn("_hash", xxhash64(*keys))
    matching_hashes = (
        hashed.groupBy("_hash")
        .agg(condition.alias("wanted"))
        .filter("wanted")
        .select("_hash")
    )
    return join_lookup(
        hashed, materialize(matching_hashes, "hashes"), ["_hash"], "left_semi"
    ).drop("_hash")


def find_duplicate_lines(staged: DataFrame) -> DataFrame:
    """Find staged lines with identical text fields. A ``batch_count`` above 1 means they were resent."""
    return find_duplicates(
        prefilter_groups(staged, TEXT_FIELDS, count("*") > 1),
        TEXT_FIELDS,
        F.min("ingestion_id").alias("first_ingestion_id"),
        count_distinct("batch_id").alias("batch_count"),
    ).select("first_ingestion_id", *TEXT_FIELDS, "occurrences", "batch_count")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Run the post-load checks and return one row per core line and failed check."""
    total = col("total_amount")
    cancellation_flag = col("is_cancellation")
    quantity = col("quantity")
    # The total and the unit price were rounded separately, each by up to half a cent.
    tolerance = (F.abs(quantity.cast("bigint")) + 1) * lit(_HALF_CENT)
    checks = {
        "null_country": isnull("country"),
        "null_customer": isnull("customer_id"),
        "unexpected_negative": (total < 0) & ~cancellation_flag,
        "wrong_flag": ~cancellation_flag.eqNullSafe(
            flag_cancellation(col("invoice_no"))
        ),
        "wrong_total": total.isNull()
        | (F.abs(total - quantity * col("unit_price")) > tolerance),
    }
    failed_check = explode(
        array(*(when(is_violated, name) for name, is_violated in checks.items()))
    )
    return lines.select(
        "transaction_id", failed_check.alias("check_name"), "invoice_no", "total_amount"
    ).filter(isnotnull("check_name"))


def profile_fields(staged: DataFrame) -> DataFrame:
    """Compute null, blank, unparseable and distinct counts and max length per batch and field.

    Rows are grouped by value first, so each distinct value is parsed once rather than once per row.
    """
    text = col("text")
    parsed_fields = {
        "quantity": parse_quantity(text),
        "invoice_date": parse_timestamp(text),
        "price": unit_price(parse_price(text)),
        "customer_id": normalize_id(text),
    }
    is_blank = trim(text) == ""
    is_unparseable = coalesce(
        *(
            when(col("field") == name, value.isNull())
            for name, value in parsed_fields.items()
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        staged.unpivot("batch_id", TEXT_FIELDS, "field", "text")
        .groupBy("batch_id", "field", "text")
        .count()
        .groupBy("batch_id", "field")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(text.isNull()).alias("null_values"),
            count_rows_where(is_blank).alias("blank_values"),
            count_rows_where(~is_blank & is_unparseable).alias("unreadable_values"),
            count(text).alias("distinct_values"),
            F.max(length(text)).alias("max_length"),
        )
    )


def count_stored_rows_per_batch(core: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return core and quarantine totals per batch, null where a table has no rows for the batch."""
    core_totals = core.groupBy("batch_id").agg(
        count("*").alias("core_rows"),
        money_sum_or_zero("total_amount").alias("revenue"),
    )
    violates_constraint = col("rejection_reason").startswith(CONSTRAINT_REASON)
    quarantine_totals = quarantine.groupBy("batch_id").agg(
        count("*").alias("quarantine_rows"),
        count_if(violates_constraint).alias("constraint_rows"),
    )
    return core_totals.join(quarantine_totals, "batch_id", "full_outer")


def reconcile_batches(
    staged: DataFrame, core: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Reconcile each batch's staged row count against its core, quarantined and rule-excluded rows."""
    expected = staged.groupBy("batch_id").agg(
        count("*").alias("raw_total"),
        count_if(isnull("stock_code")).alias("null_code_total"),
        count_if(is_operational(col("stock_code"))).alias("operational_total"),
    )
    excluded_count = col("null_code_total") + col("operational_total")
    stored_count = col("clean_total") + col("invalid_total")
    return (
        expected.join(count_stored_rows_per_batch(core, quarantine), "batch_id", "left")
        .select(
            *expected.columns,
            zeroifnull("core_rows").alias("clean_total"),
            zeroifnull("quarantine_rows").alias("invalid_total"),
            zeroifnull("constraint_rows").alias("constraint_total"),
            zeroifnull("revenue").alias("clean_revenue"),
        )
        .withColumn("balanced", col("raw_total") == excluded_count + stored_count)
    )


def summary_drift(lines: DataFrame, stored_products: DataFrame) -> DataFrame:
    """Compare each product's stored measures with those recomputed from the core table."""
    measures = struct(*PRODUCT_MEASURES)
    recomputed = lines.groupBy("stock_code").agg(*product_measures())
    joined = recomputed.select("stock_code", measures.alias("actual")).join(
        stored_products.select("stock_code", measures.alias("stored")),
        "stock_code",
        "full_outer",
    )
    status = (
        when(isnull("stored"), "missing")
        .when(isnull("actual"), "no_lines")
        .when(col("actual") == col("stored"), "current")
        .otherwise("stale")
    )

    def compute_drift(measure: str) -> Column:
        return zeroifnull(f"actual.{measure}") - zeroifnull(f"stored.{measure}")

    return joined.select(
        "stock_code",
        status.alias("status"),
        compute_drift("total_revenue").cast(MONEY).alias("revenue_gap"),
        compute_drift("transaction_count").alias("line_gap"),
    )
