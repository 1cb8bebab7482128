"""Parse staged strings into typed lines, then validate and route each line.

Every step is a projection, so cleaning needs no shuffle and works in both batch and streaming jobs.
"""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tillhouse import rules
from tillhouse.functions.money import (
    line_total,
    parse_local_price,
    parse_price,
    unit_price,
)
from tillhouse.functions.numbers import normalize_id, parse_quantity
from tillhouse.functions.times import (
    instant,
    parse_local_timestamp,
    parse_timestamp,
    format_utc,
)
from tillhouse.operators.constraints import (
    constraint_violation_conditions,
    concat_matching_names,
)
from tillhouse.operators.projection import with_columns_evaluated_once
from tillhouse.schemas import LINE_COLUMNS, LINE_FIELDS

# Each line gets the first matching route. Lines on the first two are not written to any table.
NULL_CODE = "null_code"
OPERATIONAL = "operational"
MISSING = "missing"
CONTRACT = "contract"
CLEAN = "clean"
ROUTES = (NULL_CODE, OPERATIONAL, MISSING, CONTRACT, CLEAN)
REJECTED_ROUTES = (MISSING, CONTRACT)

_RAW_VALUES_COLUMN = "_as_staged"
_LINEAGE_COLUMNS = ("ingestion_id", "file_name", "sheet_row")
_QUARANTINE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def normalize_columns(export: DataFrame) -> DataFrame:
    """Rename export columns to their staging names and cast to string. Missing columns are added as null."""
    renamed = export.withColumnsRenamed(rules.EXPORT_HEADERS)
    return renamed.withColumns(
        {
            name: (col(name) if name in renamed.columns else lit(None)).cast("string")
            for name in rules.TEXT_FIELDS
        }
    )


def flag_cancellation(invoice: Column) -> Column:
    """Return whether an invoice number marks a cancellation, regardless of the quantity's sign."""
    return invoice.startswith(rules.CANCELLATION_PREFIX)


def is_operational(stock_code: Column) -> Column:
    """Return whether a stock code is a charge rather than a product. Case- and whitespace-sensitive."""
    return stock_code.isin(*rules.OPERATIONAL_CODES)


@cache
def _parsed_fields() -> dict[str, Column]:
    return {
        "quantity": parse_quantity(col("quantity")),
        "price": parse_price(col("price")),
        "customer_id": normalize_id(col("customer_id")),
        "transaction_timestamp": parse_timestamp(col("invoice_date")),
    }


def parse_lines(staged: DataFrame) -> DataFrame:
    """Parse the eight staged string columns into typed line columns; unparseable values become null.

    Export headers are also accepted as column names. The original staged strings are preserved in
    the ``raw`` struct, and other columns pass through.
    """
    if not set(rules.EXPORT_HEADERS).isdisjoint(staged.columns):
        staged = normalize_columns(staged)
    passthrough_columns = [
        name
        for name in staged.columns
        if name not in (*rules.TEXT_FIELDS, _RAW_VALUES_COLUMN)
    ]
    raw = (
        col(_RAW_VALUES_COLUMN)
        if _RAW_VALUES_COLUMN in staged.columns
        else struct(*rules.TEXT_FIELDS)
    )
    parsed = with_columns_evaluated_once(
        staged.withColumn("raw", raw), _parsed_fields()
    )
    return parsed.withColumns(
        {
            "invoice_no": col("invoice"),
            "unit_price": unit_price(col("price")),
            "total_amount": line_total(col("quantity"), col("price")),
            "is_cancellation": flag_cancellation(col("invoice")),
        }
    ).select(*passthrough_columns, *LINE_COLUMNS, "raw")


@cache
def _routing_columns() -> dict[str, Column]:
    violations = concat_matching_names(constraint_violation_conditions(LINE_FIELDS))
    route = (
        when(isnull("stock_code"), NULL_CODE)
        .when(is_operational(col("stock_code")), OPERATIONAL)
        .when(isnull("customer_id") | isnull("transaction_timestamp"), MISSING)
        .when(violations != "", CONTRACT)
        .otherwise(CLEAN)
    )
    reason = when(col("route") == MISSING, rules.MISSING_REASON).when(
        col("route") == CONTRACT, concat(lit(rules.CONSTRAINT_REASON), violations)
    )
    return {"route": route, "rejection_reason": reason}


def route_lines(staged: DataFrame) -> DataFrame:
    """Parse staged lines and add a ``route`` and, for rejected lines, a ``rejection_reason``."""
    return with_routes(parse_lines(staged))


def with_routes(parsed: DataFrame) -> DataFrame:
    """Add ``route`` and ``rejection_reason`` to lines that are already parsed."""
    routing = _routing_columns()
    routed = with_columns_evaluated_once(parsed, {"route": routing["route"]})
    return routed.withColumn("rejection_reason", routing["rejection_reason"])


def select_valid(routed: DataFrame) -> DataFrame:
    """Return the valid lines for the core table, including cancellations, zero prices and duplicates."""
    return routed.filter(col("route") == CLEAN).drop("route", "rejection_reason", "raw")


def select_invalid(routed: DataFrame) -> DataFrame:
    """Return the rejected lines to quarantine."""
    return routed.filter(col("route").isin(*REJECTED_ROUTES))


def accepted_lines(staged: DataFrame) -> DataFrame:
    """Return the parsed lines that loading ``staged`` would write to the core table."""
    return select_valid(route_lines(staged))


def with_quarantine_records(routed: DataFrame, run_time: datetime) -> DataFrame:
    """Serialize each rejected line to JSON in ``original_data``.

    The record contains the parsed values and, under ``raw``, the lineage columns and original staged
    strings, because the value that caused the rejection is null after parsing.
    """
    lineage_columns = [name for name in _LINEAGE_COLUMNS if name in routed.columns]
    raw_columns = [f"raw.{name}" for name in rules.TEXT_FIELDS]
    record = struct(
        *LINE_COLUMNS,
        instant(run_time).alias("processed_at"),
        struct(*lineage_columns, *raw_columns).alias("raw"),
    )
    return routed.withColumn(
        "original_data",
        when(
            col("route").isin(*REJECTED_ROUTES),
            to_json(record, _QUARANTINE_JSON_OPTIONS),
        ),
    )


def route_count_aggregates() -> list[Column]:
    """Return one line count aggregate per route, aliased to the route name."""
    return [count_if(col("route") == route).alias(route) for route in ROUTES]


def route_counts(routed: DataFrame, *keys: str) -> DataFrame:
    """Count lines by route, with one column per route and one row per key."""
    return routed.groupBy(*keys).agg(*route_count_aggregates())


def repair_dates_and_prices(staged: DataFrame) -> DataFrame:
    """Retry with locale-specific formats on lines whose timestamp or price failed standard parsing."""
    unparsed = parse_lines(staged).filter(
        isnull("transaction_timestamp") | isnull("unit_price")
    )
    fallback_columns = {
        "local_time": parse_local_timestamp(col("raw.invoice_date")),
        "local_price": unit_price(parse_local_price(col("raw.price"))),
    }
    return with_columns_evaluated_once(unparsed, fallback_columns).select(
        "ingestion_id",
        coalesce("transaction_timestamp", "local_time").alias("transaction_timestamp"),
        coalesce("unit_price", "local_price").alias("unit_price"),
        (isnull("transaction_timestamp") & isnotnull("local_time")).alias(
            "date_repaired"
        ),
        (isnull("unit_price") & isnotnull("local_price")).alias("price_repaired"),
    )


def normalize_locale_formats(staged: DataFrame) -> DataFrame:
    """Convert locale-specific timestamps and prices in staged lines to the formats that a load accepts.

    The original strings are preserved so that rejected lines are quarantined with their raw values.
    """
    invoice_date = col("invoice_date")
    price = col("price")
    local_price = when(
        parse_price(price).isNull(), parse_local_price(price).cast("string")
    )
    return staged.withColumns(
        {
            _RAW_VALUES_COLUMN: struct(*rules.TEXT_FIELDS),
            "invoice_date": coalesce(
                format_utc(parse_local_timestamp(invoice_date)), invoice_date
            ),
            "price": coalesce(local_price, price),
        }
    )
