"""Prices, line totals and monetary aggregates in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, trim, try_divide, when

from tillhouse.functions.numbers import parse_decimal
from tillhouse.schemas import LINE_AMOUNT, MONEY, PERCENTAGE, UNIT_PRICE


def parse_price(text: Column) -> Column:
    """Parse a price to six decimal places, keeping fractional cents and dropping floating-point noise."""
    return parse_decimal(text, "decimal(16,6)")


def parse_local_price(text: Column) -> Column:
    """Parse a price that may have a leading pound sign or a decimal comma, such as ``£2,55``."""
    stripped = regexp_replace(trim(text), "^£", "")
    return parse_price(regexp_replace(stripped, r"^([^,.]*+),([^,.]*+)\z", "$1.$2"))


def unit_price(price: Column) -> Column:
    """Round a price to cents, half away from zero. Return null if it overflows the core table's type."""
    return price.try_cast(UNIT_PRICE)


def line_total(quantity: Column, price: Column) -> Column:
    """Multiply quantity by the unrounded price, then round: 3 at 1.005 gives 3.02, not 3.03."""
    return when(unit_price(price).isNotNull(), (quantity * price).try_cast(LINE_AMOUNT))


def money_sum(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if all are null."""
    return F.sum(amount).cast(MONEY)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, treating nulls as 0."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY)


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimal places."""
    percent = try_divide(count.cast("decimal(19,0)") * 100, total.cast("decimal(19,0)"))
    return percent.cast(PERCENTAGE)
