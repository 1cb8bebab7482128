"""Exact parsing of numeric strings, with no floating-point precision loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    substring_index,
    trim,
    upper,
    when,
)

_MANTISSA = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_PLAIN_PATTERN = _MANTISSA + r"\z"
_SCIENTIFIC_PATTERN = _MANTISSA + r"[eE][+-]?[0-9]++\z"

# Fast paths for common formats that can be parsed without decimal arithmetic.
_SIMPLE_QUANTITY_PATTERN = r"^-?[0-9]{1,9}\z"
_SIMPLE_ID_PATTERN = r"^[1-9][0-9]{0,17}(?:\.0)?\z"

# A decimal point further than this from the digits overflows or rounds to zero in every exact Spark type.
_MAX_DECIMAL_WIDTH = 40


def normalise_number(text: Column) -> Column:
    """Trim a numeric string and expand scientific notation. Return null for non-numeric text.

    A number is ASCII digits with an optional sign, decimal point and exponent. A plain cast would
    also accept non-ASCII digits and control characters, and can hang on ``1e-999999999``.
    """
    number = trim(text)
    return when(number.rlike(_PLAIN_PATTERN), number).when(
        number.rlike(_SCIENTIFIC_PATTERN), _expand_exponent(number)
    )


def _expand_exponent(number: Column) -> Column:
    """Zero-pad the digits on both sides and shift the decimal point by the exponent."""
    max_shift = length(number) + _MAX_DECIMAL_WIDTH
    zeros = repeat(lit("0"), max_shift)
    digits = regexp_replace(number, r"[eE].*|[^0-9]", "")
    n_integer_digits = length(regexp_extract(number, r"^[+-]?([0-9]*)", 1))
    exponent = substring_index(upper(number), "E", -1).try_cast("double")
    shift = greatest(least(exponent, max_shift), -max_shift).cast("int")
    expanded = overlay(
        concat(zeros, digits, zeros),
        lit("."),
        max_shift + n_integer_digits + shift + 1,
        0,
    )
    return concat(when(number.startswith("-"), "-").otherwise(""), expanded)


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse text as ``decimal_type``, rounding half away from zero. Return null on overflow."""
    return normalise_number(text).try_cast(decimal_type)


def parse_quantity(text: Column) -> Column:
    """Parse a whole number as an int: ``6.0`` gives 6, and ``2.5`` gives null."""
    integer_text = regexp_extract(normalise_number(text), r"^[^.]*+(?:\.0*+)?\z", 0)
    return when(text.rlike(_SIMPLE_QUANTITY_PATTERN), text.try_cast("int")).otherwise(
        integer_text.try_cast("decimal(10,0)").try_cast("int")
    )


def normalize_id(text: Column) -> Column:
    """Normalize an id that a spreadsheet coerced to a number: ``412.0`` becomes the string ``412``.

    Fractions are truncated towards zero and leading zeros are stripped. Anything that isn't a
    number within the bigint range, such as ``NaN``, becomes null.
    """
    integer_text = regexp_replace(normalise_number(text), r"\..*", ".0")
    return when(
        text.rlike(_SIMPLE_ID_PATTERN), substring_index(text, ".", 1)
    ).otherwise(
        integer_text.try_cast("decimal(19,0)").try_cast("bigint").cast("string")
    )
