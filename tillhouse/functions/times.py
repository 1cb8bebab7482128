"""Timestamp parsing and date arithmetic in UTC."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    least,
    length,
    lit,
    make_dt_interval,
    regexp_replace,
    replace,
    substr,
    timestamp_seconds,
    trim,
    trunc,
    unix_date,
    when,
)

from tillhouse.functions.numbers import parse_decimal

SECONDS_PER_DAY = 86_400

# Epochs of the 1900 and 1904 spreadsheet date systems.
EPOCH_1900 = date(1899, 12, 30)
EPOCH_1904 = date(1904, 1, 1)

_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MINUTES = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECONDS = r":[0-5][0-9](?:\.[0-9]++)?"
_WITHOUT_ZONE = rf"{_DATE}(?:{_MINUTES}(?:{_SECONDS})?)?\z"
_WITH_ZONE = rf"{_DATE}{_MINUTES}{_SECONDS}(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})\z"
_WITH_ANY_ISO_ZONE = (
    rf"{_DATE}{_MINUTES}(?:{_SECONDS})?(?:Z|[+-][0-9]{{2}}(?::?[0-9]{{2}})?)\z"
)
_BASIC_ISO_FORMS = {
    r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)": "$1-$2-$3T$4:$5:$6",
    r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)": "$1-$2-$3T$4:$5",
    r"^(\d{4})(\d\d)(\d\d)\z": "$1-$2-$3",
}

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 in Unix epoch seconds.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is assumed to be in UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def instant(moment: datetime) -> Column:
    """Return a timestamp literal that is independent of the system and session time zones."""
    return lit(as_utc(moment).isoformat()).cast("timestamp")


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return date_from_unix_date(
        floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def format_utc(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    elapsed = make_dt_interval(secs=F.unix_seconds(timestamp))
    return (lit("1970-01-01").cast("timestamp_ntz") + elapsed).cast("string")


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, optionally followed by a space or ``T`` and a time.

    The time is ``HH:mm``, or ``HH:mm:ss`` with optional fractional seconds and an optional ``Z`` or
    ``±HH:mm`` offset. The time zone defaults to UTC. Any other format returns null.
    """
    text = trim(text)
    default_suffix = substr(lit(" 00:00:00Z"), least(length(text) - 9, lit(10)))
    return (
        when(text.rlike(_WITHOUT_ZONE), concat(text, default_suffix))
        .when(text.rlike(_WITH_ZONE), text)
        .try_cast("timestamp")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse the ``parse_timestamp`` formats plus additional ISO 8601 calendar date formats.

    Hyphens and colons may be omitted, and the decimal separator may be a comma. The offset may
    directly follow the minutes and may be ``±HH`` or ``±HHmm``.
    """
    extended = replace(trim(text), lit(","), lit("."))
    for pattern, replacement in _BASIC_ISO_FORMS.items():
        extended = regexp_replace(extended, pattern, replacement)
    with_seconds = regexp_replace(extended, r"^(.{16})(?=[Z+-])", "$1:00")
    return coalesce(
        parse_timestamp(text),
        when(extended.rlike(_WITH_ANY_ISO_ZONE), with_seconds).try_cast("timestamp"),
        parse_timestamp(extended),
    )


def parse_serial_date(text: Column, epoch: Column) -> Column:
    """Parse a spreadsheet serial date (days since ``epoch``), rounded to the nearest second."""
    days = parse_decimal(text, "decimal(31,24)")
    elapsed_seconds = F.round(days * lit(SECONDS_PER_DAY).cast("decimal(5,0)")).cast(
        "bigint"
    )
    unix_seconds = unix_date(epoch).cast("bigint") * SECONDS_PER_DAY + elapsed_seconds
    return timestamp_seconds(
        when(unix_seconds.between(*_EPOCH_SECONDS_RANGE), unix_seconds)
    )


def parse_local_timestamp(text: Column) -> Column:
    """Parse ``dd/MM/yyyy HH:mm``, ``dd.MM.yyyy`` or a five-digit serial date as a UTC timestamp."""
    text = trim(text)
    day_first_pattern = r"^(?:\d\d/\d\d/\d{4} \d\d:\d\d|\d\d\.\d\d\.\d{4})\z"
    iso_text = regexp_replace(text, r"^(\d\d).(\d\d).(\d{4})", "$3-$2-$1")
    return when(text.rlike(day_first_pattern), parse_timestamp(iso_text)).when(
        text.rlike(r"^\d{5}(?:\.\d++)?\z"), parse_serial_date(text, lit(EPOCH_1900))
    )
