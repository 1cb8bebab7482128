"""Tests for parsing numbers and timestamps from strings. The malformed inputs are synthetic."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.support.frames import collect_records, parse_utc
from tillhouse.functions import money, numbers, times
from tillhouse.runtime import session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def read(spark, request):
    """Yield a helper that applies a column function to strings and maps each input to its result."""

    def apply(function, texts):
        df = spark.createDataFrame(
            pa.table({"text": pa.array(list(texts), pa.string())})
        )
        result = df.withColumn("value", function(col("text")))
        return {row["text"]: row["value"] for row in collect_records(result)}

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply


def _numeric_test_strings():
    rng = Random(0)
    parts = (
        ["", "", " "],
        ["", "", "-", "+"],
        [
            "",
            "0",
            "7",
            "0042",
            "2147483647",
            "2147483648",
            "9223372036854775807",
            "9223372036854775808",
        ],
        ["", "", ".", ".0", ".5", ".0049995", ".0049994", "." + "0" * 45 + "1"],
        ["", "", "", "e0", "E2", "e+9", "e-3", "e-45", "e46", "e"],
        ["", "", "", "", " ", "\n", "d"],
    )
    generated = {"".join(map(rng.choice, parts)) for _ in range(3_000)}
    return [
        *generated,
        "NaN",
        "Infinity",
        "1,200",
        "1_000",
        "0x1F",
        "٣",
        "1 2",
        "--1",
        "\t1",
    ]


def _parse_exact_decimal(text):
    numeric_match = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    )
    return Decimal(text) if numeric_match else None


def _expected_quantity(number):
    return int(number) if number == int(number) and -(2**31) <= number < 2**31 else None


def _expected_customer_id(number):
    return str(int(number)) if -(2**63) <= int(number) < 2**63 else None


def _expected_unit_price(number):
    with localcontext(prec=200, rounding=ROUND_HALF_UP):
        rounded_price = number.quantize(Decimal("0.000001")).quantize(Decimal("0.01"))
        return rounded_price if abs(rounded_price) < 10**10 else None


@pytest.mark.parametrize(
    "function, by_hand",
    [
        (numbers.parse_quantity, _expected_quantity),
        (numbers.normalize_id, _expected_customer_id),
        (lambda text: money.unit_price(money.parse_price(text)), _expected_unit_price),
    ],
)
def test_numeric_parsing_matches_exact_arithmetic(read, function, by_hand):
    expected = {
        text: (
            None
            if _parse_exact_decimal(text) is None
            else by_hand(_parse_exact_decimal(text))
        )
        for text in _numeric_test_strings()
    }
    assert read(function, [None, *expected]) == {None: None, **expected}


def test_extreme_exponents_do_not_fail_or_hang(read):
    expected = {"1e-999999999": 0, "1e999999999": None, "0e999999999999999999999": 0}
    assert read(money.parse_price, expected) == expected


def test_line_total_multiplies_before_rounding(read):
    expected = {"1.005": Decimal("3.02"), "-1.005": Decimal("-3.02"), "1e10": None}
    assert (
        read(lambda text: money.line_total(lit(3), money.parse_price(text)), expected)
        == expected
    )


def test_parses_local_price_formats(read):
    expected = {
        " £2.55": Decimal("2.55"),
        "£2,55": Decimal("2.55"),
        "1,200": Decimal("1.2"),
    }
    expected |= dict.fromkeys(["££1", "1,200.50", "1,2,3", "2.55£", "£"])
    assert read(money.parse_local_price, expected) == expected


def test_percentage_rounds_half_up(read):
    expected = {"800": Decimal("0.13"), "3": Decimal("33.33"), "1": 100, "0": None}
    assert (
        read(lambda text: money.percentage(lit(1), text.cast("bigint")), expected)
        == expected
    )


def test_parses_standard_timestamp_formats(read):
    expected = {
        "2024-02-29": parse_utc("2024-02-29"),
        " 2024-05-20T16:57 ": parse_utc("2024-05-20 16:57"),
        "2024-09-29 02:30:00": parse_utc("2024-09-29 02:30"),
        "2024-05-20 16:57:01.1234569": parse_utc("2024-05-20 16:57:01.123456"),
        "2024-05-20T16:57:00Z": parse_utc("2024-05-20 16:57"),
        "2024-05-20 00:30:00+02:00": parse_utc("2024-05-19 22:30"),
        "1582-10-10": parse_utc("1582-10-10"),
    }
    out_of_range = [
        "2023-02-29",
        "0000-01-01",
        "2024-05-20 24:00:00",
        "2024-05-20 10:00:60",
    ]
    malformed = [
        None,
        "",
        "now",
        "2024",
        "2024-5-20",
        "2024-05-20 16",
        "2024-05-20 16:57Z",
        "2024-05-20\n",
    ]
    expected |= dict.fromkeys(out_of_range + malformed)
    assert read(times.parse_timestamp, expected) == expected


def test_parses_iso_timestamps_with_short_utc_offsets(read):
    texts = [
        "2024-05-20T16:57Z",
        "2024-05-20T18:57+02",
        "2024-05-20T18:57:00.000+0200",
        "2024-05-20 16:57",
    ]
    assert set(read(times.parse_iso_timestamp, texts).values()) == {
        parse_utc("2024-05-20 16:57")
    }


def test_parses_local_timestamps_as_day_first(read):
    expected = {
        "02/03/2024 10:15": parse_utc("2024-03-02 10:15"),
        "02.03.2024": parse_utc("2024-03-02"),
        "45292": parse_utc("2024-01-01"),
        "45292.999995": parse_utc("2024-01-02"),
    }
    expected |= dict.fromkeys(
        ["03/25/2024 10:15", "30.02.2024", "2/3/2024 10:15", "02/03/2024", "4529"]
    )
    assert read(times.parse_local_timestamp, expected) == expected


def test_date_boundary_is_midnight_utc(read):
    expected = {
        "1969-12-31 23:59:59.999999": date(1969, 12, 31),
        "2024-05-20 23:59:59.999999": date(2024, 5, 20),
        "2024-05-21": date(2024, 5, 21),
    }
    assert (
        read(lambda text: times.utc_date(times.parse_timestamp(text)), expected)
        == expected
    )
