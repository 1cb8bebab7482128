"""Similarity search over customers and products, pre-filtered by transaction country and date range."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_date,
)

from tillhouse.functions.lines import sales_date
from tillhouse.functions.money import money_sum_or_zero
from tillhouse.functions.times import SECONDS_PER_DAY
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.profiles import (
    CUSTOMER,
    ENTITY_KEY_COLUMNS,
    PRODUCT,
    with_entities,
)
from tillhouse.operators.similarity import cosine_top_k, matches_requested_kind
from tillhouse.runtime import materialize

_TRADING_ENTITY_KINDS = (CUSTOMER, PRODUCT)
# Approximate limit of the timestamp range, in days since the Unix epoch.
_MAX_EPOCH_DAY = 10**8
# Each date bucket is stored as a bigint bitmask with one bit per day.
_DATE_BUCKET_DAYS = 60


def hybrid_search(
    questions: DataFrame, profiles: DataFrame, lines: DataFrame, count: int = 10
) -> DataFrame:
    """Return the most similar customers and products with transactions matching each question's filters.

    A question may filter by entity kind, country and date range. Filters are applied before
    ranking, and each result includes the count and net amount of its matching lines. Lines are never
    joined to individual questions: they are first reduced to each entity's active days, and later
    aggregated for the top-k results only.
    """
    ranked = rank_filtered_profiles(questions, profiles, lines, count)
    top_k = materialize(
        ranked.join(
            _select_question_filters(questions).drop("embedding", "kind"), "question_id"
        ),
        "winners",
    )
    transactions = _get_entity_transactions(lines, _TRADING_ENTITY_KINDS)
    daily_totals = (
        join_lookup(
            transactions,
            top_k.select(*ENTITY_KEY_COLUMNS),
            ENTITY_KEY_COLUMNS,
            "left_semi",
        )
        .groupBy(*ENTITY_KEY_COLUMNS, "country", "day")
        .agg(F.count("*").alias("lines"), F.sum("total_amount").alias("amount"))
    )
    in_period = col("day").between(col("first_day"), col("last_day"))
    in_country = isnull("asked_country") | (col("asked_country") == col("country"))
    return (
        join_lookup(top_k, daily_totals, ENTITY_KEY_COLUMNS)
        .filter(in_period & in_country)
        .groupBy(*ranked.columns)
        .agg(
            F.sum("lines").alias("line_count"),
            money_sum_or_zero("amount").alias("net_amount"),
        )
    )


def rank_filtered_profiles(
    questions: DataFrame,
    profiles: DataFrame,
    lines: DataFrame,
    count: int = 10,
    kinds: Sequence[str] = _TRADING_ENTITY_KINDS,
    passage: str | None = None,
) -> DataFrame:
    """Run ``cosine_top_k`` over profiles of the given ``kinds`` with a line matching each question's filters."""
    questions = _select_question_filters(questions)
    transactions = _get_entity_transactions(
        lines.filter(_in_requested_periods(questions)), kinds
    )
    candidates = join_lookup(
        profiles,
        materialize(_collect_entity_activity(transactions, questions), "trading-days"),
        ENTITY_KEY_COLUMNS,
    )
    return cosine_top_k(
        questions,
        candidates,
        count,
        ("profile_id", *ENTITY_KEY_COLUMNS),
        _matches_question_filters,
        passage=passage,
    )


def _select_question_filters(questions: DataFrame) -> DataFrame:
    return questions.select(
        "question_id",
        "embedding",
        "kind",
        col("country").alias("asked_country"),
        greatest(unix_date("from_date"), lit(-_MAX_EPOCH_DAY)).alias("first_day"),
        least(unix_date("until_date"), lit(_MAX_EPOCH_DAY)).alias("last_day"),
    )


def _in_requested_periods(questions: DataFrame) -> Column:
    """Build a predicate for lines in any requested date range. Collects at most one row per start date."""
    periods: list[list[int]] = []
    for first, last in sorted(
        questions.filter("first_day <= last_day")
        .groupBy("first_day")
        .max("last_day")
        .collect()
    ):
        if periods and first <= periods[-1][1] + 1:
            periods[-1][1] = max(periods[-1][1], last)
        else:
            periods.append([first, last])

    def build_predicate(ranges: list[list[int]]) -> Column:
        if len(ranges) > 1:
            return build_predicate(ranges[: len(ranges) // 2]) | build_predicate(
                ranges[len(ranges) // 2 :]
            )
        start, end = (
            timestamp_seconds(lit(day * SECONDS_PER_DAY))
            for day in (ranges[0][0], ranges[0][1] + 1)
        )
        return (col("transaction_timestamp") >= start) & (
            col("transaction_timestamp") < end
        )

    return build_predicate(periods) if periods else lit(False)


def _get_entity_transactions(lines: DataFrame, kinds: Sequence[str]) -> DataFrame:
    epoch_day = unix_date(sales_date()).alias("day")
    return with_entities(lines, kinds).select(
        *ENTITY_KEY_COLUMNS, "country", epoch_day, "total_amount"
    )


def _collect_entity_activity(
    transactions: DataFrame, questions: DataFrame
) -> DataFrame:
    """Aggregate each entity's active days into bitmasks by country and date bucket.

    Countries that no question requests are grouped under null, so the array size is bounded by the
    number of date buckets and requested countries, regardless of the entity's line count.
    """
    requested_countries = questions.select(
        col("asked_country").alias("country"), "asked_country"
    ).distinct()
    return (
        join_lookup(transactions, requested_countries, ["country"], "left")
        .withColumn("bit", pmod("day", _DATE_BUCKET_DAYS))
        .groupBy(
            *ENTITY_KEY_COLUMNS,
            "asked_country",
            (col("day") - col("bit")).cast("bigint").alias("start"),
        )
        .agg(bit_or(expr("shiftleft(1L, bit)")).alias("days"))
        .groupBy(*ENTITY_KEY_COLUMNS)
        .agg(collect_list(struct("asked_country", "start", "days")).alias("traded"))
    )


def _matches_question_filters(questions: pa.Table, profiles: pa.Table) -> np.ndarray:
    activity = profiles["traded"].combine_chunks()
    profile_indices = np.asarray(activity.value_parent_indices())
    countries, starts, bitmasks = activity.flatten().flatten()
    requested_countries = pc.unique(questions["asked_country"])
    countries, starts, bitmasks = map(
        np.asarray,
        (pc.index_in(countries, requested_countries).fill_null(-1), starts, bitmasks),
    )
    filter_mask = np.zeros((len(questions), len(profiles)), bool)
    question_filters = questions.select(
        ["asked_country", "first_day", "last_day"]
    ).to_pylist()
    for mask_row, question in zip(filter_mask, question_filters):
        first_bit = np.clip(question["first_day"] - starts, 0, _DATE_BUCKET_DAYS)
        end_bit = np.clip(question["last_day"] + 1 - starts, 0, _DATE_BUCKET_DAYS)
        matches = (bitmasks & ((1 << end_bit) - 1)) >> first_bit != 0
        if question["asked_country"] is not None:
            matches &= (
                countries
                == requested_countries.index(question["asked_country"]).as_py()
            )
        mask_row[profile_indices[matches]] = True
    return filter_mask & matches_requested_kind(questions, profiles)
