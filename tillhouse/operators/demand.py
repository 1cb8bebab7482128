"""Weekly demand forecasts per product using exponential smoothing."""

from __future__ import annotations

import math
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from tillhouse.functions.lines import is_sale, sales_date
from tillhouse.runtime import materialize

# A backtest selects the half-life (in weeks) and outlier cap factor. Ties go to the value listed first.
HALF_LIVES = (16, 8, 32, 4, 2)
# Bulk orders may not predict future demand, so weekly units can be capped at a multiple of the median.
OUTLIER_CAP_FACTORS = (math.inf, 32, 16, 8)
_MIN_WEEKS_ON_SALE = 4


def forecast_demand(
    lines: DataFrame, cutoff: date, horizon_weeks: int = 4
) -> DataFrame:
    """Return weekly forecast and actual units from ``cutoff`` for each product with prior demand.

    The forecast is an exponentially weighted mean of the product's weekly demand before the cutoff.
    The decay rate and the outlier cap for bulk orders are tuned by backtesting on the last
    ``horizon_weeks`` weeks before the cutoff.
    """
    week_offset = floor(datediff(sales_date(), lit(cutoff)) / 7).cast("int")
    # Each series has one entry per week with demand, so the date range bounds the array size.
    series_df = (
        lines.filter(is_sale() & (week_offset < horizon_weeks))
        .groupBy("stock_code", week_offset.alias("week"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy("stock_code")
        .agg(
            F.min("week").alias("first_week"),
            sort_array(collect_list(struct("week", "units"))).alias("series"),
        )
        .filter(col("first_week") < 0)
    )
    series_df = materialize(series_df, "demand")
    half_life, bulk_factor = _tune_smoothing_params(series_df, horizon_weeks)
    level = _smoothed_demand(
        origin=0, half_life=lit(half_life), bulk_factor=lit(bulk_factor)
    )
    weeks_ahead = explode(sequence(lit(0), lit(horizon_weeks - 1)))
    return (
        series_df.withColumn("forecast_units", level)
        .withColumn("ahead", weeks_ahead)
        .select(
            "stock_code",
            date_add(lit(cutoff), col("ahead") * 7).alias("week_start"),
            _units_in_week(col("ahead")).alias("actual_units"),
            "forecast_units",
        )
    )


def _units_in_week(week: Column) -> Column:
    return zeroifnull(try_element_at(map_from_entries("series"), week))


def _smoothed_demand(origin: int, half_life: Column, bulk_factor: Column) -> Column:
    """Return the exponentially weighted mean demand from the first sale to ``origin``, including zero-demand weeks."""
    decay = F.pow(0.5, 1 / half_life)
    history = F.filter("series", lambda entry: entry.week < origin)
    median_units = get(sort_array(history["units"]), shiftright(size(history) - 1, 1))
    weighted_units = zip_with(
        history,
        array_repeat(median_units * bulk_factor, size(history)),
        lambda entry, cap: least(entry.units, cap)
        * F.pow(decay, origin - 1 - entry.week),
    )
    weighted_sum = aggregate(weighted_units, lit(0.0), lambda acc, x: acc + x)
    weeks_on_sale = greatest(origin - col("first_week"), lit(_MIN_WEEKS_ON_SALE))
    return weighted_sum * (1 - decay) / (1 - F.pow(decay, weeks_on_sale))


def _tune_smoothing_params(
    series_df: DataFrame, horizon_weeks: int
) -> tuple[int, float]:
    """Return the half-life and outlier cap factor with the lowest absolute error over the last ``horizon_weeks``."""
    param_grid = list(product(HALF_LIVES, OUTLIER_CAP_FACTORS))
    candidates = array(
        *(
            array(lit(half_life), lit(bulk_factor))
            for half_life, bulk_factor in param_grid
        )
    )
    actual_units = explode(
        transform(sequence(lit(-horizon_weeks), lit(-1)), _units_in_week)
    )
    errors_df = (
        series_df.filter(col("first_week") < -horizon_weeks)
        .select("*", posexplode(candidates).alias("trial", "setting"))
        .withColumn(
            "level",
            _smoothed_demand(-horizon_weeks, col("setting")[0], col("setting")[1]),
        )
        .withColumn("actual", actual_units)
        .groupBy("trial")
        .agg(
            F.sum(F.abs(col("level") - col("actual")).cast("decimal(28,4)")).alias(
                "error"
            )
        )
    )
    best = errors_df.orderBy("error", "trial").first()
    return param_grid[best.trial if best else 0]
