"""Validate approximations against exact results, and models against actuals after the cutoff."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support.frames import (
    row_multiset,
    core,
    collect_records,
    run_sql,
    parse_utc,
    values,
)
from tillhouse.functions.lines import sales_date
from tillhouse.operators import revenue, sketches
from tillhouse.operators.demand import forecast_demand
from tillhouse.operators.return_risk import predict_return_risk
from tillhouse.queries import customers, products, sales, summaries
from tillhouse.queries.customers import RISK_CUTOFF
from tillhouse.queries.products import FORECAST_CUTOFF
from tillhouse.queries.trial import read_core_lines


def _generate_invoices(spark, count):
    """Generate single-line invoices with amounts 1 to ``count`` over two days, two per customer."""
    return spark.range(1, count + 1).selectExpr(
        "string(id) AS invoice_no",
        "string((id + 1) div 2) AS customer_id",
        "CAST(id AS DECIMAL(15, 2)) AS total_amount",
        "timestamp_seconds(id % 2 * 86400) AS transaction_timestamp",
        "false AS is_cancellation",
    )


def test_small_distinct_counts_are_exact(spark, awkward_dir):
    sql = """
        SELECT grain, period_start, count(DISTINCT invoice_no), count(DISTINCT customer_id)
        FROM (SELECT *, transaction_timestamp::DATE AS day, unnest(['day', 'month', 'total']) AS grain,
                     unnest([day, date_trunc('month', day)::DATE, NULL]) AS period_start
              FROM clean_transactions)
        GROUP BY ALL"""
    assert row_multiset(
        summaries.approx_unique_counts(spark, awkward_dir)
    ) == row_multiset(run_sql(awkward_dir, sql))


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    def estimate_counts(df):
        return values(sketches.estimate_distinct_counts(sketches.daily_sketches(df)))

    lines_df = _generate_invoices(spark, 200_000)
    estimates = estimate_counts(lines_df)
    for grain, _, order_count, customer_count in estimates:
        assert (order_count, customer_count) == pytest.approx(
            (100_000 if grain == "day" else 200_000, 100_000), rel=0.05
        )
    assert estimate_counts(lines_df.union(lines_df).repartition(3)) == estimates


def test_quantiles_have_expected_ranks(spark, awkward_dir):
    sql = """
        SELECT month, list(value ORDER BY value) AS ordered
        FROM (SELECT coalesce(sum(total_amount), 0) AS value,
                     date_trunc('month', min(transaction_timestamp))::DATE AS month
              FROM clean_transactions WHERE is_cancellation IS NOT true GROUP BY invoice_no)
        GROUP BY month"""
    totals_by_month = {
        row["month"]: row["ordered"]
        for row in collect_records(run_sql(awkward_dir, sql))
    }
    for month, count, *estimates in values(
        sales.approx_invoice_quantiles(spark, awkward_dir)
    ):
        sorted_totals = totals_by_month.pop(month)
        assert count == len(sorted_totals) and set(estimates) <= set(sorted_totals)
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            assert (
                bisect_left(sorted_totals, value)
                <= quantile * count
                <= bisect_right(sorted_totals, value) + 1
            )
    assert not totals_by_month


def test_large_month_quantiles_are_within_tolerance(spark):
    ((_, count, *estimates),) = values(
        revenue.invoice_quantiles(_generate_invoices(spark, 200_000))
    )
    assert list(map(float, estimates)) == pytest.approx(
        [100_000, 180_000, 198_000], abs=0.002 * count
    )


def _area_under_curve(scores, labels):
    margins = np.subtract.outer(scores[labels], scores[~labels])
    return (np.sign(margins).mean() + 1) / 2


def test_risk_model_matches_or_beats_count_baseline_without_data_leakage(
    spark, large_dir
):
    result = values(customers.return_risk_model(spark, large_dir))
    _, prior_returns, labels, risk_scores = map(np.array, zip(*result))
    assert _area_under_curve(risk_scores, labels) >= _area_under_curve(
        prior_returns, labels
    )
    history_df = read_core_lines(spark, large_dir).filter(
        col("transaction_timestamp") < RISK_CUTOFF
    )
    assert [
        row[3] for row in values(predict_return_risk(history_df, RISK_CUTOFF))
    ] == list(risk_scores)


def test_risk_output_has_correct_actuals_and_valid_scores(spark, awkward_dir):
    sql = f"""
        SELECT customer_id, count(*) FILTER (earlier AND is_cancellation),
               count(*) FILTER (NOT earlier AND is_cancellation) > 0
        FROM (SELECT *, transaction_timestamp < '{RISK_CUTOFF}' AS earlier FROM clean_transactions)
        WHERE customer_id IS NOT NULL GROUP BY 1 HAVING bool_or(earlier)"""
    result = customers.return_risk_model(spark, awkward_dir)
    assert row_multiset(result.drop("risk")) == row_multiset(run_sql(awkward_dir, sql))
    assert all(0 <= risk <= 1 for risk in values(result, "risk"))


def test_prior_returns_increase_risk_with_insufficient_training_history(spark):
    yesterday = {"transaction_timestamp": RISK_CUTOFF - timedelta(days=1)}
    lines_df = core(
        spark, yesterday, {**yesterday, "customer_id": "9", "is_cancellation": True}
    )
    risk_scores = dict(
        values(predict_return_risk(lines_df, RISK_CUTOFF), "customer_id", "risk")
    )
    assert 0 < risk_scores["412"] < risk_scores["9"] < 1


def _weekly_demand(data_dir):
    """Return weekly demand per product for four weeks from the cutoff, with the prior four-week mean as a baseline."""
    sql = f"""
        SELECT stock_code, DATE '{FORECAST_CUTOFF}' + 7 * ahead::INT AS week_start,
               coalesce(sum(quantity) FILTER (week = ahead), 0)::BIGINT AS actual_units,
               coalesce(sum(quantity) FILTER (week BETWEEN -4 AND -1), 0) / 4 AS forecast_units
        FROM (SELECT *, floor((transaction_timestamp::DATE - DATE '{FORECAST_CUTOFF}') / 7) AS week,
                     unnest(range(4)) AS ahead
              FROM clean_transactions WHERE quantity > 0 AND is_cancellation IS NOT true)
        GROUP BY stock_code, ahead HAVING min(week) < 0"""
    return run_sql(data_dir, sql)


def test_forecast_matches_or_beats_mean_baseline_without_data_leakage(spark, large_dir):
    def compute_errors(table):
        return np.asarray(table["forecast_units"]) - np.asarray(table["actual_units"])

    forecast = products.product_demand_forecast(spark, large_dir).toArrow()
    assert (
        abs(compute_errors(forecast)).sum()
        <= abs(compute_errors(_weekly_demand(large_dir))).sum()
    )
    assert abs(compute_errors(forecast).sum()) <= 0.3 * np.sum(forecast["actual_units"])
    history_df = read_core_lines(spark, large_dir).filter(
        sales_date() < FORECAST_CUTOFF
    )
    history_only_forecast_df = forecast_demand(history_df, FORECAST_CUTOFF).drop(
        "actual_units"
    )
    assert row_multiset(history_only_forecast_df) == row_multiset(
        forecast.drop_columns("actual_units")
    )


def test_forecast_output_has_correct_actuals_and_valid_predictions(spark, awkward_dir):
    forecast_df = products.product_demand_forecast(spark, awkward_dir)
    expected = _weekly_demand(awkward_dir).drop_columns("forecast_units")
    assert row_multiset(forecast_df.drop("forecast_units")) == row_multiset(expected)
    assert all(0 <= units < np.inf for units in values(forecast_df, "forecast_units"))


def test_forecast_is_robust_to_bulk_order_outlier(spark):
    weeks = [
        parse_utc(str(FORECAST_CUTOFF)) - timedelta(weeks=lag) for lag in range(1, 13)
    ]
    lines_df = core(
        spark, *({"transaction_timestamp": week, "quantity": 6} for week in weeks)
    )
    outlier_df = core(spark, {"transaction_timestamp": weeks[5], "quantity": 80_000})
    assert (
        max(
            values(
                forecast_demand(lines_df.union(outlier_df), FORECAST_CUTOFF),
                "forecast_units",
            )
        )
        < 12
    )


def test_sustained_demand_increase_is_not_clipped(spark):
    cutoff = parse_utc(str(FORECAST_CUTOFF))
    units = {lag: 1_000 if lag <= 10 else 1 for lag in range(1, 31)}
    lines = (
        {"transaction_timestamp": cutoff - timedelta(weeks=lag), "quantity": units[lag]}
        for lag in units
    )
    assert (
        min(
            values(
                forecast_demand(core(spark, *lines), FORECAST_CUTOFF), "forecast_units"
            )
        )
        > 900
    )


def test_constant_demand_produces_constant_forecast(spark):
    weeks = (
        parse_utc(str(FORECAST_CUTOFF)) - timedelta(weeks=lag) for lag in range(1, 13)
    )
    lines_df = core(
        spark, *({"transaction_timestamp": week, "quantity": 6} for week in weeks)
    )
    assert values(
        forecast_demand(lines_df, FORECAST_CUTOFF), "forecast_units"
    ) == pytest.approx([6] * 4)
