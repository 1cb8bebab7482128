"""Predict which customers will cancel or return a purchase in the coming months."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    log1p,
    unix_seconds,
    when,
)

from tillhouse.functions.lines import is_cancelled
from tillhouse.functions.times import SECONDS_PER_DAY, instant
from tillhouse.operators.customers import filter_known_customers
from tillhouse.runtime import materialize

HORIZON = timedelta(days=90)
_RECENT_WINDOW = timedelta(days=30)
_REGULARIZATION = 0.02
# Two pseudo-examples act as a weak prior: a positive with past returns and a negative with none.
# They allow the model to be fitted even on short or sparse history, and real data outweighs them.
_REGULAR_BUYER = {"orders": 3, "recent_orders": 1, "idle_days": 15.0}
_PRIOR_PSEUDO_EXAMPLES = [
    {**_REGULAR_BUYER, "earlier_cancellations": 2, "returns": 2, "cancels_later": True},
    {
        **_REGULAR_BUYER,
        "earlier_cancellations": 0,
        "returns": 0,
        "cancels_later": False,
    },
]


def predict_return_risk(lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each customer's probability of cancelling after ``cutoff``, with the actual outcome.

    ``risk`` uses only lines before the cutoff. A logistic regression is trained on customer
    histories as of ``cutoff - HORIZON``, labelled by cancellations between then and the cutoff,
    and is applied to the histories as of the cutoff.
    """
    lines = filter_known_customers(lines)
    training_lines = lines.filter(col("transaction_timestamp") < instant(cutoff))
    risk = _fit_risk_model(_build_customer_histories(training_lines, cutoff - HORIZON))
    return _build_customer_histories(lines, cutoff).select(
        "customer_id", "earlier_cancellations", "cancels_later", risk.alias("risk")
    )


def _build_customer_histories(lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate each customer's activity before ``cutoff`` and flag any cancellation at or after it."""
    before_cutoff = col("transaction_timestamp") < instant(cutoff)
    age_seconds = unix_seconds(instant(cutoff)) - unix_seconds(
        F.max("transaction_timestamp")
    )
    invoices = lines.groupBy(
        "customer_id",
        "invoice_no",
        before_cutoff.alias("earlier"),
        is_cancelled().alias("cancelled"),
    ).agg(count("*").alias("lines"), (age_seconds / SECONDS_PER_DAY).alias("days_ago"))
    before_cutoff = col("earlier")
    cancelled = col("cancelled")
    days_ago = col("days_ago")
    return (
        invoices.groupBy("customer_id")
        .agg(
            F.sum(when(before_cutoff & cancelled, col("lines")).otherwise(0)).alias(
                "earlier_cancellations"
            ),
            count_if(before_cutoff & cancelled).alias("returns"),
            count_if(before_cutoff & ~cancelled).alias("orders"),
            count_if(
                before_cutoff & ~cancelled & (days_ago <= _RECENT_WINDOW.days)
            ).alias("recent_orders"),
            F.min(when(before_cutoff, days_ago)).alias("idle_days"),
            bool_or(~before_cutoff & cancelled).alias("cancels_later"),
        )
        .filter(isnotnull("idle_days"))
    )


def _smoothed_return_rate() -> Column:
    """Compute the share of a customer's invoices that are returns, smoothed towards 10% at low counts."""
    return (col("returns") + 0.2) / (col("returns") + col("orders") + 2)


def _features() -> list[Column]:
    count_cols = (
        "earlier_cancellations",
        "returns",
        "orders",
        "recent_orders",
        "idle_days",
    )
    return [*(log1p(name) for name in count_cols), _smoothed_return_rate()]


def _fit_risk_model(histories: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over the history columns."""
    prior = histories.sparkSession.createDataFrame(_PRIOR_PSEUDO_EXAMPLES)
    label = col("cancels_later").cast("double").alias("label")
    examples = (
        histories.select(*prior.columns)
        .union(prior)
        .select(array(*_features()).alias("features"), label)
    )
    model = LogisticRegression(regParam=_REGULARIZATION).fit(
        materialize(examples, "examples").withColumn(
            "features", array_to_vector("features")
        )
    )
    # Round off floating-point noise caused by the order in which gradients were summed.
    terms = (
        feature * round(float(weight), 6)
        for feature, weight in zip(_features(), model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 6)))))
