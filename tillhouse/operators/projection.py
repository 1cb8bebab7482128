"""A projection that prevents predicate pushdown from re-evaluating its expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace columns in order, evaluating each expression once per row.

    The optimizer pushes a filter through a projection by inlining the projection's expressions,
    which would re-parse a string for every predicate on it. It cannot push such a filter through a
    generator, so each expression is wrapped in a single-element ``explode``. This also keeps the
    generated methods small enough for the JVM to compile.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, explode(array(expr)))
    return df
