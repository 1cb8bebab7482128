"""Database-style insert constraints and column defaults for plain Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    current_timestamp,
    isnotnull,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from tillhouse.functions.times import instant
from tillhouse.schemas import RUN_TIME, Field, TableSpec


def cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns to the types declared in ``spec``. Values that cannot be cast become null."""
    present_fields = [field for field in spec.fields if field.name in df.columns]
    return df.withColumns(
        {field.name: col(field.name).try_cast(field.type) for field in present_fields}
    )


def constraint_violation_conditions(fields: Sequence[Field]) -> dict[str, Column]:
    """Map each field name to a predicate that detects NOT NULL, length or range violations."""
    violations = {}
    field_names = {field.name for field in fields}
    for field in fields:
        violation = isnull(field.name) if field.required else lit(False)
        if field.max_length is not None:
            violation = violation | (length(field.name) > field.max_length)
        if field.computed_from and field_names.issuperset(field.computed_from):
            violation = violation | reduce(
                and_, map(isnotnull, field.computed_from), isnull(field.name)
            )
        violations[field.name] = violation
    return violations


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or an empty string if none match."""
    return concat_ws(
        ", ", *(when(condition, name) for name, condition in conditions.items())
    )


def check_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows that violate a constraint, listing the failing columns in ``broken_columns``.

    Only declared columns present in ``df`` are checked, so this can run before IDs and
    defaults are added.
    """
    present_fields = [field for field in spec.fields if field.name in df.columns]
    checked_df = df.withColumn(
        "broken_columns",
        concat_matching_names(constraint_violation_conditions(present_fields)),
    )
    return checked_df.filter(col("broken_columns") != "")


def apply_defaults(
    df: DataFrame, spec: TableSpec, run_time: datetime | None = None
) -> DataFrame:
    """Add declared columns missing from ``df`` with their default values. Existing nulls are preserved."""
    now = instant(run_time) if run_time else current_timestamp()
    input_columns = df.columns
    defaults = {
        field.name: (
            now if field.default is RUN_TIME else lit(field.default).cast(field.type)
        )
        for field in spec.fields
        if field.name not in input_columns
    }
    extra_columns = [name for name in input_columns if name not in spec.columns]
    return df.withColumns(defaults).select(*spec.columns, *extra_columns)


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary counting total rows, rows with a null key column, and duplicate keys."""
    has_null_key = reduce(or_, (isnull(key) for key in keys))
    return (
        df.groupBy(*keys)
        .count()
        .agg(
            zeroifnull(F.sum("count")).alias("row_count"),
            zeroifnull(F.sum(when(has_null_key, col("count")))).alias("null_keys"),
            count_if(~has_null_key & (col("count") > 1)).alias("repeated_keys"),
        )
        .withColumn("passed", (col("null_keys") == 0) & (col("repeated_keys") == 0))
    )
