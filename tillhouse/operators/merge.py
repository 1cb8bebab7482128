"""Upserts as a join, since Parquet tables have no MERGE."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    lit,
    raise_error,
    row_number,
    when,
)


def upsert(
    target: DataFrame, source: DataFrame, key: str, updated: Collection[str]
) -> DataFrame:
    """``target`` with the rows of ``source`` merged in. Both have the same columns.

    A new key is inserted whole. A known key takes its ``updated`` columns from the source, even
    where they are null, and keeps the others. Keys that the source lacks stay as they are.

    A null or repeated key in the source fails the job that computes the result. The check shares
    the join's shuffle and sort, so it costs no pass of its own.
    """
    return _merge(target, source, key, updated, "full_outer")


def merged_rows(
    target: DataFrame, source: DataFrame, key: str, updated: Collection[str]
) -> DataFrame:
    """Only the inserted and updated rows of ``upsert``, for a store that can replace single rows."""
    return _merge(target, source, key, updated, "right_outer")


def _merge(
    target: DataFrame, source: DataFrame, key: str, updated: Collection[str], how: str
) -> DataFrame:
    is_first = row_number().over(Window.partitionBy(key).orderBy(key)) == 1
    refusal = concat_ws(
        ": ", lit(f"Merge source has a null or repeated {key}"), col(key)
    )
    checked = when(is_first & isnotnull(key), True).otherwise(raise_error(refusal))
    new = source.withColumn("_present", checked).alias("new")
    old = target.withColumn("_present", lit(True)).alias("old")

    def merged(name: str) -> Column:
        if name in updated and how == "right_outer":
            # Leaving the target's column unmentioned keeps it out of the scan.
            return col(f"new.{name}")
        first, second = (
            ("new", "old") if name in updated or name == key else ("old", "new")
        )
        preferred = when(col(f"{first}._present"), col(f"{first}.{name}"))
        return preferred.otherwise(col(f"{second}.{name}")).alias(name)

    joined = old.join(new, col(f"old.{key}") == col(f"new.{key}"), how)
    return joined.select(*map(merged, target.columns))
