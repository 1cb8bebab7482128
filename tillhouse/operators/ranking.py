"""Rankings and running totals that avoid sorting a whole table in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from tillhouse.runtime import materialize

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, order: SortOrder, count: int) -> DataFrame:
    """Return the top ``count`` rows, ranked in ``place``. Each task emits only its local top rows."""
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(count).select(rank.alias("place"), "*")


def top_n_per_group(
    df: DataFrame, group_by: str | Sequence[str], order: SortOrder, count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, ranked in ``place``.

    Spark also applies the limit before the shuffle, so large groups don't cause skew.
    """
    keys = [group_by] if isinstance(group_by, str) else list(group_by)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    non_key_cols = [name for name in df.columns if name not in keys]
    return df.select(*keys, rank.alias("place"), *non_key_cols).filter(
        col("place") <= count
    )


def running_totals(
    df: DataFrame, order: SortOrder, values: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total and a grand total for each named value.

    The new columns are ``NAME`` and ``NAME_overall``; ``order`` must have no ties. Rows are
    range-partitioned, and each partition is summed independently and offset by the total of the
    preceding partitions. Range partitioning uses sampling, so the partitioned data is materialized
    to give both of its reads the same boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_ranges = preceding_ranges.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # One row per shuffle partition, regardless of data size.
    offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            "_range",
            *(
                F.sum(name).over(preceding_ranges).alias(f"_before_{name}")
                for name in values
            ),
            *(F.sum(name).over(all_ranges).alias(f"{name}_overall") for name in values),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns,
        *(
            (
                coalesce(f"_before_{name}", lit(0)) + F.sum(value).over(running_window)
            ).alias(name)
            for name, value in values.items()
        ),
        *(f"{name}_overall" for name in values),
    )


def quantile_boundaries(
    df: DataFrame, values: Mapping[str, Column], num_buckets: int
) -> dict[str, list]:
    """Return the exact boundaries that split each named non-null value into equal-frequency buckets.

    Boundary ``k`` is the value at position ``ceil(k * row_count / num_buckets)`` in ascending order.
    """
    projected = df.select(*(value.alias(name) for name, value in values.items()))
    histogram = (
        projected.unpivot([], list(values), "name", "value")
        .groupBy("name", "value")
        .count()
    )
    cumulative = running_totals(histogram, ["name", "value"], {"seen": col("count")})
    # The running total covers all rows once per name, crossing `num_buckets` boundaries each time.
    num_boundaries = len(values) * num_buckets
    crossed_before = expr(f"((seen - count) * {num_boundaries}) div seen_overall")
    crossed_after = expr(f"(seen * {num_boundaries}) div seen_overall")
    boundary_rows = (
        cumulative.filter(crossed_after > crossed_before)
        .select(
            "name",
            "value",
            explode(sequence(crossed_before + 1, crossed_after)).alias("k"),
        )
        .filter(col("k") % num_buckets != 0)
        .collect()
    )
    return {
        name: sorted(row.value for row in boundary_rows if row.name == name)
        for name in values
    }
