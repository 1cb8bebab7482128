"""Join, broadcast and union helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from tillhouse.runtime import collect_if_small

# Roughly a few megabytes of keys and metrics.
MAX_BROADCAST_ROWS = 100_000


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a skewed ``fact_df`` to a ``lookup_df`` with few rows per key, using null-safe equality.

    Spark broadcasts the lookup if it is small. Otherwise adaptive query execution splits skewed
    fact partitions, but only if the join does not share its partitioning with an upstream or
    downstream aggregation, as a join to per-key aggregates would. Adding a hash of the keys to the
    join condition prevents that reuse.
    """
    lookup_keys = [f"_lookup_{key}" for key in join_keys]
    condition = [
        col(key).eqNullSafe(col(lookup_key))
        for key, lookup_key in zip(join_keys, lookup_keys)
    ]
    condition.append(xxhash64(*join_keys) == xxhash64(*lookup_keys))
    renamed_df = lookup_df.withColumnsRenamed(dict(zip(join_keys, lookup_keys)))
    return fact_df.join(renamed_df, condition, how).drop(*lookup_keys)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Eagerly evaluate a cheap, narrow ``lookup_df`` and add a broadcast hint if it has few rows.

    Spark estimates an aggregate to be about as large as its input, and would only get the actual
    size after shuffling the other side of the join.
    """
    collected = collect_if_small(lookup_df, MAX_BROADCAST_ROWS)
    return (
        lookup_df
        if collected is None
        else broadcast(lookup_df.sparkSession.createDataFrame(collected))
    )


def union_with_label(
    dfs_by_label: Mapping[str | int, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames by column name, recording each row's source label in ``label_column``."""
    labeled_dfs = (
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(lambda left, right: left.unionByName(right), labeled_dfs)
