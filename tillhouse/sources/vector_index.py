"""Persist a vector tree index to a directory, so it can be built once and searched many times."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.operators.vector_tree import (
    DUPLICATE_SCHEMA,
    LEAF_SCHEMA,
    SPLIT_SCHEMA,
    VectorTree,
)
from tillhouse.sources.files import Location


def write_index(tree: VectorTree, index_dir: str) -> None:
    """Write a tree to a new directory, clustering vectors by leaf so searches can skip other leaves."""
    root = Location(tree.leaves.sparkSession, index_dir)
    for level, splits_df in enumerate(tree.levels):
        splits_df.write.parquet((root / f"level-{level}").path)
    tree.leaves.hint("rebalance", "node").sortWithinPartitions("node").write.parquet(
        (root / "leaves").path
    )
    tree.copies.write.parquet((root / "copies").path)
    # Written last as a commit marker, so a partially written index can't be opened.
    (root / "levels").write_text(str(len(tree.levels)))


def read_index(spark: SparkSession, index_dir: str) -> VectorTree:
    root = Location(spark, index_dir)
    levels = range(int((root / "levels").read_text()))
    return VectorTree(
        [
            spark.read.schema(SPLIT_SCHEMA).parquet((root / f"level-{level}").path)
            for level in levels
        ],
        spark.read.schema(LEAF_SCHEMA).parquet((root / "leaves").path),
        spark.read.schema(DUPLICATE_SCHEMA).parquet((root / "copies").path),
    )
