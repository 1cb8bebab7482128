"""Read corpus tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.datasets import get_dataset_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(get_dataset_path(data_dir, name))
