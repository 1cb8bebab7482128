"""Read datasets from a data directory, which holds one ``NAME.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas

DATASETS = {
    "raw_transactions": schemas.STAGING,
    "clean_transactions": schemas.CORE,
    "invalid_transactions": schemas.QUARANTINE,
    "stored_daily_summary": schemas.DAILY_SUMMARY,
    "stored_product_metrics": schemas.PRODUCT_METRICS,
    "raw_events": schemas.RAW_EVENTS,
    "clean_events": schemas.CLEAN_EVENTS,
    "invalid_events": schemas.INVALID_EVENTS,
    "workbooks": schemas.WORKBOOKS,
    "profile_vectors": schemas.PROFILE_VECTORS,
    "questions": schemas.QUESTIONS,
}


def get_dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from the data directory using its declared schema."""
    return spark.read.schema(DATASETS[name].schema).parquet(
        get_dataset_path(data_dir, name)
    )
