"""Temporary warehouses for running jobs against a data directory without modifying it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime import materialize, create_scratch_dir
from tillhouse.schemas import TableSpec
from tillhouse.sources.archive import restore_workbooks
from tillhouse.sources.database import Database
from tillhouse.sources.datasets import DATASETS, get_dataset_path, read_dataset
from tillhouse.sources.warehouse import Warehouse

# Trial runs use a fixed run timestamp so that their results are comparable.
RUN_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)
RUN_TIME_SQL = f"TIMESTAMPTZ '{RUN_TIME}'"

STORED_TABLES = (
    "clean_transactions",
    "invalid_transactions",
    "stored_daily_summary",
    "stored_product_metrics",
)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *names: str
) -> Warehouse:
    """Create a temporary warehouse seeded with the named datasets, without copying their data."""
    warehouse = create_empty_warehouse(spark)
    for name in names:
        warehouse.table(DATASETS[name]).attach(get_dataset_path(data_dir, name))
    return warehouse


@contextmanager
def database_with(
    spark: SparkSession, data_dir: str, *names: str
) -> Iterator[Database]:
    """Yield a temporary database schema loaded with copies of the named datasets.

    Uses the database configured in the environment, falling back to an embedded one.
    """
    with (
        Database.from_environment(spark) or Database.embedded(spark)
    ).trial_schema() as database:
        for name in names:
            database.create_table(DATASETS[name])
            database.append(DATASETS[name], read_dataset(spark, data_dir, name))
        yield database


def snapshot_table(database: Database, spec: TableSpec) -> DataFrame:
    """Materialize a database table so it stays readable after its temporary schema is dropped."""
    return materialize(database.read(spec), spec.name)


def extract_workbooks(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived workbooks to a scratch directory and return its path."""
    export_dir = create_scratch_dir(spark, "exports")
    restore_workbooks(read_dataset(spark, data_dir, "workbooks"), export_dir)
    return export_dir


def read_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "raw_transactions")


def read_core_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "clean_transactions")
