"""The warehouse: a directory containing the staging, core, quarantine and summary tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse import schemas
from tillhouse.sources.tables import Table


class Warehouse:
    """The tables under ``root``. Reading a table that doesn't exist yet returns an empty DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self.staging = self.table(schemas.STAGING)
        self.core = self.table(schemas.CORE)
        self.quarantine = self.table(schemas.QUARANTINE)
        self.daily_summary = self.table(schemas.DAILY_SUMMARY)
        self.product_metrics = self.table(schemas.PRODUCT_METRICS)

    @property
    def tables(self) -> list[Table]:
        return [
            self.staging,
            self.core,
            self.quarantine,
            self.daily_summary,
            self.product_metrics,
        ]

    def table(self, spec: schemas.TableSpec) -> Table:
        """Return the table for ``spec`` in this warehouse, such as a job-specific table."""
        return Table(self.spark, self.root, spec)

    def init_tables(self) -> dict[str, bool]:
        """Create the five standard tables if they don't exist. Return whether each was created."""
        return {table.spec.name: table.create() for table in self.tables}
