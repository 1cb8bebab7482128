from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from tests.support.frames import (
    MONDAY,
    TUESDAY,
    row_multiset,
    staged,
    parse_utc,
    values,
)
from tillhouse.plans.load import PendingLoad, load_lines, load_valid_batches
from tillhouse.queries import trial
from tillhouse.rules import TEXT_FIELDS
from tillhouse.schemas import PRODUCT_METRICS

ORPHAN = {"customer_id": None}
JUNE = {"invoice_date": "2024-06-01"}


def _snapshot_warehouse(warehouse):
    return {table.spec.name: row_multiset(table.read()) for table in warehouse.tables}


def test_batch_overwrite_leaves_other_batches_unchanged(spark, warehouse):
    load_lines(
        warehouse, staged(spark, {}, ORPHAN, {"batch_id": 2}, {"batch_id": 3}), MONDAY
    )
    load_lines(
        warehouse,
        staged(spark, JUNE, {"batch_id": 2}, {"batch_id": 2}),
        TUESDAY,
        replacing=True,
    )
    stored_rows = values(
        warehouse.core.read_stored(), "transaction_id", "batch_id", "processed_at"
    )
    assert stored_rows == [
        (1, 1, TUESDAY),
        (4, 3, MONDAY),
        (5, 2, TUESDAY),
        (6, 2, TUESDAY),
    ]
    assert warehouse.quarantine.read().isEmpty()


def test_strict_load_rejects_invalid_batch_and_logs_violating_columns(
    spark, warehouse, caplog
):
    lines_df = staged(
        spark,
        {},
        {"price": "x"},
        {"batch_id": 2},
        {"batch_id": 2, "price": "x", **ORPHAN},
    )
    assert values(load_valid_batches(warehouse, lines_df, MONDAY)) == [
        (1, 2, 1, 2, False),
        (2, 2, 0, None, True),
    ]
    assert "Refused batch 1. Constraint violation: unit_price" in caplog.text
    for table in (warehouse.core, warehouse.quarantine):
        assert values(table.read_stored(), "batch_id") == [2]


@pytest.mark.parametrize("gap", [0, 1_000_000], ids=["dense", "sparse"])
def test_large_single_partition_load_is_split_into_bounded_partitions(
    spark, monkeypatch, gap
):
    for name, threshold in {
        "SMALL_LOAD_LINES_PER_CORE": 1,
        "MIN_TASK_LINES": 10,
        "MAX_TASK_LINES": 100,
    }.items():
        monkeypatch.setattr(f"tillhouse.plans.load.{name}", threshold, raising=False)
    ids = [*range(1_999), 1_999 + gap]
    with PendingLoad.of(
        staged(spark, *({"ingestion_id": id_} for id_ in ids)).coalesce(1), MONDAY
    ) as load:
        assert values(load.routed.rows, "ingestion_id") == ids
        assert (
            max(values(load.routed.rows.groupBy(spark_partition_id()).count(), "count"))
            <= 110
        )
