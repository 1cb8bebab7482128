from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from tests.support.frames import (
    MONDAY,
    TUESDAY,
    core,
    create_core_table,
    create_df,
    staged,
    parse_utc,
    values,
)
from tillhouse.operators.merge import upsert
from tillhouse.plans import maintenance, refresh
from tillhouse.plans.load import load_lines
from tillhouse.schemas import DAILY_SUMMARY, PRODUCT_METRICS, Field, TableSpec
from tillhouse.sources import tables
from tillhouse.sources.lookup_store import LOOKUP_STORE, write_lookup_store
from tillhouse.sources.tables import Table


def _create_product_metrics_df(spark, *rows):
    columns = ("stock_code", "description", "total_quantity_sold")
    return create_df(
        spark, PRODUCT_METRICS, (dict(zip(columns, row)) for row in rows)
    ).select(*columns)


def _create_daily_summary_df(spark, *days):
    rows = (
        {"sales_date": day and date(2024, 5, day), "order_count": 1} for day in days
    )
    return create_df(spark, DAILY_SUMMARY, rows).drop("last_updated_at")


def test_upsert_overwrites_only_update_columns_including_with_null(spark):
    target_df = _create_product_metrics_df(
        spark, ("a", "old", 1), ("b", None, 1), ("c", "old", 1), ("d", "old", 1)
    )
    source_df = _create_product_metrics_df(
        spark, ("a", "new", 5), ("b", "new", 5), ("c", "new", None), ("e", "new", 5)
    )
    merged_df = upsert(target_df, source_df, "stock_code", ["total_quantity_sold"])
    expected = [
        ("a", "old", 5),
        ("b", None, 5),
        ("c", "old", None),
        ("d", "old", 1),
        ("e", "new", 5),
    ]
    assert values(merged_df) == expected


@pytest.mark.parametrize("days", [(1, 2, 2), (1, None)])
@pytest.mark.parametrize("merge", [refresh.merge_into, refresh.patch_into])
def test_merge_with_null_or_duplicate_keys_leaves_table_unchanged(
    spark, warehouse, merge, days
):
    refresh.upsert_daily_summary(warehouse, _create_daily_summary_df(spark, 1), MONDAY)
    with pytest.raises(SparkRuntimeException, match="null or repeated sales_date"):
        merge(
            warehouse.daily_summary,
            _create_daily_summary_df(spark, *days),
            refresh.DAILY_UPDATE_COLUMNS,
            TUESDAY,
        )
    stored_rows = values(
        warehouse.daily_summary.read(), "sales_date", "last_updated_at"
    )
    assert stored_rows == [(date(2024, 5, 1), MONDAY)]


def test_init_tables_creates_only_missing_tables(spark, warehouse, tmp_path):
    core(spark, {}).write.parquet(warehouse.core.location.path)
    created = warehouse.init_tables()
    files = sorted(tmp_path.rglob("*"))
    assert [name for name, is_new in created.items() if not is_new] == [
        "clean_transactions"
    ]
    assert not any(warehouse.init_tables().values())
    assert sorted(tmp_path.rglob("*")) == files
    for table in warehouse.tables:
        expected_dtypes = [(column.name, column.type) for column in table.spec.fields]
        assert (
            table.read().dtypes
            == spark.read.parquet(table.location.path).dtypes
            == expected_dtypes
        )
        assert table.read().count() == (table is warehouse.core)


def test_attach_reads_data_in_place_and_continues_id_sequence(
    spark, warehouse, tmp_path
):
    history_path = tmp_path / "history.parquet"
    pq.write_table(create_core_table({"transaction_id": 70}), history_path)
    original_bytes = history_path.read_bytes()
    warehouse.core.create()
    warehouse.core.attach(str(history_path))
    load_lines(warehouse, staged(spark, {}), MONDAY)
    assert values(warehouse.core.read(), "transaction_id") == [70, 71]
    assert history_path.read_bytes() == original_bytes
    with pytest.raises(FileExistsError):
        warehouse.core.attach(str(history_path))


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, warehouse):
    table = warehouse.daily_summary
    refresh.upsert_daily_summary(warehouse, _create_daily_summary_df(spark, 1), MONDAY)
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("order_count", col("order_count") + 1))
    assert (
        values(snapshot_df, "order_count"),
        values(table.read(), "order_count"),
    ) == ([1], [2])
    assert len(table.unused_folders()) == 1


@pytest.mark.parametrize("merge", [refresh.merge_into, refresh.patch_into])
def test_upsert_fails_on_concurrent_write(spark, warehouse, merge):
    class ConcurrentlyModifiedTable(Table):
        def read_as_of(self, state):
            refresh.upsert_daily_summary(
                warehouse, _create_daily_summary_df(spark, 1), MONDAY
            )
            return super().read_as_of(state)

    with pytest.raises(FileExistsError):
        merge(
            ConcurrentlyModifiedTable(spark, warehouse.root, DAILY_SUMMARY),
            _create_daily_summary_df(spark, 2),
            ["order_count"],
            TUESDAY,
        )
    assert values(warehouse.daily_summary.read(), "last_updated_at") == [MONDAY]


def test_small_patches_are_compacted_without_rewriting_base_snapshot(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table = warehouse.table(
        TableSpec("numbers", (Field("id", "bigint"), Field("value", "bigint")))
    )
    table.replace(spark.range(20_000).withColumn("value", col("id") * 0))
    base_snapshot = table.manifest().snapshot
    for i in range(1, 7):
        table.patch(
            spark.range(i % 4, i % 4 + 1).withColumn("value", lit(i).cast("bigint"))
        )
        assert (
            table.manifest().snapshot == base_snapshot
            and len(table.manifest().patches) < 3
        )
    assert values(table.read().filter("id < 5")) == [
        (0, 4),
        (1, 5),
        (2, 6),
        (3, 3),
        (4, 0),
    ]
    for _ in range(2):
        table.patch(spark.range(3, 50_000).withColumn("value", -col("id")))
    assert table.manifest().snapshot != base_snapshot and table.read().count() == 50_000
    assert values(table.read().filter("id < 5")) == [
        (0, 4),
        (1, 5),
        (2, 6),
        (3, -3),
        (4, -4),
    ]


def test_folder_count_stays_bounded_after_many_appends(spark, warehouse):
    spec_options = {
        "lineage": (Field("batch_id", "bigint"),),
        "partitions": ("batch_id",),
    }
    log_table = warehouse.table(
        TableSpec("log", (Field("id", "bigint"),), **spec_options)
    )
    for i in range(50):
        log_table.append(spark.range(i, i + 1, numPartitions=1))
    assert values(log_table.read(), "id") == list(range(50))
    assert len(log_table.manifest().folders) <= tables.MAX_FOLDERS + 1
    changes = log_table.changes(3, log_table.manifest())
    assert values(changes.added, "id") == list(range(3, 50)) and changes.removed is None


def test_timestamps_have_parquet_statistics_and_are_clustered_by_day(spark, warehouse):
    lines = (
        {"invoice_date": f"2024-05-{day}", "customer_id": str(40 - day)}
        for day in range(10, 30)
    )
    load_lines(warehouse, staged(spark, *lines), MONDAY)
    write_lookup_store(warehouse)
    for table in (warehouse.core, warehouse.table(LOOKUP_STORE)):
        (file,) = (
            pq.ParquetFile(urlparse(uri).path) for uri in table.read().inputFiles()
        )
        statistics = (
            file.metadata.row_group(0)
            .column(file.schema.names.index("transaction_timestamp"))
            .statistics
        )
        assert (statistics.min, statistics.max) == (
            parse_utc("2024-05-10"),
            parse_utc("2024-05-29"),
        )
    timestamps = file.read()["transaction_timestamp"].to_pylist()
    assert timestamps == sorted(timestamps)


def test_removes_reloaded_lines_and_keeps_duplicates_within_a_run(spark, tmp_path):
    run_times = [MONDAY, TUESDAY, TUESDAY, None, None]
    lines_df = core(
        spark,
        *({"processed_at": run_time, "country": None} for run_time in run_times),
        {},
        {},
    )
    removed_df = maintenance.remove_reloaded_lines(lines_df, str(tmp_path / "first"))
    assert values(removed_df, "transaction_id", "kept_run") == [
        (1, TUESDAY),
        (4, TUESDAY),
        (5, TUESDAY),
    ]
    repaired_df = spark.read.parquet(str(tmp_path / "first" / "repaired"))
    assert values(repaired_df, "transaction_id") == [2, 3, 6, 7]
    assert maintenance.remove_reloaded_lines(
        repaired_df, str(tmp_path / "second")
    ).isEmpty()
