import time
import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.exports import write_files, build_export
from tests.support.frames import (
    create_arrow_table,
    row_multiset,
    create_core_table,
    create_df,
    run_sql,
    create_staging_table,
    values,
)
from tillhouse.operators.cleaning import route_counts, route_lines
from tillhouse.queries import streams
from tillhouse.queries.summaries import product_metrics_sql
from tillhouse.schemas import DAILY_SUMMARY, PRODUCT_METRICS, RAW_EVENTS
from tillhouse.sources import tables
from tillhouse.streaming import duplicates, ingest, summaries
from tillhouse.streaming.inbox import FileStreamSource


@pytest.fixture
def inbox(tmp_path):
    return FileStreamSource(
        write_files(tmp_path / "inbox", {}), str(tmp_path / "checkpoint")
    )


def _write_to_inbox(inbox, table):
    pq.write_table(table, f"{inbox.folder}/{uuid.uuid4().hex}.parquet")


def _run_with_failure_after_write(job, warehouse, inbox, table, method_name):
    """Run a job, injecting a failure after the table write but before Spark commits the micro-batch."""
    original_write = getattr(table, method_name)

    def write_then_fail(*args):
        original_write(*args)
        raise ConnectionError("outage")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(table, method_name, write_then_fail)
        job(warehouse, inbox).awaitTermination()


def test_staged_files_are_loaded_exactly_once_across_failures_and_restarts(
    warehouse, inbox
):
    _write_to_inbox(inbox, create_staging_table({}, {}, {"customer_id": None}))
    _run_with_failure_after_write(
        ingest.ingest_staged, warehouse, inbox, warehouse.core, "write_numbered"
    )
    _write_to_inbox(inbox, create_staging_table({}, first_id=4))
    ingest.ingest_staged(warehouse, inbox).awaitTermination()
    assert values(warehouse.core.read_stored(), "ingestion_id") == [1, 2, 4]
    assert values(warehouse.quarantine.read_stored(), "ingestion_id") == [3]
    previous_manifest = warehouse.core.manifest()
    ingest.ingest_staged(warehouse, inbox).awaitTermination()
    assert warehouse.core.manifest() == previous_manifest


def test_second_stream_does_not_overwrite_first_stream_batches(warehouse, tmp_path):
    for name in ("east", "west"):
        inbox = FileStreamSource(
            write_files(tmp_path / name, {}), str(tmp_path / f"{name}-checkpoint")
        )
        _write_to_inbox(inbox, create_staging_table({"country": name}))
        ingest.ingest_staged(warehouse, inbox).awaitTermination()
    assert values(warehouse.core.read(), "transaction_id", "country") == [
        (1, "east"),
        (2, "west"),
    ]


def test_workbook_ingestion_skips_corrupt_files_and_updates_summaries(warehouse, inbox):
    # The first file is intentionally corrupt.
    file_batches = [
        {"a.xlsx": b"no workbook"},
        {"b.xlsx": build_export({}, {"price": ""}), "c.xlsx": build_export()},
    ]
    for files in [*file_batches, {"_d.xlsx": build_export({}), "zero.xlsx": b""}, {}]:
        write_files(Path(inbox.folder), files)
        ingest.ingest_workbooks(warehouse, inbox).awaitTermination()
    assert values(warehouse.table(ingest.LOADED_FILES).read()) == [
        ("_d.xlsx", True, 1, 1, 0, 5),
        ("a.xlsx", False, 0, 0, 0, 0),
        ("b.xlsx", True, 2, 1, 1, 5),
        ("c.xlsx", True, 0, 0, 0, 0),
        ("zero.xlsx", False, 0, 0, 0, 0),
    ]
    for table in (warehouse.daily_summary, warehouse.product_metrics):
        assert values(table.read(), "total_revenue") == [10]


def test_running_stream_discovers_hidden_file(warehouse, inbox):
    query = ingest.ingest_workbooks(warehouse, replace(inbox, interval="1 second"))
    try:
        write_files(Path(inbox.folder).parent, {"_b.xlsx": build_export({})})
        Path(inbox.folder).with_name("_b.xlsx").rename(f"{inbox.folder}/_b.xlsx")
        deadline = time.monotonic() + 120
        while not warehouse.core.exists() and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.core.read().count() == 1


def test_micro_batch_compaction_preserves_summaries(warehouse, inbox, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 2)
    write_files(
        Path(inbox.folder),
        {
            f"{day}.xlsx": build_export({"invoice_date": f"2024-05-0{day}"})
            for day in range(1, 6)
        },
    )
    ingest.ingest_workbooks(warehouse, replace(inbox, max_files=1)).awaitTermination()
    assert len(warehouse.core.manifest().batches) <= 3
    assert values(warehouse.core.read(), "transaction_id") == [1, 2, 3, 4, 5]
    assert values(warehouse.product_metrics.read(), "transaction_count") == [5]
    assert len(set(values(warehouse.daily_summary.read(), "last_updated_at"))) == 5


@pytest.mark.parametrize(
    "job, stored, rows",
    [
        (
            summaries.keep_product_metrics,
            PRODUCT_METRICS,
            lambda key: create_core_table({"stock_code": str(key)}),
        ),
        (
            summaries.keep_top_spenders,
            summaries.DAILY_SPEND,
            lambda key: create_core_table({"customer_id": str(key)}),
        ),
        (
            duplicates.watch_duplicate_events,
            duplicates.DUPLICATE_EVENTS,
            lambda key: create_arrow_table(RAW_EVENTS, [{"event_id": key}] * 2),
        ),
    ],
    ids=["products", "spenders", "duplicates"],
)
def test_single_key_micro_batch_upserts_one_row(
    spark, warehouse, inbox, job, stored, rows
):
    table = warehouse.table(stored)
    _write_to_inbox(inbox, pa.concat_tables(map(rows, range(50))))
    job(warehouse, inbox).awaitTermination()
    initial_files = set(table.read().inputFiles())
    _write_to_inbox(inbox, rows(7))
    job(warehouse, inbox).awaitTermination()
    assert table.read().count() == 50 and initial_files < set(table.read().inputFiles())
    assert (
        spark.read.parquet(*set(table.read().inputFiles()) - initial_files).count() == 1
    )


def test_daily_summary_is_idempotent_on_micro_batch_replay(spark, warehouse, inbox):
    day = date(2024, 5, 20)
    table = warehouse.daily_summary
    job = summaries.keep_daily_summary
    table.replace(
        create_df(spark, DAILY_SUMMARY, [{"sales_date": day, "order_count": 99}])
    )
    _write_to_inbox(inbox, create_staging_table({}, {}))
    job(warehouse, inbox).awaitTermination()
    _write_to_inbox(
        inbox, create_staging_table({}, {"invoice": "C1", "quantity": "-2"})
    )
    _run_with_failure_after_write(job, warehouse, inbox, table, "replace")
    _write_to_inbox(
        inbox,
        create_staging_table({"invoice": "C1", "quantity": "-2", "customer_id": "9"}),
    )
    job(warehouse, inbox).awaitTermination()
    assert values(table.read().drop("last_updated_at")) == [(day, 5, 2, 2, 2)]


def test_product_retains_description_from_first_micro_batch(warehouse, inbox):
    for descriptions in (["a", "b"], ["z"]):
        _write_to_inbox(
            inbox, create_core_table(*({"description": name} for name in descriptions))
        )
        summaries.keep_product_metrics(warehouse, inbox).awaitTermination()
    assert values(
        warehouse.product_metrics.read(), "description", "transaction_count"
    ) == [("b", 3)]


def test_cancellation_changes_top_spender(warehouse, inbox):
    top_spenders = []
    for lines in ([{"total_amount": 9}, {"customer_id": "7"}], [{"total_amount": -6}]):
        _write_to_inbox(inbox, create_core_table(*lines))
        summaries.keep_top_spenders(warehouse, inbox).awaitTermination()
        top_spenders += values(
            warehouse.table(summaries.TOP_SPENDERS).read(), "customer_id", "net_spend"
        )
    assert top_spenders == [("412", 9), ("7", 5)]


def test_streaming_product_metrics_match_batch_results(spark, awkward_dir):
    expected = run_sql(
        awkward_dir, product_metrics_sql("FROM clean_transactions")
    ).drop_columns("description")
    assert row_multiset(
        streams.stream_product_metrics(spark, awkward_dir).drop("description")
    ) == row_multiset(expected)
