import pytest

from tests.support.frames import collect_records, run_sql, staged, values
from tillhouse.operators import ids
from tillhouse.queries import cleaning

_LINES = [
    {"batch_id": batch_id, "ingestion_id": id_}
    for batch_id, ingestion_ids in {
        -4: [5, 2**63 - 1],
        2: [-(2**63), -1, 4, 6, 2**40],
        9: [0, 1],
    }.items()
    for id_ in ingestion_ids
]


def _collect_assigned_ids(df):
    return values(ids.assign_ids(df, "id", after=100), "batch_id", "ingestion_id", "id")


def test_ids_increase_by_batch_and_stay_compact_with_sparse_ingestion_ids(spark):
    assigned_ids = [row[2] for row in _collect_assigned_ids(staged(spark, *_LINES))]
    assert assigned_ids == sorted(set(assigned_ids))
    assert 100 < assigned_ids[0] and assigned_ids[-1] < 200


def test_ids_are_independent_of_row_order_and_later_batches(spark):
    expected = _collect_assigned_ids(staged(spark, *_LINES))
    assert (
        _collect_assigned_ids(staged(spark, *reversed(_LINES)).repartition(5))
        == expected
    )
    assert _collect_assigned_ids(staged(spark, *_LINES[:-2])) == expected[:-2]


def test_positions_are_unchanged_when_blocks_exceed_broadcast_limit(spark):
    df = staged(spark, *_LINES)
    with_broadcast = ids.number_rows(df)
    without_broadcast = ids.number_rows(df, max_broadcast=2)
    assert without_broadcast.positions == with_broadcast.positions
    assert values(without_broadcast.rows, "ingestion_id", "position") == values(
        with_broadcast.rows, "ingestion_id", "position"
    )


def test_id_allocation_raises_on_overflow():
    with pytest.raises(OverflowError):
        ids.allocate_id_ranges({1: 2}, after=2**63 - 2)


def test_staged_rows_get_unique_ids_above_existing_max(spark, small_dir):
    sql = "SELECT max(transaction_id) AS id, (SELECT count(*) FROM raw_transactions) AS staged"
    (stats,) = collect_records(run_sql(small_dir, f"{sql} FROM clean_transactions"))
    assigned_ids = values(cleaning.assign_ids(spark, small_dir), "transaction_id")
    assert len(set(assigned_ids)) == len(assigned_ids) == stats["staged"]
    assert assigned_ids[0] > stats["id"]
