import pyarrow.parquet as pq
import pytest

from tests.support.exports import write_files, build_export
from tests.support.frames import MONDAY, create_staging_table, values
from tillhouse.cli import main
from tillhouse.plans.profile_store import ProfileStore
from tillhouse.plans.reports import REPORTS

MONDAY_RUN_TIME_ARG = "--run-time=2025-03-03"


@pytest.fixture
def exports(tmp_path):
    return write_files(
        tmp_path / "exports", {"a.xlsx": build_export({}, {}, {"quantity": "2.5"})}
    )


def test_end_to_end_from_exports_to_reports_and_search(
    spark, warehouse, exports, tmp_path, capsys
):
    root = warehouse.root
    output_path = str(tmp_path / "report")
    assert main(["init", root]) == 0
    assert (
        main(
            [
                "daily",
                root,
                "--input",
                f"{exports}/absent",
                exports,
                MONDAY_RUN_TIME_ARG,
            ]
        )
        == 0
    )
    assert "3 lines: 2 valid, 1 invalid" in capsys.readouterr().out
    assert values(
        warehouse.daily_summary.read(), "total_revenue", "last_updated_at"
    ) == [(10, MONDAY)]
    assert main(["report", root, "top_customers", "--output", output_path]) == 0
    assert values(spark.read.parquet(output_path)) == [(1, "412", 10, 1)]
    assert main(["embed", root, MONDAY_RUN_TIME_ARG]) == 0
    assert values(ProfileStore(warehouse).read(), "entity_key") == [
        "2024-05-20",
        "412",
        "A1",
    ]
    assert main(["ask", root, "Who keeps ordering the mug?"]) == 0
    assert "Customer 412" in capsys.readouterr().out

    new_exports = write_files(
        tmp_path / "later",
        {"b.xlsx": build_export({"customer_id": "77", "country": "Norvask"})},
    )
    assert (
        main(
            ["daily", root, "--input", new_exports, "--run-time=2025-03-04", "--embed"]
        )
        == 0
    )
    assert (
        main(
            [
                "ask",
                root,
                "Who keeps ordering the mug?",
                "--country",
                "Norvask",
                "--from",
                "2024-05-20",
            ]
        )
        == 0
    )
    answer = capsys.readouterr().out
    assert "Customer 77" in answer and "Customer 412" not in answer


def test_replace_and_readmit_commands(warehouse, tmp_path):
    pq.write_table(create_staging_table({}, {"customer_id": ""}), tmp_path / "delivery")
    assert (
        main(
            [
                "replace",
                warehouse.root,
                "1",
                str(tmp_path / "delivery"),
                MONDAY_RUN_TIME_ARG,
            ]
        )
        == 0
    )
    assert main(["readmit", warehouse.root, MONDAY_RUN_TIME_ARG]) == 0
    assert values(warehouse.daily_summary.read(), "total_revenue") == [10]


def test_audit_watch_and_refresh_commands(warehouse, exports, tmp_path, capsys):
    assert main(["audit", "--input", exports]) == 0
    assert "a.xlsx" in capsys.readouterr().out
    assert (
        main(
            [
                "watch",
                warehouse.root,
                exports,
                "--checkpoint",
                str(tmp_path / "checkpoint"),
            ]
        )
        == 0
    )
    assert main(["refresh", warehouse.root, MONDAY_RUN_TIME_ARG]) == 0
    assert values(
        warehouse.daily_summary.read(), "total_revenue", "last_updated_at"
    ) == [(10, MONDAY)]
    assert main(["unused", warehouse.root]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_failed_load_returns_nonzero_exit_code(warehouse, tmp_path, caplog):
    assert (
        main(
            [
                "load",
                warehouse.root,
                "--input",
                str(tmp_path / "absent"),
                MONDAY_RUN_TIME_ARG,
            ]
        )
        == 1
    )
    assert "None of the input locations exists" in caplog.text


def test_rejected_batch_returns_nonzero_exit_code(warehouse, exports):
    assert main(["land", warehouse.root, "--input", exports, MONDAY_RUN_TIME_ARG]) == 0
    assert main(["staged", warehouse.root, "--strict", MONDAY_RUN_TIME_ARG]) == 1
    assert warehouse.core.read().count() == 0
    assert main(["staged", warehouse.root, "--batch", "1", MONDAY_RUN_TIME_ARG]) == 0
    assert warehouse.core.read().count() == 2


def test_daily_database_command_requires_postgres_host(
    spark, exports, monkeypatch, caplog
):
    monkeypatch.delenv("POSTGRES_HOST", raising=False)
    assert main(["daily-database", "--input", exports, MONDAY_RUN_TIME_ARG]) == 1
    assert "POSTGRES_HOST is not set" in caplog.text


@pytest.mark.parametrize("name", REPORTS)
def test_reports_on_an_empty_warehouse_are_empty(warehouse, name):
    assert values(REPORTS[name](warehouse)) == []
