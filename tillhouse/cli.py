"""Run a warehouse job or report. The exit status is 0 only if it succeeded."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.embeddings import SentenceModel
from tillhouse.functions.times import as_utc
from tillhouse.operators.cleaning import normalize_locale_formats
from tillhouse.operators.profiles import KINDS
from tillhouse.plans import database_jobs, refresh, runs
from tillhouse.plans.load import load_valid_batches
from tillhouse.plans.profile_store import OFFLINE_ENCODER
from tillhouse.plans.readmission import readmit_lines
from tillhouse.plans.reports import REPORTS
from tillhouse.plans.retrieval import refresh_knowledge_base, retrieve_context
from tillhouse.schemas import QUESTIONS, STAGING
from tillhouse.sources.database import Database
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.workbooks import Exports, header_audit, workbook_files
from tillhouse.streaming.inbox import FileStreamSource, now
from tillhouse.streaming.ingest import ingest_staged, ingest_workbooks

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        spark = SparkSession.builder.appName("tillhouse").getOrCreate()
        options.command(spark, options)
    except Exception:
        log.exception("The job failed")
        return 1
    return 0


def _cmd_init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the warehouse's tables where they are absent."""
    for name, created in Warehouse(spark, options.warehouse).init_tables().items():
        print(name, "created" if created else "kept")


def _cmd_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check the sheets and headers of workbooks without loading them."""
    _write_or_show(header_audit(workbook_files(spark, options.input)), options.output)


def _cmd_land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Put workbooks into the staging table as text, and print their batch id."""
    print(
        runs.land_raw(
            Warehouse(spark, options.warehouse),
            _exports_from_options(options),
            options.run_time,
        )
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load workbooks into the core table and the quarantine."""
    warehouse = Warehouse(spark, options.warehouse)
    print(
        runs.load_workbooks(
            warehouse, _exports_from_options(options), options.run_time, options.replace
        )
    )


def _cmd_daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load workbooks, refresh the daily and product summaries, and on request the embedded profiles."""
    run = (
        partial(runs.daily_knowledge_run, encoder=options.model)
        if options.embed
        else runs.daily_run
    )
    warehouse = Warehouse(spark, options.warehouse)
    exports = _exports_from_options(options)
    print(
        run(
            warehouse,
            exports,
            options.run_time,
            incremental=options.incremental,
            replacing=options.replace,
        )
    )


def _cmd_daily_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """The daily run for the PostgreSQL database that the POSTGRES_* variables name."""
    database = Database.from_environment(spark)
    if database is None:
        raise LookupError("POSTGRES_HOST is not set")
    print(
        database_jobs.daily_run(
            database, _exports_from_options(options), options.run_time
        )
    )


def _cmd_staged(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load batches of the staging table, then refresh the summaries."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.batch:
        staged_df = warehouse.staging.read().filter(col("batch_id").isin(options.batch))
    else:
        staged_df = runs.pending_lines(warehouse)
    if options.repair:
        staged_df = normalize_locale_formats(staged_df)
    if not options.strict:
        print(
            runs.staged_run(warehouse, staged_df, options.run_time, options.incremental)
        )
        return
    rejected_count = (
        load_valid_batches(warehouse, staged_df, options.run_time)
        .filter(~col("loaded"))
        .count()
    )
    _cmd_refresh(spark, options)
    if rejected_count:
        raise ValueError(
            f"Batches refused for breaking a limit of the core table: {rejected_count}"
        )


def _replace(spark: SparkSession, options: argparse.Namespace) -> None:
    """Correct a loaded batch by a new delivery of staged lines, which may be empty."""
    replacement_df = spark.read.schema(STAGING.schema).parquet(options.delivery)
    print(
        runs.replace_batch(
            Warehouse(spark, options.warehouse),
            options.batch_id,
            replacement_df,
            options.run_time,
        )
    )


def _cmd_readmit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move the quarantined lines that their invoices complete into the core table."""
    readmit_lines(
        Warehouse(spark, options.warehouse), options.run_time, options.incremental
    )


def _cmd_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the daily and product summaries up to date with the core table."""
    refresh.refresh_summaries(
        Warehouse(spark, options.warehouse), options.run_time, options.incremental
    )


def _cmd_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load each file that arrives in a folder exactly once."""
    job = ingest_staged if options.staged else ingest_workbooks
    source = FileStreamSource(options.inbox, options.checkpoint, options.interval)
    job(Warehouse(spark, options.warehouse), source).awaitTermination()


def _cmd_embed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the embedded profiles, and the index that questions are answered from, up to date."""
    refresh_knowledge_base(
        Warehouse(spark, options.warehouse),
        options.run_time,
        options.model,
        options.rebuild,
    )


def _cmd_ask(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch and log the profile texts that are closest to a question."""
    question_row = (
        1,
        options.question,
        options.kind,
        options.country,
        options.from_date,
        options.until_date,
        None,
    )
    questions_df = spark.createDataFrame([question_row], QUESTIONS.schema)
    context_df = retrieve_context(
        Warehouse(spark, options.warehouse), questions_df, now(), options.model
    )
    _write_or_show(
        context_df.orderBy("place").select("place", "score", "context"), options.output
    )


def _cmd_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report or a check on the warehouse."""
    _write_or_show(
        REPORTS[options.name](Warehouse(spark, options.warehouse)), options.output
    )


def _cmd_unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that replaced or failed writes have left behind."""
    for table in Warehouse(spark, options.warehouse).tables:
        for folder in table.unused_folders():
            print(folder)


def _exports_from_options(options: argparse.Namespace) -> Exports:
    return Exports(options.input, options.all_sheets)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _parse_utc_datetime(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


_LOAD_OPTIONS = ["warehouse", "--input", "--all-sheets", "--run-time", "--replace"]
_COMMANDS: dict[str, tuple[Command, list[str]]] = {
    "init": (_cmd_init, ["warehouse"]),
    "audit": (_cmd_audit, ["--input", "--output"]),
    "land": (_cmd_land, ["warehouse", "--input", "--all-sheets", "--run-time"]),
    "load": (_load, _LOAD_OPTIONS),
    "daily": (_cmd_daily, [*_LOAD_OPTIONS, "--incremental", "--embed", "--model"]),
    "daily-database": (_cmd_daily_database, ["--input", "--all-sheets", "--run-time"]),
    "staged": (
        _cmd_staged,
        ["warehouse", "--batch", "--repair", "--strict", "--run-time", "--incremental"],
    ),
    "replace": (_replace, ["warehouse", "batch_id", "delivery", "--run-time"]),
    "readmit": (_cmd_readmit, ["warehouse", "--run-time", "--incremental"]),
    "refresh": (_cmd_refresh, ["warehouse", "--run-time", "--incremental"]),
    "watch": (
        _cmd_watch,
        ["warehouse", "inbox", "--checkpoint", "--interval", "--staged"],
    ),
    "embed": (_cmd_embed, ["warehouse", "--rebuild", "--model", "--run-time"]),
    "ask": (
        _cmd_ask,
        [
            "warehouse",
            "question",
            "--kind",
            "--country",
            "--from",
            "--until",
            "--model",
            "--output",
        ],
    ),
    "report": (_cmd_report, ["warehouse", "name", "--output"]),
    "unused": (_cmd_unused, ["warehouse"]),
}

_OPTIONS: dict[str, dict] = {
    "warehouse": {"help": "the warehouse folder"},
    "inbox": {"help": "the folder that files are delivered to"},
    "batch_id": {"type": int, "help": "the batch to replace"},
    "delivery": {"help": "a Parquet file or folder with the staging table's columns"},
    "question": {"help": "a question in plain language"},
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--input": {
        "nargs": "+",
        "required": True,
        "help": "files or folders; the first that exists is read",
    },
    "--all-sheets": {
        "action": "store_true",
        "help": "read every sheet, not only the first of each file",
    },
    "--output": {
        "help": "a new folder for the whole result as Parquet; by default its start is shown"
    },
    "--run-time": {
        "type": _parse_utc_datetime,
        "required": True,
        "help": "an ISO time; a retry must give the same",
    },
    "--incremental": {
        "action": "store_true",
        "help": "refresh only the days and products that changed",
    },
    "--batch": {
        "type": int,
        "nargs": "+",
        "help": "the batch ids to load; by default the pending ones",
    },
    "--repair": {
        "action": "store_true",
        "help": "also accept day-first dates and prices such as £2,55",
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse a whole batch if one line breaks a limit",
    },
    "--checkpoint": {
        "required": True,
        "help": "the folder in which the job remembers what it has read",
    },
    "--interval": {
        "help": 'keep watching, such as every "5 minutes"; by default stop when done'
    },
    "--staged": {
        "action": "store_true",
        "help": "the files are staged lines in Parquet, not workbooks",
    },
    "--replace": {
        "action": "store_true",
        "help": "let these files replace what this run time loaded before",
    },
    "--embed": {
        "action": "store_true",
        "help": "then renew the profiles that questions are answered from",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "embed all profiles again, as after a change of model",
    },
    "--kind": {"choices": KINDS, "help": "only profiles of this kind"},
    "--country": {"help": "only profiles with lines in this country"},
    "--from": {
        "type": date.fromisoformat,
        "dest": "from_date",
        "help": "only those with lines from this day on",
    },
    "--until": {
        "type": date.fromisoformat,
        "dest": "until_date",
        "help": "only those with lines up to this day",
    },
    "--model": {
        "type": SentenceModel,
        "default": OFFLINE_ENCODER,
        "help": "a 384-value sentence model",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(command=command)
    return parser
