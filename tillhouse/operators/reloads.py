"""Detect duplicate lines caused by resent data or by reruns of an append-only loader."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, unix_micros

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.quality import prefilter_groups
from tillhouse.rules import TEXT_FIELDS
from tillhouse.runtime import materialize
from tillhouse.schemas import LINE_COLUMNS

# Lines with a null `processed_at` are treated as a single run that sorts last.
_UNKNOWN_RUN = 2**63 - 1


def reloaded_lines(lines: DataFrame) -> DataFrame:
    """Return the redundant copies of lines appended by multiple runs, each with its ``kept_run``.

    A run is identified by ``processed_at``. Identical lines within a run are legitimate repeats, so
    the run with the most copies retains all of them; ties go to the earliest run.
    """
    run_key = coalesce(unix_micros("processed_at"), lit(_UNKNOWN_RUN))
    candidates = materialize(
        prefilter_groups(lines, LINE_COLUMNS, F.min(run_key) < F.max(run_key)),
        "suspects",
    )
    precedence = struct(-col("count"), run_key, "processed_at")
    retained_runs = (
        candidates.groupBy(*LINE_COLUMNS, "processed_at")
        .count()
        .groupBy(*LINE_COLUMNS)
        .agg(
            count("*").alias("runs"),
            F.min(precedence)["processed_at"].alias("kept_run"),
        )
        .filter(col("runs") > 1)
        .drop("runs")
    )
    duplicates = join_lookup(candidates, retained_runs, LINE_COLUMNS)
    return duplicates.filter(~col("processed_at").eqNullSafe(col("kept_run")))


def drop_resent_lines(staged: DataFrame, batch_id: int) -> DataFrame:
    """Return a batch's staged lines, deduplicated against earlier batches on all eight text fields."""
    previous_lines = (
        staged.filter(col("batch_id") < batch_id).select(*TEXT_FIELDS).distinct()
    )
    return join_lookup(
        staged.filter(col("batch_id") == batch_id),
        previous_lines,
        TEXT_FIELDS,
        "left_anti",
    )
