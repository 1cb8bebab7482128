"""Distinguish a batch retry from different data submitted under the same batch id.

A scheduler may retry a run after its exports were archived or corrected. Overwriting the batch
would then silently lose lines, so every batch is stored with a fingerprint of its input.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, xxhash64

from tillhouse.operators.ids import NumberedRows


class ReplayConflictError(ValueError):
    """Raised when a stored batch is replayed with different lines."""


def line_hash(*columns: str) -> Column:
    """Hash ``columns``. Unlike Spark's built-in hash, the result depends on which columns are null."""
    return xxhash64(
        *(expr for column in columns for expr in (col(column), isnull(column)))
    )


def fingerprint(line_hashes: Column) -> Column:
    """Aggregate line hashes into an order-independent fingerprint string that accounts for duplicates."""
    return concat_ws(":", count("*"), F.sum(line_hashes.cast("decimal(28,0)"))).alias(
        "fingerprint"
    )


def with_fingerprints(lines: NumberedRows, batch_stats: Iterable[Row]) -> NumberedRows:
    """Attach each batch's ``fingerprint`` to ``lines``. Batches missing from ``batch_stats`` are treated as empty."""
    fingerprints = {row.batch_id: row.fingerprint for row in batch_stats}
    return replace(
        lines, fingerprints=dict.fromkeys(lines.positions, "0") | fingerprints
    )


def select_pending_batches(
    stored_fingerprints: Mapping[int, str | None],
    lines: NumberedRows,
    replacing: bool = False,
) -> NumberedRows:
    """Return new or changed batches. A changed batch raises ``ReplayConflictError`` unless ``replacing`` is set."""
    pending_ids = [
        batch_id
        for batch_id in lines.positions
        if stored_fingerprints.get(batch_id) != lines.fingerprints[batch_id]
    ]
    if not replacing and (
        conflicting_ids := sorted(stored_fingerprints.keys() & pending_ids)
    ):
        raise ReplayConflictError(
            f"Other lines are stored already as batch {', '.join(map(str, conflicting_ids))}"
        )
    return lines.only(pending_ids)
