"""Streaming detection of duplicate events."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.quality import find_duplicates
from tillhouse.schemas import RAW_EVENTS, Field, TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.inbox import FileStreamSource

DUPLICATE_EVENTS = TableSpec(
    "duplicate_events",
    (
        Field("event_id", "bigint", required=True),
        Field("occurrences", "bigint"),
        Field("conflicting", "boolean"),
    ),
)


def watch_duplicate_events(
    warehouse: Warehouse, inbox: FileStreamSource
) -> StreamingQuery:
    """Upsert every duplicated event id into ``duplicate_events``, however late the duplicate arrives.

    The state for each id is its count and its minimum and maximum payload, which differ exactly when
    its rows conflict. State size is therefore independent of the number of duplicates.
    """
    events_df = inbox.read(warehouse.spark, RAW_EVENTS.schema).filter(
        isnotnull("event_id")
    )
    payload = struct(*RAW_EVENTS.columns[1:])
    conflicting = (F.min(payload) != F.max(payload)).alias("conflicting")
    table = warehouse.table(DUPLICATE_EVENTS)
    duplicates_df = find_duplicates(events_df, ["event_id"], conflicting)
    return inbox.start(
        duplicates_df, lambda updates_df, _: table.patch(updates_df), "update"
    )
