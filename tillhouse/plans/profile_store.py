"""Profile tables with embeddings, supporting full rebuilds and incremental refreshes."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.embeddings import TextEncoder, embed, hashed_words
from tillhouse.functions.times import instant
from tillhouse.operators import profiles
from tillhouse.operators.constraints import apply_defaults
from tillhouse.operators.joins import join_lookup, union_with_label
from tillhouse.plans.refresh import (
    collect_distinct_days,
    filter_lines_by_days,
    patch_into,
)
from tillhouse.runtime import materialize, run_concurrently, get_shuffle_partition_count
from tillhouse.schemas import MONEY, RUN_TIME, Field, TableSpec
from tillhouse.sources.tables import Manifest
from tillhouse.sources.warehouse import Warehouse

# Default encoder for profiles and queries when the caller provides no sentence embedding model.
OFFLINE_ENCODER: TextEncoder = partial(hashed_words, ignored=profiles.TEMPLATE_WORDS)

_PROFILE_FIELDS = (
    Field("entity_key", "string", required=True),
    Field("line_count", "bigint"),
    Field("net_amount", MONEY),
    Field("summary", "string"),
    Field("embedding", "array<float>"),
    Field("created_at", "timestamp", default=RUN_TIME),
    Field("refreshed_at", "timestamp", default=RUN_TIME),
)
_REFRESHED_COLUMNS = (
    "line_count",
    "net_amount",
    "summary",
    "embedding",
    "refreshed_at",
)

PROFILE_TABLES = {
    profiles.CUSTOMER: TableSpec("customer_profiles", _PROFILE_FIELDS),
    profiles.PRODUCT: TableSpec("product_profiles", _PROFILE_FIELDS),
    profiles.DAY: TableSpec("daily_performance_narratives", _PROFILE_FIELDS),
}


class ProfileStore:
    """A warehouse's customer, product and day profiles with their text summaries and embeddings."""

    def __init__(self, warehouse: Warehouse, encoder: TextEncoder = OFFLINE_ENCODER):
        self.core = warehouse.core
        self.encoder = encoder
        self.tables = {
            kind: warehouse.table(spec) for kind, spec in PROFILE_TABLES.items()
        }

    def read(self) -> DataFrame:
        """Return the union of all three profile tables, with a ``kind`` column."""
        return union_with_label(
            {kind: table.read() for kind, table in self.tables.items()}, "kind"
        )

    def rebuild(self, lines: DataFrame, run_time: datetime) -> None:
        """Overwrite the store with profiles computed from ``lines``."""
        self._for_each_kind(lambda kind: self._rebuild(kind, lines, run_time))

    def refresh(self, lines: DataFrame, since: datetime, run_time: datetime) -> None:
        """Recompute, embed and upsert only the profiles with a line processed at or after ``since``."""
        new_lines = lines.filter(col("processed_at") >= instant(since))
        changed_keys = materialize(
            profiles.with_entities(new_lines)
            .select(*profiles.ENTITY_KEY_COLUMNS)
            .distinct(),
            "touched",
        )
        self._for_each_kind(
            lambda kind: self._renew(kind, lines, changed_keys, run_time)
        )

    def catch_up(self, run_time: datetime, rebuild: bool = False) -> Manifest:
        """Sync the store with the core table and return the core manifest that it now reflects.

        Only profiles with lines in newly written batches are refreshed. A table is fully rebuilt if
        lines were deleted, if it has never been synced with the core table, or if ``rebuild`` is set.
        """
        core_manifest = self.core.manifest()
        lines = self.core.read_as_of(core_manifest)

        def sync_table(kind: str) -> None:
            synced_version = None if rebuild else self.tables[kind].manifest().based_on
            changes = self.core.changes(synced_version, core_manifest)
            if changes is None or changes.removed is not None:
                self._rebuild(kind, lines, run_time, core_manifest.version)
            elif synced_version != core_manifest.version:
                changed_keys = (
                    profiles.with_entities(changes.added, [kind])
                    .select(*profiles.ENTITY_KEY_COLUMNS)
                    .distinct()
                )
                self._renew(
                    kind,
                    lines,
                    materialize(changed_keys, "touched"),
                    run_time,
                    core_manifest.version,
                )

        self._for_each_kind(sync_table)
        return core_manifest

    def _for_each_kind(self, step: Callable[[str], None]) -> None:
        run_concurrently(
            self.core.spark, *(partial(step, kind) for kind in self.tables)
        )

    def _rebuild(
        self,
        kind: str,
        lines: DataFrame,
        run_time: datetime,
        based_on: int | None = None,
    ) -> None:
        table = self.tables[kind]
        table.replace(
            apply_defaults(self._embedded(lines, kind), table.spec, run_time), based_on
        )

    def _renew(
        self,
        kind: str,
        lines: DataFrame,
        changed_keys: DataFrame,
        run_time: datetime,
        based_on: int | None = None,
    ) -> None:
        keys = changed_keys.filter(col("kind") == kind).select("entity_key")
        if kind == profiles.DAY:
            affected_lines = filter_lines_by_days(
                lines,
                collect_distinct_days(
                    keys.selectExpr("date(entity_key) AS sales_date")
                ),
            )
        else:
            affected_lines = join_lookup(
                lines.select("*", profiles.entity_key(kind)),
                keys,
                ["entity_key"],
                "left_semi",
            )
        patch_into(
            self.tables[kind],
            self._embedded(affected_lines, kind),
            _REFRESHED_COLUMNS,
            run_time,
            based_on,
        )

    def _embedded(self, lines: DataFrame, kind: str) -> DataFrame:
        return with_embeddings(
            profiles.entity_profiles(lines, kind), "summary", self.encoder
        )


def with_embeddings(
    profiles_df: DataFrame, text_column: str, encoder: TextEncoder, pack: bool = False
) -> DataFrame:
    """Add an ``embedding`` of ``text_column``. Repartition first, since texts are small but expensive to encode."""
    repartitioned_df = profiles_df.repartition(
        get_shuffle_partition_count(profiles_df.sparkSession), text_column
    )
    return repartitioned_df.withColumn("embedding", embed(text_column, encoder, pack))
