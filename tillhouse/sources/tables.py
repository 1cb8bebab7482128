"""Parquet tables with atomic writes.

Spark's overwrite mode deletes before it writes, so a failed job would leave a partial table. Here
each write goes to a new directory and is committed by a small versioned manifest, written last, that
lists the directories in the table::

    clean_transactions/
        _manifests/0000000002.json
        write=w5f1c.../batch_id=7/sales_month=2024-05-01/part-....parquet

Files are never deleted, so readers and retries always see complete data. A table supports one writer
at a time: if two writes overlap, the second to commit fails.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Container, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.ids import NumberedRows, allocate_id_ranges, get_max_id
from tillhouse.operators.joins import union_with_label
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.runtime import session_settings
from tillhouse.schemas import TableSpec
from tillhouse.sources.files import Location

# Compaction threshold: above this many patches, or batches of one stream, the latest are compacted.
MAX_FOLDERS = 8

_WRITE_PREFIX = "write=w"
_LOOSE_FILES = "*.parquet"
# Predicate pushdown on timestamps only works if they are stored as INT64.
_PLAIN_TIMES = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@dataclass(frozen=True)
class StoredBatch:
    """Batch metadata: directory (None if the batch is empty), id range and input fingerprint."""

    folder: str | None = None
    first_id: int = 0
    id_count: int = 0
    fingerprint: str | None = None


@dataclass(frozen=True)
class Manifest:
    """One version of a table: attached external data, a full snapshot, batches, and later patches.

    ``based_on`` is the source table version or micro-batch id that the rows were derived from, if known.
    ``rearranged`` marks a compaction-only version, which has the same rows as the previous one.
    """

    version: int = 0
    attached: str | None = None
    snapshot: str | None = None
    based_on: int | None = None
    batches: dict[int, StoredBatch] = field(default_factory=dict)
    last_id: int | None = None
    patches: list[str] = field(default_factory=list)
    rearranged: bool = False

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        values = json.loads(text)
        batches = {
            int(key): StoredBatch(**batch)
            for key, batch in values.pop("batches").items()
        }
        return cls(**values, batches=batches)

    @property
    def folders(self) -> set[str]:
        return {self.snapshot, *(batch.folder for batch in self.batches.values())} - {
            None
        }


class TableChanges(NamedTuple):
    """The rows added between two versions of a table, and the rows removed, if any."""

    added: DataFrame
    removed: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        return self.added if self.removed is None else self.added.union(self.removed)


class Table:
    """A table in a warehouse directory, written either by overwrite and upsert or batch by batch."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.location = Location(spark, root) / spec.name
        self._manifests = self.location / "_manifests"

    def manifest(self) -> Manifest:
        """Return the current manifest. Parquet files in the table's root directory count as attached."""
        if latest_file := self._latest_manifest_file():
            return Manifest.from_json(latest_file.read_text())
        if self.location.last_match(_LOOSE_FILES):
            return Manifest(attached=_LOOSE_FILES)
        return Manifest()

    def fingerprints(self) -> dict[int, str | None]:
        """Return each batch's input fingerprint, keyed by batch id."""
        return {
            batch_id: batch.fingerprint
            for batch_id, batch in self.manifest().batches.items()
        }

    def exists(self) -> bool:
        return self.manifest() != Manifest()

    def create(self) -> bool:
        """Create the table as an empty Parquet file if it doesn't exist. Return whether it was created."""
        if self.exists():
            return False
        self._no_rows().select(*self.spec.columns).write.parquet(
            self.location.path, mode="append"
        )
        return True

    def attach(self, path: str) -> None:
        """Initialise the table from existing Parquet data, which is read in place and never modified."""
        if self.manifest().version or (self.exists() and not self.read().isEmpty()):
            raise FileExistsError(f"Table {self.location.path} is in use already")
        self._publish(Manifest(attached=Location(self.spark, path).absolute_path))

    def read(self) -> DataFrame:
        """Read all rows, without the lineage columns."""
        return self.read_stored().drop(*(column.name for column in self.spec.lineage))

    def read_stored(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read the table with its lineage columns, optionally limited to ``batch_ids``."""
        manifest = self.manifest()
        if batch_ids is not None:
            manifest = Manifest(
                batches={batch_id: manifest.batches[batch_id] for batch_id in batch_ids}
            )
        return self.read_as_of(manifest)

    def read_as_of(self, manifest: Manifest) -> DataFrame:
        """Read all stored columns as of ``manifest``, ignoring later writes."""
        if manifest.patches:
            patches_df = union_with_label(
                {
                    age: self._read_folders([folder])
                    for age, folder in enumerate(manifest.patches[::-1])
                },
                "_age",
            )
            latest_df = top_n_per_group(patches_df, self.spec.keys, ["_age"], 1).select(
                *self.spec.stored_columns
            )
            base_df = self.read_as_of(replace(manifest, patches=[]))
            return base_df.join(patches_df, self.spec.keys, "left_anti").union(
                latest_df
            )
        if not manifest.attached:
            return self._read_folders(manifest.folders)
        in_table_root = manifest.attached == _LOOSE_FILES
        attached_df = self._scan(
            [
                (
                    (self.location / _LOOSE_FILES).path
                    if in_table_root
                    else manifest.attached
                )
            ]
        )
        return (
            attached_df.union(self._read_folders(manifest.folders))
            if manifest.folders
            else attached_df
        )

    def changes(
        self, since_version: int | None, manifest: Manifest
    ) -> TableChanges | None:
        """Return the rows added and removed between ``since_version`` and ``manifest``, or None if unknown."""
        if (
            since_version is None
            or since_version > manifest.version
            or not self._manifest_file(since_version).exists()
        ):
            return None
        added, removed = set(), set()
        for previous, current in pairwise(
            map(self._manifest_at, range(since_version, manifest.version + 1))
        ):
            if (previous.attached, previous.patches) != (
                current.attached,
                current.patches,
            ):
                return None
            if not current.rearranged:
                added |= current.folders - previous.folders
                removed |= previous.folders - current.folders
        if not all(
            (self.location / folder).exists()
            for folder in (added ^ removed) - manifest.folders
        ):
            return None
        return TableChanges(
            self._read_folders(added - removed),
            self._read_folders(removed - added) if removed - added else None,
        )

    def unused_folders(self) -> list[str]:
        """List the directories orphaned by superseded or failed writes, for a retention job to delete."""
        manifest = self.manifest()
        referenced = {
            folder.partition("/")[0]
            for folder in (*manifest.folders, *manifest.patches)
        }
        written = {
            name for name in self.location.names() if name.startswith(_WRITE_PREFIX)
        }
        return [f"{self.location.path}/{name}" for name in sorted(written - referenced)]

    def replace(
        self,
        rows: DataFrame,
        based_on: int | None = None,
        manifest: Manifest | None = None,
        **parquet_options: str,
    ) -> None:
        """Overwrite the table with ``rows``. If they derive from it, pass the ``manifest`` that was read."""
        version = (manifest or self.manifest()).version
        self._publish(
            Manifest(
                version,
                snapshot=self._write(rows, **parquet_options),
                based_on=based_on,
            )
        )

    def patch(
        self,
        rows: DataFrame,
        based_on: int | None = None,
        manifest: Manifest | None = None,
    ) -> None:
        """Upsert ``rows`` by key without rewriting the other rows (merge-on-read)."""
        manifest = manifest or self.manifest()
        if manifest.attached or manifest.folders:
            manifest = self._with_few_patches(
                replace(manifest, patches=[*manifest.patches, self._write(rows)])
            )
        else:
            manifest = replace(manifest, snapshot=self._write(rows))
        self._publish(replace(manifest, based_on=based_on))

    def write_numbered(self, numbered_rows: NumberedRows) -> None:
        """Assign surrogate keys to the rows and overwrite their batches, leaving other batches unchanged.

        New batches get keys above all earlier ones. An overwritten batch reuses its key range if
        that is large enough, and becomes empty if it no longer has rows.
        """
        current = self.manifest()
        batch_sizes = numbered_rows.sizes
        id_ranges = {
            batch_id: range(batch.first_id, batch.first_id + batch.id_count)
            for batch_id, batch in current.batches.items()
            if batch_id in batch_sizes and batch_sizes[batch_id] <= batch.id_count
        }
        last_id = self._last_id(current)
        sizes_to_allocate = {
            batch_id: size
            for batch_id, size in batch_sizes.items()
            if batch_id not in id_ranges
        }
        id_ranges |= allocate_id_ranges(sizes_to_allocate, last_id)
        batches = {
            batch_id: StoredBatch(
                None,
                id_range.start,
                len(id_range),
                numbered_rows.fingerprints.get(batch_id),
            )
            for batch_id, id_range in id_ranges.items()
        }
        manifest = replace(current, last_id=last_id + sum(sizes_to_allocate.values()))
        self._publish(
            self._with_batches(
                manifest, numbered_rows.with_ids(self.spec.key, id_ranges), batches
            )
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write or overwrite one batch in a table without surrogate keys."""
        self._publish(self._with_one_batch(self.manifest(), rows, batch_id))

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` to a log table as a new batch and return its batch id."""
        self.merge_batches(self.manifest().batches)
        manifest = self.manifest()
        batch_id = max(manifest.batches, default=0) + 1
        self._publish(self._with_one_batch(manifest, rows, batch_id))
        return batch_id

    def merge_batches(self, completed_ids: Container[int]) -> None:
        """Compact the latest completed batches under their lowest id if the threshold is exceeded.

        Batches in ``completed_ids`` must never be replayed.
        """
        manifest = self.manifest()
        batch_ids = sorted(
            batch_id for batch_id in manifest.batches if batch_id in completed_ids
        )
        if ids_to_compact := batch_ids[
            self._merge_from(
                [manifest.batches[batch_id].folder for batch_id in batch_ids]
            ) :
        ]:
            df = self._read_folders(
                {manifest.batches[batch_id].folder for batch_id in ids_to_compact}
                - {None}
            )
            remaining = {
                batch_id: batch
                for batch_id, batch in manifest.batches.items()
                if batch_id not in ids_to_compact
            }
            df = df.hint("rebalance", *self.spec.partitions[1:])
            self._publish(
                self._with_one_batch(
                    replace(manifest, batches=remaining), df, ids_to_compact[0]
                ),
                rearranged=True,
            )

    def remove(self, deletes_df: DataFrame) -> None:
        """Delete rows that match ``deletes_df`` on all its columns, without rewriting unaffected batches."""
        manifest = current = self.manifest()

        def join_deletes(partial_manifest: Manifest, how: str) -> DataFrame:
            return self.read_as_of(partial_manifest).join(
                deletes_df, deletes_df.columns, how
            )

        affected_df = (
            join_deletes(Manifest(batches=manifest.batches), "left_semi")
            .select("batch_id")
            .distinct()
        )
        if batches := {
            row.batch_id: manifest.batches[row.batch_id]
            for row in affected_df.collect()
        }:
            manifest = self._with_batches(
                manifest, join_deletes(Manifest(batches=batches), "left_anti"), batches
            )
        if not join_deletes(
            base_manifest := replace(manifest, batches={}), "left_semi"
        ).isEmpty():
            manifest = replace(
                manifest,
                attached=None,
                snapshot=self._write(join_deletes(base_manifest, "left_anti")),
            )
        if manifest != current:
            self._publish(replace(manifest, last_id=self._last_id(current)))

    def _last_id(self, manifest: Manifest) -> int:
        if manifest.last_id is not None:
            return manifest.last_id
        return (
            get_max_id(self.read_as_of(manifest), self.spec.key)
            if manifest.attached or manifest.folders
            else 0
        )

    def _with_one_batch(
        self, manifest: Manifest, rows: DataFrame, batch_id: int
    ) -> Manifest:
        rows = rows.withColumn("batch_id", lit(batch_id).cast("bigint"))
        return self._with_batches(manifest, rows, {batch_id: StoredBatch()})

    def _with_batches(
        self,
        manifest: Manifest,
        rows: DataFrame,
        new_batches: Mapping[int, StoredBatch],
    ) -> Manifest:
        folder = self._write(rows)
        written = set((self.location / folder).names())
        batches = dict(manifest.batches)
        for batch_id, batch in new_batches.items():
            partition = f"batch_id={batch_id}"
            batches[batch_id] = replace(
                batch, folder=f"{folder}/{partition}" if partition in written else None
            )
        return replace(manifest, batches=batches)

    def _with_few_patches(self, manifest: Manifest) -> Manifest:
        start_index = self._merge_from([manifest.snapshot, *manifest.patches]) - 1
        if start_index == len(manifest.patches):
            return manifest
        to_compact = (
            manifest
            if start_index < 0
            else Manifest(patches=manifest.patches[start_index:])
        )
        folder = self._write(
            self.read_as_of(to_compact).hint("rebalance", *self.spec.partitions)
        )
        if start_index < 0:
            return Manifest(manifest.version, snapshot=folder)
        return replace(manifest, patches=[*manifest.patches[:start_index], folder])

    def _merge_from(self, folders: Sequence[str | None]) -> int:
        """Return the index in ``folders`` (oldest first) to compact from, or ``len(folders)`` to skip compaction.

        A directory is skipped while it is larger than all later ones combined, which limits write amplification.
        """
        if len(folders) <= MAX_FOLDERS:
            return len(folders)
        sizes = [(self.location / folder).size() if folder else 0 for folder in folders]
        return next(
            (i for i in range(MAX_FOLDERS - 1) if sizes[i] <= sum(sizes[i + 1 :])),
            MAX_FOLDERS - 1,
        )

    def _read_folders(self, folders: Collection[str]) -> DataFrame:
        paths = [f"{self.location.path}/{folder}" for folder in sorted(folders)]
        return (
            self._scan(paths, basePath=self.location.path) if paths else self._no_rows()
        )

    def _no_rows(self) -> DataFrame:
        columns = (
            f"CAST(NULL AS {column.type}) AS {column.name}"
            for column in self.spec.stored_fields
        )
        return self.spark.sql(f"SELECT {', '.join(columns)} WHERE false")

    def _scan(self, paths: list[str], **options: str) -> DataFrame:
        reader = self.spark.read.schema(self.spec.stored_schema).options(**options)
        return reader.parquet(*paths).selectExpr(*self.spec.stored_columns)

    def _write(self, rows: DataFrame, **options: str) -> str:
        folder = f"{_WRITE_PREFIX}{uuid.uuid4().hex}"
        missing_lineage = [
            column for column in self.spec.lineage if column.name not in rows.columns
        ]
        if missing_lineage:
            rows = rows.withColumns(
                {column.name: lit(None).cast(column.type) for column in missing_lineage}
            )
        writer = rows.selectExpr(*self.spec.stored_columns).write.options(**options)
        with session_settings(rows.sparkSession, _PLAIN_TIMES):
            writer.partitionBy(list(self.spec.partitions)).parquet(
                (self.location / folder).path
            )
        return folder

    def _manifest_file(self, version: int) -> Location:
        return self._manifests / f"{version:010d}.json"

    def _manifest_at(self, version: int) -> Manifest:
        return Manifest.from_json(self._manifest_file(version).read_text())

    def _latest_manifest_file(self) -> Location | None:
        """Find the latest manifest by binary search, as versions are contiguous.

        Falls back to a directory listing only if the first version is missing.
        """

        def is_missing(version: int) -> bool:
            return not self._manifest_file(version).exists()

        if is_missing(lower_bound := 1):
            return self._manifests.last_match("*.json")
        while not is_missing(2 * lower_bound):
            lower_bound *= 2
        return self._manifest_file(
            lower_bound
            + bisect_left(range(lower_bound + 1, 2 * lower_bound), True, key=is_missing)
        )

    def _publish(self, updated_manifest: Manifest, rearranged: bool = False) -> None:
        """Commit the next version. Fails if a concurrent writer has already committed that version."""
        manifest = replace(
            updated_manifest,
            version=updated_manifest.version + 1,
            rearranged=rearranged,
        )
        self._manifest_file(manifest.version).write_text(json.dumps(asdict(manifest)))
