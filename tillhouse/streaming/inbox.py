"""A streaming file source that reads from an inbox directory."""

from __future__ import annotations

import logging
import secrets
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tillhouse.runtime import (
    own_scratch_space,
    session_settings,
    get_shuffle_partition_count,
)
from tillhouse.sources.files import LISTING_SCHEMA, Location

log = logging.getLogger(__name__)

Clock = Callable[[], datetime]

# By default, Spark ignores files more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "36500d"
# The low bits of a batch id hold the micro-batch number; the high bits identify the checkpoint.
_BATCH_BITS = 32

# There is no watermark, so state is never evicted and must be able to grow beyond the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class FileStreamSource:
    """A watched ``folder`` and the ``checkpoint`` that tracks one job's progress.

    Without a trigger ``interval`` such as ``"5 minutes"``, a job processes the available files and stops.
    ``max_files`` limits the number of files per micro-batch.
    """

    folder: str
    checkpoint: str
    interval: str | None = None
    max_files: int | None = None

    def read(
        self, spark: SparkSession, schema: str, file_format: str = "parquet"
    ) -> DataFrame:
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        reader = reader.option("maxFileAge", _UNLIMITED_FILE_AGE)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.load(self.folder, file_format)

    def read_passed_over(self, spark: SparkSession) -> DataFrame:
        """Stream a listing of the empty and hidden files that ``read`` skips, as ``sweep`` finds them."""
        self.sweep(spark)
        return (
            spark.readStream.schema(LISTING_SCHEMA)
            .option("maxFileAge", _UNLIMITED_FILE_AGE)
            .parquet(self._listings)
        )

    def sweep(self, spark: SparkSession) -> None:
        """Scan for new empty and hidden files and record them in the checkpoint directory."""
        Location(spark, self._listings).make_folder()
        if skipped_files := list(Location(spark, self.folder).passed_over()):
            recorded_df = spark.read.schema(LISTING_SCHEMA).parquet(self._listings)
            new_files_df = spark.createDataFrame(skipped_files, LISTING_SCHEMA).join(
                recorded_df, "file_path", "left_anti"
            )
            if not new_files_df.isEmpty():
                new_files_df.coalesce(1).write.parquet(self._listings, mode="append")

    def keep_sweeping(self, spark: SparkSession, query: StreamingQuery) -> None:
        """Run ``sweep`` in a background thread at every trigger interval while ``query`` is active."""

        def poll_skipped_files() -> None:
            epoch_plus_interval = timestamp_seconds(lit(0)) + lit(self.interval).cast(
                "interval"
            )
            (interval_seconds,) = (
                spark.range(1).select(unix_seconds(epoch_plus_interval)).first()
            )
            while query.isActive:
                try:
                    self.sweep(spark)
                except (PySparkException, Py4JError):
                    log.exception(
                        "Could not sweep %s; trying again at the next interval",
                        self.folder,
                    )
                time.sleep(max(interval_seconds, 1))

        if self.interval:
            threading.Thread(target=poll_skipped_files, daemon=True).start()

    def batches_before(self, batch_id: int) -> range:
        """Return the ids of this job's earlier micro-batches, which Spark will never replay."""
        return range(batch_id >> _BATCH_BITS << _BATCH_BITS, batch_id)

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch and its batch id to ``batch_handler``. Retries reuse the same data and id."""
        spark = stream_df.sparkSession
        first_batch_id = self._first_batch(spark)

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            with own_scratch_space():
                batch_handler(batch_df, first_batch_id + batch_number)

        writer = stream_df.writeStream.foreachBatch(process_batch)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        state_partition_conf = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partition_count(spark))
        }
        # A streaming query copies the session configuration when it starts.
        with session_settings(spark, _ROCKSDB_STATE_STORE_CONF | state_partition_conf):
            return (
                writer.outputMode(output_mode)
                .trigger(**trigger)
                .start(checkpointLocation=self.checkpoint)
            )

    @property
    def _listings(self) -> str:
        return f"{self.checkpoint}/passed-over"

    def _first_batch(self, spark: SparkSession) -> int:
        """Return the first batch id for this checkpoint.

        Spark numbers every stream's micro-batches from 0. A random offset, chosen once per checkpoint,
        stops a second stream, or one with a fresh checkpoint, from overwriting another's batches.
        """
        marker = Location(spark, self.checkpoint) / "first-batch"
        if not marker.exists():
            marker.write_text(str((2**30 + secrets.randbelow(2**30)) << _BATCH_BITS))
        return int(marker.read_text())
