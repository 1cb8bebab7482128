"""Replay stored data through a streaming job as a sequence of file deliveries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod
from pyspark.sql.streaming import StreamingQuery

from tillhouse.runtime import create_scratch_dir, session_settings
from tillhouse.sources.files import Location
from tillhouse.streaming.inbox import FileStreamSource

DEFAULT_DELIVERY_COUNT = 3
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

StreamingJob = Callable[[FileStreamSource], StreamingQuery]


def replay_rows(
    df: DataFrame, job: StreamingJob, delivery_count: int = DEFAULT_DELIVERY_COUNT
) -> None:
    """Split the rows of a Parquet table round-robin into deliveries and replay them.

    Every delivery then spans the full date range, so most rows arrive late.
    """
    delivery = pmod("_metadata.row_index", delivery_count).alias("delivery")
    writer = df.select("*", delivery).write.partitionBy("delivery")
    replay_files(df.sparkSession, writer.parquet, job)


def replay_files(
    spark: SparkSession, write_deliveries: Callable[[str], None], job: StreamingJob
) -> None:
    """Call ``write_deliveries`` to write one subdirectory per delivery, then replay them in order.

    The job starts and stops for each delivery, as it would under a scheduler, so only persisted
    state carries over from earlier deliveries.
    """
    root = Location(spark, create_scratch_dir(spark, "replay"))
    pending_dir = root / "waiting"
    inbox_dir = root / "inbox"
    write_deliveries(pending_dir.path)
    inbox_dir.make_folder()
    inbox = FileStreamSource(inbox_dir.path, (root / "checkpoint").path)
    # By default, Spark lists a micro-batch's files with one task per file.
    with session_settings(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        for name in sorted(pending_dir.names()):
            if not name.startswith(("_", ".")):
                (pending_dir / name).move_to(inbox_dir / name)
                job(inbox).awaitTermination()
