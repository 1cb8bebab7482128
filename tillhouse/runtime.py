"""Shared Spark session utilities: scratch directories, config overrides and bounded collects."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from types import ModuleType
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Location

T = TypeVar("T")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
# Both the JVM and Python workers retain off-heap buffers sized for the largest batch they have transferred.
_SMALL_ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "8000k"}

# Maps (session, config key) to the original value, followed by the active overrides in order.
_SESSION_CONF_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_SESSION_CONF_LOCK = threading.Lock()
_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_block", default=None)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory accessible to all executors. It is deleted on application exit."""
    scratch_dir = Location(
        spark, f"{_get_shared_dir(spark)}/tillhouse-{label}-{uuid.uuid4().hex}"
    )
    cleanup = scratch_dir.make_temporary_folder()
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(cleanup)
    return scratch_dir.path


@contextmanager
def own_scratch_space() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the context."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def _get_shared_dir(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where executors run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back.

    This truncates the lineage, keeps values such as generated IDs stable after executor loss, and
    gives the optimizer accurate size statistics, so it broadcasts the table only if it is small.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    with session_settings(spark, _SMALL_ARROW_BATCH_CONFIG):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return None if there are more than ``max_rows``."""
    arrow_table = rows.limit(max_rows + 1).toArrow()
    return arrow_table if arrow_table.num_rows <= max_rows else None


def get_or_create_worker_cached(
    cache_key: str, version: Hashable, factory: Callable[[], T]
) -> T:
    """Return the result of ``factory``, cached across tasks on this Python worker.

    Only one version is cached per key. The cache lives in a separate module because each task gets
    a fresh copy of this package's globals.
    """
    cache = vars(
        sys.modules.setdefault("_tillhouse_slots", ModuleType("_tillhouse_slots"))
    )
    if cache_key not in cache or cache[cache_key][0] != version:
        cache[cache_key] = version, factory()
    return cache[cache_key][1]


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return a fixed partition count for work whose cost AQE can't estimate from data size."""
    default_parallelism = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return default_parallelism
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), default_parallelism)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit.

    Contexts may overlap across threads: a setting stays overridden until the last one using it exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_session_conf(spark, key, value))
        yield


@contextmanager
def _override_session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    token = object()
    with _SESSION_CONF_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        overrides = _SESSION_CONF_OVERRIDES.setdefault(
            (spark, key), {None: previous_value}
        )
        overrides[token] = value
    try:
        yield
    finally:
        with _SESSION_CONF_LOCK:
            del overrides[token]
            *older_values, latest_value = overrides.values()
            if not older_values:
                del _SESSION_CONF_OVERRIDES[spark, key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, wait for all of them, then raise the first failure, if any."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
