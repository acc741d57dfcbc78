"""Spark session setup, shared checkpoint and staging storage, and job execution helpers."""

import atexit
import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, spark_partition_id, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from podium.errors import LocationError

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
MAX_CONCURRENT_JOBS = 8

# Small row groups, size-checked from the first row, keep memory bounded when rows are very wide.
_STAGE_OPTIONS = {
    "parquet.block.size": 32 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
_STAGE_FOLDER = "podium.stage.folder"

# Concurrent file writers let a task write a few partitions without buffering and sorting its rows.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 8

# Threads share the session config, so one must not restore it while another needs the override.
_CHARSETS_LOCK = threading.RLock()


def build_session(
    name: str = "podium",
    master: str | None = None,
    settings: Mapping[str, Any] | None = None,
) -> SparkSession:
    """Get or create a Spark session with the settings that the jobs are tuned for."""
    defaults = {
        "spark.ui.enabled": False,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
        # Streams and CV folds rerun the same plans, so keep their generated code cached.
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.cleaner.referenceTracking.cleanCheckpoints": True,
        "spark.python.sql.dataFrameDebugging.enabled": False,
    }
    builder = SparkSession.builder.appName(name).config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it gets a temporary folder that lasts
    as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and posixpath.normpath(urlsplit(configured_dir).path) not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise LocationError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(_temporary_folder())
    return sc.getCheckpointDir()


def _temporary_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(prefix="podium-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and fully qualified path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like `materialize`, but use Parquet for compression, size statistics and column pruning.

    Files are written to a new directory that is deleted when the application exits. The
    `partition_by` columns come last in the result.
    """
    spark = df.sparkSession
    temp_dir = spark.sparkContext.getLocalProperty(_STAGE_FOLDER)
    staging_dir = (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if temp_dir
        else scratch_location(spark, "stage")
    )
    if partition_by and spark.conf.get(_OPEN_FILES_SETTING) == "0":
        # Leave this set: resetting it breaks writes that other threads planned without a sort.
        spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    df.write.options(**_STAGE_OPTIONS).parquet(
        staging_dir, partitionBy=list(partition_by)
    )
    if not temp_dir:
        file_system, path = hadoop_path(spark, staging_dir)
        file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Use a staging directory that is deleted on block exit, for steps that repeat indefinitely."""
    sc = spark.sparkContext
    staging_dir = scratch_location(spark, "stages")
    previous_dir = sc.getLocalProperty(_STAGE_FOLDER)
    sc.setLocalProperty(_STAGE_FOLDER, staging_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_STAGE_FOLDER, previous_dir)
        file_system, path = hadoop_path(spark, staging_dir)
        file_system.delete(path, True)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each query's shuffle files as soon as it ends, for steps that materialize all rows."""
    return _override_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Limit Arrow batches to about `max_bytes`, for steps with larger output than input."""
    return _override_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", max_bytes
    )


@contextmanager
def java_charsets(spark: SparkSession) -> Iterator[None]:
    """Let `decode` use any JVM charset and replace invalid bytes with U+FFFD instead of failing.

    A DataFrame that is built inside the block keeps this behaviour afterwards.
    """
    with (
        _CHARSETS_LOCK,
        _override_conf(spark, "spark.sql.legacy.javaCharsets", True),
        _override_conf(spark, "spark.sql.legacy.codingErrorAction", True),
    ):
        yield


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: bool | int) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small stored table across all cores if at least half would be idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    active_partitions = df.rdd.getNumPartitions()
    if cores / 2 < active_partitions <= cores:
        # Count non-empty partitions: one task reads a Parquet row group, however the file is split.
        active_partitions = df.select(spark_partition_id()).distinct().count()
    return df.repartition(cores) if active_partitions <= cores / 2 else df


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Broadcast one side of a join if its estimated size is at most `max_bytes`.

    This avoids shuffling the other side. A larger input is materialized for a shuffle join, since
    AQE splits a skewed partition only if both sides read directly from their own shuffle.
    """
    row_bytes = octet_length(struct("*").cast("string")) + 16 * len(df.columns)
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if estimated_bytes <= max_bytes else materialize(df)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of settings or metrics whose exact size the optimizer knows."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
