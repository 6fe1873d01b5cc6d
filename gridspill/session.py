"""Spark session setup, and utilities for truncating lineage through shared scratch storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from threading import RLock
from typing import TypeVar
from urllib.parse import unquote

import pyarrow
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridspill.sources.filesystem import FileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Hourly series compress so well that this much file or shuffle data expands to hundreds of megabytes in a task.
_SMALL_TASK_BYTES = 8 << 20
_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITION_CONFS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

# Rows take several times as many bytes in a shuffle as in Parquet.
_PARTITIONS_PER_SPLIT = 4

_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

_SETTINGS_LOCK = RLock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str = "gridspill", local_cores: int | None = None, **conf: str
) -> SparkSession:
    """Get or create a SparkSession. On a cluster, omit ``local_cores`` and let ``spark-submit`` size the job."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.serializer", "org.apache.spark.serializer.KryoSerializer")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.sql.files.openCostInBytes", "256k")
            .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        )
    return builder.config(map=conf).getOrCreate()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gridspill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read them back, truncating the lineage.

    Unlike a cache, the copy survives executor loss and gives each reader column pruning and accurate size statistics.
    The directory is created here and deleted when the application exits.
    """
    spark = rows.sparkSession
    path = f"{create_temp_folder(spark)}/rows"
    rows.write.parquet(path)
    release_freed_memory(spark)
    return spark.read.schema(rows.schema).parquet(path)


def release_freed_memory(spark: SparkSession) -> None:
    """Release the driver JVM's freed native memory and PyArrow's unused memory to the operating system.

    Compiling a job's code leaves the C allocator holding hundreds of megabytes, which count against the container's
    memory limit until the application exits. The JVM step is skipped if ``System.trim_native_heap`` is unsupported.
    """
    pyarrow.default_memory_pool().release_unused()
    java = spark._jvm.java
    management = spark._jvm.javax.management
    with suppress(Py4JJavaError, PySparkException):
        arguments = spark.sparkContext._gateway.new_array(java.lang.Object, 4)
        arguments[0] = management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = "systemTrimNativeHeap"
        # Java does not export the MBean server's implementation class, so call it by reflection on its interface.
        methods = java.lang.Class.forName(
            "javax.management.MBeanServerConnection"
        ).getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        invoke_method.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )


def materialize_by_series(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with the ``co_partitioned_joins`` settings applied."""
    with co_partitioned_joins(rows.sparkSession):
        return materialize(rows)


def co_partitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that lets hourly joins reuse an existing partitioning by series key.

    By default Spark shuffles both sides of a join by key and time, even if a window has already partitioned them by
    key. The size of a series is bounded by its date range, so it fits in a single task.
    """
    return session_settings(spark, {_REQUIRE_ALL_CLUSTER_KEYS_CONF: False})


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with the ``small_tasks`` settings applied."""
    with small_tasks(rows):
        return materialize(rows)


@contextmanager
def small_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so that larger ``inputs`` produce more tasks rather than larger ones.

    Spark sizes tasks by compressed bytes, up to a fixed number of shuffle partitions, so one task can get millions of
    hourly rows to sort and group. This uses small input splits and scales shuffle partitions with the split count.
    """
    spark = inputs[0].sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_confs = {
        key: min(parse_bytes(spark.conf.get(key)), _SMALL_TASK_BYTES)
        for key in _PARTITION_SIZE_CONFS
    }
    with session_settings(spark, size_confs):
        input_files = {unquote(file) for df in inputs for file in df.inputFiles()}
        num_splits = (
            spark.read.schema("unread int").parquet(*input_files).rdd.getNumPartitions()
        )
        configured_partitions = [
            int(spark.conf.get(key, None) or 0) for key in _SHUFFLE_PARTITION_CONFS
        ]
        num_partitions = max(_PARTITIONS_PER_SPLIT * num_splits, *configured_partitions)
        with session_settings(
            spark, dict.fromkeys(_SHUFFLE_PARTITION_CONFS, num_partitions)
        ):
            yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, int]
) -> Iterator[None]:
    """Override session settings and restore them on exit. A lock serializes these blocks across threads."""
    with _SETTINGS_LOCK:
        original_conf = spark.conf.getAll
        try:
            for key, value in settings.items():
                spark.conf.set(key, str(value))
            yield
        finally:
            for key in settings:
                if key in original_conf:
                    spark.conf.set(key, original_conf[key])
                else:
                    spark.conf.unset(key)


def create_temp_folder(spark: SparkSession) -> str:
    """Create a directory in shared scratch storage that is deleted when the application exits."""
    path = new_scratch_path(spark, "scratch")
    fs = FileSystem(spark, path)
    fs.make_folder(path)
    fs.delete_on_exit(path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path in shared scratch storage and delete it recursively on exit."""
    path = new_scratch_path(spark, "scratch")
    try:
        yield path
    finally:
        FileSystem(spark, path).delete(path)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few summary rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pyarrow.table(
        [list(values) for values in zip(*rows, strict=True)], names=struct_type.names
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a few independent jobs concurrently, one thread per item, to keep the cluster busy between stages."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
