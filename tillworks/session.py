"""Spark session creation and configuration helpers."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Performance tuning only: results do not depend on these, so a user-provided session works too.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# On-disk bytes per shuffle partition; sales lines expand more than 10x from Parquet to memory. Above the
# partition cap, tracking shuffle blocks costs more than spilling.
BYTES_PER_PARTITION = 16 * 2**20
MAX_SHUFFLE_PARTITIONS = 50_000


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillworks").config(
        map=SESSION_DEFAULTS | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share one file system and one set of cores."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is removed on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tillworks-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tillworks-{uuid.uuid4().hex}"


def parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for CPU-bound work."""
    cores = spark.sparkContext.defaultParallelism
    # Executors may still be starting, so use the shuffle partition setting as a proxy for the intended cluster size.
    return (
        cores
        if is_single_machine(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )


@contextmanager
def configured(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use 16 MB input splits, unless the session already sets a split size.

    Spark's default 128 MB split can hold ten million sales lines. That is more than a task can aggregate in memory,
    and spans such a long period that a time filter leaves most cores idle.
    """
    return configured(
        spark,
        (
            {MAX_PARTITION_BYTES_KEY: "16m"}
            if spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
            else {}
        ),
    )


def scaled_shuffle_partitions(
    spark: SparkSession, input_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily increase shuffle partitions if the input size requires it. AQE coalesces any small ones."""
    target_partitions = min(input_bytes // BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS)
    needs_increase = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)) < target_partitions
    return configured(
        spark,
        {SHUFFLE_PARTITIONS_KEY: str(target_partitions)} if needs_increase else {},
    )
