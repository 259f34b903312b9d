"""Helpers for checkpointing and caching intermediate results and running independent actions concurrently."""

import json
import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from tillworks.session import get_shared_dir

# Training runs hundreds of short Spark jobs, so partitions should be large enough to amortize task overhead.
TRAINING_ROWS_PER_PARTITION = 100_000


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort by a unique key alone, deriving the partition count from the approximate ``row_count``.

    MLlib samples rows by their position within a partition. This makes sampling independent of the input layout,
    the number of cores and executor failures.
    """
    num_partitions = max(math.ceil(row_count / TRAINING_ROWS_PER_PARTITION), 1)
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block; lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max_workers or len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, records: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    parsed = from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed))
