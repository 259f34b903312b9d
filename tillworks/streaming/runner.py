"""Shared streaming utilities: the file source, the checkpointed sink, and backfills from stored tables."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.dates import truncate_to_day
from tillworks.session import (
    SHUFFLE_PARTITIONS_KEY,
    configured,
    is_single_machine,
    parallelism,
)
from tillworks.sources import files
from tillworks.sources.store import Store
from tillworks.sources.tables import Table

# Starts a query, given the output store and the landing directory for its input files.
StreamingJob = Callable[[Store, str], StreamingQuery]

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 2000

# Spark ignores files this much older than the newest file it has seen. The default is one week.
MAX_FILE_AGE = "365000d"

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession,
    inbox: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a landing directory with the declared schema, regardless of file age."""
    reader = spark.readStream.schema(table.schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.parquet(inbox)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming ``dropDuplicates`` has no map-side combine, so every row of a hot key would be shuffled to one task.
    Deduplicating within each Arrow batch first leaves one row per key per batch and requires no state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            indexed_keys = (
                pa.table(batch)
                .select(keys)
                .append_column("_row", [np.arange(len(batch))])
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``, which must be idempotent.

    ``every`` is a trigger interval such as '1 minute'. Without it, the query processes all available data and stops.
    Progress is checkpointed in the store, so a restarted query resumes where it left off.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with configured(store.spark, _get_state_store_config(store.spark)):
        return writer.option(
            "checkpointLocation", store.path("stream_progress", name)
        ).start()


def backfill_stream(
    source: Store,
    table: Table,
    arrival_col: str,
    store: Store,
    job: StreamingJob,
    num_chunks: int = 3,
) -> None:
    """Backfill a streaming job from a stored table, in chunks that cover equal date ranges of ``arrival_col``.

    The job catches up and stops after each chunk. Chunks already in the landing directory are not rewritten, so an
    interrupted backfill can be retried. Backfills share a landing directory only if they read the same columns.
    """
    history_df = source.read(table)
    epoch_day = unix_date(truncate_to_day(arrival_col))
    min_day, max_day = history_df.agg(F.min(epoch_day), F.max(epoch_day)).first()
    chunk_expr = (
        lit(0)
        if min_day is None
        else floor((epoch_day - min_day) * num_chunks / (max_day - min_day + 1))
    )
    inbox = store.path("inbox", table.name, "-".join(table.columns))
    pending_chunks = [
        chunk_id
        for chunk_id in range(num_chunks)
        if not files.is_complete(store.spark, f"{inbox}/{chunk_id}")
    ]
    for chunk_id in pending_chunks:
        history_df.filter(chunk_expr == chunk_id).write.mode("overwrite").parquet(
            f"{inbox}/{chunk_id}"
        )
        job(store, f"{inbox}/*").awaitTermination()
    if not pending_chunks:
        job(store, f"{inbox}/*").awaitTermination()


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings for a new query. Clusters use RocksDB unless the session sets a provider."""
    conf = {SHUFFLE_PARTITIONS_KEY: str(parallelism(spark))}
    if not is_single_machine(spark):
        conf[_STATE_STORE_PROVIDER_KEY] = (
            spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) or _ROCKSDB_PROVIDER
        )
    return conf
