"""Incremental loads into ``clean``, the store's single sales table, which all reports and pipeline steps read."""

import math
import secrets
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tillworks.execution import cached
from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import covering_date_ranges
from tillworks.operators.cleaning import with_date_parts
from tillworks.operators.grouping import MAX_FILTER_KEYS, apply_bloom_filter
from tillworks.operators.series import filter_by_periods
from tillworks.session import configured, small_input_splits
from tillworks.sources import files
from tillworks.sources.store import Store
from tillworks.sources.tables import CLEAN, INVOICE_LINES, LINE_COLUMNS, SALE_COLUMNS

# A Bloom filter keeps unrelated existing lines out of a merge's shuffle. A delivery that exceeds its capacity is
# merged in chunks, each with its own filter.
MAX_CHUNK_LINES = MAX_FILTER_KEYS

# The Bloom filter is keyed by order, since there are fewer orders than lines and these values are short.
ORDER_COLUMNS = ("invoice", "invoice_ts", "customer_id")

# Each range predicate is evaluated on every stored line, so dozens of them cost more than the I/O they save.
MAX_SCAN_RANGES = 3

# A task writes up to this many month partitions concurrently. Beyond that, Spark sorts the task's remaining rows.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "36"}


@dataclass(frozen=True)
class Ledger:
    """A store's append-only table of sales lines. Assumes a single writer at a time."""

    store: Store

    def start(self, lines: DataFrame) -> None:
        """Overwrite the table with ``lines``, without deduplicating or shuffling them."""
        with configured(self.store.spark, CONCURRENT_WRITER_CONF):
            self._write(with_date_parts(_cast_to_sale_schema(lines)), "overwrite")

    def read(self) -> DataFrame:
        """Read all sales lines, including those from a partially committed merge."""
        return (
            self.store.spark.read.schema(CLEAN.schema)
            .parquet(self.store.location(CLEAN))
            .select(*CLEAN.columns)
        )

    def merge(self, incoming_df: DataFrame) -> None:
        """Deduplicate cleaned lines and insert those that are not already in the table.

        A store that has only the external ``invoice_lines`` table is initialized from it. The merge is insert-only,
        so a retry adds just the missing lines. Only the affected month partitions are read. Lines are matched
        with an aggregation instead of a join, so nulls compare equal and duplicates are combined map-side
        before the shuffle.
        """
        if not self.store.has(CLEAN) and self.store.has(INVOICE_LINES):
            self.start(self.store.read(INVOICE_LINES))
        with small_input_splits(self.store.spark), cached(
            _cast_to_sale_schema(incoming_df)
        ) as lines:
            for chunk_df, days, num_rows in _iter_chunks(lines):
                candidates_df = chunk_df.withColumn("stored", lit(False))
                if files.exists(self.store.spark, self.store.location(CLEAN)):
                    existing_df = apply_bloom_filter(
                        self._around(days), chunk_df, ORDER_COLUMNS, num_rows
                    )
                    candidates_df = candidates_df.unionByName(
                        existing_df.select(*SALE_COLUMNS, lit(True).alias("stored"))
                    )
                agg_exprs = alias_columns(
                    line_total=F.max("line_total"), stored=F.max("stored")
                )
                self._append(
                    candidates_df.groupBy(*LINE_COLUMNS)
                    .agg(*agg_exprs)
                    .filter(~col("stored"))
                )

    def _around(self, days: list[date]) -> DataFrame:
        """Read the existing lines for ``days``. The result may include other days in the same months."""
        months = sorted({100 * day.year + day.month for day in days})
        pruned_df = self.read().filter((100 * col("year") + col("month")).isin(months))
        return filter_by_periods(pruned_df, covering_date_ranges(days, MAX_SCAN_RANGES))

    def _append(self, lines: DataFrame) -> None:
        # Rebalancing gives a small month one task and splits a large one. Sorting by date enables data skipping.
        rebalanced_df = with_date_parts(lines.select(*SALE_COLUMNS)).hint(
            "rebalance", *CLEAN.partition_by
        )
        self._write(
            rebalanced_df.sortWithinPartitions(*CLEAN.partition_by, "date"), "append"
        )

    def _write(self, lines: DataFrame, mode: str) -> None:
        # Hadoop commits all finished tasks under a job's attempt ID, which is otherwise always 0. A random ID
        # prevents this write from committing files left behind by a killed job.
        options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
            "partitionOverwriteMode": "static",
        }
        lines.write.mode(mode).options(**options).partitionBy(
            *CLEAN.partition_by
        ).parquet(self.store.location(CLEAN))


def _iter_chunks(lines: DataFrame) -> Iterator[tuple[DataFrame, list[date], int]]:
    """Yield bounded-size chunks with their dates and estimated row counts. Duplicates stay in the same chunk."""
    periods = [([], 0)]
    for day, day_rows in sorted(
        with_date_parts(lines).groupBy("date").count().collect()
    ):
        days, num_rows = (
            periods.pop()
            if periods[-1][1] + day_rows <= max(MAX_CHUNK_LINES, day_rows)
            else ([], 0)
        )
        days.append(day)
        periods.append((days, num_rows + day_rows))
    for days, num_rows in periods:
        period_df = (
            lines
            if len(periods) == 1
            else filter_by_periods(lines, [(days[0], days[-1])])
        )
        num_buckets = max(math.ceil(num_rows / MAX_CHUNK_LINES), 1)
        bucket_expr = (
            pmod(F.hash("invoice", "stock_code", "invoice_ts"), num_buckets)
            if num_buckets > 1
            else lit(0)
        )
        for bucket in range(num_buckets):
            yield period_df.filter(bucket_expr == bucket), days, num_rows // num_buckets


def _cast_to_sale_schema(lines: DataFrame) -> DataFrame:
    return lines.select(
        *[col(name).cast(data_type) for name, data_type in SALE_COLUMNS.items()]
    )
