"""Merge-on-read upserts on plain Parquet."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by

from tillworks.execution import create_small_df
from tillworks.sources import files
from tillworks.sources.store import Store
from tillworks.sources.tables import Table

_COMPACTED_PREFIX = "folded-after-"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per key. ``keys`` and ``values`` both map column names to types.

    Each load writes only its changed rows to a numbered delta directory, and readers take the latest row per key.
    Write cost therefore scales with the changes, retries are idempotent, and interrupted loads are harmless.
    Once there are more than ``max_folders`` active directories, the newer ones are compacted into one that
    supersedes them. An older directory is included only when the later ones together reach its size, so a long
    history is rarely rewritten. Set ``partition_by`` to a key column to enable partition pruning in each directory.
    """

    name: str
    keys: dict[str, str]
    values: dict[str, str]
    max_folders: int = 16
    partition_by: str | None = None

    @property
    def schema(self) -> str:
        return Table(self.name, self.keys | self.values).schema

    def upsert(self, store: Store, df: DataFrame, load_no: int) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return its rows read back from storage."""
        delta_dir = store.path(self.name, f"{load_no:012d}-changes")
        self._write(df.select(*self.keys, *self.values), delta_dir)
        previous_dirs = self._live_folders(store, before=load_no)
        if len(previous_dirs) >= self.max_folders:
            self._fold(store, previous_dirs, delta_dir)
        return self._newest(store, [delta_dir])

    def read(self, store: Store, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally using only loads numbered below ``before``."""
        return self._newest(store, self._live_folders(store, before))

    def _fold(self, store: Store, previous_dirs: list[str], delta_dir: str) -> None:
        """Compact recent directories. The selection depends only on ``previous_dirs``, so retries are idempotent."""
        sizes = [
            files.size_in_bytes(store.spark, directory) for directory in previous_dirs
        ]
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(previous_dirs) - 1,
        )
        suffix = (
            f"{_COMPACTED_PREFIX}{_parse_load_number(previous_dirs[start_index - 1])}"
            if start_index > 0
            else "snapshot"
        )
        compacted_dir = store.path(
            self.name, f"{_parse_load_number(delta_dir):012d}-{suffix}"
        )
        self._write(
            self._newest(store, [*previous_dirs[start_index:], delta_dir]),
            compacted_dir,
        )

    def _write(self, df: DataFrame, directory: str) -> None:
        if self.partition_by:
            df = df.hint("rebalance", self.partition_by).sortWithinPartitions(
                self.partition_by, *self.keys
            )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(directory, partitionBy=self.partition_by)

    def _live_folders(self, store: Store, before: int | None) -> list[str]:
        """Return the committed directories not superseded by a compaction, oldest first."""
        active_dirs = []
        for name in reversed(files.list_dir(store.spark, store.path(self.name))):
            load_no, _, suffix = name.partition("-")
            directory = store.path(self.name, name)
            if files.is_complete(store.spark, directory) and (
                before is None or int(load_no) < before
            ):
                active_dirs.insert(0, directory)
                if suffix == "snapshot":
                    break
                if suffix.startswith(_COMPACTED_PREFIX):
                    before = int(suffix.removeprefix(_COMPACTED_PREFIX)) + 1
        return active_dirs

    def _newest(self, store: Store, directories: list[str]) -> DataFrame:
        reader = store.spark.read.schema(self.schema)
        load_dfs = [
            reader.parquet(directory).select(*self.keys, *self.values)
            for directory in directories
        ]
        if len(load_dfs) < 2:
            return (
                load_dfs[0]
                if load_dfs
                else create_small_df(store.spark, [], self.schema)
            )
        union_df = reduce(
            DataFrame.unionByName,
            (df.withColumn("_load", lit(i)) for i, df in enumerate(load_dfs)),
        )
        return union_df.groupBy(*self.keys).agg(
            *[max_by(name, "_load").alias(name) for name in self.values]
        )


def _parse_load_number(directory: str) -> int:
    return int(directory.rpartition("/")[2].partition("-")[0])
