"""Storage for tables, models and reports under a single root directory."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.columns import column_or_null
from tillworks.session import new_shared_path
from tillworks.sources import files
from tillworks.sources.csv_files import read_csv, write_csv
from tillworks.sources.tables import (
    CLUSTER_TABLES,
    CUSTOMER_TABLES,
    SALES_TABLES,
    Table,
)

log = logging.getLogger(__name__)

MAX_REPORT_ROWS = 1000


class MissingInputError(FileNotFoundError):
    """Raised when a job's input is missing. The message gives its expected location and how to produce it."""


@dataclass(frozen=True)
class Store:
    """Reads and writes tables at ``<root>/<name>.<format>``, on any file system that Spark can access."""

    spark: SparkSession
    root: str

    @classmethod
    def for_output(cls, spark: SparkSession, root: str | None = None) -> "Store":
        """Return the store at ``root``, defaulting to a new one in the session's shared directory."""
        return cls(spark, root or new_shared_path(spark))

    def path(self, *parts: str) -> str:
        return "/".join([str(self.root).rstrip("/"), *parts])

    def location(self, table: Table) -> str:
        return self.path(f"{table.name}.{table.format}")

    def has(self, table: Table) -> bool:
        """Return whether the table exists. Partial output from a pipeline step counts as missing."""
        check = files.is_complete if table.made_by else files.exists
        return check(self.spark, self.location(table))

    def read(self, table: Table, spread: bool = False) -> DataFrame:
        """Read a table with its declared schema.

        Use ``spread`` for expensive per-row work: it repartitions the table across all cores if its input
        splits would leave most of them idle. It never shuffles a large table.
        """
        location = self.location(table)
        if not self.has(table):
            hint = f" Run the '{table.made_by}' step first." if table.made_by else ""
            raise MissingInputError(
                f"Table '{table.name}' is missing at {location}.{hint}"
            )
        if table.format == "csv":
            df = read_csv(self.spark, location, table.schema)
        else:
            df = (
                self.spark.read.schema(table.schema)
                .parquet(location)
                .select(*table.columns)
            )
        cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(cores)
            if spread and 2 * df.rdd.getNumPartitions() < cores
            else df
        )

    def read_first(self, *tables: Table) -> DataFrame | None:
        """Read the first table that exists, if any, omitting declared columns that are absent from its files."""
        table = next(filter(self.has, tables), None)
        if table is None:
            return None
        df = self.read(table)
        if table.made_by or table.format == "csv":
            return df
        stored_columns = self.spark.read.parquet(self.location(table)).columns
        return df.select(*[name for name in table.columns if name in stored_columns])

    def sales(self) -> DataFrame:
        """Read typed sales lines from ``clean``, which runs and merges maintain, falling back to ``invoice_lines``."""
        return self.read(self._require(SALES_TABLES, "sales", "clean"))

    def customers(self) -> DataFrame:
        """Read the most enriched customer table available: churn-scored, then clustered, then plain RFM."""
        return self.read_first(self._require(CUSTOMER_TABLES, "customer", "features"))

    def clustered_customers(self) -> DataFrame:
        """Read customers with their ``cluster_no``, from either the segmentation output or the external table."""
        table = self._require(CLUSTER_TABLES, "clustered customer", "segmentation")
        return self.read_first(table).withColumnRenamed("cluster", "cluster_no")

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back, so that downstream steps do not recompute it."""
        location = self.location(table)
        if table.format == "csv":
            df = df.select(*table.columns)
            write_csv(df, location)
            return read_csv(self.spark, location, df.schema)
        cast_exprs = [
            column_or_null(df, name, data_type).cast(data_type)
            for name, data_type in table.columns.items()
        ]
        return self.save(
            table.name, df.select(*cast_exprs).toDF(*table.columns), table.partition_by
        )

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table using the schema of ``df``, and read it back."""
        location = self.path(f"{name}.parquet")
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(location)
        return self.spark.read.schema(df.schema).parquet(location).select(*df.columns)

    def report(
        self, name: str, summary: DataFrame | dict[str, Any] | list[dict[str, Any]]
    ) -> None:
        """Log a small job summary and save it as ``reports/<name>.json``."""
        if isinstance(summary, DataFrame):
            summary = [row.asDict() for row in summary.take(MAX_REPORT_ROWS + 1)]
            if len(summary) > MAX_REPORT_ROWS:
                raise ValueError(
                    f"Report '{name}' has more than {MAX_REPORT_ROWS} rows. Save it as a table instead."
                )
        log.info("%s: %s", name, summary)
        files.write_json(self.spark, self.path("reports", f"{name}.json"), summary)

    def reported(self, name: str) -> Any:
        """Read the latest report saved under ``name``."""
        return files.read_json(self.spark, self.path("reports", f"{name}.json"))

    def _require(self, tables: Sequence[Table], kind: str, step: str) -> Table:
        for table in filter(self.has, tables):
            return table
        names = ", ".join(table.name for table in tables)
        raise MissingInputError(
            f"No {kind} table ({names}) is stored in {self.root}. Run the '{step}' step first."
        )
