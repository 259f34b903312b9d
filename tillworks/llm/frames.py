"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.functions.columns import alias_columns
from tillworks.operators.grouping import salted_left_join
from tillworks.session import configured, new_shared_path

MAX_DOC_ID = 2**63 - 1

# Broadcast threshold for narrow tables (a few numeric columns). Larger tables are shuffled.
MAX_BROADCAST_ROWS = 500_000

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(documents: DataFrame) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size. Results are unaffected.

    Spark's default is 64 MB, and a task holds several off-heap copies of each batch. The setting is read at query
    execution time, so it must remain set.
    """
    conf = documents.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES, None) is None:
        conf.set(ARROW_BATCH_BYTES, "4m")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_id_or_max() -> Column:
    """Return the ``doc_id`` column with nulls replaced by ``MAX_DOC_ID``."""
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))


def document_key() -> Column:
    """Build a composite key of ``id`` and text hash (``version``) to distinguish documents with duplicate ids."""
    return struct(
        doc_id_or_max().alias("id"), xxhash64(text_or_empty()).alias("version")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda in the body uses it repeatedly."""
    return transform(array(value), lambda x: body(x))[0]


def ascending_sequence(first: int, last: Column) -> Column:
    """Return the integers from ``first`` to ``last``. The array is empty, not descending, if ``last < first``."""
    return when(last >= first, sequence(lit(first), last)).otherwise(
        array().cast("array<int>")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in the shared directory and read it back.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately. Unlike a checkpoint,
    it is compressed and supports column pruning in downstream reads.
    """
    spark = df.sparkSession
    path = new_shared_path(spark)
    with configured(spark, SHUFFLE_CLEANUP_CONF):
        df.write.option("parquet.block.size", 32 * 2**20).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, entries: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table if its row count (or, for arrays, total ``entries``) is small."""
    return broadcast(table) if _is_small(table, entries) else table


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, so that downstream filters do not recompute it."""
    name = unique_column_name(df, "record")
    return _flatten_struct(df.withColumn(name, explode(array(struct_col))), name)


def join_document_results(
    documents: DataFrame, results: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left-join ``results``, which has one row per ``document`` key, and add its non-key columns."""
    name = unique_column_name(documents, "finding")
    join_key = unique_column_name(documents, "document")
    result_struct = struct(
        *[column for column in results.columns if column != "document"]
    )
    packed = results.select(col("document").alias(join_key), result_struct.alias(name))
    join_condition = (document_key() if key is None else key) == col(join_key)
    return _flatten_struct(
        documents.join(packed, join_condition, "left").drop(join_key), name
    )


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row. Unlike a window function, this never moves a whole group to one task."""
    return join_lookup(
        df, stored(df.groupBy(key).agg(*alias_columns(**aggregates))), key, salt_by
    )


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: str,
    entries: Column | None = None,
) -> DataFrame:
    """Left-join a materialized lookup table with unique keys. Broadcast it if small, otherwise salt hot keys."""
    if _is_small(table, entries):
        return df.join(broadcast(table), key, "left")
    return salted_left_join(df, table, key, salt_by)


def _is_small(table: DataFrame, entries: Column | None) -> bool:
    size = (
        table.count() if entries is None else table.agg(F.sum(entries)).first()[0] or 0
    )
    return size <= MAX_BROADCAST_ROWS


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
