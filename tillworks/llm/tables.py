"""Corpus table definitions."""

from pyspark.sql import DataFrame

from tillworks.sources import files
from tillworks.sources.store import Store
from tillworks.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})

# Below SPREAD_BELOW_BYTES per core, a table may have too few row groups to use all cores. Below MIN_PARTITION_BYTES,
# a partition is not worth the task overhead.
SPREAD_BELOW_BYTES = 4 * 2**20
MIN_PARTITION_BYTES = 2**20


def read_documents(corpus: Store) -> DataFrame:
    """Read all documents, repartitioning small tables for parallelism. Large tables are never shuffled."""
    documents = corpus.read(DOCUMENTS)
    n_cores = corpus.spark.sparkContext.defaultParallelism
    size = files.size_in_bytes(corpus.spark, corpus.location(DOCUMENTS))
    n_partitions = min(n_cores, size // MIN_PARTITION_BYTES)
    return (
        documents.repartition(n_partitions)
        if n_partitions > 1 and size < n_cores * SPREAD_BELOW_BYTES
        else documents
    )
