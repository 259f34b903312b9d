"""Corpus preprocessing pipeline: toxicity filtering, line and near-duplicate removal, decontamination and packing.

Each stage takes the Spark session, the previous stage's output, and the directory containing ``documents``,
``labels`` and ``benchmark``. Every stage except the last returns the ``documents`` schema and drops extra columns.
Empty input produces empty output, texts are never truncated, and nulls in ``lang``, ``source`` or ``n_chars`` do
not affect processing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from tillworks.llm import decontamination, lines, near_duplicates, recipes
from tillworks.llm.frames import stored
from tillworks.llm.tables import BENCHMARK, DOCUMENTS, read_documents
from tillworks.sources.store import Store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return (
        recipes.with_toxicity(docs, Store(spark, sf_dir))
        .filter("NOT toxic")
        .select(*DOCUMENTS.columns)
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and recompute ``n_chars`` for modified rows.

    Every row is kept, even if its text is null or becomes empty. Duplicate rows count as one document.
    """
    deduped_df = lines.remove_shared_lines(docs)
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENTS.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at an 80% similarity threshold, keeping the smallest ID in each group.

    Exact duplicate rows are reduced to one. Texts that are null or have no words never match others and are kept.
    """
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENTS.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENTS.columns), Store(spark, sf_dir).read(BENCHMARK)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with its token ``ids`` and their checksum.

    A null or empty text is encoded as a single EOS token.
    """
    return recipes.pack(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory."""
    docs = read_documents(Store(spark, sf_dir))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
