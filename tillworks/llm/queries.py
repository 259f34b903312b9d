"""Predefined queries over a directory containing ``documents``, ``labels`` and ``benchmark``.

Each applies one operator to the whole corpus. Texts, spans and token ids are reported as digests, so that the
results are small and easy to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from tillworks.llm import (
    decontamination,
    language,
    licenses,
    lines,
    near_duplicates,
    quality,
    recipes,
    secrets,
    substrings,
)
from tillworks.llm.frames import text_or_empty
from tillworks.llm.minhash import MinHash
from tillworks.llm.tables import BENCHMARK, read_documents
from tillworks.sources.store import Store


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, count the words that repeat an earlier 20-gram, and hash the rest joined by spaces."""
    deduped = substrings.remove_duplicate_substrings(
        read_documents(Store(spark, data_dir))
    )
    single_spaced = trim(
        regexp_replace(text_or_empty(), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, count the lines dropped because three or more documents share them, and hash the rest."""
    deduped = lines.remove_shared_lines(read_documents(Store(spark, data_dir)))
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at an 85% similarity threshold, and whether it is the one kept."""
    groups = near_duplicates.group_near_duplicates(
        read_documents(Store(spark, data_dir)), MinHash(percent=85)
    )
    return groups.drop("document")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and those for its language and source."""
    results = quality.assess_quality(read_documents(Store(spark, data_dir)))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *metric_cols, "base_failed", "kept", failed_rules)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, count matches by secret pattern, hash those matches, and list all spans including the tagger's."""
    documents = read_documents(Store(spark, data_dir))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in secrets.PATTERNS]
    return (
        secrets.fit_tagger(documents)
        .scan(documents)
        .select(
            "doc_id",
            *[
                size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
                for kind in kinds
            ],
            sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
            format_spans(col("secrets")).alias("spans"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the probabilities from a classifier chain trained on the labels."""
    store = Store(spark, data_dir)
    scored = recipes.with_toxicity(read_documents(store), store)
    return scored.select("doc_id", "toxic", "p_toxic", "p_junk")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with a checksum of its token ids."""
    pieces = recipes.pack(read_documents(Store(spark, data_dir)))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents is held out of training for evaluation."""
    documents = read_documents(Store(spark, data_dir))
    documents = documents.withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 5 == 0
    )
    model = language.fit_languages(documents.filter("NOT held_out"))
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark 13-gram with at most two words changed, and count the leaked words."""
    store = Store(spark, data_dir)
    flagged = decontamination.flag_contamination(
        read_documents(store), store.read(BENCHMARK)
    )
    return flagged.select("doc_id", "contaminated", "n_leaked_words", "leaked_item")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, licenses named or quoted, and best template containment."""
    scanned = licenses.scan_licenses(read_documents(Store(spark, data_dir)))

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
    )
