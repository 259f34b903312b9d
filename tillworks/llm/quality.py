"""Quality rules whose thresholds adapt to each language and source. Only built-in Spark functions are used.

Document metrics are computed without a shuffle. Each metric has a quantile sketch per group: a histogram with
logarithmic buckets (Masson et al., VLDB 2019). Sketches merge by summing counts, so a source's rows are never
collected in one place, and the thresholds do not depend on how the corpus is partitioned.

A document fails if one of its metrics is an outlier for its group. The thresholds are interquartile range (IQR)
fences rather than extreme quantiles, which would reject a fixed fraction of even a perfectly clean source.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    expr,
    get,
    greatest,
    grouping,
    inline,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    rint,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillworks.functions.columns import alias_columns
from tillworks.llm.frames import (
    let,
    join_lookup,
    ascending_sequence,
    stored,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WORDS = 8

# Base rules for all groups: the minimum word count, and the maximum percentage of words in repeated n-grams.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Ratio between adjacent sketch buckets. Estimated quantiles have a relative error of at most 0.25%.
BUCKET_RATIO = 1.005


@dataclass(frozen=True)
class Rule:
    """A ratio of metrics, and which tails of its distribution are rejected.

    ``min_spread`` is a lower bound on the IQR, for groups with very little variation.
    """

    name: str
    ratio: str
    min_spread: float
    low_is_bad: bool = False
    high_is_bad: bool = True

    @property
    def value(self) -> Column:
        return expr(f"try_divide({self.ratio})")


RULES = (
    Rule("word_length", "word_chars, n_words", 0.25, low_is_bad=True),
    Rule("symbols", "n_symbols, n_words", 0.02),
    Rule("capitals", "n_capitals, word_chars", 0.04),
    Rule("duplicate_lines", "n_dup_lines, n_lines", 0.1),
    Rule("repeated_runs", "n_repeat_words, n_words", 0.05),
    Rule(
        "vocabulary",
        "ln(n_distinct), ln(n_words)",
        0.03,
        low_is_bad=True,
        high_is_bad=False,
    ),
)


def assess_quality(
    documents: DataFrame, iqr_multiplier: float = 4.0, min_group_size: int = 50
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, metrics, ``base_failed``, ``failed_rules`` and ``kept``.

    See ``fit_thresholds`` for the parameters. A null or empty text has no words and fails the base rules; very
    long texts are not truncated. A null language or source is a group like any other. Duplicate rows all count and
    get the same result, and a value exactly on a threshold passes. Empty input returns no rows, and other columns
    are ignored.
    """
    metrics_df = stored(
        with_quality_metrics(documents.select("doc_id", "lang", "source", "text")).drop(
            "text"
        )
    )
    return apply_thresholds(
        metrics_df, fit_thresholds(metrics_df, iqr_multiplier, min_group_size)
    )


def filter_by_quality(
    documents: DataFrame, iqr_multiplier: float = 4.0, min_group_size: int = 50
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, unchanged. Computes metrics twice to avoid shuffling texts."""
    metrics_df = with_quality_metrics(
        documents.select("doc_id", "lang", "source", "text", struct("*").alias("row"))
    )
    thresholds = fit_thresholds(
        stored(metrics_df.drop("text", "row")), iqr_multiplier, min_group_size
    )
    return apply_thresholds(metrics_df, thresholds).filter("kept").select("row.*")


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the counts used by the rules, and a ``base_failed`` flag for the rules that apply to all groups."""
    text = text_or_empty()

    def compute_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_distinct": size(array_distinct(words)),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = let(
        regexp_extract_all(text, lit(WORD), 0),
        lambda words: let(nonblank_lines, partial(compute_metrics, words)),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return with_struct_fields(documents, metrics).withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def build_histograms(metrics_df: DataFrame) -> DataFrame:
    """Return the ``count`` per language, source, ``measure`` and ``bucket``. Buckets are labelled by their midpoint."""
    values = {"words": col("n_words")} | {rule.name: rule.value for rule in RULES}
    entries = array(
        *[
            struct(*alias_columns(measure=lit(name), value=value))
            for name, value in values.items()
        ]
    )
    bucket = coalesce(
        F.pow(BUCKET_RATIO, rint(log(BUCKET_RATIO, "value"))), lit(0.0)
    ).alias("bucket")
    valid_df = metrics_df.filter("NOT base_failed").select(
        "lang", "source", inline(entries)
    )
    return valid_df.groupBy("lang", "source", "measure", bucket).count()


def fit_thresholds(
    metrics_df: DataFrame, iqr_multiplier: float = 4.0, min_group_size: int = 50
) -> DataFrame:
    """Compute and materialize the ``limits`` per language and source ``group``, from rows passing the base rules.

    Each fence lies ``iqr_multiplier`` times the IQR beyond its quartile. A group with fewer than ``min_group_size``
    passing rows falls back to its language's limits, and a language with too few to the corpus-wide limits.
    """
    merged = build_histograms(metrics_df).groupingSets(
        [[*group, "measure", "bucket"] for group in (["lang", "source"], ["lang"], [])],
        *["lang", "source", "measure", "bucket"],
    )
    merged = merged.agg(
        *alias_columns(
            level=grouping("lang") + grouping("source"), count=F.sum("count")
        )
    )
    window = Window.partitionBy("level", "lang", "source", "measure")
    merged = merged.withColumn(
        "share",
        F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window),
    )

    def quantile(metric: str, probability: float) -> Column:
        return F.min(
            when(
                (col("measure") == metric) & (col("share") >= probability),
                col("bucket"),
            )
        )

    def build_fence(rule: Rule) -> Column:
        q1 = quantile(rule.name, 0.25)
        q3 = quantile(rule.name, 0.75)
        margin = iqr_multiplier * greatest(q3 - q1, lit(rule.min_spread))
        return struct(*alias_columns(low=q1, high=q3, margin=margin)).alias(rule.name)

    has_enough_rows = (
        F.sum(when(col("measure") == "words", col("count"))) >= min_group_size
    ) | (col("level") == 2)
    limits = when(
        has_enough_rows,
        struct(quantile("words", 0.5).alias("usual_words"), *map(build_fence, RULES)),
    )
    levels = merged.groupBy("level", "lang", "source").agg(limits.alias("limits"))
    levels = stored(levels.withColumn("language", struct("lang")))

    language_limits = levels.filter("level = 1").select(
        "language", col("limits").alias("of_language")
    )
    groups = join_lookup(
        levels.filter("level = 0"), language_limits, "language", "source"
    )
    corpus_limits = levels.filter("level = 2").select("limits").scalar()
    effective_limits = coalesce("limits", "of_language", corpus_limits)
    return stored(
        groups.select(
            struct("lang", "source").alias("group"), effective_limits.alias("limits")
        )
    )


def apply_thresholds(metrics_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Join each row to its group's limits, and add the names of its ``failed_rules`` and whether it is ``kept``."""
    group_col = unique_column_name(metrics_df, "group")
    limits_col = unique_column_name(metrics_df, "limits")
    df = metrics_df.withColumn(group_col, struct("lang", "source"))
    df = join_lookup(df, thresholds.toDF(group_col, limits_col), group_col, "doc_id")
    limits = col(limits_col)
    # Ratios over fewer words are noisier, so widen the margin for texts shorter than the median.
    margin_scale = greatest(
        F.pow(try_divide(limits["usual_words"], "n_words"), 0.25), lit(1)
    )

    def check_rule(rule: Rule) -> Column:
        fence = limits[rule.name]
        too_low = lit(rule.low_is_bad) & (
            rule.value < fence["low"] - margin_scale * fence["margin"]
        )
        too_high = lit(rule.high_is_bad) & (
            rule.value > fence["high"] + margin_scale * fence["margin"]
        )
        return when(too_low | too_high, rule.name)

    df = df.withColumn("failed_rules", array_compact(array(*map(check_rule, RULES))))
    return df.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    ).drop(group_col, limits_col)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any n-gram of ``REPEAT_WORDS`` words that occurs more than once in the text."""
    starts = ascending_sequence(1, size(words) - REPEAT_WORDS + 1)

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram["run"].isin(
                get(sorted_ngrams, idx - 1)["run"], get(sorted_ngrams, idx + 1)["run"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda start, idx: least(
                start - get(positions, idx - 1), lit(REPEAT_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def get_ngram(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, REPEAT_WORDS), " ").alias("run"),
            start.alias("start"),
        )

    # If all hashes are distinct, no n-gram repeats, so most texts skip the sort.
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WORDS))
    )
    count = let(
        let(sort_array(transform(starts, get_ngram)), find_repeated_starts),
        count_covered_words,
    )
    return when(size(array_distinct(hashes)) == size(starts), 0).otherwise(count)
