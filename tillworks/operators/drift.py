"""Drift detection between a reference and a current dataset, identified by a ``side`` column.

Distributions are compared exactly. Rows are first aggregated to counts per distinct value, so frequent values
cause no skew, and the running totals over those counts are computed across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    greatest,
    inline,
    lit,
    ln,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import timestamp_ntz_literal
from tillworks.functions.numbers import clamp, zero_if_null, ratio_or_zero
from tillworks.operators.ordering import (
    percentile_from_counts,
    find_rows_at_ranks,
    running_totals,
)

REFERENCE, CURRENT = "reference", "current"
REFERENCE_PERCENT = 70

# Numeric columns that are labels or codes rather than features.
EXCLUDED_COLUMNS = (
    "churned",
    "churn_label",
    "cluster",
    "cluster_no",
    "r_score",
    "f_score",
    "m_score",
)

# Above this sample size even tiny differences are statistically significant, so effect size is used instead.
LARGE_SAMPLE_THRESHOLD = 1000
DISTANCE_THRESHOLD = 0.1
MIN_STDDEV = 0.001

# Critical values at the 5% level: two-sample Kolmogorov-Smirnov, and chi-square with one degree of freedom.
KS_CRITICAL = 1.358
CHI_SQUARE_CRITICAL = 3.841


def union_reference_and_current(
    reference_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Union the reference and current datasets, tagging each row with its ``side``."""
    return reference_df.withColumn("side", lit(REFERENCE)).unionByName(
        current_df.withColumn("side", lit(CURRENT))
    )


def split_by_key(
    df: DataFrame, key: str = "customer_id", percent: int = REFERENCE_PERCENT
) -> DataFrame:
    """Add ``side``: reference for the first ``percent`` of rows by unique key (rounded down), current for the rest."""

    def get_cutoff_ranks(size: int) -> list[int]:
        rank = size * percent // 100
        return [rank] if rank else []

    selection = find_rows_at_ranks(df, [key], get_cutoff_ranks).get(None)
    return _with_side(
        df,
        (
            F.col(key) <= selection.rows[0][key]
            if selection and selection.rows
            else lit(False)
        ),
    )


def split_by_time(
    df: DataFrame, time_col: str = "invoice_ts", percent: int = REFERENCE_PERCENT
) -> DataFrame:
    """Add ``side``: reference for the earliest ``percent`` of rows, else current. Equal timestamps share a side."""
    cumulative_df = running_totals(
        df.groupBy(time_col).agg(count("*").alias("rows")), time_col, ["rows"]
    )
    cutoff_rank = greatest(lit(1), expr(f"rows_total * {percent:d} div 100"))
    cutoff_ts = (
        cumulative_df.filter(F.col("rows_before") < cutoff_rank)
        .agg(F.max(time_col))
        .first()[0]
    )
    return _with_side(df, F.col(time_col) <= timestamp_ntz_literal(cutoff_ts))


def monitored_features(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding labels and codes."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in EXCLUDED_COLUMNS]


def feature_drift(
    df: DataFrame, features: Sequence[str], large_sample: int = LARGE_SAMPLE_THRESHOLD
) -> DataFrame:
    """Compare the reference and current CDFs of each feature, returning ``ks_statistic``, ``wasserstein`` and a
    ``drifted`` flag. The Wasserstein distance is normalised by the reference standard deviation.
    """
    value = F.col("value")
    reference_count = F.col(REFERENCE)
    # A placeholder row with a null side keeps a feature in the result when it has no values.
    placeholders_df = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(features))).alias("feature")
    )
    values_df = (
        _unpivot_features(df, features)
        .filter(value.isNotNull())
        .unionByName(placeholders_df, allowMissingColumns=True)
    )
    counts_df = values_df.groupBy("feature", "value").agg(
        *[count_if(F.col("side") == side).alias(side) for side in (REFERENCE, CURRENT)]
    )
    cumulative_df = running_totals(
        counts_df.withColumn("mass", reference_count * value),
        "value",
        [REFERENCE, CURRENT, "mass"],
        ["feature"],
    )

    def ecdf(side: str, inclusive: bool) -> Column:
        return try_divide(
            F.col(f"{side}_before") + (F.col(side) if inclusive else 0), f"{side}_total"
        )

    cdf_gap_before, cdf_gap_after = (
        F.abs(ecdf(REFERENCE, inclusive) - ecdf(CURRENT, inclusive))
        for inclusive in (False, True)
    )
    centred = value - try_divide("mass_total", f"{REFERENCE}_total")
    reference_stddev = sqrt(
        try_divide(F.sum(reference_count * centred * centred), F.sum(reference_count))
    )
    # Summation by parts gives the area between the CDFs without looking up the next value.
    area = F.abs(F.sum(centred * (cdf_gap_before - cdf_gap_after)))
    distances_df = cumulative_df.groupBy("feature").agg(
        *alias_columns(
            reference_count=F.sum(REFERENCE),
            current_count=F.sum(CURRENT),
            ks_statistic=F.max(cdf_gap_after),
            wasserstein=area / greatest(reference_stddev, lit(MIN_STDDEV)),
        )
    )
    sample_size_factor = sqrt(
        try_divide(lit(1), "reference_count") + try_divide(lit(1), "current_count")
    )
    drifted = when(
        F.col("reference_count") > large_sample,
        F.col("wasserstein") >= DISTANCE_THRESHOLD,
    )
    return distances_df.withColumn(
        "drifted",
        drifted.otherwise(F.col("ks_statistic") > KS_CRITICAL * sample_size_factor),
    )


def with_drift_totals(drift_df: DataFrame) -> DataFrame:
    """Add the count and share of drifted features to the output of ``feature_drift`` (one row per feature)."""
    agg_exprs = alias_columns(
        features=collect_list(struct("*")),
        drifted_features=count_if("drifted").cast("int"),
        drifted_share=try_divide(count_if("drifted"), count("*")),
    )
    return drift_df.agg(*agg_exprs).select(
        inline("features"), "drifted_features", "drifted_share"
    )


def feature_profiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return counts, mean, sample standard deviation, min, max, exact quartiles and mode per side and feature."""
    value = F.col("value")
    non_null_count = F.col("filled")
    counts_df = (
        _unpivot_features(df, features).groupBy("side", "feature", "value").count()
    )
    counts_df = counts_df.withColumn(
        "filled", when(value.isNotNull(), F.col("count")).otherwise(0)
    )
    cumulative_df = running_totals(
        counts_df.withColumn("mass", non_null_count * value),
        "value",
        ["filled", "mass"],
        ["side", "feature"],
    )
    centred = value - try_divide("mass_total", "filled_total")
    sum_of_squares = when(
        count(value) > 1, F.sum(non_null_count * centred * centred)
    ).otherwise(0.0)
    agg_exprs = alias_columns(
        row_count=F.sum("count"),
        missing=F.sum("count") - F.sum(non_null_count),
        distinct_values=count(value),
        mean=try_divide(F.sum("mass"), F.sum(non_null_count)),
        std=when(
            F.sum(non_null_count) > 1,
            sqrt(try_divide(sum_of_squares, F.sum(non_null_count) - 1)),
        ),
        min=F.min(value),
        p25=percentile_from_counts("value", "filled", 25),
        p50=percentile_from_counts("value", "filled", 50),
        p75=percentile_from_counts("value", "filled", 75),
        max=F.max(value),
        most_common=F.min(struct((-non_null_count).alias("rarity"), value))["value"],
    )
    return cumulative_df.groupBy("side", "feature").agg(*agg_exprs)


def label_drift(df: DataFrame, label: str = "churned") -> DataFrame:
    """Return one row with a 0/1 label's positive rate per side, Jensen-Shannon distance and Pearson's chi-square."""
    positive_flags = {
        side: when(F.col("side") == side, (F.col(label) == 1).cast("int"))
        for side in (REFERENCE, CURRENT)
    }
    rates_df = df.agg(
        *[count(flag).alias(f"{side}_count") for side, flag in positive_flags.items()],
        *[avg(flag).alias(f"{side}_rate") for side, flag in positive_flags.items()],
    )
    n_ref = F.col("reference_count").cast("double")
    n_cur = F.col("current_count").cast("double")
    p = F.col("reference_rate")
    q = F.col("current_rate")

    terms = [(p, q), (q, p), (1 - p, 1 - q), (1 - q, 1 - p)]
    divergence = (
        sum(
            zero_if_null(prob * ln(try_divide(2 * prob, prob + other_prob)))
            for prob, other_prob in terms
        )
        / 2
    )
    distance = sqrt(greatest(divergence, lit(0.0)))
    pooled_rate = try_divide(n_ref * p + n_cur * q, n_ref + n_cur)
    chi_square = ratio_or_zero(
        n_ref * n_cur * (p - q) ** 2, (n_ref + n_cur) * pooled_rate * (1 - pooled_rate)
    )
    drifted = when(
        n_ref > LARGE_SAMPLE_THRESHOLD, distance >= DISTANCE_THRESHOLD
    ).otherwise(chi_square > CHI_SQUARE_CRITICAL)
    drift_cols = {"js_distance": distance, "chi_square": chi_square, "drifted": drifted}
    return rates_df.withColumns(
        {name: when((n_ref > 0) & (n_cur > 0), col) for name, col in drift_cols.items()}
    )


def label_correlations(
    df: DataFrame, features: Sequence[str], label: str = "churned"
) -> DataFrame:
    """Return each feature's Pearson correlation with the label per side, or null where either is constant."""
    both_non_null = F.col("value").isNotNull() & F.col(label).isNotNull()
    x = when(both_non_null, F.col("value"))
    y = when(both_non_null, F.col(label).cast("double"))
    # The built-in ``corr`` fails on a constant column in ANSI mode.
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    agg_exprs = alias_columns(
        pairs=count(x), correlation=when(both_vary, clamp(correlation, -1.0, 1.0))
    )
    return (
        _unpivot_features(df, features, label)
        .groupBy("side", "feature")
        .agg(*agg_exprs)
    )


def _with_side(df: DataFrame, is_reference: Column) -> DataFrame:
    return df.withColumn("side", when(is_reference, REFERENCE).otherwise(CURRENT))


def _unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    wide_df = df.select(
        "side", *id_cols, *[F.col(name).cast("double") for name in features]
    )
    return wide_df.unpivot(["side", *id_cols], list(features), "feature", "value")
