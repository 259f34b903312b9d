"""Model evaluation metrics and their targets.

Classification metrics use the label ``churned`` (0 or 1) and score ``churn_prob``, skipping rows where either is null.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    lower,
    struct,
    try_divide,
)

from tillworks.execution import materialize
from tillworks.functions.columns import (
    ColumnOrName,
    to_column,
    first_match,
    alias_columns,
)
from tillworks.functions.numbers import zero_if_null, ratio_or_zero
from tillworks.operators.ordering import running_totals

DECISION_THRESHOLD = 0.5

# Comparison operator and target value for each metric.
TARGETS = {
    "auc_roc": (operator.ge, 0.80),
    "mape": (operator.le, 15.0),
    "silhouette": (operator.ge, 0.35),
}


def metric_target(metric: Column) -> Column:
    """Return the metric's target, or null if it has none."""
    return first_match(
        (target, metric == name) for name, (_, target) in TARGETS.items()
    )


def meets_target(metric: Column, value: Column) -> Column:
    """Return whether the value meets the metric's target. A metric without a target always passes."""
    return first_match(
        [
            (compare(value, target), metric == name)
            for name, (compare, target) in TARGETS.items()
        ],
        True,
    )


def predicted_class(probability: ColumnOrName) -> Column:
    """Return 1 if the probability is at or above the decision threshold, else 0."""
    return (to_column(probability) >= DECISION_THRESHOLD).cast("int")


def percentage_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the absolute percentage error, or null where the actual value is 0. Its mean is the MAPE."""
    return 100 * F.abs(try_divide(to_column(actual) - to_column(predicted), actual))


def area_under_roc(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half, and return ``positives, negatives, auc``.

    Uses class counts per distinct score instead of pairwise comparisons. The AUC is null if a class is absent.
    """
    class_counts = alias_columns(
        positives=count_if(col("churned") == 1), negatives=count_if(col("churned") == 0)
    )
    score_counts_df = (
        _filter_labelled_predictions(predictions_df)
        .groupBy(*by, "churn_prob")
        .agg(*class_counts)
    )
    u_statistic = F.sum(
        col("positives") * (col("negatives_before") + col("negatives") / 2)
    )
    agg_exprs = alias_columns(
        positives=zero_if_null(F.sum("positives")),
        negatives=zero_if_null(F.sum("negatives")),
        auc=try_divide(
            u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
        ),
    )
    return (
        running_totals(score_counts_df, "churn_prob", ["negatives"], by)
        .groupBy(*by)
        .agg(*agg_exprs)
    )


def area_under_roc_by_segment(predictions_df: DataFrame) -> DataFrame:
    """Compute ``area_under_roc`` per lower-cased segment and add an ``overall_auc`` column."""
    # Duplicate each row into a null segment representing the whole table, so one sort yields both AUCs.
    segment = coalesce(lower("segment"), lit("unknown"))
    auc_df = materialize(
        area_under_roc(
            predictions_df.withColumn("segment", explode(array(segment, lit(None)))),
            ["segment"],
        )
    )
    overall_auc = auc_df.filter(col("segment").isNull()).select("auc").scalar()
    return auc_df.filter(col("segment").isNotNull()).withColumn(
        "overall_auc", overall_auc
    )


def confusion_matrix(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count true and false positives and negatives as ``tp, fp, fn, tn``."""
    actual = col("churned") == 1
    predicted = predicted_class("churn_prob") == 1
    conditions = {
        "tp": actual & predicted,
        "fp": ~actual & predicted,
        "fn": actual & ~predicted,
        "tn": ~actual & ~predicted,
    }
    return (
        _filter_labelled_predictions(predictions_df)
        .groupBy(*by)
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )


def classification_metrics(
    predictions_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix and accuracy, plus precision, recall and F1 for the churned class."""
    tp, fp, fn, _ = _confusion_columns()
    return confusion_matrix(predictions_df, by).withColumns(
        {"accuracy": _accuracy()} | _class_metrics(tp, fp, fn)
    )


def class_report(predictions_df: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per class, with macro and weighted averages and accuracy."""
    tp, fp, fn, tn = _confusion_columns()
    retained_metrics = _class_metrics(tn, fn, fp)
    churned_metrics = _class_metrics(tp, fp, fn)
    negatives, positives = tn + fp, tp + fn
    total = negatives + positives
    macro_avg = {
        name: (retained_metrics[name] + churned_metrics[name]) / 2
        for name in retained_metrics
    }
    weighted_avg = {
        name: ratio_or_zero(
            retained_metrics[name] * negatives + churned_metrics[name] * positives,
            total,
        )
        for name in retained_metrics
    }
    report_rows = [
        ("0", retained_metrics, negatives),
        ("1", churned_metrics, positives),
        ("macro avg", macro_avg, total),
        ("weighted avg", weighted_avg, total),
    ]
    row_structs = [
        struct(*alias_columns(label=lit(label), **metrics, support=support))
        for label, metrics, support in report_rows
    ]
    return confusion_matrix(predictions_df).select(
        inline(array(*row_structs)), _accuracy().alias("accuracy")
    )


def _filter_labelled_predictions(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.filter(
        col("churned").isNotNull() & col("churn_prob").isNotNull()
    )


def _confusion_columns() -> list[Column]:
    return [col(name) for name in ("tp", "fp", "fn", "tn")]


def _accuracy() -> Column:
    tp, fp, fn, tn = _confusion_columns()
    return ratio_or_zero(tp + tn, tp + fp + fn + tn)


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
