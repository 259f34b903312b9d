"""Monitoring jobs for customer data drift and model performance."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.execution import run_concurrently, create_small_df
from tillworks.models.clusters import cluster_separation
from tillworks.operators import drift, evaluation, forecast_reports, metric_history
from tillworks.operators.customers import MEASURES
from tillworks.sources import logs, tables
from tillworks.sources.store import Store

log = logging.getLogger(__name__)

REPORTS = ("drift", "quality", "target", "performance")


def monitor(source: Store, store: Store, report: str = "all") -> dict[str, DataFrame]:
    """Compare the first 70% of the source's customers with the rest and save the selected report's tables.

    Returns the tables keyed by name. The target and performance reports are skipped if required columns are missing.
    """
    if report not in ("all", *REPORTS):
        raise ValueError(
            f"Unknown report '{report}'. Choose all, {', '.join(REPORTS)}."
        )
    customers = source.customers()
    features = drift.monitored_features(customers)
    split_df = drift.split_by_key(customers)

    def should_run(report_type: str, *required_cols: str) -> bool:
        if report in ("all", report_type) and not _has_columns(
            customers, *required_cols
        ):
            log.warning(
                "Skipping the %s report, which needs the columns %s.",
                report_type,
                ", ".join(required_cols),
            )
            return False
        return report in ("all", report_type)

    builders = {}
    if should_run("drift"):
        builders["feature_drift"] = lambda: drift.with_drift_totals(
            drift.feature_drift(split_df, features)
        )
    if should_run("quality"):
        builders["feature_profile"] = lambda: drift.feature_profiles(split_df, features)
    if should_run("target", "churned"):
        builders["target_drift"] = lambda: drift.label_drift(split_df)
        builders["target_correlations"] = lambda: drift.label_correlations(
            split_df, features
        )
    if should_run("performance", "churned", "churn_prob"):
        builders["classification_by_side"] = lambda: evaluation.classification_metrics(
            split_df, ["side"]
        )

    def save(name: str) -> DataFrame:
        return store.save(f"monitoring/{name}", builders[name]())

    return dict(
        zip(
            builders,
            run_concurrently(store.spark, *[partial(save, name) for name in builders]),
        )
    )


def track_performance(source: Store, store: Store) -> DataFrame:
    """Evaluate the source's predictions against the metric targets and append the metrics to the store's log.

    A metric is omitted if its table or columns are missing, or if it is undefined for the data.
    """
    entry_count = logs.read_metrics_log(store).count()
    auc, mape, silhouette = run_concurrently(
        store.spark,
        lambda: _churn_auc(source),
        lambda: _forecast_mape(source),
        lambda: _silhouette(source),
    )
    raw_metrics = [
        ("churn_boosted", "auc_roc", auc, 4),
        ("sarima_forecast", "mape", mape, 2),
        ("kmeans_segmentation", "silhouette", silhouette, 4),
    ]
    metrics = [
        {"model": model, "metric": metric, "value": round(value, decimals)}
        for model, metric, value, decimals in raw_metrics
        if value is not None
    ]
    logs.log_metrics(store, metrics)
    log.info("Entry %d of the metrics log: %s", entry_count + 1, metrics)
    metric, value = col("metric"), col("value")
    return create_small_df(
        store.spark, metrics, "model string, metric string, value double"
    ).withColumns(
        {
            "target": evaluation.metric_target(metric),
            "meets_target": evaluation.meets_target(metric, value),
        }
    )


def load_metric_history(store: Store, metric_logs: DataFrame) -> DataFrame:
    """Flatten metric logs from multiple deployments into one table and save the ids of malformed logs."""

    def report_malformed_logs() -> None:
        malformed_count = store.save(
            "unreadable_logs", metric_history.unreadable_logs(metric_logs)
        ).count()
        if malformed_count:
            log.warning(
                "%d logs cannot be read. The table unreadable_logs names them.",
                malformed_count,
            )
        store.report("unreadable_logs", {"logs": malformed_count})

    history, _ = run_concurrently(
        store.spark,
        lambda: store.save("metrics_history", metric_history.flatten_logs(metric_logs)),
        report_malformed_logs,
    )
    return history


def _churn_auc(source: Store) -> float | None:
    scored = source.read_first(tables.CHURN, tables.SCORED_CUSTOMERS)
    return (
        evaluation.area_under_roc(scored).first()["auc"]
        if _has_columns(scored, "churned", "churn_prob")
        else None
    )


def _forecast_mape(source: Store) -> float | None:
    timelines = source.read_first(tables.FORECAST, tables.SAVED_FORECASTS)
    if _has_columns(timelines, "ds", "row_type"):
        timelines = forecast_reports.parse_timelines(timelines)
    if not _has_columns(timelines, "type", "y_actual", "yhat"):
        return None
    return forecast_reports.fit_error(timelines).first()["mape"]


def _silhouette(source: Store) -> float | None:
    clustered = (
        source.clustered_customers()
        if any(map(source.has, tables.CLUSTER_TABLES))
        else None
    )
    if not _has_columns(clustered, "cluster_no", *MEASURES):
        return None
    first_row = cluster_separation(clustered, "cluster_no").first()
    return None if first_row is None else first_row["overall_silhouette"]


def _has_columns(df: DataFrame | None, *columns: str) -> bool:
    return df is not None and set(columns) <= set(df.columns)
