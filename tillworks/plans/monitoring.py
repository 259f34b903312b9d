"""Customer and sales drift detection, and model performance tracking."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import monitoring
from tillworks.operators import drift, evaluation, metric_history
from tillworks.operators.sales_reports import LINE_MEASURES
from tillworks.sources.store import Store
from tillworks.sources.tables import METRIC_LOGS


def drift_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all monitoring reports for the customer table and return the feature drift report."""
    return monitoring.monitor(
        Store(spark, data_dir), Store.for_output(spark, output_dir)
    )["feature_drift"]


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of each monitored customer feature in the reference and current splits."""
    split_df = _load_split_customers(spark, data_dir)
    return drift.feature_profiles(split_df, drift.monitored_features(split_df))


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the churn rate differs between the reference and current splits."""
    return drift.label_drift(_load_split_customers(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with churn in the reference and current splits."""
    split_df = _load_split_customers(spark, data_dir)
    return drift.label_correlations(split_df, drift.monitored_features(split_df))


def classification_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for the stored churn predictions in the reference and current splits."""
    return evaluation.classification_metrics(
        _load_split_customers(spark, data_dir), ["side"]
    )


def sales_line_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in quantity, price and line total between the earliest 70% and latest 30% of sales lines."""
    split_df = drift.split_by_time(Store(spark, data_dir).sales())
    return drift.feature_drift(split_df, LINE_MEASURES, large_sample=0)


def performance_tracker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate stored churn scores, forecasts and clusters against their metric targets, and log the results."""
    return monitoring.track_performance(
        Store(spark, data_dir), Store.for_output(spark, output_dir)
    )


def metrics_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the deployments' nested metric logs and write them as one table, flagging values that meet their target."""
    return monitoring.load_metric_history(
        Store.for_output(spark, output_dir), _read_metric_logs(spark, data_dir)
    )


def metrics_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous value per deployment and metric, and whether the latest meets its target."""
    return metric_history.get_latest_metrics(
        metric_history.flatten_logs(_read_metric_logs(spark, data_dir))
    )


def _load_split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.split_by_key(Store(spark, data_dir).customers())


def _read_metric_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Store(spark, data_dir).read(METRIC_LOGS, spread=True)
