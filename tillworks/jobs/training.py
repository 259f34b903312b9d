"""Jobs that train a model, save it, log the run and write its predictions."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillworks.execution import materialize, run_concurrently
from tillworks.models import attribution, churn, clusters, forecasting
from tillworks.operators.customer_reports import churn_rates
from tillworks.operators.customers import with_churned
from tillworks.operators.evaluation import class_report
from tillworks.operators.sampling import with_split
from tillworks.settings import CHURN_DAYS, HORIZON_DAYS, Settings
from tillworks.sources.logs import log_run, log_runs
from tillworks.sources.store import Store
from tillworks.sources.tables import CHURN, CLUSTERED, FORECAST

# Model artifact paths, relative to the store root.
CLUSTER_MODEL = "models/clusters.json"
CHURN_MODEL = "models/churn_boosted"
CHURN_BASELINE = "models/churn_baseline.json"
REVENUE_MODEL = "models/revenue_forecast"


def segment_customers(
    store: Store, customers: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Cluster the customers into six named segments. The best number of clusters is reported but not used."""
    comparison = clusters.compare_clusterings(customers, starts=settings.cluster_starts)
    store.report("cluster_sweep", comparison.scores())
    if not comparison.candidates:
        return store.write(CLUSTERED, customers)
    selected = comparison.candidates[clusters.CLUSTERS]
    model = clusters.ClusterModel.named_by_spend(
        customers, comparison.scaling, selected.centres
    )
    model.save(store.spark, store.path(CLUSTER_MODEL))

    clustered = store.write(CLUSTERED, model.assign(customers))
    segments = [row.asDict() for row in clusters.describe_clusters(clustered).collect()]
    store.report("clusters", segments)
    params = {
        "k": selected.k,
        "best_k": comparison.best_k,
        "customers": sum(row["customers"] for row in segments),
    }
    log_run(
        store,
        "kmeans_segmentation",
        params,
        {"silhouette": selected.silhouette, "inertia": selected.inertia},
    )
    return clustered


def prepare_churn_dataset(rfm: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Add the churn label and split columns, and materialize the result for reuse across training passes."""
    return materialize(with_split(with_churned(rfm, churn_days)))


def score_churn(
    store: Store, rfm: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Train the boosted classifier and the baseline, then score every customer. The result includes ``split``."""
    dataset = prepare_churn_dataset(rfm, settings.churn_days)

    def fit_baseline() -> float | None:
        store.report("churn_rate", churn_rates(dataset))
        baseline = churn.train_logistic(dataset)
        baseline.save(store.spark, store.path(CHURN_BASELINE))
        return churn.held_out_auc(baseline.score(dataset))

    def save_and_explain() -> None:
        model.save(store.spark, store.path(CHURN_MODEL))
        attributions = attribution.explain_saved_model(dataset, store.path(CHURN_MODEL))
        store.report(
            "churn_feature_importance", attribution.rank_features(attributions)
        )

    model, baseline_auc = run_concurrently(
        store.spark,
        lambda: churn.train_boosted(dataset, boosting=settings.boosting),
        fit_baseline,
    )
    scored = materialize(model.score(dataset))
    auc, _, _ = run_concurrently(
        store.spark,
        lambda: churn.held_out_auc(scored),
        lambda: store.report("churn_classes", class_report(churn.held_out(scored))),
        save_and_explain,
    )
    params = asdict(settings.boosting) | {"churn_days": settings.churn_days}
    log_run(
        store,
        "churn_boosted",
        params,
        {"test_auc": auc, "baseline_test_auc": baseline_auc},
    )
    predictions = churn.with_decision(scored)
    store.write(CHURN, predictions)
    return predictions


def forecast_revenue(
    store: Store, daily: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Forecast total daily revenue and write the history and forecast as one timeline."""
    model = fit_series(
        store, REVENUE_MODEL, daily, (), settings.horizon_days, settings.keep_fitted
    )
    return store_timeline(store, daily, model, settings)


def store_timeline(
    store: Store, daily: DataFrame, model: DataFrame, settings: Settings
) -> DataFrame:
    """Overwrite the forecast table with the daily history followed by the model's forecast."""
    return store.write(
        FORECAST,
        forecasting.timeline(daily, model, days=settings.horizon_days).orderBy("ds"),
    )


def fit_series(
    store: Store,
    name: str,
    series: DataFrame,
    keys: Sequence[str],
    horizon_days: int = HORIZON_DAYS,
    keep_fitted: bool = False,
) -> DataFrame:
    """Fit one model per series, save the models to the table ``name`` and log one run for each."""
    fitted = forecasting.fit_models(series, keys, keep_fitted=keep_fitted)
    models = store.save(name, fitted.withColumn("horizon_days", lit(horizon_days)))
    log_runs(
        store,
        "sarima_forecast",
        get_model_diagnostics(models, keys),
        metrics=["train_mape"],
    )
    return models


def get_model_diagnostics(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the run log columns from the models saved by ``fit_series``."""
    return models.select(
        *keys, "train_days", "span_days", "horizon_days", "model_type", "train_mape"
    )
