import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import rows
from tillworks.jobs import monitoring
from tillworks.operators import drift, evaluation
from tillworks.plans import monitoring as plans
from tillworks.sources import files
from tillworks.sources.store import MissingInputError, Store


def test_feature_drift_for_identical_shifted_constant_and_null_features(
    spark, many_partitions
):
    reference_df = spark.range(2000).selectExpr(
        "id AS same", "id AS shifted", "5 AS constant", "id AS gone"
    )
    current_df = reference_df.union(reference_df).selectExpr(
        "same", "shifted + 200 AS shifted", "6 AS constant", "NULL AS gone"
    )
    stats = {
        row[0]: row[1:]
        for row in rows(
            drift.feature_drift(
                drift.union_reference_and_current(reference_df, current_df),
                reference_df.columns,
            )
        )
    }
    assert stats["same"] == (2000, 4000, 0.0, 0.0, False)
    assert stats["shifted"] == pytest.approx(
        (2000, 4000, 0.1, 200 / np.std(range(2000)), True)
    )
    assert stats["constant"] == (2000, 4000, 1.0, 1000.0, True)
    assert stats["gone"] == (2000, 0, None, None, None)


@pytest.mark.parametrize(
    ("earlier", "later", "expected"),
    [
        ([0] * 5, [1] * 5, (np.log(2) ** 0.5, 10.0, True)),
        ([1, 1], [1], (0.0, 0.0, False)),
        ([0, 1], [None], (None, None, None)),
    ],
)
def test_label_drift_edge_cases(spark, earlier, later, expected):
    label_dfs = [
        spark.createDataFrame([(label,) for label in labels], "churned int")
        for labels in (earlier, later)
    ]
    result = drift.label_drift(drift.union_reference_and_current(*label_dfs))
    assert rows(result, "js_distance", "chi_square", "drifted") == [
        pytest.approx(expected)
    ]


def test_split_by_key_assigns_single_row_to_current_set(spark):
    assert rows(drift.split_by_key(spark.range(1), "id")) == [(0, "current")]


def test_auc_equals_fraction_of_correctly_ranked_pairs(spark, many_partitions):
    rng = np.random.default_rng(1)
    scores = np.where(rng.random(900) < 0.4, 0.5, rng.random(900))
    labels = (rng.random(900) < scores).astype(int)
    scored = spark.createDataFrame(
        pd.DataFrame({"churned": labels, "churn_prob": scores})
    )
    assert evaluation.area_under_roc(scored).first().auc == pytest.approx(
        brute_force.auc(labels, scores)
    )
    assert evaluation.area_under_roc(scored.where("churned = 1")).first().auc is None


def test_monitoring_writes_selected_reports(spark, store, datasets):
    source = Store(spark, datasets["small"])
    monitoring.monitor(source, store, "target")
    assert files.list_dir(spark, store.path("monitoring")) == [
        "target_correlations.parquet",
        "target_drift.parquet",
    ]
    assert (
        len(monitoring.monitor(source, store))
        == len(files.list_dir(spark, store.path("monitoring")))
        == 5
    )
    with pytest.raises(ValueError, match="Unknown report"):
        monitoring.monitor(source, store, "weather")
    with pytest.raises(MissingInputError):
        monitoring.monitor(store, store)


def test_monitoring_skips_reports_when_required_columns_are_missing(
    spark, store, datasets
):
    customers = Store(spark, datasets["small"]).customers()
    store.save("scored_customers", customers.drop("churned", "rfm_total", "cluster_no"))
    reports = monitoring.monitor(store, store)
    assert list(reports) == ["feature_drift", "feature_profile"]
    assert rows(reports["feature_drift"], "feature") == [
        ("churn_prob",),
        ("frequency",),
        ("monetary",),
        ("recency",),
    ]
    assert monitoring.track_performance(store, store).isEmpty()


@pytest.mark.parametrize("dataset", ["small", "awkward"])
def test_performance_tracker_evaluates_all_three_models(spark, datasets, dataset):
    customers = pd.read_parquet(f"{datasets[dataset]}/scored_customers.parquet")
    scored = customers.dropna(subset=["churned", "churn_prob"])
    clustered = customers.dropna(subset="cluster_no")
    features = brute_force.standardize(brute_force.build_feature_matrix(clustered))
    history = pd.read_parquet(f"{datasets[dataset]}/saved_forecasts.parquet").query(
        "row_type == 'actual'"
    )
    actual, fitted = (
        pd.to_numeric(history[name], errors="coerce") for name in ("y_actual", "yhat")
    )

    metrics = {
        row.metric: row
        for row in plans.performance_tracker(spark, datasets[dataset]).collect()
    }
    assert metrics["auc_roc"].value == round(
        brute_force.auc(scored.churned, scored.churn_prob), 4
    )
    assert metrics["mape"].value == round(
        100 * ((actual - fitted) / actual)[actual != 0].abs().mean(), 2
    )
    exact_silhouette = brute_force.silhouette_scores(
        features, clustered.cluster_no.to_numpy()
    ).mean()
    assert metrics["silhouette"].value == pytest.approx(exact_silhouette, abs=0.01)
    assert {
        metric: (row.target, row.meets_target) for metric, row in metrics.items()
    } == {
        "auc_roc": (0.8, metrics["auc_roc"].value >= 0.8),
        "mape": (15, metrics["mape"].value <= 15),
        "silhouette": (0.35, metrics["silhouette"].value >= 0.35),
    }


def test_malformed_logs_are_reported(spark, store, datasets):
    plans.metrics_history(spark, datasets["awkward"], store.root)
    assert rows(spark.read.parquet(store.path("unreadable_logs.parquet"))) == [
        (log_id,) for log_id in range(4, 11)
    ]
    assert store.reported("unreadable_logs") == {"logs": 7}
