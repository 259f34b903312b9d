import math

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import rows, run_sql, to_pandas
from tillworks.jobs import training
from tillworks.operators.customers import build_rfm_table
from tillworks.plans import churn as plans
from tillworks.plans.customers_sql import CUSTOMER_RFM
from tillworks.settings import BoostingParams, Settings
from tillworks.sources.store import Store
from tillworks.sources.tables import CHURN, INVOICE_LINES, RFM

# For tests of the surrounding pipeline, where model size does not matter.
SMALL_MODEL_SETTINGS = Settings(boosting=BoostingParams(trees=8))


@pytest.fixture(scope="module")
def trained(spark, datasets, tmp_path_factory):
    """Run the churn job with default settings and return the output store and the scored customers."""
    store = Store(spark, str(tmp_path_factory.mktemp("churn")))
    return store, to_pandas(plans.churn_scores(spark, datasets["medium"], store.root))


def assert_stratified_split(scored):
    for _, stratum in scored.groupby("churned"):
        assert abs((stratum.split == "test").sum() - len(stratum) / 5) < 1


def test_every_customer_is_labelled_and_scored(trained, datasets):
    _, scored = trained
    expected = run_sql(CUSTOMER_RFM, datasets["medium"]).to_pandas()
    assert len(scored) == len(expected) == len(scored.merge(expected))
    assert scored.churned.eq(scored.recency >= 90).all()
    assert (
        scored.churn_prob.between(0, 1).all()
        and scored.churn_prob.eq(scored.churn_prob.round(4)).all()
    )
    assert scored.churn_label.eq(scored.churn_prob >= 0.5).all()
    assert_stratified_split(scored)
    test_set = scored[scored.split == "test"]
    assert brute_force.auc(test_set.churned, test_set.churn_prob) >= 0.88


def expected_margin(tree, node, customer, known_features):
    """Return the tree's expected prediction, conditioned only on this customer's values for ``known_features``."""
    if node["leftChild"] < 0:
        return node["prediction"]
    children = [tree[node["leftChild"]], tree[node["rightChild"]]]
    feature = node["split"]["featureIndex"]
    if feature in known_features:
        goes_right = customer[feature] > node["split"]["leftCategoriesOrThreshold"][0]
        return expected_margin(
            tree, children[int(goes_right)], customer, known_features
        )
    margins = [
        expected_margin(tree, child, customer, known_features) for child in children
    ]
    return np.average(
        margins, weights=[child["impurityStats"][0] for child in children]
    )


def test_recency_is_the_most_important_feature(spark, datasets):
    ranking = to_pandas(
        plans.churn_feature_importance(
            spark, datasets["small"], settings=SMALL_MODEL_SETTINGS
        )
    )
    sorted_ranking = ranking.sort_values(
        ["importance", "feature"], ascending=[False, True]
    )
    assert sorted_ranking["rank"].tolist() == list(range(1, 8))
    assert (
        sorted_ranking.feature.iloc[0] == "recency"
        and sorted_ranking.importance.ge(0).all()
    )


def test_saved_model_scores_new_customers(spark, datasets):
    scored = to_pandas(
        plans.score_saved_churn_model(
            spark, datasets["small"], settings=SMALL_MODEL_SETTINGS
        )
    )
    assert scored.customer_id.is_unique
    assert scored.churn_label.eq(scored.recency >= 90).mean() >= 0.9


@pytest.mark.parametrize("recencies", [[], [1, 200]])
def test_churn_job_handles_empty_and_tiny_inputs(spark, store, recencies):
    customers = [
        (str(days), days, 1, 1.0, 1, 1, 1, "111", 3, "Hibernating")
        for days in recencies
    ]
    # With so few rows, subsampling leaves some trees with no training data.
    settings = Settings(boosting=BoostingParams(trees=12, row_sampling=0.5))
    scored = training.score_churn(
        store, spark.createDataFrame(customers, RFM.schema), settings
    )
    assert scored.where("churn_prob BETWEEN 0 AND 1").count() == len(recencies)
    assert all(
        math.isfinite(feature["importance"])
        for feature in store.reported("churn_feature_importance")
    )


@pytest.mark.parametrize("dataset", ["medium", "awkward"])
def test_churn_next_90_days_does_not_leak_post_cutoff_data(spark, datasets, dataset):
    lines = pd.read_parquet(f"{datasets[dataset]}/invoice_lines.parquet")
    cutoff = lines.invoice_ts.max() - pd.Timedelta(days=90)
    history = lines[lines.invoice_ts <= cutoff].groupby("customer_id")
    scored = (
        to_pandas(plans.churn_next_90_days(spark, datasets[dataset]))
        .set_index("customer_id")
        .sort_index()
    )
    assert (
        scored.recency.to_dict()
        == (cutoff - history.invoice_ts.max()).dt.days.to_dict()
    )
    assert scored.frequency.to_dict() == history.invoice.nunique().to_dict()
    assert scored.monetary.to_dict() == history.line_total.sum().round(2).to_dict()
    assert scored.churned.eq(
        ~scored.index.isin(lines.customer_id[lines.invoice_ts > cutoff])
    ).all()
    assert_stratified_split(scored)
    if len(scored) >= 1000:
        test_set = scored[scored.split == "test"]
        assert (
            brute_force.auc(test_set.churned, test_set.churn_prob)
            >= brute_force.auc(test_set.churned, test_set.recency) - 0.05
        )
