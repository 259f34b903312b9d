"""Tests for the toxicity classifier chain. All abusive words in this file are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import rows, to_pandas
from tillworks.llm import toxicity

INSULTS = ["grawk", "snorb", "blÖrf", "quuxy"]
THREATS = ["zapyou", "whomp"]
CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def corpus(spark):
    rng, texts, labels = Random(0), [], []
    for doc_id in range(900):
        insult = rng.random() < 0.15
        threat = rng.random() < 0.1
        abuse = rng.sample(INSULTS, 2) * insult + rng.sample(THREATS, 1) * threat
        abuse = rng.choice([str.lower, str.upper])(", ".join(abuse))
        texts.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.randint(5, 150))} {abuse}! {generate_text(-doc_id, 5)}",
            )
        )
        labels.append(
            (
                doc_id,
                int(insult),
                None if doc_id % 7 == 0 else int(threat),
                int(insult or threat),
            )
        )
    return table(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def chain(corpus):
    documents, labels = corpus
    return toxicity.fit_chain(documents, labels.where("doc_id < 700"), CATEGORIES)


def test_holdout_accuracy_meets_threshold_for_each_category(corpus, chain):
    documents, labels = corpus
    scored = to_pandas(
        chain.predict(documents).join(labels.where("doc_id >= 700"), "doc_id")
    ).dropna(subset="threat")
    for category in CATEGORIES:
        assert ((scored[f"p_{category}"] >= 0.5) == scored[category]).mean() >= 0.99


def test_final_model_uses_both_upstream_probabilities(chain):
    assert [
        len(weights) - len(chain.weights["insult"])
        for weights in chain.weights.values()
    ] == [0, 1, 2]
    assert chain.weights["toxic"][-2:].min() > 0.5


def test_downstream_models_train_on_out_of_fold_probabilities_of_capped_sample(
    corpus, monkeypatch
):
    fit_calls = []
    original_fit_link = toxicity._fit_link

    def spy_fit_link(features, target, train_mask, *args):
        fit_calls.append(
            (
                features,
                train_mask,
                original_fit_link(features, target, train_mask, *args),
            )
        )
        return fit_calls[-1][2]

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    toxicity.fit_chain(*corpus, ["insult", "toxic"], max_rows=100)
    _, *folds, (last_features, _, _) = fit_calls
    assert (
        len(last_features.dense) == 100
        and (sum(~train_mask for _, train_mask, _ in folds) == 1).all()
    )
    for features, train_mask, weights in folds:
        assert np.array_equal(
            last_features.dense[~train_mask, -1],
            features.probabilities(weights)[~train_mask],
        )


def test_predict_handles_edge_cases_and_does_not_truncate_long_text(spark, chain):
    texts = [
        *make_edge_case_rows(),
        (1, f"{generate_text(1, 20_000)} {' '.join(INSULTS)}"),
    ]
    scored = chain.predict(table(spark, texts, clashing=True))
    assert scored.where(col("p_toxic").between(0, 1)).count() == len(texts)
    assert rows(scored.where("p_toxic >= 0.5"), "doc_id") == [(1,)]
    assert rows(scored.where("doc_id BETWEEN 9001 AND 9003"), "p_toxic") == [(0,)] * 3
    assert_columns_preserved(scored, "p_toxic")
    assert chain.predict(table(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "labels",
    [[], [(9001, 0, None, 0), (9008, 0, 0, 0), (9008, 0, 0, None), (None, 1, 1, 1)]],
)
def test_predicts_zero_toxicity_without_positive_examples(spark, labels):
    documents = table(spark, make_edge_case_rows(), clashing=True)
    model = toxicity.fit_chain(
        documents, spark.createDataFrame(labels, LABELS_SCHEMA), CATEGORIES
    )
    assert set(rows(model.predict(documents), "p_toxic")) == {(0,)}
