"""Churn queries: labelling, model training, feature attribution, and lookups of stored scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillworks.execution import materialize, run_concurrently
from tillworks.jobs import training
from tillworks.models import attribution, churn
from tillworks.operators import customer_reports, customers, evaluation
from tillworks.operators.cleaning import clean_lines
from tillworks.operators.sampling import with_split
from tillworks.settings import Settings
from tillworks.sources.store import Store
from tillworks.sources.tables import CHURN_REQUESTS, RAW_LINES


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train the boosted classifier and a linear baseline, score every customer, and save the model and scores."""
    scored = training.score_churn(
        Store.for_output(spark, output_dir), _build_rfm(spark, data_dir), settings
    )
    return scored.select(
        "customer_id", "recency", "churned", "split", "churn_prob", "churn_label"
    )


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature table used to train the churn models."""
    return churn.feature_table(customers.with_churned(_build_rfm(spark, data_dir)))


def churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-balanced logistic regression baseline and score every customer."""
    dataset = training.prepare_churn_dataset(_build_rfm(spark, data_dir))
    scored = churn.train_logistic(dataset).score(dataset)
    auc = lit(churn.held_out_auc(scored)).cast("double").alias("test_auc")
    return scored.select("customer_id", "churned", "split", "churn_prob", auc)


def churn_attributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute each feature's log-odds contribution to every customer's churn score."""
    model_path = Store.for_output(spark, output_dir).path(training.CHURN_MODEL)
    return attribution.explain_saved_model(
        _train_and_save(spark, data_dir, model_path, settings), model_path
    )


def churn_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rank the churn model's features by mean absolute contribution."""
    return attribution.rank_features(
        churn_attributions(spark, data_dir, output_dir, settings)
    )


def score_saved_churn_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train and save a churn model on the sales table, then reload it to score the customers in the new raw lines."""
    model_path = Store.for_output(spark, output_dir).path(training.CHURN_MODEL)
    _, incoming_customers = run_concurrently(
        spark,
        lambda: _train_and_save(spark, data_dir, model_path, settings),
        lambda: customers.build_rfm_table(
            clean_lines(Store(spark, data_dir).read(RAW_LINES, spread=True))
        ),
    )
    scored = churn.with_decision(
        churn.BoostedModel.load(spark, model_path).score(incoming_customers)
    )
    return scored.select("customer_id", "recency", "churn_prob", "churn_label")


def churn_next_90_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict who makes no purchase in the last 90 days, using only pre-cutoff features to prevent label leakage."""
    outcomes = customers.outcomes_after_cutoff(Store(spark, data_dir).sales(), days=90)
    dataset = with_split(materialize(outcomes))
    return churn.train_logistic(dataset).score(dataset)


def churn_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churned customer count and churn rate, grouped by each customer's main country."""
    lines = Store(spark, data_dir).sales()
    last_purchases = lines.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_ts")
    )
    labelled = customers.with_main_country(
        customers.with_churned(customers.with_recency(last_purchases)), lines
    )
    return customer_reports.churn_rates(
        labelled.fillna({"country": "Unknown"}), "country"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, stratified 80/20 split of the stored customers that have a churn label."""
    return with_split(
        Store(spark, data_dir).customers().select("customer_id", "churned").dropna()
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of the stored churn scores, per segment and overall."""
    return evaluation.area_under_roc_by_segment(Store(spark, data_dir).customers())


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for the stored churn predictions."""
    return evaluation.class_report(Store(spark, data_dir).customers())


def top_churn_risks(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the stored customers with the highest churn probability."""
    return customer_reports.likeliest_to_churn(
        Store(spark, data_dir).customers(), limit
    )


def churn_risk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up churn risk for a batch of requests in the stored customer table."""
    source = Store(spark, data_dir)
    return customer_reports.answer_requests(
        source.read(CHURN_REQUESTS), source.customers()
    )


def customer_lookup(
    spark: SparkSession, data_dir: str, customer_id: str = " D42 "
) -> DataFrame:
    """Look up one customer's churn risk, segment and RFM measures in the stored customer table."""
    return customer_reports.look_up_customer(
        Store(spark, data_dir).customers(), customer_id
    )


def _build_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.build_rfm_table(Store(spark, data_dir).sales())


def _train_and_save(
    spark: SparkSession, data_dir: str, model_path: str, settings: Settings
) -> DataFrame:
    """Train and save the boosted model on the customers in the sales table, and return the labelled dataset."""
    dataset = training.prepare_churn_dataset(
        _build_rfm(spark, data_dir), settings.churn_days
    )
    churn.train_boosted(dataset, boosting=settings.boosting).save(spark, model_path)
    return dataset
