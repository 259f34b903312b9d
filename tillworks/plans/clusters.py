"""Customer clustering and evaluation of stored clusters."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.execution import run_concurrently, create_small_df
from tillworks.jobs import training
from tillworks.models import clusters
from tillworks.operators.cleaning import clean_lines
from tillworks.operators.customers import MEASURES, customer_measures, build_rfm_table
from tillworks.sources.store import Store
from tillworks.sources.tables import RAW_LINES


def customer_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster all customers into six named segments, and save the model and the clustered table."""
    rfm = build_rfm_table(Store(spark, data_dir).sales())
    clustered = training.segment_customers(Store.for_output(spark, output_dir), rfm)
    return clustered.select("customer_id", *MEASURES, "cluster", "cluster_label")


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised RFM features used for clustering."""
    return clusters.standardized_measures(_load_customer_measures(spark, data_dir))


def cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and silhouette score for k = 2 to 10, and flag the k with the best separation."""
    scores = clusters.compare_clusterings(
        _load_customer_measures(spark, data_dir)
    ).scores()
    return create_small_df(
        spark, scores, "k int, inertia double, silhouette double, is_best boolean"
    )


def assign_saved_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a cluster model on the sales table, then reload it to cluster customers in the new raw lines."""
    model_path = Store.for_output(spark, output_dir).path(training.CLUSTER_MODEL)
    _, incoming_customers = run_concurrently(
        spark,
        lambda: clusters.train_clusters(_load_customer_measures(spark, data_dir)).save(
            spark, model_path
        ),
        lambda: customer_measures(
            clean_lines(Store(spark, data_dir).read(RAW_LINES, spread=True))
        ),
    )
    return clusters.ClusterModel.load(spark, model_path).assign(incoming_customers)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score for each stored cluster and overall."""
    return clusters.cluster_separation(
        Store(spark, data_dir).clustered_customers(), "cluster_no"
    )


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean RFM measures of each stored cluster, labelled by its mean spend rank."""
    return clusters.describe_clusters(
        Store(spark, data_dir).clustered_customers(), "cluster_no"
    )


def _load_customer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_measures(Store(spark, data_dir).sales())
