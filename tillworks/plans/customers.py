"""Customer tables, RFM segmentation, and reports on stored customers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import features
from tillworks.operators import customer_reports, customers
from tillworks.operators.cleaning import clean_lines
from tillworks.operators.customers import MEASURES
from tillworks.operators.sampling import sample_rows
from tillworks.sources.store import Store
from tillworks.sources.tables import RAW_LINES

MID_2011 = datetime(2011, 6, 1)


def customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the RFM table: recency, frequency and monetary value, their scores, and one of nine segments."""
    return features.build_rfm(
        Store.for_output(spark, output_dir), Store(spark, data_dir).sales()
    )


def customer_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the alternative customer table: five segments, order averages and main country."""
    return features.build_profiles(
        Store.for_output(spark, output_dir), Store(spark, data_dir).sales()
    )


def rfm_at_snapshot(
    spark: SparkSession, data_dir: str, snapshot: datetime = MID_2011
) -> DataFrame:
    """Return each customer's RFM measures, with recency relative to ``snapshot``."""
    rfm = customers.with_recency(
        customers.customer_totals(Store(spark, data_dir).sales()), snapshot
    )
    return rfm.select("customer_id", "last_ts", *MEASURES)


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all customers in one row: mean and median recency, and mean and maximum frequency and spend."""
    return customer_reports.measure_summary(
        customers.customer_measures(Store(spark, data_dir).sales())
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries, avoiding the cost of a global sort."""
    scored = customers.with_approximate_scores(
        customers.customer_measures(Store(spark, data_dir).sales())
    )
    return scored.drop("rfm_score", "rfm_total")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines and return each segment's customer count, share and mean RFM measures."""
    sales = clean_lines(Store(spark, data_dir).read(RAW_LINES, spread=True))
    return customer_reports.segment_profiles(customers.build_rfm_table(sales))


def segment_migration(
    spark: SparkSession, data_dir: str, since: datetime = MID_2011
) -> DataFrame:
    """Summarise transitions from customers' segments as of ``since`` to their current segments."""
    return customers.segment_transitions(Store(spark, data_dir).sales(), since)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and share of each segment in the stored customer table."""
    return customer_reports.segment_shares(Store(spark, data_dir).customers())


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    segment: str | None = "champions",
    limit: int = 100,
) -> DataFrame:
    """Return the first ``limit`` stored customers in a segment, with the total match count."""
    return customer_reports.list_segment(
        Store(spark, data_dir).customers(), segment, limit
    )


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, mean RFM measures and high churn risk count per segment and for 'All'."""
    return customer_reports.segment_kpis(Store(spark, data_dir).customers())


def customer_sample(spark: SparkSession, data_dir: str, size: int = 2000) -> DataFrame:
    """Return a reproducible random sample of stored customers, small enough to plot."""
    return sample_rows(
        Store(spark, data_dir).customers().select("customer_id", *MEASURES, "segment"),
        size,
    )


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per churn probability bin and per total RFM score."""
    scored = Store(spark, data_dir).customers()
    churn_histogram = customer_reports.histogram(
        scored, "churn_prob", low=0, high=1, bins=30
    )
    return churn_histogram.unionByName(
        customer_reports.histogram(scored, "rfm_total", low=3, high=16, bins=13)
    )
