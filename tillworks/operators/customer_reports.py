"""Summary reports and lookups on a customer table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    floor,
    least,
    lit,
    lower,
    median,
    try_divide,
)

from tillworks.functions.columns import first_match, alias_columns, column_or_null
from tillworks.functions.numbers import (
    to_cents,
    clamp,
    zero_if_null,
    rounded,
    rounded_mean,
    rounded_mean_money,
    sum_money,
)
from tillworks.functions.text import WHITE_SPACE, stripped
from tillworks.operators.customers import MEASURES
from tillworks.operators.evaluation import predicted_class
from tillworks.operators.grouping import ALL, salted_left_join, with_share
from tillworks.operators.ordering import top
from tillworks.settings import CHURN_DAYS, require_between

# Minimum churn probability for each risk level in a churn response.
RISK_LEVELS = {"High": 0.8, "Medium": 0.5}

# Minimum churn probability for a customer to count as high risk in the KPIs.
HIGH_RISK_KPI = 0.7

MAX_LISTED_CUSTOMERS = 5000


def mean_measures() -> list[Column]:
    """Return aggregate expressions for the exact mean recency, frequency and spend, rounded to one decimal place."""
    customer_count = count("*")
    return alias_columns(
        avg_recency=rounded_mean(F.sum("recency"), customer_count, places=1),
        avg_frequency=rounded_mean(F.sum("frequency"), customer_count, places=1),
        avg_monetary=rounded_mean_money(
            F.sum(to_cents("monetary")), customer_count, places=1
        ),
    )


def measure_summary(customers: DataFrame) -> DataFrame:
    """Return one row with the customer count, mean and median recency, and mean and maximum frequency and spend."""
    agg_exprs = alias_columns(
        customers=count("*"),
        mean_recency=avg("recency"),
        # An exact median keeps one counter per distinct value. Recency is in whole days, so its cardinality is low.
        median_recency=median("recency"),
        mean_frequency=avg("frequency"),
        max_frequency=F.max("frequency"),
        mean_monetary=try_divide(sum_money("monetary"), count("*")),
        max_monetary=F.max("monetary"),
    )
    return customers.agg(*agg_exprs)


def segment_shares(customers: DataFrame) -> DataFrame:
    """Return the customer count and share per segment, largest first."""
    counts_df = customers.groupBy("segment").agg(count("*").alias("customers"))
    return with_share(counts_df, "customers").orderBy(desc("customers"), "segment")


def segment_profiles(customers: DataFrame) -> DataFrame:
    """Return the customer count, share and mean RFM measures per segment."""
    segments_df = customers.groupBy("segment").agg(
        count("*").alias("customers"), *mean_measures()
    )
    return with_share(segments_df, "customers").select(
        "segment", "customers", "share", "avg_recency", "avg_frequency", "avg_monetary"
    )


def churn_rates(labelled_df: DataFrame, *by: Column | str) -> DataFrame:
    """Return the customer count, churned count and churn rate, overall or per group."""
    agg_exprs = alias_columns(
        customers=count("*"),
        churned=zero_if_null(F.sum("churned")),
        churn_rate=avg("churned"),
    )
    return labelled_df.groupBy(*by).agg(*agg_exprs)


def segment_kpis(customers: DataFrame) -> DataFrame:
    """Return the KPIs per segment, plus an 'All' row covering every customer."""
    agg_exprs = alias_columns(
        customers=count("*"),
        avg_monetary=try_divide(sum_money("monetary"), count("*")),
        avg_recency=avg("recency"),
        avg_frequency=avg("frequency"),
        high_churn_risk=count_if(
            column_or_null(customers, "churn_prob", "double") >= HIGH_RISK_KPI
        ),
    )
    segments_df = (
        customers.filter(col("segment") != ALL).groupBy("segment").agg(*agg_exprs)
    )
    return segments_df.unionByName(customers.agg(lit(ALL).alias("segment"), *agg_exprs))


def histogram(
    customers: DataFrame, measure: str, low: float, high: float, bins: int
) -> DataFrame:
    """Count customers per equal-width bin, including empty bins. Out-of-range values are clamped to the outer bins."""
    value = column_or_null(customers, measure, "double")
    bin_index = floor((value - low) * bins / (high - low))
    binned_df = customers.filter(value.isNotNull()).select(
        clamp(bin_index, 0, bins - 1).alias("bin"), lit(1).alias("hit")
    )
    all_bins_df = customers.sparkSession.range(0, bins, 1, 1).select(
        col("id").alias("bin"), lit(0).alias("hit")
    )
    counts_df = (
        binned_df.unionByName(all_bins_df)
        .groupBy("bin")
        .agg(F.sum("hit").alias("customers"))
    )
    bin_cols = alias_columns(
        measure=lit(measure),
        bin=col("bin").cast("int"),
        bin_lower=low + col("bin") * (high - low) / bins,
        bin_upper=low + (col("bin") + 1) * (high - low) / bins,
    )
    return counts_df.select(*bin_cols, "customers")


def likeliest_to_churn(customers: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top customers ranked by churn probability. The result is empty if the table has no scores."""
    segment = column_or_null(customers, "segment", "string")
    score = column_or_null(customers, "churn_prob", "double")
    scored_df = customers.select("customer_id", *MEASURES, segment, score).dropna(
        subset="churn_prob"
    )
    return top(scored_df, limit, desc("churn_prob"), "customer_id")


def list_segment(
    customers: DataFrame, segment: str | None = None, limit: int = 100
) -> DataFrame:
    """List the first customers by id, with matched and returned counts. The segment filter is case-insensitive."""
    require_between("limit", limit, 1, MAX_LISTED_CUSTOMERS)
    matched_df = customers.select(
        "customer_id",
        column_or_null(customers, "segment", "string"),
        *MEASURES,
        column_or_null(customers, "rfm_total", "int"),
        column_or_null(customers, "churn_prob", "double"),
    )
    if segment is not None:
        matched_df = matched_df.filter(lower("segment") == segment.lower())
    limited_df = (
        matched_df.orderBy("customer_id")
        .limit(limit)
        .withColumn("matched_count", matched_df.agg(count("*")).scalar())
    )
    return limited_df.withColumn("returned_count", least("matched_count", lit(limit)))


def build_churn_responses(
    customers: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Build the churn response for each customer, falling back to a recency rule when no score is stored."""
    fallback_probability = (col("recency") >= churn_days).cast("double")
    probability = coalesce(
        column_or_null(customers, "churn_prob", "double"), fallback_probability
    )
    response_cols = alias_columns(
        churn_prob=probability,
        churn_label=predicted_class(probability),
        risk_level=first_match(
            [
                (level, probability >= threshold)
                for level, threshold in RISK_LEVELS.items()
            ],
            "Low",
        ),
        segment=coalesce(
            column_or_null(customers, "segment", "string"), lit("Unknown")
        ),
        recency_days=col("recency"),
    )
    return customers.select("customer_id", *response_cols, "frequency", "monetary")


def look_up_customer(
    customers: DataFrame, customer_id: str, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return a one-row response for an id, as in ``answer_requests``. The id filter is pushed down to the scan."""
    responses_df = build_churn_responses(
        customers.filter(col("customer_id") == customer_id.strip(WHITE_SPACE)),
        churn_days,
    )
    responses_df = responses_df.drop("customer_id").withColumns(
        {"churn_prob": rounded("churn_prob", 4), "monetary": rounded("monetary")}
    )
    lookup_cols = alias_columns(customer_id=lit(customer_id), found=count("*") > 0)
    return responses_df.agg(
        *lookup_cols, *[first(name).alias(name) for name in responses_df.columns]
    )


def answer_requests(
    requests: DataFrame, customers: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return one response per distinct request, joined on the trimmed id. Unknown ids get ``found`` false and nulls."""
    keyed_requests_df = requests.select(
        "request_id", "customer_id", stripped("customer_id").alias("id")
    )
    responses_df = build_churn_responses(customers, churn_days).withColumnRenamed(
        "customer_id", "id"
    )
    joined_df = salted_left_join(
        keyed_requests_df.distinct(),
        responses_df,
        key="id",
        row_id="request_id",
        keys_like=keyed_requests_df,
    )
    found = col("risk_level").isNotNull().alias("found")
    return joined_df.select(
        "request_id", "customer_id", found, *responses_df.drop("id").columns
    )
