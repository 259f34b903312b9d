"""Customer recency, frequency and monetary (RFM) measures, scores, segments and churn labels.

Invoice lines are reduced by partial aggregation only, so even a customer with a third of all lines causes no skew.
Scores compare each customer with four cut points per measure, which avoids joining ranks back to the customer table.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    when,
)

from tillworks.execution import materialize, run_concurrently
from tillworks.functions.columns import first_match, alias_columns
from tillworks.functions.dates import timestamp_ntz_literal, elapsed_days
from tillworks.functions.numbers import (
    to_cents,
    rounded_mean,
    rounded_mean_money,
    sum_money,
)
from tillworks.operators.grouping import mode_by_key
from tillworks.operators.ordering import find_rows_at_ranks, sorts_after
from tillworks.settings import CHURN_DAYS

MEASURES = ("recency", "frequency", "monetary")
QUINTILES = (0.2, 0.4, 0.6, 0.8)

# Minimum R, F and M scores per segment. Each customer is assigned the first matching segment.
NINE_SEGMENT_THRESHOLDS = {
    "Champions": (4, 4, 1),
    "Loyal Customers": (3, 3, 1),
    "Recent Customers": (4, 1, 1),
    "Potential Loyalists": (3, 1, 1),
    "Customers Needing Attention": (2, 2, 1),
    "About to Sleep": (2, 1, 1),
    "Cant Lose Them": (1, 4, 1),
    "At Risk": (1, 3, 1),
    "Hibernating": (1, 1, 1),
}
FIVE_SEGMENT_THRESHOLDS = {
    "Champions": (4, 4, 4),
    "Loyal": (3, 3, 1),
    "Potential Loyal": (3, 1, 1),
    "At-Risk": (1, 3, 1),
    "Lost": (1, 1, 1),
}


def customer_totals(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the last purchase time, distinct invoice count, spend and any ``extra_aggs`` per customer."""
    agg_exprs = alias_columns(
        last_ts=F.max("invoice_ts"),
        frequency=count_distinct("invoice"),
        monetary=sum_money("line_total"),
    )
    return lines.groupBy("customer_id").agg(*agg_exprs, *extra_aggs)


def with_recency(totals_df: DataFrame, snapshot: datetime | None = None) -> DataFrame:
    """Add ``recency``: whole days from ``last_ts`` to the snapshot (default: a day after the latest purchase overall).

    An explicit snapshot does not filter rows, so a purchase after it gives a negative recency.
    """
    if snapshot is None:
        totals_df = materialize(totals_df)
        snapshot_ts = timestamp_ntz_literal(
            totals_df.agg(F.max("last_ts")).first()[0]
        ) + lit(timedelta(days=1))
    else:
        snapshot_ts = timestamp_ntz_literal(snapshot)
    return totals_df.withColumn("recency", elapsed_days("last_ts", snapshot_ts))


def customer_measures(lines: DataFrame, snapshot: datetime | None = None) -> DataFrame:
    """Return ``customer_id, recency, frequency, monetary`` for each customer."""
    return with_recency(customer_totals(lines), snapshot).select(
        "customer_id", *MEASURES
    )


def with_rank_scores(measures_df: DataFrame) -> DataFrame:
    """Score each measure from 1 to 5 by rank quintile, breaking ties by customer id."""
    return _with_scores(measures_df, _rank_bins(measures_df, MEASURES))


def with_recency_value_scores(measures_df: DataFrame) -> DataFrame:
    """Score like ``with_rank_scores``, but bin recency by value quintile so that equal values get equal scores."""
    # An exact percentile keeps one counter per distinct value. Recency is in whole days, so its cardinality is low.
    edges = measures_df.agg(percentile("recency", QUINTILES)).first()[0]
    bins = _rank_bins(measures_df, ("frequency", "monetary"))
    return _with_scores(measures_df, bins | {"recency": _value_bin("recency", edges)})


def with_approximate_scores(measures_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Score by approximate quintiles, which avoids a sort. The relative rank error is at most ``1 / accuracy``."""
    edges = measures_df.agg(
        *[percentile_approx(name, QUINTILES, accuracy).alias(name) for name in MEASURES]
    ).first()
    return _with_scores(
        measures_df, {name: _value_bin(name, edges[name]) for name in MEASURES}
    )


def with_segment(
    scored_df: DataFrame,
    thresholds: dict[str, tuple[int, int, int]] = NINE_SEGMENT_THRESHOLDS,
) -> DataFrame:
    """Add ``segment``: the first segment whose minimum scores the customer meets."""
    rules = [
        (
            name,
            (col("r_score") >= min_r)
            & (col("f_score") >= min_f)
            & (col("m_score") >= min_m),
        )
        for name, (min_r, min_f, min_m) in thresholds.items()
    ]
    return scored_df.withColumn("segment", first_match(rules))


def with_churned(customers: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Add ``churned``: 1 for customers with no purchase for at least ``churn_days``, else 0."""
    return customers.withColumn("churned", (col("recency") >= churn_days).cast("int"))


def build_rfm_table(lines: DataFrame) -> DataFrame:
    """Build the customer table with RFM measures, rank-based scores and one of nine segments."""
    return with_segment(with_rank_scores(customer_measures(lines)))


def build_profile_table(lines: DataFrame) -> DataFrame:
    """Build the alternative customer table: value-based recency score, five segments, order averages, main country."""
    has_invoice = col("invoice").isNotNull()
    order_count = count_distinct("invoice")
    order_averages = alias_columns(
        avg_order_value=rounded_mean_money(
            F.sum(when(has_invoice, to_cents("line_total"))), order_count
        ),
        avg_items_per_order=rounded_mean(
            F.sum(when(has_invoice, col("quantity"))), order_count, places=1
        ),
    )
    measures_df = with_recency(customer_totals(lines, *order_averages)).drop("last_ts")
    return with_main_country(
        with_segment(with_recency_value_scores(measures_df), FIVE_SEGMENT_THRESHOLDS),
        lines,
    )


def with_main_country(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the most frequent ``country`` among each customer's invoice lines."""
    return customers.join(
        mode_by_key(lines, "customer_id", "country"), "customer_id", "left"
    )


def segment_transitions(lines: DataFrame, since: datetime) -> DataFrame:
    """Return the customer count and spend by segment as of ``since`` ('New' if none) and current segment."""
    earlier_lines = lines.filter(col("invoice_ts") < timestamp_ntz_literal(since))
    previous_df, current_df = run_concurrently(
        lines.sparkSession,
        lambda: build_rfm_table(earlier_lines),
        lambda: build_rfm_table(lines),
    )
    transitions_df = current_df.join(
        previous_df.select("customer_id", col("segment").alias("earlier")),
        "customer_id",
        "left",
    )
    group_cols = alias_columns(
        from_segment=coalesce("earlier", lit("New")), to_segment=col("segment")
    )
    return transitions_df.groupBy(*group_cols).agg(
        *alias_columns(customers=count("*"), monetary=sum_money("monetary"))
    )


def outcomes_after_cutoff(lines: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Return the RFM measures as of ``days`` before the latest sale, with ``churned`` set to 1 if no purchase followed.

    Unlike in ``with_churned``, the label is not derived from the measures, which avoids target leakage.
    """
    latest_ts = lines.agg(F.max("invoice_ts")).first()[0]
    cutoff = timestamp_ntz_literal(latest_ts) - lit(timedelta(days=days))
    in_feature_window = col("invoice_ts") <= cutoff
    masked_df = lines.select(
        "customer_id",
        *[
            when(in_feature_window, col(name)).alias(name)
            for name in ("invoice", "invoice_ts", "line_total")
        ]
    )
    churn_label = (count("invoice_ts") == count("*")).cast("int").alias("churned")
    totals_df = customer_totals(masked_df, churn_label).filter(
        col("last_ts").isNotNull()
    )
    return totals_df.withColumn("recency", elapsed_days("last_ts", cutoff)).select(
        "customer_id", *MEASURES, "churned"
    )


def _rank_bins(
    measures_df: DataFrame, measure_names: Iterable[str]
) -> dict[str, Column]:
    """Bin each measure at the quintiles of the ranks 1..n. ``ntile`` would size the bins differently."""

    def get_boundary_ranks(size: int) -> list[int]:
        return [1 + quintile * (size - 1) // 5 for quintile in range(1, 5)]

    measure_cols = {name: col(name).cast("double") for name in measure_names}
    unpivoted_df = measures_df.select(
        "customer_id",
        posexplode(array(*measure_cols.values())).alias("measure", "value"),
    )
    selections = find_rows_at_ranks(
        unpivoted_df, ["value", "customer_id"], get_boundary_ranks, by="measure"
    )
    bins = {}
    for position, (name, value) in enumerate(measure_cols.items()):
        boundary_rows = selections[position].rows if selections else []
        bins[name] = _bin_index(
            sorts_after(row, value=value, customer_id="customer_id")
            for row in boundary_rows
        )
    return bins


def _value_bin(name: str, edges: list[float] | None) -> Column:
    return _bin_index(col(name) > edge for edge in edges or [])


def _bin_index(above_edge_flags: Iterable[Column]) -> Column:
    return sum((flag.cast("int") for flag in above_edge_flags), lit(1))


def _with_scores(measures_df: DataFrame, bins: dict[str, Column]) -> DataFrame:
    scores = {
        "r_score": 6 - bins["recency"],
        "f_score": bins["frequency"],
        "m_score": bins["monetary"],
    }
    combined_scores = {
        "rfm_score": concat_ws("", *scores),
        "rfm_total": sum(map(col, scores)),
    }
    return measures_df.withColumns(scores).withColumns(combined_scores)
