"""Test reports against hand-computed results on small inputs, covering ties, nulls and boundary values."""

import json
from datetime import datetime, timedelta

import pytest

from tests.support import make_invoice_line, rows
from tillworks.plans import churn, customers, forecasts, inventory, monitoring, sales
from tillworks.sources.store import MissingInputError
from tillworks.sources.tables import (
    INVOICE_LINES,
    METRIC_LOGS,
    RFM,
    SAVED_FORECASTS,
    SCORED_CUSTOMERS,
)


@pytest.fixture
def given(spark, store):
    """Provide a function that writes records to an input table and returns the data directory."""

    def write_table(table, *records):
        store.write(table, spark.createDataFrame(list(records), table.schema))
        return store.root

    return write_table


def make_customer(customer_id, **overrides):
    return {
        "customer_id": customer_id,
        "recency": 1,
        "frequency": 2,
        "monetary": 3.5,
    } | overrides


@pytest.fixture
def five_skus(given):
    """Write SKUs with mean demands of 1, 2, 4, 10 and 10 (median 4; 75th and 95th percentiles both 10)."""
    next_day = datetime(2010, 1, 2)
    return given(
        INVOICE_LINES,
        make_invoice_line(stock_code="slow", quantity=1, description=None),
        *[make_invoice_line(stock_code="twice", quantity=1)] * 2,
        make_invoice_line(stock_code="middle", quantity=4),
        make_invoice_line(stock_code="b", quantity=10),
        make_invoice_line(stock_code="a", quantity=8, description=None),
        make_invoice_line(
            stock_code="a", quantity=6, invoice_ts=next_day, description="Vase"
        ),
        make_invoice_line(
            stock_code="a", quantity=6, invoice_ts=next_day, description="Jug"
        ),
        make_invoice_line(stock_code=None, quantity=99),
    )


def test_inventory_table_ranks_within_tier_and_breaks_ties_by_stock_code(
    spark, five_skus
):
    result = inventory.inventory_table(spark, five_skus, limit=3)
    assert rows(result, "tier_filter", "rank", "stock_code") == [
        *[("All", 1, "a"), ("All", 2, "b"), ("All", 3, "middle")],
        *[
            ("High", 1, "a"),
            ("High", 2, "b"),
            ("Low", 1, "twice"),
            ("Low", 2, "slow"),
            ("Medium", 1, "middle"),
        ],
    ]
    # The sample standard deviation of 8 and 12 is 2.83, so safety stock is 1.645 * 2.83 * sqrt(7) = 12.3.
    assert set(
        rows(
            result.filter("stock_code = 'a'"),
            "description",
            "safety_stock",
            "total_sold",
        )
    ) == {("Jug", 12, 20)}


def test_high_risk_skus_are_selected_by_demand_and_ordered_by_reorder_point(
    spark, five_skus
):
    assert rows(inventory.top_high_risk_skus(spark, five_skus)) == [
        (1, "b", 10, 70),
        (2, "a", 10, 82),
    ]
    assert rows(inventory.top_high_risk_skus(spark, five_skus, limit=1)) == [
        (1, "a", 10, 82)
    ]


def test_skus_at_outlier_threshold_are_excluded(spark, five_skus):
    assert rows(inventory.inventory_without_outliers(spark, five_skus)) == [
        ("middle", "Mug", 4, 28, 4, "Medium"),
        ("slow", None, 1, 7, 1, "Low"),
        ("twice", "Mug", 2, 14, 2, "Low"),
    ]


def test_segment_migration_reflects_orders_since_cutoff(spark, given):
    def make_order(customer_id, month):
        return make_invoice_line(
            customer_id=customer_id,
            invoice=f"{customer_id}{month}",
            invoice_ts=datetime(2011, month, 1),
        )

    # Before June: a is R1 F1, b is R5 F5. Full history: a is R5 F5, b is R1 F3, c (first order at the cutoff) is R3 F1.
    orders = [
        make_order("a", 1),
        make_order("b", 2),
        make_order("b", 3),
        make_order("c", 6),
        make_order("a", 7),
        make_order("a", 8),
    ]
    assert rows(customers.segment_migration(spark, given(INVOICE_LINES, *orders))) == [
        ("Champions", "At Risk", 1, 30.6),
        ("Hibernating", "Champions", 1, 45.9),
        ("New", "Potential Loyalists", 1, 15.3),
    ]


def test_customer_churns_at_exactly_90_days_and_is_counted_in_one_country(spark, given):
    def make_order(customer_id, country, **offset):
        return make_invoice_line(
            customer_id=customer_id,
            country=country,
            invoice_ts=datetime(2011, 6, 1) - timedelta(**offset),
        )

    data_dir = given(
        INVOICE_LINES,
        *[make_order("tied", country, days=89) for country in ("a", "B")],
        *[
            make_order("almost", country, days=89, seconds=-1)
            for country in ("B", None, None)
        ],
        make_order("nowhere", None),
    )
    assert rows(churn.churn_rate_by_country(spark, data_dir)) == [
        ("B", 2, 1, 0.5),
        ("Unknown", 1, 0, 0),
    ]


def test_histogram_bins_are_right_open_except_the_last(spark, given):
    scores = [(0.0, 3), (0.4999, 3), (0.5, None), (1.0, 15), (0.97, None), (None, 4)]
    scored = [
        make_customer(str(i), churn_prob=score, rfm_total=total)
        for i, (score, total) in enumerate(scores)
    ]
    bins = customers.score_histograms(spark, given(SCORED_CUSTOMERS, *scored))
    assert bins.count() == 43
    assert rows(bins.filter("customers > 0"), "measure", "bin", "customers") == [
        *[
            ("churn_prob", 0, 1),
            ("churn_prob", 14, 1),
            ("churn_prob", 15, 1),
            ("churn_prob", 29, 2),
        ],
        *[("rfm_total", 0, 2), ("rfm_total", 1, 1), ("rfm_total", 12, 1)],
    ]


def test_dimension_values_are_distinct_and_sorted_by_code_point(spark, given):
    given(
        SCORED_CUSTOMERS,
        *[
            make_customer(str(i), segment=name)
            for i, name in enumerate(["lost", "Lost", None])
        ],
    )
    lines = [make_invoice_line(country=name) for name in ("é", "z", " z", "z", None)]
    data_dir = given(
        INVOICE_LINES,
        *lines,
        make_invoice_line(country=None, invoice_ts=datetime(2009, 12, 31, 23, 59, 59)),
    )
    assert rows(sales.dimension_values(spark, data_dir)) == [
        *[("country", " z", 1), ("country", "z", 2), ("country", "é", 3)],
        *[
            ("segment", "Lost", 1),
            ("segment", "lost", 2),
            ("year", "2009", 1),
            ("year", "2010", 2),
        ],
    ]


def test_forecast_kpis_count_unparseable_values_but_skip_invalid_dates(spark, given):
    records = [
        (1, "2011-02-28", "actual", None),
        (1, "2011-02-29", "forecast", "500"),
        (1, "2011-03-01", "forecast", "-2"),
        (1, "2011-03-02", "forecast", "NaN"),
        (1, "2011-03-03", "forecast", "7"),
        (1, "2011-03-04", "forecast", "900"),
        (2, "2011-03-01", "actual", "4"),
        (3, "soon", "actual", "4"),
    ]
    data_dir = given(
        SAVED_FORECASTS,
        *[dict(zip(["series_id", "ds", "row_type", "yhat"], row)) for row in records],
    )
    assert rows(forecasts.forecast_kpis(spark, data_dir, days=3)) == [
        (1, 1, 3, 2.5, 7),
        (2, 1, 0, None, None),
    ]


def test_lines_at_cutoff_timestamp_belong_to_reference_set(spark, given):
    # The cutoff is the fourth of six timestamps, tied with the fifth. The reference quantities have a stddev of 2.
    day_units = [(1, 1), (2, 1), (3, 1), (4, 1), (4, 6), (5, 6)]
    lines = [
        make_invoice_line(invoice_ts=datetime(2010, 1, day), quantity=units, price=2.0)
        for day, units in day_units
    ]
    assert rows(monitoring.sales_line_drift(spark, given(INVOICE_LINES, *lines))) == [
        ("line_total", 5, 1, pytest.approx(0.8), pytest.approx(2), True),
        ("price", 5, 1, 0, 0, False),
        ("quantity", 5, 1, pytest.approx(0.8), pytest.approx(2), True),
    ]


def test_latest_metric_is_selected_by_timestamp_then_log_position(spark, given):
    def make_entry(day, **values):
        metrics = [
            {"model": "m", "metric": metric, "value": value}
            for metric, value in values.items()
        ]
        return {"timestamp": f"2011-01-0{day}T00:00:00", "metrics": metrics}

    log = json.dumps(
        [
            make_entry(2, mape=99),
            make_entry(2, mape=15),
            make_entry(1, mape=20, auc_roc=0.79),
            make_entry(3, mape=None),
        ]
    )
    assert rows(
        monitoring.metrics_latest(
            spark, given(METRIC_LOGS, (1, log), (2, log[:-1]), (3, None))
        )
    ) == [
        (1, "m", "auc_roc", 1, datetime(2011, 1, 1), 0.79, None, False),
        (1, "m", "mape", 2, datetime(2011, 1, 2), 15, 20, True),
    ]


def test_customer_lookup_returns_one_row_by_exact_match_on_trimmed_id(spark, given):
    records = [
        make_customer("D42", churn_prob=0.79996),
        make_customer("D4", recency=90, segment="Lost"),
        make_customer("D421"),
    ]
    data_dir = given(SCORED_CUSTOMERS, *records)
    assert rows(churn.customer_lookup(spark, data_dir)) == [
        (" D42 ", True, 0.8, 1, "Medium", "Unknown", 1, 2, 3.5)
    ]
    assert rows(churn.customer_lookup(spark, data_dir, "D4\xa0")) == [
        ("D4\xa0", True, 1, 1, "High", "Lost", 90, 2, 3.5)
    ]
    for unknown_id in ("d42", "D42.0", "D"):
        assert rows(churn.customer_lookup(spark, data_dir, unknown_id)) == [
            (unknown_id, False, *[None] * 7)
        ]


def test_customer_lookup_requires_customer_table_but_not_scores(spark, store, given):
    with pytest.raises(MissingInputError, match="No customer table"):
        churn.customer_lookup(spark, store.root)
    assert rows(
        churn.customer_lookup(spark, given(RFM, make_customer("D42"))),
        "churn_prob",
        "risk_level",
    ) == [(0, "Low")]
