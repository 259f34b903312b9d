"""Check the physical plan properties that keep queries efficient on large tables."""

import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import get_physical_plan, rows
from tillworks.operators import metric_history, ordering
from tillworks.operators.series import filter_by_days
from tillworks.plans import churn, customers, forecasts, sales, series
from tillworks.sources.ledger import Ledger
from tillworks.sources.store import Store
from tillworks.sources.tables import METRIC_LOGS, RAW_LINES


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (sales.sales_preview, 0),
        (churn.top_churn_risks, 0),
        (customers.customer_sample, 0),
        (churn.churn_features, 0),
        (sales.monthly_revenue, 1),
        (sales.top_products, 1),
        (series.dense_daily_series, 1),
        (forecasts.forecast_nonseasonal, 1),
        (forecasts.forecast_backtest, 1),
        (forecasts.forecast_horizon, 1),
        (series.sku_daily_features, 2),
    ],
)
def test_final_plan_has_expected_shuffle_count(spark, datasets, query, expected):
    assert count_shuffles(query(spark, datasets["small"])) == expected


def test_latest_metrics_parse_each_json_level_once_and_shuffle_once(spark, datasets):
    history_df = metric_history.flatten_logs(
        Store(spark, datasets["small"]).read(METRIC_LOGS)
    )
    latest_df = metric_history.get_latest_metrics(history_df)
    assert get_physical_plan(latest_df).count("from_json(") == 3
    assert count_shuffles(latest_df) == 1


def test_report_pushes_down_filters_and_prunes_columns(spark, datasets, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = get_physical_plan(
        sales.monthly_revenue(
            spark, datasets["small"], years=[2010], country="Norvessa"
        )
    )
    filters, read_schema = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan
    ).groups()
    assert (
        "EqualTo(country,Norvessa)" in filters
        and "GreaterThanOrEqual(invoice_ts,2010-01-01T00:00)" in filters
    )
    assert read_schema == "invoice_ts:timestamp_ntz,country:string,line_total:double"


def test_all_series_features_share_one_sort(spark, datasets):
    plan = get_physical_plan(series.sku_daily_features(spark, datasets["small"]))
    assert plan.count("Sort [") == plan.count("Window [") == 1


def test_running_totals_of_one_large_group_use_many_tasks(spark, many_partitions):
    totals_df = ordering.running_totals(
        spark.range(8000).withColumn("weight", lit(1)), "id", ["weight"]
    )
    partition_sizes = Counter(
        partition
        for partition, _ in rows(totals_df, spark_partition_id(), "weight_before")
    )
    assert max(partition_sizes.values()) < 8000 / 4


def test_customer_lookup_pushes_down_id_filter(spark, datasets):
    assert "EqualTo(customer_id,D42)" in get_physical_plan(
        churn.customer_lookup(spark, datasets["small"], "\xa0D42 ")
    )


def test_year_and_sparse_date_filters_prune_sales_partitions(
    spark, store, datasets, configure
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    Ledger(store).start(Store(spark, datasets["small"]).sales())
    plan = get_physical_plan(sales.monthly_revenue(spark, store.root, years=[2010]))
    assert re.search(r"PartitionFilters: \[[^]]*>= 201001[^]]*<= 201012", plan)
    days = [date(2010, 1, 1) + timedelta(i * i % 700) for i in range(100)]
    assert rows(filter_by_days(store.sales(), set(days))) == rows(
        store.sales().filter(col("date").isin(days))
    )
