"""Every query whose result SQL can state gives the same rows as DuckDB does."""

import re
from functools import partial

import pytest

from tests.support import assert_same_rows, get_physical_plan, run_sql
from tillworks.execution import run_concurrently
from tillworks.plans import (
    churn,
    churn_sql,
    clusters,
    clusters_sql,
    customers,
    customers_sql,
    forecasts,
    forecasts_sql,
    intake,
    intake_sql,
    inventory,
    inventory_sql,
    monitoring,
    monitoring_sql,
    sales,
    sales_sql,
    series,
    series_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    intake.clean_sales: intake_sql.CLEAN_SALES,
    intake.clean_funnel: intake_sql.CLEAN_FUNNEL,
    intake.coercion_report: intake_sql.COERCION_REPORT,
    intake.rejected_lines: intake_sql.REJECTED_LINES,
    intake.sales_quality_report: intake_sql.SALES_QUALITY_REPORT,
    intake.csv_roundtrip: intake_sql.LEDGER_LINES,
    intake.merge_new_lines: intake_sql.MERGED_MONTHS,
    intake.refresh_daily_sales: intake_sql.REFRESHED_DAYS,
    customers.customer_rfm: customers_sql.CUSTOMER_RFM,
    customers.customer_profile: customers_sql.CUSTOMER_PROFILE,
    customers.rfm_at_snapshot: customers_sql.RFM_AT_SNAPSHOT,
    customers.rfm_summary: customers_sql.RFM_SUMMARY,
    customers.segment_summary: customers_sql.SEGMENT_SUMMARY,
    customers.segment_migration: customers_sql.SEGMENT_MIGRATION,
    customers.segment_distribution: customers_sql.SEGMENT_DISTRIBUTION,
    customers.segment_customers: customers_sql.SEGMENT_CUSTOMERS,
    customers.customer_kpis: customers_sql.CUSTOMER_KPIS,
    customers.score_histograms: customers_sql.SCORE_HISTOGRAMS,
    series.time_features: series_sql.TIME_FEATURES,
    series.daily_sales: series_sql.DAILY_SALES,
    series.weekly_sales: series_sql.WEEKLY_SALES,
    series.top_sku_daily_sales: series_sql.TOP_SKU_DAILY_SALES,
    series.sku_daily_features: series_sql.SKU_DAILY_FEATURES,
    series.daily_summary: series_sql.OUTLET_SUMMARY,
    series.dense_daily_series: series_sql.DENSE_DAILY_SERIES,
    clusters.cluster_features: clusters_sql.CLUSTER_FEATURES,
    clusters.cluster_summary: clusters_sql.CLUSTER_SUMMARY,
    churn.churn_features: churn_sql.CHURN_FEATURES,
    churn.churn_rate_by_country: churn_sql.CHURN_RATE_BY_COUNTRY,
    churn.roc_auc: churn_sql.ROC_AUC,
    churn.classification_report: churn_sql.CLASSIFICATION_REPORT,
    churn.top_churn_risks: churn_sql.TOP_CHURN_RISKS,
    churn.churn_risk_lookup: churn_sql.CHURN_ANSWERS,
    forecasts.forecast_horizon: forecasts_sql.FORECAST_HORIZON,
    forecasts.forecast_kpis: forecasts_sql.FORECAST_KPIS,
    forecasts.weekly_actuals: forecasts_sql.WEEKLY_ACTUALS,
    forecasts.forecast_mape: forecasts_sql.FORECAST_MAPE,
    inventory.inventory_plan: inventory_sql.INVENTORY_PLAN,
    inventory.sku_demand_stats: inventory_sql.SKU_DEMAND_STATS,
    inventory.inventory_tier_summary: inventory_sql.INVENTORY_TIER_SUMMARY,
    inventory.inventory_risk_list: inventory_sql.INVENTORY_RISK_LIST,
    inventory.inventory_table: inventory_sql.INVENTORY_TABLE,
    inventory.top_high_risk_skus: inventory_sql.TOP_HIGH_RISK_SKUS,
    inventory.inventory_without_outliers: inventory_sql.INVENTORY_WITHOUT_OUTLIERS,
    inventory.reorder_scenarios: inventory_sql.REORDER_SCENARIOS,
    inventory.reorder_backtest: inventory_sql.REORDER_BACKTEST,
    sales.overview_kpis: sales_sql.OVERVIEW_KPIS,
    sales.dimension_values: sales_sql.DIMENSION_VALUES,
    sales.sales_kpis: sales_sql.SALES_KPIS,
    sales.monthly_revenue: sales_sql.MONTHLY_REVENUE,
    sales.weekday_revenue: sales_sql.WEEKDAY_REVENUE,
    sales.seasonality_matrix: sales_sql.SEASONALITY_MATRIX,
    sales.top_products: sales_sql.TOP_PRODUCTS,
    sales.top_countries: sales_sql.TOP_COUNTRIES,
    sales.sales_preview: sales_sql.SALES_PREVIEW,
    monitoring.drift_report: monitoring_sql.FEATURE_DRIFT,
    monitoring.feature_profile: monitoring_sql.FEATURE_PROFILE,
    monitoring.target_drift: monitoring_sql.TARGET_DRIFT,
    monitoring.target_correlations: monitoring_sql.TARGET_CORRELATIONS,
    monitoring.classification_by_side: monitoring_sql.CLASSIFICATION_BY_SIDE,
    monitoring.sales_line_drift: monitoring_sql.SALES_LINE_DRIFT,
    monitoring.metrics_history: monitoring_sql.METRICS_HISTORY,
    monitoring.metrics_latest: monitoring_sql.METRICS_LATEST,
    streams.stream_clean_sales: intake_sql.DISTINCT_SALES,
    streams.stream_daily_sales: streams_sql.COUNTRY_DAYS,
    streams.stream_customer_totals: streams_sql.CUSTOMER_TOTALS,
    streams.stream_reorder_points: streams_sql.REORDER_POINTS,
    streams.stream_churn_requests: streams_sql.REQUESTS_BY_RISK,
}


@pytest.fixture(scope="module")
def sessions(spark):
    """A session per dataset. The awkward one takes the paths of a large table: many partitions, no free broadcasts."""
    as_if_large = spark.newSession()
    as_if_large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    as_if_large.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return {"medium": spark, "awkward": as_if_large, "empty": spark.newSession()}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_agrees_with_sql(spark, sessions, datasets, query):
    def compare(dataset):
        result = query(sessions[dataset], datasets[dataset])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
        ), dataset
        assert_same_rows(
            result.toArrow(), run_sql(REFERENCE_SQL[query], datasets[dataset]), dataset
        )

    run_concurrently(spark, *[partial(compare, dataset) for dataset in sessions])


@pytest.mark.parametrize(
    "query",
    [customers.customer_rfm, monitoring.feature_profile, churn.churn_risk_lookup],
)
def test_a_result_survives_the_loss_of_all_shuffle_output(sessions, datasets, query):
    session = sessions["awkward"]
    folder = datasets["medium"]
    result = query(session, folder)
    result.toArrow()
    executor = session.sparkContext._jsc.sc().env()
    executor.mapOutputTracker().removeOutputsOnExecutor(executor.executorId())
    assert_same_rows(result.toArrow(), run_sql(REFERENCE_SQL[query], folder))
