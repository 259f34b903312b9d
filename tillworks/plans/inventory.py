"""Inventory planning and reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.jobs import features
from tillworks.operators import inventory, inventory_reports
from tillworks.operators.grouping import ALL
from tillworks.operators.series import daily_sku_totals
from tillworks.settings import Settings
from tillworks.sources.store import Store
from tillworks.sources.tables import INVENTORY

_REPORT_COLUMNS = (
    "rank",
    "stock_code",
    "description",
    "avg_daily_demand",
    "safety_stock",
    "reorder_point",
    "total_sold",
    "risk_tier",
)


def inventory_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the inventory plan: demand, safety stock, reorder point, risk tier and description per SKU."""
    return features.plan_stock(
        Store.for_output(spark, output_dir), Store(spark, data_dir).sales(), settings
    )


def sku_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, maximum and total of each SKU's daily demand over days with sales."""
    return inventory.demand_stats(daily_sku_totals(Store(spark, data_dir).sales()))


def inventory_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise SKU count and share, reorder points and safety stock per risk tier and overall."""
    return inventory_reports.tier_summary(_load_or_build_plan(spark, data_dir))


def inventory_risk_list(
    spark: SparkSession,
    data_dir: str,
    tier: str | None = "high",
    limit: int = 50,
    sort_by: str | None = None,
) -> DataFrame:
    """Return a tier's top SKUs and overall counts, ranked by ``sort_by`` or by each of demand, reorder point and revenue."""
    plan_df = _load_or_build_plan(spark, data_dir, described=True)
    ranked_df = inventory_reports.risk_lists(
        plan_df, tier, limit, [sort_by] if sort_by else inventory_reports.SORT_COLUMNS
    )
    count_columns = ("total_skus", "high_risk_count", "matched_count", "returned_count")
    return ranked_df.select(
        "sort_by", *_REPORT_COLUMNS, "total_revenue", *count_columns
    )


def inventory_table(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    """Return the top SKUs by demand for each tier filter value."""
    plan_df = _load_or_build_plan(spark, data_dir, described=True)
    tier_dfs = [
        inventory_reports.top_skus(plan_df, tier, limit).withColumn(
            "tier_filter", lit(tier or ALL)
        )
        for tier in (None, *inventory.TIERS)
    ]
    return reduce(DataFrame.unionByName, tier_dfs).select(
        "tier_filter", *_REPORT_COLUMNS
    )


def top_high_risk_skus(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the high-risk SKUs with the highest demand, ranked by reorder point."""
    return inventory_reports.most_urgent(_load_or_build_plan(spark, data_dir), limit)


def inventory_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and reorder point per SKU, excluding high-demand outliers that would distort a plot's scale."""
    filtered_df = inventory_reports.without_outliers(
        _load_or_build_plan(spark, data_dir, described=True)
    )
    return filtered_df.select(
        "stock_code",
        "description",
        "avg_daily_demand",
        "reorder_point",
        "total_sold",
        "risk_tier",
    )


def reorder_scenarios(
    spark: SparkSession,
    data_dir: str,
    lead_times: Sequence[int] = (3, 7, 14),
    service_percents: Sequence[int] = (90, 95, 99),
) -> DataFrame:
    """Compute each SKU's safety stock and reorder point for every combination of lead time and service level."""
    return inventory.reorder_grid(
        sku_demand_stats(spark, data_dir), lead_times, service_percents
    )


def reorder_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Backtest the inventory plan with the last 90 days held out, reporting stockout frequency per SKU."""
    return inventory.backtest(
        Store(spark, data_dir).sales(), settings.lead_time_days, settings.service_level
    )


def _load_or_build_plan(
    spark: SparkSession, data_dir: str, described: bool = False
) -> DataFrame:
    """Load the stored plan if it exists; otherwise build it from sales, adding descriptions only if ``described``."""
    source = Store(spark, data_dir)
    if source.has(INVENTORY):
        return source.read(INVENTORY)
    sales_df = source.sales()
    if described:
        return inventory.with_stock_levels(
            inventory.described_demand(sales_df, with_country=False)
        )
    return inventory.with_stock_levels(
        inventory.demand_stats(daily_sku_totals(sales_df))
    )
