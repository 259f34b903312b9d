"""Sales reports on the ledger. The ``years`` and ``country`` filters are not applied when set to ``None``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from tillworks.operators import sales_reports
from tillworks.sources.store import Store

Years = Collection[int] | None


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and distinct counts of orders, customers, SKUs and countries."""
    return sales_reports.overview(_read_sales(spark, data_dir))


def approx_monthly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview KPIs per month and overall, using approximate distinct counts for cheap, frequent refreshes."""
    return sales_reports.approx_overview(_read_sales(spark, data_dir))


def approx_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile quantity, price and line total per month, using approximate quartiles."""
    return sales_reports.approx_line_stats(_read_sales(spark, data_dir))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted years, countries and segments available as report filters."""
    sales_df = _read_sales(spark, data_dir)
    return sales_reports.filter_options(
        year=sales_df.select(year("invoice_ts")),
        country=sales_df.select("country"),
        segment=Store(spark, data_dir).customers().select("segment"),
    )


def sales_kpis(
    spark: SparkSession, data_dir: str, years: Years = None, country: str | None = None
) -> DataFrame:
    """Return revenue, orders, average order value and units for each combination of year and country filters."""
    return sales_reports.kpis_by_filter(_read_sales(spark, data_dir, years, country))


def monthly_revenue(
    spark: SparkSession, data_dir: str, years: Years = None, country: str | None = None
) -> DataFrame:
    """Aggregate revenue by month."""
    return sales_reports.revenue_by_month(_read_sales(spark, data_dir, years, country))


def weekday_revenue(
    spark: SparkSession, data_dir: str, years: Years = None, country: str | None = None
) -> DataFrame:
    """Aggregate revenue by day of the week."""
    return sales_reports.revenue_by_weekday(
        _read_sales(spark, data_dir, years, country)
    )


def seasonality_matrix(
    spark: SparkSession, data_dir: str, years: Years = None, country: str | None = None
) -> DataFrame:
    """Pivot revenue into one row per year and one column per month."""
    return sales_reports.revenue_matrix(_read_sales(spark, data_dir, years, country))


def top_products(
    spark: SparkSession, data_dir: str, years: Years = None, country: str | None = None
) -> DataFrame:
    """Return the top 10 product descriptions by revenue."""
    return sales_reports.top_by_revenue(
        _read_sales(spark, data_dir, years, country), "description", 10
    )


def top_countries(
    spark: SparkSession, data_dir: str, years: Years = None, country: str | None = None
) -> DataFrame:
    """Return the top 15 countries by revenue."""
    return sales_reports.top_by_revenue(
        _read_sales(spark, data_dir, years, country), "country", 15
    )


def sales_preview(
    spark: SparkSession,
    data_dir: str,
    years: Years = (2010, 2011),
    country: str | None = "Norvessa",
) -> DataFrame:
    """Return the earliest 500 sales lines for the given years and country."""
    return sales_reports.earliest_lines(
        _read_sales(spark, data_dir, years, country), 500
    )


def _read_sales(
    spark: SparkSession, data_dir: str, years: Years = None, country: str | None = None
) -> DataFrame:
    return sales_reports.filter_sales(Store(spark, data_dir).sales(), years, country)
