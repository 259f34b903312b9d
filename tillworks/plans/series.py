"""Sales time series and features for forecasting models."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import features
from tillworks.operators import series
from tillworks.sources.store import Store
from tillworks.sources.tables import OUTLET_DAYS


def time_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily, weekly and top-SKU series; return the daily series with lag, rolling and calendar features."""
    daily_df = features.build_series(
        Store.for_output(spark, output_dir), Store(spark, data_dir).sales()
    )
    return series.with_features(daily_df)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and units for each day with sales."""
    return series.daily_totals(Store(spark, data_dir).sales())


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and units by week (Monday to Sunday)."""
    return series.weekly_totals(Store(spark, data_dir).sales())


def top_sku_daily_sales(
    spark: SparkSession, data_dir: str, top_n: int = 50
) -> DataFrame:
    """Return daily revenue and units for the ``top_n`` SKUs by revenue."""
    return series.top_sku_daily_totals(Store(spark, data_dir).sales(), top_n)


def sku_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling revenue features for each SKU's daily series."""
    return series.with_lag_and_rolling_features(
        series.daily_sku_totals(Store(spark, data_dir).sales()), ["stock_code"]
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's day count, date range, mean and maximum daily revenue, and mean daily orders."""
    return series.series_summary(
        Store(spark, data_dir).read(OUTLET_DAYS), ["outlet_id"], orders="order_count"
    )


def dense_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill missing dates in each outlet's series and add lag features measured in calendar days."""
    dense_df = series.fill_missing_dates(
        Store(spark, data_dir).read(OUTLET_DAYS), ["outlet_id"]
    )
    return series.with_lag_and_rolling_features(
        dense_df.drop("reported"), ["outlet_id"], windows=()
    )
