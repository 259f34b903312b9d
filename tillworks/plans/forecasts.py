"""Revenue forecasting and reports on saved forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.execution import materialize
from tillworks.jobs import training
from tillworks.models import forecasting
from tillworks.operators import forecast_reports
from tillworks.operators.series import top_sku_daily_totals, daily_totals
from tillworks.settings import HORIZON_DAYS, Settings
from tillworks.sources.store import Store
from tillworks.sources.tables import FORECAST, OUTLET_DAYS, SAVED_FORECASTS

OUTLET = ("outlet_id",)
SKU = ("stock_code",)
SERIES = ("series_id",)
OUTLET_MODELS_PATH = "models/outlet_forecasts"


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Forecast total daily revenue with 95% intervals, and save the history and forecast as one timeline."""
    daily = materialize(daily_totals(Store(spark, data_dir).sales()).select("ds", "y"))
    return training.forecast_revenue(
        Store.for_output(spark, output_dir), daily, settings
    )


def outlet_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each outlet's daily revenue with a weekly seasonal model, and save the models and forecasts."""
    store = Store.for_output(spark, output_dir)
    models = training.fit_series(
        store, OUTLET_MODELS_PATH, _read_outlet_days(spark, data_dir), OUTLET, days
    )
    return store.save("outlet_forecasts", forecasting.forecast(models, OUTLET, days))


def advance_saved_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_before: date = date(2012, 1, 1),
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit and save each outlet's model on pre-cutoff data, then reload it, update it with newer data and forecast."""
    history = _read_outlet_days(spark, data_dir)
    train_df = history.filter(col("ds") < trained_before)
    saved_models = training.fit_series(
        Store.for_output(spark, output_dir), OUTLET_MODELS_PATH, train_df, OUTLET, days
    )
    return forecasting.forecast(
        forecasting.advance(saved_models, history, OUTLET), OUTLET, days
    )


def top_sku_forecasts(
    spark: SparkSession, data_dir: str, top_n: int = 50, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast the daily revenue of each best-selling SKU."""
    sku_history = top_sku_daily_totals(Store(spark, data_dir).sales(), top_n)
    return forecasting.forecast(forecasting.fit_models(sku_history, SKU), SKU, days)


def forecast_nonseasonal(
    spark: SparkSession, data_dir: str, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each outlet's daily revenue without weekly seasonality."""
    models = forecasting.fit_models(
        _read_outlet_days(spark, data_dir), OUTLET, seasonal=False
    )
    return forecasting.forecast(models, OUTLET, days).drop("model_type")


def forecast_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each outlet's fitted model type, history length and in-sample error."""
    store = Store.for_output(spark, output_dir)
    models = training.fit_series(
        store, OUTLET_MODELS_PATH, _read_outlet_days(spark, data_dir), OUTLET
    )
    return training.get_model_diagnostics(models, OUTLET)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each outlet's last four weeks, and compare the forecast with actuals and a naive baseline."""
    return forecasting.backtest(_read_outlet_days(spark, data_dir), OUTLET)


def outlet_timelines(
    spark: SparkSession, data_dir: str, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each outlet's history, fitted values and forecast in the format the forecast reports expect."""
    history = _read_outlet_days(spark, data_dir)
    models = materialize(forecasting.fit_models(history, OUTLET, keep_fitted=True))
    return forecasting.timeline(history, models, OUTLET, days)


def forecast_horizon(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Return the first ``days`` days of each saved forecast, with their intervals, mean and total."""
    return forecast_reports.next_days(*_read_timelines(spark, data_dir), days)


def forecast_kpis(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Return each saved series' history length, and its mean and peak forecast over the next ``days`` days."""
    return forecast_reports.outlook(*_read_timelines(spark, data_dir), days)


def weekly_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each saved series' actual revenue by week."""
    return forecast_reports.actuals_by_week(*_read_timelines(spark, data_dir))


def forecast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved series' mean absolute percentage error (MAPE) and whether it meets the target."""
    return forecast_reports.fit_error(*_read_timelines(spark, data_dir))


def _read_outlet_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return Store(spark, data_dir).read(OUTLET_DAYS)


def _read_timelines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return a pipeline run's single timeline if present, otherwise the saved forecasts, with the series keys."""
    source = Store(spark, data_dir)
    if source.has(FORECAST):
        return source.read(FORECAST), ()
    return forecast_reports.parse_timelines(source.read(SAVED_FORECASTS)), SERIES
