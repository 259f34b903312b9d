from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import rows, run_sql, to_pandas
from tillworks.plans import forecasts as plans
from tillworks.plans.series_sql import DAILY_SALES, TOP_SKU_DAILY_SALES
from tillworks.sources.tables import FORECAST, PREDICTION_COLUMNS

WEEKLY_LAGS = (1, 7)


def simulate_seasonal_series(ar, seasonal_ar, ma, seasonal_ma, days, seed=0):
    """Simulate a SARIMA(1,1,1)(1,1,1)[7] series with standard normal shocks."""
    shocks = np.random.default_rng(seed).normal(size=days)
    diffs = np.zeros(days)
    values = np.zeros(days)
    for t in range(8, days):
        diffs[t] = (
            ar * diffs[t - 1]
            + seasonal_ar * diffs[t - 7]
            - ar * seasonal_ar * diffs[t - 8]
        )
        diffs[t] += (
            shocks[t]
            + ma * shocks[t - 1]
            + seasonal_ma * shocks[t - 7]
            + ma * seasonal_ma * shocks[t - 8]
        )
        values[t] = diffs[t] + values[t - 1] + values[t - 7] - values[t - 8]
    return values


def dense(daily_df):
    return (
        daily_df.set_index(pd.to_datetime(daily_df.ds))
        .y.sort_index()
        .asfreq("D")
        .fillna(0)
    )


def load_outlet_histories(data_dir):
    return {
        key: dense(group)
        for key, group in pd.read_parquet(f"{data_dir}/outlet_days.parquet").groupby(
            "outlet_id"
        )
    }


def weekday_mean_error(history, forecast):
    """Return the WAPE of the first four forecast weeks against the weekday means of the last eight observed weeks."""
    baseline = np.tile(history.to_numpy()[-56:].reshape(8, 7).mean(axis=0), 4)
    return (
        np.abs(forecast.yhat.to_numpy()[:28] - baseline).sum() / baseline.sum()
        if baseline.any()
        else np.nan
    )


def get_validated_forecasts(forecast_df, key, histories):
    """Assert that every series has a well-formed forecast and return the (history, forecast) pairs."""
    forecasts = dict(list(forecast_df.sort_values("ds").groupby(key)))
    assert forecasts.keys() == histories.keys()
    for series_id, history in histories.items():
        assert_well_formed(history, forecasts[series_id])
    return [(history, forecasts[series_id]) for series_id, history in histories.items()]


def assert_well_formed(history, forecast):
    assert forecast.ds.tolist() == [
        history.index[-1].date() + timedelta(days=step) for step in range(1, 91)
    ]
    values = forecast[["yhat_lower", "yhat", "yhat_upper"]].to_numpy()
    if len(history) < 7:
        assert np.isnan(values).all()
        return
    assert (
        np.isfinite(values).all()
        and (values >= 0).all()
        and (np.diff(values) >= 0).all()
    )
    assert (values == values.round(2)).all()
    if history.nunique() == 1:
        assert (values == history.iloc[0]).all()


@pytest.mark.parametrize("dataset", ["medium", "awkward"])
def test_nonseasonal_model_has_symmetric_widening_intervals(spark, datasets, dataset):
    result = to_pandas(plans.forecast_nonseasonal(spark, datasets[dataset]))
    level_errors = []
    for history, forecast in get_validated_forecasts(
        result, "outlet_id", load_outlet_histories(datasets[dataset])
    ):
        unclipped = forecast[forecast.yhat_lower > 0]
        upper_width = unclipped.yhat_upper - unclipped.yhat
        lower_width = unclipped.yhat - unclipped.yhat_lower
        assert (
            np.allclose(upper_width, lower_width, atol=0.021)
            and (np.diff(upper_width) > -0.021).all()
        )
        if len(history) >= 112 and history[-56:].any():
            level_errors.append(
                abs(forecast.yhat[:28].mean() / history[-56:].mean() - 1)
            )
    assert len(level_errors) < 20 or np.median(level_errors) <= 0.1


def test_top_sku_forecasts_track_weekday_means(spark, datasets):
    daily_sales = run_sql(TOP_SKU_DAILY_SALES, datasets["medium"]).to_pandas()
    histories = {
        stock_code: dense(sku_sales)
        for stock_code, sku_sales in daily_sales.groupby("stock_code")
    }
    pairs = get_validated_forecasts(
        to_pandas(plans.top_sku_forecasts(spark, datasets["medium"])),
        "stock_code",
        histories,
    )
    errors = [
        weekday_mean_error(history, forecast)
        for history, forecast in pairs
        if (history > 0).sum() >= 300
    ]
    assert len(errors) < 10 or np.median(errors) <= 0.6


def test_backtest_beats_seasonal_naive_baseline_and_meets_interval_coverage(
    spark, datasets
):
    result = to_pandas(plans.forecast_backtest(spark, datasets["medium"])).sort_values(
        "ds"
    )
    histories = {
        key: series
        for key, series in load_outlet_histories(datasets["medium"]).items()
        if len(series) >= 84
    }
    assert set(result.outlet_id) == set(histories)
    error_ratios = []
    for key, holdout in result.groupby("outlet_id"):
        assert holdout.y_actual.tolist() == histories[key][-28:].tolist()
        assert holdout.y_naive.tolist() == histories[key][-35:-28].tolist() * 4
        if naive_error := (holdout.y_naive - holdout.y_actual).abs().sum():
            error_ratios.append(
                (holdout.yhat - holdout.y_actual).abs().sum() / naive_error
            )
    assert np.median(error_ratios) <= 1
    assert result.y_actual.between(result.yhat_lower, result.yhat_upper).mean() >= 0.85


@pytest.mark.parametrize("days", [0, 91])
def test_out_of_range_horizon_raises(spark, datasets, days):
    with pytest.raises(ValueError, match="between 1 and 90"):
        plans.forecast_horizon(spark, datasets["small"], days)
