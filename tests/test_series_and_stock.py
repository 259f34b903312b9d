from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from tests.support import make_invoice_line, rows, to_pandas
from tillworks.operators import series
from tillworks.plans import series as series_plans
from tillworks.sources.tables import DAILY, INVOICE_LINES, SKU_DAILY, WEEKLY


def make_sparse_series(spark, values):
    data = [
        (date(2011, 1, 1) + timedelta(days=3 * i), value)
        for i, value in enumerate(values)
    ]
    return spark.createDataFrame(data, "ds date, y double")


def test_lags_are_row_based_and_rolling_features_exclude_current_row(spark):
    values = [float(i * i % 37) for i in range(40)]
    actual = to_pandas(
        series.with_features(make_sparse_series(spark, values))
    ).sort_values("ds")
    lagged = pd.Series(values).shift()
    for size in (7, 14, 28):
        assert actual[f"lag_{size}d"].tolist() == pytest.approx(
            pd.Series(values).shift(size).tolist(), nan_ok=True
        )
        for statistic in ("mean", "std", "max"):
            expected = lagged.rolling(size, min_periods=1).agg(statistic).tolist()
            assert actual[f"roll_{statistic}_{size}d"].tolist() == pytest.approx(
                expected, abs=0.00501, nan_ok=True
            )


@pytest.mark.parametrize(
    ("last", "deviation"),
    [(1000.01, 0.0), (1000.03, 0.02), (1000.05, 0.02), (1000.07, 0.04)],
)
def test_rolling_stddev_rounds_half_to_even(spark, last, deviation):
    features_df = series.with_lag_and_rolling_features(
        make_sparse_series(spark, [1000.0, last, 1000.0, 1000.0, 0.0])
    )
    assert rows(features_df, "ds", "roll_std_7d")[-1][1] == deviation


def test_new_years_day_can_have_iso_week_of_previous_year(spark):
    first_day = series.with_calendar_features(make_sparse_series(spark, [1.0])).first()
    assert (
        first_day.week_of_year,
        first_day.year,
        first_day.day_of_week,
        first_day.is_weekend,
    ) == (52, 2011, 5, 1)


def test_series_job_writes_three_tables_and_report(spark, store, datasets):
    data_dir = datasets["small"]
    series_plans.time_features(spark, data_dir, store.root)
    assert rows(store.read(DAILY)) == rows(series_plans.daily_sales(spark, data_dir))
    assert rows(store.read(WEEKLY)) == rows(series_plans.weekly_sales(spark, data_dir))
    assert rows(store.read(SKU_DAILY)) == rows(
        series_plans.top_sku_daily_sales(spark, data_dir)
    )
    assert store.reported("daily_sales")[0]["days"] == store.read(DAILY).count()


@pytest.fixture
def sales(spark):
    data = [
        ("A", 1, 4),
        ("A", 1, 6),
        ("A", 20, 20),
        ("B", 1, 3),
        ("C", 1, 2),
        ("D", 1, 1),
        ("E", 1, 50),
        (None, 1, 9),
    ]
    lines = [
        make_invoice_line(
            stock_code=code, invoice_ts=datetime(2011, 1, day), quantity=units
        )
        for code, day, units in data
    ]
    return spark.createDataFrame(lines, INVOICE_LINES.schema)
