"""DuckDB reference SQL for the ``forecasts`` queries that report on saved forecasts."""

from tillworks.plans.sql_fragments import (
    to_cents,
    divide_half_even,
    sum_money,
    parse_number,
)

_PARSED_FORECASTS = rf"""
SELECT series_id, row_type, CASE WHEN regexp_full_match(ds, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST(ds AS DATE) END AS day,
       {parse_number("y_actual")} AS actual, {parse_number("yhat")} AS predicted,
       {parse_number("yhat_lower")} AS low, {parse_number("yhat_upper")} AS high
FROM saved_forecasts"""

_HORIZON_ROWS = f"""
FROM ({_PARSED_FORECASTS}) WHERE day IS NOT NULL AND row_type = 'forecast'
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY day) <= 30"""

FORECAST_HORIZON = f"""
WITH days AS (
    SELECT series_id, day::VARCHAR AS date, (predicted + abs(predicted)) / 2 AS forecast,
           (low + abs(low)) / 2 AS lower_ci, (high + abs(high)) / 2 AS upper_ci
    FROM ({_HORIZON_ROWS})),
totals AS (
    SELECT series_id, {divide_half_even(f"sum({to_cents('forecast')})", "count(forecast)")} / 100 AS avg_daily,
           coalesce({sum_money("forecast")}, 0) AS total
    FROM days GROUP BY series_id)
FROM days JOIN totals USING (series_id)"""

FORECAST_KPIS = f"""
WITH history AS (
    SELECT series_id, count(*) FILTER (row_type = 'actual') AS historical_days
    FROM ({_PARSED_FORECASTS}) WHERE day IS NOT NULL GROUP BY series_id)
SELECT series_id, historical_days, count(day) AS forecast_days, avg(predicted) AS avg_forecast,
       max(predicted) AS peak_forecast
FROM history LEFT JOIN ({_HORIZON_ROWS}) USING (series_id) GROUP BY series_id, historical_days"""

WEEKLY_ACTUALS = f"""
SELECT series_id, date_trunc('week', day)::DATE AS week_start, coalesce({sum_money("actual")}, 0) AS y_actual
FROM ({_PARSED_FORECASTS}) WHERE day IS NOT NULL AND row_type = 'actual' GROUP BY 1, 2"""

FORECAST_MAPE = f"""
WITH errors AS (
    SELECT series_id, if(row_type = 'actual' AND actual <> 0, abs(actual - predicted) / abs(actual), NULL) AS miss
    FROM ({_PARSED_FORECASTS}))
SELECT series_id, count(miss) AS days_used, 100 * avg(miss) AS mape, 100 * avg(miss) <= 15 AS meets_target
FROM errors GROUP BY series_id"""
