"""DuckDB SQL equivalents of the ``series`` plans."""

from tillworks.plans.sql_fragments import to_cents, divide_half_even, sum_money


def _period_totals_sql(period: str) -> str:
    return f"""
    SELECT date_trunc('{period}', invoice_ts)::DATE AS ds, {sum_money("line_total")} AS y,
           count(DISTINCT invoice) AS orders, sum(quantity)::BIGINT AS items
    FROM invoice_lines GROUP BY 1"""


def _lag_features_sql(window: str) -> str:
    return ", ".join(
        f"lag(y, {offset}) OVER ({window}) AS lag_{offset}d"
        for offset in (1, 7, 14, 28)
    )


def _rolling_features_sql(window: str) -> str:
    columns = []
    for window_size in (7, 14, 28):
        over = f"OVER ({window} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
        n = f"count(y) {over}"
        total = f"sum({to_cents('y')}) {over}"
        sum_squares = f"sum({to_cents('y')} * {to_cents('y')}) {over}"
        variance = (
            f"({n} * {sum_squares} - {total} * {total}) / nullif({n} * ({n} - 1), 0)"
        )
        columns += [
            f"{divide_half_even(total, n)} / 100 AS roll_mean_{window_size}d",
            f"round_even(sqrt({variance}), 0) / 100 AS roll_std_{window_size}d",
            f"max(y) {over} AS roll_max_{window_size}d",
        ]
    return ", ".join(columns)


DAILY_SALES = _period_totals_sql("day")

WEEKLY_SALES = _period_totals_sql("week")

SKU_DAYS = f"""
SELECT stock_code, invoice_ts::DATE AS ds, {sum_money("line_total")} AS y, sum(quantity)::BIGINT AS qty
FROM invoice_lines WHERE stock_code IS NOT NULL GROUP BY 1, 2"""

TIME_FEATURES = f"""
SELECT *, {_lag_features_sql("ORDER BY ds")}, {_rolling_features_sql("ORDER BY ds")},
       (isodow(ds) - 1)::INT AS day_of_week, day(ds)::INT AS day_of_month, week(ds)::INT AS week_of_year,
       month(ds)::INT AS month, quarter(ds)::INT AS quarter, year(ds)::INT AS year,
       (isodow(ds) > 5)::INT AS is_weekend, (day(ds + 1) = 1)::INT AS is_month_end, (month(ds) > 9)::INT AS is_q4
FROM ({DAILY_SALES})"""

TOP_SKU_DAILY_SALES = f"""
WITH days AS ({SKU_DAYS})
FROM days WHERE stock_code IN (SELECT stock_code FROM days GROUP BY 1 ORDER BY {sum_money("y")} DESC, 1 LIMIT 50)"""

_SKU_WINDOW = "PARTITION BY stock_code ORDER BY ds"

SKU_DAILY_FEATURES = f"SELECT *, {_lag_features_sql(_SKU_WINDOW)}, {_rolling_features_sql(_SKU_WINDOW)} FROM ({SKU_DAYS})"

OUTLET_SUMMARY = """
SELECT outlet_id, count(*) AS days, min(ds) AS first_day, max(ds) AS last_day, avg(y) AS avg_revenue,
       max(y) AS max_revenue, avg(order_count) AS avg_orders
FROM outlet_days GROUP BY outlet_id"""

DENSE_DAILY_SERIES = f"""
WITH calendar AS (
    SELECT outlet_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds
    FROM outlet_days GROUP BY outlet_id),
dense AS (
    SELECT outlet_id, ds, coalesce(stored.y, 0) AS y, stored.y IS NULL AS filled
    FROM calendar LEFT JOIN outlet_days AS stored USING (outlet_id, ds))
SELECT *, {_lag_features_sql("PARTITION BY outlet_id ORDER BY ds")} FROM dense"""
