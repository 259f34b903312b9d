"""DuckDB SQL equivalents of the ``sales`` plans that have exact results."""

from tillworks.plans.sql_fragments import sum_money

_REVENUE = f"{sum_money('line_total')} AS revenue"


def _top_by_revenue_sql(dimension: str, limit: int) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY revenue DESC, {dimension})::INT AS rank, *
    FROM (SELECT {dimension}, {_REVENUE} FROM invoice_lines WHERE {dimension} IS NOT NULL GROUP BY 1)
    QUALIFY rank <= {limit}"""


OVERVIEW_KPIS = f"""
SELECT coalesce({sum_money("line_total")}, 0) AS revenue, count(DISTINCT invoice) AS orders,
       count(DISTINCT customer_id) AS customers, count(DISTINCT stock_code) AS skus,
       count(DISTINCT country) AS countries
FROM invoice_lines"""

DIMENSION_VALUES = """
WITH choices(dimension, value) AS (
    SELECT 'year', strftime(invoice_ts, '%Y') FROM invoice_lines
    UNION SELECT 'country', country FROM invoice_lines
    UNION SELECT 'segment', segment FROM scored_customers)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value)::INT AS position
FROM choices WHERE value IS NOT NULL"""

SALES_KPIS = f"""
WITH by_year AS (SELECT *, unnest([strftime(invoice_ts, '%Y'), 'All']) AS year FROM invoice_lines),
chosen AS (SELECT * REPLACE (unnest([nullif(country, 'All'), 'All']) AS country) FROM by_year),
orders AS (
    SELECT year, country, invoice, {_REVENUE}, sum(quantity) AS items
    FROM chosen WHERE country IS NOT NULL GROUP BY ALL)
SELECT year, country, {sum_money("orders.revenue")} AS revenue, count(invoice) AS orders,
       avg(orders.revenue) FILTER (invoice IS NOT NULL) AS avg_order_value, sum(orders.items)::BIGINT AS items
FROM orders GROUP BY year, country"""

MONTHLY_REVENUE = f"SELECT strftime(invoice_ts, '%Y-%m') AS year_month, {_REVENUE} FROM invoice_lines GROUP BY 1"

WEEKDAY_REVENUE = f"""
SELECT (isodow(invoice_ts) - 1)::INT AS day_of_week, strftime(invoice_ts, '%a') AS day_name, {_REVENUE}
FROM invoice_lines GROUP BY 1, 2"""

_MONTH_COLUMNS = ", ".join(
    f"{sum_money(f'if(month(invoice_ts) = {month}, line_total, 0)')} AS m{month:02d}"
    for month in range(1, 13)
)

SEASONALITY_MATRIX = f"SELECT year(invoice_ts)::INT AS year, {_MONTH_COLUMNS} FROM invoice_lines GROUP BY 1"

TOP_PRODUCTS = _top_by_revenue_sql("description", 10)

TOP_COUNTRIES = _top_by_revenue_sql("country", 15)

SALES_PREVIEW = """
SELECT row_number() OVER (
           ORDER BY invoice_ts, invoice, stock_code, description, quantity, price, customer_id, line_total
       )::INT AS position, * EXCLUDE (loaded_on)
FROM invoice_lines WHERE year(invoice_ts) IN (2010, 2011) AND country = 'Norvessa' QUALIFY position <= 500"""
