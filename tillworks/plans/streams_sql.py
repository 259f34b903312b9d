"""DuckDB SQL equivalents of the ``streams`` backfills, computing each final table in one batch over the full input."""

from tillworks.plans.churn_sql import CHURN_ANSWERS
from tillworks.plans.customers_sql import CUSTOMER_MEASURES
from tillworks.plans.inventory_sql import INVENTORY_PLAN
from tillworks.plans.sql_fragments import sum_money

COUNTRY_DAYS = f"""
SELECT coalesce(country, 'Unknown') AS country, invoice_ts::DATE AS ds, {sum_money("line_total")} AS y,
       count(DISTINCT invoice) AS orders, sum(quantity)::BIGINT AS items
FROM invoice_lines GROUP BY 1, 2"""

CUSTOMER_TOTALS = f"""
SELECT customer_id, last_ts, frequency, monetary, recency, (recency >= 90)::INT AS churned FROM ({CUSTOMER_MEASURES})"""

REORDER_POINTS = f"""
SELECT stock_code, days_with_sales, avg_daily_demand, std_daily_demand, safety_stock, reorder_point
FROM ({INVENTORY_PLAN})"""

REQUESTS_BY_RISK = f"""
SELECT date_trunc('hour', requested_at) AS hour_start, coalesce(risk_level, 'NotFound') AS risk_level,
       count(DISTINCT request_id) AS requests
FROM churn_requests JOIN ({CHURN_ANSWERS}) USING (request_id) GROUP BY 1, 2"""
