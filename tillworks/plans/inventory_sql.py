"""DuckDB SQL equivalents of the ``inventory`` plans."""

from tillworks.plans.series_sql import SKU_DAYS
from tillworks.plans.sql_fragments import mode_by_key, sum_money

# Standard normal quantiles by service level.
_Z_SCORES = {
    90: "1.2815515655446004e0",
    95: "1.6448536269514722e0",
    99: "2.3263478740408408e0",
}

_VARIANCE = "(count(*) * sum(qty * qty) - sum(qty) * sum(qty)) / greatest(count(*) * (count(*) - 1), 1)"

SKU_DEMAND_STATS = f"""
SELECT stock_code, round_even(sum(qty) / count(*) * 100, 0) / 100 AS avg_daily_demand,
       round_even(sqrt({_VARIANCE}) * 100, 0) / 100 AS std_daily_demand, max(qty) AS max_daily_demand,
       sum(qty)::BIGINT AS total_sold, count(*) AS days_with_sales, {sum_money("y")} AS total_revenue
FROM ({SKU_DAYS}) GROUP BY stock_code"""

INVENTORY_PLAN = f"""
WITH stats AS ({SKU_DEMAND_STATS}),
described AS (
    SELECT stock_code, first(description ORDER BY invoice_ts, description) AS description
    FROM invoice_lines WHERE description IS NOT NULL GROUP BY stock_code)
SELECT stats.* EXCLUDE (total_revenue),
       round_even({_Z_SCORES[95]} * std_daily_demand * sqrt(7), 0)::BIGINT AS safety_stock,
       round_even(avg_daily_demand * 7, 0)::BIGINT AS lead_time_demand,
       safety_stock + lead_time_demand AS reorder_point,
       CASE WHEN avg_daily_demand >= (SELECT quantile_cont(avg_daily_demand, 0.75) - 1e-9 FROM stats) THEN 'High'
            WHEN avg_daily_demand >= (SELECT median(avg_daily_demand) - 1e-9 FROM stats) THEN 'Medium'
            ELSE 'Low' END AS risk_tier,
       description, country AS primary_country, total_revenue
FROM stats LEFT JOIN described USING (stock_code)
LEFT JOIN ({mode_by_key("stock_code", "country")}) USING (stock_code)"""

INVENTORY_TIER_SUMMARY = f"""
WITH plan AS ({INVENTORY_PLAN})
SELECT tier AS risk_tier, count(*) AS skus, count(*) / (SELECT count(*) FROM plan) AS share,
       avg(reorder_point) AS avg_reorder_point, max(reorder_point) AS max_reorder_point,
       avg(safety_stock) AS avg_safety_stock
FROM (SELECT unnest([risk_tier, 'All']) AS tier, * FROM plan) GROUP BY tier"""

_REPORT_COLUMNS = "stock_code, description, avg_daily_demand, safety_stock, reorder_point, total_sold, risk_tier"

INVENTORY_RISK_LIST = f"""
WITH plan AS ({INVENTORY_PLAN}),
high AS (FROM plan WHERE risk_tier = 'High'),
sorts AS (
    SELECT unnest(['demand', 'reorder', 'revenue']) AS sort_by,
           unnest([avg_daily_demand, reorder_point, total_revenue]) AS measure, *
    FROM high)
SELECT sort_by, row_number() OVER (PARTITION BY sort_by ORDER BY measure DESC, stock_code)::INT AS rank, {_REPORT_COLUMNS},
       total_revenue, (SELECT count(*) FROM plan) AS total_skus, (SELECT count(*) FROM high) AS high_risk_count,
       (SELECT count(*) FROM high) AS matched_count, (SELECT least(count(*), 50) FROM high) AS returned_count
FROM sorts QUALIFY rank <= 50"""

INVENTORY_TABLE = f"""
SELECT tier_filter,
       row_number() OVER (PARTITION BY tier_filter ORDER BY avg_daily_demand DESC, stock_code)::INT AS rank,
       {_REPORT_COLUMNS}
FROM (SELECT unnest([risk_tier, 'All']) AS tier_filter, * FROM ({INVENTORY_PLAN})) QUALIFY rank <= 200"""

TOP_HIGH_RISK_SKUS = f"""
SELECT row_number() OVER (ORDER BY reorder_point, stock_code)::INT AS position,
       stock_code, avg_daily_demand, reorder_point
FROM (FROM ({INVENTORY_PLAN}) WHERE risk_tier = 'High' ORDER BY avg_daily_demand DESC, stock_code LIMIT 20)"""

INVENTORY_WITHOUT_OUTLIERS = f"""
SELECT stock_code, description, avg_daily_demand, reorder_point, total_sold, risk_tier
FROM ({INVENTORY_PLAN}) QUALIFY avg_daily_demand < quantile_cont(avg_daily_demand, 0.95) OVER () - 1e-9"""

REORDER_SCENARIOS = f"""
WITH by_lead_time AS (SELECT *, unnest([3, 7, 14]) AS lead_time_days FROM ({SKU_DEMAND_STATS})),
scenarios AS (SELECT *, unnest({list(_Z_SCORES)}) AS service_pct, unnest([{", ".join(_Z_SCORES.values())}]) AS z FROM by_lead_time)
SELECT stock_code, lead_time_days, service_pct,
       round_even(z * std_daily_demand * sqrt(lead_time_days), 0)::BIGINT AS safety_stock,
       round_even(avg_daily_demand * lead_time_days, 0)::BIGINT AS lead_time_demand,
       safety_stock + lead_time_demand AS reorder_point
FROM scenarios"""

REORDER_BACKTEST = f"""
WITH aged AS (SELECT *, (SELECT max(invoice_ts)::DATE FROM invoice_lines) - invoice_ts::DATE AS age FROM invoice_lines),
plan AS (WITH invoice_lines AS (FROM aged WHERE age >= 90) FROM ({INVENTORY_PLAN})),
windows AS (
    SELECT stock_code, risk_tier, reorder_point, newest, coalesce(sum(quantity), 0) AS units,
           coalesce(sum(quantity) FILTER (age BETWEEN newest AND newest + 6), 0) AS demand
    FROM (SELECT *, unnest(range(84)) AS newest FROM plan) LEFT JOIN (FROM aged WHERE age < 90) USING (stock_code)
    GROUP BY stock_code, risk_tier, reorder_point, newest)
SELECT stock_code, risk_tier, reorder_point, max(units)::BIGINT AS test_units, max(demand)::BIGINT AS peak_demand,
       (count(*) FILTER (demand > reorder_point))::INT AS stockout_windows,
       1 - stockout_windows / 84 AS service_level, service_level >= 0.95 AS meets_target
FROM windows GROUP BY stock_code, risk_tier, reorder_point"""
