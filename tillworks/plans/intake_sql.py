"""DuckDB SQL equivalents of the ``intake`` plans."""

from tillworks.plans.sql_fragments import (
    parse_timestamp,
    sum_money,
    parse_number,
    trim_whitespace,
)

_LINE_COLUMNS = "invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country"

_VALIDATION_CTES = rf"""
typed AS (
    SELECT raw AS source, {trim_whitespace("raw.invoice")} AS invoice, upper({trim_whitespace("raw.stock_code")}) AS stock_code,
           description, {parse_number("raw.quantity")} AS quantity, {parse_timestamp("raw.invoice_ts")} AS invoice_ts,
           {parse_number("raw.price")} AS price, regexp_replace({trim_whitespace("raw.customer_id")}, '\.0$', '') AS customer_id,
           {trim_whitespace("raw.country")} AS country
    FROM raw_lines AS raw),
judged AS (
    SELECT *, CASE WHEN source.customer_id IS NULL THEN 'missing_customer'
                   WHEN source.invoice LIKE 'C%' THEN 'cancellation'
                   WHEN (quantity > 0 AND price > 0) IS NOT TRUE THEN 'invalid_amount'
                   WHEN stock_code IN ('POST', 'D', 'M', 'BANK CHARGES', 'PADS', 'DOT', 'CRUK') THEN 'non_product'
                   WHEN invoice_ts IS NULL THEN 'missing_time' END AS reason
    FROM typed)"""

DISTINCT_SALES = f"""
WITH {_VALIDATION_CTES}
SELECT DISTINCT {_LINE_COLUMNS}, round_even(quantity * price * 100, 0) / 100 AS line_total FROM judged WHERE reason IS NULL"""

CLEAN_SALES = f"""
SELECT *, year(invoice_ts)::INT AS year, month(invoice_ts)::INT AS month, (isodow(invoice_ts) - 1)::INT AS day_of_week,
       hour(invoice_ts)::INT AS hour, invoice_ts::DATE AS date
FROM ({DISTINCT_SALES})"""

REJECTED_LINES = f"WITH {_VALIDATION_CTES} SELECT source.*, reason FROM judged WHERE reason IS NOT NULL"

CLEAN_FUNNEL = f"""
WITH {_VALIDATION_CTES},
compared AS (SELECT {_LINE_COLUMNS} FROM judged WHERE reason IS NULL OR reason = 'missing_time'),
once AS (SELECT DISTINCT * FROM compared),
steps(step_no, step, removed) AS (VALUES
    (1, 'missing_customer', (SELECT count(*) FROM judged WHERE reason = 'missing_customer')),
    (2, 'cancellation', (SELECT count(*) FROM judged WHERE reason = 'cancellation')),
    (3, 'invalid_amount', (SELECT count(*) FROM judged WHERE reason = 'invalid_amount')),
    (4, 'non_product', (SELECT count(*) FROM judged WHERE reason = 'non_product')),
    (5, 'duplicate', (SELECT count(*) FROM compared) - (SELECT count(*) FROM once)),
    (6, 'missing_time', (SELECT count(*) FROM once WHERE invoice_ts IS NULL)))
SELECT *, ((SELECT count(*) FROM raw_lines) - sum(removed) OVER (ORDER BY step_no))::BIGINT AS remaining FROM steps"""

COERCION_REPORT = f"WITH {_VALIDATION_CTES}" + " UNION ALL ".join(
    f"""
    SELECT strftime(source.loaded_on, '%Y-%m') AS load_month, '{column}' AS column_name, count(*) AS cells,
           count(*) FILTER (source.{column} IS NULL) AS null_cells,
           count(*) FILTER (source.{column} IS NOT NULL AND {column} IS NULL) AS unparsable,
           count(*) FILTER ({f"source.{column} <> {column}" if is_text else "false"}) AS changed
    FROM typed GROUP BY 1"""
    for is_text, columns in [
        (True, "invoice stock_code customer_id country"),
        (False, "quantity price invoice_ts"),
    ]
    for column in columns.split()
)

SALES_QUALITY_REPORT = f"""
WITH sales AS ({DISTINCT_SALES}),
orders AS (SELECT {sum_money("line_total")} AS total FROM sales WHERE invoice IS NOT NULL GROUP BY invoice)
SELECT count(*) AS row_count, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice) AS invoices,
       count(DISTINCT stock_code) AS skus, count(DISTINCT country) AS countries,
       min(invoice_ts)::DATE AS first_day, max(invoice_ts)::DATE AS last_day,
       coalesce({sum_money("line_total")}, 0) AS revenue, (SELECT avg(total) FROM orders) AS avg_order_value,
       4 * count(*) - count(invoice) - count(stock_code) - count(description) - count(country) AS null_cells
FROM sales"""

LEDGER_LINES = f"SELECT {_LINE_COLUMNS}, line_total, loaded_on FROM invoice_lines"

MERGED_MONTHS = f"""
WITH new AS (SELECT {_LINE_COLUMNS} FROM ({DISTINCT_SALES}) EXCEPT SELECT {_LINE_COLUMNS} FROM invoice_lines),
ledger AS (
    SELECT invoice_ts, line_total, false AS inserted FROM invoice_lines
    UNION ALL SELECT invoice_ts, round_even(quantity * price * 100, 0) / 100, true FROM new)
SELECT strftime(invoice_ts, '%Y-%m') AS year_month, count(*) FILTER (NOT inserted) AS rows_before,
       count(*) FILTER (inserted) AS rows_inserted, count(*) AS rows_after, {sum_money("line_total")} AS revenue_after
FROM ledger GROUP BY 1"""

REFRESHED_DAYS = f"""
SELECT invoice_ts::DATE AS ds, {sum_money("line_total")} AS y, count(DISTINCT invoice) AS orders,
       sum(quantity)::BIGINT AS items,
       CASE WHEN bool_and(loaded_on < DATE '2011-12-01') THEN 'kept'
            WHEN bool_or(loaded_on < DATE '2011-12-01') THEN 'updated' ELSE 'inserted' END AS outcome
FROM invoice_lines GROUP BY 1"""
