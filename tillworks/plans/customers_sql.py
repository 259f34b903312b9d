"""DuckDB reference SQL for the ``customers`` queries."""

from tillworks.plans.intake_sql import DISTINCT_SALES
from tillworks.plans.sql_fragments import (
    to_cents,
    mode_by_key,
    days_between,
    divide_half_even,
    sum_money,
)


def _measures_sql(
    relation: str, snapshot: str = "max(max(invoice_ts)) OVER () + INTERVAL 1 DAY"
) -> str:
    return f"""
    SELECT customer_id, max(invoice_ts) AS last_ts, {days_between("max(invoice_ts)", snapshot)} AS recency,
           count(DISTINCT invoice) AS frequency, {sum_money("line_total")} AS monetary
    FROM {relation} GROUP BY customer_id"""


def _quintile_sql(measure: str) -> str:
    rank = f"row_number() OVER (ORDER BY {measure}, customer_id)"
    return (
        f"greatest(1, ceil(5 * ({rank} - 1) / greatest(count(*) OVER () - 1, 1)))::INT"
    )


def _rfm_scores_sql(
    relation: str, r_score: str = f"6 - {_quintile_sql('recency')}"
) -> str:
    return f"""
    WITH measures AS (SELECT * EXCLUDE (last_ts) FROM ({_measures_sql(relation)})),
    scores AS (
        SELECT *, {r_score} AS r_score, {_quintile_sql("frequency")} AS f_score, {_quintile_sql("monetary")} AS m_score FROM measures)
    SELECT *, concat(r_score, f_score, m_score) AS rfm_score, r_score + f_score + m_score AS rfm_total FROM scores"""


def _segments_sql(relation: str) -> str:
    return f"""
    SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
                   WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
                   WHEN r_score >= 4 THEN 'Recent Customers'
                   WHEN r_score = 3 THEN 'Potential Loyalists'
                   WHEN r_score = 2 AND f_score >= 2 THEN 'Customers Needing Attention'
                   WHEN r_score = 2 THEN 'About to Sleep'
                   WHEN f_score >= 4 THEN 'Cant Lose Them'
                   WHEN f_score = 3 THEN 'At Risk'
                   ELSE 'Hibernating' END AS segment
    FROM ({_rfm_scores_sql(relation)})"""


MEAN_MEASURES = f"""
    {divide_half_even("10 * sum(recency)", "count(*)")} / 10 AS avg_recency,
    {divide_half_even("10 * sum(frequency)", "count(*)")} / 10 AS avg_frequency,
    {divide_half_even(f"sum({to_cents('monetary')})", "10 * count(*)")} / 10 AS avg_monetary"""

CUSTOMER_MEASURES = _measures_sql("invoice_lines")

CUSTOMER_RFM = _segments_sql("invoice_lines")

RFM_AT_SNAPSHOT = _measures_sql("invoice_lines", "TIMESTAMP '2011-06-01'")

_R_SCORE_BY_VALUE = "5" + "".join(
    f" - (recency > (SELECT round(quantile_cont(recency, {quantile}), 6) FROM measures))::INT"
    for quantile in (0.2, 0.4, 0.6, 0.8)
)

CUSTOMER_PROFILE = f"""
WITH orders AS (
    SELECT customer_id, sum({to_cents("line_total")}) AS cents, sum(quantity) AS units
    FROM invoice_lines WHERE invoice IS NOT NULL GROUP BY customer_id, invoice),
averages AS (
    SELECT customer_id, {divide_half_even("sum(cents)", "count(*)")} / 100 AS avg_order_value,
           {divide_half_even("10 * sum(units)", "count(*)")} / 10 AS avg_items_per_order
    FROM orders GROUP BY customer_id)
SELECT scored.*,
       CASE WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
            WHEN r_score >= 3 THEN 'Potential Loyal'
            WHEN f_score >= 3 THEN 'At-Risk'
            ELSE 'Lost' END AS segment,
       avg_order_value, avg_items_per_order, country
FROM ({_rfm_scores_sql("invoice_lines", _R_SCORE_BY_VALUE)}) AS scored
LEFT JOIN averages USING (customer_id) LEFT JOIN ({mode_by_key("customer_id", "country")}) USING (customer_id)"""

RFM_SUMMARY = f"""
SELECT count(*) AS customers, avg(recency) AS mean_recency, median(recency) AS median_recency,
       avg(frequency) AS mean_frequency, max(frequency) AS max_frequency,
       avg(monetary) AS mean_monetary, max(monetary) AS max_monetary
FROM ({CUSTOMER_MEASURES})"""

SEGMENT_SUMMARY = f"""
SELECT segment, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share, {MEAN_MEASURES}
FROM ({_segments_sql(f"({DISTINCT_SALES})")}) GROUP BY segment"""

SEGMENT_MIGRATION = f"""
SELECT coalesce(earlier.segment, 'New') AS from_segment, present.segment AS to_segment, count(*) AS customers,
       {sum_money("present.monetary")} AS monetary
FROM ({CUSTOMER_RFM}) AS present
LEFT JOIN ({_segments_sql("(FROM invoice_lines WHERE invoice_ts < '2011-06-01')")}) AS earlier USING (customer_id)
GROUP BY 1, 2"""

SEGMENT_DISTRIBUTION = """
SELECT segment, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share FROM scored_customers GROUP BY 1"""

SEGMENT_CUSTOMERS = """
SELECT *, count(*) OVER () AS returned_count FROM (
    SELECT customer_id, segment, recency, frequency, monetary, rfm_total, churn_prob, count(*) OVER () AS matched_count
    FROM scored_customers WHERE lower(segment) = 'champions' ORDER BY customer_id LIMIT 100)"""

_KPIS = """
    count(*) AS customers, avg(monetary) AS avg_monetary, avg(recency) AS avg_recency,
    avg(frequency) AS avg_frequency, count(*) FILTER (churn_prob >= 0.7) AS high_churn_risk"""

CUSTOMER_KPIS = f"""
SELECT segment, {_KPIS} FROM scored_customers WHERE segment <> 'All' GROUP BY segment
UNION ALL SELECT 'All', {_KPIS} FROM scored_customers"""

SCORE_HISTOGRAMS = """
SELECT 'churn_prob' AS measure, bin::INT AS bin, bin / 30 AS bin_lower, (bin + 1) / 30 AS bin_upper,
       count(churn_prob) AS customers
FROM range(30) AS bins(bin) LEFT JOIN scored_customers ON bin = least(29, floor(30 * churn_prob)) GROUP BY bins.bin
UNION ALL
SELECT 'rfm_total', bin::INT, bin + 3, bin + 4, count(rfm_total)
FROM range(13) AS bins(bin) LEFT JOIN scored_customers ON bin = rfm_total - 3 GROUP BY bins.bin"""
