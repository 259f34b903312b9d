"""DuckDB reference SQL for the ``churn`` queries that do not require a fitted model."""

from tillworks.plans.customers_sql import CUSTOMER_MEASURES, CUSTOMER_RFM
from tillworks.plans.sql_fragments import mode_by_key, trim_whitespace

CHURN_FEATURES = f"""
SELECT customer_id, recency, ln(1 + frequency) AS log_frequency, ln(1 + monetary) AS log_monetary,
       r_score, f_score, m_score, rfm_total, (recency >= 90)::INT AS churned
FROM ({CUSTOMER_RFM})"""

CHURN_RATE_BY_COUNTRY = f"""
SELECT coalesce(country, 'Unknown') AS country, count(*) AS customers, count(*) FILTER (recency >= 90) AS churned,
       avg((recency >= 90)::INT) AS churn_rate
FROM ({CUSTOMER_MEASURES}) LEFT JOIN ({mode_by_key("customer_id", "country")}) USING (customer_id) GROUP BY 1"""


def _rank_sum_auc(rank_col: str) -> str:
    """Return a SQL expression that computes AUC from mid-ranks using the Mann-Whitney U statistic."""
    u_statistic = f"sum({rank_col} * churned) - sum(churned) * (sum(churned) + 1) / 2"
    return f"({u_statistic}) / nullif(sum(churned) * sum(1 - churned), 0)"


ROC_AUC = f"""
WITH used AS (
    SELECT coalesce(lower(segment), 'unknown') AS segment, churned, churn_prob
    FROM scored_customers WHERE churned IS NOT NULL AND churn_prob IS NOT NULL),
ranked AS (
    SELECT *, rank() OVER (ORDER BY churn_prob) + (count(*) OVER (PARTITION BY churn_prob) - 1) / 2 AS overall,
           rank() OVER (PARTITION BY segment ORDER BY churn_prob)
               + (count(*) OVER (PARTITION BY segment, churn_prob) - 1) / 2 AS in_segment
    FROM used)
SELECT segment, sum(churned)::BIGINT AS positives, sum(1 - churned)::BIGINT AS negatives,
       {_rank_sum_auc("in_segment")} AS auc, (SELECT {_rank_sum_auc("overall")} FROM ranked) AS overall_auc
FROM ranked GROUP BY segment"""

CLASSIFICATION_REPORT = """
WITH used AS (
    SELECT churned AS truth, (churn_prob >= 0.5)::INT AS guess
    FROM scored_customers WHERE churned IS NOT NULL AND churn_prob IS NOT NULL),
rates AS (
    SELECT class::VARCHAR AS label,
           (SELECT coalesce(avg((truth = class)::INT), 0) FROM used WHERE guess = class) AS precision,
           (SELECT coalesce(avg((guess = class)::INT), 0) FROM used WHERE truth = class) AS recall,
           (SELECT count(*) FROM used WHERE truth = class) AS support
    FROM range(2) AS classes(class)),
classes AS (
    SELECT label, precision, recall, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support
    FROM rates),
report AS (
    FROM classes
    UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
    UNION ALL SELECT 'weighted avg', sum(precision * support) / greatest(sum(support), 1),
                     sum(recall * support) / greatest(sum(support), 1), sum(f1 * support) / greatest(sum(support), 1),
                     sum(support)::BIGINT FROM classes)
SELECT *, (SELECT coalesce(avg((truth = guess)::INT), 0) FROM used) AS accuracy FROM report"""

TOP_CHURN_RISKS = """
SELECT row_number() OVER (ORDER BY churn_prob DESC, customer_id)::INT AS rank,
       customer_id, recency, frequency, monetary, segment, churn_prob
FROM scored_customers WHERE churn_prob IS NOT NULL QUALIFY rank <= 20"""

CHURN_ANSWERS = f"""
WITH known AS (SELECT *, coalesce(churn_prob, (recency >= 90)::INT) AS chance FROM scored_customers)
SELECT request_id, asked.customer_id, known.customer_id IS NOT NULL AS found, chance AS churn_prob,
       (chance >= 0.5)::INT AS churn_label,
       CASE WHEN chance >= 0.8 THEN 'High' WHEN chance >= 0.5 THEN 'Medium' WHEN found THEN 'Low' END AS risk_level,
       CASE WHEN found THEN coalesce(segment, 'Unknown') END AS segment, recency AS recency_days, frequency, monetary
FROM (SELECT DISTINCT request_id, customer_id FROM churn_requests) AS asked
LEFT JOIN known ON known.customer_id = {trim_whitespace("asked.customer_id")}"""
