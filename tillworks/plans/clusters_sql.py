"""DuckDB reference SQL for the ``clusters`` queries that do not require a fitted model."""

from tillworks.plans.customers_sql import CUSTOMER_MEASURES, MEAN_MEASURES
from tillworks.plans.sql_fragments import to_cents


def _z_score_sql(expr: str) -> str:
    return f"""CASE WHEN min({expr}) OVER () = max({expr}) OVER () THEN 0
                    ELSE ({expr} - avg({expr}) OVER ()) / stddev_pop({expr}) OVER () END"""


CLUSTER_FEATURES = f"""
SELECT customer_id, {_z_score_sql("recency")} AS z_recency, {_z_score_sql("ln(1 + frequency)")} AS z_frequency,
       {_z_score_sql("ln(1 + monetary)")} AS z_monetary
FROM ({CUSTOMER_MEASURES})"""

CLUSTER_SUMMARY = f"""
WITH ranked AS (
    SELECT cluster_no, count(*) AS customers, {MEAN_MEASURES},
           row_number() OVER (ORDER BY sum({to_cents("monetary")}) / count(*) DESC, cluster_no)::INT AS spend_rank
    FROM scored_customers WHERE cluster_no IS NOT NULL GROUP BY cluster_no)
SELECT cluster_no, spend_rank,
       coalesce(['Champions', 'Loyal Customers', 'Potential Loyalists', 'At-Risk Customers', 'Hibernating',
                 'Lost Customers'][spend_rank], 'Segment ' || spend_rank) AS cluster_label,
       customers, avg_recency, avg_frequency, avg_monetary
FROM ranked"""
