"""DuckDB SQL equivalents of the ``monitoring`` plans that have exact results."""

_SPLIT_CUSTOMERS = """
SELECT *, if(row_number() OVER (ORDER BY customer_id) <= 7 * count(*) OVER () // 10, 'reference', 'current') AS side
FROM scored_customers"""

_SPLIT_LINES = """
WITH cut AS (
    SELECT invoice_ts FROM invoice_lines
    QUALIFY row_number() OVER (ORDER BY invoice_ts) = greatest(1, 7 * count(*) OVER () // 10))
SELECT *, if(invoice_ts <= (FROM cut), 'reference', 'current') AS side FROM invoice_lines"""


def _unpivot_sql(split_query: str, features: list[str]) -> str:
    values = ", ".join(f"{name}::DOUBLE" for name in features)
    return f"SELECT *, unnest({features}) AS feature, unnest([{values}]) AS value FROM ({split_query})"


def _drift_distances_sql(split_query: str, features: list[str]) -> str:
    return f"""
    WITH long AS (
        SELECT feature, value, if(side = 'reference', value, NULL) AS a, if(side = 'current', value, NULL) AS b
        FROM ({_unpivot_sql(split_query, features)})
        UNION ALL SELECT unnest({features}), NULL, NULL, NULL),
    sizes AS (
        SELECT feature, count(a) AS reference_count, count(b) AS current_count, stddev_pop(a) AS deviation
        FROM long GROUP BY feature),
    steps AS (
        SELECT feature, lead(value, 1, value) OVER rising - value AS width,
               sum(count(a)) OVER rising AS a_so_far, sum(count(b)) OVER rising AS b_so_far
        FROM long WHERE value IS NOT NULL GROUP BY feature, value
        WINDOW rising AS (PARTITION BY feature ORDER BY value)),
    gaps AS (
        SELECT *, abs(a_so_far / nullif(reference_count, 0) - b_so_far / nullif(current_count, 0)) AS gap
        FROM sizes LEFT JOIN steps USING (feature))
    SELECT feature, reference_count, current_count, max(gap) AS ks_statistic,
           sum(gap * width) / greatest(max(deviation), 0.001) AS wasserstein
    FROM gaps GROUP BY ALL"""


_FEATURES = ["recency", "frequency", "monetary", "rfm_total", "churn_prob"]
_CUSTOMER_VALUES = _unpivot_sql(_SPLIT_CUSTOMERS, _FEATURES)

FEATURE_DRIFT = f"""
WITH judged AS (
    SELECT *, if(reference_count > 1000, wasserstein >= 0.1,
                 ks_statistic > 1.358 * sqrt(1 / nullif(reference_count, 0) + 1 / nullif(current_count, 0))) AS drifted
    FROM ({_drift_distances_sql(_SPLIT_CUSTOMERS, _FEATURES)}))
SELECT *, (count(*) FILTER (drifted) OVER ())::INT AS drifted_features, drifted_features / 5 AS drifted_share
FROM judged"""

SALES_LINE_DRIFT = f"""
SELECT *, wasserstein >= 0.1 AS drifted FROM ({_drift_distances_sql(_SPLIT_LINES, ["quantity", "price", "line_total"])})"""

FEATURE_PROFILE = f"""
WITH long AS (SELECT *, count(value) OVER (PARTITION BY side, feature, value) AS times FROM ({_CUSTOMER_VALUES}))
SELECT side, feature, count(*) AS row_count, count(*) - count(value) AS missing,
       count(DISTINCT value) AS distinct_values,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS p25,
       median(value) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max,
       first(value ORDER BY times DESC, value) AS most_common
FROM long GROUP BY side, feature"""

TARGET_DRIFT = f"""
WITH labelled AS (FROM ({_SPLIT_CUSTOMERS}) WHERE churned IS NOT NULL),
sides AS (
    SELECT count(*) FILTER (side = 'reference') AS reference_count, count(*) FILTER (side = 'current') AS current_count,
           avg(churned) FILTER (side = 'reference') AS reference_rate,
           avg(churned) FILTER (side = 'current') AS current_rate
    FROM labelled),
counts AS (
    SELECT count(*) FILTER (side = 'reference') AS a, count(*) FILTER (side = 'current') AS b
    FROM labelled GROUP BY churned),
classes AS (
    SELECT a, b, a / nullif(sum(a) OVER (), 0) AS p, b / nullif(sum(b) OVER (), 0) AS q,
           nullif((a + b) * sum(a) OVER () / sum(a + b) OVER (), 0) AS expected_a,
           nullif((a + b) * sum(b) OVER () / sum(a + b) OVER (), 0) AS expected_b
    FROM counts),
tests AS (
    SELECT sqrt(abs(sum(p * ln(if(p = 0, 1, 2 * p / (p + q))) + q * ln(if(q = 0, 1, 2 * q / (p + q))))) / 2)
               AS js_distance,
           sum((a - expected_a) ^ 2 / expected_a + (b - expected_b) ^ 2 / expected_b) AS chi_square
    FROM classes)
SELECT *, if(reference_count > 1000, js_distance >= 0.1, chi_square > 3.841) AS drifted
FROM sides POSITIONAL JOIN tests"""

TARGET_CORRELATIONS = f"""
SELECT side, feature, count(value + churned) AS pairs,
       if(isfinite(corr(value, churned)), corr(value, churned), NULL) AS correlation
FROM ({_CUSTOMER_VALUES}) GROUP BY side, feature"""

CLASSIFICATION_BY_SIDE = f"""
WITH counts AS (
    SELECT side, count(*) FILTER (churned = 1 AND churn_prob >= 0.5) AS tp,
           count(*) FILTER (churned = 0 AND churn_prob >= 0.5) AS fp,
           count(*) FILTER (churned = 1 AND churn_prob < 0.5) AS fn,
           count(*) FILTER (churned = 0 AND churn_prob < 0.5) AS tn
    FROM ({_SPLIT_CUSTOMERS}) WHERE churned + churn_prob IS NOT NULL GROUP BY side)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / greatest(tp + fp, 1) AS precision,
       tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM counts"""

_MEETS_TARGET = """
    CASE metric WHEN 'auc_roc' THEN value >= 0.80 WHEN 'mape' THEN value <= 15 WHEN 'silhouette' THEN value >= 0.35
                ELSE true END AS meets_target"""

METRICS_HISTORY = f"""
WITH logs AS (SELECT log_id, json_extract(TRY_CAST(log_text AS JSON), '$[*]') AS entries FROM metric_logs),
entries AS (SELECT log_id, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry FROM logs),
lists AS (SELECT *, json_extract(entry, '$.metrics[*]') AS metrics FROM entries),
logged AS (SELECT *, generate_subscripts(metrics, 1)::INT AS metric_no, unnest(metrics) AS item FROM lists)
SELECT log_id, entry_no, metric_no, TRY_CAST(entry ->> 'timestamp' AS TIMESTAMP) AS run_ts, item ->> 'model' AS model,
       item ->> 'metric' AS metric, TRY_CAST(item ->> 'value' AS DOUBLE) AS value, {_MEETS_TARGET}
FROM logged"""

METRICS_LATEST = f"""
WITH counted AS (
    FROM ({METRICS_HISTORY}) WHERE run_ts IS NOT NULL AND model IS NOT NULL AND metric IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_id, model, metric, run_ts ORDER BY entry_no DESC, metric_no DESC) = 1),
series AS (
    SELECT log_id, model, metric, count(*) AS runs, max(run_ts) AS run_ts, list(value ORDER BY run_ts DESC) AS newest
    FROM counted GROUP BY log_id, model, metric)
SELECT * EXCLUDE (newest), newest[1] AS value, newest[2] AS previous_value, {_MEETS_TARGET} FROM series"""
