"""DuckDB SQL equivalents of the monitoring jobs."""

from riskframe.credit.schema import INPUT_COLUMNS
from riskframe.plans.shared_sql import REQUESTS, SCORES, unpivot_sql, utc_day

INPUT_DRIFT = f"""
WITH {REQUESTS},
    cells AS (
        {unpivot_sql("card_accounts", INPUT_COLUMNS, "1 AS account")} UNION ALL {unpivot_sql("requests", INPUT_COLUMNS, "0 AS account")}),
    gaps AS (
        SELECT *, sum(account) OVER upto / nullif(sum(account) OVER whole, 0)
                  - sum(1 - account) OVER upto / nullif(sum(1 - account) OVER whole, 0) AS gap
        FROM cells WHERE isfinite(value)
        WINDOW whole AS (PARTITION BY name), upto AS (PARTITION BY name ORDER BY value))
SELECT name AS input_name, count(*) FILTER (account = 1) AS n_accounts, count(*) FILTER (account = 0) AS n_requests,
       avg(value) FILTER (account = 1) AS mean_accounts, avg(value) FILTER (account = 0) AS mean_requests,
       max(abs(gap)) AS ks
FROM (SELECT unnest({list(INPUT_COLUMNS)}) AS name) LEFT JOIN gaps USING (name) GROUP BY name
"""

SCORE_DRIFT_BY_MONTH = f"""
WITH {SCORES},
    spread AS (
        SELECT model_name, date_trunc('month', {utc_day("scored_at")})::DATE AS month_start, score,
               unnest(range(10)) AS bin
        FROM valid),
    shares AS (
        SELECT model_name, month_start, bin, count(*) AS n, avg(score) AS mean_score,
               (count(*) FILTER (least(floor(10 * score), 9) = bin) + 0.5) / (count(*) + 5) AS p
        FROM spread GROUP BY model_name, month_start, bin),
    compared AS (SELECT *, first_value(p) OVER (PARTITION BY model_name, bin ORDER BY month_start) AS b FROM shares)
SELECT model_name, month_start, max(n) AS n, max(mean_score) AS mean_score, sum((p - b) * ln(p / b)) AS psi
FROM compared GROUP BY ALL
"""
