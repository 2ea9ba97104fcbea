"""DuckDB reference queries for each streaming job's expected output once all input has been processed."""

from riskframe.plans.shared_sql import (
    ACCOUNTS,
    AGE_GROUP,
    CURRENT_ACCOUNTS,
    DELIVERIES,
    DERIVED_COLUMNS,
    REQUESTS,
    SCORES,
    STATEMENTS,
    boxes,
    is_clean,
    percent,
    unpivot_sql,
    utc_day,
)

STREAM_CSV_INGEST = f"""
WITH {DELIVERIES}
SELECT lines.file_name, count(is_well_formed) AS n_lines, count(*) FILTER (NOT is_well_formed) AS n_rejected,
       count(*) FILTER (is_well_formed AND def_pay IS NULL) AS n_dropped, count(def_pay) AS n_clean,
       count(*) FILTER (def_pay = 1) AS n_defaults
FROM account_csv_lines lines LEFT JOIN data_lines USING (line_id) LEFT JOIN prepared USING (line_id) GROUP BY ALL
"""

STREAM_AGE_BAND_REPORT = f"""
WITH {CURRENT_ACCOUNTS}, clean AS (SELECT *, {DERIVED_COLUMNS} FROM current_accounts WHERE {is_clean()})
SELECT age_group, count(*) AS n, count(*) FILTER (def_pay = 1) AS n_defaults, sum(total_bill) AS total_bill,
       sum(total_pay) AS total_pay
FROM clean WHERE age_group IS NOT NULL GROUP BY ALL
"""

STREAM_LIMIT_OUTLIERS = f"""
WITH {ACCOUNTS}, {boxes("banded", "age_group", "limit_bal")},
    updates AS (SELECT *, {AGE_GROUP} AS age_group FROM account_updates WHERE NOT is_closed AND isfinite(limit_bal))
SELECT DISTINCT update_id, id, changed_at, age_group, limit_bal,
       CASE WHEN limit_bal < low THEN low ELSE high END AS fence
FROM updates JOIN boxes USING (age_group) WHERE limit_bal < low OR limit_bal > high
"""

STREAM_STATEMENT_TOTALS = f"""
WITH {STATEMENTS}
SELECT month_start, branch_id, count(*) AS n, count(*) FILTER (pay_status > 0) AS n_late,
       coalesce(sum(bill_amt) FILTER (isfinite(bill_amt)), 0) AS total_bill,
       coalesce(sum(pay_amt) FILTER (isfinite(pay_amt)), 0) AS total_pay
FROM statements GROUP BY ALL
"""

STREAM_LATE_PAYER_WATCH = f"""
WITH {STATEMENTS},
    late AS (
        SELECT *, 12 * year(month_start) + month(month_start)
                  - row_number() OVER (PARTITION BY id ORDER BY month_start) AS run
        FROM statements WHERE pay_status > 0),
    runs AS (SELECT id, max(month_start) AS month_start, count(*)::INT AS streak FROM late GROUP BY id, run),
    latest AS (SELECT * FROM statements QUALIFY month_start = max(month_start) OVER (PARTITION BY id))
SELECT id, month_start AS last_month, streak, CASE WHEN isfinite(bill_amt) THEN bill_amt END AS balance
FROM latest JOIN runs USING (id, month_start) WHERE streak >= 3
"""

STREAM_DAILY_CATEGORY_SHARES = f"""
WITH {REQUESTS},
    timely AS (
        SELECT *, {utc_day("requested_at")} AS request_day FROM clean_requests
        WHERE epoch_us(arrived_at) - epoch_us(requested_at) <= 168 * 3600000000),
    counts AS (
        SELECT request_day, name AS dimension, value AS code, count(*) AS n,
               (sum(count(*)) OVER (PARTITION BY request_day, name))::BIGINT AS total
        FROM ({unpivot_sql("timely", ["sex", "education", "marriage"], "request_day", "BIGINT")})
        GROUP BY request_day, name, value)
SELECT *, {percent("n", "total")} AS ratio FROM counts
"""

STREAM_MODEL_MONITOR = f"""
WITH {SCORES},
    spread AS (SELECT *, {utc_day("scored_at")} - unnest(range(7))::INT AS period_start FROM usable)
SELECT model_name, period_start,
       count(*) FILTER (defaulted = 0 AND score <= 0.5) AS tn, count(*) FILTER (defaulted = 0 AND score > 0.5) AS fp,
       count(*) FILTER (defaulted = 1 AND score <= 0.5) AS fn, count(*) FILTER (defaulted = 1 AND score > 0.5) AS tp,
       (tp + tn) / count(*) AS accuracy
FROM spread GROUP BY model_name, period_start
"""
