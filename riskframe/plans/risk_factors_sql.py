"""DuckDB SQL equivalents of the risk factor jobs."""

from itertools import pairwise

from riskframe.credit.schema import ACCOUNT_COLUMNS, INPUT_COLUMNS
from riskframe.plans.shared_sql import ACCOUNTS, unpivot_sql

_DEFAULT_RATE_AGGS = "count(*) AS n, count(*) FILTER (def_pay = 1) AS n_defaults, n_defaults / n AS default_rate"

DEFAULT_RATE_CUBE = f"""
WITH {ACCOUNTS}
SELECT sex, education, marriage, age_group, {_DEFAULT_RATE_AGGS}, avg(limit_bal) AS mean_limit
FROM banded GROUP BY CUBE (sex, education, marriage, age_group) HAVING count(*) > 0
"""

DEFAULT_RATE_BY_UTILIZATION = f"""
WITH {ACCOUNTS},
    placed AS (
        SELECT def_pay, total_bill / (6 * limit_bal) AS used,
               CASE WHEN limit_bal <= 0 THEN 7 WHEN used <= 0 THEN 1 WHEN used <= 0.25 THEN 2 WHEN used <= 0.5 THEN 3
                    WHEN used <= 0.75 THEN 4 WHEN used <= 1 THEN 5 ELSE 6 END AS position
        FROM clean)
SELECT ['none', '0-25', '25-50', '50-75', '75-100', 'over', 'no_limit'][position] AS band, position, count(*) AS n,
       count(*) / (SELECT count(*) FROM clean) AS share, avg((def_pay = 1)::INT) AS default_rate
FROM placed GROUP BY position
"""

DEFAULT_RATE_BY_LATE_STREAK = f"""
WITH {ACCOUNTS},
    marked AS (
        SELECT def_pay, string_split(array_to_string(list_transform(
                   [pay_arp, pay_may, pay_jun, pay_jul, pay_aug, pay_sep],
                   lambda status: CASE WHEN status > 0 THEN 'x' ELSE ' ' END), ''), ' ') AS runs
        FROM clean)
SELECT length(list_max(runs))::INT AS longest_streak, length(runs[-1])::INT AS current_streak, {_DEFAULT_RATE_AGGS}
FROM marked GROUP BY longest_streak, current_streak
"""

_TRANSITIONS = " UNION ALL ".join(
    f"""SELECT branch_id, {month_no} AS month_no, pay_{from_month} AS from_status, pay_{to_month} AS to_status,
               bill_amt_{from_month} AS bill FROM clean"""
    for month_no, (from_month, to_month) in enumerate(
        pairwise(["arp", "may", "jun", "jul", "aug", "sep"]), start=5
    )
)

STATUS_ROLL_RATES = f"""
WITH {ACCOUNTS}
SELECT month_no, from_status, to_status, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY month_no, from_status) AS rate, sum(bill) AS balance
FROM ({_TRANSITIONS}) GROUP BY month_no, from_status, to_status
"""

STATUS_PROJECTION = f"""
WITH RECURSIVE {ACCOUNTS},
    chances AS MATERIALIZED (
        SELECT branch_id, from_status AS status, to_status,
               count(*) / sum(count(*)) OVER (PARTITION BY branch_id, from_status) AS chance
        FROM ({_TRANSITIONS}) GROUP BY branch_id, from_status, to_status),
    projected AS (
        SELECT branch_id, 0 AS months_ahead, pay_sep AS status, count(*)::DOUBLE AS accounts
        FROM clean WHERE branch_id IS NOT NULL GROUP BY branch_id, pay_sep
        UNION ALL
        SELECT branch_id, months_ahead + 1, coalesce(to_status, status), sum(accounts * coalesce(chance, 1))
        FROM projected LEFT JOIN chances USING (branch_id, status) WHERE months_ahead < 12 GROUP BY ALL)
SELECT branch_id, months_ahead, round(sum(accounts))::BIGINT AS n,
       sum(accounts * (status > 0)::INT) / sum(accounts) AS late_share
FROM projected GROUP BY ALL
"""

FIELD_CORRELATIONS = f"""
WITH {ACCOUNTS},
    names AS (SELECT unnest({list(ACCOUNT_COLUMNS)}) AS name, unnest(range({len(ACCOUNT_COLUMNS)})) AS place),
    pairs AS (SELECT a.name AS field_a, b.name AS field_b FROM names a JOIN names b ON a.place < b.place),
    cells AS (
        SELECT *, rank() OVER (PARTITION BY name ORDER BY value)
                  + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS mean_rank
        FROM ({unpivot_sql("clean", ACCOUNT_COLUMNS)})),
    measured AS (
        SELECT a.name AS field_a, b.name AS field_b, nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS pearson,
               nullif(corr(a.mean_rank, b.mean_rank), 'NaN'::DOUBLE) AS spearman
        FROM cells a JOIN cells b USING (id) GROUP BY ALL)
SELECT * FROM pairs LEFT JOIN measured USING (field_a, field_b)
"""

INPUT_INFORMATION_VALUE = f"""
WITH {ACCOUNTS},
    cells AS (
        SELECT *, 10 * (rank() OVER (PARTITION BY name ORDER BY value) - 1) // count(*) OVER (PARTITION BY name) AS bin
        FROM ({unpivot_sql("modelled", INPUT_COLUMNS, "def_pay")})),
    bins AS (
        SELECT name AS input_name, bin::INT AS bin, min(value) AS low, max(value) AS high, count(*) AS n,
               count(*) FILTER (def_pay = 1) AS n_defaults
        FROM cells GROUP BY ALL),
    shares AS (
        SELECT *, (n_defaults + 0.5) / sum(n_defaults + 0.5) OVER (PARTITION BY input_name) AS d,
               (n - n_defaults + 0.5) / sum(n - n_defaults + 0.5) OVER (PARTITION BY input_name) AS g
        FROM bins)
SELECT * EXCLUDE (d, g), ln(g / d) AS woe, sum((g - d) * ln(g / d)) OVER (PARTITION BY input_name) AS information_value
FROM shares
"""

STATUS_PERSISTENCE = """
WITH pairs AS (
    SELECT pay_sep AS actual, pay_aug AS predicted FROM card_accounts WHERE pay_sep IS NOT NULL AND pay_aug IS NOT NULL
), classes AS (
    SELECT actual AS code FROM pairs UNION SELECT predicted FROM pairs
), matrix AS (
    SELECT own.code, other.code AS other,
           (SELECT count(*) FROM pairs WHERE actual = own.code AND predicted = other.code) AS n
    FROM classes AS own, classes AS other
), counts AS (
    SELECT code, list(n ORDER BY other) AS predicted_as, sum(n)::BIGINT AS n_actual,
           (SELECT count(*) FROM pairs WHERE predicted = code) AS n_predicted,
           sum(IF(other = code, n, 0))::BIGINT AS n_correct
    FROM matrix GROUP BY code
)
SELECT *, n_correct / nullif(n_predicted, 0) AS precision, n_correct / nullif(n_actual, 0) AS recall,
       (SELECT avg((actual = predicted)::INT) FROM pairs) AS accuracy
FROM counts
"""
