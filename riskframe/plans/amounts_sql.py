"""DuckDB reference queries for the credit limit, bill and payment jobs."""

from riskframe.credit.schema import BILL_COLUMNS, PAYMENT_COLUMNS
from riskframe.plans.shared_sql import ACCOUNTS, BAND_LIST, REQUESTS, boxes, unpivot_sql


def _box_summary_sql(table: str, keys: str, value_col: str) -> str:
    return f"""{boxes(table, keys, value_col)}
SELECT {keys}, n, q1, median, q3, least(q1, min({value_col}) FILTER ({value_col} >= low)) AS whisker_low,
       greatest(q3, max({value_col}) FILTER ({value_col} <= high)) AS whisker_high,
       count(*) FILTER ({value_col} < low OR {value_col} > high) AS n_outliers
FROM {table} JOIN boxes USING ({keys}) GROUP BY {keys}, n, q1, median, q3"""


CREDIT_LIMIT_BY_AGE = (
    f"WITH {ACCOUNTS}, {_box_summary_sql('banded', 'age_group', 'limit_bal')}"
)

CREDIT_LIMIT_BY_EDUCATION = (
    f"WITH {ACCOUNTS}, {_box_summary_sql('clean', 'education, def_pay', 'limit_bal')}"
)

CREDIT_LIMIT_OUTLIERS = f"""
WITH {ACCOUNTS}, {boxes("banded", "age_group", "limit_bal")}
SELECT id, age_group, limit_bal, CASE WHEN limit_bal < low THEN 'low' ELSE 'high' END AS side,
       CASE WHEN limit_bal < low THEN low ELSE high END AS fence
FROM banded JOIN boxes USING (age_group) WHERE limit_bal < low OR limit_bal > high
"""

AMOUNT_SPREAD_BY_BRANCH = f"""
WITH {ACCOUNTS},
    amounts AS (
        SELECT branch_id, name AS measure, value
        FROM ({unpivot_sql("clean", ["limit_bal", "total_bill", "total_pay"], "branch_id")})),
    {_box_summary_sql("amounts", "branch_id, measure", "value")}
"""

_LONG_TOTALS = f"""{ACCOUNTS},
    long_totals AS (
        SELECT id, age_group, name AS type, value AS amount
        FROM ({unpivot_sql("banded", ["total_bill", "total_pay"], "id, age_group")}))"""
_POSITION = f"list_position({BAND_LIST}, age_group)::INT AS position"

BILLS_VS_PAYMENTS_BY_AGE = f"""
WITH {_LONG_TOTALS} SELECT age_group, {_POSITION}, type, sum(amount) AS amount FROM long_totals GROUP BY ALL
"""

TOTALS_BY_AGE = f"""
WITH {ACCOUNTS} SELECT age_group, sum(total_bill) AS total_bill, sum(total_pay) AS total_pay FROM banded GROUP BY ALL
"""

ORDERED_AGE_BANDS = f"WITH {ACCOUNTS} SELECT age_group, count(*) AS n, {_POSITION} FROM clean GROUP BY ALL"

ACCOUNT_TOTALS_LONG = f"WITH {_LONG_TOTALS} SELECT * FROM long_totals"

MEAN_TOTALS_BY_AGE = f"""
WITH {_LONG_TOTALS} SELECT type, age_group, avg(amount) AS amount, {_POSITION} FROM long_totals GROUP BY ALL
"""

MONTHLY_MEASURE_SERIES = f"""
WITH {ACCOUNTS}
SELECT age_group, name[:-5] AS type, name[-3:] AS month_name,
       list_position(['arp', 'may', 'jun', 'jul', 'aug', 'sep'], name[-3:])::INT AS position,
       count(*) AS n, avg(value) AS mean_amount
FROM ({unpivot_sql("banded", [*BILL_COLUMNS, *PAYMENT_COLUMNS], "age_group")}) GROUP BY age_group, name
"""

SETTLEMENT_RATIO_BY_AGE = f"""
WITH {ACCOUNTS}
SELECT age_group, def_pay, count(*) AS n, sum(total_pay) / sum(total_bill) AS pooled_ratio,
       median(total_pay / total_bill) AS median_ratio, avg((total_pay >= total_bill)::INT) AS settled_share
FROM banded WHERE total_bill > 0 GROUP BY ALL
"""

ACCOUNTS_BESIDE_REQUESTS = f"""
WITH {ACCOUNTS}, {REQUESTS},
    held AS (SELECT branch_id, age_group, count(*) AS n_accounts, sum(limit_bal) AS account_limit
             FROM clean GROUP BY ALL),
    asked AS (SELECT branch_id, age_group, count(*) AS n_requests, sum(limit_bal) AS request_limit
              FROM clean_requests GROUP BY ALL)
SELECT * FROM held JOIN asked USING (branch_id, age_group)
"""

_EXPOSURE = """count(*) AS n, count(*) FILTER (def_pay = 1) AS n_defaults, coalesce(sum(limit_bal), 0) AS total_limit,
    coalesce(sum(owed), 0) AS balance, coalesce(sum(owed) FILTER (def_pay = 1), 0) AS defaulted_balance"""

EXPOSURE_ROLLUP = f"""
WITH {ACCOUNTS},
    located AS (
        SELECT *, coalesce(nullif(lower(trim(region_name, ' ')), ''), 'unknown') AS region,
               greatest(bill_amt_sep, 0) AS owed
        FROM clean LEFT JOIN card_branches USING (branch_id))
SELECT 'branch' AS level, region, branch_id, {_EXPOSURE} FROM located GROUP BY region, branch_id
UNION ALL SELECT 'region', region, NULL, {_EXPOSURE} FROM located GROUP BY region
UNION ALL SELECT 'all', NULL, NULL, {_EXPOSURE} FROM located
"""
