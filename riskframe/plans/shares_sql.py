"""DuckDB reference queries for the category share jobs."""

from riskframe.plans.shared_sql import ACCOUNTS, DELIVERIES, percent, unpivot_sql


def _shares_sql(column: str) -> str:
    return f"""{ACCOUNTS},
    counts AS (SELECT {column}, count(*) AS n, (SELECT count(*) FROM clean) AS total FROM clean GROUP BY {column}),
    shares AS (SELECT *, {percent("n", "total")} AS ratio FROM counts)"""


def _normalized_share_sql(window: str) -> str:
    basis_points = "round(100 * ratio)::BIGINT"
    total = f"sum({basis_points}) OVER ({window})"
    return f"ratio / sum(ratio) OVER ({window}) AS fraction, {percent(basis_points, total, 10)} AS percent"


SHARE_REPORT = f"""
WITH {DELIVERIES},
    counts AS (
        SELECT name AS dimension, value AS code,
               CASE WHEN name <> 'sex' THEN value::VARCHAR WHEN value = 1 THEN 'male' ELSE 'female' END AS label,
               count(*) AS n, (SELECT count(*) FROM prepared) AS total
        FROM ({unpivot_sql("prepared", ["sex", "def_pay", "marriage"], "line_id", "BIGINT")}) GROUP BY name, value),
    shares AS (SELECT *, {percent("n", "total")} AS ratio FROM counts)
SELECT *, {_normalized_share_sql("PARTITION BY dimension")}, label || chr(10) || ratio || '%' AS caption FROM shares
"""

CATEGORY_SHARE_BY_BRANCH = f"""
WITH {ACCOUNTS},
    counts AS (
        SELECT branch_id, name AS dimension, value AS code, count(*) AS n,
               (sum(count(*)) OVER (PARTITION BY branch_id, name))::BIGINT AS total
        FROM ({unpivot_sql("clean", ["sex", "education", "marriage", "def_pay"], "branch_id", "BIGINT")})
        GROUP BY branch_id, name, value)
SELECT *, {percent("n", "total")} AS ratio FROM counts
"""

DEFAULT_SHARE = f"WITH {_shares_sql('def_pay')} SELECT * FROM shares"

DEMOGRAPHIC_COUNTS = f"WITH {ACCOUNTS} SELECT sex, education, marriage, count(*) AS n FROM clean GROUP BY ALL"

ACCOUNT_TOTAL = f"WITH {ACCOUNTS} SELECT count(*) AS total FROM clean"

MARITAL_WEDGES = (
    f"WITH {_shares_sql('marriage')} SELECT *, {_normalized_share_sql('')} FROM shares"
)

SEX_CAPTIONS = f"""
WITH {_shares_sql("sex")}
SELECT sex, ratio, CASE sex WHEN 1 THEN 'male' ELSE 'female' END || chr(10) || ratio || '%' AS caption FROM shares
"""

DEFAULT_PERCENT_BY_BRANCH = f"""
WITH {ACCOUNTS}
SELECT branch_id, count(*) AS n, count(*) FILTER (def_pay = 1) AS n_defaults, {percent("n_defaults", "n")} AS percent
FROM clean GROUP BY branch_id
"""
