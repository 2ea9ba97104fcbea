"""DuckDB SQL equivalents of the data quality jobs."""

from riskframe.credit.schema import ACCOUNT_COLUMNS
from riskframe.plans.shared_sql import is_clean, unpivot_sql

ACCOUNT_TABLE_SHAPE = """
SELECT count(*) AS n_rows, (SELECT count(*)::INT FROM (DESCRIBE card_accounts)) AS n_columns FROM card_accounts
"""

ACCOUNT_PREVIEW = "SELECT * FROM card_accounts ORDER BY id LIMIT 20"

ACCOUNT_SCHEMA = "SELECT (cid + 1)::INT AS position, name, lower(type) AS type FROM pragma_table_info('card_accounts')"

FIELD_PROFILE = f"""
WITH cells AS (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite FROM ({unpivot_sql("card_accounts", ACCOUNT_COLUMNS)}))
SELECT name AS field_name, count(id) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (NOT isfinite(value)) AS n_not_finite, count(finite) AS n_finite,
       count(DISTINCT finite) AS n_distinct, min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean, stddev_samp(finite) AS stddev
FROM (SELECT unnest({list(ACCOUNT_COLUMNS)}) AS name) LEFT JOIN cells USING (name) GROUP BY name
"""

CLEANING_AUDIT = f"""
SELECT CASE WHEN coalesce(education, 0) = 0 THEN 'unknown_education'
            WHEN coalesce(marriage, 0) = 0 THEN 'unknown_marriage'
            WHEN {is_clean()} THEN 'kept' ELSE 'missing_value' END AS outcome,
       count(*) AS n, count(*) / (SELECT count(*) FROM card_accounts) AS share,
       count(*) FILTER (def_pay IN (0, 1)) AS n_labelled, avg(def_pay) FILTER (def_pay IN (0, 1)) AS default_rate
FROM card_accounts GROUP BY outcome
"""
