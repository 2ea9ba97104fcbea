"""DuckDB SQL equivalents of the preprocessing steps."""

from riskframe.credit.schema import ACCOUNT_COLUMNS
from riskframe.plans.shared_sql import (
    ACCOUNTS,
    DELIVERIES,
    DERIVED_COLUMNS,
    INPUT_LIST,
    md5_to_int,
)

ACCOUNTS_WITHOUT_INDEX = "SELECT * EXCLUDE (id) FROM card_accounts"

NAMED_DELIVERY_FIELDS = f"WITH {DELIVERIES} SELECT * EXCLUDE (id) FROM loaded"

ACCOUNTS_WITH_KNOWN_CODES = (
    "SELECT * FROM card_accounts WHERE education <> 0 AND marriage <> 0"
)

COMPLETE_ACCOUNTS = "SELECT * FROM card_accounts WHERE " + " AND ".join(
    f"NOT isnan({name}::DOUBLE)" for name in ACCOUNT_COLUMNS
)

LABELLED_CODES = """
SELECT id, CASE sex WHEN 1 THEN 'male' ELSE 'female' END AS sex_label,
       CASE marriage WHEN 1 THEN 'married' WHEN 2 THEN 'single' WHEN 3 THEN 'others' ELSE 'unknown' END
           AS marriage_label,
       CASE def_pay WHEN 1 THEN 'yes' WHEN 0 THEN 'no' ELSE 'unknown' END AS default_label
FROM card_accounts
"""

ACCOUNT_AGE_BANDS = (
    f"SELECT id, age, age_group FROM (SELECT *, {DERIVED_COLUMNS} FROM card_accounts)"
)

SIX_MONTH_TOTALS = f"SELECT id, total_bill, total_pay FROM (SELECT *, {DERIVED_COLUMNS} FROM card_accounts)"

MONTHLY_HISTORY = " UNION ALL ".join(
    f"""SELECT id, {month_no} AS month_no, pay_{month} AS pay_status, bill_amt_{month} AS bill_amt,
               pay_amt_{month} AS pay_amt FROM card_accounts"""
    for month_no, month in enumerate(
        ["arp", "may", "jun", "jul", "aug", "sep"], start=4
    )
)


def _frequency_ranks_sql(table: str, column: str, rank_column: str) -> str:
    return f"""SELECT {column}, (row_number() OVER (ORDER BY {column} IS NULL, count(*) DESC, {column}) - 1)::DOUBLE
                   AS {rank_column} FROM {table} GROUP BY {column}"""


INDEXED_BANDS_AND_REGIONS = f"""
WITH {ACCOUNTS},
    located AS (SELECT id, age_group, region_name FROM clean LEFT JOIN card_branches USING (branch_id)),
    bands AS ({_frequency_ranks_sql("located", "age_group", "age_group_index")}),
    regions AS ({_frequency_ranks_sql("located", "region_name", "region_index")})
SELECT id, located.age_group, age_group_index, located.region_name, region_index
FROM located JOIN bands ON located.age_group IS NOT DISTINCT FROM bands.age_group
             JOIN regions ON located.region_name IS NOT DISTINCT FROM regions.region_name
"""

_RANKED = f"""{ACCOUNTS},
    bands AS ({_frequency_ranks_sql("modelled", "age_group", "age_group_index")}),
    ranked AS (SELECT * FROM modelled JOIN bands USING (age_group))"""

NUMERIC_ACCOUNTS = f"WITH {_RANKED} SELECT * EXCLUDE (age_group) FROM ranked"

DOUBLE_LABELS = "SELECT * REPLACE (def_pay::DOUBLE AS def_pay) FROM card_accounts"

FEATURE_COLUMNS = f"WITH {_RANKED} SELECT id, {INPUT_LIST}, total_bill, total_pay, age_group_index FROM ranked"

FEATURE_VECTORS = f"""
WITH {_RANKED}
SELECT id, def_pay::DOUBLE AS label, [{INPUT_LIST}, total_bill, total_pay, age_group_index] AS features FROM ranked
"""

ACCOUNT_SPLIT = f"""
SELECT id, CASE WHEN {md5_to_int("'123:' || id")} % 10000 < 8000 THEN 'train' ELSE 'test' END AS side,
       CASE WHEN side = 'train' THEN ({md5_to_int("'fold:123:' || id")} % 3)::INT END AS fold
FROM card_accounts
"""
