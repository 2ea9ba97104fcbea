"""DuckDB SQL equivalents of the ingestion, update and export jobs."""

from riskframe.plans.shared_sql import CURRENT_ACCOUNTS, DELIVERIES, STATEMENTS

LOAD_ACCOUNT_CSV = f"WITH {DELIVERIES} SELECT * FROM loaded"

PREPARE_ACCOUNTS = f"WITH {DELIVERIES} SELECT * FROM prepared"

CSV_REJECTS = f"""
WITH {DELIVERIES}
SELECT line_id, file_name, line_no, CASE WHEN n_values = 25 THEN 'bad_value' ELSE 'value_count' END AS reason,
       n_values::INT AS n_values, CASE WHEN n_values = 25 THEN bad_position::INT END AS bad_position
FROM data_lines WHERE NOT is_well_formed
"""

MERGE_ACCOUNT_UPDATES = f"WITH {CURRENT_ACCOUNTS} SELECT * FROM current_accounts"

_MONTHLY_COLUMNS = ", ".join(
    f"any_value({measure}) FILTER (month(stmt_date) = {month}) AS {prefix}_{suffix}"
    for measure, prefix in [
        ("pay_status", "pay"),
        ("bill_amt", "bill_amt"),
        ("pay_amt", "pay_amt"),
    ]
    for month, suffix in [
        (9, "sep"),
        (8, "aug"),
        (7, "jul"),
        (6, "jun"),
        (5, "may"),
        (4, "arp"),
    ]
)

REBUILD_MONTHLY_HISTORY = f"""
WITH {STATEMENTS}
SELECT id, {_MONTHLY_COLUMNS}, count(*)::INT AS n_months
FROM statements WHERE stmt_date BETWEEN DATE '2024-04-01' AND DATE '2024-09-30' GROUP BY id
"""

EXPORT_UPDATES = """
SELECT 'parquet' AS file_format, * FROM account_updates UNION ALL SELECT 'csv', * FROM account_updates
"""
