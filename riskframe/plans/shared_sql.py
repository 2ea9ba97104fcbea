"""Common table expressions and helpers for the DuckDB reference queries.

The queries favour simplicity over performance, for example by using whole-partition windows. They share
only column names with the Spark code, so comparing results is an independent check of the logic.
"""

from collections.abc import Sequence

from riskframe.credit.schema import (
    AMOUNT_COLUMNS,
    BILL_COLUMNS,
    ACCOUNT_COLUMNS,
    INPUT_COLUMNS,
    PAYMENT_COLUMNS,
)

FIELD_LIST = ", ".join(ACCOUNT_COLUMNS)
INPUT_LIST = ", ".join(INPUT_COLUMNS)
BAND_LIST = "['0-20', '21-30', '31-40', '41-50', '51-60', '61-70', '71+']"
AGE_GROUP = (
    f"CASE WHEN age >= 1 THEN {BAND_LIST}[greatest(1, least(7, (age - 1) // 10))] END"
)
DERIVED_COLUMNS = f"{AGE_GROUP} AS age_group, {' + '.join(BILL_COLUMNS)} AS total_bill, {' + '.join(PAYMENT_COLUMNS)} AS total_pay"


def is_clean(columns: Sequence[str] = ACCOUNT_COLUMNS) -> str:
    """Build a predicate requiring non-zero education and marriage codes and finite values in ``columns``."""
    all_finite = " AND ".join(f"isfinite({name}::DOUBLE)" for name in columns)
    return f"coalesce(education <> 0 AND marriage <> 0 AND {all_finite}, false)"


def percent(numerator: str, denominator: str, scale: int = 100) -> str:
    """Build a percentage expression from two counts, rounded half up to a multiple of ``1 / scale``."""
    return f"(({200 * scale} * {numerator} + {denominator}) // (2 * {denominator}))::DOUBLE / {scale}"


def md5_to_int(expr: str) -> str:
    """Build an expression that casts the first eight hex digits of a string's MD5 hash to an integer."""
    return f"('0x' || substr(md5({expr}), 1, 8))::BIGINT"


def unpivot_sql(
    table: str,
    columns: Sequence[str],
    id_columns: str = "id",
    value_type: str = "DOUBLE",
) -> str:
    """Build a query that unpivots ``columns`` into ``name`` and ``value`` pairs."""
    return " UNION ALL ".join(
        f"SELECT {id_columns}, '{name}' AS name, {name}::{value_type} AS value FROM {table}"
        for name in columns
    )


def boxes(table: str, keys: str, column: str) -> str:
    """Build a ``boxes`` CTE with the row count, quartiles and 1.5 * IQR fences of each group."""
    return f"""
    boxes AS (
        SELECT {keys}, count(*) AS n, quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.5) AS median,
               quantile_cont({column}, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM {table} GROUP BY {keys})"""


ACCOUNTS = f"""
    clean AS (SELECT *, {DERIVED_COLUMNS} FROM card_accounts WHERE {is_clean()}),
    banded AS (SELECT * FROM clean WHERE age_group IS NOT NULL),
    modelled AS (SELECT * FROM banded WHERE def_pay IN (0, 1))"""

REQUESTS = f"""
    requests AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
    clean_requests AS (SELECT *, {DERIVED_COLUMNS} FROM requests WHERE {is_clean(INPUT_COLUMNS)})"""

SCORES = """
    valid AS (SELECT *, probability[2] AS score FROM risk_scores WHERE probability[2] BETWEEN 0 AND 1),
    usable AS (SELECT * FROM valid WHERE defaulted IN (0, 1))"""

CURRENT_ACCOUNTS = f"""
    last_updates AS (
        SELECT * FROM account_updates
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1),
    current_accounts AS (
        SELECT id, {FIELD_LIST}, branch_id FROM card_accounts WHERE id NOT IN (SELECT id FROM account_updates)
        UNION ALL SELECT id, {FIELD_LIST}, branch_id FROM last_updates WHERE NOT is_closed)"""

STATEMENTS = """
    statements AS (
        SELECT *, date_trunc('month', stmt_date)::DATE AS month_start FROM card_statements
        QUALIFY row_number() OVER (PARTITION BY id, month_start ORDER BY posted_at DESC, statement_id DESC) = 1)"""

_TYPED_CELLS = ", ".join(
    f"try_cast(nullif(cells[{position}], 'NaN') AS {'DOUBLE' if name in AMOUNT_COLUMNS else 'BIGINT'}) AS {name}"
    for position, name in enumerate(("id", *ACCOUNT_COLUMNS), start=1)
)

DELIVERIES = rf"""
    masked_lines AS (
        SELECT line_id, file_name, line_no,
               array_to_string(list_transform(string_split(line_text, '"'),
                   lambda part, i: CASE WHEN i % 2 = 0 THEN replace(part, ',', ';') ELSE part END), '"') AS masked
        FROM account_csv_lines WHERE line_no <> 1 AND regexp_matches(line_text, '[^ \t\r]')),
    split_lines AS MATERIALIZED (
        SELECT line_id, file_name, line_no, list_transform(string_split(masked, ','),
                   lambda cell: regexp_replace(trim(cell, ' ' || chr(9) || chr(13)), '^"(.*)"$', '\1')) AS cells
        FROM masked_lines),
    data_lines AS MATERIALIZED (
        SELECT *, len(cells) AS n_values, list_position(list_transform(cells, lambda cell, i:
                   cell IN ('', 'NA', 'NaN') OR coalesce(
                       regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       AND isfinite(try_cast(cell AS DOUBLE))
                       AND (i = 2 OR i BETWEEN 13 AND 24
                            OR try_cast(cell AS DOUBLE) = try_cast(cell AS BIGINT)), false)), false) AS bad_position,
               n_values = 25 AND bad_position IS NULL AS is_well_formed
        FROM split_lines),
    loaded AS MATERIALIZED (SELECT line_id, {_TYPED_CELLS} FROM data_lines WHERE is_well_formed),
    prepared AS (SELECT * EXCLUDE (id), {DERIVED_COLUMNS} FROM loaded WHERE {is_clean()})"""


def utc_day(timestamp: str) -> str:
    """Build an expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"
