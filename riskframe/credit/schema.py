"""Schemas, category codes and band definitions for the card tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# An account's 24 fields in export order. Months run from newest to oldest, and April is spelled "arp".
PROFILE_COLUMNS = ("limit_bal", "sex", "education", "marriage", "age")
STATUS_COLUMNS = ("pay_sep", "pay_aug", "pay_jul", "pay_jun", "pay_may", "pay_arp")
BILL_COLUMNS = (
    "bill_amt_sep",
    "bill_amt_aug",
    "bill_amt_jul",
    "bill_amt_jun",
    "bill_amt_may",
    "bill_amt_arp",
)
PAYMENT_COLUMNS = (
    "pay_amt_sep",
    "pay_amt_aug",
    "pay_amt_jul",
    "pay_amt_jun",
    "pay_amt_may",
    "pay_amt_arp",
)
LABEL_COLUMN = "def_pay"
INPUT_COLUMNS = (*PROFILE_COLUMNS, *STATUS_COLUMNS, *BILL_COLUMNS, *PAYMENT_COLUMNS)
ACCOUNT_COLUMNS = (*INPUT_COLUMNS, LABEL_COLUMN)

AMOUNT_COLUMNS = ("limit_bal", *BILL_COLUMNS, *PAYMENT_COLUMNS)
DEMOGRAPHIC_COLUMNS = ("sex", "education", "marriage")
TOTAL_COLUMNS = ("total_bill", "total_pay")

# Column name suffix for each calendar month, and prefix for each monthly measure.
MONTH_SUFFIXES = {4: "arp", 5: "may", 6: "jun", 7: "jul", 8: "aug", 9: "sep"}
MONTHLY_PREFIXES = {"pay_status": "pay", "bill_amt": "bill_amt", "pay_amt": "pay_amt"}
# Default statement year for the monthly columns; jobs can override it.
STATEMENT_YEAR = 2024

# Category codes and their labels.
UNKNOWN_CODES = {"education": (0,), "marriage": (0,)}
SEX_LABELS = {1: "male"}
OTHER_SEX_LABEL = "female"
MARRIAGE_LABELS = {1: "married", 2: "single", 3: "others"}
DEFAULT_LABELS = {1: "yes", 0: "no"}
UNKNOWN_LABEL = "unknown"

# Bands for age (years) and utilization (mean bill / credit limit). Upper edges are inclusive.
AGE_EDGES = (0, 20, 30, 40, 50, 60, 70, float("inf"))
AGE_BANDS = ("0-20", "21-30", "31-40", "41-50", "51-60", "61-70", "71+")
UTILIZATION_EDGES = (float("-inf"), 0.0, 0.25, 0.5, 0.75, 1.0, float("inf"))
UTILIZATION_BANDS = ("none", "0-25", "25-50", "50-75", "75-100", "over")
NO_LIMIT_BAND = "no_limit"


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_INPUT_TYPES = {
    name: DoubleType() if name in AMOUNT_COLUMNS else LongType()
    for name in INPUT_COLUMNS
}
_FIELD_TYPES = _INPUT_TYPES | {LABEL_COLUMN: LongType()}

# CSV delivery columns are positional: an index followed by the 24 account fields.
DELIVERY_SCHEMA = _build_schema(
    **{
        f"column_{position}": data_type
        for position, data_type in enumerate([LongType(), *_FIELD_TYPES.values()], 1)
    }
)
LINES_SCHEMA = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)
UPDATES_SCHEMA = _build_schema(
    update_id=LongType(),
    id=LongType(),
    is_closed=BooleanType(),
    changed_at=TimestampType(),
    arrived_at=TimestampType(),
    **_FIELD_TYPES,
    branch_id=LongType(),
    change_note=StringType(),
)
ACCOUNTS_SCHEMA = _build_schema(id=LongType(), **_FIELD_TYPES, branch_id=LongType())
STATEMENTS_SCHEMA = _build_schema(
    statement_id=LongType(),
    id=LongType(),
    branch_id=LongType(),
    stmt_date=DateType(),
    pay_status=LongType(),
    bill_amt=DoubleType(),
    pay_amt=DoubleType(),
    posted_at=TimestampType(),
    arrived_at=TimestampType(),
)
REQUESTS_SCHEMA = _build_schema(
    request_id=LongType(),
    requested_at=TimestampType(),
    arrived_at=TimestampType(),
    **_INPUT_TYPES,
    branch_id=LongType(),
)
SCORES_SCHEMA = _build_schema(
    score_id=LongType(),
    id=LongType(),
    model_name=StringType(),
    probability=ArrayType(DoubleType()),
    defaulted=LongType(),
    scored_at=TimestampType(),
    arrived_at=TimestampType(),
)

# Ordering columns for deduplication: the row with the greatest values is kept for each key.
UPDATE_ORDER = ("changed_at", "update_id")
STATEMENT_ORDER = ("posted_at", "statement_id")
SCORE_ORDER = ("scored_at", "score_id")
