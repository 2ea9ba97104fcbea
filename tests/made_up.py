"""Synthetic credit card tables for tests. No row describes a real account, and malformed rows are intentional."""

import math
import random
from collections.abc import Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskframe.credit import schema

NAN, INF = math.nan, math.inf
START = datetime(2024, 4, 1, tzinfo=UTC)

SCHEMAS = {
    "card_accounts": to_arrow_schema(schema.ACCOUNTS_SCHEMA),
    "account_csv_lines": to_arrow_schema(schema.LINES_SCHEMA),
    "account_updates": to_arrow_schema(schema.UPDATES_SCHEMA),
    "card_statements": to_arrow_schema(schema.STATEMENTS_SCHEMA),
    "score_requests": to_arrow_schema(schema.REQUESTS_SCHEMA),
    "risk_scores": to_arrow_schema(schema.SCORES_SCHEMA),
    "card_branches": pa.schema(
        {
            "branch_id": pa.int64(),
            "branch_name": pa.string(),
            "region_name": pa.string(),
        }
    ),
}

# Positive and negative IDs, including adjacent ones that collide as doubles. HOT_ACCOUNT_ID gets a third of each feed.
ACCOUNT_IDS = [
    -(2**63),
    -2000,
    -1,
    0,
    *range(1, 600),
    2**53,
    2**53 + 1,
    2**63 - 2,
    2**63 - 1,
]
HOT_ACCOUNT_ID = 7

_NOTES = [
    None,
    "",
    "NA",
    "null",
    "\\N",
    " padded ",
    'say "hi", twice',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "end\\",
    "甲乙🙂",
    '""',
]
_BAD_CELLS = [
    '"12,500"',
    "300d",
    "１２",
    "0x1F",
    "1e999",
    "Infinity",
    "nan",
    "na",
    "1 2",
    "-",
    "1e",
]
_BAD_QUOTING = ['" 1"', '"', '""1""']


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write each table as a single Parquet file and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[table_name]),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def append_table_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Add a Parquet part file to a table directory to simulate an incoming feed."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores names that start with an underscore, so a running stream never reads a partially written file.
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[table_name]), table_dir / "_arriving"
    )
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def make_account_fields(**overrides) -> dict:
    """Return the 24 fields of a typical valid account, with any overrides applied."""
    profile = {
        "limit_bal": 50_000.0,
        "sex": 2,
        "education": 1,
        "marriage": 1,
        "age": 35,
        "def_pay": 0,
    }
    history = dict.fromkeys(schema.STATUS_COLUMNS, 0) | dict.fromkeys(
        schema.BILL_COLUMNS, 100.0
    )
    return profile | history | dict.fromkeys(schema.PAYMENT_COLUMNS, 10.0) | overrides


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all seven tables with missing and extreme values, ties, duplicates and late-arriving rows."""
    rng = random.Random(5)
    regions = [
        "North",
        "NORTH",
        " north ",
        "Ærø",
        "ÆRØ",
        "",
        "  ",
        None,
        "Unknown",
        "￮",
        "😀",
    ]
    return {
        "card_accounts": [
            {"id": key, **_generate_account_fields(rng)}
            for key in rng.sample(ACCOUNT_IDS, len(ACCOUNT_IDS))
        ],
        "account_csv_lines": _generate_csv_lines(rng),
        "account_updates": _duplicate_and_shuffle(
            rng, [_generate_update(rng, key) for key in range(500)]
        ),
        "card_statements": _duplicate_and_shuffle(
            rng, [_generate_statement(rng, key) for key in range(1500)]
        ),
        "score_requests": _duplicate_and_shuffle(
            rng, [_generate_request(rng, key) for key in ACCOUNT_IDS[::2]]
        ),
        "risk_scores": [
            _generate_score(rng, key) for key in rng.sample(range(2000), 2000)
        ],
        "card_branches": [
            {"branch_id": key, "region_name": region}
            for key, region in enumerate(regions)
        ],
    }


def _maybe_inject_edge_case(
    rng: random.Random, value, edge_cases: list, probability: float
):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _generate_amount(
    rng: random.Random, amount: float, edge_case_probability: float = 0.01
) -> float | None:
    return _maybe_inject_edge_case(
        rng, amount, [None, NAN, INF, -INF, -0.0], edge_case_probability
    )


def _generate_branch_id(rng: random.Random) -> int | None:
    return rng.choice([0] * 6 + [*range(1, 11), 99, None])


def _generate_account_id(rng: random.Random, known_ids: list[int]) -> int:
    return (
        HOT_ACCOUNT_ID if rng.random() < 1 / 3 else rng.choice([*known_ids, 5000, 5001])
    )


def _generate_account_fields(rng: random.Random) -> dict:
    delinquency_rate = rng.random()
    fields = {
        "limit_bal": _generate_amount(
            rng,
            _maybe_inject_edge_case(
                rng, 1e4 * rng.randint(8, 14), [0.0, -1e4, 9e5], 0.1
            ),
            0.03,
        ),
        "sex": _maybe_inject_edge_case(rng, rng.randint(1, 2), [None, 0, 9], 0.05),
        "education": _maybe_inject_edge_case(
            rng, rng.randint(1, 3), [None, 0, -4], 0.05
        ),
        "marriage": _maybe_inject_edge_case(rng, rng.randint(1, 3), [None, 0, 7], 0.05),
        "age": _maybe_inject_edge_case(
            rng,
            rng.choice([20, 21, 30, 31, 35, 35, 40, 41, 70, 71]),
            [None, -1, 0, 1, 120],
            0.08,
        ),
        "def_pay": _maybe_inject_edge_case(
            rng, int(rng.random() < 0.7 * delinquency_rate), [None, 2, -1], 0.04
        ),
        "branch_id": _generate_branch_id(rng),
    }
    for status_col, bill_col, payment_col in zip(
        schema.STATUS_COLUMNS, schema.BILL_COLUMNS, schema.PAYMENT_COLUMNS
    ):
        status = (
            rng.randint(1, 3) if rng.random() < delinquency_rate else rng.randint(-2, 0)
        )
        fields[status_col] = _maybe_inject_edge_case(rng, status, [None, 40], 0.01)
        fields[bill_col] = _generate_amount(rng, rng.randint(-200_000, 700_000) / 4)
        fields[payment_col] = _generate_amount(
            rng, rng.choice([0.0, 0.0, 1000.0, rng.randint(0, 900_000) / 4])
        )
    return fields


def _generate_timestamps(rng: random.Random) -> tuple[datetime, datetime]:
    """Return an event time (often tied or at a UTC day boundary) and an arrival time (often about a week apart)."""
    microsecond = timedelta(microseconds=1)
    week = timedelta(days=7)
    event_time = (
        START
        + timedelta(days=rng.choice([0, 1, 3, 29, 30, 61, 178]))
        + rng.choice([0 * microsecond, -microsecond, week / 14])
    )
    return event_time, event_time + rng.choice(
        [
            microsecond,
            microsecond,
            microsecond,
            -week,
            week,
            week + microsecond,
            9 * week,
        ]
    )


def _duplicate_and_shuffle(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = (
        rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
    )
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_update(rng: random.Random, update_id: int) -> dict:
    changed_at, arrived_at = _generate_timestamps(rng)
    metadata = {
        "update_id": update_id,
        "id": _generate_account_id(rng, ACCOUNT_IDS[:120] + ACCOUNT_IDS[-3:]),
        "is_closed": rng.random() < 0.2,
    }
    timestamps = {"changed_at": changed_at, "arrived_at": arrived_at}
    return (
        metadata
        | timestamps
        | _generate_account_fields(rng)
        | {"change_note": rng.choice(_NOTES)}
    )


def _generate_statement(rng: random.Random, id_offset: int) -> dict:
    posted_at, arrived_at = _generate_timestamps(rng)
    statement_date = date(2024, rng.randint(4, 9), rng.choice([1, 15, 30]))
    return {
        "statement_id": 2**62 + id_offset,
        "id": _generate_account_id(rng, ACCOUNT_IDS[:60] + ACCOUNT_IDS[-4:]),
        "branch_id": _generate_branch_id(rng),
        "stmt_date": _maybe_inject_edge_case(
            rng,
            statement_date,
            [date(2023, 9, 1), date(2024, 3, 31), date(2024, 10, 1)],
            0.05,
        ),
        "pay_status": rng.choice([1, 1, 2, 2, 3, 3, 8, 0, None]),
        "bill_amt": _generate_amount(rng, rng.randint(-999, 99_999) / 100, 0.1),
        "pay_amt": _generate_amount(rng, rng.randint(0, 9999) / 100, 0.1),
        "posted_at": posted_at,
        "arrived_at": arrived_at,
    }


def _generate_request(rng: random.Random, request_id: int) -> dict:
    requested_at, arrived_at = _generate_timestamps(rng)
    fields = _generate_account_fields(rng)
    # No account holder is in their fifties, so age 55 falls in an age band unseen during training.
    age = _maybe_inject_edge_case(rng, fields["age"], [55], 0.1)
    return fields | {
        "request_id": request_id,
        "requested_at": requested_at,
        "arrived_at": arrived_at,
        "age": age,
    }


def _generate_score(rng: random.Random, score_id: int) -> dict:
    model_name = rng.choice(
        ["scorecard"] * 5
        + ["challenger"] * 4
        + ["Scorecard ", "", "none_default", "all_default"]
    )
    risk = rng.random()
    scores_by_model = {
        "challenger": 0.5 + (risk - 0.5) * 1e-9,
        "Scorecard ": round(risk, 1),
        "none_default": risk / 2,
    }
    score = scores_by_model.get(
        model_name, _maybe_inject_edge_case(rng, risk, [0.0, -0.0, 0.5, 1.0], 0.1)
    )
    malformed_probabilities = [
        None,
        [],
        [0.5],
        [0.5, None],
        [0.5, NAN],
        [2.0, -1.0],
        [0.0, 99.0],
        [None, score],
        [NAN, score, 7.0],
    ]
    label = {"none_default": 0, "all_default": 1}.get(
        model_name, int(rng.random() < risk)
    )
    scored_at, arrived_at = _generate_timestamps(rng)
    return {
        "score_id": score_id,
        "id": _generate_account_id(rng, ACCOUNT_IDS),
        "model_name": model_name,
        "probability": _maybe_inject_edge_case(
            rng, [1 - score, score], malformed_probabilities, 0.1
        ),
        "defaulted": _maybe_inject_edge_case(rng, label, [None, 2], 0.05),
        "scored_at": scored_at,
        "arrived_at": arrived_at,
    }


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def format_cell(value: float | None) -> str:
        if value is None or math.isnan(value):
            return rng.choice(["", "NA", "NaN", '""', ' "NA"'])
        formatted = rng.choice([str(value)] * 5 + [f"{float(value)}", f"{value:+.12e}"])
        wrapped = rng.choice(["{}", "{}", '"{}"', " {}\t", ' "{}"\r']).format(formatted)
        return _maybe_inject_edge_case(rng, wrapped, _BAD_CELLS + _BAD_QUOTING, 0.005)

    def generate_line() -> str | None:
        fields = _generate_account_fields(rng) | {
            "id": rng.choice([None, 1, 2, 3.5, *range(10, 60)])
        }
        text = ",".join(
            format_cell(fields[name]) for name in ("id", *schema.ACCOUNT_COLUMNS)
        )
        return _maybe_inject_edge_case(
            rng,
            text,
            [None, "", " \t\r", text[:40], text + ",", '"' + text, "," * 24, "id,x1"],
            0.1,
        )

    # The header of b.csv looks like a data row but must still be skipped.
    files = {
        "a.csv": ["\ufeffid,x1"],
        "b.csv": [",".join("1" * 25)],
        "only header.csv": ["id"],
    }
    files["a.csv"] += [generate_line() for _ in range(500)]
    files["b.csv"] += [generate_line() for _ in range(100)] + files["a.csv"][1:30]
    numbered_lines = [
        (file_name, line_number, text)
        for file_name, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]
    return [
        dict(zip(schema.LINES_SCHEMA.names, (line_id, *row)))
        for line_id, row in enumerate(numbered_lines)
    ]
