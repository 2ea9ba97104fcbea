"""Tests for CSV ingestion: strict numeric validation, line numbering and typed reads.

All test data, including the malformed records, is synthetic.
"""

import gzip
import random
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from riskframe.credit import deliveries, tables
from riskframe.credit.schema import ACCOUNT_COLUMNS
from riskframe.plans import ingest, ingest_sql
from riskframe.runtime.session import session_settings
from riskframe.runtime.workspace import create_local_df
from riskframe.sources.csv_files import read_csv, read_lines
from riskframe.sources.export import export_table
from riskframe.sources.numeric_csv import accepted_rows, validate_lines, rejected_lines
from riskframe.sources.tables import read_table
from riskframe.sources.versions import OutputFolder
from tests import brute_force
from tests.helpers import assert_matches_sql, assert_rows_equal

WHOLE_NUMBERS = [
    "0",
    "-0",
    "+7",
    "007",
    "2.0",
    "2.",
    ".0",
    "5e+05",
    "1E2",
    "100e-2",
    "1.25e2",
    "0e999",
    "0.0e-999999",
]
INT64_BOUNDARIES = [
    *map(str, [2**63 - 1, 2**63, -(2**63), -(2**63) - 1]),
    f"{2**63 - 1}.0",
    "9.223372036854775807e18",
]
FRACTIONS = [
    "31.5",
    ".5",
    "1e-400",
    "1e-999999",
    "1." + "0" * 40 + "1",
    f"{2**60}.5",
    "1e19",
    "1e308",
    "1e309",
]
LONG_NUMBERS = ["0" * 60 + "5", "5." + "0" * 60, "1" + "0" * 60 + "e-60", "9" * 400]
NULL_LIKE_VALUES = ["", "NA", "NaN", "na", "nan", "N", "NAN", "null"]
MALFORMED_NUMBERS = [
    "-",
    ".",
    "e5",
    "1e",
    "1.2.3",
    "300d",
    "1f",
    "0x1F",
    "１２",
    "1 2",
    "1_0",
    "Infinity",
]
STRAY_SEPARATORS = ["12,500", "1\n", "\f1", '"']


def assert_parse_matches_brute_force(spark, lines: list[str]) -> None:
    schema = StructType.fromDDL("a bigint, b double, c bigint")
    accepted, rejected = [], []
    for line_no, line in enumerate(lines, start=2):
        values, n_values, error_position = brute_force.parse_csv_line(
            line, [True, False, True]
        )
        if values:
            accepted.append((line_no, *values))
        elif line.strip(" \t\r"):
            rejected.append(
                (
                    line_no,
                    "bad_value" if error_position else "value_count",
                    n_values,
                    error_position,
                )
            )
    rows = [(1, "1,2,3"), (0, None), *enumerate(lines, start=2)]
    validated_df = validate_lines(
        create_local_df(spark, rows, "line_no bigint, line_text string"), schema
    )
    assert_rows_equal(
        accepted_rows(validated_df, schema, ["line_no"]), accepted, tolerance=0
    )
    assert_rows_equal(rejected_lines(validated_df, schema, ["line_no"]), rejected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_matches_brute_force_for_each_format_and_position(spark, ansi):
    tokens = (
        WHOLE_NUMBERS
        + INT64_BOUNDARIES
        + FRACTIONS
        + LONG_NUMBERS
        + NULL_LIKE_VALUES
        + MALFORMED_NUMBERS
        + STRAY_SEPARATORS
    )
    field_templates = [
        "{}",
        '"{}"',
        " {}\t",
        ' "{}"\r',
        '" {}"',
        '""{}""',
        '"{}',
        '{}"',
    ]
    line_templates = ["{},1,1", "1,{},1", "1,1,{}", "1,{}", "1,1,1,{}"]
    lines = [
        line.format(field.format(token))
        for token, field, line in product(tokens, field_templates, line_templates)
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_parse_matches_brute_force(spark, lines)


def test_parsing_matches_brute_force_on_random_lines(spark):
    rng = random.Random(3)
    tokens = ["1", "1", "0", "25", ",", ",", ",", '"', " ", "\r", ".", "-", "e1 ", "NA"]
    assert_parse_matches_brute_force(
        spark,
        ["".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(20_000)],
    )


def test_parses_long_lines_without_truncation(spark):
    assert_parse_matches_brute_force(
        spark,
        [
            "1," * 60_000,
            '"' * 100_001,
            '"1",' * 30_000,
            "1,2," + " " * 90_000 + "3",
            "1,2," + "3" * 90_000 + "x",
        ],
    )


def test_load_writes_accepted_and_rejected_partitions(spark, odd_dir, tmp_path):
    ingest.load_account_csv(spark, odd_dir, str(tmp_path))
    loaded = deliveries.ValidatedLinesTable(
        OutputFolder(spark, str(tmp_path))["loaded"]
    )
    assert_matches_sql(loaded.accounts(), odd_dir, ingest_sql.LOAD_ACCOUNT_CSV)
    assert_matches_sql(
        loaded.rejects().drop("line_text"), odd_dir, ingest_sql.CSV_REJECTS
    )
    assert_rows_equal(
        loaded.rejects(),
        deliveries.rejects(tables.read_validated_lines(spark, odd_dir)),
    )
    assert sorted(folder.name for folder in tmp_path.glob("*/*/*/")) == [
        "verdict=accepted",
        "verdict=rejected",
    ]


def test_select_named_fields_raises_on_column_count_mismatch(spark, odd_dir):
    with pytest.raises(ValueError, match="23 names for 24 columns"):
        deliveries.select_named_fields(
            tables.read_validated_lines(spark, odd_dir), ACCOUNT_COLUMNS[1:]
        )


def test_missing_or_invalid_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="account_csv_lines"):
        ingest.load_account_csv(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No input files"):
        read_csv(spark, str(tmp_path))
    spark.range(1).write.parquet(str(tmp_path / "other.parquet"))
    with pytest.raises(ValueError, match="line_text"):
        read_lines(spark, str(tmp_path / "other.parquet"))
    (tmp_path / "broken.parquet").write_text("not Parquet")
    with pytest.raises(OSError, match="broken.parquet"):
        read_lines(spark, str(tmp_path / "broken.parquet"))


@pytest.mark.parametrize("block_bytes", ["700", "128m"])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, block_bytes):
    files = {
        "a b+c%.csv": [
            "head",
            *(f"{number},é\r" for number in range(900)),
            "",
            "x" * 3000,
            "last",
        ],
        "header only.csv": ["head"],
        "packed.csv.gz": ["head", "1", "2"],
    }
    for name, lines in files.items():
        content = "\n".join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        assert_rows_equal(
            read_lines(spark, str(tmp_path)),
            [(key, *row) for key, row in enumerate(expected, start=1)],
        )


def test_read_lines_scans_source_files_and_raises_if_splits_change(spark, tmp_path):
    (tmp_path / "lines.csv").write_text("line\n" * 1000)
    lines_df = read_lines(spark, str(tmp_path))
    assert any(path.endswith("lines.csv") for path in lines_df.inputFiles())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        with pytest.raises(SparkRuntimeException, match="other blocks"):
            lines_df.collect()


@pytest.fixture
def sample_csv(tmp_path) -> str:
    (tmp_path / "t.csv").write_text(
        'id,amt,code,a.b,note\n1,5e+05,1,0,"x, ""y"""\n2, 20000,,1,7\n3,NA,2,0,NA\n'
    )
    return str(tmp_path)


def test_schema_inference_ignores_null_tokens(spark, sample_csv):
    df = read_csv(spark, sample_csv)
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,amt:double,code:bigint,a.b:bigint,note:string>"
    )
    assert_rows_equal(
        df,
        [
            (1, 500_000, 1, 0, 'x, "y"'),
            (2, 20_000, None, 1, "7"),
            (3, None, 2, 0, None),
        ],
    )


def test_read_csv_applies_schema_by_position_and_raises_on_type_mismatch(
    spark, sample_csv
):
    df = read_csv(
        spark,
        sample_csv,
        StructType.fromDDL("a int, b bigint, c double, d boolean, e bigint"),
    )
    assert_rows_equal(
        df.drop("e"),
        [(1, 500_000, 1.0, False), (2, 20_000, None, True), (3, None, 2.0, False)],
    )
    with pytest.raises(SparkRuntimeException, match="Not a bigint in column e"):
        df.collect()


def test_multiline_records_are_parsed_or_rejected_but_never_split(
    spark, sample_csv, tmp_path_factory
):
    csv_dir = tmp_path_factory.mktemp("notes")
    (csv_dir / "t.csv").write_text('id,note\n1,"a\nb,c"\n2,x')
    df = read_csv(spark, str(csv_dir))
    assert df.dtypes == [("id", "bigint"), ("note", "string")]
    assert_rows_equal(df, [(1, "a\nb,c"), (2, "x")])
    with pytest.raises(ValueError, match="ends inside a quoted value"):
        read_csv(spark, str(csv_dir), multi_line=False)
    assert_rows_equal(
        read_csv(spark, sample_csv, multi_line=False), read_csv(spark, sample_csv)
    )


def test_csv_export_with_free_text_can_be_read_back(spark, medium_dir, tmp_path):
    updates_df = read_table(spark, medium_dir, tables.UPDATES)
    assert not updates_df.filter("contains(change_note, '\n')").isEmpty()
    reloaded_df = read_csv(spark, export_table(updates_df, str(tmp_path), "csv"))
    assert_rows_equal(
        reloaded_df.select("update_id", "branch_id"),
        updates_df.select("update_id", "branch_id"),
    )
