"""Tests for whole-file CSV ingestion with mixed layouts. The inline files, including corrupt ones, are synthetic."""

import gzip
import io

import pandas as pd
import pytest

from riskframe.plans import ingest
from riskframe.runtime.workspace import create_local_df
from riskframe.sources.whole_csv import audit_files, profile_layouts, read_records
from tests.helpers import assert_rows_equal, run_duckdb_query

CSV_FILE_CASES = [
    (
        "a.csv",
        '﻿n,"x, y",é\r\n1,"two\n\n""lines""",NA\r \t\n\n2,5" \\\r'.encode(),
        "readable",
        2,
    ),
    (
        "b.csv.gz",
        gzip.compress('"n","x, y","é"\n3.5," ","null"'.encode()),
        "readable",
        1,
    ),
    ("c.csv", b'n\n""\n" "\n7\n', "readable", 3),
    ("d.csv", b"only,header", "readable", 0),
    ("e.csv", None, "no_content", None),
    ("f.csv.gz", gzip.compress(b"n\n1\n")[:-3], "broken_archive", None),
    ("g.csv", b"n\n\xff", "not_utf8", None),
    ("h.csv", b" \n\n", "no_header", None),
    ("i.csv", b'n\n1\n"2\n', "unclosed_quote", None),
    ("j.csv", b"n\n1\n2,3", "too_many_values", None),
]


@pytest.fixture
def files(spark):
    rows = [
        (key, name, content) for key, (name, content, *_) in enumerate(CSV_FILE_CASES)
    ]
    return create_local_df(
        spark, rows, "key int, file_name string, content binary"
    ).coalesce(2)


def test_audit_validates_each_file_independently(files):
    expected = [
        (name, status, n_records) for name, _, status, n_records in CSV_FILE_CASES
    ]
    assert_rows_equal(
        audit_files(files, "key").select("file_name", "status", "n_records"), expected
    )


def test_skips_unreadable_files_and_infers_layout_types_across_files(files):
    records_df = read_records(files, "key")
    expected = [
        (0, 1, ["1", 'two\n\n"lines"', None]),
        (0, 2, ["2", '5" \\', None]),
        (1, 1, ["3.5", " ", None]),
    ]
    assert_rows_equal(
        records_df.drop("header"),
        [*expected, (2, 1, [None]), (2, 2, [" "]), (2, 3, ["7"])],
    )
    expected_profile = [
        (1, "n", "double", 3, 0),
        (2, "x, y", "string", 3, 0),
        (3, "é", "double", 3, 3),
    ]
    assert_rows_equal(
        profile_layouts(records_df).drop("layout"),
        [*expected_profile, (1, "n", "string", 3, 1)],
    )
    assert_rows_equal(profile_layouts(read_records(files.limit(0), "key")), [])


def test_csv_delivery_records_match_pandas(spark, small_dir):
    record_counts = {
        row.file_id: row.n_records
        for row in ingest.audit_csv_deliveries(spark, small_dir).dropna().collect()
    }
    expected = []
    for file_id, name, content in (
        run_duckdb_query(small_dir, "SELECT * FROM csv_deliveries")
        .to_pandas()
        .itertuples(False)
    ):
        if file_id in record_counts:
            pandas_df = pd.read_csv(
                io.BytesIO(
                    gzip.decompress(content) if name.endswith(".gz") else content
                ),
                dtype=str,
            )
            assert record_counts[file_id] == len(pandas_df)
            rows = (
                pandas_df.astype(object)
                .where(pandas_df.notna(), None)
                .to_numpy()
                .tolist()
            )
            expected += [
                (file_id, row_number, values)
                for row_number, values in enumerate(rows, start=1)
            ]
    assert_rows_equal(
        ingest.read_csv_deliveries(spark, small_dir).drop("layout"), expected
    )
    n_missing = sum(values.count(None) for *_, values in expected)
    assert_rows_equal(
        ingest.profile_csv_layouts(spark, small_dir).selectExpr("sum(n_missing)"),
        [(n_missing,)],
    )
