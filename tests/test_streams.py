"""Tests that streaming results do not depend on micro-batch boundaries or restarts."""

from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskframe.credit.schema import (
    ACCOUNTS_SCHEMA,
    INPUT_COLUMNS,
    SCORES_SCHEMA,
    STATEMENTS_SCHEMA,
    UPDATES_SCHEMA,
)
from riskframe.plans import prediction, streams, streams_sql
from riskframe.runtime.session import ROCKSDB_STATE_SETTINGS, session_settings
from riskframe.runtime.workspace import create_local_df
from riskframe.sources.versions import AppendOnlyTable, OutputFolder, VersionedFolder
from riskframe.streaming import scoring, statements
from riskframe.streaming.accounts import age_band_report
from riskframe.streaming.runner import read_parquet_stream
from riskframe.streaming.state import LatestRows
from tests import made_up
from tests.helpers import assert_matches_sql, assert_rows_equal, to_sorted_rows

TABLES = made_up.generate_edge_case_tables()

SOURCE_TABLE_BY_JOB = {
    "stream_csv_ingest": "account_csv_lines",
    "stream_age_band_report": "account_updates",
    "stream_statement_totals": "card_statements",
    "stream_late_payer_watch": "card_statements",
    "stream_daily_category_shares": "score_requests",
    "stream_model_monitor": "risk_scores",
}


@pytest.fixture
def data(tmp_path) -> Path:
    return Path(
        made_up.write_tables(
            tmp_path / "data", {"card_accounts": TABLES["card_accounts"]}
        )
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


def make_statement(
    statement_id: int, month: int, account: int = 1, **overrides
) -> dict:
    time_fields = {
        "stmt_date": date(2024, month, 28),
        "posted_at": made_up.START + timedelta(statement_id),
    }
    defaults = {"branch_id": 1, "pay_status": 1, "bill_amt": 0.1, "pay_amt": 0.0}
    return (
        {"statement_id": statement_id, "id": account}
        | time_fields
        | defaults
        | overrides
    )


@pytest.mark.parametrize(("name", "feed"), SOURCE_TABLE_BY_JOB.items())
def test_failure_between_write_and_commit_preserves_exactly_once_results(
    spark, data, output_dir, monkeypatch, name, feed
):
    job, rows = getattr(streams, name), TABLES[feed]
    original_write = VersionedFolder.write

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    made_up.append_table_file(data, feed, rows[0::3])
    job(spark, str(data), output_dir)
    made_up.append_table_file(data, feed, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedFolder, "write", write_then_fail)
        job(spark, str(data), output_dir)
    made_up.append_table_file(data, feed, rows[2::3])
    assert_matches_sql(
        job(spark, str(data), output_dir), data, getattr(streams_sql, name.upper())
    )


@pytest.mark.parametrize("name", ["stream_statement_totals", "stream_late_payer_watch"])
def test_batch_replay_after_completed_writes_is_idempotent(
    spark, data, output_dir, monkeypatch, name
):
    job = getattr(streams, name)
    rows = TABLES["card_statements"]
    original_advance = LatestRows.advance

    @contextmanager
    def advance_then_fail(*args, **kwargs):
        with original_advance(*args, **kwargs) as changes_df:
            yield changes_df
        raise InterruptedError

    made_up.append_table_file(data, "card_statements", rows[0::2])
    job(spark, str(data), output_dir)
    made_up.append_table_file(data, "card_statements", rows[1::2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LatestRows, "advance", advance_then_fail)
        job(spark, str(data), output_dir)
    assert_matches_sql(
        job(spark, str(data), output_dir), data, getattr(streams_sql, name.upper())
    )


def test_ingest_counts_match_appended_rows(spark, data, output_dir):
    for start in range(2):
        made_up.append_table_file(
            data, "account_csv_lines", TABLES["account_csv_lines"][start::2]
        )
        counts = streams.stream_csv_ingest(spark, str(data), output_dir).toPandas()
    for name, expected in [
        ("accounts", counts.n_clean.sum()),
        ("rejects", counts.n_rejected.sum()),
    ]:
        stored_df = AppendOnlyTable(spark, f"{output_dir}/{name}").read()
        assert (
            stored_df.count()
            == stored_df.select("line_id").distinct().count()
            == expected
            > 0
        )


def test_alerts_are_emitted_once_using_initial_outlier_bounds(
    spark, data, output_dir, odd_dir
):
    for start in range(2):
        made_up.append_table_file(
            data, "account_updates", TABLES["account_updates"][start::2]
        )
        alerts_df = streams.stream_limit_outliers(spark, str(data), output_dir)
        made_up.write_tables(data, {"card_accounts": []})
    assert_matches_sql(alerts_df, odd_dir, streams_sql.STREAM_LIMIT_OUTLIERS)


def test_requests_are_scored_once_without_refitting_the_model(spark, data, output_dir):
    for start in range(2):
        made_up.append_table_file(
            data, "score_requests", TABLES["score_requests"][start::2]
        )
        stream_scores_df = streams.stream_scoring(spark, str(data), output_dir)
        made_up.write_tables(data, {"card_accounts": []})
    batch_scores_df = prediction.score_new_accounts(spark, str(data), output_dir)
    assert_rows_equal(
        stream_scores_df.drop("requested_at"),
        batch_scores_df.where("scorable").drop("scorable", "margin"),
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/requests").where(
        "outcome = 'unusable'"
    )
    requests_df = (
        spark.read.parquet(str(data / "score_requests.parquet"))
        .select("request_id", *INPUT_COLUMNS)
        .distinct()
    )
    unscorable_df = requests_df.join(
        batch_scores_df.where("NOT scorable"), "request_id", "left_semi"
    )
    assert_rows_equal(quarantined_df.select("request_id", "inputs.*"), unscorable_df)


def test_superseded_statements_are_fully_retracted_from_totals(spark, data, output_dir):
    def append_and_get_totals(*rows):
        made_up.append_table_file(data, "card_statements", list(rows))
        return streams.stream_statement_totals(spark, str(data), output_dir).select(
            "branch_id", "n", "total_bill"
        )

    initial_rows = [
        make_statement(5, 4, bill_amt=1e300),
        make_statement(6, 4, 2),
        make_statement(7, 4, 3, bill_amt=9e14),
    ]
    assert_rows_equal(
        append_and_get_totals(*initial_rows, make_statement(8, 4, 4, branch_id=7)),
        [(1, 3, 1e300), (7, 1, 0.1)],
    )
    corrections = [
        make_statement(9, 4, branch_id=None),
        make_statement(10, 4, 3, bill_amt=0.2),
        make_statement(11, 4, 4, bill_amt=None),
    ]
    stale_row = make_statement(1, 4, bill_amt=5.0)
    assert_rows_equal(
        append_and_get_totals(*corrections, stale_row, *initial_rows),
        [(1, 3, 0.3), (None, 1, 0.1)],
        tolerance=0,
    )


def test_watch_list_adds_and_removes_accounts(spark, data, output_dir):
    def append_and_get_watch_list(*rows):
        made_up.append_table_file(data, "card_statements", list(rows))
        return streams.stream_late_payer_watch(spark, str(data), output_dir).select(
            "id", "streak"
        )

    other_account_rows = [
        make_statement(10 + month, month, account=2) for month in (4, 5, 6)
    ]
    assert_rows_equal(
        append_and_get_watch_list(
            make_statement(1, 4), make_statement(3, 6), *other_account_rows
        ),
        [(2, 3)],
    )
    assert_rows_equal(
        append_and_get_watch_list(
            make_statement(2, 5), make_statement(20, 7, account=2, pay_status=0)
        ),
        [(1, 3)],
    )
    assert_rows_equal(
        append_and_get_watch_list(
            make_statement(4, 5, pay_status=None), make_statement(21, 7, account=2)
        ),
        [(2, 4)],
    )


def test_sparse_updates_write_state_incrementally(spark, tmp_path, output_dir):
    def run_and_get_state_bytes() -> int:
        streams.stream_age_band_report(spark, str(tmp_path), output_dir)
        return sum(
            file.stat().st_size for file in Path(output_dir, "state").rglob("*.parquet")
        )

    accounts = [
        {"id": 10_007 * key, **made_up.make_account_fields(bill_amt_sep=key / 7)}
        for key in range(120_000)
    ]
    made_up.write_tables(tmp_path, {"card_accounts": accounts})
    (tmp_path / "account_updates.parquet").mkdir()
    initial_bytes = run_and_get_state_bytes()
    change = {"is_closed": False, "changed_at": made_up.START, "age": 55}
    made_up.append_table_file(
        tmp_path,
        "account_updates",
        [row | change | {"update_id": row["id"]} for row in accounts[::1200]],
    )
    assert 0 < run_and_get_state_bytes() - initial_bytes < 0.05 * initial_bytes
    report_df = OutputFolder(spark, output_dir)["report"].read()
    assert_rows_equal(
        report_df.select("age_group", "n"), [("31-40", 119_900), ("51-60", 100)]
    )


def test_every_batch_reads_its_files_once(spark, data, output_dir):
    update_batches = [TABLES["account_updates"][start::2] for start in range(2)]
    made_up.append_table_file(data, "account_updates", update_batches[0])
    accounts_stream = read_parquet_stream(
        spark, str(data / "card_accounts.parquet"), ACCOUNTS_SCHEMA
    )
    updates_stream = read_parquet_stream(
        spark, str(data / "account_updates.parquet"), UPDATES_SCHEMA
    )
    job = age_band_report(
        accounts_stream, updates_stream, OutputFolder(spark, output_dir)
    )
    query = job.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        made_up.append_table_file(data, "account_updates", update_batches[1])
        query.processAllAvailable()
    finally:
        query.stop()
    rows_read = [
        batch.numInputRows for batch in query.recentProgress if batch.numInputRows
    ]
    assert rows_read == [
        len(TABLES["card_accounts"]) + len(update_batches[0]),
        len(update_batches[1]),
    ]
    assert_matches_sql(job.result(), data, streams_sql.STREAM_AGE_BAND_REPORT)


def test_latest_rows_handles_nulls_duplicates_replays_and_empty_batches(
    spark, tmp_path
):
    def apply_batch(batch_id: int, *rows) -> list[tuple]:
        with state.advance(
            create_local_df(spark, rows, schema), batch_id
        ) as changes_df:
            return to_sorted_rows(changes_df)

    schema = "id bigint, version bigint, note string"
    state = LatestRows(
        create_local_df(spark, [], schema), str(tmp_path), ["id"], ["version"]
    )
    initial_rows = [
        (1, 1, "a"),
        (1, 2, None),
        (1, 2, None),
        (2, 5, ""),
        (None, 1, "b"),
        (None, 2, "c"),
    ]
    for _ in range(2):
        assert apply_batch(0, *initial_rows) == [
            (None, 2, "c", 1),
            (1, 2, None, 1),
            (2, 5, "", 1),
        ]
    assert apply_batch(1) == []
    # A null key matches no stored row, so it produces no retraction.
    update_rows = [(1, 3, "d"), (1, 3, "d"), (2, 5, ""), (2, 4, "e"), (None, 3, "f")]
    for _ in range(2):
        assert apply_batch(2, *update_rows) == [
            (None, 3, "f", 1),
            (1, 2, None, -1),
            (1, 3, "d", 1),
        ]


def test_state_store_defaults_to_rocksdb(spark, data, output_dir):
    made_up.append_table_file(data, "risk_scores", TABLES["risk_scores"])
    with session_settings(spark, dict.fromkeys(ROCKSDB_STATE_SETTINGS)):
        streams.stream_model_monitor(spark, str(data), output_dir)
    assert (
        "RocksDBStateStoreProvider"
        in Path(output_dir, "checkpoint/offsets/0").read_text()
    )


def test_backlog_is_processed_in_multiple_batches(spark, data, output_dir):
    for start in range(3):
        made_up.append_table_file(
            data, "card_statements", TABLES["card_statements"][start::3]
        )
    statements_stream = read_parquet_stream(
        spark,
        str(data / "card_statements.parquet"),
        STATEMENTS_SCHEMA,
        max_batch_bytes=1,
    )
    outputs = OutputFolder(spark, output_dir)
    assert_matches_sql(
        statements.statement_totals(statements_stream, outputs).catch_up(),
        data,
        streams_sql.STREAM_STATEMENT_TOTALS,
    )
    assert sorted(outputs["totals"].versions()) == [0, 1, 2]


def test_running_stream_picks_up_new_files(spark, data, output_dir):
    (data / "risk_scores.parquet").mkdir()
    scores_stream = read_parquet_stream(
        spark, str(data / "risk_scores.parquet"), SCORES_SCHEMA
    )
    job = scoring.model_monitor(scores_stream, OutputFolder(spark, output_dir))
    query = job.follow("100 milliseconds")
    try:
        assert job.result().isEmpty()
        made_up.append_table_file(data, "risk_scores", TABLES["risk_scores"])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), data, streams_sql.STREAM_MODEL_MONITOR)


def test_missing_source_raises_file_not_found(spark, data):
    with pytest.raises(FileNotFoundError, match="risk_scores"):
        streams.stream_model_monitor(spark, str(data))
