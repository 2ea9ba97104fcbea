"""Tests for exports, versioned outputs and the account snapshot table, including interrupted writes."""

import csv
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.dataset as ds
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskframe.credit.account_book import AccountSnapshotTable
from riskframe.plans import ingest, ingest_sql
from riskframe.runtime.files import create_temp_dir
from riskframe.runtime.session import session_settings
from riskframe.runtime.workspace import (
    materialize,
    get_shared_dir,
    create_local_df,
    temporary_folder,
)
from riskframe.sources.export import FILE_FORMATS, export_table, read_export
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.tables import read_table
from riskframe.sources.versions import AppendOnlyTable, VersionedFolder
from tests import made_up
from tests.helpers import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.made_up import INF, NAN, START


def inject_write_failure(df):
    """Return a DataFrame that raises an error while being written."""
    return df.filter(F.raise_error("stopped").isNull() | F.col(df.columns[0]).isNull())


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    rng = random.Random(4)
    tokens = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\0",
        "#",
        "NA",
        "\\N",
        "é",
        "🙂",
        "\ufeff",
        "a",
    ]
    texts = [
        None,
        "",
        "x" * 1_100_000,
        *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)),
    ]
    numbers = [None, NAN, INF, -INF, -0.0, 0.1, 5e-324, 1.7976931348623157e308]
    timestamps = [
        None,
        datetime(2024, 4, 6, 13, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 0, 0, 0, 1, UTC),
    ]
    rows = [
        (
            text,
            rng.choice(numbers),
            rng.choice(timestamps),
            rng.choice([None, date(2024, 2, 29)]),
            2**63 - 1 - i,
            text,
        )
        for i, text in enumerate(texts)
    ]
    df = create_local_df(
        spark,
        rows,
        "first string, x double, t timestamp, d date, n bigint, last string",
    )
    export_table(df, str(tmp_path), file_format)
    assert_rows_equal(
        read_export(spark, str(tmp_path), file_format, df.schema), rows, tolerance=0
    )


def test_exported_csv_is_compatible_with_standard_csv_reader(spark, tmp_path):
    df = create_local_df(spark, [(1, 'a "b",\\\nc')], "id int, note string")
    (csv_path,) = Path(export_table(df, str(tmp_path), "csv")).glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [["id", "note"], ["1", 'a "b",\\\nc']]


def test_export_replaces_previous_version_only_on_success(spark, tmp_path):
    def read_current_export():
        return to_sorted_rows(
            read_export(spark, str(tmp_path), "csv", spark.range(0).schema)
        )

    export_table(spark.range(3), str(tmp_path), "csv")
    with pytest.raises(PySparkException, match="stopped"):
        export_table(inject_write_failure(spark.range(9)), str(tmp_path), "csv")
    assert read_current_export() == [(0,), (1,), (2,)]
    export_table(spark.range(7, 8), str(tmp_path), "csv")
    assert read_current_export() == [(7,)]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_manifest_points_external_readers_to_latest_complete_export(
    spark, tmp_path, file_format
):
    def read_current_export():
        return to_sorted_rows(
            ds.dataset(
                tmp_path / (tmp_path / "CURRENT").read_text(), format=file_format
            ).to_table()
        )

    export_table(spark.range(0, 3, 1, 1), str(tmp_path), file_format)
    with pytest.raises(PySparkException, match="stopped"):
        export_table(inject_write_failure(spark.range(9)), str(tmp_path), file_format)
    assert read_current_export() == [(0,), (1,), (2,)]
    export_table(spark.range(7, 8, 1, 1), str(tmp_path), file_format)
    assert read_current_export() == [(7,)]


def test_output_path_with_glob_characters_is_rejected_before_writing(
    spark, odd_dir, tmp_path
):
    with pytest.raises(ValueError, match="pattern"):
        ingest.merge_account_updates(spark, odd_dir, str(tmp_path / "out[1]"))
    assert not list(tmp_path.iterdir())


def test_cleanup_only_deletes_versions_from_the_same_run(spark, tmp_path):
    VersionedFolder(spark, str(tmp_path)).write(spark.range(1))
    folder = VersionedFolder(spark, str(tmp_path))
    for _ in range(3):
        folder.write(spark.range(1))
    folder.retire_before(3)
    assert sorted(folder.versions()) == [0, 3]


def test_csv_export_rejects_rows_that_would_be_blank_lines(spark, tmp_path):
    with pytest.raises(ValueError, match="blank CSV line"):
        export_table(
            create_local_df(spark, [(1,), (None,)], "n int"), str(tmp_path), "csv"
        )


def test_unknown_format_and_missing_output_raise_clear_errors(spark, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        export_table(spark.range(1), str(tmp_path), "xlsx")
    with pytest.raises(FileNotFoundError, match="No complete output"):
        VersionedFolder(spark, str(tmp_path)).read()


def test_batch_append_is_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path / "with space"))
    assert table.read("id bigint").isEmpty()
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_write_once_reuses_completed_output(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.write_once(lambda: spark.range(1))
    assert_rows_equal(folder.write_once(lambda: pytest.fail("built again")), [(0,)])


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_folder_deletes_its_tables_on_exit(spark):
    with temporary_folder(spark) as temp_dir:
        materialized_df = materialize(materialize(spark.range(2), temp_dir))
        assert list(Path(temp_dir).rglob("*.parquet"))
    assert not Path(temp_dir).exists()
    assert_rows_equal(materialized_df, [(0,), (1,)])


def test_create_temp_dir_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        create_temp_dir(spark, str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_keyed_table_upserts_match_reference_dict_across_compactions(spark, tmp_path):
    rng = random.Random(6)
    schema = "key int, time int"
    expected = dict.fromkeys(range(10))
    table = KeyedTable(spark, str(tmp_path), "key", compact_after=3)
    table.create(create_local_df(spark, expected.items(), schema))
    for _ in range(5):
        updates = [(rng.randrange(15), rng.randrange(100)) for _ in range(8)]
        table.merge(create_local_df(spark, updates, schema), ["time"])
        for key, time in updates:
            expected[key] = max(time, expected.get(key) or 0)
        assert_rows_equal(table.read(), expected.items())
    assert len(list((tmp_path / "snapshots").iterdir())) == 2


def test_keyed_table_reads_previous_version_and_deletes_older_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "a", "b", compact_after=2)
    table.create(
        create_local_df(
            spark, [(1, 1, 0), (1, 2, 0), (2, 1, 0)], "a int, b int, version int"
        )
    )
    for version in range(1, 5):
        table.replace(
            create_local_df(spark, [(1, 2, version)], "a int, b int, version int"),
            version,
        )
        previous_df = table.lookup(
            create_local_df(spark, [(1,)], "a int"), as_of=version - 1
        )
        assert_rows_equal(previous_df, [(1, 1, 0), (1, 2, version - 1)])
    assert [
        len(list((tmp_path / subdir).iterdir())) for subdir in ("snapshots", "changes")
    ] == [2, 2]


def test_stale_updates_do_not_overwrite_or_reopen_accounts(spark, tmp_path):
    def merge_updates(batch_name, *updates):
        update_rows = [
            {
                "update_id": day,
                "id": key,
                "is_closed": age is None,
                "changed_at": START + timedelta(day),
                "age": age,
            }
            for day, key, age in updates
        ]
        account_rows = [{"id": key, "age": 30} for key in (1, 2, 3)]
        data_dir = made_up.write_tables(
            tmp_path / batch_name,
            {"card_accounts": account_rows, "account_updates": update_rows},
        )
        return ingest.merge_account_updates(
            spark, data_dir, str(tmp_path / "book")
        ).select("id", "age")

    assert_rows_equal(
        merge_updates("first", (10, 1, 31), (11, 2, None), (12, 9, None), (13, 4, 40)),
        [(1, 31), (3, 30), (4, 40)],
    )
    assert_rows_equal(
        merge_updates("older", (1, 1, 99), (2, 2, 99), (3, 9, 99), (4, 4, None)),
        [(1, 31), (3, 30), (4, 40)],
    )
    assert_rows_equal(
        merge_updates("newer", (20, 2, 32), (21, 4, None)), [(1, 31), (2, 32), (3, 30)]
    )


def test_account_merges_are_atomic_and_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    accounts_df, updates_df = (
        read_table(spark, odd_dir, name)
        for name in ("card_accounts", "account_updates")
    )
    table = AccountSnapshotTable(spark, str(tmp_path))
    table.create(accounts_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("riskframe.sources.versions.touch", raise_interrupted)
        with session_settings(
            spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
        ):
            table.apply(updates_df)
    assert list(
        tmp_path.glob("changes/*/*.parquet")
    ), "the stop should have left files behind"
    assert_rows_equal(table.open_accounts(), accounts_df)
    for _ in range(2):
        table.apply(updates_df)
        assert_matches_sql(
            table.open_accounts(), odd_dir, ingest_sql.MERGE_ACCOUNT_UPDATES
        )
    assert VersionedFolder(spark, str(tmp_path / "changes")).read().isEmpty()
