"""End-to-end tests for the study pipeline and the CLI."""

from pathlib import Path

import pytest

from riskframe import cli
from riskframe.catalog import discover_jobs
from riskframe.credit import study
from riskframe.plans import amounts_sql, shares_sql
from riskframe.plans.shared_sql import DELIVERIES
from riskframe.plans.study import full_study_run
from riskframe.sources.versions import OutputFolder
from tests import brute_force
from tests.helpers import assert_matches_sql, assert_rows_equal, run_duckdb_query


def expected_summary(data_dir: str, key: str = "line_id") -> tuple:
    n_loaded = run_duckdb_query(
        data_dir, f"WITH {DELIVERIES} SELECT * FROM loaded"
    ).num_rows
    clean_pdf = run_duckdb_query(
        data_dir, f"WITH {DELIVERIES} SELECT *, {key} AS key FROM prepared"
    ).to_pandas()
    split_pdf = brute_force.with_split_columns(
        clean_pdf[(clean_pdf.age > 0) & clean_pdf.def_pay.isin([0, 1])], "key"
    )
    train = split_pdf[split_pdf.trains]
    test = split_pdf[~split_pdf.trains]
    probabilities = brute_force.Logistic(train, brute_force.FEATURES).probability(test)
    portfolio_metrics = (
        (clean_pdf.def_pay == 1).mean(),
        clean_pdf.limit_bal.median(),
        clean_pdf.total_bill.sum(),
        clean_pdf.total_pay.sum(),
    )
    model_metrics = ((probabilities > 0.5) == test.def_pay).mean(), brute_force.auc(
        test.def_pay, probabilities
    )
    return (
        n_loaded,
        len(clean_pdf),
        *portfolio_metrics,
        len(train),
        len(test),
        *model_metrics,
    )


def test_interrupted_study_resumes_without_recomputing_or_duplicating_outputs(
    spark, odd_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "evaluate", raise_interrupted)
        full_study_run(spark, odd_dir, str(tmp_path))
    monkeypatch.setattr(study, "Experiment", raise_interrupted)
    monkeypatch.setattr(study, "read_lines", raise_interrupted)
    for _ in range(2):
        assert_rows_equal(
            full_study_run(spark, odd_dir, str(tmp_path)),
            [expected_summary(odd_dir)],
            tolerance=0.002,
        )

    version_counts = {
        output.name: len(list(output.iterdir())) for output in tmp_path.iterdir()
    }
    assert set(version_counts.values()) == {1}
    assert set(version_counts) >= {
        "prepared",
        "limit_boxes",
        "bills_and_payments",
        "model",
        "pr_curve",
        "roc_curve",
    }
    assert_matches_sql(
        OutputFolder(spark, str(tmp_path))["shares"].read(),
        odd_dir,
        shares_sql.SHARE_REPORT,
    )
    with pytest.raises(ValueError, match="choose another folder"):
        study.run_study(spark, "elsewhere", str(tmp_path))


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No input files"):
        study.run_study(spark, str(tmp_path / "absent"), str(tmp_path / "output"))
    assert not list(tmp_path.iterdir())


def test_cli_runs_study_on_csv_files(spark, odd_dir, tmp_path, capsys):
    lines = run_duckdb_query(
        odd_dir, "SELECT * FROM account_csv_lines ORDER BY line_id"
    ).to_pandas()
    for file_name, file_lines in lines.groupby("file_name"):
        (tmp_path / file_name).write_bytes(
            "".join(f"{text or ''}\n" for text in file_lines.line_text).encode()
        )
    cli.main(
        [
            "study",
            "--input",
            str(tmp_path / "*.csv"),
            "--output",
            str(tmp_path / "output"),
        ]
    )
    assert "median_limit" in capsys.readouterr().out
    summary_df = OutputFolder(spark, str(tmp_path / "output"))["summary"].read()
    assert_rows_equal(
        summary_df, [expected_summary(odd_dir, key="line_id + 1")], tolerance=0.002
    )


def test_cli_runs_job_and_writes_result(spark, small_dir, tmp_path, capsys):
    cli.main(
        ["run", "credit_limit_by_age", "--data", small_dir, "--output", str(tmp_path)]
    )
    assert "whisker_high" in capsys.readouterr().out
    stored_df = OutputFolder(spark, str(tmp_path))["result_parquet"].read()
    assert_matches_sql(stored_df, small_dir, amounts_sql.CREDIT_LIMIT_BY_AGE)


def test_cli_lists_jobs_and_rejects_unknown_job(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_job", "--data", "anywhere"])


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
