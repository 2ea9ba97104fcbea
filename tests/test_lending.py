"""Test credit allocation, risk reviews, reason codes and model refreshes against a reference logistic regression."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskframe.credit import default_model
from riskframe.credit.schema import BILL_COLUMNS, PAYMENT_COLUMNS, STATUS_COLUMNS
from riskframe.plans import ingest_sql, lending
from riskframe.plans.shared_sql import REQUESTS
from riskframe.sources.versions import OutputFolder
from tests import brute_force, made_up
from tests.brute_force import FEATURES, Logistic
from tests.helpers import assert_rows_equal, run_duckdb_query


@pytest.fixture(scope="module")
def accounts(small_dir):
    return brute_force.accounts(small_dir)


@pytest.fixture(scope="module")
def exact(accounts):
    return Logistic(accounts[accounts.trains], FEATURES)


@pytest.fixture(scope="module")
def requests(small_dir, accounts):
    scorable_query = f"WITH {REQUESTS} SELECT * FROM clean_requests WHERE age > 0 ORDER BY request_id"
    requests_df = run_duckdb_query(small_dir, scorable_query).to_pandas()
    ranks = dict(zip(accounts.age_group, accounts.band_rank))
    return requests_df.assign(
        band_rank=requests_df.age_group.map(ranks).fillna(len(ranks))
    )


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return a shared output folder so that jobs that only read the model reuse one saved copy."""
    return OutputFolder(spark, str(tmp_path_factory.mktemp("lending")))


def test_allocate_credit_approves_lowest_risk_requests_within_budget(
    spark, small_dir, outputs, exact, requests, monkeypatch
):
    eligible = requests[requests.limit_bal > 0]
    result = (
        lending.allocate_credit(spark, small_dir, outputs.root)
        .orderBy("probability", "request_id")
        .toPandas()
    )
    expected = zip(eligible.request_id, exact.probability(eligible))
    assert_rows_equal(
        zip(result.request_id, result.probability), expected, tolerance=0.003
    )
    assert result.place.tolist() == list(range(1, len(eligible) + 1))
    assert result.running_limit.tolist() == result.limit_bal.cumsum().tolist()
    assert (
        result.approved
        == (
            (result.running_limit <= eligible.limit_bal.sum() / 2)
            & (result.probability <= 0.5)
        )
    ).all()
    n_requests = run_duckdb_query(
        small_dir, "SELECT DISTINCT request_id FROM score_requests"
    ).num_rows
    assert outputs["unusable"].read().count() == n_requests - len(eligible) > 0

    monkeypatch.setattr(default_model, "Experiment", lambda *_: pytest.fail("refitted"))
    uncapped = lending.allocate_credit(
        spark, small_dir, outputs.root, budget=1e18
    ).toPandas()
    assert (
        uncapped.approved == (uncapped.probability <= 0.5)
    ).all() and not uncapped.approved.all()


def test_risk_review_rescores_accounts_with_six_complete_statements(
    spark, small_dir, outputs, accounts, exact
):
    monthly_columns = [*STATUS_COLUMNS, *BILL_COLUMNS, *PAYMENT_COLUMNS]
    histories = run_duckdb_query(
        small_dir, ingest_sql.REBUILD_MONTHLY_HISTORY
    ).to_pandas()
    updated = accounts.drop(columns=monthly_columns).merge(
        histories[np.isfinite(histories[monthly_columns]).all(axis=1)], on="id"
    )
    updated = updated.assign(
        total_bill=updated[list(BILL_COLUMNS)].sum(axis=1),
        total_pay=updated[list(PAYMENT_COLUMNS)].sum(axis=1),
    )
    review_df = lending.review_account_risk(spark, small_dir, outputs.root)
    expected = zip(
        updated.id,
        exact.probability(accounts[accounts.id.isin(updated.id)]),
        exact.probability(updated),
    )
    assert_rows_equal(review_df.drop("newly_flagged"), expected, tolerance=0.003)
    assert all(
        flagged == (old_score <= 0.5 < new_score)
        for _, old_score, new_score, flagged in review_df.collect()
    )
    assert_rows_equal(
        outputs["set_aside"].read().select("id"),
        zip(set(histories.id) - set(updated.id)),
    )


def test_reason_contribution_equals_log_odds_difference_from_feature_means(
    spark, small_dir, outputs, accounts, exact, requests
):
    def predict_log_odds(df):
        return -np.log(1 / exact.probability(df) - 1)

    means = accounts[accounts.trains][FEATURES].mean()
    result = (
        lending.explain_request_scores(spark, small_dir, outputs.root)
        .orderBy("request_id", "place")
        .toPandas()
    )
    assert result.place.tolist() == list(range(1, 9)) * len(requests)
    assert (result.groupby("request_id").contribution.diff().dropna() <= 0).all()
    for reason, features in default_model.REASONS.items():
        baseline_df = requests.assign(
            **means[[name.replace("age_group_index", "band_rank") for name in features]]
        )
        expected = predict_log_odds(requests) - predict_log_odds(baseline_df)
        assert result.contribution[result.reason == reason].to_numpy() == pytest.approx(
            expected, abs=0.01
        )


def test_refresh_evaluates_old_and_new_models_on_current_test_set(
    spark, small_dir, tmp_path, accounts, exact
):
    pq.write_table(
        run_duckdb_query(small_dir, ingest_sql.MERGE_ACCOUNT_UPDATES),
        tmp_path / "card_accounts.parquet",
    )
    current = brute_force.accounts(tmp_path)
    test_df = current[~current.trains]
    old_ranks = dict(zip(accounts.age_group, accounts.band_rank))
    old_scores = exact.probability(
        test_df.assign(
            band_rank=test_df.age_group.map(old_ranks).fillna(len(old_ranks))
        )
    )
    new_scores = Logistic(current[current.trains], FEATURES).probability(test_df)
    expected = [
        (
            version,
            df.trains.sum(),
            len(test_df),
            test_df.def_pay.sum(),
            brute_force.auc(test_df.def_pay, scores),
        )
        for version, df, scores in [
            ("old", accounts, old_scores),
            ("new", current, new_scores),
        ]
    ]
    assert_rows_equal(
        lending.refresh_default_model(spark, small_dir).drop("is_active"),
        expected,
        tolerance=0.002,
    )


def test_better_model_is_promoted_only_after_refresh_completes(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def get_active_model_state():
        model_dir = OutputFolder(spark, output_dir)["model"].latest()
        sex_coefficient = (
            default_model.DefaultModel.load(model_dir)
            .pipeline.stages[-1]
            .coefficients[1]
        )
        return (
            Path(model_dir.removeprefix("file:"), "VERSION").read_text(),
            sex_coefficient > 0,
        )

    rows = [
        {
            "id": n,
            **made_up.make_account_fields(
                sex=1 + n % 2, def_pay=int(n % 6 in (0, 1, 3))
            ),
        }
        for n in range(200)
    ]
    update_fields = {"is_closed": False, "changed_at": made_up.START}
    label_flips = [
        row | update_fields | {"update_id": row["id"], "def_pay": 1 - row["def_pay"]}
        for row in rows
    ]
    data_dir = made_up.write_tables(
        tmp_path / "data", {"card_accounts": rows, "account_updates": label_flips}
    )
    output_dir = str(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lending, "in_parallel", raise_interrupted)
        lending.refresh_default_model(spark, data_dir, output_dir)
    assert get_active_model_state() == ("old", True)
    comparison = lending.refresh_default_model(spark, data_dir, output_dir)
    assert_rows_equal(
        comparison.select("version", "is_active"), [("old", False), ("new", True)]
    )
    assert get_active_model_state() == ("new", False)
