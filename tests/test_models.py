"""Test fitted models against independent reference implementations and on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.credit.default_model import DefaultModel
from riskframe.credit.schema import INPUT_COLUMNS, STATUS_COLUMNS
from riskframe.credit.tables import read_model_accounts
from riskframe.models.families import logistic_regression
from riskframe.models.logistic_trials import Trial, cached_design
from riskframe.models.training import fit_classifier
from riskframe.plans import prediction, segments
from riskframe.plans.shared_sql import ACCOUNTS, REQUESTS
from riskframe.sources.versions import OutputFolder
from tests import brute_force, made_up
from tests.brute_force import FEATURES, Logistic, auc
from tests.helpers import assert_rows_equal, run_duckdb_query


@pytest.fixture(scope="module")
def accounts(medium_dir) -> pd.DataFrame:
    return brute_force.accounts(medium_dir)


@pytest.fixture(scope="module")
def train(accounts) -> pd.DataFrame:
    return accounts[accounts.trains]


@pytest.fixture(scope="module")
def held_out(accounts) -> pd.DataFrame:
    return accounts[~accounts.trains]


@pytest.fixture(scope="module")
def baseline(train) -> Logistic:
    return Logistic(train, INPUT_COLUMNS)


@pytest.fixture(scope="module")
def baseline_auc(baseline, held_out) -> float:
    return auc(held_out.def_pay, baseline.probability(held_out))


def write_labeled_accounts(data_dir, labels: list[int]) -> str:
    rows = [
        {"id": key, **made_up.make_account_fields(def_pay=label)}
        for key, label in enumerate(labels)
    ]
    return made_up.write_tables(data_dir, {"card_accounts": rows})


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_training_converges_to_maximum_likelihood_fit(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    df = brute_force.accounts(data_dir)
    train_df, test_df = df[df.trains], df[~df.trains]
    scores = (
        prediction.train_default_model(spark, data_dir, str(tmp_path))
        .orderBy("id")
        .toPandas()
    )
    assert scores.id.tolist() == test_df.id.tolist()
    assert scores.label.tolist() == test_df.def_pay.tolist()
    assert (
        np.abs(
            scores.probability - Logistic(train_df, FEATURES).probability(test_df)
        ).max()
        < 0.001
    )
    assert (scores.prediction == (scores.probability > 0.5)).all()

    outputs = OutputFolder(spark, str(tmp_path))
    aucs = brute_force.cross_validate_auc(train_df, FEATURES)
    sizes = train_df.fold.value_counts()
    expected_folds = [
        (fold, len(train_df) - sizes[fold], sizes[fold], aucs[fold], np.mean(aucs))
        for fold in range(3)
    ]
    assert_rows_equal(
        outputs["cross_validation"].read(), expected_folds, tolerance=0.001
    )
    saved_age_groups = (
        DefaultModel.load(outputs["model"].latest()).pipeline.stages[0].labels
    )
    assert saved_age_groups == df.sort_values("band_rank").age_group.unique().tolist()


def test_auc_is_null_for_single_class_fold(spark, tmp_path):
    labels = [
        key % 2 * int(brute_force.md5_to_int(f"fold:123:{key}") % 3 > 0)
        for key in range(60)
    ]
    folds = prediction.cross_validate_default_model(
        spark, write_labeled_accounts(tmp_path, labels)
    )
    assert_rows_equal(
        folds.select("fold", "auc", "mean_auc"),
        [(0, None, 0.5), (1, 0.5, 0.5), (2, 0.5, 0.5)],
    )


@pytest.mark.parametrize("labels", [[], [0] * 20, [1] * 20])
def test_training_raises_without_both_classes(spark, tmp_path, labels):
    with pytest.raises(ValueError, match="needs both classes"):
        prediction.train_default_model(spark, write_labeled_accounts(tmp_path, labels))


def test_cross_validation_returns_three_empty_folds_for_empty_input(spark, empty_dir):
    folds = prediction.cross_validate_default_model(spark, empty_dir)
    assert_rows_equal(folds, [(fold, 0, 0, None, None) for fold in range(3)])


def test_evaluation_metrics_and_curves_are_consistent(
    spark, medium_dir, tmp_path, train, held_out
):
    (metrics,) = prediction.evaluate_default_model(
        spark, medium_dir, str(tmp_path)
    ).collect()
    expected_scores = Logistic(train, FEATURES).probability(held_out)
    assert metrics[:3] == (len(train), len(held_out), held_out.def_pay.sum())
    assert metrics.majority_rate == pytest.approx(1 - held_out.def_pay.mean())
    assert metrics.accuracy == pytest.approx(
        ((expected_scores > 0.5) == held_out.def_pay).mean(), abs=0.001
    )
    assert metrics.auc == pytest.approx(
        auc(held_out.def_pay, expected_scores), abs=0.001
    )
    assert metrics.accuracy > metrics.majority_rate

    outputs = OutputFolder(spark, str(tmp_path))
    confusion_counts = [
        (0, 0, metrics.tn),
        (0, 1, metrics.fp),
        (1, 0, metrics.fn),
        (1, 1, metrics.tp),
    ]
    assert_rows_equal(outputs["confusion_matrix"].read(), confusion_counts)
    assert_rows_equal(
        outputs["test_scores"].read().groupBy("label", "prediction").count(),
        confusion_counts,
    )
    roc = outputs["roc_curve"].read().orderBy("fpr", "tpr").toPandas()
    assert np.trapezoid(roc.tpr, roc.fpr) == pytest.approx(metrics.auc)
    counts_at_threshold = (
        outputs["pr_curve"]
        .read()
        .where("threshold > 0.5")
        .agg(F.max("tp"), F.max("fp"))
    )
    assert_rows_equal(counts_at_threshold, [(metrics.tp, metrics.fp)])


def test_plotted_roc_curve_matches_held_out_auc(spark, small_dir):
    df = brute_force.accounts(small_dir)
    test_df = df[~df.trains]
    expected_auc = auc(
        test_df.def_pay, Logistic(df[df.trains], FEATURES).probability(test_df)
    )
    roc = (
        prediction.default_model_curves(spark, small_dir)
        .where("curve = 'roc'")
        .orderBy("step")
        .toPandas()
    )
    assert np.trapezoid(roc.y, roc.x) == pytest.approx(expected_auc, abs=0.003)


def test_request_scoring_reuses_age_group_encoding_from_accounts(spark, odd_dir):
    df = brute_force.accounts(odd_dir)
    requests = run_duckdb_query(
        odd_dir, f"WITH {REQUESTS} SELECT * FROM clean_requests WHERE age > 0"
    ).to_pandas()
    ranks = dict(zip(df.age_group, df.band_rank))
    assert "51-60" in set(requests.age_group) - set(ranks)
    requests["band_rank"] = [
        ranks.get(age_group, len(ranks)) for age_group in requests.age_group
    ]
    probabilities = dict(
        zip(
            requests.request_id, Logistic(df[df.trains], FEATURES).probability(requests)
        )
    )
    scores_by_id = {
        key: (True, np.log(p / (1 - p)), p, float(p > 0.5))
        for key, p in probabilities.items()
    }
    request_ids = run_duckdb_query(
        odd_dir, "SELECT DISTINCT request_id FROM score_requests"
    )["request_id"].to_pylist()
    expected = [
        (key, *scores_by_id.get(key, (False, None, None, None))) for key in request_ids
    ]
    assert_rows_equal(
        prediction.score_new_accounts(spark, odd_dir), expected, tolerance=0.005
    )


def test_scoring_returns_all_accounts_and_raises_on_missing_columns(
    spark, small_dir, tmp_path
):
    scores = (
        prediction.score_all_accounts(spark, small_dir, str(tmp_path))
        .toPandas()
        .set_index("id")
    )
    df = brute_force.accounts(small_dir)
    assert (
        len(scores)
        == run_duckdb_query(small_dir, "SELECT * FROM card_accounts").num_rows
    )
    assert (scores.scorable == scores.probability.notna()).all()
    assert (
        np.abs(
            scores.probability[df.id]
            - Logistic(df[df.trains], FEATURES).probability(df)
        ).max()
        < 0.002
    )
    model = DefaultModel.load(OutputFolder(spark, str(tmp_path))["model"].latest())
    with pytest.raises(ValueError, match="Missing columns: sex, pay_arp"):
        model.score(
            read_model_accounts(spark, small_dir).drop("sex", "pay_arp"), ["id"]
        )


def test_chained_estimator_matches_reference_model(spark, small_dir):
    df = brute_force.accounts(small_dir)
    train_df = brute_force.with_split_columns(df[df.trains], "id")
    ranks = dict(zip(train_df.age_group, train_df.band_rank))
    test_df = df[~df.trains].assign(
        band_rank=lambda x: x.age_group.map(ranks).fillna(len(ranks))
    )
    scores = prediction.assemble_and_classify(spark, small_dir).select(
        "id", "probability"
    )
    assert_rows_equal(
        scores,
        zip(test_df.id, Logistic(train_df, FEATURES).probability(test_df)),
        tolerance=0.002,
    )


def test_coefficients_minimize_log_loss(spark, medium_dir, accounts):
    terms = (
        prediction.logistic_coefficients(spark, medium_dir).toPandas().set_index("term")
    )
    margins = (
        accounts[list(INPUT_COLUMNS)] @ terms.coefficient[list(INPUT_COLUMNS)]
        + terms.coefficient["intercept"]
    )
    assert brute_force.log_loss(accounts.def_pay, margins) == pytest.approx(
        Logistic(accounts, INPUT_COLUMNS).loss, rel=1e-6
    )
    assert np.allclose(terms.odds_ratio, np.exp(terms.coefficient))


def test_feature_importance_matches_mean_auc_drop_over_permutations(
    spark, medium_dir, held_out, baseline, baseline_auc
):
    rng = np.random.default_rng(7)
    rows = prediction.input_importance(spark, medium_dir).collect()
    assert [row.input_name for row in rows] == list(INPUT_COLUMNS)
    for name, n_test, base_auc, auc_drop in rows:
        permuted_dfs = (
            held_out.assign(**{name: rng.permutation(held_out[name])})
            for _ in range(30)
        )
        expected_drop = baseline_auc - np.mean(
            [auc(held_out.def_pay, baseline.probability(df)) for df in permuted_dfs]
        )
        assert (n_test, base_auc) == pytest.approx(
            (len(held_out), baseline_auc), abs=0.002
        )
        assert auc_drop == pytest.approx(
            expected_drop, abs=0.003 + 0.2 * abs(expected_drop)
        )


def test_batched_fit_weights_match_mllib(spark, small_dir):
    labeled_df = read_model_accounts(spark, small_dir).withColumns(
        {"fold": F.col("id") % 3, "constant": F.lit(0.1)}
    )
    columns = [*INPUT_COLUMNS[:13], "constant"]
    trials = [
        Trial(columns),
        Trial(columns, 1, 0.01, 0.5),
        Trial(columns[4:], 2, 0.1, 0.0),
    ]
    with cached_design(labeled_df, columns) as design:
        fits = design.fit(trials)
    for trial, weights, _ in fits:
        train_df = labeled_df.where(~F.col("fold").eqNullSafe(trial.held_out))
        estimator = logistic_regression(trial.penalty, trial.l1_share).setTol(1e-10)
        model = fit_classifier(estimator, train_df, trial.columns)
        assert weights == pytest.approx(
            [model.intercept, *model.coefficients.toArray()], rel=0.01
        )


def test_batched_fit_handles_perfect_separation_and_collinear_features(spark):
    labeled_df = spark.range(200).selectExpr(
        "id AS x", "id * 2 AS twice", "int(id >= 150) AS label"
    )
    with cached_design(labeled_df, ["x", "twice"]) as design:
        (fit,) = design.fit([Trial(["x", "twice"])])
    assert fit.loss < 1e-6


def load_standardized_features(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    df = brute_force.accounts(data_dir, "clean")
    df["late_months"] = (df[list(STATUS_COLUMNS)] > 0).sum(axis=1)
    features = df[list(segments.TRAITS)]
    return df, ((features - features.mean()) / features.std()).to_numpy()


def converged_k_means_cost(points: np.ndarray, k: int, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, k, replace=False)
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances.argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances.min(axis=1).sum()


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_segment_quality_is_comparable_to_reference_k_means(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    df, points = load_standardized_features(data_dir)
    result = (
        segments.account_segments(spark, data_dir, str(tmp_path))
        .orderBy("id")
        .toPandas()
    )
    assert result.id.tolist() == df.id.tolist()
    assert set(result.segment) == set(range(5))
    centroids = pd.DataFrame(points).groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(result.distance, distances[np.arange(len(df)), result.segment])
    assert (distances.argmin(axis=1) == result.segment).mean() > 0.97
    assert (result.distance**2).sum() < 1.25 * min(
        converged_k_means_cost(points, 5, seed) for seed in range(5)
    )
    expected_profiles = [
        (
            segment,
            len(group),
            *group[list(segments.TRAITS)].mean(),
            (group.def_pay == 1).mean(),
        )
        for segment, group in df.groupby(result.segment)
    ]
    assert_rows_equal(
        OutputFolder(spark, str(tmp_path))["profiles"].read(), expected_profiles
    )


def test_choose_segment_count_detects_three_well_separated_clusters(spark, tmp_path):
    points = np.random.default_rng(8).normal(
        [(1e5, 1e5), (2e5, 1e5), (1e5, 2e5)] * 30, 1e3
    )
    rows = [
        {"id": key, **made_up.make_account_fields(limit_bal=limit, bill_amt_sep=bill)}
        for key, (limit, bill) in enumerate(points)
    ]
    data_dir = made_up.write_tables(tmp_path, {"card_accounts": [*rows, {"id": -1}]})
    candidates = segments.choose_segment_count(
        spark, data_dir, max_segments=5
    ).collect()
    assert [(row.n_segments, row.is_recommended) for row in candidates] == [
        (2, False),
        (3, True),
        (4, False),
        (5, False),
    ]
    assert (candidates[1].silhouette, candidates[1].smallest_segment) == pytest.approx(
        (1, 30), abs=0.01
    )


def test_accounts_with_identical_features_form_one_segment(spark, tmp_path):
    data_dir = write_labeled_accounts(tmp_path, [0, 1, 0])
    assert_rows_equal(
        segments.account_segments(spark, data_dir), [(key, 0, 0.0) for key in range(3)]
    )
    assert_rows_equal(
        segments.choose_segment_count(spark, data_dir, max_segments=2),
        [(2, None, 0.0, 3, True)],
    )


def test_principal_components_are_leading_eigenvectors(spark, tmp_path):
    rows = [
        row | {"sex": 2} for row in made_up.generate_edge_case_tables()["card_accounts"]
    ]
    data_dir = made_up.write_tables(tmp_path, {"card_accounts": rows})
    corr_matrix = (
        brute_force.accounts(data_dir, "clean")[list(INPUT_COLUMNS)]
        .corr()
        .fillna(0)
        .to_numpy()
    )
    result = segments.principal_components(spark, data_dir).toPandas()
    loadings = (
        result.pivot(index="input_name", columns="component", values="loading")
        .loc[list(INPUT_COLUMNS)]
        .to_numpy()
    )
    variances = np.linalg.svd(corr_matrix, compute_uv=False)[:5]
    assert np.allclose(
        result.groupby("component").explained_share.first(), variances / 22
    )
    assert np.allclose(corr_matrix @ loadings, loadings * variances)
    assert np.allclose(loadings.T @ loadings, np.eye(5))
    assert (loadings.max(axis=0) >= -loadings.min(axis=0)).all()
