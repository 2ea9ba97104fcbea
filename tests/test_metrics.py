"""Test classifier metrics against worked examples, brute-force implementations and MLlib."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from riskframe.metrics import calibration
from riskframe.metrics.curves import ThresholdSweep
from riskframe.metrics.ranking import approx_auc, gains_table
from riskframe.plans import scorers, scorers_sql
from riskframe.plans.shared_sql import SCORES
from riskframe.runtime.workspace import create_local_df
from tests import brute_force
from tests.helpers import assert_rows_equal, run_duckdb_query

pytestmark = pytest.mark.usefixtures("many_slices")

SCORED_SCHEMA = "score double, label double"


@pytest.fixture
def example(spark):
    return create_local_df(
        spark,
        zip([0.9, 0.8, 0.7, 0.6, 0.6, 0.5, 0.3, 0.1], [1, 1, 1, 1, 0, 0, 1, 0]),
        SCORED_SCHEMA,
    )


def load_valid_scores(data_dir: str) -> pd.DataFrame:
    return run_duckdb_query(
        data_dir, f"WITH {SCORES} SELECT * FROM usable ORDER BY scored_at, score_id"
    ).to_pandas()


def test_threshold_sweep_matches_worked_example(example):
    sweep = ThresholdSweep(example)
    counts = [
        (None, 0, 0),
        (0.9, 1, 0),
        (0.8, 2, 0),
        (0.7, 3, 0),
        (0.6, 4, 1),
        (0.5, 4, 2),
        (0.3, 5, 2),
        (0.1, 5, 3),
    ]
    roc = [(threshold, fp / 3, tp / 5) for threshold, tp, fp in counts]
    assert_rows_equal(
        sweep.pr_curve(),
        [(t, tp, fp, tp / (tp + fp) if tp else 1, tp / 5) for t, tp, fp in counts],
    )
    assert_rows_equal(sweep.roc_curve(drop_intermediate=False), roc)
    assert_rows_equal(sweep.roc_curve(), [point for point in roc if point[0] != 0.8])
    assert_rows_equal(sweep.separation(), [(8, 5, 5 / 6, 0.6)])
    assert_rows_equal(
        sweep.cheapest_cutoffs([0, 1, 5]),
        [(0, None, 0, 5, 0), (1, 0.7, 0, 2, 2), (5, 0.3, 2, 0, 2)],
    )


def test_roc_curve_drops_collinear_points_across_partitions(spark):
    scored_df = spark.range(400).selectExpr(
        "double(id div 2) AS score", "id % 2 AS label"
    )
    assert_rows_equal(
        ThresholdSweep(scored_df).roc_curve(),
        [(None, 0, 0), (199, 0.005, 0.005), (0, 1, 1)],
    )


def test_auc_is_null_for_empty_or_single_class_input(spark):
    assert_rows_equal(
        ThresholdSweep(create_local_df(spark, [], SCORED_SCHEMA)).separation(),
        [(0, 0, None, None)],
    )
    assert_rows_equal(
        ThresholdSweep(create_local_df(spark, [(0.3, 1)], SCORED_SCHEMA)).separation(),
        [(1, 1, None, None)],
    )
    assert_rows_equal(
        approx_auc(create_local_df(spark, [], SCORED_SCHEMA)), [(0, 0, None)]
    )


def test_auc_matches_mllib_and_negated_scores_give_complement(spark):
    scored_df = spark.range(5000).selectExpr(
        "round(sin(id) + id % 2 / 2, 2) AS score", "double(id % 2) AS label"
    )
    mllib_auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scored_df)
    assert ThresholdSweep(scored_df).separation().first().auc == pytest.approx(
        mllib_auc
    )
    negated_df = scored_df.withColumn("score", -F.col("score"))
    assert ThresholdSweep(negated_df).separation().first().auc == pytest.approx(
        1 - mllib_auc
    )


def test_gains_table_splits_tied_scores_by_tiebreaker(spark):
    scored_df = spark.range(1000).selectExpr(
        "id", "0.5D AS score", "int(id < 150) AS label"
    )
    tiers = gains_table(scored_df, [], "id").select("tier", "n", "n_positive")
    assert_rows_equal(
        tiers, [(tier, 100, {1: 100, 2: 50}.get(tier, 0)) for tier in range(1, 11)]
    )


def test_approx_auc_is_accurate_for_clustered_and_tied_scores(spark):
    risk_expr = "(sin(id) + 1 + int(id % 5 = 0)) / 3"
    stack_expr = f"stack(3, 'crowded', 0.5 + {risk_expr} * 1e-12, 'tied', round({risk_expr} * 3) / 3, 'near 0', pow({risk_expr}, 40))"
    scored_df = spark.range(0, 120_000, 1, 6).selectExpr(
        "int(id % 5 = 0) AS label", f"{stack_expr} AS (shape, score)"
    )
    expected = [
        (
            shape,
            len(group),
            group.label.sum(),
            brute_force.auc(group.label, group.score),
        )
        for shape, group in scored_df.toArrow().to_pandas().groupby("shape")
    ]
    assert_rows_equal(approx_auc(scored_df, ["shape"]), expected, tolerance=0.002)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_approx_roc_auc_matches_sql_for_each_model(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows_equal(
        scorers.approx_roc_auc(spark, data_dir),
        run_duckdb_query(data_dir, scorers_sql.ROC_AUC),
        tolerance=0.002,
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_auc_standard_error_matches_bootstrap_estimate(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    latest_scores = (
        load_valid_scores(data_dir)
        .drop_duplicates(["model_name", "id"], keep="last")
        .groupby("model_name")
    )
    rows = scorers.auc_confidence_interval(spark, data_dir).collect()
    assert len(rows) == latest_scores.ngroups
    rng = np.random.default_rng(2)
    for row in rows:
        group = latest_scores.get_group(row.model_name).sort_values("defaulted")
        scores_by_class = [
            group.score[group.defaulted == label].to_numpy() for label in (0, 1)
        ]
        n_minority = min(map(len, scores_by_class))
        assert row.n == len(group)
        assert row.auc == (
            pytest.approx(brute_force.auc(group.defaulted, group.score))
            if n_minority
            else None
        )
        if n_minority < 30:
            assert (row.std_error, row.ci_low, row.ci_high) == (None, None, None)
            continue
        resamples = (
            np.concatenate(
                [rng.choice(scores, len(scores)) for scores in scores_by_class]
            )
            for _ in range(2000)
        )
        assert row.std_error == pytest.approx(
            np.std([brute_force.auc(group.defaulted, s) for s in resamples]), rel=0.06
        )
        margin = 1.96 * row.std_error
        assert (row.ci_low, row.ci_high) == pytest.approx(
            (max(row.auc - margin, 0), min(row.auc + margin, 1))
        )


@pytest.mark.parametrize(
    ("folder", "slices_per_merge"), [("medium_dir", 32), ("odd_dir", 2)]
)
def test_recalibration_matches_exact_isotonic_regression(
    spark, request, monkeypatch, folder, slices_per_merge
):
    monkeypatch.setattr(calibration, "_SLICES_PER_MERGE", slices_per_merge)
    data_dir = request.getfixturevalue(folder)
    expected = []
    for model_name, group in load_valid_scores(data_dir).groupby("model_name"):
        points = group.groupby("score").defaulted.agg(["size", "sum"])
        fitted_rates = brute_force.isotonic(
            points["size"].to_numpy(), points["sum"].to_numpy()
        )
        expected += [
            (model_name, *point)
            for point in zip(points.index, points["size"], fitted_rates)
        ]
    assert_rows_equal(scorers.recalibrate_scores(spark, data_dir), expected)


def test_isotonic_calibration_pools_inverted_scores_into_one_rate(spark, empty_dir):
    scored_df = spark.range(1000).selectExpr(
        "id / 1000 AS score", "int(id < 250) AS label"
    )
    assert_rows_equal(
        calibration.isotonic_calibration(scored_df),
        [(i / 1000, 1, 0.25) for i in range(1000)],
    )
    assert scorers.recalibrate_scores(spark, empty_dir).isEmpty()
