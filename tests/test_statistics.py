"""Tests for running totals and derived statistics on groups that span many partitions."""

from datetime import date
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.operators import sketches
from riskframe.operators.association import independence_tests
from riskframe.operators.correlation import pairwise_correlations
from riskframe.operators.quantiles import box_outliers, box_summary, exact_quantiles
from riskframe.operators.running import SLICE_COLUMN, RangeSlices, running_totals
from riskframe.operators.transitions import current_streaks, project_share
from riskframe.plans import amounts, monitoring, risk_factors
from riskframe.plans.shared_sql import SCORES
from riskframe.runtime.workspace import create_local_df
from tests import brute_force
from tests.helpers import assert_rows_equal, run_duckdb_query
from tests.made_up import INF, NAN

pytestmark = pytest.mark.usefixtures("many_slices")


@hypothesis_settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from(["hot", "hot", "a", None]), st.integers(-50, 50)),
        st.integers(0, 9),
    )
)
def test_running_totals_match_python_reference(spark, weights):
    rows = sorted(
        ((*key, weight) for key, weight in weights.items()),
        key=lambda row: (row[0] or "", row[1]),
    )
    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        group_weights = [row[2] for row in group_rows]
        for i, row in enumerate(group_rows):
            previous = group_weights[i - 1] if i else None
            expected.append(
                (*row, sum(group_weights[:i]), sum(group_weights), previous)
            )
    df = create_local_df(spark, rows[::-1], "g string, x bigint, w bigint")
    assert_rows_equal(
        running_totals(df, ["g"], ["x"], ["w"]).drop(SLICE_COLUMN), expected
    )


def test_range_slices_balance_skewed_group_with_narrow_value_range(spark):
    df = spark.range(80_000).selectExpr(
        "IF(id % 10 < 9, 0, id) AS g", "0.5D + id * 1e-15 AS x"
    )
    slice_sizes = [
        n
        for _, n in RangeSlices(df, ["g"], ["x"])
        .rows.groupBy(SLICE_COLUMN)
        .count()
        .collect()
    ]
    assert len(slice_sizes) == 8
    assert max(slice_sizes) < 16_000


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    zero_inflated = np.where(rng.random(4000) < 0.4, 0, rng.normal(size=4000))
    pdf = pd.DataFrame({"g": rng.zipf(1.8, 4000) % 40, "x": zero_inflated})
    quantiles = {"least": 0.0, "p07": 0.07, "median": 0.5, "p99": 0.99, "most": 1.0}
    expected = [
        (g, len(x), *np.quantile(x, list(quantiles.values())))
        for g, x in pdf.groupby("g")["x"]
    ]
    assert_rows_equal(
        exact_quantiles(spark.createDataFrame(pdf), ["g"], "x", quantiles), expected
    )


def test_box_plot_whiskers_are_bounded_by_fences_and_quartiles(spark):
    groups = {
        "plain": [1, 2, 3, 4, 5, 100, NAN, INF],
        "clamped": [1, 1, 1, 100],
        "on fence": [0, 2, 3, 4, 7],
        None: [1],
    }
    df = create_local_df(
        spark,
        [(g, float(x)) for g, values in groups.items() for x in values],
        "g string, x double",
    )
    assert_rows_equal(
        box_summary(df, ["g"], "x"),
        [
            ("plain", 6, 2.25, 3.5, 4.75, 1, 5, 1),
            ("clamped", 4, 1, 1, 25.75, 1, 25.75, 1),
            ("on fence", 5, 2, 3, 4, 0, 7, 0),
        ],
    )
    assert_rows_equal(
        box_outliers(df, ["g"], "x"),
        [("plain", 100, "high", 8.5), ("clamped", 100, "high", 62.875)],
    )
    assert_rows_equal(
        box_summary(df.where("g = 'plain'"), [], "x"), [(6, 2.25, 3.5, 4.75, 1, 5, 1)]
    )


def assert_rank_within_tolerance(values: np.ndarray, row) -> None:
    min_rank = (values < row.amount).sum() + 1
    max_rank = (values <= row.amount).sum()
    target_rank = len(values) * row.percent / 100
    tolerance = 0.001 * len(values) + 1
    assert row.n == len(values)
    assert min_rank <= max_rank, "the amount doesn't occur"
    assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_approximate_quantiles_stay_within_error_bound_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_TASKS_PER_SHARD", 3)
    measures = ["double(id) AS sorted", "IF(id % 3 = 0, 0D, exp(sin(id) * 9)) AS tied"]
    df = spark.range(0, 300_000, 1, 12).selectExpr(*measures)
    pdf = df.toPandas()
    for row in sketches.approx_quantiles(
        df, [], ["sorted", "tied"], [0, 1, 25, 33, 34, 50, 99, 100]
    ).collect():
        assert_rank_within_tolerance(pdf[row.measure].to_numpy(), row)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approximate_amount_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    accounts = brute_force.accounts(data_dir, "banded")
    rows = amounts.approx_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == accounts.age_group.nunique() * 13 * 5
    for row in rows:
        assert_rank_within_tolerance(
            accounts.loc[accounts.age_group == row.age_group, row.measure].to_numpy(),
            row,
        )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approximate_account_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores_sql = f"WITH {SCORES} SELECT *, date_trunc('month', scored_at)::DATE AS month FROM valid"
    scores = run_duckdb_query(data_dir, scores_sql).to_pandas()
    rows = monitoring.approx_scored_accounts(spark, data_dir).collect()
    assert len(rows) == scores.groupby(["model_name", "month"]).ngroups
    for row in rows:
        scores_to_date = scores[
            (scores.model_name == row.model_name) & (scores.month <= row.month_start)
        ]
        month_scores = scores_to_date[scores_to_date.month == row.month_start]
        assert row.n_scores == len(month_scores)
        assert row.n_accounts == pytest.approx(month_scores.id.nunique(), rel=0.04)
        assert row.n_accounts_to_date == pytest.approx(
            scores_to_date.id.nunique(), rel=0.04
        )


def test_correlations_match_pandas(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=6000)
    pdf = pd.DataFrame(
        {
            "plain": base,
            "far": 1e9 + np.round(64 * (base + rng.normal(size=6000))) / 64,
            "tied": np.where(base > 0.5, np.exp(base), rng.choice([0.0, -0.0], 6000)),
            "constant": 0.1,
        }
    )
    matrices = [
        (pdf - pdf.iloc[0]).corr(method).replace(np.nan, None)
        for method in ("pearson", "spearman")
    ]
    columns = list(pdf.columns)
    expected = [
        (a, b, *(m.loc[a, b] for m in matrices))
        for i, a in enumerate(columns)
        for b in columns[i + 1 :]
    ]
    df = spark.createDataFrame(pdf.reset_index())
    assert_rows_equal(
        pairwise_correlations(df, "index", columns), expected, tolerance=1e-7
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_association_tests_match_full_contingency_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    accounts = brute_force.accounts(data_dir)
    rows = risk_factors.default_association_tests(spark, data_dir).collect()
    assert len(rows) == 10
    for row in rows:
        observed = pd.crosstab(accounts[row.field_name], accounts.def_pay).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(accounts)
        statistic = ((observed - expected) ** 2 / expected).sum()
        dof = len(observed) - 1
        p_value = brute_force.chi_square_survival(statistic, dof)
        assert row[1:] == pytest.approx(
            (len(accounts), statistic, dof, (statistic / len(accounts)) ** 0.5, p_value)
        )


def test_constant_feature_or_label_has_no_association(spark):
    df = create_local_df(
        spark, [(1, 1, 0), (1, 2, 1), (1, 3, 1)], "same int, varied int, label int"
    )
    assert_rows_equal(
        independence_tests(df, ["same"], "label"), [("same", 3, 0, 0, 0, 1)]
    )
    assert_rows_equal(
        independence_tests(df.where("label = 1"), ["varied"], "label"),
        [("varied", 2, 0, 0, 0, 1)],
    )


def test_states_without_observed_transitions_are_absorbing(spark):
    transitions_df = create_local_df(
        spark,
        [("g", 0, 0, 1), ("g", 0, 1, 1)],
        "g string, from_state int, to_state int, n bigint",
    )
    initial_df = create_local_df(
        spark, [("g", 0, 3), ("g", -1, 1)], "g string, state int, n bigint"
    )
    projected_df = project_share(
        transitions_df, initial_df, ["g"], lambda state: state > 0, 3
    )
    assert_rows_equal(
        projected_df, [("g", step, 4, 0.75 * (1 - 0.5**step)) for step in range(4)]
    )


def test_streak_resets_on_gap_or_null_but_not_year_boundary(spark):
    months = [date(2023, 11, 1), date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1)]
    patterns = {"unbroken": "LLLL", "gap": "L-LL", "null": "LL?L", "paid": "LLLp"}
    flags = {"L": True, "p": False, "?": None}
    rows = [
        (key, month, flags[c])
        for key, pattern in patterns.items()
        for month, c in zip(months, pattern)
        if c != "-"
    ]
    df = create_local_df(spark, rows, "key string, month date, late boolean")
    streaks_df = current_streaks(df, ["key"], "month", "late")
    assert_rows_equal(
        streaks_df.select("key", "streak"),
        [("unbroken", 4), ("gap", 2), ("null", 1), ("paid", 0)],
    )
    assert streaks_df.where(F.col("last_month") != months[-1]).isEmpty()
