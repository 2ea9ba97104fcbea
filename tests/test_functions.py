"""Unit tests for column expressions."""

import math
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from riskframe.credit.accounts import age_group, sex_label
from riskframe.functions.categories import (
    bin_values,
    category_position,
    decode_labels,
    share_caption,
)
from riskframe.functions.dates import month_start, utc_date, within_hours
from riskframe.functions.numbers import (
    chi_square_p_value,
    is_finite,
    percent_of,
    row_sum,
    stable_hash,
)
from riskframe.functions.scores import class_probability, predicted_class, score_bin
from riskframe.functions.streaks import trailing_streak_length, longest_streak
from riskframe.runtime.workspace import create_local_df
from tests import brute_force
from tests.made_up import INF, NAN


@pytest.fixture
def apply(spark):
    def evaluate(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            value
            for (value,) in create_local_df(spark, rows, schema)
            .select(expression)
            .collect()
        ]

    return evaluate


def test_age_group_upper_bound_is_inclusive(apply):
    ages = [-1.0, 0.0, None, NAN, 1.0, 20.0, 21.0, 30.0, 70.0, 71.0, INF]
    expected = [None] * 4 + ["0-20", "0-20", "21-30", "21-30", "61-70", "71+", "71+"]
    assert apply(age_group(), "age double", ages) == expected


@pytest.mark.parametrize("edges", [[0, 1], [0, 1, 1], [2, 1, 0]])
def test_bin_values_raises_on_invalid_edges(edges):
    with pytest.raises(ValueError, match="(?i)edges"):
        bin_values("x", edges, ["a", "b"])


def test_unknown_codes_map_to_default_label(apply):
    assert apply(sex_label("sex"), "sex bigint", [1, 2, 9, None]) == [
        "male",
        "female",
        "female",
        "female",
    ]
    assert apply(decode_labels("a.b", {1: "one"}), "`a.b` bigint", [1, 2]) == [
        "one",
        None,
    ]


def test_category_position_is_null_for_unknown_categories(apply):
    assert apply(
        category_position("c", ["a", "b"]), "c string", ["b", "a", "z", None]
    ) == [2, 1, None, None]


def test_row_sum_propagates_nulls(apply):
    assert apply(
        row_sum(["a", "b"]), "a double, b double", [(5.0, -2.0), (5.0, None)]
    ) == [3.0, None]


def test_is_finite_excludes_nan_and_infinity(apply):
    assert apply(is_finite("x"), "x double", [0.0, -1e308, NAN, INF, -INF, None]) == [
        True
    ] * 2 + [False] * 3 + [None]
    assert apply(is_finite("x"), "x bigint", [-(2**63)]) == [True]


@pytest.mark.parametrize("decimals", [1, 2])
def test_percent_of_rounds_half_up(apply, decimals):
    pairs = [(part, 4000) for part in range(4001)] + [(37 * 10**14, 4000 * 10**14)]
    scale = 10**decimals
    expected = [
        math.floor(Fraction(100 * scale * part, total) + Fraction(1, 2)) / scale
        for part, total in pairs
    ]
    assert apply(
        percent_of("p", "w", decimals), "p bigint, w bigint", [*pairs, (0, 0)]
    ) == [*expected, None]


def test_share_caption_uses_shortest_float_representation(apply):
    percentages = [hundredths / 100 for hundredths in range(10_001)]
    assert apply(share_caption(F.lit("x"), "r"), "r double", percentages) == [
        f"x\n{pct}%" for pct in percentages
    ]


def test_stable_hash_matches_md5_prefix(apply):
    keys = [0, 1, -5, 2**63 - 1]
    assert apply(stable_hash("id", "123"), "id bigint", keys) == [
        brute_force.md5_to_int(f"123:{key}") for key in keys
    ]


def test_chi_square_p_value_matches_brute_force(apply):
    cases = list(product([0.0, 0.01, 3.84, 25.0, 400.0, 1e6], [1, 2, 3, 10, 41]))
    p_values = apply(
        chi_square_p_value("x", "dof"), "x double, dof int", [*cases, (0.0, 0)]
    )
    assert p_values == pytest.approx(
        [*(brute_force.chi_square_survival(*case) for case in cases), 1.0], abs=1e-12
    )


def test_class_probability_is_null_for_invalid_input(apply):
    valid = [[0.3, 0.7], [None, 0.0], [9.0, 1.0, 9.0]]
    invalid = [None, [], [0.5], [0.5, None], [0.5, NAN], [0.0, 1.1], [0.0, -1.0]]
    assert (
        apply(class_probability("p"), "p array<double>", valid + invalid)
        == [0.7, 0.0, 1.0] + [None] * 7
    )


def test_predicted_class_and_score_bin_at_boundaries(apply):
    scores = [0.0, 0.1, 0.5, math.nextafter(0.5, 1), 1.0, None]
    assert apply(predicted_class("s"), "s double", scores) == [
        0.0,
        0.0,
        0.0,
        1.0,
        1.0,
        None,
    ]
    assert apply(score_bin("s", 10), "s double", scores) == [0, 1, 5, 5, 9, None]


def test_streak_lengths_for_all_flag_combinations(apply):
    patterns = list(product([True, False, None], repeat=4))
    flags = [F.col(name) for name in "abcd"]
    streaks = F.array(longest_streak(flags), trailing_streak_length(flags))
    runs = [
        "".join("x" if flag else " " for flag in pattern).split(" ")
        for pattern in patterns
    ]
    expected = [[max(map(len, run)), len(run[-1])] for run in runs]
    assert (
        apply(streaks, "a boolean, b boolean, c boolean, d boolean", patterns)
        == expected
    )


def test_utc_date_ignores_session_time_zone(apply):
    timestamps = [
        datetime(2024, 4, 30, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    assert apply(utc_date("t"), "t timestamp", timestamps) == [
        date(2024, 4, 30),
        date(1969, 12, 31),
    ]
    assert apply(month_start(utc_date("t")), "t timestamp", timestamps) == [
        date(2024, 4, 1),
        date(1969, 12, 1),
    ]


def test_within_hours_ignores_dst_transitions(apply):
    start = datetime(2024, 4, 3, tzinfo=UTC)
    intervals = [
        (start, start + timedelta(hours=168, microseconds=offset)) for offset in (0, 1)
    ]
    assert apply(
        within_hours("a", "b", 168), "a timestamp, b timestamp", intervals
    ) == [True, False]
