"""Tests for multiclass metrics and for keyed and keyless train/test splits."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from riskframe.metrics.classification import (
    accuracy,
    classification_report,
    confusion_matrix,
)
from riskframe.operators import splits
from riskframe.plans import preparation
from riskframe.plans.shared_sql import ACCOUNTS
from riskframe.runtime.workspace import create_local_df
from tests.helpers import assert_matches_sql, assert_rows_equal


def test_multiclass_metrics_count_all_non_null_rows(spark):
    rows = [
        ("a", "a"),
        ("b", "b"),
        ("b", "a"),
        ("b", "c"),
        ("a", "c"),
        (None, "d"),
        ("e", None),
    ]
    df = create_local_df(spark, rows, "label string, prediction string")
    report = [
        ("a", [1, 0, 1], 2, 2, 1, 0.5, 0.5, 0.4),
        ("b", [1, 1, 1], 3, 1, 1, 1.0, 1 / 3, 0.4),
        ("c", [0, 0, 0], 0, 2, 0, 0.0, None, 0.4),
    ]
    assert_rows_equal(classification_report(df), report)
    assert_rows_equal(
        confusion_matrix(df),
        [
            (label, pred, n)
            for label, counts, *_ in report
            for pred, n in zip("abc", counts)
        ],
    )
    assert_rows_equal(accuracy(df), [(5, 0.4, 0.6)])
    assert_rows_equal(accuracy(df.limit(0)), [(0, None, None)])


def test_split_raises_on_null_key(spark):
    with pytest.raises(SparkRuntimeException, match="null in some row"):
        splits.with_split(
            spark.range(3).selectExpr("nullif(id, 1) AS id"), "id"
        ).collect()


def test_keyless_split_samples_duplicates_independently_and_ignores_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(splits, "_COPIES_PER_BLOCK", 300)
    df = create_local_df(
        spark,
        [(None, "x"), (-0.0, "x")] * 900 + [(0.0, "x")] * 1200,
        "`a.b` double, copies string",
    )
    baseline, repartitioned, reseeded = (
        Counter(
            map(
                repr,
                splits.with_keyless_split(
                    df.repartition(n_partitions), seed=seed
                ).collect(),
            )
        )
        for n_partitions, seed in [(1, 123), (7, 123), (1, 4)]
    )
    assert baseline == repartitioned != reseeded
    for value, n in [("None", 900), ("-0.0", 900), ("0.0", 1200)]:
        n_train, n_test = (
            baseline[f"Row(a.b={value}, copies='x', side='{side}')"]
            for side in ("train", "test")
        )
        assert n_train + n_test == n and n_train == pytest.approx(
            0.8 * n, abs=1.5 * n**0.5
        )


def test_keyless_split_preserves_all_clean_rows(spark, medium_dir):
    split_df = preparation.split_without_key(spark, medium_dir)
    select_list = ", ".join(split_df.columns[:-1])
    assert_matches_sql(
        split_df.drop("side"),
        medium_dir,
        f"WITH {ACCOUNTS} SELECT {select_list} FROM clean",
    )
    assert split_df.selectExpr("avg(int(side = 'train'))").first()[0] == pytest.approx(
        0.8, abs=0.015
    )
