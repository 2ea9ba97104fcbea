"""Tests for query plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql import functions as F

from riskframe.credit import deliveries, tables
from riskframe.credit.schema import DELIVERY_SCHEMA
from riskframe.metrics.curves import ThresholdSweep
from riskframe.operators.joins import bloom_semi_join
from riskframe.plans import amounts, ingest, preparation, risk_factors, scorers, shares
from riskframe.runtime.session import session_settings
from riskframe.sources.numeric_csv import parse_validated_lines
from tests.helpers import assert_rows_equal, count_plan_nodes, get_query_plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (ingest.csv_rejects, 0),
        (preparation.monthly_history, 0),
        (preparation.account_split, 0),
        (ingest.rebuild_monthly_history, 1),
        (amounts.bills_vs_payments_by_age, 1),
        (amounts.monthly_measure_series, 1),
        (scorers.confusion_matrix, 1),
        (scorers.scorer_swap_sets, 2),
        (shares.share_report, 2),
        (shares.category_share_by_branch, 2),
        (risk_factors.default_rate_cube, 2),
    ],
)
def test_reports_use_single_scan_without_python_udfs(spark, small_dir, job, shuffles):
    plan = get_query_plan(job(spark, small_dir))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, shuffles)
    assert not re.search("Python|Arrow|Join", plan)


@pytest.mark.parametrize(
    "job",
    [
        shares.default_share,
        amounts.credit_limit_by_age,
        scorers.roc_curve,
        scorers.plottable_curves,
    ],
)
def test_totals_avoid_cross_joins_and_global_windows(spark, small_dir, job):
    plan = get_query_plan(job(spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_query_plan(scorers.accuracy(spark, small_dir))
    assert "In(defaulted, [0,1])" in plan
    assert (
        "ReadSchema: struct<model_name:string,probability:array<double>,defaulted:bigint>"
        in plan
    )
    assert "Not(EqualTo(education,0))" in get_query_plan(
        amounts.totals_by_age(spark, small_dir)
    )


def test_lines_are_parsed_once_within_jit_method_size_limit(spark, small_dir):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        prepared_df = deliveries.prepare_delivered_accounts(
            tables.read_validated_lines(spark, small_dir)
        )
        assert get_query_plan(prepared_df).count("decimal(19,0)") <= 12
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)",
                        get_query_plan(prepared_df, "codegen"),
                    ),
                )
            )
            < 8000
        )


def test_parsing_valid_and_invalid_lines_stays_within_jit_method_size_limit(
    spark, small_dir
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        parsed_df = parse_validated_lines(
            tables.read_validated_lines(spark, small_dir),
            DELIVERY_SCHEMA,
            deliveries.LINEAGE_COLUMNS,
        )
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", get_query_plan(parsed_df, "codegen")
                    ),
                )
            )
            < 8000
        )


def test_top_accounts_are_limited_before_the_shuffle(spark, small_dir):
    assert re.search(
        r"row_number\(\), 20, Partial",
        get_query_plan(scorers.riskiest_accounts_by_branch(spark, small_dir)),
    )


@pytest.mark.usefixtures("many_slices")
def test_single_scorer_curve_is_balanced_across_partitions(spark):
    scores_df = spark.range(80_000).selectExpr(
        "'only' AS scorer", "pow(id / 8e4, 30) AS score", "id % 2 AS label"
    )
    curve_df = ThresholdSweep(scores_df, ["scorer"]).pr_curve()
    partition_sizes = [
        n for _, n in curve_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 16_000


@pytest.mark.parametrize(
    "job", [amounts.credit_limit_by_age, preparation.indexed_bands_and_regions]
)
def test_band_and_branch_lookups_use_broadcast_joins(spark, small_dir, job):
    join_strategies = set(
        re.findall(
            r"^\(\d+\) (\w+Join)", get_query_plan(job(spark, small_dir)), re.MULTILINE
        )
    )
    assert join_strategies == {"BroadcastHashJoin"}


def test_bloom_semi_join_filters_before_the_shuffle(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = bloom_semi_join(
            spark.range(200_000), spark.range(-7000, 70_000, 7)
        )
        assert re.search(
            r"SortMergeJoin.*\n.*Sort.*\n.*Exchange.*\n.*BroadcastHashJoin",
            get_query_plan(matched_df, "simple"),
        )
        assert_rows_equal(matched_df, spark.range(0, 70_000, 7))
