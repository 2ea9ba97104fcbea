"""Tests for the cleaning, aggregation, reshaping and row selection operators."""

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from riskframe.operators import cleaning, inspection, reshape, summaries
from riskframe.operators.encoding import index_categories
from riskframe.operators.joins import salted_left_join
from riskframe.operators.latest import latest_per_key, top_per_group
from riskframe.operators.splits import train_test_split, with_split
from riskframe.runtime.session import session_settings
from riskframe.runtime.workspace import create_local_df
from tests.helpers import assert_rows_equal, to_sorted_rows
from tests.made_up import INF, NAN


def test_cleaning_removes_unknown_codes_and_missing_values(spark):
    rows = [
        (1, 1, 10.0),
        (2, 0, 10.0),
        (3, None, 10.0),
        (4, 6, -5.0),
        (5, 1, None),
        (6, 1, NAN),
        (7, 1, -INF),
    ]
    df = create_local_df(spark, rows, "id bigint, `code.1` bigint, `the amount` double")
    assert_rows_equal(
        cleaning.drop_unknown_codes(df, {"code.1": [0]}).select("id"),
        [(1,), (4,), (5,), (6,), (7,)],
    )
    assert_rows_equal(cleaning.drop_missing(df).select("id"), [(1,), (2,), (4,), (7,)])
    assert_rows_equal(
        cleaning.drop_missing(df, ["the amount"], finite=True).select("id"),
        [(1,), (2,), (3,), (4,)],
    )


def test_rename_by_position_renames_columns_simultaneously(spark):
    df = create_local_df(spark, [(0, 1, 2)], "key int, a int, b int")
    assert cleaning.rename_by_position(
        df, ["b", "c"], keep=["key"]
    ).first().asDict() == {"key": 0, "b": 1, "c": 2}


@pytest.mark.parametrize("names", [["x"], ["x", "y", "z"], ["x", "x"]])
def test_rename_by_position_rejects_wrong_count_or_duplicate_names(spark, names):
    with pytest.raises(ValueError, match="names"):
        cleaning.rename_by_position(create_local_df(spark, [], "a int, b int"), names)


def test_drop_by_position_keeps_other_column_with_same_name(spark):
    df = spark.range(1).selectExpr("1 AS a", "2 AS a", "3 AS b")
    assert cleaning.drop_by_position(df, 0).first().asDict() == {"a": 2, "b": 3}
    with pytest.raises(ValueError, match="3 columns"):
        cleaning.drop_by_position(df, 3)


def test_unknown_columns_are_rejected(spark):
    df = create_local_df(spark, [], "x int, label int")
    assert cleaning.select_features(df, ["label"]).columns == ["x"]
    assert cleaning.cast_columns(df, {"x": "double"}).dtypes == [
        ("x", "double"),
        ("label", "int"),
    ]
    with pytest.raises(ValueError, match="lable"):
        cleaning.select_features(df, ["lable"])
    with pytest.raises(ValueError, match="lable"):
        cleaning.cast_columns(df, {"lable": "double"})


def test_profile_distinguishes_large_integers_but_not_signed_zeros(spark):
    rows = [(2**62, 0.0, None), (2**62 + 1, -0.0, 3.0), (None, NAN, INF)]
    df = create_local_df(spark, rows, "a bigint, b double, c double")
    profile_df = inspection.column_profile(df, df.columns)
    assert_rows_equal(
        profile_df.select(
            "field_name",
            "n_null",
            "n_not_finite",
            "n_finite",
            "n_distinct",
            F.isnull("stddev"),
        ),
        [("a", 1, 0, 2, 2, False), ("b", 0, 1, 2, 1, False), ("c", 1, 1, 1, 1, True)],
    )


def test_rounded_shares_are_normalized_to_sum_to_one(spark):
    df = create_local_df(spark, [(1,), (2,), (None,)], "c int")
    shares_df = summaries.normalized_share(summaries.category_share(df, "c"))
    assert_rows_equal(
        shares_df, [(code, 1, 3, 33.33, 1 / 3, 33.3) for code in (1, 2, None)]
    )


def test_summaries_join_on_shared_non_null_keys(spark):
    left_df = create_local_df(
        spark, [("a", 1), ("b", 2), (None, 3)], "key string, x int"
    )
    right_df = create_local_df(
        spark, [("a", 4), ("c", 5), (None, 6)], "key string, y int"
    )
    assert_rows_equal(
        summaries.join_summaries(left_df, right_df, ["key"]), [("a", 1, 4)]
    )
    with pytest.raises(ValueError, match="named: x"):
        summaries.join_summaries(left_df, left_df, ["key"])


def test_measure_series_follows_specified_order(spark):
    wide_df = create_local_df(
        spark,
        [("z", 9.0), ("low", 1.0), ("high", 5.0), ("low", 3.0)],
        "band string, bill double",
    )
    long_df = reshape.unpivot_measures(wide_df, ["band"], ["bill"])
    series_df = reshape.measure_series(
        long_df, "band", "amount", "type", ["low", "high"]
    )
    assert series_df.collect() == [
        ("bill", "low", 2.0, 1),
        ("bill", "high", 5.0, 2),
        ("bill", "z", 9.0, None),
    ]


def test_latest_per_key_keeps_entire_latest_row(spark):
    rows = [
        (1, 5, 1, "old"),
        (1, 6, 2, "tied"),
        (1, 6, 3, None),
        (1, 6, 3, None),
        (None, 1, 1, "no key"),
    ]
    df = create_local_df(spark, rows, "key int, time int, serial int, note string")
    assert_rows_equal(
        latest_per_key(df, ["key"], ["time", "serial"]),
        [(1, 6, 3, None), (None, 1, 1, "no key")],
    )


def test_top_per_group_rejects_limit_above_window_group_limit_threshold(spark):
    df = spark.range(10).withColumn("group", F.col("id") % 2)
    assert_rows_equal(
        top_per_group(df, ["group"], [F.desc("id")], 2),
        [(8, 0, 1), (6, 0, 2), (9, 1, 1), (7, 1, 2)],
    )
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_per_group(df, ["group"], [F.desc("id")], 10**6)


def test_split_covers_all_rows_and_is_independent_of_partitioning(spark):
    df = spark.range(5000)
    train_df, test_df = train_test_split(df, "id")
    assert sorted(
        to_sorted_rows(train_df.select("id")) + to_sorted_rows(test_df)
    ) == to_sorted_rows(df)
    assert train_df.count() == pytest.approx(4000, abs=100)
    assert_rows_equal(with_split(df.repartition(7), "id"), with_split(df, "id"))
    assert to_sorted_rows(with_split(df, "id", seed=1)) != to_sorted_rows(
        with_split(df, "id")
    )


@pytest.mark.usefixtures("many_slices")
def test_category_indexes_match_mllib_with_auto_broadcast_disabled(spark):
    category_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 400) END AS c"
    )
    df = spark.range(3000).selectExpr("id", category_expr)
    expected_df = (
        StringIndexer(inputCol="c", outputCol="c_index", handleInvalid="keep")
        .fit(df)
        .transform(df)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(index_categories(df, ["c"]), expected_df)


@pytest.mark.usefixtures("many_slices")
def test_salted_join_matches_left_join_and_distributes_hot_key(spark):
    fact_df = spark.range(40_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 99 > 0 THEN id END AS key", "id"
    )
    dimension_df = spark.range(30_000).selectExpr("id AS key", "id * 2 AS value")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_left_join(fact_df, dimension_df, "key", "id")
        assert_rows_equal(joined_df, fact_df.join(dimension_df, "key", "left"))
        assert (
            max(
                n
                for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 16_000
        )
