"""Tests for how fit concurrency and partitioning scale with training set size."""

import time

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models import training
from riskframe.runtime import execution


def create_categorical_df(spark: SparkSession, category_expr: str) -> DataFrame:
    df = spark.range(0, 600, 1, 1).selectExpr(
        "int(id % 3) AS fold", "sin(id) AS amount", f"{category_expr} AS code", "id"
    )
    return df.selectExpr("*", "double(amount + cos(7 * id) + code % 2 > 0.5) AS label")


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_max_concurrent_fits_decreases_as_row_count_grows(spark):
    capacity = execution.cache_capacity(spark)
    concurrency = [
        training.max_concurrent_fits(spark, n_rows)
        for n_rows in (0, 1_000, capacity // 2_000, capacity)
    ]
    assert concurrency == [8, 8, 2, 1]


def test_oversized_partition_triggers_repartition(spark, monkeypatch):
    monkeypatch.setattr(training, "_ROWS_PER_PART", 100)
    sizes = get_partition_sizes(
        training.limit_partition_size(spark.range(0, 3_000, 1, 1))
    )
    assert sum(sizes) == 3_000 and max(sizes) <= 100


@pytest.mark.parametrize(("n_rows", "n_parts"), [(3_000, 8), (20_000, 40)])
def test_deterministic_repartition_scales_partition_count_with_row_count(
    spark, monkeypatch, n_rows, n_parts
):
    monkeypatch.setattr(training, "_ROWS_PER_PART", 500, raising=False)
    sizes = get_partition_sizes(
        training.repartition_deterministically(spark.range(n_rows), "id")
    )
    assert (len(sizes), sum(sizes)) == (n_parts, n_rows)
    assert max(sizes) < 600
