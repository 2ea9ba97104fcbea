"""Unsupervised portfolio analysis: clustering and PCA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.credit.accounts import has_defaulted, is_late
from riskframe.credit.schema import INPUT_COLUMNS, STATUS_COLUMNS, TOTAL_COLUMNS
from riskframe.credit.tables import read_clean_accounts
from riskframe.functions.numbers import row_sum
from riskframe.models.unsupervised import (
    Segmentation,
    compare_segment_counts,
    component_loadings,
)
from riskframe.sources.versions import job_outputs

TRAITS = ("limit_bal", "age", *TOTAL_COLUMNS, "late_months")


def account_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster accounts by limit, age, bills, payments and late months, returning each one's segment and centroid distance.

    Writes each segment's size, centroid (in original units) and default rate to the ``profiles`` output.
    """
    features_df = _load_segment_features(spark, data_dir)
    segmentation = Segmentation.fit(features_df, TRAITS, segments)
    assigned_df = segmentation.assign(features_df)
    profiles_df = assigned_df.groupBy("segment").agg(
        F.count("*").alias("n"),
        *(F.avg(feature).alias(feature) for feature in TRAITS),
        F.avg(has_defaulted().cast("double")).alias("default_rate"),
    )
    centroids_df = job_outputs(spark, output_dir, "account_segments")["profiles"].write(
        profiles_df
    )
    return segmentation.with_distance(assigned_df, centroids_df).select(
        "id", "segment", "distance"
    )


def choose_segment_count(
    spark: SparkSession, data_dir: str, max_segments: int = 8
) -> DataFrame:
    """Compare cluster counts from 2 to ``max_segments`` and recommend the one with the best silhouette score."""
    return compare_segment_counts(
        _load_segment_features(spark, data_dir), TRAITS, range(2, max_segments + 1)
    )


def principal_components(
    spark: SparkSession, data_dir: str, components: int = 5
) -> DataFrame:
    """Run PCA on the 23 strongly correlated input features and return the loadings and explained variance."""
    return component_loadings(
        read_clean_accounts(spark, data_dir), INPUT_COLUMNS, components
    )


def _load_segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    late_months = row_sum(is_late(status).cast("int") for status in STATUS_COLUMNS)
    return read_clean_accounts(spark, data_dir).withColumn("late_months", late_months)
