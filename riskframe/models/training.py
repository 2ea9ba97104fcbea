"""Feature preparation, training and scoring for binary classifiers."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scores import class_probability, predicted_class
from riskframe.models.families import logistic_regression
from riskframe.runtime.execution import PARALLEL_JOBS, cache_capacity, cached

# Used if spark.sql.shuffle.partitions is unset. A fit makes dozens of passes, and these partitions are never coalesced.
_DEFAULT_PARTS = 16
# Approximate size of a row with a few dozen features. Every running MLlib fit caches its own copy of the data.
_FITTED_ROW_BYTES = 400
# Target maximum rows per partition, since each partition is cached, evicted and read as a whole.
_ROWS_PER_PART = 250_000
# Declares two classes to MLlib, which saves a pass and stays correct even if a fold is missing a class.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def build_assembler(
    columns: Sequence[str], handle_invalid: str = "error"
) -> VectorAssembler:
    """Build a stage that assembles numeric columns, in order, into the ``features`` vector."""
    return VectorAssembler(
        inputCols=list(columns), outputCol="features", handleInvalid=handle_invalid
    )


def one_hot_stages(
    columns: Sequence[str], cat_cols: Sequence[str]
) -> list[Estimator | Transformer]:
    """Build stages that assemble ``columns``, one-hot encoding ``cat_cols`` with the categories seen in training."""
    indexed = [f"{name}_index" for name in cat_cols]
    encoded = [f"{name}_indicators" for name in cat_cols]
    # Unseen categories get the last index, which the encoder drops.
    # Alphabetical ordering gives folds with the same categories the same encoding, so they can share encoded rows.
    return [
        StringIndexer(
            inputCols=list(cat_cols),
            outputCols=indexed,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=indexed, outputCols=encoded),
        build_assembler(
            [*(name for name in columns if name not in cat_cols), *encoded]
        ),
    ]


def with_label(df: DataFrame, source_col: str) -> DataFrame:
    """Add ``label`` by casting the 0/1 column ``source_col`` to double."""
    return df.select(
        "*", F.col(source_col).cast("double").alias("label", metadata=_BINARY_LABEL)
    )


def build_model_pipeline(
    numeric_cols: Sequence[str],
    cat_cols: Sequence[str] = (),
    estimator: Estimator | None = None,
) -> Pipeline:
    """Build a pipeline that indexes categorical columns by frequency, assembles features and fits a classifier.

    Categories unseen in training get the next available index. The classifier defaults to logistic regression.
    """
    indexed = [f"{name}_index" for name in cat_cols]
    stages = [
        build_assembler([*numeric_cols, *indexed]),
        estimator or logistic_regression(),
    ]
    if cat_cols:
        stages.insert(
            0,
            StringIndexer(
                inputCols=list(cat_cols), outputCols=indexed, handleInvalid="keep"
            ),
        )
    return Pipeline(stages=stages)


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition by ``key`` and sort within partitions. Triggers a job to count the rows.

    The partition count is the smallest multiple of ``spark.sql.shuffle.partitions`` that keeps partitions small.
    MLlib draws random numbers per partition, in row order. With this layout, a seeded fit depends only on the data
    and that setting, not on the input files, the available cores or recomputation.
    """
    min_partitions = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions", str(_DEFAULT_PARTS))
    )
    return df.repartition(
        _partition_count(df.count(), min_partitions), key
    ).sortWithinPartitions(key)


def limit_partition_size(df: DataFrame) -> DataFrame:
    """Repartition if any partition is too large to cache efficiently. Triggers a job to count the rows."""
    partition_sizes_df = df.groupBy(F.spark_partition_id()).count()
    max_partition_rows, n_rows = partition_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    if (max_partition_rows or 0) <= _ROWS_PER_PART:
        return df
    return df.repartition(
        _partition_count(n_rows, df.sparkSession.sparkContext.defaultParallelism)
    )


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits on ``n_rows`` rows can run concurrently; large fits run sequentially.

    Their cached copies get half of the executors' cache. The rest is reserved for the source data and running tasks.
    """
    max_copies = cache_capacity(spark) // (2 * _FITTED_ROW_BYTES * max(n_rows, 1))
    return max(1, min(PARALLEL_JOBS, max_copies))


@contextmanager
def cached_examples(labelled: DataFrame, columns: Sequence[str]) -> Iterator[DataFrame]:
    """Yield cached ``features``, ``label`` and, if present, ``fold``, assembled once for reuse across fits."""
    passthrough_cols = [name for name in ("label", "fold") if name in labelled.columns]
    with cached(
        build_assembler(columns)
        .transform(labelled)
        .select("features", *passthrough_cols)
    ) as train_df:
        require_both_classes(train_df)
        yield train_df


def fit_classifier(
    estimator: Estimator, labelled: DataFrame, columns: Sequence[str]
) -> Transformer:
    """Assemble ``columns`` into ``features`` and fit the estimator on all rows to predict ``label``."""
    with cached_examples(labelled.drop("fold"), columns) as train_df:
        return estimator.fit(train_df)


def require_both_classes(labelled: DataFrame) -> None:
    """Raise a ``ValueError`` unless ``label`` contains both 0 and 1."""
    check_class_counts(
        *labelled.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )


def check_class_counts(negatives: int, positives: int) -> None:
    """Raise a ``ValueError`` if either class has no rows, since training requires both."""
    if not (negatives and positives):
        raise ValueError(
            f"Training needs both classes, but has {negatives} rows of class 0 and {positives} of class 1"
        )


def score_rows(model: Transformer, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns with ``score`` (the positive-class probability) and ``prediction``.

    Also accepts a regressor fitted to 0/1 labels, whose prediction is used as the probability.
    """
    predictions_df = model.transform(df)
    has_probability = "probability" in predictions_df.columns
    score = (
        class_probability(vector_to_array("probability"))
        if has_probability
        else F.col("prediction")
    )
    return predictions_df.select(*keep, score.alias("score")).withColumn(
        "prediction", predicted_class("score")
    )


def _partition_count(n_rows: int, step: int) -> int:
    """Return the smallest multiple of ``step`` that keeps the average partition within ``_ROWS_PER_PART`` rows."""
    return step * max(1, math.ceil(n_rows / (step * _ROWS_PER_PART)))
