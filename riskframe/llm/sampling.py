"""Bounded, deterministic text sampling for fitting models and estimating costs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.columns import unique_column_name

SAMPLE_BYTES = 64 << 20

_HASH_RANGE = 1 << 52
# The pre-filter oversamples by this factor so that sampling variance rarely leaves too few rows.
_OVERSAMPLING_FACTOR = 1.5


def sample_texts(
    df: DataFrame, max_rows: int, max_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Sample rows with distinct ``text`` values, taking the lowest hashes up to ``max_rows`` and ``max_bytes``.

    Texts are never truncated, so any text larger than ``max_bytes`` is excluded. The sampled texts don't depend
    on partitioning or row order, and duplicates count once. A pre-filter limits the shuffle to little more than
    ``max_rows`` distinct texts, regardless of input size.
    """
    n_texts = df.agg(_approx_distinct_texts()).first()[0]
    candidates = df.filter(
        _is_sample_candidate(max_rows, F.lit(n_texts))
    ).dropDuplicates(["text"])
    # Use a constant partition key: Spark warns about any unpartitioned window, even though this one only sees the sample.
    return _take_lowest_hashes(candidates, _sample_hash() >= 0, max_rows, max_bytes)


def sample_texts_per_label(
    df: DataFrame, max_rows: int, max_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Sample ``text`` and ``label`` like ``sample_texts``, stratified so that both limits are split evenly across labels.

    Rows with a null label are dropped. Raises ``ValueError`` if there are more labels than ``max_rows``.
    """
    labelled = df.filter(F.col("label").isNotNull()).select("label", "text")
    label_counts = (
        labelled.groupBy("label").agg(_approx_distinct_texts()).take(max_rows + 1)
    )
    if len(label_counts) > max_rows:
        raise ValueError(f"A sample of {max_rows} rows can't hold every label")
    if not label_counts:
        return labelled.limit(0)
    rows_per_label = max_rows // len(label_counts)
    n_texts = F.create_map(*(F.lit(value) for row in label_counts for value in row))[
        F.col("label")
    ]
    candidates = labelled.filter(
        _is_sample_candidate(rows_per_label, n_texts)
    ).distinct()
    return _take_lowest_hashes(
        candidates, F.col("label"), rows_per_label, max_bytes // len(label_counts)
    )


def _take_lowest_hashes(
    candidates: DataFrame, partition_key: Column, max_rows: int, max_bytes: int
) -> DataFrame:
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    flag_column = unique_column_name(candidates, "fits")
    running_window = (
        Window.partitionBy(partition_key)
        .orderBy(_sample_hash(), "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_within_bounds = (F.row_number().over(running_window) <= max_rows) & (
        F.sum(n_bytes).over(running_window) <= max_bytes
    )
    return (
        candidates.filter(n_bytes <= max_bytes)
        .withColumn(flag_column, is_within_bounds)
        .filter(F.col(flag_column))
        .drop(flag_column)
    )


def _approx_distinct_texts() -> Column:
    return F.approx_count_distinct("text")


def _sample_hash() -> Column:
    return F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(_HASH_RANGE))


def _is_sample_candidate(sample_size: int, n_texts: Column) -> Column:
    return (
        _sample_hash() / _HASH_RANGE * n_texts < _OVERSAMPLING_FACTOR * sample_size + 20
    )
