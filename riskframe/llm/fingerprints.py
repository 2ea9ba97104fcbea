"""Bottom-k sketches of documents: the k smallest hashes of their word shingles.

A sketch is a uniform sample of a document's distinct shingles, using the same hash for every document.
Two sketches therefore estimate the overlap between their documents, and can be merged into the sketch
of their union. Estimates are exact for fewer than k shingles; beyond that, the Jaccard similarity
estimate has a standard error of at most ``0.5 / sqrt(k)``. Everything here runs in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import ColumnOrName, as_column
from riskframe.llm.columns import (
    hex64,
    evaluate_once,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
    split_words,
)

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def fingerprint_documents(
    docs: DataFrame,
    text: str = "text",
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    into: str = "sketch",
) -> DataFrame:
    """Add the column ``into`` with the ``k`` smallest distinct shingle hashes of the lowercased text, sorted ascending.

    A text shorter than ``shingle_words`` words forms a single shingle. A null, empty or blank text has
    an empty sketch. Rows are sketched independently, with no shuffle, so identical texts and duplicate
    rows get identical sketches, with at most ``k`` values regardless of text length. Other columns are
    preserved, but one named ``into`` is overwritten. Empty input produces an empty result.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError("A sketch needs two values at least, and a shingle one word")

    def hash_shingles(tokens: Column) -> Column:
        n_shingles = F.greatest(F.size(tokens) - (shingle_words - 1), F.lit(1))
        # Indexing past the end of a short text returns nulls, which xxhash64 ignores.
        return F.transform(
            F.slice(tokens, 1, n_shingles),
            lambda token, i: F.xxhash64(
                token,
                *(F.get(tokens, i + offset) for offset in range(1, shingle_words))
            ),
        )

    hashes = evaluate_once(split_words(F.lower(text_or_empty(text))), hash_shingles)
    return with_struct_fields(
        docs, F.struct(_bottom_k(F.array_distinct(hashes), k).alias(into))
    )


def union_sketches(
    left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Return the sketch of the union of two shingle sets.

    For two chunks of a text that overlap by ``shingle_words - 1`` words, this equals the sketch of the full text.
    """
    return _bottom_k(F.array_union(as_column(left), as_column(right)), k)


def merge_sketches(
    df: DataFrame, by: Sequence[str], sketch: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Return one row per group (for example, per source) with the union of the group's sketches.

    Each task emits only its ``k`` smallest distinct values per group, so skewed groups are safe.
    Null keys form their own group, and null sketches are treated as empty.
    """
    keys = [as_column(name) for name in by]
    hash_col = unique_column_name(df, "value")
    rank_col = unique_column_name(df, "place")
    hashes = df.select(
        *keys, F.explode_outer(as_column(sketch)).alias(hash_col)
    ).distinct()
    ranked = hashes.withColumn(
        rank_col,
        F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.asc_nulls_last(hash_col))
        ),
    )
    return (
        ranked.filter(F.col(rank_col) <= k)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(hash_col)).alias(sketch))
    )


def estimate_jaccard(
    left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, from 0 to 1. Two empty sets have similarity 1."""
    sample = union_sketches(left, right, k)
    intersection = F.array_intersect(
        sample, F.array_intersect(as_column(left), as_column(right))
    )
    return F.when(F.size(sample) == 0, 1.0).otherwise(
        F.size(intersection) / F.size(sample)
    )


def estimate_containment(
    query: ColumnOrName, reference: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles that also occur in ``reference``. An empty query returns 1.

    Only hashes within the range of the reference sketch can be compared. The result is null if the query
    has none in that range, as happens when it is about ``k`` times smaller than the reference.
    """
    query, reference = as_column(query), as_column(reference)
    in_range_hashes = F.filter(
        query, lambda value: F.coalesce(value <= F.get(reference, k - 1), F.lit(True))
    )
    n_matches = F.size(F.array_intersect(query, reference))
    return F.when(F.size(query) == 0, 1.0).otherwise(
        F.try_divide(n_matches, F.size(in_range_hashes))
    )


def estimate_distinct_shingles(sketch: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles with the unbiased k-minimum-values (KMV) estimator."""
    sketch = as_column(sketch)
    normalized_kth_hash = F.get(sketch, k - 1) / 2.0**64 + 0.5
    return F.coalesce(
        F.try_divide(F.lit(k - 1), normalized_kth_hash), F.size(sketch).cast("double")
    )


def sketch_to_hex(sketch: ColumnOrName) -> Column:
    """Serialize the sketch as a string of 16 hex digits per value."""
    return F.array_join(F.transform(as_column(sketch), hex64), "")


def _bottom_k(distinct_values: Column, k: int) -> Column:
    return F.slice(F.sort_array(distinct_values), 1, k)
