"""Column expressions for classifier output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.columns import ColumnOrName, as_column

DECISION_THRESHOLD = 0.5


def class_probability(probabilities: ColumnOrName, index: int = 1) -> Column:
    """Extract one class's probability from an array, or null if it is missing or outside [0, 1].

    For an MLlib vector, pass ``vector_to_array(column)``.
    """
    probability = F.get(as_column(probabilities), index)
    return F.when(probability.between(0.0, 1.0), probability)


def predicted_class(
    score: ColumnOrName, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1.0 for scores strictly above the threshold and 0.0 otherwise. Null scores stay null."""
    return (as_column(score) > threshold).cast("double")


def score_bin(score: ColumnOrName, n_bins: int) -> Column:
    """Return the score's zero-based index among ``n_bins`` equal-width bins. A score of 1 falls in the last bin."""
    bin_index = F.floor(as_column(score) * n_bins).cast("int")
    return F.when(bin_index >= n_bins, n_bins - 1).otherwise(bin_index)
