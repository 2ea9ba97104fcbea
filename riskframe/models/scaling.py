"""Standardise numeric columns to zero mean and unit variance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import as_column, quoted


@dataclass(frozen=True)
class Standardizer:
    """Centres columns and divides them by their sample standard deviation. Constant columns become 0."""

    means: dict[str, float]
    factors: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardizer":
        """Compute each column's mean and scale factor in a single pass."""
        # Rounding error can give a constant column a nonzero standard deviation, so check min < max first.
        stats_template = "array(avg({0}), IF(min({0}) < max({0}), stddev_samp({0}), 0))"
        stats = df.selectExpr(
            *(stats_template.format(quoted(name)) for name in columns)
        ).first()
        means = {name: mean or 0.0 for name, (mean, _) in zip(columns, stats)}
        factors = {
            name: 1 / stddev if stddev else 0.0
            for name, (_, stddev) in zip(columns, stats)
        }
        return cls(means, factors)

    @property
    def has_spread(self) -> bool:
        """Whether any fitted column has nonzero variance."""
        return any(self.factors.values())

    def standardized(self) -> list[Column]:
        """Return the standardised columns, aliased to their original names."""
        return [
            ((as_column(name) - mean) * self.factors[name]).alias(name)
            for name, mean in self.means.items()
        ]

    def distance_to(self, point: Sequence[Column]) -> Column:
        """Return the standardised Euclidean distance from each row to ``point``, which is given in original units."""
        diffs = [
            (as_column(name) - coord) * factor
            for (name, factor), coord in zip(self.factors.items(), point)
        ]
        return F.sqrt(sum(diff * diff for diff in diffs))
