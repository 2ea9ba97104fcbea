"""Row-wise streak lengths over a sequence of boolean columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def trailing_streak_length(flags: Sequence[Column]) -> Column:
    """Count the consecutive true flags at the end of the sequence. A null resets the streak."""
    length = F.lit(0)
    for flag in flags:
        length = F.when(flag, length + 1).otherwise(0)
    return length


def longest_streak(flags: Sequence[Column]) -> Column:
    """Return the length of the longest streak of true flags in the sequence."""
    return F.greatest(
        F.lit(0),
        *(trailing_streak_length(flags[: end + 1]) for end in range(len(flags)))
    )
