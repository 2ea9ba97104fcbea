"""Map codes and numeric values to labelled categories."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.columns import ColumnOrName, as_column


def decode_labels(
    code: ColumnOrName, labels: Mapping[object, str], default: str | None = None
) -> Column:
    """Map each code to its label, using ``default`` for null and unmapped codes."""
    if not labels:
        raise ValueError("At least one code needs a label")
    code = as_column(code)
    (first_code, first_label), *remaining = labels.items()
    decoded = F.when(code == first_code, first_label)
    for value, label in remaining:
        decoded = decoded.when(code == value, label)
    return decoded.otherwise(default)


def bin_values(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the bin ``(edges[i], edges[i + 1]]`` that contains the value.

    Out-of-range, null and NaN values return null.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError(
            f"{len(labels)} labels need {len(labels) + 1} edges, not {len(edges)}"
        )
    if any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"Edges must increase strictly: {list(edges)}")
    value = as_column(value)
    # Upper edges are checked in ascending order and the first match applies, so no lower bounds are needed.
    bin_label = F.when(value <= edges[0], F.lit(None).cast("string"))
    for edge, label in zip(edges[1:], labels):
        bin_label = bin_label.when(value <= edge, label)
    return bin_label


def category_position(category: ColumnOrName, order: Sequence[str]) -> Column:
    """Return the category's 1-based position in ``order``, or null if it isn't listed."""
    return F.nullif(
        F.array_position(F.lit(list(order)), as_column(category)), F.lit(0)
    ).cast("int")


def share_caption(label: ColumnOrName, percentage: ColumnOrName) -> Column:
    """Format a two-line chart caption with the label above its percentage."""
    return F.concat(
        as_column(label).cast("string"),
        F.lit("\n"),
        as_column(percentage).cast("string"),
        F.lit("%"),
    )
