"""Track entity state across periods: streaks of flagged months and Markov projections."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.summaries import with_total
from riskframe.runtime.workspace import materialize


def current_streaks(
    df: DataFrame,
    key_cols: Sequence[str],
    month_col: str,
    flag_col: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each key's ``streak`` of consecutive flagged months ending at its ``last_month``.

    ``df`` must have at most one row per key and month, dated the first of the month, which bounds the window size.
    A missing month or a null flag ends the streak. ``extra_cols`` are taken from the latest month.
    """
    recency_window = Window.partitionBy(*key_cols).orderBy(F.desc(month_col))
    ranked_df = df.withColumns(
        {
            "_age": F.row_number().over(recency_window) - 1,
            "last_month": F.first(month_col).over(recency_window),
        }
    )
    continues_streak = F.col(flag_col) & (
        F.add_months(month_col, F.col("_age")) == F.col("last_month")
    )
    first_break = F.min(F.when(continues_streak, None).otherwise(F.col("_age")))
    return ranked_df.groupBy(*key_cols, "last_month").agg(
        F.coalesce(first_break, F.count("*")).cast("int").alias("streak"),
        *(F.max_by(name, month_col).alias(name) for name in extra_cols),
    )


def project_share(
    transitions_df: DataFrame,
    initial_states_df: DataFrame,
    by: Sequence[str],
    is_target: Callable[[Column], Column],
    steps: int,
) -> DataFrame:
    """Project each group's share of entities in target states, from 0 to ``steps`` periods ahead.

    ``transitions_df`` holds observed transition counts as ``by``, ``from_state``, ``to_state`` and ``n``;
    ``initial_states_df`` holds current state counts as ``by``, ``state`` and ``n``. Keys and states must be
    non-null. A state with no observed outgoing transitions is treated as absorbing.
    Returns ``by``, ``step``, the group size ``n`` and ``share``.

    Uses backward recursion: the probability of being in a target state after k + 1 periods is the weighted
    average of the successor states' probabilities after k. One join per period therefore yields all horizons.
    """
    probabilities_df = materialize(
        _transition_probabilities(transitions_df, initial_states_df, by)
    )
    target_indicator = is_target(F.col("state")).cast("double").alias("after_0")
    # Partitioning by group avoids further shuffles as long as the probabilities are small enough to broadcast.
    projection_df = (
        probabilities_df.select(*by, "state")
        .repartition(*by)
        .distinct()
        .select(*by, "state", target_indicator)
    )
    for horizon in range(1, steps + 1):
        successors_df = probabilities_df.join(
            projection_df.withColumnRenamed("state", "to_state"), [*by, "to_state"]
        )
        weighted_averages = [
            F.expr(f"sum(chance * after_{step}) AS after_{step + 1}")
            for step in range(horizon)
        ]
        projection_df = successors_df.groupBy(*by, "state").agg(
            target_indicator, *weighted_averages
        )
    shares_sql = ", ".join(
        f"sum(n * after_{step}) / sum(n)" for step in range(steps + 1)
    )
    return (
        initial_states_df.join(projection_df, [*by, "state"])
        .groupBy(*by)
        .agg(F.sum("n").alias("n"), F.expr(f"array({shares_sql})").alias("shares"))
        .select(*by, "n", F.posexplode("shares").alias("step", "share"))
        .select(*by, "step", "n", "share")
    )


def _transition_probabilities(
    transitions_df: DataFrame, initial_states_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the transition probability (``chance``) from each reachable ``state`` to each ``to_state``."""
    observed_df = transitions_df.select(
        *by, F.col("from_state").alias("state"), "to_state", "n"
    )
    reachable_df = transitions_df.select(*by, F.col("to_state").alias("state")).union(
        initial_states_df.select(*by, "state")
    )
    self_loops_df = reachable_df.select(
        *by, "state", F.col("state").alias("to_state"), F.lit(0).alias("n")
    )
    counts_df = (
        observed_df.union(self_loops_df)
        .groupBy(*by, "state", "to_state")
        .agg(F.sum("n").alias("n"))
    )
    probability = F.coalesce(F.try_divide("n", "total"), F.lit(1.0))
    return with_total(counts_df, "n", [*by, "state"]).select(
        *by, "state", "to_state", probability.alias("chance")
    )
