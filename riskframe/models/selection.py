"""Greedy forward feature selection for logistic regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from riskframe.models.logistic_trials import Trial, cached_design
from riskframe.models.training import check_class_counts
from riskframe.runtime.workspace import create_local_df


def forward_selection(
    labelled: DataFrame, columns: Sequence[str], n_steps: int
) -> DataFrame:
    """Return, for each ``step``, the feature (``input_name``) whose addition lowers the mean ``log_loss`` most.

    Each step fully fits one model per remaining candidate; these fits share their passes over the data.
    """
    if n_steps > len(columns):
        raise ValueError(f"Can't choose {n_steps} of {len(columns)} inputs")
    selected, initial_weights, history = [], None, []
    with cached_design(labelled, columns) as design:
        check_class_counts(*design.class_counts([None])[0])
        for step in range(1, n_steps + 1):
            fits = design.fit(
                [Trial([*selected, name]) for name in columns if name not in selected],
                initial_weights,
            )
            best_fit = min(fits, key=lambda fit: fit.loss)
            selected, initial_weights = best_fit.trial.columns, np.append(
                best_fit.weights, 0.0
            )
            history.append((step, selected[-1], best_fit.loss))
    return create_local_df(
        labelled.sparkSession, history, "step int, input_name string, log_loss double"
    )
