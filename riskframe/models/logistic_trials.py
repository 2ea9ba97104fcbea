"""Fit many logistic regressions to the same dataset in a few shared passes.

Cross-validation, regularisation tuning and feature selection need dozens of temporary fits. MLlib takes
about forty passes over the data for each one. Here a single pass computes the loss, gradient and
Hessian of every model, and all converge in about five Newton steps. Only these small aggregates leave
the executors. This scales to a few hundred columns; final models are fitted by MLlib.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import quoted
from riskframe.models.newton import Derivatives, NewtonSearch
from riskframe.models.training import with_label
from riskframe.runtime.execution import cached

# Rows are cached as raw doubles, several rows per binary cell, to avoid per-value conversion on each pass.
_ROWS_PER_CELL = 16
_CELLS_PER_CHUNK = 256
_MAX_PASSES = 100


@dataclass(frozen=True)
class Trial:
    """Configuration for one fit: feature columns, held-out fold and elastic-net penalty."""

    columns: Sequence[str]
    held_out: int | None = None
    penalty: float = 0.0
    l1_share: float = 0.0


class Fit(NamedTuple):
    """A fitted trial. ``weights`` are in original units, intercept first; ``loss`` includes the penalty."""

    trial: Trial
    weights: np.ndarray
    loss: float


@contextmanager
def cached_design(labelled: DataFrame, columns: Sequence[str]) -> Iterator["Design"]:
    """Yield a cached design matrix of non-null, finite ``columns``, ``label`` and, if present, ``fold``."""
    fold_expr = "fold" if "fold" in labelled.columns else "-1"
    design_df = labelled.selectExpr(
        *(
            f"double({expr})"
            for expr in ["1", *map(quoted, columns), "label", fold_expr]
        )
    )

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.column_stack([column.to_numpy() for column in batch.columns])
            cells = [
                matrix[row : row + _ROWS_PER_CELL].tobytes()
                for row in range(0, len(matrix), _ROWS_PER_CELL)
            ]
            yield pa.record_batch({"cell": pa.array(cells, pa.binary())})

    with cached(design_df.mapInArrow(pack_rows, "cell binary")) as packed_df:
        yield Design(packed_df, list(columns))


class Design:
    """A cached design matrix. Each row holds a constant 1 for the intercept, the features, the label and the fold."""

    def __init__(self, packed_df: DataFrame, columns: list[str]):
        self._cells = packed_df
        self._columns = columns
        self._at_zero: dict[int | None, Derivatives] = {}

    def class_counts(
        self, held_out_folds: Sequence[int | None]
    ) -> list[tuple[int, int]]:
        """Return the (negative, positive) training row counts for each held-out fold; ``None`` uses all rows."""
        self._measure_at_zero(held_out_folds)
        return [self._at_zero[fold].class_counts_at_zero() for fold in held_out_folds]

    def fit(
        self, trials: Sequence[Trial], start: np.ndarray | None = None
    ) -> list[Fit]:
        """Fit all trials, optionally warm-starting each from the ``start`` weights."""
        self._measure_at_zero([trial.held_out for trial in trials])
        solvers = [
            NewtonSearch(
                self._at_zero[trial.held_out].of(self._places(trial)),
                trial.penalty,
                trial.l1_share,
                start,
            )
            for trial in trials
        ]
        for _ in range(_MAX_PASSES):
            active = [
                (trial, solver)
                for trial, solver in zip(trials, solvers)
                if not solver.is_done
            ]
            if not active:
                return [
                    Fit(trial, solver.weights, solver.loss)
                    for trial, solver in zip(trials, solvers)
                ]
            trial_derivatives = self._measure(
                [(trial, solver.weights) for trial, solver in active]
            )
            for (_, solver), derivatives in zip(active, trial_derivatives):
                solver.advance(derivatives)
        raise ArithmeticError(
            f"Logistic regression didn't converge in {_MAX_PASSES} passes"
        )

    def held_out_scores(self, fits: Sequence[Fit]) -> DataFrame:
        """Return ``label`` and log-odds ``score`` for each fit's held-out rows; ``trial`` is its index in ``fits``."""
        models = [
            (self._places(fit.trial), fit.trial.held_out, fit.weights) for fit in fits
        ]
        read_chunks = self._chunk_reader()

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in read_chunks(batches):
                for i, (indices, held_out_fold, weights) in enumerate(models):
                    holdout = chunk[:, chunk[-1] == held_out_fold]
                    margin = weights @ holdout[indices]
                    yield pa.record_batch(
                        {
                            "trial": np.full(len(margin), i),
                            "label": holdout[-2],
                            "score": margin,
                        }
                    )

        return self._cells.mapInArrow(
            score_batches, "trial bigint, label double, score double"
        )

    def examples(self) -> DataFrame:
        """Return the cached rows as ``features`` and ``label``, so an MLlib fit needs no separate scan or cache."""
        read_chunks = self._chunk_reader()
        n_features = len(self._columns)

        def unpack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in read_chunks(batches):
                features = pa.ListArray.from_arrays(
                    n_features * np.arange(chunk.shape[1] + 1), chunk[1:-2].T.ravel()
                )
                yield pa.record_batch({"inputs": features, "outcome": chunk[-2]})

        labelled = with_label(
            self._cells.mapInArrow(unpack_rows, "inputs array<double>, outcome double"),
            "outcome",
        )
        return labelled.select(array_to_vector("inputs").alias("features"), "label")

    def _places(self, trial: Trial) -> list[int]:
        return [0, *(self._columns.index(name) + 1 for name in trial.columns)]

    def _measure_at_zero(self, held_out_folds: Sequence[int | None]) -> None:
        """Compute the derivatives at zero weights once per fold; they give the class counts and feature scales."""
        uncached = [fold for fold in set(held_out_folds) if fold not in self._at_zero]
        if uncached:
            zeros = np.zeros(len(self._columns) + 1)
            self._at_zero |= zip(
                uncached,
                self._measure(
                    [(Trial(self._columns, fold), zeros) for fold in uncached]
                ),
            )

    def _measure(
        self, trial_weights: Sequence[tuple[Trial, np.ndarray]]
    ) -> list[Derivatives]:
        """Aggregate each trial's loss, gradient and Hessian at the given weights in a single pass."""
        models = [
            (self._places(trial), trial.held_out, weights)
            for trial, weights in trial_weights
        ]
        end_offsets = np.cumsum(
            [2 + len(indices) + len(indices) ** 2 for indices, _, _ in models]
        )
        read_chunks = self._chunk_reader()

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(end_offsets[-1])
            for chunk in read_chunks(batches):
                train_by_fold = {
                    fold: chunk[:, chunk[-1] != fold]
                    for fold in {fold for _, fold, _ in models} - {None}
                }
                terms = []
                for indices, held_out_fold, weights in models:
                    train_chunk = train_by_fold.get(held_out_fold, chunk)
                    features = train_chunk[indices]
                    labels = train_chunk[-2]
                    margin = weights @ features
                    softplus = np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin)))
                    probability = np.exp(margin - softplus)
                    hessian = (
                        features * (probability * (1 - probability))
                    ) @ features.T
                    loss = (softplus - labels * margin).sum()
                    gradient = features @ (probability - labels)
                    terms += [[len(labels), loss], gradient, hessian.ravel()]
                sums += np.concatenate(terms)
            yield pa.record_batch({"term": np.arange(len(sums)), "part": sums})

        sums_df = self._cells.mapInArrow(
            aggregate_partition, "term bigint, part double"
        )
        totals = (
            sums_df.groupBy("term")
            .agg(F.sum("part").alias("total"))
            .toArrow()
            .sort_by("term")["total"]
            .to_numpy()
        )
        return [
            Derivatives.from_terms(terms)
            for terms in np.split(totals, end_offsets[:-1])
        ]

    def _chunk_reader(
        self,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]:
        """Return a function that unpacks binary cells into cache-sized matrices with one row per design column.

        The closure is serialised with the task, so executors don't need this package installed.
        """
        n_columns = len(self._columns) + 3
        chunk_size = _CELLS_PER_CHUNK

        def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                for offset in range(0, len(batch), chunk_size):
                    buffer = b"".join(
                        batch["cell"][offset : offset + chunk_size].to_pylist()
                    )
                    yield np.ascontiguousarray(
                        np.frombuffer(buffer).reshape(-1, n_columns).T
                    )

        return read_chunks
