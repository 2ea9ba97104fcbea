"""Brute-force reference implementations for validating the library on small datasets."""

import hashlib
import math
import re
from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd

from riskframe.credit.schema import INPUT_COLUMNS
from riskframe.plans.shared_sql import ACCOUNTS
from tests.helpers import run_duckdb_query

FEATURES = [*INPUT_COLUMNS, "total_bill", "total_pay", "band_rank"]


def md5_to_int(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def auc(labels: Sequence[float], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return doubled_ranks.sum() / (2 * len(positives) * len(negatives))


def isotonic(sizes: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Fit an isotonic regression using the max-min formula over all intervals."""
    cum_sizes = np.r_[0, sizes.cumsum()]
    cum_positives = np.r_[0, positives.cumsum()]
    fitted = np.zeros(len(sizes))
    for start in range(len(sizes)):
        rates = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_sizes[start + 1 :] - cum_sizes[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    return fitted


def chi_square_survival(statistic: float, dof: int) -> float:
    """Compute the chi-square upper-tail probability using the finite series for integer degrees of freedom."""
    half = statistic / 2
    start, tail = (0.5, math.erfc(math.sqrt(half))) if dof % 2 else (0, 0.0)
    return tail + sum(
        math.exp(-half) * half ** (start + k) / math.gamma(start + k + 1)
        for k in range(dof // 2)
    )


def parse_csv_line(
    line: str, integer_flags: Sequence[bool]
) -> tuple[list | None, int, int | None]:
    """Return a CSV line's typed values (None if malformed), field count and first invalid position (1-based)."""
    cells, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            cells.append("")
        else:
            cells[-1] += character
    if len(cells) != len(integer_flags):
        return None, len(cells), None
    values = []
    for position, (cell, is_integer) in enumerate(zip(cells, integer_flags), start=1):
        try:
            values.append(_parse_cell(cell, is_integer))
        except ValueError:
            return None, len(cells), position
    return values, len(cells), None


def _parse_cell(cell: str, is_integer: bool) -> int | float | None:
    cell = cell.strip(" \t\r")
    if len(cell) >= 2 and cell[0] == cell[-1] == '"':
        cell = cell[1:-1]
    if cell in ("", "NA", "NaN"):
        return None
    if not re.fullmatch(r"[-+.eE0-9]+", cell) or not math.isfinite(float(cell)):
        raise ValueError(cell)
    if not is_integer:
        return float(cell)
    number = Decimal(cell)
    if number != number.to_integral_value() or not -(2**63) <= number < 2**63:
        raise ValueError(cell)
    return int(number)


class Logistic:
    """Logistic regression fitted by accelerated proximal gradient descent on standardised features."""

    def __init__(
        self,
        rows: pd.DataFrame,
        columns: Sequence[str],
        reg_param: float = 0.0,
        l1_ratio: float = 0.0,
    ):
        self._columns = list(columns)
        features = rows[self._columns].to_numpy(float)
        std = features.std(axis=0, ddof=1)
        self._mean = features.mean(axis=0)
        self._spread = np.where(std > 0, std, np.inf)
        design = self._design(rows)
        labels = rows["def_pay"].to_numpy(float)
        penalties = np.r_[0, np.full(len(columns), reg_param)]
        step_size = 1 / (np.linalg.norm(design, 2) ** 2 / (4 * len(rows)) + reg_param)
        self._weights = lookahead = np.zeros(design.shape[1])
        for step in range(20_000):
            gradient = (
                design.T @ (_sigmoid(design @ lookahead) - labels) / len(rows)
                + penalties * (1 - l1_ratio) * lookahead
            )
            updated = lookahead - step_size * gradient
            thresholded = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * penalties * l1_ratio, 0
            )
            if np.abs(thresholded - lookahead).max() < 1e-7 * step_size:
                break
            self._weights, lookahead = thresholded, thresholded + step / (step + 3) * (
                thresholded - self._weights
            )
        self.loss = log_loss(labels, design @ self._weights)

    def probability(self, rows: pd.DataFrame) -> np.ndarray:
        return _sigmoid(self._design(rows) @ self._weights)

    def _design(self, rows: pd.DataFrame) -> np.ndarray:
        return np.c_[
            np.ones(len(rows)),
            (rows[self._columns].to_numpy(float) - self._mean) / self._spread,
        ]


def log_loss(labels: np.ndarray, margins: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, margins) - labels * margins))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def accounts(data_dir: str | Path, view: str = "modelled") -> pd.DataFrame:
    """Load the clean, banded or modelled accounts ordered by id, with split columns and age band rank."""
    return with_split_columns(
        run_duckdb_query(
            data_dir, f"WITH {ACCOUNTS} SELECT * FROM {view} ORDER BY id"
        ).to_pandas(),
        "id",
    )


def with_split_columns(rows: pd.DataFrame, key: str) -> pd.DataFrame:
    counts = rows["age_group"].value_counts()
    ranks = {
        band: rank
        for rank, band in enumerate(
            sorted(counts.index, key=lambda band: (-counts[band], band))
        )
    }
    return rows.assign(
        trains=[md5_to_int(f"123:{value}") % 10_000 < 8000 for value in rows[key]],
        fold=[md5_to_int(f"fold:123:{value}") % 3 for value in rows[key]],
        band_rank=rows["age_group"].map(ranks),
    )


def cross_validate_auc(
    train_df: pd.DataFrame, columns: Sequence[str], *reg_params: float
) -> list[float]:
    """Return each fold's ROC AUC for a logistic model fitted on the other two folds."""
    fold_aucs = []
    for fold in range(3):
        validation_df = train_df[train_df.fold == fold]
        model = Logistic(train_df[train_df.fold != fold], columns, *reg_params)
        fold_aucs.append(auc(validation_df.def_pay, model.probability(validation_df)))
    return fold_aucs
