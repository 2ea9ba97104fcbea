"""Use minimizers to co-locate identical text windows without shuffling each window separately.

A *window* is a fixed-length byte substring. Its *anchor* (minimizer) is the k-gram in it with the lowest
hash, with ties going to the leftmost. The anchor depends only on the window's content, so identical windows
have identical anchors. Adjacent windows usually share an anchor and are shuffled together as a *run*.
"""

from typing import NamedTuple

import numpy as np

_BLOCK_SIZE = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64((1 << 20) - 1)

MAX_WINDOW = 4096


class WindowRuns(NamedTuple):
    """Runs of consecutive windows, as parallel arrays. ``anchor_at`` is relative to the start of the run."""

    string: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    anchor_at: np.ndarray


def anchor_length(window: int) -> int:
    """Return the largest power of two that is at most a third of the window, with a minimum of 1.

    This is long enough to make chance matches rare, and short enough to produce long runs.
    """
    return 1 << max(window // 3, 1).bit_length() - 1


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> WindowRuns:
    """Group windows into maximal runs that share an anchor occurrence, skipping those that cross string boundaries."""
    if len(data) < window:
        return WindowRuns(*[np.zeros(0, np.int64)] * len(WindowRuns._fields))
    blocks = [
        _find_anchor_changes(data, start, window)
        for start in range(0, len(data) - window + 1, _BLOCK_SIZE)
    ]
    changes, positions, anchors = map(np.concatenate, zip(*blocks))
    is_new = np.diff(positions, prepend=-1) != 0
    changes = changes[is_new]
    positions = positions[is_new]
    anchors = anchors[is_new]

    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([changes, offsets[:-1], window_ends]))
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    string_idx = np.searchsorted(offsets[:-1], starts, side="right") - 1
    is_run = (lengths > 0) & (starts < window_ends[string_idx])
    string_idx = string_idx[is_run]
    starts = starts[is_run]
    lengths = lengths[is_run]
    change_idx = np.searchsorted(changes, starts, side="right") - 1
    return WindowRuns(
        string_idx,
        starts - offsets[string_idx],
        lengths,
        anchors[change_idx],
        positions[change_idx] - starts,
    )


def _find_anchor_changes(
    data: np.ndarray, start: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offset, anchor position and anchor hash of each anchor change in one cache-sized block."""
    length = anchor_length(window)
    hashes = data[start : start + _BLOCK_SIZE + window - 1].astype(np.uint64)
    for shift in (1 << power for power in range(length.bit_length() - 1)):
        combined = hashes[:-shift] * np.uint64(
            _HASH_MULTIPLIER * (2 * shift + 1) % 2**64
        )
        combined += hashes[shift:]
        hashes = combined
    hashes *= np.uint64(_HASH_MULTIPLIER)

    # Pack each hash's position into its low bits, so the sliding minimum also gives the argmin.
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered, n_candidates = 1, window - length + 1
    while covered < n_candidates:
        shift = min(covered, n_candidates - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered = covered + shift
    changes = np.concatenate([[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1])
    positions = (minima[changes] & _POSITION_MASK).astype(np.int64)
    return changes + start, positions + start, hashes[positions].view(np.int64)
