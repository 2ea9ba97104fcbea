"""Blockwise suffix sorting of a single task's text using a difference cover sample.

The sample suffixes, whose positions modulo ``PERIOD`` are in the cover, are ranked first. For any two positions,
some common offset below ``PERIOD`` moves both into the sample, so suffixes sharing a ``PERIOD``-byte prefix can be
compared with two rank lookups, regardless of their common prefix length. Memory holds the text, the sample and
one bucket at a time. Based on Kärkkäinen's blockwise suffix sorting (2007).
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PERIOD = 64
# A minimum-size set whose pairwise differences cover every residue modulo PERIOD.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
BUCKET_SIZE = 1 << 15


def _build_cover_offsets() -> np.ndarray:
    """Build a lookup table of the smallest offset that moves each pair of residues into the cover."""
    residues = np.arange(PERIOD)
    in_cover = np.isin((residues[:, None] + residues) % PERIOD, DIFFERENCE_COVER)
    return (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)


_COVER_OFFSETS = _build_cover_offsets()
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts the suffixes of a byte array using precomputed ranks of its difference cover sample."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._heads = substring_view(
            np.concatenate([text, np.zeros(PERIOD, np.uint8)]), PERIOD
        )
        self._ranks = self._rank_sample()

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = BUCKET_SIZE
    ) -> Iterator[np.ndarray]:
        """Yield the given distinct start positions in suffix order, in buckets of about ``bucket_size``."""
        n_buckets = -(-len(suffixes) // bucket_size)
        oversampling = min(16, bucket_size)
        sample = np.random.default_rng(0).choice(
            suffixes, min(oversampling * n_buckets, len(suffixes)), replace=False
        )
        bucket_ids = self._count_splitters_below(
            suffixes, self._sort(sample)[oversampling::oversampling]
        )
        for bucket_id in range(n_buckets):
            if len(bucket := suffixes[bucket_ids == bucket_id]):
                yield self._sort(bucket)

    def _rank_sample(self) -> np.ndarray:
        """Rank the sample suffixes by their first ``PERIOD`` bytes, then resolve ties by prefix doubling."""
        positions = (
            np.arange(0, self._size + PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        # Positions past the end are empty suffixes. They get negative ranks that decrease with position.
        ranks = self._size - 1 - positions
        order, is_start = self._sort_by_head(positions[positions < self._size])
        indices = np.arange(len(order))
        offset = len(DIFFERENCE_COVER)
        while len(indices):
            ranks[order] = np.maximum.accumulate(np.where(is_start, indices, 0))
            is_tied = _is_in_tied_group(is_start)
            indices, order = indices[is_tied], order[is_tied]
            next_ranks = ranks[np.minimum(order + offset, len(ranks) - 1)]
            keys = (ranks[order] << 32) + next_ranks
            key_order = np.argsort(keys)
            order = order[key_order]
            is_start = _is_group_start(keys[key_order])
            offset = 2 * offset
        return ranks.astype(np.int32)

    def _sort_by_head(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort suffixes by ``PERIOD``-byte prefix, and a mask of group starts in that order."""
        prefixes = self._heads[suffixes]
        # Presort numerically on the first eight bytes so the slower string sort gets nearly sorted input.
        order = np.argsort(prefixes.view(">u8")[:: PERIOD // 8].astype(np.uint64))
        order = order[np.argsort(prefixes[order], kind="stable")]
        return order, _is_group_start(prefixes[order])

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort one bucket, breaking prefix ties by sample rank with a quicksort vectorized across tied groups."""
        order, is_start = self._sort_by_head(suffixes)
        result = suffixes[order]
        indices = np.arange(len(order))
        while (is_tied := _is_in_tied_group(is_start)).any():
            indices = indices[is_tied]
            is_start = is_start[is_tied]
            tied = result[indices]
            group_ids = np.cumsum(is_start) - 1
            starts = np.flatnonzero(is_start)
            pivots = tied[starts + np.diff(starts, append=len(tied)) // 2]
            keys = 3 * group_ids + self._compare_tied(tied, pivots[group_ids])
            key_order = np.argsort(keys, kind="stable")
            result[indices], is_start = tied[key_order], _is_group_start(
                keys[key_order]
            )
        return result

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share a ``PERIOD``-byte prefix, returning -1, 0 or 1 for each."""
        offsets = _COVER_OFFSETS[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + offsets) - self._rank(right + offsets))

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % PERIOD]
        ]

    def _count_splitters_below(
        self, suffixes: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        """Return each suffix's bucket index. Sample ranks break ties with splitters, so repetitive text still splits."""
        splitter_prefixes = self._heads[splitters]
        counts = np.zeros(len(suffixes), np.int32)
        for start in range(0, len(suffixes) if len(splitters) else 0, BUCKET_SIZE):
            block = suffixes[start : start + BUCKET_SIZE]
            prefixes = self._heads[block]
            low, high = (
                np.searchsorted(splitter_prefixes, prefixes, side)
                for side in ("left", "right")
            )
            while len(tied := np.flatnonzero(low < high)):
                middle = (low[tied] + high[tied]) // 2
                is_above = self._compare_tied(block[tied], splitters[middle]) > 0
                low[tied[is_above]], high[tied[~is_above]] = (
                    middle[is_above] + 1,
                    middle[~is_above],
                )
            counts[start : start + BUCKET_SIZE] = low
        return counts


def has_duplicate_substring(
    text: np.ndarray, starts: np.ndarray, length: int, bucket_size: int = BUCKET_SIZE
) -> np.ndarray:
    """Return a mask of the ``starts`` whose ``length``-byte substring also occurs at another of the ``starts``.

    Every substring must lie within the text. Duplicates are adjacent in suffix order, so each suffix is
    compared only with its predecessor.
    """
    substrings = substring_view(text, length)
    is_duplicate = np.zeros(len(text), bool)
    previous = starts[:0]
    for bucket in SuffixSorter(text).sorted_buckets(starts, bucket_size):
        sorted_starts = np.concatenate([previous, bucket])
        is_duplicate[
            sorted_starts[_is_in_tied_group(_is_group_start(substrings[sorted_starts]))]
        ] = True
        previous = bucket[-1:]
    return is_duplicate[starts]


def substring_view(text: np.ndarray, length: int) -> np.ndarray:
    """Return a view of the ``length`` bytes at each position as fixed-width strings."""
    return sliding_window_view(text, length).view(f"S{length}")[:, 0]


def _is_group_start(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def _is_in_tied_group(is_start: np.ndarray) -> np.ndarray:
    return ~(is_start & np.roll(is_start, -1))
