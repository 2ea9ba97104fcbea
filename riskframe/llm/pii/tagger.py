"""Tag texts of any length with the network: decode overlapping windows, then merge them into one tag path per text."""

import string
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np

from riskframe.llm.batches import to_code_points, lengths_to_offsets, concat_ranges
from riskframe.llm.pii.network import OUTSIDE_TAG, BiLstmCrf, best_tags
from riskframe.llm.pii.patterns import PII_KINDS, Span, TextRanges

N_SYMBOLS = 128
WINDOW = 384
OVERLAP = 64

_STRIDE = WINDOW - OVERLAP
_WINDOW_BATCH_SIZE = 1024
# Adjacent tags determine a span's boundaries, and a span may include the padding space before the text.
_MARGIN = 2
_OTHER_LETTER, _OTHER_SIGN = 1, 2


def _build_symbol_table() -> np.ndarray:
    """Map printable ASCII to lower case and all digits to 0. Non-ASCII letters up through Cyrillic share one symbol."""
    end_of_cyrillic = 0x530
    table = np.array(
        [
            _OTHER_LETTER if chr(code_point).isalpha() else _OTHER_SIGN
            for code_point in range(end_of_cyrillic + 1)
        ]
    )
    for char in string.printable:
        table[ord(char)] = ord("0" if char.isdigit() else char.lower())
    return table.astype(np.uint8)


_SYMBOLS = _build_symbol_table()


def encode_symbols(text: str) -> np.ndarray:
    """Return the network's input symbol for each code point."""
    return _SYMBOLS.take(to_code_points(text), mode="clip")


def spans_to_tags(spans: Sequence[Span], length: int) -> np.ndarray:
    """Return the BIO tag for each position. If spans overlap, the one that starts first is kept."""
    tags, prev_end = np.full(length, OUTSIDE_TAG), 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if prev_end <= start < min(end, length):
            tags[start:end], prev_end = 2 * PII_KINDS.index(kind) + 2, end
            tags[start] -= 1
    return tags


def tag_texts(
    network: BiLstmCrf,
    texts: Sequence[str],
    candidate_ranges: Sequence[TextRanges] | None = None,
) -> list[list[Span]]:
    """Return the spans that the network predicts for each text. Windows never cross text boundaries.

    ``candidate_ranges`` gives the (start, end) ranges to tag in each text, by default the full text. Spans within
    them match those from tagging the full text. Others may be truncated or missing, as distant windows are skipped.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    # Surround each text with spaces so its ends look like word boundaries, then pad it to a whole number of windows.
    n_windows = np.maximum(-(-(lengths + 2 - OVERLAP) // _STRIDE), 1)
    offsets = lengths_to_offsets(n_windows * _STRIDE + OVERLAP)
    window_starts = np.repeat(offsets[:-1], n_windows) + _STRIDE * concat_ranges(
        np.zeros_like(n_windows), n_windows
    )
    if candidate_ranges is not None:
        window_starts = _find_overlapping_windows(
            candidate_ranges, window_starts, offsets
        )
    spans = [[] for _ in texts]
    if not len(window_starts):
        return spans

    batches = np.array_split(
        window_starts, -(-len(window_starts) // _WINDOW_BATCH_SIZE)
    )
    paths = np.concatenate(
        [
            best_tags(network, _window_symbols(texts, batch, offsets)).T
            for batch in batches
        ]
    )

    for kind, start, end in _tags_to_spans(*_merge_window_paths(paths, window_starts)):
        row = int(np.searchsorted(offsets, start, side="right")) - 1
        text_start = int(offsets[row]) + 1
        start = max(start - text_start, 0)
        end = min(end - text_start, len(texts[row]))
        if start < end:
            spans[row].append(Span(kind, start, end))
    return spans


def _find_overlapping_windows(
    candidate_ranges: Sequence[TextRanges],
    window_starts: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return the start offsets of the windows that overlap a candidate range or its margins."""
    overlaps_range = np.zeros(len(window_starts), bool)
    sorted_starts = window_starts.tolist()
    for text_start, text_ranges in zip((offsets + 1).tolist(), candidate_ranges):
        for start, end in text_ranges:
            low = text_start + start - _MARGIN
            high = text_start + end + _MARGIN
            overlaps_range[
                bisect_right(sorted_starts, low - WINDOW) : bisect_left(
                    sorted_starts, high
                )
            ] = True
    return window_starts[overlaps_range]


def _window_symbols(
    texts: Sequence[str], window_starts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return one column of input symbols for each window."""
    rows = np.searchsorted(offsets, window_starts, side="right") - 1
    windows = (
        (
            texts[row][start - 1 : start - 1 + WINDOW]
            if start
            else f" {texts[row][: WINDOW - 1]}"
        )
        for row, start in zip(rows.tolist(), (window_starts - offsets[rows]).tolist())
    )
    symbols = encode_symbols("".join(window.ljust(WINDOW) for window in windows))
    return np.ascontiguousarray(symbols.reshape(-1, WINDOW).T, np.intp)


def _merge_window_paths(
    paths: np.ndarray, window_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the per-window tag paths, and return the positions and tags of all characters inside spans.

    Predictions are least reliable near window edges, so overlapping paths are joined at the position closest to
    the middle of their overlap where they agree, or at the middle if they never agree.
    """
    midpoint_distance = np.abs(np.arange(OVERLAP) - OVERLAP // 2)
    split_points = (
        midpoint_distance + OVERLAP * (paths[:-1, _STRIDE:] != paths[1:, :OVERLAP])
    ).argmin(axis=1)
    overlaps_next = np.diff(window_starts) == _STRIDE
    segment_starts = np.concatenate([[0], np.where(overlaps_next, split_points, 0)])
    segment_ends = np.concatenate(
        [np.where(overlaps_next, _STRIDE + split_points, WINDOW), [WINDOW]]
    )
    positions = np.arange(WINDOW)
    is_inside = (
        (positions >= segment_starts[:, None])
        & (positions < segment_ends[:, None])
        & (paths != OUTSIDE_TAG)
    )
    window_indices, local_positions = np.nonzero(is_inside)
    return window_starts[window_indices] + local_positions, paths[is_inside]


def _tags_to_spans(positions: np.ndarray, tags: np.ndarray) -> list[Span]:
    kinds = (tags - 1) // 2
    is_start = (
        (tags % 2 == 1)
        | (np.diff(positions, prepend=-2) != 1)
        | (np.diff(kinds, prepend=-1) != 0)
    )
    raw_spans = zip(
        kinds[is_start].tolist(),
        positions[is_start].tolist(),
        (positions[np.roll(is_start, -1)] + 1).tolist(),
    )
    return [Span(PII_KINDS[kind], start, end) for kind, start, end in raw_spans]
