"""Pack a bounded pool of documents into windows of several sizes and batch them into load-balanced training steps."""

import itertools
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in the document with pool index ``document``."""

    document: int
    start: int
    length: int


class Window(NamedTuple):
    """A training sequence of at most ``size`` tokens."""

    size: int
    pieces: list[Piece]

    def gap(self) -> int:
        """Return the remaining capacity in tokens."""
        return self.size - sum(piece.length for piece in self.pieces)

    def attention_cost(self) -> int:
        """Return the number of attending token pairs, given that attention does not cross piece boundaries."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_tiers(lengths: Sequence[int], tiers: Sequence[int]) -> list[Window]:
    """Pack every token into exactly one window. At most one window is partially filled.

    Tiers are processed from longest to shortest. Each packs the pieces that are too long for the next
    tier, then fills its gaps with shorter pieces. Documents longer than the top tier are first split
    into full windows and a remainder. Otherwise, a piece is split only when no whole piece fits a gap.
    """
    pending = [Piece(document, 0, length) for document, length in enumerate(lengths)]
    windows = []
    for size, next_size in itertools.pairwise([*sorted(tiers, reverse=True), 0]):
        # Unpacking a window to fill gaps can leave pieces that still belong to this tier.
        while any(piece.length > next_size for piece in pending):
            pieces = [part for piece in pending for part in _split_piece(piece, size)]
            fillers = _PendingPieces(
                size, (piece for piece in pieces if piece.length <= next_size)
            )
            packed = _pack_without_splitting(
                _PendingPieces(
                    size, (piece for piece in pieces if piece.length > next_size)
                ),
                size,
            )
            windows += _fill_gaps(packed, fillers)
            pending = fillers.pieces()
    return windows


def balance_steps(
    windows: Sequence[Window], tokens_per_rank: int, ranks: int
) -> Iterator[list[list[Window]]]:
    """Group windows into training steps, each holding one list of windows per rank.

    Step time is set by the slowest rank, so each step uses windows of equal size and similar attention cost,
    assigned in snake order with the same token count per rank. Only a tier's last step can be incomplete.
    """
    snake_order = [*range(ranks), *reversed(range(ranks))]
    sorted_windows = sorted(
        windows, key=lambda window: (window.size, window.attention_cost()), reverse=True
    )
    for size, tier in itertools.groupby(sorted_windows, key=lambda window: window.size):
        for batch in itertools.batched(tier, ranks * (tokens_per_rank // size)):
            step = [[] for _ in range(ranks)]
            for rank, window in zip(itertools.cycle(snake_order), batch):
                step[rank].append(window)
            yield step


class _PendingPieces:
    """Pieces not yet assigned to a window, indexed by length."""

    def __init__(self, max_length: int, pieces: Iterable[Piece]):
        self._by_length: dict[int, list[Piece]] = defaultdict(list)
        self._has_length = np.zeros(max_length + 1, bool)
        self.add(pieces)

    def __bool__(self) -> bool:
        return bool(self._by_length)

    def add(self, pieces: Iterable[Piece]) -> None:
        for piece in pieces:
            self._by_length[piece.length].append(piece)
            self._has_length[piece.length] = True

    def pieces(self) -> list[Piece]:
        return [piece for pieces in self._by_length.values() for piece in pieces]

    def take_whole(self, gap: int) -> Piece | None:
        """Pop the longest piece that fills the gap exactly, alone or in a pair, else the longest that fits, if any."""
        fitting_lengths = np.flatnonzero(self._has_length[: gap + 1])
        exact_fits = fitting_lengths[
            (fitting_lengths == gap) | self._has_length[gap - fitting_lengths]
        ]
        candidates = exact_fits if len(exact_fits) else fitting_lengths
        return self._take(int(candidates[-1])) if len(candidates) else None

    def take_head(self, gap: int) -> Piece:
        """Split off the first ``gap`` tokens of the shortest piece, which must exceed ``gap``. The rest stays pending."""
        document, start, length = self._take(int(self._has_length.argmax()))
        self.add([Piece(document, start + gap, length - gap)])
        return Piece(document, start, gap)

    def _take(self, length: int) -> Piece:
        piece = self._by_length[length].pop()
        if not self._by_length[length]:
            del self._by_length[length]
            self._has_length[length] = False
        return piece


def _split_piece(piece: Piece, size: int) -> list[Piece]:
    document, start, length = piece
    return [
        Piece(document, start + offset, min(size, length - offset))
        for offset in range(0, length, size)
    ]


def _pack_without_splitting(pending: _PendingPieces, size: int) -> list[Window]:
    windows = []
    while pending:
        windows.append(window := Window(size, []))
        while piece := pending.take_whole(window.gap()):
            window.pieces.append(piece)
    return windows


def _fill_gaps(windows: list[Window], fillers: _PendingPieces) -> Iterator[Window]:
    """Fill the smallest gaps first. When ``fillers`` is exhausted, unpack the emptiest window and reuse its pieces."""
    queue = deque(sorted(windows, key=Window.gap))
    while queue:
        window = queue.popleft()
        while (gap := window.gap()) and (fillers or queue):
            if not fillers:
                fillers.add(queue.pop().pieces)
            window.pieces.append(fillers.take_whole(gap) or fillers.take_head(gap))
        yield window
