"""Pack whole documents into as few sequences as possible by fitted length patterns.

Only documents longer than a sequence are cut. All others only differ by length, so the
packing is planned from a histogram of lengths, whatever the number of documents:

1. lengths fall into classes, and every pattern of up to three classes that fills a
   sequence is enumerated;
2. non-negative least squares fits how often to repeat each pattern so that together
   they use up the histogram, long documents first of all;
3. the repeat counts are rounded down, and each repetition takes documents of exact
   lengths, the last of them as long as still fits;
4. what remains is packed by best fit, longest first, into the sequences with the least
   sufficient room.

A null text is an empty document: it still yields its end-of-document token.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from .packing import Slot, length_histogram, placed

WINDOW = 4096
CLASSES = 128
MEMBERS = 3


def patterns_of(classes: int, members: int) -> list[tuple[int, ...]]:
    """All multisets of up to ``members`` classes from 1 to ``classes`` that sum to ``classes``."""
    found = [(classes,)]
    for size in range(2, members + 1):
        for head in combinations_with_replacement(range(classes - 1, 0, -1), size - 1):
            last = classes - sum(head)
            if 0 < last <= head[-1]:
                found.append((*head, last))
    return found


def non_negative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` for which ``a @ x`` comes closest to ``b``, by the active-set method
    of Lawson and Hanson: the unknown with the steepest gain joins the free ones, the free
    ones are solved for, and those that would turn negative leave."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    enough = 1e-9 * max(1.0, np.abs(a.T @ b).max(initial=0))
    for _ in range(3 * a.shape[1]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if not len(gain) or gain.max() <= enough:
            break
        free[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            falling = free & (best <= 0)
            if not falling.any():
                break
            step = (x[falling] / (x[falling] - best[falling])).min(initial=1.0)
            x += step * (best - x)
            free &= x > 1e-12
            x[~free] = 0
            if not free.any():
                break
        x = np.where(free, best, 0)
    return x


def fitted_patterns(histogram: dict[int, int], window: int, classes: int = CLASSES, members: int = MEMBERS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of length classes, and how often to repeat each one."""
    classes = min(classes, window)
    counts = np.zeros(classes)
    for length, n in histogram.items():
        counts[-(-length * classes // window) - 1] += n
    patterns = patterns_of(classes, members)
    uses = np.zeros((classes, len(patterns)))
    for column, pattern in enumerate(patterns):
        for c in pattern:
            uses[c - 1, column] += 1
    # Short documents fit in anywhere later, so a misfit in their numbers costs less.
    weight = np.arange(1, classes + 1) / classes
    times = np.floor(non_negative_fit(uses * weight[:, None], counts * weight) + 1e-6).astype(int)
    return [(pattern, int(n)) for pattern, n in zip(patterns, times) if n]


class Lengths:
    """Documents left by length, and how many of each length have a place."""

    def __init__(self, histogram: dict[int, int]):
        self.left = {length: n for length, n in histogram.items() if n}
        self.sorted = sorted(self.left)
        self.taken: dict[int, int] = defaultdict(int)

    def longest(self, most: int, least: int = 1) -> int | None:
        """The greatest length left from ``least`` to ``most``."""
        at = bisect_right(self.sorted, most) - 1
        return self.sorted[at] if at >= 0 and self.sorted[at] >= least else None

    def take(self, length: int, n: int) -> int:
        """Use up ``n`` documents; returns the rank of the first."""
        rank = self.taken[length]
        self.taken[length] += n
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]
            self.sorted.pop(bisect_left(self.sorted, length))
        return rank


def plan(histogram: dict[int, int], window: int = WINDOW) -> tuple[list[Slot], int]:
    """Places for all lengths of ``histogram``, and the number of sequences they take."""
    lengths, slots, sequences = Lengths(histogram), [], 0
    # Runs of sequences with equal room, as (first sequence, number), and the rooms in order.
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rooms: list[int] = []

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if not open_runs[room]:
                insort(rooms, room)
            open_runs[room].append((first, n))

    classes = min(CLASSES, window)
    for pattern, times in fitted_patterns(histogram, window):
        while times:
            # Documents of exact lengths for one run of repetitions; the last may be of any length that fits.
            chosen, room = [], window
            for number, c in enumerate(pattern, start=1):
                most = room if number == len(pattern) else min(room, c * window // classes)
                length = lengths.longest(most, (c - 1) * window // classes + 1 if number < len(pattern) else 1)
                if length is None:
                    break
                chosen.append(length)
                room -= length
            if len(chosen) < len(pattern):
                break
            n = min(times, *(lengths.left[x] // chosen.count(x) for x in chosen))
            if not n:
                break
            offset = 0
            for length in sorted(set(chosen), reverse=True):
                each = chosen.count(length)
                slots.append(Slot(length, lengths.take(length, n * each), each, sequences, offset))
                offset += each * length
            leave(room, sequences, n)
            sequences, times = sequences + n, times - n

    while lengths.sorted:
        length = lengths.sorted[-1]
        while left := lengths.left.get(length, 0):
            at = bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-left // (window // length))
                leave(window, sequences, new)
                sequences += new
                continue
            room = rooms[at]
            first, n = open_runs[room].pop()
            if not open_runs[room]:
                rooms.pop(at)
            each = min(room // length, left)
            used = min(n, left // each)
            slots.append(Slot(length, lengths.take(length, used * each), each, first, window - room))
            leave(room, first + used, n - used)
            leave(room - each * length, first, used)
    return slots, sequences


def pack_whole(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every piece (``doc_id``, ``start``, ``length`` up to ``window``, and any other
    columns) its ``sequence_id`` and ``offset``. ``pieces`` is read three times; pass a
    stored table. Columns named ``_group`` and ``_place`` are overwritten."""
    histogram = length_histogram(pieces)
    return placed(pieces, histogram, plan(histogram, window)[0])
