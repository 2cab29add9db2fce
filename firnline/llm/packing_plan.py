"""A packing plan from the histogram of lengths alone.

Pieces of equal length are interchangeable, so a plan only says how many
sequences hold which lengths.  Its size depends on the number of different
lengths, never on the number of pieces.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass
class Run:
    """``n`` sequences alike: each holds one piece of every (length, rank) slot.

    The i-th of them takes, for a slot (length, rank), the piece of that
    length with number rank + i.
    """

    n: int
    free: int
    slots: list[tuple[int, int]]

    def split(self, n: int) -> tuple[Run, Run]:
        rest = [(length, rank + n) for length, rank in self.slots]
        return Run(n, self.free, self.slots), Run(self.n - n, self.free, rest)


def configurations(sizes: list[int], capacity: int) -> np.ndarray:
    """All ways to fill one sequence with the given sizes: a row of counts for each."""
    found: list[list[int]] = []

    def extend(counts: list[int], first: int, left: int) -> None:
        for j in range(first, len(sizes)):
            if sizes[j] <= left:
                more = counts.copy()
                more[j] += 1
                found.append(more)
                extend(more, j, left - sizes[j])

    extend([0] * len(sizes), 0, capacity)
    return np.array(found, np.float64)


def fewest_sequences(sizes: list[int], demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how often to use each, from the linear relaxation, rounded down.

    Revised simplex over all configurations; the dual prices pick the next one.
    """
    ways = configurations(sizes, capacity)
    basis = np.diag([float(capacity // s) for s in sizes])
    demand = demand + np.arange(1, len(sizes) + 1) * 1e-7  # no ties in the ratio test
    while True:
        inverse = np.linalg.inv(basis)
        amounts = inverse @ demand
        values = ways @ inverse.sum(axis=0)
        best = int(values.argmax())
        if values[best] <= 1 + 1e-9:
            break
        step = inverse @ ways[best]
        ratios = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratios.argmin())] = ways[best]
    return [(way.round().astype(int), int(n)) for way, n in zip(basis.T, amounts + 1e-6) if n >= 1]


def _take(queue: list[list[int]], n: int) -> list[tuple[int, int, int]]:
    """The next ``n`` pieces of a queue of [length, rank, count] runs."""
    taken = []
    while n:
        length, rank, count = queue[0]
        k = min(n, count)
        taken.append((length, rank, k))
        n -= k
        if k == count:
            queue.pop(0)
        else:
            queue[0] = [length, rank + k, count - k]
    return taken


def _overlay(slots: list[list[tuple[int, int, int]]], n: int, capacity: int) -> list[Run]:
    """Runs of sequences from one list of pieces for each slot."""
    edges = sorted({0, n, *(int(e) for slot in slots for e in np.cumsum([k for *_, k in slot]))})
    runs = []
    places = [(slot, [0, *np.cumsum([k for *_, k in slot]).tolist()]) for slot in slots]
    for a, b in pairwise(edges):
        inside = []
        for slot, starts in places:
            i = bisect.bisect_right(starts, a) - 1
            inside.append((slot[i][0], slot[i][1] + a - starts[i]))
        runs.append(Run(b - a, capacity - sum(length for length, _ in inside), inside))
    return runs


def _best_fit(runs: list[Run], queue: list[list[int]], capacity: int) -> list[Run]:
    """Put each remaining piece, longest first, where it leaves the least room."""
    by_free: dict[int, list[Run]] = {}
    for run in runs:
        by_free.setdefault(run.free, []).append(run)
    frees = sorted(by_free)
    for length, rank, count in queue:
        while count:
            i = bisect.bisect_left(frees, length)
            if i == len(frees):
                run = Run(count // max(1, capacity // length) or 1, capacity, [])
            else:
                run = by_free[frees[i]].pop()
                if not by_free[frees[i]]:
                    del by_free[frees.pop(i)]
            n = min(run.n, count)
            parts = run.split(n) if n < run.n else (run,)
            used = Run(n, run.free - length, [*parts[0].slots, (length, rank)])
            rank, count = rank + n, count - n
            for part in (used, *parts[1:]):
                if part.free not in by_free:
                    by_free[part.free] = []
                    bisect.insort(frees, part.free)
                by_free[part.free].append(part)
    return [run for group in by_free.values() for run in group]


def packing_plan(counts: np.ndarray, groups: int = 192, share: int = 3) -> np.ndarray:
    """Pack ``counts[i]`` pieces of each length i into sequences of len(counts) - 1 tokens.

    Lengths over 1 / ``share`` of the capacity are split into ``groups`` of equal
    cardinality and rounded up to the largest of their group.  The best mix of
    configurations of these few sizes is found, real pieces take their places,
    and all others go best-fit into the room left.  Returns rows (length, first
    rank, sequence of that rank, offset), sorted, each valid up to the next.
    """
    capacity = len(counts) - 1
    large_from = capacity // share
    lengths = [i for i in range(capacity, 0, -1) if counts[i]]
    large = [[i, 0, int(counts[i])] for i in lengths if capacity > i > large_from]
    total = sum(n for *_, n in large)
    edges = [total * g // groups for g in range(groups + 1)]
    queues = [_take(large, b - a) for a, b in pairwise(edges) if b > a]
    queues = [[list(x) for x in q] for q in queues]
    runs = [Run(int(counts[capacity]), 0, [(capacity, 0)])] if counts[capacity] else []
    if queues:
        demand = np.array([sum(n for *_, n in q) for q in queues], float)
        for way, n in fewest_sequences([q[0][0] for q in queues], demand, capacity):
            n = min([n, *(sum(x[2] for x in queues[j]) // k for j, k in enumerate(way) if k)])
            if n:
                slots = [_take(queues[j], n) for j, k in enumerate(way) for _ in range(k)]
                runs += _overlay(slots, n, capacity)
    rest = [x for q in queues for x in q]
    rest += [[i, 0, int(counts[i])] for i in lengths if i <= large_from]
    rows, sequence = [], 0
    for run in _best_fit(runs, rest, capacity):
        offset = 0
        for length, rank in run.slots:
            rows.append((length, rank, sequence, offset))
            offset += length
        sequence += run.n
    return np.array(sorted(rows), np.int64).reshape(-1, 4)
