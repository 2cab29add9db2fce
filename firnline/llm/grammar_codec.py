"""Re-Pair grammars over arrays of token ids.

Frequent neighbouring ids are replaced by a new symbol, again and again, and
each new symbol's rule keeps the pair it stands for.  Where the vocabulary leaves
room for rules below 65,536, symbols stay below it too and take two bytes each.  The
number of ids that a symbol expands to is stored with its rule: a reader finds any
place in a document without expanding what lies before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SYMBOLS = 1 << 16
#: Fewer rules than this beside the vocabulary are not worth two-byte symbols.
MIN_RULES = 1 << 10
_SLOTS = 20


@dataclass
class Grammar:
    """Symbols of many documents; those from ``first_rule`` on stand for pairs."""

    first_rule: int
    rules: np.ndarray    # (n, 2) symbols
    widths: np.ndarray   # ids that each rule expands to
    symbols: np.ndarray
    ends: np.ndarray     # where each document's symbols end

    def symbol_widths(self, symbols: np.ndarray) -> np.ndarray:
        if not len(self.widths):
            return np.ones(len(symbols), np.int64)
        ruled = symbols >= self.first_rule
        return np.where(ruled, self.widths[np.where(ruled, symbols - np.int64(self.first_rule), 0)], 1)

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that a run of symbols stands for."""
        symbols = symbols.astype(np.int64)
        while len(found := np.flatnonzero(symbols >= self.first_rule)):
            pairs = self.rules[symbols[found] - self.first_rule].astype(np.int64)
            symbols[found] = pairs[:, 0]
            symbols = np.insert(symbols, found + 1, pairs[:, 1])
        return symbols.astype(np.uint32)

    def read(self, document: int, start: int = 0, length: int | None = None) -> np.ndarray:
        """``length`` ids of one document from ``start`` on, expanding only what they touch."""
        low = int(self.ends[document - 1]) if document else 0
        symbols = self.symbols[low:int(self.ends[document])]
        ends = np.cumsum(self.symbol_widths(symbols))
        total = int(ends[-1]) if len(ends) else 0
        stop = total if length is None else min(total, start + length)
        if start >= stop:
            return np.zeros(0, np.uint32)
        a, b = np.searchsorted(ends, [start, stop - 1], "right")
        skipped = int(ends[a - 1]) if a else 0
        return self.expand(symbols[a:b + 1])[start - skipped:stop - skipped]


def _slots(keys: np.ndarray) -> np.ndarray:
    """Places of keys in a small table."""
    kind = keys.dtype.type
    return (keys * kind(2654435769)) >> kind(keys.itemsize * 8 - _SLOTS)


def _frequent(keys: np.ndarray, inside: np.ndarray, room: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent keys, at most ``room``, and for each position the rank of its key among them (0: none)."""
    ordered = np.sort(keys[inside])
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    counts = np.diff(starts, append=len(ordered))
    best = np.flatnonzero(counts >= least)
    best = best[np.argsort(-counts[best], kind="stable")][:room]
    chosen, ranks = ordered[starts[best]], np.zeros(len(keys), np.int32)
    if len(chosen):
        # The table finds most keys at once; those that share a place in it are searched for.
        table = np.zeros(1 << _SLOTS, np.int32)
        table[_slots(chosen)] = np.arange(1, len(chosen) + 1)
        found = table[_slots(keys)]
        places = np.flatnonzero((found > 0) & inside)
        found, wanted = found[places] - 1, keys[places]
        other = np.flatnonzero(chosen[found] != wanted)
        by_key = np.argsort(chosen)
        found[other] = by_key[np.minimum(np.searchsorted(chosen, wanted[other], sorter=by_key), len(chosen) - 1)]
        same = chosen[found] == wanted
        ranks[places[same]] = found[same] + 1
    return chosen, ranks


def symbol_type(vocabulary: int) -> type[np.unsignedinteger]:
    """Two bytes a symbol where they leave room for rules beside the vocabulary, else four."""
    return np.uint16 if vocabulary < SYMBOLS - MIN_RULES else np.uint32


def compress(ids: np.ndarray, ends: np.ndarray, vocabulary: int, shares: int = 4, least: int = 6) -> Grammar:
    """A grammar for documents that end at ``ends`` in ``ids``; pairs never cross documents.

    Each round replaces the most frequent pairs that occur ``least`` times.  It goes on until
    there are none, or all symbols are in use.  The first rounds take at most an even share
    of these, one of ``shares``, so that later rounds can build on their rules.
    """
    kind = symbol_type(vocabulary)
    half = np.iinfo(kind).bits
    key_type = np.uint32 if kind is np.uint16 else np.uint64
    symbols, ends = ids.astype(kind), ends.copy()
    rules, widths = np.zeros((0, 2), kind), np.ones(vocabulary, np.int64)
    turn = 0
    while len(symbols) > 1 and (room := (1 << half) - vocabulary - len(rules)) > 0:
        room = -(-room // max(1, shares - turn))
        turn += 1
        inside = np.ones(len(symbols) - 1, bool)
        last = ends[(ends > 0) & (ends < len(symbols))] - 1
        inside[last] = False
        keys = (symbols[:-1].astype(key_type) << key_type(half)) | symbols[1:]
        pairs, rank = _frequent(keys, inside, room, least)
        if not len(pairs):
            break
        # In a run of one pair, every second place; else the more frequent of neighbours.
        places = np.flatnonzero(rank)
        values = rank[places]
        follows = np.append(False, (places[1:] == places[:-1] + 1) & (values[1:] == values[:-1]))
        run = np.maximum.accumulate(np.where(follows, 0, np.arange(len(places))))
        rank[places[(np.arange(len(places)) - run) % 2 == 1]] = 0
        score = np.where(rank, np.iinfo(np.int32).max - rank, 0)
        chosen = score > 0
        chosen[1:] &= score[1:] > score[:-1]
        chosen[:-1] &= score[:-1] >= score[1:]
        where = np.flatnonzero(chosen)
        symbols[where] = vocabulary + len(rules) + rank[where] - 1
        keep = np.ones(len(symbols), bool)
        keep[where + 1] = False
        symbols = symbols[keep]
        ends = ends - np.searchsorted(where, ends)
        new = np.stack([pairs >> key_type(half), pairs & key_type((1 << half) - 1)], 1).astype(kind)
        rules = np.concatenate([rules, new])
        widths = np.concatenate([widths, widths[new].sum(axis=1)])
    return Grammar(vocabulary, rules, widths[vocabulary:], symbols, ends)
