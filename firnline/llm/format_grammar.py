"""Probabilistic automata inferred from example strings.

The examples form a prefix tree whose states count how often strings stop, and
how often each letter follows.  States of equal depth are merged if their counts,
and those of all states after them, could come from the same distribution
(Hoeffding's bound).  Merging only equal depths keeps the lengths of a format.
"""

from __future__ import annotations

import math
from collections.abc import Iterable


class State:
    """How often strings came here and stopped here, and per letter how often it followed, and where to."""

    __slots__ = ("visits", "stops", "moves")

    def __init__(self):
        self.visits, self.stops, self.moves = 0, 0, {}


def prefix_tree(examples: Iterable[str]) -> State:
    root = State()
    for example in examples:
        state = root
        state.visits += 1
        for letter in example:
            move = state.moves.setdefault(letter, [0, State()])
            move[0] += 1
            state = move[1]
            state.visits += 1
        state.stops += 1
    return root


def compatible(one: State, other: State, risk: float) -> bool:
    """Whether two subtrees may follow one distribution, with a small ``risk`` per test of denying it wrongly."""
    width = math.sqrt(math.log(2 / risk) / 2)
    pairs = [(one, other)]
    while pairs:
        a, b = pairs.pop()
        bound = width * (a.visits ** -0.5 + b.visits ** -0.5)
        if bound >= 1:
            continue  # Too few strings to tell them apart; later states have fewer still.
        if abs(a.stops / a.visits - b.stops / b.visits) > bound:
            return False
        for letter in a.moves.keys() | b.moves.keys():
            x, y = a.moves.get(letter), b.moves.get(letter)
            if abs((x[0] if x else 0) / a.visits - (y[0] if y else 0) / b.visits) > bound:
                return False
            if x and y:
                pairs.append((x[1], y[1]))
    return True


def _fold(into: State, other: State) -> None:
    """Add the subtree of ``other`` to that of ``into``."""
    pairs = [(into, other)]
    while pairs:
        a, b = pairs.pop()
        a.visits += b.visits
        a.stops += b.stops
        for letter, (times, after) in b.moves.items():
            if letter in a.moves:
                a.moves[letter][0] += times
                pairs.append((a.moves[letter][1], after))
            else:
                a.moves[letter] = [times, after]


def merge_states(root: State, risk: float = 0.001) -> list[State]:
    """Merge the compatible states of each depth of a prefix tree; all states that are left, the first one first."""
    kept, level = [root], [root]
    while level:
        moves = [move for state in level for move in state.moves.values()]
        level = []
        for move in sorted(moves, key=lambda m: -m[1].visits):
            same = next((state for state in level if compatible(state, move[1], risk)), None)
            if same is None:
                level.append(move[1])
            else:
                _fold(same, move[1])
                move[1] = same
        kept += level
    return kept


class Grammar:
    """Probabilities of strings under a merged automaton, as natural logarithms.

    A letter that is known from other states has a small probability everywhere
    and leads where most strings went.  A string that has an unknown letter, or ends
    where no example did, has none.
    """

    def __init__(self, examples: Iterable[str], risk: float = 0.001):
        states = merge_states(prefix_tree(sorted(examples)), risk)
        number = {id(state): i for i, state in enumerate(states)}
        letters = sorted({letter for state in states for letter in state.moves})
        self.stops = [math.log(s.stops / s.visits) if s.stops else -math.inf for s in states]
        self.moves: list[dict[str, tuple[float, int]]] = []
        for state in states:
            if not state.moves:
                self.moves.append({})
                continue
            went_on = state.visits - state.stops
            share = went_on / state.visits / (went_on + len(letters))
            usual = max(state.moves.values(), key=lambda move: move[0])[1]
            self.moves.append({letter: (math.log((times + 1) * share), number[id(after)])
                               for letter in letters for times, after in [state.moves.get(letter, (0, usual))]})

    def log_likelihood(self, text: str) -> float:
        total, state = 0.0, 0
        for letter in text:
            move = self.moves[state].get(letter)
            if move is None:
                return -math.inf
            total += move[0]
            state = move[1]
        return total + self.stops[state]
