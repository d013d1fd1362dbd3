"""Probabilistic automata inferred from sample strings by state merging.

The samples form a prefix tree with counts.  Two states are merged when the shares of
strings that end there, or go on with each symbol, differ by no more than chance
explains (a Hoeffding bound), in them and in all that follows.  What remains is a small
automaton that gives any string a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable


class State:
    """Strings that end here, and by symbol those that go on, with the state they reach."""

    __slots__ = ("ended", "count", "next")

    def __init__(self) -> None:
        self.ended, self.count, self.next = 0, {}, {}

    @property
    def seen(self) -> int:
        return self.ended + sum(self.count.values())


def prefix_tree(samples: Iterable[str]) -> State:
    root = State()
    for sample in samples:
        state = root
        for symbol in sample:
            state.count[symbol] = state.count.get(symbol, 0) + 1
            state = state.next.setdefault(symbol, State())
        state.ended += 1
    return root


def compatible(x: State, y: State, bound: float) -> bool:
    """Whether two states and all that follows them agree up to chance."""
    todo = [(x, y)]
    while todo:
        x, y = todo.pop()
        n, m = x.seen, y.seen
        slack = bound * (n**-0.5 + m**-0.5)
        if abs(x.ended / n - y.ended / m) > slack:
            return False
        for symbol in {*x.next, *y.next}:
            if abs(x.count.get(symbol, 0) / n - y.count.get(symbol, 0) / m) > slack:
                return False
            a, b = x.next.get(symbol), y.next.get(symbol)
            if a and b and a is not b:
                todo.append((a, b))
    return True


def _absorb(kept: State, gone: State) -> None:
    """Adds a tree's counts to an automaton, state by state."""
    todo = [(kept, gone)]
    while todo:
        kept, gone = todo.pop()
        kept.ended += gone.ended
        for symbol, after in gone.next.items():
            kept.count[symbol] = kept.count.get(symbol, 0) + gone.count[symbol]
            if symbol in kept.next:
                todo.append((kept.next[symbol], after))
            else:
                kept.next[symbol] = after


#: States as (probability to end, symbol -> (probability, next state)), the start first.
Automaton = list[tuple[float, dict[str, tuple[float, int]]]]


def infer(samples: Iterable[str], doubt: float = 0.05) -> Automaton:
    """The automaton of the samples, none of which may be missing; a larger ``doubt`` merges less."""
    root = prefix_tree(samples)
    bound = math.sqrt(0.5 * math.log(2 / doubt))
    settled = [root]
    while True:
        known = {id(s) for s in settled}
        border = [(state.count[c], i, c) for i, state in enumerate(settled) for c, after in state.next.items()
                  if id(after) not in known]
        if not border:
            break
        _, i, symbol = max(border)
        candidate = settled[i].next[symbol]
        partner = next((s for s in settled if compatible(s, candidate, bound)), None)
        if partner is None:
            settled.append(candidate)
        else:
            settled[i].next[symbol] = partner
            _absorb(partner, candidate)
    number = {id(s): i for i, s in enumerate(settled)}
    return [(s.ended / max(1, s.seen), {c: (s.count[c] / s.seen, number[id(after)]) for c, after in s.next.items()})
            for s in settled]


def log_likelihood(automaton: Automaton, string: str, floor: float = 1e-4) -> float:
    """Natural log probability of a string; a step the automaton never saw costs ``floor`` and restarts it."""
    at, total = 0, 0.0
    for symbol in string:
        chance, at = automaton[at][1].get(symbol, (floor, 0))
        total += math.log(max(chance, floor))
    return total + math.log(max(automaton[at][0], floor))
