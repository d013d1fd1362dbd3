"""A hidden Markov model over sequences of small whole numbers, in numpy.

Sequences are worked on side by side, longest first, so that one step of the recursion is
one small matrix product for all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Model:
    """Start, transition (from, to) and emission (symbol, state) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


@dataclass
class Counts:
    """Expected visits and the natural log likelihood, added up over sequences."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    likelihood: float

    def model(self, prior: float = 10.0) -> Model:
        """The most likely model, given ``prior`` further visits per state that follow all states' symbols."""
        overall = self.emit.sum(axis=1, keepdims=True) + 0.1
        emit = self.emit + prior * overall / overall.sum()
        return Model(_shares(self.start + 1), _shares(self.move + 1), emit / emit.sum(axis=0))


def _shares(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def random_model(states: int, symbols: int, seed: int = 7) -> Model:
    rng = np.random.default_rng(seed)
    emit = rng.gamma(2.0, size=(symbols, states))
    move = np.full((states, states), 0.1 / states) + np.eye(states) * 0.9
    return Model(np.full(states, 1 / states), _shares(move), emit / emit.sum(axis=0))


class Packed:
    """Sequences laid out by time: all first symbols, all second symbols, and so on."""

    def __init__(self, sequences: list[np.ndarray]) -> None:
        lengths = np.array([len(s) for s in sequences])
        self.order = np.argsort(-lengths, kind="stable")
        lengths = lengths[self.order]
        self.active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
        self.first = np.concatenate([[0], np.cumsum(self.active)])
        time = np.concatenate([np.arange(n) for n in lengths])
        self.place = self.first[time] + np.repeat(np.arange(len(lengths)), lengths)
        self.symbols = np.empty(len(time), dtype=np.int64)
        self.symbols[self.place] = np.concatenate([sequences[i] for i in self.order])

    def forward(self, model: Model) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities given the symbols so far, and each symbol's probability given the earlier ones.

        Both have the precision of the model's arrays.
        """
        seen = model.emit[self.symbols]
        scale, ones = np.empty(len(seen), dtype=seen.dtype), np.ones(seen.shape[1], dtype=seen.dtype)
        now = np.tile(model.start, (self.active[0], 1))
        for t, (first, n) in enumerate(zip(self.first.tolist(), self.active.tolist())):
            rows = seen[first:first + n]
            rows *= now[:n] @ model.move if t else now
            np.matmul(rows, ones, out=scale[first:first + n])
            rows /= scale[first:first + n, None]
            now = rows
        return seen, scale


def log10_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each non-empty sequence, by the scaled forward recursion."""
    packed = Packed(sequences)
    logs = np.log10(packed.forward(model)[1])
    owner = np.empty(len(logs), dtype=np.int64)
    owner[packed.place] = np.repeat(packed.order, [len(sequences[i]) for i in packed.order])
    return np.bincount(owner, weights=logs, minlength=len(sequences))


def expected_counts(model: Model, sequences: list[np.ndarray]) -> Counts:
    """One Baum-Welch expectation step over non-empty sequences, in single precision but for the sums."""
    model = Model(*(x.astype(np.float32) for x in (model.start, model.move, model.emit)))
    packed = Packed(sequences)
    visits, scale = packed.forward(model)
    ahead = model.emit[packed.symbols]  # becomes each symbol's and all later ones' probability by state
    ahead /= scale[:, None]
    move, back = np.zeros(model.move.shape), np.ascontiguousarray(model.move.T)
    first, active = packed.first.tolist(), packed.active.tolist()
    for t in range(len(active) - 2, -1, -1):
        n = active[t + 1]
        later, mine = ahead[first[t + 1]:first[t + 1] + n], visits[first[t]:first[t] + n]
        move += mine.T @ later
        after = later @ back
        mine *= after
        ahead[first[t]:first[t] + n] *= after
    emit = np.stack([np.bincount(packed.symbols, weights=visits[:, k], minlength=len(model.emit))
                     for k in range(visits.shape[1])], axis=1)
    return Counts(visits[:active[0]].sum(axis=0, dtype=np.float64), move * model.move, emit, float(np.log(scale).sum(dtype=np.float64)))


def batches(sequences: list[np.ndarray], symbols: int = 1_000_000) -> list[list[int]]:
    """Positions of the sequences in batches of similar length and about ``symbols`` symbols each."""
    out, room = [], 0
    for i in sorted(range(len(sequences)), key=lambda i: len(sequences[i])):
        if room <= 0:
            out.append([])
            room = symbols
        out[-1].append(i)
        room -= len(sequences[i])
    return out
