"""A small bidirectional LSTM that labels every item of a sequence, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(inputs: int, hidden: int, seed: int = 3) -> Weights:
    rng = np.random.default_rng(seed)
    out: Weights = {"out": rng.normal(0, 0.2, (2 * hidden, 1)), "bias": np.zeros(1)}
    for side in ("ahead", "back"):
        out[f"{side}_in"] = rng.normal(0, inputs**-0.5, (inputs, 4 * hidden))
        out[f"{side}_own"] = rng.normal(0, hidden**-0.5, (hidden, 4 * hidden))
        out[f"{side}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)
    return out


def _run(w: Weights, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states over time of the batch ``x`` (sequence, time, input), with what backpropagation needs."""
    own = w[f"{side}_own"]
    drive = x @ w[f"{side}_in"] + w[f"{side}_bias"]
    h = c = np.zeros((len(x), len(own)))
    states, trace = np.empty((*x.shape[:2], len(own))), []
    for t in range(x.shape[1]):
        i, f, o, g = np.split(drive[:, t] + h @ own, 4, axis=1)
        i, f, o, g = _squash(i), _squash(f), _squash(o), np.tanh(g)
        before, c = (h, c), f * c + i * g
        h = o * np.tanh(c)
        trace.append((i, f, o, g, c, *before))
        states[:, t] = h
    return states, trace


def _backpropagate(w: Weights, side: str, x: np.ndarray, trace: list, slope: np.ndarray) -> Weights:
    own = w[f"{side}_own"]
    drive = np.empty((*x.shape[:2], own.shape[1]))
    own_slope, dh, dc = np.zeros_like(own), 0.0, 0.0
    for t in range(x.shape[1] - 1, -1, -1):
        i, f, o, g, c, h_before, c_before = trace[t]
        dh = dh + slope[:, t]
        bent = np.tanh(c)
        dc = dc + dh * o * (1 - bent**2)
        gates = np.concatenate([dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        own_slope += h_before.T @ gates
        dh, dc, drive[:, t] = gates @ own.T, dc * f, gates
    return {f"{side}_in": np.einsum("bti,btj->ij", x, drive), f"{side}_own": own_slope, f"{side}_bias": drive.sum(axis=(0, 1))}


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as one array, and for each place where it lies when its sequence is read from the end."""
    longest = max(map(len, sequences))
    x = np.zeros((len(sequences), longest, sequences[0].shape[1]))
    turned = np.tile(np.arange(longest), (len(sequences), 1))
    for row, s in enumerate(sequences):
        x[row, : len(s)] = s
        turned[row, : len(s)] = np.arange(len(s))[::-1]
    return x, turned


def _both(w: Weights, x: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
    turned_x = np.take_along_axis(x, turned[:, :, None], axis=1)
    ahead, trace_ahead = _run(w, "ahead", x)
    back, trace_back = _run(w, "back", turned_x)
    return np.concatenate([ahead, np.take_along_axis(back, turned[:, :, None], axis=1)], axis=2), turned_x, trace_ahead, trace_back


def label(w: Weights, sequences: list[np.ndarray]) -> list[np.ndarray]:
    """The probability of label 1 for each item."""
    x, turned = padded(sequences)
    chance = _squash(_both(w, x, turned)[0] @ w["out"] + w["bias"])[:, :, 0]
    return [chance[i, : len(s)] for i, s in enumerate(sequences)]


def fit(sequences: list[np.ndarray], labels: list[np.ndarray], hidden: int = 16, epochs: int = 12, batch: int = 32,
        rate: float = 0.01) -> Weights:
    """Weights trained by backpropagation through time with Adam steps on the cross entropy."""
    w = new_weights(sequences[0].shape[1], hidden)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        for at in range(0, len(sequences), batch):
            chosen = sequences[at : at + batch]
            x, turned = padded(chosen)
            states, turned_x, trace_ahead, trace_back = _both(w, x, turned)
            error = _squash(states @ w["out"] + w["bias"])[:, :, 0]
            for row, y in enumerate(labels[at : at + batch]):
                error[row, : len(y)] -= y
                error[row, len(y) :] = 0
            error = error[:, :, None] / sum(map(len, chosen))
            slope = error @ w["out"].T
            slopes = {"out": np.einsum("bti,btj->ij", states, error), "bias": error.sum(axis=(0, 1))}
            slopes |= _backpropagate(w, "ahead", x, trace_ahead, slope[:, :, :hidden])
            slopes |= _backpropagate(w, "back", turned_x, trace_back, np.take_along_axis(slope[:, :, hidden:], turned[:, :, None], axis=1))
            step += 1
            for k, g in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                w[k] = w[k] - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return w
