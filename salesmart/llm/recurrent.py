"""A small gated recurrent network over word classes, in numpy.

Training runs along many texts side by side and truncates backpropagation to
``WINDOW`` words; the state is carried from window to window and cleared where a
text ends.  Scoring carries the state through each whole text.
"""

from __future__ import annotations

import numpy as np

HIDDEN, WINDOW, LANES, TURNS = 16, 24, 512, 100
#: Class 0 ends every text, and so also stands before its first word.
END = 0


def start(classes: int, seed: int = 1) -> list[np.ndarray]:
    """Input weights by class, recurrent weights, output weights and output bias."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
    return [draw(classes, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN), draw(HIDDEN, classes), np.zeros(classes, np.float32)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _step(model: list[np.ndarray], state: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, then what its gradient needs: update gate, reset gate, new content, its recurrent part."""
    given, kept = model[0][seen], state @ model[1]
    gates = _sigmoid(given[:, : 2 * HIDDEN] + kept[:, : 2 * HIDDEN])
    update, reset, inner = gates[:, :HIDDEN], gates[:, HIDDEN:], kept[:, 2 * HIDDEN :]
    new = np.tanh(given[:, 2 * HIDDEN :] + reset * inner)
    return new + update * (state - new), update, reset, new, inner


def train(model: list[np.ndarray], words: np.ndarray, rate: float) -> list[np.ndarray]:
    """One pass over a run of texts, each closed by ``END``, in ``TURNS`` updates or more; returns the changed model."""
    model = [x.copy() for x in model]
    lanes = max(1, min(LANES, len(words) // (WINDOW * TURNS)))
    length = len(words) // lanes
    if length < 2:
        return model
    grid = np.ascontiguousarray(words[: lanes * length].reshape(lanes, length).T)
    ones = np.eye(len(model[0]), dtype=np.float32)
    mean, spread = [np.zeros_like(x) for x in model], [np.zeros_like(x) for x in model]
    state = np.zeros((lanes, HIDDEN), np.float32)
    for turn, at in enumerate(range(0, length - 1, WINDOW), 1):
        seen, wanted = grid[at : at + WINDOW + 1][:-1], grid[at + 1 : at + WINDOW + 1]
        trace = []
        for row in seen:
            before = state * (row != END)[:, None]
            state, *parts = _step(model, before, row)
            trace.append((before, state, *parts))
        states = np.concatenate([x[1] for x in trace])
        chance = np.exp(states @ model[2] + model[3])
        chance /= chance.sum(axis=1, keepdims=True)
        chance -= ones[wanted.ravel()]
        chance /= len(chance)
        back = (chance @ model[2].T).reshape(len(trace), lanes, HIDDEN)
        inputs, recurrent, carried = [], np.zeros_like(model[1]), 0.0
        for (before, _, update, reset, new, inner), row, error in zip(reversed(trace), seen[::-1], back[::-1]):
            error = error + carried
            content = error * (1 - update) * (1 - new * new)
            gates = np.concatenate([error * (before - new) * update * (1 - update), content * inner * reset * (1 - reset)], axis=1)
            inputs.append(np.concatenate([gates, content], axis=1))
            kept = np.concatenate([gates, content * reset], axis=1)
            recurrent += before.T @ kept
            carried = (error * update + kept @ model[1].T) * (row != END)[:, None]
        slopes = [ones[seen[::-1].ravel()].T @ np.concatenate(inputs), recurrent, states.T @ chance, chance.sum(axis=0)]
        for i, slope in enumerate(slopes):
            mean[i] += 0.1 * (slope - mean[i])
            spread[i] += 0.01 * (slope * slope - spread[i])
            model[i] -= rate * (mean[i] / (1 - 0.9**turn)) / (np.sqrt(spread[i] / (1 - 0.99**turn)) + 1e-8)
    return model


def score(model: list[np.ndarray], words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log10 probability of each text's classes; ``first`` holds the index of each text's first word, then the end."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, total = first[:-1][order], np.zeros(len(lengths))
    state, seen = np.zeros((len(lengths), HIDDEN), np.float32), np.full(len(lengths), END)
    longest = int(lengths.max(initial=0))
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), "right")
    rows = np.arange(len(lengths))
    for i, n in enumerate(active.tolist()):
        state = _step(model, state[:n], seen[:n])[0]
        seen = words[begin[:n] + i]
        levels = state @ model[2] + model[3]
        total[:n] += levels[rows[:n], seen] - np.log(np.exp(levels).sum(axis=1))
    result = np.empty(len(lengths))
    result[order] = total / np.log(10)
    return result
