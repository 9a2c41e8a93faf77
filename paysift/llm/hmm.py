"""A hidden Markov model over symbol sequences, in NumPy.

``expected_counts`` is the expectation step of Baum-Welch training on some of the
sequences. Its results add up over any split of the data, so each task handles its
own part and only the sums meet. ``log10_likelihood`` is the scaled forward
recursion over whole sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from paysift.llm.words import mix

_TINY = np.float32(1e-30)


@dataclass
class Hmm:
    """Row-stochastic parameters; ``emit`` has a row per symbol, a column per state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def deal_out(symbols: np.ndarray, counts: np.ndarray, states: int) -> np.ndarray:
    """Each symbol's count, dealt out to the states by random shares that depend on the symbol alone."""
    bits = mix(symbols[:, None] ^ mix(np.arange(1, states + 1, dtype=np.uint64)))
    shares = -np.log(((bits >> np.uint64(11)) + 0.5) / 2**53)
    return counts[:, None] * shares / shares.sum(axis=1, keepdims=True)


def first_guess(symbol_counts: np.ndarray, states: int, seed: int = 3) -> Hmm:
    """States that tend to persist, each with its own random tilt of the symbol shares."""
    tilt = np.random.default_rng(seed).normal(0, 1, (len(symbol_counts), states))
    emit = (symbol_counts[:, None] + 0.1) * np.exp(tilt)
    move = np.full((states, states), 0.02 / states) + 0.98 * np.eye(states)
    return Hmm(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


def _by_length(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequences' order from long to short, and how many are longer than each t."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    return order, np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")


def expected_counts(model: Hmm, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions over whole sequences."""
    states, kinds = len(model.start), len(model.emit)
    order, left = _by_length(bounds)
    begin, at = bounds[:-1][order], np.append(0, np.cumsum(left))
    emit, move = model.emit.astype(np.float32), model.move.astype(np.float32)
    # all first symbols, then all second ones, and so on
    seen, ahead, scale = np.empty(at[-1], symbols.dtype), np.empty((at[-1], states), np.float32), np.empty((at[-1], 1), np.float32)
    now = np.broadcast_to(model.start.astype(np.float32), (len(begin), states))
    for t, n in enumerate(left):
        here = slice(at[t], at[t + 1])
        seen[here] = symbols[begin[:n] + t]
        now = (now[:n] @ move if t else now[:n]) * emit[seen[here]]
        scale[here] = np.maximum(now.sum(axis=1, keepdims=True), _TINY)
        now = ahead[here] = now / scale[here]
    back, moves = np.ones((len(begin), states), np.float32), np.zeros((states, states))
    for t in range(len(left) - 1, -1, -1):
        here, n = slice(at[t], at[t + 1]), left[t]
        share = ahead[here] * back[:n]
        if t:
            later = back[:n] * emit[seen[here]] / scale[here]
            moves += ahead[at[t - 1] : at[t - 1] + n].T @ later
            back[:n] = later @ move.T
        ahead[here] = share
    emitted = np.stack([np.bincount(seen, ahead[:, s], kinds) for s in range(states)], axis=1)
    return ahead[: at[1] if len(left) else 0].sum(axis=0, dtype=np.float64), moves * model.move, emitted


def maximize(starts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next model's start and move probabilities: normalized counts."""
    moves, starts = moves + 0.01, starts + 0.01
    return starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True)


def log10_likelihood(model: Hmm, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The log10 probability of each whole sequence (0 for an empty one)."""
    order, left = _by_length(bounds)
    begin, out = bounds[:-1][order], np.zeros(len(order))
    now = np.broadcast_to(model.start, (len(order), len(model.start)))
    for t, n in enumerate(left):
        now = (now[:n] @ model.move if t else now[:n]) * model.emit[symbols[begin[:n] + t]]
        total = now.sum(axis=1)
        now = now / total[:, None]
        out[:n] += np.log10(total)
    return out[np.argsort(order, kind="stable")]
