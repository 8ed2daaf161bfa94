"""A character-level bidirectional LSTM with CRF transitions, trained and run in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _squash(z: np.ndarray, width: int) -> np.ndarray:
    """Sigmoids of the three gates and the hyperbolic tangent of the candidate, in place."""
    z[:, : 3 * width] *= 0.5
    np.tanh(z, out=z)
    z[:, : 3 * width] += 1
    z[:, : 3 * width] *= 0.5
    return z


def _run(inputs: np.ndarray, state: np.ndarray, symbols: np.ndarray, keep: bool = False):
    """Outputs of one LSTM over ``symbols`` (windows by places), and what its training needs."""
    count, places = symbols.shape
    width = state.shape[0]
    h = np.zeros((count, width), inputs.dtype)
    c = np.zeros_like(h)
    out = np.empty((places, count, width), inputs.dtype)
    kept = []
    for t in range(places):
        gates = _squash(inputs[symbols[:, t]] + h @ state, width)
        i, f, o, g = (gates[:, k * width : (k + 1) * width] for k in range(4))
        before, c = c, f * c + i * g
        bent = np.tanh(c)
        if keep:
            kept.append((gates, before, bent, h))
        h = o * bent
        out[t] = h
    return out, kept


def _slopes(slope: np.ndarray, kept: list, inputs: np.ndarray, state: np.ndarray, symbols: np.ndarray):
    """Gradients of an LSTM's inputs and state weights from those of its outputs."""
    width = state.shape[0]
    to_inputs, to_state = np.zeros_like(inputs), np.zeros_like(state)
    dh = np.zeros_like(slope[0])
    dc = np.zeros_like(dh)
    for t in range(len(slope) - 1, -1, -1):
        gates, before, bent, h = kept[t]
        i, f, o, g = (gates[:, k * width : (k + 1) * width] for k in range(4))
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - bent**2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)], 1)
        np.add.at(to_inputs, symbols[:, t], dz)
        to_state += h.T @ dz
        dh = dz @ state.T
        dc = dc * f
    return to_inputs, to_state


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights: inputs and state of the LSTMs (forward, backward), outputs to tags, their bias, and tag transitions."""

    weights: list[np.ndarray]

    def _scores(self, symbols: np.ndarray, keep: bool = False):
        a, u, b, v, out, bias, _ = self.weights
        ahead, kept = _run(a, u, symbols, keep)
        back, kept_back = _run(b, v, symbols[:, ::-1], keep)
        both = np.concatenate([ahead, back[::-1]], 2)
        return both @ out + bias, both, kept, kept_back

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """The best tags of each window."""
        scores = self._scores(symbols)[0]
        moves = self.weights[-1]
        best, came = scores[0], []
        for t in range(1, len(scores)):
            paths = best[:, :, None] + moves
            came.append(paths.argmax(1))
            best = paths.max(1) + scores[t]
        tags = [best.argmax(1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.stack(tags[::-1], 1)

    def gradient(self, symbols: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """The slope of the mean negative log-likelihood of ``tags`` in every weight."""
        a, u, b, v, out, _, moves = self.weights
        scores, both, kept, kept_back = self._scores(symbols, keep=True)
        places, count, kinds = scores.shape
        ahead, after = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, places):
            ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + scores[t])
            after.append(_log_sum(moves + (scores[-t] + after[-1])[:, None, :], 2))
        after = after[::-1]
        total = _log_sum(ahead[-1], 1)
        at_tags = np.stack([np.exp(x + y - total[:, None]) for x, y in zip(ahead, after)])
        to_moves = np.zeros_like(moves)
        for t in range(1, places):
            pair = ahead[t - 1][:, :, None] + moves + (scores[t] + after[t])[:, None, :] - total[:, None, None]
            to_moves += np.exp(pair).sum(0)
            np.subtract.at(to_moves, (tags[:, t - 1], tags[:, t]), 1)
        at_tags -= np.eye(kinds, dtype=scores.dtype)[tags.T]
        back = at_tags @ out.T
        width = u.shape[0]
        slopes = _slopes(back[:, :, :width], kept, a, u, symbols)
        slopes += _slopes(back[::-1, :, width:], kept_back, b, v, symbols[:, ::-1])
        slopes += (np.einsum("tnh,tnk->hk", both, at_tags), at_tags.sum((0, 1)), to_moves)
        return [s / count for s in slopes]


def train(
    symbols: np.ndarray, tags: np.ndarray, alphabet: int, kinds: int, width: int = 12, steps: int = 200, batch: int = 96, seed: int = 5
) -> Tagger:
    """A tagger fitted to labelled windows by Adam steps on random batches."""
    rng = np.random.default_rng(seed)
    shapes = [(alphabet, 4 * width), (width, 4 * width)] * 2 + [(2 * width, kinds), (kinds,), (kinds, kinds)]
    model = Tagger([rng.normal(0, 0.2, s).astype("float32") for s in shapes])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights]
    for step in range(1, steps + 1 if len(symbols) else 1):
        rows = rng.integers(0, len(symbols), batch)
        rate = 0.03 * (1 - step / (steps + 1)) + 0.001
        for w, g, (one, two) in zip(model.weights, model.gradient(symbols[rows], tags[rows]), moments):
            g = np.clip(g, -5, 5)
            one += 0.1 * (g - one)
            two += 0.01 * (g * g - two)
            w -= rate * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.99**step)) + 1e-6)
    return model
