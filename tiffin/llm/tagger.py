"""A character tagger in numpy: a bidirectional LSTM whose outputs a linear-chain CRF ties together."""

from __future__ import annotations

import numpy as np

WINDOW = 64


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _run_lstm(x: np.ndarray, w: np.ndarray, b: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states of inputs ``x`` (steps, rows, size), and what the backward pass needs."""
    size = w.shape[1] // 4
    h = c = np.zeros((x.shape[1], size), np.float32)
    states, saved = np.empty((*x.shape[:2], size), np.float32), []
    for t in range(len(x)):
        joined = np.concatenate([x[t], h], 1)
        z = joined @ w + b
        gates, g = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        before, c = c, f * c + i * g
        tanh_c = np.tanh(c)
        h = states[t] = o * tanh_c
        if keep:
            saved.append((joined, i, f, o, g, before, tanh_c))
    return states, saved


def _back_lstm(d_states: np.ndarray, w: np.ndarray, saved: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the inputs, weights and biases."""
    size = w.shape[1] // 4
    d_w, d_b = np.zeros_like(w), np.zeros(w.shape[1], np.float32)
    d_x = np.empty((*d_states.shape[:2], w.shape[0] - size), np.float32)
    d_h = d_c = np.zeros_like(d_states[0])
    for t in range(len(saved) - 1, -1, -1):
        joined, i, f, o, g, before, tanh_c = saved[t]
        d_h = d_h + d_states[t]
        d_c = d_c + d_h * o * (1 - tanh_c**2)
        d_z = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * tanh_c * o * (1 - o), d_c * i * (1 - g**2)], 1)
        d_w += joined.T @ d_z
        d_b += d_z.sum(0)
        d_joined = d_z @ w.T
        d_x[t], d_h = d_joined[:, : d_x.shape[2]], d_joined[:, d_x.shape[2] :]
        d_c = d_c * f
    return d_x, d_w, d_b


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Tags each symbol of a sequence; ``symbols`` and ``tags`` are their numbers of kinds."""

    def __init__(self, symbols: int, tags: int, embedding: int = 10, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        make = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.p = {
            "embed": make(symbols, embedding), "out": make(2 * hidden, tags), "out_b": np.zeros(tags, np.float32), "moves": np.zeros((tags, tags), np.float32),
            "w0": make(embedding + hidden, 4 * hidden), "b0": np.zeros(4 * hidden, np.float32), "w1": make(embedding + hidden, 4 * hidden), "b1": np.zeros(4 * hidden, np.float32),
        }

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        """Tag scores (rows, steps, tags) of equally long windows of symbols (rows, steps)."""
        return self._forward(windows, False)[0].transpose(1, 0, 2)

    def _forward(self, windows: np.ndarray, keep: bool) -> tuple:
        x = self.p["embed"][windows.T]
        ahead, saved0 = _run_lstm(x, self.p["w0"], self.p["b0"], keep)
        back, saved1 = _run_lstm(x[::-1], self.p["w1"], self.p["b1"], keep)
        both = np.concatenate([ahead, back[::-1]], 2)
        return both @ self.p["out"] + self.p["out_b"], both, saved0, saved1

    def _gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        scores, both, saved0, saved1 = self._forward(windows, True)
        moves, gold, steps, rows = self.p["moves"], tags.T, len(scores), np.arange(len(windows))
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, steps):
            alpha[t] = scores[t] + _log_sum(alpha[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            beta[t] = _log_sum(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)[:, None]
        d_scores = np.exp(alpha + beta - total)  # the chance of each tag, less the right one
        pairs = np.exp(alpha[:-1, :, :, None] + moves + (scores[1:] + beta[1:])[:, :, None, :] - total[None, :, :, None])
        d_moves = pairs.sum((0, 1))
        np.subtract.at(d_moves, (gold[:-1].ravel(), gold[1:].ravel()), 1)
        for t in range(steps):
            d_scores[t, rows, gold[t]] -= 1
        d_both = d_scores @ self.p["out"].T
        half = d_both.shape[2] // 2
        d_x0, d_w0, d_b0 = _back_lstm(d_both[:, :, :half], self.p["w0"], saved0)
        d_x1, d_w1, d_b1 = _back_lstm(d_both[::-1, :, half:], self.p["w1"], saved1)
        d_embed = np.zeros_like(self.p["embed"])
        np.add.at(d_embed, windows.T, d_x0 + d_x1[::-1])
        d_out = np.tensordot(both, d_scores, ((0, 1), (0, 1)))
        return {"embed": d_embed, "out": d_out, "out_b": d_scores.sum((0, 1)), "moves": d_moves, "w0": d_w0, "b0": d_b0, "w1": d_w1, "b1": d_b1}

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 240, rows: int = 64, rate: float = 0.02, seed: int = 7) -> Tagger:
        """Maximise the likelihood of the right tag sequences by Adam over random batches."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = rng.integers(0, len(windows), rows)
            for name, slope in self._gradients(windows[some], tags[some]).items():
                slope = np.clip(slope / rows, -1, 1)
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.98 * second[name] + 0.02 * slope**2
                pace = rate * min(1, 2 * (1 - step / (steps + 1)))
                self.p[name] -= (pace * first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.98**step)) + 1e-6)).astype(np.float32)
        return self

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The most likely tags for the scores (steps, tags) of one whole stretch."""
        best, back = scores[0], np.empty(scores.shape, np.int64)
        for t in range(1, len(scores)):
            ways = best[:, None] + self.p["moves"]
            back[t] = ways.argmax(0)
            best = ways.max(0) + scores[t]
        path = [int(best.argmax())]
        for t in range(len(scores) - 1, 0, -1):
            path.append(int(back[t, path[-1]]))
        return np.array(path[::-1])
