"""A small character tagger: bidirectional LSTM with a CRF on top, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


class CharTagger:
    """Tags windows of characters; inputs are (windows, length) arrays of character codes."""

    def __init__(self, codes: int, tags: int, hidden: int = 20, seed: int = 7):
        rng = np.random.default_rng(seed)
        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 1 / np.sqrt(shape[0]), shape)

        self.hidden = hidden
        self.weights = {"out": draw(2 * hidden, tags), "bias": np.zeros(tags), "next": np.zeros((tags, tags))}
        for side in ("left", "right"):
            start = np.zeros(4 * hidden)
            start[hidden:2 * hidden] = 1  # remember at first
            self.weights |= {f"{side}.in": rng.normal(0, 0.3, (codes, 4 * hidden)), f"{side}.back": draw(hidden, 4 * hidden),
                             f"{side}.bias": start}

    def _run(self, side: str, x: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States after each character, reading towards the end; ``kept`` gets what the gradient needs."""
        w, n = self.weights, self.hidden
        given = w[f"{side}.in"][x] + w[f"{side}.bias"]
        h = c = np.zeros((len(x), n), given.dtype)
        states = np.empty((*x.shape, n), given.dtype)
        for t in range(x.shape[1]):
            z = given[:, t] + h @ w[f"{side}.back"]
            gates, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            before = (h, c)
            c = f * c + i * new
            squashed = np.tanh(c)
            h = o * squashed
            states[:, t] = h
            if kept is not None:
                kept.append((i, f, o, new, squashed, *before))
        return states

    def _run_gradient(self, side: str, x: np.ndarray, kept: list, wanted: np.ndarray, grads: dict) -> None:
        back = self.weights[f"{side}.back"]
        dh = dc = np.zeros_like(wanted[:, 0])
        d_in, d_back = np.zeros_like(self.weights[f"{side}.in"]), np.zeros_like(back)
        for t in reversed(range(x.shape[1])):
            i, f, o, new, squashed, h_before, c_before = kept[t]
            dh = dh + wanted[:, t]
            dc = dc + dh * o * (1 - squashed ** 2)
            dz = np.concatenate([dc * new * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o),
                                 dc * i * (1 - new ** 2)], axis=1)
            np.add.at(d_in, x[:, t], dz)
            d_back += h_before.T @ dz
            dh, dc = dz @ back.T, dc * f
        grads |= {f"{side}.in": d_in, f"{side}.back": d_back, f"{side}.bias": d_in.sum(axis=0)}

    def emissions(self, x: np.ndarray, training: bool = False) -> tuple[np.ndarray, tuple]:
        """The score of every tag at each character, and what the gradient needs of it.

        The steps of both runs, many times the size of the scores, are kept only for training.
        """
        kept_left, kept_right = ([], []) if training else (None, None)
        left, right = self._run("left", x, kept_left), self._run("right", x[:, ::-1], kept_right)
        both = np.concatenate([left, right[:, ::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], (both, kept_left, kept_right)

    def gradient(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log likelihood per window, and its gradient."""
        score, (both, kept_left, kept_right) = self.emissions(x, training=True)
        step, (rows, length, kinds) = self.weights["next"], score.shape
        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            ahead[:, t] = score[:, t] + _log_sum(ahead[:, t - 1, :, None] + step, 1)
            s = length - 1 - t
            behind[:, s] = _log_sum(step + (score[:, s + 1] + behind[:, s + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        each = np.arange(rows)[:, None], np.arange(length)[None, :], tags
        true = score[each].sum() + step[tags[:, :-1], tags[:, 1:]].sum()
        d_score = np.exp(ahead + behind - total[:, None, None])
        d_score[each] -= 1
        pairs = np.exp(ahead[:, :-1, :, None] + step + (score + behind)[:, 1:, None, :] - total[:, None, None, None]).sum(axis=(0, 1))
        np.add.at(pairs, (tags[:, :-1], tags[:, 1:]), -1)
        grads = {"next": pairs, "out": np.tensordot(both, d_score, ((0, 1), (0, 1))), "bias": d_score.sum(axis=(0, 1))}
        d_both = d_score @ self.weights["out"].T
        self._run_gradient("left", x, kept_left, d_both[:, :, :self.hidden], grads)
        self._run_gradient("right", x[:, ::-1], kept_right, d_both[:, ::-1, self.hidden:], grads)
        return float(total.sum() - true) / rows, {k: g / rows for k, g in grads.items()}

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.01, seed: int = 7) -> float:
        """Train with Adam on random batches; returns the mean loss of the last twenty."""
        rng, losses = np.random.default_rng(seed), []
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            loss, grads = self.gradient(x[rows], tags[rows])
            losses.append(loss)
            scale = np.float32(min(1, 5 / (np.sqrt(sum((g ** 2).sum() for g in grads.values())) + 1e-9)))
            for k, g in grads.items():
                g = g * scale
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                now = rate * (1 - 0.9 * step / steps) / (1 - 0.9 ** step)
                self.weights[k] = self.weights[k] - now * mean[k] / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
        return float(np.mean(losses[-20:]))

    def path(self, score: np.ndarray) -> np.ndarray:
        """The most probable tags of each row as a whole, from its scores (rows, length, tags)."""
        best, came = score[:, 0], []
        for t in range(1, score.shape[1]):
            ways = best[:, :, None] + self.weights["next"]
            came.append(ways.argmax(axis=1).astype(np.int8))
            best = ways.max(axis=1) + score[:, t]
        path = [best.argmax(axis=1)]
        for back in reversed(came):
            path.append(back[np.arange(len(score)), path[-1]])
        return np.stack(path[::-1], axis=1)
