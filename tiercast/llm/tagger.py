"""A character-level bidirectional LSTM with CRF transitions, in NumPy.

It labels every character of fixed windows as outside a span, first in one, or
further inside one. Fitting maximises the likelihood of labelled windows;
decoding finds the best sequence of labels.
"""

from __future__ import annotations

import numpy as np

PAD, DIGIT, SPACE, LETTER, OTHER = 0, 1, 2, 3, 4
#: Characters seen alike: padding, digits, white space, letters beyond a-z, all others; then a-z and ASCII marks one by one.
_OWN = "abcdefghijklmnopqrstuvwxyz" + "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_IDS = {c: i for i, c in enumerate(_OWN, 5)} | {c.upper(): i for i, c in enumerate(_OWN, 5) if c.isalpha()}
KNOWN = len(_OWN) + 5


def character_ids(text: str) -> np.ndarray:
    return np.array([_IDS.get(c) or (DIGIT if c.isdigit() else SPACE if c.isspace() else LETTER if c.isalpha() else OTHER)
                     for c in text], dtype=np.int8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Tagger:
    """Labels 0 (outside), 2k + 1 (first character of kind k) and 2k + 2 (its other characters)."""

    def __init__(self, kinds: int, hidden: int = 24, seed: int = 1):
        rng, labels = np.random.default_rng(seed), 2 * kinds + 1
        draw = lambda *shape, size: rng.normal(0, size, shape).astype(np.float32)
        # The first axis is the reading direction; gates stand in the order input, forget, output, new content.
        self.weights = {
            "enter": draw(2, KNOWN, 4 * hidden, size=0.3), "again": draw(2, hidden, 4 * hidden, size=hidden**-0.5),
            "leave": draw(2 * hidden, labels, size=0.2), "prior": np.zeros(labels, np.float32),
            "follow": np.zeros((labels, labels), np.float32)}
        self.weights["enter"][..., hidden:2 * hidden] += 1

    def _read(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Score of each label at each place of windows (n, length), the states behind them, and what training needs."""
        w = self.weights
        size = w["again"].shape[1]
        entering = np.stack([w["enter"][0][ids], w["enter"][1][ids[:, ::-1]]])
        h = c = np.zeros((2, len(ids), size), np.float32)
        states, steps = np.empty((*entering.shape[:3], size), np.float32), []
        for t in range(ids.shape[1]):
            z = entering[:, :, t] + h @ w["again"]
            gates, new = _sigmoid(z[..., :3 * size]), np.tanh(z[..., 3 * size:])
            i, f, o = gates[..., :size], gates[..., size:2 * size], gates[..., 2 * size:]
            before = c
            c = f * before + i * new
            bent = np.tanh(c)
            steps.append((h, before, i, f, o, new, bent))
            h = o * bent
            states[:, :, t] = h
        both = np.concatenate([states[0], states[1][:, ::-1]], axis=2)
        return both @ w["leave"] + w["prior"], both, steps

    def _gradient(self, ids: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, (n, length) = self.weights, ids.shape
        scores, both, steps = self._read(ids)
        # Label probabilities by the forward and backward passes of the CRF, scaled at each place.
        odds, follow = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(w["follow"])
        ahead, behind = np.empty_like(odds), np.ones_like(odds)
        for t in range(length):
            ahead[:, t] = odds[:, t] if t == 0 else (ahead[:, t - 1] @ follow) * odds[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(length - 1, 0, -1):
            behind[:, t - 1] = (behind[:, t] * odds[:, t]) @ follow.T
            behind[:, t - 1] /= behind[:, t - 1].sum(axis=1, keepdims=True)
        sure = ahead * behind
        sure /= sure.sum(axis=2, keepdims=True)
        left, right = ahead[:, :-1].reshape(n * (length - 1), -1), (behind * odds)[:, 1:].reshape(n * (length - 1), -1)
        pairs = (left / ((left @ follow) * right).sum(axis=1, keepdims=True)).T @ right * follow
        np.subtract.at(pairs, (labels[:, :-1], labels[:, 1:]), 1)
        error = sure
        error[np.arange(n)[:, None], np.arange(length), labels] -= 1

        slope = {"follow": pairs, "prior": error.sum(axis=(0, 1)), "leave": np.tensordot(both, error, ((0, 1), (0, 1))),
                 "again": np.zeros_like(w["again"])}
        back = error @ w["leave"].T
        size = w["again"].shape[1]
        back = np.stack([back[..., :size], back[:, ::-1, size:]])
        entered = np.empty((2, n, length, 4 * size), np.float32)
        dh = dc = np.zeros((2, n, size), np.float32)
        for t in range(length - 1, -1, -1):
            h, before, i, f, o, new, bent = steps[t]
            dh = dh + back[:, :, t]
            dc = dc + dh * o * (1 - bent**2)
            dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new**2)], axis=2)
            entered[:, :, t] = dz
            slope["again"] += h.transpose(0, 2, 1) @ dz
            dh, dc = dz @ w["again"].transpose(0, 2, 1), dc * f
        seen = np.eye(KNOWN, dtype=np.float32)
        slope["enter"] = np.stack([seen[x].reshape(-1, KNOWN).T @ e.reshape(n * length, -1)
                                   for x, e in zip((ids, ids[:, ::-1]), entered, strict=True)])
        return {name: x / n for name, x in slope.items()}

    def fit(self, ids: np.ndarray, labels: np.ndarray, rounds: int = 1, batch: int = 16, pace: float = 0.03, seed: int = 1) -> Tagger:
        """Learn windows (n, length) of character ids and their labels."""
        rng, step = np.random.default_rng(seed), 0
        mean, spread = ({name: np.zeros_like(x) for name, x in self.weights.items()} for _ in range(2))
        total = rounds * -(-len(ids) // batch)
        for _ in range(rounds):
            order = rng.permutation(len(ids))
            for at in range(0, len(ids), batch):
                own, step = order[at:at + batch], step + 1
                for name, slope in self._gradient(ids[own], labels[own]).items():
                    slope = np.clip(slope, -5, 5)
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    spread[name] = 0.99 * spread[name] + 0.01 * slope**2
                    move = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-6)
                    self.weights[name] = (self.weights[name] - pace * (1 - step / (total + 1)) * move).astype(np.float32)
        return self

    def spans(self, ids: np.ndarray) -> list[list[tuple[int, int, int, float]]]:
        """(start, end, kind, score) of the spans in each window; the score is how far they beat 'outside'."""
        scores, _, _ = self._read(ids)
        n, length, labels = scores.shape
        follow = self.weights["follow"].copy()
        inside = np.arange(2, labels, 2)
        for k in inside:  # a span goes on only where it began
            follow[[x for x in range(labels) if x not in (k - 1, k)], k] = -1e4
        best, came = scores[:, 0].copy(), np.zeros((n, length, labels), np.int8)
        best[:, inside] = -1e4
        for t in range(1, length):
            ways = best[:, :, None] + follow
            came[:, t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[:, t]
        path = np.empty((n, length), np.int8)
        path[:, -1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            path[:, t - 1] = came[np.arange(n), t, path[:, t]]
        found = [[] for _ in range(n)]
        for row, start in zip(*np.nonzero(path % 2 == 1), strict=True):
            end = start + 1
            while end < length and path[row, end] == path[row, start] + 1:
                end += 1
            own = scores[row, start:end]
            gain = float((own[np.arange(end - start), path[row, start:end]] - own[:, 0]).sum())
            found[row].append((int(start), int(end), int(path[row, start]) // 2, gain))
        return found
