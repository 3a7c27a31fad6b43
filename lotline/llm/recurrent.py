"""A gated recurrent network over word ids with a class-factored output softmax.

Ids 0 to V - 1 are words in order of their count, id V stands for all others.
An id's probability is that of its class times its share within the class;
classes hold about sqrt(V) neighbouring ids, and id V is a class of its own.
Id 0 ends a text, and the input before a text's first word.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

HIDDEN, STREAMS, WINDOW = 24, 256, 32
STEPS = 64  # windows that a small batch of texts is cut into, at least


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    def __init__(self, counts: np.ndarray, seed: int = 1):
        """``counts``: how often each of the V + 1 ids occurs."""
        self.n = len(counts) - 1
        self.width = max(1, int(np.ceil(np.sqrt(self.n))))
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        p = (counts + 0.5) / (counts + 0.5).sum()
        by_class = np.add.reduceat(p, [*range(0, self.n, self.width), self.n])
        self.w = {"input": draw(self.n + 1, 3 * HIDDEN), "state": draw(HIDDEN, 3 * HIDDEN),
                  "class": draw(HIDDEN, len(by_class)), "class_bias": np.log(by_class).astype(np.float32),
                  "word": draw(self.n + 1, HIDDEN), "word_bias": np.log(p).astype(np.float32)}

    def step(self, x: np.ndarray, h: np.ndarray):
        a, k = h @ self.w["state"], HIDDEN
        zr = sigmoid(x[:, :2 * k] + a[:, :2 * k])
        z, r = zr[:, :k], zr[:, k:]
        new = np.tanh(x[:, 2 * k:] + r * a[:, 2 * k:])
        return new + z * (h - new), z, r, new, a[:, 2 * k:]

    def output(self, h: np.ndarray, target: np.ndarray, grad: dict | None = None):
        """Natural log probability of each target; with ``grad``, adds to it and
        returns the gradient of the mean negative log probability for ``h`` too."""
        w, rows = self.w, np.arange(len(h))
        own = np.where(target == self.n, w["class"].shape[1] - 1, target // self.width)
        e = np.exp(h @ w["class"] + w["class_bias"])
        total = e.sum(1)
        log_p = np.log(e[rows, own] / total)
        back = None
        if grad is not None:
            d = e / total[:, None]
            d[rows, own] -= 1
            d /= len(h)
            grad["class"], grad["class_bias"], back = h.T @ d, d.sum(0), d @ w["class"].T
        order = np.argsort(own.astype(np.uint16), kind="stable")
        cuts = np.searchsorted(own[order], np.arange(w["class"].shape[1]))
        for c, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):  # the last class has one member
            if a == b:
                continue
            at, lo, hi = order[a:b], c * self.width, min(self.n, (c + 1) * self.width)
            hc, k = h[at], np.arange(b - a)
            e = np.exp(hc @ w["word"][lo:hi].T + w["word_bias"][lo:hi])
            total, inside = e.sum(1), target[at] - lo
            log_p[at] += np.log(e[k, inside] / total)
            if grad is not None:
                d = e / total[:, None]
                d[k, inside] -= 1
                d /= len(h)
                grad["word"][lo:hi], grad["word_bias"][lo:hi] = d.T @ hc, d.sum(0)
                back[at] += d @ w["word"][lo:hi]
        return log_p, back

    def train(self, batches: Iterable[np.ndarray], rate: float = 0.01) -> int:
        """Truncated backpropagation through time over each batch of texts laid
        end to end; returns the number of ids. The last stream is filled up from
        the batch's start, so that every id is learned from."""
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        steps = seen = 0
        for ids in batches:
            if not len(ids):
                continue
            seen += len(ids)
            streams = int(np.clip(len(ids) // (WINDOW * STEPS), 1, STREAMS))
            length = -(-len(ids) // streams)
            y = np.resize(ids, streams * length).reshape(streams, length).T
            x = np.concatenate([[0], np.resize(ids, streams * length)[:-1]]).reshape(streams, length).T
            h = np.zeros((streams, HIDDEN), np.float32)
            for t in range(0, length, WINDOW):
                grad, h = self.window(x[t:t + WINDOW], y[t:t + WINDOW], h)
                steps += 1
                size = np.sqrt(sum(float(np.vdot(g, g)) for _, g in grad.values()))
                scale = np.float32(rate * np.sqrt(1 - 0.99 ** steps) / (1 - 0.9 ** steps))
                for k, (at, g) in grad.items():
                    g *= np.float32(min(1.0, 1 / (size + 1e-9)))
                    m, v = (old[at] for old in moments[k])
                    m += np.float32(0.1) * (g - m)
                    v += np.float32(0.01) * (g * g - v)
                    moments[k][0][at], moments[k][1][at] = m, v
                    self.w[k][at] -= scale * m / (np.sqrt(v) + np.float32(1e-8))
        return seen

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([v.ravel() for v in self.w.values()])

    def load(self, flat: np.ndarray) -> None:
        """Takes over weights that :meth:`flat` gave."""
        ends = np.cumsum([v.size for v in self.w.values()])
        self.w = {k: part.reshape(v.shape).copy() for (k, v), part in zip(self.w.items(), np.split(flat, ends[:-1]))}

    def window(self, x: np.ndarray, y: np.ndarray, h: np.ndarray):
        """Gradients over one window, each with the rows it is for, and the state
        that the next window carries on."""
        inputs, kept, states = self.w["input"][x], [], []
        for t in range(len(x)):
            h = h * (x[t] != 0)[:, None]  # a new text starts without memory
            after, *gates = self.step(inputs[t], h)
            kept.append((h, *gates))
            states.append(after)
            h = after
        grad = {"word": np.zeros_like(self.w["word"]), "word_bias": np.zeros_like(self.w["word_bias"])}
        back = self.output(np.concatenate(states), y.ravel(), grad)[1].reshape(len(x), len(h), HIDDEN)
        d_in = np.empty_like(inputs)
        grad["state"], d = np.zeros_like(self.w["state"]), 0
        for t in reversed(range(len(x))):
            before, z, r, new, memory = kept[t]
            d = d + back[t]
            d_new = d * (1 - z) * (1 - new * new)
            d_zr = [d * (before - new) * z * (1 - z), d_new * memory * r * (1 - r)]
            gate = np.concatenate([*d_zr, d_new * r], 1)
            grad["state"] += before.T @ gate
            d_in[t] = np.concatenate([*d_zr, d_new], 1)
            d = (d * z + gate @ self.w["state"].T) * (x[t] != 0)[:, None]
        order = np.argsort(x.ravel(), kind="stable")
        ids, first = np.unique(x.ravel()[order], return_index=True)
        rows = {k: (slice(None), g) for k, g in grad.items()}
        rows["input"] = ids, np.add.reduceat(d_in.reshape(-1, d_in.shape[-1])[order], first)
        return rows, h

    def score(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Natural log probability of each whole text, given by its ids up to
        its end; the state is carried from window to window."""
        n = np.diff(bounds)
        order = np.argsort(-n, kind="stable")
        longest, start = n[order], bounds[:-1][order]
        total = np.zeros(len(n))
        h = np.zeros((len(n), HIDDEN), np.float32)
        for t in range(0, int(n.max(initial=0)), WINDOW):
            m = int(np.searchsorted(-longest, -t, "left"))  # texts that go on
            steps = min(WINDOW, int(longest[0]) - t)
            place = start[:m] + t + np.arange(steps)[:, None]
            inside = t + np.arange(steps)[:, None] < longest[:m]
            place = np.minimum(place, len(ids) - 1)
            before = np.where(place > start[:m], ids[place - 1], 0)
            states, h = np.empty((steps, m, HIDDEN), np.float32), h[:m]
            for k in range(steps):
                h = states[k] = self.step(self.w["input"][before[k]], h)[0]
            total[:m] += np.bincount(np.nonzero(inside)[1], self.output(states[inside], ids[place[inside]])[0], m)
        out = np.empty(len(n))
        out[order] = total
        return out
