"""A small character convolutional network in numpy that scores findings in text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np

#: Characters of context on either side of a candidate, and characters of the candidate itself.
CONTEXT, CANDIDATE = 24, 48
#: A longer candidate is seen in parts that start so many characters apart: any 41 characters stand whole in one.
STRIDE = 8
LENGTH = 2 * CONTEXT + CANDIDATE
SYMBOLS, EMBEDDED, KERNEL, FILTERS = 128, 8, 5, 16


def parts(window: tuple[str, str, str]) -> Iterator[tuple[str, str, str]]:
    """The window (text before, candidate, text after), or overlapping ones that cover a candidate of over 48 characters."""
    before, candidate, after = window
    if len(candidate) <= CANDIDATE:
        yield window
        return
    text, first, last = before + candidate + after, len(before), len(before) + len(candidate) - CANDIDATE
    for a in [*range(first, last, STRIDE), last]:
        yield text[max(0, a - CONTEXT) : a], text[a : a + CANDIDATE], text[a + CANDIDATE : a + CANDIDATE + CONTEXT]


def encode(windows: list[tuple[str, str, str]]) -> np.ndarray:
    """(text before, candidate, text after) as character codes; the part within the candidate is shifted by 128.

    Characters outside ASCII share one code, and missing ones are 0.  Candidates have at most 48
    characters; ``parts`` cuts longer ones.
    """
    out = np.zeros((len(windows), LENGTH), np.int64)
    for row, (before, candidate, after) in zip(out, windows, strict=True):
        before, after = before[-CONTEXT:], after[:CONTEXT]
        codes = np.array([min(ord(c), SYMBOLS - 1) for c in before + candidate + after], np.int64)
        codes[len(before) : len(before) + len(candidate)] += SYMBOLS
        row[: len(codes)] = codes
    return out


class CharNetwork:
    """Embedding, one convolution, maximum and mean over positions, one logistic output."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, (2 / shape[0]) ** 0.5, shape).astype(np.float32)
        self.weights = {"embed": rng.normal(0, 0.5, (2 * SYMBOLS, EMBEDDED)).astype(np.float32), "kernel": draw(KERNEL * EMBEDDED, FILTERS),
                        "bias": np.zeros(FILTERS, np.float32), "out": draw(2 * FILTERS, 1)[:, 0], "shift": np.zeros(1, np.float32)}

    def _forward(self, codes: np.ndarray) -> tuple:
        w = self.weights
        embedded = w["embed"][codes]
        steps = LENGTH - KERNEL + 1
        patches = np.concatenate([embedded[:, k : k + steps] for k in range(KERNEL)], axis=2)
        active = np.maximum(patches @ w["kernel"] + w["bias"], 0)
        pooled = np.concatenate([active.max(axis=1), active.mean(axis=1)], axis=1)
        return patches, active, pooled, pooled @ w["out"] + w["shift"]

    def logits(self, codes: np.ndarray, batch: int = 1024) -> np.ndarray:
        parts = [self._forward(codes[i : i + batch])[3] for i in range(0, len(codes), batch)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def highest_logits(self, windows: list[tuple[str, str, str]], batch: int = 1024) -> np.ndarray:
        """Per window, the highest logit of its parts."""
        best = np.full(len(windows), -np.inf, np.float32)
        every = ((row, part) for row, window in enumerate(windows) for part in parts(window))
        while some := list(islice(every, batch)):
            np.maximum.at(best, [row for row, _ in some], self.logits(encode([part for _, part in some])))
        return best

    def _gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        patches, active, pooled, logits = self._forward(codes)
        error = (1 / (1 + np.exp(-logits)) - labels) / len(labels)
        back = error[:, None] * w["out"]
        n, steps, _ = active.shape
        d = np.repeat(back[:, None, FILTERS:] / steps, steps, axis=1)
        rows, cols = np.ogrid[:n, :FILTERS]
        d[rows, active.argmax(axis=1), cols] += back[:, :FILTERS]
        d *= active > 0
        d_patches = d @ w["kernel"].T
        d_embed = np.zeros_like(w["embed"])
        for k in range(KERNEL):
            np.add.at(d_embed, codes[:, k : k + steps], d_patches[:, :, k * EMBEDDED : (k + 1) * EMBEDDED])
        return {"embed": d_embed, "kernel": np.tensordot(patches, d, ((0, 1), (0, 1))), "bias": d.sum(axis=(0, 1)),
                "out": pooled.T @ error, "shift": error.sum(keepdims=True)}

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 8, rate: float = 0.01, batch: int = 64, seed: int = 7) -> CharNetwork:
        """Adam on the logistic loss."""
        rng, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for i in range(0, len(order), batch):
                step += 1
                for k, g in self._gradients(codes[order[i : i + batch]], labels[order[i : i + batch]]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    self.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
        return self


def calibrate(logits: np.ndarray, labels: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """(scale, shift) that turn logits into probabilities, fitted on rows that the network has not seen."""
    scale, shift = 1.0, 0.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(scale * logits + shift, -30, 30))) - labels
        scale -= 0.1 * float((error * logits).mean())
        shift -= 0.1 * float(error.mean())
    return max(scale, 1e-3), shift


def recall_threshold(probabilities: np.ndarray, labels: np.ndarray, recall: float) -> float:
    """The highest threshold that still finds the share ``recall`` of true findings."""
    true = np.sort(probabilities[labels > 0])
    return float(true[int((1 - recall) * len(true))]) if len(true) else 1.0
