"""Benchmark search against brute force over all windows and items; texts are made up."""

import time
from collections import Counter

import numpy as np
import pyarrow as pa

from sluice.llm import decontamination as d


def similarity(a, b):
    a, b = (Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in (a, b))
    return (a & b).total() / (a | b).total()


def found_in(texts, items):
    finder = d.Finder(d.index_items(list(range(len(items))), [" ".join(i) for i in items]), 80)
    return {(row, item): (start, n, round(s, 9)) for row, item, start, n, s in finder.find(pa.array([" ".join(t) for t in texts]))}


def test_windows_equal_brute_force():
    rng = np.random.default_rng(6)
    words = [f"w{i}" for i in range(3000)]
    items = [list(rng.choice(words, n)) for n in rng.integers(16, 60, 40)]
    items += [items[0][:], [*items[1][:-1], "other"], ["same"] * 20]  # equal and nearly equal items, one repeated word
    texts = []
    for k in range(60):
        text = list(rng.choice(words, rng.integers(0, 80)))
        for i in rng.integers(0, len(items), k % 4):
            part = items[i][:]
            for j in rng.integers(0, len(part), k % 3):
                part[j] = "changed"
            text += part + list(rng.choice(words, k % 7))
        texts.append(text)
    want = {}
    for row, text in enumerate(texts):
        for i, item in enumerate(items):
            n = min(len(item), len(text))
            scored = [(similarity(text[s : s + n], item), -s) for s in range(len(text) - n + 1)] if text else []
            best, start = max(scored, default=(0, 0))
            if best >= 0.8:
                want[row, i] = (-start, n, round(best, 9))
    assert found_in(texts, items) == want and len(want) > 30


def test_text_that_quotes_the_benchmark_takes_time_in_proportion():
    rng = np.random.default_rng(7)
    items = [[f"w{i}" for i in rng.integers(0, 50_000, 40)] for _ in range(4000)]
    start = time.process_time()
    found = found_in([[w for item in items for w in item]], items)
    assert len(found) == 4000 and all(s == 1 for *_, s in found.values())
    assert time.process_time() - start < 60
