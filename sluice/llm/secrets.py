"""Secrets in text: fixed patterns, and a character network that scores every candidate in its context."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.char_network import CONTEXT, CharNetwork, calibrate, encode, parts, recall_threshold
from sluice.llm.labelled_keys import labelled_windows

ASSIGN, ACCESS, HEX, LEARNED = "assign", "access", "hex", "learned"
KINDS = (ASSIGN, ACCESS, HEX, LEARNED)
#: Per kind: the pattern, the group whose length counts, and its least length.
PATTERNS = {
    ASSIGN: (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    ACCESS: (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    HEX: (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: What the network judges beside the patterns' findings: long runs of characters that keys are made of.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_HEX_RUN = re.compile(r"[0-9a-f]{24,}")  # the same findings, without a match for every short run
REPLACEMENT = "[secret]"


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


class Scanner(NamedTuple):
    """A trained network with its calibration and the threshold for candidates beyond the patterns."""

    network: CharNetwork
    scale: float
    shift: float
    threshold: float

    def scores(self, windows: list[tuple[str, str, str]]) -> np.ndarray:
        logits = self.scale * self.network.highest_logits(windows) + self.shift
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the patterns' findings, leftmost and without overlap per kind."""
    spans = []
    for kind, (pattern, group, least) in PATTERNS.items():
        for m in (_HEX_RUN if kind == HEX else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                spans.append((kind, m.start(), m.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def other_candidates(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Long runs that touch none of ``spans``, which are sorted by start."""
    out, i, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while i < len(spans) and spans[i][1] < m.end():
            reach = max(reach, spans[i][2])
            i += 1
        if reach <= m.start():
            out.append(m.span())
    return out


def window(text: str, start: int, end: int) -> tuple[str, str, str]:
    return text[max(0, start - CONTEXT) : start], text[start:end], text[end : end + CONTEXT]


def find_all(texts: list[str | None], scanner: Scanner) -> list[list[Finding]]:
    """Per text, the patterns' findings and the candidates that the network accepts, by start and kind."""
    spans, windows = [], []
    for row, text in enumerate(texts):
        text = text or ""
        own = pattern_spans(text)
        for kind, a, b in own + [(LEARNED, *c) for c in other_candidates(text, own)]:
            spans.append((row, kind, a, b))
            windows.append(window(text, a, b))
    found: list[list[Finding]] = [[] for _ in texts]
    for (row, kind, a, b), score in zip(spans, scanner.scores(windows).tolist(), strict=True):
        if kind != LEARNED or score >= scanner.threshold:
            found[row].append(Finding(kind, a, b, score))
    return [sorted(f, key=lambda x: (x.start, KINDS.index(x.kind))) for f in found]


def train(windows: list[tuple[str, str, str]], labels: np.ndarray, recall: float = 0.995, seed: int = 7) -> Scanner:
    """Fit on three quarters of the labelled windows; calibrate and set the threshold on the rest.

    Half of the training windows lose their context, so that a key is known by its own characters too.
    Of a long candidate, training sees one part, and its score is that of its highest part.
    With one label only, nothing can be learned: no candidate beyond the patterns is accepted.
    """
    network = CharNetwork(seed)
    if len(set(labels.tolist())) < 2:
        return Scanner(network, 1.0, 0.0, 1.1)
    order = np.random.default_rng(seed).permutation(len(windows))
    held, fitted = np.array_split(order, [len(order) // 4])
    shown = [windows[i] if n % 2 else ("", windows[i][1], "") for n, i in enumerate(fitted)]
    cut = [list(parts(w)) for w in shown]
    network.fit(encode([p[n % len(p)] for n, p in enumerate(cut)]), labels[fitted])
    logits = network.highest_logits([windows[i] for i in held])
    scale, shift = calibrate(logits, labels[held])
    probabilities = 1 / (1 + np.exp(-np.clip(scale * logits + shift, -30, 30)))
    return Scanner(network, scale, shift, recall_threshold(probabilities, labels[held], recall))


@cache
def default_scanner() -> Scanner:
    """The scanner trained on random keys in public formats against runs that look like keys."""
    windows, labels, _ = labelled_windows()
    return train(windows, labels)


def find_secrets(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """(doc_id, findings) for every document (doc_id, text); findings are (kind, start, end, score) in code points.

    Null and empty texts have no findings; repeated rows each have their own.  Texts of any length are
    scanned whole, null doc_ids stay, and an empty table gives no rows.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[f._asdict() for f in row] for row in find_all(batch.column(1).to_pylist(), scanner)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "findings"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, findings array<struct<kind string, start long, end long, score double>>")


def redact(text: str, findings: list[Finding]) -> str:
    """``text`` with each run of overlapping findings replaced by a fixed mark."""
    parts, at = [], 0
    for f in findings:
        if f.start >= at:
            parts += [text[at : f.start], REPLACEMENT]
        at = max(at, f.end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced, and ``n_chars``, if there, counted anew for changed texts."""
    schema, columns = docs.schema, docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = columns.index("text")
            texts = batch.column(place).to_pylist()
            clean = [redact(t, f) if f else t for t, f in zip(texts, find_all(texts, scanner), strict=True)]
            arrays = list(batch.columns)
            arrays[place] = pa.array(clean, batch.schema.field(place).type)
            if "n_chars" in columns:
                n = columns.index("n_chars")
                counts = [old if new == t else len(new) for old, new, t in zip(batch.column(n).to_pylist(), clean, texts, strict=True)]
                arrays[n] = pa.array(counts, batch.schema.field(n).type)
            yield pa.RecordBatch.from_arrays(arrays, schema=batch.schema)

    return docs.mapInArrow(run, schema)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts per pattern, a digest of the patterns' spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, default_scanner())
    joined = lambda a: F.array_join(F.transform(a, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    base = F.filter("findings", lambda f: f["kind"] != LEARNED)
    kinds = F.transform("findings", lambda f: f["kind"])
    counts = [(F.size("findings") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"))
