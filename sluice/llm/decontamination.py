"""Benchmark decontamination: SimHash of item-sized windows, multi-index Hamming search, exact similarity."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import PUNCTUATION, SHINGLE_WORDS, shingle_hashes, text_blocks, word_hashes

#: Fingerprints of 64 bits in 8 blocks.  Within 23 bits, one block differs by 2 bits at most.
RADIUS, BLOCKS = 23, 8
#: Items searched in one pass over the documents; a larger benchmark takes several passes.
PASS_ITEMS, PASS_BYTES = 8192, 16 << 20
_SEED_BITS = 20
#: Shingles of a text that are fingerprinted at once, which bounds memory for long texts.
_SPAN = 1 << 16
_BITS = np.arange(64, dtype=np.uint64)
_NEAR_BYTES = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= RADIUS // BLOCKS


class Items(NamedTuple):
    """Benchmark items of one length in words."""

    ids: list[int]
    shingles: np.ndarray  # item x shingle, sorted
    prints: np.ndarray  # item x block
    index: np.ndarray  # block x value x item: may the item lie within the radius?
    values: np.ndarray  # sorted shingles, each once per item that has it
    owners: np.ndarray  # the items of these shingles


def fingerprints(shingles: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """SimHash of ``width`` shingles from each start, as 8 bytes; a repeated shingle votes each time."""
    votes = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum(((shingles[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1, axis=0, out=votes[1:])
    return np.packbits(votes[starts + width] > votes[starts], axis=1)


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two shingle lists, each shingle weighted by its number of occurrences."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(p, minlength=len(values)) for p in (place[: len(a)], place[len(a) :]))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def ranges(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, number) for every number from each ``first`` up to its ``end``."""
    size = np.maximum(end - first, 0)
    place = np.repeat(np.arange(len(size)), size)
    return place, np.arange(len(place)) - np.repeat(np.cumsum(size) - size, size) + first[place]


def shared_windows(items: Items, shingles: np.ndarray, hits: np.ndarray, width: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, item) for every window of ``width`` shingles with at least ``least`` that the item has too.

    An item's own hits are walked along the text, so the work grows with the hits, not with windows times items.
    """
    found = shingles[hits]
    place, at = ranges(np.searchsorted(items.values, found), np.searchsorted(items.values, found, "right"))
    item, hit = items.owners[at], hits[place]
    order = np.argsort(item, kind="stable")  # hits are in order already
    item, hit = item[order], hit[order]
    if len(item) < least:
        return item[:0], item[:0]
    one, last = item[: len(item) - least + 1], hit[least - 1 :]
    near = (one == item[least - 1 :]) & (last - hit[: len(last)] < width)
    one, low, high = one[near], np.maximum(last[near] - width + 1, 0), np.minimum(hit[: len(last)][near], len(shingles) - width)
    low[1:] = np.where(one[1:] == one[:-1], np.maximum(low[1:], high[:-1] + 1), low[1:])  # each window once
    place, start = ranges(low, high + 1)
    return start, one[place]


def index_items(ids: list[int], texts: list[str]) -> dict[int, Items]:
    """Items by length in words; items without words are left out."""
    by_length: dict[int, list] = {}
    row = 0
    for block in text_blocks(pa.array(texts, pa.string())):
        words, first = word_hashes(block, PUNCTUATION)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b > a:
                by_length.setdefault(int(b - a), []).append((ids[row], shingle_hashes(words[a:b], min(SHINGLE_WORDS, b - a))))
            row += 1
    out = {}
    for n, found in sorted(by_length.items()):
        prints = np.concatenate([fingerprints(s, np.zeros(1, int), len(s)) for _, s in found])
        shingles = np.sort([s for _, s in found], axis=1)
        new = np.ones(shingles.shape, bool)
        new[:, 1:] = shingles[:, 1:] != shingles[:, :-1]
        owners, values = np.nonzero(new)[0], shingles[new]
        order = np.argsort(values, kind="stable")
        out[n] = Items([i for i, _ in found], shingles, prints, np.stack([_NEAR_BYTES[:, prints[:, k]] for k in range(BLOCKS)]), values[order], owners[order])
    return out


class Finder:
    """Finds benchmark items in texts."""

    def __init__(self, items: dict[int, Items], percent: int):
        self.items, self.percent = items, percent
        self.seeds = {}
        for k in {min(n, SHINGLE_WORDS) for n in items}:
            values = np.unique(np.concatenate([i.shingles.ravel() for n, i in items.items() if min(n, SHINGLE_WORDS) == k]))
            coarse = np.zeros(1 << _SEED_BITS, bool)
            coarse[values >> np.uint64(64 - _SEED_BITS)] = True
            self.seeds[k] = values, coarse

    def find(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, float]]:
        """(row, item id, first word, words, similarity): per text and item, the most similar window, the first of equals."""
        for block in text_blocks(column):
            words, first = word_hashes(block, PUNCTUATION)
            for k, (values, coarse) in self.seeds.items():
                shingles = shingle_hashes(words, k)
                likely = np.flatnonzero(coarse[shingles >> np.uint64(64 - _SEED_BITS)])
                place = np.minimum(np.searchsorted(values, shingles[likely]), len(values) - 1)
                hits = likely[values[place] == shingles[likely]]
                rows = np.searchsorted(first, hits, "right") - 1
                for row in np.unique(rows).tolist():
                    a, b = int(first[row]), int(first[row + 1]) - k + 1
                    if b > a:
                        own = hits[rows == row] - a
                        for found in self._in_text(shingles[a:b], own[own < b - a], k):
                            yield block.row + row, *found

    def _least(self, a: int, b: int) -> int:
        """Shingles that lists of ``a`` and ``b`` shingles share at least if they are similar enough."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def _in_text(self, shingles: np.ndarray, hits: np.ndarray, k: int) -> Iterator[tuple[int, int, int, float]]:
        for n, items in self.items.items():
            width = n - k + 1
            if min(n, SHINGLE_WORDS) != k:
                continue
            # A window this similar to an item holds at least that many of the benchmark's shingles.
            least = self._least(min(width, len(shingles)), width)
            if width > len(shingles):
                if len(hits) >= least:
                    for i in np.flatnonzero(np.isin(items.shingles, shingles).sum(axis=1) >= least).tolist():
                        similar = weighted_jaccard(shingles, items.shingles[i])
                        if 100 * similar >= self.percent:
                            yield items.ids[i], 0, len(shingles) + k - 1, similar
                continue
            start, item = shared_windows(items, shingles, hits, width, least)
            order = np.argsort(start, kind="stable")
            start, item = start[order], item[order]
            best: dict[int, tuple[float, int]] = {}
            cuts = np.searchsorted(start, np.arange(0, len(shingles) + _SPAN, _SPAN)).tolist()
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                for s, o in self._within_radius(items, shingles, start[i:j], item[i:j], width):
                    similar = weighted_jaccard(np.sort(shingles[s : s + width]), items.shingles[o])
                    if 100 * similar >= self.percent and similar > best.get(o, (0.0, 0))[0]:
                        best[o] = similar, s
            for o, (similar, s) in best.items():
                yield items.ids[o], s, n, similar

    @staticmethod
    def _within_radius(items: Items, shingles: np.ndarray, start: np.ndarray, item: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
        """The pairs of window and item whose fingerprints differ by the radius at most."""
        if not len(start):
            return
        low = int(start[0])
        windows, which = np.unique(start, return_inverse=True)
        prints = fingerprints(shingles[low : int(start[-1]) + width], windows - low, width)[which]
        near = np.zeros(len(start), bool)
        for k in range(BLOCKS):
            near |= items.index[k][prints[:, k], item]
        near[near] = np.bitwise_count(prints[near] ^ items.prints[item[near]]).sum(1) <= RADIUS
        yield from zip(start[near].tolist(), item[near].tolist(), strict=True)


def _passes(benchmark: DataFrame, percent: int) -> Iterator[Finder]:
    """The benchmark in parts of bounded size, each small enough to send to every task."""
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    n, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(-(-n * 2 // PASS_ITEMS), -(-size * 2 // PASS_BYTES))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().collect()
        if found := index_items([r.item_id for r in rows], [r.text for r in rows]):
            yield Finder(found, percent)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity) for every benchmark item found in a document.

    A window of an item's length in words is fingerprinted where it has enough of the item's 5-word
    shingles, which any similar window has.  Fingerprints within 23 of 64 bits are found by block, then
    similarity is computed over the weighted shingles.  A text shorter than an item is one window,
    compared without fingerprints.  Case and punctuation don't count.  Null and empty texts, of documents
    or items, match nothing; repeated rows match each time; an empty benchmark or table gives no rows.
    Long texts are searched whole, in time that grows with the text and the items it quotes.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"
    out = spark.createDataFrame([], schema)
    for finder in _passes(benchmark, percent):
        sent = spark.sparkContext.broadcast(finder)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                rows = [(ids[row], *found) for row, *found in sent.value.find(batch.column(1))]
                names = ["doc_id", "item_id", "first_word", "n_words", "similarity"]
                kinds = [pa.int64()] * 4 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names)

        out = out.union(docs.select("doc_id", "text").mapInArrow(run, schema))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns."""
    schema, place = docs.schema, docs.columns.index("text")
    for finder in _passes(benchmark, percent):
        sent = docs.sparkSession.sparkContext.broadcast(finder)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in sent.value.find(batch.column(place))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
