"""Byte-pair encoding by guess and check, and decoding.

Merging a word pair by pair is slow.  Most words come out as the longest vocabulary entries from left
to right, so those are taken as a guess.  A guess is right exactly if each two neighbours would stay
apart when merged alone, which is checked for all distinct pairs of a batch at once.  Only words with a
pair that fails are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts encoded at once, and words kept from batch to batch; both bound a task's memory.
_TEXTS = 512
_KNOWN = 400_000
#: Longer words are merged without a guess and not kept.
_LONG_WORD = 1000
_NEVER = np.iinfo(np.int64).max
#: White space; Python's own class has four control characters more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The words of byte-level vocabularies: contractions, then letters, digits or other marks after at most one space, then white space.
_WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
_vocabularies: dict[str, Vocabulary] = {}


def _byte_letters() -> dict[str, int]:
    """The printable letters by which vocabulary files of this kind write bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens and merges of a byte-level tokenizer file in JSON form, read from any store Arrow can open.

    Raises ValueError for a file of another kind, so that no text is encoded by rules it does not follow.
    """

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        with store.open_input_stream(name) as source:
            file = json.loads(source.read())
        model, before = file["model"], file["pre_tokenizer"] or {}
        added = file["added_tokens"]
        if (model["type"] != "BPE" or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"] or file["normalizer"]
                or model["dropout"] or model["ignore_merges"] or any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in added)):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        letters = _byte_letters()
        self.markers = {a["content"]: a["id"] for a in added}
        self.ids = {bytes(map(letters.__getitem__, t)): i for t, i in model["vocab"].items() if t not in self.markers}
        size = max([*self.ids.values(), *self.markers.values()]) + 1
        self.tokens = [b""] * size
        for token, i in self.ids.items():
            self.tokens[i] = token
        for marker, i in self.markers.items():
            self.tokens[i] = marker.encode()
        self.longest = max(map(len, self.ids))
        self.bytes = [self.ids[bytes([b])] for b in range(256)]
        # What each token is merged from, and when; single bytes are there from the start.
        self.left, self.right, self.born = np.arange(size), np.arange(size), np.full(size, -1)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        vocab = model["vocab"]
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocab[a], vocab[b]), vocab[a + b]
            self.merges.setdefault(pair, (rank, whole))
            if self.born[whole] < 0:
                self.left[whole], self.right[whole], self.born[whole] = *pair, rank
        self.size = size
        keys = np.array([a * size + b for a, b in self.merges])
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], _NEVER)
        self.pair_ranks = np.append(np.array([r for r, _ in self.merges.values()])[order], _NEVER)
        self.words = regex.compile(_WORDS)
        self.marked = regex.compile("(" + "|".join(map(regex.escape, sorted(self.markers, key=len, reverse=True))) + ")") if self.markers else None
        self.known: dict[str, bytes] = {}

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of token ``a`` and then ``b`` gives these two tokens again, per pair.

        Goes back in time: the later of the two tokens at the border is taken apart, until single bytes
        are left.  The pair fails if the two could have merged before either merged with another.
        """
        apart = np.ones(len(a), bool)
        at, a, b = np.arange(len(a)), a.copy(), b.copy()
        until_a, until_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(at):
            keys = a * self.size + b
            place = np.searchsorted(self.pair_keys, keys)
            rank = np.where(self.pair_keys[place] == keys, self.pair_ranks[place], _NEVER)
            # Of equal merges the left one comes first.
            joined = (rank < until_a) & (rank <= until_b) & (rank < _NEVER)
            apart[at[joined]] = False
            born_a, born_b = self.born[a], self.born[b]
            go = ~joined & ((born_a >= 0) | (born_b >= 0))
            later = born_a > born_b
            until_a, until_b = np.where(later, born_a, until_a)[go], np.where(later, until_b, born_b)[go]
            a, b, at = np.where(later, self.right[a], a)[go], np.where(later, b, self.left[b])[go], at[go]
        return apart

    def longest_tokens(self, word: bytes) -> list[int]:
        """The longest vocabulary entry at each place, from left to right."""
        found, start, ids = [], 0, self.ids
        while start < len(word):
            end = min(len(word), start + self.longest)
            while (token := ids.get(word[start:end])) is None:
                end -= 1
            found.append(token)
            start = end
        return found

    def merge(self, word: bytes) -> list[int]:
        """The tokens of a word by its merges, lowest rank first and of equal ones the left one first."""
        ids, merges = [self.bytes[b] for b in word], self.merges
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = [(m[0], i, m[1], ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (m := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(waiting)
        while waiting:
            _, i, whole, a, b = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of the two has merged with another since
            ids[i], ids[j], after[i] = whole, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                if m := merges.get((whole, ids[after[i]])):
                    heapq.heappush(waiting, (m[0], i, m[1], whole, ids[after[i]]))
            if before[i] >= 0 and (m := merges.get((ids[before[i]], whole))):
                heapq.heappush(waiting, (m[0], before[i], m[1], ids[before[i]], whole))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, 32 bits each and little-endian."""
        data = [w.encode() for w in words]
        guesses = [self.longest_tokens(w) if len(w) <= _LONG_WORD else self.merge(w) for w in data]
        flat = np.array([t for g in guesses for t in g], np.int64)
        ends = np.cumsum([len(g) for g in guesses])
        pairs = flat[:-1] * self.size + flat[1:]
        pairs[ends[:-1] - 1] = -1  # these two belong to different words
        distinct, which = np.unique(pairs, return_inverse=True)
        fails = ~self.stay_apart(distinct // self.size, distinct % self.size) & (distinct >= 0)
        for i in np.unique(np.searchsorted(ends, np.flatnonzero(fails[which]), "right")).tolist():
            if len(data[i]) <= _LONG_WORD:
                guesses[i] = self.merge(data[i])
        return [array("I", g).tobytes() for g in guesses]

    def _split(self, text: str) -> list[str]:
        if self.marked is None or not self.marked.search(text):
            return self.words.findall(text)
        return [w for part in self.marked.split(text) for w in ([part] if part in self.markers else self.words.findall(part))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, 32 bits each and little-endian; none for a null or empty one."""
        split = [self._split(t or "") for t in texts]
        if len(self.known) > _KNOWN:
            self.known = {}
        known = self.known or {m: array("I", [i]).tobytes() for m, i in self.markers.items()}
        new = [w for w in set().union(*split) if w not in known]
        if new:
            known.update(zip(new, self.encode_words(new), strict=True))
        out = [b"".join(map(known.__getitem__, words)) for words in split]
        for w in new:
            if len(w) > _LONG_WORD:
                del known[w]
        self.known = known
        return out

    def decode(self, ids: bytes) -> str:
        """The text of ids, markers included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, array("I", ids))).decode("utf-8", "replace")


def vocabulary(path: str) -> Vocabulary:
    """The process's own vocabulary of a file, kept from task to task."""
    if path not in _vocabularies:
        _vocabularies[path] = Vocabulary(path)
    return _vocabularies[path]


def _mapped(docs: DataFrame, column: str, call, names: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assert sys.byteorder == "little"
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(start, _TEXTS)
                yield pa.RecordBatch.from_arrays([part.column(0), *call(part.column(1).to_pylist())], [n.split()[0] for n in names.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), column).mapInArrow(run, names)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, n_tokens) for every row of ``docs`` (doc_id, text), encoded whole by the file ``tokenizer``.

    ``ids`` are 32-bit little-endian token ids.  A marker of the vocabulary that stands in a text becomes
    its own id.  A null or empty text has no ids, repeated rows and null doc_ids stay as they are, an empty
    table gives no rows, and other columns are ignored.  Memory follows the longest single text.
    """
    def call(texts: list[str | None]) -> list[pa.Array]:
        ids = vocabulary(tokenizer).encode(texts)
        return [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]

    return _mapped(docs, "text", call, "doc_id long, ids binary, n_tokens long")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, text) for every row of ``encoded`` (doc_id, ids); null ids give an empty text."""
    def call(ids: list[bytes | None]) -> list[pa.Array]:
        return [pa.array([vocabulary(tokenizer).decode(i or b"") for i in ids], pa.string())]

    return _mapped(encoded, "ids", call, "doc_id long, text string")


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of its decimal ids and of the decoded text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def call(texts: list[str | None]) -> list[pa.Array]:
        vocab = vocabulary(tokenizer)
        ids = vocab.encode(texts)
        listed = [",".join(map(str, array("I", i))).encode() for i in ids]
        digests = [[hashlib.sha256(x).hexdigest() for x in column] for column in (listed, [vocab.decode(i).encode() for i in ids])]
        return [pa.array([len(i) // 4 for i in ids], pa.int64()), *map(pa.array, digests)]

    return _mapped(spark.read.parquet(f"{folder}/documents.parquet"), "text", call,
                   "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
