"""Token files compressed by Re-Pair: frequent id pairs become rules, and expansion lengths give random access."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.packing import slices_by_size
from sluice.llm.shared_files import read_shared, write_shared
from sluice.llm.token_ids import encoder
from sluice.session import new_run_dir, shuffle_partitions

END = 2
MAGIC = b"TOKGRAM2"
#: A file is closed once it holds this many tokens.
FILE_TOKENS = 2_000_000
#: A pair that occurs so often, without overlap, becomes a rule.
LEAST_USES = 4


class Grammar:
    """A token sequence as top-level symbols and rules; ids from ``first_rule`` on stand for pairs of symbols.

    ``lengths`` has the number of tokens behind each rule, so a place is found without expanding what
    lies before it.
    """

    def __init__(self, symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int):
        self.symbols, self.rules, self.first_rule = symbols, rules, first_rule
        self.lengths = np.concatenate([np.ones(first_rule, np.int64), lengths])
        self.ends = np.cumsum(self.lengths[symbols])

    @cached_property
    def _expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens and, one after another, all rules as tokens; and where each symbol starts there."""
        out = np.arange(self.first_rule + len(self.rules), dtype=np.uint32)
        while (paired := out >= self.first_rule).any():
            place = np.cumsum(paired + 1) - 1
            longer = np.empty(int(place[-1]) + 1, np.uint32)
            longer[place] = out
            pairs = self.rules[out[paired] - self.first_rule]
            longer[place[paired] - 1], longer[place[paired]] = pairs[:, 0], pairs[:, 1]
            out = longer
        return out, np.cumsum(self.lengths) - self.lengths

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Tokens ``start`` to ``stop``, expanding only the symbols that cover them."""
        total = int(self.ends[-1]) if len(self.ends) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.zeros(0, np.uint32)
        a, b = np.searchsorted(self.ends, [start, stop - 1], "right")
        chosen, (tokens, starts) = self.symbols[a : b + 1], self._expansions
        lengths = self.lengths[chosen]
        before = np.cumsum(lengths) - lengths
        out = tokens[np.repeat(starts[chosen] - before, lengths) + np.arange(before[-1] + lengths[-1])]
        skipped = start - int(self.ends[a] - lengths[0])
        return out[skipped : skipped + stop - start]


def _sorted_pairs(symbols: np.ndarray, places: np.ndarray, above: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of symbols (all below ``above``) that start at ascending places, in order, and where each starts."""
    bits, place_bits = above.bit_length(), len(symbols).bit_length()
    pairs = symbols[places].astype(np.uint64) << np.uint64(32) | symbols[places + 1]
    if 2 * bits + place_bits > 64:
        order = np.argsort(pairs, kind="stable")
        return pairs[order], places[order]
    # Numbers that hold pair and place sort far faster than an index does.
    low, shift = np.uint64(0xFFFFFFFF), np.uint64(place_bits)
    both = np.sort(((pairs >> np.uint64(32) << np.uint64(bits) | pairs & low) << shift) | places.astype(np.uint64))
    pairs = both >> shift
    return pairs >> np.uint64(bits) << np.uint64(32) | pairs & np.uint64((1 << bits) - 1), (both & np.uint64((1 << place_bits) - 1)).astype(np.int64)


def compress(tokens: np.ndarray) -> Grammar:
    """Replace frequent pairs by new symbols, round by round, until no pair occurs ``LEAST_USES`` times.

    A round replaces many pairs at once.  Where two of them overlap, the more frequent one wins.
    """
    symbols = tokens.astype(np.uint32)
    first = following = int(symbols.max(initial=0)) + 1
    rules, lengths = [np.zeros((0, 2), np.uint32)], np.ones(first, np.int64)
    # Where a pair starts that may be frequent.  Only pairs with a new symbol can become so later.
    open_at = np.arange(len(symbols) - 1)
    while len(open_at):
        pairs, at = _sorted_pairs(symbols, open_at, following)
        place, changes = np.arange(len(pairs)), pairs[1:] != pairs[:-1]
        # Of a run of one symbol, every other pair counts.
        new_run = np.append(True, changes | (at[1:] != at[:-1] + 1))
        counted = (place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0
        starts = np.flatnonzero(np.append(True, changes))
        uses = np.add.reduceat(counted, starts, dtype=np.int64)
        frequent = uses >= LEAST_USES
        if not frequent.any():
            break
        chosen = np.repeat(frequent, np.diff(starts, append=len(pairs)))
        open_at, counted = at[chosen], counted[chosen]
        values, uses = pairs[starts[frequent]], uses[frequent]
        rank = np.empty(len(values), np.int32)
        rank[np.argsort(uses, kind="stable")] = np.arange(1, len(values) + 1)
        at, kind, own = open_at[counted], np.repeat(np.arange(len(values)), uses), np.repeat(rank, uses)
        weight = np.zeros(len(symbols) + 1, np.int32)
        weight[at + 1] = own
        wins = (own > weight[at]) & (own > weight[at + 2])
        # A pair that others left too few places waits for a later round; the most frequent one keeps all of its own.
        won = np.bincount(kind[wins], minlength=len(values))
        wins &= won[kind] >= LEAST_USES
        used = np.flatnonzero(won >= LEAST_USES)
        names = np.zeros(len(values), np.uint32)
        names[used] = np.arange(following, following + len(used), dtype=np.uint32)
        following += len(used)
        rules.append(np.stack([values[used] >> np.uint64(32), values[used] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        lengths = np.append(lengths, lengths[rules[-1]].sum(1))
        taken = at[wins]
        symbols[taken] = names[kind[wins]]
        keep = np.ones(len(symbols), bool)
        keep[taken + 1] = False
        still = np.zeros(len(symbols), bool)
        still[open_at] = still[taken] = True
        still[np.maximum(taken - 1, 0)] = True
        symbols, still = symbols[keep], still[keep]
        open_at = np.flatnonzero(still[:-1])
    return Grammar(symbols, np.concatenate(rules), lengths[first:], first)


def to_bytes(doc_ids: list[int | None], counts: list[int], grammar: Grammar) -> bytes:
    """The file: a mark, five sizes, document ids, their token counts, rules, their lengths and symbols, all little-endian.

    The fifth size counts documents without an id, which come first.
    """
    nulls = doc_ids.count(None)
    head = np.array([len(doc_ids), len(grammar.rules), len(grammar.symbols), grammar.first_rule, nulls], "<i8")
    parts = [head, np.array([0] * nulls + doc_ids[nulls:], "<i8"), np.array(counts, "<i8"), grammar.rules.astype("<u4"),
             grammar.lengths[grammar.first_rule :].astype("<u4"), grammar.symbols.astype("<u4")]
    return MAGIC + b"".join(p.tobytes() for p in parts)


def from_bytes(data: bytes) -> tuple[pa.Array, np.ndarray, Grammar]:
    """(document ids, token counts, grammar) of a file."""
    if data[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token grammar file")
    docs, rules, symbols, first, nulls = np.frombuffer(data, "<i8", 5, len(MAGIC)).tolist()
    at = len(MAGIC) + 40
    ids, counts = np.frombuffer(data, "<i8", 2 * docs, at).reshape(2, docs)
    at += 16 * docs
    pairs = np.frombuffer(data, "<u4", 2 * rules, at).reshape(rules, 2)
    lengths = np.frombuffer(data, "<u4", rules, at + 8 * rules).astype(np.int64)
    return pa.array(ids, mask=np.arange(docs) < nulls), counts, Grammar(np.frombuffer(data, "<u4", symbols, at + 12 * rules), pairs, lengths, first)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END) -> DataFrame:
    """Write the token ids of all documents (doc_id, text) below ``folder`` in ascending doc_id order.

    Returns the files as (path, part, file, start), where ``start`` is the number of tokens before a
    file.  Texts are encoded whole, followed by ``end_id``; a null or empty text has that id only.
    Documents with equal ids follow one another in any order, those without an id come first, and texts
    of any length stay whole.  An empty table gives no files.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, keeps_spaces=False).encode, end_id.to_bytes(4, "little")
        part, attempt, files = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId(), 0
        ids: list[int] = []
        tokens: list[bytes] = []

        def close() -> pa.RecordBatch:
            nonlocal files
            path = f"{folder}/tokens/{part:06d}-{attempt}-{files:06d}.tokens"
            every = np.frombuffer(b"".join(tokens), "<u4")
            write_shared(path, to_bytes(ids, [len(t) // 4 for t in tokens], compress(every)))
            row = pa.RecordBatch.from_pylist([{"path": path, "part": part, "file": files, "tokens": len(every)}])
            files += 1
            ids.clear()
            tokens.clear()
            return row

        size = 0
        for batch in batches:
            for few in slices_by_size(batch, 1):
                for doc, found in zip(few.column(0).to_pylist(), encode(few.column(1).to_pylist()), strict=True):
                    ids.append(doc)
                    tokens.append(found + end)
                    size += len(found) // 4 + 1
                    if size >= FILE_TOKENS:
                        size = 0
                        yield close()
        if ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(shuffle_partitions(spark), F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    ordered.mapInArrow(run, "path string, part long, file long, tokens long").write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    before = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = files.groupBy("part").agg(F.sum("tokens").alias("tokens")).select("part", before(Window.orderBy("part")).alias("part_start"))
    inside = files.withColumn("inside", before(Window.partitionBy("part").orderBy("file")))
    return inside.join(parts, "part").select("path", "part", "file", (F.col("part_start") + F.col("inside")).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in the files; ``ids`` are 32-bit little-endian token ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                docs, counts, grammar = from_bytes(read_shared(row["path"]))
                ends = np.cumsum(counts)
                tokens = grammar.decode().astype("<u4")
                ids = [tokens[e - n : e].tobytes() for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([docs, pa.array(row["start"] + ends - counts), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    count = shuffle_partitions(files.sparkSession)
    return files.select("path", "start").repartition(count, "path").mapInArrow(run, "doc_id long, start long, ids binary")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back, with a checksum of their ids."""
    files = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                              new_run_dir(spark, "token_files"))
    return read_token_files(files).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
