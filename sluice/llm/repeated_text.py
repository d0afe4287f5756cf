"""Removal of long strings that occur in an earlier document too, found by a Burrows-Wheeler order of text pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import TextBlock, fixed_run_hashes, prefix_sums, run_hashes, text_blocks
from sluice.session import new_run_dir, shuffle_partitions

LENGTH = 50
#: Strings are matched where their anchor, the 16-byte run with the least hash, occurs in another document.
ANCHOR = 16
#: Text per bucket of anchors, and pieces per bucket of those compared window by window: they bound a task's memory.
BUCKET_BYTES = 32 << 20
BUCKET_PIECES = 50_000
#: Windows that are alone in their slot of a table of this many bits have no equal.
_SLOTS = 22
_PLACE = np.uint64((1 << 20) - 1)
_NO_WINDOW = np.uint64((1 << 64) - 1)
_PART_BITS = 33
#: Windows of a piece, first to last, that a smaller document has too.
_RUN = np.dtype([("piece", "<u4"), ("first", "<u2"), ("last", "<u2")])


class Pieces(NamedTuple):
    """Runs of neighbouring windows with one anchor: first window, last window, anchor and hash of the whole piece."""

    low: np.ndarray
    high: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def cut_pieces(block: TextBlock) -> Pieces:
    """Pieces that hold every ``LENGTH``-byte window of each text once; equal windows get equal anchors."""
    n, none = len(block.data), np.zeros(0, np.int64)
    if n < LENGTH:
        return Pieces(none, none, none.astype(np.uint64), none.astype(np.uint64))
    sums = prefix_sums(block.data)
    hashes = fixed_run_hashes(sums, ANCHOR)
    # The hash's upper bits, then its place: so the least one in reach also says where it stands.
    least = (hashes & ~_PLACE) | (np.arange(len(hashes), dtype=np.uint64) & _PLACE)
    width, total = 1, LENGTH - ANCHOR + 1
    while width < total:
        step = min(width, total - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    for start, end in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True):
        least[max(start, end - LENGTH + 1) : end] = _NO_WINDOW  # these would reach into the next text
    low = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    high, least = np.append(low[1:], len(least)) - 1, least[low]
    inside = least != _NO_WINDOW
    low, high = low[inside], high[inside]
    chosen = low + (((least[inside] & _PLACE).astype(np.int64) - low) & int(_PLACE))
    return Pieces(low, high, hashes[chosen], run_hashes(sums, low, high + LENGTH))


def equal_windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, class): the ``LENGTH``-byte windows at ``starts`` in the order of their bytes; equal ones share a class.

    The order is built column by column, as the Burrows-Wheeler transform of a collection is: every
    round puts one more symbol, of two bytes, in front of all windows, and a stable sort by that symbol
    moves them to their new places.  Two neighbours keep a common prefix over the whole column range if
    their symbols agree and they had one before.
    """
    order, same = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    twos = data[:-1].astype(np.uint16) << 8 | data[1:]
    for column in range(LENGTH - 2, -1, -2):
        symbols = twos[starts[order] + column]
        moved = np.argsort(symbols, kind="stable")
        order, symbols, same = order[moved], symbols[moved], same[moved]
        same = np.cumsum(np.concatenate([[0], (symbols[1:] != symbols[:-1]) | (same[1:] != same[:-1])]))
    return order, same


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks of about a megabyte: (block, ids, ends, data), with 64-bit little-endian numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << _PART_BITS
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            for b in text_blocks(batch.column(1)):
                own = ids[b.row : b.row + len(b.offsets) - 1]
                yield pa.RecordBatch.from_pylist([{"block": number, "ids": own.tobytes(), "ends": b.offsets[1:].tobytes(), "data": b.data.tobytes()}])
                number += 1

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL").mapInArrow(run, "block long, ids binary, ends binary, data binary")


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, TextBlock]]:
    """(number, document ids, texts) of each block; one at a time leaves the batch."""
    for batch in batches:
        for i in range(batch.num_rows):
            number, ids, ends, data = (batch.column(c)[i] for c in range(4))
            ends = np.frombuffer(ends.as_buffer(), "<i8")
            yield number.as_py(), np.frombuffer(ids.as_buffer(), "<i8"), TextBlock(0, np.frombuffer(data.as_buffer(), np.uint8), np.concatenate([[0], ends]))


def _write_by_part(found: DataFrame, folder: str) -> None:
    """Write (block, at, count, data) so that each part of the blocks' table finds what belongs to its blocks."""
    found.withColumn("part", F.shiftright("block", _PART_BITS)).repartition("part").write.option("compression", "zstd").partitionBy("part").parquet(folder)


class Findings:
    """What ``_write_by_part`` left for each block, as (at, data), read one part at a time.

    So the small findings come to the text, which stays where it is.
    """

    def __init__(self, folder: str):
        self.folder, self.part, self.found = folder, -1, {}

    def __getitem__(self, block: int) -> list[tuple[int, bytes]]:
        if block >> _PART_BITS != self.part:
            self.part, self.found = block >> _PART_BITS, {}
            store, name = fs.FileSystem.from_uri(f"{self.folder}/part={self.part}")
            if store.get_file_info(name).type != fs.FileType.NotFound:
                table = pq.read_table(name, filesystem=store, columns=["block", "at", "data"], partitioning=None)
                for b, at, data in zip(*(table[c].to_pylist() for c in ("block", "at", "data")), strict=True):
                    self.found.setdefault(b, []).append((at, data))
        return self.found.get(block, [])

    def marks(self, block: int, n: int, kinds: int = 1) -> np.ndarray:
        """``kinds`` rows of marks for the ``n`` distinct pieces of a block."""
        out = np.zeros((kinds, n + 8), bool)
        for at, data in self[block]:
            bits = _marks(data, kinds)
            out[:, at : at + bits.shape[1]] |= bits
        return out[:, :n]


def _bits(marks: np.ndarray) -> bytes:
    return np.packbits(marks, axis=-1).tobytes()


def _marks(data: bytes, kinds: int = 1) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8).reshape(kinds, -1), axis=1).view(bool)


class BlockPieces(NamedTuple):
    """A block's pieces, and its distinct ones with those of a bucket of anchors next to each other.

    ``low``, ``end``, ``doc`` and ``number`` have every piece's bytes, document and distinct piece.  The others
    have each distinct piece's anchor, hash, first copy and smallest document; ``buckets`` lists (bucket, first, end).
    """

    low: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    number: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    copy: np.ndarray
    least: np.ndarray
    buckets: list[tuple[int, int, int]]


def _by_bucket(bucket: np.ndarray) -> list[tuple[int, int, int]]:
    """(bucket, first place, end) for every bucket of a sorted list."""
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
    return [(int(bucket[a]), a, b) for a, b in zip(cuts, cuts[1:]) if a < b]


def _block_pieces(ids: np.ndarray, block: TextBlock, buckets: int) -> BlockPieces:
    pieces = cut_pieces(block)
    content, copy, number = np.unique(pieces.content, return_index=True, return_inverse=True)
    anchor = pieces.anchor[copy]
    # The upper half chooses the bucket, the lower one tells its anchors apart.
    bucket = (anchor >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    number, doc = place[number], ids[np.searchsorted(block.offsets, pieces.low, "right") - 1]
    least = np.full(len(order), np.iinfo(np.int64).max)
    np.minimum.at(least, number, doc)
    return BlockPieces(pieces.low, pieces.high + LENGTH, doc, number, anchor[order].astype("<u4"), content[order], copy[order], least, _by_bucket(bucket[order]))


def _anchors(blocks: DataFrame, buckets: int) -> DataFrame:
    """(bucket, block, at, anchors): the anchors of each block's distinct pieces; ``at`` is the first one's number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, ids, block in _opened(batches):
            p = _block_pieces(ids, block, buckets)
            yield _batch([(b, number, i, p.anchor[i:j].tobytes()) for b, i, j in p.buckets], ["bucket", "block", "at", "anchors"])

    return blocks.mapInArrow(run, "bucket long, block long, at long, anchors binary")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Rows of numbers and byte strings; of the names, those in the plural are byte strings."""
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n.endswith(("s", "data")) else pa.int64()) for n, c in zip(names, columns, strict=True)], names)


def _found_elsewhere(table: pa.Table) -> pa.Table:
    """(block, at, count, data): marks at those of one bucket's anchors that another block has too."""
    own = [np.frombuffer(a, "<u4") for a in table["anchors"].to_pylist()]
    ends = np.cumsum([len(a) for a in own])
    every = np.concatenate(own).astype(np.uint64)
    once = np.unique(every << np.uint64(32) | np.repeat(np.arange(len(own), dtype=np.uint64), np.diff(ends, prepend=0))) >> np.uint64(32)
    shared = np.append(once[1:][once[1:] == once[:-1]], _NO_WINDOW)
    marks = np.split(shared[np.searchsorted(shared, every)] == every, ends[:-1])
    return _marked(table, marks)


def _marked(table: pa.Table, marks: list[np.ndarray]) -> pa.Table:
    """(block, at, count, data) where there are marks; ``count`` is for those of the last kind."""
    counts = pa.array([int(np.atleast_2d(m)[-1].sum()) for m in marks], pa.int64())
    out = pa.table({"block": table["block"], "at": table["at"], "count": counts, "data": pa.array([_bits(m) for m in marks], pa.binary())})
    return out.filter(pa.array([bool(m.any()) for m in marks]))


def _of_several(anchor: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which pieces have the anchor of a piece that first stands in another document."""
    values, group = np.unique(anchor, return_inverse=True)
    low, high = np.full(len(values), np.iinfo(np.int64).max), np.full(len(values), np.iinfo(np.int64).min)
    np.minimum.at(low, group, least)
    np.maximum.at(high, group, least)
    return (low < high)[group]


def _narrow(docs: np.ndarray) -> tuple[int, bytes]:
    """Document ids as the least one and distances from it, in as few bytes as these need."""
    base = int(docs.min())
    far = docs.view(np.uint64) - np.uint64(base & (1 << 64) - 1)
    return base, far.astype(np.min_scalar_type(far.max())).tobytes()


def _widened(base: int, docs: bytes, n: int) -> np.ndarray:
    return (np.frombuffer(docs, f"<u{len(docs) // n}").astype(np.uint64) + np.uint64(base & (1 << 64) - 1)).view(np.int64)


def _shared_pieces(blocks: DataFrame, anchors: str, buckets: int) -> DataFrame:
    """(bucket, block, at, base, marks, anchors, contents, docs): pieces whose anchor other documents may have.

    ``marks`` says which of the block's distinct pieces these are; each comes with its hash and smallest document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        elsewhere = Findings(anchors)
        for number, ids, block in _opened(batches):
            p = _block_pieces(ids, block, buckets)
            chosen = elsewhere.marks(number, len(p.anchor))[0] | _of_several(p.anchor, p.least)
            rows = []
            for b, i, j in p.buckets:
                own = i + np.flatnonzero(chosen[i:j])
                if len(own):
                    base, docs = _narrow(p.least[own])
                    rows.append((b, number, i, base, _bits(chosen[i:j]), p.anchor[own].tobytes(), p.content[own].tobytes(), docs))
            yield _batch(rows, ["bucket", "block", "at", "base", "marks", "anchors", "contents", "docs"])

    return blocks.mapInArrow(run, "bucket long, block long, at long, base long, marks binary, anchors binary, contents binary, docs binary")


def _compare_wholes(table: pa.Table) -> pa.Table:
    """(block, at, count, data): marks at pieces that a smaller document has as a whole, then at those to compare by windows.

    Of equal pieces only the smallest document's is compared, and only with different pieces that have its anchor.
    """
    anchor = np.frombuffer(b"".join(table["anchors"].to_pylist()), "<u4")
    content = np.frombuffer(b"".join(table["contents"].to_pylist()), "<u8")
    marks = [_marks(m)[0] for m in table["marks"].to_pylist()]
    sizes = [int(m.sum()) for m in marks]
    least = np.concatenate([_widened(*x) for x in zip(table["base"].to_pylist(), table["docs"].to_pylist(), sizes, strict=True)])
    _, first, kind = np.unique(content, return_index=True, return_inverse=True)
    owner = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(owner, kind, least)
    gone = owner[kind] < least
    found = np.stack([gone, ~gone & _of_several(anchor[first], owner)[kind]])
    out = []
    for m, part in zip(marks, np.split(found, np.cumsum(sizes)[:-1], axis=1), strict=True):
        both = np.zeros((2, len(m)), bool)
        both[:, m] = part
        out.append(both)
    return _marked(table, out)


def _pieces_to_compare(blocks: DataFrame, wholes: str, buckets: int, groups: int) -> DataFrame:
    """(bucket, block, base, numbers, sizes, docs, data): the text of pieces that other pieces may share windows with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Findings(wholes)
        for number, ids, block in _opened(batches):
            p = _block_pieces(ids, block, buckets)
            chosen = np.flatnonzero(found.marks(number, len(p.anchor), 2)[1])
            group = p.anchor[chosen] % np.uint32(groups)
            order = np.argsort(group, kind="stable")
            chosen, rows = chosen[order].astype("<u4"), []
            for b, i, j in _by_bucket(group[order]):
                own = chosen[i:j]
                low, end = p.low[p.copy[own]], p.end[p.copy[own]]
                data = b"".join([block.data[x:y].tobytes() for x, y in zip(low.tolist(), end.tolist(), strict=True)])
                base, docs = _narrow(p.least[own])
                rows.append((b, number, base, own.tobytes(), (end - low).astype("<u2").tobytes(), docs, pa.compress(data, "zstd", asbytes=True)))
            yield _batch(rows, ["bucket", "block", "base", "numbers", "sizes", "docs", "data"])

    return blocks.mapInArrow(run, "bucket long, block long, base long, numbers binary, sizes binary, docs binary, data binary")


def _compare_windows(table: pa.Table) -> pa.Table:
    """(block, at, count, data): for each block the runs of windows, as ``_RUN``, that a smaller document has too."""
    numbers = [np.frombuffer(n, "<u4") for n in table["numbers"].to_pylist()]
    sizes = [np.frombuffer(s, "<u2").astype(np.int64) for s in table["sizes"].to_pylist()]
    least = np.concatenate([_widened(b, d, len(n)) for b, d, n in zip(table["base"].to_pylist(), table["docs"].to_pylist(), numbers, strict=True)])
    data = np.frombuffer(b"".join([pa.decompress(d, int(s.sum()), "zstd", asbytes=True) for d, s in zip(table["data"].to_pylist(), sizes, strict=True)]), np.uint8)
    size = np.concatenate(sizes)
    windows = size - LENGTH + 1
    piece = np.repeat(np.arange(len(size)), windows)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = np.repeat(np.cumsum(size) - size, windows) + offset
    slot = (fixed_run_hashes(prefix_sums(data), LENGTH)[starts] >> np.uint64(64 - _SLOTS)).astype(np.int64)
    likely = np.flatnonzero(np.bincount(slot)[slot] > 1)
    gone = np.zeros(len(piece), bool)
    if len(likely):
        order, same = equal_windows(data, starts[likely])
        docs = least[piece[likely[order]]]
        gone[likely[order]] = np.minimum.reduceat(docs, np.flatnonzero(np.diff(same, prepend=-1)))[same] < docs
    first = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (gone[1:] != gone[:-1])]))
    last = np.append(first[1:], len(piece)) - 1
    first, last = first[gone[first]], last[gone[first]]
    runs = np.empty(len(first), _RUN)
    runs["piece"], runs["first"], runs["last"] = np.concatenate(numbers)[piece[first]], offset[first], offset[last]
    cuts = np.searchsorted(piece[first], np.cumsum([0, *map(len, numbers)])).tolist()
    kept = [(b, 0, j - i, runs[i:j].tobytes()) for b, i, j in zip(table["block"].to_pylist(), cuts, cuts[1:]) if i < j]
    return pa.Table.from_batches([_batch(kept, ["block", "at", "count", "data"])])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document (doc_id, text).

    Removes each byte covered by a 50-byte string that also starts in a document with a smaller
    doc_id.  Strings are judged on the texts as given, never cross documents, and may overlap;
    ``kept`` has the remaining bytes.  Null and empty texts keep their zero bytes.  Rows without a
    doc_id are left out; rows that share one count as one document for each other.

    An empty table gives no rows, and texts of any length are searched whole.

    Texts stay in blocks of about a megabyte and are never shuffled.  First the anchors of their pieces
    travel, as four bytes each, then the hashes of pieces whose anchor occurs again.  Text travels only for
    different pieces with one anchor, once for all equal ones.  Buckets grow in number with the text, and
    what a bucket finds is written for the blocks to read, as a few bits a piece.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "repeated_text")
    _blocks(docs).write.option("compression", "zstd").parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    size = blocks.agg(F.sum(F.length("data"))).first()[0] or 0
    buckets = max(shuffle_partitions(spark), -(-size // BUCKET_BYTES))

    def compare(pieces: DataFrame, count: int, function: Callable[[pa.Table], pa.Table], name: str) -> str:
        found = pieces.repartition(count, "bucket").groupBy("bucket").applyInArrow(function, "block long, at long, count long, data binary")
        _write_by_part(found, f"{folder}/{name}")
        return f"{folder}/{name}"

    anchors = compare(_anchors(blocks, buckets), buckets, _found_elsewhere, "anchors")
    wholes = compare(_shared_pieces(blocks, anchors, buckets), buckets, _compare_wholes, "wholes")
    pieces = spark.read.schema("count long").parquet(wholes).agg(F.sum("count")).first()[0] or 0
    groups = max(shuffle_partitions(spark), -(-pieces // BUCKET_PIECES))
    windows = compare(_pieces_to_compare(blocks, wholes, buckets, groups), groups, _compare_windows, "windows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, parts = Findings(wholes), Findings(windows)
        for number, ids, block in _opened(batches):
            p = _block_pieces(ids, block, buckets)
            gone = _covered(len(block.data), p, whole.marks(number, len(p.anchor), 2)[0], np.frombuffer(b"".join([d for _, d in parts[number]]), _RUN))
            rows = []
            for doc, a, b in zip(ids.tolist(), block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True):
                cut = gone[a:b]
                spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
                rows.append({"doc_id": doc, "n_bytes": b - a, "n_removed": int(cut.sum()), "n_spans": spans, "kept": block.data[a:b][~cut].tobytes()})
            yield pa.RecordBatch.from_pylist(rows)

    return blocks.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _covered(n: int, p: BlockPieces, elsewhere: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which of a block's ``n`` bytes lie in a window that a smaller document has.

    That is every window of a piece that a smaller document has as a whole, here or ``elsewhere``, and the ``runs`` of others.
    """
    whole = elsewhere[p.number] | (p.least[p.number] < p.doc)
    runs = runs[np.argsort(runs["piece"], kind="stable")]
    rest = np.flatnonzero(~whole)
    first, end = (np.searchsorted(runs["piece"], p.number[rest], side) for side in ("left", "right"))
    piece = np.repeat(rest, end - first)
    run = runs[np.arange(len(piece)) - np.repeat(np.cumsum(end - first) - end, end - first)]
    starts = np.concatenate([p.low[whole], p.low[piece] + run["first"]])
    ends = np.concatenate([p.end[whole], p.low[piece] + run["last"] + LENGTH])
    return np.cumsum(np.bincount(starts, minlength=n + 1)[:n] - np.bincount(ends, minlength=n + 1)[:n]) > 0


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document, as counts and a digest."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
