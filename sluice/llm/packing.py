"""Packing by powers of two: a document's tokens are cut into binary lengths, and each piece is a full sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.token_ids import encoder

MAX_TOKENS = 2048
END = 1
#: Bytes of text encoded at once.  Texts share the lookup of their words, and the size bounds a task's memory.
_BYTES = 12_000_000


def binary_pieces(n: int, most: int = MAX_TOKENS) -> list[int]:
    """``n`` as lengths that are powers of two up to ``most`` (itself one), the largest first."""
    return [most] * (n // most) + [1 << i for i in range(most.bit_length() - 2, -1, -1) if n % most >> i & 1]


def slices_by_size(batch: pa.RecordBatch, column: int, size: int = _BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``size`` bytes; a longer text may start or end a run."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(upto // size)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def pack(docs: DataFrame, tokenizer: str, end_id: int = END, most: int = MAX_TOKENS) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id) for every document (doc_id, text).

    Every piece is one training sequence of a power-of-two length, so sequences hold no padding and
    never cross documents; ``length`` is the bucket to draw equal-length batches from.  ``ids`` are
    32-bit little-endian token ids.  A null or empty text has one piece, its end id.  Sequence ids are
    unique, made of the task's number and a count, and stay the same when a lost task runs again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, keeps_spaces=True).encode, end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices_by_size(batch, 1):
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist()), strict=True):
                    ids, start = ids + end, 0
                    for length in binary_pieces(len(ids) // 4, most):
                        rows.append((doc, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence))
                        start += length
                        sequence += 1
                names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed pieces, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
