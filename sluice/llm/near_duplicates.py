"""Near-duplicate documents: HyperMinHash sketches, banding, estimated then exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import mix, shingle_sets
from sluice.operators.components import component_roots
from sluice.session import new_run_dir, shuffle_partitions

BANDS, BAND_ROWS = 32, 5
MANTISSA_BITS = 10
#: Estimates this far below the threshold are still verified: five standard deviations of 160 registers.
MARGIN = 0.14
_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_CHUNK = 2048
#: Sets compared with one another in one go; larger groups are split into blocks of this size.
BLOCK_SETS = 512


def hyperminhash(shingles: np.ndarray) -> np.ndarray:
    """160 registers of 16 bits: per hash function, the leading zeros of the smallest value and the 10 bits after its first one."""
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), _CHUNK):
        np.minimum(lowest, (_FACTORS[:, None] * shingles[None, i : i + _CHUNK]).min(axis=1), out=lowest)
    zeros = (53 - np.frexp((lowest >> np.uint64(11)).astype(np.float64))[1]).astype(np.uint64)
    mantissa = (lowest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def estimated_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Share of equal registers per row, corrected for registers that are equal by chance.

    Two unrelated minima fall into one register value with probability 0.17 * 2**-10 for equal set
    sizes, and less the more the sizes differ.
    """
    chance = 0.17 * 2.0**-MANTISSA_BITS * 4 * size_a * size_b / np.maximum(1, (size_a + size_b) ** 2)
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _signed(x: np.ndarray) -> int:
    return int(x.astype(np.int64))


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, registers) for every document (doc_id, text); equal sets have equal set_a and set_b."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, registers = [], [], [], []
            for s in shingle_sets(batch.column(1)):
                sizes.append(len(s))
                first.append(_signed(s.sum(dtype=np.uint64)))
                second.append(_signed(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)))
                registers.append(hyperminhash(s).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 pa.array(registers, pa.binary())], ["doc_id", "n_shingles", "set_a", "set_b", "registers"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, registers binary")


def _with_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, shingles) with the sorted shingle hashes as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), sets], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary")


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose registers allow a similarity of ``percent``."""
    side = lambda n: sets.select(F.col("doc_id").alias(n), F.col("registers").alias(f"registers_{n}"), F.col("n_shingles").alias(f"size_{n}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("registers_a", "registers_b"))
                near = estimated_jaccard(x, y, *(batch[c].to_numpy(zero_copy_only=False) for c in ("size_a", "size_b")))
                yield batch.select(["a", "b"]).filter(pa.array(near >= percent / 100 - MARGIN))

    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.select("a", "b", "registers_a", "registers_b", "size_a", "size_b").mapInArrow(run, "a long, b long")


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach a Jaccard similarity of ``percent``."""
    both = np.sort(np.concatenate([a, b]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _links_across(open_members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets of one band value but different components, confirmed on full sets.

    ``open_members`` has (place, band, blocks, doc_id, root, registers, n_shingles, shingles).  Sets are
    compared inside the tasks, block by block, and a large group is spread over as many cells as it has
    pairs of blocks.  A pair is compared in the first band it agrees in only.  Links between components
    that a cell has joined already are left out, so rows grow with the sets and not with their pairs.
    """
    i = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    spread = open_members.withColumn("i", i).withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    parts = shuffle_partitions(open_members.sparkSession) * 4
    cells = spread.select(F.xxhash64("band", F.least("i", "j"), F.greatest("i", "j")).alias("cell"), "place", "doc_id", "root", "registers", "n_shingles", "shingles")
    cells = cells.withColumn("part", F.pmod(F.xxhash64("cell"), F.lit(parts)))

    def compare(table: pa.Table) -> pa.Table:
        cell, place, doc, root, size = (table[c].to_numpy() for c in ("cell", "place", "doc_id", "root", "n_shingles"))
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(len(cell), -1)
        sets = [np.frombuffer(v, np.uint64) for v in table["shingles"].to_pylist()]
        order, links = np.argsort(cell, kind="stable"), []
        for group in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
            joined = root[group]
            for n, x in enumerate(group[:-1]):
                later = n + 1 + np.flatnonzero(joined[n + 1 :] != joined[n])
                y = group[later]
                if len(y):
                    agree = registers[y] == registers[x]
                    first = agree.reshape(len(y), BANDS, BAND_ROWS).all(axis=2).argmax(axis=1) == place[x]
                    near = estimated_jaccard(registers[y], registers[x], size[y], size[x]) >= percent / 100 - MARGIN
                    for i in later[first & near].tolist():
                        if joined[i] != joined[n] and similar(sets[x], sets[group[i]], percent):
                            links.append((int(doc[x]), int(doc[group[i]])))
                            joined = np.where(joined == joined[i], joined[n], joined)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return cells.groupBy("part").applyInArrow(compare, "a long, b long").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, path: str, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach ``percent``, written to ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
                good.append(similar(*(np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)), percent))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    side = lambda n: sets.select(F.col("doc_id").alias(n), F.col("shingles").alias(f"set_{n}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b")
    joined.mapInArrow(run, "a long, b long").write.parquet(path)
    return pairs.sparkSession.read.parquet(path)


def near_duplicate_groups(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document (doc_id, text).

    Documents are linked when ``100 * shared >= percent * union`` over their sets of distinct 5-word
    shingles; ``component_id`` is the smallest doc_id reachable over links, and that document is kept.
    Texts with fewer than five words have one shingle, the whole sequence.  Null and empty texts have
    none and are linked with nothing; so are rows without a doc_id.

    Equal sets are merged first, so a text copied a million times costs one sketch.  Sets that agree
    in one of 32 bands of five registers are candidates (at 85 % similarity a pair is missed once in
    10**8).  Each band value first compares its sets with its smallest doc_id only.  What that leaves
    in different components is then compared inside the tasks, so chains of links stay
    whole, while sets already joined are not compared again.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "near_duplicates")
    sketches(docs).write.parquet(f"{path}/sketches")
    drawn = spark.read.parquet(f"{path}/sketches")
    same = ["set_a", "set_b", "n_shingles"]
    first = drawn.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    sets = drawn.join(first.select("first_id"), F.col("doc_id") == F.col("first_id"), "left_semi").dropDuplicates(["doc_id"])
    sets.select("doc_id", "n_shingles", "registers").write.parquet(f"{path}/distinct")
    sets = spark.read.parquet(f"{path}/distinct")

    width = 2 * BAND_ROWS
    bands = F.posexplode(F.array(*[F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BANDS)]))
    keys = sets.select("doc_id", bands.alias("place", "band"))
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").select("band", "a")
    members = keys.join(shared, "band")
    members.write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    tried = members.where("a != doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    _with_sets(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")).dropDuplicates(["doc_id"]).write.parquet(f"{path}/shingles")
    full = spark.read.parquet(f"{path}/shingles")
    links = _confirmed(_likely(tried, sets, percent), full, f"{path}/first_links", percent)

    roots = component_roots(links, "a", "b")
    placed = members.join(roots, F.col("doc_id") == F.col("node"), "left").select("place", "band", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    split = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).where("low != high AND n > 2")
    split = split.select("band", F.ceil(F.col("n") / BLOCK_SETS).alias("blocks"))
    _links_across(placed.join(split, "band").join(sets, "doc_id").join(full, "doc_id"), percent).write.parquet(f"{path}/more_links")
    more = spark.read.parquet(f"{path}/more_links")
    if more.take(1):
        roots = component_roots(links.union(more), "a", "b")

    resolved = first.join(roots, F.col("first_id") == F.col("node"), "left").select(*same, F.coalesce("root", "first_id").alias("component_id"))
    out = drawn.select("doc_id", *same).join(resolved, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without documents that nearly repeat one with a smaller doc_id in their group."""
    dropped = near_duplicate_groups(docs, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents at 85 % similarity."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), 85)
