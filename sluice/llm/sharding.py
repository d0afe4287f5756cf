"""Shards of near equal size: longest-processing-time scheduling of groups that must stay together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.session import new_run_dir, shuffle_partitions

#: Groups above 1 / LARGE_SHARE of all bytes are scheduled one by one, so there are fewer than LARGE_SHARE.
LARGE_SHARE = 4096
#: All other groups are pooled by hash into this many bundles, each scheduled as a whole.
BUNDLES = 8192


def schedule(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Largest item first, each to the shard with the least load so far (ties: the lowest shard, the lowest item)."""
    loads = [(0, s) for s in range(shards)]
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0])):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(rows: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    """``rows`` with an int column ``shard`` (replaced if present); rows of equal ``group`` share a shard.

    ``rows`` is read three times, so it should be a written table.  The driver schedules at most
    ``LARGE_SHARE + BUNDLES`` items, whatever the number of groups.  Shards differ by at most about the
    largest item, so a group above a fair share makes its shard larger: groups are never split.
    Null groups form one group; a null size counts as 0.
    """
    spark = rows.sparkSession
    key = F.xxhash64(F.col(group))
    weight = F.coalesce(F.col(size), F.lit(0)).cast("long")
    groups = rows.groupBy(key.alias("g")).agg(F.sum(weight).alias("w"))
    total = rows.agg(F.sum(weight)).first()[0] or 0
    large = F.col("w") * LARGE_SHARE > total
    item = F.when(large, F.col("g")).otherwise(F.pmod(F.col("g"), F.lit(BUNDLES)))
    items = groups.groupBy(large.alias("is_large"), item.alias("item")).agg(F.sum("w").alias("w")).collect()
    placed = schedule({(r.is_large, r.item): r.w for r in items}, shards)
    table = lambda flag, name: F.broadcast(spark.createDataFrame(
        [(i, s) for (is_large, i), s in placed.items() if is_large == flag], f"_{name} bigint, _{name}_shard int"))
    keyed = rows.drop("shard").withColumn("_g", key)
    out = keyed.join(table(True, "large"), F.col("_g") == F.col("_large"), "left").join(
        table(False, "pool"), F.pmod(F.col("_g"), F.lit(BUNDLES)) == F.col("_pool"), "left")
    return out.withColumn("shard", F.coalesce("_large_shard", "_pool_shard")).drop(
        "_g", "_large", "_large_shard", "_pool", "_pool_shard")


def number_slots(rows: DataFrame, shard: str, order: str) -> DataFrame:
    """``rows`` with a long column ``slot``: 0, 1, 2... without gaps in each shard.

    A shard may hold more rows than one task can sort, so rows are numbered in blocks by the hash of
    ``order``, and each block starts where the block before it ends.  Ties in ``order`` are numbered
    in any order.  ``rows`` is read twice, so it should be a written table.
    """
    blocks = shuffle_partitions(rows.sparkSession)
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(order), F.lit(blocks)))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard, "_block").agg(F.count("*").alias("n")).select(
        shard, "_block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(order))
    numbered = rows.withColumn("_i", inside - 1)
    return numbered.join(starts, [shard, "_block"]).withColumn("slot", F.col("_start") + F.col("_i")).drop("_block", "_start", "_i")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every document (doc_id, text).

    Equal texts stay together, and shards get near equal bytes (law ``bytes``).  A document's size is
    its UTF-8 bytes plus 8; a null text counts as empty.  ``grown_shard`` is null: under this law a
    further shard may move any group.
    """
    text = F.coalesce("text", F.lit(""))
    path = f"{new_run_dir(docs.sparkSession, 'shards')}"
    docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                F.xxhash64(text).alias("text_key")).write.parquet(f"{path}/sizes")
    sizes = docs.sparkSession.read.parquet(f"{path}/sizes")
    assign_shards(sizes, "text_key", "size", shards).write.parquet(f"{path}/assigned")
    placed = number_slots(docs.sparkSession.read.parquet(f"{path}/assigned"), "shard", "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), 24)
