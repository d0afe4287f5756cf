"""Connected components of an edge table, for graphs whose hubs may touch a third of all edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import new_run_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """Per ``u``, tie every linked ``v`` to the smallest node among ``u`` and its ``v``."""
    lowest = links.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("_low"))
    lowest = lowest.select("_u", F.least("_u", "_low").alias("_low"))
    return links.join(lowest, links["u"] == F.col("_u"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    tied = _to_smallest(both).where(F.col("v") > F.col("u"))
    return tied.select(F.col("v").alias("u"), F.col("_low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    tied = _to_smallest(edges)
    moved = tied.where(F.col("v") != F.col("_low")).select(F.col("v").alias("u"), F.col("_low").alias("v"))
    return moved.unionByName(tied.select("u", F.col("_low").alias("v"))).distinct()


def component_roots(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, root): the smallest node that each linked node can reach, itself included.

    Alternates large-star and small-star steps (Kiveris et al., 2014): the first ties a node's larger
    neighbours to its smallest one, the second does the same with its smaller neighbours.  Both keep
    the components and shorten paths, so the number of rounds grows with the logarithm of the longest
    chain; there is no limit on them.  Each round is written to the shared work folder, so a lost
    executor costs one round.  Null nodes and self-links are ignored; nodes without a link are not
    returned, nor is anything for an empty edge table.
    """
    spark = edges.sparkSession
    run = new_run_dir(spark, "components")
    a, b = F.col(src), F.col(dst)
    current = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    before, i = None, 0
    while True:
        path = f"{run}/round_{i}"
        current.write.parquet(path)
        written = spark.read.parquet(path)
        state = written.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            break
        before, i = state, i + 1
        current = _small_star(_large_star(written))
    children = written.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return children.unionByName(children.select(F.col("root").alias("node"), "root").distinct())
