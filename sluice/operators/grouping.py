"""Grouping by keys that are nearly all different, with bounded memory in every task.

A plain ``groupBy`` first combines rows where they are read.  With few equal keys that saves nothing, and
a task's table of groups grows with its input.  Here rows are dealt by key first, into parts that grow in
number with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_ROWS = 500_000
SAMPLED = 0.001
#: A key with so many sampled rows, and at least a thousandth of all of them, is combined where it is read.
HOT_SAMPLED = 100


def grouped(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], deal_by: Sequence[str] | None = None,
    part_rows: int = PART_ROWS, sampled: float = SAMPLED,
) -> DataFrame:
    """``df.groupBy(*keys).agg(*aggregates)``, where all rows equal in ``deal_by`` (by default all keys) share a part.

    A sample, for which ``df`` is read once more, tells how many parts there should be and which keys have
    very many rows.  Those are combined where they are read, so no task gets them all.
    """
    deal_by = list(deal_by or keys)
    key, many = F.xxhash64(*deal_by), F.col("count") >= HOT_SAMPLED
    found = df.sample(False, sampled, 7).groupBy(key.alias("_key")).count().agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows"), F.collect_list(F.when(many, F.struct("_key", "count"))).alias("many")).first()
    parts = int(found["rows"] / sampled / part_rows)
    if parts < 2:
        return df.groupBy(*keys).agg(*aggregates)
    hot = [k["_key"] for k in found["many"] if k["count"] * 1000 >= found["rows"]]
    if not hot:
        return df.repartition(parts, *deal_by).groupBy(*keys).agg(*aggregates)
    rest = df.where(~key.isin(hot)).repartition(parts, *deal_by).groupBy(*keys).agg(*aggregates)
    return rest.unionByName(df.where(key.isin(hot)).groupBy(*keys).agg(*aggregates))
