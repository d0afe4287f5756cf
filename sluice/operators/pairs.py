"""Unordered pairs of distinct items that share a group, with large groups split over tasks.

A self-join on the group key puts every pair of a group into one task, which is quadratic in that
group's size.  So a group of over ``block_items`` items is cut into blocks by a hash of the item.  Each
item is sent to the cells (i, j), i <= j, that involve its block, and a cell holds at most about
``block_items`` items of either block, however large the group is.  Other groups have one block and one
cell.  Each pair comes out once, as (a, b) with a < b.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ITEMS = 2_000


def pairs_within_groups(df: DataFrame, group_cols: Sequence[str], item_col: str, block_items: int = BLOCK_ITEMS, unique: bool = False) -> DataFrame:
    """(group..., item_a, item_b) for each unordered pair of distinct items of a group; null groups and items have none.

    ``unique`` says that no item stands twice in a group, which spares a search for copies.
    """
    group_cols = list(group_cols)
    items = df.select(*group_cols, item_col).where(F.col(item_col).isNotNull())
    items = items if unique else items.distinct()
    large = items.groupBy(*group_cols).agg(F.ceil(F.count(F.lit(1)) / block_items).cast("int").alias("_sl_blocks")).where(F.col("_sl_blocks") > 1)
    blocks = F.coalesce(F.col("_sl_blocks"), F.lit(1))
    placed = items.join(large, group_cols, "left").withColumns({"_sl_blocks": blocks, "_sl_blk": F.pmod(F.xxhash64(item_col), blocks).cast("int")})
    # As the left item of cell (i, j) an item of block i joins cells j >= i; as the right item of block j it joins cells i <= j.
    left = placed.select(*group_cols, F.col(item_col).alias("item_a"), F.col("_sl_blk").alias("_ci"),
                         F.explode(F.sequence(F.col("_sl_blk"), F.col("_sl_blocks") - 1)).alias("_cj"))
    right = placed.select(*group_cols, F.col(item_col).alias("item_b"), F.col("_sl_blk").alias("_cj"),
                          F.explode(F.sequence(F.lit(0), F.col("_sl_blk"))).alias("_ci"))
    # In off-diagonal cells each pair meets once; in a diagonal cell it meets in both orders.
    met = left.join(right, [*group_cols, "_ci", "_cj"]).where((F.col("_ci") != F.col("_cj")) | (F.col("item_a") < F.col("item_b")))
    return met.select(*group_cols, F.least("item_a", "item_b").alias("item_a"), F.greatest("item_a", "item_b").alias("item_b"))
