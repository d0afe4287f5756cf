"""Operators that need a global order, computed without one task holding all rows.

A plain ``row_number() OVER (ORDER BY ...)`` sends every row to one task.  Here Spark range-partitions
and sorts the rows, and they are written once with their place: the part they fell into and their
position in it.  A frame with one row per part says what lies before each part.  Every size takes this
path, and parts grow in number with the session's shuffle partitions.

Ties are split over parts as well: rows with equal order values are told apart by where they stand in
the input.  The input should therefore be read from storage, so that a task that runs again after a
lost executor finds its rows in the same order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import stored

PLACE = "_sl_place"
PART = "_sl_part"
#: ``monotonically_increasing_id`` holds the partition above these bits and the row's position in them.
_POSITION_BITS = 33


def stored_in_order(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """The rows written in ascending ``order_cols`` order, nulls first, with their part and their place.

    Places grow along the order, over all parts.
    """
    order: list[Column] = [F.col(c).asc_nulls_first() for c in order_cols]
    order.append(F.col("_sl_tie").asc())
    ranged = df.withColumn("_sl_tie", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranged.drop("_sl_tie").withColumn(PLACE, F.monotonically_increasing_id()), "ordered")
    return placed.withColumn(PART, F.shiftright(PLACE, _POSITION_BITS))


def dense_key(df: DataFrame, order_cols: Sequence[str], out: str) -> DataFrame:
    """Number rows 1..n (BIGINT) in ascending ``order_cols`` order, nulls first.

    Equal tuples take consecutive numbers in an order left open; pass enough
    columns to make the order total when repeatable keys matter.
    """
    placed = stored_in_order(df, order_cols)
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per part, so the window in one task and the broadcast stay small.
    offsets = placed.groupBy(PART).agg(F.count(F.lit(1)).alias("_sl_n")).select(
        PART, F.coalesce(F.sum("_sl_n").over(before), F.lit(0)).alias("_sl_before"))
    position = F.col(PLACE).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (
        placed.join(F.broadcast(offsets), PART)
        .withColumn(out, (F.col("_sl_before") + position + 1).cast("bigint"))
        .drop(PART, PLACE, "_sl_before")
    )


def values_at(df: DataFrame, column: str, positions: Sequence[int]) -> list:
    """The exact values at the given positions (from 1) of ``column`` in ascending order, nulls first."""
    numbered = dense_key(df.select(column), [column], "_sl_position").where(F.col("_sl_position").isin(list(positions)))
    found = {r["_sl_position"]: r[column] for r in numbered.collect()}
    return [found[p] for p in positions]


def next_in_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str, out: str) -> DataFrame:
    """``lead(value_col) OVER (PARTITION BY group_cols ORDER BY order_cols)``, safe for hot groups.

    Rows are ordered by group first, so a group with very many rows spans several parts.  The window
    runs per part and group.  Where a group goes on in a later part, its last row before takes the
    first value there; at most one group crosses the end of a part, so those rows are broadcast.
    """
    placed = stored_in_order(df, [*group_cols, *order_cols])
    local = placed.withColumn(out, F.lead(value_col).over(Window.partitionBy(PART, *group_cols).orderBy(PLACE)))
    runs = placed.groupBy(PART, *group_cols).agg(
        F.max(PLACE).alias("_sl_last"), F.min(F.struct(PLACE, F.col(value_col).alias("_sl_value"))).alias("_sl_first"))
    following = F.lead("_sl_first").over(Window.partitionBy(*group_cols).orderBy(PART))
    crossing = runs.select("_sl_last", following.alias("_sl_next")).where(F.col("_sl_next").isNotNull())
    return (
        local.join(F.broadcast(crossing), F.col(PLACE) == F.col("_sl_last"), "left")
        .withColumn(out, F.when(F.col("_sl_last").isNotNull(), F.col("_sl_next._sl_value")).otherwise(F.col(out)))
        .drop(PART, PLACE, "_sl_last", "_sl_next")
    )


def ranked_in_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str, rank: str, before: str) -> DataFrame:
    """Each row's number from 1 within its group (``rank``), and the sum of ``value_col`` over the rows ahead of it (``before``).

    Both are worked out per part and group.  A frame with one row per part and group, so at most one more
    than there are parts and groups, then adds what earlier parts hold.
    """
    placed = stored_in_order(df, [*group_cols, *order_cols])
    here = Window.partitionBy(PART, *group_cols).orderBy(PLACE)
    ahead = here.rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumns({
        rank: F.row_number().over(here), before: F.coalesce(F.sum(value_col).over(ahead), F.lit(0)), "_sl_run": F.first(PLACE).over(here)})
    earlier = Window.partitionBy(*group_cols).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(PART, *group_cols).agg(
        F.min(PLACE).alias("_sl_run"), F.count(F.lit(1)).alias("_sl_n"), F.sum(value_col).alias("_sl_sum")).select(
        "_sl_run", F.coalesce(F.sum("_sl_n").over(earlier), F.lit(0)).alias("_sl_rows"),
        F.coalesce(F.sum("_sl_sum").over(earlier), F.lit(0)).alias("_sl_value"))
    return local.join(runs, "_sl_run").withColumns({
        rank: (F.col(rank) + F.col("_sl_rows")).cast("bigint"), before: F.col(before) + F.col("_sl_value"),
    }).drop(PART, PLACE, "_sl_run", "_sl_rows", "_sl_value")
