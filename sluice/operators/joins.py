"""Equi-joins that stay balanced when one key holds a large share of the rows.

Hash and sort-merge joins send all rows of a key to one task, and a left
outer join sends all null keys to one task as well.  ``skew_join`` stays one
join over one read of each side, on the key and a salt:

* rows of a hot key, and rows without a key, are dealt over many salts;
* the other side's rows of a hot key are repeated once per salt;
* all other rows have salt 0 and are neither spread nor repeated.

Finding hot keys costs one sampled pass per side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import shuffle_partitions

DEFAULT_MIN_HOT_ROWS = 2_000_000
SAMPLED_PER_HOT_KEY = 2_000
ROW = "_sl_row"


def mark_rows(df: DataFrame) -> DataFrame:
    """Number the rows of a stored table, so that ``skew_join`` can tell exact copies apart.

    Without the number it hashes all columns, which reads them all and keeps copies together.  Only
    rows read from storage keep their numbers when a lost task runs again.
    """
    return df.withColumn(ROW, F.monotonically_increasing_id())


def hot_keys(df: DataFrame, key_cols: Sequence[str], min_hot_rows: int = DEFAULT_MIN_HOT_ROWS, seed: int = 11) -> list[tuple]:
    """Non-null keys estimated to hold at least ``min_hot_rows`` rows, the heaviest first."""
    return hot_keys_per_set([(df, [key_cols])], min_hot_rows, seed)[0]


def hot_keys_per_set(
    probes: Sequence[tuple[DataFrame, Sequence[Sequence[str]]]],
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
    seed: int = 11,
) -> list[list[tuple]]:
    """Hot keys of several key sets, possibly several per frame, in one sampled job.

    ``probes`` pairs each frame with its key sets, for example the customer id
    and the product number of a sales table.  Each frame is sampled once and
    its rows are exploded into one row per key set, so a frame with two joins
    ahead is read once, not once per join.  Each key set keeps its own column
    types.  The result holds one list per key set, in the order given.

    A list has at most as many keys as the session has shuffle partitions.  A key beyond those holds
    less than an average task's share, so it needs no splitting.
    """
    fraction = min(1.0, SAMPLED_PER_HOT_KEY / max(min_hot_rows, 1))
    threshold = max(1.0, 0.8 * fraction * min_hot_rows)
    slots = [(df, list(cols)) for df, key_sets in probes for cols in key_sets]
    fields = [
        (f"_s{s}_{j}", df.schema[c].dataType) for s, (df, cols) in enumerate(slots) for j, c in enumerate(cols)
    ]
    parts, s = [], 0
    for df, key_sets in probes:
        structs = []
        for cols in key_sets:
            values = {f"_s{s}_{j}": F.col(c) for j, c in enumerate(cols)}
            structs.append(F.struct(
                F.when(~_any_null(cols), F.lit(s)).alias("_slot"),
                *[values.get(name, F.lit(None)).cast(dtype).alias(name) for name, dtype in fields],
            ))
            s += 1
        sampled = df.sample(False, fraction, seed) if fraction < 1.0 else df
        parts.append(sampled.select(F.explode(F.array(*structs)).alias("_p")).select("_p.*"))
    names = [name for name, _ in fields]
    heaviest = F.row_number().over(Window.partitionBy("_slot").orderBy(F.col("count").desc(), *names))
    rows = (
        reduce(lambda a, b: a.unionByName(b), parts)
        .where(F.col("_slot").isNotNull())
        .groupBy("_slot", *names)
        .count()
        .where(F.col("count") >= threshold)
        .withColumn("_nth", heaviest)
        .where(F.col("_nth") <= shuffle_partitions(probes[0][0].sparkSession))
        .collect()
    )
    found: list[list[tuple]] = [[] for _ in slots]
    for r in sorted(rows, key=lambda r: r["_nth"]):
        slot = r["_slot"]
        found[slot].append(tuple(r[f"_s{slot}_{j}"] for j in range(len(slots[slot][1]))))
    return found


def _in_keys(cols: Sequence[str], keys: list[tuple]) -> Column:
    if len(cols) == 1:
        return F.col(cols[0]).isin([k[0] for k in keys])
    # Structs can be compared only if their fields have the same names.
    struct = F.struct(*[F.col(c) for c in cols])
    return struct.isin([F.struct(*[F.lit(v).alias(c) for c, v in zip(cols, k, strict=True)]) for k in keys])


def _any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _dealt(df: DataFrame, rows: Column, salts: int) -> Column:
    """A salt for the rows that ``rows`` picks, 0 for all others."""
    number = F.col(ROW) if ROW in df.columns else F.xxhash64(*[F.col(c) for c in df.columns])
    return F.when(rows, F.pmod(number, F.lit(salts)).cast("int")).otherwise(F.lit(0))


def _repeated(rows: Column, salts: int) -> Column:
    """One row per salt for the rows that ``rows`` picks, one row with salt 0 for all others."""
    return F.explode(F.when(rows, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    how: str = "left",
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
    probe: str = "both",
    left_hot: list[tuple] | None = None,
    right_hot: list[tuple] | None = None,
) -> DataFrame:
    """``left.join(right, left_on == right_on, how)`` for how in left, inner, left_semi, left_anti.

    Column names of the two sides must differ.  ``probe`` names the sides
    whose keys may be hot ("left", "right" or "both"); a side known to hold
    one row per key need not be sampled.  ``left_hot`` and ``right_hot`` pass keys found beforehand
    (see ``hot_keys_per_set``) instead; they must occur on their side.  For semi and anti joins the
    right side is reduced to its distinct keys first (map-side), so only the left side can be hot.
    """
    left_on, right_on = list(left_on), list(right_on)
    if how in ("left_semi", "left_anti"):
        right, right_hot = right.select(*right_on).distinct(), []
        probe = "left" if probe == "both" else probe
    if left_hot is None and probe in ("left", "both"):
        left_hot = hot_keys(left, left_on, min_hot_rows)
    if right_hot is None and probe in ("right", "both"):
        right_hot = hot_keys(right, right_on, min_hot_rows)
    salts = shuffle_partitions(left.sparkSession)

    spread = _any_null(left_on) | _in_keys(left_on, left_hot) if left_hot else _any_null(left_on)
    lp = left.withColumn("_sl_i", _dealt(left, spread, salts))
    rp = right.withColumn("_sl_ri", _repeated(_in_keys(right_on, left_hot), salts) if left_hot else F.lit(0))
    if right_hot:
        lp = lp.withColumn("_sl_j", _repeated(_in_keys(left_on, right_hot), salts))
        rp = rp.withColumn("_sl_rj", _dealt(right, _in_keys(right_on, right_hot), salts))
    same = [lp[a] == rp[b] for a, b in zip(left_on, right_on, strict=True)] + [lp["_sl_i"] == rp["_sl_ri"]]
    if right_hot:
        same.append(lp["_sl_j"] == rp["_sl_rj"])
    joined = lp.join(rp.drop(ROW), reduce(lambda a, b: a & b, same), how)
    if right_hot and how == "left":
        # A repeated left row finds its key under some salts; its copies under the others are no rows of the result.
        joined = joined.where(F.col("_sl_ri").isNotNull() | ~F.coalesce(_in_keys(left_on, right_hot), F.lit(False)))
    return joined.drop("_sl_i", "_sl_ri", "_sl_j", "_sl_rj")
