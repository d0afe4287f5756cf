"""Row helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 4096


def repeat_rows(df: DataFrame, times_col: str) -> DataFrame:
    """Emit each row ``times_col`` times (0 or less: dropped), without building one large array.

    Counts are expanded in two steps, chunks of at most ``CHUNK`` copies, so a
    row that stands for millions of copies never materialises them at once.
    """
    n = F.col(times_col)
    chunks = df.where(n > 0).withColumn(
        "_sl_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / CHUNK).cast("long")))
    )
    size = F.least(F.lit(CHUNK).cast("long"), n - F.col("_sl_chunk") * CHUNK)
    return chunks.withColumn("_sl_copy", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop(
        "_sl_chunk", "_sl_copy"
    )
