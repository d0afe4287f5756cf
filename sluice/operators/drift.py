"""How far each column of an export has moved from the export before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.sources.tables import CRM_CUSTOMERS, CUSTOMER_EXPORTS, RAW_COLUMNS, read_table


def build_export_drift(exports: DataFrame, date_col: str = "load_date") -> DataFrame:
    """One row per export and column: nulls, distinct values, the share of new values, and the drift.

    The drift is the share of rows that would have to change their value to turn one export's distribution
    into the other's.  Null is a value like any other there.  Values are counted per export first.  Each
    count then goes to its own export and to the next one, where both meet, so no two exports are joined.
    Both measures are whole numbers over the same product of row counts; rounding can't put new_share above drift.
    """
    columns = [c for c in exports.columns if c != date_col]
    order = Window.orderBy(date_col)
    # One row per load date, so the window in one task and the broadcasts are bounded by the calendar.
    sizes = exports.groupBy(date_col).agg(F.count(F.lit(1)).alias("row_count")).select(
        date_col, "row_count", F.lag("row_count").over(order).alias("_before"), F.lead(date_col).over(order).alias("_next"))
    counts = exports.select(date_col, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [date_col], columns, "column_name", "_value").groupBy(date_col, "column_name", "_value").agg(F.count(F.lit(1)).alias("_n"))
    none = F.lit(0).cast("bigint")
    sent = counts.join(F.broadcast(sizes.select(date_col, "_next")), date_col).select("column_name", "_value", F.explode(F.array(
        F.struct(F.col(date_col), F.col("_n").alias("_now"), none.alias("_then")),
        F.struct(F.col("_next").alias(date_col), none.alias("_now"), F.col("_n").alias("_then")))).alias("_s")).select("column_name", "_value", "_s.*")
    values = sent.where(F.col(date_col).isNotNull()).groupBy(date_col, "column_name", "_value").agg(
        F.sum("_now").alias("_now"), F.sum("_then").alias("_then")).join(F.broadcast(sizes.drop("_next")), date_col)

    now, then, rows, before = (F.col(c).cast("decimal(18,0)") for c in ("_now", "_then", "row_count", "_before"))
    gained = F.greatest(now * before - then * rows, F.lit(0))
    moved = values.groupBy(date_col, "column_name", "row_count", "_before").agg(
        F.sum(F.when(F.col("_value").isNull(), F.col("_now")).otherwise(0)).alias("_nulls"),
        F.count_if(F.col("_value").isNotNull() & (F.col("_now") > 0)).alias("distinct_values"),
        F.sum(F.when(F.col("_then") == 0, now * before).otherwise(0)).cast("double").alias("_new"), F.sum(gained).cast("double").alias("_gained"))
    both = (rows * before).cast("double")
    return moved.select(date_col, "column_name", "row_count", (F.col("_nulls") / F.col("row_count")).alias("null_share"), "distinct_values",
                        (F.col("_new") / both).alias("new_share"), (F.col("_gained") / both).alias("drift"))


def export_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift of every column of the customer exports, from each load to the next."""
    return build_export_drift(read_table(spark, base_dir, CUSTOMER_EXPORTS))


# Reference SQL (DuckDB).

_VALUES_SQL = " UNION ALL ".join(
    f"SELECT load_date, '{c}' AS column_name, CAST({c} AS VARCHAR) AS v FROM crm_cust_exports" for c in RAW_COLUMNS[CRM_CUSTOMERS])

EXPORT_DRIFT_SQL = f"""
WITH cells AS ({_VALUES_SQL}),
loads AS (SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous FROM (SELECT DISTINCT load_date FROM crm_cust_exports)),
shares AS (SELECT load_date, column_name, v, count(*) / sum(count(*)) OVER (PARTITION BY load_date, column_name) AS share FROM cells GROUP BY load_date, column_name, v),
matched AS (SELECT load_date, column_name, v, sum(now) AS now, sum(before) AS before FROM (
              SELECT load_date, column_name, v, share AS now, 0 AS before FROM shares
              UNION ALL SELECT l.load_date, column_name, v, 0, share FROM loads l JOIN shares s ON s.load_date = l.previous) GROUP BY ALL),
moved AS (SELECT load_date, column_name, sum(now) FILTER (before = 0) AS fresh, sum(abs(now - before)) / 2 AS drift FROM matched GROUP BY ALL)
SELECT load_date, column_name, count(*) AS row_count, count(*) FILTER (v IS NULL) / count(*) AS null_share, count(DISTINCT v) AS distinct_values,
       CASE WHEN any_value(previous) IS NOT NULL THEN coalesce(any_value(fresh), 0) END AS new_share,
       CASE WHEN any_value(previous) IS NOT NULL THEN any_value(drift) END AS drift
FROM cells JOIN loads USING (load_date) JOIN moved USING (load_date, column_name) GROUP BY load_date, column_name
"""
