"""Load controls: row counts, ordered preview, export duplicates and the deduplicated clean sales."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import silver
from sluice.operators.grouping import grouped
from sluice.session import new_run_dir
from sluice.sources.tables import CRM_SALES, RAW_COLUMNS, RAW_TABLES, RawTables

SALES_COLUMNS = RAW_COLUMNS[CRM_SALES]


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and the smallest non-null value of its first column (the first preview row)."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("cnt"), F.min(df.columns[0]).cast("string").alias("preview_key")).select(
            F.lit(name).alias("table_name"), "cnt", "preview_key")
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in the order of all columns (nulls first); a distributed top-n."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def export_duplicates(sales: DataFrame) -> DataFrame:
    """Sales lines delivered more than once, identical in every column, with their number of copies."""
    return grouped(sales, SALES_COLUMNS, [F.count(F.lit(1)).alias("copies")]).where(F.col("copies") >= 2)


def dedup_clean_sales(sales: DataFrame) -> DataFrame:
    """Each distinct raw line once, cleaned, with how many raw lines it stands for.

    A line exported very many times is counted map-side before the shuffle, so
    it costs one partial count per task.
    """
    distinct = grouped(sales, SALES_COLUMNS, [F.count(F.lit(1)).alias("copies")])
    return distinct.select(*silver.clean_sales_columns(), "copies")


def dq_table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each raw table and the key of its first preview row."""
    raw = RawTables(spark, base_dir)
    return table_row_counts({t: raw.table(t) for t in RAW_TABLES})


def table_preview_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten raw sales rows in a fixed order."""
    return table_preview(RawTables(spark, base_dir).crm_sales_details)


def sales_export_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines the export delivered more than once."""
    return export_duplicates(RawTables(spark, base_dir).crm_sales_details)


def sales_line_dedup(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the deduplicated clean sales table and return it."""
    path = target or f"{new_run_dir(spark, 'sales_line_dedup')}/crm_sales_details_dedup.parquet"
    dedup_clean_sales(RawTables(spark, base_dir).crm_sales_details).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB).

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS cnt, CAST(min({RAW_COLUMNS[t][0]}) AS VARCHAR) AS preview_key FROM {t}"
    for t in RAW_TABLES
)

TABLE_PREVIEW_SQL = f"""
SELECT * FROM crm_sales_details ORDER BY {', '.join(c + ' NULLS FIRST' for c in SALES_COLUMNS)} LIMIT 10
"""

EXPORT_DUPLICATES_SQL = f"""
SELECT {', '.join(SALES_COLUMNS)}, count(*) AS copies FROM crm_sales_details GROUP BY ALL HAVING count(*) >= 2
"""

SALES_LINE_DEDUP_SQL = f"""WITH d AS (SELECT {', '.join(SALES_COLUMNS)}, count(*) AS copies FROM crm_sales_details GROUP BY ALL),
silver_sales AS ({silver.CLEAN_SALES_SQL.replace('FROM crm_sales_details', 'FROM d').replace('SELECT sls_ord_num,', 'SELECT copies, sls_ord_num,')})
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price, copies
FROM silver_sales
"""
