"""Sales lines and money followed month by month through the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import clean
from sluice.operators.gold import STAR_CTES, StarSchema


def _amount(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def build_sales_reconciliation(raw_sales: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Lines and amounts per order month in the raw table, after cleaning and in the fact, and what changed.

    Raw lines have no valid month of their own, so the clean order date is worked out beside the raw
    amount, in one pass.  Each layer is summed to one row per month before they are compared.
    """
    lines = raw_sales.select(
        F.trunc(clean.int_to_date("sls_order_dt"), "month").alias("order_month"), F.col("sls_sales").alias("_raw"),
        clean.repaired_sales("sls_sales", "sls_quantity", "sls_price").alias("_clean"))
    before = lines.groupBy("order_month").agg(F.count(F.lit(1)).alias("raw_lines"), _amount("_raw").alias("raw_sales"), _amount("_clean").alias("clean_sales"))
    after = fact_sales.groupBy(F.trunc("order_date", "month").alias("_month")).agg(F.count(F.lit(1)).alias("fact_lines"), _amount("sales").alias("fact_sales"))
    zero = F.lit(0).cast("bigint")
    both = before.join(after, F.col("order_month").eqNullSafe(F.col("_month")), "full").select(
        F.coalesce("order_month", "_month").alias("order_month"),
        *[F.coalesce(c, zero).alias(c) for c in ("raw_lines", "fact_lines", "raw_sales", "clean_sales", "fact_sales")])
    return both.select(
        "*", (F.col("clean_sales") - F.col("raw_sales")).alias("repaired_sales"), (F.col("fact_lines") - F.col("raw_lines")).alias("fanout_lines"),
        (F.col("fact_sales") - F.col("clean_sales")).alias("fanout_sales"))


def sales_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly lines and amounts of the raw sales table, the clean table and the sales fact."""
    star = StarSchema(spark, base_dir)
    return build_sales_reconciliation(star.raw.crm_sales_details, star.fact_sales)


# Reference SQL (DuckDB).

SALES_RECONCILIATION_SQL = f"""WITH {STAR_CTES},
raw AS (SELECT CAST(date_trunc('month', CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
                    THEN try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') END) AS DATE) AS order_month,
               count(*) AS raw_lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS raw_sales FROM crm_sales_details GROUP BY 1),
cleaned AS (SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS clean_sales
            FROM silver_sales GROUP BY 1),
fact AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS fact_lines,
                CAST(coalesce(sum(sales), 0) AS BIGINT) AS fact_sales FROM fact_sales GROUP BY 1)
SELECT r.order_month, raw_lines, fact_lines, raw_sales, clean_sales, f.fact_sales, clean_sales - raw_sales AS repaired_sales,
       fact_lines - raw_lines AS fanout_lines, f.fact_sales - clean_sales AS fanout_sales
FROM raw r JOIN cleaned c ON r.order_month IS NOT DISTINCT FROM c.order_month JOIN fact f ON r.order_month IS NOT DISTINCT FROM f.order_month
"""
