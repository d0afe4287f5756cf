"""How often and how soon customers buy a product again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.gold import StarSchema
from sluice.operators.grouping import grouped
from sluice.operators.silver import CLEAN_LAYER_CTES


def build_reorder_interval(sales: DataFrame) -> DataFrame:
    """Buyers, repeat buyers and the median days between purchases, per product that someone bought on two days.

    Lines are first reduced to distinct purchase days and these to one row per customer and product, so
    repeated lines change nothing and a large account counts once.  The exact median is then taken over
    counts per interval length, of which a product has few.
    """
    lines = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()).select(
        F.col("sls_prd_key").alias("product_number"), "sls_cust_id", "sls_order_dt")
    buyer = ["product_number", "sls_cust_id"]
    bought = grouped(lines, [*buyer, "sls_order_dt"], [F.count(F.lit(1)).alias("_lines")], deal_by=buyer)
    customers = bought.groupBy("product_number", "sls_cust_id").agg(
        F.count(F.lit(1)).alias("_days"), F.datediff(F.max("sls_order_dt"), F.min("sls_order_dt")).alias("_span"))
    again = F.col("_days") > 1
    return customers.groupBy("product_number").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(again).alias("repeat_buyers"),
        F.median(F.when(again, F.col("_span") / (F.col("_days") - 1))).alias("median_days")).where(F.col("repeat_buyers") > 0)


def reorder_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeat buyers per product and the days after which they typically buy again."""
    return build_reorder_interval(StarSchema(spark, base_dir).sales)


# Reference SQL (DuckDB).

REORDER_INTERVAL_SQL = f"""WITH {CLEAN_LAYER_CTES},
per AS (SELECT sls_prd_key AS product_number, sls_cust_id, count(DISTINCT sls_order_dt) AS days, max(sls_order_dt) - min(sls_order_dt) AS span
        FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY ALL)
SELECT product_number, count(*) AS buyers, count(*) FILTER (days > 1) AS repeat_buyers, median(span / (days - 1)) FILTER (days > 1) AS median_days
FROM per GROUP BY product_number HAVING count(*) FILTER (days > 1) > 0
"""
