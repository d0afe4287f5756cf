"""Products classed by their share of the year's revenue (ABC) and by how evenly they sell (XYZ)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.gold import StarSchema
from sluice.operators.ordering import ranked_in_group
from sluice.operators.silver import CLEAN_LAYER_CTES
from sluice.session import stored

MONTHS = 12


def build_product_abc_xyz(sales: DataFrame) -> DataFrame:
    """One row per order year and product with its revenue rank, both measures and both classes.

    Lines are summed per product and month first, so a best-seller costs twelve rows a year.  A is the
    products up to 80 % of the year's revenue, B those up to 95 %.  X sells evenly (standard deviation of
    the monthly quantities up to half their mean), Y less so (up to the mean).  Classes compare whole
    numbers, so a share of exactly 80 % falls on the right side.  A year or product that sold nothing in
    total has no measure and is in the last class.
    """
    months = sales.where(F.col("sls_order_dt").isNotNull()).groupBy(
        F.year("sls_order_dt").alias("order_year"), F.col("sls_prd_key").alias("product_number"), F.month("sls_order_dt").alias("_month")).agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("_revenue"), F.coalesce(F.sum("sls_quantity"), F.lit(0)).cast("decimal(18,0)").alias("_quantity"))
    products = months.groupBy("order_year", "product_number").agg(
        F.sum("_revenue").alias("revenue"), F.sum("_quantity").alias("_sold"), F.sum(F.col("_quantity") * F.col("_quantity")).alias("_squares"))
    products = stored(products.withColumn("_falling", -F.col("revenue")), "products")
    years = products.groupBy("order_year").agg(F.sum("revenue").alias("_year"))
    ranked = ranked_in_group(products, ["order_year"], ["_falling", "product_number"], "revenue", "revenue_rank", "_better").join(years, "order_year")

    sold, better, year = F.col("_sold").cast("decimal(18,0)"), F.col("_better"), F.col("_year")
    # Twelve times the sum of squares less the squared sum is the variance times 144.
    spread, square = F.col("_squares") * MONTHS - sold * sold, sold * sold
    earned, moved = year > 0, sold > 0
    return ranked.select(
        "order_year", "product_number", "revenue", "revenue_rank",
        F.when(earned, (better + F.col("revenue")) / year).alias("cumulative_share"),
        F.when(earned & (better * 5 < year * 4), "A").when(earned & (better * 20 < year * 19), "B").otherwise("C").alias("abc"),
        F.when(moved, F.sqrt(spread.cast("double")) / sold.cast("double")).alias("variation"),
        F.when(moved & (spread * 4 <= square), "X").when(moved & (spread <= square), "Y").otherwise("Z").alias("xyz"))


def product_abc_xyz(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue class and evenness class of every product sold, per year."""
    return build_product_abc_xyz(StarSchema(spark, base_dir).sales)


# Reference SQL (DuckDB).

PRODUCT_ABC_XYZ_SQL = f"""WITH {CLEAN_LAYER_CTES},
sold AS (SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, sls_prd_key AS product_number, month(sls_order_dt) AS m,
                sum(coalesce(sls_sales, 0)) AS revenue, sum(coalesce(sls_quantity, 0)) AS q
         FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY ALL),
grid AS (SELECT p.order_year, p.product_number, coalesce(revenue, 0) AS revenue, coalesce(q, 0) AS q
         FROM (SELECT DISTINCT order_year, product_number FROM sold) p CROSS JOIN range(1, 13) r(m) LEFT JOIN sold s
              ON s.order_year = p.order_year AND s.product_number = p.product_number AND s.m = r.m),
per AS (SELECT order_year, product_number, CAST(sum(revenue) AS BIGINT) AS revenue, CASE WHEN sum(q) > 0 THEN stddev_pop(q) / avg(q) END AS variation
        FROM grid GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER w AS revenue_rank, sum(revenue) OVER (w ROWS UNBOUNDED PRECEDING) AS upto,
                  sum(revenue) OVER (PARTITION BY order_year) AS total
           FROM per WINDOW w AS (PARTITION BY order_year ORDER BY revenue DESC, product_number))
SELECT order_year, product_number, revenue, revenue_rank, CASE WHEN total > 0 THEN upto / total END AS cumulative_share,
       CASE WHEN total > 0 AND (upto - revenue) * 100 < total * 80 THEN 'A' WHEN total > 0 AND (upto - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc,
       variation, CASE WHEN round(variation, 12) <= 0.5 THEN 'X' WHEN round(variation, 12) <= 1 THEN 'Y' ELSE 'Z' END AS xyz
FROM ranked
"""
