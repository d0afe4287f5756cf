"""Frequent product sets bought together, by Spark's parallel FP-growth.

FP-growth never lists all subsets of a basket: each basket is sent once per
item group with only its prefix, and every group grows its own FP-tree, so a
very large basket does not turn into its power set in one task.  Baskets are
the distinct products of an order, reduced map-side first.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import RawTables


def order_baskets(sales: DataFrame) -> DataFrame:
    pairs = sales.select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product")).where(
        F.col("product").isNotNull()).distinct()
    return pairs.groupBy("order").agg(F.collect_list("product").alias("items"))


def build_frequent_itemsets(sales: DataFrame, min_support: float = 0.002) -> DataFrame:
    baskets = order_baskets(sales)
    orders = sales.select("sls_ord_num").distinct().count()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    # FP-growth counts baskets with a product; orders whose lines all lack one hold no item.
    return sets.select(
        F.array_sort("items").alias("items"), F.size("items").alias("size"), F.col("freq").cast("bigint").alias("orders"),
        (F.col("freq") / F.lit(float(max(orders, 1)))).alias("support"))


def frequent_itemsets(spark: SparkSession, base_dir: str, min_support: float = 0.002) -> DataFrame:
    """Product sets of any size held by at least ``min_support`` of all orders."""
    return build_frequent_itemsets(RawTables(spark, base_dir).crm_sales_details, min_support)
