"""Approximate aggregates for very large fact tables: one pass, bounded state, stated error.

* distinct customers per month: HyperLogLog++ (``approx_count_distinct``);
* order value quantiles per month: Greenwald-Khanna (``percentile_approx``);
* heavy hitters: a frequent-items sketch (``approx_top_k``).

All three combine map-side, so a hot month or product costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.gold import StarSchema
from sluice.operators.reports import build_order_summary


def build_approx_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per order month (relative standard deviation ``rsd``)."""
    rows = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return rows.groupBy(
        F.year("sls_order_dt").cast("int").alias("order_year"), F.month("sls_order_dt").cast("int").alias("order_month")
    ).agg(F.approx_count_distinct("sls_cust_id", rsd).alias("approx_customers"))


def build_approx_order_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of order amount per month; rank error at most n / ``accuracy``."""
    orders = build_order_summary(sales).where(F.col("order_date").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return orders.groupBy(
        F.year("order_date").cast("int").alias("order_year"), F.month("order_date").cast("int").alias("order_month")
    ).agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "order_year", "order_month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_hitters(df: DataFrame, col: str, k: int) -> DataFrame:
    """(key, est): the keys of ``col`` with more than N/k of the N rows, at most ``k`` of them, found in one pass.

    The sketch overestimates a count by at most 3.5 N / m with m counters.  With m above 3.5 k (k + 1),
    no more than ``k`` keys can pass N/k, so none has to be cut.  Null keys count as rows only.
    """
    counters = max(10_000, 4 * k * (k + 1))
    found = df.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(`{col}`, {k + 1}, {counters})").alias("top"))
    rows = found.select("n", F.explode("top").alias("top")).select("n", F.col("top.item").alias("key"), F.col("top.count").alias("est"))
    return rows.where(F.col("key").isNotNull() & (F.col("est") * k > F.col("n"))).select("key", "est")


def build_approx_top_products(sales: DataFrame, k: int = 20) -> DataFrame:
    return heavy_hitters(sales, "sls_prd_key", k).select(
        F.col("key").alias("sls_prd_key"), F.col("est").cast("bigint").alias("est_lines"))


def approx_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    return build_approx_customers_by_month(StarSchema(spark, base_dir).sales)


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of order amount per month."""
    return build_approx_order_value_quantiles(StarSchema(spark, base_dir).sales)


def approx_top_products(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Products on the most sales lines, found in one pass with bounded state."""
    return build_approx_top_products(StarSchema(spark, base_dir).raw.crm_sales_details, k)
