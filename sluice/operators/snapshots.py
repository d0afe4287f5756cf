"""The state of every customer at the end of each month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.gold import StarSchema
from sluice.operators.silver import CLEAN_LAYER_CTES

LAST_MONTH = dt.date(2025, 12, 1)


def build_customer_month_snapshot(sales: DataFrame, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """One row per customer and month, from the month of the first order to ``last_month`` without gaps.

    Lines are summed per customer and month first.  Each such row then stands for its month and for the
    months until the next one with an order, so quiet months need no calendar table and no join.  The
    windows hold at most one row per month of a customer.  Later lines and lines without a customer or
    date are left out; null amounts count as 0.
    """
    end = F.add_months(F.lit(last_month), 1)
    active = sales.where(F.col("sls_cust_id").isNotNull() & (F.col("sls_order_dt") < end)).groupBy(
        F.col("sls_cust_id").alias("customer_id"), F.trunc("sls_order_dt", "month").alias("_month")).agg(
        F.countDistinct("sls_ord_num").alias("_orders"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("_revenue"))
    months = Window.partitionBy("customer_id").orderBy("_month")
    until = F.coalesce(F.lead("_month").over(months), end)
    spans = active.select(
        "*", F.sum("_revenue").over(months.rowsBetween(Window.unboundedPreceding, 0)).alias("total_revenue"),
        F.months_between(until, "_month").cast("int").alias("_length"))
    each = spans.select("*", F.explode(F.sequence(F.lit(0), F.col("_length") - 1)).alias("months_since_order"))
    ordered = F.col("months_since_order") == 0
    return each.select(
        "customer_id", F.add_months("_month", F.col("months_since_order")).alias("snapshot_month"),
        F.when(ordered, F.col("_orders")).otherwise(0).alias("month_orders"), F.when(ordered, F.col("_revenue")).otherwise(0).alias("month_revenue"),
        "total_revenue", "months_since_order")


def customer_month_snapshot(spark: SparkSession, base_dir: str, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Orders, revenue and months since the last order of each customer at the end of each month."""
    return build_customer_month_snapshot(StarSchema(spark, base_dir).sales, last_month)


# Reference SQL (DuckDB).

CUSTOMER_MONTH_SNAPSHOT_SQL = f"""WITH {CLEAN_LAYER_CTES},
lines AS (SELECT sls_cust_id AS id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS m, sls_ord_num AS o, coalesce(sls_sales, 0) AS s
          FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt < DATE '2026-01-01'),
per AS (SELECT id, m, count(DISTINCT o) AS orders, sum(s) AS revenue FROM lines GROUP BY ALL),
grid AS (SELECT id, CAST(unnest(generate_series(min(m), DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS m FROM lines GROUP BY id)
SELECT g.id AS customer_id, g.m AS snapshot_month, coalesce(orders, 0) AS month_orders, CAST(coalesce(revenue, 0) AS BIGINT) AS month_revenue,
       CAST(sum(coalesce(revenue, 0)) OVER w AS BIGINT) AS total_revenue, CAST(date_diff('month', max(per.m) OVER w, g.m) AS INTEGER) AS months_since_order
FROM grid g LEFT JOIN per ON per.id = g.id AND per.m = g.m WINDOW w AS (PARTITION BY g.id ORDER BY g.m ROWS UNBOUNDED PRECEDING)
"""
