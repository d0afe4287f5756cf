"""Recover customers and dates that sales lines lack from the other lines of the same order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import silver
from sluice.operators.joins import mark_rows, skew_join
from sluice.operators.silver import CLEAN_LAYER_CTES
from sluice.session import new_run_dir
from sluice.sources.tables import RawTables

# What belongs to the order, so that all its lines should share it.
HEADER = ("sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def order_headers(sales: DataFrame) -> DataFrame:
    """Per order with a gap that can be filled: each header value on which its lines agree, else null."""
    found = sales.groupBy(F.col("sls_ord_num").alias("_order")).agg(
        *[F.min(c).alias(f"_min_{c}") for c in HEADER], *[F.max(c).alias(f"_max_{c}") for c in HEADER],
        *[(F.count(c) < F.count(F.lit(1))).alias(f"_gap_{c}") for c in HEADER])
    agreed = found.select("_order", *[
        F.when(F.col(f"_gap_{c}") & (F.col(f"_min_{c}") == F.col(f"_max_{c}")), F.col(f"_min_{c}")).alias(f"_known_{c}") for c in HEADER])
    return agreed.where(F.coalesce(*[F.col(f"_known_{c}").cast("string") for c in HEADER]).isNotNull())


def repair_headers(sales: DataFrame) -> DataFrame:
    """Clean sales lines with recovered header values, and how many were ``missing`` and ``recovered``.

    A missing value is filled in where the order's other lines hold exactly one value; values that are
    there never change.  Only lines with a gap are joined to their order.  Complete lines pass straight
    through, and a line without an order number stays as it is.
    """
    columns = sales.columns
    gaps = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in HEADER])
    counted = mark_rows(sales).withColumn("missing", gaps)
    complete = counted.where(F.col("missing") == 0).select(*columns, "missing", F.lit(0).alias("recovered"))
    joined = skew_join(counted.where(F.col("missing") > 0), order_headers(sales), ["sls_ord_num"], ["_order"], "left", probe="left")
    filled = reduce(lambda a, b: a + b, [(F.col(c).isNull() & F.col(f"_known_{c}").isNotNull()).cast("int") for c in HEADER])
    repaired = joined.select(
        *[F.coalesce(c, f"_known_{c}").alias(c) if c in HEADER else F.col(c) for c in columns], "missing", filled.alias("recovered"))
    return complete.unionByName(repaired)


def sales_header_repair(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the clean sales table with recovered header values to ``target``, a new folder; the lines that had a gap."""
    path = target or f"{new_run_dir(spark, 'header_repair')}/sales.parquet"
    repair_headers(silver.clean_sales(RawTables(spark, base_dir).crm_sales_details)).write.parquet(path)
    return spark.read.parquet(path).where(F.col("missing") > 0).select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"), F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipping_date"), F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales"), "missing", "recovered")


# Reference SQL (DuckDB).

SALES_HEADER_REPAIR_SQL = f"""WITH {CLEAN_LAYER_CTES},
known AS (SELECT sls_ord_num, {", ".join(f"CASE WHEN count(DISTINCT {c}) = 1 THEN any_value({c}) END AS k{i}" for i, c in enumerate(HEADER))}
          FROM silver_sales GROUP BY 1)
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, coalesce(sls_cust_id, k0) AS customer_id, coalesce(sls_order_dt, k1) AS order_date,
       coalesce(sls_ship_dt, k2) AS shipping_date, coalesce(sls_due_dt, k3) AS due_date, sls_sales AS sales,
       {" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in HEADER)} AS missing,
       {" + ".join(f"CAST({c} IS NULL AND k{i} IS NOT NULL AS INTEGER)" for i, c in enumerate(HEADER))} AS recovered
FROM silver_sales LEFT JOIN known USING (sls_ord_num) WHERE {" OR ".join(f"{c} IS NULL" for c in HEADER)}
"""
