"""Incremental loads of the clean layer: customer upsert and month-by-month sales refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import clean
from sluice.operators import silver
from sluice.operators.silver import CUSTOMER_COLUMNS, customer_rank_key
from sluice.session import new_run_dir
from sluice.sources.tables import RawTables, path_exists

DEFAULT_CUTOFF = dt.date(2024, 1, 1)


# Customer upsert

def _stored_customers(kept_raw: DataFrame) -> DataFrame:
    """Stored form of the clean customer table: clean columns plus the raw values that rank versions."""
    return kept_raw.select(
        "cst_id",
        *[F.col(c).alias(f"_src_{c}") for c in CUSTOMER_COLUMNS[1:]],
    )


def _clean_view(stored: DataFrame) -> DataFrame:
    raw = stored.select("cst_id", *[F.col(f"_src_{c}").alias(c) for c in CUSTOMER_COLUMNS[1:]])
    return raw.select(
        "cst_id", "cst_key",
        clean.trim_spaces("cst_firstname").alias("cst_firstname"), clean.trim_spaces("cst_lastname").alias("cst_lastname"),
        clean.marital_status_label("cst_marital_status").alias("cst_marital_status"),
        clean.crm_gender_label("cst_gndr").alias("cst_gndr"), "cst_create_date",
    )


def merge_customers(stored: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """New stored table: per id the better of the stored row and the batch's best row; no row deleted.

    Both sides are ranked by the clean load's own ranking, and a min over
    a struct is associative, so merging in batches equals one clean load
    over all rows, and merging a batch twice changes nothing.
    """
    current = stored.select("cst_id", *[F.col(f"_src_{c}").alias(c) for c in CUSTOMER_COLUMNS[1:]])
    incoming = silver.latest_customer_rows(batch_raw)
    return _stored_customers(silver.latest_customer_rows(current.unionByName(incoming)))


def customer_upsert(spark: SparkSession, base_dir: str, cutoff: dt.date = DEFAULT_CUTOFF, target: str | None = None) -> DataFrame:
    """Initial clean load before ``cutoff``, then merge of the later rows; the final clean customer table."""
    root = target or new_run_dir(spark, "customer_upsert")
    raw = RawTables(spark, base_dir).crm_cust_info
    early = F.col("cst_create_date") < F.lit(cutoff)
    _stored_customers(silver.latest_customer_rows(raw.where(early))).write.mode("overwrite").parquet(f"{root}/v1")
    batch = raw.where(~early | F.col("cst_create_date").isNull())
    merge_customers(spark.read.parquet(f"{root}/v1"), batch).write.mode("overwrite").parquet(f"{root}/v2")
    return _clean_view(spark.read.parquet(f"{root}/v2"))


# Month-by-month sales refresh

PART_COLS = ["order_year", "order_month"]
FILES_PER_PART = 4
SALES_OUT = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]


def _with_parts(clean_sales: DataFrame) -> DataFrame:
    return clean_sales.withColumn("order_year", F.year("sls_order_dt").cast("int")).withColumn(
        "order_month", F.month("sls_order_dt").cast("int"))


def apply_month_batch(spark: SparkSession, table: str, raw_batch: DataFrame, in_batch: Column, staging: str) -> None:
    """Rewrite only the order-month parts that ``raw_batch`` touches.

    A part's new content is its rows from other batches (told apart by the
    raw order integer, kept as ``_raw_order_dt``; this matters only for the
    null-date part, which several batches share) plus the batch's rows.
    The new parts are staged first, then swapped in with dynamic partition
    overwrite, so a table is never read and overwritten by one job.
    """
    cleaned = _with_parts(raw_batch.select(*silver.clean_sales_columns(), F.col("sls_order_dt").alias("_raw_order_dt")))
    touched = cleaned.select(*PART_COLS).distinct()
    if path_exists(spark, table):
        existing = spark.read.parquet(table)
        kept = existing.join(F.broadcast(touched), [existing[c].eqNullSafe(touched[c]) for c in PART_COLS], "left_semi").where(
            ~in_batch(F.col("_raw_order_dt")))
        new_parts = kept.select(*cleaned.columns).unionByName(cleaned)
    else:
        new_parts = cleaned
    # One part's rows go to few tasks, so that not every task writes a file into every part.
    dealt = new_parts.repartition(*PART_COLS, F.pmod(F.xxhash64("sls_ord_num"), F.lit(FILES_PER_PART)))
    dealt.write.mode("overwrite").partitionBy(*PART_COLS).parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PART_COLS).parquet(table))


def sales_month_refresh(spark: SparkSession, base_dir: str, split: int = 20230101, target: str | None = None) -> DataFrame:
    """Clean sales kept in order-month parts, refreshed in two batches split at raw date ``split``."""
    root = target or new_run_dir(spark, "sales_month_refresh")
    table = f"{root}/crm_sales_details"
    raw = RawTables(spark, base_dir).crm_sales_details

    def first(c: Column) -> Column:
        return F.coalesce(c < split, F.lit(False))

    def second(c: Column) -> Column:
        return ~first(c)

    apply_month_batch(spark, table, raw.where(first(F.col("sls_order_dt"))), first, f"{root}/staging_1")
    apply_month_batch(spark, table, raw.where(second(F.col("sls_order_dt"))), second, f"{root}/staging_2")
    return spark.read.parquet(table).select(*SALES_OUT)
