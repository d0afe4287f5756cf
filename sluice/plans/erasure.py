"""Erase customers whose retention period is over, across the tables of all source systems."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import clean
from sluice.operators.joins import mark_rows, skew_join
from sluice.session import new_run_dir, stored
from sluice.sources.tables import CRM_CUSTOMERS, CRM_SALES, ERP_CUSTOMERS, ERP_LOCATIONS, RawTables

DEFAULT_CUTOFF = dt.date(2021, 1, 1)
NUMBER_COLUMNS = {CRM_CUSTOMERS: "cst_key", ERP_CUSTOMERS: "cid", ERP_LOCATIONS: "cid"}


def customer_number(c: str) -> Column:
    """A customer number as all systems would write it: upper case, no spaces or dashes, no leading NAS."""
    return F.regexp_replace(F.upper(F.translate(F.col(c), " -", "")), r"\ANAS", "")


def expired_customers(customers: DataFrame, sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """(id, expired) per customer: whether the latest record and order both lie before ``cutoff``; undated ones stay."""
    records = customers.where(F.col("cst_id").isNotNull()).groupBy(F.col("cst_id").alias("id")).agg(F.max("cst_create_date").alias("_made"))
    orders = sales.where(F.col("sls_cust_id").isNotNull()).groupBy(F.col("sls_cust_id").alias("id")).agg(
        F.max(clean.int_to_date("sls_order_dt")).alias("_ordered"))
    last = F.greatest("_made", "_ordered")
    return records.join(orders, "id", "left").select("id", F.coalesce(last < F.lit(cutoff), F.lit(False)).alias("expired"))


def erasable_numbers(customers: DataFrame, judged: DataFrame) -> DataFrame:
    """Customer numbers that belong to an expired customer and to no remaining one."""
    numbers = customers.where(F.col("cst_id").isNotNull()).select(F.col("cst_id").alias("id"), customer_number("cst_key").alias("_number")).distinct()
    return numbers.join(judged, "id").where(F.col("_number").isNotNull()).groupBy("_number").agg(F.min("expired").alias("_all")).where("_all").select("_number")


def erase_customers(tables: dict[str, DataFrame], target: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Write the four tables anew below ``target`` without expired customers; rows before, affected and after.

    Master data rows are removed.  Sales lines stay, without their customer id.  Who expires is settled
    once, from the tables given, which stay as they are; so a rerun after a stop writes the same tables.
    Erasing from the results again affects no row.
    """
    customers, sales = tables[CRM_CUSTOMERS], tables[CRM_SALES]
    judged = stored(expired_customers(customers, sales, cutoff), "erasure")
    numbers = stored(erasable_numbers(customers, judged), "erasure")
    expired = judged.where("expired").select(F.col("id").alias("_expired"))
    spark, counts = customers.sparkSession, []
    for name, rows in tables.items():
        columns = rows.columns
        if name == CRM_SALES:
            found = skew_join(mark_rows(rows), expired, ["sls_cust_id"], ["_expired"], "left", probe="left")
            kept = found.withColumn("sls_cust_id", F.when(F.col("_expired").isNull(), F.col("sls_cust_id")))
        else:
            found = skew_join(mark_rows(rows.withColumn("_of", customer_number(NUMBER_COLUMNS[name]))), numbers, ["_of"], ["_number"], "left", probe="left")
            gone = F.col("_number").isNotNull()
            if name == CRM_CUSTOMERS:
                found = found.join(expired, F.col("cst_id") == F.col("_expired"), "left")
                gone = F.when(F.col("cst_id").isNull(), gone).otherwise(F.col("_expired").isNotNull())
            kept = found.where(~gone)
        path = f"{target}/{name}.parquet"
        kept.select(*columns).write.mode("overwrite").parquet(path)
        measured = F.count("sls_cust_id" if name == CRM_SALES else F.lit(1))
        before, after = [t.agg(F.count(F.lit(1)), measured).first() for t in (rows, spark.read.parquet(path))]
        counts.append((name, before[0], before[1] - after[1], after[0]))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_affected bigint, rows_after bigint")


def customer_erasure(spark: SparkSession, base_dir: str, target: str | None = None, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Erase customers last active before ``cutoff`` from copies of the CRM and ERP tables."""
    raw = RawTables(spark, base_dir)
    names = (CRM_CUSTOMERS, CRM_SALES, ERP_CUSTOMERS, ERP_LOCATIONS)
    return erase_customers({t: raw.table(t) for t in names}, target or new_run_dir(spark, "erasure"), cutoff)


# Reference SQL (DuckDB).

def _number_sql(c: str) -> str:
    return f"regexp_replace(upper(replace(replace({c}, ' ', ''), '-', '')), '^NAS', '')"


CUSTOMER_ERASURE_SQL = f"""
WITH ordered AS (SELECT sls_cust_id AS id, max(CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
                        THEN try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') END) AS d FROM crm_sales_details GROUP BY 1),
judged AS (SELECT cst_id AS id, coalesce(greatest(max(cst_create_date), max(d)) < DATE '2021-01-01', false) AS expired
           FROM crm_cust_info LEFT JOIN ordered ON id = cst_id WHERE cst_id IS NOT NULL GROUP BY 1),
numbers AS (SELECT {_number_sql("cst_key")} AS number FROM crm_cust_info JOIN judged ON id = cst_id GROUP BY 1 HAVING bool_and(expired)),
counted AS (
  SELECT 'crm_cust_info' AS table_name, count(*) AS n, count(*) FILTER (CASE WHEN cst_id IS NULL THEN {_number_sql("cst_key")} IN
         (SELECT number FROM numbers WHERE number IS NOT NULL) ELSE cst_id IN (SELECT id FROM judged WHERE expired) END) AS hit FROM crm_cust_info
  UNION ALL SELECT 'erp_cust_az12', count(*), count(*) FILTER ({_number_sql("cid")} IN (SELECT number FROM numbers WHERE number IS NOT NULL)) FROM erp_cust_az12
  UNION ALL SELECT 'erp_loc_a101', count(*), count(*) FILTER ({_number_sql("cid")} IN (SELECT number FROM numbers WHERE number IS NOT NULL)) FROM erp_loc_a101
  UNION ALL SELECT 'crm_sales_details', count(*), count(*) FILTER (sls_cust_id IN (SELECT id FROM judged WHERE expired)) FROM crm_sales_details)
SELECT table_name, n AS rows_before, hit AS rows_affected, CASE table_name WHEN 'crm_sales_details' THEN n ELSE n - hit END AS rows_after FROM counted
"""
