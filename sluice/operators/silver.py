"""Clean (silver) layer: one pure function per raw table, raw DataFrame in, clean DataFrame out.

Only the customer table changes its row count: one current record is kept
per customer id.  Products need the next version's start date, computed with
``next_in_group`` so that a product with very many versions is still split
over tasks.  Sales and the three ERP tables are row-by-row projections: no
shuffle at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import clean
from sluice.operators.ordering import next_in_group
from sluice.sources.tables import RawTables

CUSTOMER_TIE_BREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"]


def customer_rank_key() -> F.Column:
    """Ranking of customer versions as one struct: smaller is better.

    Latest create date first (null dates last), then the remaining raw
    columns ascending with nulls first, compared by bytes.
    """
    return F.struct(
        F.col("cst_create_date").isNull().alias("_no_date"),
        (-F.unix_date("cst_create_date")).alias("_age"),
        *[F.col(c) for c in CUSTOMER_TIE_BREAK],
        F.col("cst_create_date"),
    )


def latest_customer_rows(crm_cust_info: DataFrame) -> DataFrame:
    """The raw record kept per non-null cst_id: the best one by ``customer_rank_key``.

    A min over a struct is an aggregate, so it combines map-side: a customer
    id with millions of rows costs one partial result per task, not a sort of
    all its rows in one task.
    """
    best = (
        crm_cust_info.where(F.col("cst_id").isNotNull())
        .groupBy("cst_id")
        .agg(F.min(customer_rank_key()).alias("_best"))
    )
    return best.select("cst_id", *[F.col(f"_best.{c}").alias(c) for c in CUSTOMER_COLUMNS[1:]])


def clean_customers(crm_cust_info: DataFrame) -> DataFrame:
    kept = latest_customer_rows(crm_cust_info)
    return kept.select(
        "cst_id",
        "cst_key",
        clean.trim_spaces("cst_firstname").alias("cst_firstname"),
        clean.trim_spaces("cst_lastname").alias("cst_lastname"),
        clean.marital_status_label("cst_marital_status").alias("cst_marital_status"),
        clean.crm_gender_label("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
    )


def clean_products(crm_prd_info: DataFrame) -> DataFrame:
    """Split keys, default cost, decode line, and end each version the day before the next one starts.

    Versions chain by the raw key (so one product number under two category
    prefixes forms two chains), ordered by start then prd_id.  The stated end
    date of the source is not used.
    """
    chained = next_in_group(
        crm_prd_info.select("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt"),
        ["prd_key"],
        ["prd_start_dt", "prd_id"],
        "prd_start_dt",
        "_next_start",
    )
    return chained.select(
        "prd_id",
        clean.category_id("prd_key").alias("cat_id"),
        clean.product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        clean.product_line_label("prd_line").alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.date_sub(F.col("_next_start").cast("date"), 1).alias("prd_end_dt"),
    )


def clean_sales_columns() -> list[F.Column]:
    """Clean sales columns as expressions over the raw columns (dates validated, amount and price repaired)."""
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return [
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id"),
        clean.int_to_date("sls_order_dt").alias("sls_order_dt"),
        clean.int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        clean.int_to_date("sls_due_dt").alias("sls_due_dt"),
        clean.repaired_sales(s, q, p).alias("sls_sales"),
        F.col(q),
        clean.repaired_price(s, q, p).alias("sls_price"),
    ]


def clean_sales(crm_sales_details: DataFrame) -> DataFrame:
    """Validate integer dates and repair amount and price; both repairs read the raw values."""
    return crm_sales_details.select(*clean_sales_columns())


def clean_erp_customers(erp_cust_az12: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    return erp_cust_az12.select(
        clean.erp_customer_number("cid").alias("cid"),
        F.when(F.col("bdate") > clean.as_of_lit(as_of), F.lit(None).cast("date")).otherwise(F.col("bdate")).alias("bdate"),
        clean.erp_gender_label("gen").alias("gen"),
    )


def clean_erp_locations(erp_loc_a101: DataFrame) -> DataFrame:
    return erp_loc_a101.select(
        clean.location_customer_number("cid").alias("cid"),
        clean.country_name("cntry").alias("cntry"),
    )


def clean_erp_categories(erp_px_cat_g1v2: DataFrame) -> DataFrame:
    return erp_px_cat_g1v2.select("id", "cat", "subcat", clean.maintenance_flag("maintance").alias("maintance"))


# Named jobs over a folder of raw tables.

def silver_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean CRM customers: one current record per customer id, names trimmed, codes decoded."""
    return clean_customers(RawTables(spark, base_dir).crm_cust_info)


def silver_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean CRM product versions with category id, product number and derived validity end."""
    return clean_products(RawTables(spark, base_dir).crm_prd_info)


def silver_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean CRM sales lines: validated dates, repaired amount and price."""
    return clean_sales(RawTables(spark, base_dir).crm_sales_details)


def silver_erp_customers(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Clean ERP birth data: NAS prefix stripped, future birth dates nulled, gender decoded."""
    return clean_erp_customers(RawTables(spark, base_dir).erp_cust_az12, as_of)


def silver_erp_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean ERP locations: dashes removed from the number, country codes written out."""
    return clean_erp_locations(RawTables(spark, base_dir).erp_loc_a101)


def silver_erp_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean ERP categories: carriage returns and spaces removed around the maintenance flag."""
    return clean_erp_categories(RawTables(spark, base_dir).erp_px_cat_g1v2)


# Reference SQL (DuckDB, raw tables as views under their names) stating what each job returns.

CLEAN_CUSTOMERS_SQL = """
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
             cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
             cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL) ranked
WHERE rn = 1
"""

CLEAN_PRODUCTS_SQL = """
SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_key, prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) AS DATE) - 1 AS DATE) AS prd_end_dt
FROM crm_prd_info
"""

CLEAN_SALES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN sls_ship_dt > 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN sls_due_dt > 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                 OR (sls_quantity IS NOT NULL AND sls_price IS NOT NULL AND sls_sales != sls_quantity * abs(sls_price))
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(trunc(sls_sales / nullif(sls_quantity, 0)) AS INTEGER) ELSE sls_price END AS sls_price
FROM crm_sales_details
"""

CLEAN_ERP_CUSTOMERS_SQL = """
SELECT CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > DATE '2026-01-01' THEN NULL ELSE bdate END AS bdate,
       CASE upper(trim(replace(gen, chr(13), ''), ' ')) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
            WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END AS gen
FROM erp_cust_az12
"""

CLEAN_ERP_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL THEN 'n/a'
            WHEN upper(trim(replace(cntry, chr(13), ''), ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN upper(trim(replace(cntry, chr(13), ''), ' ')) = 'DE' THEN 'Germany'
            ELSE trim(replace(cntry, chr(13), ''), ' ') END AS cntry
FROM erp_loc_a101
"""

CLEAN_ERP_CATEGORIES_SQL = """
SELECT id, cat, subcat, trim(replace(maintance, chr(13), ''), ' ') AS maintance FROM erp_px_cat_g1v2
"""

# The six clean tables as CTEs, for reference SQL of jobs built on them.
CLEAN_LAYER_CTES = f"""
silver_customers AS ({CLEAN_CUSTOMERS_SQL}),
silver_products AS ({CLEAN_PRODUCTS_SQL}),
silver_sales AS ({CLEAN_SALES_SQL}),
silver_erp_customers AS ({CLEAN_ERP_CUSTOMERS_SQL}),
silver_erp_locations AS ({CLEAN_ERP_LOCATIONS_SQL}),
silver_erp_categories AS ({CLEAN_ERP_CATEGORIES_SQL})
"""
