"""The six raw source tables, read as Parquet from a folder.

Each table is a ``<folder>/<name>.parquet`` file or folder.  Readers are lazy,
so a job's filters and column choices reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

CRM_CUSTOMERS = "crm_cust_info"
CRM_PRODUCTS = "crm_prd_info"
CRM_SALES = "crm_sales_details"
ERP_CUSTOMERS = "erp_cust_az12"
ERP_LOCATIONS = "erp_loc_a101"
ERP_CATEGORIES = "erp_px_cat_g1v2"
EXPORT_LINES = "source_lines"
CUSTOMER_EXPORTS = "crm_cust_exports"

RAW_TABLES = (CRM_CUSTOMERS, CRM_PRODUCTS, CRM_SALES, ERP_CUSTOMERS, ERP_LOCATIONS, ERP_CATEGORIES)

# Column order of each raw table, as the source systems deliver them.
RAW_COLUMNS = {
    CRM_CUSTOMERS: ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"],
    CRM_PRODUCTS: ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"],
    CRM_SALES: ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"],
    ERP_CUSTOMERS: ["cid", "bdate", "gen"],
    ERP_LOCATIONS: ["cid", "cntry"],
    ERP_CATEGORIES: ["id", "cat", "subcat", "maintance"],
}

# Typed schema of each raw table (DDL strings).
RAW_SCHEMAS = {
    CRM_CUSTOMERS: "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
    "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE",
    CRM_PRODUCTS: "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
    "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ",
    CRM_SALES: "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, sls_ship_dt INT, "
    "sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT",
    ERP_CUSTOMERS: "cid STRING, bdate DATE, gen STRING",
    ERP_LOCATIONS: "cid STRING, cntry STRING",
    ERP_CATEGORIES: "id STRING, cat STRING, subcat STRING, maintance STRING",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whatever store ``path`` names; other errors are raised."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


class RawTables:
    """Lazy access to the raw tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def crm_cust_info(self) -> DataFrame:
        return self.table(CRM_CUSTOMERS)

    @cached_property
    def crm_prd_info(self) -> DataFrame:
        return self.table(CRM_PRODUCTS)

    @cached_property
    def crm_sales_details(self) -> DataFrame:
        return self.table(CRM_SALES)

    @cached_property
    def erp_cust_az12(self) -> DataFrame:
        return self.table(ERP_CUSTOMERS)

    @cached_property
    def erp_loc_a101(self) -> DataFrame:
        return self.table(ERP_LOCATIONS)

    @cached_property
    def erp_px_cat_g1v2(self) -> DataFrame:
        return self.table(ERP_CATEGORIES)

    @cached_property
    def source_lines(self) -> DataFrame:
        return self.table(EXPORT_LINES)
