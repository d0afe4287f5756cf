"""The three layers as named tables with described columns, and their data dictionary.

The names point at the files that the loads wrote, so publishing copies nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sluice.plans.loads import GOLD_TABLES, Warehouse, load_silver, publish_gold
from sluice.session import stored
from sluice.sources.tables import RAW_TABLES

TABLE_NOTES = {
    "crm_cust_info": "Customers of the CRM", "crm_prd_info": "Product versions of the CRM", "crm_sales_details": "Sales lines of the CRM",
    "erp_cust_az12": "Birth data of the ERP", "erp_loc_a101": "Customer locations of the ERP", "erp_px_cat_g1v2": "Product categories of the ERP",
    "dim_customer": "Customers with birth date and country", "dim_product": "Current products with their category", "fact_sales": "Sales lines with the keys of both dimensions",
}

# What columns mean, as delivered and where the clean layer doesn't change the meaning.
RAW_NOTES = {
    "cst_id": "Customer id", "cst_key": "Customer number, AW and eight digits", "cst_firstname": "First name", "cst_lastname": "Last name",
    "cst_marital_status": "Marital status code (S, M)", "cst_gndr": "Gender code (F, M)", "cst_create_date": "Day the record was made",
    "prd_id": "Id of the product version", "prd_key": "Category, subcategory and product number in one key", "prd_nm": "Product name",
    "prd_cost": "Cost per unit in whole currency units", "prd_line": "Product line code (R, M, S, T)", "prd_start_dt": "First day of the version",
    "prd_end_dt": "End of the version as stated, often before its start",
    "sls_ord_num": "Order number", "sls_prd_key": "Product number sold", "sls_cust_id": "Id of the buying customer",
    "sls_order_dt": "Order date as the integer yyyymmdd", "sls_ship_dt": "Shipping date as the integer yyyymmdd", "sls_due_dt": "Due date as the integer yyyymmdd",
    "sls_sales": "Line amount in whole currency units", "sls_quantity": "Units sold", "sls_price": "Price per unit in whole currency units",
    "cid": "Customer number as the ERP writes it", "bdate": "Birth date", "gen": "Gender, coded or spelled out", "cntry": "Country, as code or name",
    "id": "Category id", "cat": "Category", "subcat": "Subcategory", "maintance": "Whether the product needs maintenance (Yes, No)",
}

# What changes in the clean layer.
CLEAN_NOTES = {
    "cst_marital_status": "Marital status (Single, Married, n/a)", "cst_gndr": "Gender (Female, Male, n/a)", "cat_id": "Category id, from the product key",
    "prd_key": "Product number that sales lines use", "prd_cost": "Cost per unit, 0 if unknown", "prd_line": "Product line by name, or n/a",
    "prd_end_dt": "Day before the next version starts; null for the last one",
    "sls_order_dt": "Order date, null if not valid", "sls_ship_dt": "Shipping date, null if not valid", "sls_due_dt": "Due date, null if not valid",
    "sls_sales": "Line amount, made quantity times price where it was not", "sls_price": "Price per unit, worked out where it was missing",
    "cid": "Customer number as the CRM writes it", "bdate": "Birth date, null if in the future", "gen": "Gender (Female, Male, n/a)", "cntry": "Country by name",
    "dwh_create_date": "Time of the load",
}

GOLD_NOTES = {
    "customer_key": "Key of the customer's row in dim_customer", "customer_id": "Customer id of the CRM", "customer_number": "Customer number",
    "first_name": "First name", "last_name": "Last name", "country": "Country", "marital_status": "Marital status (Single, Married, n/a)",
    "gender": "Gender from the CRM, or from the ERP where the CRM has none", "birthdate": "Birth date", "create_date": "Day the customer record was made",
    "product_key": "Key of the product's row in dim_product", "product_id": "Id of the product version", "product_number": "Product number",
    "product_name": "Product name", "category_id": "Category id", "category": "Category", "subcategory": "Subcategory",
    "maintance": "Whether the product needs maintenance (Yes, No)", "cost": "Cost per unit in whole currency units", "product_line": "Product line",
    "start_date": "First day of the version", "order_number": "Order number", "order_date": "Order date", "shipping_date": "Shipping date",
    "due_date": "Due date", "sales": "Line amount in whole currency units", "quantity": "Units sold", "price": "Price per unit in whole currency units",
}

NOTES = {"bronze": RAW_NOTES, "silver": RAW_NOTES | CLEAN_NOTES, "gold": GOLD_NOTES}
LAYER_TABLES = {"bronze": RAW_TABLES, "silver": RAW_TABLES, "gold": GOLD_TABLES}


def publish(spark: SparkSession, name: str, path: str, notes: dict[str, str], about: str) -> None:
    """Let the table ``name`` (``database.table``) stand for the Parquet files at ``path``, with a note per column.

    An older table of that name is replaced; its files stay.  A table that owns its files would lose them,
    so it is left alone and ValueError is raised.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a table that owns its data; drop or rename it first")
        spark.sql(f"DROP TABLE {name}")
    fields = [StructField(f.name, f.dataType, True, {"comment": notes[f.name]} if f.name in notes else None) for f in spark.read.parquet(path).schema]
    spark.catalog.createTable(name, path, "parquet", StructType(fields), about)


def publish_layers(wh: Warehouse, raw_dir: str) -> None:
    """Publish the raw tables of ``raw_dir`` and the clean and gold tables of the warehouse, by layer."""
    for layer, tables in LAYER_TABLES.items():
        wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        for table in tables:
            path = f"{raw_dir.rstrip('/')}/{table}.parquet" if layer == "bronze" else wh.path(layer, table)
            publish(wh.spark, f"{layer}.{table}", path, NOTES[layer], TABLE_NOTES[table])


def describe_table(spark: SparkSession, layer: str, table: str) -> DataFrame:
    """One row per column of a published table: place, type, filled and longest values, meaning.  One pass over the table."""
    rows = spark.table(f"{layer}.{table}")
    figures, columns = [F.count(F.lit(1)).alias("rows")], []
    for i, f in enumerate(rows.schema):
        text = isinstance(f.dataType, StringType)
        figures += [F.count(f.name).alias(f"filled_{i}"), (F.max(F.length(f.name)) if text else F.lit(None).cast("int")).alias(f"longest_{i}")]
        columns.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString().removesuffix("_ntz")).alias("data_type"),
            F.col("rows"), (F.col("rows") - F.col(f"filled_{i}")).alias("nulls"), F.col(f"longest_{i}").alias("longest"),
            F.lit(f.metadata.get("comment", f.name)).alias("description")))
    return rows.agg(*figures).select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.inline(F.array(*columns)))


def data_dictionary(spark: SparkSession) -> DataFrame:
    """One row per column of all published tables, read by name."""
    parts = [describe_table(spark, layer, table) for layer, tables in LAYER_TABLES.items() for table in tables]
    return stored(reduce(DataFrame.unionByName, parts), "catalog")


def warehouse_catalog(spark: SparkSession, base_dir: str, warehouse: str | None = None, as_of=None) -> DataFrame:
    """Build the clean and gold layers, publish all three by name and return their data dictionary."""
    wh = Warehouse(spark, warehouse)
    load_silver(wh, base_dir, as_of)
    publish_gold(wh)
    publish_layers(wh, base_dir)
    return data_dictionary(spark)
