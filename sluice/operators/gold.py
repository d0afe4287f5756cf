"""Star schema (gold layer): customer and product dimensions and the sales fact.

Surrogate keys are positions in a stated order, numbered with ``dense_key``
(sorted parts, no single-task window).  The order is made total with the
remaining columns, so rows tied on the stated order get repeatable keys and
recomputing a dimension gives the same keys.  Fact lookups go through
``skew_join``: the lines of a hot customer account or best-selling product are
dealt over many tasks instead of landing in one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.clean import NA
from sluice.operators import silver
from sluice.operators.joins import hot_keys_per_set, mark_rows, skew_join
from sluice.operators.ordering import dense_key
from sluice.session import stored
from sluice.sources.tables import RawTables

CUSTOMER_KEY_ORDER = [
    "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
]
PRODUCT_KEY_ORDER = ["start_date", "product_number", "product_id"]


def customer_rows(customers: DataFrame, erp_customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Clean customers left-joined to ERP birth data and locations, every match kept (fan-out).

    Gender: the CRM value wins unless it is 'n/a' and an ERP row matched.
    """
    b = mark_rows(erp_customers.select(F.col("cid").alias("_b_cid"), F.col("bdate").alias("_b_bdate"), F.col("gen").alias("_b_gen")))
    loc = mark_rows(locations.select(F.col("cid").alias("_l_cid"), F.col("cntry").alias("_l_cntry")))
    # Clean customers hold one row per id; only the ERP sides can hold a hot number,
    # and both are probed in one pass.
    hot_births, hot_places = hot_keys_per_set([(b, [["_b_cid"]]), (loc, [["_l_cid"]])])
    joined = skew_join(customers, b, ["cst_key"], ["_b_cid"], "left", left_hot=[], right_hot=hot_births)
    # A number with many birth rows has as many rows on the left by now.
    joined = skew_join(joined, loc, ["cst_key"], ["_l_cid"], "left", left_hot=hot_births, right_hot=hot_places)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_l_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        merged_gender("cst_gndr", "_b_cid", "_b_gen").alias("gender"),
        F.col("_b_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
        F.col("cst_gndr").alias("_crm_gender"),
        F.col("_b_gen").alias("_erp_gender"),
    )


def merged_gender(crm: str, erp_key: str, erp: str) -> F.Column:
    """CRM is the master source for gender; ERP fills in only where CRM says 'n/a'."""
    return F.when((F.col(crm) == NA) & F.col(erp_key).isNotNull(), F.col(erp)).otherwise(F.col(crm))


def build_dim_customer(customers: DataFrame, erp_customers: DataFrame, locations: DataFrame) -> DataFrame:
    rows = stored(customer_rows(customers, erp_customers, locations).drop("_crm_gender", "_erp_gender"), "gold")
    keyed = dense_key(rows, CUSTOMER_KEY_ORDER, "customer_key")
    return keyed.select("customer_key", *CUSTOMER_KEY_ORDER)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product versions left-joined to their category (ids are unique: no fan-out)."""
    cat = categories.select(
        F.col("id").alias("_c_id"), F.col("cat").alias("category"), F.col("subcat").alias("subcategory"), "maintance"
    )
    # The category table is a fixed, small reference list; Spark broadcasts it by its size estimate.
    joined = products.join(cat, products["cat_id"] == cat["_c_id"], "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        "category",
        "subcategory",
        "maintance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        F.col("prd_end_dt").alias("end_date"),
    )


DIM_PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintance", "cost", "product_line", "start_date",
]


def build_dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current versions only (no derived end date), with a surrogate key by start date and number."""
    current = stored(product_rows(products.where(F.col("prd_end_dt").isNull()), categories).drop("end_date"), "gold")
    keyed = dense_key(current, PRODUCT_KEY_ORDER, "product_key")
    return keyed.select(*DIM_PRODUCT_COLUMNS)


def build_dim_product_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    rows = product_rows(products, categories)
    return rows.select(
        "product_id", "product_number", "product_name", "category_id", "category", "subcategory", "cost",
        "product_line", F.col("start_date").alias("valid_from"), F.col("end_date").alias("valid_to"),
        F.col("end_date").isNull().alias("is_current"),
    )


FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date", "sales", "quantity", "price"]


def build_fact_wide(sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows with every attribute of the dimension rows they matched (nulls where none matched).

    A fact row's surrogate key points at exactly the dimension row that
    produced it, so joining this frame's attributes is the same as joining
    the fact back to the dimension on its key, without a second join.
    """
    sales = mark_rows(sales)
    dc = dim_customer.withColumnRenamed("customer_id", "_dc_id")
    dp = dim_product.withColumnRenamed("product_number", "_dp_number")
    # One sampled pass finds the hot keys of both joins: the sales lines are read
    # once for both keys, and the second join's input is never computed just to probe it.
    sales_cust, sales_prd, dim_cust, dim_prd = hot_keys_per_set(
        [(sales, [["sls_cust_id"], ["sls_prd_key"]]), (dc, [["_dc_id"]]), (dp, [["_dp_number"]])]
    )
    wide = skew_join(sales, dc, ["sls_cust_id"], ["_dc_id"], "left", left_hot=sales_cust, right_hot=dim_cust)
    wide = skew_join(wide, dp, ["sls_prd_key"], ["_dp_number"], "left", left_hot=sales_prd, right_hot=dim_prd)
    return wide.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        F.col("_dc_id").alias("customer_id"),
        *[c for c in CUSTOMER_KEY_ORDER[1:]],
        "product_id",
        F.col("_dp_number").alias("product_number"),
        *[c for c in DIM_PRODUCT_COLUMNS[3:]],
    )


def build_fact_sales(sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Clean sales lines with business keys replaced by surrogate keys; every dimension match gives a row."""
    return build_fact_wide(sales, dim_customer, dim_product).select(*FACT_COLUMNS)


class StarSchema:
    """The clean tables and the star schema of one folder of raw tables, built lazily."""

    def __init__(self, spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None):
        self.raw = RawTables(spark, base_dir)
        self.as_of = as_of
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self._get("customers", lambda: silver.clean_customers(self.raw.crm_cust_info))

    @property
    def products(self) -> DataFrame:
        return self._get("products", lambda: silver.clean_products(self.raw.crm_prd_info))

    @property
    def sales(self) -> DataFrame:
        return self._get("sales", lambda: silver.clean_sales(self.raw.crm_sales_details))

    @property
    def erp_customers(self) -> DataFrame:
        return self._get("erp_customers", lambda: silver.clean_erp_customers(self.raw.erp_cust_az12, self.as_of))

    @property
    def locations(self) -> DataFrame:
        return self._get("locations", lambda: silver.clean_erp_locations(self.raw.erp_loc_a101))

    @property
    def categories(self) -> DataFrame:
        return self._get("categories", lambda: silver.clean_erp_categories(self.raw.erp_px_cat_g1v2))

    @property
    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer", lambda: build_dim_customer(self.customers, self.erp_customers, self.locations))

    @property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: build_dim_product(self.products, self.categories))

    @property
    def fact_wide(self) -> DataFrame:
        return self._get("fact_wide", lambda: build_fact_wide(self.sales, self.dim_customer, self.dim_product))

    @property
    def fact_sales(self) -> DataFrame:
        return self.fact_wide.select(*FACT_COLUMNS)

    @property
    def fact_with_customer(self) -> DataFrame:
        """The fact inner-joined to the customer dimension on customer_key."""
        return self.fact_wide.where(F.col("customer_key").isNotNull())

    @property
    def fact_with_product(self) -> DataFrame:
        """The fact inner-joined to the product dimension on product_key."""
        return self.fact_wide.where(F.col("product_key").isNotNull())


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension: CRM customers with ERP birth date, country and gender fill-in, surrogate key."""
    return StarSchema(spark, base_dir).dim_customer


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension: current versions with category data and a surrogate key."""
    return StarSchema(spark, base_dir).dim_product


def dim_product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product version with its validity interval and a current-version flag."""
    star = StarSchema(spark, base_dir)
    return build_dim_product_history(star.products, star.categories)


def fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales fact with surrogate keys of both dimensions."""
    return StarSchema(spark, base_dir).fact_sales


# Reference SQL (DuckDB).  Keys follow the same total order as the Spark jobs.

_CUSTOMER_ROWS_SQL = """
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name, c.cst_lastname AS last_name,
       l.cntry AS country, c.cst_marital_status AS marital_status,
       CASE WHEN c.cst_gndr = 'n/a' AND b.cid IS NOT NULL THEN b.gen ELSE c.cst_gndr END AS gender,
       b.bdate AS birthdate, c.cst_create_date AS create_date, c.cst_gndr AS crm_gender, b.gen AS erp_gender
FROM silver_customers c LEFT JOIN silver_erp_customers b ON c.cst_key = b.cid LEFT JOIN silver_erp_locations l ON c.cst_key = l.cid
"""

STAR_CTES = f"""{silver.CLEAN_LAYER_CTES},
customer_rows AS ({_CUSTOMER_ROWS_SQL}),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
         last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST, gender NULLS FIRST, birthdate NULLS FIRST,
         create_date NULLS FIRST) AS BIGINT) AS customer_key,
         customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date
  FROM customer_rows),
product_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
         c.cat AS category, c.subcat AS subcategory, c.maintance, p.prd_cost AS cost, p.prd_line AS product_line,
         p.prd_start_dt AS start_date, p.prd_end_dt AS end_date
  FROM silver_products p LEFT JOIN silver_erp_categories c ON p.cat_id = c.id),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id) AS BIGINT) AS product_key,
         product_id, product_number, product_name, category_id, category, subcategory, maintance, cost, product_line, start_date
  FROM product_rows WHERE end_date IS NULL),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
         s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales, s.sls_quantity AS quantity,
         s.sls_price AS price
  FROM silver_sales s LEFT JOIN dim_customer c ON s.sls_cust_id = c.customer_id
       LEFT JOIN dim_product p ON s.sls_prd_key = p.product_number)
"""

DIM_CUSTOMER_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_product"
DIM_PRODUCT_HISTORY_SQL = f"""WITH {STAR_CTES}
SELECT product_id, product_number, product_name, category_id, category, subcategory, cost, product_line,
       start_date AS valid_from, end_date AS valid_to, end_date IS NULL AS is_current FROM product_rows"""
FACT_SALES_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_sales"
