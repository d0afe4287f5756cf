"""Data-quality checks: each returns the rows that violate one rule.

Checks take DataFrames, so the same rule runs on the raw and the clean layer.
Duplicate and profile checks aggregate first (map-side combine), membership
checks are anti-joins against the distinct keys of the other table, and the
joins that meet the hot customer account go through ``skew_join``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import clean
from sluice.operators import silver
from sluice.operators.gold import STAR_CTES, StarSchema, customer_rows, product_rows
from sluice.operators.joins import skew_join
from sluice.operators.ordering import next_in_group
from sluice.operators.rows import repeat_rows
from sluice.operators.silver import CUSTOMER_COLUMNS, customer_rank_key
from sluice.session import new_run_dir, stored
from sluice.sources.tables import RAW_SCHEMAS, RawTables

MIN_BIRTHDATE = dt.date(1924, 1, 1)
MIN_ORDER_INT, MAX_ORDER_INT = 19000101, 20500101
#: Characters that the warehouse's text columns hold.
MAX_TEXT_LENGTH = 50


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Keys

def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row, plus the null key (however many rows hold it)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where((F.col("cnt") > 1) | F.col(key).isNull())
        .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "cnt")
    )


def duplicate_keys_over(df: DataFrame, key: str, threshold: int = 2) -> DataFrame:
    """Key values held by more than ``threshold`` rows, plus the null key."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where((F.col("cnt") > threshold) | F.col(key).isNull())
        .select(key, "cnt")
    )


def superseded_rows(crm_cust_info: DataFrame) -> DataFrame:
    """Raw customer rows that the clean load drops: all but the best row of each non-null cst_id.

    Copies are counted first, so a customer with a huge number of repeated
    rows is one aggregated row per distinct version; copies are re-expanded
    at the end.
    """
    versions = (
        crm_cust_info.where(F.col("cst_id").isNotNull())
        .groupBy(*CUSTOMER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_rk", customer_rank_key())
    )
    best = versions.groupBy(F.col("cst_id").alias("_best_id")).agg(F.min("_rk").alias("_best"))
    marked = skew_join(versions, best, ["cst_id"], ["_best_id"], "inner", probe="left")
    extra = F.col("_copies") - F.when(F.col("_rk").eqNullSafe(F.col("_best")), 1).otherwise(0)
    return repeat_rows(marked.withColumn("_extra", extra), "_extra").select(*CUSTOMER_COLUMNS)


# Text

UNTRIMMED_COLUMNS = [
    ("crm_cust_info", "cst_firstname"), ("crm_cust_info", "cst_lastname"), ("crm_prd_info", "prd_nm"),
    ("crm_sales_details", "sls_ord_num"), ("erp_cust_az12", "cid"), ("erp_px_cat_g1v2", "cat"),
    ("erp_px_cat_g1v2", "subcat"), ("erp_px_cat_g1v2", "maintance"),
]


def untrimmed(tables: dict[str, DataFrame], columns=UNTRIMMED_COLUMNS) -> DataFrame:
    """Distinct values with leading or trailing spaces, with the number of rows holding each."""
    frames = [
        tables[t].where(F.col(c) != clean.trim_spaces(c))
        .groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "cnt")
        for t, c in columns
    ]
    return _union(frames)


def too_long(tables: dict[str, DataFrame], max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Text values of more than ``max_length`` characters, with their length and number of rows.

    All text columns of a table are checked in one scan; only the long values are shuffled.
    """
    frames = []
    for name, df in tables.items():
        texts = [f.name for f in df.schema if f.dataType.typeName() == "string"]
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts])
        long = df.select(F.explode(F.filter(cells, lambda x: F.length(x["value"]) > max_length)).alias("cell")).select("cell.*")
        frames.append(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")).select(
            F.lit(name).alias("table_name"), "column_name", "value", F.length("value").alias("length"), "cnt"))
    return _union(frames)


VALUE_PROFILE_COLUMNS = [
    ("crm_cust_info", "cst_marital_status", clean.marital_status_label),
    ("crm_cust_info", "cst_gndr", clean.crm_gender_label),
    ("crm_prd_info", "prd_line", clean.product_line_label),
    ("erp_cust_az12", "gen", clean.erp_gender_label),
    ("erp_loc_a101", "cntry", clean.country_name),
    ("erp_px_cat_g1v2", "maintance", clean.maintenance_flag),
]


def value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct raw values of the coded columns beside their clean label, raw length and row count."""
    frames = []
    for t, c, label in VALUE_PROFILE_COLUMNS:
        counted = tables[t].groupBy(F.col(c).alias("raw_value")).agg(F.count(F.lit(1)).alias("cnt"))
        frames.append(counted.select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "raw_value",
            label("raw_value").alias("clean_value"), F.length("raw_value").alias("raw_length"), "cnt",
        ))
    return _union(frames)


def cleaned_preview(crm_prd_info: DataFrame, crm_cust_info: DataFrame) -> DataFrame:
    """Raw beside clean: product cost and line per version, trimmed names per kept customer."""
    products = crm_prd_info.select(
        F.lit("product").alias("kind"), F.col("prd_id").alias("id"),
        F.col("prd_cost").cast("string").alias("raw_1"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("string").alias("clean_1"),
        F.col("prd_line").alias("raw_2"), clean.product_line_label("prd_line").alias("clean_2"),
    )
    customers = silver.latest_customer_rows(crm_cust_info).select(
        F.lit("customer").alias("kind"), F.col("cst_id").alias("id"),
        F.col("cst_firstname").alias("raw_1"), clean.trim_spaces("cst_firstname").alias("clean_1"),
        F.col("cst_lastname").alias("raw_2"), clean.trim_spaces("cst_lastname").alias("clean_2"),
    )
    return products.unionByName(customers)


# Measures and dates

# Conditions take a prefix, for columns inside a struct.

def is_bad_measure() -> Column:
    return F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)


def is_bad_int_date(at: str = "") -> Column:
    d = F.col(f"{at}sls_order_dt")
    return (d <= 0) | (F.length(d.cast("string")) != 8)


def is_order_out_of_range(at: str, is_int: bool, order_lo: int = MIN_ORDER_INT, order_hi: int = MAX_ORDER_INT) -> Column:
    order = F.col(f"{at}sls_order_dt")
    lo, hi = [F.lit(x) if is_int else F.to_date(F.lit(str(x)), "yyyyMMdd") for x in (order_lo, order_hi)]
    return (order > hi) | (order < lo)


def is_birthdate_out_of_range(as_of=None, birth_lo: dt.date = MIN_BIRTHDATE) -> Column:
    return (F.col("bdate") < F.lit(birth_lo)) | (F.col("bdate") > clean.as_of_lit(as_of))


def is_date_order_broken(at: str = "") -> Column:
    o = F.col(f"{at}sls_order_dt")
    return (o > F.col(f"{at}sls_ship_dt")) | (o > F.col(f"{at}sls_due_dt"))


def is_interval_broken() -> Column:
    return F.col("prd_end_dt").isNotNull() & (F.col("prd_end_dt") < F.col("prd_start_dt"))


def _measures(at: str) -> list[Column]:
    return [F.col(f"{at}{c}") for c in ("sls_sales", "sls_quantity", "sls_price")]


def is_inconsistent(at: str = "") -> Column:
    s, q, p = _measures(at)
    return (s != q * p) | s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)


def repaired_measures(at: str = "") -> list[Column]:
    s, q, p = _measures(at)
    return [clean.repaired_sales(s, q, p).alias("sls_sales"), q.alias("sls_quantity"), clean.repaired_price(s, q, p).alias("sls_price")]


def bad_measure(products: DataFrame) -> DataFrame:
    return products.where(is_bad_measure()).select("prd_id", "prd_key", "prd_cost")


def bad_int_date(crm_sales_details: DataFrame) -> DataFrame:
    return crm_sales_details.where(is_bad_int_date()).select(
        "sls_ord_num", F.nullif(F.col("sls_order_dt"), F.lit(0)).alias("sls_order_dt"), "sls_ship_dt", "sls_due_dt"
    )


def date_out_of_range(sales: DataFrame, erp_customers: DataFrame, as_of=None, order_lo=MIN_ORDER_INT, order_hi=MAX_ORDER_INT,
                      birth_lo: dt.date = MIN_BIRTHDATE) -> DataFrame:
    """Order dates outside the business range and birth dates before ``birth_lo`` or after ``as_of``.

    Works on integer (raw) and date (clean) order dates alike: the bounds take
    the column's type.
    """
    is_int = dict(sales.dtypes)["sls_order_dt"] in ("int", "bigint")
    orders = sales.where(is_order_out_of_range("", is_int, order_lo, order_hi)).select(
        F.lit("order_date").alias("check"), F.col("sls_ord_num").alias("key_value"), F.col("sls_order_dt").cast("string").alias("value")
    )
    births = erp_customers.where(is_birthdate_out_of_range(as_of, birth_lo)).select(
        F.lit("birthdate").alias("check"), F.col("cid").alias("key_value"), F.date_format("bdate", "yyyy-MM-dd").alias("value")
    )
    return orders.unionByName(births)


def date_order(sales: DataFrame) -> DataFrame:
    return sales.where(is_date_order_broken()).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt"
    )


def interval_corrected(products: DataFrame) -> DataFrame:
    """Versions whose stated end lies before their start."""
    return products.where(is_interval_broken()).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def interval_as_written(crm_prd_info: DataFrame) -> DataFrame:
    """The source's inverted check: start's calendar date before the end's (the plausible rows)."""
    return crm_prd_info.where(
        F.datediff(F.col("prd_start_dt").cast("date"), F.col("prd_end_dt").cast("date")) < 0
    ).select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt")


def interval_by_key(crm_prd_info: DataFrame, keys: list[str] | None = None, top: int = 2) -> DataFrame:
    """Version history of chosen raw keys: stated end beside the end derived from the next start.

    Without ``keys``, the ``top`` keys with most versions (ties by key) are shown.
    """
    spark = crm_prd_info.sparkSession
    if keys is None:
        chosen = (
            crm_prd_info.groupBy("prd_key").count()
            .orderBy(F.col("count").desc(), F.col("prd_key").asc())
            .limit(top).select(F.col("prd_key").alias("_k"))
        )
    else:
        chosen = spark.createDataFrame([(k,) for k in keys], "_k string")
    # At most ``top`` (or len(keys)) rows: a bounded broadcast.
    picked = crm_prd_info.join(F.broadcast(chosen), crm_prd_info["prd_key"] == F.col("_k"), "left_semi")
    chained = next_in_group(picked, ["prd_key"], ["prd_start_dt", "prd_id"], "prd_start_dt", "_next")
    return chained.select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt", F.date_sub(F.col("_next").cast("date"), 1).alias("derived_end")
    )


def sales_consistency(crm_sales_details: DataFrame) -> DataFrame:
    """Distinct repaired (sales, quantity, price) of lines breaking sales = quantity x price."""
    return crm_sales_details.where(is_inconsistent()).select(*repaired_measures()).distinct()


# Membership

def orphan_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Raw product versions whose category id is not in the category table."""
    with_cat = products.select("prd_id", "prd_key", clean.category_id("prd_key").alias("cat_id"))
    return with_cat.join(categories.select(F.col("id").alias("_id")), F.col("cat_id") == F.col("_id"), "left_anti")


def orphan_category_and_unsold(products: DataFrame, categories: DataFrame, sales: DataFrame) -> DataFrame:
    orphans = orphan_category(products, categories).withColumn("prd_number", clean.product_number("prd_key"))
    sold = sales.select(F.col("sls_prd_key").alias("_sold"))
    return skew_join(orphans, sold, ["prd_number"], ["_sold"], "left_anti")


def orphan_customer(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines with a customer id or product number missing from the clean master tables."""
    cols = ["sls_ord_num", "sls_prd_key", "sls_cust_id"]
    no_customer = skew_join(
        sales.where(F.col("sls_cust_id").isNotNull()).select(*cols),
        customers.select(F.col("cst_id").alias("_id")), ["sls_cust_id"], ["_id"], "left_anti",
    ).select(F.lit("customer").alias("check"), *cols)
    no_product = skew_join(
        sales.select(*cols), products.select(F.col("prd_key").alias("_number")), ["sls_prd_key"], ["_number"], "left_anti"
    ).select(F.lit("product").alias("check"), *cols)
    return no_customer.unionByName(no_product)


def orphan_erp_customer(erp_cust_az12: DataFrame, erp_loc_a101: DataFrame, customers: DataFrame) -> DataFrame:
    known = customers.select(F.col("cst_key").alias("_key"))
    births = erp_cust_az12.select(F.lit("erp_cust_az12").alias("table_name"), F.col("cid").alias("cid_raw"),
                                  clean.erp_customer_number("cid").alias("cid_clean"))
    places = erp_loc_a101.select(F.lit("erp_loc_a101").alias("table_name"), F.col("cid").alias("cid_raw"),
                                 clean.location_customer_number("cid").alias("cid_clean"))
    return skew_join(births.unionByName(places), known, ["cid_clean"], ["_key"], "left_anti")


def not_in_with_null(sales: DataFrame, crm_cust_info: DataFrame) -> DataFrame:
    """Sales lines whose customer id is NOT IN the raw customer ids, with SQL's null-aware meaning.

    A null in the list makes every NOT IN unknown, so nothing is listed.  The
    null test is one bounded probe (``limit(1)``); the rest is a plain
    anti-join, which stays a hash join however large the id list is.
    """
    cols = ["sls_ord_num", "sls_prd_key", "sls_cust_id"]
    if crm_cust_info.where(F.col("cst_id").isNull()).select("cst_id").limit(1).count() > 0:
        return sales.select(*cols).where(F.lit(False))
    ids = crm_cust_info.select(F.col("cst_id").alias("_id"))
    return skew_join(sales.where(F.col("sls_cust_id").isNotNull()).select(*cols), ids, ["sls_cust_id"], ["_id"], "left_anti")


# Star schema checks

def join_fanout(customer_joined: DataFrame, current_products: DataFrame) -> DataFrame:
    """Customers and product numbers with more than one row after the dimension joins."""
    cust = customer_joined.groupBy("customer_id").agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1).select(
        F.lit("customer").alias("dimension"), F.col("customer_id").cast("string").alias("key_value"), "cnt")
    prod = current_products.groupBy("product_number").agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1).select(
        F.lit("product").alias("dimension"), F.col("product_number").alias("key_value"), "cnt")
    return cust.unionByName(prod)


def gender_agreement(customer_joined: DataFrame) -> DataFrame:
    return customer_joined.select(
        F.col("_crm_gender").alias("crm_gender"), F.col("_erp_gender").alias("erp_gender"), F.col("gender").alias("new_gender")
    ).distinct()


def fact_keys(fact: DataFrame) -> DataFrame:
    no_c, no_p = F.col("customer_key").isNull(), F.col("product_key").isNull()
    missing = F.when(no_c & no_p, "both").when(no_c, "customer").otherwise("product")
    return fact.where(no_c | no_p).select("order_number", missing.alias("missing"), "order_date", "sales")


# Named jobs over a folder of raw tables.

def _raw_dict(raw: RawTables) -> dict[str, DataFrame]:
    return {name: raw.table(name) for name in silver_names()}


def silver_names():
    return ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]


def dq_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer and product ids of the raw tables held more than once, or null."""
    raw = RawTables(spark, base_dir)
    return duplicate_keys(raw.crm_cust_info, "cst_id", "crm_cust_info").unionByName(
        duplicate_keys(raw.crm_prd_info, "prd_id", "crm_prd_info"))


def dq_duplicate_keys_over_two(spark: SparkSession, base_dir: str) -> DataFrame:
    """ERP customer numbers held by more than two birth-data rows, or null."""
    return duplicate_keys_over(RawTables(spark, base_dir).erp_cust_az12, "cid", 2)


def dq_superseded_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw customer records that the clean load drops as older versions or copies."""
    return superseded_rows(RawTables(spark, base_dir).crm_cust_info)


def dq_untrimmed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text values with leading or trailing spaces."""
    return untrimmed(_raw_dict(RawTables(spark, base_dir)))


def dq_text_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text values longer than the warehouse's text columns allow."""
    return too_long(_raw_dict(RawTables(spark, base_dir)))


def dq_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw codes with their clean label, length and frequency."""
    return value_profile(_raw_dict(RawTables(spark, base_dir)))


def dq_cleaned_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw product cost and line, and kept customer names, beside their cleaned values."""
    raw = RawTables(spark, base_dir)
    return cleaned_preview(raw.crm_prd_info, raw.crm_cust_info)


def dq_bad_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw product versions with null or negative cost."""
    return bad_measure(RawTables(spark, base_dir).crm_prd_info)


def dq_bad_int_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines whose integer order date is not a plausible yyyymmdd value."""
    return bad_int_date(RawTables(spark, base_dir).crm_sales_details)


def dq_date_out_of_range(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Order dates and birth dates outside the business range."""
    raw = RawTables(spark, base_dir)
    return date_out_of_range(raw.crm_sales_details, raw.erp_cust_az12, as_of)


def dq_date_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines ordered after their ship or due date."""
    return date_order(RawTables(spark, base_dir).crm_sales_details)


def dq_interval_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw product versions whose stated end lies before their start."""
    return interval_corrected(RawTables(spark, base_dir).crm_prd_info)


def dq_interval_as_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """The source's inverted interval check, kept as a regression."""
    return interval_as_written(RawTables(spark, base_dir).crm_prd_info)


def dq_interval_by_key(spark: SparkSession, base_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Stated and derived end dates of the versions of chosen product keys."""
    return interval_by_key(RawTables(spark, base_dir).crm_prd_info, keys)


def dq_sales_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct repaired measures of sales lines breaking sales = quantity x price."""
    return sales_consistency(RawTables(spark, base_dir).crm_sales_details)


def dq_orphan_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product versions whose category id is missing from the category table."""
    raw = RawTables(spark, base_dir)
    return orphan_category(raw.crm_prd_info, raw.erp_px_cat_g1v2)


def dq_orphan_category_and_unsold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product versions with no known category and no sales line."""
    raw = RawTables(spark, base_dir)
    return orphan_category_and_unsold(raw.crm_prd_info, raw.erp_px_cat_g1v2, raw.crm_sales_details)


def dq_orphan_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines whose customer or product has no clean master record."""
    star = StarSchema(spark, base_dir)
    return orphan_customer(star.raw.crm_sales_details, star.customers, star.products)


def dq_orphan_erp_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """ERP rows whose cleaned customer number matches no clean CRM customer."""
    star = StarSchema(spark, base_dir)
    return orphan_erp_customer(star.raw.erp_cust_az12, star.raw.erp_loc_a101, star.customers)


def dq_not_in_with_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales customer ids NOT IN the raw customer ids, null-aware."""
    raw = RawTables(spark, base_dir)
    return not_in_with_null(raw.crm_sales_details, raw.crm_cust_info)


def dq_join_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and products repeated by the dimension joins."""
    star = StarSchema(spark, base_dir)
    current = product_rows(star.products.where(F.col("prd_end_dt").isNull()), star.categories)
    return join_fanout(customer_rows(star.customers, star.erp_customers, star.locations), current)


def dq_gender_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM against ERP gender and the gender the customer dimension keeps."""
    star = StarSchema(spark, base_dir)
    return gender_agreement(customer_rows(star.customers, star.erp_customers, star.locations))


def dq_fact_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows that found no customer or no product."""
    return fact_keys(StarSchema(spark, base_dir).fact_sales)


# Reference SQL (DuckDB).

DUPLICATE_KEYS_SQL = """
SELECT 'crm_cust_info' AS table_name, cst_id AS key_value, count(*) AS cnt FROM crm_cust_info
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'crm_prd_info', prd_id, count(*) FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""

DUPLICATE_KEYS_OVER_TWO_SQL = """
SELECT cid, count(*) AS cnt FROM erp_cust_az12 GROUP BY cid HAVING count(*) > 2 OR cid IS NULL
"""

SUPERSEDED_ROWS_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
             cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
             cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL) ranked
WHERE rn > 1
"""

UNTRIMMED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS cnt FROM {t} "
    f"WHERE {c} != trim({c}, ' ') GROUP BY {c}"
    for t, c in UNTRIMMED_COLUMNS
)

TEXT_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(length({c}) AS INTEGER) AS length, count(*) AS cnt "
    f"FROM {t} WHERE length({c}) > {MAX_TEXT_LENGTH} GROUP BY {c}"
    for t, schema in RAW_SCHEMAS.items() for c, kind in map(str.split, schema.split(", ")) if kind == "STRING"
)

VALUE_PROFILE_SQL = """
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS raw_value,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS clean_value,
       CAST(length(cst_marital_status) AS INTEGER) AS raw_length, count(*) AS cnt
FROM crm_cust_info GROUP BY cst_marital_status
UNION ALL
SELECT 'crm_cust_info', 'cst_gndr', cst_gndr,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END,
       CAST(length(cst_gndr) AS INTEGER), count(*)
FROM crm_cust_info GROUP BY cst_gndr
UNION ALL
SELECT 'crm_prd_info', 'prd_line', prd_line,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END,
       CAST(length(prd_line) AS INTEGER), count(*)
FROM crm_prd_info GROUP BY prd_line
UNION ALL
SELECT 'erp_cust_az12', 'gen', gen,
       CASE upper(trim(replace(gen, chr(13), ''), ' ')) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
            WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END,
       CAST(length(gen) AS INTEGER), count(*)
FROM erp_cust_az12 GROUP BY gen
UNION ALL
SELECT 'erp_loc_a101', 'cntry', cntry,
       CASE WHEN cntry IS NULL THEN 'n/a'
            WHEN upper(trim(replace(cntry, chr(13), ''), ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN upper(trim(replace(cntry, chr(13), ''), ' ')) = 'DE' THEN 'Germany'
            ELSE trim(replace(cntry, chr(13), ''), ' ') END,
       CAST(length(cntry) AS INTEGER), count(*)
FROM erp_loc_a101 GROUP BY cntry
UNION ALL
SELECT 'erp_px_cat_g1v2', 'maintance', maintance, trim(replace(maintance, chr(13), ''), ' '),
       CAST(length(maintance) AS INTEGER), count(*)
FROM erp_px_cat_g1v2 GROUP BY maintance
"""

CLEANED_PREVIEW_SQL = """
SELECT 'product' AS kind, prd_id AS id, CAST(prd_cost AS VARCHAR) AS raw_1, CAST(coalesce(prd_cost, 0) AS VARCHAR) AS clean_1,
       prd_line AS raw_2,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS clean_2
FROM crm_prd_info
UNION ALL
SELECT 'customer', cst_id, cst_firstname, trim(cst_firstname, ' '), cst_lastname, trim(cst_lastname, ' ')
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
             cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
             cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL) ranked
WHERE rn = 1
"""

BAD_MEASURE_SQL = "SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"

BAD_INT_DATE_SQL = """
SELECT sls_ord_num, nullif(sls_order_dt, 0) AS sls_order_dt, sls_ship_dt, sls_due_dt FROM crm_sales_details
WHERE sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) != 8
"""

DATE_OUT_OF_RANGE_SQL = """
SELECT 'order_date' AS "check", sls_ord_num AS key_value, CAST(sls_order_dt AS VARCHAR) AS value FROM crm_sales_details
WHERE sls_order_dt > 20500101 OR sls_order_dt < 19000101
UNION ALL
SELECT 'birthdate', cid, strftime(bdate, '%Y-%m-%d') FROM erp_cust_az12
WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-01'
"""

DATE_ORDER_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt FROM crm_sales_details
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""

INTERVAL_CORRECTED_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM crm_prd_info WHERE prd_end_dt IS NOT NULL AND prd_end_dt < prd_start_dt
"""

INTERVAL_AS_WRITTEN_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM crm_prd_info
WHERE date_diff('day', CAST(prd_end_dt AS DATE), CAST(prd_start_dt AS DATE)) < 0
"""

INTERVAL_BY_KEY_SQL = """
WITH chosen AS (SELECT prd_key FROM crm_prd_info GROUP BY prd_key ORDER BY count(*) DESC, prd_key ASC LIMIT 2)
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
       CAST(CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) AS DATE) - 1 AS DATE) AS derived_end
FROM crm_prd_info WHERE prd_key IN (SELECT prd_key FROM chosen)
"""

SALES_CONSISTENCY_SQL = """
SELECT DISTINCT
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                 OR (sls_quantity IS NOT NULL AND sls_price IS NOT NULL AND sls_sales != sls_quantity * abs(sls_price))
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(trunc(sls_sales / nullif(sls_quantity, 0)) AS INTEGER) ELSE sls_price END AS sls_price
FROM crm_sales_details
WHERE sls_sales != sls_quantity * sls_price OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
"""

ORPHAN_CATEGORY_SQL = """
SELECT prd_id, prd_key, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id FROM crm_prd_info
WHERE replace(substring(prd_key, 1, 5), '-', '_') NOT IN (SELECT id FROM erp_px_cat_g1v2)
"""

ORPHAN_CATEGORY_AND_UNSOLD_SQL = """
SELECT prd_id, prd_key, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_number
FROM crm_prd_info
WHERE replace(substring(prd_key, 1, 5), '-', '_') NOT IN (SELECT id FROM erp_px_cat_g1v2)
  AND substring(prd_key, 7) NOT IN (SELECT sls_prd_key FROM crm_sales_details)
"""

ORPHAN_CUSTOMER_SQL = f"""WITH {silver.CLEAN_LAYER_CTES}
SELECT 'customer' AS "check", sls_ord_num, sls_prd_key, sls_cust_id FROM crm_sales_details s
WHERE sls_cust_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)
UNION ALL
SELECT 'product', sls_ord_num, sls_prd_key, sls_cust_id FROM crm_sales_details s
WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.prd_key = s.sls_prd_key)
"""

ORPHAN_ERP_CUSTOMER_SQL = f"""WITH {silver.CLEAN_LAYER_CTES}
SELECT * FROM (
  SELECT 'erp_cust_az12' AS table_name, cid AS cid_raw, CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS cid_clean
  FROM erp_cust_az12
  UNION ALL
  SELECT 'erp_loc_a101', cid, replace(cid, '-', '') FROM erp_loc_a101) e
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_key = e.cid_clean)
"""

NOT_IN_WITH_NULL_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id FROM crm_sales_details
WHERE sls_cust_id NOT IN (SELECT cst_id FROM crm_cust_info)
"""

JOIN_FANOUT_SQL = f"""WITH {STAR_CTES}
SELECT 'customer' AS dimension, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS cnt FROM customer_rows
GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product', product_number, count(*) FROM product_rows WHERE end_date IS NULL
GROUP BY product_number HAVING count(*) > 1
"""

GENDER_AGREEMENT_SQL = f"""WITH {STAR_CTES}
SELECT DISTINCT crm_gender, erp_gender, gender AS new_gender FROM customer_rows
"""

FACT_KEYS_SQL = f"""WITH {STAR_CTES}
SELECT order_number,
       CASE WHEN customer_key IS NULL AND product_key IS NULL THEN 'both' WHEN customer_key IS NULL THEN 'customer'
            ELSE 'product' END AS missing,
       order_date, sales
FROM fact_sales WHERE customer_key IS NULL OR product_key IS NULL
"""


# Quality report: every check on the raw and on the clean layer.

class QualityFailure(RuntimeError):
    """A hard check found violations."""


LAYERS = ("raw", "clean")
BOTH_LAYERS = (
    "duplicate_keys", "duplicate_keys_over_two", "superseded_rows", "untrimmed", "bad_measure", "orphan_category", "orphan_category_and_unsold",
    "orphan_customer", "orphan_erp_customer", "date_out_of_range", "date_order", "interval_corrected", "sales_consistency", "join_fanout",
    "gender_agreement", "fact_keys",
)
REPORTED = [(layer, check) for layer in LAYERS for check in BOTH_LAYERS] + [("raw", "bad_int_date")]


def _counts(row: DataFrame, layers: Sequence[str], **checks: str) -> DataFrame:
    """(layer, check_name, violations) from a frame of one row, whose columns ``checks`` names by check."""
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(layer).alias("layer"), F.lit(check).alias("check_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("violations"))
        for check, c in checks.items() for layer in layers])))


def _sales_counts(raw_sales: DataFrame) -> list[DataFrame]:
    """Checks of single sales lines, raw and clean values side by side in one scan, and one for the distinct repaired amounts."""
    both = raw_sales.select(F.struct(*raw_sales.columns).alias("raw"), F.struct(*silver.clean_sales_columns()).alias("clean"))
    found = both.agg(
        F.count_if(is_bad_int_date("raw.")).alias("bad_int"), F.count_if(is_date_order_broken("raw.")).alias("order_raw"),
        F.count_if(is_date_order_broken("clean.")).alias("order_clean"), F.count_if(is_order_out_of_range("raw.", True)).alias("range_raw"),
        F.count_if(is_order_out_of_range("clean.", False)).alias("range_clean"))
    triples = [F.when(is_inconsistent(f"{layer}."), F.struct(F.lit(layer).alias("layer"), *repaired_measures(f"{layer}."))) for layer in LAYERS]
    distinct = both.select(F.explode(F.array_compact(F.array(*triples))).alias("t")).distinct()
    amounts = distinct.groupBy(F.col("t.layer").alias("layer")).agg(F.count(F.lit(1)).alias("violations"))
    return [_counts(found, ["raw"], bad_int_date="bad_int", date_order="order_raw", date_out_of_range="range_raw"),
            _counts(found, ["clean"], date_order="order_clean", date_out_of_range="range_clean"),
            amounts.select("layer", F.lit("sales_consistency").alias("check_name"), "violations")]


def _master_counts(tables: dict[str, DataFrame], layer: str, sold: DataFrame, as_of=None) -> list[DataFrame]:
    """Checks of the customer, product and ERP tables of one layer, each counted per key value first."""
    repeated = (F.col("n") > 1) | F.col("key").isNull()
    n = F.count(F.lit(1)).alias("n")
    customers = tables["crm_cust_info"].groupBy(F.col("cst_id").alias("key")).agg(n).agg(
        F.count_if(repeated).alias("keys"), F.sum(F.when(F.col("key").isNotNull(), F.col("n") - 1)).alias("superseded"))
    products = tables["crm_prd_info"].groupBy(F.col("prd_id").alias("key")).agg(
        n, F.count_if(is_bad_measure()).alias("bad"), F.count_if(is_interval_broken()).alias("interval")).agg(
        F.count_if(repeated).alias("keys"), F.sum("bad").alias("bad"), F.sum("interval").alias("interval"))
    births = tables["erp_cust_az12"].groupBy(F.col("cid").alias("key")).agg(n, F.count_if(is_birthdate_out_of_range(as_of)).alias("range")).agg(
        F.count_if((F.col("n") > 2) | F.col("key").isNull()).alias("keys"), F.sum("range").alias("range"))
    raw = layer == "raw"
    uncategorised = tables["crm_prd_info"].select(
        (clean.category_id("prd_key") if raw else F.col("cat_id")).alias("_cat"), (clean.product_number("prd_key") if raw else F.col("prd_key")).alias("_number"),
    ).join(tables["erp_px_cat_g1v2"].select(F.col("id").alias("_id")), F.col("_cat") == F.col("_id"), "left_anti").groupBy("_number").agg(n)
    unsold = F.sum(F.when(F.col("_sold").isNull(), F.col("n")))
    orphans = uncategorised.join(sold, F.col("_number") == F.col("_sold"), "left").agg(F.sum("n").alias("category"), unsold.alias("unsold"))
    padded = [
        df.select(F.explode(F.array_compact(F.array(*[
            F.when(F.col(c) != clean.trim_spaces(c), F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))) for t, c in UNTRIMMED_COLUMNS if t == name
        ]))).alias("cell")).distinct().agg(F.count(F.lit(1)).alias("cells"))
        for name, df in tables.items() if any(t == name for t, _ in UNTRIMMED_COLUMNS)]
    return [
        _counts(customers, [layer], duplicate_keys="keys", superseded_rows="superseded"),
        _counts(products, [layer], duplicate_keys="keys", bad_measure="bad", interval_corrected="interval"),
        _counts(births, [layer], duplicate_keys_over_two="keys", date_out_of_range="range"),
        _counts(orphans, [layer], orphan_category="category", orphan_category_and_unsold="unsold"),
        *[_counts(cells, [layer], untrimmed="cells") for cells in padded]]


def _star_counts(star: StarSchema, sold: DataFrame) -> list[DataFrame]:
    """Checks of joins between the layers' tables, which are the same for both layers.

    Neither the dimensions' keys nor the fact are needed: ``sold`` has the lines per customer and product,
    and each stands for as many fact rows as its customer and product have dimension rows.
    """
    rows = stored(customer_rows(star.customers, star.erp_customers, star.locations), "quality_report")
    per_customer = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_customers"))
    per_product = product_rows(star.products, star.categories).groupBy("product_number").agg(F.count_if(F.col("end_date").isNull()).alias("_products"))
    known = sold.join(per_customer, F.col("sls_cust_id") == F.col("customer_id"), "left").join(
        per_product, F.col("sls_prd_key") == F.col("product_number"), "left")
    times = F.greatest(F.coalesce("_customers", F.lit(1)), F.lit(1)) * F.greatest(F.coalesce("_products", F.lit(1)), F.lit(1))
    unmatched = F.col("_customers").isNull() | (F.coalesce("_products", F.lit(0)) == 0)
    missing = known.agg(
        F.sum(F.when(unmatched, F.col("lines") * times)).alias("fact"),
        (F.coalesce(F.sum(F.when(F.col("sls_cust_id").isNotNull() & F.col("_customers").isNull(), F.col("lines"))), F.lit(0))
         + F.coalesce(F.sum(F.when(F.col("_products").isNull(), F.col("lines"))), F.lit(0))).alias("orphans"))
    numbers = star.erp_customers.select("cid").unionByName(star.locations.select("cid")).groupBy("cid").agg(F.count(F.lit(1)).alias("n"))
    strangers = numbers.join(star.customers.select(F.col("cst_key").alias("_key")), F.col("cid") == F.col("_key"), "left_anti").agg(F.sum("n").alias("n"))
    return [
        _counts(per_customer.agg(F.count_if(F.col("_customers") > 1).alias("n")), LAYERS, join_fanout="n"),
        _counts(per_product.agg(F.count_if(F.col("_products") > 1).alias("n")), LAYERS, join_fanout="n"),
        _counts(gender_agreement(rows).agg(F.count(F.lit(1)).alias("n")), LAYERS, gender_agreement="n"),
        _counts(missing, LAYERS, fact_keys="fact", orphan_customer="orphans"),
        _counts(strangers, LAYERS, orphan_erp_customer="n")]


HARD_CHECKS = (("clean", "duplicate_keys"),)


def build_quality_report(star: StarSchema, as_of=None) -> DataFrame:
    """Number of rows that each check returns, per layer, without building those rows.

    The sales table is read three times, whatever the number of checks: for its single lines, for the
    distinct amounts, and for the lines per customer and product, on which all its joins work.
    """
    raw = {t: star.raw.table(t) for t in silver_names()}
    cleaned = {"crm_cust_info": star.customers, "crm_prd_info": star.products, "crm_sales_details": star.sales,
               "erp_cust_az12": star.erp_customers, "erp_px_cat_g1v2": star.categories}
    lines = stored(raw["crm_sales_details"].groupBy("sls_cust_id", "sls_prd_key").agg(F.count(F.lit(1)).alias("lines")), "quality_report")
    numbers = stored(lines.select(F.col("sls_prd_key").alias("_sold")).distinct(), "quality_report")
    parts = _sales_counts(raw["crm_sales_details"]) + _star_counts(star, lines)
    for layer, tables in zip(LAYERS, (raw, cleaned), strict=True):
        parts += _master_counts(tables, layer, numbers, as_of)
    names = star.raw.spark.createDataFrame(REPORTED, "layer string, check_name string").withColumn("violations", F.lit(0).cast("bigint"))
    return _union([names, *parts]).groupBy("layer", "check_name").agg(F.sum("violations").alias("violations"))


def quality_report(spark: SparkSession, base_dir: str, target: str | None = None, as_of=None) -> DataFrame:
    """Violations per check on the raw and the clean layer; written as a table, failing on hard checks.

    The report is written first, so a failing run still leaves its report.
    """
    path = target or f"{new_run_dir(spark, 'quality_report')}/quality_report.parquet"
    build_quality_report(StarSchema(spark, base_dir, as_of), as_of).write.mode("overwrite").parquet(path)
    report = spark.read.parquet(path)
    hard = report.where(F.struct("layer", "check_name").isin([F.struct(F.lit(a), F.lit(b)) for a, b in HARD_CHECKS]) & (F.col("violations") > 0))
    failed = [f"{r.layer}.{r.check_name}={r.violations}" for r in hard.collect()]
    if failed:
        raise QualityFailure("hard checks failed: " + ", ".join(failed))
    return report
