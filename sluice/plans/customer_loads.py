"""Customer keys and customer history kept over successive full exports.

Each load of a date writes one folder, from what the loads before it stored.  So a load can run again
after a stop, or by mistake, and gives the same folder; loads must be applied in the order of their dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.ordering import dense_key
from sluice.operators.silver import clean_customers
from sluice.session import new_run_dir
from sluice.sources.tables import path_exists, read_table

KEY_SCHEMA = "customer_id BIGINT, customer_key BIGINT, first_load DATE"
TRACKED = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
HISTORY_SCHEMA = (
    "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, cst_marital_status STRING, cst_gndr STRING, "
    "valid_from DATE, valid_to DATE, load_date DATE"
)


def _before(spark: SparkSession, table: str, schema: str, column: str, day: dt.date) -> DataFrame:
    """What loads before ``day`` stored; ``column`` names the folders."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).where(F.col(column) < F.lit(day))


def load_dates(exports: DataFrame) -> list[dt.date]:
    """The dates of all loads in an export table, in order; there are few of them."""
    return [r["load_date"] for r in exports.select("load_date").distinct().orderBy("load_date").collect()]


# Keys

def add_customer_keys(spark: SparkSession, registry: str, export: DataFrame, day: dt.date) -> None:
    """Give the customers that ``export`` holds for the first time the next whole numbers, by ascending id.

    Once a load is complete its keys are settled: applying it again changes nothing, even if the export
    was corrected since.  Customers that only the corrected export holds get their key from the next load.
    """
    path = f"{registry}/first_load={day}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    known = _before(spark, registry, KEY_SCHEMA, "first_load", day)
    last = known.agg(F.max("customer_key")).first()[0] or 0
    ids = export.where(F.col("cst_id").isNotNull()).select(F.col("cst_id").alias("customer_id")).distinct()
    new = dense_key(ids.join(known.select("customer_id"), "customer_id", "left_anti"), ["customer_id"], "_place")
    new.select("customer_id", (F.col("_place") + last).alias("customer_key")).write.mode("overwrite").parquet(path)


def customer_keys(spark: SparkSession, base_dir: str, registry: str | None = None) -> DataFrame:
    """Lasting surrogate keys of all customers in successive exports, and whether the last one holds them."""
    registry = registry or new_run_dir(spark, "customer_keys")
    exports = read_table(spark, base_dir, "crm_cust_exports").select("load_date", "cst_id")
    days = load_dates(exports)
    for day in days:
        add_customer_keys(spark, registry, exports.where(F.col("load_date") == F.lit(day)), day)
    if not days:
        return spark.createDataFrame([], f"{KEY_SCHEMA}, in_last_load BOOLEAN")
    present = exports.where(F.col("load_date") == F.lit(days[-1])).select(F.col("cst_id").alias("customer_id"), F.lit(True).alias("_present")).distinct()
    return spark.read.schema(KEY_SCHEMA).parquet(registry).join(present, "customer_id", "left").select(
        "customer_id", "customer_key", "first_load", F.col("_present").isNotNull().alias("in_last_load"))


# History

def add_customer_versions(spark: SparkSession, history: str, customers: DataFrame, day: dt.date) -> None:
    """Apply one load's clean ``customers`` (one row per id) to the stored history.

    The load's folder holds every version that is valid on its date, and those that ended with it.  The
    valid versions of earlier folders are superseded, so such rows may be deleted once they are not
    needed to repeat a load.
    """
    earlier = _before(spark, history, HISTORY_SCHEMA, "load_date", day)
    last = earlier.agg(F.max("load_date")).first()[0]
    valid = earlier.where((F.col("load_date") == F.lit(last)) & F.col("valid_to").isNull())
    old = valid.select(F.col("cst_id").alias("_id"), F.struct(*TRACKED).alias("_old"), F.col("valid_from").alias("_since"))
    new = customers.select("cst_id", F.struct(*TRACKED).alias("_new"))
    same = F.col("_id").isNotNull() & F.col("cst_id").isNotNull() & F.col("_old").eqNullSafe(F.col("_new"))
    today = F.lit(day)

    def version(key: str, values: str, since: F.Column, until: F.Column) -> F.Column:
        return F.struct(F.col(key).alias("cst_id"), *[F.col(values)[c].alias(c) for c in TRACKED], since.alias("valid_from"), until.alias("valid_to"))

    ended = F.when(F.col("_id").isNotNull() & ~same, version("_id", "_old", F.col("_since"), F.date_sub(today, 1)))
    current = F.when(F.col("cst_id").isNotNull(), version("cst_id", "_new", F.when(same, F.col("_since")).otherwise(today), F.lit(None).cast("date")))
    rows = new.join(old, F.col("cst_id") == F.col("_id"), "full").select(F.explode(F.array_compact(F.array(ended, current))).alias("v"))
    rows.select("v.*").write.mode("overwrite").parquet(f"{history}/load_date={day}")


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """All versions of all customers, with the days on which each was valid."""
    rows = spark.read.schema(HISTORY_SCHEMA).parquet(history)
    last = rows.agg(F.max("load_date")).first()[0]
    return rows.where(F.col("valid_to").isNotNull() | (F.col("load_date") == F.lit(last))).drop("load_date").withColumn(
        "is_current", F.col("valid_to").isNull())


def customer_history(spark: SparkSession, base_dir: str, history: str | None = None) -> DataFrame:
    """Versions of the clean customer attributes over successive exports."""
    history = history or new_run_dir(spark, "customer_history")
    exports = read_table(spark, base_dir, "crm_cust_exports")
    days = load_dates(exports)
    for day in days:
        add_customer_versions(spark, history, clean_customers(exports.where(F.col("load_date") == F.lit(day))), day)
    if not days:
        return spark.createDataFrame([], HISTORY_SCHEMA).drop("load_date").withColumn("is_current", F.lit(True))
    return read_history(spark, history)


# Reference SQL (DuckDB).

CUSTOMER_KEYS_SQL = """
SELECT cst_id AS customer_id, row_number() OVER (ORDER BY min(load_date), cst_id) AS customer_key, min(load_date) AS first_load,
       max(load_date) = (SELECT max(load_date) FROM crm_cust_exports) AS in_last_load
FROM crm_cust_exports WHERE cst_id IS NOT NULL GROUP BY cst_id
"""

CUSTOMER_HISTORY_SQL = """
WITH loads AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS n, lead(load_date) OVER (ORDER BY load_date) AS next_load
               FROM (SELECT DISTINCT load_date FROM crm_cust_exports)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY load_date, cst_id ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST,
             cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn
           FROM crm_cust_exports WHERE cst_id IS NOT NULL),
clean AS (SELECT load_date, cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
            CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
            CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr
          FROM ranked WHERE rn = 1),
runs AS (SELECT c.*, n, next_load, n - row_number() OVER (PARTITION BY cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
                                                          ORDER BY n) AS run
         FROM clean c JOIN loads USING (load_date))
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, min(load_date) AS valid_from,
       CAST(arg_max(coalesce(next_load, DATE '9999-12-31'), n) - 1 AS DATE) AS valid_to, false AS is_current
FROM runs GROUP BY cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, run
"""
CUSTOMER_HISTORY_SQL = f"""
SELECT * REPLACE (nullif(valid_to, DATE '9999-12-30') AS valid_to, valid_to = DATE '9999-12-30' AS is_current) FROM ({CUSTOMER_HISTORY_SQL})
"""
