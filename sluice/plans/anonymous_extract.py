"""Sales lines for people who may not see personal data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.clean import NA
from sluice.operators.gold import STAR_CTES, StarSchema, merged_gender
from sluice.operators.joins import mark_rows, skew_join
from sluice.session import new_run_dir, stored

HIDDEN = "*"
# From the attribute that is hidden last to the one that is hidden first.
ATTRIBUTES = ("country", "gender", "birth_decade")
MIN_BUYERS = 20


def buyer_attributes(customers: DataFrame, erp_customers: DataFrame, locations: DataFrame, sales: DataFrame) -> DataFrame:
    """Country, gender and decade of birth of each clean customer who bought something; 'n/a' where unknown.

    Where several ERP rows match a customer, the smallest value counts.  So each ERP table is reduced to
    one row per number before it is joined.
    """
    buyers = skew_join(customers, sales.select(F.col("sls_cust_id").alias("_buyer")), ["cst_id"], ["_buyer"], "left_semi", left_hot=[])
    decade = (F.floor(F.year("bdate") / 10) * 10).cast("string")
    births = erp_customers.groupBy(F.col("cid").alias("_b_cid")).agg(F.min("gen").alias("_gen"), F.min(decade).alias("_decade"))
    places = locations.groupBy(F.col("cid").alias("_l_cid")).agg(F.min("cntry").alias("_country"))
    known = skew_join(buyers, births, ["cst_key"], ["_b_cid"], "left", probe="left")
    known = skew_join(known, places, ["cst_key"], ["_l_cid"], "left", probe="left")
    values = (F.col("_country"), merged_gender("cst_gndr", "_b_cid", "_gen"), F.col("_decade"))
    return known.select(F.col("cst_id").alias("buyer_id"), *[F.coalesce(v, F.lit(NA)).alias(a) for a, v in zip(ATTRIBUTES, values, strict=True)])


def hide_rare(buyers: DataFrame, min_buyers: int = MIN_BUYERS, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Replace attributes by '*', the last one first, until at least ``min_buyers`` buyers share what is left.

    Buyers in groups that are large enough keep their values.  Only the others are grouped anew, by one
    attribute less.  Groups are sized on counts per combination, not on buyers.  Attributes must not be null.
    """
    groups = buyers.groupBy(*attributes).agg(F.count(F.lit(1)).alias("_n")).withColumn("_rare", F.lit(True))
    shown = {}
    for width in range(len(attributes), 0, -1):
        size = F.sum(F.when(F.col("_rare"), F.col("_n")).otherwise(0)).over(Window.partitionBy(*attributes[:width]))
        groups = groups.withColumn("_size", size).withColumn("_rare", F.col("_rare") & (F.col("_size") < min_buyers))
        groups = groups.withColumn(f"_hide_{width}", F.col("_rare"))
        shown[attributes[width - 1]] = F.when(F.col(f"_hide_{width}"), HIDDEN).otherwise(F.col(attributes[width - 1]))
    found = groups.select(*[F.col(a).alias(f"_{a}") for a in attributes], *[shown[a].alias(f"_shown_{a}") for a in attributes])
    # A common combination may hold a large share of the buyers.
    joined = skew_join(buyers, found, list(attributes), [f"_{a}" for a in attributes], "left", probe="left")
    rest = [c for c in buyers.columns if c not in attributes]
    return joined.select(*rest, *[F.col(f"_shown_{a}").alias(a) for a in attributes])


def check_groups(buyers: DataFrame, min_buyers: int = MIN_BUYERS, attributes: Sequence[str] = ATTRIBUTES) -> None:
    """Raise ``ValueError`` if fewer than ``min_buyers`` buyers share a combination that isn't hidden altogether."""
    sizes = buyers.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n"))
    small = sizes.where((F.concat(*attributes) != HIDDEN * len(attributes)) & (F.col("n") < min_buyers)).count()
    if small:
        raise ValueError(f"{small} combinations of {', '.join(attributes)} have fewer than {min_buyers} buyers; nothing was published")


def anonymous_lines(sales: DataFrame, shown: DataFrame) -> DataFrame:
    """Every sales line with its month and the published attributes of its buyer, all '*' where there is none."""
    lines = skew_join(mark_rows(sales), shown, ["sls_cust_id"], ["buyer_id"], "left", probe="left")
    return lines.select(
        F.trunc("sls_order_dt", "month").alias("order_month"), F.col("sls_prd_key").alias("product_number"), F.col("sls_quantity").alias("quantity"),
        F.col("sls_sales").alias("sales"), *[F.coalesce(a, F.lit(HIDDEN)).alias(a) for a in ATTRIBUTES])


def anonymous_sales_extract(spark: SparkSession, base_dir: str, target: str | None = None, min_buyers: int = MIN_BUYERS) -> DataFrame:
    """Publish the sales lines to ``target``, a new folder, without personal data; the lines as published.

    The groups are checked before anything is written there.
    """
    star = StarSchema(spark, base_dir)
    known = stored(buyer_attributes(star.customers, star.erp_customers, star.locations, star.sales), "buyers")
    shown = stored(hide_rare(known, min_buyers), "buyers")
    check_groups(shown, min_buyers)
    path = target or f"{new_run_dir(spark, 'extract')}/sales.parquet"
    anonymous_lines(star.sales, shown).write.parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB).

ANONYMOUS_SALES_EXTRACT_SQL = f"""WITH {STAR_CTES},
buyers AS (SELECT customer_id AS id, coalesce(min(country), 'n/a') AS c, coalesce(min(gender), 'n/a') AS g,
                  coalesce(min(CAST(year(birthdate) // 10 * 10 AS VARCHAR)), 'n/a') AS d
           FROM dim_customer WHERE customer_id IN (SELECT sls_cust_id FROM silver_sales) GROUP BY 1),
three AS (SELECT *, count(*) OVER (PARTITION BY c, g, d) AS n FROM buyers),
two AS (SELECT id, c, g, count(*) OVER (PARTITION BY c, g) AS n FROM three WHERE n < {MIN_BUYERS}),
one AS (SELECT id, c, count(*) OVER (PARTITION BY c) AS n FROM two WHERE n < {MIN_BUYERS}),
shown AS (SELECT id, c, g, d FROM three WHERE n >= {MIN_BUYERS} UNION ALL SELECT id, c, g, '*' FROM two WHERE n >= {MIN_BUYERS}
          UNION ALL SELECT id, c, '*', '*' FROM one WHERE n >= {MIN_BUYERS})
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, sls_prd_key AS product_number, sls_quantity AS quantity, sls_sales AS sales,
       coalesce(c, '*') AS country, coalesce(g, '*') AS gender, coalesce(d, '*') AS birth_decade
FROM silver_sales LEFT JOIN shown ON id = sls_cust_id
"""
