"""Products that customers have not bought yet, ranked by what customers with similar purchases bought."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.gold import StarSchema
from sluice.operators.joins import skew_join
from sluice.operators.ordering import dense_key
from sluice.session import stored

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = dt.date(2025, 1, 1)
FACTORS = 8
GROUPS = 8
#: A group's own purchases count as much as this many of all customers' purchases.
PRIOR_PURCHASES = 20_000


def purchases(sales: DataFrame) -> DataFrame:
    """(customer_id, product_number) once per customer and product, of dated lines with a customer."""
    return sales.where(F.col("sls_cust_id").isNotNull()).select(F.col("sls_cust_id").alias("customer_id"), F.col("sls_prd_key").alias("product_number")).distinct()


def group_customers(bought: DataFrame, groups: int = GROUPS, seed: int = 5) -> DataFrame:
    """(customer_id, taste): customers with similar purchases share a group.

    A factorisation of all purchases places each customer in a small space, where k-means finds the groups.
    """
    customers = dense_key(stored(bought.select("customer_id").distinct(), "tastes"), ["customer_id"], "user")
    products = dense_key(stored(bought.select("product_number").distinct(), "tastes"), ["product_number"], "item")
    customers = stored(customers, "tastes")
    ratings = bought.join(customers, "customer_id").join(products, "product_number").select(
        F.col("user").cast("int"), F.col("item").cast("int"), F.lit(1.0).alias("rating"))
    factors = ALS(rank=FACTORS, maxIter=5, implicitPrefs=True, alpha=10.0, seed=seed).fit(ratings).userFactors
    # Direction, not length, tells tastes apart: length grows with the number of purchases.
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x * x))
    directed = factors.select(F.col("id").cast("long").alias("user"), array_to_vector(
        F.transform("features", lambda x: F.when(length > 0, x / length).otherwise(F.lit(0.0)))).alias("features"))
    directed = stored(directed, "tastes")
    model = KMeans(k=groups, seed=seed, maxIter=10).fit(directed)
    return model.transform(directed).join(customers, "user").select("customer_id", F.col("prediction").alias("taste"))


def rank_products(bought: DataFrame, tastes: DataFrame, prior: float = PRIOR_PURCHASES) -> DataFrame:
    """(taste, place, product_number, score): all products for every group, the best first.

    The score is the share of the group's purchases that a product makes up, drawn towards its share among
    all customers.  So small groups follow everybody, and products that a group never bought come too.
    """
    total = bought.count()
    overall = bought.groupBy("product_number").agg((F.count(F.lit(1)) / F.lit(float(total))).alias("_share"))
    own = bought.join(tastes, "customer_id").groupBy("taste", F.col("product_number").alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    own = stored(own, "tastes")
    sizes = own.groupBy("taste").agg(F.sum("_n").alias("_all")).collect()  # a few groups
    every = overall.select("*", F.inline(F.array(*[F.struct(F.lit(r["taste"]).alias("taste"), F.lit(r["_all"]).alias("_all")) for r in sizes])))
    scored = every.join(own.withColumnRenamed("taste", "_t"), (F.col("taste") == F.col("_t")) & (F.col("product_number") == F.col("_p")), "left")
    score = (F.coalesce(F.col("_n"), F.lit(0)) + prior * F.col("_share")) / (F.col("_all") + prior)
    scored = stored(scored.select("taste", "product_number", score.alias("score"), (-score).alias("_order")), "tastes")
    placed = dense_key(scored, ["taste", "_order", "product_number"], "_place")
    placed = stored(placed, "tastes")
    first = placed.groupBy(F.col("taste").alias("_t")).agg(F.min("_place").alias("_first"))
    return placed.join(F.broadcast(first), F.col("taste") == F.col("_t")).select(
        "taste", (F.col("_place") - F.col("_first") + 1).alias("place"), "product_number", "score")


def recommend(bought: DataFrame, tastes: DataFrame, ranked: DataFrame, most: int = 5) -> DataFrame:
    """(customer_id, rank, product_number, score): each customer's ``most`` best products not in ``bought``.

    No list of candidates is made.  If a customer's i-th own product stands at place p, then p - i other
    products stand before it; so the k-th other product stands at place k plus the number of own ones
    with fewer than k others before them.
    """
    places = ranked.select(F.col("taste").alias("_t"), F.col("product_number").alias("_p"), "place")
    own = bought.join(tastes, "customer_id").join(places, (F.col("taste") == F.col("_t")) & (F.col("product_number") == F.col("_p")))
    nth = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    before = own.select("customer_id", "taste", (F.col("place") - nth).alias("_others"))
    wanted = before.groupBy("customer_id", "taste").agg(*[(F.count_if(F.col("_others") < k) + k).alias(f"_{k}") for k in range(1, most + 1)])
    wanted = wanted.select("customer_id", F.col("taste").alias("_taste"), F.posexplode(F.array(*[f"_{k}" for k in range(1, most + 1)])).alias("_k", "_place"))
    found = skew_join(stored(wanted, "recommendations"), ranked, ["_taste", "_place"], ["taste", "place"], "inner", probe="left")
    return found.select("customer_id", (F.col("_k") + 1).cast("int").alias("rank"), "product_number", "score")


def count_hits(recommended: DataFrame, later: DataFrame) -> int:
    """Recommended products that their customers bought later."""
    return recommended.join(later, ["customer_id", "product_number"], "left_semi").count()


def product_recommendations(spark: SparkSession, base_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Five products per customer, learned from orders before ``cutoff``; logs the hits since, beside those of bestsellers."""
    sales = StarSchema(spark, base_dir).sales
    bought = stored(purchases(sales.where(F.col("sls_order_dt") < F.lit(cutoff))), "recommendations")
    later = stored(purchases(sales.where(F.col("sls_order_dt") >= F.lit(cutoff))), "recommendations")
    if not bought.first():
        return spark.createDataFrame([], "customer_id long, rank int, product_number string, score double")
    tastes = stored(group_customers(bought), "recommendations")
    found = stored(recommend(bought, tastes, stored(rank_products(bought, tastes), "recommendations")), "recommendations")
    same = tastes.withColumn("taste", F.lit(0))
    plain = recommend(bought, same, stored(rank_products(bought, same), "recommendations"))
    log.info("recommended products bought since %s: %d; of bestsellers: %d", cutoff, count_hits(found, later), count_hits(plain, later))
    return found
