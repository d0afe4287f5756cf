"""Recommendations against a plain ranking, and their rules on small purchases made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from sluice.operators import recommendations as rec
from sluice.operators.gold import StarSchema


def test_best_products_not_owned_in_order(spark):
    owned = {1: "abcdefgh", 2: "ac", 3: "bcg", 4: "h", 5: "abcdef"}
    bought = spark.createDataFrame([(c, p) for c, ps in owned.items() for p in ps], "customer_id long, product_number string")
    ranked = spark.createDataFrame([(0, i + 1, p, 1.0 / (i + 1)) for i, p in enumerate("abcdefgh")], "taste int, place long, product_number string, score double")
    tastes = bought.select("customer_id", F.lit(0).alias("taste")).distinct()
    found = {}
    for r in sorted(rec.recommend(bought, tastes, ranked).collect()):
        found.setdefault(r.customer_id, []).append((r.rank, r.product_number))
    want = {c: list(enumerate([p for p in "abcdefgh" if p not in ps][:5], 1)) for c, ps in owned.items() if len(ps) < 8}
    assert found == want


def test_groups_follow_their_own_taste(spark):
    # Two kinds of customers; each lacks one product of its kind and all of the other kind.
    rows = [(c, f"{'xy'[c % 2]}{p}") for c in range(60) for p in range(12) if p != c // 2 % 12]
    bought = spark.createDataFrame(rows, "customer_id long, product_number string").repartition(1)
    tastes = rec.group_customers(bought, groups=2)
    found = rec.recommend(bought, tastes, rec.rank_products(bought, tastes, prior=10)).where("rank = 1").collect()
    assert len(found) == 60 and all(r.product_number == f"{'xy'[r.customer_id % 2]}{r.customer_id // 2 % 12}" for r in found)


def test_as_many_hits_as_bestsellers(spark, sf001):
    found, cutoff = rec.product_recommendations(spark, sf001), rec.DEFAULT_CUTOFF
    sales = StarSchema(spark, sf001).sales
    bought = rec.purchases(sales.where(F.col("sls_order_dt") < F.lit(cutoff)))
    later = rec.purchases(sales.where(F.col("sls_order_dt") >= F.lit(cutoff)))
    customers = bought.select("customer_id").distinct()
    assert found.count() == 5 * customers.count() == found.select("customer_id", "product_number").distinct().count()
    assert found.join(bought, ["customer_id", "product_number"]).count() == 0
    one = customers.withColumn("taste", F.lit(0))
    plain = rec.recommend(bought, one, rec.rank_products(bought, one))
    assert rec.count_hits(found, later) >= 0.9 * rec.count_hits(plain, later) > 0
    assert rec.product_recommendations(spark, sf001, dt.date(1990, 1, 1)).count() == 0
