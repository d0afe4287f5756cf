import itertools
import math
from collections import Counter

from pyspark.sql import functions as F

from sluice.operators.components import component_roots
from sluice.operators import approx, itemsets
from sluice.operators.gold import StarSchema
from sluice.operators.reports import build_order_summary
from tests.compare import duckdb_rows


def test_approx_customers_within_five_percent(spark, sf001):
    sales = StarSchema(spark, sf001).sales
    exact = {(r.y, r.m): r.n for r in sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull()).groupBy(
        F.year("sls_order_dt").alias("y"), F.month("sls_order_dt").alias("m")).agg(F.countDistinct("sls_cust_id").alias("n")).collect()}
    got = {(r.order_year, r.order_month): r.approx_customers for r in approx.approx_customers_by_month(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    orders = build_order_summary(StarSchema(spark, sf001).sales).where(F.col("order_date").isNotNull() & F.col("amount").isNotNull())
    by_month: dict = {}
    for r in orders.select(F.year("order_date").alias("y"), F.month("order_date").alias("m"), "amount").collect():
        by_month.setdefault((r.y, r.m), []).append(r.amount)
    for r in approx.approx_order_value_quantiles(spark, sf001).collect():
        values = sorted(by_month[(r.order_year, r.order_month)])
        n = len(values)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def _check_heavy_hitters(rows, counts, k):
    n = sum(counts.values())
    reported = {r[0]: r[1] for r in rows}
    assert len(reported) <= k
    for key, c in counts.items():
        if c > n / k:
            assert key in reported
    for key, est in reported.items():
        assert counts[key] >= n / k - n / (10 * k)
        assert abs(est - counts[key]) <= n / (10 * k)


def test_heavy_hitters_bounds(spark, sf001):
    sales = StarSchema(spark, sf001).raw.crm_sales_details
    counts = Counter(r[0] for r in sales.select("sls_prd_key").collect())
    _check_heavy_hitters(approx.approx_top_products(spark, sf001).collect(), counts, 20)
    # A hot key with a third of the rows, spread over partitions, made up for the test.
    data = [("hot",)] * 3000 + [(f"k{i % 400}",) for i in range(6000)]
    df = spark.createDataFrame(data, "sls_prd_key string").repartition(7)
    _check_heavy_hitters(approx.build_approx_top_products(df, k=5).collect(), Counter(d[0] for d in data), 5)


def test_components_on_a_chain(spark):
    nodes = spark.createDataFrame([(f"n{i:02d}",) for i in range(20)], "node string")
    edges = spark.createDataFrame([(f"n{i:02d}", f"n{i + 1:02d}") for i in range(19) if i != 9], "src string, dst string")
    got = {r.node: r.root for r in component_roots(edges).collect()}
    assert all(got[f"n{i:02d}"] == ("n00" if i < 10 else "n10") for i in range(20))


def test_frequent_itemsets_equal_brute_force(spark, sf0001):
    min_support = 0.004
    got = {tuple(r.items): (r.size, r.orders) for r in itemsets.frequent_itemsets(spark, sf0001, min_support).collect()}
    cols, rows = duckdb_rows("SELECT sls_ord_num, sls_prd_key FROM crm_sales_details", sf0001)
    baskets: dict = {}
    for o, p in rows:
        baskets.setdefault(o, set())
        if p is not None:
            baskets[o].add(p)
    need = min_support * len(baskets)
    want = {}
    for size in range(1, 6):
        counts = Counter(s for b in baskets.values() for s in itertools.combinations(sorted(b), size))
        frequent = {s: c for s, c in counts.items() if c >= need}
        if not frequent:
            break
        want.update({s: (size, c) for s, c in frequent.items()})
    assert got == want and got
