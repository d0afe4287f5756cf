"""The scale paths of the operators, forced on small inputs, against the plain Spark form."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.operators.joins import hot_keys_per_set, mark_rows, skew_join
from sluice.operators.ordering import PART, dense_key, next_in_group, stored_in_order, values_at
from sluice.operators.pairs import pairs_within_groups
from sluice.operators.rows import repeat_rows
from sluice.session import stored


@pytest.fixture
def many_parts(spark):
    """Keep small inputs in as many parts as the session has shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _frame(spark):
    # A hot key (1) holding a third of the rows, nulls in every column, repeated rows.
    data = [(i % 3 if i % 3 else 1, None if i % 11 == 0 else f"s{i % 17}", None if i % 13 == 0 else i % 7, i) for i in range(600)]
    data += [(None, "x", 1, 9999), (None, None, None, 10000), (1, "s1", 1, 3), (1, "s1", 1, 3)]
    return spark.createDataFrame(data, "k int, s string, v int, id int")


def test_dense_key_equals_row_number(spark, many_parts):
    df = _frame(spark)
    order = ["k", "s", "v", "id"]
    ours = dense_key(df, order, "key")
    plain = df.withColumn("key", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])).cast("bigint"))
    got = {r.key: tuple(r[c] for c in order) for r in ours.collect()}
    want = {r.key: tuple(r[c] for c in order) for r in plain.collect()}
    assert got == want and sorted(got) == list(range(1, df.count() + 1))


def test_values_at_positions_of_the_sorted_column(spark):
    df = _frame(spark)
    ordered = sorted((r.v for r in df.collect()), key=lambda v: (v is not None, v or 0))
    places = [1, 47, 300, len(ordered)]
    assert values_at(df, "v", places) == [ordered[p - 1] for p in places]


def test_ties_are_split_over_parts(spark, many_parts):
    df = spark.createDataFrame([(1,)] * 4000 + [(2,)] * 10, "v int")
    sizes = [r["count"] for r in stored_in_order(df, ["v"]).groupBy(PART).count().collect()]
    assert sum(sizes) == 4010 and max(sizes) < 2000


def test_next_in_group_over_several_parts_equals_lead(spark, many_parts):
    df = _frame(spark).where(F.col("id").isNotNull())
    ours = next_in_group(df, ["k"], ["id", "v"], "id", "nxt")
    w = Window.partitionBy("k").orderBy(F.col("id").asc_nulls_first(), F.col("v").asc_nulls_first())
    plain = df.withColumn("nxt", F.lead("id").over(w))
    assert _rows(ours, ["k", "s", "v", "id", "nxt"]) == _rows(plain, ["k", "s", "v", "id", "nxt"])


def test_skew_join_with_hot_keys_equals_plain_join(spark):
    left = _frame(spark)
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n"), (5, "z")], "rk int, label string")
    for how in ("left", "inner", "left_anti", "left_semi"):
        plain = left.join(right, left["k"] == right["rk"], how)
        ours = skew_join(left, right, ["k"], ["rk"], how, min_hot_rows=50)
        assert _rows(ours, plain.columns) == _rows(plain, plain.columns), how


def test_skew_join_with_keys_hot_on_the_right_or_both_sides(spark):
    left = spark.createDataFrame([(1, "p"), (2, "q"), (None, "r"), (4, "s")] + [(3, "t")] * 150, "k int, tag string")
    right = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 1)] + [(3, i % 5) for i in range(120)], "rk int, n int")
    for how in ("left", "inner"):
        plain = left.join(right, left["k"] == right["rk"], how)
        for probe in ("right", "both"):
            ours = skew_join(left, right, ["k"], ["rk"], how, min_hot_rows=100, probe=probe)
            assert _rows(ours, plain.columns) == _rows(plain, plain.columns), (how, probe)


def test_skew_join_reads_each_side_once(spark):
    left = mark_rows(stored(_frame(spark), "test"))
    right = stored(spark.createDataFrame([(1, "a"), (2, "b")], "rk int, label string"), "test")
    joined = skew_join(left, right, ["k"], ["rk"], left_hot=[(1,)], right_hot=[]).select("id", "label")
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2
    assert joined.count() == left.count()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_with_hot_keys_of_two_columns_equals_join(spark, how):
    left = spark.createDataFrame([(None if i % 17 == 0 else i % 2, i % 5 + 1, i) for i in range(300)], "k int, p long, id int")
    right = spark.createDataFrame([(k, p, f"{k}{p}") for k in range(2) for p in range(1, 5) for _ in range(1 + 30 * (p == 2))], "rk int, rp long, label string")
    plain = left.join(right, (left.k == right.rk) & (left.p == right.rp), how)
    ours = skew_join(left, right, ["k", "p"], ["rk", "rp"], how, min_hot_rows=20)
    assert _rows(ours, plain.columns) == _rows(plain, plain.columns)


def test_pairs_within_hot_groups_equal_brute_force(spark):
    data = [("big", f"p{i}") for i in range(120)] + [("big", "p3")] + [("o1", "a"), ("o1", "b"), ("o1", "c"), ("o2", "a"), ("o3", None)]
    df = spark.createDataFrame(data, "g string, item string")
    ours = pairs_within_groups(df, ["g"], "item", block_items=30)
    groups: dict = {}
    for g, item in data:
        if item is not None:
            groups.setdefault(g, set()).add(item)
    want = Counter((g, a, b) for g, items in groups.items() for a, b in itertools.combinations(sorted(items), 2))
    assert Counter(tuple(r) for r in ours.collect()) == want


def test_repeat_rows_emits_exact_copies(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 5000), ("d", -1)], "x string, n long")
    out = Counter(r.x for r in repeat_rows(df, "n").collect())
    assert out == Counter({"a": 3, "c": 5000})


def test_hot_keys_per_set_finds_each_key_set_in_one_pass(spark):
    # Keys 1 and 2 of k hold 400 and 200 rows; the null rows of every column are left out.
    left = _frame(spark)
    right = spark.createDataFrame([(7, "r")] * 120 + [(None, "r"), (8, "q")], "rk int, tag string")
    k_hot, s_hot, pair_hot, rk_hot = hot_keys_per_set([(left, [["k"], ["s"], ["k", "v"]]), (right, [["rk"]])], min_hot_rows=100)
    counts = {cols: Counter(tuple(r) for r in left.select(*cols).collect()) for cols in [("k",), ("s",), ("k", "v")]}
    for cols, got in [(("k",), k_hot), (("s",), s_hot), (("k", "v"), pair_hot)]:
        want = {key for key, n in counts[cols].items() if n >= 100 and None not in key}
        assert set(got) == want, cols
    assert k_hot == [(1,), (2,)] and rk_hot == [(7,)]
