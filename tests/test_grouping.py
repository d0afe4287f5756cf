"""Grouping by dealt keys against a plain ``groupBy``, with hot keys, nulls and copies."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.operators.grouping import grouped
from sluice.session import stored


@pytest.mark.parametrize("deal_by", [None, ["a"]])
@pytest.mark.parametrize("hot_rows", [0, 3000])
def test_grouped_equals_group_by(spark, hot_rows, deal_by):
    rows = [(i % 900 if i % 7 else None, None if i % 5 else f"s{i % 40}", i % 3) for i in range(4000)] + [(None, "hot", 1)] * hot_rows
    df = stored(spark.createDataFrame(rows, "a int, b string, v int"), "test")
    totals = [F.count(F.lit(1)).alias("n"), F.sum("v").alias("v")]
    ours = grouped(df, ["a", "b"], totals, deal_by, part_rows=500, sampled=0.9)
    assert Counter(ours.collect()) == Counter(df.groupBy("a", "b").agg(*totals).collect())


def test_tasks_grow_in_number_with_the_rows(spark):
    for rows in (5_000, 50_000):
        df = stored(spark.range(rows), "test")
        dealt = grouped(df, ["id"], [F.count(F.lit(1)).alias("n")], part_rows=1_000, sampled=0.5)
        sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == rows and max(sizes) < 1_500
