import datetime as dt

from pyspark.sql import functions as F

from sluice.operators import models
from sluice.operators.gold import StarSchema


def test_segments_cover_every_buyer_once(spark, sf001):
    seg = models.customer_segments(spark, sf001, k=4)
    buyers = StarSchema(spark, sf001).sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()).select("sls_cust_id").distinct().count()
    assert seg.count() == buyers == seg.select("customer_id").distinct().count()
    sizes = {r.segment: r["count"] for r in seg.groupBy("segment").count().collect()}
    assert set(sizes) <= set(range(4)) and len(sizes) >= 2


def test_segments_describe_behaviour_not_countries(spark, sf001):
    seg = models.customer_segments(spark, sf001)
    mixed = seg.groupBy("segment").agg(F.countDistinct("country").alias("countries"), F.first("silhouette").alias("silhouette")).collect()
    assert all(r.countries > 1 and r.silhouette > 0 for r in mixed)


def test_forecast_recovers_a_linear_seasonal_series(spark):
    # A made-up series: trend 100 + 10 t plus +50 in every June.
    rows = []
    start = dt.date(2020, 1, 1)
    for t in range(48):
        m = dt.date(start.year + (start.month - 1 + t) // 12, (start.month - 1 + t) % 12 + 1, 1)
        rows.append(("Bikes", m, 100.0 + 10.0 * t + (50.0 if m.month == 6 else 0.0)))
    monthly = spark.createDataFrame(rows, "category string, month date, revenue double")
    out = {r.forecast_month: r.forecast_revenue for r in models.build_monthly_revenue_forecast(monthly, 12).collect()}
    assert len(out) == 12
    # Least squares spreads the June bump into the trend a little; the forecast stays close.
    for month, value in out.items():
        t = (month.year - 2020) * 12 + month.month - 1
        want = 100.0 + 10.0 * t + (50.0 if month.month == 6 else 0.0)
        assert abs(value - want) < 6.0


def test_forecast_on_the_tables_has_twelve_months_per_category(spark, sf001):
    out = models.monthly_revenue_forecast(spark, sf001)
    per = {r.category: r["count"] for r in out.groupBy("category").count().collect()}
    assert per and set(per.values()) == {12}


def test_repeat_buyer_model_beats_chance_on_held_out_customers(spark, sf001):
    out = models.repeat_buyer_model(spark, sf001)
    row = out.agg(F.first("holdout_auc").alias("auc"), F.first("recency_auc").alias("recency"), F.min("repeat_probability").alias("lo"), F.max("repeat_probability").alias("hi")).first()
    assert row.auc > 0.55 and row.auc > row.recency
    assert 0.0 <= row.lo <= row.hi <= 1.0
