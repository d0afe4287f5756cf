"""Models over the warehouse: customer segments, category revenue forecast, repeat-buyer propensity.

Features are Spark aggregates per customer or per (category, month); models
are Spark ML estimators (k-means, logistic regression) or closed-form
least squares from aggregated sums, so training is distributed like the
rest of the jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import ElementwiseProduct, FeatureHasher, Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import clean
from sluice.operators.gold import StarSchema, customer_rows
from sluice.operators.joins import skew_join
from sluice.operators.reports import age_at
from sluice.session import new_run_dir

#: Texts such as countries are hashed into so many features; no list of them reaches the driver.
TEXT_FEATURES = 64
#: Weight of a country beside behaviour, whose features have a variance of 1.
COUNTRY_WEIGHT = 0.5


def _written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once, as training reads it many times."""
    path = new_run_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _profile(star: StarSchema) -> DataFrame:
    """One row per customer id: birth date, country and gender (the smallest when the ERP holds several)."""
    rows = customer_rows(star.customers, star.erp_customers, star.locations)
    return rows.groupBy(F.col("customer_id").alias("_pid")).agg(
        F.min("birthdate").alias("birthdate"), F.min("country").alias("country"), F.min("gender").alias("gender"))


def buyer_features(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Recency, frequency, monetary, lines and tenure per customer from lines ordered before ``cutoff``."""
    c = F.lit(cutoff)
    lines = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull() & (F.col("sls_order_dt") < c))
    return lines.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.datediff(c, F.max("sls_order_dt")).alias("recency_days"),
        F.datediff(c, F.min("sls_order_dt")).alias("tenure_days"),
        F.countDistinct("sls_ord_num").alias("frequency"),
        F.sum(F.coalesce(F.col("sls_sales"), F.lit(0))).cast("bigint").alias("monetary"),
        F.count(F.lit(1)).alias("lines"),
    )


def build_customer_segments(star: StarSchema, k: int = 5, as_of=None, seed: int = 7) -> DataFrame:
    """k-means over scaled behaviour and age, with the country at a low weight.

    ``silhouette`` tells how well the segments are separated (-1 to 1); null if there is only one.
    """
    as_of_d = as_of or clean.DEFAULT_AS_OF
    feats = buyer_features(star.sales, as_of_d + dt.timedelta(days=1))
    prof = _profile(star)
    data = feats.join(prof, feats["customer_id"] == prof["_pid"], "left").select(
        "customer_id", "frequency", "monetary", "recency_days",
        age_at("birthdate", F.lit(as_of_d)).cast("double").alias("age"),
        F.col("country"),
        F.coalesce(F.nullif(F.trim(F.col("country")), F.lit("")), F.lit("unknown")).alias("_country"),
        F.log1p("frequency").alias("_lf"), F.log1p(F.greatest(F.col("monetary"), F.lit(0))).alias("_lm"),
        F.col("recency_days").cast("double").alias("_r"),
    )
    data = _written(data, "segments")
    pipeline = Pipeline(stages=[
        Imputer(inputCols=["age"], outputCols=["_age"], strategy="median"),
        VectorAssembler(inputCols=["_lf", "_lm", "_r", "_age"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
        FeatureHasher(inputCols=["_country"], outputCol="_ch", numFeatures=TEXT_FEATURES),
        ElementwiseProduct(inputCol="_ch", outputCol="_cw", scalingVec=Vectors.dense([COUNTRY_WEIGHT] * TEXT_FEATURES)),
        VectorAssembler(inputCols=["_scaled", "_cw"], outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(data)
    placed = model.transform(data)
    several = sum(n > 0 for n in model.stages[-1].summary.clusterSizes) > 1
    quality = ClusteringEvaluator(predictionCol="segment").evaluate(placed) if several else None
    return placed.select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "frequency", "monetary", "recency_days", "age", "country",
        F.lit(quality).cast("double").alias("silhouette"))


def _category_of_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """One category per product number (the smallest, when a number sits under two prefixes)."""
    cat = categories.select(F.col("id").alias("_cid"), F.col("cat"))
    return products.join(cat, products["cat_id"] == cat["_cid"], "left").groupBy(F.col("prd_key").alias("_number")).agg(
        F.min("cat").alias("category"))


def monthly_category_revenue(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    joined = skew_join(dated, _category_of_products(products, categories), ["sls_prd_key"], ["_number"], "left", probe="left")
    return joined.groupBy("category", F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.sum(F.coalesce(F.col("sls_sales"), F.lit(0))).cast("double").alias("revenue"))


def build_monthly_revenue_forecast(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """Per category: linear trend fitted by least squares plus a month-of-year seasonal offset.

    Months without sales inside the history count as zero revenue.  The fit
    uses only aggregated sums, one row per category.
    """
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    if span is None or span["first"] is None:
        return monthly.sparkSession.createDataFrame([], "category string, forecast_month date, forecast_revenue double, trend double, seasonal double")
    first, last = span["first"], span["last"]
    cats = monthly.select(F.col("category").alias("_gc")).distinct()
    grid = cats.select("_gc", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("_gm"))
    hist = grid.join(monthly, grid["_gc"].eqNullSafe(monthly["category"]) & (grid["_gm"] == monthly["month"]), "left").select(
        F.col("_gc").alias("category"), F.col("_gm").alias("month"), F.coalesce(F.col("revenue"), F.lit(0.0)).alias("y"))
    hist = hist.withColumn("t", F.months_between("month", F.lit(first)).cast("double"))
    sums = hist.groupBy(F.col("category").alias("_fc")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = sums.select("_fc", slope.alias("b"), "n", "st", "sy").withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n")).select("_fc", "a", "b")
    resid = hist.join(fit, hist["category"].eqNullSafe(fit["_fc"])).select(
        "category", F.month("month").alias("moy"), (F.col("y") - (F.col("a") + F.col("b") * F.col("t"))).alias("r"))
    seasonal = resid.groupBy(F.col("category").alias("_sc"), F.col("moy").alias("_smoy")).agg(F.avg("r").alias("seasonal"))
    future = fit.select(F.col("_fc").alias("category"), "a", "b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")).withColumn(
        "forecast_month", F.add_months(F.lit(last), F.col("h"))).withColumn(
        "t", F.months_between("forecast_month", F.lit(first)).cast("double")).withColumn("moy", F.month("forecast_month"))
    out = future.join(seasonal, future["category"].eqNullSafe(seasonal["_sc"]) & (future["moy"] == seasonal["_smoy"]), "left")
    trend = F.col("a") + F.col("b") * F.col("t")
    season = F.coalesce(F.col("seasonal"), F.lit(0.0))
    return out.select("category", "forecast_month", (trend + season).alias("forecast_revenue"),
                      trend.alias("trend"), season.alias("seasonal"))


def build_repeat_buyer_model(star: StarSchema, as_of=None, months: int = 6, seed: int = 7) -> DataFrame:
    """Logistic regression on history before (as_of - months), labelled by ordering in the following months.

    Features are the order history and age, gender and country.  The model is
    checked on held-out customers (one in five, chosen by a hash of the id),
    beside a ranking by recency alone, and then scores every customer's
    history up to as_of.
    """
    as_of_d = as_of or clean.DEFAULT_AS_OF
    t0 = _add_months(as_of_d, -months)
    sales = star.sales
    train_feats = buyer_features(sales, t0)
    later = sales.where(F.col("sls_cust_id").isNotNull() & (F.col("sls_order_dt") >= F.lit(t0)) & (F.col("sls_order_dt") < F.lit(as_of_d)))
    buyers = later.select(F.col("sls_cust_id").alias("_b")).distinct().withColumn("label", F.lit(1.0))
    labelled = train_feats.join(buyers, train_feats["customer_id"] == buyers["_b"], "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(0.0)))
    cols = ["recency_days", "tenure_days", "frequency", "monetary", "lines"]

    people = _written(_profile(star), "profiles")

    def prepared(df: DataFrame, at: dt.date) -> DataFrame:
        logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_l{c}") for c in cols]
        age = age_at("birthdate", F.lit(at)).cast("double").alias("age")
        return df.join(people, df["customer_id"] == people["_pid"], "left").select(*df.columns, *logs, age, "gender", "country")

    pipeline = Pipeline(stages=[
        Imputer(inputCols=["age"], outputCols=["_age"], strategy="median"),
        FeatureHasher(inputCols=["gender", "country"], outputCol="_texts", numFeatures=TEXT_FEATURES),
        VectorAssembler(inputCols=[*[f"_l{c}" for c in cols], "_age", "_texts"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)])
    held = F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0
    data = _written(prepared(labelled, t0), "repeat_buyers")
    model = pipeline.fit(data.where(~held))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(data.where(held)))
    recent = data.where(held).select("label", (-F.col("recency_days")).cast("double").alias("rawPrediction"))
    recency_auc = BinaryClassificationEvaluator(labelCol="label").evaluate(recent)
    scored = model.transform(prepared(buyer_features(sales, as_of_d), as_of_d))
    p1 = F.get(F.col("_p"), 1)
    return scored.withColumn("_p", vector_to_array(F.col("probability"))).select(
        "customer_id", p1.alias("repeat_probability"), (p1 >= 0.5).alias("will_reorder"), F.lit(auc).alias("holdout_auc"),
        F.lit(recency_auc).alias("recency_auc"))


def _add_months(d: dt.date, n: int) -> dt.date:
    m = d.month - 1 + n
    y = d.year + m // 12
    return dt.date(y, m % 12 + 1, min(d.day, 28))


def customer_segments(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Behaviour segments of buying customers (k-means over frequency, value, recency, age, country)."""
    return build_customer_segments(StarSchema(spark, base_dir), k)


def monthly_revenue_forecast(spark: SparkSession, base_dir: str, horizon: int = 12) -> DataFrame:
    """Revenue forecast for the next months per product category."""
    star = StarSchema(spark, base_dir)
    return build_monthly_revenue_forecast(monthly_category_revenue(star.sales, star.products, star.categories), horizon)


def repeat_buyer_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each customer orders again within six months of the reference date."""
    return build_repeat_buyer_model(StarSchema(spark, base_dir))
