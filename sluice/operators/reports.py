"""Sales reports over the clean layer and the star schema.

Aggregations run first and joins after wherever the result allows it, so a
hot customer account or product is reduced map-side before any shuffle.
Windows run only on pre-aggregated frames whose size is bounded by the
calendar or by the number of products (per customer and day, per product and
price, per month), never over raw sales lines of one key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import clean
from sluice.operators.gold import STAR_CTES, StarSchema
from sluice.operators.joins import skew_join
from sluice.operators.grouping import grouped
from sluice.operators.ordering import values_at
from sluice.operators.pairs import pairs_within_groups
from sluice.operators.silver import CLEAN_LAYER_CTES
from sluice.session import stored


def _year(c: str) -> F.Column:
    return F.year(c).cast("int")


def _month(c: str) -> F.Column:
    return F.month(c).cast("int")


def _bigsum(c) -> F.Column:
    return F.sum(c).cast("bigint")


def _combined(lines: DataFrame, keys: list, counted: list[str]) -> DataFrame:
    """Lines summed per ``keys`` and the columns of which distinct values will be counted.

    Counting two kinds of distinct values repeats every row for each kind; these rows are far fewer.
    The lines come out of joins, so they are written before ``grouped`` reads them.
    """
    kept = stored(lines.select(*keys, *counted, "quantity", "sales"), "lines")
    return grouped(kept, kept.columns[:-2], [F.sum("quantity").alias("quantity"), F.sum("sales").alias("sales")], deal_by=counted)


# Orders and customers from clean sales lines

def build_order_summary(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        F.min("sls_cust_id").alias("customer_id"),
        F.countDistinct("sls_cust_id").alias("customers"),
        F.min("sls_order_dt").alias("order_date"),
        F.max("sls_ship_dt").alias("ship_date"),
        F.count(F.lit(1)).alias("lines"),
        _bigsum("sls_quantity").alias("quantity"),
        _bigsum("sls_sales").alias("amount"),
    )


def build_shipping_performance(sales: DataFrame) -> DataFrame:
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    both = F.col("sls_ship_dt").isNotNull() & F.col("sls_due_dt").isNotNull()
    return dated.groupBy(_year("sls_order_dt").alias("order_year"), _month("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("sls_ship_dt").alias("shipped"),
        F.avg(F.datediff("sls_ship_dt", "sls_order_dt")).alias("avg_ship_days"),
        F.avg(F.when(both, (F.col("sls_ship_dt") > F.col("sls_due_dt")).cast("double"))).alias("late_share"),
    )


def build_customer_lifetime(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("sls_cust_id").isNotNull()).groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
        F.countDistinct("sls_ord_num").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        _bigsum("sls_quantity").alias("quantity"),
        _bigsum("sls_sales").alias("revenue"),
    )


def build_cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that ordered again n months later."""
    active_months = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()).select(
        F.col("sls_cust_id").alias("cust"), F.trunc("sls_order_dt", "month").alias("month")
    ).distinct()
    cohorts = active_months.groupBy("cust").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # One row per customer and active month on both sides: bounded by the calendar, not by sales lines.
    since = F.months_between("month", "cohort_month").cast("int")
    active = active_months.join(cohorts, "cust").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention")
    )


def build_rfm_scores(sales: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 from global ranks (ties share the lowest rank).

    With n customers, a customer's score falls by one for each fifth of them that is strictly better.
    So four exact values per measure, at the ends of the fifths, decide all scores; no rank is joined back.
    """
    per = sales.where(F.col("sls_cust_id").isNotNull()).groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.max("sls_order_dt").alias("_last"),
        F.countDistinct("sls_ord_num").alias("frequency"),
        F.sum(F.coalesce(F.col("sls_sales"), F.lit(0))).cast("bigint").alias("monetary"),
    ).where(F.col("_last").isNotNull())
    per = stored(per.withColumn("recency_days", F.datediff(clean.as_of_lit(as_of), F.col("_last"))).drop("_last"), "customers")
    n = per.count()
    fifths = [-(-k * n // 5) for k in range(1, 5)] if n else []

    def score(measure: F.Column) -> F.Column:
        ends = values_at(per.select(measure.alias("_measure")), "_measure", fifths) if n else []
        return sum((-(measure > end).cast("int") for end in ends), F.lit(5))

    out = per.select("customer_id", "recency_days", "frequency", "monetary", score(F.col("recency_days")).alias("r_score"),
                     score(-F.col("frequency")).alias("f_score"), score(-F.col("monetary")).alias("m_score"))
    return out.withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))


def build_customer_rolling_revenue(sales: DataFrame, days: int = 90) -> DataFrame:
    """Per customer and order day: that day's revenue and the trailing ``days`` window's revenue and orders.

    Distinct orders in a sliding window are counted with coverage events: an
    order covers the days [d, d + days - 1] after each of its order dates;
    overlapping covers merge, and each merged run adds +1 on its first day
    and -1 after its last.  Events are summed per customer and day, so every
    window below has at most a few rows per calendar day of a customer.
    """
    lines = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()).select(
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"), "sls_ord_num", "sls_sales"
    )
    day_rev = lines.groupBy("customer_id", "order_date").agg(
        F.sum(F.coalesce(F.col("sls_sales"), F.lit(0))).cast("bigint").alias("day_revenue")
    )
    order_days = lines.select("customer_id", "sls_ord_num", "order_date").distinct()
    w = Window.partitionBy("customer_id", "sls_ord_num").orderBy("order_date")
    prev, nxt = F.lag("order_date").over(w), F.lead("order_date").over(w)
    marked = order_days.select("customer_id", "order_date",
                               (prev.isNull() | (F.datediff("order_date", prev) > days - 1)).alias("_opens"),
                               (nxt.isNull() | (F.datediff(nxt, "order_date") > days - 1)).alias("_closes"))
    opens = marked.where("_opens").select("customer_id", "order_date", F.lit(1).alias("delta"))
    closes = marked.where("_closes").select("customer_id", F.date_add("order_date", days).alias("order_date"), F.lit(-1).alias("delta"))
    events = opens.unionByName(closes).groupBy("customer_id", "order_date").agg(F.sum("delta").alias("delta"))
    timeline = day_rev.select("customer_id", "order_date", "day_revenue", F.lit(0).cast("long").alias("delta"), F.lit(True).alias("_day")).unionByName(
        events.select("customer_id", "order_date", F.lit(None).cast("bigint").alias("day_revenue"), F.col("delta").cast("long"), F.lit(False).alias("_day"))
    ).groupBy("customer_id", "order_date").agg(
        F.sum("day_revenue").alias("day_revenue"), F.sum("delta").alias("delta"), F.max("_day").alias("_day")
    )
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    span = Window.partitionBy("customer_id").orderBy(F.unix_date("order_date")).rangeBetween(-(days - 1), 0)
    return timeline.select(
        "customer_id", "order_date", "day_revenue", "_day",
        F.sum(F.coalesce(F.col("day_revenue"), F.lit(0))).over(span).cast("bigint").alias("revenue_90d"),
        F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("orders_90d"),
    ).where("_day").drop("_day")


def build_price_outliers(sales: DataFrame, factor: float = 3.0) -> DataFrame:
    """Lines priced above ``factor`` times or below 1/``factor`` of their product's exact median price.

    The median comes from a price histogram per product: lines are counted
    per (product, price) map-side, and the window runs over distinct prices.
    """
    priced = sales.where(F.col("sls_price").isNotNull() & (F.col("sls_price") > 0))
    hist = priced.groupBy("sls_prd_key", "sls_price").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("sls_prd_key").orderBy("sls_price")
    cum = hist.withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy("sls_prd_key"))
    )
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1

    def holds(pos: F.Column) -> F.Column:
        return (F.col("_cum") - F.col("_n") < pos) & (pos <= F.col("_cum"))

    medians = cum.groupBy(F.col("sls_prd_key").alias("_m_key")).agg(
        ((F.min(F.when(holds(lo), F.col("sls_price"))) + F.min(F.when(holds(hi), F.col("sls_price")))) / 2.0).alias("median_price")
    )
    joined = skew_join(priced, medians, ["sls_prd_key"], ["_m_key"], "inner", probe="left")
    far = (F.col("sls_price") > factor * F.col("median_price")) | (F.col("sls_price") < F.col("median_price") / factor)
    return joined.where(far).select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"),
        F.col("sls_price").alias("price"), "median_price", (F.col("sls_price") / F.col("median_price")).alias("ratio"),
    )


def build_customer_activity_status(customers: DataFrame, sales: DataFrame, as_of=None, dormant_days: int = 365) -> DataFrame:
    as_of_c = clean.as_of_lit(as_of)
    per = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull() & (F.col("sls_order_dt") <= as_of_c)).groupBy(
        F.col("sls_cust_id").alias("_id")).agg(F.max("sls_order_dt").alias("last_order_date"), F.countDistinct("sls_ord_num").alias("_orders"))
    # Sales are reduced to one row per customer before the join, so the join is one-to-one.
    joined = customers.join(per, customers["cst_id"] == per["_id"], "left")
    status = F.when(F.col("last_order_date").isNull(), "never").when(
        F.datediff(as_of_c, "last_order_date") > dormant_days, "dormant").otherwise("active")
    return joined.select(F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"), "last_order_date",
                         F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"), status.alias("status"))


def build_sales_margin_asof(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue, cost and margin, each line costed at the product version valid on its order date.

    Lines are first summed per (product number, order date); only those
    pairs are matched to versions, since the version depends on nothing
    else.  That keeps a best-selling product to one row per day.
    """
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    has_q = F.col("sls_quantity").isNotNull()
    s0 = F.coalesce(F.col("sls_sales"), F.lit(0))
    days = dated.groupBy(F.col("sls_prd_key").alias("key"), F.col("sls_order_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), _bigsum(s0).alias("revenue"), F.count("sls_quantity").alias("q_lines"),
        _bigsum("sls_quantity").alias("q_sum"), _bigsum(F.when(has_q, s0)).alias("q_sales"),
    )
    versions = products.select(F.col("prd_key").alias("_v_key"), "prd_start_dt", "prd_end_dt", "prd_id", "prd_cost")
    valid = (F.col("key") == F.col("_v_key")) & (F.col("prd_start_dt") <= F.col("day")) & (
        F.col("prd_end_dt").isNull() | (F.col("day") <= F.col("prd_end_dt")))
    matches = days.select("key", "day").join(versions, valid).groupBy("key", "day").agg(
        F.min(F.struct((-F.unix_date("prd_start_dt")).alias("_s"), F.col("prd_id"), F.col("prd_cost"))).alias("_v"))
    costed = days.join(matches.select("key", "day", F.col("_v.prd_cost").alias("unit_cost")), ["key", "day"], "left")
    has_cost = F.col("unit_cost").isNotNull()
    return costed.groupBy(F.trunc("day", "month").alias("order_month")).agg(
        _bigsum("lines").alias("lines"),
        _bigsum("revenue").alias("revenue"),
        _bigsum(F.when(has_cost, F.col("q_lines")).otherwise(0)).alias("costed_lines"),
        F.coalesce(_bigsum(F.when(has_cost, F.col("q_sum") * F.col("unit_cost"))), F.lit(0).cast("bigint")).alias("cost"),
        F.coalesce(_bigsum(F.when(has_cost, F.coalesce(F.col("q_sales"), F.lit(0)) - F.coalesce(F.col("q_sum"), F.lit(0)) * F.col("unit_cost"))),
                   F.lit(0).cast("bigint")).alias("margin"),
    )


def build_product_pairs(sales: DataFrame, min_orders: int = 20, **pair_opts) -> DataFrame:
    """Products bought in the same order by at least ``min_orders`` orders, with support and confidence.

    Only products held by ``min_orders`` baskets can form such a pair, so
    baskets are cut to those first; pairs within an order come from
    ``pairs_within_groups``, which splits a huge basket over many tasks.
    """
    lines = sales.select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product"))
    baskets = stored(grouped(lines, ["order", "product"], [F.count(F.lit(1)).alias("_lines")]).drop("_lines"), "baskets")
    total = grouped(baskets, ["order"], [F.count(F.lit(1)).alias("_products")]).count()
    item_orders = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("_orders"))
    frequent = item_orders.where(F.col("_orders") >= min_orders)
    kept = skew_join(baskets, frequent.select(F.col("product").alias("_frequent")), ["product"], ["_frequent"], "left_semi")
    # Written first, so that tasks which sort baskets need no memory for counts of pairs.
    met = stored(pairs_within_groups(kept, ["order"], "product", unique=True, **pair_opts).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b")), "baskets")
    pairs = grouped(met, ["product_a", "product_b"], [F.count(F.lit(1)).alias("orders")]).where(F.col("orders") >= min_orders)
    a = frequent.select(F.col("product").alias("product_a"), F.col("_orders").alias("_a"))
    b = frequent.select(F.col("product").alias("product_b"), F.col("_orders").alias("_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders", (F.col("orders") / F.lit(float(max(total, 1)))).alias("support"),
        (F.col("orders") / F.col("_a")).alias("confidence_ab"), (F.col("orders") / F.col("_b")).alias("confidence_ba"))


# Reports on the star schema

def join_customer(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Published fact inner-joined to the customer dimension on customer_key."""
    dc = dim_customer.withColumnRenamed("customer_key", "_dc_key")
    return skew_join(fact, dc, ["customer_key"], ["_dc_key"], "inner")


def join_product(fact: DataFrame, dim_product: DataFrame, how: str = "inner") -> DataFrame:
    """Published fact joined to the product dimension on product_key."""
    dp = dim_product.withColumnRenamed("product_key", "_dp_key")
    return skew_join(fact, dp, ["product_key"], ["_dp_key"], how)


# The builders below take the fact already joined to a dimension: ``join_customer`` /
# ``join_product`` over published tables, or ``StarSchema.fact_wide`` (which carries both).

def build_customer_behavior(with_customer: DataFrame) -> DataFrame:
    return _combined(with_customer, ["country", "gender"], ["customer_id", "order_number"]).groupBy("country", "gender").agg(
        F.countDistinct("customer_id").alias("customers"), F.countDistinct("order_number").alias("orders"),
        _bigsum("quantity").alias("quantity"), _bigsum("sales").alias("revenue"))


def build_product_performance(with_product: DataFrame) -> DataFrame:
    return _combined(with_product, ["category", "subcategory"], ["product_number", "order_number"]).groupBy("category", "subcategory").agg(
        F.countDistinct("product_number").alias("products"), F.countDistinct("order_number").alias("orders"),
        _bigsum("quantity").alias("quantity"), _bigsum("sales").alias("revenue"))


def build_sales_trends(fact: DataFrame) -> DataFrame:
    months = [_year("order_date").alias("order_year"), _month("order_date").alias("order_month")]
    dated = fact.where(F.col("order_date").isNotNull())
    return _combined(dated, months, ["order_number", "customer_key"]).groupBy("order_year", "order_month").agg(
        _bigsum("sales").alias("revenue"), _bigsum("quantity").alias("quantity"),
        F.countDistinct("order_number").alias("orders"), F.countDistinct("customer_key").alias("customers"))


def build_sales_running_total(trends: DataFrame) -> DataFrame:
    # One row per calendar month present: a small frame, so one ordered window is cheap.
    w = Window.orderBy("order_year", "order_month")
    prev = F.lag("revenue").over(w)
    return trends.select(
        "order_year", "order_month", "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("running_revenue"),
        prev.alias("previous_revenue"), (F.col("revenue") - prev).alias("change"))


def build_sales_by_country_month(with_customer: DataFrame) -> DataFrame:
    dated = with_customer.where(F.col("order_date").isNotNull())
    return dated.groupBy(
        "country", _year("order_date").alias("order_year"), _month("order_date").alias("order_month")).agg(
        _bigsum("sales").alias("revenue"), F.countDistinct("customer_id").alias("customers"))


AGE_BANDS = [(None, 29, "under 30"), (30, 39, "30-39"), (40, 49, "40-49"), (50, 59, "50-59"), (60, 69, "60-69"), (70, None, "70 plus")]


def age_at(birthdate: str, as_of: F.Column) -> F.Column:
    """Whole years completed from ``birthdate`` to ``as_of``."""
    b = F.col(birthdate)
    before_birthday = (F.month(as_of) < F.month(b)) | ((F.month(as_of) == F.month(b)) & (F.dayofmonth(as_of) < F.dayofmonth(b)))
    return F.year(as_of) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def build_customer_age_bands(with_customer: DataFrame, as_of=None) -> DataFrame:
    age = age_at("birthdate", clean.as_of_lit(as_of))
    band = F.when(F.col("birthdate").isNull(), "unknown")
    for lo, hi, name in AGE_BANDS:
        cond = (age <= hi) if lo is None else (age >= lo) if hi is None else (age >= lo) & (age <= hi)
        band = band.when(cond, name)
    return _combined(with_customer, [band.alias("age_band")], ["customer_id", "order_number"]).groupBy("age_band").agg(
        F.countDistinct("customer_id").alias("customers"), F.countDistinct("order_number").alias("orders"),
        _bigsum("sales").alias("revenue"))


def _yearly_category_revenue(fact_product: DataFrame) -> DataFrame:
    dated = fact_product.where(F.col("order_date").isNotNull())
    return dated.groupBy(_year("order_date").alias("order_year"), "category").agg(
        _bigsum("sales").alias("revenue"))


def build_category_share_by_year(fact_product: DataFrame) -> DataFrame:
    """``fact_product``: the fact left-joined to the product dimension."""
    yearly = _yearly_category_revenue(fact_product)
    total = F.sum("revenue").over(Window.partitionBy("order_year"))
    return yearly.select("order_year", "category", "revenue",
                         F.when(total != 0, F.col("revenue") / total).alias("share"))


def build_category_yoy_growth(fact_product: DataFrame) -> DataFrame:
    yearly = _yearly_category_revenue(fact_product)
    prev = yearly.select(F.col("category").alias("_c"), (F.col("order_year") + 1).alias("_y"), F.col("revenue").alias("prev_revenue"))
    joined = yearly.join(prev, F.col("category").eqNullSafe(F.col("_c")) & (F.col("order_year") == F.col("_y")), "left")
    growth = F.when(F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
                    (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return joined.select("category", "order_year", "revenue", "prev_revenue", growth.alias("growth"))


def build_revenue_rollup(fact_product: DataFrame) -> DataFrame:
    """Detail, per-category, per-year and grand-total revenue; the totals are rolled up from the finished details."""
    details = fact_product.groupBy(_year("order_date").alias("order_year"), "category", "subcategory").agg(
        F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines"))
    agg = details.rollup("order_year", "category", "subcategory").agg(
        F.grouping_id().alias("_gid"), _bigsum("sales").alias("revenue"), _bigsum("quantity").alias("quantity"), _bigsum("lines").alias("lines"))
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "category").when(F.col("_gid") == 3, "year").otherwise("total")
    return agg.select(level.alias("level"), "category", "subcategory", "order_year", "revenue", "quantity", "lines")


def build_top_products_by_category(with_product: DataFrame, top: int = 5) -> DataFrame:
    per = with_product.groupBy("category", "product_key", "product_id", "product_number", "product_name").agg(
        _bigsum("sales").alias("revenue"))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
    # A rank filter: Catalyst keeps the top rows per category map-side before the shuffle.
    return per.withColumn("rank_in_category", F.row_number().over(w)).where(F.col("rank_in_category") <= top).select(
        "category", "product_key", "product_id", "product_number", "product_name", "revenue", "rank_in_category")


# Named jobs over a folder of raw tables.

def order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per sales order: customer, dates, lines, quantity and amount."""
    return build_order_summary(StarSchema(spark, base_dir).sales)


def shipping_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly lines shipped, mean days to ship and share shipped late."""
    return build_shipping_performance(StarSchema(spark, base_dir).sales)


def customer_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per buying customer: first and last order, orders, lines, quantity and revenue."""
    return build_customer_lifetime(StarSchema(spark, base_dir).sales)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention of monthly first-order cohorts."""
    return build_cohort_retention(StarSchema(spark, base_dir).sales)


def rfm_scores(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Recency, frequency and monetary scores of each buying customer."""
    return build_rfm_scores(StarSchema(spark, base_dir).sales, as_of)


def customer_rolling_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily and trailing-90-day revenue and orders per customer."""
    return build_customer_rolling_revenue(StarSchema(spark, base_dir).sales)


def price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines priced far from their product's median price."""
    return build_price_outliers(StarSchema(spark, base_dir).sales)


def customer_activity_status(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Never, dormant or active status of every clean customer."""
    star = StarSchema(spark, base_dir)
    return build_customer_activity_status(star.customers, star.sales, as_of)


def sales_margin_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue, cost and margin at the product cost valid on each order date."""
    star = StarSchema(spark, base_dir)
    return build_sales_margin_asof(star.sales, star.products)


def product_pairs(spark: SparkSession, base_dir: str, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together, with support and confidence."""
    return build_product_pairs(StarSchema(spark, base_dir).raw.crm_sales_details, min_orders)


def customer_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buying customers, orders, quantity and revenue by country and gender."""
    return build_customer_behavior(StarSchema(spark, base_dir).fact_with_customer)


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products sold, orders, quantity and revenue by category and subcategory."""
    return build_product_performance(StarSchema(spark, base_dir).fact_with_product)


def sales_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue, quantity, orders and buying customers."""
    return build_sales_trends(StarSchema(spark, base_dir).fact_sales)


def sales_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue with running total and change against the previous month."""
    return build_sales_running_total(build_sales_trends(StarSchema(spark, base_dir).fact_sales))


def sales_by_country_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and buying customers per country and order month."""
    return build_sales_by_country_month(StarSchema(spark, base_dir).fact_with_customer)


def customer_age_bands(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Revenue, customers and orders by age band."""
    return build_customer_age_bands(StarSchema(spark, base_dir).fact_with_customer, as_of)


def category_share_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's share of yearly revenue."""
    return build_category_share_by_year(StarSchema(spark, base_dir).fact_wide)


def category_yoy_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly category revenue with the previous year and growth."""
    return build_category_yoy_growth(StarSchema(spark, base_dir).fact_wide)


def revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by category, subcategory and year with subtotals and grand total."""
    return build_revenue_rollup(StarSchema(spark, base_dir).fact_wide)


def top_products_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best-selling current products per category."""
    return build_top_products_by_category(StarSchema(spark, base_dir).fact_with_product)


# Reference SQL (DuckDB).

ORDER_SUMMARY_SQL = f"""WITH {CLEAN_LAYER_CTES}
SELECT sls_ord_num AS order_number, min(sls_cust_id) AS customer_id, count(DISTINCT sls_cust_id) AS customers,
       min(sls_order_dt) AS order_date, max(sls_ship_dt) AS ship_date, count(*) AS lines,
       CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS amount
FROM silver_sales GROUP BY sls_ord_num
"""

SHIPPING_PERFORMANCE_SQL = f"""WITH {CLEAN_LAYER_CTES}
SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, CAST(month(sls_order_dt) AS INTEGER) AS order_month,
       count(*) AS lines, count(sls_ship_dt) AS shipped,
       avg(date_diff('day', sls_order_dt, sls_ship_dt)) AS avg_ship_days,
       avg(CASE WHEN sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL THEN CAST(sls_ship_dt > sls_due_dt AS DOUBLE) END) AS late_share
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_LIFETIME_SQL = f"""WITH {CLEAN_LAYER_CTES}
SELECT sls_cust_id AS customer_id, min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
       count(DISTINCT sls_ord_num) AS orders, count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
       CAST(sum(sls_sales) AS BIGINT) AS revenue
FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id
"""

COHORT_RETENTION_SQL = f"""WITH {CLEAN_LAYER_CTES},
m AS (SELECT DISTINCT sls_cust_id AS cust, date_trunc('month', sls_order_dt) AS month FROM silver_sales
      WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
c AS (SELECT cust, min(month) AS cohort_month FROM m GROUP BY cust),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active, count(*) / s.cohort_size AS retention
FROM m JOIN c USING (cust) JOIN s USING (cohort_month) GROUP BY 1, 2, 3
"""

RFM_SCORES_SQL = f"""WITH {CLEAN_LAYER_CTES},
p AS (SELECT sls_cust_id AS customer_id, max(sls_order_dt) AS last_dt, count(DISTINCT sls_ord_num) AS frequency,
             CAST(sum(coalesce(sls_sales, 0)) AS BIGINT) AS monetary
      FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY 1 HAVING max(sls_order_dt) IS NOT NULL),
r AS (SELECT *, CAST(date_diff('day', last_dt, DATE '2026-01-01') AS INTEGER) AS recency_days, count(*) OVER () AS n FROM p),
k AS (SELECT *, rank() OVER (ORDER BY recency_days) AS rr, rank() OVER (ORDER BY frequency DESC) AS fr,
             rank() OVER (ORDER BY monetary DESC) AS mr FROM r)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (rr - 1) / n) AS INTEGER) AS r_score, CAST(5 - floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(5 - floor(5 * (mr - 1) / n) AS INTEGER) AS m_score,
       CAST(CAST(5 - floor(5 * (rr - 1) / n) AS INTEGER) AS VARCHAR) || CAST(CAST(5 - floor(5 * (fr - 1) / n) AS INTEGER) AS VARCHAR)
         || CAST(CAST(5 - floor(5 * (mr - 1) / n) AS INTEGER) AS VARCHAR) AS rfm
FROM k
"""

CUSTOMER_ROLLING_REVENUE_SQL = f"""WITH {CLEAN_LAYER_CTES},
l AS (SELECT sls_cust_id AS customer_id, sls_order_dt AS order_date, sls_ord_num, coalesce(sls_sales, 0) AS s
      FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
d AS (SELECT customer_id, order_date, CAST(sum(s) AS BIGINT) AS day_revenue FROM l GROUP BY 1, 2)
SELECT d.customer_id, d.order_date, d.day_revenue, CAST(sum(l.s) AS BIGINT) AS revenue_90d, count(DISTINCT l.sls_ord_num) AS orders_90d
FROM d JOIN l ON l.customer_id = d.customer_id AND l.order_date BETWEEN d.order_date - 89 AND d.order_date
GROUP BY 1, 2, 3
"""

PRICE_OUTLIERS_SQL = f"""WITH {CLEAN_LAYER_CTES},
p AS (SELECT * FROM silver_sales WHERE sls_price IS NOT NULL AND sls_price > 0),
m AS (SELECT sls_prd_key, median(sls_price) AS median_price FROM p GROUP BY 1)
SELECT sls_ord_num AS order_number, p.sls_prd_key AS product_number, sls_cust_id AS customer_id, sls_order_dt AS order_date,
       sls_price AS price, CAST(median_price AS DOUBLE) AS median_price, sls_price / median_price AS ratio
FROM p JOIN m USING (sls_prd_key) WHERE sls_price > 3 * median_price OR sls_price < median_price / 3
"""

CUSTOMER_ACTIVITY_STATUS_SQL = f"""WITH {CLEAN_LAYER_CTES},
s AS (SELECT sls_cust_id, max(sls_order_dt) AS last_order_date, count(DISTINCT sls_ord_num) AS orders FROM silver_sales
      WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_order_dt <= DATE '2026-01-01' GROUP BY 1)
SELECT cst_id AS customer_id, cst_key AS customer_number, last_order_date, coalesce(orders, 0) AS orders,
       CASE WHEN last_order_date IS NULL THEN 'never' WHEN date_diff('day', last_order_date, DATE '2026-01-01') > 365 THEN 'dormant'
            ELSE 'active' END AS status
FROM silver_customers LEFT JOIN s ON s.sls_cust_id = cst_id
"""

SALES_MARGIN_ASOF_SQL = f"""WITH {CLEAN_LAYER_CTES},
l AS (SELECT * FROM silver_sales WHERE sls_order_dt IS NOT NULL),
v AS (SELECT l.sls_prd_key, l.sls_order_dt, p.prd_cost,
             row_number() OVER (PARTITION BY l.sls_prd_key, l.sls_order_dt ORDER BY p.prd_start_dt DESC, p.prd_id) AS rn
      FROM (SELECT DISTINCT sls_prd_key, sls_order_dt FROM l) l JOIN silver_products p
        ON p.prd_key = l.sls_prd_key AND p.prd_start_dt <= l.sls_order_dt AND (p.prd_end_dt IS NULL OR l.sls_order_dt <= p.prd_end_dt)),
c AS (SELECT l.*, v.prd_cost AS unit_cost FROM l LEFT JOIN v ON v.rn = 1 AND v.sls_prd_key = l.sls_prd_key AND v.sls_order_dt = l.sls_order_dt)
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS lines,
       CAST(sum(coalesce(sls_sales, 0)) AS BIGINT) AS revenue,
       count(*) FILTER (WHERE unit_cost IS NOT NULL AND sls_quantity IS NOT NULL) AS costed_lines,
       CAST(coalesce(sum(sls_quantity * unit_cost) FILTER (WHERE unit_cost IS NOT NULL AND sls_quantity IS NOT NULL), 0) AS BIGINT) AS cost,
       CAST(coalesce(sum(coalesce(sls_sales, 0) - sls_quantity * unit_cost) FILTER (WHERE unit_cost IS NOT NULL AND sls_quantity IS NOT NULL), 0) AS BIGINT) AS margin
FROM c GROUP BY 1
"""

PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details),
n AS (SELECT count(DISTINCT o) AS total FROM b),
i AS (SELECT p, count(*) AS c FROM b GROUP BY p),
pr AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders FROM b x JOIN b y ON x.o = y.o AND x.p < y.p
       GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT product_a, product_b, orders, orders / n.total AS support, orders / ia.c AS confidence_ab, orders / ib.c AS confidence_ba
FROM pr CROSS JOIN n JOIN i ia ON ia.p = product_a JOIN i ib ON ib.p = product_b
"""

CUSTOMER_BEHAVIOR_SQL = f"""WITH {STAR_CTES}
SELECT country, gender, count(DISTINCT customer_id) AS customers, count(DISTINCT order_number) AS orders,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales) AS BIGINT) AS revenue
FROM fact_sales f JOIN dim_customer c USING (customer_key) GROUP BY 1, 2
"""

PRODUCT_PERFORMANCE_SQL = f"""WITH {STAR_CTES}
SELECT category, subcategory, count(DISTINCT product_number) AS products, count(DISTINCT order_number) AS orders,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales) AS BIGINT) AS revenue
FROM fact_sales f JOIN dim_product p USING (product_key) GROUP BY 1, 2
"""

SALES_TRENDS_SQL = f"""WITH {STAR_CTES}
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(sales) AS BIGINT) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

SALES_RUNNING_TOTAL_SQL = f"""WITH {STAR_CTES},
t AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
             CAST(sum(sales) AS BIGINT) AS revenue FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_year, order_month, revenue,
       CAST(sum(revenue) OVER (ORDER BY order_year, order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_revenue,
       lag(revenue) OVER (ORDER BY order_year, order_month) AS previous_revenue,
       revenue - lag(revenue) OVER (ORDER BY order_year, order_month) AS change
FROM t
"""

SALES_BY_COUNTRY_MONTH_SQL = f"""WITH {STAR_CTES}
SELECT country, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(sales) AS BIGINT) AS revenue, count(DISTINCT customer_id) AS customers
FROM fact_sales f JOIN dim_customer c USING (customer_key) WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
"""

CUSTOMER_AGE_BANDS_SQL = f"""WITH {STAR_CTES},
a AS (SELECT f.*, c.customer_id, c.birthdate,
             year(DATE '2026-01-01') - year(birthdate)
               - CASE WHEN month(birthdate) > 1 OR (month(birthdate) = 1 AND day(birthdate) > 1) THEN 1 ELSE 0 END AS age
      FROM fact_sales f JOIN dim_customer c USING (customer_key))
SELECT CASE WHEN birthdate IS NULL THEN 'unknown' WHEN age <= 29 THEN 'under 30' WHEN age <= 39 THEN '30-39'
            WHEN age <= 49 THEN '40-49' WHEN age <= 59 THEN '50-59' WHEN age <= 69 THEN '60-69' ELSE '70 plus' END AS age_band,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_number) AS orders, CAST(sum(sales) AS BIGINT) AS revenue
FROM a GROUP BY 1
"""

_YEARLY_CATEGORY_SQL = """
y AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, p.category, CAST(sum(sales) AS BIGINT) AS revenue
      FROM fact_sales f LEFT JOIN dim_product p USING (product_key) WHERE order_date IS NOT NULL GROUP BY 1, 2)
"""

CATEGORY_SHARE_BY_YEAR_SQL = f"""WITH {STAR_CTES}, {_YEARLY_CATEGORY_SQL}
SELECT order_year, category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY order_year) != 0 THEN revenue / sum(revenue) OVER (PARTITION BY order_year) END AS share
FROM y
"""

CATEGORY_YOY_GROWTH_SQL = f"""WITH {STAR_CTES}, {_YEARLY_CATEGORY_SQL}
SELECT y.category, y.order_year, y.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NOT NULL AND p.revenue != 0 THEN (y.revenue - p.revenue) / p.revenue END AS growth
FROM y LEFT JOIN y p ON p.category IS NOT DISTINCT FROM y.category AND p.order_year = y.order_year - 1
"""

REVENUE_ROLLUP_SQL = f"""WITH {STAR_CTES},
j AS (SELECT f.*, p.category, p.subcategory, CAST(year(order_date) AS INTEGER) AS order_year
      FROM fact_sales f LEFT JOIN dim_product p USING (product_key))
SELECT CASE grouping(order_year, category, subcategory) WHEN 0 THEN 'detail' WHEN 1 THEN 'category' WHEN 3 THEN 'year'
            ELSE 'total' END AS level,
       category, subcategory, order_year, CAST(sum(sales) AS BIGINT) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(*) AS lines
FROM j GROUP BY ROLLUP (order_year, category, subcategory)
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""WITH {STAR_CTES},
r AS (SELECT product_key, CAST(sum(sales) AS BIGINT) AS revenue FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1),
k AS (SELECT p.category, p.product_key, p.product_id, p.product_number, p.product_name, r.revenue,
             CAST(row_number() OVER (PARTITION BY p.category ORDER BY r.revenue DESC NULLS LAST, p.product_id) AS INTEGER) AS rank_in_category
      FROM dim_product p JOIN r USING (product_key))
SELECT * FROM k WHERE rank_in_category <= 5
"""
