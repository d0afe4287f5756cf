import pytest

from sluice.operators import reports as r
from tests.compare import assert_same_rows

CASES = [
    (r.order_summary, r.ORDER_SUMMARY_SQL),
    (r.shipping_performance, r.SHIPPING_PERFORMANCE_SQL),
    (r.customer_lifetime, r.CUSTOMER_LIFETIME_SQL),
    (r.cohort_retention, r.COHORT_RETENTION_SQL),
    (r.rfm_scores, r.RFM_SCORES_SQL),
    (r.customer_rolling_revenue, r.CUSTOMER_ROLLING_REVENUE_SQL),
    (r.price_outliers, r.PRICE_OUTLIERS_SQL),
    (r.customer_activity_status, r.CUSTOMER_ACTIVITY_STATUS_SQL),
    (r.sales_margin_asof, r.SALES_MARGIN_ASOF_SQL),
    (r.product_pairs, r.PRODUCT_PAIRS_SQL),
    (r.customer_behavior, r.CUSTOMER_BEHAVIOR_SQL),
    (r.product_performance, r.PRODUCT_PERFORMANCE_SQL),
    (r.sales_trends, r.SALES_TRENDS_SQL),
    (r.sales_running_total, r.SALES_RUNNING_TOTAL_SQL),
    (r.sales_by_country_month, r.SALES_BY_COUNTRY_MONTH_SQL),
    (r.customer_age_bands, r.CUSTOMER_AGE_BANDS_SQL),
    (r.category_share_by_year, r.CATEGORY_SHARE_BY_YEAR_SQL),
    (r.category_yoy_growth, r.CATEGORY_YOY_GROWTH_SQL),
    (r.revenue_rollup, r.REVENUE_ROLLUP_SQL),
    (r.top_products_by_category, r.TOP_PRODUCTS_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert assert_same_rows(job(spark, folder), sql, folder) > 0


def test_reports_on_published_tables_equal_the_wide_fact(spark, odd):
    from collections import Counter

    from sluice.operators.gold import StarSchema

    star = StarSchema(spark, odd)
    fact, dc, dp = star.fact_sales, star.dim_customer, star.dim_product

    def rows(df):
        return Counter(tuple(x) for x in df.collect())

    assert rows(r.build_customer_behavior(r.join_customer(fact, dc))) == rows(r.customer_behavior(spark, odd))
    assert rows(r.build_revenue_rollup(r.join_product(fact, dp, "left"))) == rows(r.revenue_rollup(spark, odd))
    assert rows(r.build_top_products_by_category(r.join_product(fact, dp))) == rows(r.top_products_by_category(spark, odd))
