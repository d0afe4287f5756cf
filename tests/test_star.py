import pytest

from sluice.operators import gold, silver
from tests.compare import assert_same_rows

CASES = [
    (silver.silver_customers, silver.CLEAN_CUSTOMERS_SQL),
    (silver.silver_products, silver.CLEAN_PRODUCTS_SQL),
    (silver.silver_sales, silver.CLEAN_SALES_SQL),
    (silver.silver_erp_customers, silver.CLEAN_ERP_CUSTOMERS_SQL),
    (silver.silver_erp_locations, silver.CLEAN_ERP_LOCATIONS_SQL),
    (silver.silver_erp_categories, silver.CLEAN_ERP_CATEGORIES_SQL),
    (gold.dim_customer, gold.DIM_CUSTOMER_SQL),
    (gold.dim_product, gold.DIM_PRODUCT_SQL),
    (gold.dim_product_history, gold.DIM_PRODUCT_HISTORY_SQL),
    (gold.fact_sales, gold.FACT_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert assert_same_rows(job(spark, folder), sql, folder) > 0
