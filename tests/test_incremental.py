from collections import Counter

from pyspark.sql import functions as F

from sluice.operators import silver
from sluice.plans import incremental
from sluice.sources.tables import RawTables


def _counter(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_customer_upsert_equals_one_clean_load_and_rerun_is_noop(spark, odd, tmp_path):
    got = incremental.customer_upsert(spark, odd, target=str(tmp_path / "c"))
    want = silver.silver_customers(spark, odd)
    assert _counter(got, want.columns) == _counter(want, want.columns)
    raw = RawTables(spark, odd).crm_cust_info
    batch = raw.where((F.col("cst_create_date") >= F.lit(incremental.DEFAULT_CUTOFF)) | F.col("cst_create_date").isNull())
    stored = spark.read.parquet(str(tmp_path / "c" / "v2"))
    again = incremental.merge_customers(stored, batch)
    assert _counter(again, again.columns) == _counter(stored, stored.columns)


def test_month_refresh_equals_clean_sales_and_rerun_is_noop(spark, odd, tmp_path):
    root = str(tmp_path / "m")
    got = incremental.sales_month_refresh(spark, odd, target=root)
    want = silver.silver_sales(spark, odd)
    assert _counter(got, want.columns) == _counter(want, want.columns)
    raw = RawTables(spark, odd).crm_sales_details

    def second(c):
        return ~F.coalesce(c < 20230101, F.lit(False))

    incremental.apply_month_batch(spark, f"{root}/crm_sales_details", raw.where(second(F.col("sls_order_dt"))), second, f"{root}/again")
    after = spark.read.parquet(f"{root}/crm_sales_details")
    assert _counter(after, want.columns) == _counter(want, want.columns)
