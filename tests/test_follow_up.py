"""Reconciliation, reorder intervals, erasure and clean-layer invariants, on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from sluice.operators import invariants, reconciliation, reordering
from sluice.plans import erasure
from sluice.sources.tables import RAW_SCHEMAS, RawTables

DAY = dt.date


def test_money_is_followed_to_the_fact(spark):
    raw = spark.createDataFrame([
        ("SO1", "P", 1, 20240105, None, None, 10, 1, 10), ("SO1", "P", 1, 20240131, None, None, None, 2, 10), ("SO2", "P", 1, 20240199, None, None, 7, 1, 7),
        ("SO3", "P", 1, 20240301, None, None, 5, None, None)], RAW_SCHEMAS["crm_sales_details"])
    # The first line met two dimension rows.
    fact = spark.createDataFrame([(DAY(2024, 1, 5), 10), (DAY(2024, 1, 5), 10), (DAY(2024, 1, 31), 20), (None, 7), (DAY(2024, 3, 1), 5)], "order_date date, sales int")
    assert {tuple(r) for r in reconciliation.build_sales_reconciliation(raw, fact).collect()} == {
        (DAY(2024, 1, 1), 2, 3, 10, 30, 40, 20, 1, 10), (None, 1, 1, 7, 7, 7, 0, 0, 0), (DAY(2024, 3, 1), 1, 1, 5, 5, 5, 0, 0, 0)}


def test_reorder_interval_counts_days_once(spark):
    days = {1: [1, 11, 31], 2: [1, 1, 5], 3: [2], 4: [1, 10], None: [1, 3]}
    rows = [("A", c, DAY(2024, 1, d)) for c, ds in days.items() for d in ds] + [("B", 1, DAY(2024, 1, 1)), ("A", 3, None), ("a", 3, DAY(2024, 1, 1))]
    sales = spark.createDataFrame(rows, "sls_prd_key string, sls_cust_id long, sls_order_dt date")
    for lines in (sales, sales.unionAll(sales)):
        assert [tuple(r) for r in reordering.build_reorder_interval(lines).collect()] == [("A", 4, 3, 9.0)]
    assert [r.median_days for r in reordering.build_reorder_interval(sales.where("sls_cust_id < 3")).collect()] == [9.5]


def test_expired_customers_are_erased_everywhere(spark, tmp_path):
    old, new = DAY(2019, 5, 1), DAY(2022, 1, 1)
    customer = lambda i, key, made: (i, key, "Ann", None, None, None, made)
    tables = {
        "crm_cust_info": spark.createDataFrame([
            customer(1, "AW1", old), customer(1, "AW1 ", None), customer(2, "AW2", old), customer(3, "AW3", old), customer(3, "AW3", new),
            customer(4, None, None), customer(5, "AW5", old), customer(6, "aw-5", new), customer(None, "nasAW1", new), customer(None, "AW9", old),
            customer(None, None, old), customer(7, None, old)], RAW_SCHEMAS["crm_cust_info"]),
        "crm_sales_details": spark.createDataFrame([(f"SO{i}", "P", c, d, None, None, 1, 1, 1) for i, (c, d) in enumerate([
            (1, 20201231), (1, 20219999), (2, 20210101), (None, 20240101), (8, 20190101), (7, 0)])], RAW_SCHEMAS["crm_sales_details"]),
        "erp_cust_az12": spark.createDataFrame([("NASAW1", None, "F"), ("NASAW5", None, "F"), ("NASNASAW1", None, "F")], RAW_SCHEMAS["erp_cust_az12"]),
        "erp_loc_a101": spark.createDataFrame([("AW-1", "DE"), ("AW-1", "DE"), ("AW-2", "DE")], RAW_SCHEMAS["erp_loc_a101"]),
    }
    found = {tuple(r) for r in erasure.erase_customers(tables, str(tmp_path / "a")).collect()}
    # 1 and 7 expire, and so does 5, whose number lives on with 6.
    assert found == {("crm_cust_info", 12, 5, 7), ("crm_sales_details", 6, 3, 6), ("erp_cust_az12", 3, 1, 2), ("erp_loc_a101", 3, 2, 1)}
    left = RawTables(spark, str(tmp_path / "a"))
    assert {r.cst_id for r in left.crm_cust_info.collect()} == {2, 3, 4, 6, None} and left.crm_cust_info.where("cst_key LIKE '%AW1%'").count() == 0
    again = erasure.erase_customers({t: left.table(t) for t in tables}, str(tmp_path / "b"))
    assert again.agg(F.sum("rows_affected")).first()[0] == 0


def test_invariants_find_what_a_wrong_load_leaves(spark):
    customers = spark.createDataFrame([(1, " a", "b"), (1, "a", None), (None, "a", "b "), (None, "\ta", "b"), (2, "a", "b")], "cst_id long, cst_firstname string, cst_lastname string")
    found = {(r.column_name, r.check_name): r.violations for r in invariants.count_violations(customers, "crm_cust_info").collect()}
    assert found == {("cst_id", "key"): 4, ("cst_firstname", "trimmed"): 1, ("cst_lastname", "trimmed"): 1}
    assert {r.violations for r in invariants.count_violations(customers.limit(0), "crm_cust_info").collect()} == {0}
