"""Tables by name and their data dictionary."""

import pytest

from sluice.operators import gold
from sluice.plans import catalog
from tests.compare import assert_same_rows, duckdb_rows


def test_layers_can_be_read_by_name(spark, sf0001, tmp_path):
    first = {tuple(r)[:-1] for r in catalog.warehouse_catalog(spark, sf0001, str(tmp_path / "a")).collect()}
    again = catalog.warehouse_catalog(spark, sf0001, str(tmp_path / "b"))  # replaces the tables
    assert {tuple(r)[:-1] for r in again.collect()} == first and again.where("description IS NULL").count() == 0
    assert_same_rows(spark.table("gold.dim_customer"), gold.DIM_CUSTOMER_SQL, sf0001)
    assert str(tmp_path / "b") in spark.table("silver.crm_cust_info").inputFiles()[0]
    assert [c.description for c in spark.catalog.listColumns("gold.fact_sales")][0] == "Order number"
    tables = {(layer, table) for layer, table, *_ in first}
    assert len(tables) == 15 and ("bronze", "erp_loc_a101") in tables
    _, [(rows, nulls, longest)] = duckdb_rows("SELECT count(*), count(*) - count(cst_firstname), max(length(cst_firstname)) FROM crm_cust_info", sf0001)
    assert ("bronze", "crm_cust_info", 3, "cst_firstname", "string", rows, nulls, longest) in first
    assert ("bronze", "crm_prd_info", 6, "prd_start_dt", "timestamp") in {r[:5] for r in first}
    assert max(r[2] for r in first if r[:2] == ("silver", "crm_prd_info")) == 9
    assert {r[3] for r in first if r[0] == "silver" and r[2] == 3 and r[1] == "erp_loc_a101"} == {"dwh_create_date"}


def test_no_table_of_others_is_replaced(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "new"))
    spark.sql("CREATE DATABASE IF NOT EXISTS sluice_test")
    spark.range(5).write.option("path", str(tmp_path / "old")).mode("overwrite").saveAsTable("sluice_test.mine")
    catalog.publish(spark, "sluice_test.mine", str(tmp_path / "new"), {"id": "A number"}, "Numbers")
    assert spark.table("sluice_test.mine").count() == 3 and spark.read.parquet(str(tmp_path / "old")).count() == 5
    spark.sql("DROP TABLE IF EXISTS sluice_test.owned")
    spark.range(5).write.mode("overwrite").saveAsTable("sluice_test.owned")
    with pytest.raises(ValueError, match="owns its data"):
        catalog.publish(spark, "sluice_test.owned", str(tmp_path / "new"), {}, "")
    assert spark.table("sluice_test.owned").count() == 5
    spark.sql("DROP DATABASE sluice_test CASCADE")
