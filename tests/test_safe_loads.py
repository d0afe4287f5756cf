"""Lines and rows that must not get lost, and components of long chains."""

import pytest
from pyspark.sql import functions as F

from sluice.operators.components import component_roots
from sluice.plans import incremental


def _lines(spark, rows):
    # Made-up export lines for the test.
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_unreadable_table_stops_the_month_refresh(spark, tmp_path):
    table = tmp_path / "sales"
    table.mkdir()
    (table / "part-0.parquet").write_bytes(b"damaged on purpose for the test")
    raw = spark.createDataFrame([("SO1", "P1", 7, 20240101, 20240102, 20240103, 10, 1, 10)],
                                "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, sls_due_dt int, "
                                "sls_sales int, sls_quantity int, sls_price int")
    with pytest.raises(Exception):
        incremental.apply_month_batch(spark, str(table), raw, lambda c: F.lit(True), str(tmp_path / "staging"))
    assert (table / "part-0.parquet").read_bytes().startswith(b"damaged")


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i - 1) for i in range(200, 0, -1)] + [(900, 901), (5, 5), (None, 3)], "src long, dst long")
    roots = {r.node: r.root for r in component_roots(edges).collect()}
    assert roots == {i: 0 for i in range(201)} | {900: 900, 901: 900}
    assert component_roots(edges.limit(0)).count() == 0
