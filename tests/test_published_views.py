"""Product classes, monthly snapshots, export drift, header repair and the anonymous extract, on small rows made up for the tests."""

import datetime as dt
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from sluice.operators import drift, product_classes, snapshots
from sluice.operators.ordering import ranked_in_group
from sluice.plans import anonymous_extract as extract
from sluice.plans import header_repair
from tests.compare import assert_same_rows

DAY = dt.date
SALES = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"

CASES = [
    (product_classes.product_abc_xyz, product_classes.PRODUCT_ABC_XYZ_SQL),
    (snapshots.customer_month_snapshot, snapshots.CUSTOMER_MONTH_SNAPSHOT_SQL),
    (drift.export_drift, drift.EXPORT_DRIFT_SQL),
    (header_repair.sales_header_repair, header_repair.SALES_HEADER_REPAIR_SQL),
    (extract.anonymous_sales_extract, extract.ANONYMOUS_SALES_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert assert_same_rows(job(spark, folder), sql, folder) > 40


def _lines(spark, rows):
    return spark.createDataFrame([(o, p, c, d, None, None, s, q, None) for o, p, c, d, s, q in rows], SALES)


def test_ranks_and_sums_go_on_over_parts(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(None if i % 5 == 0 else i % 2, i, i % 7) for i in range(500)]
    found = ranked_in_group(spark.createDataFrame(rows, "g int, i int, v long"), ["g"], ["i"], "v", "rank", "before").collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for group in (None, 0, 1):
        values = [v for g, _, v in rows if g == group]
        got = sorted((r["rank"], r.before, r.v) for r in found if r.g == group)
        assert got == list(zip(range(1, len(values) + 1), accumulate([0, *values]), values))


def test_classes_at_their_limits(spark):
    # A holds exactly 80 % of the revenue, so B is the first beyond it; A and B together hold exactly 95 %.
    steady = [("o", "A", 1, DAY(2024, m, 3), 0, 5) for m in range(1, 13)]
    half = [("o", "B", 1, DAY(2024, m, 3), 0, 1 if m % 2 else 3) for m in range(1, 13)]
    full = [("o", "C", 1, DAY(2024, m, 3), 0, 2) for m in range(1, 13, 2)]
    rows = steady + half + full + [("o", "A", 1, DAY(2024, 1, 3), 80, 0), ("o", "B", 1, DAY(2024, 1, 9), 15, None), ("o", "C", 1, DAY(2024, 1, 9), 5, 0),
                                   ("o", "D", 1, DAY(2024, 1, 9), None, 1), ("o", "E", 1, None, 9, 9), ("o", "F", 1, DAY(2023, 1, 9), -2, -1)]
    found = {(r.order_year, r.product_number): tuple(r)[2:] for r in product_classes.build_product_abc_xyz(_lines(spark, rows)).collect()}
    assert found.pop((2024, "D")) == (0, 4, 1.0, "C", pytest.approx(11**0.5), "Z")
    assert found == {(2024, "A"): (80, 1, 0.8, "A", 0.0, "X"), (2024, "B"): (15, 2, 0.95, "B", 0.5, "X"), (2024, "C"): (5, 3, 1.0, "C", 1.0, "Y"),
                     (2023, "F"): (-2, 1, None, "C", None, "Z")}


def test_snapshots_have_no_gaps_and_do_not_look_ahead(spark):
    rows = [("a", "P", 1, DAY(2025, 9, 30), 10, 1), ("a", "P", 1, DAY(2025, 9, 1), None, 1), ("b", "P", 1, DAY(2025, 11, 2), 5, 1),
            ("c", "P", 1, DAY(2026, 1, 1), 99, 1), ("d", "P", 2, DAY(2025, 12, 31), 7, 1), ("e", "P", None, DAY(2025, 1, 1), 7, 1), ("f", "P", 3, None, 7, 1)]
    found = sorted(tuple(r) for r in snapshots.build_customer_month_snapshot(_lines(spark, rows)).collect())
    assert found == [(1, DAY(2025, 9, 1), 1, 10, 10, 0), (1, DAY(2025, 10, 1), 0, 0, 10, 1), (1, DAY(2025, 11, 1), 1, 5, 15, 0),
                     (1, DAY(2025, 12, 1), 0, 0, 15, 1), (2, DAY(2025, 12, 1), 1, 7, 7, 0)]
    earlier = sorted(tuple(r) for r in snapshots.build_customer_month_snapshot(_lines(spark, rows), DAY(2025, 10, 1)).collect())
    assert earlier == found[:2]


def test_drift_counts_nulls_padding_and_lost_values(spark):
    first, second, third = DAY(2024, 1, 1), DAY(2024, 7, 1), DAY(2025, 1, 1)
    rows = [(first, "F", 1), (first, "F", 2), (first, "M", 3), (first, None, 4)]
    rows += [(second, "F", 1), (second, "F ", 2), (third, None, 1), (third, None, None), (third, None, 2)]
    found = {(r.load_date, r.column_name): tuple(r)[2:] for r in drift.build_export_drift(spark.createDataFrame(rows, "load_date date, g string, id long")).collect()}
    assert found == {
        (first, "g"): (4, 0.25, 2, None, None), (first, "id"): (4, 0.0, 4, None, None), (second, "g"): (2, 0.0, 2, 0.5, 0.5),
        (second, "id"): (2, 0.0, 2, 0.0, 0.5), (third, "g"): (3, 1.0, 0, 1.0, 1.0), (third, "id"): (3, pytest.approx(1 / 3), 2, pytest.approx(1 / 3), pytest.approx(1 / 3))}


def test_headers_come_from_lines_that_agree(spark):
    a, b = DAY(2024, 1, 1), DAY(2024, 1, 2)
    rows = [("1", "P", None, a, None, a, 1, 1, 1), ("1", "Q", 7, None, None, b, 2, 1, 2), ("1", "Q", 7, None, None, b, 2, 1, 2), ("1", "R", 7, a, None, None, 3, 1, 3),
            ("2", "P", 8, a, a, a, 4, 1, 4), (None, "P", 9, a, a, a, 5, 1, 5), (None, "P", None, a, a, a, 6, 1, 6)]
    sales = spark.createDataFrame(rows, SALES)
    repaired = header_repair.repair_headers(sales)
    assert Counter(tuple(r) for r in repaired.collect()) == Counter([
        ("1", "P", 7, a, None, a, 1, 1, 1, 2, 1), ("1", "Q", 7, a, None, b, 2, 1, 2, 2, 1), ("1", "Q", 7, a, None, b, 2, 1, 2, 2, 1),
        ("1", "R", 7, a, None, None, 3, 1, 3, 2, 0), ("2", "P", 8, a, a, a, 4, 1, 4, 0, 0), (None, "P", 9, a, a, a, 5, 1, 5, 0, 0),
        (None, "P", None, a, a, a, 6, 1, 6, 1, 0)])
    again = header_repair.repair_headers(repaired.select(*sales.columns))
    assert again.agg(F.sum("recovered")).first()[0] == 0


def test_rare_attributes_are_hidden_step_by_step(spark):
    groups = {("DE", "F", "1970"): 3, ("DE", "F", "1980"): 2, ("DE", "F", "1990"): 1, ("DE", "M", "1970"): 1, ("FR", "M", "1970"): 1, ("FR", "F", "1970"): 2,
              ("US", "M", "1960"): 1}
    buyers = spark.createDataFrame([(i, *g) for i, g in enumerate(g for g, n in groups.items() for _ in range(n))], "buyer_id int, country string, gender string, birth_decade string")
    shown = extract.hide_rare(buyers, min_buyers=3)
    assert Counter(tuple(r)[1:] for r in shown.collect()) == {("DE", "F", "1970"): 3, ("DE", "F", "*"): 3, ("FR", "*", "*"): 3, ("*", "*", "*"): 2}
    extract.check_groups(shown, 3)
    with pytest.raises(ValueError, match="2 combinations"):
        extract.check_groups(shown.where("buyer_id NOT IN (0, 3)"), 3)


def test_nothing_is_published_over_an_existing_folder(spark, sf0001, tmp_path):
    target = str(tmp_path / "extract")
    lines = extract.anonymous_sales_extract(spark, sf0001, target).count()
    assert lines == spark.read.parquet(f"{sf0001}/crm_sales_details.parquet").count()
    with pytest.raises(Exception, match="already exists"):
        extract.anonymous_sales_extract(spark, sf0001, target)
