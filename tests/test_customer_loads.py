"""Keys and history over successive exports."""

import datetime as dt

from sluice.operators.silver import clean_customers
from sluice.plans import customer_loads as loads
from tests.compare import assert_same_rows

DAYS = [dt.date(2024, 1, 1), dt.date(2024, 7, 1), dt.date(2025, 1, 1)]
SCHEMA = "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"


def export(spark, *rows):
    # Made-up customers.
    return spark.createDataFrame([(i, f"AW{i}", first, "Lee", status, None, made) for i, first, status, made in rows], SCHEMA)


def exports(spark):
    old, new = dt.date(2020, 1, 1), dt.date(2024, 5, 1)
    return [
        export(spark, (3, "Ann", "S", old), (3, "Ann", "S", old), (9, "Bo", "M", old), (None, "No", "M", old), (5, None, None, None)),
        # 3 marries, and the replaced record is exported too; 9 leaves; 5 is written anew; 1 joins.
        export(spark, (3, "Ann", "S", old), (3, "Ann", "M", new), (5, None, " x", old), (1, "Cy", "S", new)),
        export(spark, (3, " Ann", "m ", new), (9, "Bo", "M", old), (5, "", None, None), (1, "Cy", "S", new)),
    ]


def test_keys_stay_with_their_customers(spark, tmp_path):
    registry, keys = str(tmp_path / "keys"), []
    for day, rows in zip(DAYS, exports(spark), strict=True):
        for _ in range(2):  # applying a load again changes nothing
            loads.add_customer_keys(spark, registry, rows, day)
        keys.append({r.customer_id: (r.customer_key, r.first_load) for r in spark.read.schema(loads.KEY_SCHEMA).parquet(registry).collect()})
    first = {3: (1, DAYS[0]), 5: (2, DAYS[0]), 9: (3, DAYS[0])}
    assert keys == [first, first | {1: (4, DAYS[1])}, first | {1: (4, DAYS[1])}]
    loads.add_customer_keys(spark, registry, export(spark, (0, "Late", "S", None)), DAYS[0])  # a settled load
    assert spark.read.parquet(registry).count() == 4


def test_history_of_changes_and_returns(spark, tmp_path):
    history = str(tmp_path / "history")
    for day, rows in zip(DAYS, exports(spark), strict=True):
        loads.add_customer_versions(spark, history, clean_customers(rows), day)
    want = {
        (3, "Ann", "Single", DAYS[0], dt.date(2024, 6, 30), False), (3, "Ann", "Married", DAYS[1], None, True),
        (9, "Bo", "Married", DAYS[0], dt.date(2024, 6, 30), False), (9, "Bo", "Married", DAYS[2], None, True),
        (5, None, "n/a", DAYS[0], dt.date(2024, 12, 31), False), (5, "", "n/a", DAYS[2], None, True), (1, "Cy", "Single", DAYS[1], None, True),
    }
    for _ in range(2):
        found = loads.read_history(spark, history).collect()
        assert {(r.cst_id, r.cst_firstname, r.cst_marital_status, r.valid_from, r.valid_to, r.is_current) for r in found} == want and len(found) == 7
        loads.add_customer_versions(spark, history, clean_customers(exports(spark)[-1]), DAYS[-1])


def test_keys_and_history_match_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_same_rows(loads.customer_keys(spark, folder), loads.CUSTOMER_KEYS_SQL, folder) > 1000
        assert assert_same_rows(loads.customer_history(spark, folder), loads.CUSTOMER_HISTORY_SQL, folder) > 1000
