"""Each cleaning rule on made-up rows, with the expected rows written by hand."""

from datetime import date, datetime

from sluice.operators import silver
from sluice.sources import tables


def _cleaned(spark, job, table, rows):
    return [tuple(r) for r in job(spark.createDataFrame(rows, tables.RAW_SCHEMAS[table])).collect()]


def test_customers_keep_the_latest_version_and_decode_labels(spark):
    old, new = date(2024, 1, 1), date(2025, 1, 1)
    got = _cleaned(spark, silver.clean_customers, tables.CRM_CUSTOMERS, [
        (1, "A", "Old", "Name", "S", "F", old),
        (1, "A", "  New ", "\tName ", " m ", "f", new),
        (1, "A", "Undated", "Name", "S", "F", None),
        (2, "B", None, "", "S", "M", None),
        (3, "C", "x", "y", "D", None, old),
        (4, "E", "x", "y", None, "female", old),
        (4, "D", "x", "y", None, "female", old),
        (None, "N", "No", "Id", "S", "F", new),
    ])
    assert sorted(got) == [
        (1, "A", "New", "\tName", "Married", "Female", new),
        (2, "B", None, "", "Single", "Male", None),
        (3, "C", "x", "y", "n/a", "n/a", old),
        (4, "D", "x", "y", "n/a", "n/a", old),
    ]


def test_products_split_the_key_and_end_before_the_next_version(spark):
    first, second, stated = datetime(2011, 7, 1), datetime(2012, 7, 1), datetime(2007, 12, 28)
    got = _cleaned(spark, silver.clean_products, tables.CRM_PRODUCTS, [
        (2, "AC-HE-HL-U509", "Helmet", 12, "S ", second, None),
        (1, "AC-HE-HL-U509", "Helmet", None, "s", first, stated),
        (3, "CO-RF-HL-U509", "Frame", 0, " r", first, stated),
        (4, "BI-MB", "Short key", 5, "M", first, None),
        (5, "BI-RB-T1", "Tour", 5, "t", None, None),
        (6, "BI-RB-T2", "Other", -5, "Road", first, None),
        (7, None, "No key", 5, None, first, None),
    ])
    assert sorted(got) == [
        (1, "AC_HE", "HL-U509", "Helmet", 0, "other Sales", first.date(), date(2012, 6, 30)),
        (2, "AC_HE", "HL-U509", "Helmet", 12, "other Sales", second.date(), None),
        (3, "CO_RF", "HL-U509", "Frame", 0, "Road", first.date(), None),
        (4, "BI_MB", "", "Short key", 5, "Mountain", first.date(), None),
        (5, "BI_RB", "T1", "Tour", 5, "Touring", None, None),
        (6, "BI_RB", "T2", "Other", -5, "n/a", first.date(), None),
        (7, None, None, "No key", 5, "n/a", first.date(), None),
    ]


def test_sales_check_dates_and_repair_amounts_from_the_raw_values(spark):
    dates = [
        ((20240229, 20240301, 20240302), (date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 2))),
        ((0, 20230229, None), (None, None, None)),
        ((2024010, 202401011, -20240101), (None, None, None)),
    ]
    amounts = [  # raw and clean (sales, quantity, price)
        ((20, 2, 10), (20, 2, 10)),
        ((None, 2, 10), (20, 2, 10)),
        ((50, 2, 10), (20, 2, 10)),
        ((0, 3, 10), (30, 3, 10)),
        ((-21, 2, -10), (20, 2, -10)),
        ((21, 2, None), (21, 2, 10)),
        ((21, 2, 0), (0, 2, 10)),
        ((5, 0, None), (5, 0, None)),
        ((5, None, 7), (5, None, 7)),
        ((None, None, 7), (None, None, 7)),
    ]
    rows = [(f"d{i}", "P", 1, *raw, 20, 2, 10) for i, (raw, _) in enumerate(dates)]
    rows += [(f"m{i}", "P", None, None, None, None, *raw) for i, (raw, _) in enumerate(amounts)]
    expected = [(f"d{i}", "P", 1, *clean, 20, 2, 10) for i, (_, clean) in enumerate(dates)]
    expected += [(f"m{i}", "P", None, None, None, None, *clean) for i, (_, clean) in enumerate(amounts)]
    assert sorted(_cleaned(spark, silver.clean_sales, tables.CRM_SALES, rows), key=lambda r: r[0]) == expected


def test_birth_data_loses_its_prefix_and_future_dates(spark):
    got = _cleaned(spark, silver.clean_erp_customers, tables.ERP_CUSTOMERS, [
        ("NASAW1", date(2026, 1, 1), "F\r"),
        ("AW2", date(2026, 1, 2), " female "),
        ("nasAW3", None, "m"),
        ("AWNAS4", date(1916, 2, 10), "Male"),
        (None, None, None),
        ("NAS", None, "\r"),
    ])
    assert got == [
        ("AW1", date(2026, 1, 1), "Female"), ("AW2", None, "Female"), ("nasAW3", None, "Male"),
        ("AWNAS4", date(1916, 2, 10), "Male"), (None, None, "n/a"), ("", None, "n/a"),
    ]


def test_locations_lose_dashes_and_write_countries_out(spark):
    got = _cleaned(spark, silver.clean_erp_locations, tables.ERP_LOCATIONS, [
        ("AW-00-1", "US"), ("AW2", "usa\r"), ("-", " DE "), (None, None), ("AW5", " France \r"), ("AW6", " "), ("AW7", "Germany"),
    ])
    assert got == [
        ("AW001", "United States"), ("AW2", "United States"), ("", "Germany"), (None, "n/a"), ("AW5", "France"), ("AW6", ""), ("AW7", "Germany"),
    ]


def test_categories_lose_line_ends_of_the_maintenance_flag(spark):
    got = _cleaned(spark, silver.clean_erp_categories, tables.ERP_CATEGORIES, [("AC_BR", " Accessories", "Bike Racks", "Yes \r"), ("CO_PD", None, None, None)])
    assert got == [("AC_BR", " Accessories", "Bike Racks", "Yes"), ("CO_PD", None, None, None)]
