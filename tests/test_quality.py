import pytest
from pyspark.sql import functions as F

from sluice.operators import quality as q
from sluice.operators.gold import StarSchema, customer_rows, product_rows
from sluice.operators.joins import skew_join
from tests.compare import assert_same_rows

CASES = [
    (q.dq_duplicate_keys, q.DUPLICATE_KEYS_SQL),
    (q.dq_duplicate_keys_over_two, q.DUPLICATE_KEYS_OVER_TWO_SQL),
    (q.dq_superseded_rows, q.SUPERSEDED_ROWS_SQL),
    (q.dq_untrimmed, q.UNTRIMMED_SQL),
    (q.dq_text_length, q.TEXT_LENGTH_SQL),
    (q.dq_value_profile, q.VALUE_PROFILE_SQL),
    (q.dq_cleaned_preview, q.CLEANED_PREVIEW_SQL),
    (q.dq_bad_measure, q.BAD_MEASURE_SQL),
    (q.dq_bad_int_date, q.BAD_INT_DATE_SQL),
    (q.dq_date_out_of_range, q.DATE_OUT_OF_RANGE_SQL),
    (q.dq_date_order, q.DATE_ORDER_SQL),
    (q.dq_interval_corrected, q.INTERVAL_CORRECTED_SQL),
    (q.dq_interval_as_written, q.INTERVAL_AS_WRITTEN_SQL),
    (q.dq_interval_by_key, q.INTERVAL_BY_KEY_SQL),
    (q.dq_sales_consistency, q.SALES_CONSISTENCY_SQL),
    (q.dq_orphan_category, q.ORPHAN_CATEGORY_SQL),
    (q.dq_orphan_category_and_unsold, q.ORPHAN_CATEGORY_AND_UNSOLD_SQL),
    (q.dq_orphan_customer, q.ORPHAN_CUSTOMER_SQL),
    (q.dq_orphan_erp_customer, q.ORPHAN_ERP_CUSTOMER_SQL),
    (q.dq_not_in_with_null, q.NOT_IN_WITH_NULL_SQL),
    (q.dq_join_fanout, q.JOIN_FANOUT_SQL),
    (q.dq_gender_agreement, q.GENDER_AGREEMENT_SQL),
    (q.dq_fact_keys, q.FACT_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_reference_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same_rows(job(spark, folder), sql, folder)


def test_text_length_counts_characters_as_stored(spark):
    # Made-up values: 50 characters are fine, 51 are not, whatever their bytes; spaces count.
    rows = [("é" * 50, "x"), ("é" * 51, "x"), ("é" * 51, None), (None, "y" * 50 + " ")]
    got = q.too_long({"t": spark.createDataFrame(rows, "a string, b string")}).collect()
    assert sorted(map(tuple, got)) == [("t", "a", "é" * 51, 51, 2), ("t", "b", "y" * 50 + " ", 51, 1)]


def test_quality_report_counts_equal_check_rows(spark, sf0001):
    report = {(r.layer, r.check_name): r.violations for r in q.quality_report(spark, sf0001).collect()}
    assert report[("clean", "duplicate_keys")] == 0
    assert report[("clean", "superseded_rows")] == 0
    assert ("clean", "bad_int_date") not in report and ("raw", "bad_int_date") in report
    assert report[("raw", "duplicate_keys")] == q.dq_duplicate_keys(spark, sf0001).count()
    assert report[("raw", "fact_keys")] == q.dq_fact_keys(spark, sf0001).count()
    assert len(report) == 33
    assert StarSchema(spark, sf0001).customers.count() > 0


def rows_per_check(star, as_of=None):
    """Violating rows per (layer, check), each check run on its own."""
    raw = star.raw
    r = {t: raw.table(t) for t in q.silver_names()}
    c = {
        "crm_cust_info": star.customers, "crm_prd_info": star.products, "crm_sales_details": star.sales,
        "erp_cust_az12": star.erp_customers, "erp_loc_a101": star.locations, "erp_px_cat_g1v2": star.categories,
    }
    current = product_rows(star.products.where(F.col("prd_end_dt").isNull()), star.categories)
    cust_rows = customer_rows(star.customers, star.erp_customers, star.locations)
    fanout = q.join_fanout(cust_rows, current)
    genders = q.gender_agreement(cust_rows)
    missing_keys = q.fact_keys(star.fact_sales)
    orphan_c = q.orphan_customer(r["crm_sales_details"], star.customers, star.products)
    orphan_e = q.orphan_erp_customer(r["erp_cust_az12"], r["erp_loc_a101"], star.customers)

    checks = {
        ("raw", "duplicate_keys"): q.duplicate_keys(r["crm_cust_info"], "cst_id", "crm_cust_info").unionByName(
            q.duplicate_keys(r["crm_prd_info"], "prd_id", "crm_prd_info")),
        ("raw", "duplicate_keys_over_two"): q.duplicate_keys_over(r["erp_cust_az12"], "cid", 2),
        ("raw", "superseded_rows"): q.superseded_rows(r["crm_cust_info"]),
        ("raw", "untrimmed"): q.untrimmed(r),
        ("raw", "bad_measure"): q.bad_measure(r["crm_prd_info"]),
        ("raw", "orphan_category"): q.orphan_category(r["crm_prd_info"], r["erp_px_cat_g1v2"]),
        ("raw", "orphan_category_and_unsold"): q.orphan_category_and_unsold(r["crm_prd_info"], r["erp_px_cat_g1v2"], r["crm_sales_details"]),
        ("raw", "orphan_customer"): orphan_c,
        ("raw", "orphan_erp_customer"): orphan_e,
        ("raw", "bad_int_date"): q.bad_int_date(r["crm_sales_details"]),
        ("raw", "date_out_of_range"): q.date_out_of_range(r["crm_sales_details"], r["erp_cust_az12"], as_of),
        ("raw", "date_order"): q.date_order(r["crm_sales_details"]),
        ("raw", "interval_corrected"): q.interval_corrected(r["crm_prd_info"]),
        ("raw", "sales_consistency"): q.sales_consistency(r["crm_sales_details"]),
        ("raw", "join_fanout"): fanout,
        ("raw", "gender_agreement"): genders,
        ("raw", "fact_keys"): missing_keys,
        ("clean", "duplicate_keys"): q.duplicate_keys(c["crm_cust_info"], "cst_id", "crm_cust_info").unionByName(
            q.duplicate_keys(c["crm_prd_info"], "prd_id", "crm_prd_info")),
        ("clean", "duplicate_keys_over_two"): q.duplicate_keys_over(c["erp_cust_az12"], "cid", 2),
        ("clean", "superseded_rows"): q.superseded_rows(c["crm_cust_info"]),
        ("clean", "untrimmed"): q.untrimmed(c),
        ("clean", "bad_measure"): q.bad_measure(c["crm_prd_info"]),
        ("clean", "orphan_category"): c["crm_prd_info"].join(
            c["erp_px_cat_g1v2"].select(F.col("id").alias("_id")), F.col("cat_id") == F.col("_id"), "left_anti"),
        ("clean", "orphan_category_and_unsold"): skew_join(
            c["crm_prd_info"].join(c["erp_px_cat_g1v2"].select(F.col("id").alias("_id")), F.col("cat_id") == F.col("_id"), "left_anti"),
            c["crm_sales_details"].select(F.col("sls_prd_key").alias("_sold")), ["prd_key"], ["_sold"], "left_anti"),
        ("clean", "orphan_customer"): q.orphan_customer(c["crm_sales_details"], star.customers, star.products),
        ("clean", "orphan_erp_customer"): skew_join(
            c["erp_cust_az12"].select("cid").unionByName(c["erp_loc_a101"].select("cid")),
            star.customers.select(F.col("cst_key").alias("_key")), ["cid"], ["_key"], "left_anti"),
        ("clean", "date_out_of_range"): q.date_out_of_range(c["crm_sales_details"], c["erp_cust_az12"], as_of),
        ("clean", "date_order"): q.date_order(c["crm_sales_details"]),
        ("clean", "interval_corrected"): q.interval_corrected(c["crm_prd_info"]),
        ("clean", "sales_consistency"): q.sales_consistency(c["crm_sales_details"]),
        ("clean", "join_fanout"): fanout,
        ("clean", "gender_agreement"): genders,
        ("clean", "fact_keys"): missing_keys,
    }
    return checks


def test_quality_report_counts_what_each_check_returns(spark, sf0001, odd):
    for folder in (sf0001, odd):
        want = {check: rows.count() for check, rows in rows_per_check(StarSchema(spark, folder)).items()}
        assert {(r.layer, r.check_name): r.violations for r in q.build_quality_report(StarSchema(spark, folder)).collect()} == want


def test_quality_report_fails_on_clean_duplicates(spark, sf0001, monkeypatch):
    monkeypatch.setattr(q, "HARD_CHECKS", (("raw", "duplicate_keys"),))
    with pytest.raises(q.QualityFailure):
        q.quality_report(spark, sf0001)
