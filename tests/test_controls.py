from sluice.operators import controls as c
from tests.compare import assert_same_rows


def test_controls_match_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(c.dq_table_row_counts(spark, folder), c.TABLE_ROW_COUNTS_SQL, folder)
        assert_same_rows(c.table_preview_sales(spark, folder), c.TABLE_PREVIEW_SQL, folder)
        assert_same_rows(c.sales_export_duplicates(spark, folder), c.EXPORT_DUPLICATES_SQL, folder)
        assert_same_rows(c.sales_line_dedup(spark, folder), c.SALES_LINE_DEDUP_SQL, folder)


def test_dedup_copies_sum_to_raw_rows(spark, odd):
    from pyspark.sql import functions as F

    from sluice.sources.tables import RawTables
    dedup = c.sales_line_dedup(spark, odd)
    assert dedup.agg(F.sum("copies")).first()[0] == RawTables(spark, odd).crm_sales_details.count()
