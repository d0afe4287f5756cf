"""Streams resume from their saved progress: a second run over added files neither loses nor doubles rows."""

import glob
import os
import shutil
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from sluice.operators import silver
from sluice.sources.tables import read_table
from sluice.streaming import jobs
from tests.compare import assert_same_rows


def _split_source(spark, src_dir, name, work):
    """Write ``name`` as two Parquet parts: the first in the stream folder now, the second held back."""
    df = read_table(spark, src_dir, name)
    half = F.pmod(F.xxhash64(*df.columns), F.lit(2))
    folder = os.path.join(work, "src")
    df.where(half == 0).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    df.where(half == 1).coalesce(1).write.parquet(os.path.join(work, "later"))
    return folder


def _add_later_part(work, name):
    part = glob.glob(os.path.join(work, "later", "part-*.parquet"))[0]
    shutil.copy(part, os.path.join(work, "src", f"{name}.parquet", "part-later.parquet"))


def _counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_silver_sales_stream_resumes(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-")
    src = _split_source(spark, sf0001, "crm_sales_details", work)
    folders = jobs.StreamFolders(os.path.join(work, "out"), os.path.join(work, "ckpt"))
    jobs.run_silver_sales_stream(spark, src, folders)
    _add_later_part(work, "crm_sales_details")
    jobs.run_silver_sales_stream(spark, src, folders)
    jobs.run_silver_sales_stream(spark, src, folders)
    got = spark.read.parquet(folders.output)
    assert _counter(got) == _counter(silver.silver_sales(spark, sf0001))


def test_daily_revenue_stream_resumes(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-")
    src = _split_source(spark, sf0001, "crm_sales_details", work)
    folders = jobs.StreamFolders(os.path.join(work, "out"), os.path.join(work, "ckpt"))
    jobs.run_daily_revenue_stream(spark, src, folders)
    _add_later_part(work, "crm_sales_details")
    jobs.run_daily_revenue_stream(spark, src, folders)
    got = jobs._latest_batch(spark, folders.output)
    assert_same_rows(got, jobs.DAILY_REVENUE_SQL, sf0001)


def test_erp_stream_upsert_keeps_one_row_per_number(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-")
    src = _split_source(spark, sf0001, "erp_loc_a101", work)
    folders = jobs.StreamFolders(os.path.join(work, "out"), os.path.join(work, "ckpt"))
    jobs.run_erp_stream_upsert(spark, src, folders)
    _add_later_part(work, "erp_loc_a101")
    jobs.run_erp_stream_upsert(spark, src, folders)
    got = jobs._latest_batch(spark, folders.output)
    assert got.count() == got.select("cid").distinct().count()
    assert {r.cid for r in got.collect()} == {r.cid for r in silver.silver_erp_locations(spark, sf0001).collect()}


def test_known_country_beats_missing_one_and_newer_beats_older(spark, tmp_path):
    # Made-up locations: the second batch knows no country for A-1, a new one for B-2, and the first for C-3.
    folders = jobs.StreamFolders(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    source = str(tmp_path / "erp_loc_a101.parquet")
    for rows in ([("A-1", "DE"), ("A-1", None), ("B-2", "US"), ("C-3", None)], [("A-1", None), ("B-2", "DE"), ("C-3", "Canada")]):
        spark.createDataFrame(rows, "cid string, cntry string").coalesce(1).write.mode("append").parquet(source)
        jobs.run_erp_stream_upsert(spark, str(tmp_path), folders)
    got = {r.cid: r.cntry for r in jobs._latest_batch(spark, folders.output).collect()}
    assert got == {"A1": "Germany", "B2": "Germany", "C3": "Canada"}
