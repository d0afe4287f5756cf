"""Streaming versions of the loads.

Each job reads a table folder as a file stream, keeps its progress (source
offsets and state) in a checkpoint folder, and writes with exactly-once
sinks: the Parquet file sink, or ``foreachBatch`` writing a folder named
after the batch id, so a replayed batch overwrites its own output instead of
adding to it.  Stopping a job and starting it again with the same folders
resumes where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import clean
from sluice.operators import silver
from sluice.session import new_run_dir
from sluice.sources import export_lines
from sluice.sources.tables import CRM_SALES, ERP_LOCATIONS, RAW_COLUMNS, RAW_SCHEMAS, path_exists

LINES_SCHEMA = "file STRING, line_no BIGINT, line STRING"


@dataclass
class StreamFolders:
    """Output and progress folders of one streaming job."""

    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, kind: str) -> "StreamFolders":
        root = new_run_dir(spark, kind)
        return cls(f"{root}/output", f"{root}/checkpoint")


def read_stream(spark: SparkSession, folder: str, name: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A raw table as a file stream; ``<folder>/<name>.parquet`` may be one file or a folder of parts."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _latest_batch(spark: SparkSession, path: str) -> DataFrame:
    table = spark.read.parquet(path)
    last = table.agg(F.max("batch_id")).first()[0]
    return table.where(F.col("batch_id") == last).drop("batch_id")


def run_silver_sales_stream(spark: SparkSession, source_dir: str, folders: StreamFolders, max_files: int | None = None) -> None:
    """Clean appended raw sales rows and append them to the clean sales table (stateless)."""
    raw = read_stream(spark, source_dir, CRM_SALES, RAW_SCHEMAS[CRM_SALES], max_files)
    query = (
        silver.clean_sales(raw).writeStream.format("parquet")
        .option("path", folders.output).option("checkpointLocation", folders.checkpoint)
        .trigger(availableNow=True).start()
    )
    _run(query)


def silver_sales_stream(spark: SparkSession, base_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    """Clean sales lines read as a stream; the clean table once all input is read."""
    folders = folders or StreamFolders.fresh(spark, "silver_sales_stream")
    run_silver_sales_stream(spark, base_dir, folders)
    return spark.read.schema(silver.clean_sales(spark.createDataFrame([], RAW_SCHEMAS[CRM_SALES])).schema).parquet(folders.output)


def run_bronze_stream_ingest(spark: SparkSession, source_dir: str, folders: StreamFolders, max_files: int | None = None) -> None:
    """Parse arriving sales export lines; typed rows and rejects land in per-batch folders."""
    lines = read_stream(spark, source_dir, "source_lines", LINES_SCHEMA, max_files).where(F.col("file").contains("sales_details"))
    parsed = export_lines.parse_table(export_lines.tag_lines(lines), CRM_SALES)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        export_lines.typed_rows(batch, CRM_SALES).write.mode("overwrite").parquet(f"{folders.output}/typed/batch_id={batch_id}")
        export_lines.rejects(batch).write.mode("overwrite").parquet(f"{folders.output}/rejected/batch_id={batch_id}")
        batch.unpersist()

    _run(parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", folders.checkpoint)
         .trigger(availableNow=True).start())


def bronze_stream_ingest(spark: SparkSession, base_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    """Typed raw sales rows ingested from the export lines as a stream."""
    folders = folders or StreamFolders.fresh(spark, "bronze_stream_ingest")
    run_bronze_stream_ingest(spark, base_dir, folders)
    return spark.read.parquet(f"{folders.output}/typed").select("file", "line_no", *RAW_COLUMNS[CRM_SALES])


def bronze_stream_rejects(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return spark.read.parquet(f"{folders.output}/rejected").drop("batch_id")


def run_daily_revenue_stream(spark: SparkSession, source_dir: str, folders: StreamFolders, max_files: int | None = None) -> None:
    """Running daily revenue, quantity and lines; no watermark, so a late line still updates its own day.

    The state holds one row per order day, bounded by the calendar.  Each
    batch writes the complete table to the folder of its batch id.
    """
    lines = silver.clean_sales(read_stream(spark, source_dir, CRM_SALES, RAW_SCHEMAS[CRM_SALES], max_files))
    daily = lines.where(F.col("sls_order_dt").isNotNull()).groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.sum("sls_sales").cast("bigint").alias("revenue"), F.sum("sls_quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("lines"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folders.output}/batch_id={batch_id}")

    _run(daily.writeStream.outputMode("complete").foreachBatch(write_batch)
         .option("checkpointLocation", folders.checkpoint).trigger(availableNow=True).start())


def daily_revenue_stream(spark: SparkSession, base_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    """Daily revenue kept up to date from a stream of sales lines; the table after all input."""
    folders = folders or StreamFolders.fresh(spark, "daily_revenue_stream")
    run_daily_revenue_stream(spark, base_dir, folders)
    return _latest_batch(spark, folders.output)


def run_erp_stream_upsert(spark: SparkSession, source_dir: str, folders: StreamFolders, max_files: int | None = None) -> None:
    """Upsert arriving ERP location rows into a current-location table keyed by clean customer number.

    A known country beats 'n/a', then a newer batch beats an older one, then
    the greatest value wins, so the choice is repeatable.  Each batch writes a
    new version of the table from the previous one; a replayed batch rebuilds
    the same version.
    """
    rows = silver.clean_erp_locations(read_stream(spark, source_dir, ERP_LOCATIONS, RAW_SCHEMAS[ERP_LOCATIONS], max_files))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("cid", "cntry", F.lit(True).alias("newer"))
        previous_id = None
        if path_exists(spark, folders.output):
            table = spark.read.parquet(folders.output)
            previous_id = table.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        if previous_id is not None:
            rows = rows.union(table.where(F.col("batch_id") == previous_id).select("cid", "cntry", F.lit(False)))
        best = F.max(F.struct((F.col("cntry") != clean.NA).alias("known"), "newer", "cntry")).alias("best")
        merged = rows.groupBy("cid").agg(best).select("cid", "best.cntry")
        merged.write.mode("overwrite").parquet(f"{folders.output}/batch_id={batch_id}")

    _run(rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", folders.checkpoint)
         .trigger(availableNow=True).start())


def erp_stream_upsert(spark: SparkSession, base_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    """Current location per clean customer number after applying the location stream."""
    folders = folders or StreamFolders.fresh(spark, "erp_stream_upsert")
    run_erp_stream_upsert(spark, base_dir, folders)
    return _latest_batch(spark, folders.output)


DAILY_REVENUE_SQL = f"""WITH silver_sales AS ({silver.CLEAN_SALES_SQL})
SELECT sls_order_dt AS order_date, CAST(sum(sls_sales) AS BIGINT) AS revenue, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
       count(*) AS lines
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
"""

CURRENT_LOCATION_SQL = f"""WITH l AS ({silver.CLEAN_ERP_LOCATIONS_SQL})
SELECT cid, coalesce(max(cntry) FILTER (cntry != 'n/a'), max(cntry)) AS cntry FROM l GROUP BY cid
"""
