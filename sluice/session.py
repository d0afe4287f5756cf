"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "sluice", work_dir: str | None = None) -> SparkSession:
    """A session on this machine, configured like the cluster profile (UTC, AQE on, no UI).

    ``work_dir`` becomes the shared work folder.  Without it a fresh temporary folder is taken, which
    is right only here, where the driver and the tasks are one process.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in _LOCAL_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    session = SparkSession.getActiveSession()
    if work_dir or not (session and _configured(session)):
        builder = builder.config(CHECKPOINT_DIR, work_dir or tempfile.mkdtemp(prefix="sluice-work-"))
    return builder.getOrCreate()


def _configured(spark: SparkSession) -> str | None:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR, None)
    if not root:
        registered = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = registered.get() if registered.isDefined() else None
    return root


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream progress and written tables.

    It is the folder named by ``spark.checkpoint.dir``, or the one given to
    ``SparkContext.setCheckpointDir``.  Without either, jobs that write intermediate data stop here:
    a folder of this machine would be out of reach for executors elsewhere.
    """
    root = _configured(spark)
    if not root:
        raise ValueError(
            f"set {CHECKPOINT_DIR} (or call spark.sparkContext.setCheckpointDir) to a folder that the driver and all executors share")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A folder of its own for one run of a job, below the shared work folder."""
    return f"{work_root(spark)}/sluice/{kind}/{uuid.uuid4().hex}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Compute a frame once: written as Parquet to the shared work folder and read back, which cuts its lineage."""
    path = f"{new_run_dir(df.sparkSession, kind)}/table.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
