"""Session settings and the shared folder for written intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  AQE coalesces small shuffles, splits skewed
# join partitions and turns joins with a small measured side into broadcast
# joins at run time.  Scan splits of 64 MB keep each page-parsing task to about
# a minute of Python work; Arrow batches are bounded by rows and bytes because
# pages can be large.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(64 * 1024 * 1024),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


def local_session(app: str = "pagesift", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the recommended settings, for tests and trials."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and work tables.

    Taken from the context's checkpoint directory, else ``spark.checkpoint.dir``.
    On a cluster the folder must be shared storage that every executor can
    reach, so it has to come from the session; only a local-mode session,
    where one machine runs every task, gets a scratch folder when none is set.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir() or found
    if not found and spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a local folder is shared by all.
        found = tempfile.mkdtemp(prefix="pagesift-checkpoint-")
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir() or found
    if not found:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder on storage shared by all executors) "
            "or pass an explicit output path"
        )
    return found


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path under the checkpoint directory for one job run."""
    base = checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), "pagesift", uuid.uuid4().hex, *parts])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet work table in the checkpoint folder and
    read it back.

    This cuts the lineage like a checkpoint (a lost executor re-reads the
    table instead of recomputing its inputs) but computes ``df`` only once,
    and later reads get column pruning and filter pushdown.
    """
    path = work_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def default_parallelism(spark: SparkSession) -> int:
    return max(int(spark.sparkContext.defaultParallelism), 1)
