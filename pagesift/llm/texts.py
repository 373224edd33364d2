"""Reading tables whose rows go to Python in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Texts can be long; batches of so many rows keep Python workers small.
BATCH_ROWS = 1000


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand at most ``BATCH_ROWS`` rows to Python at once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``tables``."""
    bound_batches(spark)
    return spark.read.parquet(f"{tables}/{name}.parquet")
