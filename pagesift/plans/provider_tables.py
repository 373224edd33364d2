"""Stored provider tables that are carried from one crawl to the next.

Two tables lie under one folder: the current record of each provider page and the
versions of its history.  Every merge writes both into a new version folder and
then commits it with a marker file; a run that stops before the marker leaves the
version before it in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagesift.operators import providers as prv
from pagesift.sources import files

TABLES = ("latest", "history", "crawls")


def committed_version(spark: SparkSession, base: str) -> int:
    """The number of the version in use; 0 before the first merge."""
    names = [n for n in files.list_names(spark, f"{base}/committed") if n.isdigit()]
    return max(map(int, names), default=0)


def read_stored(spark: SparkSession, base: str, table: str) -> DataFrame | None:
    """One of TABLES, or None before the first merge; ``crawls`` lists the crawls merged."""
    version = committed_version(spark, base)
    return spark.read.parquet(f"{base}/version-{version}/{table}") if version else None


def merge_details(spark: SparkSession, base: str, details: DataFrame, crawls: DataFrame | None = None) -> None:
    """Merge provider records of one or more crawls (detail_url, crawl_id,
    started_at, captured_at and the state) into both stored tables.

    ``crawls`` names the crawls that ``details`` covers, also those without any record;
    without it they are the ones that occur.
    """
    version = committed_version(spark, base) + 1
    merged_crawls = (details if crawls is None else crawls).select("crawl_id").distinct()
    before = read_stored(spark, base, "crawls")
    merged = {
        "latest": prv.merge_latest(read_stored(spark, base, "latest"), details),
        "history": prv.merge_history(read_stored(spark, base, "history"), details),
        "crawls": merged_crawls if before is None else merged_crawls.union(before).distinct(),
    }
    for table, frame in merged.items():
        frame.write.mode("overwrite").parquet(f"{base}/version-{version}/{table}")
    files.write_text_atomically(spark, f"{base}/committed/{version}", "")
