"""Merging captures delivered in daily batches into the clean capture table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.operators import ingest as ing
from pagesift.sources import files
from pagesift.sources.tables import CAPTURES_SCHEMA


# Days are merged together up to about so many rows.
MERGED_ROWS = 20_000_000


def waiting_batches(captures: DataFrame, merged_rows: int) -> list[tuple[dt.date, dt.date]]:
    """First and last calendar date of stored_at of each merge, in date order.

    Neighbouring days go together while they are small, so the number of merges
    follows from the rows and not from the number of days (one small row per date).
    """
    days = captures.groupBy(F.to_date("stored_at").alias("day")).agg(F.count("*").alias("n")).where("day is not null").collect()
    merges, size = [], 0
    for day, n in sorted(days):
        if merges and size + n <= merged_rows:
            merges[-1], size = (merges[-1][0], day), size + n
        else:
            merges.append((day, day))
            size = n
    return merges


def stored_between(captures: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Captures stored on these days; a range on stored_at so Parquet can skip row groups.

    The bounds are wall times like stored_at itself, whatever the time zones of
    the driver and the session.
    """
    start, end = (F.lit(d.isoformat()).cast("timestamp_ntz") for d in (first, last + dt.timedelta(days=1)))
    return captures.where((F.col("stored_at") >= start) & (F.col("stored_at") < end))


def merge_batch(spark: SparkSession, batch: DataFrame, crawls: DataFrame, base: str) -> None:
    """Validate the batch of one or more days and merge it by capture_id.

    New valid ids are appended to ``<base>/captures`` (partitioned by
    crawl_id); new invalid ids to ``<base>/quarantine``.  Ids already present
    are left as they are, so applying a batch again changes nothing, and of an id
    delivered on several days the first one counts.  Known ids are read only from the
    partitions of the crawls that occur in the batch.
    """
    valid, quarantine = ing.validate_captures(batch, crawls)
    for name, rows in (("captures", valid), ("quarantine", quarantine)):
        path = f"{base}/{name}"
        existing = spark.read.parquet(path) if files.exists(spark, path) else None
        if existing is not None and name == "captures":
            existing = existing.where(F.col("crawl_id").isin([r.crawl_id for r in rows.select("crawl_id").distinct().collect()]))
        new = ing.first_delivered(ing.merge_new(existing, rows))
        if name == "captures":
            ing.placed_by_crawl(new).write.mode("append").partitionBy("crawl_id").parquet(path)
        else:
            new.withColumn("_day", F.to_date("stored_at")).dropDuplicates(["capture_id", "_day"]).drop("_day").write.mode("append").parquet(path)


def apply_daily_batches(spark: SparkSession, captures: DataFrame, crawls: DataFrame, base: str,
                        merged_rows: int = MERGED_ROWS) -> DataFrame:
    """Apply the captures as daily batches in date order; return the table.

    Rows without stored_at belong to no day and come last, into quarantine.
    """
    for first, last in waiting_batches(captures, merged_rows):
        merge_batch(spark, stored_between(captures, first, last), crawls, base)
    undated = captures.where(F.col("stored_at").isNull())
    if not undated.isEmpty():
        merge_batch(spark, undated, crawls, base)
    path = f"{base}/captures"
    if not files.exists(spark, path):
        return spark.createDataFrame([], CAPTURES_SCHEMA)
    return spark.read.schema(CAPTURES_SCHEMA).parquet(path).select(*ing.CAPTURE_COLUMNS)
