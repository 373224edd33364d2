"""Structured Streaming jobs over the capture store.

The capture table is read as a file stream.  Every job writes through
``foreachBatch`` into a folder per micro-batch (``batch_id=N``), overwritten
when a batch is replayed after a failure, and keeps its progress and state in
a checkpoint folder.  A restart therefore resumes from the last committed
batch and neither loses nor repeats rows.

Jobs whose result changes as rows arrive (counts, current records) run in
update mode: each batch writes the keys it changed, and the current table is
the last written row of each key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.operators import details as det
from pagesift.operators import ingest as ing
from pagesift.operators.captures import loaded_rule
from pagesift.operators.extract import extract_elements
from pagesift.profile import DEFAULT, Profile
from pagesift.session import work_path
from pagesift.sources import files, tables

LATE_AFTER_SECONDS = 2 * 3600
WINDOW = "15 minutes"


def _epoch_ntz():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def as_instant(wall_time):
    """A naive timestamp as the instant with the same UTC wall time.

    Event-time operators need instants; reading the naive time as UTC keeps
    window boundaries on whole hours whatever the session time zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), wall_time))


def as_wall_time(instant):
    """Inverse of :func:`as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def stream_path(tables_dir: str, name: str) -> str:
    """A path the file stream source accepts: the table folder, or for a
    single-file table a one-file glob."""
    single = os.path.join(tables_dir, f"{name}.parquet")
    if os.path.isfile(single):
        return single[:-1] + "[" + single[-1] + "]"
    return tables.table_path(tables_dir, name)


def read_capture_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(tables.CAPTURES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(tables_dir, "captures"))


def write_batch(df: DataFrame, base: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to its own folder, replacing it on replay."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{base}/batch_id={batch_id}")


def run_to_end(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_rows(spark: SparkSession, base: str, keys: list[str]) -> DataFrame | None:
    """Current table of an update-mode sink: the last written row per key."""
    if not files.exists(spark, base):
        return None
    rows = spark.read.parquet(base)
    cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
        .select(*keys, "r.*")
    )


def _parse_for_loaded(df: DataFrame, profile: Profile) -> DataFrame:
    parsed = extract_elements(
        df, {"page": (profile.result_page, ("search", "results")), "detail": (profile.detail_page, ("detail",))}
    )
    return parsed.withColumn("loaded", F.coalesce(loaded_rule(profile), F.lit(False)))


# -- ingest ------------------------------------------------------------------


def stream_ingest_captures(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Validate, quarantine and de-duplicate captures as they arrive.

    Copies are dropped by a stateful de-duplication on capture_id that keeps
    every id seen, so a copy is dropped however far apart it arrives.
    """
    base = out_dir or work_path(spark, "stream_ingest")
    crawls = tables.read_crawls(spark, tables_dir)
    ids = crawls.select(F.col("crawl_id").alias("_crawl")).distinct().withColumn("_known", F.lit(True))
    stream = read_capture_stream(spark, tables_dir, files_per_batch)
    tagged = stream.join(ids, stream["crawl_id"] == ids["_crawl"], "left").withColumn(
        "reason", ing.capture_problem(F.coalesce(F.col("_known"), F.lit(False)))
    ).drop("_crawl", "_known")
    unique = tagged.dropDuplicates(["capture_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("reason").isNull()).select(*ing.CAPTURE_COLUMNS), f"{base}/captures", batch_id)
        write_batch(batch.where(F.col("reason").isNotNull()), f"{base}/quarantine", batch_id)

    run_to_end(unique, handle, f"{base}/_checkpoint")
    path = f"{base}/captures"
    if not files.exists(spark, path):
        return spark.createDataFrame([], tables.CAPTURES_SCHEMA)
    return spark.read.parquet(path).select(*ing.CAPTURE_COLUMNS)


# -- windowed counts ---------------------------------------------------------


def stream_capture_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          profile: Profile = DEFAULT, files_per_batch: int | None = None) -> DataFrame:
    """Captures and loaded captures per 15-minute window, crawl and kind.

    Rows stored more than two hours after capture are late and dropped.  That
    rule alone decides: files may arrive in any order of capture time, so there is
    no watermark and the state keeps every capture id and window.
    """
    base = out_dir or work_path(spark, "stream_counts")
    stream = read_capture_stream(spark, tables_dir, files_per_batch)
    lag = F.timestamp_diff("MICROSECOND", F.col("captured_at"), F.col("stored_at"))
    on_time = stream.where(lag <= F.lit(LATE_AFTER_SECONDS * 1_000_000)).withColumn(
        "event_time", as_instant(F.col("captured_at"))
    )
    unique = on_time.dropDuplicates(["capture_id"])
    flagged = _parse_for_loaded(unique.select("capture_id", "crawl_id", "kind", "event_time", "html"), profile)
    counts = flagged.groupBy(F.window("event_time", WINDOW).alias("w"), "crawl_id", "kind").agg(
        F.count(F.lit(1)).alias("captures"), F.count(F.when(F.col("loaded"), 1)).alias("loaded")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(
            batch.select(as_wall_time(F.col("w.start")).alias("window_start"), "crawl_id", "kind", "captures", "loaded"),
            f"{base}/updates",
            batch_id,
        )

    run_to_end(counts, handle, f"{base}/_checkpoint", "update")
    keys = ["window_start", "crawl_id", "kind"]
    out = latest_rows(spark, f"{base}/updates", keys)
    if out is None:
        return spark.createDataFrame(
            [], "window_start timestamp_ntz, crawl_id bigint, kind string, captures bigint, loaded bigint"
        )
    return out.select(*keys, "captures", "loaded")


# -- current detail records --------------------------------------------------


def stream_detail_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          profile: Profile = DEFAULT, files_per_batch: int | None = None) -> DataFrame:
    """Keep each crawl's provider detail record built from its earliest loaded
    capture; a capture that arrives late but was taken earlier takes over."""
    base = out_dir or work_path(spark, "stream_details")
    stream = read_capture_stream(spark, tables_dir, files_per_batch).where(
        (F.col("kind") == "detail") & F.col("html").isNotNull()
    )
    parsed = extract_elements(
        stream.select("capture_id", "crawl_id", "url", "kind", "captured_at", "html"),
        {"detail": (profile.detail_page, ("detail",))},
    )
    chosen = (
        parsed.where(F.col("detail.licence").isNotNull())
        .groupBy("crawl_id", "url")
        .agg(
            F.min_by(F.struct("capture_id", "captured_at", "detail"), F.struct("captured_at", "capture_id")).alias("c")
        )
        .select("crawl_id", F.col("url").alias("detail_url"), "c.*")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(det.build_details(batch, profile), f"{base}/updates", batch_id)

    run_to_end(chosen, handle, f"{base}/_checkpoint", "update")
    out = latest_rows(spark, f"{base}/updates", list(det.DETAIL_KEY))
    columns = ["crawl_id", "detail_url", "capture_id", "licence_text", "licence_number", "masked_id", "fee",
               "own_clinic", "languages", "education"]
    if out is None:
        return spark.createDataFrame(
            [],
            "crawl_id bigint, detail_url string, capture_id bigint, licence_text string, licence_number bigint, "
            f"masked_id bigint, fee string, own_clinic boolean, languages array<string>, education {det.EDUCATION_TYPE}",
        )
    return out.select(*columns)


# -- stuck requests ----------------------------------------------------------


def stream_stuck_urls(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      profile: Profile = DEFAULT, min_tries: int = 3, files_per_batch: int | None = None) -> DataFrame:
    """Requests captured ``min_tries`` or more times without ever loading.

    Per request the stream keeps its distinct captures, whether any loaded
    and the kind of its first capture; a request leaves the result as soon as
    one of its captures loads.
    """
    base = out_dir or work_path(spark, "stream_stuck")
    stream = read_capture_stream(spark, tables_dir, files_per_batch)
    unique = stream.select("capture_id", "crawl_id", "url", "kind", "html").dropDuplicates(["capture_id"])
    flagged = _parse_for_loaded(unique, profile)
    per_request = flagged.groupBy("crawl_id", "url").agg(
        F.count(F.lit(1)).alias("tries"),
        F.max(F.col("loaded").cast("int")).alias("any_loaded"),
        F.min_by("kind", "capture_id").alias("kind"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{base}/updates", batch_id)

    run_to_end(per_request, handle, f"{base}/_checkpoint", "update")
    out = latest_rows(spark, f"{base}/updates", ["crawl_id", "url"])
    if out is None:
        return spark.createDataFrame([], "crawl_id bigint, url string, kind string, tries bigint")
    return out.where((F.col("tries") >= min_tries) & (F.col("any_loaded") == 0)).select(
        "crawl_id", "url", "kind", "tries"
    )
