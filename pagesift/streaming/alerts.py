"""Alerts on captures as they stream in: provider pages that are missing, crawls that fall silent.

Rows may arrive in any order, so nothing is decided by a watermark.  The streams
keep small facts (which page listed or loaded what and when; how many captures a
crawl stored in each ten minutes), and the alerts follow from all facts so far: an
alert goes when the row that answers it arrives, and none is given twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagesift.functions.html import Select
from pagesift.operators.captures import DETAIL_KIND, PAGE_KINDS
from pagesift.operators.extract import extract_elements
from pagesift.profile import DEFAULT, Profile
from pagesift.session import work_path
from pagesift.sources import files, tables
from pagesift.streaming.captures import LATE_AFTER_SECONDS, latest_rows, read_capture_stream, run_to_end, write_batch

ANSWER_MINUTES = 15
SILENT_MINUTES = 30
# Captures within such a slot never have a silence between them.
SLOT_MINUTES = 10

_CARD_LINKS = Select("cards", classes=("docResualtWrap",), text=False, children=(Select("anchor", tag="a", first=True, text=False, attrs=("href",)),))


def _on_time(stream: DataFrame) -> DataFrame:
    return stream.where(F.timestamp_diff("MICROSECOND", F.col("captured_at"), F.col("stored_at")) <= LATE_AFTER_SECONDS * 1_000_000)


def _slot(minutes: int):
    """The number of the stretch of so many minutes in which a page was captured."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("MICROSECOND", epoch, F.col("captured_at")) / (minutes * 60_000_000))


def _later(time: str, minutes: int):
    return F.timestamp_add("MINUTE", F.lit(minutes), F.col(time))


def unanswered_listings(listings: DataFrame, loads: DataFrame) -> DataFrame:
    """Listings (capture_id, crawl_id, detail_url, captured_at) whose provider page wasn't
    loaded (crawl_id, detail_url, captured_at) from then to fifteen minutes later.

    Loads are summed up per page and quarter of an hour: a listing is answered by the
    last load of its own quarter or by the first of the next, so a page that is listed
    and fetched all the time never meets itself in all pairs.
    """
    page = ["crawl_id", "detail_url"]
    slots = loads.groupBy(*page, _slot(ANSWER_MINUTES).alias("slot")).agg(F.min("captured_at").alias("first"), F.max("captured_at").alias("last"))
    following = slots.select(*page, (F.col("slot") - 1).alias("slot"), F.col("first").alias("next"))
    found = listings.distinct().withColumn("slot", _slot(ANSWER_MINUTES)).join(slots, [*page, "slot"], "left").join(following, [*page, "slot"], "left")
    now, soon = F.col("last") >= F.col("captured_at"), F.col("next") <= _later("captured_at", ANSWER_MINUTES)
    return found.where(~(F.coalesce(now, F.lit(False)) | F.coalesce(soon, F.lit(False)))).select(
        "capture_id", "detail_url", "crawl_id", F.col("captured_at").alias("listed_at")
    )


def stream_missing_details(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           profile: Profile = DEFAULT, files_per_batch: int | None = None) -> DataFrame:
    """Provider pages that a result page listed but that weren't captured in loaded form
    within fifteen minutes.  Pages are parsed as they arrive; no page text is kept."""
    base = out_dir or work_path(spark, "stream_missing")
    stream = _on_time(read_capture_stream(spark, tables_dir, files_per_batch)).where("html is not null")
    licence = next(s for s in profile.detail_page if s.name == "licence")
    parsed = extract_elements(
        stream.select("capture_id", "crawl_id", "url", "kind", "captured_at", "html"),
        {"page": ((_CARD_LINKS,), PAGE_KINDS), "detail": ((licence,), (DETAIL_KIND,))},
    )
    links = F.transform("page.cards", lambda card: F.concat(F.lit(profile.site_origin), card["anchor"]["href"]))
    loaded = F.when(F.col("detail.licence").isNotNull(), F.array("url"))
    facts = parsed.select(
        "capture_id", "crawl_id", "captured_at", (F.col("kind") == DETAIL_KIND).alias("is_load"),
        F.explode(F.array_distinct(F.coalesce(loaded, links))).alias("detail_url"),
    ).where("detail_url is not null")
    run_to_end(facts, lambda batch, batch_id: write_batch(batch, f"{base}/facts", batch_id), f"{base}/_checkpoint")
    path = f"{base}/facts"
    stored = spark.read.parquet(path) if files.exists(spark, path) else spark.createDataFrame(
        [], "capture_id bigint, crawl_id bigint, captured_at timestamp_ntz, is_load boolean, detail_url string"
    )
    columns = ("crawl_id", "detail_url", "captured_at")
    return unanswered_listings(stored.where("not is_load").select("capture_id", *columns), stored.where("is_load").select(*columns))


def silences(slots: DataFrame, crawls: DataFrame) -> DataFrame:
    """Stretches of over half an hour without a sign of life of a crawl.

    ``slots`` has crawl_id, the first and last capture of a slot and their number
    ``n``; the start of a crawl is a sign of life without captures.  The window holds a
    crawl's slots, however many captures they stand for.
    """
    known = crawls.select("crawl_id", "started_at", "finished_at")
    starts = known.select("crawl_id", F.col("started_at").alias("first"), F.col("started_at").alias("last"), F.lit(0).cast("bigint").alias("n"))
    signs = slots.select("crawl_id", "first", "last", "n").join(known.select("crawl_id"), "crawl_id", "left_semi").union(starts)
    order = Window.partitionBy("crawl_id").orderBy("first", "last")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    signs = signs.select(
        "crawl_id", F.max("last").over(so_far).alias("silent_since"), F.lead("first").over(order).alias("resumed_at"), F.sum("n").over(so_far).alias("captures")
    )
    latest = _later("silent_since", SILENT_MINUTES)
    over = F.col("resumed_at").isNull() | (F.col("resumed_at") > latest)
    finished = F.coalesce(F.col("finished_at") <= latest, F.lit(False))
    return signs.join(known, "crawl_id").where(over & ~finished).select("crawl_id", "silent_since", "resumed_at", "captures")


def stream_silent_crawls(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Silences of over half an hour in crawls that hadn't finished, each once."""
    base = out_dir or work_path(spark, "stream_silent")
    stream = _on_time(read_capture_stream(spark, tables_dir, files_per_batch)).select("capture_id", "crawl_id", "captured_at")
    slots = stream.dropDuplicates(["capture_id"]).groupBy("crawl_id", _slot(SLOT_MINUTES).alias("slot")).agg(
        F.min("captured_at").alias("first"), F.max("captured_at").alias("last"), F.count("*").alias("n")
    )
    run_to_end(slots, lambda batch, batch_id: write_batch(batch, f"{base}/updates", batch_id), f"{base}/_checkpoint", "update")
    stored = latest_rows(spark, f"{base}/updates", ["crawl_id", "slot"])
    if stored is None:
        stored = spark.createDataFrame([], "crawl_id bigint, first timestamp_ntz, last timestamp_ntz, n bigint")
    return silences(stored, tables.read_crawls(spark, tables_dir))
