"""Tables that grow from run to run: any order and any repetition gives one result."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagesift import streaming
from pagesift.operators import captures as cap
from pagesift.operators import providers as prv
from pagesift.plans import batches, jobs, provider_tables
from pagesift.plans.directory import Directory
from pagesift.sources.tables import CAPTURES_SCHEMA
from conftest import data_root
from plain_model import Model
from test_jobs import assert_same, spark_rows


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_daily_batches_in_any_time_zone(spark, small_dir, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        assert spark_rows(jobs.upsert_capture_batches(spark, small_dir)) == spark_rows(jobs.ingest_captures(spark, small_dir))
    finally:
        monkeypatch.undo()
        time.tzset()


@pytest.fixture
def in_files(small_dir, scratch):
    """The small tables with the captures in six files, latest captures first."""
    folder = os.path.join(scratch, "tables")
    os.makedirs(os.path.join(folder, "captures.parquet"))
    for name in os.listdir(small_dir):
        if name.startswith("crawls"):
            shutil.copy(os.path.join(small_dir, name), folder)
    rows = pq.read_table(os.path.join(small_dir, "captures.parquet")).sort_by([("captured_at", "descending")])
    for k in range(6):
        size = -(-len(rows) // 6)
        pq.write_table(rows.slice(k * size, size), os.path.join(folder, "captures.parquet", f"part-{k}.parquet"))
        os.utime(os.path.join(folder, "captures.parquet", f"part-{k}.parquet"), (1_700_000_000 + k * 60,) * 2)
    return folder


@pytest.mark.parametrize("name", [
    "stream_capture_counts", "stream_ingest_captures", "stream_detail_records", "stream_stuck_urls", "stream_missing_details",
    "stream_silent_crawls",
])
def test_stream_over_files_in_any_order(spark, small_dir, in_files, scratch, name):
    job = getattr(streaming, name)
    want = spark_rows(job(spark, small_dir))
    # The second half of the files arrives after the first run has ended.
    late = os.path.join(scratch, "late")
    os.makedirs(late)
    captures = os.path.join(in_files, "captures.parquet")
    for k in (3, 4, 5):
        shutil.move(os.path.join(captures, f"part-{k}.parquet"), late)
    job(spark, in_files, out_dir=os.path.join(scratch, "out"), files_per_batch=1)
    for file in os.listdir(late):
        shutil.move(os.path.join(late, file), captures)
    assert spark_rows(job(spark, in_files, out_dir=os.path.join(scratch, "out"), files_per_batch=1)) == want


def test_crawls_merged_one_by_one(spark, scratch):
    rng = random.Random(5)
    rows = [
        (f"u{u}", crawl, f"2026-03-{1 + crawl % 9:02d} 00:00:00", "2026-03-10 00:00:00", 7, rng.choice(["a", "b", None]), True, ["x"])
        for u in range(6) for crawl in range(12) if rng.random() < 0.8
    ]
    schema = "detail_url string, crawl_id long, started_at string, captured_at string, licence_number long, fee string, own_clinic boolean, languages array<string>"
    details = spark.createDataFrame(rows, schema).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("started_at", "captured_at")}).cache()
    whole = spark_rows(prv.merge_history(None, details), list(prv.HISTORY_COLUMNS))
    order = [*range(12), 3, 7]
    rng.shuffle(order)
    base = os.path.join(scratch, "providers")
    for crawl in order:
        provider_tables.merge_details(spark, base, details.where(F.col("crawl_id") == crawl))
    assert spark_rows(provider_tables.read_stored(spark, base, "history"), list(prv.HISTORY_COLUMNS)) == whole
    assert spark_rows(provider_tables.read_stored(spark, base, "latest")) == spark_rows(prv.merge_latest(None, details))
    # A folder without its marker belongs to a run that stopped: it is not used.
    last = provider_tables.committed_version(spark, base)
    details.limit(1).write.parquet(f"{base}/version-{last + 1}/latest")
    assert provider_tables.committed_version(spark, base) == last


def test_stored_tables_can_be_merged_again(spark, small_dir, scratch):
    base = os.path.join(scratch, "providers")
    first = spark_rows(jobs.provider_latest(spark, small_dir, table_dir=base))
    assert spark_rows(jobs.provider_latest(spark, small_dir, table_dir=base)) == first
    assert spark_rows(jobs.provider_history(spark, small_dir, table_dir=base)) == spark_rows(jobs.provider_history(spark, small_dir))


def test_provider_tables_take_only_new_crawls(spark, scratch):
    """Crawls arrive in two deliveries, the later ones first; then nothing is new."""
    many = os.path.join(data_root(), "sf0.1")
    m = Model(many)
    order = sorted(m.started, key=lambda c: (m.started[c], c))
    want, seen, last = [], set(), {}
    for crawl in order:
        pages = {url: d for (c, url), d in m.details.items() if c == crawl}
        state = {u: (d["licence_number"], d["fee"], d["own_clinic"], tuple(d["languages"])) for u, d in pages.items()}
        new = set(pages) - seen
        changed = sum(last[u] != s for u, s in state.items() if u in seen)
        seen |= set(pages)
        last |= state
        want.append((crawl, len(pages), len(new), changed, len(pages) - len(new) - changed, len(seen)))
    folder, base = os.path.join(scratch, "in"), os.path.join(scratch, "providers")
    os.makedirs(folder)
    for name in os.listdir(many):
        os.symlink(os.path.join(many, name), os.path.join(folder, name))
    os.remove(os.path.join(folder, "crawls.parquet"))
    crawls = spark.read.parquet(os.path.join(many, "crawls.parquet"))
    crawls.where(F.col("crawl_id").isin(order[4:])).write.parquet(os.path.join(folder, "crawls.parquet"))
    jobs.update_provider_tables(spark, folder, base)
    assert provider_tables.committed_version(spark, base) == 1
    assert_same(jobs.update_provider_tables(spark, many, base), want)
    assert provider_tables.committed_version(spark, base) == 2
    assert_same(jobs.update_provider_tables(spark, many, base), want)
    assert provider_tables.committed_version(spark, base) == 2
    assert spark_rows(provider_tables.read_stored(spark, base, "history"), list(prv.HISTORY_COLUMNS)) == spark_rows(jobs.provider_history(spark, many))


def test_rewriting_one_run_date_keeps_the_others(spark, small_dir, scratch):
    out = os.path.join(scratch, "wide")
    first = jobs.write_dated_wide_snapshot(spark, small_dir, out_dir=out)
    rows = spark_rows(first)
    other = first.limit(3).withColumn("run_date", F.lit("01-01-2020"))
    other.write.mode("append").partitionBy("run_date").parquet(out)
    again = jobs.write_dated_wide_snapshot(spark, small_dir, out_dir=out)
    assert again.columns == first.columns
    assert spark_rows(again.where("run_date != '01-01-2020'")) == rows and again.where("run_date = '01-01-2020'").count() == 3


def test_page_captured_under_two_kinds_is_chosen_once(spark, small_dir):
    d = Directory.from_dir(spark, small_dir)
    taken = spark_rows(d.loaded_details, ["crawl_id", "url"])
    # An earlier capture of the same addresses as result pages takes their place.
    page = d.captures.where("kind = 'search'").join(d.loaded_pages.select("capture_id"), "capture_id").select("html").first()[0]
    earlier = d.captures.where("kind = 'detail'").withColumns({
        "kind": F.lit("results"), "html": F.lit(page), "capture_id": F.col("capture_id") + 10**9,
        "captured_at": F.col("captured_at") - F.expr("interval 90 days"),
    })
    both = Directory(spark, d.captures.unionByName(earlier))
    assert taken and both.loaded_details.count() == 0
    requests = earlier.select("crawl_id", "url").distinct().count()
    assert both.loaded_pages.where(F.col("capture_id") > 10**9).count() == requests
    assert spark_rows(cap.chosen_requests(both.flags), ["crawl_id", "url"]) == spark_rows(
        both.loaded_pages.unionByName(both.loaded_details), ["crawl_id", "url"]
    )


def test_previous_crawl_of_a_page_in_every_crawl(spark):
    from pyspark.sql import Window

    from pagesift.operators.providers import with_previous

    rows = spark.range(3000).select(
        F.col("id").alias("crawl_id"),
        F.when(F.col("id") % 50 > 0, F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(40 * 86_400)))).alias("started_at"),
        F.explode(F.when(F.col("id") % 7 == 0, F.array(F.lit("always"), F.lit("rare"), F.lit(None))).otherwise(F.array(F.lit("always")))).alias("url"),
    )
    plain = F.lag("crawl_id").over(Window.partitionBy("url").orderBy("started_at", "crawl_id"))
    want = rows.select("crawl_id", "url", plain.alias("before"))
    got = with_previous(rows, ["url"], ["crawl_id"]).select("crawl_id", "url", F.col("previous.crawl_id").alias("before"))
    assert spark_rows(got) == spark_rows(want)


def test_page_list_of_a_very_large_count(spark):
    from pagesift.operators.searches import result_page_urls

    schema = "crawl_id long, loc_ord int, spec_ord int, search_url string, status string, page_count int, page struct<link: struct<href: string>>"
    rows = [(1, 1, 1, "s", "ok", 1_000_000, (("?PageNumber=1",),)), (1, 1, 2, "s", "ok", 0, (("?PageNumber=1",),)), (1, 1, 3, "s", "ok", 9, None)]
    pages = result_page_urls(spark.createDataFrame(rows, schema))
    counts = pages.groupBy("spec_ord").agg(F.count_distinct("page_no"), F.min("page_no"), F.max("page_no"))
    assert spark_rows(counts) == spark_rows(spark.createDataFrame([(1, 1_000_000, 1, 1_000_000), (2, 1, 1, 1), (3, 1, 1, 1)], "a int, b int, c int, d int"))


def test_many_days_are_merged_together_and_the_first_delivery_counts(spark, scratch, monkeypatch):
    """Made-up captures of 40 days; one id comes again on a later day, one only becomes valid then."""
    start = dt.datetime(2026, 1, 1, 12)
    row = lambda i, day, html, url="https://a": (i, 1, url, "detail", 1, start + dt.timedelta(day), start + dt.timedelta(day, 60), html)
    rows = [row(i, i, "first") for i in range(40)] + [row(3, 20, "later"), row(50, 5, "bad", "ftp://a"), row(50, 6, "good"), row(7, 7, "first")]
    captures = spark.createDataFrame(rows, CAPTURES_SCHEMA)
    crawls = spark.createDataFrame([(1,)], "crawl_id bigint")
    merges = []
    merge = batches.merge_batch
    monkeypatch.setattr(batches, "merge_batch", lambda *a: merges.append(merge(*a)))
    want = sorted([(i, "first") for i in range(40)] + [(50, "good")])
    for folder, merged_rows, most in (("together", batches.MERGED_ROWS, 1), ("apart", 10, 6)):
        merges.clear()
        found = batches.apply_daily_batches(spark, captures, crawls, f"{scratch}/{folder}", merged_rows)
        assert sorted((r.capture_id, r.html) for r in found.collect()) == want
        assert len(merges) <= most
        assert [r.html for r in spark.read.parquet(f"{scratch}/{folder}/quarantine").collect()] == ["bad"]
