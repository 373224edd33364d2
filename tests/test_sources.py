"""Readers: lookup CSV files, loose page files, unions of capture batches."""

from __future__ import annotations

import datetime as dt
import os

from pagesift.plans.directory import Directory
from pagesift.sources import tables


def test_name_score_csv_keeps_file_order(spark, scratch):
    path = os.path.join(scratch, "scores.csv")
    # Made-up names and scores for the test.
    with open(path, "w", encoding="utf-8") as f:
        f.write("g,n,p\n0,אבג,0.5\n2,Ab,0.25\n0,אבג,0.75\n1,Ab ,\n")
    rows = tables.read_name_scores_csv(spark, path).orderBy("ord").collect()
    assert [(r["ord"], r["gender"], r["name"], r["prob"]) for r in rows] == [
        (0, 0, "אבג", 0.5), (1, 2, "Ab", 0.25), (2, 0, "אבג", 0.75), (3, 1, "Ab ", None)
    ]


def test_loose_pages_with_manifest(spark, scratch):
    pages = os.path.join(scratch, "pages")
    os.makedirs(pages)
    # A made-up detail page and an empty page for the test.
    with open(os.path.join(pages, "a.html"), "w", encoding="utf-8") as f:
        f.write('<div class="t_G_11_BF">מספר רישיון1-345</div><div class="ConsultCosts">עלות ביקור: 50 ש"ח</div>')
    with open(os.path.join(pages, "b.html"), "w", encoding="utf-8") as f:
        f.write("")
    at = dt.datetime(2026, 5, 1, 9, 0)
    url = "https://directory.example/heb/doctors/p1/1/"
    manifest = spark.createDataFrame(
        [("file:" + os.path.join(pages, "b.html"), 1, 7, url, "detail", 1, at, at),
         ("file:" + os.path.join(pages, "a.html"), 2, 7, url, "detail", 2, at + dt.timedelta(minutes=1), at)],
        "path string, capture_id bigint, crawl_id bigint, url string, kind string, attempt int, "
        "captured_at timestamp_ntz, stored_at timestamp_ntz",
    )
    caps = tables.read_loose_pages(spark, pages, manifest)
    assert caps.schema == tables.CAPTURES_SCHEMA
    both = tables.union_captures(caps, caps)
    d = Directory(spark, both)
    got = d.details.select("capture_id", "licence_number", "masked_id", "fee").collect()
    assert [tuple(r) for r in got] == [(2, 345, 345 * 4289, '50 ש"ח')]
    tries = d.first_loaded_captures.select("tries").collect()
    assert [r[0] for r in tries] == [2]
