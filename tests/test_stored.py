"""Search plans, imports of wide sheets and the erasure of providers, against plain Python."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pagesift.functions.html import Select, element_spans
from pagesift.operators import snapshot
from pagesift.operators.search_plan import search_plan
from pagesift.operators.sheets import sheet_text
from pagesift.plans import erasure, jobs, sheets
from pagesift.plans.directory import Directory
from plain_model import Model
from test_jobs import assert_same

DAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    from conftest import data_root

    path = os.path.join(data_root(), request.param)
    return path, Model(path)


def greedy(listings):
    """One search after another, for {(crawl, loc, spec): pages}."""
    for crawl in {k[0] for k in listings}:
        left = {k: set(p) for k, p in listings.items() if k[0] == crawl}
        total, covered, step = len(set().union(*left.values())), 0, 0
        while any(left.values()):
            best = min(left, key=lambda k: (-len(left[k]), k))
            pages, step = set(left[best]), step + 1
            covered += len(pages)
            yield (crawl, step, *best[1:], len(pages), covered, covered / total)
            left = {k: p - pages for k, p in left.items()}


def test_search_plan(spark, tables):
    path, m = tables
    listings = defaultdict(set)
    for c in m.card_rows:
        listings[c["key"][:3]] |= {c["detail_url"]} - {None}
    want = [(*r[:4], *(m.search_by_key[r[0], r[2], r[3]][k] for k in ("locality", "speciality")), *r[4:]) for r in greedy(listings)]
    assert_same(jobs.search_plan(spark, path), want)


def test_search_plan_of_built_rows(spark):
    """Made-up listings: ties, a search within another one, repeated cards, a page on every search and a crawl without pages."""
    listed = {(1, 1, 1): "ab", (1, 1, 2): "abc", (1, 2, 1): "ade", (1, 2, 2): "afg", (1, 3, 1): "agh", (2, 1, 1): "a", (2, 1, 2): "a", (3, 1, 1): ""}
    cards = [(*k, p) for k, pages in listed.items() for p in [*pages, *pages[:1], None]]
    searches = spark.createDataFrame([(*k, "x", "y") for k in listed], "crawl_id long, loc_ord int, spec_ord int, locality string, speciality string")
    cards = spark.createDataFrame(cards, "crawl_id long, loc_ord int, spec_ord int, detail_url string")
    assert_same(search_plan(cards, searches), [(*r[:4], "x", "y", *r[4:]) for r in greedy(listed)])
    assert search_plan(cards.limit(0), searches).count() == 0


def text(v):
    return None if v == "." else v


def trimmed(items, width):
    """The first items, '.' read as missing, up to the last one with a value."""
    items = [tuple(map(text, i)) if isinstance(i, tuple) else text(i) for i in (items or [])[:width]]
    while items and (items[-1] is None or isinstance(items[-1], tuple) and not any(v is not None for v in items[-1])):
        items.pop()
    return items


def test_wide_sheets_come_back(spark, tables, scratch):
    path, m = tables
    hours = defaultdict(list)
    for r in m.schedule:
        values = tuple(text(r[k]) for k in ("frm", "until", "frequency", "comment"))
        if r["day"] is not None and r["slot"] <= 3 and values != (None,) * 4:
            hours[r["crawl_id"], r["detail_url"]].append((r["day"], r["slot"], *values))
    want, numbers = [], defaultdict(int)
    for c in sorted(m.card_rows, key=lambda c: c["key"]):
        crawl, s = c["key"][0], m.search_by_key[c["key"][:3]]
        numbers[crawl] += 1
        d = m.details.get((crawl, c["detail_url"]), defaultdict(lambda: None))
        want.append((
            crawl, numbers[crawl], s["searched_at"].replace(microsecond=0), *(text(s[k]) for k in ("locality", "speciality", "radius", "total_text", "own_count_text")),
            s["page_count"], *c["key"][3:], text(c["title"]), c["gender"], c["given_score"], c["family_score"],
            *(text(c[k]) for k in ("clinic_street", "clinic_locality", "next_spot_dow", "next_spot_date")),
            trimmed(c["main_specialities"], 3), trimmed(c["sub_specialities"], 4), d["masked_id"], text(d["fee"]), d["own_clinic"],
            trimmed(d["languages"], 8), trimmed(d["education"], 4),
            sorted(hours[crawl, c["detail_url"]], key=lambda r: (DAYS.index(r[0]), r[1])),
        ))
    wide = snapshot.conform_wide(jobs.wide_inputs(Directory.from_dir(spark, path, materialize=True)), keep=("crawl_id", "row_no"))
    sheet_text(wide).write.parquet(f"{scratch}/sheets")
    assert_same(sheets.import_wide_sheets(spark, f"{scratch}/sheets", f"{scratch}/records"), want)


def test_gaps_and_bad_numbers_in_sheets(spark, scratch):
    """A made-up sheet row with gaps in its lists and words where numbers belong."""
    row = {f.name: "." for f in sheets.SHEET_SCHEMA} | {"crawl_id": 1, "row_no": 1, "language_1": "", "language_4": "French", "Education_Year_2": "1999", "gender": "f"}
    spark.createDataFrame([row], sheets.SHEET_SCHEMA).write.parquet(f"{scratch}/sheets")
    found = sheets.import_wide_sheets(spark, f"{scratch}/sheets", f"{scratch}/records").first()
    assert found.languages == ["", None, None, "French"] and [tuple(e) for e in found.education] == [(None,) * 3, (None, None, "1999")]
    assert found.gender is None and found.searched_at is None and found.main_specialities == [] and found.schedule == [] and found.own_clinic is None


def cards_of(html):
    """(start, end, first link) of the cards of a page with balanced tags, by counting div tags."""
    for m in re.finditer(r'<div\b[^>]*\bclass="[^"]*\bdocResualtWrap\b[^"]*"[^>]*>', html):
        depth = 1
        for tag in re.compile(r"<(/?)div\b[^>]*>").finditer(html, m.end()):
            depth += -1 if tag[1] else 1
            if not depth:
                break
        link = re.search(r'<a\b[^>]*?\bhref="([^"]*)"', html[m.start():tag.end()])
        yield m.start(), tag.end(), link and "https://directory.example" + link[1]


def test_erasure(spark, tables, scratch):
    path, m = tables
    numbers = sorted({d["licence_number"] for d in m.details.values()} - {0, None})[::7]
    erased = {url for (_, url), d in m.details.items() if d["licence_number"] in numbers}
    want, left = [], {}
    for c in m.unique_captures:
        if c["url"] in erased:
            want.append((c["capture_id"], "deleted", 0, None))
            continue
        html, cuts = c["html"], [x for x in cards_of(c["html"] or "") if x[2] in erased]
        for start, end, _ in reversed(cuts):
            html = html[:start] + html[end:]
        left[c["capture_id"]] = html
        if cuts:
            want.append((c["capture_id"], "cut", len(cuts), html))
    d = Directory.from_dir(spark, path, materialize=True)
    licences = spark.createDataFrame([(n,) for n in numbers], "licence_number long")
    stored = {"cards": d.cards, "details": d.details}
    assert want and any(w[1] == "cut" for w in want)
    assert_same(erasure.erase_providers(d.captures, d.details, licences, stored, f"{scratch}/first"), want)
    after = spark.read.parquet(f"{scratch}/first/captures")
    assert {r.capture_id: r.html for r in after.collect()} == left
    cards = spark.read.parquet(f"{scratch}/first/cards")
    assert cards.count() == sum(c["detail_url"] not in erased for c in m.card_rows)
    assert erasure.erase_providers(after, d.details, licences, {}, f"{scratch}/second").count() == 0


@pytest.mark.parametrize("html, want", [
    ('<div><p class="x">a<b>c</b></p>d</div>', ['<p class="x">a<b>c</b></p>']),
    ('<div><p class="x y">a<b class=x>c</div>d', ['<p class="x y">a<b class=x>c', "<b class=x>c"]),
    ('<!-- <i class="x"> --><img class="x">e<i class="x"/>f<u class="x">g', ['<img class="x">', '<i class="x"/>', '<u class="x">g']),
    ('<script class="x"><u class="x"></script>é</i><u class="x">😀</u>', ['<script class="x"><u class="x"></script>', '<u class="x">😀</u>']),
    ("", []), ('<u class="x', []),
])
def test_element_spans(html, want):
    assert [html[a:b] for a, b in element_spans(html, Select("x", classes=("x",)))] == want


def test_partitioned_tables_have_one_file_for_each_small_crawl(spark, scratch):
    rows = spark.range(0, 4000, numPartitions=16).withColumn("crawl_id", F.col("id") % 50)
    jobs.write_table(jobs.gathered(rows, ["crawl_id"]), scratch, ["crawl_id"])
    stored = spark.read.parquet(scratch)
    assert stored.count() == 4000
    assert len(stored.inputFiles()) == 50


def test_all_tables_are_written_with_few_files(spark, small_dir, scratch):
    jobs.build_all_tables(spark, small_dir, scratch)
    for name in ("cards", "details", "schedule", "snapshot"):
        stored = spark.read.parquet(os.path.join(scratch, name))
        assert len(stored.inputFiles()) == stored.select("crawl_id").distinct().count()
