"""Reports and cross-crawl jobs against the plain-Python model."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import pytest

from plain_model import Model, minutes, term
from test_jobs import assert_same, spark_rows
from pagesift.plans import jobs
from pagesift import streaming


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    from conftest import data_root

    path = os.path.join(data_root(), request.param)
    return path, Model(path)


@pytest.fixture(scope="module")
def many_crawls():
    """Tables with several crawls, for jobs that compare crawls."""
    from conftest import data_root

    path = os.path.join(data_root(), "sf0.1")
    return path, Model(path)


def listed(m):
    out = set()
    for c in m.explode_cards():
        if c[5] is not None and (c[0], c[5]) in m.details:
            out.add((c[0], term(m.search_by_key[c[:3]]["locality"]), c[5]))
    return out


def test_listing_reports(spark, tables):
    path, m = tables
    rows = listed(m)
    langs = Counter()
    own = defaultdict(lambda: [0, 0])
    evening = defaultdict(lambda: [0, 0])
    late_pages = {(r["crawl_id"], r["detail_url"]) for r in m.schedule
                  if r["day"] is not None and minutes(r["frm"]) is not None and minutes(r["until"]) is not None
                  and minutes(r["until"]) > minutes(r["frm"]) and minutes(r["until"]) > 18 * 60}
    for crawl, loc, url in rows:
        d = m.details[(crawl, url)]
        for lang in set(d["languages"]):
            langs[(crawl, loc, lang)] += 1
        own[(crawl, loc)][0] += 1
        own[(crawl, loc)][1] += d["own_clinic"]
        evening[(crawl, loc)][0] += 1
        evening[(crawl, loc)][1] += (crawl, url) in late_pages
    assert_same(jobs.language_coverage(spark, path), [(*k, n) for k, n in langs.items()])
    assert_same(jobs.own_clinic_share(spark, path), [(*k, a, b, b / a) for k, (a, b) in own.items()])
    assert_same(jobs.evening_reception(spark, path), [(*k, a, b, b / a) for k, (a, b) in evening.items()])


def test_search_reports(spark, tables):
    path, m = tables
    pairs = defaultdict(Counter)
    for s in m.searches:
        pairs[(term(s["locality"]), term(s["speciality"]))][s["status"]] += 1
    want = [(*k, sum(c.values()), c["failed"], c["pending"]) for k, c in pairs.items() if c["ok"] == 0]
    assert_same(jobs.coverage_gaps(spark, path), want)

    cards_per = Counter(c["key"][:3] for c in m.cards)
    pages = defaultdict(list)
    for r in m.result_pages():
        pages[r[:3]].append((r[0], r[4]) in m.chosen)
    want = []
    for s in m.searches:
        k = (s["crawl_id"], s["loc_ord"], s["spec_ord"])
        if s["status"] != "ok" or not all(pages[k]):
            continue
        t = (s["total_text"] or "")
        t = re.sub(r"^\s+|\s+\Z", "", t)
        stated = int(t) if re.fullmatch(r"[0-9]+", t) and int(t) < 2**63 else None
        if stated is None or stated != cards_per[k]:
            want.append((*k, stated, cards_per[k]))
    assert_same(jobs.search_total_mismatch(spark, path), want)

    want = []
    for c in m.cards:
        s = m.search_by_key[c["key"][:3]]
        at = s["searched_at"]
        want.append((*c["key"], at.strftime("%Y-%m-%d"), at.strftime("%H:%M:%S"), s["locality"], s["speciality"],
                     s["radius"], s["total_text"], s["own_count_text"], s["page_count"]))
    assert_same(jobs.cards_with_search(spark, path), want)


def test_card_reports(spark, tables):
    path, m = tables
    ex = m.explode_cards()
    dup = Counter((c[0], c[1], c[2], c[5]) for c in ex if c[5] is not None)
    assert_same(jobs.duplicate_cards_in_search(spark, path), [(*k, n) for k, n in dup.items() if n >= 2])

    specs = defaultdict(set)
    for c in ex:
        if c[5] is not None:
            specs[(c[0], c[5])].add(term(m.search_by_key[c[:3]]["speciality"]))
    assert_same(jobs.multi_speciality_providers(spark, path), [(*k, len(v)) for k, v in specs.items() if len(v) >= 2])

    groups = defaultdict(set)
    for c in m.card_rows:
        if c["detail_url"] and c["clinic_street"] is not None and c["clinic_locality"] is not None:
            groups[(c["key"][0], c["clinic_street"], c["clinic_locality"])].add(c["detail_url"])
    assert_same(jobs.clinic_address_groups(spark, path), [(*k, len(v)) for k, v in groups.items() if len(v) >= 2])

    def wait_days(c, s):
        d = c["next_spot_date"]
        if d is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{2}", d):
            return None
        try:
            day = dt.date(2000 + int(d[6:8]), int(d[3:5]), int(d[0:2]))
        except ValueError:
            return None
        return (day - s["searched_at"].date()).days

    waits = defaultdict(list)
    for c in m.card_rows:
        s = m.search_by_key[c["key"][:3]]
        waits[(c["key"][0], term(s["speciality"]))].append(wait_days(c, s))
    want = []
    for k, ws in waits.items():
        v = [x for x in ws if x is not None]
        want.append((*k, len(ws), len(v), sum(v) / len(v) if v else None, max(v) if v else None))
    assert_same(jobs.appointment_wait(spark, path), want)

    # The quantile is the value at rank ceil(p * n) of the sorted waits, which
    # the sketch returns exactly for groups smaller than its buffer.
    def rank_value(v, p):
        return sorted(v)[max(math.ceil(p * len(v)), 1) - 1] if v else None

    trend = defaultdict(list)
    for c in m.card_rows:
        s = m.search_by_key[c["key"][:3]]
        trend[(c["key"][0], term(s["locality"]), term(s["speciality"]))].append(wait_days(c, s))
    want = []
    for k, ws in trend.items():
        v = [x for x in ws if x is not None]
        want.append((*k, len(ws), len(v), rank_value(v, 0.5), rank_value(v, 0.9)))
    assert_same(jobs.appointment_wait_trend(spark, path), want)


def test_detail_reports(spark, tables):
    path, m = tables
    urls, crawls = defaultdict(set), defaultdict(set)
    inst = defaultdict(lambda: (set(), set()))
    for (crawl, url), d in m.details.items():
        if d["licence_number"] not in (None, 0):
            urls[d["licence_number"]].add(url)
            crawls[d["licence_number"]].add(crawl)
        for degree, institution, _ in d["education"]:
            if institution is not None:
                inst[institution][0].add(url)
                if degree is not None:
                    inst[institution][1].add(degree)
    assert_same(jobs.licence_conflicts(spark, path),
                [(k, len(v), len(crawls[k])) for k, v in urls.items() if len(v) >= 2])
    assert_same(jobs.education_by_institution(spark, path), [(k, len(a), len(b)) for k, (a, b) in inst.items()])


def test_capture_reports(spark, tables):
    path, m = tables
    caps = Counter((c["kind"], c["attempt"]) for c in m.unique_captures)
    loaded = Counter((c["kind"], c["attempt"]) for c in m.unique_captures if m.is_loaded(c))
    assert_same(jobs.retry_profile(spark, path), [(*k, n, loaded.get(k, 0)) for k, n in caps.items()])


def test_element_listings(spark, tables):
    from pagesift.functions.html import parse_html, parse_selector
    from pagesift.profile import GENERIC_ATTRS, GENERIC_SELECTORS

    path, m = tables
    sels = [(text, parse_selector(text, attrs=GENERIC_ATTRS)) for text in GENERIC_SELECTORS]
    want, nested = [], []
    for c in m.unique_captures:
        if c["html"] is None:
            continue
        doc = parse_html(c["html"])
        for text, sel in sels:
            for i, r in enumerate(doc.select(sel), start=1):
                want.append((c["capture_id"], text, i, r["text"], r["href"], r["src"], r["class"]))
        if c["kind"] in ("search", "results"):
            d = m.docs[c["capture_id"]]
            for ci, card in enumerate(d["cards"], start=1):
                for si, sec in enumerate(card["sections"], start=1):
                    for ii, item in enumerate(sec["items"], start=1):
                        nested.append((c["capture_id"], ci, si, ii, item))
    assert_same(jobs.select_elements(spark, path), want)
    assert_same(jobs.select_within(spark, path), nested)


def test_streams_end_as_batch_jobs(spark, tables, scratch):
    path, m = tables
    got = spark_rows(streaming.stream_detail_records(spark, path))
    want = spark_rows(jobs.build_details(spark, path))
    assert got == want

    per = defaultdict(lambda: [set(), False, None])
    for c in m.unique_captures:
        a = per[(c["crawl_id"], c["url"])]
        a[0].add(c["capture_id"])
        a[1] = a[1] or m.is_loaded(c)
        if a[2] is None or c["capture_id"] < a[2][0]:
            a[2] = (c["capture_id"], c["kind"])
    want = [(k[0], k[1], a[2][1], len(a[0])) for k, a in per.items() if len(a[0]) >= 3 and not a[1]]
    assert_same(streaming.stream_stuck_urls(spark, path), want)

    counts = defaultdict(lambda: [0, 0])
    for c in m.unique_captures:
        if (c["stored_at"] - c["captured_at"]).total_seconds() > 7200:
            continue
        at = c["captured_at"]
        start = at.replace(minute=at.minute - at.minute % 15, second=0, microsecond=0)
        counts[(start, c["crawl_id"], c["kind"])][0] += 1
        counts[(start, c["crawl_id"], c["kind"])][1] += m.is_loaded(c)
    assert_same(streaming.stream_capture_counts(spark, path), [(*k, a, b) for k, (a, b) in counts.items()])


def test_restarted_stream_does_not_double_count(spark, tables, scratch):
    path, _ = tables
    out = os.path.join(scratch, "counts")
    first = spark_rows(streaming.stream_capture_counts(spark, path, out_dir=out))
    again = spark_rows(streaming.stream_capture_counts(spark, path, out_dir=out))
    assert first == again
    out = os.path.join(scratch, "ingest")
    first = spark_rows(streaming.stream_ingest_captures(spark, path, out_dir=out), ["capture_id"])
    again = spark_rows(streaming.stream_ingest_captures(spark, path, out_dir=out), ["capture_id"])
    assert first == again and max(first.values()) == 1


def test_writes_are_repeatable(spark, tables, scratch):
    path, m = tables
    out = os.path.join(scratch, "dated")
    first = spark_rows(jobs.write_dated_snapshot(spark, path, out_dir=out))
    assert spark_rows(jobs.write_dated_snapshot(spark, path, out_dir=out)) == first
    assert sum(r[2] for r in first) == len(m.cards)
    out = os.path.join(scratch, "batches")
    a = spark_rows(jobs.upsert_capture_batches(spark, path, out_dir=out), ["capture_id"])
    b = spark_rows(jobs.upsert_capture_batches(spark, path, out_dir=out), ["capture_id"])
    assert a == b and max(a.values()) == 1


def _crawl_order(m, url):
    crawls = sorted((m.started[k[0]], k[0]) for k in m.details if k[1] == url and k[0] in m.started)
    return [c for _, c in crawls]


def test_provider_history_changes_latest(spark, many_crawls, scratch):
    path, m = many_crawls
    urls = {k[1] for k in m.details}
    sched = defaultdict(list)
    for r in m.schedule:
        sched[(r["crawl_id"], r["detail_url"])].append(
            (r["row_no"], (r["day_label"], r["frm"], r["until"], r["frequency"], r["comment"])))
    latest, history, changes = [], [], []
    for url in urls:
        order = _crawl_order(m, url)
        if not order:
            continue
        d = m.details[(order[-1], url)]
        latest.append((url, order[-1], d["captured_at"], d["licence_number"], d["fee"], d["own_clinic"], d["languages"]))

        def state(c):
            d = m.details[(c, url)]
            return (d["licence_number"], d["fee"], d["own_clinic"], tuple(d["languages"]))

        versions = []
        for c in order:
            if versions and versions[-1][1] == state(c):
                versions[-1][2] += 1
            else:
                versions.append([c, state(c), 1])
        for i, (first, st, n) in enumerate(versions):
            nxt = m.started[versions[i + 1][0]] if i + 1 < len(versions) else None
            history.append((url, first, n, m.started[first], nxt, st[0], st[1], st[2], list(st[3])))

        for prev, cur in zip(order, order[1:]):
            a, b = m.details[(prev, url)], m.details[(cur, url)]
            fields = {
                "education": (a["education"], b["education"]),
                "fee": (a["fee"], b["fee"]),
                "languages": (a["languages"], b["languages"]),
                "licence_number": (a["licence_number"], b["licence_number"]),
                "own_clinic": (a["own_clinic"], b["own_clinic"]),
                "schedule": ([v for _, v in sorted(sched[(prev, url)])], [v for _, v in sorted(sched[(cur, url)])]),
            }
            changed = sorted(k for k, (x, y) in fields.items() if x != y)
            if changed:
                changes.append((url, cur, prev, changed))
    assert_same(jobs.provider_latest(spark, path), latest)
    assert_same(jobs.provider_history(spark, path), history)
    assert_same(jobs.provider_changes(spark, path), changes)


def test_snapshot_diff(spark, many_crawls):
    path, m = many_crawls
    ok = defaultdict(set)
    for s in m.searches:
        if s["status"] == "ok":
            ok[(term(s["locality"]), term(s["speciality"]))].add(s["crawl_id"])
    listing = defaultdict(set)
    for c in m.explode_cards():
        if c[5] is not None:
            s = m.search_by_key[c[:3]]
            listing[(c[0], term(s["locality"]), term(s["speciality"]))].add(c[5])
    want = []
    for pair, crawls in ok.items():
        order = sorted((m.started[c], c) for c in crawls if c in m.started)
        for (_, prev), (_, cur) in zip(order, order[1:]):
            a, b = listing[(cur, *pair)], listing[(prev, *pair)]
            want += [(cur, prev, *pair, u, "added") for u in a - b]
            want += [(cur, prev, *pair, u, "removed") for u in b - a]
    assert_same(jobs.snapshot_diff(spark, path), want)


def test_listing_churn(spark, many_crawls):
    path, m = many_crawls
    ok = defaultdict(set)
    for s in m.searches:
        if s["status"] == "ok":
            ok[(term(s["locality"]), term(s["speciality"]))].add(s["crawl_id"])
    listing = defaultdict(set)
    for c in m.explode_cards():
        if c[5] is not None:
            s = m.search_by_key[c[:3]]
            listing[(c[0], term(s["locality"]), term(s["speciality"]))].add(c[5])
    want = []
    for pair, crawls in ok.items():
        order = sorted((m.started[c], c) for c in crawls if c in m.started)
        for (_, prev), (_, cur) in zip(order, order[1:]):
            a, b = listing[(cur, *pair)], listing[(prev, *pair)]
            want.append((cur, prev, *pair, len(a), len(b), len(a - b), len(b - a)))
    got = jobs.listing_churn(spark, path)
    assert got.columns == ["crawl_id", "prev_crawl_id", "locality", "speciality",
                           "listed", "previously_listed", "added", "removed"]
    assert_same(got, want)


def test_rank_movement(spark, many_crawls):
    path, m = many_crawls
    ok = defaultdict(set)
    for s in m.searches:
        if s["status"] == "ok":
            ok[(term(s["locality"]), term(s["speciality"]))].add(s["crawl_id"])
    per_page = Counter((c["key"][:3], c["key"][3]) for c in m.cards)
    pages = defaultdict(list)
    for (search, page), n in per_page.items():
        pages[search].append((page, n))
    best = defaultdict(dict)
    for c in m.explode_cards():
        if c[5] is None:
            continue
        rank = sum(n for p, n in pages[c[:3]] if p < c[3]) + c[4]
        s = m.search_by_key[c[:3]]
        ranks = best[(c[0], term(s["locality"]), term(s["speciality"]))]
        ranks[c[5]] = min(rank, ranks.get(c[5], rank))
    want = []
    for pair, crawls in ok.items():
        order = sorted((m.started[c], c) for c in crawls if c in m.started)
        for (_, prev), (_, cur) in zip(order, order[1:]):
            now, before = best[(cur, *pair)], best[(prev, *pair)]
            rises = [before[u] - now[u] for u in now if u in before]
            want.append((cur, prev, *pair, len(rises), sum(1 for r in rises if r > 0),
                         sum(1 for r in rises if r < 0), sum(1 for r in rises if r == 0),
                         sum(rises) / len(rises) if rises else None,
                         max(rises) if rises else None, max(-r for r in rises) if rises else None))
    got = jobs.rank_movement(spark, path)
    assert got.columns == ["crawl_id", "prev_crawl_id", "locality", "speciality", "kept", "rose", "fell",
                           "stayed", "mean_rise", "largest_rise", "largest_fall"]
    assert_same(got, want)
    assert any(r[4] > 0 and r[5] > 0 and r[6] > 0 for r in want)


def test_rank_movement_on_built_rows(spark):
    from pagesift.operators.providers import rank_movement

    # Crawl ids sort the other way round from their start times.
    started = {"k1": dt.datetime(2024, 3, 1), "k2": dt.datetime(2024, 1, 1), "k3": dt.datetime(2024, 2, 1)}
    crawls = spark.createDataFrame(list(started.items()), "crawl_id string, started_at timestamp")
    searches = spark.createDataFrame([
        ("k2", 1, 1, "north ", "eyes", "ok"), ("k2", 1, 2, "north", "skin", "ok"),
        ("k3", 1, 1, "north", "eyes", "failed"), ("k3", 1, 2, "north", "skin", "ok"),
        ("k1", 1, 1, "north", "eyes", "ok"), ("k1", 1, 2, "north", "skin", "ok"),
    ], "crawl_id string, loc_ord int, spec_ord int, locality string, speciality string, status string")
    cards = [
        # eyes at k2: "a" twice (ranks 1 and 5), a card without a link at rank 2
        ("k2", 1, 1, 1, 1, "a"), ("k2", 1, 1, 1, 2, None), ("k2", 1, 1, 1, 3, "b"),
        ("k2", 1, 1, 2, 1, "c"), ("k2", 1, 1, 2, 2, "a"),
        ("k1", 1, 1, 1, 1, "b"), ("k1", 1, 1, 1, 2, "c"), ("k1", 1, 1, 2, 1, "a"),
        ("k2", 1, 2, 1, 1, "p"), ("k2", 1, 2, 1, 2, "q"),
        ("k3", 1, 2, 1, 1, "r"),
        ("k1", 1, 2, 1, 1, "r"), ("k1", 1, 2, 1, 2, "p"),
    ]
    terms = {1: ("north", "eyes"), 2: ("north", "skin")}
    cards_terms = spark.createDataFrame(
        [(*c, *terms[c[2]]) for c in cards],
        "crawl_id string, loc_ord int, spec_ord int, page_no int, position int, detail_url string, "
        "locality_term string, speciality_term string",
    )
    assert_same(rank_movement(cards_terms, searches, crawls), [
        ("k1", "k2", "north", "eyes", 3, 2, 1, 0, 2 / 3, 2, 2),
        ("k3", "k2", "north", "skin", 0, 0, 0, 0, None, None, None),
        ("k1", "k3", "north", "skin", 1, 0, 0, 1, 0.0, 0, 0),
    ])


def test_fee_trend(spark, many_crawls):
    path, m = many_crawls
    listing = set()
    for c in m.explode_cards():
        if c[5] is not None and (c[0], c[5]) in m.details:
            s = m.search_by_key[c[:3]]
            listing.add((c[0], term(s["locality"]), term(s["speciality"]), c[5]))
    changed = set()
    for url in {k[1] for k in m.details}:
        order = _crawl_order(m, url)
        for prev, cur in zip(order, order[1:]):
            if m.details[(prev, url)]["fee"] != m.details[(cur, url)]["fee"]:
                changed.add((cur, url))
    groups = defaultdict(list)
    for crawl, loc, spec, url in listing:
        fee = m.details[(crawl, url)]["fee"]
        mt = re.search(r"[0-9]+", fee) if fee is not None else None
        groups[(crawl, loc, spec)].append((int(mt.group(0)) if mt else None, (crawl, url) in changed))

    def rank_value(v, p):
        return sorted(v)[max(math.ceil(p * len(v)), 1) - 1] if v else None

    want = []
    for k, rows in groups.items():
        fees = [f for f, _ in rows if f is not None]
        want.append((*k, len(rows), len(fees), rank_value(fees, 0.5), rank_value(fees, 0.9),
                     sum(1 for _, ch in rows if ch)))
    assert_same(jobs.fee_trend(spark, path), want)


def licence_reuse_model(rows, started):
    """Brute force over (licence, crawl, url) rows and crawl start times."""
    pages = defaultdict(lambda: defaultdict(set))
    for licence, crawl, url in rows:
        if licence not in (None, 0) and url is not None and crawl in started:
            pages[licence][crawl].add(url)
    out = []
    for licence, by_crawl in pages.items():
        every = set().union(*by_crawl.values())
        if len(every) < 2:
            continue
        order = sorted(by_crawl, key=lambda c: (started[c], c))
        steps = [(by_crawl[a], by_crawl[b]) for a, b in zip(order, order[1:])]
        most = max(len(v) for v in by_crawl.values())
        out.append((licence, "shared" if most >= 2 else "moved", len(order), len(every), most,
                    sum(1 for a, b in steps if a != b), sum(len(b - a) for a, b in steps),
                    sum(len(a - b) for a, b in steps)))
    return out


def test_licence_reuse_on_built_rows(spark):
    from pagesift.operators.providers import licence_reuse_over_time

    # Crawl ids sort the other way round from their start times.
    started = {"k1": dt.datetime(2024, 3, 1), "k2": dt.datetime(2024, 1, 1), "k3": dt.datetime(2024, 2, 1)}
    crawls = spark.createDataFrame(list(started.items()), "crawl_id string, started_at timestamp")
    rows = [
        (1, "k2", "a"), (1, "k3", "b"), (1, "k1", "a"),  # moves away and back
        (2, "k2", "a2"), (2, "k2", "b2"), (2, "k3", "a2"),  # two pages at once, then one
        (3, "k2", "x"), (3, "k1", "x"),  # one page, absent in between
        (4, "k2", "p"), (4, "k1", "q"),  # moves while absent in between
        (5, "k2", "s"), (5, "k2", "s"), (5, "k3", "t"),  # repeated row
        (0, "k2", "z1"), (0, "k2", "z2"), (None, "k2", "n1"), (None, "k3", "n2"),
        (6, "k2", None), (6, "k3", "u"), (7, "gone", "v1"), (7, "k2", "v2"),
    ]
    details = spark.createDataFrame(rows, "licence_number bigint, crawl_id string, detail_url string")
    got = licence_reuse_over_time(details, crawls)
    assert [f.name for f in got.schema] == ["licence_number", "kind", "crawls", "pages", "max_pages_in_crawl",
                                           "changes", "pages_added", "pages_dropped"]
    assert_same(got, [
        (1, "moved", 3, 2, 1, 2, 2, 2),
        (2, "shared", 2, 2, 2, 1, 0, 1),
        (4, "moved", 2, 2, 1, 1, 1, 1),
        (5, "moved", 2, 2, 1, 1, 1, 1),
    ])
    assert_same(got, licence_reuse_model(rows, started))


def test_licence_reuse_brute_force_with_a_hot_licence(spark):
    import random

    from pagesift.operators.providers import licence_reuse_over_time

    rnd = random.Random(7)
    started = {f"c{i}": dt.datetime(2024, 1, 1) + dt.timedelta(days=rnd.randrange(30)) for i in range(6)}
    rows = [(rnd.choice([None, 0, 1, 2, 3, 4, 5]), rnd.choice(list(started)), rnd.choice(["u1", "u2", "u3", None]))
            for _ in range(150)]
    # Licence 9 sits on many pages in every crawl, enough to take the hot path.
    rows += [(9, c, f"h{rnd.randrange(40)}") for c in started for _ in range(30)]
    crawls = spark.createDataFrame(list(started.items()), "crawl_id string, started_at timestamp")
    details = spark.createDataFrame(rows, "licence_number bigint, crawl_id string, detail_url string")
    want = licence_reuse_model(rows, started)
    assert any(r[0] == 9 and r[1] == "shared" for r in want)
    assert_same(licence_reuse_over_time(details, crawls), want)


def test_licence_reuse_over_time(spark, many_crawls):
    path, m = many_crawls
    rows = [(d["licence_number"], crawl, url) for (crawl, url), d in m.details.items()]
    assert_same(jobs.licence_reuse_over_time(spark, path), licence_reuse_model(rows, m.started))


def test_provider_clusters(spark, many_crawls):
    path, m = many_crawls
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    keys = defaultdict(list)
    for (_, url), d in m.details.items():
        find(url)
        if d["licence_number"] not in (None, 0):
            keys[("l", d["licence_number"])].append(url)
    for c in m.card_rows:
        if c["detail_url"] is None:
            continue
        find(c["detail_url"])
        if c["full_name"] is not None and c["clinic_street"] is not None and c["clinic_locality"] is not None:
            keys[("a", c["full_name"], c["clinic_street"], c["clinic_locality"])].append(c["detail_url"])
    for members in keys.values():
        for u in members[1:]:
            union(members[0], u)
    root = {u: find(u) for u in list(parent)}
    size = Counter(root.values())
    assert_same(jobs.provider_clusters(spark, path), [(u, r, size[r]) for u, r in root.items()])


def test_refetch_waste(spark, tables):
    path, m = tables
    per = defaultdict(lambda: [0, set(), 0])
    for c in m.unique_captures:
        a = per[(c["crawl_id"], c["kind"])]
        a[0] += 1
        a[1].add(c["url"])
        a[2] += c["attempt"] > 1
    loaded = Counter((k[0], c["kind"]) for k, c in m.chosen.items())
    want = [(*k, a[0], len(a[1]), a[2], loaded.get(k, 0), a[0] / len(a[1])) for k, a in per.items()]
    assert_same(jobs.refetch_waste(spark, path), want)


def test_card_issues(spark, tables):
    path, m = tables
    got = {r[:5]: (r[5], set(r[6])) for r in spark_rows(jobs.card_issues(spark, path))}
    for c in m.card_rows:
        codes = got.get(c["key"], (None, set()))[1]
        d = m.details.get((c["key"][0], c["detail_url"])) if c["detail_url"] else None
        assert ("detail_missing" in codes) == (d is None)
        assert ("missing_image" in codes) == (c["gender"] is None)
        assert ("bad_address" in codes) == (c["clinic_street"] is not None and c["clinic_locality"] is None)
        assert ("sub_overflow" in codes) == (c["sub_specialities"] is not None and len(c["sub_specialities"]) > 4)
        if d is not None:
            assert ("language_overflow" in codes) == (len(d["languages"]) > 8)
            assert ("short_group" in codes) == (d["cells"] % 3 != 0)
            assert ("bad_licence" in codes) == (d["licence_number"] in (None, 0))
        assert (c["key"] in got) == bool(codes)


def test_build_all_tables(spark, tables, scratch):
    path, m = tables
    counts = {r["table"]: r["rows"] for r in jobs.build_all_tables(spark, path, os.path.join(scratch, "all")).collect()}
    assert counts == {
        "searches": len(m.searches),
        "cards": len(m.cards),
        "details": len(m.details),
        "schedule": len(m.schedule),
        "snapshot": len(m.cards),
    }
