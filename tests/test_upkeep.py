"""Jobs that look after the collected directory, against the plain-Python model:
backfills, the archive of page bodies, the provider register, layout changes,
appointments elsewhere, reception gaps, address variants and alerts."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pagesift import streaming
from pagesift.operators import addresses
from pagesift.plans import archive, jobs
from pagesift.functions.html import parse_html
from pagesift.sources import tables as src
from pagesift.streaming import alerts
from plain_model import HEADER, Model, minutes, read, term
from test_jobs import assert_same, spark_rows


class LaterModel(Model):
    """The model over captures and the given later captures of other ids."""

    def __init__(self, tables_dir, later):
        super().__init__(tables_dir)
        known = {c["capture_id"] for c in self.captures}
        self.captures = self.captures + [c for c in later if c["capture_id"] not in known]


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.1"])
def tables(request):
    from conftest import data_root

    path = os.path.join(data_root(), request.param)
    return path, Model(path)


def pending(m):
    needed = {(s["crawl_id"], s["search_url"]) for s in m.searches}
    needed |= {(p[0], p[4]) for p in m.result_pages() if p[3] > 1}
    needed |= {(c["key"][0], c["detail_url"]) for c in m.card_rows if c["detail_url"] is not None}
    return [k for k in needed if k not in m.chosen]


def valid_recaptures(path, m):
    return [
        c for c in read(path, "recaptures")
        if c["capture_id"] is not None and c["kind"] in ("search", "results", "detail") and (c["url"] or "").startswith("https://")
        and (c["attempt"] or 0) >= 1 and c["stored_at"] and c["captured_at"] and c["stored_at"] >= c["captured_at"] and c["crawl_id"] in m.started
    ]


def files_of(folder):
    """Data files and when they were written."""
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_archive(spark, tables, scratch):
    path, m = tables
    uses = defaultdict(list)
    for c in m.unique_captures:
        if c["html"] is not None:
            uses[c["html"][max(c["html"].find("<body"), 0):]].append(c)
    want = [
        (hashlib.sha256(b.encode()).hexdigest(), len(b), len(cs), len({c["url"] for c in cs}), len({c["crawl_id"] for c in cs}),
         min(c["captured_at"] for c in cs), max(c["captured_at"] for c in cs))
        for b, cs in uses.items()
    ]
    base = os.path.join(scratch, "archive")
    captures = src.read_captures(spark, path)
    # The captures arrive in two parts, the second of which repeats some of the first.
    archive.archive_captures(spark, captures.where("capture_id % 3 = 0"), base)
    assert_same(jobs.archive_page_bodies(spark, path, base), want)
    stored = files_of(f"{base}/bodies")
    assert_same(jobs.archive_page_bodies(spark, path, base), want)
    assert spark.read.parquet(f"{base}/bodies").count() == len(want) and stored.items() <= files_of(f"{base}/bodies").items()
    back = archive.arc.restored_captures(spark.read.parquet(f"{base}/bodies"), spark.read.parquet(f"{base}/captures"))
    columns = [f.name for f in src.CAPTURES_SCHEMA]
    assert_same(back, [tuple(c[k] for k in columns) for c in m.unique_captures], columns)


def test_archive_notices_damage(spark):
    pages = archive.arc.split_pages(spark.createDataFrame([(1, "<head><body>x"), (2, ""), (3, None)], "capture_id long, html string"))
    bodies, mapped = archive.arc.distinct_bodies(pages), archive.arc.body_map(pages)
    assert archive.arc.damaged_captures(bodies, mapped).count() == 0
    worse = bodies.withColumn("body", F.concat("body", F.lit("!")))
    assert sorted(r.capture_id for r in archive.arc.damaged_captures(worse, mapped).collect()) == [1, 2]


def clusters(m):
    """Each page's smallest page with the same licence, or name and address, over any chain."""
    pages = {k[1] for k in m.details} | {c["detail_url"] for c in m.card_rows if c["detail_url"] is not None}
    links = defaultdict(set)
    for (_, url), d in m.details.items():
        if d["licence_number"]:
            links[d["licence_number"]].add(url)
    for c in m.card_rows:
        address = (c["full_name"], c["clinic_street"], c["clinic_locality"])
        if c["detail_url"] is not None and None not in address:
            links[address].add(c["detail_url"])
    least = {p: p for p in pages}
    changed = True
    while changed:
        changed = False
        for group in links.values():
            low = min(least[p] for p in group)
            for p in group:
                if least[p] != low:
                    least[p], changed = low, True
    return least


def test_provider_register(spark, tables):
    path, _ = tables
    m = LaterModel(path, read(path, "recaptures"))
    cluster = clusters(m)
    entries = defaultdict(lambda: [set() for _ in range(7)])
    for url, c in cluster.items():
        entries[c][0].add(url)
    for (crawl, url), d in m.details.items():
        e = entries[cluster[url]]
        e[1] |= {d["licence_number"]} - {0, None}
        e[5].update(d["languages"])
        e[6].add(m.started.get(crawl))
    for c in m.card_rows:
        if c["detail_url"] is not None:
            e = entries[cluster[c["detail_url"]]]
            e[2].add(c["full_name"])
            e[3].add((c["clinic_street"], c["clinic_locality"]))
            e[4].update(c["main_specialities"] or [])
            e[6].add(m.started.get(c["key"][0]))
    first = lambda clinic: [(part is not None, part or "") for part in clinic]
    want = [
        (cid, sorted(pages), sorted(licences), sorted(names - {None}), sorted(clinics - {(None, None)}, key=first),
         sorted(specialities - {"", None}), sorted(languages - {None}), min(seen - {None}), max(seen - {None}))
        for cid, (pages, licences, names, clinics, specialities, languages, seen) in entries.items()
    ]
    assert_same(jobs.provider_register(spark, path), want)


TOKENS = {
    "search": "tooltip-inner pageText docResualtWrap docPropTitle sectionDoc closestAppointMentText fundActive".split(),
    "results": "tooltip-inner pageText docResualtWrap docPropTitle sectionDoc closestAppointMentText".split(),
    "detail": "t_G_11_BF secondDiv languages ConsultCosts branchIcon ActivityTimeRow ActivityTimeCol".split(),
}
OTHERS = {"search": {"h1": r"<h1\b", "link": r"<link\b[^>]*\bhref="}, "results": {}, "detail": {"dialog": r"<[^>]*\brole=\"dialog\""}}


def test_markup_drift(spark, tables):
    """Against tests on the page text itself."""
    path, m = tables
    found, failed = defaultdict(set), set()
    for c in m.unique_captures:
        if c["crawl_id"] not in m.started or c["kind"] not in TOKENS:
            continue
        key, html = (c["crawl_id"], c["kind"], c["url"]), c["html"] or ""
        classes = {w for value in re.findall(r'<[^>]*\bclass="([^"]*)"', html) for w in value.split()}
        found[key] |= classes & set(TOKENS[c["kind"]]) | {n for n, p in OTHERS[c["kind"]].items() if re.search(p, html)}
        if re.search(rf"<h1\b[^>]*>{HEADER}</h1>", html):
            failed.add(key)
    shares = {}
    for kind in TOKENS:
        for crawl in m.started:
            keys = [k for k in found if k[:2] == (crawl, kind) and k not in failed]
            for e in [*TOKENS[kind], *OTHERS[kind]] if keys else ():
                shares[crawl, kind, e] = (len(keys), sum(e in found[k] for k in keys))
    want = []
    for (crawl, kind, e), (requests, n) in shares.items():
        earlier = [c for c in m.started if (m.started[c], c) < (m.started[crawl], crawl) and (c, kind, e) in shares]
        last = max(earlier, key=lambda c: (m.started[c], c), default=None)
        before = shares[last, kind, e][1] / shares[last, kind, e][0] if last is not None else None
        want.append((crawl, kind, e, requests, n, n / requests, before, None if before is None else n / requests - before))
    assert_same(jobs.markup_drift(spark, path), want)


def card_date(text):
    found = re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{2})", text or "")
    try:
        return found and dt.date(2000 + int(found[3]), int(found[2]), int(found[1]))
    except ValueError:
        return None


def pair_of(m, key):
    s = m.search_by_key[key[:3]]
    return key[0], term(s["locality"]), term(s["speciality"])


def test_earlier_elsewhere(spark, tables):
    path, m = tables
    soonest = {pair_of(m, (s["crawl_id"], s["loc_ord"], s["spec_ord"])): None for s in m.searches}
    for c in m.card_rows:
        pair, date = pair_of(m, c["key"]), card_date(c["next_spot_date"])
        if date and (soonest[pair] is None or date < soonest[pair]):
            soonest[pair] = date
    want = []
    for (crawl, loc, spec), date in soonest.items():
        others = [(d, l) for (c, l, s), d in soonest.items() if (c, s) == (crawl, spec) and l != loc and d]
        best = min((d for d, _ in others), default=None)
        want.append((crawl, loc, spec, date, best, sorted(l for d, l in others if d == best), (date - best).days if date and best else None))
    assert_same(jobs.earlier_elsewhere(spark, path), want)


def test_reception_gaps(spark, tables):
    """Against a count of every minute of the week."""
    path, m = tables
    hours = defaultdict(list)
    for r in m.schedule:
        start, end = minutes(r["frm"]), minutes(r["until"])
        if r["day"] is not None and start is not None and end is not None and end > start:
            hours[r["crawl_id"], r["detail_url"]].append((r["day"], start, end))
    busy = defaultdict(lambda: defaultdict(lambda: bytearray(1440)))
    for c in m.card_rows:
        if (c["key"][0], c["detail_url"]) in m.details:
            week = busy[pair_of(m, c["key"])]
            for day, start, end in hours[c["key"][0], c["detail_url"]]:
                week[day][start:end] = b"\1" * (end - start)
    clock = lambda t: f"{t // 60:02}:{t % 60:02}"
    want = [
        (*pair, day, clock(g.start()), clock(g.end()), g.end() - g.start())
        for pair, week in busy.items() for day in ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
        for g in re.finditer(b"\0+", bytes(week[day]))
    ]
    assert_same(jobs.reception_gaps(spark, path), want)


def variants(known):
    """All pairs of addresses, compared one by one."""
    known = sorted(known.items())
    describe = lambda a: (t := f"{a[0]} {a[1]}".lower(), re.sub("[^0-9]", "", t), {t[k:k + 2] for k in range(len(t) - 1)})
    facts = [(a, n, *describe(a)[1:]) for a, n in known]
    for k, (a, n, digits, pieces) in enumerate(facts):
        for b, o, others, more in facts[k + 1:]:
            if digits == others and pieces and 4 * len(pieces & more) >= 3 * len(pieces | more):
                yield (*a, *b, len(pieces & more) / len(pieces | more), n, o)


def test_address_variants(spark, tables):
    path, m = tables
    pages = defaultdict(set)
    for c in m.card_rows:
        if c["clinic_street"] is not None and c["clinic_locality"] is not None:
            pages[c["clinic_street"], c["clinic_locality"]] |= {c["detail_url"]} - {None}
    assert_same(jobs.address_variants(spark, path), variants({a: len(p) for a, p in pages.items()}))


def test_address_variants_on_built_rows(spark):
    """Made-up addresses that differ in case, blanks or letters, and very short ones."""
    known = {(s + x, l): 1 for s in ("Oak Lane 1", "oak lane 1", "Oak  Lane 1", "Oaks Lane 12", "Elm Row") for x in ("", "a", " b") for l in ("Northtown", "Nothtown", "")}
    known |= {("", ""): 1, ("", "x"): 1, ("X", ""): 1}
    cards = spark.createDataFrame([(s, l, f"https://{k}") for k, (s, l) in enumerate(known)], "clinic_street string, clinic_locality string, detail_url string")
    assert_same(addresses.address_variants(cards), variants(known))


def test_addresses_that_share_a_number_are_not_all_compared(spark):
    """Made-up streets with one number: keys are shared by few, however rare the number is elsewhere."""
    draw = random.Random(5)
    word = lambda n: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    texts = [f"{word(8)} 175 {word(8)}" for _ in range(400)] + [f"{word(8)} {word(8)}" for _ in range(4000)]
    rows = [(k, re.sub("[^0-9]", "", t), sorted({t[i:i + 2] for i in range(len(t) - 1)})) for k, t in enumerate(texts)]
    keyed = addresses.rare_pairs(spark.createDataFrame(rows, "id bigint, digits string, pieces array<string>"))
    assert keyed.select("id").distinct().count() == len(rows)
    assert keyed.where("id < 400").groupBy("key").count().agg(F.max("count")).first()[0] < 20


def on_time(m):
    return [c for c in m.unique_captures if c["stored_at"] - c["captured_at"] <= dt.timedelta(hours=2)]


def test_stream_missing_details(spark, tables):
    path, m = tables
    loads = defaultdict(list)
    for c in on_time(m):
        if c["kind"] == "detail" and m.is_loaded(c):
            loads[c["crawl_id"], c["url"]].append(c["captured_at"])
    want = set()
    for c in on_time(m):
        if c["kind"] == "detail" or m.docs[c["capture_id"]] is None:
            continue
        for card in m.docs[c["capture_id"]]["cards"] or []:
            if card["anchor"] and card["anchor"]["href"] is not None:
                url, listed = "https://directory.example" + card["anchor"]["href"], c["captured_at"]
                if not any(listed <= t <= listed + dt.timedelta(minutes=15) for t in loads[c["crawl_id"], url]):
                    want.add((c["capture_id"], url, c["crawl_id"], listed))
    assert_same(streaming.stream_missing_details(spark, path), want)


def silences(started, finished, times):
    """Each sign of life against the next one."""
    half = dt.timedelta(minutes=30)
    signs = sorted({started, *times})
    for sign, following in zip(signs, [*signs[1:], None]):
        if (following is None or following > sign + half) and not (finished and finished <= sign + half):
            yield sign, following, sum(t <= sign for t in times)


def test_stream_silent_crawls(spark, tables):
    path, m = tables
    times = defaultdict(list)
    for c in on_time(m):
        times[c["crawl_id"]].append(c["captured_at"])
    want = [(c["crawl_id"], *s) for c in m.crawls for s in silences(c["started_at"], c["finished_at"], times[c["crawl_id"]])]
    assert_same(streaming.stream_silent_crawls(spark, path), want)


def test_silences_on_built_times(spark):
    """Made-up crawls with gaps around half an hour, and starts between captures."""
    rng = random.Random(4)
    zero = dt.datetime(2026, 3, 1)
    at = lambda m: zero + dt.timedelta(minutes=m)
    crawls, slots, want = [], [], []
    for crawl in range(40):
        minutes_ = sorted(rng.sample(range(400), rng.randrange(12)))
        start, end = at(rng.randrange(60)), rng.choice([None, at(rng.randrange(450))])
        crawls.append((crawl, start, end))
        for slot in {m // 10 for m in minutes_}:
            inside = [m for m in minutes_ if m // 10 == slot]
            slots.append((crawl, at(inside[0]), at(inside[-1]), len(inside)))
        want += [(crawl, *s) for s in silences(start, end, [at(m) for m in minutes_])]
    found = alerts.silences(
        spark.createDataFrame(slots, "crawl_id long, first timestamp_ntz, last timestamp_ntz, n long"),
        spark.createDataFrame(crawls, "crawl_id long, started_at timestamp_ntz, finished_at timestamp_ntz"),
    )
    assert_same(found, want)
