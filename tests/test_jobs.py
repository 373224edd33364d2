"""The Spark jobs against the plain-Python model, on small and odd tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from plain_model import Model, minutes, term
from pagesift.operators.snapshot import NUMERIC_WIDE, wide_column_names
from pagesift.plans import jobs
from pagesift.profile import NO_LABEL, YES_LABEL

TABLE_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request):
    from conftest import data_root

    path = os.path.join(data_root(), request.param)
    return path, Model(path)


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, tuple):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def model_rows(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(df, expected, cols=None):
    got = spark_rows(df, cols)
    want = model_rows(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"


def test_first_loaded_captures(spark, tables):
    path, m = tables
    assert_same(jobs.first_loaded_captures(spark, path), m.first_loaded_captures(),
                ["crawl_id", "url", "capture_id", "kind", "attempt", "captured_at", "tries"])


def test_build_searches(spark, tables):
    path, m = tables
    cols = ["crawl_id", "loc_ord", "spec_ord", "locality", "speciality", "search_url", "status", "searched_at",
            "page_count", "radius", "total_text", "own_count_text"]
    assert_same(jobs.build_searches(spark, path), [tuple(s[c] for c in cols) for s in m.searches], cols)


def test_failed_searches(spark, tables):
    path, m = tables
    want = [(s["crawl_id"], s["loc_ord"], s["spec_ord"], s["locality"], s["speciality"], s["searched_at"])
            for s in m.searches if s["status"] == "failed"]
    assert_same(jobs.failed_searches(spark, path), want)


def test_result_page_urls(spark, tables):
    path, m = tables
    assert_same(jobs.result_page_urls(spark, path), m.result_pages())


def test_explode_cards(spark, tables):
    path, m = tables
    assert_same(jobs.explode_cards(spark, path), m.explode_cards())


CARD_FIELDS = ["detail_url", "heading", "title", "full_name", "family_name", "given_name", "gender", "clinic_street",
               "clinic_locality", "next_spot_dow", "next_spot_date", "main_specialities", "sub_specialities",
               "given_score", "family_score"]
KEY = ["crawl_id", "loc_ord", "spec_ord", "page_no", "position"]


def test_build_cards(spark, tables):
    path, m = tables
    want = [(*c["key"], *[c[f] for f in CARD_FIELDS]) for c in m.card_rows]
    assert_same(jobs.build_cards(spark, path), want, KEY + CARD_FIELDS)


DETAIL_FIELDS = ["capture_id", "licence_text", "licence_number", "masked_id", "fee", "own_clinic", "languages",
                 "education"]


def test_build_details(spark, tables):
    path, m = tables
    want = [(k[0], k[1], *[d[f] for f in DETAIL_FIELDS]) for k, d in m.details.items()]
    assert_same(jobs.build_details(spark, path), want, ["crawl_id", "detail_url"] + DETAIL_FIELDS)


def test_build_schedule(spark, tables):
    path, m = tables
    cols = ["crawl_id", "detail_url", "row_no", "day_label", "day", "slot", "from", "until", "frequency", "comment"]
    want = [(r["crawl_id"], r["detail_url"], r["row_no"], r["day_label"], r["day"], r["slot"], r["frm"],
             r["until"], r["frequency"], r["comment"]) for r in m.schedule]
    assert_same(jobs.build_schedule(spark, path), want, cols)


def test_weekly_reception_hours(spark, tables):
    path, m = tables
    agg = {k: [0, 0, 0] for k in m.details}
    for r in m.schedule:
        a = agg[(r["crawl_id"], r["detail_url"])]
        a[0] += 1
        s, e = minutes(r["frm"]), minutes(r["until"])
        if r["day"] is not None and s is not None and e is not None and e > s:
            a[1] += 1
            a[2] += e - s
    want = [(k[0], k[1], a[0], a[1], a[2] / 60.0) for k, a in agg.items()]
    assert_same(jobs.weekly_reception_hours(spark, path), want)


def test_snapshot_row_numbers(spark, tables):
    path, m = tables
    by_crawl = defaultdict(list)
    for c in m.cards:
        by_crawl[c["key"][0]].append(c["key"])
    want = []
    for keys in by_crawl.values():
        for i, k in enumerate(sorted(keys), start=1):
            want.append((*k, i))
    assert_same(jobs.snapshot_row_numbers(spark, path), want)


def test_provider_listings_and_top(spark, tables):
    path, m = tables
    per_page = Counter((c["key"][:3], c["key"][3]) for c in m.cards)
    before = {}
    for (search, page) in per_page:
        before[(search, page)] = sum(n for (s2, p2), n in per_page.items() if s2 == search and p2 < page)
    agg = defaultdict(lambda: [set(), 0, None])
    for c in m.explode_cards():
        if c[5] is None:
            continue
        a = agg[(c[0], c[5])]
        a[0].add((c[1], c[2]))
        a[1] += 1
        rank = before[(c[:3], c[3])] + c[4]
        a[2] = rank if a[2] is None else min(a[2], rank)
    want = [(k[0], k[1], len(a[0]), a[1], a[2]) for k, a in agg.items()]
    assert_same(jobs.provider_listings(spark, path), want)
    top = []
    by_crawl = defaultdict(list)
    for (crawl, url, s, n, _) in want:
        by_crawl[crawl].append((-s, -n, url, s, n))
    for crawl, rows in by_crawl.items():
        for i, r in enumerate(sorted(rows)[:20], start=1):
            top.append((crawl, i, r[2], r[3], r[4]))
    assert_same(jobs.top_listed_providers(spark, path), top)


def test_pending_urls_and_health(spark, tables):
    path, m = tables
    needed = {}
    for s in m.searches:
        needed.setdefault((s["crawl_id"], s["search_url"]), "search")
    for r in m.result_pages():
        if r[3] > 1:
            needed.setdefault((r[0], r[4]), "results")
    for c in m.explode_cards():
        if c[5] is not None:
            needed.setdefault((c[0], c[5]), "detail")
    want = [(k[0], k[1], kind, m.tries.get(k, 0)) for k, kind in needed.items() if k not in m.chosen]
    assert_same(jobs.pending_urls(spark, path), want)
    health = []
    for cr in m.crawls:
        cid = cr["crawl_id"]
        ss = [s for s in m.searches if s["crawl_id"] == cid]
        health.append((
            cid, cr["started_at"], cr["finished_at"], len(ss),
            sum(s["status"] == "ok" for s in ss), sum(s["status"] == "failed" for s in ss),
            sum(s["status"] == "pending" for s in ss),
            len({c["capture_id"] for c in m.captures if c["crawl_id"] == cid}),
            sum(1 for k in m.chosen if k[0] == cid), sum(1 for w in want if w[0] == cid),
            sum(1 for c in m.cards if c["key"][0] == cid),
        ))
    assert_same(jobs.crawl_health(spark, path), health)


def test_cards_with_details(spark, tables):
    path, m = tables
    want = []
    for c in m.card_rows:
        d = m.details.get((c["key"][0], c["detail_url"])) if c["detail_url"] is not None else None
        if d is None:
            want.append((*c["key"], c["detail_url"], None, None, None, None, None, True))
        else:
            want.append((*c["key"], c["detail_url"], d["licence_number"], d["masked_id"], d["fee"], d["own_clinic"],
                         d["languages"], False))
    assert_same(jobs.cards_with_details(spark, path), want)


def test_fee_summary_and_quantiles(spark, tables):
    import re

    path, m = tables
    rows = set()
    for c in m.card_rows:
        d = m.details.get((c["key"][0], c["detail_url"]))
        if c["detail_url"] is None or d is None:
            continue
        rows.add((c["key"][0], c["detail_url"], term(m.search_by_key[c["key"][:3]]["speciality"])))
    by_spec = defaultdict(list)
    for crawl, url, spec in rows:
        fee = m.details[(crawl, url)]["fee"]
        mt = re.search(r"[0-9]+", fee) if fee is not None else None
        by_spec[spec].append(int(mt.group(0)) if mt else None)
    want = []
    for spec, vals in by_spec.items():
        v = [x for x in vals if x is not None]
        want.append((spec, len(vals), len(v), min(v) if v else None, max(v) if v else None,
                     sum(v) / len(v) if v else None))
    assert_same(jobs.fee_summary_by_speciality(spark, path), want)
    got = {r["speciality"]: r for r in jobs.approx_fee_quantiles(spark, path).collect()}
    for spec, vals in by_spec.items():
        v = sorted(x for x in vals if x is not None)
        if not v:
            assert spec not in got
            continue
        n = len(v)
        r = got[spec]
        assert r["n"] == n
        for q, col in ((0.5, "fee_p50"), (0.9, "fee_p90")):
            target = math.ceil(q * n)
            tol = max(0.01 * n, 1)
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_approx_distinct_providers(spark, tables):
    path, m = tables
    exact = defaultdict(set)
    for c in m.explode_cards():
        if c[5] is not None:
            s = m.search_by_key[c[:3]]
            exact[(c[0], term(s["locality"]))].add(c[5])
    got = {(r["crawl_id"], r["locality"]): r["providers_approx"] for r in jobs.approx_distinct_providers(spark, path).collect()}
    assert set(got) == set(exact)
    for k, urls in exact.items():
        assert abs(got[k] - len(urls)) <= max(0.05 * len(urls), 1)


def test_sample_is_reproducible_and_sized(spark, tables):
    path, m = tables
    a = spark_rows(jobs.sample_cards_for_review(spark, path, seed=11))
    b = spark_rows(jobs.sample_cards_for_review(spark, path, seed=11))
    assert a == b
    keys = {c[:5] for c in m.explode_cards()}
    assert all(r[:5] in keys for r in a)
    per_spec = Counter(term(m.search_by_key[c["key"][:3]]["speciality"]) for c in m.cards)
    got = Counter(r[6] for r in a)
    for spec, c in per_spec.items():
        assert abs(got.get(spec, 0) - 0.01 * c) <= 4 * math.sqrt(0.0099 * c) + 1


def test_education_and_language_slots(spark, tables):
    path, m = tables
    want = []
    for k, d in m.details.items():
        langs = d["languages"]
        want.append((k[0], k[1], *[langs[i] if i < len(langs) else None for i in range(8)], len(langs) > 8))
    assert_same(jobs.language_slots(spark, path), want)
    want = []
    for k, d in m.details.items():
        e = d["education"]
        cells = []
        for i in range(4):
            cells += list(e[i]) if i < len(e) else [None, None, None]
        want.append((k[0], k[1], *cells, len(e) > 4, d["cells"] % 3 != 0))
    assert_same(jobs.education_slots(spark, path), want)


def test_speciality_slots(spark, tables):
    path, m = tables
    fit = lambda items, n: (*[items[i] if items and i < len(items) else None for i in range(n)], len(items or ()) > n)
    assert_same(jobs.main_speciality_slots(spark, path), [(*c["key"], *fit(c["main_specialities"], 3)) for c in m.card_rows])
    assert_same(jobs.sub_speciality_slots(spark, path), [(*c["key"], *fit(c["sub_specialities"], 4)) for c in m.card_rows])


def written(value):
    """A value as text; numbers without an exponent."""
    return format(Decimal(repr(value)), "f") if isinstance(value, float) else str(value)


def wide_rows(m):
    """Every column of the wide snapshot by the plain model, in visit order."""
    slots = defaultdict(dict)
    for r in m.schedule:
        if r["day"] is not None and r["slot"] <= 3:
            for name, value in (("from", "frm"), ("until", "until"), ("frequency", "frequency"), ("comments", "comment")):
                slots[(r["crawl_id"], r["detail_url"])][f"{r['day']}_{name}_{r['slot']}"] = r[value]
    for c in sorted(m.card_rows, key=lambda c: c["key"]):
        s, page = m.search_by_key[c["key"][:3]], (c["key"][0], c["detail_url"])
        d = m.details.get(page, {})
        row = {
            "search_date": s["searched_at"].strftime("%Y-%m-%d"), "search_time": s["searched_at"].strftime("%H:%M:%S"),
            "search_speciality": s["speciality"], "search_locality": s["locality"], "search_range_(km)": s["radius"],
            "doctor_ID": d.get("masked_id"), "first_name_score": c["given_score"], "last_name_score": c["family_score"],
            "is_fund_clinic": {True: YES_LABEL, False: NO_LABEL}.get(d.get("own_clinic")), "next_spot_DOW": c["next_spot_dow"],
            "fee": d.get("fee"), "num_of_result_pages": s["page_count"], "current_page": c["key"][3], "position_in_page": c["key"][4],
            "num_of_doctors_in_search": s["total_text"], "fund_doctors_in_search": s["own_count_text"], **slots[page],
        } | {k: c[k] for k in ("title", "gender", "clinic_street", "clinic_locality", "next_spot_date")}
        for name, items in (("main_speciality", c["main_specialities"]), ("sub_speciality", c["sub_specialities"]), ("language", d.get("languages"))):
            row |= {f"{name}_{k}": v for k, v in enumerate(items or (), 1)}
        for k, entry in enumerate(d.get("education", ()), 1):
            row |= dict(zip((f"Education_{k}", f"Institution_Name_{k}", f"Education_Year_{k}"), entry))
        yield row


def test_wide_snapshot_in_every_column(spark, tables):
    path, m = tables
    names = wide_column_names()
    assert len(names) == len(set(names)) == 132
    want = [
        tuple(row.get(n) if n in NUMERIC_WIDE else "." if row.get(n) is None else written(row[n]) for n in names) for row in wide_rows(m)
    ]
    wide = jobs.directory_snapshot(spark, path)
    assert wide.columns == names
    assert dict(wide.dtypes)["num_of_result_pages"] == "bigint" and dict(wide.dtypes)["current_page"] == "string"
    assert [tuple(r) for r in wide.collect()] == want


def test_name_scores_and_unmatched(spark, tables):
    path, m = tables
    rows = spark_rows(jobs.load_name_scores(spark, path))
    valid = [r for r in rows if r[2] in (0, 1, 2)]
    assert len(valid) == len(rows)
    eff = defaultdict(list)
    for r in rows:
        eff[(r[0], r[2], r[3])].append((r[1], r[5]))
    for vals in eff.values():
        vals.sort()
        assert vals[0][1] is True and all(v[1] is False for v in vals[1:])
    keys = {"given": {(r["gender"], r["name"]) for r in m.given}, "family": {(r["gender"], r["name"]) for r in m.family}}
    counts = Counter()
    for c in m.card_rows:
        if c["gender"] is None:
            continue
        for label, name in (("given", c["given_name"]), ("family", c["family_name"])):
            if name is not None and (c["gender"], name) not in keys[label]:
                counts[(label, c["gender"], name)] += 1
    assert_same(jobs.unmatched_names(spark, path), [(*k, n) for k, n in counts.items()])
