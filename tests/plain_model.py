"""A plain-Python model of the directory jobs, for checking the Spark jobs.

It reads the input tables with pyarrow and computes the same results with
dicts and loops, one rule at a time, straight from the job descriptions.
Only element selection is shared with the library (it is tested on its own
in ``test_html.py``).  It is meant for small tables.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import cached_property

import pyarrow.parquet as pq

from pagesift import profile as P
from pagesift.functions.html import parse_html

ORIGIN = "https://directory.example"
PREFIX = "https://directory.example/heb/doctors?SearchText="
HEADER = "לא נמצאו רופאים"
FEMALE = "/media/avatar-f.svg?v=7c1e"
DAYS = {"א": "Sunday", "ב": "Monday", "ג": "Tuesday", "ד": "Wednesday", "ה": "Thursday", "ו": "Friday", "ש": "Saturday"}
INT_RE = re.compile(r"[+-]?[0-9]+\Z")
BIGINT = (-(2**63), 2**63 - 1)


def read(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def cut(s, a, b=0):
    if s is None:
        return None
    n = max(len(s) - a - b, 0)
    return s[a:a + n]


# Characters with the Unicode White_Space property.
WS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
TOKEN_RE = re.compile(f"[^{WS}]+")
STRIP_RE = re.compile(f"^[{WS}]+|[{WS}]+\\Z")


def ustrip(s):
    return STRIP_RE.sub("", s) if s is not None else None


def as_int(s, lo=BIGINT[0], hi=BIGINT[1]):
    if s is None or not INT_RE.match(s):
        return None
    v = int(s)
    return v if lo <= v <= hi else None


def term(s):
    return ustrip(s)


class Model:
    def __init__(self, tables_dir):
        self.dir = tables_dir
        self.captures = read(tables_dir, "captures")
        self.crawls = read(tables_dir, "crawls")
        self.localities = read(tables_dir, "localities")
        self.specialities = read(tables_dir, "specialities")
        self.given = read(tables_dir, "given_name_scores")
        self.family = read(tables_dir, "family_name_scores")

    # -- captures ---------------------------------------------------------
    @cached_property
    def docs(self):
        """capture_id -> parsed page values (None for null html)."""
        out = {}
        for c in self.captures:
            if c["capture_id"] in out:
                continue
            if c["html"] is None:
                out[c["capture_id"]] = None
                continue
            doc = parse_html(c["html"])
            sels = P.DETAIL_PAGE if c["kind"] == "detail" else P.RESULT_PAGE
            out[c["capture_id"]] = {s.name: doc.select(s) for s in sels}
        return out

    def is_loaded(self, c):
        d = self.docs[c["capture_id"]]
        if d is None:
            return False
        if c["kind"] == "detail":
            return d["licence"] is not None
        if c["kind"] == "results":
            return d["tooltip"] is not None
        if c["kind"] == "search":
            return d["tooltip"] is not None or d["h1"] == HEADER
        return False

    @cached_property
    def unique_captures(self):
        seen = {}
        for c in self.captures:
            seen.setdefault(c["capture_id"], c)
        return list(seen.values())

    @cached_property
    def chosen(self):
        """(crawl_id, url) -> chosen capture row."""
        best = {}
        for c in self.unique_captures:
            if not self.is_loaded(c):
                continue
            k = (c["crawl_id"], c["url"])
            if k not in best or (c["captured_at"], c["capture_id"]) < (best[k]["captured_at"], best[k]["capture_id"]):
                best[k] = c
        return best

    @cached_property
    def tries(self):
        t = defaultdict(set)
        for c in self.captures:
            t[(c["crawl_id"], c["url"])].add(c["capture_id"])
        return {k: len(v) for k, v in t.items()}

    def first_loaded_captures(self):
        return [
            (k[0], k[1], c["capture_id"], c["kind"], c["attempt"], c["captured_at"], self.tries[k])
            for k, c in self.chosen.items()
        ]

    # -- searches ---------------------------------------------------------
    @cached_property
    def searches(self):
        locs, specs = {}, {}
        for r in self.localities:
            locs[(r["crawl_id"], r["ord"])] = r["locality"]
        for r in self.specialities:
            specs[(r["crawl_id"], r["ord"])] = r["speciality"]
        out = []
        for (crawl, lo), loc in locs.items():
            for (crawl2, so), spec in specs.items():
                if crawl2 != crawl:
                    continue
                url = PREFIX + spec + " ב" + loc
                c = self.chosen.get((crawl, url))
                row = dict(crawl_id=crawl, loc_ord=lo, spec_ord=so, locality=loc, speciality=spec, search_url=url,
                           status="pending", searched_at=None, page_count=None, radius=None, total_text=None,
                           own_count_text=None, doc=None)
                if c is not None:
                    d = self.docs[c["capture_id"]]
                    row["searched_at"] = c["captured_at"]
                    row["doc"] = d
                    row["status"] = "failed" if d["h1"] == HEADER else "ok"
                    if row["status"] == "ok":
                        pt = d["page_text"]
                        row["page_count"] = 1 if pt is None else as_int(ustrip(cut(pt, 7, 7)), -(2**31), 2**31 - 1)
                        row["radius"] = d["tooltip"]
                        row["total_text"] = cut(d["h1"], 5, 20)
                        row["own_count_text"] = cut(d["active_tab"], 0, 11)
                out.append(row)
        return out

    def result_pages(self):
        out = []
        for s in self.searches:
            if s["status"] != "ok":
                continue
            n = s["page_count"] if s["page_count"] is not None else 1
            link = s["doc"]["link"]["href"] if s["doc"]["link"] else None
            has = link is not None and "PageNumber=1" in link
            key = (s["crawl_id"], s["loc_ord"], s["spec_ord"])
            out.append((*key, 1, s["search_url"], not has))
            if has and n > 1:
                for p in range(2, n + 1):
                    out.append((*key, p, link.replace("PageNumber=1", f"PageNumber={p}"), False))
        return out

    # -- cards ------------------------------------------------------------
    @cached_property
    def cards(self):
        """One dict per card with the raw card values and its key."""
        out = []
        for (crawl, lo, so, page_no, url, _) in self.result_pages():
            c = self.chosen.get((crawl, url))
            if c is None:
                continue
            d = self.docs[c["capture_id"]]
            for i, card in enumerate(d["cards"] or []):
                out.append(dict(key=(crawl, lo, so, page_no, i + 1), card=card))
        return out

    def explode_cards(self):
        rows = []
        for c in self.cards:
            a = c["card"]["anchor"]
            href = a["href"] if a else None
            rows.append((*c["key"], ORIGIN + href if href is not None else None, c["card"]["heading"]))
        return rows

    @staticmethod
    def names(heading):
        if heading is None:
            return None, None, None, None
        if " " in heading:
            title, full = heading.split(" ", 1)
        else:
            title, full = heading, None
        toks = TOKEN_RE.findall(full) if full is not None else []
        fam = toks[0] if toks else None
        giv = toks[-1] if toks else None
        return title, full, fam, giv

    @staticmethod
    def gender(card):
        av = card["avatar"]
        if av is None:
            return None
        return 2 if av["src"] == FEMALE else 0

    @staticmethod
    def address(card):
        sec = next((s for s in card["sections"] if "כתובת" in s["text"]), None)
        if sec is None or sec["address"] is None:
            return None, None
        parts = sec["address"].split(",")
        if len(parts) == 1:
            return parts[0], None
        return parts[0], parts[1][1:]

    @staticmethod
    def appointment(card):
        s = card["appointment"]
        if not s:
            return None, None
        return s[:7], s[8:]

    @staticmethod
    def specialities_of(card):
        secs = card["sections"]
        main = list(secs[0]["items"]) if len(secs) >= 1 else None
        sub = [x if x != "" else None for x in secs[1]["items"]] if len(secs) >= 2 else None
        return main, sub

    def effective(self, lookup):
        best = {}
        for r in lookup:
            if r["gender"] is None or r["name"] is None:
                continue
            k = (r["gender"], r["name"])
            if k not in best or r["ord"] < best[k][0]:
                best[k] = (r["ord"], r["prob"])
        return {k: v[1] for k, v in best.items()}

    @cached_property
    def card_rows(self):
        g, f = self.effective(self.given), self.effective(self.family)
        out = []
        for c in self.cards:
            card = c["card"]
            a = card["anchor"]
            href = a["href"] if a else None
            title, full, fam, giv = self.names(card["heading"])
            gender = self.gender(card)
            street, loc = self.address(card)
            dow, date = self.appointment(card)
            main, sub = self.specialities_of(card)
            out.append(dict(
                key=c["key"], detail_url=ORIGIN + href if href is not None else None, heading=card["heading"],
                title=title, full_name=full, family_name=fam, given_name=giv, gender=gender,
                clinic_street=street, clinic_locality=loc, next_spot_dow=dow, next_spot_date=date,
                main_specialities=main, sub_specialities=sub,
                given_score=g.get((gender, giv)) if gender is not None and giv is not None else None,
                family_score=f.get((gender, fam)) if gender is not None and fam is not None else None,
            ))
        return out

    # -- details ----------------------------------------------------------
    @cached_property
    def details(self):
        out = {}
        for (crawl, url), c in self.chosen.items():
            if c["kind"] != "detail":
                continue
            d = self.docs[c["capture_id"]]
            text = d["licence"][11:]
            body = text[2:] if "1-" in text else text
            body = ustrip(body)
            if INT_RE.match(body):
                v = int(body)
                num = v if BIGINT[0] <= v <= BIGINT[1] else None
            else:
                num = 0
            masked = None if num is None else num * 4289
            if masked is not None and not (BIGINT[0] <= masked <= BIGINT[1]):
                masked = None
            cells = d["dialog"]["cells"] if d["dialog"] else []
            edu = []
            for i in range(0, len(cells), 3):
                grp = [cells[j] if j < len(cells) else None for j in range(i, i + 3)]
                edu.append(tuple(x if x != "" else None for x in grp))
            out[(crawl, url)] = dict(
                capture_id=c["capture_id"], captured_at=c["captured_at"], licence_text=text, licence_number=num,
                masked_id=masked, fee=d["fee"][12:] if d["fee"] is not None else None,
                own_clinic=bool(d["branch_icon"]),
                languages=[x[:-1] if x.endswith(",") else x for x in d["languages"]],
                education=edu, cells=len(cells), timetable=d["timetable"],
            )
        return out

    @cached_property
    def schedule(self):
        out = []
        for (crawl, url), det in self.details.items():
            last = None
            counts = defaultdict(int)
            for row_no, row in enumerate(det["timetable"][1:], start=1):
                cells = row["cells"]

                def cell(i):
                    return cells[i] if i < len(cells) else None

                raw = cell(0)
                label = raw[:-2] if raw is not None and len(raw) >= 2 else ("" if raw is not None else None)
                if label:
                    last = label
                resolved = last if last is not None else "א"
                counts[resolved] += 1

                def tcell(v):
                    return None if v is None or v.strip(",") == "----" else v

                comment = cell(4)
                out.append(dict(
                    crawl_id=crawl, detail_url=url, row_no=row_no, day_label=label, day=DAYS.get(resolved),
                    slot=counts[resolved], frm=tcell(cell(1)), until=tcell(cell(2)), frequency=tcell(cell(3)),
                    comment=None if comment == " " else comment,
                ))
        return out

    # -- helpers ----------------------------------------------------------
    @cached_property
    def search_by_key(self):
        return {(s["crawl_id"], s["loc_ord"], s["spec_ord"]): s for s in self.searches}

    @cached_property
    def started(self):
        return {c["crawl_id"]: c["started_at"] for c in self.crawls}


def minutes(v):
    m = re.match(r"([0-9]{2}):([0-9]{2}),?\Z", v or "")
    if not m or int(m.group(1)) > 23 or int(m.group(2)) > 59:
        return None
    return int(m.group(1)) * 60 + int(m.group(2))
