"""Secrets in documents, including credentials that come in several parts.

Three kinds of spans count by themselves: assignments to a password-like name,
access-key identifiers and long hexadecimal strings.  Other parts of a credential
say little alone: a free-standing key-like string, a user name, an address to
connect to.  They are joined by scope, a block of lines without an empty line
between them: a weak part is reported only if the parts that complete it lie in the
same scope, however far apart.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.llm.texts import read_table

KINDS = ("assign", "access", "hex", "key", "user", "endpoint")
BASE_KINDS = KINDS[:3]
MASK = "[secret]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_KEY = re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}(?![A-Za-z0-9+/])={0,2}")
_USER = re.compile(r"""\b(?:user(?:name)?|login|client_id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.ASCII | re.IGNORECASE)
_ENDPOINT = re.compile(r"\b[a-z][a-z0-9+]{1,15}://[A-Za-z0-9.-]+(?::[0-9]{1,5})?")
_ADDRESS = re.compile(r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""")
# What names of folders and files are made of: words, then perhaps a number.
_NAME = re.compile(r"(?:[A-Z]?[a-z]{2,}|[A-Z]+)*[0-9]*")
_BLANK = re.compile(r"\n[\x20\t\r]*\n")

Span = tuple[int, int, str]


def _near(spans: list[Span], others: list[Span], blanks: list[int]) -> list[Span]:
    """The spans that have one of ``others`` in their scope.  No span reaches over an
    empty line."""
    edges: dict[int, tuple[int, int]] = {}
    for start, end, _ in others:
        scope = bisect_right(blanks, start)
        first, last = edges.get(scope, (end, start))
        edges[scope] = min(first, end), max(last, start)
    out = []
    for span in spans:
        first, last = edges.get(bisect_right(blanks, span[0]), (span[1], span[0]))
        # What overlaps the span is the span itself or a part of it.
        if first <= span[0] or last >= span[1]:
            out.append(span)
    return out


def _is_path(key: str) -> bool:
    """Whether most of a key-like string is names between slashes."""
    names = [part for part in key.rstrip("=").split("/") if _NAME.fullmatch(part)]
    return 2 * sum(map(len, names)) > len(key) - key.count("/")


def _keys(text: str) -> list[Span]:
    """Free-standing keys that are no paths and don't lie inside an address."""
    found = [m for m in _KEY.finditer(text) if not _is_path(m[0])]
    if not found:
        return []
    addresses = [m.span() for m in _ADDRESS.finditer(text)]
    inside = lambda at: (k := bisect_right(addresses, (at, len(text)))) and addresses[k - 1][1] > at
    return [(*m.span(), "key") for m in found if not inside(m.start())]


def secret_spans(text: str | None) -> list[Span]:
    """All spans (start, end, kind) in code points, by start, then kind as listed."""
    text = text or ""
    lower = text.lower()
    assign = []
    if any(hint in lower for hint in _ASSIGN_HINTS):
        assign = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    access = [(*m.span(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found = assign + access + [(*m.span(), "hex") for m in _HEX.finditer(text)]
    users = []
    if any(hint in lower for hint in ("user", "login", "client_id", "account")):
        users = [(*m.span(), "user") for m in _USER.finditer(text)]
    if access or users:
        blanks = [m.start() for m in _BLANK.finditer(text)]
        taken = sorted(assign + access)
        keys = _keys(text)
        keys = [k for k in keys if not any(s < k[1] and k[0] < e for s, e, _ in taken[max(0, bisect_left(taken, k) - 1):bisect_left(taken, (k[1],))])]
        keys = _near(keys, access + users, blanks)
        secrets = assign + keys
        users = _near(users, secrets, blanks)
        endpoints = [(*m.span(), "endpoint") for m in _ENDPOINT.finditer(text)]
        endpoints = _near(_near(endpoints, secrets, blanks), access + users, blanks)
        found += keys + users + endpoints
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every document, also of those without any.

    Returns (doc_id, spans), one row for each input row; ``spans`` is an array of
    (start, end, kind) in code points, end exclusive, by start and then kind.  A
    null text has no spans.
    """

    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "end", "kind"), s)) for s in secret_spans(t)] for t in texts])

    return docs.select("doc_id", spans("text").alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a mask in place of every span found; spans that overlap get
    one mask.  All rows and other columns stay."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, at = [], 0
            for start, end, _ in secret_spans(text):
                if start >= at:
                    parts += [text[at:start], MASK]
                at = max(at, end)
            out.append("".join(parts) + text[at:] if parts else text)
        return pd.Series(out, dtype="object")

    return docs.withColumn("text", masked("text"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, a digest of the spans that count alone, and all spans of each document."""
    docs = read_table(spark, tables, "documents")
    found = find_secrets(docs)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )
