"""Removal of passages that repeat across documents.

A text is cut into sentences, and long sentences at words that their neighbours
choose, so that a passage is cut alike wherever it stands.  From every sentence
starts one run: the shortest row of consecutive sentences with at least
``MIN_SENTENCES`` sentences and ``MIN_WORDS`` words.  Runs are compared over all
documents by a 64-bit hash of their lower-cased words.  The document with the
smallest id keeps a repeated run (at its first place); everywhere else the
sentences of the run are removed.  No passage of 51 words escapes.  In scripts
without spaces between words every character counts as a word.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.llm.texts import read_table
from pagesift.session import materialize

MIN_SENTENCES = 2
MIN_WORDS = 16
# Longer sentences are cut; of so many consecutive words, one starts a new part.
LONGEST_SENTENCE = 12

_BREAK = re.compile(r"[.!?]+\s+|[。！？]+\s*|\s*\n\s*")
# Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_CHARACTER = re.compile(f"[{_UNSPACED}]")
_WORD = re.compile(rf"(?:[{_UNSPACED}]|[^\s{_UNSPACED}]+)\s*")


def sentences(text: str) -> tuple[list[bytes], np.ndarray]:
    """The lower-cased words of a text, and the number of words up to the end of
    each sentence."""
    words, ends = [], [0]
    begin = 0
    spaced = text.isascii() or not _CHARACTER.search(text)
    for end in [m.end() for m in _BREAK.finditer(text)] + [len(text)]:
        part = text[begin:end]
        words += (part if spaced else _CHARACTER.sub(r" \g<0> ", part)).lower().split()
        if len(words) > ends[-1]:
            ends.append(len(words))
        begin = end
    if not words:
        return [], np.zeros(0, np.int64)
    words = " ".join(words).encode("utf-8", "replace").split(b" ")
    bounds = np.array(ends)
    sizes = np.diff(bounds)
    if sizes.max() > LONGEST_SENTENCE:
        # The word with the least hash among its neighbours starts a new part.
        hashes = np.fromiter(map(crc32, words), np.uint32, len(words))
        least = np.lib.stride_tricks.sliding_window_view(hashes, LONGEST_SENTENCE).argmin(axis=1)
        cuts = np.unique(least + np.arange(len(least)))
        cuts = cuts[sizes[np.searchsorted(bounds, cuts, "right") - 1] > LONGEST_SENTENCE]
        bounds = np.union1d(bounds, cuts)
    return words, bounds[1:]


def runs(words: list[bytes], ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """The first word, the end (exclusive) and the hash of the run from each
    sentence; sentences too near the end of the text start none."""
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    last = np.maximum(np.searchsorted(ends, starts + MIN_WORDS), np.arange(len(ends)) + MIN_SENTENCES - 1)
    starts, last = starts[last < len(ends)], last[last < len(ends)]
    stops = ends[last]
    said = b" ".join(words)
    places = np.cumsum([0, *(len(w) + 1 for w in words)])
    hashes = [xxhash.xxh64_intdigest(said[a:b]) - (1 << 63) for a, b in zip(places[starts].tolist(), (places[stops] - 1).tolist())]
    return starts, stops, hashes


def _document_runs(frames):
    for frame in frames:
        found = [runs(*sentences(text or ""))[2] for text in frame["text"]]
        distinct = [np.unique(np.array(x, np.int64)) for x in found]
        yield pd.DataFrame({
            "id": frame["id"], "hashes": distinct, "repeats": [len(d) < len(f) for d, f in zip(distinct, found)],
        })


def cut_passages(text: str, elsewhere: set[int]) -> tuple[str, int]:
    """The text without the runs in ``elsewhere`` and without its own repeats,
    and how many sentences went."""
    words, sentence_ends = sentences(text)
    gone = np.zeros(len(words), bool)
    seen = set(elsewhere)
    for start, stop, key in zip(*runs(words, sentence_ends)):
        if key in seen:
            gone[start:stop] = True
        seen.add(key)
    if not gone.any():
        return text, 0
    # A word goes with the white space behind it; breaks may also lie inside of what has no white space.
    breaks = [0, *(m.end() for m in _BREAK.finditer(text)), len(text)]
    starts = [m.start() for begin, end in zip(breaks, breaks[1:]) for m in _WORD.finditer(text, begin, end)]
    edges = np.flatnonzero(np.diff(gone, prepend=True, append=True))
    places = [0, *starts[1:], len(text)]
    kept = "".join(text[places[a]:places[b]] for a, b in zip(edges[::2], edges[1::2]))
    return kept, int(gone[sentence_ends - 1].sum())


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages, and a column removed_sentences.

    All rows and columns stay; ``text`` loses the removed sentences and may become
    empty.  Null texts stay null.  Rows that share a document id count as one
    document, so copies of a row don't empty each other; rows without an id count
    together as the last document.
    """
    last = F.lit((1 << 63) - 1)
    found = materialize(
        docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("id"), "text")
        .mapInPandas(_document_runs, "id long, hashes array<long>, repeats boolean"),
        "document_runs",
    )
    each = found.select("id", F.explode("hashes").alias("hash"))
    keepers = each.groupBy("hash").agg(F.min("id").alias("keeper"), F.max("id").alias("other")).where("keeper < other")
    elsewhere = each.join(keepers.select("hash", "keeper"), "hash").where("id > keeper").select("id", "hash")
    own = found.where("repeats").select("id", F.lit(None).cast("long").alias("hash"))
    cuts = elsewhere.union(own).groupBy("id").agg(F.collect_set("hash").alias("_cut_runs")).withColumnRenamed("id", "_cut_id")

    @F.pandas_udf("text string, removed int")
    def cut(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        done = [(None, 0) if t is None or k is None else cut_passages(t, set(k)) for t, k in zip(texts, keys)]
        return pd.DataFrame(done, columns=["text", "removed"])

    joined = docs.join(cuts, F.coalesce(F.col("doc_id").cast("long"), last) == F.col("_cut_id"), "left")
    # Only texts with something to cut go to Python.
    joined = joined.withColumn("_cut", cut(F.when(F.col("_cut_id").isNotNull(), F.col("text")), F.col("_cut_runs")))
    columns = [F.coalesce("_cut.text", "text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "removed_sentences"]
    return joined.select(*columns, F.col("_cut.removed").alias("removed_sentences"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, each with its text after the removal of repeated passages."""
    docs = read_table(spark, tables, "documents")
    return without_repeated_passages(docs.select("doc_id", "text"))
