"""Near-copies of documents by 64-bit SimHash fingerprints.

A fingerprint summarises the word shingles of a whole text; texts that share
most shingles differ in few bits.  Fingerprints within the bit radius are
linked and every document gets the smallest document id it is linked to,
directly or through others.

Pairs are found without comparing everything with everything.  The 64 bits are
cut into ``radius + 2`` blocks; two fingerprints within the radius agree on at
least two blocks, so distinct fingerprints are gathered by every pair of
blocks.  Inside such a bucket they are compared bit-sliced: bit planes stand
vertically, one machine word holds the same bit of 64 fingerprints, carry-save
adders count 64 distances at once, and a word is given up as soon as all its
distances exceed the radius.  A bucket returns a spanning forest of its links,
never all pairs, and buckets above ``TILE`` fingerprints are split into pairs of
tiles that go to different tasks.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.llm.texts import read_table
from pagesift.operators.clusters import connected_components
from pagesift.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE = 4096
# Comparisons handled at once in a task; bounds the memory of dense buckets.
LANES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; zero for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        n = len(words) - words_per_shingle + 1
        shingles = map(b" ".join, zip(*(words[k:] for k in range(words_per_shingle))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, LANES_AT_ONCE):
        part = np.fromiter(hashes, np.uint64, min(LANES_AT_ONCE, n - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: str, words_per_shingle: int = SHINGLE_WORDS):
    """A column expression with the fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((text_fingerprint(t, words_per_shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return fingerprint(F.col(text))


def _add(a, b, c):
    """Carry-save adder: the sum bit and the carry bit of three words."""
    half = a ^ b
    return half ^ c, (a & b) | (half & c)


def _exceeds(ones, twos, fours, eights, radius):
    """Lanes whose count (eights is sticky) is above ``radius`` (under 8)."""
    more, equal = eights.copy(), ~eights
    for bit, plane in ((4, fours), (2, twos), (1, ones)):
        if radius & bit:
            equal &= plane
        else:
            more |= equal & plane
            equal &= ~plane
    return more


def _merge(label, a, b):
    """Join the trees of linked lanes; every label stays the root of its tree."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while (up := label[label]).tobytes() != label.tobytes():
            label[:] = up


def bucket_forest(prints: np.ndarray, ends: np.ndarray, radius: int = MAX_DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``radius`` bits in the same bucket.

    ``prints`` holds the unsigned fingerprints bucket after bucket and ``ends``
    the end of the bucket of each.  Returns the positions of the links' ends, at
    most one link for each fingerprint.
    """
    n = len(prints)
    if not 0 <= radius < 8:
        raise ValueError("the radius must be from 0 to 7 bits")
    words = -(-n // 64)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.zeros((64, words * 64), np.uint8)
    planes[:, :n] = bits.T
    planes = np.packbits(planes, axis=1, bitorder="little").view(np.uint64)
    label = np.arange(n)
    every = np.uint64(0xFFFFFFFFFFFFFFFF)
    step = 0
    queries = np.flatnonzero(np.arange(n) + 1 < ends)
    while len(queries):
        word = queries // 64 + step
        inside = word * 64 < ends[queries]
        queries, word = queries[inside], word[inside]
        low = np.clip(queries + 1 - word * 64, 0, 64).astype(np.uint64)
        high = np.clip(ends[queries] - word * 64, 0, 64).astype(np.uint64)
        upto = lambda k: np.where(k == 64, every, (np.uint64(1) << np.minimum(k, np.uint64(63))) - np.uint64(1))
        alive = upto(high) & ~upto(low)
        left = np.flatnonzero(alive)
        who, where, alive = queries[left], word[left], alive[left]
        count = [np.zeros(len(who), np.uint64) for _ in range(4)]
        for p in range(0, 64, 4):
            if not len(who):
                break
            differ = [planes[k, where] ^ (np.uint64(0) - bits[who, k].astype(np.uint64)) for k in range(p, p + 4)]
            ones, twos, fours, eights = count
            ones, c1 = _add(ones, differ[0], differ[1])
            ones, c2 = _add(ones, differ[2], differ[3])
            twos, c4 = _add(twos, c1, c2)
            count = [ones, twos, fours ^ c4, eights | (fours & c4)]
            alive = alive & ~_exceeds(*count, radius)
            if p % 8 == 4 and (keep := alive != 0).mean() < 0.8:
                who, where, alive, count = who[keep], where[keep], alive[keep], [c[keep] for c in count]
        for start in range(0, len(who), LANES_AT_ONCE // 8):
            part = slice(start, start + LANES_AT_ONCE // 8)
            lanes = np.unpackbits(alive[part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, lane = np.nonzero(lanes)
            _merge(label, who[part][row], where[part][row] * 64 + lane)
        step += 1
    linked = np.flatnonzero(label != np.arange(n))
    return linked, label[linked]


def _link_buckets(radius: int):
    def run(batches):
        for batch in batches:
            lists = batch.column("prints")
            sizes = np.diff(lists.offsets.to_numpy())
            values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            stops = np.cumsum(sizes)
            first = 0
            while first < len(sizes):
                begin = stops[first] - sizes[first]
                last = max(first + 1, int(np.searchsorted(stops, begin + LANES_AT_ONCE, "right")))
                prints = np.ascontiguousarray(values[begin:stops[last - 1]])
                a, b = bucket_forest(prints, np.repeat(stops[first:last] - begin, sizes[first:last]), radius)
                signed = prints.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(signed[a]), pa.array(signed[b])], names=["a", "b"])
                first = last

    return run


def near_fingerprints(prints: DataFrame, radius: int = MAX_DISTANCE, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits.

    ``prints`` has distinct signed fingerprints in the column ``fingerprint``.
    """
    blocks = radius + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in range(blocks)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    buckets = F.array(*(
        F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(signed(x | y))))
        for k, (x, y) in enumerate(combinations(masks, 2))
    ))
    keyed = prints.select("fingerprint", F.explode(buckets).alias("bucket"))
    large = (
        keyed.groupBy("bucket").count().where(F.col("count") > tile)
        .select("bucket", F.ceil(F.col("count") / tile).cast("int").alias("tiles"))
    )
    tiles = F.coalesce("tiles", F.lit(1))
    own = F.pmod(F.xxhash64(F.col("fingerprint"), F.lit(1)), tiles).cast("int")
    cells = (
        keyed.join(large, "bucket", "left")
        .select("bucket", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
        .groupBy("bucket", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("prints"))
        .where(F.size("prints") > 1)
    )
    return cells.select("prints").mapInArrow(_link_buckets(radius), "a long, b long")


def near_copies(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """Each document's fingerprint and group of near-copies.

    Returns (doc_id, fingerprint, component_id), one row for each input row,
    repeated rows included.  ``fingerprint`` has 16 hexadecimal digits;
    ``component_id`` is the smallest document id reachable over links of at most
    ``radius`` differing bits.  A null text counts as empty and texts without
    words share the fingerprint zero.  A null document id links like any other
    row but never names a group; a group without any id has a null component.
    """
    prints = materialize(docs.select("doc_id", fingerprint_column("text", words_per_shingle).alias("fingerprint")), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct_fingerprints")
    linked = connected_components(near_fingerprints(distinct.select("fingerprint"), radius))
    members = distinct.join(linked, distinct.fingerprint == linked.node).select("fingerprint", "component", "least_id")
    groups = members.groupBy("component").agg(F.min("least_id").alias("group_id"))
    named = members.join(groups, "component").select("fingerprint", "group_id")
    named = named.union(distinct.join(named, "fingerprint", "left_anti").select("fingerprint", "least_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("group_id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return near_copies(read_table(spark, tables, "documents"))
