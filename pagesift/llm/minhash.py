"""Compact fingerprints that tell how many word shingles two texts share.

Every shingle of a text is hashed once; the top bits of the hash choose one of
``BINS`` bins and each bin keeps its smallest hash (one-permutation MinHash).  An
empty bin takes the value of a filled one, found by a fixed sequence of random
bins, so that any two texts fill a bin from the same places (optimal
densification).  Only four low-order bits of each bin are stored, as one
hexadecimal digit; the likeness of two fingerprints corrects for digits that agree
by chance.
"""

from __future__ import annotations

import hashlib
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.llm.texts import read_table

SHINGLE_WORDS = 5
BINS = 512
DIGIT_BITS = 4
RANGE_ROWS = 4000

_BIN_SHIFT = np.uint64(64 - (BINS.bit_length() - 1))
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_HASHES_AT_ONCE = 1 << 16
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def _probes(round_number: int) -> np.ndarray:
    """64 bins to try for each empty bin, the same for every text."""
    return np.random.default_rng(1000 + round_number).integers(0, BINS, (64, BINS))


_FIRST_PROBES = [_probes(k) for k in range(4)]


def text_fingerprint(text: str) -> str:
    """``BINS`` hexadecimal digits; all zero for a text without words."""
    words = text.lower().encode("utf-8", "replace").split()
    if not words:
        return "0" * BINS
    n = max(len(words) - SHINGLE_WORDS + 1, 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS)))) if n > 1 else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(0))
    bins = np.full(BINS, _NONE)
    for start in range(0, n, _HASHES_AT_ONCE):
        part = np.sort(np.fromiter(hashes, np.uint64, min(_HASHES_AT_ONCE, n - start)))
        place = (part >> _BIN_SHIFT).astype(np.int64)
        first = np.concatenate([[True], place[1:] != place[:-1]])
        bins[place[first]] = np.minimum(bins[place[first]], part[first])
    filled = bins != _NONE
    empty = np.flatnonzero(~filled)
    tried = 0
    while len(empty):
        probes = (_FIRST_PROBES[tried] if tried < len(_FIRST_PROBES) else _probes(tried))[:, empty]
        hit = filled[probes]
        found = hit.any(axis=0)
        donor = probes[hit.argmax(axis=0), np.arange(len(empty))]
        bins[empty[found]] = bins[donor[found]]
        empty = empty[~found]
        tried += 1
    return _DIGITS[(bins & np.uint64(15)).astype(np.int64)].tobytes().decode()


def likeness(a: str, b: str) -> float:
    """The estimated share of common shingles (Jaccard similarity), 0 to 1."""
    same = float((np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8)).mean())
    chance = 2.0 ** -DIGIT_BITS
    return min(max((same - chance) / (1 - chance), 0.0), 1.0)


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the start of the following text."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def _compare_with_next(batches):
    """Compares each row of a sorted range with the row behind it; a row that is
    only lent to the range closes it."""
    waiting, closed = None, False
    for batch in batches:
        rows = []
        for doc_id, text, own in zip(*(batch.column(k).to_pylist() for k in range(3))):
            if closed:
                break
            text = text or ""
            fingerprint = text_fingerprint(text)
            if waiting:
                last_id, last_text, last_print = waiting
                new = edited(last_text, text)
                new_print = text_fingerprint(new)
                rows.append((
                    last_id, len(last_text), hashlib.sha256(new.encode("utf-8", "replace")).hexdigest(), last_print, new_print,
                    likeness(last_print, new_print), likeness(last_print, fingerprint),
                ))
            waiting, closed = (doc_id, text, fingerprint), not own
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(_RESULT), _RESULT)], schema=_RESULT)


def fingerprints_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it.

    The edited version ends with the start of the next document in descending
    order of doc_id; the last document is followed by the first.  Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next, one row for each input row.  A null text counts as empty;
    rows without an id come last; rows with the same id are in the order of a
    hash of their texts.

    Documents are dealt into ranges of ids, and the first document of each range
    is also lent to the range before, so every text is shuffled once.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = docs.select("doc_id").agg(F.count("*").alias("n"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).first()
    ranges = max(1, -(-rows.n // RANGE_ROWS))
    splits = []
    if ranges > 1 and rows.a is not None:
        steps = [k / ranges for k in range(1, ranges)]
        cuts = docs.agg(F.percentile_approx("doc_id", steps, max(10_000, 20 * ranges))).first()[0]
        splits = sorted({float(c) for c in cuts})
    cut = Bucketizer(splits=[-float("inf"), *(splits or [0.0]), float("inf")], inputCol="_order", outputCol="_range", handleInvalid="keep")
    last = len(splits or [0.0]) + 1
    # The smallest ids have the smallest bucket but come last; a null id has none.
    ordered = cut.transform(docs.withColumn("_order", F.col("doc_id").cast("double"))).withColumn(
        "_range", F.when(F.col("doc_id").isNull(), F.lit(last)).otherwise(F.lit(last - 1) - F.col("_range")).cast("int")
    )
    heads = sorted(ordered.groupBy("_range").agg(F.max("doc_id").alias("head")).collect())  # one row for each range
    before = {r._range: heads[k - 1]._range for k, r in enumerate(heads)}
    lend = docs.sparkSession.createDataFrame([(r._range, r.head, before[r._range]) for r in heads], "_range int, _head long, _before int")
    lent = ordered.join(F.broadcast(lend), "_range").select(
        "doc_id", "text", F.explode(F.when(
            F.col("doc_id").eqNullSafe(F.col("_head")),
            F.array(F.struct(F.col("_range").alias("to"), F.lit(True).alias("own")), F.struct(F.col("_before").alias("to"), F.lit(False).alias("own"))),
        ).otherwise(F.array(F.struct(F.col("_range").alias("to"), F.lit(True).alias("own"))))).alias("place"),
    ).select("doc_id", "text", "place.own", "place.to")
    return (
        lent.repartitionById(last + 1, F.col("to"))
        .sortWithinPartitions(F.desc("own"), F.desc_nulls_last("doc_id"), F.xxhash64("text"))
        .select("doc_id", "text", "own")
        .mapInArrow(_compare_with_next, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return fingerprints_with_edits(read_table(spark, tables, "documents"))
