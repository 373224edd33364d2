"""Hard negatives: for each anchor vector and each of its positives, the vectors of
other labels that score just below the positive.

Scores are inner products of whole-number vectors and must be exact.  They are
computed in a residue number system: the vectors are reduced modulo several small
primes, multiplied as float32 matrices whose sums stay below 2**24, and the exact
signed score is put together from the remainders.  The primes are as many as the
longest vector needs.

Anchors meet all rows in cells of a grid of blocks; a cell passes on only each
anchor's best rows, so no task sees more than two blocks and no list grows with
the data.
"""

from __future__ import annotations

from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagesift.llm.texts import read_table
from pagesift.session import default_parallelism, materialize

POSITIVES = 5
NEGATIVES = 3
# A negative scores from 50 % to 95 % of its positive.
LOWEST, HIGHEST = 50, 95
# Vectors of a block, and scores that a task holds at once.
ANCHOR_BLOCK = 16_384
ROW_BLOCK = 65_536
SCORES_AT_ONCE = 1 << 21
# Components multiplied between two reductions; with remainders of at most half a
# prime in size, their float32 sums are exact.
DEPTH = 64
PRIMES = (1021, 1019, 1013, 1009, 997, 991)


def primes_for(bound: int) -> tuple[int, ...]:
    """The fewest primes that tell apart all whole numbers from -bound to bound."""
    for k in range(2, len(PRIMES) + 1):
        if prod(PRIMES[:k]) > 2 * bound:
            return PRIMES[:k]
    raise ValueError("the vectors are too long for scores of 64 bits")


def residues(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """The vectors modulo each prime, as float32 numbers around zero."""
    out = []
    for p in primes:
        r = vectors % p
        out.append(np.where(r > p // 2, r - p, r).astype(np.float32))
    return out


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """All inner products of two sets of vectors, given by their residues."""
    total, weight = None, 1
    for a, b, p in zip(left, right, primes):
        part = np.zeros((len(a), len(b)), np.float32)
        for k in range(0, a.shape[1], DEPTH):
            part = np.fmod(part + np.fmod(a[:, k:k + DEPTH] @ b[:, k:k + DEPTH].T, p), p)
        part = part.astype(np.int64)
        if total is None:
            total = part % p
        else:  # the next digit of the score in the mixed radix of the primes
            total += weight * ((part - total) * pow(weight, -1, p) % p)
        weight *= p
    return np.where(total > weight // 2, total - weight, total)


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``k`` highest allowed scores of each row; equal
    scores go to the smaller column."""
    lowest = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, lowest)
    if masked.shape[1] > k:
        enough = np.partition(masked, -k, axis=1)[:, -k]
        allowed = allowed & (masked >= enough[:, None])
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


def whole_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, label, vector): components times 256, rounded down.  Rows with a null
    id, label or vector, or with a null or non-finite component, are left out."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd).select(
        "vec_id", "label", vector.alias("vector")
    )


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


class _Grid:
    """Pairs of anchor blocks and row blocks; every anchor meets every row once."""

    def __init__(self, anchors: DataFrame, rows: DataFrame):
        n_anchors, n_rows = anchors.count(), rows.count()
        self.down = max(1, -(-n_anchors // ANCHOR_BLOCK))
        self.across = max(default_parallelism(rows.sparkSession), -(-n_rows // ROW_BLOCK))
        self.rows = self._dealt(rows, self.across, "across", self.down, "down")

    def _dealt(self, frame: DataFrame, own: int, mine: str, other: int, theirs: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        return frame.withColumn(mine, block).withColumn(theirs, F.explode(F.sequence(F.lit(0), F.lit(other - 1))))

    def apply(self, anchors: DataFrame, work, schema: str) -> DataFrame:
        left = self._dealt(anchors, self.down, "down", self.across, "across")
        return left.groupBy("down", "across").cogroup(self.rows.groupBy("down", "across")).applyInArrow(work, schema)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives of the rows for which ``is_anchor`` holds.

    ``rows`` has vec_id, label and a vector of whole numbers (see ``whole_vectors``); a
    shorter vector counts as zero beyond its end.  An anchor's positives are the
    ``positives`` best-scoring other rows of its label, ties to the smaller vec_id.  For each
    of them, the best ``negatives`` rows of other labels are returned whose score is from
    LOWEST to HIGHEST per cent of the positive's: (anchor_id, positive_id, rank from 1,
    negative_id, positive_score, negative_score).  Rows that share the anchor's vec_id
    aren't its positives.  A positive without any such negative gives no row.
    """
    rows = materialize(rows.select("vec_id", "label", "vector"), "vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    longest, width = rows.agg(F.max(length), F.max(F.size("vector"))).first()
    primes, width = primes_for(int((longest or 0) * 1.001) + 1), max(width or 0, 1)
    anchors = rows.where(is_anchor)
    grid = _Grid(anchors, rows)

    def tiles(left: pa.Table, right: pa.Table):
        """The exact scores of some anchors and all rows of a cell at a time, rows by id."""
        right = right.sort_by("vec_id")
        ids, labels = (right.column(c).to_numpy() for c in ("vec_id", "label"))
        parts = residues(_matrix(right.column("vector"), width), primes)
        vectors = residues(_matrix(left.column("vector"), width), primes)
        step = max(1, SCORES_AT_ONCE // max(len(ids), 1))
        for first in range(0, left.num_rows if len(ids) else 0, step):
            some = slice(first, first + step)
            yield some, ids, labels, exact_products([v[some] for v in vectors], parts, primes)

    def nearest_of_label(left: pa.Table, right: pa.Table) -> pa.Table:
        anchor_ids, anchor_labels = (left.column(c).to_numpy() for c in ("vec_id", "label"))
        found = [np.empty((3, 0), np.int64)]
        for some, ids, labels, scores in tiles(left, right):
            mine = anchor_ids[some]
            at, to = best(scores, (labels == anchor_labels[some, None]) & (ids != mine[:, None]), positives)
            found.append(np.stack([mine[at], ids[to], scores[at, to]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.hstack(found))))

    near = grid.apply(anchors, nearest_of_label, "anchor_id long, positive_id long, positive_score long")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("n", F.row_number().over(first)).where(F.col("n") <= positives)
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
    wanted = materialize(anchors.dropDuplicates(["vec_id"]).join(wanted, "vec_id"), "positives")

    def just_below(left: pa.Table, right: pa.Table) -> pa.Table:
        anchor_ids, anchor_labels = (left.column(c).to_numpy() for c in ("vec_id", "label"))
        lists = left.column("found").combine_chunks()
        counts, pairs = np.diff(lists.offsets.to_numpy()), lists.flatten()
        starts = np.cumsum(counts) - counts
        targets, limits = (pairs.field(c).to_numpy() for c in ("positive_id", "positive_score"))
        found = [np.empty((5, 0), np.int64)]
        for some, ids, labels, scores in tiles(left, right):
            differs = labels != anchor_labels[some, None]
            for k in range(counts[some].max(initial=0)):
                has = np.flatnonzero(counts[some] > k)
                pair = starts[some][has] + k
                limit, mine = limits[pair][:, None], scores[has]
                inside = (LOWEST * limit <= 100 * mine) & (100 * mine <= HIGHEST * limit)
                at, to = best(mine, differs[has] & inside, negatives)
                found.append(np.stack([anchor_ids[some][has][at], targets[pair][at], ids[to], limits[pair][at], mine[at, to]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), np.hstack(found))))

    below = grid.apply(
        wanted, just_below, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return below.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every fiftieth vector of the embeddings, against all vectors.

    Every seventh vector counts to the next label, which gives each class some
    members that look like another one."""
    rows = whole_vectors(read_table(spark, tables, "embeddings"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 50 == 0)
