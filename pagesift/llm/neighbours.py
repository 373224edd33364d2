"""Nearest neighbours of vectors by inner product.

Vectors are projected and laid along several shifted Hilbert curves.  On each
curve a query is compared with the window of keys around it; the best of all
windows give a first bound on how near its neighbours are.  Then the query visits
the stretches of one curve whose vectors can still reach that bound, judged by the
stretch's centre and radius.  Clustered vectors leave few stretches to visit;
vectors without structure leave all, so the answer is exact in any case.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesift.llm.texts import read_table
from pagesift.session import materialize

CURVES = 4
AXES = 8
BITS = 4
WINDOW_ROWS = 512
STRETCH_ROWS = 8192
QUERIES_TOGETHER = 32_768
NEAREST = 20
# Sums in another order differ by less, as a share of the product of the lengths.
_SLACK = 1e-9


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of points (n, axes) with ``bits`` bits an axis."""
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for axis in x:
            inside = (axis & q) == 0
            swap = np.where(inside, (x[0] ^ axis) & low, 0)
            x[0] ^= np.where(inside, swap, low)
            if axis is not x[0]:
                axis ^= swap
        q >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros(x.shape[1], np.int64)
    q = top
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def _curve_keys(dimensions: int, scale: float):
    """For each vector its key on every curve, from differently turned and shifted grids."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def keys(ids: pd.Series, vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype="object")
        points = np.stack(vectors).astype(float)
        out = []
        for curve in range(CURVES):
            rng = np.random.default_rng(curve)
            turned = points @ rng.normal(0, 1 / scale, (dimensions, AXES)) + rng.uniform(-0.25, 0.25, AXES)
            cells = np.clip((turned + 2) * (1 << BITS) / 4, 0, (1 << BITS) - 1)
            # A fraction from the id lets equal keys lie in different windows.
            spread = (ids.to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)) / float(1 << 20)
            out.append(hilbert_keys(cells.astype(np.int64)) + spread)
        return pd.Series(list(np.stack(out, axis=1)))

    return keys


def _stretches(rows: DataFrame, key, size: int, total: int, name: str) -> tuple[DataFrame, int]:
    """``rows`` with the number of their stretch of about ``size`` keys."""
    count = -(-total // size)
    cuts = rows.agg(F.percentile_approx(key, [k / count for k in range(1, count)], 100 * count)).first()[0] if count > 1 else []
    splits = [-float("inf"), *(sorted(set(cuts or [])) or [0.0]), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="_key", outputCol="_place").transform(rows.withColumn("_key", key))
    return placed.withColumn(name, F.col("_place").cast("int")).drop("_key", "_place"), len(splits) - 1


def _nearest_of_cell(k: int):
    """The k nearest rows of a cell for each query in it."""

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and rows.num_rows:
            ids, query_ids = rows.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
            flat = lambda t, c: t.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1)
            order = np.argsort(ids)
            ids, points, wanted = ids[order], flat(rows, "vector")[order], flat(queries, "query")
            bounds = queries.column("bound").to_numpy()
            slack = _SLACK * np.sqrt((wanted ** 2).sum(axis=1) * (points ** 2).sum(axis=1).max())
            for first in range(0, len(wanted), 256):
                scores = wanted[first:first + 256] @ points.T
                scores[query_ids[first:first + 256, None] == ids] = -np.inf
                kth = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                for q, (line, least) in enumerate(zip(scores, np.maximum(kth, bounds[first:first + 256]) - slack[first:first + 256]), first):
                    near = np.flatnonzero((line >= least) & (line > -np.inf))
                    # Scored one by one, so that equal vectors get equal scores.
                    exact = (points[near] * wanted[q]).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:k]
                    found.append((np.full(len(best), query_ids[q]), ids[near[best]], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def _compare(queries: DataFrame, rows: DataFrame, cell: list[str], k: int) -> DataFrame:
    near = queries.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInArrow(_nearest_of_cell(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query, k: int = NEAREST) -> DataFrame:
    """The k nearest other vectors of each query.

    ``vectors`` has vec_id and embedding, and ``is_query`` is a condition on
    them.  Returns (query_id, rank, vec_id, score), nearest first, ties to the
    smaller id, fewer than k rows where there are fewer vectors.  Rows without an
    id and vectors that are null, zero, of an unusual length or hold null or
    non-finite numbers take no part; a repeated id counts once.
    """
    value = F.col("vector")
    rows = vectors.where("vec_id is not null and embedding is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query")
    ).where(
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    )
    usual = rows.agg(F.mode(F.size("vector"))).first()[0]
    rows = rows.where(F.size("vector") == (usual or 0)).dropDuplicates(["vec_id"])
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    total, scale = rows.agg(F.count("*"), F.coalesce(F.avg(length), F.lit(1.0))).first()
    rows = materialize(rows.withColumn("keys", _curve_keys(usual or 0, scale or 1.0)("vec_id", "vector")), "curve_keys")

    windows = None
    for curve in range(CURVES):
        placed, _ = _stretches(rows, F.col("keys")[curve], WINDOW_ROWS, total, "window")
        placed = placed.withColumn("curve", F.lit(curve))
        windows = placed if windows is None else windows.union(placed)
    asked = windows.where("is_query").select(
        "curve", F.explode(F.array(*(F.col("window") + step for step in (-1, 0, 1)))).alias("window"),
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.lit(-float("inf")).alias("bound"),
    )
    first = _compare(asked, windows.select("curve", "window", "vec_id", "vector"), ["curve", "window"], k)
    bounds = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))

    placed, _ = _stretches(rows, F.col("keys")[0], STRETCH_ROWS, total, "stretch")
    placed = materialize(placed.select("stretch", "vec_id", "vector", "is_query"), "stretches")

    def ball(frame: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(frame["vector"])
        centre = points.mean(axis=0)
        return pd.DataFrame({"stretch": frame["stretch"][:1], "centre": [centre], "radius": [np.sqrt(((points - centre) ** 2).sum(axis=1).max())]})

    # One row for every STRETCH_ROWS vectors.
    balls = placed.select("stretch", "vector").groupBy("stretch").applyInPandas(ball, "stretch int, centre array<double>, radius double").toPandas()
    shared = vectors.sparkSession.sparkContext.broadcast(
        (balls["stretch"].to_numpy(np.int32), np.array(balls["centre"].tolist()).reshape(len(balls), usual or 0), balls["radius"].to_numpy(float))
    )

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def reachable(queries: pd.Series, least: pd.Series) -> pd.Series:
        names, centres, radii = shared.value
        if not len(queries):
            return pd.Series([], dtype="object")
        points = np.stack(queries)
        lengths = np.sqrt((points ** 2).sum(axis=1))[:, None]
        best = points @ centres.T + lengths * (radii + _SLACK * (radii + np.sqrt((centres ** 2).sum(axis=1))))
        return pd.Series([names[line >= b] for line, b in zip(best, least)])

    parts = max(1, -(-placed.where("is_query").count() // QUERIES_TOGETHER))
    asked = placed.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).join(bounds, "query_id", "left")
    asked = asked.withColumn("bound", F.coalesce("bound", F.lit(-float("inf"))))
    asked = asked.withColumn("stretch", F.explode(reachable("query", "bound"))).withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))
    rows = placed.select("stretch", "vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    return _compare(asked, rows, ["stretch", "part"], k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
