"""A learned quality score for documents.

Each text is described by about twenty statistics of its characters, words and
lines.  Random Fourier features approximate a Gaussian kernel over them; every
partition of the labelled rows adds up its share of the ridge regression's
normal equations, so only sums of a fixed size meet, and isotonic calibration
over a fixed grid of raw scores turns the regression into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesift.llm.texts import read_table
from pagesift.session import materialize

FOURIER_FEATURES = 192
KERNEL_WIDTH = 4.0
RIDGE = 1.0
CALIBRATION_CELLS = 400

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = b"0123456789"
_STOPS = b".,;:'\"()-"
_CALLS = b"!?"
_MARKS = b"#$%&*+/<=>@[\\]^_`{|}~"
_SPACE = b" \t\n\r\x0b\x0c"
STATISTICS = 17


def text_statistics(text: str | None) -> list[float]:
    """Statistics of one whole text; all of them are defined for empty texts."""
    raw = (text or "").encode("utf-8", "replace")
    size = len(raw)
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    n, k = max(size, 1), max(len(words), 1)
    share = lambda kind: (size - len(raw.translate(None, kind))) / n
    upper, lower, digits, stops, calls, marks, space = map(share, (_UPPER, _LOWER, _DIGITS, _STOPS, _CALLS, _MARKS, _SPACE))
    return [
        np.log1p(size), np.log1p(len(words)), np.log1p(len(lines)),
        np.sqrt(upper), np.sqrt(digits), np.sqrt(stops), np.sqrt(calls), np.sqrt(marks), space,
        upper / max(upper + lower, 1e-9), 1 - upper - lower - digits - stops - calls - marks - space,
        size / k / 10, len(set(words)) / k, len(set(words)) / k ** 0.8,
        len(set(lines)) / max(len(lines), 1), np.log1p(max(map(len, words), default=0)),
        np.log1p(size / max(len(lines), 1)),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics_column(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(t) for t in texts])


@dataclass(frozen=True)
class QualityModel:
    """A fitted model; its size doesn't depend on the data."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw_grid: np.ndarray
    calibrated: np.ndarray

    def fourier(self, statistics: np.ndarray) -> np.ndarray:
        return _fourier((statistics - self.mean) / self.spread)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        if not len(statistics):
            return np.zeros(0)
        raw = self.fourier(statistics) @ self.weights
        return np.clip(np.interp(raw, self.raw_grid, self.calibrated), 0, 1)


def _fourier(x: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(7)
    frequencies = rng.normal(0, 1 / KERNEL_WIDTH, (STATISTICS, FOURIER_FEATURES))
    phases = rng.uniform(0, 2 * np.pi, FOURIER_FEATURES)
    waves = np.sqrt(2 / FOURIER_FEATURES) * np.cos(np.clip(x, -8, 8) @ frequencies + phases)
    return np.hstack([waves, np.ones((len(x), 1))])


def increasing_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted least-squares fit that never decreases (pooled neighbours)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u = pools[-1]
            u[0], u[1], u[2] = (u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on rows (statistics, label); without any row the score is always 0.5."""
    mean, spread = np.zeros(STATISTICS), np.ones(STATISTICS)
    moments = labelled.agg(
        F.count("*"), *(f(F.col("statistics")[k]) for f in (F.avg, F.stddev_pop) for k in range(STATISTICS))
    ).first()
    if not moments[0]:
        return QualityModel(mean, spread, np.zeros(FOURIER_FEATURES + 1), np.array([0.0]), np.array([0.5]))
    mean = np.array(moments[1:1 + STATISTICS])
    spread = np.maximum(np.array(moments[1 + STATISTICS:]), 1e-3)
    size = FOURIER_FEATURES + 1

    def share(frames):
        total = np.zeros((size, size + 1))
        for frame in frames:
            if len(frame):
                z = _fourier((np.stack(frame["statistics"]) - mean) / spread)
                total += z.T @ np.hstack([z, frame["label"].to_numpy(float)[:, None]])
        yield pd.DataFrame({"row": np.arange(size), "sums": list(total)})

    # Each partition adds up its own rows; only sums of a fixed size are shuffled.
    sums = (
        labelled.select("statistics", "label")
        .mapInPandas(share, "row int, sums array<double>")
        .select("row", F.posexplode("sums").alias("column", "value"))
        .groupBy("row", "column").agg(F.sum("value").alias("value"))
        .toPandas()
    )
    normal = np.zeros((size, size + 1))
    normal[sums["row"], sums["column"]] = sums["value"]
    penalty = np.eye(size) * RIDGE * 0.01
    penalty[-1, -1] = 1e-9
    weights = np.linalg.solve(normal[:, :-1] + penalty, normal[:, -1])
    plain = QualityModel(mean, spread, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    @F.pandas_udf("int")
    def cell(statistics: pd.Series) -> pd.Series:
        raw = plain.fourier(np.stack(statistics)) @ weights if len(statistics) else np.zeros(0)
        return pd.Series(np.clip((raw + 0.5) / 2 * CALIBRATION_CELLS, 0, CALIBRATION_CELLS - 1).astype("int32"))

    grid = labelled.groupBy(cell("statistics").alias("cell")).agg(F.avg("label").alias("rate"), F.count("*").alias("n"))
    grid = grid.toPandas().sort_values("cell")
    rates = increasing_fit(grid["rate"].to_numpy(float), grid["n"].to_numpy(float))
    return QualityModel(mean, spread, weights, (grid["cell"].to_numpy() + 0.5) / CALIBRATION_CELLS * 2 - 0.5, rates)


def learned_rows(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled rows that a model may learn from: those not held out."""
    labels = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    return statistics.where(~F.col("held_out")).join(labels, "doc_id").select("statistics", "label")


def held_out(doc_id: str = "doc_id"):
    """A third of the documents, set apart by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for quality after learning from ``labels``.

    Returns (doc_id, held_out, score, predicted), one row for each input row.
    ``score`` is the calibrated probability that the quality label is 1.  Held-out
    rows are scored but never learned from.  Null and empty texts get the score
    of an empty text; labels of unknown documents have no effect, and a document
    labelled twice counts twice.
    """
    statistics, model = _fitted(docs, labels)

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(values)) if len(values) else [], dtype="float64")

    scored = statistics.select("doc_id", "held_out", score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _fitted(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, QualityModel]:
    statistics = materialize(
        docs.select("doc_id", held_out().alias("held_out"), statistics_column("text").alias("statistics")), "text_statistics"
    )
    return statistics, fit_quality(materialize(learned_rows(statistics, labels), "labelled_statistics"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't reject, with their columns."""
    _, model = _fitted(docs, labels)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_statistics(t) for t in texts])) >= 0.5, dtype="bool")

    return docs.where(good("text"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
