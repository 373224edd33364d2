"""The language of texts, by a string kernel.

Two texts are alike as far as they have the same runs of one to four characters:
the blended spectrum kernel over their presence, not their counts, normalised by
the number of runs in each text.  A few texts of each language serve as landmarks
(Nyström's method); kernel ridge regression, one language against the rest, learns
from a bounded sample of labelled texts.  As the kernel with all landmarks is a
matrix product, so are the scores: presences of a batch of texts times one weight
for each run and language.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagesift.llm.texts import read_table

UNKNOWN = "und"
LONGEST_RUN = 4
# Runs are told apart by this many bits of a hash.
CELL_BITS = 17
RIDGE = 0.01
# Labelled texts that the classifier is fitted on, chosen by a hash of the text: from
# each language at most so many of each of its parts, and so many altogether; and
# landmarks among them.
PARTS, SAMPLE_OF_PART = 40, 10
SAMPLE = 2000
LANDMARKS = 256
# Texts scored by one matrix product.
TEXTS_AT_ONCE = 64
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space."""
    points = np.full(0x110000, 32, np.uint32)
    for k in range(0x110000):
        if (c := chr(k)).isalpha():
            low = c.lower()
            points[k] = ord(low) if len(low) == 1 else k
    return points


def runs_of(text: str | None) -> np.ndarray | None:
    """The cells of all runs of a text, repeats included; None for a text without letters.

    Everything but letters counts as white space, and white space as one space.
    """
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    points = _letters()[points]
    gap = points == 32
    if gap.all():
        return None
    points = points[np.append(~(gap[1:] & gap[:-1]), True)]
    code = points.astype(np.uint64)
    out = []
    for n in range(1, LONGEST_RUN + 1):
        if n > 1:
            code = code[:-1] * np.uint64(0x100000001B3) + points[n - 1:]
        out.append(((code + np.uint64(n)) * _SPREAD) >> np.uint64(64 - CELL_BITS))
    return np.concatenate(out)


def presence(text: str | None) -> np.ndarray:
    """The distinct cells of a text, ascending."""
    cells = runs_of(text)
    if cells is None:
        return np.zeros(0, np.int32)
    seen = np.zeros(1 << CELL_BITS, bool)
    seen[cells] = True
    return np.flatnonzero(seen).astype(np.int32)


def _packed(cells: np.ndarray) -> bytes | None:
    seen = np.zeros(1 << CELL_BITS, bool)
    seen[cells] = True
    return np.packbits(seen).tobytes() if len(cells) else None


def _matrix(presences: list[np.ndarray], column: np.ndarray, width: int) -> np.ndarray:
    """One row for each text with ones at its known cells, divided by the root of how
    many cells the text has."""
    out = np.zeros((len(presences), width + 1), np.float32)
    for row, cells in zip(out, presences):
        row[column[cells]] = len(cells) ** -0.5 if len(cells) else 0
    return out[:, :width]


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the cells that the landmarks have; the size is bounded by the sample's."""

    languages: list[str]
    column: np.ndarray
    weights: np.ndarray

    def predict(self, texts) -> tuple[list[str], np.ndarray]:
        """The language of each text and its score from 0 to 1."""
        found, scores = [], []
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            cells = [presence(t) for t in texts[first:first + TEXTS_AT_ONCE]]
            values = _matrix(cells, self.column, len(self.weights)) @ self.weights
            for c, row in zip(cells, values):
                known = len(c) and len(row)
                best = int(row.argmax()) if known else -1
                found.append(self.languages[best] if known else UNKNOWN)
                scores.append(float(np.clip(row[best], 0, 1)) if known else 0.0)
        return found, np.array(scores)


def fit_languages(labels: list[str], presences: list[np.ndarray]) -> LanguageModel:
    """Fit on texts given by their presences; the first ones of each language become landmarks."""
    languages = sorted(set(labels))
    column = np.zeros(1 << CELL_BITS, np.int32)
    if not languages:
        return LanguageModel([], column, np.zeros((0, 0), np.float32))
    labels = np.array(labels, dtype=object)
    turn = np.zeros(len(labels), int)
    for language in languages:
        turn[labels == language] = np.arange((labels == language).sum())
    landmarks = np.argsort(turn, kind="stable")[:LANDMARKS]
    known = np.unique(np.concatenate([presences[k] for k in landmarks]))
    column[:] = len(known)
    column[known] = np.arange(len(known))
    marks = _matrix([presences[k] for k in landmarks], column, len(known))
    kernel = np.concatenate([
        _matrix(presences[k:k + TEXTS_AT_ONCE], column, len(known)) @ marks.T for k in range(0, len(presences), TEXTS_AT_ONCE)
    ]).astype(float)
    own = (marks @ marks.T).astype(float)
    # Each language weighs the same, however many texts it has in the sample.
    share = np.array([1 / (labels == label).sum() for label in labels])[:, None]
    wanted = (labels[:, None] == np.array(languages, dtype=object)).astype(float)
    normal = kernel.T @ (share * kernel) + RIDGE * own + 1e-8 * np.eye(len(own))
    weights = np.linalg.solve(normal, kernel.T @ (share * wanted))
    return LanguageModel(languages, column, (marks.T @ weights).astype(np.float32))


def labelled_sample(docs: DataFrame) -> tuple[list[str], list[np.ndarray]]:
    """The languages and presences of at most SAMPLE different labelled texts."""
    texts = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("print"))
    order = Window.partitionBy("lang", F.pmod(F.hash("print"), F.lit(PARTS))).orderBy("print")
    chosen = texts.select("lang", "print").distinct().withColumn("n", F.row_number().over(order))
    chosen = chosen.where(F.col("n") <= SAMPLE_OF_PART).orderBy("n", "print").limit(SAMPLE)

    @F.pandas_udf("binary")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([_packed(presence(t)) for t in texts], dtype=object)

    # At most SAMPLE rows of 2**CELL_BITS bits come to the driver, however long the texts are.
    found = texts.join(F.broadcast(chosen), ["lang", "print"]).dropDuplicates(["lang", "print"])
    rows = found.select("lang", "n", "print", bits("text").alias("bits")).toPandas().sort_values(["n", "print", "lang"])
    rows = rows[rows["bits"].notna()]
    return list(rows["lang"]), [np.flatnonzero(np.unpackbits(np.frombuffer(b, np.uint8))).astype(np.int32) for b in rows["bits"]]


def text_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """``docs`` with the columns lang_pred and score.

    The classifier learns from text and lang of the rows for which ``learn_from`` holds.
    A text that is null or has no letter is ``und`` with score 0, and so is every text if
    there is nothing to learn from.  Texts are used whole.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(*labelled_sample(docs.where(learn_from))))

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        languages, scores = model.value.predict(list(texts))
        return pd.DataFrame({"lang_pred": languages, "score": scores})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predicted("text").alias("_p")).select(*kept, "_p.lang_pred", "_p.score")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, set apart by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    return text_languages(docs, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score")
