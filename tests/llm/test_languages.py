"""Language prediction: held-out accuracy, the kernel by its definition, odd rows.

The texts are made up for the tests: sentences of common words of each language.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagesift.llm import languages

WORDS = {
    "en": "the and with water through which house would people other about there under night bright thing".split(),
    "de": "der und nicht wasser durch welche haus würde menschen andere über dort unter nacht schön straße".split(),
    "fr": "le et avec eau travers quelle maison serait gens autre environ là sous nuit très chose élève".split(),
    "he": "של את עם מים דרך איזה בית היה אנשים אחר על שם תחת לילה יפה דבר".split(),
}
SCHEMA = "doc_id long, text string, lang string, score string, lang_pred string"


def documents(n=600, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = ("en", "en", "en", "de", "fr", "he")[i % 6]
        rows.append((i, " ".join(rng.choices(WORDS[lang], k=rng.randrange(4, 60))).capitalize() + f". {i}!", lang, "x", "y"))
    return rows


def test_held_out_languages_are_found(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    held = languages.held_out(F.col("doc_id"))
    rows = languages.text_languages(docs.withColumn("held_out", held), ~held).collect()
    assert len(rows) == 600 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert np.mean([r.lang == r.lang_pred for r in rows if r.held_out]) > 0.98


def test_presence_equals_distinct_runs():
    text = "Ab, ab  C1d"
    plain = "ab ab c d"
    runs = {plain[k:k + n] for n in range(1, 5) for k in range(len(plain) - n + 1)}
    assert len(languages.presence(text)) == len(runs)
    assert languages.presence(text).tolist() == languages.presence("AB ab; c d").tolist()


def test_scores_equal_kernel_ridge_regression_written_out():
    """With every text as a landmark the prediction is that of plain kernel regression."""
    rows = documents(40)
    labels, seen = [r[2] for r in rows], [languages.presence(r[1]) for r in rows]
    model = languages.fit_languages(labels, seen)
    alike = lambda a, b: len(np.intersect1d(a, b)) / np.sqrt(len(a) * len(b))
    kernel = np.array([[alike(a, b) for b in seen] for a in seen])
    names = sorted(set(labels))
    share = np.diag([1 / labels.count(x) for x in labels])
    wanted = np.array([[float(x == n) for n in names] for x in labels])
    weights = np.linalg.solve(kernel @ share @ kernel + languages.RIDGE * kernel + 1e-8 * np.eye(40), kernel @ share @ wanted)
    new = documents(20, seed=5)
    expected = np.array([[alike(languages.presence(r[1]), b) for b in seen] for r in new]) @ weights
    found, scores = model.predict([r[1] for r in new])
    assert found == [names[k] for k in expected.argmax(axis=1)]
    assert scores == pytest.approx(np.clip(expected.max(axis=1), 0, 1), abs=1e-3)


def test_odd_rows(spark):
    odd = [(1, None, "en", "", ""), (2, "", "de", "", ""), (3, "12 -- 7", "fr", "", ""), (4, "the night " * 40_000, None, "", ""),
           (5, "the house", "en", "", ""), (5, "the house", "en", "", ""), (None, "der Mensch und die Nacht", "de", "", "")]
    docs = spark.createDataFrame(documents(60) + odd, SCHEMA)
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.text_languages(docs, F.lit(True)).collect()[60:]}
    assert found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[4][0] == found[5][0] == "en" and found[None][0] == "de"
    unlearned = languages.text_languages(docs, F.lit(False))
    assert unlearned.count() == 67 and {r.lang_pred for r in unlearned.collect()} == {"und"}
    assert languages.text_languages(docs.limit(0), F.lit(True)).count() == 0
