"""Caller-supplied name-score lookups: validation and the effective row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOOKUP_COLUMNS = ("lookup", "ord", "gender", "name", "prob")


# The validated lookups in SQL over the raw tables.
NAME_SCORES_SQL = """
WITH rows AS (
    SELECT 'given' AS lookup, ord, gender, name, prob FROM given_name_scores
    UNION ALL
    SELECT 'family' AS lookup, ord, gender, name, prob FROM family_name_scores
), valid AS (
    SELECT * FROM rows
    WHERE name IS NOT NULL AND gender IN (0, 1, 2) AND (prob IS NULL OR (prob >= 0 AND prob <= 1))
)
SELECT lookup, ord, gender, name, prob,
       ord = min(ord) OVER (PARTITION BY lookup, gender, name) AS is_effective
FROM valid
"""


def labelled_lookups(given: DataFrame, family: DataFrame) -> DataFrame:
    """Both lookups in one frame, tagged ``given`` or ``family``."""
    return given.select(F.lit("given").alias("lookup"), "ord", "gender", "name", "prob").unionByName(
        family.select(F.lit("family").alias("lookup"), "ord", "gender", "name", "prob")
    )


def lookup_problem():
    """Why a lookup row is unusable, or null when it is fine."""
    return (
        F.when(F.col("name").isNull(), "missing_name")
        .when(F.col("gender").isNull() | ~F.col("gender").isin(0, 1, 2), "bad_gender")
        .when(F.col("prob").isNotNull() & ((F.col("prob") < 0) | (F.col("prob") > 1) | F.isnan("prob")), "bad_score")
    )


def load_name_scores(given: DataFrame, family: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated lookup rows with ``is_effective``, and the quarantined rows.

    The effective row of a (lookup, gender, name) is the valid row with the
    smallest ord, in file order, whatever its score.  Names are compared
    exactly.  Lookups are fixed-size caller files, so the window is small.
    """
    rows = labelled_lookups(given, family).withColumn("reason", lookup_problem())
    valid = rows.where(F.col("reason").isNull()).drop("reason")
    first = Window.partitionBy("lookup", "gender", "name").orderBy("ord")
    scored = valid.withColumn("is_effective", F.row_number().over(first) == 1)
    quarantine = rows.where(F.col("reason").isNotNull()).select(*LOOKUP_COLUMNS, "reason")
    return scored.select(*LOOKUP_COLUMNS, "is_effective"), quarantine
