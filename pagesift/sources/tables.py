"""Readers for the input tables, always with their declared schemas.

The inputs are one Parquet dataset per table under a tables directory:
``captures``, ``recaptures`` (pages captured again after their crawl), ``crawls``,
``localities``, ``specialities``, ``given_name_scores`` and ``family_name_scores``.  Schemas are declared, never
inferred, so a file with a drifting type fails loudly instead of silently
changing the meaning of a column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CAPTURES_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("stored_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

CRAWLS_SCHEMA = T.StructType(
    [
        T.StructField("crawl_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("agent", T.StringType()),
        T.StructField("site", T.StringType()),
    ]
)

LOCALITIES_SCHEMA = T.StructType(
    [
        T.StructField("crawl_id", T.LongType()),
        T.StructField("ord", T.IntegerType()),
        T.StructField("locality", T.StringType()),
    ]
)

SPECIALITIES_SCHEMA = T.StructType(
    [
        T.StructField("crawl_id", T.LongType()),
        T.StructField("ord", T.IntegerType()),
        T.StructField("speciality", T.StringType()),
    ]
)

NAME_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("ord", T.LongType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("prob", T.DoubleType()),
    ]
)

SCHEMAS = {
    "captures": CAPTURES_SCHEMA,
    "recaptures": CAPTURES_SCHEMA,
    "crawls": CRAWLS_SCHEMA,
    "localities": LOCALITIES_SCHEMA,
    "specialities": SPECIALITIES_SCHEMA,
    "given_name_scores": NAME_SCORES_SCHEMA,
    "family_name_scores": NAME_SCORES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name``: ``<dir>/<name>.parquet`` or ``<dir>/<name>``."""
    single = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(single):
        return single
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "captures")


def read_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawls")


def read_localities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "localities")


def read_specialities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "specialities")


def read_name_scores(spark: SparkSession, tables_dir: str, which: str) -> DataFrame:
    """``which`` is ``given`` or ``family``."""
    return read_table(spark, tables_dir, f"{which}_name_scores")


def read_name_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a caller-supplied name-score CSV: a header with any names, then
    gender, name and score.  Row order in the file becomes ``ord`` from 0.

    The file is small and read as one partition, so the position of a row in
    that partition is its position in the file.
    """
    from pyspark.sql import functions as F

    schema = T.StructType(
        [
            T.StructField("gender", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("prob", T.DoubleType()),
        ]
    )
    raw = spark.read.csv(path, header=True, schema=schema, encoding="UTF-8").coalesce(1)
    return raw.select(
        F.monotonically_increasing_id().alias("ord"), "gender", "name", "prob"
    )


def read_loose_pages(spark: SparkSession, pages_path: str, manifest: DataFrame) -> DataFrame:
    """Captures stored as loose HTML files plus a manifest table.

    ``pages_path`` is a folder (or glob) of page files; ``manifest`` has the
    capture columns except ``html`` and a ``path`` column naming each file as
    Spark reports it (``binaryFile``'s ``path``).  Each file's bytes are
    decoded as UTF-8 inside the scan and joined to its manifest row, giving
    the captures schema.
    """
    from pyspark.sql import functions as F

    files = spark.read.format("binaryFile").load(pages_path).select(
        "path", F.decode(F.col("content"), "UTF-8").alias("html")
    )
    columns = [f.name for f in CAPTURES_SCHEMA.fields]
    return manifest.join(files, "path", "left").select(
        *[F.col(c).cast(CAPTURES_SCHEMA[c].dataType) for c in columns]
    )


def union_captures(*frames: DataFrame) -> DataFrame:
    """One captures frame from separately captured batches; nothing is
    de-duplicated (repeated copies are handled by the jobs)."""
    from functools import reduce

    columns = [f.name for f in CAPTURES_SCHEMA.fields]
    return reduce(lambda a, b: a.unionByName(b), [f.select(*columns) for f in frames])
