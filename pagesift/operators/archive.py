"""An archive of page bodies: each distinct body once, and a map from captures to bodies.

Crawls fetch the same pages again and again, and responses differ only in what
stands before the body.  A capture keeps that part and everything else it held;
its body is found by the SHA-256 of its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BODY_START = "<body"


def split_pages(captures: DataFrame) -> DataFrame:
    """Captures with ``head``, ``body``, ``body_id`` and a ``page_hash`` in place of the HTML.

    The body runs from the first ``<body`` to the end, and is the whole page where that
    doesn't occur.  A null page has no body; an empty one has an empty body.
    """
    start = F.locate(BODY_START, F.col("html"))
    cut = F.greatest(start, F.lit(1))
    others = [c for c in captures.columns if c != "html"]
    parts = captures.select(
        *others, F.xxhash64("html").alias("page_hash"), F.col("html").substr(F.lit(1), cut - 1).alias("head"),
        F.col("html").substr(cut, F.length("html")).alias("body"),
    )
    return parts.withColumn("body_id", F.sha2(F.col("body").cast("binary"), 256))


def distinct_bodies(pages: DataFrame) -> DataFrame:
    """(body_id, body), each body once.  Tasks drop the copies they see before the shuffle."""
    return pages.where("body is not null").select("body_id", "body").distinct()


def body_map(pages: DataFrame) -> DataFrame:
    """One row per capture: all it held but the body, and the body's id."""
    return pages.drop("body").distinct()


def restored_captures(bodies: DataFrame, mapped: DataFrame) -> DataFrame:
    """The captures as they were, with the hash of the page that was archived."""
    return mapped.join(bodies, "body_id", "left").withColumn("html", F.concat("head", "body")).drop("head", "body", "body_id")


def damaged_captures(bodies: DataFrame, mapped: DataFrame) -> DataFrame:
    """Captures that the archive doesn't give back as they were."""
    now = restored_captures(bodies, mapped)
    return now.where(F.xxhash64("html") != F.col("page_hash")).select("capture_id")


def body_uses(mapped: DataFrame, bodies: DataFrame) -> DataFrame:
    """How often, where and when each body was captured."""
    uses = mapped.where("body_id is not null").groupBy("body_id").agg(
        F.count_distinct("capture_id").alias("captures"), F.count_distinct("url").alias("urls"),
        F.count_distinct("crawl_id").alias("crawls"), F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"),
    )
    sizes = bodies.select("body_id", F.length("body").cast("bigint").alias("chars"))
    return uses.join(sizes, "body_id").select("body_id", "chars", "captures", "urls", "crawls", "first_seen", "last_seen")
