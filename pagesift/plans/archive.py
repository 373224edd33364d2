"""Moving captures into the stored archive of page bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagesift.operators import archive as arc
from pagesift.operators.ingest import unknown_captures
from pagesift.sources import files


def archive_captures(spark: SparkSession, captures: DataFrame, base: str) -> DataFrame:
    """Add the captures that the archive under ``base`` doesn't have yet, check that it
    gives back every capture, and return how each body is used.

    Bodies are written before the captures that need them, so a stopped run leaves a
    whole archive, and the next one goes on where it stopped.
    """
    paths = {name: f"{base}/{name}" for name in ("bodies", "captures")}
    if files.exists(spark, paths["captures"]):
        captures = unknown_captures(spark.read.parquet(paths["captures"]), captures)
    pages = arc.split_pages(captures)
    bodies = arc.distinct_bodies(pages)
    if files.exists(spark, paths["bodies"]):
        bodies = bodies.join(spark.read.parquet(paths["bodies"]).select("body_id"), "body_id", "left_anti")
    bodies.write.mode("append").parquet(paths["bodies"])
    arc.body_map(pages).write.mode("append").parquet(paths["captures"])
    bodies, mapped = (spark.read.parquet(paths[name]) for name in ("bodies", "captures"))
    damaged = arc.damaged_captures(bodies, mapped).take(5)
    if damaged:
        raise RuntimeError(f"the archive {base} doesn't give back captures such as {[r.capture_id for r in damaged]}")
    return arc.body_uses(mapped, bodies)
