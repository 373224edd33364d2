"""Erasing providers who ask for it from the capture store and the tables built from it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.operators import erasure as era
from pagesift.session import materialize

CAPTURE_REPORT = ("capture_id", "action", "cards", "html")


def erase_providers(captures: DataFrame, details: DataFrame, licences: DataFrame, stored: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Erase the pages of all providers with one of ``licences`` (licence_number).

    Writes what is left of the captures to ``out_dir``/captures and of each ``stored``
    table, whose rows name their page in detail_url, to ``out_dir``/<name>.  Other rows
    stay as they are.  Returns the captures that were deleted or cut.  Fails if anything
    written still leads to an erased page.
    """
    spark = captures.sparkSession
    erased = materialize(details.join(licences, "licence_number", "left_semi").select("detail_url").distinct(), "erased_pages")
    result = materialize(era.erase_from_captures(captures, erased), "erased_captures")
    result.where("action is null or action = 'cut'").select(*captures.columns).write.parquet(f"{out_dir}/captures")
    left = spark.read.parquet(f"{out_dir}/captures")
    leads = [left.select(F.col("url").alias("detail_url")), era.card_spans(left).select("detail_url")]
    for name, table in stored.items():
        table.join(erased, "detail_url", "left_anti").select(*table.columns).write.parquet(f"{out_dir}/{name}")
        leads.append(spark.read.parquet(f"{out_dir}/{name}").select("detail_url"))
    for lead in leads:
        if not lead.join(erased, "detail_url", "left_semi").isEmpty():
            raise RuntimeError(f"tables under {out_dir} still lead to erased pages")
    return result.where("action is not null").select(*CAPTURE_REPORT)
