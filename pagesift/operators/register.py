"""The register of providers: all pages of one provider merged into one entry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGISTER_COLUMNS = (
    "cluster_id", "pages", "licence_numbers", "names", "clinics", "specialities", "languages", "first_seen", "last_seen",
)


def _merged(lists: str) -> Column:
    """All distinct non-null items of the lists of a group, ascending."""
    return F.sort_array(F.array_distinct(F.filter(F.flatten(F.collect_set(lists)), lambda x: x.isNotNull())))


def provider_register(clusters: DataFrame, cards: DataFrame, details: DataFrame, crawls: DataFrame) -> DataFrame:
    """One entry per cluster of pages with every licence, name, clinic, speciality and
    language that its cards and pages ever stated.

    Facts are gathered per page first, so a page that a large share of all cards lists
    meets its cluster as one row.  Lists are ascending, text by code point, and empty
    when there is nothing.
    """
    started = crawls.select("crawl_id", "started_at")
    seen = (F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen"))
    clinic = F.struct(F.col("clinic_street").alias("street"), F.col("clinic_locality").alias("locality"))
    by_card = cards.where("detail_url is not null").join(started, "crawl_id", "left").groupBy("detail_url").agg(
        F.collect_set("full_name").alias("names"),
        F.collect_set(F.when(F.coalesce("clinic_street", "clinic_locality").isNotNull(), clinic)).alias("clinics"),
        F.flatten(F.collect_set("main_specialities")).alias("specialities"), *seen,
    )
    licence = F.when(F.col("licence_number") != 0, F.col("licence_number"))
    by_page = details.join(started, "crawl_id", "left").groupBy("detail_url").agg(
        F.collect_set(licence).alias("licence_numbers"), F.flatten(F.collect_set("languages")).alias("languages"), *seen,
    )
    facts = by_card.unionByName(by_page, allowMissingColumns=True).join(clusters.select("detail_url", "cluster_id"), "detail_url")
    entries = facts.groupBy("cluster_id").agg(
        F.sort_array(F.collect_set("detail_url")).alias("pages"),
        *(_merged(name).alias(name) for name in ("licence_numbers", "names", "clinics", "specialities", "languages")),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )
    return entries.withColumn("specialities", F.array_remove("specialities", "")).select(*REGISTER_COLUMNS)
