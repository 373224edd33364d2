"""When and where providers of a speciality can be seen: earlier appointments in other
localities, and hours of the week when nobody receives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesift.functions.columns import term
from pagesift.operators.reports import appointment_date, cards_with_terms
from pagesift.operators.schedule import timed_rows
from pagesift.profile import WEEKDAYS

PAIR = ("crawl_id", "locality", "speciality")
DAY_MINUTES = 24 * 60


def _with_pair(cards: DataFrame, searches: DataFrame) -> DataFrame:
    return cards_with_terms(cards, searches).withColumnsRenamed({"locality_term": "locality", "speciality_term": "speciality"})


def earlier_elsewhere(cards: DataFrame, searches: DataFrame) -> DataFrame:
    """For each searched pair, the soonest appointment there and in any other locality.

    Of each crawl and speciality only the two best dates and their localities are
    kept: the best other date is the first of them that another locality has.
    """
    pairs = searches.select("crawl_id", term(F.col("locality")).alias("locality"), term(F.col("speciality")).alias("speciality")).distinct()
    dated = _with_pair(cards.select("crawl_id", "loc_ord", "spec_ord", "next_spot_date"), searches)
    soonest = dated.groupBy(*PAIR).agg(F.min(appointment_date()).alias("soonest")).where("soonest is not null")
    dates = soonest.groupBy("crawl_id", "speciality", "soonest").agg(F.sort_array(F.collect_list("locality")).alias("localities"))
    first = Window.partitionBy("crawl_id", "speciality").orderBy("soonest")
    best = dates.withColumn("n", F.row_number().over(first)).where("n <= 2").groupBy("crawl_id", "speciality").agg(
        F.sort_array(F.collect_list(F.struct(F.col("soonest").alias("date"), "localities"))).alias("best")
    )
    elsewhere = F.transform("best", lambda b: F.struct(b["date"].alias("date"), F.array_remove(b["localities"], F.col("locality")).alias("localities")))
    other = F.get(F.filter(elsewhere, lambda b: F.size(b["localities"]) > 0), F.lit(0))
    rows = pairs.join(soonest, list(PAIR), "left").join(best, ["crawl_id", "speciality"], "left").withColumn("other", other)
    return rows.select(
        *PAIR, "soonest", F.col("other.date").alias("other_soonest"),
        F.coalesce("other.localities", F.array().cast("array<string>")).alias("other_localities"),
        F.datediff("soonest", "other.date").alias("days_saved"),
    )


def reception_gaps(cards: DataFrame, searches: DataFrame, details: DataFrame, schedule: DataFrame) -> DataFrame:
    """Stretches of the week in which no listed provider of a speciality receives the public.

    A stretch lies between the end of all hours so far and the next start.  Only distinct
    hours count, so a group has a bounded number of rows however many providers it has.
    """
    listed = _with_pair(cards, searches).select(*PAIR, "detail_url").distinct()
    listed = listed.join(details.select("crawl_id", "detail_url"), ["crawl_id", "detail_url"], "left_semi")
    hours = listed.join(timed_rows(schedule).distinct(), ["crawl_id", "detail_url"]).select(*PAIR, "day", "start_min", "end_min").distinct()
    # Every day begins and ends with an empty stretch of reception.
    days = listed.select(*PAIR).distinct().withColumn("day", F.explode(F.array(*map(F.lit, WEEKDAYS))))
    edges = days.withColumn("start_min", F.explode(F.array(F.lit(0), F.lit(DAY_MINUTES)))).withColumn("end_min", F.col("start_min"))
    so_far = Window.partitionBy(*PAIR, "day").orderBy("start_min", "end_min").rowsBetween(Window.unboundedPreceding, -1)
    gaps = hours.union(edges).withColumn("free_from", F.max("end_min").over(so_far)).where("start_min > free_from")
    clock = lambda c: F.format_string("%02d:%02d", F.expr(f"int({c} div 60)"), F.expr(f"int({c} % 60)"))
    return gaps.select(
        *PAIR, "day", clock("free_from").alias("gap_from"), clock("start_min").alias("gap_until"),
        (F.col("start_min") - F.col("free_from")).cast("int").alias("minutes"),
    )
