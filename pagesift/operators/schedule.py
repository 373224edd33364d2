"""Reception hours: the long timetable table and its weekly summaries.

Timetable rows come from one parsed page, so the table is keyed by
(crawl_id, detail_url, row_no).  The windows below partition by
(crawl_id, detail_url), the key the chosen-capture aggregation already
hash-partitions on, so when the pages come straight from that aggregation
the windows add no shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesift.functions.columns import cut
from pagesift.profile import (
    BLANK_COMMENT,
    DAY_LABEL_TRAILING_CHARS,
    DAY_NAMES,
    EMPTY_TIME_CELL,
    FIRST_DAY_LABEL,
)

def _time_cell(c: Column) -> Column:
    """A from, until or frequency cell; null when it is ``----`` once commas at
    both ends are removed."""
    return F.when(F.btrim(c, F.lit(",")) != EMPTY_TIME_CELL, c)


def day_name(label: Column) -> Column:
    """Weekday of a day letter, null for anything else."""
    mapping = F.create_map(*[F.lit(x) for kv in DAY_NAMES.items() for x in kv])
    return F.try_element_at(mapping, label)


def timetable_rows(details: DataFrame) -> DataFrame:
    """One row per timetable row after the header, numbered from 1, with the
    raw cells.  Every row is read, identical rows included."""
    rows = details.select(
        "crawl_id", "detail_url", F.posexplode("detail.timetable").alias("pos", "row")
    ).where(F.col("pos") > 0)
    cells = F.col("row.cells")
    return rows.select(
        "crawl_id",
        "detail_url",
        F.col("pos").cast("int").alias("row_no"),
        cut(F.get(cells, 0), 0, DAY_LABEL_TRAILING_CHARS).alias("raw_label"),
        _time_cell(F.get(cells, 1)).alias("from"),
        _time_cell(F.get(cells, 2)).alias("until"),
        _time_cell(F.get(cells, 3)).alias("frequency"),
        F.get(cells, 4).alias("raw_comment"),
    )


def build_schedule(details: DataFrame) -> DataFrame:
    """The long reception-hours table.

    ``day_label`` is the day cell as written (without its two trailing
    characters).  A blank label continues the last non-blank label above it,
    Sunday at the top; ``day`` is the weekday of that resolved label and
    ``slot`` numbers the rows of one resolved label from 1, so a day that
    returns after another day continues its numbering.
    """
    rows = timetable_rows(details)
    page = Window.partitionBy("crawl_id", "detail_url").orderBy("row_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    given = F.when(F.col("raw_label") != "", F.col("raw_label"))
    resolved = rows.withColumn(
        "resolved_label", F.coalesce(F.last(given, ignorenulls=True).over(page), F.lit(FIRST_DAY_LABEL))
    )
    by_day = Window.partitionBy("crawl_id", "detail_url", "resolved_label").orderBy("row_no")
    return resolved.select(
        "crawl_id",
        "detail_url",
        "row_no",
        F.col("raw_label").alias("day_label"),
        day_name(F.col("resolved_label")).alias("day"),
        F.row_number().over(by_day).cast("int").alias("slot"),
        "from",
        "until",
        "frequency",
        F.when(~F.col("raw_comment").eqNullSafe(F.lit(BLANK_COMMENT)), F.col("raw_comment")).alias("comment"),
    )


_TIME = r"^([0-9]{2}):([0-9]{2}),?\z"


def minutes_of_day(c: Column) -> Column:
    """Minutes since midnight of an ``HH:MM`` cell (one trailing comma allowed),
    null when it is not a valid time."""
    hours = F.regexp_extract(c, _TIME, 1).try_cast("int")
    minutes = F.regexp_extract(c, _TIME, 2).try_cast("int")
    return F.when((hours <= 23) & (minutes <= 59), hours * 60 + minutes)


def timed_rows(schedule: DataFrame) -> DataFrame:
    """Schedule rows with a known day and a valid from/until, until after from."""
    start = minutes_of_day(F.col("from"))
    end = minutes_of_day(F.col("until"))
    return (
        schedule.select("crawl_id", "detail_url", "day", start.alias("start_min"), end.alias("end_min"))
        .where(F.col("day").isNotNull() & (F.col("end_min") > F.col("start_min")))
    )


def weekly_reception_hours(details: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per loaded provider page: timetable rows, timed rows and weekly hours."""
    per_page = schedule.groupBy("crawl_id", "detail_url").agg(F.count(F.lit(1)).alias("rows"))
    timed = timed_rows(schedule).groupBy("crawl_id", "detail_url").agg(
        F.count(F.lit(1)).alias("timed_rows"), F.sum(F.col("end_min") - F.col("start_min")).alias("minutes")
    )
    return (
        details.select("crawl_id", "detail_url")
        .join(per_page, ["crawl_id", "detail_url"], "left")
        .join(timed, ["crawl_id", "detail_url"], "left")
        .select(
            "crawl_id",
            "detail_url",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("timed_rows", F.lit(0)).cast("bigint").alias("timed_rows"),
            (F.coalesce("minutes", F.lit(0)) / F.lit(60.0)).alias("hours"),
        )
    )
