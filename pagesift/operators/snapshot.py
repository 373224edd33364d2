"""The wide snapshot: fixed slots, visit-order row numbers and the 132 columns.

The normalised tables keep every list whole; the wide snapshot is the
spreadsheet-shaped view with fixed widths, so it truncates and says so in
``overflow`` columns of the slot jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesift.operators.cards import CARD_KEY
from pagesift.operators.searches import SEARCH_KEY
from pagesift.profile import (
    EDUCATION_SLOTS,
    LANGUAGE_SLOTS,
    MAIN_SPECIALITY_SLOTS,
    MISSING,
    NO_LABEL,
    SCHEDULE_SLOTS,
    SUB_SPECIALITY_SLOTS,
    WEEKDAYS,
    YES_LABEL,
)


def _slots(arr: Column, width: int, name: str, transform=None) -> list[Column]:
    out = []
    for k in range(1, width + 1):
        v = F.get(arr, k - 1)
        out.append((transform(v) if transform else v).alias(f"{name}_{k}"))
    return out


def _overflow(arr: Column, width: int) -> Column:
    return F.coalesce(F.size(arr) > width, F.lit(False))


def main_speciality_slots(specs: DataFrame) -> DataFrame:
    """Main specialities in three slots; an empty item stays empty."""
    arr = F.col("main_specialities")
    return specs.select(
        *CARD_KEY,
        *_slots(arr, MAIN_SPECIALITY_SLOTS, "main_speciality"),
        _overflow(arr, MAIN_SPECIALITY_SLOTS).alias("overflow"),
    )


def sub_speciality_slots(specs: DataFrame) -> DataFrame:
    """Sub-specialities in four slots; empty items are already null."""
    arr = F.col("sub_specialities")
    return specs.select(
        *CARD_KEY,
        *_slots(arr, SUB_SPECIALITY_SLOTS, "sub_speciality"),
        _overflow(arr, SUB_SPECIALITY_SLOTS).alias("overflow"),
    )


def language_slot_columns(arr: Column) -> list[Column]:
    return _slots(arr, LANGUAGE_SLOTS, "language")


def language_slots(details: DataFrame) -> DataFrame:
    arr = F.col("languages")
    return details.select(
        "crawl_id",
        "detail_url",
        *language_slot_columns(arr),
        _overflow(arr, LANGUAGE_SLOTS).alias("overflow"),
    )


def education_slot_columns(arr: Column) -> list[Column]:
    cols = []
    for k in range(1, EDUCATION_SLOTS + 1):
        e = F.get(arr, k - 1)
        cols += [
            e.getField("degree").alias(f"education_{k}"),
            e.getField("institution").alias(f"institution_{k}"),
            e.getField("year").alias(f"education_year_{k}"),
        ]
    return cols


def education_slots(details: DataFrame) -> DataFrame:
    """Education in four degree-institution-year slots.

    ``details`` needs ``education`` and ``education_cells`` (the raw cell
    count), from which ``short_group`` tells that the last entry lacked cells.
    """
    arr = F.col("education")
    return details.select(
        "crawl_id",
        "detail_url",
        *education_slot_columns(arr),
        _overflow(arr, EDUCATION_SLOTS).alias("overflow"),
        ((F.col("education_cells") % 3) != 0).alias("short_group"),
    )


PAGE_BLOCK = 1024  # result pages per block of the running card counts


def _search_offsets(cards: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """Per result page, cards on earlier pages of the same search; and per
    search, its card count.

    Pages are summed within blocks of ``block`` pages, then blocks within the
    search, so no window partition holds more than ``block`` pages or one
    row per block.
    """
    per_page = (
        cards.groupBy(*SEARCH_KEY, "page_no")
        .agg(F.count(F.lit(1)).alias("page_cards"))
        .withColumn("block", F.floor(F.col("page_no") / block))
    )
    in_block = Window.partitionBy(*SEARCH_KEY, "block").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    pages = per_page.select(
        *SEARCH_KEY, "page_no", "block", F.coalesce(F.sum("page_cards").over(in_block), F.lit(0)).alias("in_block")
    )
    blocks = per_page.groupBy(*SEARCH_KEY, "block").agg(F.sum("page_cards").alias("block_cards"))
    in_search = Window.partitionBy(*SEARCH_KEY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = blocks.select(
        *SEARCH_KEY, "block", F.coalesce(F.sum("block_cards").over(in_search), F.lit(0)).alias("block_before")
    )
    offsets = pages.join(block_offsets, [*SEARCH_KEY, "block"]).select(
        *SEARCH_KEY, "page_no", (F.col("block_before") + F.col("in_block")).alias("before_in_search")
    )
    searches = blocks.groupBy(*SEARCH_KEY).agg(F.sum("block_cards").alias("search_cards"))
    return offsets, searches


def page_offsets(cards: DataFrame, block: int = PAGE_BLOCK) -> DataFrame:
    """Cards on earlier pages of the same search, and on earlier searches and
    pages of the same crawl, per result page.

    The running sums are taken in three levels so that no window partition
    grows with the captured data: pages within a block of ``block`` pages,
    blocks within a search, and searches within a crawl (one row per search
    of the crawl's lists).  Each level works on one row per page, block or
    search, never on card rows.
    """
    offsets, searches = _search_offsets(cards, block)
    in_crawl = Window.partitionBy("crawl_id").orderBy("loc_ord", "spec_ord").rowsBetween(Window.unboundedPreceding, -1)
    search_offsets = searches.select(
        *SEARCH_KEY, F.coalesce(F.sum("search_cards").over(in_crawl), F.lit(0)).alias("search_before")
    )
    return offsets.join(search_offsets, list(SEARCH_KEY)).select(
        *SEARCH_KEY,
        "page_no",
        "before_in_search",
        (F.col("search_before") + F.col("before_in_search")).alias("before_in_crawl"),
    )


def snapshot_row_numbers(cards: DataFrame) -> DataFrame:
    """Gapless 1-based row numbers per crawl in visit order: locality list
    order, speciality list order, page, position."""
    offsets = page_offsets(cards)
    return cards.select(*CARD_KEY).join(offsets, [*SEARCH_KEY, "page_no"]).select(
        *CARD_KEY, (F.col("before_in_crawl") + F.col("position")).cast("bigint").alias("row_no")
    )


def card_ranks(cards: DataFrame, block: int = PAGE_BLOCK) -> DataFrame:
    """Rank of each card within its search: cards on earlier pages plus position."""
    offsets, _ = _search_offsets(cards, block)
    return cards.join(offsets, [*SEARCH_KEY, "page_no"]).withColumn(
        "rank", (F.col("before_in_search") + F.col("position")).cast("bigint")
    )


def schedule_wide(schedule: DataFrame) -> DataFrame:
    """The timetable as 7 days x 3 slots x (from, until, frequency, comments).

    A pivot on explicit values: rows of unknown days and slots after the
    third are left out of the wide view.
    """
    names = []
    for day in WEEKDAYS:
        for slot in range(1, SCHEDULE_SLOTS + 1):
            names.append(f"{day}_{slot}")
    keyed = schedule.where(F.col("day").isNotNull() & (F.col("slot") <= SCHEDULE_SLOTS)).select(
        "crawl_id",
        "detail_url",
        F.concat_ws("_", "day", F.col("slot").cast("string")).alias("day_slot"),
        F.struct("from", "until", "frequency", "comment").alias("v"),
    )
    pivoted = keyed.groupBy("crawl_id", "detail_url").pivot("day_slot", names).agg(F.first("v"))
    cols = []
    for day in WEEKDAYS:
        for slot in range(1, SCHEDULE_SLOTS + 1):
            src = F.col(f"`{day}_{slot}`")
            cols += [
                src.getField("from").alias(f"{day}_from_{slot}"),
                src.getField("until").alias(f"{day}_until_{slot}"),
                src.getField("frequency").alias(f"{day}_frequency_{slot}"),
                src.getField("comment").alias(f"{day}_comments_{slot}"),
            ]
    return pivoted.select("crawl_id", "detail_url", *cols)


def wide_column_names() -> list[str]:
    """The 132 wide-snapshot columns, in order."""
    cols = [
        "search_date",
        "search_time",
        "search_speciality",
        "search_locality",
        "search_range_(km)",
        "doctor_ID",
        "first_name_score",
        "last_name_score",
        "title",
        "gender",
        *[f"main_speciality_{k}" for k in range(1, MAIN_SPECIALITY_SLOTS + 1)],
        *[f"sub_speciality_{k}" for k in range(1, SUB_SPECIALITY_SLOTS + 1)],
        "clinic_street",
        "clinic_locality",
        "is_fund_clinic",
        "next_spot_date",
        "next_spot_DOW",
        *[f"language_{k}" for k in range(1, LANGUAGE_SLOTS + 1)],
        "fee",
    ]
    for k in range(1, EDUCATION_SLOTS + 1):
        cols += [f"Education_{k}", f"Institution_Name_{k}", f"Education_Year_{k}"]
    cols += [
        "num_of_result_pages",
        "current_page",
        "position_in_page",
        "num_of_doctors_in_search",
        "fund_doctors_in_search",
    ]
    for day in WEEKDAYS:
        for slot in range(1, SCHEDULE_SLOTS + 1):
            cols += [f"{day}_from_{slot}", f"{day}_until_{slot}", f"{day}_frequency_{slot}", f"{day}_comments_{slot}"]
    return cols


NUMERIC_WIDE = ("doctor_ID", "num_of_result_pages", "position_in_page")


def _plain_number(value: Column) -> Column:
    """A number as text without an exponent, which small ones would get."""
    digits = F.regexp_replace(value.cast("decimal(38,20)").cast("string"), "0+$", "")
    return F.when((F.abs(value) < 0.001) & (value != 0), digits).otherwise(value.cast("string"))


def conform_wide(joined: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Exactly the 132 wide columns in order; every text column shows missing
    values as '.'.  The masked id, page count and position stay numbers.

    ``joined`` is one row per card with the card, search, detail and
    timetable fields (see :func:`wide_inputs`); its columns in ``keep`` go in
    front, for tables that are stored by them.
    """
    src = {
        "search_date": F.date_format("searched_at", "yyyy-MM-dd"),
        "search_time": F.date_format("searched_at", "HH:mm:ss"),
        "search_speciality": F.col("speciality"),
        "search_locality": F.col("locality"),
        "search_range_(km)": F.col("radius"),
        "doctor_ID": F.col("masked_id"),
        "first_name_score": _plain_number(F.col("given_score")),
        "last_name_score": _plain_number(F.col("family_score")),
        "title": F.col("title"),
        "gender": F.col("gender"),
        "clinic_street": F.col("clinic_street"),
        "clinic_locality": F.col("clinic_locality"),
        "is_fund_clinic": F.when(F.col("own_clinic"), F.lit(YES_LABEL)).when(~F.col("own_clinic"), F.lit(NO_LABEL)),
        "next_spot_date": F.col("next_spot_date"),
        "next_spot_DOW": F.col("next_spot_dow"),
        "fee": F.col("fee"),
        "num_of_result_pages": F.col("page_count"),
        "current_page": F.col("page_no"),
        "position_in_page": F.col("position"),
        "num_of_doctors_in_search": F.col("total_text"),
        "fund_doctors_in_search": F.col("own_count_text"),
    }
    for k in range(1, MAIN_SPECIALITY_SLOTS + 1):
        src[f"main_speciality_{k}"] = F.col(f"main_speciality_{k}")
    for k in range(1, SUB_SPECIALITY_SLOTS + 1):
        src[f"sub_speciality_{k}"] = F.col(f"sub_speciality_{k}")
    for k in range(1, LANGUAGE_SLOTS + 1):
        src[f"language_{k}"] = F.col(f"language_{k}")
    for k in range(1, EDUCATION_SLOTS + 1):
        src[f"Education_{k}"] = F.col(f"education_{k}")
        src[f"Institution_Name_{k}"] = F.col(f"institution_{k}")
        src[f"Education_Year_{k}"] = F.col(f"education_year_{k}")
    out = [F.col(c) for c in keep]
    for name in wide_column_names():
        c = src.get(name, F.col(f"`{name}`"))
        if name in NUMERIC_WIDE:
            out.append(c.cast("bigint").alias(name))
        else:
            out.append(F.coalesce(c.cast("string"), F.lit(MISSING)).alias(name))
    return joined.select(*out)
