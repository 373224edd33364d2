"""Typed records from the wide sheets that earlier runs left behind."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesift.operators.snapshot import wide_column_names
from pagesift.profile import (
    EDUCATION_SLOTS, LANGUAGE_SLOTS, MAIN_SPECIALITY_SLOTS, MISSING, SCHEDULE_SLOTS, SUB_SPECIALITY_SLOTS, WEEKDAYS, YES_LABEL,
)

# Sheet columns that hold one value each: record column, sheet column, type.
PLAIN_COLUMNS = (
    ("locality", "search_locality", "string"),
    ("speciality", "search_speciality", "string"),
    ("radius", "search_range_(km)", "string"),
    ("total_text", "num_of_doctors_in_search", "string"),
    ("own_count_text", "fund_doctors_in_search", "string"),
    ("page_count", "num_of_result_pages", "int"),
    ("page_no", "current_page", "int"),
    ("position", "position_in_page", "int"),
    ("title", "title", "string"),
    ("gender", "gender", "int"),
    ("given_score", "first_name_score", "double"),
    ("family_score", "last_name_score", "double"),
    ("clinic_street", "clinic_street", "string"),
    ("clinic_locality", "clinic_locality", "string"),
    ("next_spot_dow", "next_spot_DOW", "string"),
    ("next_spot_date", "next_spot_date", "string"),
    ("masked_id", "doctor_ID", "bigint"),
    ("fee", "fee", "string"),
)


def sheet_text(wide: DataFrame) -> DataFrame:
    """A wide snapshot with its numbers as text too, as a spreadsheet export has them."""
    text = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(MISSING)).alias(c) for c in wide_column_names()]
    return wide.select("crawl_id", "row_no", *text)


def _value(name: str) -> Column:
    return F.nullif(F.col(f"`{name}`"), F.lit(MISSING))


def _up_to_last_filled(items: list[Column], filled: list[Column]) -> Column:
    """The items as a list that ends with the last filled one."""
    length = reduce(lambda n, k: F.when(filled[k], k + 1).otherwise(n), range(len(items)), F.lit(0))
    return F.slice(F.array(*items), F.lit(1), length)


def _texts(name: str, width: int) -> Column:
    items = [_value(f"{name}_{k}") for k in range(1, width + 1)]
    return _up_to_last_filled(items, [i.isNotNull() for i in items])


def _education() -> Column:
    groups = [[_value(f"{c}_{k}") for c in ("Education", "Institution_Name", "Education_Year")] for k in range(1, EDUCATION_SLOTS + 1)]
    entries = [F.struct(g[0].alias("degree"), g[1].alias("institution"), g[2].alias("year")) for g in groups]
    return _up_to_last_filled(entries, [F.coalesce(*g).isNotNull() for g in groups])


def _schedule() -> Column:
    rows = [
        F.struct(
            F.lit(day).alias("day"), F.lit(slot).alias("slot"), _value(f"{day}_from_{slot}").alias("from"), _value(f"{day}_until_{slot}").alias("until"),
            _value(f"{day}_frequency_{slot}").alias("frequency"), _value(f"{day}_comments_{slot}").alias("comment"),
        )
        for day in WEEKDAYS for slot in range(1, SCHEDULE_SLOTS + 1)
    ]
    return F.filter(F.array(*rows), lambda r: F.coalesce(r["from"], r["until"], r["frequency"], r["comment"]).isNotNull())


def typed_records(sheets: DataFrame) -> DataFrame:
    """One typed record per sheet row (crawl_id, row_no and the 132 text columns).

    The sign for missing values becomes null; empty text stays.  Numbered columns become
    lists that end with their last filled column, with nulls in gaps; text that isn't a
    number where one belongs becomes null.  The timetable has the slots with any value.
    """
    *of_card, masked_id, fee = (_value(column).try_cast(kind).alias(name) for name, column, kind in PLAIN_COLUMNS)
    return sheets.select(
        "crawl_id", "row_no", F.concat(_value("search_date"), F.lit(" "), _value("search_time")).try_cast("timestamp_ntz").alias("searched_at"),
        *of_card,
        _texts("main_speciality", MAIN_SPECIALITY_SLOTS).alias("main_specialities"),
        _texts("sub_speciality", SUB_SPECIALITY_SLOTS).alias("sub_specialities"),
        masked_id, fee, (_value("is_fund_clinic") == YES_LABEL).alias("own_clinic"),
        _texts("language", LANGUAGE_SLOTS).alias("languages"), _education().alias("education"), _schedule().alias("schedule"),
    )
