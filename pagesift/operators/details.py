"""Provider detail pages: licence, masked id, fee, clinic flag, languages, education."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesift.functions.columns import cut, strip_space
from pagesift.profile import DEFAULT, FEE_LABEL_CHARS, LICENCE_LABEL_CHARS, Profile

DETAIL_KEY = ("crawl_id", "detail_url")

EDUCATION_TYPE = "array<struct<degree:string,institution:string,year:string>>"


def detail_pages(loaded: DataFrame) -> DataFrame:
    """Chosen captures of provider pages: one row per (crawl_id, detail_url)."""
    return loaded.where(F.col("kind") == "detail").select(
        "crawl_id", F.col("url").alias("detail_url"), "capture_id", "captured_at", "detail"
    )


def licence_columns(profile: Profile = DEFAULT) -> dict[str, Column]:
    """The licence text after its 11-character label, its number and masked id.

    A text containing ``1-`` loses two more leading characters.  After
    trimming outer white space an ASCII integer gives the number (null when it
    overflows), anything else 0.  The masked id is the number times the
    profile's multiplier, null on overflow.
    """
    text = cut(F.col("detail.licence"), LICENCE_LABEL_CHARS, 0)
    body = strip_space(F.when(text.contains("1-"), text.substr(F.lit(3), F.lit(1 << 30))).otherwise(text))
    number = F.when(
        body.rlike(r"^[+-]?[0-9]+\z"), body.try_cast("bigint")
    ).otherwise(F.when(text.isNotNull(), F.lit(0).cast("bigint")))
    return {
        "licence_text": text,
        "licence_number": number,
        "masked_id": F.try_multiply(number, F.lit(profile.id_multiplier).cast("bigint")),
    }


def fee_columns() -> dict[str, Column]:
    return {
        "fee": cut(F.col("detail.fee"), FEE_LABEL_CHARS, 0),
        "own_clinic": F.coalesce(F.col("detail.branch_icon"), F.lit(False)),
    }


def language_column() -> Column:
    """Language items, each without one trailing comma."""
    return F.coalesce(
        F.transform("detail.languages", lambda x: F.regexp_replace(x, r",\z", "")),
        F.array().cast("array<string>"),
    )


def education_column() -> Column:
    """Dialog cells in threes: degree, institution, year; empty cells are null."""
    cells = F.coalesce(F.col("detail.dialog.cells"), F.array().cast("array<string>"))
    groups = F.when(
        F.size(cells) > 0, F.sequence(F.lit(0), ((F.size(cells) + 2) / 3).cast("int") - 1)
    ).otherwise(F.array().cast("array<int>"))

    def cell(i, k):
        v = F.get(cells, i * 3 + k)
        return F.when(v != "", v)

    return F.transform(
        groups, lambda i: F.struct(cell(i, 0).alias("degree"), cell(i, 1).alias("institution"), cell(i, 2).alias("year"))
    ).cast(EDUCATION_TYPE)


def build_details(details: DataFrame, profile: Profile = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """The details table: one row per loaded provider page per crawl.

    ``keep`` names extra columns of ``details`` to carry along.
    """
    cols = {
        **licence_columns(profile),
        **fee_columns(),
        "languages": language_column(),
        "education": education_column(),
    }
    return details.select(*DETAIL_KEY, "capture_id", *[c.alias(n) for n, c in cols.items()], *keep)
