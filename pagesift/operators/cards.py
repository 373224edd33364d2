"""Card-level jobs: one row per provider card on a loaded result page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesift.operators.searches import SEARCH_KEY
from pagesift.profile import APPOINTMENT_DATE_SKIP, APPOINTMENT_DOW_CHARS, DEFAULT, GENDER_FEMALE, GENDER_MALE, Profile

CARD_KEY = (*SEARCH_KEY, "page_no", "position")


def card_structs(pages: DataFrame, result_pages: DataFrame, loaded: DataFrame) -> DataFrame:
    """Parsed cards of every loaded result page of every ok search.

    Page 1 is the search's own capture, already joined to the search; later
    pages are joined to their chosen capture by (crawl_id, page_url).  Two
    searches with the same URL each get the page's cards.  ``position``
    restarts at 1 on each page.
    """
    page1 = pages.where(F.col("status") == "ok").select(
        *SEARCH_KEY, F.lit(1).alias("page_no"), F.col("page.cards").alias("cards")
    )
    later = result_pages.where(F.col("page_no") > 1).join(
        loaded.select("crawl_id", F.col("url").alias("page_url"), F.col("page.cards").alias("cards")),
        ["crawl_id", "page_url"],
    )
    all_pages = page1.unionByName(later.select(*SEARCH_KEY, "page_no", "cards"))
    return all_pages.select(
        *SEARCH_KEY, "page_no", F.posexplode("cards").alias("pos", "card")
    ).select(*SEARCH_KEY, "page_no", (F.col("pos") + 1).alias("position"), "card")


def detail_url(profile: Profile = DEFAULT) -> Column:
    """Site origin plus the href of the card's first link (plain concatenation)."""
    return F.concat(F.lit(profile.site_origin), F.col("card.anchor.href"))


def explode_cards(cards: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    return cards.select(*CARD_KEY, detail_url(profile).alias("detail_url"), F.col("card.heading").alias("heading"))


def name_columns(heading: Column) -> dict[str, Column]:
    """Title, full name, family and given name from a card heading.

    The title runs to the first space; the name is the rest.  The family name
    is the first white-space token of the name and the given name the last.
    """
    space = F.instr(heading, " ")
    title = F.when(space > 0, F.substring_index(heading, " ", 1)).otherwise(heading)
    full_name = F.when(space > 0, heading.substr(space + 1, F.lit(1 << 30)))
    tokens = F.regexp_extract_all(full_name, F.lit(r"(?U)\S+"), 0)
    return {
        "title": title,
        "full_name": full_name,
        "family_name": F.get(tokens, 0),
        "given_name": F.try_element_at(tokens, F.lit(-1)),
    }


def gender_code(profile: Profile = DEFAULT) -> Column:
    """2 for the female avatar (exact src), 0 for another avatar, null without one."""
    avatar = F.col("card.avatar")
    return (
        F.when(avatar.isNull(), F.lit(None).cast("int"))
        .when(avatar.getField("src").eqNullSafe(F.lit(profile.female_avatar_src)), F.lit(GENDER_FEMALE))
        .otherwise(F.lit(GENDER_MALE))
    )


def address_columns(profile: Profile = DEFAULT) -> dict[str, Column]:
    """Street and locality from the first section that has the address label."""
    section = F.get(F.filter("card.sections", lambda s: s["text"].contains(profile.address_label)), 0)
    text = section.getField("address")
    parts = F.split(text, ",", -1)
    return {
        "clinic_street": F.get(parts, 0),
        "clinic_locality": F.when(F.size(parts) >= 2, F.get(parts, 1).substr(F.lit(2), F.lit(1 << 30))),
    }


def appointment_columns() -> dict[str, Column]:
    """Weekday (first 7 characters) and date (after 8) of the next appointment."""
    s = F.col("card.appointment")
    present = s.isNotNull() & (s != "")
    return {
        "next_spot_dow": F.when(present, s.substr(1, APPOINTMENT_DOW_CHARS)),
        "next_spot_date": F.when(present, s.substr(F.lit(APPOINTMENT_DATE_SKIP + 1), F.lit(1 << 30))),
    }


def speciality_columns() -> dict[str, Column]:
    """Items of the first two card sections; empty sub-speciality items become null."""
    return {
        "main_specialities": F.get("card.sections", 0).getField("items"),
        "sub_specialities": F.transform(
            F.get("card.sections", 1).getField("items"), lambda x: F.when(x != "", x)
        ),
    }


def card_fields(cards: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Every card field except the name scores, one row per card."""
    heading = F.col("card.heading")
    names = name_columns(heading)
    cols = {
        "detail_url": detail_url(profile),
        "heading": heading,
        **names,
        "gender": gender_code(profile),
        **address_columns(profile),
        **appointment_columns(),
        **speciality_columns(),
    }
    return cards.select(*CARD_KEY, *[c.alias(n) for n, c in cols.items()])


def effective_scores(lookup: DataFrame) -> DataFrame:
    """Per (gender, name) the score of the lookup row with the smallest ord.

    The winning row's score counts even when it is null.  Lookups are caller
    files of fixed size, so this is small.
    """
    return lookup.where(F.col("name").isNotNull() & F.col("gender").isNotNull()).groupBy("gender", "name").agg(
        F.min_by("prob", "ord").alias("score")
    )


def attach_scores(cards: DataFrame, given: DataFrame, family: DataFrame) -> DataFrame:
    """Left-join the given and family name scores on exact (name, gender).

    Each lookup side has one row per key, so cards are never multiplied.
    """
    g = effective_scores(given).select(
        F.col("gender").alias("_g_gender"), F.col("name").alias("_g_name"), F.col("score").alias("given_score")
    )
    f = effective_scores(family).select(
        F.col("gender").alias("_f_gender"), F.col("name").alias("_f_name"), F.col("score").alias("family_score")
    )
    out = cards.join(
        g, (cards["given_name"] == g["_g_name"]) & (cards["gender"] == g["_g_gender"]), "left"
    ).drop("_g_gender", "_g_name")
    out = out.join(
        f, (out["family_name"] == f["_f_name"]) & (out["gender"] == f["_f_gender"]), "left"
    ).drop("_f_gender", "_f_name")
    return out


CARD_COLUMNS = (
    *CARD_KEY,
    "detail_url",
    "heading",
    "title",
    "full_name",
    "family_name",
    "given_name",
    "gender",
    "clinic_street",
    "clinic_locality",
    "next_spot_dow",
    "next_spot_date",
    "main_specialities",
    "sub_specialities",
    "given_score",
    "family_score",
)


def build_cards(cards: DataFrame, given: DataFrame, family: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """The cards table: every card field and both name scores."""
    return attach_scores(card_fields(cards, profile), given, family).select(*CARD_COLUMNS)
