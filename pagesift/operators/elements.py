"""Generic extraction: element listings for any selector list.

These jobs are site-independent: give them captures and selectors and they
list the matches, flat or nested, with their document-order numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.functions.html import Select, parse_selector
from pagesift.operators.captures import spread_for_parsing, without_copies
from pagesift.operators.extract import extract_elements
from pagesift.profile import GENERIC_ATTRS


def _field(i: int) -> str:
    return f"s{i}"


def select_elements(captures: DataFrame, selectors: Sequence[str], attrs: Sequence[str] = GENERIC_ATTRS,
                    min_partitions: int = 1) -> DataFrame:
    """All matches of each selector on every captured page, in document order.

    One row per (capture_id, selector, match_no) with the match's text and the
    requested attributes (null when absent).  Repeated copies of a capture
    count once.
    """
    sels = [parse_selector(s, name=_field(i), attrs=tuple(attrs)) for i, s in enumerate(selectors)]
    pages = spread_for_parsing(
        captures.where(F.col("html").isNotNull()).select("capture_id", "html"), min_partitions
    )
    parsed = without_copies(extract_elements(pages, {"doc": (sels, ())}, kind_col=None), "selected_elements")
    per_selector = F.array(
        *[F.struct(F.lit(text).alias("selector"), F.col(f"doc.{_field(i)}").alias("matches")) for i, text in enumerate(selectors)]
    )
    rows = parsed.select("capture_id", F.explode(per_selector).alias("s")).select(
        "capture_id", F.col("s.selector").alias("selector"), F.posexplode("s.matches").alias("pos", "m")
    )
    return rows.select(
        "capture_id",
        "selector",
        (F.col("pos") + 1).cast("int").alias("match_no"),
        F.col("m.text").alias("text"),
        *[F.col(f"m.{a}").alias(a) for a in attrs],
    )


NESTED_ITEMS = Select(
    "cards",
    classes=("docResualtWrap",),
    text=False,
    children=(
        Select("sections", tag="div", classes=("sectionDoc",), text=False, children=(Select("items", tag="li"),)),
    ),
)


def select_within(captures: DataFrame, kinds: Sequence[str] = ("search", "results"), spec: Select = NESTED_ITEMS,
                  min_partitions: int = 1) -> DataFrame:
    """List items grouped under their section and card, numbered at each level.

    Every card and section takes a number, including those without items;
    only items produce rows.
    """
    pages = spread_for_parsing(
        captures.where(F.col("html").isNotNull() & F.col("kind").isin(*kinds)).select("capture_id", "html"),
        min_partitions,
    )
    parsed = without_copies(extract_elements(pages, {"doc": ((spec,), ())}, kind_col=None), "nested_items")
    cards = parsed.select("capture_id", F.posexplode("doc.cards").alias("card_pos", "card"))
    sections = cards.select("capture_id", "card_pos", F.posexplode("card.sections").alias("section_pos", "section"))
    items = sections.select(
        "capture_id", "card_pos", "section_pos", F.posexplode("section.items").alias("item_pos", "text")
    )
    return items.select(
        "capture_id",
        (F.col("card_pos") + 1).cast("int").alias("card_no"),
        (F.col("section_pos") + 1).cast("int").alias("section_no"),
        (F.col("item_pos") + 1).cast("int").alias("item_no"),
        "text",
    )
