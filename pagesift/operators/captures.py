"""Capture-level jobs: parsing, the loaded rule and the chosen capture per request.

A request (one crawl, one URL) may be captured many times: retries after a
page that did not load, and a provider page fetched again for every card that
lists it.  Later jobs read exactly one capture per request: the earliest one
whose page loaded.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesift.functions.html import Select, has_match, parse_html
from pagesift.functions.portions import page_portions
from pagesift.operators.extract import extract_elements
from pagesift.profile import DEFAULT, Profile
from pagesift.session import materialize

PAGE_KINDS = ("search", "results")
DETAIL_KIND = "detail"
KINDS = ("search", "results", "detail")

CAPTURE_KEY_COLUMNS = ("capture_id", "crawl_id", "url", "kind", "attempt", "captured_at")


def spread_for_parsing(df: DataFrame, min_partitions: int) -> DataFrame:
    """Give the parse at least ``min_partitions`` tasks.

    Large inputs already arrive in many file splits and are left alone; a
    small file with a single row group would otherwise parse in one task.
    """
    if df.rdd.getNumPartitions() < min_partitions:
        return df.repartition(min_partitions)
    return df


def parse_captures(captures: DataFrame, profile: Profile = DEFAULT, min_partitions: int = 1,
                   kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Parse every capture with HTML once.

    Returns the capture key columns plus ``page`` (for search and result
    pages) and ``detail`` (for provider pages): structs of the selected
    element values, see :mod:`pagesift.profile`.  The HTML is not returned.
    With ``kinds``, only captures of those kinds are read and parsed (the
    kind filter reaches the Parquet scan).
    """
    pages = captures.where(F.col("html").isNotNull())
    if kinds is not None:
        pages = pages.where(F.col("kind").isin(*kinds))
    pages = spread_for_parsing(pages.select(*CAPTURE_KEY_COLUMNS, "html"), min_partitions)
    return extract_elements(
        pages,
        {
            "page": (profile.result_page, PAGE_KINDS),
            "detail": (profile.detail_page, (DETAIL_KIND,)),
        },
    )


def loaded_rule(profile: Profile = DEFAULT) -> Column:
    """Whether a parsed capture shows a loaded page.

    A provider page has its licence element; a later result page has the
    radius tooltip; a search page has the tooltip or the no-results header as
    its first h1.
    """
    kind = F.col("kind")
    has_tooltip = F.col("page.tooltip").isNotNull()
    no_results = F.col("page.h1").eqNullSafe(F.lit(profile.no_results_header))
    return (
        F.when(kind == DETAIL_KIND, F.col("detail.licence").isNotNull())
        .when(kind == "results", has_tooltip)
        .when(kind == "search", has_tooltip | no_results)
        .otherwise(F.lit(False))
    )


def with_loaded(parsed: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    return parsed.withColumn("loaded", F.coalesce(loaded_rule(profile), F.lit(False)))


def _marker(selectors, name: str) -> Select:
    return next(s for s in selectors if s.name == name)


def loaded_flags(captures: DataFrame, profile: Profile = DEFAULT, min_partitions: int = 1) -> DataFrame:
    """Capture key columns and whether each capture with HTML loaded.

    The same rule as :func:`loaded_rule`, checked without building the page:
    the tokenizer stops at the first marker element (the licence element of a
    provider page, the radius tooltip of a result page).  Only a search page
    without the tooltip is parsed, to read its first heading.
    """
    pages = spread_for_parsing(
        captures.where(F.col("html").isNotNull()).select(*CAPTURE_KEY_COLUMNS, "html"), min_partitions
    )
    licence = _marker(profile.detail_page, "licence")
    tooltip = _marker(profile.result_page, "tooltip")
    heading = Select("h1", tag="h1", first=True)
    header = profile.no_results_header
    keys = [f.name for f in pages.schema.fields if f.name != "html"]
    schema = T.StructType([f for f in pages.schema.fields if f.name != "html"] + [T.StructField("loaded", T.BooleanType())])

    def flag(html, kind):
        if kind == DETAIL_KIND:
            return has_match(html, licence)
        if kind == "results":
            return has_match(html, tooltip)
        if kind == "search":
            return has_match(html, tooltip) or parse_html(html).select(heading) == header
        return False

    def flag_batches(batches):
        for batch in page_portions(batches):
            pages_ = batch.column("html").to_pylist()
            kinds = batch.column("kind").to_pylist()
            loaded = pa.array([flag(h, k) for h, k in zip(pages_, kinds)], type=pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keys] + [loaded], names=keys + ["loaded"])

    return pages.mapInArrow(flag_batches, schema)


def chosen_requests(flags: DataFrame) -> DataFrame:
    """Per (crawl_id, url) with a loaded capture, the chosen capture's keys.

    Earliest captured_at, ties to the smaller capture_id; aggregated map-side
    first, and only key columns travel.
    """
    return (
        flags.where("loaded")
        .groupBy("crawl_id", "url")
        .agg(
            F.min_by(F.struct("capture_id", "kind", "attempt", "captured_at"), F.struct("captured_at", "capture_id"))
            .alias("chosen")
        )
        .select("crawl_id", "url", "chosen.*")
    )


def chosen_rows(loaded: DataFrame) -> DataFrame:
    """Of the loaded captures with a row number ``_row``, the rows to keep: the
    earliest capture of each request, one row of repeated copies.  Captures without
    a number compete but are left out."""
    return (
        loaded.groupBy("crawl_id", "url")
        .agg(F.min(F.struct("captured_at", "capture_id", "_row")).alias("first"))
        .select("first._row").where(F.col("_row").isNotNull())
    )


# Rows that one bitmap covers.
BITMAP_ROWS = 32768


def row_bitmaps(rows: DataFrame) -> DataFrame:
    """The row numbers ``_row`` as bitmaps, one bit for each row."""
    return rows.groupBy(F.floor(F.col("_row") / BITMAP_ROWS).alias("_block")).agg(
        F.bitmap_construct_agg(F.col("_row") % BITMAP_ROWS).alias("_bits")
    )


def rows_in(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``_row`` is set in the bitmaps.

    Bitmaps are small enough to send to every executor, so the extracted text in
    ``df`` is never shuffled, however many rows are chosen.
    """
    place = F.col("_row") % BITMAP_ROWS
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.withColumn("_block", F.floor(F.col("_row") / BITMAP_ROWS)).join(F.broadcast(bitmaps), "_block")
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*df.columns)


def without_copies(parsed: DataFrame, name: str) -> DataFrame:
    """Parsed captures, each capture_id once.

    The rows are written as the work table ``name``; the few surplus ones are found on
    ids alone, so the extracted text isn't shuffled.
    """
    rows = materialize(parsed.withColumn("_row", F.monotonically_increasing_id()), name)
    repeated = rows.groupBy("capture_id").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    surplus = rows.select("capture_id", "_row").join(repeated, "capture_id").where("_row != _first").select("_row")
    return rows.join(surplus, "_row", "left_anti").drop("_row")


def request_tries(captures: DataFrame) -> DataFrame:
    """Distinct capture ids per (crawl_id, url), loaded or not.

    Reads only key columns.  The distinct count is planned as a partial
    aggregation on (crawl_id, url, capture_id) first, so a URL fetched for
    every card does not pile up in one task.
    """
    return captures.groupBy("crawl_id", "url").agg(F.count_distinct("capture_id").alias("tries"))
