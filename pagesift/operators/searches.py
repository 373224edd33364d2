"""Search-level jobs: the planned searches, their status and result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.functions.columns import cut, parse_integer, strip_space
from pagesift.profile import (
    ACTIVE_TAB_CUT,
    DEFAULT,
    H1_TOTAL_CUT,
    PAGE_TEXT_CUT,
    PAGE_TOKEN,
    PAGE_TOKEN_PREFIX,
    Profile,
)

SEARCH_KEY = ("crawl_id", "loc_ord", "spec_ord")
# Result pages listed at once.
PAGE_BLOCK = 10_000


def distinct_list(terms: DataFrame, term_col: str, ord_name: str) -> DataFrame:
    """One row per (crawl_id, ord) of a search list; repeated copies once."""
    return (
        terms.groupBy("crawl_id", "ord")
        .agg(F.first(term_col).alias(term_col))
        .withColumnRenamed("ord", ord_name)
    )


def planned_searches(localities: DataFrame, specialities: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Every (locality, speciality) pair of each crawl's lists, with its URL.

    An equi-join on crawl_id: each crawl searches its own lists only.
    """
    locs = distinct_list(localities, "locality", "loc_ord")
    specs = distinct_list(specialities, "speciality", "spec_ord")
    return locs.join(specs, "crawl_id").select(
        "crawl_id",
        "loc_ord",
        "spec_ord",
        "locality",
        "speciality",
        F.concat(
            F.lit(profile.search_url_prefix), "speciality", F.lit(profile.search_connector), "locality"
        ).alias("search_url"),
    )


def search_pages(planned: DataFrame, loaded: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Planned searches with their chosen page-1 capture (or none) and status."""
    page1 = loaded.select(
        "crawl_id",
        F.col("url").alias("search_url"),
        F.col("captured_at").alias("searched_at"),
        F.col("capture_id").alias("page1_capture_id"),
        "page",
    )
    joined = planned.join(page1, ["crawl_id", "search_url"], "left")
    status = (
        F.when(F.col("page1_capture_id").isNull(), "pending")
        .when(F.col("page.h1").eqNullSafe(F.lit(profile.no_results_header)), "failed")
        .otherwise("ok")
    )
    page_text = F.col("page.page_text")
    count_text = strip_space(cut(page_text, *PAGE_TEXT_CUT))
    page_count = F.when(page_text.isNull(), F.lit(1)).otherwise(parse_integer(count_text, to="int"))
    return joined.withColumn("status", status).withColumn("page_count", F.when(status == "ok", page_count))


def _ok(c):
    return F.when(F.col("status") == "ok", c)


def build_searches(pages: DataFrame) -> DataFrame:
    """The searches table: one row per planned search of every crawl."""
    return pages.select(
        *SEARCH_KEY,
        "locality",
        "speciality",
        "search_url",
        "status",
        F.col("searched_at"),
        "page_count",
        _ok(F.col("page.tooltip")).alias("radius"),
        _ok(cut(F.col("page.h1"), *H1_TOTAL_CUT)).alias("total_text"),
        _ok(cut(F.col("page.active_tab"), *ACTIVE_TAB_CUT)).alias("own_count_text"),
    )


def failed_searches(searches: DataFrame) -> DataFrame:
    """Searches whose first page says no providers were found."""
    return searches.where(F.col("status") == "failed").select(
        *SEARCH_KEY, "locality", "speciality", "searched_at"
    )


def result_page_urls(pages: DataFrame) -> DataFrame:
    """Result pages of every ok search: page 1 is the search URL; page p > 1 is
    page one's link with every ``PageNumber=1`` replaced by ``PageNumber=p``.

    A link without that token (or no link) leaves page 1 alone, flagged.
    """
    link = F.col("page.link.href")
    has_token = F.coalesce(link.contains(PAGE_TOKEN), F.lit(False))
    ok = (
        pages.where(F.col("status") == "ok")
        .select(
            *SEARCH_KEY,
            "search_url",
            link.alias("link"),
            has_token.alias("has_token"),
            F.coalesce("page_count", F.lit(1)).alias("n"),
        )
    )
    # Expanded in two steps, so that no array is as long as the count that a page states.
    last = F.when(F.col("has_token"), F.greatest("n", F.lit(1))).otherwise(F.lit(1)).cast("long")
    blocks = ok.withColumn("last", last).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(last - 1) div {PAGE_BLOCK}")))
    )
    first = F.col("block") * PAGE_BLOCK + 1
    return blocks.select(
        *SEARCH_KEY,
        F.explode(F.sequence(first, F.least("last", first + (PAGE_BLOCK - 1))).cast("array<int>")).alias("page_no"),
        "search_url",
        "link",
        "has_token",
    ).select(
        *SEARCH_KEY,
        "page_no",
        F.when(F.col("page_no") == 1, F.col("search_url"))
        .otherwise(F.replace("link", F.lit(PAGE_TOKEN), F.concat(F.lit(PAGE_TOKEN_PREFIX), F.col("page_no").cast("string"))))
        .alias("page_url"),
        (~F.col("has_token")).alias("token_missing"),
    )
