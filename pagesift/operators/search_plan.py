"""An order of each crawl's searches in which the first ones find most provider pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagesift.operators.searches import SEARCH_KEY
from pagesift.session import materialize


def chosen_searches(listings: DataFrame) -> DataFrame:
    """(crawl_id, loc_ord, spec_ord, new_pages) of the searches worth making.

    ``listings`` has the distinct provider pages (detail_url) of each search.  Searches
    are taken greedily: the one with most pages not covered yet, ties to the smaller
    ordinals.  A search that comes before all others with which it shares an uncovered
    page keeps its pages whatever is taken elsewhere, so all such searches of all crawls
    are taken in one round.  Every round takes at least one search of each crawl left,
    and no task sees more than sums over a search or a page.
    """
    page = ["crawl_id", "detail_url"]
    left, taken = materialize(listings, "search_listings"), None
    while not left.isEmpty():
        gains = left.groupBy(*SEARCH_KEY).agg(F.count("*").alias("new_pages"))
        order = F.struct("new_pages", (-F.col("loc_ord")).alias("loc"), (-F.col("spec_ord")).alias("spec"))
        best = left.join(gains, list(SEARCH_KEY)).groupBy(*page).agg(F.max(order).alias("best"))
        best = materialize(best.select(*page, "best.new_pages", (-F.col("best.loc")).alias("loc_ord"), (-F.col("best.spec")).alias("spec_ord")), "best_searches")
        first = best.groupBy(*SEARCH_KEY, "new_pages").agg(F.count("*").alias("first_on")).where("first_on = new_pages").drop("first_on")
        first = materialize(first, "taken_searches")
        taken = first if taken is None else taken.union(first)
        covered = best.join(first, list(SEARCH_KEY), "left_semi").select(*page)
        left = materialize(left.join(covered, page, "left_anti").select(*listings.columns), "search_listings")
    return listings.select(*SEARCH_KEY, F.lit(0).cast("bigint").alias("new_pages")).limit(0) if taken is None else taken


def search_plan(cards: DataFrame, searches: DataFrame) -> DataFrame:
    """The chosen searches of each crawl in order, with the pages covered so far.

    A greedy choice never adds more pages than the one before it, so the order follows
    from the pages that each search adds.
    """
    listings = cards.where("detail_url is not null").select(*SEARCH_KEY, "detail_url").distinct()
    steps = Window.partitionBy("crawl_id").orderBy(F.desc("new_pages"), "loc_ord", "spec_ord")
    planned = chosen_searches(listings).select(
        "*", F.row_number().over(steps).alias("step"),
        F.sum("new_pages").over(steps.rowsBetween(Window.unboundedPreceding, 0)).alias("covered"),
        F.sum("new_pages").over(Window.partitionBy("crawl_id")).alias("pages"),
    )
    return planned.join(searches.select(*SEARCH_KEY, "locality", "speciality"), list(SEARCH_KEY)).select(
        "crawl_id", "step", "loc_ord", "spec_ord", "locality", "speciality", "new_pages", "covered", (F.col("covered") / F.col("pages")).alias("share")
    )
