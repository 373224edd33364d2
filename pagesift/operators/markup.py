"""Changes of the site's page layout, seen from the elements that extraction relies on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.functions.html import Select
from pagesift.operators.captures import DETAIL_KIND, PAGE_KINDS, spread_for_parsing
from pagesift.operators.extract import extract_elements
from pagesift.operators.providers import with_previous
from pagesift.profile import DEFAULT, MARKUP_ELEMENTS, Profile


def found_elements(captures: DataFrame, profile: Profile = DEFAULT, min_partitions: int = 1) -> DataFrame:
    """Per request (crawl_id, kind, url), a bit for each of MARKUP_ELEMENTS that any of
    its captures contains.  Searches without results are left out.

    Each page is parsed once for all elements; requests meet as one number per task.
    """
    heading = Select("heading", tag="h1", first=True)
    pages = spread_for_parsing(captures.select("crawl_id", "kind", "url", "html"), min_partitions)
    tests = lambda kinds: (heading, *(e for e in MARKUP_ELEMENTS if set(MARKUP_ELEMENTS[e]) & set(kinds)))
    parsed = extract_elements(pages, {"page": (tests(PAGE_KINDS), PAGE_KINDS), "detail": (tests((DETAIL_KIND,)), (DETAIL_KIND,))})
    bits = [
        F.when(F.col(f"`{'detail' if DETAIL_KIND in kinds else 'page'}`.`{element.name}`"), 1 << k).otherwise(0)
        for k, (element, kinds) in enumerate(MARKUP_ELEMENTS.items())
    ]
    empty = F.coalesce(F.coalesce("page.heading", "detail.heading") == profile.no_results_header, F.lit(False))
    found = parsed.select("crawl_id", "kind", "url", reduce(lambda a, b: a + b, bits).alias("bits"), empty.alias("empty"))
    requests = found.groupBy("crawl_id", "kind", "url").agg(F.bit_or("bits").alias("bits"), F.max("empty").alias("empty"))
    return requests.where(~F.col("empty")).drop("empty")


def markup_drift(requests: DataFrame, crawls: DataFrame) -> DataFrame:
    """Per crawl, page kind and element: the share of requests that have the element, and
    how it changed since the latest earlier crawl with requests of that kind.

    An element that was renamed shows up as a fall to zero in its first crawl.
    """
    has = lambda k: F.count_if(F.col("bits").bitwiseAND(F.lit(1 << k)) != 0)
    counts = requests.join(crawls.select("crawl_id", "started_at"), "crawl_id").groupBy("crawl_id", "started_at", "kind").agg(
        F.count("*").alias("requests"), *(has(k).alias(f"e{k}") for k in range(len(MARKUP_ELEMENTS)))
    )
    elements = F.array(*(
        F.struct(F.array(*map(F.lit, kinds)).alias("kinds"), F.lit(element.name).alias("element"), F.col(f"e{k}").alias("found"))
        for k, (element, kinds) in enumerate(MARKUP_ELEMENTS.items())
    ))
    rows = counts.select("crawl_id", "started_at", "kind", "requests", F.inline(elements)).where("array_contains(kinds, kind)")
    rows = with_previous(rows.withColumn("share", F.col("found") / F.col("requests")), ["kind", "element"], ["share"])
    return rows.select(
        "crawl_id", "kind", "element", "requests", "found", "share", F.col("previous.share").alias("prev_share"),
        (F.col("share") - F.col("previous.share")).alias("change"),
    )
