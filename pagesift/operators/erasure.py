"""Taking provider pages, and the cards that list them, out of captured pages."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.functions.html import element_spans, parse_html
from pagesift.functions.portions import page_portions
from pagesift.operators.ingest import drop_copies
from pagesift.profile import DEFAULT, Profile
from pagesift.session import materialize


def card_spans(captures: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """(capture_id, start, end, detail_url) of every card with a link, in characters from 0."""
    card = next(s for s in profile.result_page if s.name == "cards")
    anchor = next(s for s in card.children if s.name == "anchor")
    origin = profile.site_origin

    def find(batches):
        for batch in page_portions(batches):
            rows = []
            for capture, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for start, end in element_spans(html, card):
                    # The card itself is the first element; its link is looked for below it.
                    link = parse_html(html[start:end]).select(anchor, 0)
                    if link and link["href"] is not None:
                        rows.append((capture, start, end, origin + link["href"]))
            columns = list(zip(*rows)) or [()] * 4
            types = (pa.int64(), pa.int32(), pa.int32(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["capture_id", "start", "end", "detail_url"])

    pages = captures.where(F.contains("html", F.lit(card.classes[0]))).select("capture_id", "html")
    return pages.mapInArrow(find, "capture_id long, start int, end int, detail_url string")


def _without(html, cuts):
    """The text without the cuts, which are in order and may lie in one another."""
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    kept = lambda done, until: F.concat(done["text"], F.substring(html, done["end"] + 1, until - done["end"]))
    step = lambda done, cut: F.when(cut["start"] < done["end"], done).otherwise(
        F.struct(cut["end"].alias("end"), kept(done, cut["start"]).alias("text"))
    )
    return F.aggregate(cuts, start, step, lambda done: kept(done, F.length(html)))


def erase_from_captures(captures: DataFrame, erased: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Captures, each once, with ``action``, ``cards`` and the HTML that is left.

    ``erased`` lists the pages to erase (detail_url).  Their own captures are 'deleted'
    and keep no HTML; captures that list them are 'cut', with the number of their
    cards cut out; for all others the action is null and nothing changes.
    """
    cuts = card_spans(captures, profile).join(erased, "detail_url", "left_semi").groupBy("capture_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("cuts")
    )
    marked = captures.join(erased.select(F.col("detail_url").alias("url"), F.lit(True).alias("gone")), "url", "left")
    marked = drop_copies(marked.join(materialize(cuts, "card_cuts"), "capture_id", "left"))
    action = F.when(F.col("gone"), "deleted").when(F.col("cuts").isNotNull(), "cut")
    left = F.when(F.col("gone"), None).when(F.col("cuts").isNotNull(), _without(F.col("html"), F.col("cuts"))).otherwise(F.col("html"))
    return marked.select(
        *(c for c in captures.columns if c != "html"), action.alias("action"),
        F.when(F.col("gone") | F.col("cuts").isNull(), 0).otherwise(F.size("cuts")).alias("cards"), left.alias("html"),
    )
