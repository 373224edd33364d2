"""Provider-level jobs across searches and crawls.

A provider page (detail URL) is listed by many searches and captured again
in every crawl.  These jobs rank listings, keep the current record of each
page, version its history, name what changed between crawls, compare search
results between crawls and group pages that are probably one provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagesift.operators.snapshot import card_ranks

STATE_COLUMNS = ("licence_number", "fee", "own_clinic", "languages")


def provider_listings(cards: DataFrame) -> DataFrame:
    """Per crawl and provider page: searches and cards listing it, best rank."""
    ranked = card_ranks(cards.where(F.col("detail_url").isNotNull()))
    return ranked.groupBy("crawl_id", "detail_url").agg(
        F.count_distinct("loc_ord", "spec_ord").alias("searches"),
        F.count(F.lit(1)).alias("cards"),
        F.min("rank").alias("best_rank"),
    )


def top_listed_providers(listings: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` provider pages per crawl by searches, then cards, then URL.

    A rank filter on ``row_number`` is planned with a partial per-task top-k
    before the shuffle, so each crawl's task sees few rows.
    """
    w = Window.partitionBy("crawl_id").orderBy(F.desc("searches"), F.desc("cards"), F.asc("detail_url"))
    return (
        listings.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("crawl_id", F.col("rank").cast("int").alias("rank"), "detail_url", "searches", "cards")
    )


def crawl_order(crawls: DataFrame) -> DataFrame:
    return crawls.select("crawl_id", "started_at")


def with_previous(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """``rows`` with the ``values`` of the same keys at their latest earlier crawl,
    as the struct ``previous`` (null at the first crawl).

    Crawls are compared within a day, and the first of a day with the last of the
    day before, so that keys found in every crawl are spread over many tasks.
    """
    day = F.coalesce(F.to_date("started_at"), F.lit("0001-01-01").cast("date"))
    in_day = Window.partitionBy(*keys, "_day").orderBy("started_at", "crawl_id")
    now = F.struct(*values)
    dealt = rows.withColumn("_day", day).withColumn("_before", F.lag(now).over(in_day))
    last = dealt.withColumn("_later", F.lead("crawl_id").over(in_day)).where(F.col("_later").isNull())
    days = last.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_day").alias("_on"), now.alias("_last"))
    days = days.withColumn("_carried", F.lag("_last").over(Window.partitionBy(*[f"_{k}" for k in keys]).orderBy("_on")))
    same = F.col("_day") == F.col("_on")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    return dealt.join(days, same).select(*rows.columns, F.coalesce("_before", "_carried").alias("previous"))


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert provider records so the most recent crawl wins per detail_url.

    Both inputs carry ``started_at`` of their crawl.  Recency is (started_at,
    crawl_id); merging in any order, or merging a crawl twice, gives the same
    result because the winner is a maximum.
    """
    rows = updates if current is None else current.unionByName(updates)
    cols = [c for c in rows.columns if c != "detail_url"]
    return (
        rows.groupBy("detail_url")
        .agg(F.max_by(F.struct(*cols), F.struct("started_at", "crawl_id")).alias("r"))
        .select("detail_url", "r.*")
    )


def latest_inputs(details: DataFrame, crawls: DataFrame) -> DataFrame:
    """Detail rows with their crawl start, ready for :func:`merge_latest`."""
    return details.join(crawl_order(crawls), "crawl_id").select(
        "detail_url", "crawl_id", "started_at", "captured_at", *STATE_COLUMNS
    )


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def provider_versions(rows: DataFrame) -> DataFrame:
    """Versions of each provider page from its rows (detail_url, crawl_id,
    started_at, state): consecutive crawls with an equal state form one version; a
    state that returns later starts a new one.  ``members`` lists the crawls of a
    version, so that a later merge can fit another crawl in between."""
    w = Window.partitionBy("detail_url").orderBy("started_at", "crawl_id")
    state = F.struct(*STATE_COLUMNS)
    changed = ~_same(state, F.lag(state).over(w)) | F.lag("crawl_id").over(w).isNull()
    versioned = rows.withColumn("_new", changed.cast("int")).withColumn("_version", F.sum("_new").over(w))
    versions = versioned.groupBy("detail_url", "_version").agg(
        F.sort_array(F.collect_list(F.struct("started_at", "crawl_id"))).alias("members"),
        *[F.min_by(c, F.struct("started_at", "crawl_id")).alias(c) for c in STATE_COLUMNS],
    )
    first = F.get("members", F.lit(0))
    nxt = Window.partitionBy("detail_url").orderBy("_version")
    return versions.select(
        "detail_url",
        first["crawl_id"].alias("first_crawl_id"),
        F.size("members").cast("bigint").alias("crawls"),
        first["started_at"].alias("valid_from"),
        F.lead(first["started_at"]).over(nxt).alias("valid_to"),
        *STATE_COLUMNS,
        "members",
    )


def version_rows(versions: DataFrame) -> DataFrame:
    """The rows (one per page and crawl) that :func:`provider_versions` was made of."""
    return versions.select("detail_url", F.explode("members").alias("m"), *STATE_COLUMNS).select(
        "detail_url", "m.crawl_id", "m.started_at", *STATE_COLUMNS
    )


def merge_history(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge rows of one or more crawls into stored versions.

    Only pages with new rows are versioned again.  A crawl already merged changes
    nothing, and an older crawl is fitted in where it belongs.
    """
    rows = updates.select("detail_url", "crawl_id", "started_at", *STATE_COLUMNS)
    if current is None:
        return provider_versions(rows.dropDuplicates(["detail_url", "crawl_id"]))
    touched = rows.select("detail_url").distinct()
    known = version_rows(current.join(touched, "detail_url", "left_semi"))
    new = rows.dropDuplicates(["detail_url", "crawl_id"]).join(known.select("detail_url", "crawl_id"), ["detail_url", "crawl_id"], "left_anti")
    kept = current.join(touched, "detail_url", "left_anti")
    return kept.unionByName(provider_versions(known.unionByName(new)))


HISTORY_COLUMNS = ("detail_url", "first_crawl_id", "crawls", "valid_from", "valid_to", *STATE_COLUMNS)


def provider_history(details: DataFrame, crawls: DataFrame) -> DataFrame:
    """The versions of all provider pages over all crawls."""
    return merge_history(None, latest_inputs(details.withColumn("captured_at", F.lit(None)), crawls)).select(*HISTORY_COLUMNS)


def crawl_changes(versions: DataFrame, crawls: DataFrame) -> DataFrame:
    """What each crawl brought, from the stored versions: its pages, how many were
    new, changed or unchanged since their previous crawl, and all pages known so far."""
    first_crawl = F.col("m") == F.get("members", F.lit(0))
    oldest = F.min(F.get("members", F.lit(0))).over(Window.partitionBy("detail_url"))
    rows = versions.withColumn("_oldest", oldest).withColumn("m", F.explode("members"))
    per_crawl = rows.groupBy(F.col("m.crawl_id").alias("crawl_id")).agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("m") == F.col("_oldest")).alias("new_pages"),
        F.count_if(first_crawl & (F.col("m") != F.col("_oldest"))).alias("changed_pages"),
        F.count_if(~first_crawl).alias("unchanged_pages"),
    )
    counts = ("pages", "new_pages", "changed_pages", "unchanged_pages")
    listed = crawl_order(crawls).join(per_crawl, "crawl_id", "left").fillna(0, list(counts))
    # One row per crawl, so this window stays small.
    so_far = Window.orderBy("started_at", "crawl_id").rowsBetween(Window.unboundedPreceding, 0)
    return listed.withColumn("known_pages", F.sum("new_pages").over(so_far)).select("crawl_id", *counts, "known_pages")


CHANGE_FIELDS = ("education", "fee", "languages", "licence_number", "own_clinic", "schedule")


def schedule_lists(schedule: DataFrame) -> DataFrame:
    """Per page and crawl, its timetable rows as one ordered list."""
    return schedule.groupBy("crawl_id", "detail_url").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("row_no", "day_label", "from", "until", "frequency", "comment"))),
            lambda r: F.struct(
                r["day_label"].alias("day_label"),
                r["from"].alias("from"),
                r["until"].alias("until"),
                r["frequency"].alias("frequency"),
                r["comment"].alias("comment"),
            ),
        ).alias("schedule")
    )


def provider_changes(details: DataFrame, schedule: DataFrame, crawls: DataFrame) -> DataFrame:
    """Fields of a provider page that differ from its previous crawl."""
    rows = (
        details.join(crawl_order(crawls), "crawl_id")
        .join(schedule_lists(schedule), ["crawl_id", "detail_url"], "left")
        .withColumn("schedule", F.coalesce("schedule", F.array().cast(
            "array<struct<day_label:string,from:string,until:string,frequency:string,comment:string>>")))
    )
    names = [F.when(~_same(F.col(c), F.col("previous")[c]), F.lit(c)) for c in CHANGE_FIELDS]
    out = with_previous(rows, ["detail_url"], ["crawl_id", *CHANGE_FIELDS]).select(
        "detail_url",
        "crawl_id",
        F.col("previous.crawl_id").alias("prev_crawl_id"),
        F.filter(F.array(*names), lambda x: x.isNotNull()).alias("changed"),
    )
    return out.where(F.col("prev_crawl_id").isNotNull() & (F.size("changed") > 0))


PAIR_KEYS = ("crawl_id", "prev_crawl_id", "locality", "speciality")


def _pair_listings(cards_terms: DataFrame, searches: DataFrame, crawls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Search pairs next to their latest earlier successful crawl, and the
    providers each side of a pair lists.

    Returns the pairs (one row per crawl and pair that has an earlier
    successful crawl) and one row per pair and provider page listed in
    either crawl, with ``_cur`` / ``_prev`` set where the page is listed.
    """
    from pagesift.functions.columns import term

    ok_pairs = (
        searches.where(F.col("status") == "ok")
        .select("crawl_id", term(F.col("locality")).alias("locality"), term(F.col("speciality")).alias("speciality"))
        .distinct()
        .join(crawl_order(crawls), "crawl_id")
    )
    pairs = (
        with_previous(ok_pairs, ["locality", "speciality"], ["crawl_id"])
        .withColumn("prev_crawl_id", F.col("previous.crawl_id"))
        .where(F.col("prev_crawl_id").isNotNull())
        .select(*PAIR_KEYS)
    )
    listing = (
        cards_terms.where(F.col("detail_url").isNotNull())
        .select("crawl_id", F.col("locality_term").alias("locality"), F.col("speciality_term").alias("speciality"), "detail_url")
        .distinct()
    )
    current = pairs.join(listing, ["crawl_id", "locality", "speciality"])
    previous = pairs.join(
        listing.withColumnRenamed("crawl_id", "prev_crawl_id"), ["prev_crawl_id", "locality", "speciality"]
    )
    both = current.withColumn("_cur", F.lit(True)).join(
        previous.withColumn("_prev", F.lit(True)), [*PAIR_KEYS, "detail_url"], "full_outer"
    )
    return pairs, both


def snapshot_diff(cards_terms: DataFrame, searches: DataFrame, crawls: DataFrame) -> DataFrame:
    """Providers added to or removed from a search pair's results since the
    latest earlier crawl that searched the pair successfully."""
    _, both = _pair_listings(cards_terms, searches, crawls)
    return both.where(F.col("_cur").isNull() | F.col("_prev").isNull()).select(
        *PAIR_KEYS,
        "detail_url",
        F.when(F.col("_cur").isNotNull(), "added").otherwise("removed").alias("change"),
    )


def listing_churn(cards_terms: DataFrame, searches: DataFrame, crawls: DataFrame) -> DataFrame:
    """Per search pair and crawl, how many providers it lists now and listed
    at the latest earlier successful crawl of the pair, and how many entered
    and left in between.

    Every pair with an earlier successful crawl has a row, zeros included.
    The counts combine map-side, so a pair listing a large share of all
    providers does not gather its pages in one task.
    """
    pairs, both = _pair_listings(cards_terms, searches, crawls)
    cur, prev = F.col("_cur").isNotNull(), F.col("_prev").isNotNull()
    counts = both.groupBy(*PAIR_KEYS).agg(
        F.count_if(cur).alias("listed"),
        F.count_if(prev).alias("previously_listed"),
        F.count_if(cur & ~prev).alias("added"),
        F.count_if(prev & ~cur).alias("removed"),
    )
    measures = ("listed", "previously_listed", "added", "removed")
    return pairs.join(counts, list(PAIR_KEYS), "left").select(
        *PAIR_KEYS, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in measures]
    )


def fee_trend(cards_terms: DataFrame, details: DataFrame, crawls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Fees of the providers each search pair lists, per crawl: providers
    with a loaded page, how many show a fee, the median and 90th percentile
    fee, and how many show a different fee text than at their page's
    previous crawl.

    The quantiles come from ``percentile_approx``, a bounded mergeable
    summary per group.
    """
    from pagesift.operators.reports import fee_value

    listed = (
        cards_terms.where(F.col("detail_url").isNotNull())
        .select(
            "crawl_id",
            F.col("locality_term").alias("locality"),
            F.col("speciality_term").alias("speciality"),
            "detail_url",
        )
        .distinct()
    )
    dated = details.select("crawl_id", "detail_url", "fee").join(crawl_order(crawls), "crawl_id")
    pages = with_previous(dated, ["detail_url"], ["crawl_id", "fee"]).select(
        "crawl_id",
        "detail_url",
        fee_value().alias("fee_value"),
        (F.col("previous").isNotNull() & ~_same(F.col("fee"), F.col("previous.fee"))).alias("fee_changed"),
    )
    q = F.percentile_approx("fee_value", [0.5, 0.9], accuracy)
    return (
        listed.join(pages, ["crawl_id", "detail_url"])
        .groupBy("crawl_id", "locality", "speciality")
        .agg(
            F.count(F.lit(1)).alias("providers"),
            F.count("fee_value").alias("with_fee"),
            q.alias("q"),
            F.count_if("fee_changed").alias("fee_changed"),
        )
        .select(
            "crawl_id",
            "locality",
            "speciality",
            "providers",
            "with_fee",
            F.col("q")[0].alias("fee_p50"),
            F.col("q")[1].alias("fee_p90"),
            "fee_changed",
        )
    )


def licence_reuse_over_time(details: DataFrame, crawls: DataFrame) -> DataFrame:
    """Licence numbers carried by two or more provider pages over all crawls,
    told apart as ``moved`` (one page at a time, a different one later) or
    ``shared`` (two or more pages in the same crawl).

    Per licence: the crawls it appears in, its distinct pages, the most pages
    carrying it in one crawl, how many of its crawls carry a different set of
    pages than its previous crawl, and the pages added and dropped in those
    steps.  Steps run between consecutive crawls in which the licence
    appears; pages of crawls missing from ``crawls`` are left out.  Set differences come from a join keyed by page, and every
    count combines map-side, so a licence that a large share of all pages
    carries is spread over many tasks rather than gathered in one.
    """
    rows = (
        details.where(
            F.col("detail_url").isNotNull() & F.col("licence_number").isNotNull() & (F.col("licence_number") != 0)
        )
        .select("licence_number", "crawl_id", "detail_url")
        .distinct()
        .join(crawl_order(crawls).select("crawl_id"), "crawl_id", "left_semi")
    )
    per_crawl = (
        rows.groupBy("licence_number", "crawl_id")
        .agg(F.count(F.lit(1)).alias("pages"))
        .join(crawl_order(crawls), "crawl_id")
    )
    w = Window.partitionBy("licence_number").orderBy("started_at", "crawl_id")
    neighbours = per_crawl.select(
        "licence_number",
        "crawl_id",
        F.lag("crawl_id").over(w).alias("prev_crawl_id"),
        F.lead("crawl_id").over(w).alias("next_crawl_id"),
    )
    placed = rows.join(neighbours, ["licence_number", "crawl_id"])
    step = ["licence_number", "crawl_id", "prev_crawl_id", "detail_url"]
    current = placed.where(F.col("prev_crawl_id").isNotNull()).select(*step, F.lit(True).alias("_cur"))
    previous = placed.where(F.col("next_crawl_id").isNotNull()).select(
        "licence_number",
        F.col("next_crawl_id").alias("crawl_id"),
        F.col("crawl_id").alias("prev_crawl_id"),
        "detail_url",
        F.lit(True).alias("_prev"),
    )
    cur, prev = F.col("_cur").isNotNull(), F.col("_prev").isNotNull()
    steps = (
        current.join(previous, step, "full_outer")
        .groupBy("licence_number", "crawl_id")
        .agg(F.count_if(cur & ~prev).alias("added"), F.count_if(prev & ~cur).alias("dropped"))
    )
    changes = steps.groupBy("licence_number").agg(
        F.count_if((F.col("added") > 0) | (F.col("dropped") > 0)).alias("changes"),
        F.sum("added").alias("pages_added"),
        F.sum("dropped").alias("pages_dropped"),
    )
    spread = per_crawl.groupBy("licence_number").agg(
        F.count(F.lit(1)).alias("crawls"), F.max("pages").alias("max_pages_in_crawl")
    )
    pages = rows.select("licence_number", "detail_url").distinct().groupBy("licence_number").agg(
        F.count(F.lit(1)).alias("pages")
    )
    return (
        pages.where(F.col("pages") >= 2)
        .join(spread, "licence_number")
        .join(changes, "licence_number", "left")
        .select(
            "licence_number",
            F.when(F.col("max_pages_in_crawl") >= 2, "shared").otherwise("moved").alias("kind"),
            F.col("crawls").cast("bigint").alias("crawls"),
            F.col("pages").cast("bigint").alias("pages"),
            F.col("max_pages_in_crawl").cast("bigint").alias("max_pages_in_crawl"),
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                for c in ("changes", "pages_added", "pages_dropped")
            ],
        )
    )


def rank_movement(cards_terms: DataFrame, searches: DataFrame, crawls: DataFrame) -> DataFrame:
    """How providers moved in each search pair's results since the pair's
    latest earlier successful crawl.

    A provider's place in a pair is its best rank over the pair's cards in
    that crawl (cards on earlier pages plus position, cards without a link
    counted).  Per pair and crawl, among the providers listed both times:
    how many are kept, rose, fell or stayed, the mean rise (previous rank
    minus rank, so positive is better), the largest rise and the largest
    fall.  Every pair with an earlier successful crawl has a row; the rise
    figures are null where no provider was kept.

    Each ranked provider is placed once against a small table of each
    pair's previous and next crawl (one row per crawl and pair, broadcast
    when its measured size allows); the comparison of the two crawls is
    keyed by page, so a pair listing a large share of all providers is not
    gathered in one task.
    """
    pairs, _ = _pair_listings(cards_terms, searches, crawls)
    pair_keys = ["crawl_id", "locality", "speciality"]
    neighbours = pairs.join(
        pairs.select(
            F.col("prev_crawl_id").alias("crawl_id"), "locality", "speciality", F.col("crawl_id").alias("next_crawl_id")
        ),
        pair_keys,
        "full_outer",
    )
    best = (
        card_ranks(cards_terms)
        .where(F.col("detail_url").isNotNull())
        .groupBy("crawl_id", F.col("locality_term").alias("locality"), F.col("speciality_term").alias("speciality"),
                 "detail_url")
        .agg(F.min("rank").alias("rank"))
    )
    placed = best.join(neighbours, pair_keys)
    current = placed.where(F.col("prev_crawl_id").isNotNull()).select(*PAIR_KEYS, "detail_url", "rank")
    previous = placed.where(F.col("next_crawl_id").isNotNull()).select(
        F.col("next_crawl_id").alias("crawl_id"),
        F.col("crawl_id").alias("prev_crawl_id"),
        "locality",
        "speciality",
        "detail_url",
        F.col("rank").alias("prev_rank"),
    )
    rise = F.col("prev_rank") - F.col("rank")
    moves = (
        current.join(previous, [*PAIR_KEYS, "detail_url"])
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count(F.lit(1)).alias("kept"),
            F.count_if(rise > 0).alias("rose"),
            F.count_if(rise < 0).alias("fell"),
            F.count_if(rise == 0).alias("stayed"),
            F.avg(rise).alias("mean_rise"),
            F.max(rise).alias("largest_rise"),
            F.max(-rise).alias("largest_fall"),
        )
    )
    counts = ("kept", "rose", "fell", "stayed")
    return pairs.join(moves, list(PAIR_KEYS), "left").select(
        *PAIR_KEYS,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.col("mean_rise").cast("double").alias("mean_rise"),
        F.col("largest_rise").cast("bigint").alias("largest_rise"),
        F.col("largest_fall").cast("bigint").alias("largest_fall"),
    )
