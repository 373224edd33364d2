"""Reports over the directory tables: crawl health, coverage, fees, reception.

Every report is an aggregation over the normalised tables.  Searched terms
are compared across crawls with outer white space removed (see
:func:`pagesift.functions.columns.term`); case and inner text are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.functions.columns import parse_integer, strip_space, term
from pagesift.operators.schedule import timed_rows
from pagesift.operators.searches import SEARCH_KEY
from pagesift.profile import DEFAULT, Profile


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


# -- captures ---------------------------------------------------------------


def distinct_capture_rows(captures: DataFrame, *cols) -> DataFrame:
    """One row per capture_id with a few light columns (copies are identical)."""
    return captures.select("capture_id", *cols).dropDuplicates(["capture_id"])


def retry_profile(captures: DataFrame, flags: DataFrame) -> DataFrame:
    """Captures and loaded captures per page kind and attempt number."""
    all_caps = captures.groupBy("kind", "attempt").agg(F.count_distinct("capture_id").alias("captures"))
    loaded = (
        flags.where("loaded")
        .groupBy("kind", "attempt")
        .agg(F.count_distinct("capture_id").alias("loaded"))
    )
    return all_caps.join(loaded, ["kind", "attempt"], "left").select(
        "kind", "attempt", "captures", F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded")
    )


def lag_seconds():
    return F.timestamp_diff("MICROSECOND", F.col("captured_at"), F.col("stored_at")) / F.lit(1e6)


# The lateness report in SQL over the raw tables (copies of a capture are equal rows).
STORE_LATENESS_SQL = """
SELECT crawl_id,
       count(*) AS captures,
       count(*) FILTER (WHERE lag > 3600) AS late,
       max(lag) AS max_lag_seconds
FROM (
    SELECT DISTINCT capture_id, crawl_id,
           (epoch_us(stored_at) - epoch_us(captured_at)) / 1e6 AS lag
    FROM captures
) AS c
GROUP BY crawl_id
"""


def store_lateness(captures: DataFrame) -> DataFrame:
    """Per crawl: captures, those stored over an hour after capture, largest lag."""
    rows = distinct_capture_rows(captures, "crawl_id", "captured_at", "stored_at").withColumn("lag", lag_seconds())
    return rows.groupBy("crawl_id").agg(
        _count("captures"),
        F.count(F.when(F.col("lag") > 3600, 1)).alias("late"),
        F.max("lag").alias("max_lag_seconds"),
    )


# The page-size profile in SQL over the raw tables.
PAGE_SIZE_STATS_SQL = """
SELECT kind,
       count(*) AS captures,
       count(*) FILTER (WHERE html IS NULL) AS null_html,
       count(*) FILTER (WHERE html = '') AS empty_html,
       avg(length(html)) AS avg_chars,
       max(length(html)) AS max_chars
FROM (SELECT DISTINCT capture_id, kind, html FROM captures) AS c
GROUP BY kind
"""


def page_size_stats(captures: DataFrame) -> DataFrame:
    """Page sizes by kind, counting failed fetches (null) and empty pages."""
    rows = distinct_capture_rows(
        captures.withColumn("chars", F.length("html")), "kind", "chars"
    )
    return rows.groupBy("kind").agg(
        _count("captures"),
        F.count(F.when(F.col("chars").isNull(), 1)).alias("null_html"),
        F.count(F.when(F.col("chars") == 0, 1)).alias("empty_html"),
        F.avg("chars").alias("avg_chars"),
        F.max("chars").cast("bigint").alias("max_chars"),
    )


# -- crawls and searches ---------------------------------------------------


def crawl_health(crawls, searches, captures, first_loaded, pending, cards) -> DataFrame:
    """One row per crawl: searches by status, captures, loaded and pending
    pages, cards.  Each part is aggregated per crawl before the joins."""
    s = searches.groupBy("crawl_id").agg(
        _count("searches"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("ok"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "pending", 1)).alias("pending"),
    )
    c = captures.groupBy("crawl_id").agg(F.count_distinct("capture_id").alias("captures"))
    lp = first_loaded.groupBy("crawl_id").agg(_count("loaded_pages"))
    pp = pending.groupBy("crawl_id").agg(_count("pending_pages"))
    cc = cards.groupBy("crawl_id").agg(_count("cards"))
    out = crawls.select("crawl_id", "started_at", "finished_at")
    for part in (s, c, lp, pp, cc):
        out = out.join(part, "crawl_id", "left")
    counts = ["searches", "ok", "failed", "pending", "captures", "loaded_pages", "pending_pages", "cards"]
    return out.select(
        "crawl_id", "started_at", "finished_at", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in counts]
    )


def pending_urls(searches, result_pages, cards, first_loaded, tries) -> DataFrame:
    """Needed pages with no loaded capture: search pages, later result pages
    and provider pages of cards.  One row per (crawl_id, url)."""
    needed = (
        searches.select("crawl_id", F.col("search_url").alias("url"), F.lit("search").alias("kind"))
        .unionByName(
            result_pages.where(F.col("page_no") > 1).select(
                "crawl_id", F.col("page_url").alias("url"), F.lit("results").alias("kind")
            )
        )
        .unionByName(
            cards.where(F.col("detail_url").isNotNull()).select(
                "crawl_id", F.col("detail_url").alias("url"), F.lit("detail").alias("kind")
            )
        )
        .groupBy("crawl_id", "url")
        .agg(F.min("kind").alias("kind"))
    )
    missing = needed.join(first_loaded.select("crawl_id", "url"), ["crawl_id", "url"], "left_anti")
    return missing.join(tries, ["crawl_id", "url"], "left").select(
        "crawl_id", "url", "kind", F.coalesce("tries", F.lit(0)).cast("bigint").alias("tries")
    )


def search_total_mismatch(searches, result_pages, first_loaded, cards) -> DataFrame:
    """Fully loaded ok searches whose stated total differs from their cards."""
    pages = result_pages.join(
        first_loaded.select("crawl_id", F.col("url").alias("page_url"), F.lit(1).alias("_loaded")),
        ["crawl_id", "page_url"],
        "left",
    )
    complete = pages.groupBy(*SEARCH_KEY).agg(
        F.count(F.lit(1)).alias("_pages"), F.count("_loaded").alias("_loaded_pages")
    ).where(F.col("_pages") == F.col("_loaded_pages"))
    per_search = cards.groupBy(*SEARCH_KEY).agg(_count("cards"))
    total = strip_space(F.col("total_text"))
    stated = parse_integer(total, r"^[0-9]+\z")
    return (
        searches.where(F.col("status") == "ok")
        .join(complete.select(*SEARCH_KEY), list(SEARCH_KEY))
        .join(per_search, list(SEARCH_KEY), "left")
        .select(*SEARCH_KEY, stated.alias("stated_total"), F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"))
        .where(F.col("stated_total").isNull() | (F.col("stated_total") != F.col("cards")))
    )


def coverage_gaps(searches) -> DataFrame:
    """Searched (locality, speciality) pairs with no ok search in any crawl."""
    s = searches.select(term(F.col("locality")).alias("locality"), term(F.col("speciality")).alias("speciality"), "status")
    return (
        s.groupBy("locality", "speciality")
        .agg(
            _count("planned"),
            F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
            F.count(F.when(F.col("status") == "pending", 1)).alias("pending"),
            F.count(F.when(F.col("status") == "ok", 1)).alias("_ok"),
        )
        .where(F.col("_ok") == 0)
        .drop("_ok")
    )


# -- cards and providers ---------------------------------------------------


def cards_with_terms(cards: DataFrame, searches: DataFrame) -> DataFrame:
    """Cards with their search's compared terms and search time."""
    s = searches.select(
        *SEARCH_KEY,
        term(F.col("locality")).alias("locality_term"),
        term(F.col("speciality")).alias("speciality_term"),
        "searched_at",
    )
    return cards.join(s, list(SEARCH_KEY))


def duplicate_cards_in_search(cards: DataFrame) -> DataFrame:
    return (
        cards.where(F.col("detail_url").isNotNull())
        .groupBy(*SEARCH_KEY, "detail_url")
        .agg(_count("times"))
        .where(F.col("times") >= 2)
    )


def cards_with_search(cards: DataFrame, searches: DataFrame) -> DataFrame:
    """Each card with its search's own fields; date and time as text."""
    s = searches.select(
        *SEARCH_KEY,
        F.date_format("searched_at", "yyyy-MM-dd").alias("search_date"),
        F.date_format("searched_at", "HH:mm:ss").alias("search_time"),
        "locality",
        "speciality",
        "radius",
        "total_text",
        "own_count_text",
        "page_count",
    )
    return cards.select(*SEARCH_KEY, "page_no", "position").join(s, list(SEARCH_KEY))


def listed_providers(cards_terms: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct (crawl_id, locality, detail_url) whose provider page loaded."""
    listed = cards_terms.where(F.col("detail_url").isNotNull()).select(
        "crawl_id", F.col("locality_term").alias("locality"), "detail_url"
    ).distinct()
    return listed.join(details.select("crawl_id", "detail_url"), ["crawl_id", "detail_url"], "left_semi")


def language_coverage(listed: DataFrame, details: DataFrame) -> DataFrame:
    langs = details.select("crawl_id", "detail_url", F.explode(F.array_distinct("languages")).alias("language"))
    return listed.join(langs, ["crawl_id", "detail_url"]).groupBy("crawl_id", "locality", "language").agg(
        _count("providers")
    )


def own_clinic_share(listed: DataFrame, details: DataFrame) -> DataFrame:
    flagged = listed.join(details.select("crawl_id", "detail_url", "own_clinic"), ["crawl_id", "detail_url"])
    return (
        flagged.groupBy("crawl_id", "locality")
        .agg(_count("providers"), F.count(F.when(F.col("own_clinic"), 1)).alias("own_clinic_providers"))
        .withColumn("share", F.col("own_clinic_providers") / F.col("providers"))
    )


EVENING_MINUTE = 18 * 60


def evening_reception(listed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Share of listed providers with a timed row ending after 18:00."""
    evening_pages = (
        timed_rows(schedule).where(F.col("end_min") > EVENING_MINUTE).select("crawl_id", "detail_url").distinct()
        .withColumn("_evening", F.lit(True))
    )
    flagged = listed.join(evening_pages, ["crawl_id", "detail_url"], "left")
    return (
        flagged.groupBy("crawl_id", "locality")
        .agg(_count("providers"), F.count("_evening").alias("evening"))
        .withColumn("share", F.col("evening") / F.col("providers"))
    )


def fee_value():
    """The integer of the first run of ASCII digits in the fee text."""
    digits = F.regexp_extract(F.col("fee"), r"[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("bigint"))


def fee_rows(cards_terms: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct (crawl_id, detail_url, speciality) of listed providers with fees."""
    listed = cards_terms.where(F.col("detail_url").isNotNull()).select(
        "crawl_id", "detail_url", F.col("speciality_term").alias("speciality")
    ).distinct()
    return listed.join(details.select("crawl_id", "detail_url", "fee"), ["crawl_id", "detail_url"]).withColumn(
        "fee_value", fee_value()
    )


def fee_summary_by_speciality(rows: DataFrame) -> DataFrame:
    return rows.groupBy("speciality").agg(
        _count("providers"),
        F.count("fee_value").alias("with_fee"),
        F.min("fee_value").alias("min_fee"),
        F.max("fee_value").alias("max_fee"),
        F.avg("fee_value").alias("avg_fee"),
    )


def approx_fee_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile fee per speciality from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group and returns a
    value of the group within rank error ``n / accuracy``.
    """
    q = F.percentile_approx("fee_value", [0.5, 0.9], accuracy)
    return (
        rows.where(F.col("fee_value").isNotNull())
        .groupBy("speciality")
        .agg(_count("n"), q.alias("q"))
        .select("speciality", "n", F.col("q")[0].cast("double").alias("fee_p50"), F.col("q")[1].cast("double").alias("fee_p90"))
    )


def approx_distinct_providers(cards_terms: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct provider pages per crawl and locality."""
    return (
        cards_terms.where(F.col("detail_url").isNotNull())
        .groupBy("crawl_id", F.col("locality_term").alias("locality"))
        .agg(F.approx_count_distinct("detail_url", rsd).cast("bigint").alias("providers_approx"))
    )


def multi_speciality_providers(cards_terms: DataFrame) -> DataFrame:
    return (
        cards_terms.where(F.col("detail_url").isNotNull())
        .groupBy("crawl_id", "detail_url")
        .agg(F.count_distinct("speciality_term").alias("specialities"))
        .where(F.col("specialities") >= 2)
    )


_DDMMYY = r"^([0-9]{2})/([0-9]{2})/([0-9]{2})\z"


def appointment_date():
    """The next-appointment date when it is exactly dd/MM/yy and a real date."""
    s = F.col("next_spot_date")
    iso = F.concat(
        F.lit("20"), F.regexp_extract(s, _DDMMYY, 3), F.lit("-"), F.regexp_extract(s, _DDMMYY, 2), F.lit("-"),
        F.regexp_extract(s, _DDMMYY, 1),
    )
    return F.when(s.rlike(_DDMMYY), F.try_to_date(iso, "yyyy-MM-dd"))


def appointment_wait(cards: DataFrame, searches: DataFrame) -> DataFrame:
    """Average and longest wait in days from search to next appointment."""
    s = searches.select(*SEARCH_KEY, term(F.col("speciality")).alias("speciality"), "searched_at")
    rows = cards.select(*SEARCH_KEY, "next_spot_date").join(s, list(SEARCH_KEY)).withColumn(
        "wait", F.datediff(appointment_date(), F.to_date("searched_at"))
    )
    return rows.groupBy("crawl_id", "speciality").agg(
        _count("cards"),
        F.count("wait").alias("dated"),
        F.avg("wait").alias("avg_wait_days"),
        F.max("wait").cast("int").alias("max_wait_days"),
    )


def appointment_wait_trend(cards: DataFrame, searches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile wait in days from search to next
    appointment, per crawl, locality and speciality, to follow waiting times
    across crawls.

    The quantiles come from ``percentile_approx``, a mergeable summary with a
    bounded size per group (rank error at most ``n / accuracy``), so a group
    holding a large share of all cards never gathers its values in one task.
    """
    s = searches.select(
        *SEARCH_KEY,
        term(F.col("locality")).alias("locality"),
        term(F.col("speciality")).alias("speciality"),
        "searched_at",
    )
    rows = cards.select(*SEARCH_KEY, "next_spot_date").join(s, list(SEARCH_KEY)).withColumn(
        "wait", F.datediff(appointment_date(), F.to_date("searched_at"))
    )
    q = F.percentile_approx("wait", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("crawl_id", "locality", "speciality")
        .agg(_count("cards"), F.count("wait").alias("dated"), q.alias("q"))
        .select(
            "crawl_id",
            "locality",
            "speciality",
            "cards",
            "dated",
            F.col("q")[0].cast("int").alias("wait_p50_days"),
            F.col("q")[1].cast("int").alias("wait_p90_days"),
        )
    )


def sample_cards(cards_terms: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each card independently with probability ``fraction``.

    The decision is a hash of the seed and the card key, so it does not depend
    on partitioning or input order.
    """
    scale = 1 << 40
    u = F.pmod(F.xxhash64(F.lit(seed), "crawl_id", "loc_ord", "spec_ord", "page_no", "position"), F.lit(scale))
    return cards_terms.where(u < F.lit(int(fraction * scale))).select(
        *SEARCH_KEY, "page_no", "position", "detail_url", F.col("speciality_term").alias("speciality")
    )


def clinic_address_groups(cards: DataFrame) -> DataFrame:
    return (
        cards.where(
            F.col("detail_url").isNotNull() & F.col("clinic_street").isNotNull() & F.col("clinic_locality").isNotNull()
        )
        .groupBy("crawl_id", "clinic_street", "clinic_locality")
        .agg(F.count_distinct("detail_url").alias("providers"))
        .where(F.col("providers") >= 2)
    )


def unmatched_names(cards: DataFrame, given: DataFrame, family: DataFrame) -> DataFrame:
    """Card names with no lookup row of the same gender and exact name."""
    parts = []
    for label, name_col, lookup in (("given", "given_name", given), ("family", "family_name", family)):
        keys = lookup.select("gender", "name").distinct()
        names = (
            cards.where(F.col("gender").isNotNull() & F.col(name_col).isNotNull())
            .groupBy("gender", F.col(name_col).alias("name"))
            .agg(_count("cards"))
        )
        parts.append(
            names.join(keys, ["gender", "name"], "left_anti").select(
                F.lit(label).alias("lookup"), "gender", "name", "cards"
            )
        )
    return parts[0].unionByName(parts[1])


def licence_conflicts(details: DataFrame) -> DataFrame:
    return (
        details.where(F.col("licence_number").isNotNull() & (F.col("licence_number") != 0))
        .groupBy("licence_number")
        .agg(F.count_distinct("detail_url").alias("urls"), F.count_distinct("crawl_id").alias("crawls"))
        .where(F.col("urls") >= 2)
    )


def education_by_institution(details: DataFrame) -> DataFrame:
    entries = details.select("detail_url", F.explode("education").alias("e")).select(
        "detail_url", F.col("e.institution").alias("institution"), F.col("e.degree").alias("degree")
    ).where(F.col("institution").isNotNull())
    providers = entries.groupBy("institution").agg(F.count_distinct("detail_url").alias("providers"))
    degrees = entries.groupBy("institution").agg(F.count_distinct("degree").alias("degrees"))
    return providers.join(degrees, "institution")


# -- data quality ------------------------------------------------------------


def _codes(*pairs):
    """Array of the codes whose condition holds (a null condition counts as false)."""
    return F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in pairs])


def card_problem_codes(card_structs: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Per card, the problems visible on the result page itself."""
    from pagesift.operators.cards import CARD_KEY, detail_url, name_columns

    card = F.col("card")
    names = name_columns(card.getField("heading"))
    section = F.get(F.filter("card.sections", lambda s: s["text"].contains(profile.address_label)), 0)
    address = section.getField("address")
    main = F.get("card.sections", 0).getField("items")
    sub = F.get("card.sections", 1).getField("items")
    codes = _codes(
        ("missing_link", detail_url(profile).isNull()),
        ("missing_heading", card.getField("heading").isNull()),
        ("missing_name", card.getField("heading").isNotNull() & names["family_name"].isNull()),
        ("missing_image", card.getField("avatar").isNull()),
        ("no_address", address.isNull()),
        ("bad_address", address.isNotNull() & ~address.contains(",")),
        ("no_appointment", F.coalesce(card.getField("appointment"), F.lit("")) == ""),
        ("no_sub_section", F.size("card.sections") < 2),
        ("main_overflow", F.size(main) > 3),
        ("sub_overflow", F.size(sub) > 4),
    )
    return card_structs.select(*CARD_KEY, detail_url(profile).alias("detail_url"), codes.alias("card_codes"))


def detail_problem_codes(details: DataFrame, detail_pages: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per provider page and crawl, the problems of its detail page."""
    cells = detail_pages.select(
        "crawl_id", "detail_url",
        F.size(F.coalesce(F.col("detail.dialog.cells"), F.array().cast("array<string>"))).alias("cells"),
    )
    table = schedule.groupBy("crawl_id", "detail_url").agg(
        F.max(F.col("day").isNull().cast("int")).alias("unknown_day"),
        F.max((F.col("slot") > 3).cast("int")).alias("slot_overflow"),
    )
    rows = details.join(cells, ["crawl_id", "detail_url"]).join(table, ["crawl_id", "detail_url"], "left")
    codes = _codes(
        ("bad_licence", F.coalesce(F.col("licence_number"), F.lit(0)) == 0),
        ("language_overflow", F.size("languages") > 8),
        ("education_overflow", F.size("education") > 4),
        ("short_group", (F.col("cells") % 3) != 0),
        ("unknown_day", F.col("unknown_day") == 1),
        ("slot_overflow", F.col("slot_overflow") == 1),
    )
    return rows.select("crawl_id", "detail_url", codes.alias("detail_codes"), F.lit(True).alias("_found"))


def card_issues(card_codes: DataFrame, detail_codes: DataFrame) -> DataFrame:
    """Cards with at least one problem, and the sorted list of problem codes."""
    from pagesift.operators.cards import CARD_KEY

    joined = card_codes.join(detail_codes, ["crawl_id", "detail_url"], "left")
    all_codes = F.concat(
        "card_codes",
        F.coalesce("detail_codes", F.array().cast("array<string>")),
        F.array(F.when(F.col("_found").isNull(), F.lit("detail_missing"))),
    )
    issues = F.array_sort(F.filter(all_codes, lambda x: x.isNotNull()))
    return joined.select(*CARD_KEY, "detail_url", issues.alias("issues")).where(F.size("issues") > 0)


def refetch_waste(captures: DataFrame, first_loaded: DataFrame) -> DataFrame:
    """Per crawl and page kind: captures stored, distinct requests, retries,
    requests that loaded, and captures per request."""
    rows = distinct_capture_rows(captures, "crawl_id", "kind", "url", "attempt")
    per_kind = rows.groupBy("crawl_id", "kind").agg(
        _count("captures"),
        F.count_distinct("url").alias("requests"),
        F.count(F.when(F.col("attempt") > 1, 1)).alias("retries"),
    )
    loaded = first_loaded.groupBy("crawl_id", "kind").agg(_count("loaded_requests"))
    return per_kind.join(loaded, ["crawl_id", "kind"], "left").select(
        "crawl_id",
        "kind",
        "captures",
        "requests",
        "retries",
        F.coalesce("loaded_requests", F.lit(0)).cast("bigint").alias("loaded_requests"),
        (F.col("captures") / F.col("requests")).alias("captures_per_request"),
    )
