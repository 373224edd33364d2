"""Runnable jobs: each takes a SparkSession and the folder of input tables.

Every function here reads the input tables from ``tables_dir`` (see
:mod:`pagesift.sources.tables`), runs one job and returns its result as a
DataFrame.  Jobs that write tables take an output folder; when it is not given
they write under a fresh folder in the session's checkpoint directory and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.operators import addresses as adr
from pagesift.operators import availability as avl
from pagesift.operators import cards as crd
from pagesift.operators import clusters as clu
from pagesift.operators import details as det
from pagesift.operators import elements as ele
from pagesift.operators import ingest as ing
from pagesift.operators import lookup as lkp
from pagesift.operators import markup as mkp
from pagesift.operators import providers as prv
from pagesift.operators import register as reg
from pagesift.operators import reports as rep
from pagesift.operators import schedule as sch
from pagesift.operators import search_plan as pln
from pagesift.operators import searches as srch
from pagesift.operators import snapshot as snp
from pagesift.plans import archive, backfill, provider_tables, resume
from pagesift.plans.directory import Directory
from pagesift.profile import GENERIC_SELECTORS
from pagesift.session import default_parallelism, materialize, work_path
from pagesift.sources import tables


def _dir(spark: SparkSession, tables_dir: str, materialize: bool = False) -> Directory:
    return Directory.from_dir(spark, tables_dir, materialize=materialize)


def gathered(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with equal keys in one task, or in a few where they are many.

    Before a partitioned write this leaves about one file for each folder; otherwise
    every task writes a file of its own to nearly every folder.
    """
    return df.hint("rebalance", *keys)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _written(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None,
             partition_by: list[str] | None = None) -> DataFrame:
    path = out_dir or work_path(spark, name)
    write_table(df, path, partition_by)
    read = spark.read.parquet(path)
    return read.select(*df.columns)


# -- pages and captures ------------------------------------------------------


def select_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All matches of the generic selector list on every captured page."""
    return ele.select_elements(tables.read_captures(spark, tables_dir), GENERIC_SELECTORS,
                               min_partitions=default_parallelism(spark))


def select_within(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List items under their section and card on every result page."""
    return ele.select_within(tables.read_captures(spark, tables_dir), min_partitions=default_parallelism(spark))


def first_loaded_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen (earliest loaded) capture of every request, with its tries."""
    return _dir(spark, tables_dir).first_loaded_captures


def retry_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _dir(spark, tables_dir)
    return rep.retry_profile(d.captures, d.flags)


def store_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.store_lateness(tables.read_captures(spark, tables_dir))


def page_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.page_size_stats(tables.read_captures(spark, tables_dir))


# -- searches ----------------------------------------------------------------


def build_searches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the searches table."""
    return _written(spark, _dir(spark, tables_dir).searches, "searches", out_dir)


def failed_searches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the report of searches that found no providers."""
    return _written(spark, srch.failed_searches(_dir(spark, tables_dir).searches), "failed_searches", out_dir)


def result_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dir(spark, tables_dir).result_pages


def pending_urls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the pages to capture again."""
    d = _dir(spark, tables_dir, materialize=True)
    return _written(spark, d.pending, "pending_urls", out_dir)


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.coverage_gaps(_dir(spark, tables_dir).searches)


def crawl_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _dir(spark, tables_dir, materialize=True)
    return rep.crawl_health(d.crawls, d.searches, d.captures, d.first_loaded_captures, d.pending, d.exploded_cards)


def search_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _dir(spark, tables_dir, materialize=True)
    return rep.search_total_mismatch(d.searches, d.result_pages, d.first_loaded_captures, d.exploded_cards)


# -- cards -------------------------------------------------------------------


def explode_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dir(spark, tables_dir).exploded_cards


def _card_columns(spark, tables_dir, *cols) -> DataFrame:
    return _dir(spark, tables_dir).card_fields.select(*crd.CARD_KEY, *cols)


def card_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _card_columns(spark, tables_dir, "title", "full_name", "family_name", "given_name", "gender")


def card_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _card_columns(spark, tables_dir, "clinic_street", "clinic_locality")


def card_appointment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _card_columns(spark, tables_dir, "next_spot_dow", "next_spot_date")


def card_specialities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _card_columns(spark, tables_dir, "main_specialities", "sub_specialities")


def main_speciality_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snp.main_speciality_slots(_dir(spark, tables_dir).card_fields)


def sub_speciality_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snp.sub_speciality_slots(_dir(spark, tables_dir).card_fields)


def name_score_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dir(spark, tables_dir).cards.select(*crd.CARD_KEY, "given_score", "family_score")


def build_cards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the cards table."""
    return _written(spark, _dir(spark, tables_dir).cards, "cards", out_dir)


def load_name_scores(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Validated lookup rows with the effective flag; invalid rows are written
    to a quarantine table."""
    scores, quarantine = lkp.load_name_scores(
        tables.read_name_scores(spark, tables_dir, "given"), tables.read_name_scores(spark, tables_dir, "family")
    )
    write_table(quarantine, quarantine_dir or work_path(spark, "name_scores_quarantine"))
    return scores


def unmatched_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _dir(spark, tables_dir)
    return rep.unmatched_names(d.card_fields, d.given_scores, d.family_scores)


def snapshot_row_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snp.snapshot_row_numbers(_dir(spark, tables_dir).exploded_cards)


def duplicate_cards_in_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.duplicate_cards_in_search(_dir(spark, tables_dir).exploded_cards)


def cards_with_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _dir(spark, tables_dir)
    return rep.cards_with_search(d.exploded_cards, d.searches)


def clinic_address_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.clinic_address_groups(_dir(spark, tables_dir).card_fields)


def sample_cards_for_review(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible one-percent sample of cards per searched speciality."""
    d = _dir(spark, tables_dir)
    return rep.sample_cards(rep.cards_with_terms(d.exploded_cards, d.searches), fraction, seed)


# -- details and timetables --------------------------------------------------


def _detail_columns(spark, tables_dir, *cols) -> DataFrame:
    return _dir(spark, tables_dir).details.select(*det.DETAIL_KEY, *cols)


def detail_licence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _detail_columns(spark, tables_dir, "licence_text", "licence_number", "masked_id")


def detail_fee_clinic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _detail_columns(spark, tables_dir, "fee", "own_clinic")


def detail_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _detail_columns(spark, tables_dir, "languages")


def detail_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _detail_columns(spark, tables_dir, "education")


def language_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snp.language_slots(_dir(spark, tables_dir).details)


def education_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _dir(spark, tables_dir)
    rows = det.build_details(d.detail_pages, d.profile).join(
        d.detail_pages.select(
            *det.DETAIL_KEY,
            F.size(F.coalesce(F.col("detail.dialog.cells"), F.array().cast("array<string>"))).alias("education_cells"),
        ),
        list(det.DETAIL_KEY),
    )
    return snp.education_slots(rows)


def build_details(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the details table."""
    return _written(spark, _dir(spark, tables_dir).details, "details", out_dir)


def build_schedule(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the long reception-hours table."""
    return _written(spark, _dir(spark, tables_dir).schedule, "schedule", out_dir)


def weekly_reception_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _dir(spark, tables_dir)
    return sch.weekly_reception_hours(d.detail_pages, d.schedule)


def licence_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.licence_conflicts(_dir(spark, tables_dir).details)


def education_by_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.education_by_institution(_dir(spark, tables_dir).details)


# -- cards with details ------------------------------------------------------


def cards_with_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card with its provider record from the same crawl."""
    d = _dir(spark, tables_dir, materialize=True)
    dim = d.details.select(
        *det.DETAIL_KEY, "licence_number", "masked_id", "fee", "own_clinic", "languages", F.lit(True).alias("_found")
    )
    joined = d.cards.select(*crd.CARD_KEY, "detail_url").join(dim, list(det.DETAIL_KEY), "left")
    return joined.select(
        *crd.CARD_KEY,
        "detail_url",
        "licence_number",
        "masked_id",
        "fee",
        "own_clinic",
        "languages",
        F.col("_found").isNull().alias("detail_missing"),
    )


def _listed(d: Directory) -> DataFrame:
    return rep.listed_providers(rep.cards_with_terms(d.exploded_cards, d.searches), d.details)


def language_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _dir(spark, tables_dir, materialize=True)
    return rep.language_coverage(_listed(d), d.details)


def own_clinic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _dir(spark, tables_dir, materialize=True)
    return rep.own_clinic_share(_listed(d), d.details)


def evening_reception(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _dir(spark, tables_dir, materialize=True)
    return rep.evening_reception(_listed(d), d.schedule)


def _fee_rows(d: Directory) -> DataFrame:
    return rep.fee_rows(rep.cards_with_terms(d.exploded_cards, d.searches), d.details)


def fee_summary_by_speciality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.fee_summary_by_speciality(_fee_rows(_dir(spark, tables_dir, materialize=True)))


def approx_fee_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.approx_fee_quantiles(_fee_rows(_dir(spark, tables_dir, materialize=True)))


def approx_distinct_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _dir(spark, tables_dir)
    return rep.approx_distinct_providers(rep.cards_with_terms(d.exploded_cards, d.searches))


def multi_speciality_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _dir(spark, tables_dir)
    return rep.multi_speciality_providers(rep.cards_with_terms(d.exploded_cards, d.searches))


def appointment_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _dir(spark, tables_dir)
    return rep.appointment_wait(d.card_fields, d.searches)


def appointment_wait_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile days to the next free appointment per
    crawl, locality and speciality."""
    d = _dir(spark, tables_dir)
    return rep.appointment_wait_trend(d.card_fields, d.searches)


def card_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards with problems the wide snapshot hides or cannot show, with codes."""
    d = _dir(spark, tables_dir, materialize=True)
    return rep.card_issues(
        rep.card_problem_codes(d.card_structs, d.profile),
        rep.detail_problem_codes(d.details, d.detail_pages, d.schedule),
    )


def refetch_waste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the capture agent fetched the same page, per crawl and kind."""
    d = _dir(spark, tables_dir)
    return rep.refetch_waste(d.captures, d.first_loaded_captures)


# -- providers across crawls -------------------------------------------------


def provider_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prv.provider_listings(_dir(spark, tables_dir).exploded_cards)


def top_listed_providers(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    return prv.top_listed_providers(prv.provider_listings(_dir(spark, tables_dir).exploded_cards), top)


def _provider_records(d: Directory) -> DataFrame:
    return prv.latest_inputs(det.build_details(d.detail_pages, d.profile, keep=("captured_at",)), d.crawls)


def _merged_providers(spark: SparkSession, tables_dir: str, table_dir: str | None, table: str) -> DataFrame:
    base = table_dir or work_path(spark, "provider_tables")
    provider_tables.merge_details(spark, base, _provider_records(_dir(spark, tables_dir, materialize=True)))
    return provider_tables.read_stored(spark, base, table)


def provider_latest(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every crawl's details into the current-record table.

    ``table_dir`` holds the provider tables that earlier runs left behind and gets
    the merged ones; without it the merge starts from empty tables.
    """
    return _merged_providers(spark, tables_dir, table_dir, "latest").select(
        "detail_url", "crawl_id", "captured_at", "licence_number", "fee", "own_clinic", "languages"
    )


def provider_history(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every crawl's details into the versioned history (see
    :func:`provider_latest` for ``table_dir``)."""
    return _merged_providers(spark, tables_dir, table_dir, "history").select(*prv.HISTORY_COLUMNS)


def update_provider_tables(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Carry the stored provider tables forward by the crawls that they don't have yet,
    and report what every crawl changed.

    Only pages of new crawls are parsed; without a new crawl nothing is written.
    """
    base = table_dir or work_path(spark, "provider_tables")
    crawls = tables.read_crawls(spark, tables_dir)
    new, merged = crawls.select("crawl_id").distinct(), provider_tables.read_stored(spark, base, "crawls")
    if merged is not None:
        new = new.join(merged, "crawl_id", "left_anti")
    for ids in resume.id_groups(materialize(new, "new_crawls"), resume.GROUP_CRAWLS):
        d = resume.group_directory(spark, tables_dir, ids)
        provider_tables.merge_details(spark, base, _provider_records(d), d.crawls)
    stored = provider_tables.read_stored(spark, base, "history")
    if stored is None:  # no crawl at all
        stored = prv.merge_history(None, _provider_records(_dir(spark, tables_dir)))
    return prv.crawl_changes(stored, crawls)


def provider_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _dir(spark, tables_dir, materialize=True)
    return prv.provider_changes(d.details, d.schedule, d.crawls)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _dir(spark, tables_dir, materialize=True)
    return prv.snapshot_diff(rep.cards_with_terms(d.exploded_cards, d.searches), d.searches, d.crawls)


def listing_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search pair and crawl: providers listed now and at the pair's
    previous successful crawl, and how many entered and left."""
    d = _dir(spark, tables_dir, materialize=True)
    return prv.listing_churn(rep.cards_with_terms(d.exploded_cards, d.searches), d.searches, d.crawls)


def rank_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search pair and crawl: providers kept since the pair's previous
    successful crawl, how many rose, fell or stayed, and by how much."""
    d = _dir(spark, tables_dir, materialize=True)
    return prv.rank_movement(rep.cards_with_terms(d.exploded_cards, d.searches), d.searches, d.crawls)


def fee_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl, locality and speciality: fee quantiles of the listed
    providers and how many changed their fee since their previous crawl."""
    d = _dir(spark, tables_dir, materialize=True)
    return prv.fee_trend(rep.cards_with_terms(d.exploded_cards, d.searches), d.details, d.crawls)


def licence_reuse_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence numbers on more than one provider page over the crawls, as
    moved pages or licences shared by pages at the same time."""
    d = _dir(spark, tables_dir)
    return prv.licence_reuse_over_time(d.details, d.crawls)


def provider_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _dir(spark, tables_dir, materialize=True)
    return clu.provider_clusters(d.details, d.cards)


# -- the wide snapshot -------------------------------------------------------


def wide_inputs(d: Directory) -> DataFrame:
    """One row per card with every field the wide snapshot shows.

    The cards table feeds the row numbers and the join, so it is written once as a
    work table rather than derived twice.
    """
    cards = materialize(d.cards, "cards") if d.materialize else d.cards
    searches = d.searches.select(
        *srch.SEARCH_KEY, "locality", "speciality", "searched_at", "radius", "page_count", "total_text", "own_count_text"
    )
    dim = d.details.select(
        *det.DETAIL_KEY, "masked_id", "fee", "own_clinic",
        *snp.language_slot_columns(F.col("languages")), *snp.education_slot_columns(F.col("education")),
    ).join(snp.schedule_wide(d.schedule), list(det.DETAIL_KEY), "left")
    return (
        cards.join(searches, list(srch.SEARCH_KEY))
        .join(snp.page_offsets(cards), [*srch.SEARCH_KEY, "page_no"])
        .withColumn("row_no", F.col("before_in_crawl") + F.col("position"))
        .withColumns({f"main_speciality_{k}": F.get("main_specialities", k - 1) for k in range(1, 4)})
        .withColumns({f"sub_speciality_{k}": F.get("sub_specialities", k - 1) for k in range(1, 5)})
        .join(dim, list(det.DETAIL_KEY), "left")
    )


def conform_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 132 wide columns of every card, '.' for missing text."""
    return snp.conform_wide(wide_inputs(_dir(spark, tables_dir, materialize=True)))


def directory_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run: inputs to the wide snapshot, in visit order per crawl."""
    return snp.conform_wide(wide_inputs(_dir(spark, tables_dir, materialize=True)).orderBy("crawl_id", "row_no"))


def _write_by_run_date(spark: SparkSession, d: Directory, rows: DataFrame, path: str) -> DataFrame:
    """Write rows with a crawl_id under their crawl's run date (dd-MM-yyyy),
    replacing only the dates that occur, and read the table back."""
    dated = rows.join(d.crawls.select("crawl_id", F.date_format("started_at", "dd-MM-yyyy").alias("run_date")), "crawl_id")
    gathered(dated, ["run_date"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)
    return spark.read.parquet(path).withColumn("run_date", F.col("run_date").cast("string"))


def write_dated_wide_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide snapshot of each crawl under its run date and return what was
    written: the 132 columns after run_date, crawl_id and row_no."""
    d = _dir(spark, tables_dir, materialize=True)
    wide = snp.conform_wide(wide_inputs(d), keep=("crawl_id", "row_no"))
    written = _write_by_run_date(spark, d, wide, out_dir or work_path(spark, "dated_wide_snapshot"))
    return written.select("run_date", *wide.columns)


def write_dated_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the snapshot of each crawl under its run date (dd-MM-yyyy).

    The write replaces only the run dates it contains (dynamic partition
    overwrite), so rerunning one date leaves the others untouched.  Returns
    what was written, counted from the written table.
    """
    d = _dir(spark, tables_dir)
    written = _write_by_run_date(spark, d, d.cards, out_dir or work_path(spark, "dated_snapshot"))
    return written.groupBy(F.col("run_date").cast("string").alias("run_date")).agg(
        F.count_distinct("crawl_id").alias("crawls"), F.count(F.lit(1)).alias("rows")
    )


def build_all_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the searches, cards, details, schedule and wide snapshot tables.

    One run shares one parse: the chosen captures are written once as work
    tables and every output table is derived from them.  Returns one row per
    written table with its row count, counted from what was written.
    """
    base = out_dir or work_path(spark, "tables")
    d = _dir(spark, tables_dir, materialize=True)
    outputs = {
        "searches": (d.searches, None),
        "cards": (d.cards, ["crawl_id"]),
        "details": (d.details, ["crawl_id"]),
        "schedule": (d.schedule, ["crawl_id"]),
        "snapshot": (snp.conform_wide(wide_inputs(d), keep=("crawl_id", "row_no")), ["crawl_id"]),
    }
    counts = None
    for name, (frame, parts) in outputs.items():
        write_table(gathered(frame, parts) if parts else frame, f"{base}/{name}", parts)
        written = spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows"))
        written = written.select(F.lit(name).alias("table"), "rows")
        counts = written if counts is None else counts.unionByName(written)
    return counts


# -- ingestion ---------------------------------------------------------------


def ingest_captures(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw captures, quarantine bad rows, drop copies and write the
    clean table partitioned by crawl_id."""
    base = out_dir or work_path(spark, "ingest")
    valid, quarantine = ing.validate_captures(
        tables.read_captures(spark, tables_dir), tables.read_crawls(spark, tables_dir)
    )
    write_table(quarantine, f"{base}/quarantine")
    write_table(ing.placed_by_crawl(valid), f"{base}/captures", ["crawl_id"])
    return spark.read.schema(tables.CAPTURES_SCHEMA).parquet(f"{base}/captures").select(*ing.CAPTURE_COLUMNS)


def upsert_capture_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge captures delivered in daily batches (by stored_at date) into the
    clean table by capture_id: new ids are inserted, known ids kept."""
    from pagesift.plans.batches import apply_daily_batches

    base = out_dir or work_path(spark, "upsert")
    return apply_daily_batches(
        spark, tables.read_captures(spark, tables_dir), tables.read_crawls(spark, tables_dir), base
    )


def resume_after_stop(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the four tables crawl by crawl with an atomic commit per crawl."""
    return resume.run_by_crawl(spark, tables_dir, out_dir or work_path(spark, "by_crawl"))


def backfill_crawls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge pages captured again after their crawl into the stored tables of the
    crawls they touch, and report what each of these crawls gained.

    ``out_dir`` holds the tables that earlier runs left behind (the same ones that
    :func:`resume_after_stop` builds); crawls it lacks are built first.
    """
    return backfill.backfill(spark, tables_dir, out_dir or work_path(spark, "by_crawl"))


def archive_page_bodies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep each distinct page body once, with a map from captures to bodies, and
    return how each body is used.  ``out_dir`` holds the archive so far."""
    return archive.archive_captures(spark, tables.read_captures(spark, tables_dir), out_dir or work_path(spark, "archive"))


# -- the directory as a whole --------------------------------------------------


def provider_register(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return one register entry per provider, over all its pages and crawls,
    pages captured again later included."""
    d = _dir(spark, tables_dir, materialize=True)
    d.captures = backfill.all_captures(spark, tables_dir)
    cards, details = materialize(d.cards, "cards"), materialize(d.details, "details")
    entries = reg.provider_register(clu.provider_clusters(details, cards), cards, details, d.crawls)
    return _written(spark, entries, "provider_register", out_dir)


def markup_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl and page kind, how often each element that extraction relies on was
    found, against the previous crawl."""
    found = mkp.found_elements(tables.read_captures(spark, tables_dir), min_partitions=default_parallelism(spark))
    return mkp.markup_drift(found, tables.read_crawls(spark, tables_dir))


def earlier_elsewhere(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where else in the same crawl an appointment was free earlier, and how many days
    going there saves."""
    d = _dir(spark, tables_dir, materialize=True)
    return avl.earlier_elsewhere(d.card_fields, d.searches)


def reception_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of the week when no listed provider of a speciality receives the public."""
    d = _dir(spark, tables_dir, materialize=True)
    return avl.reception_gaps(d.exploded_cards, d.searches, d.details, d.schedule)


def address_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clinic addresses that are probably one place spelled in several ways."""
    return adr.address_variants(materialize(_dir(spark, tables_dir).card_fields, "card_fields"))


def search_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searches worth making in each crawl, those that find most provider pages first."""
    d = _dir(spark, tables_dir, materialize=True)
    return pln.search_plan(d.exploded_cards, d.searches)
