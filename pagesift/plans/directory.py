"""The directory tables of one or more crawls, derived from the inputs.

:class:`Directory` wires the operators together.  Each derived frame is built
once per instance and reused by every job that asks for it, so a job that
needs searches, cards and details still parses each capture once.  With
``materialize=True`` the choice of captures (which every branch shares) is
written once as a small work table in the session's checkpoint folder, beside
the parsed pages, so that no branch has to choose again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.operators import captures as cap
from pagesift.operators import cards as crd
from pagesift.operators import details as det
from pagesift.operators import reports as rep
from pagesift.operators import schedule as sch
from pagesift.operators import searches as srch
from pagesift.profile import DEFAULT, Profile
from pagesift.session import default_parallelism, materialize
from pagesift.sources import tables


class Directory:
    """Input tables plus every table derived from them, built lazily."""

    def __init__(
        self,
        spark: SparkSession,
        captures: DataFrame,
        crawls: DataFrame | None = None,
        localities: DataFrame | None = None,
        specialities: DataFrame | None = None,
        given_scores: DataFrame | None = None,
        family_scores: DataFrame | None = None,
        profile: Profile = DEFAULT,
        materialize: bool = False,
    ):
        self.spark = spark
        self.captures = captures
        self.crawls = crawls
        self.localities = localities
        self.specialities = specialities
        self.given_scores = given_scores
        self.family_scores = family_scores
        self.profile = profile
        self.materialize = materialize

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str, profile: Profile = DEFAULT,
                 materialize: bool = False) -> "Directory":
        """Read the six input tables from ``tables_dir``."""
        return cls(
            spark,
            captures=tables.read_captures(spark, tables_dir),
            crawls=tables.read_crawls(spark, tables_dir),
            localities=tables.read_localities(spark, tables_dir),
            specialities=tables.read_specialities(spark, tables_dir),
            given_scores=tables.read_name_scores(spark, tables_dir, "given"),
            family_scores=tables.read_name_scores(spark, tables_dir, "family"),
            profile=profile,
            materialize=materialize,
        )

    # -- captures -------------------------------------------------------
    @cached_property
    def flags(self) -> DataFrame:
        """Every capture with HTML and whether it loaded, without full parses."""
        return cap.loaded_flags(self.captures, self.profile, default_parallelism(self.spark))

    @cached_property
    def chosen(self) -> DataFrame:
        """Keys of the chosen capture per request, as a small work table."""
        return materialize(cap.chosen_requests(self.flags), "chosen_requests")

    def _loaded(self, kinds: tuple[str, ...], name: str) -> DataFrame:
        """Chosen captures of some kinds with their page values.

        Captures of these kinds are parsed once.  An earlier capture of another kind
        may be the chosen one, so where an address was captured under several kinds,
        the others are searched for the marker of a loaded page; all other pages
        aren't read.  The choice is made on key columns and then picks the parsed rows.
        """
        cores = default_parallelism(self.spark)
        parsed = cap.with_loaded(cap.parse_captures(self.captures, self.profile, cores, kinds), self.profile)
        parsed = materialize(parsed.where("loaded").drop("loaded").withColumn("_row", F.monotonically_increasing_id()), f"parsed_{name}")
        candidates = parsed.select(*cap.CAPTURE_KEY_COLUMNS, "_row")
        rest = self.captures.where(~F.col("kind").isin(*kinds))
        request = ["crawl_id", "url"]
        shared = materialize(rest.select(*request).distinct().join(parsed.select(*request), request, "left_semi"), "shared_addresses")
        if not shared.isEmpty():
            rest = rest.join(shared, request, "left_semi")
            others = cap.loaded_flags(rest, self.profile, cores).where("loaded").withColumn("_row", F.lit(None).cast("bigint"))
            candidates = candidates.unionByName(others.drop("loaded"))
        chosen = cap.row_bitmaps(cap.chosen_rows(candidates))
        if self.materialize:
            chosen = materialize(chosen, f"chosen_{name}")
        return cap.rows_in(parsed, chosen).drop("_row")

    @cached_property
    def loaded_pages(self) -> DataFrame:
        """Chosen captures of search and result pages."""
        return self._loaded(cap.PAGE_KINDS, "result_pages")

    @cached_property
    def loaded_details(self) -> DataFrame:
        """Chosen captures of provider detail pages."""
        return self._loaded((cap.DETAIL_KIND,), "provider_pages")

    @cached_property
    def first_loaded_captures(self) -> DataFrame:
        """Chosen capture per request with its tries, without page values."""
        return self.chosen.join(cap.request_tries(self.captures), ["crawl_id", "url"], "left").select(
            "crawl_id", "url", "capture_id", "kind", "attempt", "captured_at", "tries"
        )

    # -- searches -------------------------------------------------------
    @cached_property
    def planned(self) -> DataFrame:
        return srch.planned_searches(self.localities, self.specialities, self.profile)

    @cached_property
    def search_pages(self) -> DataFrame:
        return srch.search_pages(self.planned, self.loaded_pages, self.profile)

    @cached_property
    def searches(self) -> DataFrame:
        return srch.build_searches(self.search_pages)

    @cached_property
    def result_pages(self) -> DataFrame:
        return srch.result_page_urls(self.search_pages)

    # -- cards ----------------------------------------------------------
    @cached_property
    def card_structs(self) -> DataFrame:
        return crd.card_structs(self.search_pages, self.result_pages, self.loaded_pages)

    @cached_property
    def exploded_cards(self) -> DataFrame:
        return crd.explode_cards(self.card_structs, self.profile)

    @cached_property
    def card_fields(self) -> DataFrame:
        return crd.card_fields(self.card_structs, self.profile)

    @cached_property
    def cards(self) -> DataFrame:
        return crd.build_cards(self.card_structs, self.given_scores, self.family_scores, self.profile)

    @cached_property
    def pending(self) -> DataFrame:
        """Pages that were needed but never captured in loaded form."""
        return rep.pending_urls(self.searches, self.result_pages, self.exploded_cards, self.chosen, cap.request_tries(self.captures))

    # -- details --------------------------------------------------------
    @cached_property
    def detail_pages(self) -> DataFrame:
        return det.detail_pages(self.loaded_details)

    @cached_property
    def details(self) -> DataFrame:
        return det.build_details(self.detail_pages, self.profile)

    @cached_property
    def schedule(self) -> DataFrame:
        return sch.build_schedule(self.detail_pages)
