"""Provider clusters: connected components of provider pages.

Two pages are linked when they share a licence number (other than null and
0) or the same full name and clinic address.  Rather than listing every pair
of pages in a shared group, each page is linked to the smallest URL that has
the same attribute, and the components of these links are the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.session import materialize


def memberships(details: DataFrame, cards: DataFrame) -> DataFrame:
    """(detail_url, key) for every shared attribute of a page."""
    by_licence = details.where(
        F.col("detail_url").isNotNull() & F.col("licence_number").isNotNull() & (F.col("licence_number") != 0)
    ).select("detail_url", F.concat(F.lit("licence:"), F.col("licence_number").cast("string")).alias("key"))
    by_address = cards.where(
        F.col("detail_url").isNotNull()
        & F.col("full_name").isNotNull()
        & F.col("clinic_street").isNotNull()
        & F.col("clinic_locality").isNotNull()
    ).select(
        "detail_url",
        F.concat(F.lit("address:"), F.to_json(F.array("full_name", "clinic_street", "clinic_locality"))).alias("key"),
    )
    return by_licence.unionByName(by_address).distinct()


def nodes(details: DataFrame, cards: DataFrame) -> DataFrame:
    return (
        details.select("detail_url")
        .unionByName(cards.select("detail_url"))
        .where(F.col("detail_url").isNotNull())
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach.

    Returns (node, component), one row for each node that occurs in an edge
    with two different ends.  Every round replaces the edges by stars around
    smaller nodes: first each node links its larger neighbours to its smallest
    one, then its smaller neighbours to the smallest.  The number of edges
    never grows, rounds grow with the logarithm of the longest chain, and a
    node with very many neighbours costs one pre-aggregated minimum and a join
    that adaptive execution can split.  Each round is written to the shared
    work folder, so a lost executor rereads it.
    """
    links = (
        edges.where("a is not null and b is not null and a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    links = materialize(links, "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (
            both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(links.join(least, "a").where("low = b").select("a", "b"))
            .where("a != b").distinct()
        )
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low)
            .where("a != b").distinct()
        )
        links = materialize(small, "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def connected_labels(node_df: DataFrame, member_df: DataFrame) -> DataFrame:
    """Smallest URL of each page's component."""
    least = member_df.groupBy("key").agg(F.min("detail_url").alias("b"))
    found = connected_components(member_df.join(least, "key").select(F.col("detail_url").alias("a"), "b"))
    labels = node_df.join(found.withColumnRenamed("node", "detail_url"), "detail_url", "left")
    return labels.select("detail_url", F.coalesce("component", "detail_url").alias("label"))


def provider_clusters(details: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per provider page with its cluster id and cluster size."""
    labels = materialize(connected_labels(nodes(details, cards), memberships(details, cards)), "cluster_labels")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("detail_url", F.col("label").alias("cluster_id"), "cluster_size")
