"""Clinic addresses that are probably one place spelled in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.session import materialize

# Least share of common pieces, as a fraction, so that it can be compared exactly.
LEAST = (3, 4)


def rare_pairs(cut: DataFrame) -> DataFrame:
    """(id, key): one key for every two of the rarest pieces of each address.

    Sets that are similar enough have two of their rarest pieces in common (prefix
    filtering), so variants share a key.  Pieces are counted among the addresses with
    the same digits: there a street number is in every text and tells nothing apart.
    A set of one piece is similar only to itself and has that piece as its key.
    """
    above, below = LEAST
    each = cut.select("id", "digits", F.explode("pieces").alias("piece"))
    rarity = each.groupBy("digits", "piece").agg(F.count("*").alias("n"))
    ranked = each.join(rarity, ["digits", "piece"]).groupBy("id", "digits").agg(F.sort_array(F.collect_list(F.struct("n", "piece"))).alias("ranked"))
    size = F.size("ranked")
    rarest = ranked.select("id", "digits", F.slice("ranked.piece", F.lit(1), (size - F.ceil(size * above / below) + 2).cast("int")).alias("rarest"))
    later = lambda k: F.slice("rarest", k + 2, F.size("rarest"))
    pairs = F.flatten(F.transform("rarest", lambda x, k: F.transform(later(k), lambda y: F.xxhash64("digits", x, y))))
    alone = F.array(F.xxhash64("digits", F.element_at("rarest", 1)))
    return rarest.select("id", F.explode(F.when(F.size("rarest") == 1, alone).otherwise(pairs)).alias("key"))


def address_variants(cards: DataFrame) -> DataFrame:
    """Pairs of addresses with the same digits and similar text.

    The similarity is the share of pairs of neighbouring characters that both texts
    have.  Only addresses that share a key of :func:`rare_pairs` are compared; they
    are matched by number, and their texts join only the pairs found.
    """
    above, below = LEAST
    known = cards.where("clinic_street is not null and clinic_locality is not null").groupBy("clinic_street", "clinic_locality").agg(
        F.count_distinct("detail_url").alias("pages")
    )
    known = known.select(F.struct(F.col("clinic_street").alias("street"), F.col("clinic_locality").alias("locality")).alias("address"), "pages")
    text = F.lower(F.concat_ws(" ", "address.street", "address.locality"))
    pieces = F.transform(F.sequence(F.lit(1), F.length("text") - 1), lambda k: F.substring("text", k, F.lit(2)))
    cut = known.withColumn("text", text).where(F.length("text") > 1).select(
        F.monotonically_increasing_id().alias("id"), "address", "pages",
        F.regexp_replace("text", "[^0-9]", "").alias("digits"), F.array_distinct(pieces).alias("pieces"),
    )
    cut = materialize(cut, "addresses")
    keyed = materialize(rare_pairs(cut), "address_keys")
    met = keyed.withColumnRenamed("id", "a").join(keyed.withColumnRenamed("id", "b"), "key").where("a < b").select("a", "b").distinct()
    side = lambda name: cut.select(F.col("id").alias(name), F.struct("address", "pages", "digits", "pieces").alias(f"{name}_side"))
    pairs = met.join(side("a"), "a").join(side("b"), "b").where("a_side.digits = b_side.digits").select(
        F.least("a_side", "b_side").alias("a"), F.greatest("a_side", "b_side").alias("b")
    )
    both = F.size(F.array_intersect("a.pieces", "b.pieces"))
    either = F.size("a.pieces") + F.size("b.pieces") - both
    return pairs.where(both * below >= either * above).select(
        F.col("a.address.street").alias("street_a"), F.col("a.address.locality").alias("locality_a"),
        F.col("b.address.street").alias("street_b"), F.col("b.address.locality").alias("locality_b"),
        (both / either).alias("similarity"), F.col("a.pages").alias("pages_a"), F.col("b.pages").alias("pages_b"),
    )
