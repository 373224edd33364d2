"""From raw documents to training batches.

Each stage reads the documents that the stage before it kept, written as Parquet,
and its decisions take effect on them: low-quality documents go, one document of
each group of near-copies stays, repeated passages are cut, secrets are masked,
and what is left is dealt into padded training batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.llm import credentials, packing, passages, quality, simhash
from pagesift.llm.texts import bound_batches, read_table
from pagesift.session import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifier, learned from the labels table, doesn't reject."""
    return quality.keep_good_documents(docs, read_table(spark, tables, "labels")).select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies.  Rows of one
    id and fingerprint leave one row; rows without an id stay, as nothing names them."""
    bound_batches(spark)
    groups = simhash.near_copies(docs.select("doc_id", "text"))
    kept = groups.where("doc_id = component_id").select("doc_id", "fingerprint").distinct()
    prints = F.lower(F.lpad(F.hex(simhash.fingerprint_column("text")), 16, "0"))
    named = docs.where("doc_id is not null").select(*COLUMNS, prints.alias("fingerprint"))
    named = named.join(kept, ["doc_id", "fingerprint"], "left_semi").dropDuplicates(["doc_id", "fingerprint"])
    return named.select(*COLUMNS).union(docs.where("doc_id is null").select(*COLUMNS))


def repeats_removed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without passages that an earlier document has."""
    bound_batches(spark)
    return _documents(passages.without_repeated_passages(docs))


def secrets_masked(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    bound_batches(spark)
    return _documents(credentials.mask_secrets(docs))


def batches(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The batch and slot of each sequence of each document."""
    bound_batches(spark)
    return packing.pack_tokens(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("substring dedup", repeats_removed),
    ("secret scans", secrets_masked),
    ("packing", batches),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
