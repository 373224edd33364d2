"""Training batches of documents of similar length.

Texts are cut into sequences of at most ``MAX_LENGTH`` tokens.  Dynamic
programming over the global histogram of sequence lengths finds the bucket
lengths that need the fewest padding tokens; inside each bucket, batches are
filled up to a token budget.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagesift.llm import bpe
from pagesift.llm.texts import read_table
from pagesift.session import materialize

MAX_LENGTH = 2048
BUCKETS = 12
BATCH_TOKENS = 65_536
# Sequences numbered together; the slices of a bucket are numbered apart.
SLICE_ROWS = 100_000


@F.pandas_udf(T.LongType())
def word_tokens(texts: pd.Series) -> pd.Series:
    """Words of each text plus one end token; the measure used unless another is given."""
    return pd.Series([len((t or "").split()) + 1 for t in texts], dtype="int64")


def bucket_lengths(histogram: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """The lengths, at most ``buckets``, that need the least padding.

    ``histogram[n]`` counts the sequences of length n.  Each sequence is padded to
    the smallest chosen length that holds it.
    """
    lengths = np.flatnonzero(histogram)
    if not len(lengths):
        return []
    many = np.concatenate([[0], np.cumsum(histogram[lengths])]).astype(float)
    best = np.where(np.arange(len(lengths) + 1) == 0, 0.0, np.inf)
    choices = []
    for _ in range(min(buckets, len(lengths))):
        # Padded tokens when the bucket ends at lengths[j - 1] and the one before at i.
        last, choice = np.full_like(best, np.inf), np.zeros(len(best), int)
        for j in range(1, len(best)):
            cost = best[:j] + lengths[j - 1] * (many[j] - many[:j])
            choice[j] = np.argmin(cost)
            last[j] = cost[choice[j]]
        best = last
        choices.append(choice)
    out, at = [], len(lengths)
    for choice in reversed(choices):
        out.append(int(lengths[at - 1]))
        at = choice[at]
    return out[::-1]


def pack(docs: DataFrame, tokens: Column | None = None, max_length: int = MAX_LENGTH, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Deal the sequences of all documents into padded batches.

    Returns one row for each sequence: doc_id, part (from 0), first_token, length,
    bucket_length (the padded length), batch and slot (both from 0, batches by
    bucket).  Each batch of a bucket but the last is full.  ``tokens`` measures a
    text; a null or empty text is one sequence with an end token only.
    """
    size = F.greatest((word_tokens("text") if tokens is None else tokens).cast("long"), F.lit(1))
    parts = docs.select("doc_id", size.alias("size")).select(
        "doc_id", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(size - 1) div {max_length}"))).alias("part")
    )
    sequences = materialize(
        parts.select(
            "doc_id", F.col("part").cast("int").alias("part"), (F.col("part") * max_length).alias("first_token"),
            F.least(F.lit(max_length), F.col("size") - F.col("part") * max_length).cast("int").alias("length"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sequences",
    )
    counts = sequences.groupBy("length").count().collect()  # at most max_length rows
    histogram = np.zeros(max_length + 1, np.int64)
    for length, count in counts:
        histogram[length] = count
    chosen = bucket_lengths(histogram, buckets) or [max_length]
    padded = F.coalesce(*(F.when(F.col("length") <= b, F.lit(b)) for b in chosen))

    slices = max(1, -(-int(histogram.sum()) // SLICE_ROWS))
    dealt = sequences.withColumn("bucket_length", padded).withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(slices)))
    sizes = dealt.groupBy("bucket_length", "slice").count()
    before = Window.partitionBy("bucket_length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket_length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("bucket_length", "slice").orderBy("row")) - 1
    numbered = dealt.withColumn("place", place).join(offsets, ["bucket_length", "slice"])
    numbered = numbered.withColumn("place", F.col("place") + F.col("offset"))
    capacity = F.greatest(F.expr(f"{batch_tokens} div bucket_length"), F.lit(1))
    return numbered.select(
        "doc_id", "part", "first_token", "length", "bucket_length",
        F.floor(F.col("place") / capacity).alias("batch"), (F.col("place") % capacity).cast("int").alias("slot"),
    )


def pack_tokens(docs: DataFrame) -> DataFrame:
    """``pack`` by the tokens of the library's vocabulary, with one end token for each text."""
    count = bpe.token_counter(docs.sparkSession, bpe.vocabulary_file())
    return pack(docs, count("text") + 1)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Batches of all documents."""
    return pack_tokens(read_table(spark, tables, "documents"))
