"""The prefix trie of conversations that are put together from stored turns.

Conversations often share their first turns, and a rebuilt conversation takes its
head from another one.  The trie has a node for each distinct sequence of first
turns; it shows what a prefix cache saves and which branches end where.

Sequences are compared by fingerprints that multiply: the fingerprint of two
sequences in a row follows from theirs and the second one's length.  Every stored
turn keeps the product of its conversation up to there, so a rebuilt
conversation's prefixes are computed from the products of its head and its own
rest; no rebuilt text is written anywhere.  A node refers to its last stored turn and
to its parent, and these references prove that equal fingerprints mean equal
turns; where they don't, the trie is built anew with other fingerprints.

All sums over a subtree are sums over its conversations: each node belongs to its
smallest conversation, so a conversation saves exactly the turns above its first
own node.  No step walks the tree, and none gathers a conversation or a node's
members in one place.
"""

from __future__ import annotations

import hashlib
from itertools import count

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.llm.texts import read_table
from pagesift.session import materialize

PRIME = (1 << 127) - 1
EMPTY = bytes(16)
# Characters of listed ids that are hashed in one go.
PIECE = 1 << 20

TRIE_COLUMNS = (
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
)


def fingerprint_base(seed: int) -> int:
    """The factor by which a fingerprint grows with each further turn."""
    return int.from_bytes(hashlib.sha256(f"base {seed}".encode()).digest()[:15], "big")


def _number(value: bytes | None) -> int:
    return int.from_bytes(value or b"", "big")


def _running_products(base: int):
    """Products of the turns of each conversation, for sorted rows of one partition."""

    def run(batches):
        conversation, place, product, upto = None, 0, 0, 0
        for batch in batches:
            places, products, sizes = [], [], []
            for conv_id, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "size"))):
                if conv_id != conversation:
                    conversation, place, product, upto = conv_id, 0, 0, 0
                place, product, upto = place + 1, (product * base + _number(turn)) % PRIME, upto + size
                places.append(place)
                products.append(product.to_bytes(16, "big"))
                sizes.append(upto)
            columns = [batch.column(c) for c in ("conv_id", "part", "turn", "size")]
            columns += [pa.array(places, pa.int64()), pa.array(products, pa.binary()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "part", "turn", "size", "place", "product", "upto"])

    return run


def _joined_product(base: int):
    """Column function: the product of one sequence and, after it, another of the given length."""

    @F.pandas_udf("binary")
    def joined(first: pd.Series, second: pd.Series, length: pd.Series) -> pd.Series:
        return pd.Series([
            b if not a else ((_number(a) * pow(base, int(n), PRIME) + _number(b)) % PRIME).to_bytes(16, "big")
            for a, b, n in zip(first, second, length)
        ])

    return joined


def _rebuilt_products(base: int):
    """Column function: the nodes of a turn and of the turn before it, after the
    ``old`` head of its conversation gave way to ``new``, ``steps`` turns before."""
    back = pow(base, -1, PRIME)

    @F.pandas_udf("node binary, parent binary")
    def rebuilt(product: pd.Series, turn: pd.Series, old: pd.Series, new: pd.Series, steps: pd.Series) -> pd.DataFrame:
        rows = []
        for p, t, o, n, k in zip(product, turn, old, new, steps):
            node = _number(p)
            if o != n:
                node = (node + (_number(n) - _number(o)) * pow(base, int(k), PRIME)) % PRIME
            rows.append((node.to_bytes(16, "big"), ((node - _number(t)) * back % PRIME).to_bytes(16, "big")))
        return pd.DataFrame(rows, columns=["node", "parent"])

    return rebuilt


def stored_turns(turns: DataFrame, seed: int = 0) -> DataFrame | None:
    """Every turn with its place in its conversation and the product up to there.

    Returns (conv_id, place from 1, turn, size, product, upto): ``turn`` stands for role
    and text, ``upto`` counts the text bytes so far.  None if two different turns
    got the same value for ``turn``.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id is not null").select("conv_id", F.col("turn").alias("number"), role.alias("role"), text.alias("text"))
    content = F.concat(F.lit(f"{seed}:"), F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    turns = turns.withColumn("turn", F.unhex(F.left(F.sha2(content, 256), F.lit(32))))
    if not turns.select("turn", "role", "text").distinct().groupBy("turn").count().where("count > 1").isEmpty():
        return None
    order = ["conv_id", "number", "role", "turn"]
    base = fingerprint_base(seed)
    # Ranges of turns, not of conversations: a long conversation spreads over many tasks.
    laid = turns.select(*order, F.octet_length("text").cast("long").alias("size")).repartitionByRange(*order).sortWithinPartitions(*order)
    parts = laid.withColumn("part", F.spark_partition_id()).select("conv_id", "part", "turn", "size").mapInArrow(
        _running_products(base), "conv_id long, part int, turn binary, size long, place long, product binary, upto long"
    )
    parts = materialize(parts, "turn_products")
    ends = parts.groupBy("conv_id", "part").agg(F.max(F.struct("place", "upto", "product")).alias("end"))
    cut = ends.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "end"))).alias("ends")).where("size(ends) > 1")

    @F.pandas_udf("array<struct<part:int,first:long,sofar:long,head:binary>>")
    def continued(lists: pd.Series) -> pd.Series:
        out = []
        for ends in lists:
            first, sofar, head, found = 0, 0, 0, []
            for piece in ends:
                end = piece["end"]
                found.append({"part": piece["part"], "first": first, "sofar": sofar, "head": head.to_bytes(16, "big")})
                head = (head * pow(base, int(end["place"]), PRIME) + _number(end["product"])) % PRIME
                first, sofar = first + end["place"], sofar + end["upto"]
            out.append(found)
        return pd.Series(out)

    cut = cut.select("conv_id", F.inline(continued("ends")))
    whole = parts.join(cut, ["conv_id", "part"], "left")
    return materialize(whole.select(
        "conv_id", (F.col("place") + F.coalesce("first", F.lit(0))).alias("place"), "turn", "size",
        _joined_product(base)("head", "product", "place").alias("product"),
        (F.col("upto") + F.coalesce("sofar", F.lit(0))).alias("upto"),
    ), "stored_turns")


def rebuilt_turns(stored: DataFrame, plans: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The prefixes of all rebuilt conversations, and the bytes of each conversation.

    ``plans`` has one row for each conversation: conv_id, base_id and ``head``, the
    number of first turns that it takes from ``base_id`` in place of its own.
    Returns (conv_id, depth, node, parent, turn, before, size, last), one row for each
    prefix with the text bytes before its last turn, and (conv_id, bytes).
    """
    longest = plans.agg(F.max("head")).first()[0] or 0
    heads = F.collect_list(F.when(F.col("place") <= longest, F.struct("place", "product", "upto", "turn", "size")))
    convs = stored.groupBy("conv_id").agg(
        F.max("place").alias("turns"), F.max("upto").alias("bytes"), F.sort_array(heads).alias("heads")
    )
    bases = convs.select(F.col("conv_id").alias("base_id"), F.col("heads").alias("given"))
    plan = convs.join(plans, "conv_id").join(bases, "base_id", "left").select(
        "conv_id", "turns", "bytes", "heads",
        F.least("head", F.coalesce(F.size("given"), F.lit(0))).alias("taken"), F.least("head", "turns").alias("left"),
        F.coalesce("given", F.array().cast(convs.schema["heads"].dataType)).alias("given"),
    )
    at = lambda heads, n, field, none: F.coalesce(F.get(heads, F.col(n).cast("int") - 1)[field], F.lit(none))
    plan = materialize(plan.select(
        "conv_id", "taken", "left", F.slice("given", F.lit(1), F.col("taken").cast("int")).alias("given"),
        at("heads", "left", "product", EMPTY).alias("old"), at("given", "taken", "product", EMPTY).alias("new"),
        (at("given", "taken", "upto", 0) - at("heads", "left", "upto", 0)).alias("shift"),
        (F.col("taken") + F.col("turns") - F.col("left")).alias("length"),
    ).withColumn("rest", F.col("length") - F.col("taken")), "rebuilding")
    none = F.lit(EMPTY)
    taken = plan.select("conv_id", "length", F.inline("given")).select(
        "conv_id", F.col("place").alias("depth"), "length", "product", "turn", none.alias("old"), none.alias("new"), F.lit(0).alias("steps"),
        (F.col("upto") - F.col("size")).alias("before"), "size",
    )
    own = stored.join(plan, "conv_id").where("place > left").select(
        "conv_id", (F.col("place") - F.col("left") + F.col("taken")).alias("depth"), "length", "product", "turn", "old", "new",
        (F.col("place") - F.col("left")).alias("steps"), (F.col("upto") - F.col("size") + F.col("shift")).alias("before"), "size",
    )
    products = _rebuilt_products(fingerprint_base(seed))("product", "turn", "old", "new", "steps")
    last = (F.col("depth") == F.col("length")).alias("last")
    rows = taken.union(own).select("conv_id", F.col("depth").cast("long").alias("depth"), products.alias("p"), "turn", "before", "size", last)
    root = plan.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), none.alias("node"), F.lit(None).cast("binary").alias("parent"),
        F.lit(None).cast("binary").alias("turn"), F.lit(0).cast("long").alias("before"), F.lit(0).cast("long").alias("size"),
        (F.col("length") == 0).alias("last"),
    )
    rows = materialize(rows.select("conv_id", "depth", "p.node", "p.parent", "turn", "before", "size", "last").union(root), "prefixes")
    totals = rows.where("last").select("conv_id", (F.col("before") + F.col("size")).alias("bytes"))
    return rows, totals


def listed_ids_sha256(members: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of each node, in ascending order.

    ``members`` has (node, conv_id).  Ranges of ids are written out in parallel; a task
    then only feeds these pieces, one after the other, to the hash of their node.
    """

    def write_out(batches):
        node, ids, first, room = None, [], None, PIECE
        names = ["node", "first", "ids"]

        def piece():
            return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([first], pa.int64()), pa.array([",".join(ids)])], names=names)

        for batch in batches:
            for n, i in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if n != node or room < 0:
                    if ids:
                        yield piece()
                    node, ids, first, room = n, [], i, PIECE
                ids.append(str(i))
                room -= len(ids[-1]) + 1
        if ids:
            yield piece()

    def digest(batches):
        node, digests, found = None, None, []
        names = ["node", "ends_sha256"]
        for batch in batches:
            for n, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if n != node:
                    if node is not None:
                        found.append((node, digests.hexdigest()))
                    node, digests = n, hashlib.sha256()
                else:
                    digests.update(b",")
                digests.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.string())], names=names)
            found = []
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digests.hexdigest()])], names=names)

    pieces = members.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = pieces.mapInArrow(write_out, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The prefix trie of rebuilt conversations, one row for each node.

    ``turns`` has conv_id, turn, role and text; ``plans`` says how each conversation is
    rebuilt (see ``rebuilt_turns``).  Turns are ordered by number, those without a
    number first; turns of one number by role, then by a hash of their text, and
    repeated rows count each time.  A null role or text is empty.  Rows without a
    conv_id are left out; without any row there is no node.

    Returns conv_id (the smallest conversation that starts with the node's turns),
    depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves,
    saved_tokens (the text bytes of the subtree that needn't be read again) and
    ends_sha256 (a digest of the ids of the conversations that end there).
    """
    for seed in count():
        stored = stored_turns(turns, seed)
        if stored is None:
            continue
        rows, totals = rebuilt_turns(stored, plans, seed)
        nodes = materialize(rows.groupBy("node", "parent", "turn", "depth", "before").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("last").alias("ends")
        ), "nodes")
        # Equal references, the parent's and the turn's, for each fingerprint: no two sequences share one.
        if nodes.groupBy("node").count().where("count > 1").isEmpty():
            break
    leaf = (F.col("ends") == F.col("n_convs")).cast("long")
    own = nodes.groupBy("conv_id").agg(F.min("before").alias("shared"), F.max(leaf).alias("leaf"))
    own = totals.join(own, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "bytes").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    sums = rows.join(own, "conv_id").groupBy("node").agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.col("shared") - F.col("before"), F.lit(0))).alias("saved_tokens")
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (
        nodes.join(sums, "node").join(children, "node", "left")
        .join(listed_ids_sha256(rows.where("last")), "node", "left").join(parents, "parent", "left")
    )
    return found.withColumns({
        "n_children": F.coalesce("n_children", F.lit(0).cast("long")),
        "ends_sha256": F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())),
    }).select(*TRIE_COLUMNS)


def head_turns(conv_id: Column) -> Column:
    """How many first turns a rebuilt conversation takes over: 0 to 8, by a checksum of its id."""
    return F.crc32(conv_id.cast("string").cast("binary")) % 9


def conversation_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """The trie of all conversations, each rebuilt with the head of the first one of
    its group of five ids, as when answers are regenerated from a shared start."""
    turns = read_table(spark, tables, "conversations")
    ids = turns.where("conv_id is not null").select("conv_id").distinct()
    plans = ids.select("conv_id", (F.col("conv_id") - F.col("conv_id") % 5).alias("base_id"), head_turns(F.col("conv_id")).alias("head"))
    return prefix_trie(turns, plans)
