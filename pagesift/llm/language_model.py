"""A hierarchical Pitman-Yor language model, learned from and scored on all texts.

Every word has a restaurant for the words that follow it, whose customers are the
training tokens.  Its new tables send a customer to the restaurant of all words, and
new tables there order their word from a model of its letters: a tree of restaurants, one
for each context of up to three letters, in which a context shares the parent
with all contexts that differ only in the earliest letter.  Gibbs sampling seats
the customers of all restaurants anew, sweep after sweep, by the Chinese-restaurant
rule, and the predictive probabilities of the sweeps are averaged.

The counts of words and word pairs grow with the corpus and stay in Spark.  The letter model has at
most 2**16 contexts (letters count by class there), so it is small enough for the
driver and for a broadcast, whatever the corpus.  Texts are read once, into blocks that hold their
distinct words and, for every token, the number of its word.  A block asks for the totals of its words
and word pairs: its sorted keys are dealt by range, each range adds up what
all blocks sent, and the answers return in the order asked.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.llm.texts import read_table
from pagesift.session import materialize

SWEEPS = 3
LETTER_SWEEPS = 5
SEATINGS = 4
STRENGTH = 1.0
# Bytes of text in a block, and tokens for each range of keys.
BLOCK_BYTES = 8_000_000
RANGE_TOKENS = 2_000_000
SPACE = 0x20
_SEED = 42


def tokens(texts: pa.Array) -> pa.ListArray:
    """Lower-cased words of each text and one end token, the empty word."""
    texts = pc.ascii_lower(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    # A space at the end leaves an empty word after it.
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(texts, "", " ")))


def word_hashes(words) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(_SEED)), np.uint64, len(words)).view(np.int64)


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One number for each pair of word hashes."""
    return (before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ words.view(np.uint64)


def _chances(keys: np.ndarray, step: int) -> np.ndarray:
    """A number from 0 to 1 for each key and step, the same wherever it is drawn."""
    mixed = keys + np.uint64(step * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (mixed >> np.uint64(11)) / 2.0**53


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator | None, keys: np.ndarray | None = None) -> np.ndarray:
    """Tables taken by the customers of each dish, seated one after another.

    ``opening`` is the weight of a new table for the dish.  After the first 64,
    customers come in groups of a thirty-second of those seated, with one
    probability for the group.  With ``keys`` instead of ``rng``, a dish gets the same
    tables in every task that seats it; its groups are sampled systematically.
    """
    # Sorted by customers, the dishes still being seated are always the last ones.
    order = np.argsort(customers)
    customers, opening = customers[order], opening[order]
    keys = None if keys is None else keys[order]
    tables = np.minimum(customers, 1).astype(float)
    seated = 1
    while (start := np.searchsorted(customers, seated, "right")) < len(customers):
        most = max(1, seated // 32)
        group = np.minimum(most, customers[start:] - seated) if most > 1 else 1
        weight = opening[start:]
        chance = weight / (weight + seated - discount * tables[start:])
        tables[start:] += rng.binomial(group, chance) if keys is None else np.floor(group * chance + _chances(keys[start:], seated))
        seated += most
    found = np.empty_like(tables)
    found[order] = tables
    return found


def discount_of(once: float, twice: float) -> float:
    """The usual estimate of the discount from how many dishes have one and two customers."""
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9))


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all words, each closed by a space, with their contexts, and
    where words start."""
    flat = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    one = np.concatenate([[SPACE], flat[:-1]]).astype(np.int64)
    two = np.where(one == SPACE, SPACE, np.concatenate([[SPACE] * 2, flat])[:len(flat)]).astype(np.int64)
    three = np.where(two == SPACE, SPACE, np.concatenate([[SPACE] * 3, flat])[:len(flat)]).astype(np.int64)
    kind = lambda b: (b & 31) | ((b < 64) << 5)
    context = (kind(one) << 10) | (kind(two) << 4) | ((three ^ (three >> 4)) & 15)
    starts = np.concatenate([[0], np.flatnonzero(flat == SPACE)[:-1] + 1])
    return flat, context, starts


@dataclass(frozen=True)
class LetterModel:
    """Averaged probabilities of the next letter in each context."""

    rows: np.ndarray
    log10: np.ndarray

    def word_log10(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros(0)
        flat, context, starts = _letters(words)
        return np.add.reduceat(self.log10[self.rows[context], flat].astype(float), starts)


def fit_letters(cells: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> LetterModel:
    """Sample the seating of the letter restaurants.

    ``cells`` are context * 256 + letter, in order, and ``counts`` their customers.
    """
    # A context of each level is a prefix of the bits of the one below it.
    shifts = (0, 4, 10, 16)
    seen = [np.unique(cells >> 8 >> s) if len(cells) else np.zeros(1, np.int64) for s in shifts]
    up = [np.searchsorted(seen[k + 1], seen[k] >> (shifts[k + 1] - shifts[k])) for k in range(3)] + [None]
    uniform = np.full((1, 256), 1 / 256)
    tables_before = [np.ones(len(s)) for s in seen]
    predicted = [np.repeat(uniform, len(s), axis=0) for s in seen]
    total, kept = np.zeros_like(predicted[0]), 0
    for sweep in range(LETTER_SWEEPS):
        levels = []
        customers = np.zeros((len(seen[0]), 256))
        customers[np.searchsorted(seen[0], cells >> 8), cells & 255] = counts
        for k in range(4):
            discount = discount_of((customers == 1).sum(), (customers == 2).sum())
            parent = predicted[k + 1][up[k]] if k < 3 else uniform
            row, letter = np.nonzero(customers)
            opening = (STRENGTH + discount * tables_before[k])[row] * np.broadcast_to(parent, customers.shape)[row, letter]
            tables = np.zeros_like(customers)
            tables[row, letter] = seat(customers[row, letter].astype(np.int64), opening, discount, rng)
            tables_before[k] = tables.sum(axis=1)
            levels.append((customers, tables, discount))
            if k < 3:
                above = np.zeros((len(seen[k + 1]), 256))
                np.add.at(above, up[k], tables)
                customers = above
        for k in (3, 2, 1, 0):
            customers, tables, discount = levels[k]
            parent = predicted[k + 1][up[k]] if k < 3 else uniform
            fresh = (STRENGTH + discount * tables.sum(axis=1, keepdims=True)) * parent
            predicted[k] = (customers - discount * tables + fresh) / (STRENGTH + customers.sum(axis=1, keepdims=True))
        if sweep:
            total += predicted[0]
            kept += 1
    # An unseen context predicts what its nearest seen parent does.
    stack, rows = [total / kept], np.full(1 << 16, -1)
    rows[seen[0]] = np.arange(len(seen[0]))
    offset = len(seen[0])
    for k in (1, 2, 3):
        every = np.arange(1 << 16) >> shifts[k]
        at = np.minimum(np.searchsorted(seen[k], every), len(seen[k]) - 1)
        rows = np.where((rows < 0) & (seen[k][at] == every), at + offset, rows)
        stack.append(predicted[k])
        offset += len(seen[k])
    stack.append(uniform)
    return LetterModel(np.where(rows < 0, offset, rows), np.log10(np.vstack(stack)).astype(np.float32))


def _planes(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which compress well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack(numbers: np.ndarray) -> bytes:
    planes = _planes(numbers)
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    return _from_planes(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), kind)


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys by their steps, whose high bytes are zero."""
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_from_planes(data, np.uint64), dtype=np.uint64)


BLOCK = "block long, doc_id array<long>, held_out array<boolean>, lengths array<int>, words binary, places binary"


def _read_blocks(batches):
    """The texts of a task in blocks: distinct words, and the place of each token's word among them."""
    number = TaskContext.get().partitionId() << 32

    def block():
        coded = pa.chunked_array(found).combine_chunks().dictionary_encode()
        words = " ".join(coded.dictionary.to_pylist()).encode()
        columns = [[number], [ids], [held], [lengths], [words], [_pack(coded.indices.to_numpy())]]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["block", "doc_id", "held_out", "lengths", "words", "places"])

    found, ids, held, lengths, size = [], [], [], [], 0
    for batch in batches:
        # A few texts at a time, as they may be long.
        for part in (batch.slice(i, 100) for i in range(0, batch.num_rows, 100)):
            lists = tokens(part.column("text"))
            found.append(lists.flatten())
            ids += part.column("doc_id").to_pylist()
            held += part.column("held_out").to_pylist()
            lengths += pc.list_value_length(lists).to_pylist()
            size += pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
            if size >= BLOCK_BYTES:
                yield block()
                found, ids, held, lengths, size = [], [], [], [], 0
                number += 1
    if ids:
        yield block()


def _together(batches, rows: int = 1 << 16):
    """Batches joined into larger ones."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


class Block:
    """One block of texts with its distinct words and word pairs, each in the order of their keys."""

    def __init__(self, row: dict):
        self.number, self.ids, self.held_out, self.lengths = row["block"], row["doc_id"], np.array(row["held_out"]), np.array(row["lengths"])
        self._row, words = row, row["words"].split(b" ")
        hashes = word_hashes(words).view(np.uint64)
        self._order = np.argsort(hashes)
        self.words, self.word_keys = words, hashes[self._order]

    @cached_property
    def tokens(self) -> np.ndarray:
        """The place of each token's word among the sorted keys."""
        place = np.empty(len(self._order), np.int64)
        place[self._order] = np.arange(len(place))
        return place[_unpack(self._row["places"], np.int32)]

    @cached_property
    def before(self) -> np.ndarray:
        """The word before each token.  Every text closes with an end token, which the first word of a text follows."""
        return np.roll(self.tokens, 1)

    def sorted_words(self) -> list[bytes]:
        return [self.words[i] for i in self._order]

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, ...]:
        keys = _pair_keys(self.word_keys[self.before], self.word_keys[self.tokens])
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.concatenate([[True], keys[1:] != keys[:-1]])
        first = order[starts]
        return order, starts, keys[starts], self.before[first], self.tokens[first]

    pair_keys = property(lambda self: self._pairs[2])
    pair_before = property(lambda self: self._pairs[3])
    pair_word = property(lambda self: self._pairs[4])

    def token_pairs(self) -> np.ndarray:
        """The place of each token's pair."""
        order, starts = self._pairs[:2]
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(starts) - 1
        return place

    def training(self) -> np.ndarray:
        return np.repeat(~self.held_out, self.lengths)

    def sums(self, places: np.ndarray, each: np.ndarray) -> np.ndarray:
        """``each`` added up by word."""
        return np.bincount(places, each, len(self.words)).astype(np.int64)


REQUEST = "part int, block long, keys binary, sent binary, words binary"
ANSWER = "block long, part int, answer binary, once long, twice long, dishes long"


def _requests(number: int, keys: np.ndarray, sent: np.ndarray, parts: int, words: list[bytes] | None = None) -> pa.RecordBatch:
    """Sorted keys and the rows of numbers sent with them, cut into ranges of keys."""
    cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
    ranges = [(p, a, b) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return pa.RecordBatch.from_arrays([
        pa.array([p for p, _, _ in ranges], pa.int32()), pa.array([number] * len(ranges), pa.int64()),
        pa.array([_pack_keys(keys[a:b]) for _, a, b in ranges], pa.binary()), pa.array([_pack(sent[:, a:b]) for _, a, b in ranges], pa.binary()),
        pa.array([b" ".join(words[a:b]) if words else None for _, a, b in ranges], pa.binary()),
    ], names=["part", "block", "keys", "sent", "words"])


def _gather(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and numbers of all requests of a range, and where each request ends."""
    keys = [_unpack_keys(k) for k in requests.column("keys").to_pylist()]
    sent = [_unpack(s).reshape(-1, len(k)) for s, k in zip(requests.column("sent").to_pylist(), keys)]
    return np.concatenate(keys), np.concatenate(sent, axis=1), np.cumsum([len(k) for k in keys])


def _add_up(requests: pa.Table) -> pa.Table:
    """For each key asked, whether this request is the one that stands for the key, and the totals of all blocks."""
    keys, sent, ends = _gather(requests)
    distinct, place = np.unique(keys, return_inverse=True)
    totals = np.array([np.bincount(place, row, len(distinct)) for row in sent]).astype(np.int64)
    known = np.flatnonzero(sent[0])
    stands = np.zeros(len(keys), np.int64)
    last = np.zeros(len(distinct), np.int64)
    last[place[known]] = known
    stands[last[totals[0] > 0]] = 1
    answers = np.split(np.vstack([stands, totals[:, place]]), ends[:-1], axis=1)
    only_first = lambda n: pa.array([int(n)] + [0] * (len(answers) - 1), pa.int64())
    return pa.table({
        "block": requests.column("block"), "part": requests.column("part"), "answer": pa.array([_pack(a) for a in answers], pa.binary()),
        "once": only_first((totals[0] == 1).sum()), "twice": only_first((totals[0] == 2).sum()), "dishes": only_first((totals[0] > 0).sum()),
    })


def _list_words(requests: pa.Table) -> pa.Table:
    """The training words of a range with their totals."""
    keys, sent, _ = _gather(requests)
    words = [w for part in requests.column("words").to_pylist() for w in part.split(b" ")]
    distinct, first, place = np.unique(keys, return_index=True, return_inverse=True)
    n, customers, opened = (np.bincount(place, row, len(distinct)).astype(np.int64) for row in sent)
    known = np.flatnonzero(n)
    return pa.table({
        "part": pa.array(np.full(len(known), requests.column("part")[0].as_py()), pa.int32()),
        "word": pa.array([words[i] for i in first[known]], pa.binary()), "hash": distinct[known].view(np.int64),
        "n": n[known], "customers": customers[known], "opened": opened[known].astype(float),
    })


def _look_up(requests: pa.Table, seated: pa.Table) -> pa.Table:
    """Count, opened tables and log10 probability of each word asked."""
    known = seated.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(known)
    known = known[order]
    # A row of zeros at the end answers for unknown words.
    counts = np.array([np.append(seated.column(c).to_numpy()[order], 0) for c in ("n", "opened")], np.int64)
    log10 = np.append(seated.column("log10").to_numpy()[order], 0).astype(np.float32)
    rows = []
    for block, part, data in zip(*(requests.column(c).to_pylist() for c in ("block", "part", "keys"))):
        keys = _unpack_keys(data)
        at = np.searchsorted(known, keys)
        at[np.append(known, 0)[at] != keys] = len(known)
        rows += [(block, "counts", part, _pack(counts[:, at])), (block, "parents", part, _pack(log10[at]))]
    return pa.table({c: pa.array(v, t) for c, v, t in zip(("block", "kind", "part", "answer"), zip(*rows), (pa.int64(), pa.string(), pa.int32(), pa.binary()))})


def _answers(answers: pa.Table, kind: str, dtype: type = np.int64, rows: int = 2) -> np.ndarray:
    """The answers of one kind to a block, in the order of its keys."""
    found = sorted((r["part"], r["answer"]) for r in answers.select(["kind", "part", "answer"]).to_pylist() if r["kind"] == kind)
    return np.concatenate([_unpack(a, dtype).reshape(rows, -1) for _, a in found], axis=1)


@dataclass(frozen=True)
class PairRestaurants:
    """What seating the words after each word needs besides their own counts."""

    discount: float
    dishes: int

    def tables(self, block: Block, pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Tables of each pair.  The share of a word among all distinct pairs is its
        probability in the parent."""
        _, followers, follows = words
        opening = (STRENGTH + self.discount * followers[block.pair_before]) * follows[block.pair_word] / max(1, self.dishes)
        return seat(pairs[1], opening, self.discount, None, block.pair_keys)


@contextmanager
def _shuffles_freed(spark: SparkSession):
    """Let Spark delete the shuffle files of each work table once it is written."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


@dataclass(frozen=True)
class WordRestaurant:
    """What the word probabilities need besides a word's own counts."""

    customers: int
    dishes: int
    discount: float
    tables: float

    def opening(self, letters_log10: np.ndarray) -> np.ndarray:
        return (STRENGTH + self.discount * self.tables) * 10.0 ** letters_log10


def _order_letters(vocabulary: DataFrame, letters: LetterModel | None, top: WordRestaurant, sweep: int) -> tuple[np.ndarray, np.ndarray]:
    """Seat the customers of every word and count the letters of the words that
    the new tables order."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(letters)

    def run(batches):
        for batch in _together(batches):
            words = batch.column("word").to_pylist()
            if not words:
                continue
            tables = np.ones(len(words))
            if shared.value is not None:
                rng = np.random.default_rng([sweep, xxhash.xxh64_intdigest(words[0]), len(words)])
                counts = batch.column("customers").to_numpy()
                tables = seat(counts, top.opening(shared.value.word_log10(words)), top.discount, rng)
            flat, context, starts = _letters(words)
            each = np.repeat(tables, np.diff([*starts, len(flat)]))
            cells, place = np.unique(context * 256 + flat, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.bincount(place, each).astype(np.int64))], names=["cell", "n"])

    # At most 2**24 cells, however large the corpus.
    found = vocabulary.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas().sort_values("cell")
    return found["cell"].to_numpy(np.int64), found["n"].to_numpy(np.int64)


def held_out(doc_id: str = "doc_id"):
    """A seventh of the documents, set apart by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def _score_block(train_tokens: int, dishes: int, unseen: float, restaurants: PairRestaurants):
    """Sums the log10 probabilities of the tokens of each text of a block."""

    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rows.to_pylist()[0])
        pairs = _answers(answers, "pairs")
        seated = np.maximum(pairs[1] - restaurants.discount * restaurants.tables(block, pairs, _answers(answers, "words", rows=3)), 0)
        (counts, opened), log10 = _answers(answers, "counts"), _answers(answers, "parents", np.float32, 1)[0]
        base = np.log10((counts + 1) / (train_tokens + dishes + 1))
        parent = 10.0 ** np.where(counts > 0, log10.astype(float), unseen)
        # Each token but the end of a text is followed by one, and the end by the next start.
        context = block.pair_before
        score = np.log10((seated + (STRENGTH + restaurants.discount * opened[context]) * parent[block.pair_word]) / (STRENGTH + counts[context]))
        starts = np.cumsum(block.lengths) - block.lengths
        total = lambda each: np.add.reduceat(each, starts)
        return pa.table({
            "doc_id": pa.array(block.ids, pa.int64()), "held_out": block.held_out, "n_tokens": block.lengths.astype(np.int64),
            "n_known": total((counts > 0)[block.tokens].astype(np.int64)), "train_tokens": np.full(len(starts), train_tokens),
            "base_score": total(base[block.tokens]), "score": total(score[block.token_pairs()]),
        })

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every document under the model and under plain
    word frequencies with add-one smoothing.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score, one row for each input row.  Held-out documents are scored but not
    learned from.  A null or empty text is one end token.  Both models share their
    outcomes: each word of the training documents, and one for all other words.
    The perplexity of a text is 10 ** (-score / n_tokens).
    """
    with _shuffles_freed(docs.sparkSession):
        return _score_texts(docs.select("doc_id", "text", held_out().alias("held_out")))


def _score_texts(docs: DataFrame) -> DataFrame:
    blocks = materialize(docs.mapInArrow(_read_blocks, BLOCK), "text_blocks")
    parts = 1 + (blocks.select(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0) // RANGE_TOKENS

    def each_block(ask):
        return lambda batches: (ask(Block(row)) for batch in batches for row in batch.to_pylist())

    def with_answers(ask):
        return lambda rows, answers: pa.Table.from_batches([ask(Block(rows.to_pylist()[0]), answers)])

    def ask_pairs(block: Block) -> pa.RecordBatch:
        return _requests(block.number, block.pair_keys, np.bincount(block.token_pairs(), block.training(), len(block.pair_keys)).astype(np.int64)[None], parts)

    pairs = materialize(blocks.mapInArrow(each_block(ask_pairs), REQUEST).groupBy("part").applyInArrow(_add_up, ANSWER), "pair_totals")
    once, twice, distinct = pairs.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("once", "twice", "dishes"))).first()
    restaurants = PairRestaurants(discount_of(once, twice), distinct)
    answer = lambda table, kind: table.select("block", F.lit(kind).alias("kind"), "part", "answer")
    meet = lambda answers: blocks.groupBy("block").cogroup(answers.groupBy("block"))

    def ask_words(block: Block, answers: pa.Table) -> pa.RecordBatch:
        stands = _answers(answers, "pairs")[0]
        return _requests(block.number, block.word_keys, np.array([block.sums(block.pair_before, stands), block.sums(block.pair_word, stands)]), parts)

    pairs = answer(pairs, "pairs")
    words = materialize(meet(pairs).applyInArrow(with_answers(ask_words), REQUEST).groupBy("part").applyInArrow(_add_up, ANSWER), "word_totals")
    known = pairs.union(answer(words, "words"))

    def send_customers(block: Block, answers: pa.Table) -> pa.RecordBatch:
        found = _answers(answers, "pairs")
        tables = found[0] * restaurants.tables(block, found, _answers(answers, "words", rows=3))
        sent = [block.sums(block.tokens, block.training()), block.sums(block.pair_word, tables), block.sums(block.pair_before, tables)]
        return _requests(block.number, block.word_keys, np.array(sent), parts, block.sorted_words())

    vocabulary = materialize(
        meet(known).applyInArrow(with_answers(send_customers), REQUEST).groupBy("part")
        .applyInArrow(_list_words, "part int, word binary, hash long, n long, customers long, opened double"),
        "vocabulary",
    )
    totals = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"), F.count("*").alias("v"),
        F.count_if(F.col("customers") == 1).alias("once"), F.count_if(F.col("customers") == 2).alias("twice"),
    ).first()
    top = WordRestaurant(int(totals.customers), int(totals.v), discount_of(totals.once, totals.twice), float(totals.v))
    letters = None
    for sweep in range(SWEEPS):
        cells, counts = _order_letters(vocabulary, letters, top, sweep)
        letters = fit_letters(cells, counts, np.random.default_rng(sweep))
        top = WordRestaurant(top.customers, top.dishes, top.discount, float(counts[(cells & 255) == SPACE].sum()))
    shared = blocks.sparkSession.sparkContext.broadcast(letters)

    def seatings(batches):
        for batch in _together(batches):
            words, counts = batch.column("word").to_pylist(), batch.column("customers").to_numpy()
            hashes = batch.column("hash").to_numpy()
            letter_scores = shared.value.word_log10(words)
            opening = top.opening(letter_scores)
            rng = np.random.default_rng([len(words), *hashes[:1].view(np.uint64)])
            mean = sum(seat(counts, opening, top.discount, rng) for _ in range(SEATINGS)) / SEATINGS
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("hash"), batch.column("n"), batch.column("opened"), pa.array(counts), pa.array(mean), pa.array(10.0 ** letter_scores, pa.float32())],
                names=["part", "hash", "n", "opened", "customers", "tables", "letters"],
            )

    seated = materialize(vocabulary.mapInArrow(seatings, "part int, hash long, n long, opened double, customers long, tables double, letters float"), "seated_words")
    sums = seated.agg(F.coalesce(F.sum("tables"), F.lit(0.0)), F.coalesce(F.sum("letters"), F.lit(0.0))).first()
    fresh = STRENGTH + top.discount * sums[0]
    log10 = F.log10((F.col("customers") - top.discount * F.col("tables") + fresh * F.col("letters")) / (top.customers + STRENGTH))
    # What the letters give to words outside the vocabulary is left for the unknown word.
    unseen = float(np.log10(fresh * max(1 - sums[1], 1e-9) / (top.customers + STRENGTH)))

    ask_parents = lambda block: _requests(block.number, block.word_keys, np.zeros((0, len(block.words)), np.int64), parts)
    asked = blocks.mapInArrow(each_block(ask_parents), REQUEST)
    facts = seated.select("part", "hash", "n", "opened", log10.alias("log10"))
    parents = materialize(asked.groupBy("part").cogroup(facts.groupBy("part")).applyInArrow(_look_up, "block long, kind string, part int, answer binary"), "word_parents")
    return meet(known.union(parents)).applyInArrow(
        _score_block(int(totals.n), top.dishes, unseen, restaurants),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(read_table(spark, tables, "documents"))
