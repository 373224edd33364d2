"""Encoding texts to the token ids of a word-level BPE vocabulary, and back.

The vocabulary is a ``tokenizers`` JSON file whose words end with a marked symbol.
The distinct words of a batch of texts are sorted, which lays out their trie in
depth-first order.  Each prefix keeps one state, the last token of its encoding:
the one token that ends there and may follow the state at its own start.  Words
with a common prefix share its states, so the prefix is encoded once.

Where only the number of tokens is asked for, merges are applied to all new words
of a batch at once, and nothing but counts is remembered.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
import unicodedata
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.llm.texts import read_table

# Pieces remembered by a task; beyond that the older half is forgotten, so memory is bounded.
REMEMBERED_PIECES = 1_000_000
# Characters of text whose distinct words are encoded together.
TOGETHER = 4_000_000
# The same where only tokens are counted, and how many counts are remembered.
COUNTED_TOGETHER = 1_000_000
REMEMBERED_COUNTS = 600_000
_NEVER = 1 << 60
_SPACES = regex.compile(r"\s+")
# Marks that stay together when they follow a word.
_STOPS = '.,;:!?)"'
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class TextSplitter:
    """Splits texts into pieces and pieces into words, as one vocabulary wants it."""

    def __init__(self, definition: dict):
        splitter = next(p for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(splitter["pattern"]["Regex"]).findall
        special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.special = regex.compile("(" + "|".join(regex.escape(s) for s in sorted(special, key=len, reverse=True)) + ")") if special else None
        self.kept = {s: (struct.pack("<I", i), s) for s, i in special.items()}

    def split(self, text: str) -> list[str]:
        """Pieces of a text without white space; special tokens stay whole."""
        if self.special and "<" in text and self.special.search(text):
            return [p for part in self.special.split(text) for p in ([part] if part in self.kept else self.split(part) if part else [])]
        # Only a capital sigma depends on what stands beside it.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split() also splits at four control characters that aren't white space here.
        return [p for p in _SPACES.split(text) if p] if _SEPARATORS.search(text) else text.split()

    def words_of(self, piece: str):
        """The words of a piece without white space."""
        core = piece.rstrip(_STOPS)
        if core.isalpha():  # letters alone are one word, and so are the marks behind them
            return (core,) if len(core) == len(piece) else (core, piece[len(core):])
        return self.words(piece)

    def split_together(self, texts: list[str], size: int):
        """The pieces of the texts, in lists of texts with about ``size`` characters."""
        first = 0
        while first < len(texts):
            split, length = [], 0
            while first < len(texts) and length < size:
                split.append(self.split(texts[first]))
                length += len(texts[first])
                first += 1
            yield split


class TokenCounter(TextSplitter):
    """Counts the tokens of texts."""

    def __init__(self, definition: dict):
        super().__init__(definition)
        model = definition["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.inner, self.final = (np.array([ids[s + end] for s in byte_symbols()]) for end in ("", suffix))
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # Merges in the order of their rank, after one that never applies.
        self.pairs = np.array([-1, *((ids[a] << 32) + ids[b] for a, b in pairs)])
        self.merged = np.array([-1, *(ids[a + b] for a, b in pairs)])
        self.tables = []
        left = np.arange(1, len(self.pairs))
        while len(left):  # what shares its cell with another merge goes to the next table
            table = np.zeros(1 << 19, np.int32)
            cells = self._cells(self.pairs[left], len(self.tables))
            table[cells] = left
            others = table[cells] != left
            crowded = np.zeros(len(table), bool)
            crowded[cells[others]] = True
            self.tables.append((table, crowded))
            left = left[others]
        # Token counts of pieces and of words, in the order in which they were learned.
        self.known = {}

    @staticmethod
    def _cells(pairs: np.ndarray, table: int) -> np.ndarray:
        factor = np.uint64(0x9E3779B97F4A7C15 + (table << 17))
        return ((pairs.astype(np.uint64) * factor) >> np.uint64(45)).astype(np.int64)

    def _ranks(self, pairs: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens, or ``_NEVER``."""
        out, some = np.full(len(pairs), _NEVER), slice(None)
        for k, (table, crowded) in enumerate(self.tables):
            cells = self._cells(pairs[some], k)
            rank = table[cells].astype(np.int64)
            hit = self.pairs[rank] == pairs[some]
            out[some] = np.where(hit, rank, _NEVER)
            left = np.flatnonzero(~hit & crowded[cells])
            some = left if k == 0 else some[left]
        return out

    def count_words(self, words: list[str]) -> list[int]:
        """The number of tokens of each word.  In each step every word gets its first
        possible merge, wherever it applies in the word."""
        raw = [w.encode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        counts, number = sizes.copy(), np.arange(len(raw))
        symbols = np.frombuffer(b"".join(raw), np.uint8)
        tokens, last = self.inner[symbols], np.cumsum(sizes) - 1
        tokens[last] = self.final[symbols[last]]
        while len(number):
            starts = np.cumsum(sizes) - sizes
            ranks = np.full(len(tokens), _NEVER)
            ranks[:-1] = self._ranks((tokens[:-1] << 32) + tokens[1:])
            ranks[starts + sizes - 1] = _NEVER
            least = np.minimum.reduceat(ranks, starts)
            merges = (ranks == np.repeat(least, sizes)) & (ranks < _NEVER)
            # Of overlapping merges, as in "aaa", every other one applies.
            place = np.arange(len(merges))
            run = place - np.maximum.accumulate(np.where(merges, -1, place))
            merges &= run % 2 == 1
            tokens[merges] = self.merged[ranks[merges]]
            stays = np.append(True, ~merges[:-1])
            sizes = np.add.reduceat(stays.astype(np.int64), starts)
            counts[number] = sizes
            goes_on = least < _NEVER
            tokens = tokens[stays & np.repeat(goes_on, np.diff(np.append(starts, len(stays))))]
            sizes, number = sizes[goes_on], number[goes_on]
        return counts.tolist()

    def _learn(self, pieces: set[str]) -> None:
        """Makes the counts of all ``pieces`` known.  When too many are, the older half goes."""
        if len(self.known) > REMEMBERED_COUNTS:
            self.known = dict(islice(self.known.items(), len(self.known) // 2, None))
        known = self.known
        known.update(dict.fromkeys(self.kept, 1))
        new = pieces.difference(known)
        words = set(filter(str.isalpha, new))
        mixed = {piece: self.words_of(piece) for piece in new - words}
        words = list(words.union(*mixed.values()).difference(known))
        known.update(zip(words, self.count_words(words)))
        known.update([(piece, sum([known[w] for w in found])) for piece, found in mixed.items()])

    def count(self, texts: list[str]):
        """The number of tokens of each text."""
        for split in self.split_together(texts, COUNTED_TOGETHER):
            self._learn(set().union(*split))
            for parts in split:
                yield sum(map(self.known.__getitem__, parts))


class WordEncoder(TextSplitter):
    """Encodes words and texts with one vocabulary."""

    def __init__(self, definition: dict):
        super().__init__(definition)
        model = definition["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        self.merges = {tuple(m.split(" ") if isinstance(m, str) else m): k for k, m in enumerate(model["merges"])}
        self.parts = {a + b: (a, b) for a, b in self.merges}
        # What tokens end with, and the token itself where it is one; inner and final.
        self.endings: tuple[dict, dict] = ({}, {})
        for token in self.ids:
            final = bool(self.suffix) and token.endswith(self.suffix) and token != self.suffix
            text = token.removesuffix(self.suffix) if final else token
            for k in range(1, len(text)):
                self.endings[final].setdefault(text[k:], None)
            self.endings[final][text] = token
        self.follows: dict[tuple[str, str], bool] = {}
        self.symbols = dict(enumerate(byte_symbols()))
        self.known = dict(self.kept)

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The tokens that stand at one edge while ``token`` is built, each with
        the rank of the merge that ends it."""
        out, until = [], _NEVER
        while True:
            out.append((token, until))
            pair = self.parts.get(token)
            if pair is None:
                return out
            until = self.merges[pair]
            token = pair[side]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart when their texts are merged together:
        no merge over the border comes before those that build the tokens."""
        key = (left, right)
        if (known := self.follows.get(key)) is None:
            known = self.follows[key] = not any(
                self.merges.get((a, b), _NEVER) < a_ends and self.merges.get((a, b), _NEVER) <= b_ends
                for a, a_ends in self._edge(left, 1) for b, b_ends in self._edge(right, 0) if (a, b) in self.merges
            )
        return known

    def _last_token(self, word: str, end: int, states: list[str], final: bool) -> str:
        endings, follows = self.endings[final], self.follows
        found, start = [], end - 1
        while start >= 0 and (token := endings.get(word[start:end], 0)) != 0:
            if token:
                found.append((start, token))
            start -= 1
        for start, token in reversed(found):
            if not start or (fits := follows.get((states[start], token))) or fits is None and self.may_follow(states[start], token):
                return token
        raise ValueError(f"no token of the vocabulary ends {word[:end]!r}")

    def encode_words(self, words: list[str]) -> dict[str, list[str]]:
        """The tokens of each distinct word, given in byte symbols."""
        out, states, before = {}, [""], ""
        marks = len(self.suffix)
        for word in sorted(set(words)):
            inner = len(word) - 1
            shared, most = 0, min(len(before), inner)
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del states[shared + 1:]
            for end in range(shared + 1, inner + 1):
                states.append(self._last_token(word, end, states, False))
            token = self._last_token(word, inner + 1, states, True)
            tokens = [token]
            at = inner + 1 - (len(token) - marks)
            while at:
                tokens.append(states[at])
                at -= len(states[at])
            out[word] = tokens[::-1]
            before = word[:inner]
        return out

    def _learn(self, pieces: set[str]) -> None:
        """Encodes pieces of text without white space.  Their words count as pieces, too."""
        known = self.known
        words = {piece: self.words_of(piece) for piece in pieces}
        written = {
            w: w.encode("utf-8", "replace").decode("latin-1").translate(self.symbols)
            for found in words.values() for w in found if w not in known
        }
        tokens = self.encode_words(list(written.values()))
        for word, symbols in written.items():
            found = tokens[symbols]
            known[word] = (struct.pack(f"<{len(found)}I", *[self.ids[t] for t in found]), " ".join(found))
        for piece, found in words.items():
            if piece not in known:
                known[piece] = (b"".join([known[w][0] for w in found]), " ".join([known[w][1] for w in found]))

    def _known_pieces(self, texts: list[str]):
        """The pieces of each text, once their encoding is known."""
        for split in self.split_together(texts, TOGETHER):
            pieces = set().union(*split)
            if len(self.known) + len(pieces) > REMEMBERED_PIECES:
                self.known = dict(islice(self.known.items(), len(self.known) // 2, None)) | self.kept
            if len(self.follows) > REMEMBERED_PIECES:
                self.follows.clear()
            self._learn(pieces.difference(self.known))
            yield from split

    def encode(self, texts: list[str]):
        """For each text its ids as little-endian 32-bit numbers, and the decoded text."""
        for parts in self._known_pieces(texts):
            found = [self.known[p] for p in parts]
            yield b"".join([f[0] for f in found]), " ".join([f[1] for f in found if f[1]])


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(json.loads(definition))


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(json.loads(definition))


def vocabulary_file() -> str:
    """The vocabulary word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_counter(spark: SparkSession, vocabulary: str):
    """A function that gives the number of tokens of a column of texts; a null text
    has none.  ``vocabulary`` is read as for ``encode_documents``."""
    with open(vocabulary, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_counter(definition.value).count([t or "" for t in texts])), dtype="int64")

    return counted


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of each document.

    ``vocabulary`` is the path of the JSON file, read by the driver and sent along
    (a vocabulary has a fixed size).  Returns (doc_id, n_tokens, ids_sha256,
    decoded_sha256), one row for each input row; a null text counts as empty and
    has no tokens.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        rows = [
            (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode("utf-8")).hexdigest())
            for ids, decoded in _encoder(definition.value).encode([t or "" for t in texts])
        ]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", encoded("text").alias("e")).select("doc_id", "e.*")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes all documents with the vocabulary of ``vocabulary_file``."""
    return encode_documents(read_table(spark, tables, "documents"), vocabulary_file())
