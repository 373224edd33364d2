"""The text collection jobs against brute force, exact round trips and odd rows.

All texts, credentials and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import pathlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagesift.llm import (
    bpe, credentials, language_model, licences, minhash, neighbours, packing, passages, quality, simhash,
)
from pagesift.operators.clusters import connected_components

DOCS = "doc_id long, text string, fingerprint string, id long, spans int"
WORDS = "river stone carries light under the old bridge while seven quiet birds follow a slow boat past green fields".split()


def sentence(rng, n=9):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n)).capitalize() + "."


def frame(spark, texts, schema=DOCS):
    """Documents with columns that have the names of results."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts], schema)


@pytest.fixture(scope="module")
def odd_docs():
    """Nulls, empty and blank texts, a repeated row, a null id and a very long text."""
    rng = random.Random(3)
    long = " ".join(sentence(rng) for _ in range(9000))
    return [(1, None), (2, ""), (3, " \n\t "), (4, "One."), (4, "One."), (None, "No id here."), (None, None), (5, long), (6, long + " More."), (7, "é ß 日本 🎉")]


def brute_groups(prints, radius):
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= radius and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 60)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


@pytest.mark.parametrize("tile", [4096, 8])
def test_near_fingerprints_equal_brute_force(spark, tile):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    prints = {rng.getrandbits(64) for _ in range(200)} | {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(150)}
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    table = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.near_fingerprints(table, 4, tile)).collect()}
    got, want = {}, {}
    for p, g in brute_groups(prints, 4).items():
        want.setdefault(g, set()).add(p)
        got.setdefault(found.get(signed(p), signed(p)), set()).add(p)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_fingerprint_by_its_definition():
    text = "The QUICK brown\tfox É jumps"
    words = ["the", "quick", "brown", "fox", "É", "jumps"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(3)]
    assert simhash.text_fingerprint(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.text_fingerprint("One") == xxhash.xxh64_intdigest(b"one", 42)
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(" ") == 0


def test_near_copies_of_odd_rows(spark, odd_docs):
    rows = simhash.near_copies(frame(spark, odd_docs)).collect()
    assert len(rows) == len(odd_docs)
    groups = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7}
    assert simhash.near_copies(frame(spark, [])).count() == 0


def test_quality_on_held_out_rows(spark, odd_docs):
    rng = random.Random(2)
    texts = [(i, " ".join(sentence(rng).upper().replace(" ", "!! ") if i % 4 == 0 else sentence(rng) for _ in range(rng.randrange(3, 30)))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(9999, 1), (None, 0), (1, None)], "doc_id long, quality int")
    rows = quality.quality_scores(frame(spark, texts), labels).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    held = [r for r in rows if r.held_out]
    assert np.mean([r.predicted == (r.doc_id % 4 > 0) for r in held]) > 0.95
    odd = quality.quality_scores(frame(spark, odd_docs), labels).collect()
    assert len(odd) == len(odd_docs) and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in quality.quality_scores(frame(spark, odd_docs), labels.limit(0)).collect()} == {0.5}
    kept = quality.keep_good_documents(frame(spark, texts), labels)
    assert kept.columns == ["doc_id", "text", "fingerprint", "id", "spans"] and 280 < kept.count() < 320


def test_increasing_fit():
    assert quality.increasing_fit(np.array([0.0, 0.6, 0.2, 1.0]), np.array([1.0, 1.0, 3.0, 1.0])).round(6).tolist() == [0, 0.3, 0.3, 1]


def test_repeated_passages(spark, odd_docs):
    rng = random.Random(4)
    own = [[sentence(rng) for _ in range(6)] for _ in range(40)]
    shared = [sentence(rng) for _ in range(6)]
    texts = [(i, " ".join([*o[:3], *(shared if i % 5 == 2 else []), *o[3:]])) for i, o in enumerate(own)]
    rows = {r.doc_id: r for r in passages.without_repeated_passages(frame(spark, texts)).collect()}
    for i, text in texts:
        want = text if i % 5 != 2 or i == 2 else " ".join(own[i])
        assert rows[i].text == want and (rows[i].removed_sentences or 0) == (0 if want == text else 6)
    odd = passages.without_repeated_passages(frame(spark, odd_docs))
    found = {r.doc_id: r.text for r in odd.collect() if r.doc_id is not None}
    assert odd.count() == len(odd_docs) and found[5] == dict(odd_docs)[5] and found[6] in ("", "More.") and found[1] is None and found[4] == "One."
    twice = " ".join(shared)
    assert passages.cut_passages(f"{twice} {twice}", set())[0].strip() == twice


def test_repeated_passages_without_spaces(spark):
    """Chinese passages, made up for the test, whose sentences have no spaces."""
    rng = random.Random(6)
    say = lambda: "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(27)) + "。"
    shared = "".join(say() for _ in range(8))
    own = [say() + say() for _ in range(10)]
    texts = [(i, o + (shared if i in (2, 7) else "") + say()) for i, o in enumerate(own)]
    rows = {r.doc_id: r.text for r in passages.without_repeated_passages(frame(spark, texts)).collect()}
    assert all(rows[i] == t for i, t in texts if i != 7)
    assert shared[40:180] not in rows[7] and rows[7].startswith(own[7])


def test_no_long_passage_is_left_twice(spark):
    # Passages start and end anywhere in sentences that may be very long.
    rng = random.Random(9)
    new = lambda n: [f"{rng.choice(WORDS)}{rng.randrange(10**6)}" + rng.choice(["", "", "", "", "", "", rng.choice([".", "!", "。", ",\n"])]) for _ in range(n)]
    shared = [new(51) for _ in range(30)]
    texts = [(i, " ".join([*new(rng.randrange(60)), *rng.choice(shared), *new(rng.randrange(60))])) for i in range(200)]
    clean = [(i, " ".join(new(rng.randrange(200)))) for i in range(200, 260)]
    rows = {r.doc_id: r.text for r in passages.without_repeated_passages(frame(spark, texts + clean)).collect()}
    assert all(rows[i] == text for i, text in clean)
    seen = set()
    for i, text in texts:
        words, left = text.split(), rows[i].split()
        passage = next(" ".join(s) for s in shared if " ".join(s) in text)
        own = set(words) - set(passage.split())
        if passage in seen:
            assert 16 <= len(words) - len(left) <= 51 and own <= set(left)
        else:
            assert left == words
        seen.add(passage)


def test_secret_spans():
    key = "AKIA" + "ABCDEFGH12345678"
    loose = "q9Zr/T4kLmN0pQrS+uVwXyZ1a2B3c4D5e6F7g8H9"
    kinds = lambda text: [(k, text[s:e]) for s, e, k in credentials.secret_spans(text)]
    assert kinds('é Token = "abc.def-1" api_key:12345') == [("assign", 'Token = "abc.def-1')]
    assert kinds("x" + "0123456789abcdef" * 2) == [("hex", "0123456789abcdef" * 2)]
    assert kinds("AKIA" + "A" * 15) == [] and kinds(loose) == [] and kinds("go to https://host.example:80/") == []
    text = f"id {key} then {loose} at https://host.example:80/x"
    assert kinds(text) == [("access", key), ("key", loose), ("endpoint", "https://host.example:80")]
    assert kinds(f"id {key}\n\nthen {loose}") == [("access", key)]
    assert kinds(f"id {key}{' word' * 200} {loose}") == [("access", key), ("key", loose)]
    # A made-up key as long as those of storage accounts.
    long = "aB3/" * 21 + "Zz=="
    assert len(long) == 88 and kinds(f"account: example1 {long}") == [("user", "account: example1"), ("key", long)]
    assert kinds(f"{long}{' word' * 5000}\naccount: example1") == [("key", long), ("user", "account: example1")]
    assert kinds(f"{long}\n \naccount: example1") == []


@pytest.mark.parametrize("text", [
    "username: alice\nhttps://example.com/Articles/2020/January/Introduction/to/Spark",
    "account: Sales\n/opt/Company/Releases/2024/Installer/Setup/readme",
    "login: bob\nsee docs/Guide/Chapter12/Getting/Started/With/Spark4 first",
])
def test_paths_and_addresses_are_no_keys(text):
    assert secret_kinds(text) == []


def test_keys_with_slashes_are_found():
    """The key is made up for the test."""
    assert secret_kinds("username: alice\nq9/Zk2LmN8pR4sT6vX1yB3dF5gH7/jK0wQaEcUi") == ["user", "key"]


def secret_kinds(text):
    return [kind for _, _, kind in credentials.secret_spans(text)]


def test_whole_result_of_the_secret_scan(spark, tmp_path):
    """Counts, digest and spans against the patterns written out; all secrets are made up."""
    rng = random.Random(8)
    parts = ['password = "hunter22x"', "api_key: short", "TOKEN:abcdef123", "AKIA" + "ABCD1234" * 2, "AKIASHORT", "0f" * 12, "0f" * 11, "é日", "secret=  x", "\n\n"]
    texts = [(i, " ".join(rng.choices(parts, k=12))) for i in range(60)] + [(60, None), (61, "")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    patterns = {
        "assign": r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"(AKIA[A-Z0-9]+)", "hex": r"([0-9a-f]+)",
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    rows = {r.doc_id: r for r in credentials.document_secrets(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in texts:
        base = sorted(
            (m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern) in enumerate(patterns.items())
            for m in re.finditer(pattern, text or "") if len(m[1]) >= least[kind]
        )
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [sum(b[1] == k for b in base) for k in range(3)]
        written = [b[2] for b in base]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert [s for s in rows[i].spans.split(",") if s.split(":")[0] in patterns] == written


def test_secrets_of_odd_rows(spark, odd_docs):
    docs = odd_docs + [(8, "a password=hunter22 b")]
    assert credentials.find_secrets(frame(spark, docs)).where(F.size("spans") > 0).select("doc_id").collect() == [(8,)]
    masked = {r.doc_id: r.text for r in credentials.mask_secrets(frame(spark, docs)).collect()}
    assert masked[8] == "a [secret] b" and masked[1] is None and masked[5] == dict(odd_docs)[5]


def test_bucket_lengths_are_optimal():
    from itertools import combinations

    rng = np.random.default_rng(1)
    for _ in range(20):
        counts = rng.integers(0, 9, 12)
        used = np.flatnonzero(counts)
        padding = lambda b: sum(counts[n] * (next(x for x in b if x >= n) - n) for n in used)
        best = min(padding([*c, used[-1]]) for c in combinations(used[:-1], 2))
        assert padding(packing.bucket_lengths(counts, 3)) == best


def test_packing_keeps_every_token(spark, odd_docs):
    rows = packing.pack(frame(spark, odd_docs), max_length=64, buckets=3, batch_tokens=256).collect()
    tokens = Counter()
    for r in rows:
        tokens[r.doc_id] += r.length
        assert r.length <= r.bucket_length and r.first_token == r.part * 64
    want = Counter()
    for i, text in odd_docs:
        want[i] += len((text or "").split()) + 1
    assert tokens == want
    batches = Counter((r.bucket_length, r.batch) for r in rows)
    assert len({(r.bucket_length, r.batch, r.slot) for r in rows}) == len(rows)
    for (length, batch), n in batches.items():
        assert n == 256 // length or batch == max(b for k, b in batches if k == length)
    assert packing.pack(frame(spark, [])).count() == 0


def test_packing_counts_tokens_of_the_vocabulary(spark, odd_docs):
    import corpus_pipeline

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = [*odd_docs, (8, "unbroken" * 3000), (9, "国際連合" * 50)]
    want = Counter()
    for i, text in docs:
        want[i] += len(library.encode(text or "", add_special_tokens=False).ids) + 1
    tokens = Counter()
    for r in corpus_pipeline.batches(spark, frame(spark, docs), "").collect():
        tokens[r.doc_id] += r.length
    assert tokens == want and want[8] > 3000


def test_hilbert_keys_visit_neighbours():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = neighbours.hilbert_keys(cells, 3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    points = [*rng.normal(0, 1, (300, 8)).round(3).tolist(), *[[1.0] * 8] * 60]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0]), (None, [1.0] * 8), (3, points[3])]
    table = spark.createDataFrame([*enumerate(points), *odd], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): r.vec_id for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 5).collect()}
    want = {}
    for q in range(0, 360, 20):
        order = sorted((i for i in range(360) if i != q), key=lambda i: (-sum(np.array(points[i]) * points[q]), i))
        want |= {(q, k): i for k, i in enumerate(order[:5], 1)}
    assert got == want
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_long_vectors_keep_their_last_neighbour():
    rng = np.random.default_rng(12)
    points = rng.normal(0, 1, (3000, 64))
    points *= 3000 / np.sqrt((points ** 2).sum(axis=1, keepdims=True))
    asked = points[:500]
    bounds = [np.sort((np.delete(points, q, axis=0) * asked[q]).sum(axis=1))[-20] for q in range(len(asked))]
    rows = pa.table({"vec_id": np.arange(len(points)), "vector": pa.array(list(points))})
    queries = pa.table({"query_id": np.arange(len(asked)), "query": pa.array(list(asked)), "bound": bounds})
    found = neighbours._nearest_of_cell(20)(queries, rows)
    assert set(Counter(found.column("query_id").to_pylist()).values()) == {20}


def test_likeness_is_near_the_share_of_common_shingles():
    rng = random.Random(6)
    for share in (0, 150, 300, 400):
        a = [f"w{rng.random()}" for _ in range(404)]
        b = a[:share] + [f"w{rng.random()}" for _ in range(404 - share)]
        sets = [{tuple(x[k:k + 5]) for k in range(400)} for x in (a, b)]
        true = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
        assert abs(minhash.likeness(*(minhash.text_fingerprint(" ".join(x)) for x in (a, b))) - true) < 0.08


def test_fingerprints_follow_the_next_document(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(minhash, "RANGE_ROWS", 3)
    docs = [(i, t) for i, t in dict(odd_docs).items() if i is not None] + [(i, f"text {i} " * (i % 7)) for i in range(20, 50)]
    rows = {r.doc_id: r for r in minhash.fingerprints_with_edits(frame(spark, docs)).collect()}
    order = sorted(docs, reverse=True)
    assert len(rows) == len(docs)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        new = minhash.edited(text, after)
        assert rows[i].n_chars == len(text) and rows[i].edited_fingerprint == minhash.text_fingerprint(new)
        assert rows[i].near_next == minhash.likeness(minhash.text_fingerprint(text), minhash.text_fingerprint(after))
    assert minhash.fingerprints_with_edits(frame(spark, odd_docs)).count() == len(odd_docs)
    assert minhash.fingerprints_with_edits(frame(spark, [])).count() == 0


def test_bpe_equals_the_library(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.WordEncoder(json.load(open(path, encoding="utf-8")))
    rng = random.Random(7)
    letters = "aabcdeeefghiijklmnoopqrsttuvwxyzéßñΣς0123456789'.,-!?<|> \n\t日本🎉"
    texts = ["".join(rng.choice(letters) for _ in range(200)) for _ in range(300)]
    texts += ["<|endoftext|>a<|startoftext|> <|endoftext", "I'll they're", "\x1c a\x1fb", "aaaaaaaaaaaaaaaa", *(t or "" for _, t in odd_docs)]
    for text, (ids, decoded) in zip(texts, own.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want and decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.encode_documents(frame(spark, odd_docs), path).count() == len(odd_docs)


def test_token_counts_equal_the_encoded_texts(monkeypatch):
    with open(bpe.vocabulary_file(), encoding="utf-8") as file:
        definition = json.load(file)
    rng = random.Random(9)
    letters = [*range(32, 127), *range(0xC0, 0x250), 0x4E2D, 0x1F600, 97, 97, 97]
    texts = ["", "aaaaaaa aaaa aaa", "<|endoftext|>x", "it's 12"] + ["".join(chr(rng.choice(letters)) for _ in range(200)) for _ in range(300)]
    encoder = bpe.WordEncoder(definition)
    want = [len(ids) // 4 for ids, _ in encoder.encode(texts)]
    for remembered in (400_000, 50):  # also when most counts are forgotten in between
        monkeypatch.setattr(bpe, "REMEMBERED_COUNTS", remembered)
        monkeypatch.setattr(bpe, "COUNTED_TOGETHER", 1000)
        assert list(bpe.TokenCounter(definition).count(texts)) == want


def test_language_model_beats_word_frequencies(spark, odd_docs):
    rng = random.Random(8)
    stems = ["tion", "ment", "er", "ing", "ou", "re", "st", "an"]
    word = lambda: "".join(rng.choice(stems) for _ in range(min(int(rng.paretovariate(1)), 5)))
    docs = [(i, " ".join(word() for _ in range(120))) for i in range(150)]
    rows = language_model.score_texts(frame(spark, docs)).collect()
    train = Counter(w for i, t in docs if zlib.crc32(str(i).encode()) % 7 != 2 for w in [*t.split(), ""])
    n, v = sum(train.values()), len(train)
    for r in rows:
        words = [*dict(docs)[r.doc_id].split(), ""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (121, sum(w in train for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((train[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
    held = [r for r in rows if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)
    odd = language_model.score_texts(frame(spark, odd_docs)).collect()
    assert len(odd) == len(odd_docs) and all(r.score <= 0 for r in odd) and {r.n_tokens for r in odd if r.doc_id in (1, 2, 3)} == {1}
    assert language_model.score_texts(frame(spark, [])).count() == 0


def test_language_model_knows_the_order_of_words(spark):
    rng = random.Random(11)
    docs = [(i, " ".join(WORDS[rng.randrange(len(WORDS)):] + WORDS)) for i in range(200)]
    held = [i for i in range(200, 300) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    docs += [(held[0], " ".join(WORDS)), (held[1], " ".join(rng.sample(WORDS, len(WORDS))))]
    scores = {r.doc_id: r.score for r in language_model.score_texts(frame(spark, docs)).collect()}
    assert scores[held[0]] > scores[held[1]] + 10


def test_language_model_work_tables_are_smaller_than_the_texts(spark, scratch, monkeypatch):
    rng = random.Random(12)  # made-up words, so that most pairs are met once
    docs = [(i, " ".join(f"{rng.choice(WORDS)}{int(rng.paretovariate(0.5)) % 5000}" for _ in range(400))) for i in range(500)]
    written = []

    def materialize(df, name):
        df.write.parquet(f"{scratch}/{len(written)}")
        written.append(sum(f.stat().st_size for f in pathlib.Path(scratch, str(len(written))).glob("*.parquet")))
        return spark.read.parquet(f"{scratch}/{len(written) - 1}")

    monkeypatch.setattr(language_model, "materialize", materialize)
    language_model.score_texts(frame(spark, docs)).collect()
    assert sum(written) < sum(len(text) for _, text in docs)


def test_language_model_adds_up_words_and_pairs_over_all_blocks(spark, monkeypatch):
    rng = random.Random(13)
    docs = [(i, " ".join(rng.choice(WORDS) for _ in range(30))) for i in range(300)]
    scores = lambda: {r.doc_id: r for r in language_model.score_texts(frame(spark, docs)).collect()}
    whole = scores()
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(language_model, "RANGE_TOKENS", 1000)
    for doc_id, r in scores().items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (31, whole[doc_id].n_known, whole[doc_id].train_tokens)
        assert math.isclose(r.base_score, whole[doc_id].base_score, rel_tol=1e-9) and math.isclose(r.score, whole[doc_id].score, rel_tol=0.02)


def test_letter_probabilities_sum_to_one():
    words = [b"station", b"nation", "été".encode(), b""]
    flat, context, _ = language_model._letters(words)
    cells, counts = np.unique(context * 256 + flat, return_counts=True)
    model = language_model.fit_letters(cells, counts, np.random.default_rng(1))
    assert np.allclose((10.0 ** model.log10[model.rows[::97]]).sum(axis=1), 1, atol=1e-4)


def test_licences_are_inherited_from_the_nearest_directory(spark):
    mit, apache = licences.TEMPLATES["MIT"], licences.TEMPLATES["Apache-2.0"]
    files = [
        ("a/LICENSE", mit), ("a/x.py", "code"), ("a/b/LICENSE.txt", f"Notice\n{apache}.\n"), ("a/b/c/y.py", None), ("a/b/own.py", f"# {mit}"),
        ("z/w.py", "driving licence lost"), (None, mit), ("a/x.py", "code"), ("top.py", ""),
    ]
    rows = licences.file_licences(spark.createDataFrame([(*f, "q") for f in files], "path string, text string, licence string")).collect()
    found = {(r.path, r.licence, r.origin, r.source) for r in rows}
    assert len(rows) == len(files)
    assert found >= {
        ("a/LICENSE", "MIT", "own", None), ("a/x.py", "MIT", "inherited", "a/LICENSE"), ("a/b/c/y.py", "Apache-2.0", "inherited", "a/b/LICENSE.txt"),
        ("a/b/own.py", "MIT", "own", None), ("z/w.py", None, None, None), ("top.py", None, None, None),
    }
    assert licences.file_licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_licence_texts_headers_and_identifiers(spark):
    full = {p.stem: p.read_text(encoding="utf-8") for p in licences._TEXTS.glob("*.txt") if "passages" not in p.name}
    header = """/* draw.c - draws lines
 *
 * Copyright (C) 2019 Jane Doe
 *
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 */
int main(void) { return 0; }
"""
    want = {name: (f"Copyright (c) 2020 Jane Doe\n\n{text}", name) for name, text in full.items()} | {
        "draw.c": (header, "GPL-2.0"), "draw3.c": (header.replace("version 2", "version 3"), "GPL-3.0"),
        "lesser.c": (header.replace("GNU General", "GNU Lesser General").replace("version 2", "version 2.1"), "LGPL-2.1"),
        "jane": ("Copyright 2020 Jane Doe. Released under the MIT License.", "MIT"), "title": ("GNU GENERAL PUBLIC LICENSE", None),
        "open": ("Licensed under the GNU General Public License.", "GPL"), "broken": ("# Licensed under the Apache\n# License, Version 2.0", "Apache-2.0"),
        "spdx.c": ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"), "either.rs": ("// SPDX-License-Identifier: MIT OR Apache-2.0\nfn", "MIT OR Apache-2.0"),
        "photo": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        "prose": ("With the permission of the owner, the driving licence is subject to the following conditions of the road.", None),
    }
    rows = licences.file_licences(spark.createDataFrame([(f"{k}/{k}", t) for k, (t, _) in want.items()], "path string, text string")).collect()
    assert {r.path.split("/")[0]: r.licence for r in rows} == {k: licence for k, (_, licence) in want.items()}


def test_different_texts_of_one_id_stay(spark):
    import corpus_pipeline

    rng = random.Random(13)
    first, second = (" ".join(sentence(rng) for _ in range(20)) for _ in range(2))
    docs = spark.createDataFrame([(i, t, None, None, 1) for i, t in [(4, first), (4, second), (4, first), (5, second)]], "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.text for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == sorted([first, second])


def test_pipeline_over_odd_rows(spark, odd_docs):
    import corpus_pipeline

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.createDataFrame([(i, t, None, None, None, 1) for i, t in odd_docs], "doc_id long, text string, lang string, source string, n_chars long, id int")
    for source in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[1:-1]:
            assert stage(spark, source, tables).columns == list(corpus_pipeline.COLUMNS)
            stage(spark, source, tables).collect()
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, tables).collect() if r.doc_id) == [1, 4, 5, 7]
    assert corpus_pipeline.run(spark, tables).count() > 0
