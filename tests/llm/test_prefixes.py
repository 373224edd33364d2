"""The prefix trie against a trie of written-out conversations.

All chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from pagesift.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, depth string, node int"
PLANS = "conv_id long, base_id long, head long"


def written_out(turns, plans):
    """The expected rows, from whole rebuilt conversations."""
    talks = defaultdict(list)
    for conv_id, number, role, text, *_ in turns:
        digest = hashlib.sha256(f"0:{len((role or '').encode())}:{role or ''}{text or ''}".encode()).digest()[:16]
        talks[conv_id].append(((number is not None, number or 0, role or "", digest), (role or "", text or "")))
    talks = {c: [turn for _, turn in sorted(t)] for c, t in talks.items()}
    built = {c: tuple(talks.get(base, [])[:head] + talks[c][head:]) for c, base, head in plans}
    members = defaultdict(list)
    for c, talk in built.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(ids) if built[c] == node)
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=lambda r: r[:2])


def found(spark, turns, plans):
    trie = prefixes.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame(plans, PLANS))
    return sorted((tuple(r) for r in trie.collect()), key=lambda r: r[:2])


def conversations(seed=1, n=60):
    rng = random.Random(seed)
    turns = []
    for c in range(n):
        length = 90 if c == 7 else rng.randrange(1, 6)
        turns += [(c, k, ("user", "assistant")[k % 2], rng.choice(["yes", "no", "où ça ?", ""]), "x", 1) for k in range(length)]
    rng.shuffle(turns)
    return turns, [(c, c - c % 5, rng.randrange(5)) for c in range(n)]


def test_trie_equals_written_out_conversations(spark):
    turns, plans = conversations()
    assert found(spark, turns, plans) == written_out(turns, plans)


def test_a_conversation_longer_than_a_partition(spark):
    """Most turns belong to one conversation, which spreads over all tasks."""
    turns, plans = conversations(2, 12)
    turns += [(3, 100 + k, "user", str(k % 7), "x", 1) for k in range(600)]
    assert found(spark, turns, plans) == written_out(turns, plans)


def test_equal_fingerprints_of_different_turns_start_anew(spark, monkeypatch):
    """With 1 as the first base, turns in another order get the same fingerprint."""
    turns = [(1, 0, "user", "a", "x", 1), (1, 1, "user", "b", "x", 1), (2, 0, "user", "b", "x", 1), (2, 1, "user", "a", "x", 1)]
    seeds, real = set(), prefixes.fingerprint_base
    monkeypatch.setattr(prefixes, "fingerprint_base", lambda seed: seeds.add(seed) or (real(seed) if seed else 1))
    plans = [(1, 1, 0), (2, 2, 0)]
    assert found(spark, turns, plans) == written_out(turns, plans) and seeds == {0, 1}


def test_odd_rows(spark):
    turns = [
        (1, None, "user", "first", "x", 1), (1, 0, None, None, "x", 1), (1, 0, None, None, "x", 1), (1, 2, "user", "a" * 200_000, "x", 1),
        (2, 5, "", "", "x", 1), (None, 1, "user", "no conversation", "x", 1), (-7, 0, "user", "é", "x", 1),
    ]
    plans = [(1, 1, 0), (2, 99, 3), (-7, 1, 1)]
    assert found(spark, turns, plans) == written_out([t for t in turns if t[0] is not None], plans)
    assert found(spark, [], []) == []


@pytest.mark.parametrize("piece", [1 << 20, 12])
def test_listed_ids(spark, monkeypatch, piece):
    monkeypatch.setattr(prefixes, "PIECE", piece)
    members = [(bytes([i % 3]) * 16, i) for i in range(-5, 300)]
    got = {bytes(r.node): r.ends_sha256 for r in prefixes.listed_ids_sha256(spark.createDataFrame(members, "node binary, conv_id long")).collect()}
    want = defaultdict(list)
    for node, i in members:
        want[node].append(str(i))
    assert got == {n: hashlib.sha256(",".join(ids).encode()).hexdigest() for n, ids in want.items()}
