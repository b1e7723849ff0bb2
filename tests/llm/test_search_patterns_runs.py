"""Ranked search, packing by patterns and repeating stretches against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cyberpulse.llm import jobs, patterns, periodic, ranked

DOCS = "doc_id long, text string, term string, rank int, share int"   # further columns may have any name


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], DOCS)


# ---------------------------------------------------------------- ranked search

def best_documents(rows, query, k):
    word = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = [(i, Counter(word.findall((t or "").translate(lower)))) for i, t in rows]
    n = sum(bool(c) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    every = sum(c.total() for _, c in counts)
    scores = []
    for i, c in counts:
        score = 0
        for w in set(word.findall(query.translate(lower))) & set(c):
            m = 10 + 90 * c.total() * n // every
            score += math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
        if score:
            scores.append((-score, i is not None, i))
    return [(rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]


def test_search_equals_scoring_every_document(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = random.Random(1)
    words = ["É", "é", "a1", "B", "b", "日本", "x-y", *("".join(rng.choice("abcdeF") for _ in range(3)) for _ in range(120))]

    def text(n):
        return rng.choice([" ", "_", "\n"]).join(rng.choice(words[:1 + int(rng.paretovariate(0.5)) % len(words)]) for _ in range(n))

    rows = [(i, text(rng.randrange(60))) for i in range(400)] + [(400, None), (401, ""), (402, "?!"), (7, "same b a1"), (7, "same b a1"), (None, "same b a1")]
    items = [(i, text(12)) for i in range(30)] + [(30, "same same"), (31, ""), (32, None), (33, "unknownword"), (None, "b a1")]
    got = {}
    for r in ranked.search(docs(spark, rows), spark.createDataFrame(items, "item_id long, text string"), k=5).collect():
        got.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {i: sorted(found) for i, found in got.items()} == {i: want for i, t in items if (want := best_documents(rows, t or "", 5))}


def test_search_in_parts_and_of_nothing(spark, monkeypatch):
    rows, items = [(1, "a b"), (2, "b c")], spark.createDataFrame([(1, "a"), (2, "c"), (3, "c"), (1, "c")], "item_id long, text string")
    whole = sorted(map(tuple, ranked.search(docs(spark, rows), items).collect()))
    assert [r[:3] for r in whole] == [(1, 1, 1), (1, 2, 2), (2, 1, 2), (3, 1, 2)]
    monkeypatch.setattr(ranked, "QUERY_CHARS", 2)
    assert sorted(map(tuple, ranked.search(docs(spark, rows), items).collect())) == whole
    assert ranked.search(docs(spark, []), items).count() == ranked.search(docs(spark, rows), items.limit(0)).count() == 0


# ---------------------------------------------------------------- packing by patterns

def padding(fills, capacity):
    return sum(capacity - n for n in fills if n & (n - 1))


@pytest.mark.parametrize("few", [0, patterns.BROADCAST_PIECES])
def test_every_token_lies_in_one_piece(spark, monkeypatch, few):
    monkeypatch.setattr(patterns, "RANK_ROWS", 20)
    monkeypatch.setattr(patterns, "BROADCAST_PIECES", few)
    definition = jobs.tokenizer_definition("word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_str(definition), random.Random(2)
    for lengths in ([rng.randrange(150) for _ in range(200)], [33] * 60, [5], []):
        rows = [(i, " ".join(rng.choice("abcdef") for _ in range(n))) for i, n in enumerate(lengths)]
        rows += [(900, None), (901, ""), (3, "a b c"), (3, "a b c"), (None, "a b c")] if rows else []
        placed = patterns.pack_by_patterns(docs(spark, rows), definition, 64, 2).collect()
        sequences, pieces = {}, Counter()
        for r in placed:
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
            pieces[r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens] += 1
        fills = []
        for parts in sequences.values():
            fills.append(0)
            for offset, length in sorted(parts):
                assert offset == fills[-1]
                fills[-1] += length
        assert max(fills, default=0) <= 64 and padding(fills, 64) <= 0.02 * sum(fills)
        texts = {}
        for i, text in rows:
            texts.setdefault(i, []).append(np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4"))
        assert sum(fills) == sum(len(ids) for own in texts.values() for ids in own)
        for (i, start, length, checksum, total), _ in pieces.items():
            assert any(len(ids) == total and zlib.crc32(ids[start:start + length].tobytes()) == checksum for ids in texts[i])


def test_shortest_packs_are_filled_first():
    plan = patterns.plan_patterns({60: 2, 50: 1, 30: 3, 10: 1}, 100)
    # 60, 60 and 50 open packs; the first 30 joins 50 and the others 60; that leaves 50 + 30 the shortest for 10.
    assert plan.places == [(10, 0, 2, 1, 80), (30, 0, 2, 1, 50), (30, 1, 0, 1, 60), (50, 0, 2, 1, 0), (60, 0, 0, 1, 0)]
    assert plan.loose == [(0, 2, 90, 0), (2, 1, 90, 180)] and plan.sequences == 3


# ---------------------------------------------------------------- repeating stretches

def runs_of(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(least, 2 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def text_with_runs(rng):
    words = []
    if rng.random() < 0.3:      # Fibonacci words hold as many runs as a text can have
        before, words = ["a"], ["a", "b"]
        for _ in range(rng.randint(2, 9)):
            before, words = words, words + before
    while len(words) < rng.randint(0, 150):
        period = [rng.choice("abcde"[:rng.randint(1, 5)]) for _ in range(rng.randint(1, 30))]
        words = words + period * rng.randint(1, 6) + period[:rng.randint(0, len(period))]
    return words


@pytest.mark.parametrize("batch", [100, periodic.BATCH_WORDS])
def test_runs_equal_brute_force(monkeypatch, batch):
    monkeypatch.setattr(periodic, "BATCH_WORDS", batch)
    rng = random.Random(3)
    for least in (9, 12, 20):
        texts = [text_with_runs(rng) for _ in range(60)]
        for words, (_, runs) in zip(texts, periodic.text_runs([" ".join(w) for w in texts], least)):
            assert sorted(map(tuple, runs.tolist())) == runs_of(words, least)


def test_report_of_odd_texts(spark):
    rows = [(1, " ".join("a b c".split() * 5) + "\tend"), (2, None), (3, ""), (4, "no  run\nhere"), (4, "x " * 12), (None, "é " * 13), (5, "x" * 50_000)]
    got = {(r.doc_id, r.n_runs): r for r in jobs.repetition_report(docs(spark, rows)).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert len(got) == len(rows)
    assert tuple(got[1, 1])[2:] == (0, 15, 3, 5000, sha("0,15,3\n"), sha("a b c end"))
    assert tuple(got[2, 0])[2:] == tuple(got[3, 0])[2:] == (None, None, None, None, sha(""), sha(""))
    assert got[4, 0].collapsed_sha256 == sha("no run here") and got[4, 1].collapsed_sha256 == sha("x")
    assert tuple(got[None, 1])[2:6] == (0, 13, 1, 13000) and got[None, 1].collapsed_sha256 == sha("é")
    assert jobs.repetition_report(docs(spark, [])).count() == 0
