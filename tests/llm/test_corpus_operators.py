"""Operators across documents against brute-force versions, and the pipeline."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest

import corpus_pipeline
from cyberpulse.llm import common, jobs, neighbours, packing, repeats, simhash


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, rng.randrange(100, 130)) for _ in range(40)] + [(7, 7), (200, 201)]
    rng.shuffle(edges)
    low = {n: n for e in edges for n in e}
    for _ in low:
        for a, b in edges:
            low[a] = low[b] = min(low[a], low[b])
    got = {r.node: r.component for r in common.connected_components(
        spark.createDataFrame([*edges, (None, 3)], "a long, b long")).collect()}
    assert got == {n: c for n, c in low.items() if any(n in e and e[0] != e[1] for e in edges)}
    assert common.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_masks_cover_every_difference(radius):
    for within in (0, 0xFFFF_0F0F_F0F0_FFFF):
        masks = simhash.covering_masks(radius, within)
        assert len(masks) == 2 ** (radius + 1) - 1
        assert all(m & within == within and m != within for m in masks)
        free = [1 << i for i in range(64) if not within >> i & 1]
        assert all(any(not m & sum(bits) for m in masks) for bits in itertools.combinations(free, radius))


@pytest.mark.parametrize("group_rows", [4096, 16])
@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_fingerprint_links_equal_brute_force(spark, monkeypatch, radius, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    rng = random.Random(2)
    nodes = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(300):
        changed = rng.sample(range(64), rng.randint(1, 5))
        nodes.append(rng.choice(nodes[:60]) ^ sum(1 << i for i in changed))
    nodes = sorted(set(nodes))
    signed = [n - (1 << 64) if n >> 63 else n for n in nodes]
    df = spark.createDataFrame(list(zip(signed, range(len(nodes)))), "bits long, node long")
    low = list(range(len(nodes)))
    pairs = [(i, j) for i in low for j in range(i) if (nodes[i] ^ nodes[j]).bit_count() <= radius]
    for _ in range(30):
        for i, j in pairs:
            low[i] = low[j] = min(low[i], low[j])
    got = {r.node: r.component for r in common.connected_components(simhash._links(df, radius)).collect()}
    assert [got.get(i, i) for i in range(len(nodes))] == low


def test_near_duplicates_of_odd_texts(spark):
    rows = [(1, "A b\tc"), (2, "a  B c"), (3, None), (4, ""), (5, " \n"), (6, "x"), (6, "x"), (None, "x")]
    got = [tuple(r) for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
           .select("doc_id", "component_id").orderBy("doc_id").collect()]
    assert got == [(1, 1), (2, 1), (3, 3), (4, 3), (5, 3), (6, 6), (6, 6)]


def _filled(placed, capacity):
    by_sequence = {}
    for r in placed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_packing_has_no_gaps_and_wastes_little(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANK_ROWS", 50)
    rng = np.random.default_rng(3)
    for lengths in (np.minimum(100, rng.lognormal(3, 1, 900).astype(int) + 1), np.full(200, 60), np.array([100, 1]), np.array([], int)):
        df = spark.createDataFrame([(i, 0, int(n), 0, "x") for i, n in enumerate(lengths)],
                                   "doc_id long, piece int, length long, ids_crc32 long, offset_before string")
        placed = packing.pack(df, 100).collect()
        assert sorted(r.length for r in placed) == sorted(lengths)
        used = _filled(placed, 100)
        alone = int((lengths > 50).sum())
        assert used <= max(alone, 1.03 * lengths.sum() / 100 + 1)


def test_token_pieces_cut_only_long_texts(spark):
    df = spark.createDataFrame([(1, "a b c d e"), (2, None), (3, "a b c")], "doc_id long, text string")
    rows = packing.token_pieces(df, jobs.tokenizer_definition("word_bpe_49k.json"), 4, 1, with_ids=True).collect()
    assert [(r.doc_id, r.piece, r.start, r.length) for r in rows] == [(1, 0, 0, 4), (1, 1, 4, 2), (2, 0, 0, 1), (3, 0, 0, 4)]
    assert rows[2].ids == [1] and rows[0].ids[:3] == rows[3].ids[:3]


def test_front_coded_runs_merge_in_order():
    rng = random.Random(2)
    for _ in range(200):
        strings = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) for _ in range(rng.randrange(40))]
        runs = [sorted(strings[i::4]) for i in range(rng.randint(1, 4) and 4)]
        merged = list(repeats.merged([zip(repeats.front_coded(run)[0], run, run) for run in runs]))
        assert [m[1] for m in merged] == sorted(strings)
        for before, after in zip(merged, merged[1:]):
            assert after[0] == len(os.path.commonprefix([before[1], after[1]]))


@pytest.mark.parametrize("alike", [repeats.BUCKET_ROWS, 8, 1])
def test_repeats_equal_brute_force(spark, monkeypatch, alike):
    monkeypatch.setattr(repeats, "BUCKET_ROWS", alike)
    rng = random.Random(6)
    texts = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(0, 600))) for _ in range(25)]
    for _ in range(60):
        source = rng.choice(texts)
        start = rng.randint(0, len(source))
        part, host = source[start:start + rng.choice([90, 100, 101, 130, 400])], rng.choice(texts)
        at = rng.randint(0, len(host))
        texts.append(host[:at] + part + host[at:at + rng.randint(0, 300)])
    rows = [(i, t) for i, t in enumerate([*texts, "ab" * 300, "x" * 100, "x" * 101, "", None])]
    seen, want = set(), {}
    for i, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(raw[at:at + 100])
        want[i] = bytes(b for b, g in zip(raw, gone) if not g), sum(gone), bytes(gone).replace(b"\0", b" ").split().__len__()
    df = spark.createDataFrame(rows[::-1], "doc_id long, text string")
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.remove_repeats(df).collect()}
    assert got == want


def test_nearest_recall_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(8)
    data = rng.standard_normal((600, 16))
    data[50:70] = data[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += rows[:120]      # repeated rows change nothing
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, []), (1005, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(df, df.where("vec_id % 50 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == np.sqrt(((data[r.vec_id] - data[r.query_id]) ** 2).sum())
    assert found[0] == list(range(50, 60)) and set(found) == set(range(0, 600, 50))
    hits = 0
    for q, ids in found.items():
        distance = ((data - data[q]) ** 2).sum(axis=1)
        distance[q] = np.inf
        hits += len(set(ids) & set(np.argsort(distance, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_pipeline_stages(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(300)]

    def text():
        return " ".join(rng.choice(words) for _ in range(50))

    item, copy = text(), text()
    # The password is made up for the test.
    rows = [(1, copy), (2, copy), (3, f"{text()} {item}"), (4, f"{text()} password=abcdefgh1234"), (5, "12 34"), (6, None), (7, text())]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = [(1, 2, 3, 4, 7), (1, 3, 4, 7), (1, 4, 7), (1, 4, 7)]
    for empty in (False, True):
        now = docs.limit(0) if empty else docs
        for (name, stage), want in zip(corpus_pipeline.STAGES, kept):
            now = stage(spark, now, str(tmp_path))
            assert now.columns == docs.columns
            assert sorted(r.doc_id for r in now.collect()) == ([] if empty else list(want)), name
        assert empty or now.where("text like '%[SECRET]%' and n_chars = length(text)").count() == 1
        assert corpus_pipeline.STAGES[-1][1](spark, now, str(tmp_path)).count() == (0 if empty else 3)


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_missing(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (2, "a b c d", "y"), (3, "other words stand here", "x"), (None, "no id", "x"), (None, "no id", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.one_of_each_group(spark, df, "")
    assert got.columns == df.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([rows[0], *rows[3:]], key=str)


@pytest.mark.parametrize("texts", [["z last of all words", "a first of many words"], ["some words stand here", None]])
def test_of_versions_with_one_id_the_first_text_stays(spark, texts):
    for order in (texts, texts[::-1]):
        df = spark.createDataFrame([(1, t) for t in order], "doc_id long, text string")
        assert [r.text for r in corpus_pipeline.one_of_each_group(spark, df, "").collect()] == [texts[1]]
