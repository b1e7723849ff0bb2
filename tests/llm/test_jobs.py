"""The jobs over whole tables return what plain versions compute from the texts."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from cyberpulse.llm import jobs

KINDS = ["assign", "access", "hex"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    # The credentials are made up for the test.
    parts = ["token: abcdefgh1", 'API_KEY="zz/zz+zz=zz"', "password=short", "AKIA" + "Q7" * 8, "AKIAX", "0123456789abcdef" * 2, "deadbeef" * 5,
             "secret = AKIA" + "B" * 20, "é ü", "Word word", "\n\n", "x " * 90]
    return {i: " ".join(rng.choice(parts) for _ in range(rng.randrange(12))) for i in range(60)} | {60: None, 61: "", 62: "a\tb"}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, "xa", "s", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_secrets(spark, texts, folder):
    got = {r.doc_id: r for r in jobs.document_secrets(spark, folder).collect()}
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, text in texts.items():
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [got[i][f"n_{kind}"] for kind in KINDS] == [sum(k == n for _, k, _ in spans) for n in range(3)]
        assert set(filter(None, listed.split(","))) <= set(got[i].spans.split(","))


def test_fingerprints(spark, texts, folder):
    got = {r.doc_id: r.fingerprint for r in jobs.near_duplicate_documents(spark, folder).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[a:a + 3]) for a in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i] == f"{value:016x}"


def test_packed_pieces(spark, texts, folder):
    tokenizer = Tokenizer.from_str(jobs.tokenizer_definition("word_bpe_49k.json"))
    pieces = {(r.doc_id, r.piece): r for r in jobs.packed_documents(spark, folder).collect()}
    assert len(pieces) == len(texts)
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert (pieces[i, 0].start, pieces[i, 0].length, pieces[i, 0].ids_crc32) == (0, len(ids), zlib.crc32(ids.tobytes()))


def test_repeats(spark, texts, folder):
    got = {r.doc_id: r for r in jobs.documents_without_repeats(spark, folder).collect()}
    seen = set()
    for i, text in texts.items():
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(raw[at:at + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].kept_sha256) == (len(raw), sum(gone), hashlib.sha256(kept).hexdigest())


def test_languages_tell_what_was_held_out(spark, texts, folder):
    got = {r.doc_id: r for r in jobs.document_languages(spark, folder).collect()}
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i in texts)
    assert {i for i in texts if got[i].lang_pred == "und"} == {i for i, t in texts.items() if not re.search("[a-zé]", (t or "").lower())}
