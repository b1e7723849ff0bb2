"""Near-duplicate detection by 64-bit SimHash fingerprints and covering
locality-sensitive hashing.

A covering family for radius ``r`` has ``2**(r+1) - 1`` bit masks.  Every bit
position carries a non-zero code of ``r+1`` bits, and mask ``v`` keeps the
positions whose code has odd overlap with ``v``.  Up to ``r`` differing
positions give at most ``r`` linear conditions on ``v``, so some non-zero mask
drops them all: every pair within the radius agrees in at least one table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyberpulse.llm.common import connected_components, cut_lineage

BITS = 64
HASH_SEED = 42
VOTE_ROWS = 1 << 16  # shingle hashes unpacked to bits at a time
GROUP_ROWS = 1 << 12  # fingerprints compared with each other in one task


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit number.

    ASCII letters are lower-cased and words are split at ASCII white space.
    Repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(
        starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())], dtype=">u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), VOTE_ROWS):
        part = hashes[i:i + VOTE_ROWS]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document."""
    def convert(batches):
        for batch in batches:
            values = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(
                np.array(values, dtype=np.uint64).view(np.int64), pa.int64())], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(convert, "doc_id long, bits long")


def covering_masks(radius: int, within: int = 0) -> list[int]:
    """The unsigned masks of the covering family over the positions that ``within`` drops.

    Each keeps the positions of ``within`` and about half of the others.  Any two
    fingerprints that agree in ``within`` and differ in up to ``radius`` bits agree
    in at least one of the masks.
    """
    free = [i for i in range(BITS) if not within >> i & 1]
    # Codes of one bit come first, so that every mask keeps at least one more position.
    codes = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    return [within | sum(1 << i for n, i in enumerate(free) if (codes[n % len(codes)] & v).bit_count() % 2)
            for v in range(1, len(codes) + 1)]


def _split(rows: DataFrame, radius: int) -> DataFrame:
    """Every fingerprint under each finer mask of its group, with the bits that the mask keeps."""
    def convert(batches):
        finer = {}
        for batch in batches:
            masks, bits, nodes = (column.to_numpy() for column in batch.columns)
            for mask in np.unique(masks).tolist():
                if mask not in finer:
                    finer[mask] = np.array(covering_masks(radius, mask % (1 << BITS)), np.uint64).view(np.int64)
                here, tables = masks == mask, finer[mask]
                repeated = np.tile(bits[here], len(tables))
                table = np.repeat(tables, here.sum())
                yield pa.record_batch([pa.array(column) for column in (
                    table, repeated & table, repeated, np.tile(nodes[here], len(tables)))],
                    names=["mask", "key", "bits", "node"])

    return rows.select("mask", "bits", "node").mapInArrow(convert, "mask long, key long, bits long, node long")


def _join_group(bits: np.ndarray, nodes: np.ndarray, radius: int):
    """(node, smallest node) for all that steps within ``radius`` connect in one group."""
    order = np.argsort(nodes)
    bits, nodes = bits[order], nodes[order]
    while len(nodes) > 1:
        first, ahead = nodes[0], [bits[0]]
        bits, nodes = bits[1:], nodes[1:]
        while ahead and len(nodes):
            near = np.bitwise_count((bits ^ ahead.pop()).view(np.uint64)) <= radius
            if near.any():
                ahead += list(bits[near])
                yield from ((node, first) for node in nodes[near].tolist())
                bits, nodes = bits[~near], nodes[~near]


def _links(nodes: DataFrame, radius: int) -> DataFrame:
    """Edges that connect exactly the distinct fingerprints within ``radius``.

    Fingerprints that agree in a covering table are a group, and each group is
    compared in one task, which returns an edge for every fingerprint it
    connects instead of all pairs.  Groups of more than ``GROUP_ROWS`` are first
    split by covering tables over the bits in which they still differ.  Every
    split halves those bits, and few bits allow few distinct fingerprints, so
    all groups become small and no link is lost.
    """
    def connect(batches):
        for batch in batches:
            edges = [edge for group in batch.column(0) for edge in _join_group(
                *(group.values.field(i).to_numpy() for i in range(2)), radius)]
            a, b = zip(*edges) if edges else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    rows, links = nodes.withColumn("mask", F.lit(0).cast("long")), None
    while links is None or not rows.isEmpty():
        split = _split(rows, radius)
        sizes = split.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
        met = cut_lineage(split.join(sizes, ["mask", "key"]))
        found = (met.where(F.col("n") <= GROUP_ROWS).groupBy("mask", "key")
                 .agg(F.collect_list(F.struct("bits", "node")).alias("all")).select("all")
                 .mapInArrow(connect, "a long, b long"))
        links = found if links is None else links.union(found)
        rows = met.where(F.col("n") > GROUP_ROWS)
    return links.distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits`` or fewer.

    Returns one row per document with an id: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` reachable.  Null and
    empty texts have fingerprint zero and are linked like any other; rows with
    a null ``doc_id`` are left out; repeated rows are returned as often as they
    come.  There are ``2**(max_bits+1) - 1`` covering tables, so each further bit
    doubles the work.
    """
    prints = cut_lineage(fingerprints(docs.where("doc_id is not null"), shingle_words))
    nodes = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("node")))
    groups = connected_components(_links(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
