"""Removal of long strings that occur earlier in the corpus.

The search sorts suffixes, but only those that can decide something:

1. In every text, positions are marked by content: where a short string's hash
   is the smallest of its neighbourhood.  Any string of the wanted length holds
   a mark, at the same place in all its copies.
2. A mark whose short string is unique can't lie in a repeated string.  A mark
   whose whole surroundings occurred earlier lies in repeated text all around.
   Both are settled by hashes, without moving text.
3. The suffixes at the remaining marks are sorted where they are, and the
   sorted runs are exchanged front-coded: each suffix without the prefix that
   it shares with the one before.
4. A loser tree merges the runs.  It keeps the prefix lengths that are known,
   so no character is compared twice, and yields the common prefix of
   neighbours.  With the text before the marks, this tells which strings repeat.

A task merges all suffixes that begin alike.  Where a short string has more marks
than a task should hold, such as at the ends of a passage that a large part of
the corpus quotes, the strings around its marks are hashed instead and their
first places found by aggregation, which no single task has to gather.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyberpulse.session import run_folder

LENGTH = 100                # bytes of a repeated string
GRAM = 32                   # bytes that mark a position
REACH = LENGTH - GRAM       # how far before its mark a string can start
BUCKET_ROWS = 40_000        # suffixes that a task merges, and marks of one short string among them
MARKS_AT_ONCE = 4_096       # marks whose strings are listed in one batch

_TABLE = np.random.default_rng(1).integers(0, 2 ** 64, 256, dtype=np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(left: np.ndarray, right: np.ndarray, shift: int = 31) -> np.ndarray:
    both = left * _A
    both += right * _B
    both ^= both >> np.uint64(shift)
    return both


def _slide(values: np.ndarray, least) -> np.ndarray:
    """``least`` (minimum or maximum) of every REACH + 1 neighbouring values."""
    width = 1
    while 2 * width <= REACH + 1:
        values = least(values[:-width], values[width:])
        width *= 2
    rest = REACH + 1 - width
    return least(values[:-rest], values[rest:]) if rest else values


def _hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the GRAM bytes, and of the twice as many, from every position."""
    gram, width = _TABLE[raw], 1
    while width < GRAM:
        gram = _mixed(gram[:-width], gram[width:])
        width *= 2
    return gram, _mixed(gram[:-width], gram[width:])


def marks(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marked positions of a text of at least LENGTH bytes, the hashes of their
    GRAM bytes, and the hashes of all text that strings around them can hold."""
    gram, double = _hashes(raw)
    edge = np.zeros(REACH, dtype=np.uint64)
    at = np.flatnonzero(_slide(np.concatenate((edge, _slide(gram, np.minimum), edge)), np.maximum) == gram)
    low, high = np.maximum(0, at - REACH), np.minimum(len(raw), at + LENGTH)
    around = _mixed(_mixed(double[low], double[(low + high) // 2 - GRAM], 29), double[high - 2 * GRAM])
    around = _mixed(around, ((at - low) * 1000 + (high - at)).astype(np.uint64))
    return at, gram[at], around


def _raw(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)


def _marked(docs: DataFrame) -> DataFrame:
    """A row for each mark: ``gram`` and ``around`` are its hashes, ``place`` its position.

    Marks with surroundings that an earlier row of the same batch has are given
    as stretches instead: ``stop`` is set, and the text from ``place`` to it repeats.
    """
    def convert(batches):
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                raw = _raw(text)
                if len(raw) >= LENGTH:
                    at, gram, around = marks(raw)
                    found.append((np.full(len(at), doc_id), at, gram, around))
            if not found:
                continue
            doc, at, gram, around = (np.concatenate(column) for column in zip(*found))
            order = np.lexsort((at, doc, gram, around))
            doc, at, gram, around = doc[order], at[order], gram[order], around[order]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (around[1:] != around[:-1]) | (gram[1:] != gram[:-1])
            first = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
            copy = (doc != doc[first]) | (at != at[first])
            own = np.lexsort((at[copy], doc[copy]))
            copy_doc, copy_at = doc[copy][own], at[copy][own]
            apart = np.ones(len(own), dtype=bool)
            apart[1:] = (copy_doc[1:] != copy_doc[:-1]) | (copy_at[1:] - REACH > copy_at[:-1] + LENGTH)
            starts, ends = np.flatnonzero(apart), np.append(np.flatnonzero(apart)[1:], len(own)) - 1
            begin, stop = np.maximum(0, copy_at[starts] - REACH), copy_at[ends[:len(starts)]] + LENGTH
            spread = _mixed(copy_doc[starts].astype(np.uint64), begin.astype(np.uint64))
            yield pa.record_batch([
                pa.array(np.concatenate((doc[new], copy_doc[starts]))),
                pa.array(np.concatenate((at[new], begin)).astype(np.int32)),
                pa.array(np.concatenate((gram[new], spread)).view(np.int64)),
                pa.array(np.concatenate((around[new], spread)).view(np.int64)),
                pa.array(np.concatenate((np.zeros(new.sum()), stop)).astype(np.int32),
                         mask=np.arange(new.sum() + len(stop)) < new.sum()),
            ], names=["doc_id", "place", "gram", "around", "stop"])

    return docs.mapInArrow(convert, "doc_id long, place int, gram long, around long, stop int")


def _settled(docs: DataFrame) -> DataFrame:
    """Per document: ``copied`` stretches, and the ``open_marks`` that only their
    suffixes can settle, or as ``crowded_marks`` those with too many alike for one task."""
    found = _marked(docs)
    common = found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    # Batches have sent each surrounding once, so a group has as many rows as there are batches.
    same = Window.partitionBy("gram", "around")
    own = F.struct("doc_id", "place")
    copied = F.when(F.col("stop").isNotNull(), F.struct(F.col("place").alias("start"), "stop")).when(
        F.min(own).over(same) < own, F.struct((F.col("place") - REACH).alias("start"), (F.col("place") + LENGTH).alias("stop")))
    crowded = F.col("n") > BUCKET_ROWS
    return (found.join(common, "gram", "left").where("n is not null or stop is not null")
            .select("doc_id", "place", "n", copied.alias("copied")).groupBy("doc_id")
            .agg(F.collect_list("copied").alias("copied"),
                 F.collect_list(F.when(F.col("copied").isNull() & ~crowded, F.col("place"))).alias("open_marks"),
                 F.collect_list(F.when(F.col("copied").isNull() & crowded, F.col("place"))).alias("crowded_marks")))


def _repeated_around(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``stop`` of text that repeats around ``crowded_marks``.

    Every string that holds a mark is known by two hashes, so that its first place
    is a minimum taken before and after the shuffle."""
    def convert(batches):
        for batch in batches:
            for doc_id, text, places in zip(*(batch.column(i).to_pylist() for i in range(3))):
                raw = _raw(text)
                if len(raw) < LENGTH:
                    continue
                gram, double = _hashes(raw)
                for i in range(0, len(places), MARKS_AT_ONCE):
                    some = np.array(places[i:i + MARKS_AT_ONCE], dtype=np.int64)
                    place, start = np.repeat(some, REACH + 1), (some[:, None] - np.arange(REACH + 1)).ravel()
                    inside = (start >= 0) & (start + LENGTH <= len(raw))
                    place, start = place[inside], start[inside]
                    whole = _mixed(double[start], double[start + LENGTH - 2 * GRAM], 29)
                    yield pa.record_batch([
                        pa.array(np.full(len(place), doc_id, dtype=np.int64)), pa.array(place.astype(np.int32)),
                        pa.array(start.astype(np.int32)), pa.array(gram[place].view(np.int64)),
                        pa.array(whole.view(np.int64))], names=["doc_id", "place", "start", "gram", "whole"])

    strings = texts.mapInArrow(convert, "doc_id long, place int, start int, gram long, whole long")
    own = F.struct("doc_id", "start")
    first = strings.groupBy("gram", "whole").agg(F.min(own).alias("first"), F.max(own).alias("last")).where("first < last")
    # All repeated strings of a mark hold it, so that together they are one stretch.
    return (strings.join(first, ["gram", "whole"]).where(own > F.col("first")).groupBy("doc_id", "place")
            .agg(F.min("start").alias("start"), (F.max("start") + LENGTH).alias("stop")).drop("place"))


def front_coded(suffixes: list[bytes]) -> tuple[list[int], bytes, list[int]]:
    """Of sorted strings: prefix lengths shared with the one before, the rests, and their lengths."""
    shared, rests, before = [], [], b""
    for suffix in suffixes:
        shared.append(common_prefix(before, suffix, 0))
        rests.append(suffix[shared[-1]:])
        before = suffix
    return shared, b"".join(rests), [len(r) for r in rests]


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    end = min(len(a), len(b))
    x, y = a[known:end], b[known:end]
    if x == y:
        return end
    differing = int.from_bytes(x, "big") ^ int.from_bytes(y, "big")
    return end - (differing.bit_length() + 7) // 8


def merged(runs):
    """Merge sorted runs of (shared, suffix, item), where ``shared`` is the prefix
    length that a suffix has in common with the one before it in its run.

    Yields (shared, suffix, item) in order, with the prefix length in common with
    the one yielded before.  Every inner node of the tree keeps the loser of its
    last match and the prefix it shares with the winner.
    """
    runs = [iter(run) for run in runs]
    size = 1 << max(0, len(runs) - 1).bit_length()
    ended = (-1, None, None)
    heads = [next(run, ended) for run in runs] + [ended] * (size - len(runs))
    heads = [(0, *head[1:]) if head[1] is not None else head for head in heads]

    def play(i, j):
        """Winner and loser; both share their known prefixes with the last string yielded."""
        (known, a, item), (other, b, thing) = heads[i], heads[j]
        if known != other:
            return (i, j) if known > other else (j, i)
        if a is None:
            return i, j
        both = common_prefix(a, b, known)
        if a[both:both + 1] <= b[both:both + 1]:
            heads[j] = (both, b, thing)
            return i, j
        heads[i] = (both, a, item)
        return j, i

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while heads[best][1] is not None:
        yield heads[best]
        heads[best] = next(runs[best], ended)
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _runs(texts: DataFrame, buckets: int) -> DataFrame:
    """Sorted, front-coded runs of the suffixes at open marks, dealt out by their marks' text."""
    def convert(batches):
        for batch in batches:
            own: dict[int, list] = {}
            for doc_id, text, places in zip(*(batch.column(i).to_pylist() for i in range(3))):
                raw = (text or "").encode("utf-8", "replace")
                for place in places:
                    own.setdefault(zlib.crc32(raw[place:place + GRAM]) % buckets, []).append(
                        (raw[place:place + LENGTH], doc_id, place, raw[max(0, place - REACH):place]))
            rows = []
            for bucket, entries in own.items():
                entries.sort()
                shared, rests, sizes = front_coded([e[0] for e in entries])
                rows.append((bucket, shared, rests, sizes, [e[1] for e in entries], [e[2] for e in entries],
                             b"".join(e[3] for e in entries), [len(e[3]) for e in entries]))
            types = [pa.int32(), pa.list_(pa.int16()), pa.binary(), pa.list_(pa.int16()), pa.list_(pa.int64()),
                     pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int16())]
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=[
                "bucket", "shared", "rests", "sizes", "doc_ids", "places", "befores", "before_sizes"])

    return texts.mapInArrow(convert, "bucket int, shared array<short>, rests binary, sizes array<short>, "
                            "doc_ids array<long>, places array<int>, befores binary, before_sizes array<short>")


def _decoded(row: dict):
    suffix, rest, before = b"", 0, 0
    for shared, size, doc_id, place, behind in zip(row["shared"], row["sizes"], row["doc_ids"], row["places"], row["before_sizes"]):
        suffix = suffix[:shared] + row["rests"][rest:rest + size]
        yield shared, suffix, (doc_id, place, row["befores"][before:before + behind])
        rest, before = rest + size, before + behind


def repeated_stretches(runs) -> list[tuple[int, int, int]]:
    """(doc_id, start, stop) of text that repeats, one for each suffix with any."""
    entries = [(shared, len(suffix), *item) for shared, suffix, item in merged(runs)]
    if len(entries) < 2:
        return []
    shared, size, doc, place = (np.array([e[i] for e in entries], dtype=np.int64) for i in range(4))
    behind = np.array([len(e[4]) for e in entries])
    # Bytes before the marks, nearest first, and running hashes over them.
    before = np.frombuffer(b"".join(e[4][::-1].ljust(REACH, b"\0") for e in entries), dtype=np.uint8).reshape(-1, REACH)
    order = np.lexsort((place, doc))
    left = np.zeros(len(entries), dtype=np.uint64)
    least, most = np.full(len(entries), LENGTH), np.full(len(entries), -1)
    for back in range(REACH + 1):       # strings that start so many bytes before their mark
        if back:
            left = _mixed(left, _TABLE[before[:, back - 1]])
        # Neighbours in order agree after the mark wherever their common prefix is long enough.
        group = np.cumsum(shared < LENGTH - back).astype(np.uint64)
        rows = order[((behind >= back) & (size >= LENGTH - back))[order]]
        _, first, of = np.unique(_mixed(left[rows], group[rows]), return_index=True, return_inverse=True)
        first = rows[first[of]]
        again = rows[(doc[rows] != doc[first]) | (place[rows] != place[first])]
        least[again] = np.minimum(least[again], back)
        most[again] = back
    hit = most >= 0     # all strings of a mark hold it, so that together they are one stretch
    return list(zip(doc[hit].tolist(), (place - most)[hit].tolist(), (place + LENGTH - least)[hit].tolist()))


def _merge(table: pa.Table) -> pa.Table:
    found = repeated_stretches([_decoded(row) for row in table.to_pylist()])
    return pa.table([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int32()))],
                    names=["doc_id", "start", "stop"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one; overlaps count, and strings are judged on the texts as given.  Returns
    ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans``, the number of removed stretches.  A null text is empty.  Rows
    with a null id are returned whole and compared with nothing; rows that
    repeat an id count as the same document.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    folder = run_folder(spark, "remove_repeats")
    _settled(texts.where("doc_id is not null")).write.parquet(folder)
    settled = spark.read.parquet(folder)
    open_marks = settled.agg(F.sum(F.size("open_marks"))).first()[0] or 0
    runs = _runs(texts.join(settled.where("size(open_marks) > 0").select("doc_id", "open_marks"), "doc_id")
                 .select("doc_id", "text", "open_marks"), 1 + open_marks // BUCKET_ROWS)
    merged_stretches = runs.groupBy("bucket").applyInArrow(_merge, "doc_id long, start int, stop int")
    crowded = texts.join(settled.where("size(crowded_marks) > 0").select("doc_id", "crowded_marks"), "doc_id")
    stretches = (settled.select("doc_id", F.explode("copied").alias("s")).select("doc_id", "s.start", "s.stop")
                 .union(merged_stretches).union(_repeated_around(crowded.select("doc_id", "text", "crowded_marks")))
                 .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("stretches")))

    def cut(batches):
        for batch in batches:
            rows = []
            for text, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw = _raw(text)
                change = np.zeros(len(raw) + 1, dtype=np.int64)
                for stretch in gone or []:
                    change[max(0, stretch["start"])] += 1
                    change[min(len(raw), stretch["stop"])] -= 1
                removed = np.cumsum(change)[:-1] > 0
                rows.append((raw[~removed].tobytes(), len(raw), int(removed.sum()),
                             int((removed & ~np.concatenate(([False], removed[:-1]))[:len(removed)]).sum())))
            yield pa.record_batch([batch.column(0), pa.array([r[0] for r in rows], pa.binary()), *(
                pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2, 3))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return texts.join(stretches, "doc_id", "left").select("doc_id", "text", "stretches").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
