"""Packing of tokenized documents into fixed-length training sequences.

The plan works on the histogram of piece lengths, whose size is bounded by the
sequence length, and follows the linear grouping scheme for bin packing:

1. Large pieces are sorted and cut into groups of equal size, and each length
   is rounded up to the largest of its group, which leaves few sizes.
2. Configurations of those sizes that fill a sequence best are chosen one
   after the other and repeated as often as the groups allow.
3. The groups' real lengths take the places of the rounded ones.
4. Small pieces go, longest first, where they leave the least room.

The plan is a table of runs ("pieces 700 to 900 of length 812 start at offset
3070 of sequences 41 to 241").  Spark then numbers the pieces of each length
and looks up every piece's place.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyberpulse.llm.common import cut_lineage
from cyberpulse.llm.words import word_tokenizer

RANK_ROWS = 20_000  # pieces of one length that a task numbers


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                 with_ids: bool = False) -> DataFrame:
    """Token ids of every whole text plus ``end_id``, cut to ``capacity``.

    ``tokenizer`` is the JSON definition of a lower-casing word tokenizer.
    Only documents longer than ``capacity`` are cut.  Returns ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids_crc32``, the checksum of the
    ids as little-endian 32-bit numbers; ``with_ids`` adds the ``ids``.  A null text counts as empty, which
    leaves the end id alone.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"

    def convert(batches):
        encode = word_tokenizer(tokenizer).ids
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.concatenate((encode(text or ""), end))
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start:start + capacity]
                        values = (doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), own)
                        for column, value in zip(rows.values(), values):
                            column.append(value)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                if not with_ids:
                    rows.pop("ids")
                yield pa.record_batch([pa.array(v, t) for v, t in zip(rows.values(), types)], names=list(rows))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        convert, schema + (", ids array<int>" if with_ids else ""))


@dataclass
class Run:
    """Pieces ``rank`` to ``rank + count`` of one length: ``each`` of them side
    by side from ``offset`` in every sequence from ``sequence`` on."""
    length: int
    rank: int
    count: int
    sequence: int
    each: int
    offset: int


class _Room:
    """Runs of equally filled sequences by the room they have left."""

    def __init__(self, capacity: int):
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.present = 0

    def add(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            self.runs[room].append((sequence, count))
            self.present |= 1 << room

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        fits = self.present >> length
        if not fits:
            return None
        room = length + (fits & -fits).bit_length() - 1
        sequence, count = self.runs[room].pop()
        if not self.runs[room]:
            self.present &= ~(1 << room)
        return room, sequence, count


def best_configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill a sequence best, larger sizes first on ties."""
    reach = {0: (0,) * len(sizes)}
    for i, (size, most) in enumerate(zip(sizes, left)):
        for total, used in list(reach.items()):
            for n in range(1, min(most, (capacity - total) // size) + 1):
                if (filled := total + n * size) not in reach:
                    reach[filled] = used[:i] + (n,) + used[i + 1:]
    return list(reach[max(reach)])


def plan_layout(histogram: dict[int, int], capacity: int, groups: int = 24,
                large_share: float = 1 / 6) -> list[Run]:
    """The places of all pieces, given how many there are of each length."""
    plan: list[Run] = []
    room, next_sequence = _Room(capacity), 0
    used = dict.fromkeys(histogram, 0)
    large = sorted((n for n in histogram if n > capacity * large_share), reverse=True)

    # 1. Groups of equal size, longest first; each is a queue of [length, count].
    per_group = -(-sum(histogram[n] for n in large) // groups)
    queues: list[list[list[int]]] = []
    filled = per_group
    for length in large:
        count = histogram[length]
        while count:
            if filled == per_group:
                queues.append([])
                filled = 0
            taken = min(count, per_group - filled)
            queues[-1].append([length, taken])
            count -= taken
            filled += taken
    sizes = [queue[0][0] for queue in queues]
    left = [sum(count for _, count in queue) for queue in queues]

    while any(left):
        # 2. The fullest configuration, as often as the groups have pieces for it.
        chosen = best_configuration(sizes, left, capacity)
        slots = [i for i, n in enumerate(chosen) for _ in range(n)]
        times = min(left[i] // n for i, n in enumerate(chosen) if n)
        for i, n in enumerate(chosen):
            left[i] -= n * times
        # 3. Real lengths, in stretches over which no slot changes its length.
        lanes = []
        for i in slots:
            lane, need = [], times
            while need:
                length, count = queues[i][0]
                taken = min(need, count)
                lane.append([length, taken])
                queues[i][0][1] -= taken
                if not queues[i][0][1]:
                    queues[i].pop(0)
                need -= taken
            lanes.append(lane)
        while times:
            stretch, offset = min(lane[0][1] for lane in lanes), 0
            for lane in lanes:
                length = lane[0][0]
                plan.append(Run(length, used[length], stretch, next_sequence, 1, offset))
                used[length] += stretch
                offset += length
                lane[0][1] -= stretch
                if not lane[0][1]:
                    lane.pop(0)
            room.add(capacity - offset, next_sequence, stretch)
            next_sequence += stretch
            times -= stretch

    # 4. Small pieces, longest first, into the tightest room.
    for length in sorted((n for n in histogram if n <= capacity * large_share), reverse=True):
        count = histogram[length]
        while count:
            found = room.tightest(length)
            if found is None:
                found = capacity, next_sequence, -(-count // (capacity // length))
                next_sequence += found[2]
            free, sequence, sequences = found
            each = min(free // length, count)
            full = min(sequences, count // each)
            plan.append(Run(length, used[length], full * each, sequence, each, capacity - free))
            room.add(free - each * length, sequence, full)
            room.add(free, sequence + full, sequences - full)
            used[length] += full * each
            count -= full * each
    return plan


def _ranked(pieces: DataFrame, largest: int) -> DataFrame:
    """Number the pieces of each length from 0, a bounded share per task."""
    salts = -(-largest // RANK_ROWS)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = salted.groupBy("length", "salt").agg(F.count("*").alias("n")).select(
        "length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    return (salted.withColumn("place", F.row_number().over(within) - 1)
            .join(bases, ["length", "salt"])
            .withColumn("rank", F.col("base") + F.col("place")).drop("salt", "base", "place"))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset``.

    ``pieces`` needs ``doc_id``, ``piece``, ``length`` (1 to ``capacity``) and
    ``ids_crc32``; its other columns are kept.  No sequence exceeds
    ``capacity`` and none has a gap.  No rows give no rows.
    """
    pieces = cut_lineage(pieces)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    runs = sorted(plan_layout(histogram, capacity), key=lambda r: (r.length, r.rank))
    table = np.array([(r.length, r.rank, r.sequence, r.each, r.offset) for r in runs], dtype=np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(table)
    ranked = _ranked(pieces, max(histogram.values(), default=1))
    columns = pieces.columns

    def place(batches):
        lengths, ranks, sequences, each, offsets = shared.value.T
        # Ranks stay below 2**50 and lengths below 2**13, so one number orders both.
        keys = (lengths << 50) | ranks
        for batch in batches:
            length, rank = (np.asarray(batch.column(n)) for n in ("length", "rank"))
            run = np.searchsorted(keys, (length << 50) | rank, side="right") - 1
            step = rank - ranks[run]
            yield pa.record_batch(
                [*(batch.column(n) for n in columns), pa.array(sequences[run] + step // each[run]),
                 pa.array(offsets[run] + step % each[run] * length)], names=[*columns, "sequence_id", "offset"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*columns, "rank").mapInArrow(place, f"{types}, sequence_id long, offset long")
