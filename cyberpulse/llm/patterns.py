"""Packing of tokenized documents by packing patterns, shortest pack first.

The plan works on the histogram of piece lengths, whose size is bounded by the
sequence length.  Lengths are placed from the longest to the shortest, each into the
packs that are shortest so far.  Packs of the same content are one *pattern* with a
count, which is split where only some of them receive the next length.  Spark then
numbers the pieces of each length and looks up every piece's place by its rank.

Packs that end far from full are taken apart: their pieces are laid in one line
and cut into full sequences, and the rest of the line into powers of two, which
need no padding.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyberpulse.llm.common import cut_lineage
from cyberpulse.llm.words import word_tokenizer

RANK_ROWS = 20_000        # pieces of one length that a task numbers
LOOSE_SHARE = 1 / 64      # packs with more room than this are taken apart
BROADCAST_PIECES = 50_000

PIECES = "doc_id long, text_key long, start long, length long, ids_crc32 long, doc_tokens long"


def _ids(tokenizer: str, end_id: int):
    """A function from a text to its token ids and ``end_id``, little-endian 32-bit."""
    encode, end = word_tokenizer(tokenizer).ids, np.array([end_id], dtype="<u4")
    return lambda text: np.concatenate((encode(text or ""), end))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))


def _pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The token pieces of all texts; only longer ones than ``capacity`` are cut."""
    def convert(batches):
        ids_of = _ids(tokenizer, end_id)
        for batch in batches:
            rows = []
            for doc_id, text, key in zip(*(column.to_pylist() for column in batch.columns)):
                ids = ids_of(text)
                for start in range(0, len(ids), capacity):
                    own = ids[start:start + capacity]
                    rows.append((doc_id, key, start, len(own), zlib.crc32(own.tobytes()), len(ids)))
            yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows)] if rows else
                                  [pa.array([], pa.int64())] * 6, names=[c.split()[0] for c in PIECES.split(", ")])

    return _keyed(docs).mapInArrow(convert, PIECES)


@dataclass
class Plan:
    """Where the pieces of each length go.

    A row of ``places`` says that the pieces of ``length`` from ``rank`` on lie from
    ``offset`` on in the sequences from ``sequence`` on, ``each`` of them side by side.
    A row of ``loose`` names ``count`` sequences from ``sequence`` on that are taken
    apart: each holds ``filled`` tokens, the first from position ``line`` of the line.
    """
    capacity: int
    places: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    loose: list[tuple[int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    line: int = 0


def plan_patterns(histogram: dict[int, int], capacity: int) -> Plan:
    """Place all pieces, given how many there are of each length."""
    plan = Plan(capacity)
    patterns: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]   # by room: first sequence, count
    present = 0                                                                # a bit for each room that has some

    def keep(room: int, sequence: int, count: int) -> None:
        nonlocal present
        if count:
            patterns[room].append((sequence, count))
            present |= 1 << room

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            room = present.bit_length() - 1
            if room >= length:      # the shortest packs take one piece each
                sequence, count = patterns[room].pop()
                present &= ~(0 if patterns[room] else 1 << room)
                each = 1
            else:                   # new packs, which stay the shortest until they are full
                room, sequence, each = capacity, plan.sequences, min(capacity // length, left)
                count = left // each
                plan.sequences += count
            taken = min(count, left // each)
            plan.places.append((length, rank, sequence, each, capacity - room))
            keep(room - each * length, sequence, taken)
            keep(room, sequence + taken, count - taken)
            rank += taken * each
            left -= taken * each

    for room in range(int(capacity * LOOSE_SHARE) + 1, capacity):
        filled = capacity - room
        if filled & (filled - 1):   # a power of two needs no padding
            for sequence, count in patterns[room]:
                plan.loose.append((sequence, count, filled, plan.line))
                plan.line += count * filled
    plan.places.sort()
    plan.loose.sort()
    return plan


def cuts_of_line(plan: Plan, start: int, end: int) -> list[tuple[int, int, int]]:
    """Cut the part of the line from ``start`` to ``end``: position, sequence, offset."""
    capacity, parts = plan.capacity, []
    while start < end:
        number, offset = divmod(start, capacity)
        stop = (number + 1) * capacity
        if stop > plan.line:        # the rest of the line, in powers of two from the largest on
            rest, at = plan.line % capacity, number * capacity
            while start >= at + (size := 1 << rest.bit_length() - 1):
                at, rest, number = at + size, rest - size, number + 1
            offset, stop = start - at, at + size
        parts.append((start, plan.sequences + number, offset))
        start = stop
    return parts


def _rank(pieces: DataFrame, largest: int) -> DataFrame:
    """Number the pieces of each length from 0, a bounded share per task."""
    order = ["doc_id", "text_key", "start"]
    shares = pieces.withColumn("share", F.pmod(F.xxhash64(*order), F.lit(-(-largest // RANK_ROWS))))
    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shares.groupBy("length", "share").agg(F.count("*").alias("n")).select(
        "length", "share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy(*order)) - 1
    return (shares.withColumn("within", within).join(firsts, ["length", "share"])
            .select(*pieces.columns, (F.col("first") + F.col("within")).alias("rank")))


def _place(ranked: DataFrame, plan: Plan) -> DataFrame:
    """Every piece with its place.  Pieces that are cut have no checksum yet."""
    shared = ranked.sparkSession.sparkContext.broadcast(plan)   # some rows for each possible length

    def convert(batches):
        plan = shared.value
        lengths, ranks, sequences, each, offsets = np.array(plan.places, dtype=np.int64).reshape(-1, 5).T
        loose = np.array(plan.loose, dtype=np.int64).reshape(-1, 4)
        keys = lengths << 48 | ranks    # orders by length, then rank
        for batch in batches:
            length, rank, start = (np.asarray(batch.column(c)) for c in ("length", "rank", "start"))
            run = np.searchsorted(keys, length << 48 | rank, side="right") - 1
            step = rank - ranks[run]
            sequence, offset = sequences[run] + step // each[run], offsets[run] + step % each[run] * length
            group = np.searchsorted(loose[:, 0], sequence, side="right") - 1
            in_line = np.zeros(len(length), dtype=bool)
            if len(loose):
                in_line = (group >= 0) & (sequence < loose[group, 0] + loose[group, 1])
            row, new = np.flatnonzero(~in_line).tolist(), []
            for i in np.flatnonzero(in_line).tolist():
                first, _, filled, line = loose[group[i]].tolist()
                at = line + (int(sequence[i]) - first) * filled + int(offset[i])
                parts = cuts_of_line(plan, at, at + int(length[i]))
                ends = [position for position, _, _ in parts[1:]] + [at + int(length[i])]
                new += [(i, int(start[i]) + a - at, b - a, s, o, len(parts) > 1) for (a, s, o), b in zip(parts, ends)]
            extra = np.array(new, dtype=np.int64).reshape(-1, 6).T
            own = np.concatenate((np.array(row, dtype=np.int64), extra[0]))
            cut = np.concatenate((np.zeros(len(row), dtype=bool), extra[5] > 0))
            whole = batch.take(pa.array(own))
            yield pa.record_batch([
                whole.column("doc_id"), whole.column("text_key"), pa.array(np.concatenate((start[row], extra[1]))),
                pa.array(np.concatenate((length[row], extra[2]))), pa.array(np.asarray(whole.column("ids_crc32")), mask=cut),
                whole.column("doc_tokens"), pa.array(np.concatenate((sequence[row], extra[3]))),
                pa.array(np.concatenate((offset[row], extra[4])))],
                names=["doc_id", "text_key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return ranked.mapInArrow(convert, f"{PIECES}, sequence_id long, offset long")


def _checksums(cut: DataFrame, docs: DataFrame, tokenizer: str, end_id: int, few: bool) -> DataFrame:
    """Read the texts of the cut pieces again for the checksums of their ids."""
    def convert(batches):
        ids_of = _ids(tokenizer, end_id)
        for batch in batches:
            start, length = (batch.column(c).to_pylist() for c in ("start", "length"))
            sums = [zlib.crc32(ids_of(text)[a:a + n].tobytes()) for text, a, n in zip(batch.column("text").to_pylist(), start, length)]
            yield batch.drop_columns(["text"]).set_column(
                batch.schema.names.index("ids_crc32"), "ids_crc32", pa.array(sums, pa.int64()))

    wanted = cut.select(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key"))
    texts = (_keyed(docs).join(F.broadcast(wanted) if few else wanted, same, "left_semi")
             .dropDuplicates(["doc_id", "text_key"]).select(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"), "text"))
    return cut.join(texts, same).select(*cut.columns, "text").mapInArrow(convert, cut.schema)


def pack_by_patterns(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pack the token ids of all documents into sequences of ``capacity`` or fewer.

    ``tokenizer`` is the JSON definition of a lower-casing word tokenizer; ``end_id``
    follows every text.  Returns the pieces with ``doc_id``, ``start``, ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Each id lies in one piece and no sequence has a gap.
    Apart from texts beyond ``capacity``, only those in badly filled packs are cut.

    A null text counts as empty, which leaves the end id alone.  Rows with the same or
    no ``doc_id`` are packed like any other.  No rows give no rows.
    """
    pieces = cut_lineage(_pieces(docs, tokenizer, capacity, end_id))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    plan = plan_patterns(histogram, capacity)
    placed = _place(_rank(pieces, max(histogram.values(), default=1)), plan)
    if plan.line:
        placed = cut_lineage(placed)
        cut = placed.where("ids_crc32 is null")
        few = plan.line // capacity + capacity.bit_length() <= BROADCAST_PIECES
        placed = placed.where("ids_crc32 is not null").union(_checksums(cut, docs, tokenizer, end_id, few))
    return placed.drop("text_key")
