"""Benchmark decontamination by the q-gram lemma.

If a benchmark item of ``m`` characters occurs in a document with at most ``e``
edits, the two share at least ``m - q + 1 - e * q`` q-grams, and all of them
lie on neighbouring diagonals (position in the document minus position in the
item).  Shared q-grams are counted in overlapping diagonal bands, and only
bands that reach the bound are aligned.  Long items are also searched in
overlapping windows with their own edits, as documents may quote only a part.

Texts are compared in lower case, with every run of ASCII marks and white space
as one blank, so that layout and punctuation don't use up edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyberpulse.llm.common import cut_lineage, keep_where

Q = 8                       # one q-gram fills a 64-bit number
EDIT_SHARE = 0.1
WINDOW = 100                # characters of an item that are a match by themselves
BLOCK_CHARS = 4_000_000     # characters of benchmark text, windows included, that a task holds
SLOT_BITS = 22
STEP = 1 << 20              # document bytes looked up at a time
BAND_BITS, ITEM_BITS = 30, 20
PART = 1 << 15              # bytes of a text compared at once; parts overlap by more than the longest item


def _blanks() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    for code in range(128):
        if not chr(code).isalnum():
            table[code] = 32
    return table


BLANKS = _blanks()


def plain(text: str | None) -> np.ndarray:
    """The bytes that are compared: lower case, single blanks, none at the ends."""
    raw = BLANKS[np.frombuffer((text or "").lower().encode("utf-8", "replace"), dtype=np.uint8)]
    blank = raw == 32
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    raw = raw[keep]
    return raw[int(len(raw) > 0 and raw[0] == 32):len(raw) - int(len(raw) > 1 and raw[-1] == 32)]


def _grams(raw: np.ndarray) -> np.ndarray:
    if len(raw) < Q:
        return np.zeros(0, dtype=np.uint64)
    return np.ndarray((len(raw) - Q + 1,), "<u8", raw.tobytes(), strides=(1,)).astype(np.uint64)


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


def aligned_edits(item: np.ndarray, region: np.ndarray, most: int) -> int | None:
    """Fewest edits between the item and any part of the region, if at most ``most``.

    The region holds the few diagonals of one band, so every row of the
    alignment table is as wide as the band.
    """
    if item.tobytes() in region.tobytes():
        return 0
    width = max(1, len(region) - len(item) + 2 * most + 1)
    offsets = np.arange(width)
    far = len(item) + len(region)
    padded = np.concatenate((np.zeros(most, np.uint8), region, np.zeros(width, np.uint8)))
    # Cell c of row i ends at region position i + c - most.
    row = np.where((offsets >= most) & (offsets - most <= len(region)), 0, far)
    for i, char in enumerate(item, 1):
        change = row + (padded[i - 1:i - 1 + width] != char)
        change[:-1] = np.minimum(change[:-1], row[1:] + 1)
        end = i + offsets - most
        change[(end < 0) | (end > len(region))] = far
        row = np.minimum.accumulate(change - offsets) + offsets
        row[(end < 0) | (end > len(region))] = far
        if row.min() > most:
            return None
    return int(row.min())


class BenchmarkIndex:
    """Finds the items that occur in a batch of texts."""

    def __init__(self, items: list[tuple[int, str]]):
        known = [(item_id, plain(text)) for item_id, text in items]
        known = [(item_id, raw) for item_id, raw in known if len(raw) >= Q]
        self.ids = [item_id for item_id, _ in known]
        self.items = [raw for _, raw in known]
        size = np.array([len(raw) for raw in self.items], dtype=np.int64)
        # No more edits than leave one q-gram to count.
        self.edits = np.minimum((size * EDIT_SHARE).astype(np.int64), (size - Q) // Q)
        self.least = size - Q + 1 - self.edits * Q
        grams = [_grams(raw) for raw in self.items]
        every = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])[order]
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        # The narrowest band of the items that hold a q-gram.
        self.width = np.minimum.reduceat(self.edits[self.owner] + 1, self.first) if len(every) else self.first
        self.reach = int((size + 4 * (self.edits + 1)).max(initial=0))
        self.seen = np.zeros(1 << SLOT_BITS, dtype=bool)
        self.seen[_slots(self.grams)] = True

    def _shared(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the text and indexes into the sorted q-grams, for each shared one."""
        at, which = [], []
        for start in range(0, max(0, len(raw) - Q + 1), STEP):
            grams = _grams(raw[start:start + STEP + Q - 1])
            maybe = np.flatnonzero(self.seen[_slots(grams)])
            found = np.searchsorted(self.grams, grams[maybe])
            found[found == len(self.grams)] = 0
            same = self.grams[found] == grams[maybe]
            at.append(maybe[same] + start)
            which.append(found[same])
        return (np.concatenate(at), np.concatenate(which)) if at else (np.zeros(0, int),) * 2

    def matches(self, texts: list[str | None]) -> list[dict[int, int]]:
        """For each text, the fewest edits of every item found in it, by item id."""
        result: list[dict[int, int]] = [{} for _ in texts]
        if not self.items:
            return result
        step, parts, owners = max(PART, 3 * self.reach), [], []
        for i, text in enumerate(texts):
            raw = plain(text)
            for at in range(0, max(1, len(raw) - self.reach), step):
                parts.append(raw[at:at + step + self.reach])
                owners.append(i)
        # A few parts at a time, so that memory doesn't grow with the texts.
        first, size = 0, 0
        for last, part in enumerate(parts, 1):
            size += len(part)
            if size >= 2 * step or last == len(parts):
                for i, found in zip(owners[first:last], self._matches(parts[first:last])):
                    for item_id, edits in found.items():
                        result[i][item_id] = min(edits, result[i].get(item_id, edits))
                first, size = last, 0
        return result

    def _matches(self, raws: list[np.ndarray]) -> list[dict[int, int]]:
        result: list[dict[int, int]] = [{} for _ in raws]
        start = np.concatenate(([0], np.cumsum([len(raw) + 1 for raw in raws])))
        joined = np.concatenate([part for raw in raws for part in (raw, np.zeros(1, np.uint8))])
        at, which = self._shared(joined)
        text = np.searchsorted(start, at, side="right") - 1
        # A text may repeat a q-gram many times over.  Where the repeats are closer than a band is wide, they fill all
        # bands between the first and the last, so only these two are kept.
        order = np.lexsort((at, which))
        at, which, text = at[order], which[order], text[order]
        opens = np.ones(len(at), dtype=bool)
        opens[1:] = (which[1:] != which[:-1]) | (text[1:] != text[:-1]) | (at[1:] - at[:-1] > self.width[which[1:]])
        closes = np.append(opens[1:], True)[:len(at)]
        run_end, at, which, text = (at - start[text])[closes], (at - start[text])[opens], which[opens], text[opens]
        copies = self.count[which]
        entry = np.repeat(self.first[which] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
        owner, text = self.owner[entry], np.repeat(text, copies)
        # A match with e edits drifts over at most e + 1 diagonals, which two neighbouring bands of that width hold.
        width = self.edits[owner] + 1
        band = (np.repeat(at, copies) - self.place[entry]) // width
        bands = (np.repeat(run_end, copies) - self.place[entry]) // width - band + 1
        band = np.repeat(band - np.cumsum(bands) + bands, bands) + np.arange(bands.sum()) + (1 << (BAND_BITS - 1))
        owner, text, entry = (np.repeat(x, bands) for x in (owner, text, entry))
        cell = (text << (BAND_BITS + ITEM_BITS)) | (owner << BAND_BITS) | band
        cells, shared = np.unique(cell, return_counts=True)
        shared[:-1] += np.where(cells[1:] == cells[:-1] + 1, shared[1:], 0)
        dense = cells[shared >= self.least[self._item(cells)]]
        if len(dense):
            # A q-gram of the item counts once, however often the text repeats it.
            places = []
            for beside in (0, 1):
                rank = np.searchsorted(dense, cell - beside).clip(max=len(dense) - 1)
                inside = dense[rank] == cell - beside
                places.append((rank[inside] << BAND_BITS) | self.place[entry[inside]])
            shared = np.bincount(np.unique(np.concatenate(places)) >> BAND_BITS, minlength=len(dense))
            known: dict[tuple[int, bytes], int | None] = {}
            for found in dense[shared >= self.least[self._item(dense)]].tolist():
                self._verify(found, raws, result, known)
        return result

    @staticmethod
    def _item(cell):
        return (cell >> BAND_BITS) & ((1 << ITEM_BITS) - 1)

    def _verify(self, cell: int, raws: list[np.ndarray], result: list[dict[int, int]],
                known: dict[tuple[int, bytes], int | None]) -> None:
        """Align the item of a band, unless ``known`` has the same part of a text already."""
        text = cell >> (BAND_BITS + ITEM_BITS)
        item = self._item(cell)
        edits = int(self.edits[item])
        first = ((cell & ((1 << BAND_BITS) - 1)) - (1 << (BAND_BITS - 1))) * (edits + 1)
        best = result[text].get(self.ids[item])
        if best == 0:
            return
        region = raws[text][max(0, first - edits - 1):max(0, first + 2 * (edits + 1) + len(self.items[item]) + edits)]
        place = item, region.tobytes()
        if place not in known:
            known[place] = aligned_edits(self.items[item], region, edits)
        found = known[place]
        if found is not None and (best is None or found < best):
            result[text][self.ids[item]] = found


def with_windows(items: list[tuple[int, str]]) -> list[tuple[tuple[int, bool], str]]:
    """The items under (item_id, False), and the windows of long ones under (item_id, True).

    Windows start half a window apart, so every part of 1.5 windows holds one.
    """
    found = []
    for item_id, text in items:
        found.append(((item_id, False), text))
        compared = plain(text).tobytes().decode("utf-8", "replace")
        last = len(compared) - WINDOW
        if last > 0:
            found += [((item_id, True), compared[at:at + WINDOW]) for at in (*range(0, last, WINDOW // 2), last)]
    return found


def _by_item(hits: dict[tuple[int, bool], int]) -> dict[int, int]:
    """The edits of every item: of the whole if it occurs, otherwise of its best window."""
    found: dict[int, int] = {}
    for (item_id, _), edits in sorted(hits.items()):
        found.setdefault(item_id, edits)
    return found


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[tuple[int, str]], bool]]:
    """The benchmark in blocks of bounded size, each small enough for one task, and
    whether it is the only one.  The driver reads a block when it is asked for."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + 3 * total // BLOCK_CHARS     # windows hold every character about twice more
    place = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    for b in range(blocks):
        yield [tuple(r) for r in items.where(place == b).collect()], blocks == 1


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that occurs in it.

    Returns ``doc_id``, ``item_id`` and ``edits``, the fewest edits of any
    occurrence; up to a tenth of the item's characters may differ.  If only a
    part of a long item occurs, the edits are those of its best window; parts
    of 1.5 times ``WINDOW`` characters always hold one.  Null and
    empty texts match nothing, and neither do items under 8 characters.
    Repeated documents give repeated rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for items, alone in _blocks(benchmark):
        def convert(batches, items=items):
            index = BenchmarkIndex(with_windows(items))
            for batch in batches:
                for first in range(0, batch.num_rows, 256):
                    part = batch.slice(first, 256)
                    rows = [(doc_id, item_id, edits) for doc_id, hits in zip(
                        part.column(0).to_pylist(), index.matches(part.column(1).to_pylist()))
                        for item_id, edits in _by_item(hits).items()]
                    yield pa.record_batch([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                          names=["doc_id", "item_id", "edits"])

        part = docs.mapInArrow(convert, "doc_id long, item_id long, edits long")
        part = part if alone else cut_lineage(part)     # lets go of the block
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows in which a benchmark item or a long part of one occurs."""
    for items, alone in _blocks(benchmark):
        def keep(items=items):
            index = BenchmarkIndex(with_windows(items))
            return lambda texts: [not hits for i in range(0, len(texts), 256) for hits in index.matches(texts[i:i + 256])]

        docs = keep_where(docs, keep) if alone else cut_lineage(keep_where(docs, keep))
    return docs
