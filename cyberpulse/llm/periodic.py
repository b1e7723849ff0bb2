"""Stretches of a text that repeat one sequence of words over and over.

A *run* is a stretch of words with smallest period ``q`` (words ``q`` apart are
the same) that holds the period at least twice and can't be extended on either
side.  Runs are found by matching parts of the text inside the text:

1. The texts of a batch are put side by side, with words numbered so that no two
   texts share a number, and sorted by suffix.  Doubling the compared length
   gives, on the way, a class number for every stretch of 4, 8, 16 ... words.
2. Each stretch of ``2**k`` words that starts at a multiple of ``2**(k-1)`` asks
   where it occurs again in the windows behind it.  Every run with a period in
   the level's range holds such a stretch and its copy one period later.  A
   wavelet matrix over the suffix array answers for all stretches at once.
3. Occurrences in a window form a progression, so its first two members and their
   number give all candidate periods.  Each is extended in both directions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_WORDS = 250_000     # words sorted together, unless one text has more
BATCH_CHARS = 4_000_000   # text held as words at a time, unless one text has more
SHORTEST = 9              # runs may be shorter than any stretch looked up otherwise


class SuffixClasses:
    """Suffix array of a number sequence, with the class of every stretch of
    ``2**k`` numbers: equal stretches share a class, and a class is its first
    place in the suffix array."""

    def __init__(self, numbers: np.ndarray):
        n = len(numbers)
        place = np.arange(n)
        keys, self.levels, self.sizes = numbers.astype(np.int64), [], []
        while True:
            order = np.argsort(keys, kind="stable")
            ordered = keys[order]
            first = np.ones(n, dtype=bool)
            first[1:] = ordered[1:] != ordered[:-1]
            starts = np.flatnonzero(first)
            classes = np.full(n + 1, -1, dtype=np.int32)   # what follows the end equals nothing
            classes[order] = np.maximum.accumulate(np.where(first, place, 0))
            if len(starts) == n:
                self.suffixes = order
                return
            size = np.zeros(n, dtype=np.int32)
            size[starts] = np.diff(np.append(starts, n))
            self.levels.append(classes)
            self.sizes.append(size)
            step = 1 << (len(self.levels) - 1)
            after = np.zeros(n, dtype=np.int64)
            after[:max(0, n - step)] = classes[step:n] + 1
            keys = classes[:n].astype(np.int64) * (n + 1) + after

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers are the same from ``a`` and ``b`` (above ``a``) on."""
        length = np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(self.levels))):
            classes = self.levels[k]
            length += (classes[a + length] == classes[b + length]).astype(np.int64) << k
        return length

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers are the same just before ``a`` and ``b`` (above ``a``)."""
        length = np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(self.levels))):
            classes, left = self.levels[k], a - length - (1 << k)
            same = (left >= 0) & (classes[left] == classes[b - length - (1 << k)])
            length += same.astype(np.int64) << k
        return length


class WaveletMatrix:
    """Order statistics of any part of a number sequence, for many parts at once."""

    def __init__(self, numbers: np.ndarray):
        self.zeros, self.bits = [], len(numbers).bit_length()
        for bit in reversed(range(self.bits)):
            is_zero = (numbers >> bit & 1) == 0
            self.zeros.append(np.concatenate(([0], np.cumsum(is_zero, dtype=np.int32))))
            numbers = np.concatenate((numbers[is_zero], numbers[~is_zero]))

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many numbers at places ``low`` to ``high`` are below ``limit``."""
        count = np.zeros(len(low), dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            one = (limit >> (self.bits - 1 - level) & 1) == 1
            a, b = zeros[low], zeros[high]
            count += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The number with ``n`` smaller ones at places ``low`` to ``high``."""
        value = np.zeros(len(low), dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            a, b = zeros[low], zeros[high]
            one = n >= b - a
            n = np.where(one, n - (b - a), n)
            value = value << 1 | one
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def _windows(level: int) -> list[tuple[int, int]]:
    """Distances at which a stretch of ``2**level`` words looks for itself."""
    size = 1 << level
    first, last = size + size // 2 - 1, 3 * size - 2
    halves = [(first, first + 3 * size // 4 - 1), (first + 3 * size // 4, last)]
    return [(1, 4), *halves] if level == 2 else halves


def find_runs(numbers: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and smallest periods of all runs of ``min_length`` or more,
    by start, then period."""
    if min_length < SHORTEST:
        raise ValueError(f"min_length must be {SHORTEST} or more")
    none = np.zeros(0, dtype=np.int64)
    index = SuffixClasses(numbers) if len(numbers) >= min_length else None
    if index is None or len(index.levels) < 3:   # no four words occur twice
        return none, none, none
    asked = []
    for level in range(2, len(index.levels)):
        at = np.arange(0, len(numbers), 1 << (level - 1))
        low = index.levels[level][at].astype(np.int64)
        size = index.sizes[level][low]
        at, low, size = at[size > 1], low[size > 1], size[size > 1]
        asked += [np.stack((at, low, low + size, np.full_like(at, 1 << level), at + near, at + far + 1))
                  for near, far in _windows(level)]
    at, low, high, size, near, far = np.concatenate(asked, axis=1)
    matrix = WaveletMatrix(index.suffixes)
    earlier = matrix.below(low, high, np.minimum(near, len(numbers)))
    found = matrix.below(low, high, np.minimum(far, len(numbers))) - earlier
    at, low, high, size, near, earlier, found = (x[found > 0] for x in (at, low, high, size, near, earlier, found))
    first = matrix.nth(low, high, earlier)
    step = np.zeros_like(first)
    more = found > 1
    step[more] = matrix.nth(low[more], high[more], earlier[more] + 1) - first[more]

    # Where the text keeps the short period ``step`` up to the occurrences, longer
    # candidates are only multiples of it.
    inside = np.zeros_like(more)
    inside[more] = at[more] + step[more] + index.equal_after(at[more], at[more] + step[more]) >= first[more] + size[more]
    keep = ~(inside & (near - at > 1))
    at, first, step, found = at[keep], first[keep], step[keep], found[keep]
    member = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    at, copy = np.repeat(at, found), np.repeat(first, found) + member * np.repeat(step, found)

    period = copy - at
    start, end = at - index.equal_before(at, copy), copy + index.equal_after(at, copy)
    long_enough = end - start >= np.maximum(min_length, 2 * period)
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # The same stretch also has the multiples of its smallest period.
    smallest = np.ones(len(start), dtype=bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _word_numbers(words: list[bytes]) -> np.ndarray | None:
    """The words as numbers, or nothing if no four words in a row occur twice."""
    codes = {word: i for i, word in enumerate(set(words))}
    numbers = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    fours = numbers[:-3]
    for shift in (1, 2, 3):
        fours = fours * len(codes) + numbers[shift:len(numbers) - 3 + shift]
    fours = np.sort(fours)
    return numbers if (fours[1:] == fours[:-1]).any() else None


def text_runs(texts: list[str | None], min_length: int) -> list[tuple[list[bytes], np.ndarray]]:
    """The words of each text and its runs, as rows of start, length and period."""
    none = np.zeros((0, 3), dtype=np.int64)
    split = [(text or "").encode("utf-8", "replace").split() for text in texts]
    found = [none] * len(texts)

    def search(members: list[tuple[int, np.ndarray]]) -> None:
        firsts = np.cumsum([0] + [len(numbers) for _, numbers in members])
        # Numbers of one text stay below its length, so texts share none.
        start, end, period = find_runs(np.concatenate([n + f for (_, n), f in zip(members, firsts)]), min_length)
        owner = np.searchsorted(firsts, start, side="right") - 1
        rows = np.stack((start - firsts[owner], end - start, period), axis=1)
        for (i, _), a, b in zip(members, *(np.searchsorted(owner, np.arange(len(members)), side=s) for s in ("left", "right"))):
            found[i] = rows[a:b]

    waiting, held = [], 0
    for i, words in enumerate(split):
        if len(words) < min_length or (numbers := _word_numbers(words)) is None:
            continue
        if waiting and held + len(words) > BATCH_WORDS:
            search(waiting)
            waiting, held = [], 0
        waiting.append((i, numbers))
        held += len(words)
    if waiting:
        search(waiting)
    return list(zip(split, found))


def collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by blanks, each run reduced to its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [word for word, covered in zip(words, np.cumsum(change).tolist()) if not covered]
    return b" ".join(words).decode("utf-8")


def periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Find the repeating stretches of every text and reduce each to one period.

    Words are separated by ASCII white space and compared exactly.  Returns one row
    for each row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (start, length and
    period in words, by start, then period) and ``collapsed``, the words that no
    run holds after its first period, joined by blanks.  Null and empty texts have
    no runs and an empty ``collapsed``; repeated rows and rows without an id are
    treated like any other.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def convert(batches):
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            first = 0
            while first < len(texts):
                last, chars = first, 0
                while last < len(texts) and (last == first or chars + len(texts[last] or "") <= BATCH_CHARS):
                    chars += len(texts[last] or "")
                    last += 1
                done = text_runs(texts[first:last], min_length)
                rows = np.concatenate([runs for _, runs in done])
                listed = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0] + [len(runs) for _, runs in done]), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(column) for column in rows.T], fields=list(run)))
                yield pa.record_batch([ids.slice(first, last - first), pa.array([len(w) for w, _ in done], pa.int64()),
                                       listed, pa.array([collapse(w, runs) for w, runs in done], pa.string())],
                                      names=["doc_id", "n_words", "runs", "collapsed"])
                first = last

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        convert, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
