"""Approximate nearest neighbours with a hash-prefix forest.

Every tree turns vectors into long bit strings, one bit for each side of a
random hyperplane, and keeps them sorted.  A query descends in every tree to
the strings that share its longest prefix, then all trees ascend together, one
bit at a time, and take in what shares the shorter prefix, until there are
enough candidates.  Those are ranked by their exact distance.

The index is cut into blocks with a forest each, and queries into batches, so
that a task holds one block and one batch whatever the size of the tables.

How many candidates are needed depends on the vectors.  Where clusters are
tight a few hundredths of a block are enough; for directions spread evenly over
64 dimensions, the nearest are hardly nearer than the rest, and it takes more
than half (see ``SHARE``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 62
TREES = 12
BLOCK_ROWS = 8_192
BATCH_ROWS = 4_096
SHARE = 0.6         # of a block's vectors that are candidates


class PrefixForest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.vectors = vectors
        self.centre = vectors.mean(axis=0)
        self.planes = rng.standard_normal((trees, vectors.shape[1], BITS))
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        places = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([((vectors - self.centre) @ planes > 0) @ places for planes in self.planes])

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query, the positions of at least ``wanted`` vectors (all, if there are fewer)."""
        strings = self._strings(queries)
        # Range of every tree's strings that share the first BITS - cut bits with the query.
        cuts = np.arange(BITS + 1)
        lows = (strings[:, :, None] >> cuts) << cuts
        first = np.stack([np.searchsorted(s, low) for s, low in zip(self.sorted, lows)])
        last = np.stack([np.searchsorted(s, low + ((1 << cuts) - 1), side="right") for s, low in zip(self.sorted, lows)])
        reached = (last - first).sum(axis=0) >= wanted
        for q in range(len(queries)):
            found = np.zeros(0, dtype=np.int64)
            for cut in range(int(reached[q].argmax()) if reached[q].any() else BITS, BITS + 1):
                seen = np.zeros(len(self.vectors), dtype=bool)
                for order, a, b in zip(self.order, first[:, q, cut], last[:, q, cut]):
                    seen[order[a:b]] = True
                found = np.flatnonzero(seen)
                if len(found) >= wanted:
                    break
            yield found


def _usable(vectors: DataFrame) -> DataFrame:
    """One row for each id that has a finite vector other than zero."""
    largest = F.lit(1.7976931348623157e308)
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where("vec_id is not null and size(embedding) > 0")
            .where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) <= largest)))
            .where(F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = SHARE) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for every row of ``queries``.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``, the Euclidean distance; ties go to the smaller
    ``vec_id``.  A query never finds its own id.  Vectors that are null, zero or
    hold null or non-finite numbers take no part, and only vectors of equal
    length are compared.  Repeated ids count once, with the smallest of their vectors.
    """
    known, asked = _usable(vectors), _usable(queries)
    blocks = max(1, -(-known.count() // BLOCK_ROWS))
    batches = max(1, -(-asked.count() // BATCH_ROWS))

    def dealt(rows, own, n_own, other, n_other):
        return rows.select(
            "vec_id", "embedding", F.size("embedding").alias("dims"),
            F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(table.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            left = left.sort_by("vec_id")
            ids, data = left.column("vec_id").to_numpy(), matrix(left)
            query_ids, query_data = right.column("vec_id").to_numpy(), matrix(right)
            wanted = min(len(ids), max(k + 1, int(np.ceil(share * len(ids)))))
            found = PrefixForest(data).candidates(query_data, wanted)
            for query_id, query, rows in zip(query_ids, query_data, found):
                rows = rows[ids[rows] != query_id]
                distance = np.sqrt(((data[rows] - query) ** 2).sum(axis=1))
                best = np.argsort(distance, kind="stable")[:k]      # rows are in order of their ids
                out["query_id"] += [query_id] * len(best)
                out["vec_id"] += ids[rows[best]].tolist()
                out["score"] += distance[best].tolist()
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})

    group = ["dims", "block", "batch"]
    found = (dealt(known, "block", blocks, "batch", batches).groupBy(*group)
             .cogroup(dealt(asked, "batch", batches, "block", blocks).groupBy(*group))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
