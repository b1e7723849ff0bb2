"""Ranked lexical search: the best documents for each query text.

Documents are scored by the weights of the query's words that they hold, as in
BM25, in whole numbers.  Every task searches its own share of the documents, one
word after the other and the rarest first, with an accumulator for each document
met.  Once the most that the words still to come can add lies below the k-th best
partial score, no further document gets an accumulator, while those that have one
are updated to their exact scores.  The best of all shares are then ranked.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyberpulse.llm.common import cut_lineage

QUERY_CHARS = 4_000_000   # query text searched for at a time
RANK_SHARDS = 64          # tasks that share the ranking of one query
NO_ID = -(1 << 63)        # stands for a missing id, which comes first on ties

# ASCII letters in lower case and digits stay, other ASCII characters separate
# terms, and every byte of a non-ASCII character belongs to a term.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: letters and digits, A to Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def _query_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often it holds the known ones."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def convert(batches):
        known = shared.value.get
        for batch in batches:
            lengths, numbers, times, ends = [], [], [], [0]
            for text in batch.column(1).to_pylist():
                words = terms(text)
                counts = Counter(map(known, words))
                counts.pop(None, None)
                lengths.append(len(words))
                numbers.extend(counts)
                times.extend(counts.values())
                ends.append(len(numbers))
            ends = pa.array(ends, pa.int32())
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()),
                                   pa.ListArray.from_arrays(ends, pa.array(numbers, pa.int32())),
                                   pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))],
                                  names=["doc_id", "n_terms", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        convert, "doc_id long, n_terms long, terms array<int>, times array<long>")


class _Postings:
    """The documents of one batch by query term, with what each adds to a score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, all_terms: int):
        self.size = batch.num_rows
        length = np.asarray(batch.column("n_terms"))
        damping = 100 - 90 + (90 * length * documents) // all_terms
        held = np.asarray(pa.compute.list_value_length(batch.column("terms")))
        term, times = (np.asarray(batch.column(c).flatten()) for c in ("terms", "times"))
        doc = np.repeat(np.arange(self.size), held)
        order = np.argsort(term, kind="stable")
        self.doc, term, times = doc[order], term[order], times[order]
        self.adds = weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * damping[self.doc]))
        self.starts = np.searchsorted(term, np.arange(len(weights) + 1))
        filled = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(len(weights), dtype=np.int64)
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.adds, self.starts[filled])

    def scores(self, query: np.ndarray, k: int, least: int) -> np.ndarray:
        """The exact scores of all documents that can be among the ``k`` best and
        reach ``least``; those of others may be too low.  ``query`` holds terms, the
        rarest first."""
        query = query[self.most[query] > 0]
        to_come = np.cumsum(self.most[query][::-1])[::-1]
        score, open_to_all = np.zeros(self.size, dtype=np.int64), True
        for term, rest in zip(query.tolist(), to_come.tolist()):
            if open_to_all:
                bar = least
                if k <= self.size and rest < score.max():
                    bar = max(bar, int(np.partition(score, -k)[-k]))
                open_to_all = rest >= bar
            part = slice(self.starts[term], self.starts[term + 1])
            doc, adds = self.doc[part], self.adds[part]
            if not open_to_all:
                met = score[doc] > 0
                doc, adds = doc[met], adds[met]
            score[doc] += adds
        return score


def _search(counted: DataFrame, queries: list[np.ndarray], weights: np.ndarray, documents: int, all_terms: int,
            k: int) -> DataFrame:
    """``query`` (its number), ``doc_id`` and ``score`` of each task's ``k`` best."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def convert(batches):
        queries, weights = shared.value
        nothing = np.zeros(0, dtype=np.int64)
        best = [(nothing, nothing)] * len(queries)
        for batch in batches:
            if not batch.num_rows:
                continue
            postings = _Postings(batch, weights, documents, all_terms)
            ids = np.asarray(batch.column("doc_id").fill_null(NO_ID))
            for i, query in enumerate(queries):
                top, top_ids = best[i]
                least = int(top[-1]) if len(top) == k else 1
                score = postings.scores(query, k, least)
                found = np.flatnonzero(score >= least)
                if len(found) > k:
                    found = found[score[found] >= np.partition(score[found], -k)[-k]]
                top, top_ids = np.concatenate((top, score[found])), np.concatenate((top_ids, ids[found]))
                order = np.lexsort((top_ids, -top))[:k]
                best[i] = top[order], top_ids[order]
        found = np.concatenate([top_ids for _, top_ids in best])
        yield pa.record_batch([pa.array(np.repeat(np.arange(len(best)), [len(top) for top, _ in best]), pa.int64()),
                               pa.array(found, mask=found == NO_ID), pa.array(np.concatenate([top for top, _ in best]))],
                              names=["query", "doc_id", "score"])

    return counted.mapInArrow(convert, "query long, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their ``rank``, in two steps so that
    no task holds what all others found for a query."""
    best_first = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    shard = Window.partitionBy("query", "shard").orderBy(*best_first)
    whole = Window.partitionBy("query").orderBy(*best_first)
    kept = (found.withColumn("shard", F.pmod(F.xxhash64("doc_id", "score"), F.lit(RANK_SHARDS)))
            .withColumn("rank", F.row_number().over(shard)).where(F.col("rank") <= k))
    return kept.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k).drop("shard")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``docs`` for every row of ``items``.

    With N documents that hold a term and L terms in all of them, a document of n
    terms has ``m = 10 + 90*n*N // L``.  A term held by ``df`` documents weighs
    ``w = floor(1000 * ln((2*N + 2) / (2*df + 1)))`` and adds
    ``w * (10**9 * tf // (1000*tf + 8*m))`` where it occurs ``tf`` times; a query's
    repeated terms count once.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, only scores above
    0, equal ones by ``doc_id`` with missing ids first.  Items that share an id are one
    query with the terms of all; null and empty texts hold no terms.  Repeated
    documents are ranked as often as they come.  Query texts are searched in parts of
    bounded size, each with one pass over the documents.
    """
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // QUERY_CHARS + 1
    items = items.select(F.col("item_id").cast("long"), "text", F.pmod(F.xxhash64("item_id"), F.lit(parts)).alias("part"))
    found = [_search_part(docs, items.where(F.col("part") == part), k) for part in range(parts)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _search_part(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    by_item: dict[int | None, set[bytes]] = {}
    for row in items.select("item_id", "text").collect():   # QUERY_CHARS characters or about that
        by_item.setdefault(row.item_id, set()).update(terms(row.text))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*by_item.values())))}
    if not vocabulary:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    counted = cut_lineage(_query_terms(docs, vocabulary))
    documents, all_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64)
    queries = [np.array(sorted((vocabulary[t] for t in own), key=lambda t: (held[t], t)), dtype=np.int64)
               for own in by_item.values()]
    names = spark.createDataFrame([(i, item_id) for i, item_id in enumerate(by_item)], "query long, item_id long")
    ranked = _ranked(_search(counted, queries, weights, documents, max(all_terms, 1), k), k)
    return cut_lineage(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
