"""The most recently attacked locations at every tick.

At a tick, a location's last attack is its greatest (ts, seq) among the rows
before the tick; the report lists the ``n`` locations with the latest last
attack.  Two facts keep this exact and bounded:

* Within one interval only the ``n`` locations attacked last can ever rank,
  so each interval is cut to its top ``n`` before anything else (a window
  limit, which Spark applies partially on the map side).
* The ranking is a scan over ticks with a state of ``n`` locations.  Ticks
  are cut into chunks (one day by default); the state at a chunk's start is
  the top ``n`` over all earlier chunks, merged in parallel from blocks of
  chunks, and each chunk is then scanned on its own.  A chunk's input is at
  most ``n`` rows per tick, whatever the data volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyberpulse.functions.columns import duration_micros, interval_end, tick_millis
from cyberpulse.operators.activity import first_seen_locations

_SCAN_SCHEMA = ("chunk long, tick long, rank int, latitude double, longitude double, "
                "last_us long")


def _top_n(df: DataFrame, group: list[str], n: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.col("last_us").desc(), F.col("last_seq").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")


def _latest_n(df: DataFrame, group: list[str], n: int) -> DataFrame:
    """The ``n`` locations attacked last in each group, each with its last attack."""
    last = (df.groupBy(*group, "latitude", "longitude").agg(F.max(F.struct("last_us", "last_seq")).alias("a"))
            .select(*group, "latitude", "longitude", "a.last_us", "a.last_seq"))
    return _top_n(last, group, n)


def _earlier_top_n(summary: DataFrame, n: int) -> DataFrame:
    """For each chunk, the top ``n`` over all chunks before it.

    Chunks are merged in blocks of 1, 2, 4, 8 and so on.  Those before chunk ``c``
    are made up of one block for each bit set in ``c``, so a chunk takes in a
    logarithmic number of blocks, each cut to ``n`` locations.
    """
    span = summary.agg(F.struct(F.min("chunk").alias("first"), (F.max("chunk") - F.min("chunk")).alias("last"))).scalar()
    first, last = span["first"], span["last"]
    blocks = (summary.withColumn("chunk", F.col("chunk") - first)
              .withColumn("level", F.explode(F.sequence(F.lit(0), F.length(F.bin(last)) - 1)))
              .withColumn("block", F.expr("shiftright(chunk, level)"))
              .where("block % 2 = 0"))
    # An even block counts for the chunks of the odd block after it.
    served = F.sequence(F.expr("shiftleft(block + 1, level)"),
                        F.least(F.expr("shiftleft(block + 2, level)") - 1, last))
    blocks = _latest_n(blocks, ["level", "block"], n).where(F.expr("shiftleft(block + 1, level)") <= last)
    carried = blocks.withColumn("chunk", F.explode(served)).withColumn("chunk", F.col("chunk") + first)
    return _latest_n(carried, ["chunk"], n)


def _scanner(n: int):
    """The per-chunk scan.  Rows of a tick's interval are later than every
    row of earlier ticks, so the new ranking is the tick's own locations
    (latest first) followed by the previous ranking minus those locations,
    cut to ``n``: a linear merge, no sort of the state."""
    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        chunk = int(pdf["chunk"].iloc[0])
        seeds = pdf[pdf["tick"].isna()].sort_values(["last_us", "last_seq"], ascending=False)
        state = list(zip(zip(seeds["latitude"], seeds["longitude"]), seeds["last_us"]))[:n]
        rows = pdf[pdf["tick"].notna()].sort_values(["tick", "last_us", "last_seq"],
                                                    ascending=[True, False, False])
        ticks = rows["tick"].to_numpy(dtype="int64")
        locs = list(zip(rows["latitude"], rows["longitude"]))
        last = rows["last_us"].to_numpy(dtype="int64")
        bounds = np.flatnonzero(np.diff(ticks)) + 1
        starts = np.concatenate([[0], bounds]).astype(int) if len(ticks) else []
        ends = np.concatenate([bounds, [len(ticks)]]).astype(int) if len(ticks) else []
        out_tick, out_rank, out_lat, out_lon, out_us = [], [], [], [], []
        for a, b in zip(starts, ends):
            fresh = [(locs[i], int(last[i])) for i in range(a, b)][:n]
            seen = {loc for loc, _ in fresh}
            state = fresh + [e for e in state if e[0] not in seen][: n - len(fresh)]
            k = len(state)
            out_tick.append(np.full(k, ticks[a], dtype="int64"))
            out_rank.append(np.arange(1, k + 1, dtype="int32"))
            out_lat.extend(loc[0] for loc, _ in state)
            out_lon.extend(loc[1] for loc, _ in state)
            out_us.extend(us for _, us in state)
        if not out_tick:
            return pd.DataFrame({"chunk": [], "tick": [], "rank": [], "latitude": [],
                                 "longitude": [], "last_us": []})
        size = sum(len(t) for t in out_tick)
        return pd.DataFrame({
            "chunk": np.full(size, chunk, dtype="int64"), "tick": np.concatenate(out_tick),
            "rank": np.concatenate(out_rank), "latitude": np.asarray(out_lat, dtype="float64"),
            "longitude": np.asarray(out_lon, dtype="float64"),
            "last_us": np.asarray(out_us, dtype="int64")})
    return scan


def last_attacks(records: DataFrame, every: str | int, ts: str = "ingested_at", seq: str = "event_id") -> DataFrame:
    """``tick, latitude, longitude, last_us, last_seq``: each location's last attack
    in each interval, times in microseconds."""
    return (records.select(F.unix_micros(interval_end(ts, every)).alias("tick"), "latitude", "longitude",
                           F.struct(F.unix_micros(ts).alias("last_us"), F.col(seq).alias("last_seq")).alias("a"))
            .groupBy("tick", "latitude", "longitude").agg(F.max("a").alias("a"))
            .select("tick", "latitude", "longitude", "a.last_us", "a.last_seq"))


def rank_recent(last: DataFrame, every: str | int, n: int = 100, chunk: str | int = "1 day") -> DataFrame:
    """``tick, rank, latitude, longitude, last_us`` of the ``n`` most recently attacked
    locations at each tick, from :func:`last_attacks`."""
    step = duration_micros(every)
    chunk_us = duration_micros(chunk)
    if chunk_us % step:
        raise ValueError("the chunk must be a whole number of ticks")
    pruned = _top_n(last, ["tick"], n).withColumn(
        "chunk", F.floor((F.col("tick") - F.lit(step)) / F.lit(chunk_us)).cast("long"))

    summary = _latest_n(pruned, ["chunk"], n)
    seeds = _earlier_top_n(summary, n).withColumn("tick", F.lit(None).cast("long"))

    scan_in = pruned.unionByName(seeds.select(*pruned.columns))
    return scan_in.groupBy("chunk").applyInPandas(_scanner(n), _SCAN_SCHEMA).drop("chunk")


def recent_locations(records: DataFrame, every: str | int = "10 seconds", n: int = 100,
                     ts: str = "ingested_at", seq: str = "event_id",
                     chunk: str | int = "1 day") -> DataFrame:
    """``tick, rank, latitude, longitude, first_seen, last_attack, attack_type,
    country, city`` for the ``n`` most recently attacked locations at each
    tick (all of them when fewer); rank 1 is the most recent.  The other
    columns come from each location's first-ever record."""
    ranked = rank_recent(last_attacks(records, every, ts, seq), every, n, chunk)
    firsts = first_seen_locations(records, ts, seq).select(
        "latitude", "longitude", "first_seen", "attack_type", "country", "city")
    return (ranked.join(firsts, ["latitude", "longitude"])
            .select(F.timestamp_micros("tick").alias("tick"), "rank", "latitude", "longitude",
                    "first_seen", F.timestamp_micros("last_us").alias("last_attack"),
                    "attack_type", "country", "city"))


def recent_activity(ranked: DataFrame, firsts: DataFrame, new: DataFrame) -> DataFrame:
    """The live view of a tick: the ranking with each location's first record,
    re-stamped with the tick, and the number of new locations.

    ``ranked`` comes from :func:`rank_recent`, ``firsts`` holds the first records of
    its locations, and ``new`` the ``new_locations`` of each tick that has any.
    """
    rows = (ranked.join(firsts.select("latitude", "longitude", "attack_type", "attack_subtype", "country", "city"),
                        ["latitude", "longitude"])
            .withColumn("tick", F.timestamp_micros("tick")).join(new, "tick", "left"))
    return rows.select("tick", "rank", "latitude", "longitude", F.timestamp_micros("last_us").alias("last_attack"),
                       tick_millis("tick").alias("timestamp"), "attack_type", "attack_subtype", "country", "city",
                       F.coalesce("new_locations", F.lit(0)).cast("long").alias("new_locations"))
