"""Tick-based counting: interval counts, keys carried across ticks and
running totals.

A *tick* closes an epoch-aligned interval ``[start, start + every)``; a row
belongs to the interval holding its time and its tick is that interval's end.
The ticks of a job are the intervals that hold at least one input row, so an
empty interval emits nothing.  A cumulative result at a tick covers every row
timed before it.

Carrying keys across ticks (every key seen so far re-emitted at each later
tick) is an inequality join in disguise.  It is planned as an equi-join: the
ticks are grouped into coarse *tick buckets*, each key row is expanded to the
buckets from its first tick on (a short ``sequence``), joined to the ticks of
those buckets, and only the first bucket needs a filter.  The work is the size
of the output plus one bucket per key, never keys x ticks pairs that are
thrown away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyberpulse.functions.columns import duration_micros, interval_end
from cyberpulse.session import cut_lineage

# Ticks per bucket when carrying keys across ticks.
TICKS_PER_BUCKET = 256


def with_tick(df: DataFrame, ts: str, every: str | int, name: str = "tick") -> DataFrame:
    """Add the tick (interval end) of column ``ts``."""
    return df.withColumn(name, interval_end(ts, every))


def interval_counts(df: DataFrame, keys: Sequence[str], ts: str, every: str | int,
                    value: str | None = None, out: str = "count") -> DataFrame:
    """``tick, *keys, out`` per interval holding rows: a count, or the sum of
    ``value`` when given.  Keys with no row in an interval are left out."""
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    return (df.withColumn("tick", interval_end(ts, every))
            .groupBy("tick", *keys).agg(agg.alias(out)))


def ticks_of(df: DataFrame, tick: str = "tick") -> DataFrame:
    """The distinct ticks of a frame that already has a tick column."""
    return df.select(tick).distinct()


def bucket_of(tick: Column | str, every: str | int, per_bucket: int = TICKS_PER_BUCKET) -> Column:
    """Coarse bucket number of a tick, monotone in time."""
    size = duration_micros(every) * per_bucket
    t = F.col(tick) if isinstance(tick, str) else tick
    return F.floor(F.unix_micros(t) / F.lit(size)).cast("long")


def carry_range(keyed: DataFrame, ticks: DataFrame, every: str | int, start: str = "start",
                end: str | None = None, tick: str = "tick",
                per_bucket: int = TICKS_PER_BUCKET,
                keep_bucket: bool = False) -> DataFrame:
    """Every row of ``keyed`` at every tick of ``ticks`` from its ``start`` on,
    and before its ``end`` when ``end`` is given and not null.

    Returns ``tick`` plus the columns of ``keyed`` (``start`` and ``end``
    dropped); per-tick columns of ``ticks`` are kept.  With ``keep_bucket``
    the (small) expanded key rows are hash-partitioned by tick bucket before
    the join, and the bucket is kept as ``tick_bucket``: the carried rows of
    one tick then share a partition, so a later per-tick window or aggregate
    partitioned by ``(tick_bucket, tick)`` needs no shuffle of the carried
    rows themselves.
    """
    t = ticks.withColumn("_bucket", bucket_of(tick, every, per_bucket))
    last_bucket = t.agg(F.max("_bucket")).scalar()
    stop = last_bucket if end is None else F.coalesce(
        bucket_of(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"), every, per_bucket), last_bucket)
    spread = keyed.withColumn(
        "_bucket", F.explode(F.sequence(bucket_of(start, every, per_bucket), stop,
                                        F.lit(1).cast("long"))))
    if keep_bucket:
        # An explicit partition count: the key rows are few, but each expands
        # into many carried rows, so adaptive coalescing must not merge them.
        parts = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = spread.repartition(parts, "_bucket")
    joined = spread.join(t, "_bucket")
    keep = F.col(tick) >= F.col(start)
    if end is not None:
        keep = keep & (F.col(end).isNull() | (F.col(tick) < F.col(end)))
    drop = [start] + ([end] if end is not None else [])
    out = joined.filter(keep).drop(*drop)
    return out.withColumnRenamed("_bucket", "tick_bucket") if keep_bucket else out.drop("_bucket")


def carry_forward(keyed: DataFrame, ticks: DataFrame, every: str | int,
                  first_tick: str = "first_tick", tick: str = "tick",
                  per_bucket: int = 16 * TICKS_PER_BUCKET, shares: int = 64) -> DataFrame:
    """Every row of ``keyed`` at every tick of ``ticks`` at or after its
    ``first_tick``: ``tick`` plus the columns of ``keyed``; per-tick columns of
    ``ticks`` are kept.

    The result is far larger than both inputs, so it is never shuffled and its
    tasks are not planned by the size of what they read: each tick bucket is
    dealt over ``shares`` groups of key rows, and the groups over four times the
    shuffle partitions, so that no core waits long for the last task.  Long
    buckets keep the copies of a key row few.

    Within a group the rows of one tick follow each other.  Writers then meet
    the same tick values in long runs and the same few key rows again and
    again, which makes columnar files much smaller, and quicker to write.
    """
    t = ticks.withColumn("_bucket", bucket_of(tick, every, per_bucket))
    last_bucket = t.agg(F.max("_bucket")).scalar()
    first_group = F.col("_bucket") * F.lit(shares)
    parts = 4 * int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    t = (t.withColumn("_group", F.explode(F.sequence(first_group, first_group + F.lit(shares - 1))))
         .drop("_bucket").repartition(parts, "_group"))
    spread = (keyed.withColumn("_share", F.pmod(F.hash(*keyed.columns), F.lit(shares)))
              .withColumn("_bucket", F.explode(F.sequence(
                  bucket_of(first_tick, every, per_bucket), last_bucket, F.lit(1).cast("long"))))
              .withColumn("_group", first_group + F.col("_share")).drop("_bucket", "_share"))
    return (t.join(spread.hint("shuffle_hash"), "_group")
            .filter(F.col(tick) >= F.col(first_tick)).drop(first_tick, "_group"))


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                  every: str | int, per_bucket: int = TICKS_PER_BUCKET) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per key in ``order``.

    Computed in two levels so that no task holds a whole key: a running sum
    within each (key, time bucket), plus the total of the key's earlier
    buckets.
    """
    b = df.withColumn("_bucket", bucket_of(order, every, per_bucket))
    local_w = (Window.partitionBy(*keys, "_bucket").orderBy(order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = b.withColumn("_local", F.sum(value).over(local_w))
    totals = b.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bt"))
    prev_w = (Window.partitionBy(*keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, "_bucket",
                            F.coalesce(F.sum("_bt").over(prev_w), F.lit(0)).alias("_off"))
    return (local.join(offsets, [*keys, "_bucket"])
            .withColumn(out, (F.col("_local") + F.col("_off")).cast("long"))
            .drop("_bucket", "_local", "_off"))


def next_tick(df: DataFrame, keys: Sequence[str], every: str | int, tick: str = "tick",
              out: str = "next_tick", per_bucket: int = TICKS_PER_BUCKET) -> DataFrame:
    """Add the key's next tick with a row (null for its last).

    Two levels, so that no task holds a key's whole series: the next tick
    within the key's time bucket, else the first tick of its next non-empty
    bucket.
    """
    b = df.withColumn("_b", bucket_of(tick, every, per_bucket))
    local = b.withColumn(out, F.lead(tick).over(Window.partitionBy(*keys, "_b").orderBy(tick)))
    firsts = b.groupBy(*keys, "_b").agg(F.min(tick).alias("_first"))
    later = firsts.select(*keys, "_b", F.lead("_first").over(
        Window.partitionBy(*keys).orderBy("_b")).alias("_later"))
    return (local.join(later, [*keys, "_b"])
            .withColumn(out, F.coalesce(F.col(out), F.col("_later")))
            .drop("_b", "_later"))


def first_ticks(counts: DataFrame, keys: Sequence[str], tick: str = "tick") -> DataFrame:
    """``*keys, first_tick``: the earliest tick of each key."""
    return counts.groupBy(*keys).agg(F.min(tick).alias("first_tick"))


def _ordered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    rest = [c for c in df.columns if c not in ("tick", *keys)]
    return df.select("tick", *keys, *rest)


def zero_filled(counts: DataFrame, keys: Sequence[str], every: str | int,
                value: str = "count", ticks: DataFrame | None = None) -> DataFrame:
    """Interval values with every key seen so far present at each later tick,
    0 where it had no row.  ``ticks`` defaults to the ticks of ``counts``.

    Each row of ``counts`` is carried over the ticks up to the key's next row,
    with its value at its own tick and 0 after it.  The counts are computed
    once and kept in the checkpoint folder, as several steps need them.
    """
    counts = cut_lineage(counts)
    ticks = ticks_of(counts) if ticks is None else ticks
    sparse = next_tick(counts.select("tick", *keys, value), keys, every) \
        .withColumnRenamed("tick", "_own")
    sparse = sparse.withColumn("_start", F.col("_own"))
    carried = carry_range(sparse, ticks, every, "_start", "next_tick")
    filled = carried.withColumn(
        value, F.when(F.col("tick") == F.col("_own"), F.col(value)).otherwise(F.lit(0))
        .cast("long")).drop("_own")
    return _ordered(filled, keys)


def snapshot_totals(counts: DataFrame, keys: Sequence[str], every: str | int,
                    value: str = "count", out: str = "total",
                    ticks: DataFrame | None = None, keep_bucket: bool = False) -> DataFrame:
    """At every tick, each key seen so far with the sum of its values up to
    and including that tick.  Totals never fall and keys never leave.

    The running total is taken over the sparse rows (one per key and tick with
    data) and then carried over the ticks up to the key's next row.  Those rows
    are computed once and kept in the checkpoint folder.
    """
    counts = cut_lineage(counts)
    ticks = ticks_of(counts) if ticks is None else ticks
    sparse = counts.select("tick", *keys, F.col(value).alias("_v"))
    totals = running_total(sparse, keys, "tick", "_v", out, every).drop("_v")
    totals = next_tick(totals, keys, every).withColumnRenamed("tick", "_start")
    return _ordered(carry_range(totals, ticks, every, "_start", "next_tick",
                                keep_bucket=keep_bucket), keys)
