"""Streaming tick jobs whose output carries keys across ticks.

Structured Streaming emits a key only in a batch where it has data, but these
jobs re-emit every key seen so far at every tick.  They run as a windowed
aggregate in ``append`` mode (each interval arrives once, after it closes)
followed by a finisher in ``foreachBatch`` that

1. reads the carried table written by the previous batch (one row per key),
2. merges the batch's closed intervals into it,
3. emits every carried key at each tick closed in this batch, and
4. writes the new carried table under this batch id.

Both writes are keyed by batch id and replace their folder, so a retried
batch recomputes the same output from the same previous table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cyberpulse.functions.columns import interval_end
from cyberpulse.operators import spatial as G
from cyberpulse.operators.activity import carry_records
from cyberpulse.operators.filters import drop_protocol_noise, in_box, positive_hotspots
from cyberpulse.operators.ticks import carry_forward, carry_range, next_tick, running_total
from cyberpulse.schemas import NYC_BOX, Box
from cyberpulse.sinks.writers import tee_raw
from cyberpulse.streaming.jobs import closed_intervals
from cyberpulse.streaming.parted import PartedTable, bucket


def previous(spark: SparkSession, folder: str, batch_id: int, schema) -> DataFrame:
    """The carried table written by the latest earlier batch, or an empty one."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("batch_id="):
                ids.append(int(name.split("=", 1)[1]))
    earlier = [i for i in ids if i < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch_id={max(earlier)}")


def carry_over(prev: DataFrame, state: str, batch_id: int) -> None:
    """A batch that closed no tick keeps the previous table as its own."""
    prev.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")


def run_batches(stream: DataFrame, checkpoint: str, finish: Callable[[DataFrame, int], None],
                trigger: dict | None) -> StreamingQuery:
    """Run ``finish`` on every micro-batch, computed once."""
    def once(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            finish(batch, batch_id)
        finally:
            batch.unpersist()

    return (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(once).trigger(**(trigger or {"availableNow": True})).start())


def start_carried(stream: DataFrame, state: str, checkpoint: str, finish: Callable[[DataFrame, int], None],
           trigger: dict | None) -> StreamingQuery:
    """Run ``finish`` on every micro-batch, computed once.

    Of the carried tables that this run writes, the last two stay: the newest,
    and the one that a repeated batch starts from.
    """
    written: list[int] = []

    def keep_two(batch: DataFrame, batch_id: int) -> None:
        finish(batch, batch_id)
        written.append(batch_id)
        while len(written) > 2:
            context = batch.sparkSession.sparkContext
            old = context._jvm.org.apache.hadoop.fs.Path(f"{state}/batch_id={written.pop(0)}")
            old.getFileSystem(context._jsc.hadoopConfiguration()).delete(old, True)

    return run_batches(stream, checkpoint, keep_two, trigger)


def start_late_split(records: DataFrame, out: str, state: str, checkpoint: str,
                     *, ts: str, every: str, lateness: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Set aside the rows that come after their interval has closed.

    ``out/late`` holds rows whose interval ended ``lateness`` or more before the
    newest time of earlier batches, ``out/on_time`` all others, so that together
    they are the input.  A tick job with the same settings that reads
    ``out/on_time`` as its stream, in whole batches, drops none of its rows;
    the late ones stay at hand for a restatement.
    """
    def finish(batch: DataFrame, batch_id: int) -> None:
        before = previous(batch.sparkSession, state, batch_id, "newest timestamp")
        closed = before.agg(F.max("newest") - F.expr(f"INTERVAL {lateness}")).scalar()
        late = F.coalesce(interval_end(ts, every) <= closed, F.lit(False))
        for name, rows in (("on_time", batch.where(~late)), ("late", batch.where(late))):
            rows.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")
        (before.union(batch.select(ts)).agg(F.max("newest").alias("newest"))
         .write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}"))

    return start_carried(records, state, checkpoint, finish, trigger)


FIRST_FIELDS = ["first_seen", "event_id", "attack_type", "attack_subtype", "timestamp", "country", "city"]
FIRST_SCHEMA = ("latitude double, longitude double, first_seen timestamp, event_id long, "
                "attack_type string, attack_subtype string, timestamp string, country string, "
                "city string, first_tick timestamp")


def first_record(ts: str, seq: str) -> Column:
    """The first record of a group of attacks, as a struct of ``FIRST_FIELDS``."""
    return F.min(F.struct(F.col(ts).alias("first_seen"), F.col(seq).alias("event_id"), "attack_type", "attack_subtype",
                          "timestamp", F.col("country_target").alias("country"), F.col("city_target").alias("city")))


def keep_first_records(table: PartedTable, batch_id: int, seen: DataFrame, buckets: int) -> DataFrame:
    """Merge the locations of ``seen`` into the table of first records, and return
    those of the buckets that they belong to.  Other buckets are not touched."""
    def combine(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("part", "latitude", "longitude").agg(F.min(F.struct(*FIRST_FIELDS, "first_tick")).alias("r"))
                .select("part", "latitude", "longitude", "r.*"))
    return table.merge(batch_id, seen.withColumn("part", bucket(["latitude", "longitude"], buckets)), combine)


def start_activity_snapshots(records: DataFrame, out: str, state: str, checkpoint: str,
                             *, every: str = "10 seconds", ts: str = "ingested_at",
                             seq: str = "event_id", lateness: str, buckets: int = 256,
                             trigger: dict | None = None) -> StreamingQuery:
    """Every tick, re-publish the first record of every location seen so far
    as JSON keyed by the tick's epoch milliseconds.

    The first records are kept in ``buckets`` parts, of which a batch writes only
    those that its locations belong to.
    """
    per_tick = closed_intervals(drop_protocol_noise(records), ts, every, lateness,
                                ["latitude", "longitude"], first_record(ts, seq).alias("r"))
    table = PartedTable(records.sparkSession, state, FIRST_SCHEMA)

    def finish(batch: DataFrame, batch_id: int) -> None:
        keep_first_records(table, batch_id, batch.select("latitude", "longitude", "r.*", F.col("tick").alias("first_tick")), buckets)
        ticks = batch.select("tick").distinct()
        carry_records(table.read(), ticks, every).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return run_batches(per_tick, checkpoint, finish, trigger)


TOTALS_SCHEMA = "key string, total long"


def start_running_sums(counts: DataFrame, key: str, ts: str, value: str, out: str, state: str,
                       checkpoint: str, *, raw_out: str | None = None, raw_checkpoint: str | None = None,
                       every: str = "3600 milliseconds", lateness: str,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Sum incoming values per key and publish every key's total at each
    tick; with ``raw_out`` the unchanged input is also copied to a second sink."""
    sums = closed_intervals(counts.withColumnRenamed(key, "key"), ts, every, lateness, ["key"],
                            F.sum(value).alias("v"))

    def finish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = previous(spark, state, batch_id, TOTALS_SCHEMA)
        if batch.isEmpty():
            carry_over(prev, state, batch_id)
            return
        ticks = batch.select("tick").distinct()
        first = ticks.agg(F.min("tick")).scalar()
        # Every carried key enters the batch at its first tick with its total
        # so far; keys with data add their sums on top.
        seeds = prev.select(F.lit(None).cast("timestamp").alias("tick"), "key",
                            F.col("total").alias("v")).withColumn("tick", first)
        sums_in = (batch.select("tick", "key", "v").unionByName(seeds)
                   .groupBy("tick", "key").agg(F.sum("v").alias("v")))
        rows = running_total(sums_in, ["key"], "tick", "v", "total", every).drop("v")
        rows = next_tick(rows, ["key"], every).withColumnRenamed("tick", "_start")
        carried = carry_range(rows, ticks, every, "_start", "next_tick")
        carried.select("tick", "key", "total").write.mode("overwrite") \
            .parquet(f"{out}/batch_id={batch_id}")
        latest = rows.filter(F.col("next_tick").isNull()).select("key", "total")
        latest.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")

    queries = [start_carried(sums, state, checkpoint, finish, trigger)]
    if raw_out:
        queries.append(tee_raw(counts, raw_out, raw_checkpoint or f"{checkpoint}-raw", trigger))
    return queries


CELLS_SCHEMA = "cell_lat int, cell_lon int, D long"


def start_legacy_hotspots(records: DataFrame, fed_cells: DataFrame, out: str, state: str,
                          checkpoint: str, *, ts: str = "event_ts", every: str = "10 seconds",
                          box: Box = NYC_BOX, n: int = 2200, divisor: int = 2200,
                          positive_only: bool = True, lateness: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """The as-coded hot-spot score per closed tick, with all-time diagonal
    sums kept in a carried table (at most one row per box cell) across ticks
    and restarts; positive fed cells are published in ascending order.
    Without ``positive_only``, every fed cell is published at every tick."""
    cells = (G.with_cells(drop_protocol_noise(records).select(ts, "latitude", "longitude"))
             .filter(in_box("cell_lat", "cell_lon", box))
             .select(ts, "cell_lat", "cell_lon"))
    cells = closed_intervals(cells, ts, every, lateness, ["cell_lat", "cell_lon"],
                             F.count(F.lit(1)).alias("count"))

    def finish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = previous(spark, state, batch_id, CELLS_SCHEMA)
        if batch.isEmpty():
            carry_over(prev, state, batch_id)
            return
        moments = G.tick_moments(batch).select("tick", F.col("total").alias("S"))
        first = moments.agg(F.min("tick")).scalar()
        if not positive_only:
            prev = prev.unionByName(fed_cells.select("cell_lat", "cell_lon", F.lit(0).cast("long").alias("D")))
        seed = prev.select(F.lit(None).cast("timestamp").alias("tick"), "cell_lat", "cell_lon",
                           F.col("D").alias("d")).withColumn("tick", first)
        d = G.diagonal_increments(batch, box).unionByName(seed) \
            .groupBy("tick", "cell_lat", "cell_lon").agg(F.sum("d").alias("d"))
        totals = G.carried_diagonal_totals(d, moments, every)
        scores = totals.select("tick", "cell_lat", "cell_lon", "tick_bucket",
                               G.legacy_score(F.col("D"), F.col("S"), n, divisor).alias("gscore"))
        ordered = G.ordered_hotspots(G.fed_cells_only(
            positive_hotspots(scores) if positive_only else scores, fed_cells))
        ordered.select("tick", "position", "cell_lat", "cell_lon", "gscore",
                       G.cell_label("cell_lat", "cell_lon").alias("key"),
                       G.score_line().alias("value")) \
            .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        last = totals.groupBy("cell_lat", "cell_lon").agg(F.max("D").alias("D"))
        last.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")

    return start_carried(cells, state, checkpoint, finish, trigger)


def start_cumulative_type_counts(records: DataFrame, out: str, state: str, checkpoint: str,
                                 *, every: str = "3 seconds", ts: str = "ingested_at",
                                 lateness: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """All-time count of every known noise-free type at each tick."""
    rows = drop_protocol_noise(records).select(ts, "attack_type", F.lit(1).alias("one"))
    return start_running_sums(rows, "attack_type", ts, "one", out, state, checkpoint,
                              every=every, lateness=lateness, trigger=trigger)[0]


def start_cumulative_cell_counts(records: DataFrame, out: str, state: str, checkpoint: str, *, every: str = "10 seconds",
                                 ts: str = "event_ts", lateness: str, box: Box = NYC_BOX,
                                 trigger: dict | None = None) -> StreamingQuery:
    """All-time count of every box cell attacked so far at each tick, keyed by its label."""
    rows = G.box_attacks(drop_protocol_noise(records), box).select(ts, "coords", F.lit(1).alias("one"))
    return start_running_sums(rows, "coords", ts, "one", out, state, checkpoint,
                              every=every, lateness=lateness, trigger=trigger)[0]


SEEN_SCHEMA = "attack_type string, first_tick timestamp"


def start_zero_filled_counts(records: DataFrame, out: str, state: str, checkpoint: str,
                             *, every: str = "10 seconds", ts: str = "ingested_at",
                             lateness: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Per closed tick, the count of every type seen so far, 0 when silent,
    published as ``type##count`` lines; the set of seen types is carried
    across ticks and restarts."""
    counts = closed_intervals(drop_protocol_noise(records).select(ts, "attack_type"), ts, every,
                              lateness, ["attack_type"], F.count(F.lit(1)).alias("count"))

    def finish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = previous(spark, state, batch_id, SEEN_SCHEMA)
        if batch.isEmpty():
            carry_over(prev, state, batch_id)
            return
        seen = (prev.unionByName(batch.groupBy("attack_type")
                                 .agg(F.min("tick").alias("first_tick")))
                .groupBy("attack_type").agg(F.min("first_tick").alias("first_tick")))
        seen.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")
        seen = spark.read.parquet(f"{state}/batch_id={batch_id}")
        ticks = batch.select("tick").distinct()
        filled = (carry_forward(seen, ticks, every)
                  .join(batch, ["tick", "attack_type"], "left")
                  .select("tick", "attack_type",
                          F.coalesce("count", F.lit(0)).cast("long").alias("count")))
        filled.select("tick", F.col("attack_type").alias("key"), "count",
                      F.concat_ws("##", "attack_type", F.col("count").cast("string"))
                      .alias("value")) \
            .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return start_carried(counts, state, checkpoint, finish, trigger)
