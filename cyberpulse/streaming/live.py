"""Live views and alerts: what changed since the last tick, who attacks most, which
locations are under attack now, and hot spots that late records or a growing grid
correct.

Each job emits a tick once, when its interval closes, and keeps what it needs for the
next one in small tables, so that a restart goes on where the last run ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cyberpulse.functions.columns import interval_end, parse_grid_cell, tick_millis
from cyberpulse.operators import spatial as G
from cyberpulse.operators.changelogs import changelog_snapshots
from cyberpulse.operators.filters import drop_protocol_noise, in_box
from cyberpulse.operators.hotspot_changes import changes_between_ticks, hotspot_revisions
from cyberpulse.operators.recent import rank_recent, recent_activity
from cyberpulse.plans.alerts import shares_of_ticks
from cyberpulse.schemas import NYC_BOX, Box
from cyberpulse.sinks.writers import json_value, stream_to
from cyberpulse.streaming.carried import (FIRST_SCHEMA, carry_over, first_record, keep_first_records, previous, run_batches,
                                          start_carried)
from cyberpulse.streaming.jobs import closed_intervals
from cyberpulse.streaming.parted import PartedTable

CELL = ["cell_lat", "cell_lon"]


def _cells(records: DataFrame, box: Box, *times: str) -> DataFrame:
    """The box cells of noise-free attacks, with their times."""
    return (G.with_cells(drop_protocol_noise(records).select(*times, "latitude", "longitude"))
            .where(in_box(*CELL, box)).select(*times, *CELL))


def start_ip_tick_share(records: DataFrame, out: str, checkpoint: str, *, ts: str = "ingested_at", every: str = "10 seconds",
                        lateness: str, trigger: dict | None = None) -> StreamingQuery:
    """Each attacker address's share of the attacks of every closed interval."""
    counts = closed_intervals(drop_protocol_noise(records).select(ts, "attacker_ip"), ts, every, lateness, ["attacker_ip"],
                              F.count(F.lit(1)).alias("count"))
    return stream_to(counts, out, checkpoint, "append", to_records=shares_of_ticks, trigger=trigger)


def start_hotspot_changes(records: DataFrame, out: str, state: str, checkpoint: str, *, ts: str = "event_ts",
                          every: str = "10 seconds", lateness: str, box: Box = NYC_BOX,
                          trigger: dict | None = None) -> StreamingQuery:
    """The cells that became or stopped being hot spots since the tick before.

    ``state`` keeps the hot cells of the last tick, at most one row for each box cell.
    """
    counts = closed_intervals(_cells(records, box, ts), ts, every, lateness, CELL, F.count(F.lit(1)).alias("count"))

    def finish(batch: DataFrame, batch_id: int) -> None:
        before = previous(batch.sparkSession, state, batch_id, "tick timestamp, cell_lat int, cell_lon int, gscore double")
        if batch.isEmpty():
            carry_over(before, state, batch_id)
            return
        first, last = batch.agg(F.min("tick"), F.max("tick")).first()
        hot = G.getis_ord(batch, box, positive_only=True).persist()
        ticks = batch.select("tick").union(before.select("tick")).distinct()
        changes = changes_between_ticks(hot.unionByName(before), ticks, every).where(F.col("tick") >= F.lit(first))
        changes.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        hot.where(F.col("tick") == F.lit(last)).write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")
        hot.unpersist()

    return start_carried(counts, state, checkpoint, finish, trigger)


def start_growing_grid_hotspots(records: DataFrame, grid_lines: DataFrame, out: str, state: str, checkpoint: str, *,
                                ts: str = "event_ts", fed_ts: str = "arrived_at", every: str = "10 seconds", lateness: str,
                                box: Box = NYC_BOX, trigger: dict | None = None) -> StreamingQuery:
    """Hot spots of the cells that the grid feed has named so far, from two live inputs.

    A tick closes when both inputs have passed it, so a cell is reported from the
    tick after its first line on, whichever input is read faster.  A grid feed that
    has fallen silent for good holds the ticks back unless the session sets
    ``spark.sql.streaming.multipleWatermarkPolicy`` to ``max``.  ``state`` keeps the fed
    cells, at most one row for each box cell.
    """
    lat, lon = parse_grid_cell("line")
    fed = grid_lines.select(F.col(fed_ts).alias("at"), lat.alias("cell_lat"), lon.alias("cell_lon")).where(in_box(*CELL, box))
    attacks = _cells(records.withColumnRenamed(ts, "at"), box, "at")
    both = (attacks.withColumn("attack", F.lit(1)).withWatermark("at", lateness)
            .union(fed.withColumn("attack", F.lit(0)).withWatermark("at", lateness)))
    counts = (both.groupBy(F.window("at", every).alias("w"), *CELL)
              .agg(F.sum("attack").alias("count"), F.min(F.when(F.col("attack") == 0, F.col("at"))).alias("fed_at"))
              .select(F.col("w.end").alias("tick"), *CELL, "count", "fed_at"))

    def finish(batch: DataFrame, batch_id: int) -> None:
        known = previous(batch.sparkSession, state, batch_id, "cell_lat int, cell_lon int, fed_at timestamp")
        now = (known.unionByName(batch.where("fed_at is not null").select(*CELL, "fed_at"))
               .groupBy(*CELL).agg(F.min("fed_at").alias("fed_at")))
        now.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")
        now = batch.sparkSession.read.parquet(f"{state}/batch_id={batch_id}")
        hot = G.getis_ord(batch.where("count > 0"), box, positive_only=True)
        G.hotspots_of_fed_cells(hot, now).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return start_carried(counts, state, checkpoint, finish, trigger)


RANKING_SCHEMA = ("tick long, latitude double, longitude double, last_us long, last_seq long, attack_type string, "
                  "attack_subtype string, country string, city string")


def start_recent_activity(records: DataFrame, out: str, state: str, checkpoint: str, *, n: int = 100,
                          ts: str = "ingested_at", seq: str = "event_id", every: str = "10 seconds", lateness: str,
                          buckets: int = 256, trigger: dict | None = None) -> StreamingQuery:
    """The ``n`` most recently attacked locations of every closed tick, with how many
    were attacked for the first time, also as JSON ``record`` keyed by the tick.

    ``state/ranking`` keeps the last tick's ``n`` locations.  ``state/firsts`` keeps each
    location's first record in ``buckets`` parts, of which a batch reads and writes only
    those of its own locations.
    """
    last = F.max(F.struct(F.unix_micros(ts).alias("last_us"), F.col(seq).alias("last_seq")))
    per_tick = closed_intervals(drop_protocol_noise(records), ts, every, lateness, ["latitude", "longitude"],
                                first_record(ts, seq).alias("r"), last.alias("a"))
    firsts, ranking = PartedTable(records.sparkSession, f"{state}/firsts", FIRST_SCHEMA), f"{state}/ranking"
    fields = ["latitude", "longitude", "attack_type", "attack_subtype", "country", "city"]

    def finish(batch: DataFrame, batch_id: int) -> None:
        before = previous(batch.sparkSession, ranking, batch_id, RANKING_SCHEMA)
        if batch.isEmpty():
            carry_over(before, ranking, batch_id)
            return
        first, latest = batch.agg(F.min("tick"), F.max("tick")).first()
        seen = keep_first_records(firsts, batch_id, batch.select("latitude", "longitude", "r.*", F.col("tick").alias("first_tick")), buckets)
        new = (seen.where(F.col("first_tick") >= F.lit(first)).groupBy(F.col("first_tick").alias("tick"))
               .agg(F.count(F.lit(1)).alias("new_locations")))
        rows = batch.select(F.unix_micros("tick").alias("tick"), "latitude", "longitude", "a.*")
        # The last ranking stands for all earlier ticks; its own tick is not emitted again.
        ranked = (rank_recent(rows.unionByName(before.select(*rows.columns)), every, n)
                  .where(F.col("tick") >= F.unix_micros(F.lit(first))).persist())
        known = seen.select(*fields).union(before.select(*fields)).dropDuplicates(["latitude", "longitude"])
        view = recent_activity(ranked, known, new)
        view.withColumn("record", json_value(view, ["attack_type", "attack_subtype", "timestamp", *fields[:2], "country", "city"])) \
            .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        kept = ranked.where(F.col("tick") == F.unix_micros(F.lit(latest))).withColumn("last_seq", (-F.col("rank")).cast("long"))
        kept.join(known, ["latitude", "longitude"]).select(*before.columns).write.mode("overwrite").parquet(f"{ranking}/batch_id={batch_id}")
        ranked.unpersist()

    return start_carried(per_tick, ranking, checkpoint, finish, trigger)


def start_hotspot_revisions(records: DataFrame, out: str, state: str, checkpoint: str, *, event_ts: str = "event_ts",
                            arrival_ts: str = "ingested_at", every: str = "10 seconds", publish: str = "1 hour",
                            lateness: str = "0 seconds", box: Box = NYC_BOX,
                            trigger: dict | None = None) -> StreamingQuery:
    """Publish hot spots once per ``publish`` interval, and correct earlier ticks where
    records came in late.  No record is too late.

    ``out/changes`` holds what each publication added, withdrew and rescored, and
    ``out/current`` the hot spots with all of it applied, by UTC day.  ``state/counts``
    keeps the cell counts by day; only days with due ticks are read again.
    """
    spark = records.sparkSession
    counts = PartedTable(spark, f"{state}/counts", "tick timestamp, cell_lat int, cell_lon int, published_at timestamp, count long")
    current = PartedTable(spark, f"{out}/current", "tick timestamp, cell_lat int, cell_lon int, published_at timestamp, change string, gscore double")
    horizon = f"{state}/horizon"
    attacks = _cells(records, box, event_ts, arrival_ts).withColumn("event_tick", interval_end(event_ts, every))
    arrived = closed_intervals(attacks.select(arrival_ts, "event_tick", *CELL), arrival_ts, publish, lateness,
                               ["event_tick", *CELL], F.count(F.lit(1)).alias("count"))
    day = F.date_format("tick", "yyyy-MM-dd").alias("part")

    def latest(rows: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct("published_at", "change", "gscore"), "published_at")
        return (rows.groupBy("part", "tick", *CELL).agg(newest.alias("u")).select("part", "tick", *CELL, "u.*")
                .where("change <> 'withdrawn'"))

    def finish(batch: DataFrame, batch_id: int) -> None:
        before = previous(spark, horizon, batch_id, "until timestamp, day string")
        if batch.isEmpty():
            carry_over(before, horizon, batch_id)
            return
        until = batch.agg(F.max("tick")).first()[0]
        since, since_day = before.first() or (None, "")
        due_at = interval_end(F.col("event_tick") - F.expr("INTERVAL 1 MICROSECOND"), publish)
        rows = batch.select(F.col("event_tick").alias("tick"), *CELL, F.greatest("tick", due_at).alias("published_at"), "count")
        counts.append(batch_id, rows.select("*", day))
        # Ticks ahead of their arrival wait in the days from the last publication on.
        touched = {part for part, written in counts.segments() if written == batch_id or part >= since_day}
        stored = counts.read([s for s in counts.segments() if s[0] in touched]).where(F.col("published_at") <= F.lit(until))
        fresh = F.lit(True) if since is None else F.col("published_at") > F.lit(since)
        due = stored.join(stored.where(fresh).select("tick").distinct(), "tick", "left_semi")
        changes = hotspot_revisions(due.drop("part", "batch_id"), box).where(fresh)
        path = f"{out}/changes/batch_id={batch_id}"
        changes.write.mode("overwrite").parquet(path)
        current.merge(batch_id, spark.read.parquet(path).select("tick", *CELL, "published_at", "change", "gscore", day), latest)
        (spark.range(1).select(F.lit(until).alias("until"), F.date_format(F.lit(until), "yyyy-MM-dd").alias("day"))
         .write.mode("overwrite").parquet(f"{horizon}/batch_id={batch_id}"))

    return start_carried(arrived, horizon, checkpoint, finish, trigger)


UPDATE_SCHEMA = "key string, output_batch long, seq long, count long"


def start_changelog_snapshots(updates: DataFrame, out: str, state: str, checkpoint: str, *, batches: int = 8640,
                              trigger: dict | None = None) -> StreamingQuery:
    """Keep a snapshot of a count changelog for every ``batches`` output batches.

    ``updates`` holds ``key``, ``batch_id``, ``seq`` and ``count``.  An update that comes
    late corrects the snapshots from its period on; earlier ones are left alone.  Read
    the snapshots with ``snapshot_table(spark, out).read()``.
    """
    spark = updates.sparkSession
    last, snapshots = PartedTable(spark, state, UPDATE_SCHEMA), snapshot_table(spark, out)

    def newest(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("part", "key").agg(F.max(F.struct("output_batch", "seq", "count")).alias("u"))
                .select("part", "key", "u.*"))

    def finish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("key").isNotNull()).select("key", F.col("batch_id").alias("output_batch"), "seq", "count")
        period = F.floor(F.col("output_batch") / batches).cast("string")
        last.merge(batch_id, rows.withColumn("part", period), newest)
        touched = [int(part) for part, written in last.segments() if written == batch_id]
        if not touched:
            return
        old = snapshots.segments(before=batch_id)
        base = max((int(part) for part, _ in old if int(part) < min(touched)), default=None)
        carried = snapshots.read([s for s in old if s[0] == str(base)]).select(
            "key", "output_batch", F.lit(None).cast("long").alias("seq"), "count")
        recent = last.read([s for s in last.segments() if int(s[0]) >= min(touched)]).select(
            "key", "output_batch", "seq", "count")
        taken = changelog_snapshots(recent.unionByName(carried).withColumnRenamed("output_batch", "batch_id"), batches)
        snapshots.write(batch_id, taken.withColumnRenamed("batch_id", "output_batch").withColumn(
            "part", F.floor(F.col("snapshot_batch") / batches).cast("string")).where(F.col("part").cast("long") >= min(touched)),
            [s for s in old if int(s[0]) >= min(touched)])

    return run_batches(updates, checkpoint, finish, trigger)


def snapshot_table(spark: SparkSession, out: str) -> PartedTable:
    """Snapshots of a changelog by period: each key's count after ``snapshot_batch``."""
    return PartedTable(spark, out, "snapshot_batch long, key string, count long, output_batch long")
