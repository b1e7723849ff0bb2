"""Live views and alerts give the batch results, also across a restart."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cyberpulse.plans import alerts, counting, hotspots
from cyberpulse.sources.tables import table_path
from cyberpulse.streaming import changelogs, jobs, live
from tests.oracle import normalize
from tests.streams import folder_of, land, split_table


def folders(n):
    return [tempfile.mkdtemp() for _ in range(n)]


def in_two_runs(spark, data, order, start, table="attack_events", parts=4, late_first=False):
    """Run a job over the first half of a table, stop it, and go on with the rest."""
    files = split_table(table_path(data, table), order, parts)
    schema = spark.read.parquet(table_path(data, table)).schema
    steps = [files[:parts // 2], files[parts // 2:]]
    for step in reversed(steps) if late_first else steps:
        land(step)
        start(jobs.read_stream(spark, folder_of(files), schema, 1)).awaitTermination()


def assert_closed_ticks_equal(got, want):
    last = want.agg(F.max("tick")).first()[0]
    want, got = (df.where(F.col("tick") < F.lit(last)).select(want.columns) for df in (want, got))
    assert want.count() and normalize(got.toPandas()) == normalize(want.toPandas())


def test_ip_shares(spark, odd):
    out, checkpoint = folders(2)
    in_two_runs(spark, odd, "ingested_at", lambda e: live.start_ip_tick_share(e, out, checkpoint, lateness="0 seconds"))
    assert_closed_ticks_equal(spark.read.parquet(out), alerts.attacker_ip_tick_share(spark, odd))


def test_hotspot_changes(spark, sf01):
    out, state, checkpoint = folders(3)
    in_two_runs(spark, sf01, "event_ts", lambda e: live.start_hotspot_changes(e, out, state, checkpoint, lateness="0 seconds"))
    assert_closed_ticks_equal(spark.read.parquet(out), alerts.hotspot_changes(spark, sf01))


def test_a_cell_fed_while_running_is_reported_from_the_next_tick_on(spark, sf01):
    out, state, checkpoint = folders(3)
    # Made-up feed: a line every three minutes over the week of the attacks.
    lines = spark.read.parquet(table_path(sf01, "grid_lines")).select(
        "line", (F.timestamp_seconds(F.lit(1_740_960_000) + F.pmod("line_id", F.lit(3360)) * 180)).alias("arrived_at"))
    arriving = tempfile.mkdtemp()
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    lines.orderBy("arrived_at").coalesce(1).write.mode("overwrite").parquet(f"{arriving}/all.parquet")
    spark.conf.unset("spark.sql.parquet.outputTimestampType")
    files = split_table(f"{arriving}/all.parquet", "arrived_at", 4)
    attacks = split_table(table_path(sf01, "attack_events"), "event_ts", 4)
    schema = spark.read.parquet(table_path(sf01, "attack_events")).schema
    for step in (slice(0, 2), slice(2, 4)):
        land(files[step])
        land(attacks[step])
        live.start_growing_grid_hotspots(
            jobs.read_stream(spark, folder_of(attacks), schema, 1), jobs.read_stream(spark, folder_of(files), lines.schema, 1),
            out, state, checkpoint, lateness="0 seconds").awaitTermination()
    got = spark.read.parquet(out).drop("batch_id")
    closed = got.agg(F.max("tick")).first()[0]
    want = hotspots.growing_grid_hotspots(spark.read.parquet(table_path(sf01, "attack_events")), lines)
    want = want.where(F.col("tick") <= F.lit(closed)).select(got.columns)
    assert normalize(got.toPandas()) == normalize(want.toPandas())
    assert got.where("fed_at > timestamp '2025-03-07'").count()


def test_revisions_end_at_the_result_over_all_records(spark, sf01):
    out, state, checkpoint = folders(3)
    in_two_runs(spark, sf01, "ingested_at", lambda e: live.start_hotspot_revisions(e, out, state, checkpoint), parts=6)
    want = hotspots.hotspot_revisions_job(spark, sf01)
    got = spark.read.parquet(f"{out}/changes").select(want.columns)
    closed = got.agg(F.max("published_at")).first()[0]
    want = want.where(F.col("published_at") <= F.lit(closed))
    assert want.where("change = 'rescored'").count() and normalize(got.toPandas()) == normalize(want.toPandas())
    known = spark.read.parquet(table_path(sf01, "attack_events")).where(F.col("ingested_at") < F.lit(closed))
    hot = hotspots.G.getis_ord(hotspots.G.cell_counts(hotspots.drop_protocol_noise(known)), positive_only=True)
    current = spark.read.parquet(*[f"{out}/current/rows/batch_id={b}/part={p}" for p, b in live.PartedTable(spark, f"{out}/current", "").segments()])
    assert normalize(current.select("tick", "cell_lat", "cell_lon", F.round("gscore", 5)).toPandas()) == normalize(
        hot.where(F.col("tick") <= F.lit(closed)).select("tick", "cell_lat", "cell_lon", F.round("gscore", 5)).toPandas())


@pytest.mark.parametrize("late_first", [False, True])
def test_changelog_snapshots_are_corrected_by_late_updates(spark, odd, late_first):
    out, state, checkpoint = folders(3)
    in_two_runs(spark, odd, "emitted_at", lambda u: live.start_changelog_snapshots(
        u.select(F.col("count_key").alias("key"), "batch_id", F.col("update_id").alias("seq"), F.col("reported_count").alias("count")),
        out, state, checkpoint), table="count_updates", late_first=late_first)
    want = counting.changelog_snapshots_job(spark, odd)
    got = live.snapshot_table(spark, out).read().select(
        "snapshot_batch", F.col("key").alias("count_key"), "count", F.col("output_batch").alias("batch_id"))
    assert normalize(got.toPandas()) == normalize(want.toPandas())


def test_cumulative_cell_counts(spark, sf001):
    from cyberpulse.streaming import carried
    out, state, checkpoint = folders(3)
    in_two_runs(spark, sf001, "event_ts", lambda e: carried.start_cumulative_cell_counts(e, out, state, checkpoint, lateness="0 seconds"))
    want = hotspots.cumulative_cell_counts(spark, sf001).select(
        "tick", F.concat_ws("##", "cell_lat", "cell_lon").alias("key"), F.col("count").alias("total"))
    assert_closed_ticks_equal(spark.read.parquet(out), want)


def test_counts_are_read_back_from_the_snapshot_on(spark):
    log, snapshots = folders(2)

    def publish(batch_id, *pairs):
        spark.createDataFrame(pairs, "key string, count long").write.parquet(f"{log}/batch_id={batch_id}")

    def current():
        return sorted(map(tuple, changelogs.read_current_counts(spark, log, snapshots).collect()))

    publish(0, ("a", 1), ("b", 1), ("c", 1))
    publish(1, ("a", 2), ("b", None))
    assert current() == [("a", 2, 1), ("c", 1, 0)]
    changelogs.take_snapshot(spark, log, snapshots)
    # Batches that a snapshot covers are no longer read.
    spark.createDataFrame([("a", 99)], "key string, count long").write.mode("append").parquet(f"{log}/batch_id=1")
    publish(2, ("b", 5), ("c", None))
    assert current() == [("a", 2, 1), ("b", 5, 2)]
    changelogs.take_snapshot(spark, log, snapshots)
    changelogs.take_snapshot(spark, log, snapshots)
    assert current() == [("a", 2, 1), ("b", 5, 2)]
