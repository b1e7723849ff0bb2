"""Streaming jobs give the batch results, also across a restart."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cyberpulse.plans import counting, hotspots, text
from cyberpulse.sinks.writers import read_changelog
from cyberpulse.sources.tables import table_path
from cyberpulse.streaming import jobs
from tests.oracle import normalize
from tests.streams import folder_of, land, split_table


def _rows(df, cols):
    return normalize(df.select(*cols).toPandas())


def _run_in_two_halves(spark, src_files, start):
    """Run a job over the first half of the files, stop, land the rest and
    restart from the same checkpoint."""
    half = len(src_files) // 2
    land(src_files[:half])
    start().awaitTermination()
    land(src_files[half:])
    start().awaitTermination()


def test_running_type_counts_changelog_equals_batch(spark, odd):
    files = split_table(table_path(odd, "attack_events"), "ingested_at", 4)
    schema = spark.read.parquet(table_path(odd, "attack_events")).schema
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()

    def start():
        events = jobs.read_stream(spark, folder_of(files), schema)
        return jobs.start_running_type_counts(events, out, ckpt)
    _run_in_two_halves(spark, files, start)
    latest = read_changelog(spark, out).select(F.col("key").alias("attack_type"), "count")
    want = counting.attack_type_counts(spark, odd)
    assert _rows(latest, ["attack_type", "count"]) == _rows(want, ["attack_type", "count"])


def test_type_country_changelogs_equal_batch(spark, odd):
    files = split_table(table_path(odd, "attack_events"), "ingested_at", 4)
    schema = spark.read.parquet(table_path(odd, "attack_events")).schema
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()

    def start():
        events = jobs.read_stream(spark, folder_of(files), schema)
        return jobs.start_type_country_counts(events, out, ckpt)
    _run_in_two_halves(spark, files, start)
    want = counting.type_country_counts_job(spark, odd)
    for kind in ("type", "type_country"):
        latest = read_changelog(spark, f"{out}/{kind}")
        assert _rows(latest, ["key", "count"]) == _rows(want.where(F.col("kind") == kind), ["key", "count"])


def test_tumbling_window_changelog_equals_batch(spark, odd):
    files = split_table(table_path(odd, "attack_events"), "ingested_at", 4)
    schema = spark.read.parquet(table_path(odd, "attack_events")).schema
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()

    def start():
        events = jobs.read_stream(spark, folder_of(files), schema)
        return jobs.start_tumbling_counts(events, out, ckpt)
    _run_in_two_halves(spark, files, start)
    log = spark.read.parquet(out)
    latest = (log.groupBy("key", "window_start")
              .agg(F.max_by(F.struct("window_end", "count"), "batch_id").alias("u"))
              .select("window_start", "u.window_end", F.col("key").alias("attack_type"), "u.count"))
    want = counting.tumbling_type_counts(spark, odd)
    assert _rows(latest, want.columns) == _rows(want, want.columns)


def test_word_count_and_letters_stream_equal_batch(spark, sf001):
    files = split_table(table_path(sf001, "text_lines"), "received_at", 3)
    schema = spark.read.parquet(table_path(sf001, "text_lines")).schema
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    _run_in_two_halves(spark, files, lambda: jobs.start_word_count(
        jobs.read_stream(spark, folder_of(files), schema), out, ckpt))
    latest = read_changelog(spark, out).select(F.col("key").alias("word"), "count")
    want = text.word_count_job(spark, sf001)
    assert _rows(latest, ["word", "count"]) == _rows(want, ["word", "count"])

    files = split_table(table_path(sf001, "letter_lines"), "received_at", 3)
    schema = spark.read.parquet(table_path(sf001, "letter_lines")).schema
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    _run_in_two_halves(spark, files, lambda: jobs.start_letter_hopping(
        jobs.read_stream(spark, folder_of(files), schema), out, ckpt))
    log = spark.read.parquet(out)
    latest = (log.groupBy("key", "window_start")
              .agg(F.max_by(F.struct("window_end", "count"), "batch_id").alias("u"))
              .select("window_start", "u.window_end", F.col("key").alias("letter"), "u.count"))
    want = text.letter_hopping_counts_job(spark, sf001)
    assert _rows(latest, want.columns) == _rows(want, want.columns)


def test_closed_ticks_stream_equals_batch(spark, odd):
    files = split_table(table_path(odd, "attack_events"), "ingested_at", 4)
    schema = spark.read.parquet(table_path(odd, "attack_events")).schema
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()

    def start():
        events = jobs.read_stream(spark, folder_of(files), schema)
        return jobs.start_interval_counts(events, out, ckpt, lateness="0 seconds")
    _run_in_two_halves(spark, files, start)
    got = spark.read.parquet(out)
    want = counting.interval_type_counts_job(spark, odd)
    last = want.agg(F.max("tick")).collect()[0][0]
    got = got.select("tick", F.col("key").alias("attack_type"), "count", F.col("value").alias("line"))
    want = want.filter(F.col("tick") < F.lit(last))
    # Only the last interval is still open when the input ends.
    assert _rows(got.filter(F.col("tick") < F.lit(last)), want.columns) == _rows(want, want.columns)


def test_hotspot_stream_equals_batch_on_closed_ticks(spark, sf01):
    files = split_table(table_path(sf01, "attack_events"), "event_ts", 4)
    schema = spark.read.parquet(table_path(sf01, "attack_events")).schema
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    fed = hotspots._fed_cells(spark, sf01)

    def start():
        events = jobs.read_stream(spark, folder_of(files), schema)
        return jobs.start_hotspots(events, fed, out, ckpt, lateness="0 seconds")
    _run_in_two_halves(spark, files, start)
    got = spark.read.parquet(out).select("tick", "position", "cell_lat", "cell_lon", "gscore",
                                         F.col("value").alias("line"))
    want = hotspots.hotspot_job(spark, sf01)
    last = want.agg(F.max("tick")).collect()[0][0]
    want = want.filter(F.col("tick") < F.lit(last))
    got = got.filter(F.col("tick") < F.lit(last))
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_hotspots_lose_no_row_that_is_not_in_the_late_table(spark, sf01):
    from cyberpulse.operators import spatial as G
    from cyberpulse.operators.filters import drop_protocol_noise
    from cyberpulse.streaming import carried
    files = split_table(table_path(sf01, "attack_events"), "ingested_at", 24)
    events = spark.read.parquet(table_path(sf01, "attack_events"))
    split, state, ck1, out, ck2 = (tempfile.mkdtemp() for _ in range(5))
    interval = {"ts": "event_ts", "every": "10 seconds", "lateness": "0 seconds"}

    def start():
        arriving = jobs.read_stream(spark, folder_of(files), events.schema, max_files_per_trigger=1)
        carried.start_late_split(arriving, split, state, ck1, **interval).awaitTermination()
        return jobs.start_hotspots(jobs.read_stream(spark, f"{split}/on_time", events.schema), None, out, ck2, **interval)
    _run_in_two_halves(spark, files, start)
    on_time, late = (spark.read.parquet(f"{split}/{name}").select(events.columns) for name in ("on_time", "late"))
    assert late.count() and on_time.unionAll(late).exceptAll(events).isEmpty()
    assert on_time.count() + late.count() == events.count()
    want = G.ordered_hotspots(G.getis_ord(G.cell_counts(drop_protocol_noise(on_time)), positive_only=True))
    last = want.agg(F.max("tick")).scalar()
    closed = want.where(F.col("tick") < last)
    assert _rows(spark.read.parquet(out).where(F.col("tick") < last), want.columns) == _rows(closed, want.columns)


def test_carried_running_sums_stream_equals_batch(spark, odd):
    from cyberpulse.streaming import carried
    files = split_table(table_path(odd, "count_updates"), "emitted_at", 4)
    schema = spark.read.parquet(table_path(odd, "count_updates")).schema
    out, state, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    raw = tempfile.mkdtemp()

    def start():
        updates = jobs.read_stream(spark, folder_of(files), schema).filter(
            F.col("count_key").isNotNull() & F.col("reported_count").isNotNull())
        queries = carried.start_running_sums(updates, "count_key", "emitted_at",
                                             "reported_count", out, state, ckpt, raw_out=raw,
                                             lateness="0 seconds")
        for q in queries[1:]:
            q.awaitTermination()
        return queries[0]
    _run_in_two_halves(spark, files, start)
    got = spark.read.parquet(out).select("tick", F.col("key").alias("count_key"), "total")
    want = counting.count_update_sums(spark, odd)
    last = want.agg(F.max("tick")).collect()[0][0]
    want = want.filter(F.col("tick") < F.lit(last))
    got = got.filter(F.col("tick") < F.lit(last))
    assert _rows(got, want.columns) == _rows(want, want.columns)
    copied = spark.read.parquet(raw).drop("batch_id")
    assert copied.count() == spark.read.parquet(table_path(odd, "count_updates")).filter(
        F.col("count_key").isNotNull() & F.col("reported_count").isNotNull()).count()


@pytest.mark.parametrize("job,score", [
    (hotspots.hotspot_legacy_job, {}),
    (hotspots.hotspot_legacy_all_cells_job, {"positive_only": False, "n": 2276, "divisor": 2275}),
], ids=["positive", "all"])
def test_carried_legacy_hotspots_stream_equals_batch(spark, sf001, job, score):
    from cyberpulse.streaming import carried
    files = split_table(table_path(sf001, "attack_events"), "event_ts", 4)
    schema = spark.read.parquet(table_path(sf001, "attack_events")).schema
    out, state, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    fed = hotspots._fed_cells(spark, sf001)

    def start():
        events = jobs.read_stream(spark, folder_of(files), schema)
        return carried.start_legacy_hotspots(events, fed, out, state, ckpt, lateness="0 seconds", **score)
    _run_in_two_halves(spark, files, start)
    got = spark.read.parquet(out).select("tick", "position", "cell_lat", "cell_lon", "gscore",
                                         F.col("value").alias("line"))
    want = job(spark, sf001)
    last = want.agg(F.max("tick")).collect()[0][0]
    want = want.filter(F.col("tick") < F.lit(last))
    got = got.filter(F.col("tick") < F.lit(last))
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_carried_type_counts_stream_equal_batch(spark, odd):
    from cyberpulse.streaming import carried
    files = split_table(table_path(odd, "attack_events"), "ingested_at", 4)
    schema = spark.read.parquet(table_path(odd, "attack_events")).schema
    outs = {k: (tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp())
            for k in ("zero", "cumulative")}

    def start_zero():
        events = jobs.read_stream(spark, folder_of(files), schema)
        return carried.start_zero_filled_counts(events, *outs["zero"], lateness="0 seconds")

    def start_cumulative():
        events = jobs.read_stream(spark, folder_of(files), schema)
        return carried.start_cumulative_type_counts(events, *outs["cumulative"], lateness="0 seconds")

    half = len(files) // 2
    land(files[:half])
    start_zero().awaitTermination()
    start_cumulative().awaitTermination()
    land(files[half:])
    start_zero().awaitTermination()
    start_cumulative().awaitTermination()

    for key, job, cols in [
            ("zero", counting.interval_type_counts_zero_filled,
             ["tick", F.col("key").alias("attack_type"), "count"]),
            ("cumulative", counting.cumulative_type_counts,
             ["tick", F.col("key").alias("attack_type"), F.col("total").alias("count")])]:
        got = spark.read.parquet(outs[key][0]).select(*cols)
        want = job(spark, odd)
        last = want.agg(F.max("tick")).collect()[0][0]
        want = want.filter(F.col("tick") < F.lit(last))
        got = got.filter(F.col("tick") < F.lit(last))
        assert _rows(got, want.columns) == _rows(want, want.columns), key
