"""The attack history and window counts stay right under repeated, late and failed loads."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cyberpulse.plans import counting, text
from cyberpulse.sources.tables import table_path
from cyberpulse.streaming import history, jobs
from cyberpulse.streaming.parted import PartedTable, bucket
from tests.oracle import normalize
from tests.streams import folder_of, land, split_table


def rows(df, columns):
    return normalize(df.select(*columns).toPandas())


def test_window_counts_lose_no_late_row(spark, odd):
    events, letters = (spark.read.parquet(table_path(odd, t)).schema for t in ("attack_events", "letter_lines"))
    files = split_table(table_path(odd, "attack_events"), "event_id", 3)
    out, checkpoint = tempfile.mkdtemp(), tempfile.mkdtemp()
    for step in (files[1:], files[:1]):
        land(step)
        history.start_window_counts(jobs.read_stream(spark, folder_of(files), events), "attack_type", "event_ts", out, checkpoint,
                                    size="100 seconds").awaitTermination()
    want = counting.tumbling_type_counts(spark, odd)
    got = history.window_table(spark, out).read().withColumnRenamed("key", "attack_type")
    assert rows(got, want.columns) == rows(want, want.columns)

    files = split_table(table_path(odd, "letter_lines"), "line_id", 2)
    out, checkpoint = tempfile.mkdtemp(), tempfile.mkdtemp()
    for step in (files[1:], files[:1]):
        land(step)
        lines = jobs.read_stream(spark, folder_of(files), letters).withColumn("letter", text.line_field("line", 2))
        history.start_window_counts(lines, "letter", "received_at", out, checkpoint, size="10 seconds", slide="1 second").awaitTermination()
    want = text.letter_hopping_counts_job(spark, odd)
    got = history.window_table(spark, out).read().withColumnRenamed("key", "letter")
    assert rows(got, want.columns) == rows(want, want.columns)


def test_a_batch_writes_only_the_parts_it_touches(spark):
    table = PartedTable(spark, tempfile.mkdtemp(), "name string, n long")

    def rows_of(*pairs):
        return spark.createDataFrame(pairs, "name string, n long").withColumn("part", bucket(["name"], 8))

    def add(both):
        return both.groupBy("part", "name").agg(F.sum("n").alias("n"))

    table.merge(0, rows_of(*[(str(i), 1) for i in range(40)]), add)
    before = set(table.segments())
    table.merge(1, rows_of(("7", 5)), add)
    assert len(set(table.segments()) - before) == 1 and len(table.segments()) == len(before) == 8
    # A batch that repeats starts from the table before it.
    table.merge(1, rows_of(("7", 5)), add)
    assert {r.name: r.n for r in table.read().collect()} == {str(i): 6 if i == 7 else 1 for i in range(40)}
    table.append(2, rows_of(("x", 1)))
    table.append(3, rows_of(("x", 1)), most=2)
    assert table.read().where("name = 'x'").count() == 2 and table.read().count() == 42


def test_an_unfinished_batch_is_not_read(spark):
    table = PartedTable(spark, tempfile.mkdtemp(), "n long")
    one = spark.createDataFrame([(1, "a")], "n long, part string")
    table.write(0, one)
    one.write.partitionBy("part").parquet(f"{table.folder}/rows/batch_id=1")
    assert table.read().count() == 1
    table.write(1, one)
    assert table.read().count() == 2
