"""Each sink is written and read back."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from cyberpulse.sinks import writers as W
from cyberpulse.sources.tables import table_path
from cyberpulse.streaming import jobs
from tests.streams import folder_of, land, split_table


def test_keyed_json_and_delimited_round_trip(spark):
    df = spark.createDataFrame([("DDOS", 3, None), ("MALWARE", 5, "x")],
                               "attack_type string, count long, note string")
    path = tempfile.mkdtemp() + "/json"
    W.write_json_records(df, "attack_type", ["attack_type", "count", "note"], path)
    back = {r["key"]: json.loads(r["value"]) for r in spark.read.parquet(path).collect()}
    assert back["DDOS"] == {"attack_type": "DDOS", "count": 3, "note": None}
    path = tempfile.mkdtemp() + "/lines"
    W.write_delimited(df, "attack_type", ["attack_type", "count"], path)
    assert sorted(r["value"] for r in spark.read.parquet(path).collect()) == ["DDOS##3",
                                                                              "MALWARE##5"]


def test_staged_table_reads_back(spark):
    df = spark.range(10).withColumn("y", F.col("id") * 2)
    staged = W.stage_table(df, tempfile.mkdtemp() + "/staged")
    assert sorted(r["y"] for r in staged.collect()) == [2 * i for i in range(10)]


def test_changelog_latest_value_and_tombstone(spark):
    path = tempfile.mkdtemp() + "/log"
    rows = [("A", 1, 0), ("A", 4, 2), ("B", 2, 1), ("B", None, 3), ("C", 7, 0)]
    spark.createDataFrame(rows, "key string, count long, batch_id long").write.parquet(path)
    latest = {r["key"]: r["count"] for r in W.read_changelog(spark, path).collect()}
    assert latest == {"A": 4, "C": 7}


def test_print_stream_and_raw_tee(spark, sf001):
    files = split_table(table_path(sf001, "letter_lines"), "received_at", 2)
    land(files)
    schema = spark.read.parquet(table_path(sf001, "letter_lines")).schema
    lines = jobs.read_stream(spark, folder_of(files), schema)
    q = W.print_stream(lines.select("line"), num_rows=2, trigger={"availableNow": True})
    q.awaitTermination()
    assert q.lastProgress["numInputRows"] >= 0
    raw = tempfile.mkdtemp()
    W.tee_raw(lines, raw, tempfile.mkdtemp()).awaitTermination()
    assert spark.read.parquet(raw).count() == spark.read.parquet(table_path(sf001,
                                                                          "letter_lines")).count()
