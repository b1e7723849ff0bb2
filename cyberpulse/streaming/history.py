"""The attack history, loaded step by step, and counts that accept late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cyberpulse.plans.ingest import FEED_POSITION
from cyberpulse.schemas import FIELD_NAMES, MESSAGE_FIELDS
from cyberpulse.sources.feed import parse_messages
from cyberpulse.streaming.carried import run_batches
from cyberpulse.streaming.parted import PartedTable

FEED_COLUMNS = "msg_partition int, msg_offset long, received_at timestamp"
HISTORY_COLUMNS = FEED_COLUMNS + ", " + ", ".join(f"`{n}` {t.simpleString()}" for n, t in MESSAGE_FIELDS)
POSITION = ["received_at", *FEED_POSITION]


def history_table(spark: SparkSession, out: str) -> PartedTable:
    """The attacks by UTC day of arrival, each with the hash of its message."""
    return PartedTable(spark, f"{out}/attacks", f"{HISTORY_COLUMNS}, message binary")


def quarantine_table(spark: SparkSession, out: str) -> PartedTable:
    """The records that don't decode, by UTC day of arrival, with the ``reason``."""
    return PartedTable(spark, f"{out}/quarantine", f"{FEED_COLUMNS}, msg_value string, reason string")


def read_history(spark: SparkSession, out: str) -> DataFrame:
    """Every attack loaded so far, once."""
    return history_table(spark, out).read().select(*FEED_POSITION, "received_at", *FIELD_NAMES)


def _load(table: PartedTable, batch_id: int, rows: DataFrame, key: list[str]) -> None:
    """Add the rows whose ``key`` is new, and let a row that was sent earlier take the
    place of the stored one with the same key.

    Only the key and the position of the stored rows are read, and only segments
    that lose a row are written again.
    """
    position = F.struct(*POSITION)
    first = rows.groupBy(*key).agg(F.min_by(F.struct(*rows.columns), position).alias("r")).select("r.*").persist()
    segments = table.segments(before=batch_id)
    stored = table.read(segments).select(*key, position.alias("stored_at"), F.col("part").alias("stored_part"), "batch_id")
    met = first.join(stored, key, "left").withColumn("position", position).persist()
    new = met.where(F.col("stored_at").isNull() | (F.col("position") < F.col("stored_at")))
    late = new.where(F.col("stored_at").isNotNull())
    shrunk = [(r.stored_part, r.batch_id) for r in late.select("stored_part", "batch_id").distinct().collect()]
    added = new.select(*rows.columns, F.date_format("received_at", "yyyy-MM-dd").alias("part"))
    if shrunk:
        rest = table.read(shrunk).join(late.select(*key), key, "left_anti")
        added = added.unionByName(rest.select(*added.columns))
    table.append(batch_id, added, shrunk)
    first.unpersist()
    met.unpersist()


def start_attack_history(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Load newly received feed records into a typed history that holds each attack once.

    Records with exactly the same text are one attack, of which the first one sent
    stands.  Loading records again, in another order or after a failure leaves the
    same history.  Records that don't decode go to the quarantine table, each once.
    """
    spark = feed.sparkSession
    attacks, quarantine = history_table(spark, out), quarantine_table(spark, out)

    def finish(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch.select(*FEED_POSITION, "received_at", "msg_value"), "msg_value").persist()
        good = parsed.where(F.col("decode_error").isNull())
        bad = parsed.where(F.col("decode_error").isNotNull()).withColumnRenamed("decode_error", "reason")
        _load(attacks, batch_id, good.select(*FEED_POSITION, "received_at", *FIELD_NAMES,
                                             F.unhex(F.sha2("msg_value", 256)).alias("message")), ["message"])
        _load(quarantine, batch_id, bad.select(*FEED_POSITION, "received_at", "msg_value", "reason"), FEED_POSITION)
        parsed.unpersist()

    return run_batches(feed, checkpoint, finish, trigger)


WINDOW_COLUMNS = "window_start timestamp, window_end timestamp, key string, count long"


def window_table(spark: SparkSession, out: str) -> PartedTable:
    """Window counts by UTC day of the window's start."""
    return PartedTable(spark, out, WINDOW_COLUMNS)


def start_window_counts(records: DataFrame, key: str, ts: str, out: str, checkpoint: str, *, size: str,
                        slide: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Counts per key in tumbling or, with ``slide``, hopping windows of ``ts``.

    However late a row comes, it counts in its own windows, and no state is kept but
    the table: each batch adds its counts to the days that it touches.  Read the
    counts with ``window_table(spark, out).read()``.
    """
    table = window_table(records.sparkSession, out)
    window = F.window(ts, size, slide) if slide else F.window(ts, size)
    names = [c.split()[0] for c in WINDOW_COLUMNS.split(", ")[:3]]

    def add(rows: DataFrame) -> DataFrame:
        return rows.groupBy("part", *names).agg(F.sum("count").alias("count"))

    def finish(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.where(F.col(key).isNotNull()).groupBy(window.alias("w"), F.col(key).alias("key"))
                  .agg(F.count(F.lit(1)).alias("count"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "key", "count"))
        table.merge(batch_id, counts.withColumn("part", F.date_format("window_start", "yyyy-MM-dd")), add)

    return run_batches(records.select(ts, key), checkpoint, finish, trigger)
