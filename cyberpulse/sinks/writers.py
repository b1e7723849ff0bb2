"""Sinks for batch frames and streams.

Streams publish through ``foreachBatch`` so that each micro-batch is written
under its batch id: a retried batch overwrites its own output instead of
adding to it, which keeps restarts from the checkpoint exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def json_value(df: DataFrame, fields: Sequence[str]) -> Column:
    """The fields as one JSON object, null fields written out."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def keyed_json(df: DataFrame, key: str | Column, fields: Sequence[str]) -> DataFrame:
    """``key, value`` records with the value as JSON (nulls kept)."""
    k = F.col(key) if isinstance(key, str) else key
    return df.select(k.cast("string").alias("key"), json_value(df, fields).alias("value"))


def keyed_delimited(df: DataFrame, key: str | Column, fields: Sequence[str | Column],
                    sep: str = "##") -> DataFrame:
    """``key, value`` records with the value as ``sep``-joined text."""
    k = F.col(key) if isinstance(key, str) else key
    cols = [F.col(f) if isinstance(f, str) else f for f in fields]
    return df.select(k.cast("string").alias("key"),
                     F.concat_ws(sep, *[c.cast("string") for c in cols]).alias("value"))


def write_records(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "append",
                  options: dict[str, str] | None = None) -> None:
    """Write a batch of records to a path (or, with ``fmt="kafka"``, a topic)."""
    writer = df.write.mode(mode).format(fmt)
    if options:
        writer = writer.options(**options)
    if fmt == "kafka":
        writer.save()
    else:
        writer.save(path)


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Store a frame once as Parquet and return a reader of the stored copy,
    which also cuts the lineage of everything computed before."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_json_records(df: DataFrame, key: str | Column, fields: Sequence[str], path: str,
                       fmt: str = "parquet") -> None:
    """Publish rows as keyed JSON records."""
    write_records(keyed_json(df, key, fields), path, fmt)


def write_delimited(df: DataFrame, key: str | Column, fields: Sequence[str | Column], path: str,
                    fmt: str = "parquet", sep: str = "##") -> None:
    """Publish rows as keyed delimited text, e.g. ``type##count``."""
    write_records(keyed_delimited(df, key, fields, sep), path, fmt)


def _batch_writer(path: str, fmt: str, to_records=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = to_records(batch) if to_records else batch
        out.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .format(fmt).save(f"{path}/batch_id={batch_id}")
    return write


def stream_to(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
              fmt: str = "parquet", to_records=None, trigger: dict | None = None,
              name: str | None = None) -> StreamingQuery:
    """Start a stream that writes every micro-batch under ``path/batch_id=N``.

    ``to_records`` turns a batch into its published form.  The output of a
    batch is replaced when the batch is retried, so the sink is idempotent.
    """
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(path, fmt, to_records)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def write_count_changelog(counts: DataFrame, key: str, count: str, path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Publish a running count as a changelog of ``key -> count`` updates,
    one row per changed key and output batch (the latest batch wins)."""
    def records(batch: DataFrame) -> DataFrame:
        return batch.select(F.col(key).cast("string").alias("key"),
                            F.col(count).cast("long").alias("count"))
    return stream_to(counts, path, checkpoint, "update", to_records=records, trigger=trigger)


def write_windowed_counts(counts: DataFrame, key: str, path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Publish window counts keyed by (key, window start), latest wins."""
    def records(batch: DataFrame) -> DataFrame:
        return batch.select(F.col(key).cast("string").alias("key"), "window_start",
                            "window_end", F.col("count").cast("long").alias("count"))
    return stream_to(counts, path, checkpoint, "update", to_records=records, trigger=trigger)


def read_changelog(spark: SparkSession, path: str, key: str = "key",
                   value: str = "count") -> DataFrame:
    """Read a published changelog back: the latest value per key by batch id.
    A null value is a tombstone and removes the key."""
    log = spark.read.parquet(path)
    latest = log.groupBy(key).agg(F.max_by(F.struct(value, "batch_id"), "batch_id").alias("u"))
    return (latest.filter(F.col(f"u.{value}").isNotNull())
            .select(key, F.col(f"u.{value}").alias(value), F.col("u.batch_id").alias("batch_id")))


def tee_raw(df: DataFrame, raw_path: str, checkpoint: str,
            trigger: dict | None = None) -> StreamingQuery:
    """Copy the unchanged input of a job to a second sink."""
    return stream_to(df, raw_path, checkpoint, "append", trigger=trigger)


def print_stream(df: DataFrame, mode: str = "append", num_rows: int = 20,
                 trigger: dict | None = None) -> StreamingQuery:
    """Print records or table updates of a running job on the console."""
    writer = (df.writeStream.outputMode(mode).format("console")
              .option("numRows", num_rows).option("truncate", "false"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
