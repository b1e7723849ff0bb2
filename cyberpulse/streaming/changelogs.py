"""Reading a published count changelog back without starting from its first batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyberpulse.streaming.parted import PartedTable


def _snapshot(spark: SparkSession, folder: str) -> tuple[PartedTable, int]:
    """The table of the newest snapshot, and the last changelog batch that it covers."""
    table = PartedTable(spark, folder, "key string, count long, output_batch long")
    return table, max((batch for _, batch in table.segments()), default=-1)


def _since(spark: SparkSession, changelog: str, snapshots: str) -> DataFrame:
    """The snapshot's rows and the updates after it, as ``key, count, output_batch``.
    Only the folders of later batches are read."""
    table, covered = _snapshot(spark, snapshots)
    updates = spark.read.parquet(changelog).where(F.col("batch_id") > covered)
    return table.read().select("key", "count", "output_batch").union(
        updates.select("key", "count", F.col("batch_id").cast("long")))


def read_current_counts(spark: SparkSession, changelog: str, snapshots: str) -> DataFrame:
    """``key, count, batch_id``: what :func:`cyberpulse.sinks.writers.read_changelog` gives,
    from the newest snapshot and the batches after it."""
    newest = F.max_by(F.struct("count", "output_batch"), "output_batch")
    return (_since(spark, changelog, snapshots).groupBy("key").agg(newest.alias("u")).where("u.count is not null")
            .select("key", "u.count", F.col("u.output_batch").alias("batch_id")))


def take_snapshot(spark: SparkSession, changelog: str, snapshots: str) -> None:
    """Store the current counts, so that readers can skip all batches up to now.

    Run it between batches of the job that writes the changelog, as often as readers
    should be spared old batches.  Without new batches nothing changes.
    """
    table, covered = _snapshot(spark, snapshots)
    newest = _since(spark, changelog, snapshots).agg(F.max("output_batch")).first()[0]
    if newest is None or newest <= covered:
        return
    counts = read_current_counts(spark, changelog, snapshots).withColumnRenamed("batch_id", "output_batch")
    table.write(newest, counts.where(F.col("output_batch") <= newest).withColumn("part", F.lit("counts")), table.segments())
