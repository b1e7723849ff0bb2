"""Snapshots of a changelog, so that readers need not start from its first update."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_updates(updates: DataFrame) -> DataFrame:
    """The update of each key that counts: the one with the greatest batch, then ``seq``."""
    return (updates.where(F.col("key").isNotNull()).groupBy("key")
            .agg(F.max(F.struct("batch_id", "seq", "count")).alias("u")).select("key", "u.*"))


def changelog_snapshots(updates: DataFrame, batches: int) -> DataFrame:
    """``snapshot_batch, key, count, batch_id``: the keys and counts after every
    ``batches`` output batches that hold an update.

    ``updates`` holds ``key``, ``batch_id``, ``seq`` and ``count``; a null count removes
    the key until a later update.  Each key's last update of a period is carried over the
    snapshots up to the period of its next one.
    """
    updates = updates.where(F.col("key").isNotNull()).withColumn("period", F.floor(F.col("batch_id") / F.lit(batches)))
    last = (updates.groupBy("key", "period").agg(F.max(F.struct("batch_id", "seq", "count")).alias("u"))
            .select("key", "period", "u.batch_id", "u.count"))
    periods = updates.select("period").distinct()
    newest = periods.agg(F.max("period")).scalar()
    until = F.coalesce(F.lead("period").over(Window.partitionBy("key").orderBy("period")) - 1, newest)
    return (last.withColumn("until", until).where(F.col("count").isNotNull())
            .select("key", "count", "batch_id", F.explode(F.sequence("period", "until")).alias("period"))
            .join(periods, "period")
            .select((F.col("period") * batches + (batches - 1)).alias("snapshot_batch"), "key", "count", "batch_id"))
