"""Tumbling and hopping window counts on event or transport time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tumbling_counts(df: DataFrame, keys: Sequence[str], ts: str,
                    size: str = "100 seconds") -> DataFrame:
    """``window_start, window_end, *keys, count`` per epoch-aligned window.

    A row counts in the window of its own time whatever its arrival, so a
    late row updates its old window.
    """
    w = F.window(ts, size)
    return (df.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *keys, "count"))


def hopping_counts(df: DataFrame, keys: Sequence[str], ts: str, size: str = "10 seconds",
                   slide: str = "1 second") -> DataFrame:
    """Counts in overlapping windows of ``size`` starting every ``slide``;
    each row falls in ``size / slide`` windows."""
    w = F.window(ts, size, slide)
    return (df.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *keys, "count"))
