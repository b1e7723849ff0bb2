"""Keyed projections of attack records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyberpulse.functions.columns import location_key
from cyberpulse.schemas import FIELD_NAMES


def targets_by_type(attacks: DataFrame, key: str = "attack_type",
                    extra: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Target position, city and country keyed by ``key``."""
    return attacks.select(*extra, F.col(key).alias("key"), "latitude", "longitude",
                          F.col("city_target").alias("city"),
                          F.col("country_target").alias("country"))


def targets_by_subtype(attacks: DataFrame, extra: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """Target position, city and country keyed by attack subtype."""
    return targets_by_type(attacks, "attack_subtype", extra)


def region_records(attacks: DataFrame, extra: tuple[str, ...] = ("event_id", "event_ts")) -> DataFrame:
    """Region records keyed by the exact target location (``lat_lon``)."""
    return attacks.select(
        *extra,
        location_key("latitude", "longitude").alias("location_key"),
        "attack_type", "attack_subtype", "timestamp", "latitude", "longitude",
        F.col("country_target").alias("country"),
        F.col("city_target").alias("city"),
    )


def count_summaries(counts: DataFrame, key: str = "attack_type",
                    count: str = "count") -> DataFrame:
    """Count-summary records: a null ``timestamp``, the count as a 32-bit
    integer (an overflow is an error, never a wrapped value) and the type."""
    n = F.col(count)
    as_int = F.when(n.between(-2**31, 2**31 - 1), n.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("count does not fit in 32 bits: "), n.cast("string")))
        .cast("int"))
    return counts.select(F.lit(None).cast("string").alias("timestamp"),
                         as_int.alias("count"), F.col(key).alias("attack_type"))


def summary_json(summaries: DataFrame) -> DataFrame:
    """Add ``summary``: the record as JSON with its null timestamp written out."""
    record = F.to_json(F.struct("timestamp", "count", "attack_type"),
                       {"ignoreNullFields": "false"})
    return summaries.withColumn("summary", record)
