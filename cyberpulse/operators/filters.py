"""Row filters: protocol noise, the grid box and positive scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyberpulse.schemas import NOISE_CONTAINS, NOISE_EQUALS, NYC_BOX, Box


def is_protocol_noise(attack_type: Column | str = "attack_type",
                      equals: Sequence[str] = NOISE_EQUALS,
                      contains: Sequence[str] = NOISE_CONTAINS) -> Column:
    """True for a null type, a type equal to one of ``equals`` or containing one
    of ``contains``.  Case-sensitive and untrimmed: ``SMTPS``, ``telnet`` and the
    empty string are not noise, ``HTTPS`` and ``MS-SQL-S`` are."""
    t = F.col(attack_type) if isinstance(attack_type, str) else attack_type
    noise = t.isNull() | t.isin(list(equals))
    for part in contains:
        noise = noise | t.contains(part)
    return noise


def drop_protocol_noise(df: DataFrame, equals: Sequence[str] = NOISE_EQUALS,
                        contains: Sequence[str] = NOISE_CONTAINS,
                        attack_type: str = "attack_type") -> DataFrame:
    """Keep the rows whose attack type is not protocol noise."""
    t = F.col(attack_type)
    return df.filter(t.isNotNull() & ~is_protocol_noise(t, equals, contains))


def in_box(cell_lat: Column | str = "cell_lat", cell_lon: Column | str = "cell_lon",
           box: Box = NYC_BOX) -> Column:
    """True when the cell (not the raw degrees) lies inside ``box``."""
    a = F.col(cell_lat) if isinstance(cell_lat, str) else cell_lat
    b = F.col(cell_lon) if isinstance(cell_lon, str) else cell_lon
    return a.between(box.lat_min, box.lat_max) & b.between(box.lon_min, box.lon_max)


def positive_hotspots(scores: DataFrame, min_score: float = 0.0,
                      score: str = "gscore") -> DataFrame:
    """Keep scores strictly above ``min_score``; undefined (null or NaN) ones are dropped."""
    g = F.col(score)
    return scores.filter(g.isNotNull() & ~F.isnan(g) & (g > F.lit(min_score)))
