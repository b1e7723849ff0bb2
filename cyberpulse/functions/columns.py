"""Scalar column expressions.

Every function here returns a :class:`pyspark.sql.Column` built only from
built-in Spark functions, so it stays inside whole-stage code generation and
works unchanged on batch and streaming frames.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from cyberpulse.schemas import CELL_SCALE

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "ms": 1_000,
    "second": 1_000_000,
    "sec": 1_000_000,
    "s": 1_000_000,
    "minute": 60_000_000,
    "min": 60_000_000,
    "hour": 3_600_000_000,
    "h": 3_600_000_000,
    "day": 86_400_000_000,
    "d": 86_400_000_000,
}


def duration_micros(every: str | int) -> int:
    """Length of an interval such as ``"10 seconds"`` or ``"3600 milliseconds"``
    in microseconds; an integer is taken as microseconds already."""
    if isinstance(every, int):
        return every
    m = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-zA-Z]+?)s?\s*", every)
    if not m or m.group(2).lower() not in _UNIT_MICROS:
        raise ValueError(f"cannot read interval {every!r}")
    micros = float(m.group(1)) * _UNIT_MICROS[m.group(2).lower()]
    if micros <= 0 or micros != int(micros):
        raise ValueError(f"interval {every!r} is not a positive whole number of microseconds")
    return int(micros)


def interval_start(ts: Column | str, every: str | int) -> Column:
    """Start of the epoch-aligned interval ``[start, start + every)`` holding ``ts``."""
    us = duration_micros(every)
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(us)))


def interval_end(ts: Column | str, every: str | int) -> Column:
    """The tick of ``ts``: the end of its epoch-aligned interval."""
    us = duration_micros(every)
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(us)) + F.lit(us))


def location_key(lat: Column | str, lon: Column | str) -> Column:
    """``lat_lon`` with each double in Java notation (``40.0``, ``1.0E-4``)."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.concat(lat.cast("string"), F.lit("_"), lon.cast("string"))


# A JSON array whose elements are all strings (possibly empty).
# Possessive repeats keep long values off the matcher's stack.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRING_ARRAY = rf"^\s*\[\s*(?:{_STRING}\s*+(?:,\s*+{_STRING}\s*+)*+)?\]\s*$"


_STRINGS_AND_NULLS = rf"^\s*\[\s*(?:(?:{_STRING}|null)\s*+(?:,\s*+(?:{_STRING}|null)\s*+)*+)?\]\s*$"


def address_list(text: Column | str) -> Column:
    """The addresses that a field names: the elements of a JSON array of strings and
    nulls, else the whole text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_STRINGS_AND_NULLS), F.from_json(text, "array<string>")).otherwise(F.array(text))


def clean_country(c: Column | str) -> Column:
    """Country text: array elements joined by ``", "``, then ``[ ] "`` removed.

    ``"US"``, ``["US"]`` and ``US`` all give ``US``; ``["US","CN"]`` gives
    ``US, CN``; anything else keeps its text minus brackets and quotes.
    """
    c = F.col(c) if isinstance(c, str) else c
    joined = F.array_join(F.from_json(c, "array<string>"), ", ")
    text = F.when(c.rlike(_STRING_ARRAY), joined).otherwise(c)
    return F.translate(text, '[]"', "")


def grid_cell_lat(lat: Column | str, scale: int = CELL_SCALE) -> Column:
    """Grid row of a latitude: ``lat * scale`` truncated toward zero; null for NaN."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    return (lat * F.lit(float(scale))).try_cast("int")


def grid_cell_lon(lon: Column | str, scale: int = CELL_SCALE) -> Column:
    """Grid column of a longitude, truncated toward zero like :func:`grid_cell_lat`."""
    return grid_cell_lat(lon, scale)


def cell_label(cell_lat: Column | str, cell_lon: Column | str) -> Column:
    """The ``lat##lon`` label of a cell."""
    return F.concat_ws("##", F.col(cell_lat) if isinstance(cell_lat, str) else cell_lat,
                       F.col(cell_lon) if isinstance(cell_lon, str) else cell_lon)


_GRID_LINE = r"^([+-]?[0-9]+)(,|##)([+-]?[0-9]+)$"


def parse_grid_cell(line: Column | str) -> tuple[Column, Column]:
    """``(cell_lat, cell_lon)`` named by a grid-feed line, or nulls.

    Parentheses, double quotes and every blank are removed first, so
    ``(4050, -7425)``, ``"(4050,-7425)"``, ``4050,-7425`` and ``4050## -7425``
    name the same cell.
    """
    line = F.col(line) if isinstance(line, str) else line
    bare = F.regexp_replace(line, r'[()"\s]', "")
    ok = bare.rlike(_GRID_LINE)
    lat = F.when(ok, F.regexp_extract(bare, _GRID_LINE, 1).try_cast("int"))
    lon = F.when(ok, F.regexp_extract(bare, _GRID_LINE, 3).try_cast("int"))
    return lat, lon


def line_field(line: Column | str, index: int) -> Column:
    """Field ``index`` (from 0) of a line split on single spaces; null when absent."""
    line = F.col(line) if isinstance(line, str) else line
    return F.get(F.split(line, " "), index)


# Separators for word counting: anything but ASCII letters, digits and '_'.
WORD_SEPARATORS = "[^A-Za-z0-9_]+"


def tokenize(line: Column | str, keep_leading_empty: bool = False) -> Column:
    """Array of lower-cased word tokens of a line, empty tokens removed.

    With ``keep_leading_empty`` a line that starts with a separator and holds a
    word also yields one empty token first, and an empty line yields one alone, as
    a Java-style splitter does.
    """
    line = F.col(line) if isinstance(line, str) else line
    lowered = F.lower(line)
    words = F.filter(F.split(lowered, WORD_SEPARATORS), lambda w: w != F.lit(""))
    if not keep_leading_empty:
        return words
    leading = lowered.rlike("^" + WORD_SEPARATORS) & (F.size(words) > 0)
    return F.when(leading | (line == ""), F.concat(F.array(F.lit("")), words)).otherwise(words)


def tick_millis(tick: Column | str) -> Column:
    """A tick as epoch-millisecond text."""
    tick = F.col(tick) if isinstance(tick, str) else tick
    return F.unix_millis(tick).cast("string")


def tick_text(tick: Column | str) -> Column:
    """A tick as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session's zone."""
    seconds = F.unix_seconds(F.col(tick) if isinstance(tick, str) else tick)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86_400).cast("int"))
    rest = F.pmod(seconds, F.lit(86_400))

    def two(part: Column) -> Column:
        return F.lpad(part.cast("int").cast("string"), 2, "0")

    return F.concat(day.cast("string"), F.lit(" "), F.concat_ws(
        ":", two(F.floor(rest / 3_600)), two(F.floor(F.pmod(rest, F.lit(3_600)) / 60)), two(F.pmod(rest, F.lit(60)))))
