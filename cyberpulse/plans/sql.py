"""SQL building blocks for the checking queries that state what each job returns.

Each job module keeps, beside its code, a reference SQL text (DuckDB dialect,
one view per table) that states what the job returns in plain relational
terms; the tests run both and compare.  These helpers spell the shared rules
once: the noise rule, epoch-aligned ticks, grid cells and Java's double
notation.
"""

from __future__ import annotations

# A row that is not protocol noise.
NOISE_FREE = ("attack_type IS NOT NULL AND attack_type NOT IN ('TELNET', 'SMTP') "
              "AND NOT contains(attack_type, 'MICROSOFT') AND NOT contains(attack_type, 'HTTP') "
              "AND NOT contains(attack_type, 'MS') AND NOT contains(attack_type, 'SSH')")


def tick_us(ts: str, every_us: int) -> str:
    """Epoch microseconds of the end of the interval holding ``ts``."""
    return f"(epoch_us({ts}) - (epoch_us({ts}) % {every_us}) + {every_us})"


def as_ts(us_expr: str) -> str:
    """A UTC timestamp from epoch microseconds."""
    return f"timezone('UTC', make_timestamp(CAST({us_expr} AS BIGINT)))"


def cell(deg: str) -> str:
    """Grid index of a coordinate: degrees x 100 truncated toward zero."""
    return f"CAST(trunc({deg} * 100.0) AS INTEGER)"


IN_BOX = "cell_lat BETWEEN 4050 AND 4090 AND cell_lon BETWEEN -7425 AND -7370"


def java_double(x: str) -> str:
    """A double as Java prints it: plain from 10^-3 up, scientific below."""
    s = f"CAST(abs({x}) AS VARCHAR)"
    frac = f"split_part({s}, '.', 2)"
    digits = f"ltrim({frac}, '0')"
    zeros = f"(length({frac}) - length({digits}))"
    plain_sci = (f"(left({digits}, 1) || '.' || CASE WHEN length({digits}) > 1 "
                 f"THEN substr({digits}, 2) ELSE '0' END || 'E-' || CAST({zeros} + 1 AS VARCHAR))")
    mant = f"split_part({s}, 'e', 1)"
    exp = f"CAST(CAST(split_part({s}, 'e', 2) AS INTEGER) AS VARCHAR)"
    e_sci = (f"(CASE WHEN contains({mant}, '.') THEN {mant} ELSE {mant} || '.0' END "
             f"|| 'E' || {exp})")
    sci = f"(CASE WHEN contains({s}, 'e') THEN {e_sci} ELSE {plain_sci} END)"
    return (f"(CASE WHEN {x} = 0 OR abs({x}) >= 1e-3 THEN CAST({x} AS VARCHAR) "
            f"ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END) || {sci} END)")


def location_key(lat: str = "latitude", lon: str = "longitude") -> str:
    return f"({java_double(lat)} || '_' || {java_double(lon)})"


# Country text: string arrays joined by ', ', then brackets and quotes removed.
STRING_ARRAY_RE = r'^\s*\[\s*("([^"\\]|\\.)*"\s*(,\s*"([^"\\]|\\.)*"\s*)*)?\]\s*$'


def clean_country(c: str = "country_target") -> str:
    joined = f"array_to_string(CAST(from_json({c}, '[\"VARCHAR\"]') AS VARCHAR[]), ', ')"
    text = f"CASE WHEN regexp_matches({c}, '{STRING_ARRAY_RE}') THEN {joined} ELSE {c} END"
    return f"translate({text}, '[]\"', '')"
