"""Record layouts and the fixed parameters of the attack model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 18 fields of an attack message, in the order the producer writes them.
MESSAGE_FIELDS = [
    ("attack_type", T.StringType()),
    ("ddos_attack_length", T.IntegerType()),
    ("attacker_ip", T.StringType()),
    ("attack_port", T.StringType()),
    ("latitude", T.DoubleType()),
    ("latitude2", T.DoubleType()),
    ("country_target", T.StringType()),
    ("longitude2", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("attacker", T.StringType()),
    ("attack_subtype", T.StringType()),
    ("city_target", T.StringType()),
    ("city_origin", T.StringType()),
    ("country_origin", T.StringType()),
    ("ddos_origin_port", T.StringType()),
    ("ddos_origin", T.StringType()),
    ("ddos_attack_bps", T.StringType()),
    ("timestamp", T.StringType()),
]
FIELD_NAMES = [name for name, _ in MESSAGE_FIELDS]

# Fields declared as numbers: a missing value decodes to 0.
NUMERIC_FIELDS = ["ddos_attack_length", "latitude", "latitude2", "longitude", "longitude2"]
# Fields that take any JSON value; non-strings keep their JSON text.
FREEFORM_FIELDS = ["attack_port", "country_target", "ddos_origin_port", "ddos_origin",
                   "ddos_attack_bps"]


# Protocol noise: attack types equal to one of these are dropped ...
NOISE_EQUALS = ["TELNET", "SMTP"]
# ... and so are types containing one of these substrings (case-sensitive).
NOISE_CONTAINS = ["MICROSOFT", "HTTP", "MS", "SSH"]


@dataclass(frozen=True)
class Box:
    """An inclusive rectangle of grid cells (degrees x scale, as integers)."""

    lat_min: int = 4050
    lat_max: int = 4090
    lon_min: int = -7425
    lon_max: int = -7370

    @property
    def n_lat(self) -> int:
        return self.lat_max - self.lat_min + 1

    @property
    def n_lon(self) -> int:
        return self.lon_max - self.lon_min + 1

    @property
    def n_cells(self) -> int:
        return self.n_lat * self.n_lon


# New York City at 0.01 degree resolution: 41 x 56 = 2,296 cells.
NYC_BOX = Box()
CELL_SCALE = 100
