"""Batch and streaming readers for the stored tables.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Readers name only the columns a job needs so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The whole table ``name`` of ``data_dir`` as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def attack_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attack_events")


def attack_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attack_feed")


def grid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_lines")


def grid_file(spark: SparkSession, path: str) -> DataFrame:
    """The grid feed from its text file, one ``value`` for each line: without
    white space at its ends, then without double quotes.  Blank lines stay."""
    line = F.regexp_replace("value", r"^[ \t\r\x0B\f]+|[ \t\r\x0B\f]+\z", "")
    return spark.read.text(path, lineSep="\n").select(F.replace(line, F.lit('"'), F.lit("")).alias("value"))


def letter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "letter_lines")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "count_updates")
