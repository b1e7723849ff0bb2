"""Line-feed jobs: word counts and hopping letter counts, and a printable
view of every feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyberpulse.functions.columns import line_field
from cyberpulse.operators.counts import word_count
from cyberpulse.operators.windows import hopping_counts
from cyberpulse.sources.tables import attack_events, attack_feed, letter_lines, text_lines


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of every word of the text feed (lower-cased, split at
    anything but ASCII letters, digits and underscore)."""
    return word_count(text_lines(spark, data_dir))


def word_counts_java_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with an empty token for every empty line and before the words of
    every line that starts with a separator."""
    return word_count(text_lines(spark, data_dir), keep_leading_empty=True)


def _letter_counts(spark: SparkSession, data_dir: str, index: int, name: str) -> DataFrame:
    lines = letter_lines(spark, data_dir)
    keyed = (lines.select("received_at", line_field("line", index).alias(name))
             .filter(F.col(name).isNotNull()))
    return hopping_counts(keyed, [name], "received_at", "10 seconds", "1 second")


def letter_hopping_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each letter (third field) in 10-second windows sliding every second."""
    return _letter_counts(spark, data_dir, 2, "letter")


def letter_time_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hopping count keyed by the second field (the time of day)."""
    return _letter_counts(spark, data_dir, 1, "key")


def print_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """A printable line per record of every feed, for a person to watch:
    ``source, ts, text``.  The streaming form sends the same rows to the console."""
    events = attack_events(spark, data_dir).select(
        F.lit("attack_events").alias("source"), F.col("ingested_at").alias("ts"),
        F.concat_ws(" ", F.coalesce("attack_type", F.lit("null")),
                    F.concat(F.col("latitude").cast("string"), F.lit("_"),
                             F.col("longitude").cast("string"))).alias("text"))
    feed = attack_feed(spark, data_dir).select(
        F.lit("attack_feed").alias("source"), F.col("received_at").alias("ts"),
        F.concat_ws(" ", F.coalesce("msg_key", F.lit("null")),
                    F.coalesce("msg_value", F.lit("null"))).alias("text"))
    letters = letter_lines(spark, data_dir).select(
        F.lit("letter_lines").alias("source"), F.col("received_at").alias("ts"),
        F.coalesce("line", F.lit("null")).alias("text"))
    texts = text_lines(spark, data_dir).select(
        F.lit("text_lines").alias("source"), F.col("received_at").alias("ts"),
        F.coalesce("line", F.lit("null")).alias("text"))
    return events.unionByName(feed).unionByName(letters).unionByName(texts)


# ------------------------------------------------------------------ reference SQL

# Full Unicode lower-casing maps the dotted capital I to 'i' plus a combining dot,
# which DuckDB's lower() does not; the replace spells that mapping out.
WORD_COUNT_JOB_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(replace(line, 'İ', 'i' || chr(775))), '[^a-z0-9_]+')) AS word
      FROM text_lines WHERE line IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

WORD_COUNTS_JAVA_SPLIT_SQL = """
WITH lines AS (SELECT lower(replace(line, 'İ', 'i' || chr(775))) AS line FROM text_lines WHERE line IS NOT NULL)
SELECT word, count(*) AS count
FROM (SELECT word FROM (SELECT unnest(regexp_split_to_array(line, '[^a-z0-9_]+')) AS word FROM lines) WHERE word <> ''
      UNION ALL
      SELECT '' FROM lines WHERE line = '' OR regexp_matches(line, '^[^a-z0-9_]+[a-z0-9_]'))
GROUP BY word
"""


def hopping_sql(index: int, name: str) -> str:
    """Counts of field ``index`` in 10-second windows sliding every second."""
    return f"""
WITH r AS (SELECT epoch_us(received_at) - (epoch_us(received_at) % 1000000) AS s0,
                  string_split(line, ' ')[{index + 1}] AS k
           FROM letter_lines WHERE line IS NOT NULL),
w AS (SELECT s0 - i * 1000000 AS s, k FROM r, range(0, 10) t(i) WHERE k IS NOT NULL)
SELECT timezone('UTC', make_timestamp(s)) AS window_start,
       timezone('UTC', make_timestamp(s + 10000000)) AS window_end, k AS {name},
       count(*) AS count
FROM w GROUP BY s, k
"""


LETTER_HOPPING_COUNTS_JOB_SQL = hopping_sql(2, "letter")
LETTER_TIME_FIELD_COUNTS_SQL = hopping_sql(1, "key")
