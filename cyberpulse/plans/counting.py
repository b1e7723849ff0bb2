"""Counting jobs over attack history: all-time counts, keyed projections,
interval and tumbling counts, carried snapshots and changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyberpulse.operators import counts as C
from cyberpulse.operators import projections as P
from cyberpulse.operators import ticks as T
from cyberpulse.operators.changelogs import changelog_snapshots
from cyberpulse.operators.filters import drop_protocol_noise
from cyberpulse.operators.windows import tumbling_counts
from cyberpulse.plans.sql import NOISE_FREE, as_ts, clean_country, location_key, tick_us
from cyberpulse.sources.tables import attack_events, count_updates

BATCHES_PER_DAY = 8640

# Column order of a record keyed by type.
KEYED_RECORD_COLUMNS = [
    "key", "event_id", "event_ts", "attack_type", "attack_subtype", "latitude", "longitude",
    "country_target", "city_target", "attacker_ip", "attack_port", "ddos_attack_length",
    "latitude2", "longitude2", "attacker", "city_origin", "country_origin", "ddos_origin_port",
    "ddos_origin", "ddos_attack_bps", "timestamp",
]


def noise_free_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_protocol_noise(attack_events(spark, data_dir))


def attack_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time count per attack type after dropping protocol noise."""
    return C.count_by_type(noise_free_events(spark, data_dir))


def attack_type_counts_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time count per attack type, no noise rule (null types left out)."""
    return C.count_by_type(attack_events(spark, data_dir))


def type_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time count per ``type_country`` key over every record."""
    return C.count_by_type_country(attack_events(spark, data_dir))


def target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time count of noise-free attacks per whole target record."""
    return C.count_by_target(noise_free_events(spark, data_dir))


def records_keyed_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record keyed by its attack type, ready to repartition by type."""
    return attack_events(spark, data_dir).select(
        F.col("attack_type").alias("key"), *KEYED_RECORD_COLUMNS[1:])


def targets_by_subtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target position, city and country of every record, keyed by subtype."""
    return P.targets_by_subtype(attack_events(spark, data_dir))


def region_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise-free history as region records keyed by exact target location."""
    return P.region_records(noise_free_events(spark, data_dir))


def count_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise-free type counts as count-summary records with 32-bit counts."""
    return P.count_summaries(attack_type_counts(spark, data_dir))


def running_type_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of the running type-count changelog: latest count per type."""
    return attack_type_counts(spark, data_dir)


def type_country_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two changelogs in one frame: per type (kind ``type``) and per
    type_country key (kind ``type_country``), over every record."""
    return C.type_and_country_keys(attack_events(spark, data_dir)).groupBy("kind", "key").count()


def tumbling_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per type in 100-second tumbling windows of record time."""
    events = attack_events(spark, data_dir).filter(F.col("attack_type").isNotNull())
    return tumbling_counts(events, ["attack_type"], "event_ts", "100 seconds")


def tumbling_type_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final window counts of the tumbling job (late rows join their own window)."""
    return tumbling_type_counts(spark, data_dir)


def _interval_type_counts(spark: SparkSession, data_dir: str, every: str) -> DataFrame:
    return T.interval_counts(noise_free_events(spark, data_dir).select("ingested_at", "attack_type"),
                             ["attack_type"], "ingested_at", every)


def interval_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise-free count per type in each 10-second interval of arrival time."""
    return _interval_type_counts(spark, data_dir, "10 seconds")


def hourly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise-free count per type in each clock hour of arrival time."""
    return _interval_type_counts(spark, data_dir, "1 hour")


def with_count_line(df: DataFrame) -> DataFrame:
    """Add the published ``type##count`` line."""
    return df.withColumn("line", F.concat_ws("##", "attack_type", F.col("count").cast("string")))


def interval_type_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-second tick, each type's count, published as ``type##count``."""
    return with_count_line(interval_type_counts(spark, data_dir))


def interval_type_counts_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-second tick, every type seen so far with its interval count, 0 when silent."""
    return T.zero_filled(interval_type_counts(spark, data_dir), ["attack_type"], "10 seconds")


def interval_type_counts_zero_filled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the zero-filled counts with 10 ms ticks, published as ``type##count``."""
    every = "10 milliseconds"
    counts = _interval_type_counts(spark, data_dir, every)
    return with_count_line(T.zero_filled(counts, ["attack_type"], every))


def cumulative_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time count of every known type at each 3-second tick."""
    every = "3 seconds"
    counts = _interval_type_counts(spark, data_dir, every)
    return T.snapshot_totals(counts, ["attack_type"], every, "count", "count")


def running_sums(counts: DataFrame, key: str, ts: str, value: str,
                 every: str = "3600 milliseconds") -> DataFrame:
    """Sum incoming values per key and emit every key's total at each tick."""
    sums = T.interval_counts(counts.select(ts, key, value), [key], ts, every, value=value,
                             out="count")
    return T.snapshot_totals(sums, [key], every, "count", "total")


def running_sum_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the 10-second type counts, each timed at its interval start,
    emitted for every key at each 3.6-second tick."""
    counts = interval_type_counts(spark, data_dir).withColumn(
        "at", F.col("tick") - F.expr("INTERVAL 10 SECONDS"))
    return running_sums(counts, "attack_type", "at", "count")


def running_sum_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running-sum job's totals (its raw input is teed by the streaming form)."""
    return running_sum_snapshots(spark, data_dir)


def count_update_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reported count of a changelog summed per key, all totals emitted
    at each 3.6-second tick of emission time."""
    updates = count_updates(spark, data_dir).filter(
        F.col("count_key").isNotNull() & F.col("reported_count").isNotNull())
    return running_sums(updates, "count_key", "emitted_at", "reported_count")


def type_count_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The updates a running type count publishes, one per type per
    10-second output batch of arrival time: the type's count so far."""
    counts = interval_type_counts(spark, data_dir)
    return T.running_total(counts, ["attack_type"], "tick", "count", "running", "10 seconds") \
        .select("tick", "attack_type", F.col("running").alias("count"))


def changelog_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current count per key of a published changelog: the update with the
    greatest (batch_id, update_id) wins; a null count removes the key."""
    updates = count_updates(spark, data_dir).filter(F.col("count_key").isNotNull())
    latest = (updates.groupBy("count_key")
              .agg(F.max(F.struct("batch_id", "update_id", "reported_count")).alias("u")))
    return (latest.filter(F.col("u.reported_count").isNotNull())
            .select("count_key", F.col("u.reported_count").alias("count"),
                    F.col("u.batch_id").alias("batch_id")))


def origin_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time count of noise-free attacks per origin country (exact text),
    the origin side of the per-target counts; null origins are left out."""
    events = noise_free_events(spark, data_dir).filter(F.col("country_origin").isNotNull())
    return events.groupBy("country_origin").agg(F.count(F.lit(1)).alias("count"))


def attacker_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise-free attacks per attacker address with its first and last
    arrival, to find the addresses that carry a large share of the traffic."""
    events = noise_free_events(spark, data_dir).filter(F.col("attacker_ip").isNotNull())
    return events.groupBy("attacker_ip").agg(F.count(F.lit(1)).alias("count"),
                                             F.min("ingested_at").alias("first_seen"),
                                             F.max("ingested_at").alias("last_seen"))


def ddos_volume_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 100-second tumbling window of record time, the DDOS attacks, their
    summed duration and their summed bandwidth (the JSON text read as a
    number; text that is not a number counts in ``bps_unknown``)."""
    ddos = attack_events(spark, data_dir).filter(F.col("attack_type") == "DDOS")
    bps = F.col("ddos_attack_bps").try_cast("double")
    w = F.window("event_ts", "100 seconds")
    return (ddos.groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("attacks"),
                 F.sum("ddos_attack_length").cast("long").alias("total_length"),
                 F.sum(bps).alias("total_bps"),
                 F.count(F.when(bps.isNull(), F.lit(1))).alias("bps_unknown"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "attacks", "total_length", "total_bps", "bps_unknown"))


def changelog_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current counts at the end of every day of the published count changelog."""
    updates = count_updates(spark, data_dir).select(
        F.col("count_key").alias("key"), "batch_id", F.col("update_id").alias("seq"), F.col("reported_count").alias("count"))
    return changelog_snapshots(updates, BATCHES_PER_DAY).select(
        "snapshot_batch", F.col("key").alias("count_key"), "count", "batch_id")


# ------------------------------------------------------------------ reference SQL

ATTACK_TYPE_COUNTS_SQL = f"""
SELECT attack_type, count(*) AS count FROM attack_events WHERE {NOISE_FREE} GROUP BY attack_type
"""

ATTACK_TYPE_COUNTS_UNFILTERED_SQL = """
SELECT attack_type, count(*) AS count FROM attack_events
WHERE attack_type IS NOT NULL GROUP BY attack_type
"""

TYPE_COUNTRY_COUNTS_SQL = f"""
WITH r AS (
  SELECT attack_type, {clean_country()} AS country FROM attack_events
  WHERE attack_type IS NOT NULL AND country_target IS NOT NULL)
SELECT attack_type || '_' || country AS key, attack_type, country, count(*) AS count
FROM r GROUP BY attack_type, country
"""

TARGET_COUNTS_SQL = f"""
SELECT latitude, longitude, city_target AS city, country_target AS country, count(*) AS count
FROM attack_events WHERE {NOISE_FREE}
GROUP BY latitude, longitude, city_target, country_target
"""

RECORDS_KEYED_BY_TYPE_SQL = """
SELECT attack_type AS key, event_id, event_ts, attack_type, attack_subtype, latitude, longitude,
       country_target, city_target, attacker_ip, attack_port, ddos_attack_length, latitude2,
       longitude2, attacker, city_origin, country_origin, ddos_origin_port, ddos_origin,
       ddos_attack_bps, timestamp
FROM attack_events
"""

TARGETS_BY_SUBTYPE_SQL = """
SELECT event_id, attack_subtype AS key, latitude, longitude, city_target AS city,
       country_target AS country
FROM attack_events
"""

REGION_RECORDS_SQL = f"""
SELECT event_id, event_ts, {location_key()} AS location_key, attack_type, attack_subtype,
       timestamp, latitude, longitude, country_target AS country, city_target AS city
FROM attack_events WHERE {NOISE_FREE}
"""

COUNT_SUMMARIES_SQL = f"""
SELECT CAST(NULL AS VARCHAR) AS timestamp, CAST(count(*) AS INTEGER) AS count, attack_type
FROM attack_events WHERE {NOISE_FREE} GROUP BY attack_type
"""

TYPE_COUNTRY_COUNTS_JOB_SQL = f"""
SELECT 'type' AS kind, attack_type AS key, count(*) AS count FROM attack_events
WHERE attack_type IS NOT NULL GROUP BY attack_type
UNION ALL
SELECT 'type_country' AS kind, attack_type || '_' || {clean_country()} AS key, count(*) AS count
FROM attack_events WHERE attack_type IS NOT NULL AND country_target IS NOT NULL
GROUP BY 2
"""

TUMBLING_TYPE_COUNTS_SQL = f"""
WITH r AS (SELECT epoch_us(event_ts) - (epoch_us(event_ts) % 100000000) AS s, attack_type
           FROM attack_events WHERE attack_type IS NOT NULL)
SELECT {as_ts('s')} AS window_start, {as_ts('s + 100000000')} AS window_end, attack_type,
       count(*) AS count
FROM r GROUP BY s, attack_type
"""


def interval_counts_sql(every_us: int, line: bool = False) -> str:
    """Noise-free count per type and interval of arrival time."""
    extra = ", attack_type || '##' || CAST(count(*) AS VARCHAR) AS line" if line else ""
    return f"""
SELECT {as_ts('t')} AS tick, attack_type, count(*) AS count{extra}
FROM (SELECT {tick_us('ingested_at', every_us)} AS t, attack_type FROM attack_events
      WHERE {NOISE_FREE}) r
GROUP BY t, attack_type
"""


INTERVAL_TYPE_COUNTS_SQL = interval_counts_sql(10_000_000)
HOURLY_TYPE_COUNTS_SQL = interval_counts_sql(3_600_000_000)
INTERVAL_TYPE_COUNTS_JOB_SQL = interval_counts_sql(10_000_000, line=True)


def zero_filled_sql(every_us: int, line: bool = False) -> str:
    """Every type seen so far at each tick, its interval count or 0."""
    extra = ", attack_type || '##' || CAST(count AS VARCHAR) AS line" if line else ""
    return f"""
WITH c AS (SELECT {tick_us('ingested_at', every_us)} AS t, attack_type, count(*) AS n
           FROM attack_events WHERE {NOISE_FREE} GROUP BY 1, 2),
     ticks AS (SELECT DISTINCT t FROM c),
     firsts AS (SELECT attack_type, min(t) AS f FROM c GROUP BY 1),
     z AS (SELECT ticks.t, firsts.attack_type, coalesce(c.n, 0) AS count
           FROM ticks JOIN firsts ON ticks.t >= firsts.f
           LEFT JOIN c ON c.t = ticks.t AND c.attack_type = firsts.attack_type)
SELECT {as_ts('t')} AS tick, attack_type, count{extra} FROM z
"""


INTERVAL_TYPE_COUNTS_ZERO_FILLED_SQL = zero_filled_sql(10_000_000)
INTERVAL_TYPE_COUNTS_ZERO_FILLED_JOB_SQL = zero_filled_sql(10_000, line=True)

CUMULATIVE_TYPE_COUNTS_SQL = f"""
WITH c AS (SELECT {tick_us('ingested_at', 3_000_000)} AS t, attack_type, count(*) AS n
           FROM attack_events WHERE {NOISE_FREE} GROUP BY 1, 2),
     ticks AS (SELECT DISTINCT t FROM c)
SELECT {as_ts('ticks.t')} AS tick, c.attack_type, sum(c.n) AS count
FROM ticks JOIN c ON c.t <= ticks.t GROUP BY ticks.t, c.attack_type
"""


def running_sums_sql(source: str, key: str, at_us: str, value: str, where: str) -> str:
    """Per 3.6-second tick, every key's sum of values timed before the tick."""
    return f"""
WITH i AS (SELECT {at_us} AS a, {key} AS k, {value} AS v FROM {source} WHERE {where}),
     c AS (SELECT a - (a % 3600000) + 3600000 AS t, k, sum(v) AS v FROM i GROUP BY 1, 2),
     ticks AS (SELECT DISTINCT t FROM c)
SELECT {as_ts('ticks.t')} AS tick, c.k AS {key}, CAST(sum(c.v) AS BIGINT) AS total
FROM ticks JOIN c ON c.t <= ticks.t GROUP BY ticks.t, c.k
"""


RUNNING_SUM_SNAPSHOTS_SQL = running_sums_sql(
    f"(SELECT {tick_us('ingested_at', 10_000_000)} - 10000000 AS s, attack_type, count(*) AS n "
    f"FROM attack_events WHERE {NOISE_FREE} GROUP BY 1, 2) w",
    "attack_type", "s", "n", "TRUE")

COUNT_UPDATE_SUMS_SQL = running_sums_sql(
    "count_updates", "count_key", "epoch_us(emitted_at)", "reported_count",
    "count_key IS NOT NULL AND reported_count IS NOT NULL")

TYPE_COUNT_UPDATE_STREAM_SQL = f"""
WITH c AS (SELECT {tick_us('ingested_at', 10_000_000)} AS t, attack_type, count(*) AS n
           FROM attack_events WHERE {NOISE_FREE} GROUP BY 1, 2)
SELECT {as_ts('t')} AS tick, attack_type,
       CAST(sum(n) OVER (PARTITION BY attack_type ORDER BY t) AS BIGINT) AS count
FROM c
"""

CHANGELOG_LATEST_COUNTS_SQL = """
WITH l AS (SELECT count_key, reported_count AS count, batch_id,
                  row_number() OVER (PARTITION BY count_key
                                     ORDER BY batch_id DESC, update_id DESC) AS r
           FROM count_updates WHERE count_key IS NOT NULL)
SELECT count_key, count, batch_id FROM l WHERE r = 1 AND count IS NOT NULL
"""

ORIGIN_COUNTRY_COUNTS_SQL = f"""
SELECT country_origin, count(*) AS count FROM attack_events
WHERE {NOISE_FREE} AND country_origin IS NOT NULL GROUP BY country_origin
"""

ATTACKER_IP_COUNTS_SQL = f"""
SELECT attacker_ip, count(*) AS count, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM attack_events WHERE {NOISE_FREE} AND attacker_ip IS NOT NULL GROUP BY attacker_ip
"""

DDOS_VOLUME_WINDOWS_SQL = f"""
WITH r AS (SELECT epoch_us(event_ts) - (epoch_us(event_ts) % 100000000) AS s, ddos_attack_length,
                  TRY_CAST(ddos_attack_bps AS DOUBLE) AS bps
           FROM attack_events WHERE attack_type = 'DDOS')
SELECT {as_ts('s')} AS window_start, {as_ts('s + 100000000')} AS window_end, count(*) AS attacks,
       CAST(sum(ddos_attack_length) AS BIGINT) AS total_length, sum(bps) AS total_bps,
       count(*) FILTER (WHERE bps IS NULL) AS bps_unknown
FROM r GROUP BY s
"""

CHANGELOG_SNAPSHOTS_JOB_SQL = """
WITH u AS (SELECT *, CAST(floor(batch_id / 8640) AS BIGINT) AS d FROM count_updates WHERE count_key IS NOT NULL),
r AS (SELECT s.d, u.*, row_number() OVER (PARTITION BY s.d, count_key ORDER BY batch_id DESC, update_id DESC) AS age
      FROM (SELECT DISTINCT d FROM u) s JOIN u ON u.d <= s.d)
SELECT 8640 * d + 8639 AS snapshot_batch, count_key, reported_count AS count, batch_id
FROM r WHERE age = 1 AND reported_count IS NOT NULL
"""
