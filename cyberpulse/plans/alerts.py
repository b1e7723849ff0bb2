"""Alerting jobs: addresses that dominate, hot spots that come and go, hours
with a surge, and attackers' bursts of activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyberpulse.functions.columns import address_list, interval_end
from cyberpulse.operators.filters import drop_protocol_noise
from cyberpulse.operators.graphs import connected_components
from cyberpulse.operators.hotspot_changes import changes_between_ticks
from cyberpulse.operators.ticks import bucket_of
from cyberpulse.plans.counting import hourly_type_counts
from cyberpulse.plans.hotspots import TICK, cell_counts, positive_hotspots
from cyberpulse.plans.sql import NOISE_FREE, as_ts, tick_us
from cyberpulse.session import cut_lineage
from cyberpulse.sources.tables import attack_events

BASELINE_HOURS = 24
SESSION_GAP = "30 minutes"


def attacker_ip_tick_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attacker address's share of the attacks that arrive in 10 seconds.

    Attacks without an address count in the total but have no row.
    """
    counts = (drop_protocol_noise(attack_events(spark, data_dir))
              .groupBy(interval_end("ingested_at", TICK).alias("tick"), "attacker_ip").agg(F.count(F.lit(1)).alias("count")))
    return shares_of_ticks(counts)


def shares_of_ticks(counts: DataFrame) -> DataFrame:
    """``count``, ``total`` and ``share`` of each address, from the counts per tick and
    address.  Totals are summed apart, so that no task holds all addresses of a tick."""
    totals = counts.groupBy("tick").agg(F.sum("count").alias("total"))
    return (counts.where(F.col("attacker_ip").isNotNull()).join(totals, "tick")
            .select("tick", "attacker_ip", "count", "total", (F.col("count") / F.col("total")).alias("share")))


def hotspot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells that became or stopped being hot spots since the tick before."""
    return changes_between_ticks(positive_hotspots(spark, data_dir), cell_counts(spark, data_dir).select("tick").distinct(), TICK)


def attack_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a type arrived far more often than over the day before.

    An hour is a surge if its count is more than three standard deviations above
    the mean of the 24 hours before it, silent ones included.  Hours of the
    first day have no baseline and are left out.
    """
    hourly = hourly_type_counts(spark, data_dir).select("tick", "attack_type", "count")
    hour, hours = F.expr("INTERVAL 1 HOUR"), F.lit(BASELINE_HOURS)
    exact = "decimal(38,0)"     # the squares of large counts must not be rounded
    baseline = (hourly.select("attack_type", F.col("count").cast(exact).alias("n"), F.explode(F.sequence(
        F.col("tick") + hour, F.col("tick") + F.expr(f"INTERVAL {BASELINE_HOURS} HOURS"), hour)).alias("tick"))
        .groupBy("tick", "attack_type").agg(F.sum("n").cast(exact).alias("s"), F.sum(F.col("n") * F.col("n")).cast(exact).alias("q")))
    first = hourly.agg(F.min("tick")).scalar()
    s, q = (F.coalesce(F.col(name), F.lit(0).cast(exact)) for name in ("s", "q"))
    excess, spread = hours * F.col("count") - s, hours * q - s * s
    return (hourly.where(F.col("tick") >= first + F.expr(f"INTERVAL {BASELINE_HOURS} HOURS"))
            .join(baseline, ["tick", "attack_type"], "left")
            .where((excess > 0) & (excess * excess > 9 * spread))
            .select("tick", "attack_type", "count", (s.cast("double") / BASELINE_HOURS).alias("baseline_mean"),
                    (F.sqrt(spread.cast("double")) / BASELINE_HOURS).alias("baseline_stddev")))


def attacker_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attacker address's bursts of activity, split at 30 minutes of silence.

    A session's start is found in two levels, within stretches of time and
    across them, so that no task holds all attacks of a busy address.
    """
    attacks = (drop_protocol_noise(attack_events(spark, data_dir)).where(F.col("attacker_ip").isNotNull())
               .select("attacker_ip", "event_ts", "latitude", "longitude"))
    times = (attacks.groupBy("attacker_ip", "event_ts").count()
             .select("attacker_ip", "event_ts", bucket_of("event_ts", "10 seconds").alias("stretch")))
    stretch = Window.partitionBy("attacker_ip", "stretch").orderBy("event_ts")
    last = times.groupBy("attacker_ip", "stretch").agg(F.max("event_ts").alias("last"))
    across = Window.partitionBy("attacker_ip").orderBy("stretch")
    earlier = last.select("attacker_ip", "stretch", F.lag("last").over(across).alias("last_before"))
    before = F.coalesce(F.lag("event_ts").over(stretch), F.col("last_before"))
    starts = times.join(earlier, ["attacker_ip", "stretch"]).withColumn("before", before).withColumn(
        "start", F.when(F.col("before").isNull() | (F.col("event_ts") > F.col("before") + F.expr(f"INTERVAL {SESSION_GAP}")),
                        F.col("event_ts")))
    newest = starts.groupBy("attacker_ip", "stretch").agg(F.max("start").alias("newest"))
    carried = newest.select("attacker_ip", "stretch", F.max("newest").over(
        across.rowsBetween(Window.unboundedPreceding, -1)).alias("open"))
    session = starts.join(carried, ["attacker_ip", "stretch"]).select(
        "attacker_ip", "event_ts", F.coalesce(F.max("start").over(stretch), F.col("open")).alias("session_start"))
    # Adding 0.0 makes one target of 0.0 and -0.0.
    target = F.struct((F.col("latitude") + 0.0).alias("a"), (F.col("longitude") + 0.0).alias("b"))
    return (attacks.join(session, ["attacker_ip", "event_ts"]).groupBy("attacker_ip", "session_start")
            .agg(F.max("event_ts").alias("session_end"), F.count(F.lit(1)).alias("attacks"),
                 F.count_distinct(target).alias("targets")))


def ddos_botnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's botnets: the addresses that take part in the same DDOS attacks,
    directly or through others, so that a botnet can be blocked as one."""
    addresses = F.array_distinct(F.filter(address_list("ddos_origin"), lambda a: a != ""))   # null ones go too
    attacks = cut_lineage(
        attack_events(spark, data_dir).where("attack_type = 'DDOS'").groupBy("event_id")
        .agg(F.first(F.struct("event_ts", "ddos_origin")).alias("r"))
        .select(F.to_date("r.event_ts").alias("day"), F.col("r.ddos_origin").alias("ddos_origin"))
        .select("day", addresses.alias("addresses")).where(F.size("addresses") > 0)
        .select("day", "addresses", F.array_min("addresses").alias("least")))
    member = F.struct("day", "address")
    named = attacks.select("day", "least", F.explode("addresses").alias("address"))
    groups = connected_components(named.select(F.struct("day", F.col("least").alias("address")).alias("a"), member.alias("b")))
    members = (named.select(member.alias("node")).distinct().join(groups, "node", "left")
               .select("node.*", F.coalesce("component.address", "node.address").alias("botnet")))
    members = cut_lineage(members)
    sizes = members.groupBy("day", "botnet").agg(F.count(F.lit(1)).alias("addresses"))
    counts = (attacks.groupBy("day", F.col("least").alias("address")).agg(F.count(F.lit(1)).alias("n"))
              .join(members, ["day", "address"]).groupBy("day", "botnet").agg(F.sum("n").alias("attacks")))
    return members.join(sizes, ["day", "botnet"]).join(counts, ["day", "botnet"]).select("day", "address", "botnet", "addresses", "attacks")


# ------------------------------------------------------------------ reference SQL

ATTACKER_IP_TICK_SHARE_SQL = f"""
WITH c AS (SELECT {tick_us('ingested_at', 10_000_000)} AS t, attacker_ip, count(*) AS n
           FROM attack_events WHERE {NOISE_FREE} GROUP BY 1, 2),
s AS (SELECT t, sum(n) AS total FROM c GROUP BY t)
SELECT {as_ts('t')} AS tick, attacker_ip, n AS count, CAST(total AS BIGINT) AS total, n / total AS share
FROM c JOIN s USING (t) WHERE attacker_ip IS NOT NULL
"""

ATTACK_SURGE_ALERTS_SQL = f"""
WITH c AS (SELECT {tick_us('ingested_at', 3_600_000_000)} AS t, attack_type, count(*) AS n
           FROM attack_events WHERE {NOISE_FREE} GROUP BY 1, 2),
b AS (SELECT a.t, a.attack_type, a.n, coalesce(sum(p.n), 0) AS s, coalesce(sum(p.n * p.n), 0) AS q
      FROM c a LEFT JOIN c p ON p.attack_type = a.attack_type AND p.t < a.t AND p.t >= a.t - 86400000000
      GROUP BY ALL)
SELECT {as_ts('t')} AS tick, attack_type, n AS count, s / 24 AS baseline_mean, sqrt(24 * q - s * s) / 24 AS baseline_stddev
FROM b WHERE t >= (SELECT min(t) FROM c) + 86400000000 AND 24 * n > s AND (24 * n - s) * (24 * n - s) > 9 * (24 * q - s * s)
"""

ATTACKER_SESSIONS_SQL = f"""
WITH a AS (SELECT attacker_ip, event_ts, latitude + 0.0 AS lat, longitude + 0.0 AS lon,
                  lag(event_ts) OVER (PARTITION BY attacker_ip ORDER BY event_ts) AS before
           FROM attack_events WHERE {NOISE_FREE} AND attacker_ip IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR event_ts > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY attacker_ip ORDER BY event_ts) AS session FROM a)
SELECT attacker_ip, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS attacks,
       count(DISTINCT (lat, lon)) AS targets
FROM s GROUP BY attacker_ip, session
"""

_STRINGS_AND_NULLS = r'''^\s*\[\s*(("([^"\\]|\\.)*"|null)\s*(,\s*("([^"\\]|\\.)*"|null)\s*)*)?\]\s*$'''

DDOS_BOTNETS_SQL = f"""
WITH RECURSIVE a AS (
    SELECT DISTINCT event_id, CAST(event_ts AS DATE) AS day,
           CASE WHEN regexp_matches(ddos_origin, '{_STRINGS_AND_NULLS}') THEN CAST(from_json(ddos_origin, '["VARCHAR"]') AS VARCHAR[])
                ELSE [ddos_origin] END AS l
    FROM attack_events WHERE attack_type = 'DDOS'),
m AS (SELECT DISTINCT event_id, day, address FROM (SELECT event_id, day, unnest(l) AS address FROM a) WHERE address <> ''),
e AS (SELECT DISTINCT x.day, x.address AS p, y.address AS q FROM m x JOIN m y USING (event_id, day)),
r AS (SELECT day, p, q FROM e UNION SELECT r.day, r.p, e.q FROM r JOIN e ON e.day = r.day AND e.p = r.q),
b AS (SELECT day, p AS address, min(q) AS botnet, count(*) AS addresses FROM r GROUP BY ALL),
n AS (SELECT day, botnet, count(DISTINCT event_id) AS attacks FROM b JOIN m USING (day, address) GROUP BY ALL)
SELECT day, address, botnet, addresses, attacks FROM b JOIN n USING (day, botnet)
"""
