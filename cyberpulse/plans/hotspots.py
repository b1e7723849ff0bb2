"""Hot-spot jobs: grid cell counts over the New York box and the Getis-Ord
Gi* score, in its standard form and as the legacy scorer computed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyberpulse.functions.columns import interval_end
from cyberpulse.operators import spatial as G
from cyberpulse.operators.filters import drop_protocol_noise
from cyberpulse.operators.hotspot_changes import hotspot_revisions, published_counts, score_trends
from cyberpulse.operators.ticks import interval_counts
from cyberpulse.plans.ingest import DECODED_FEED_CTE, staged_feed_records
from cyberpulse.plans.sql import IN_BOX, NOISE_FREE, as_ts, cell, tick_us
from cyberpulse.schemas import NYC_BOX
from cyberpulse.session import cut_lineage
from cyberpulse.sources.tables import attack_events, grid_lines

TICK = "10 seconds"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_protocol_noise(attack_events(spark, data_dir))


def _counts(spark: SparkSession, data_dir: str, every: str = TICK) -> DataFrame:
    return G.cell_counts(_records(spark, data_dir), "event_ts", every, NYC_BOX)


def _fed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.fed_box_cells(grid_lines(spark, data_dir), NYC_BOX)


def box_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise-free attacks whose target cell lies in the box, with the cell label."""
    rows = _records(spark, data_dir).select("event_id", "event_ts", "attack_type", "latitude",
                                            "longitude")
    return G.box_attacks(rows, NYC_BOX)


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise-free attacks per box cell in each 10-second interval of record time."""
    return _counts(spark, data_dir)


def cumulative_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time count per box cell as of each 10-second tick."""
    return G.cumulative_cell_counts(_counts(spark, data_dir), TICK)


def grid_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick: in-box total, grid-wide mean and population spread."""
    return G.grid_moments(_counts(spark, data_dir), NYC_BOX)


def grid_moments_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick: in-box total, and mean and spread as the legacy scorer had them."""
    return G.grid_moments_legacy(_counts(spark, data_dir), 2200)


def neighborhood_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick and box cell with a non-empty block: block count and weights."""
    return G.neighborhood_sums(_counts(spark, data_dir), NYC_BOX)


def getis_ord_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard Gi* of every box cell at every 10-second tick."""
    return G.getis_ord_dense(_counts(spark, data_dir), NYC_BOX)


def positive_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box cells with a defined Gi* above 0, per 10-second tick."""
    return G.getis_ord(_counts(spark, data_dir), NYC_BOX, positive_only=True)


def ordered_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every positive hot spot of each tick, numbered in ascending score order."""
    return G.ordered_hotspots(positive_hotspots(spark, data_dir))


def daily_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cells were hot spots on each day: positive Gi* with one-day ticks, ordered."""
    scores = G.getis_ord(_counts(spark, data_dir, "1 day"), NYC_BOX, positive_only=True)
    return G.ordered_hotspots(scores)


def daily_hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's touching hot spots merged into areas, so that one area gives
    one alert: its first cell, size, attacks and highest-scoring cell."""
    counts = cut_lineage(_counts(spark, data_dir, "1 day"))
    hot = cut_lineage(G.ordered_hotspots(G.getis_ord(counts, NYC_BOX, positive_only=True)))
    cell = ["tick", "cell_lat", "cell_lon"]
    peak = F.max_by(F.struct("cell_lat", "cell_lon", "gscore"), "position")
    return (G.touching_areas(hot).join(hot, cell).join(counts, cell, "left")
            .groupBy("tick", "area_lat", "area_lon")
            .agg(F.count("*").alias("cells"), F.coalesce(F.sum("count"), F.lit(0)).alias("attacks"), peak.alias("peak"))
            .select("tick", "area_lat", "area_lon", "cells", "attacks", F.col("peak.cell_lat").alias("peak_lat"),
                    F.col("peak.cell_lon").alias("peak_lon"), F.col("peak.gscore").alias("peak_gscore")))


def daily_hotspot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's hot spots as known at midnight against those from all its
    records: which were added, withdrawn or kept once late records were in."""
    attacks = G.box_attacks(_records(spark, data_dir).select("event_ts", "ingested_at", "latitude", "longitude"), NYC_BOX)
    counts = cut_lineage(
        attacks.withColumn("tick", interval_end("event_ts", "1 day")).groupBy("tick", "cell_lat", "cell_lon")
        .agg(F.count("*").alias("count"), F.count_if(F.col("ingested_at") < F.col("tick")).alias("at_close")))
    cell = ["tick", "cell_lat", "cell_lon"]
    at_close = G.getis_ord_dense(counts.where("at_close > 0").select(*cell, F.col("at_close").alias("count")), NYC_BOX)
    final = G.getis_ord_dense(counts.select(*cell, "count"), NYC_BOX)
    was, now = (F.coalesce(F.col(c) > 0, F.lit(False)) for c in ("gscore_at_close", "gscore_final"))
    return (final.withColumnRenamed("gscore", "gscore_final")
            .join(at_close.withColumnRenamed("gscore", "gscore_at_close"), cell, "left").where(was | now)
            .select(*cell, "gscore_at_close", "gscore_final",
                    F.when(was & now, "kept").when(now, "added").otherwise("withdrawn").alias("change")))


def hotspot_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hot spots are heating up or cooling down, by the Mann-Kendall trend of
    their daily scores; a day on which a cell is no hot spot counts as 0."""
    counts = cut_lineage(_counts(spark, data_dir, "1 day"))
    hot = G.getis_ord(counts, NYC_BOX, positive_only=True).select("tick", "cell_lat", "cell_lon", F.round("gscore", 6).alias("g"))
    return score_trends(cut_lineage(hot), counts.select("tick").distinct())


def world_daily_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which places anywhere in the world were attack hot spots on each day.

    The grid is every cell ever attacked.  Missing and impossible positions are left out.
    """
    latitude, longitude = F.col("latitude"), F.col("longitude")
    known = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180) & ((latitude != 0) | (longitude != 0))
    cells = G.with_cells(_records(spark, data_dir).select("event_ts", "latitude", "longitude").where(known))
    counts = cut_lineage(interval_counts(cells, ["cell_lat", "cell_lon"], "event_ts", "1 day"))
    return G.open_grid_hotspots(counts)


def hotspot_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot spots published every hour, with corrections of earlier ticks where late
    records changed them."""
    attacks = G.box_attacks(_records(spark, data_dir).select("event_ts", "ingested_at", "latitude", "longitude"), NYC_BOX)
    return hotspot_revisions(cut_lineage(published_counts(attacks, "event_ts", "ingested_at", TICK, "1 hour")), NYC_BOX)


def growing_grid_hotspots(records: DataFrame, grid_lines: DataFrame) -> DataFrame:
    """Positive hot spots of the cells that the grid feed named before the tick.

    ``grid_lines`` holds ``line`` and its time ``arrived_at``.  A cell counts as fed
    from its earliest line on.
    """
    counts = G.cell_counts(drop_protocol_noise(records), "event_ts", TICK, NYC_BOX)
    return G.hotspots_of_fed_cells(G.getis_ord(counts, NYC_BOX, positive_only=True), G.fed_cell_times(grid_lines, "arrived_at", NYC_BOX))


def getis_ord_legacy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy score of every box cell at every 10-second tick, drift included."""
    return G.getis_ord_legacy_dense(_counts(spark, data_dir), TICK, NYC_BOX, 2200, 2200)


def legacy_score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard and legacy scores side by side wherever either is positive."""
    return G.score_comparison(_counts(spark, data_dir), TICK, NYC_BOX, 2200, 2200)


def fed_cell_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive standard hot spots restricted to the cells of the grid feed."""
    return G.fed_cells_only(positive_hotspots(spark, data_dir), _fed_cells(spark, data_dir))


def _published(ordered: DataFrame) -> DataFrame:
    return ordered.withColumn("line", G.score_line())


def hotspot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick, the grid-fed cells with positive Gi*, ascending, as
    ``tickMillis##lat##lon##score`` lines keyed by cell."""
    return _published(G.ordered_hotspots(fed_cell_hotspots(spark, data_dir)))


def hotspot_legacy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-spot job with the legacy score (diagonal neighbours, all-time
    cell counts, per-interval total, n = 2200)."""
    scores = G.getis_ord_legacy(_counts(spark, data_dir), TICK, NYC_BOX, 2200, 2200,
                                positive_only=True)
    fed = G.fed_cells_only(scores, _fed_cells(spark, data_dir))
    return _published(G.ordered_hotspots(fed))


def hotspot_legacy_all_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest scorer: legacy score with n = 2276 and divisor 2275 for
    every grid-fed box cell at every tick, whatever its sign."""
    scores = G.getis_ord_legacy_cells(_counts(spark, data_dir), _fed_cells(spark, data_dir), TICK,
                                      NYC_BOX, 2276, 2275)
    return scores.withColumn("line", G.score_line())


def feed_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot spots straight from the raw feed: decoded, noise-free records
    staged once, then positive Gi* per 10-second tick of transport time."""
    staged = staged_feed_records(spark, data_dir, noise_free=True)
    counts = G.cell_counts(staged, "ts", TICK, NYC_BOX)
    return G.ordered_hotspots(G.getis_ord(counts, NYC_BOX, positive_only=True))


# ------------------------------------------------------------------ reference SQL
# Dense statements over the full grid x ticks, independent of the sparse plan.

_BOX_CELLS = f"""
  SELECT event_id, event_ts, attack_type, latitude, longitude, cell_lat, cell_lon
  FROM (SELECT *, {cell('latitude')} AS cell_lat, {cell('longitude')} AS cell_lon
        FROM attack_events WHERE {NOISE_FREE}) WHERE {IN_BOX}"""


def _base(every_us: int, rows: str = _BOX_CELLS, ts: str = "event_ts") -> str:
    """CTEs: in-box rows, cell counts per tick, ticks, moments, grid, blocks, sparse sums."""
    return f"""
rows AS ({rows}),
cc AS (SELECT {tick_us(ts, every_us)} AS t, cell_lat, cell_lon, count(*) AS x
       FROM rows GROUP BY 1, 2, 3),
ticks AS (SELECT DISTINCT t FROM cc),
mom AS (SELECT t, sum(x) AS s1, sum(x * x) AS s2 FROM cc GROUP BY t),
grid AS (SELECT a AS cell_lat, b AS cell_lon FROM range(4050, 4091) r1(a), range(-7425, -7369) r2(b)),
blk AS (SELECT g.cell_lat, g.cell_lon, n.cell_lat AS nl, n.cell_lon AS nn FROM grid g JOIN grid n
        ON abs(g.cell_lat - n.cell_lat) <= 1 AND abs(g.cell_lon - n.cell_lon) <= 1),
w AS (SELECT cell_lat, cell_lon, count(*) AS w FROM blk GROUP BY 1, 2),
lsum AS (SELECT cc.t, blk.cell_lat, blk.cell_lon, sum(cc.x) AS l FROM cc
         JOIN blk ON cc.cell_lat = blk.nl AND cc.cell_lon = blk.nn GROUP BY 1, 2, 3),
dense AS (SELECT ticks.t, grid.cell_lat, grid.cell_lon FROM ticks, grid),
std AS (SELECT d.t, d.cell_lat, d.cell_lon, coalesce(l.l, 0) AS l, w.w, m.s1, m.s2,
               m.s1 / 2296.0 AS mean, sqrt(m.s2 / 2296.0 - (m.s1 / 2296.0) * (m.s1 / 2296.0)) AS s
        FROM dense d JOIN w USING (cell_lat, cell_lon) JOIN mom m USING (t)
        LEFT JOIN lsum l USING (t, cell_lat, cell_lon)),
gstd AS (SELECT t, cell_lat, cell_lon,
                CASE WHEN s * sqrt((2296.0 * w - w * w) / 2295.0) = 0 THEN NULL
                     ELSE (l - mean * w) / (s * sqrt((2296.0 * w - w * w) / 2295.0)) END AS gscore
         FROM std)"""


def _legacy(n: int, divisor: int) -> str:
    """CTE ``gleg``: the as-coded score of every box cell at every tick."""
    return f"""
cum AS (SELECT ticks.t, cc.cell_lat, cc.cell_lon, sum(cc.x) AS xx FROM ticks
        JOIN cc ON cc.t <= ticks.t GROUP BY 1, 2, 3),
leg AS (SELECT d.t, d.cell_lat, d.cell_lon, m.s1 AS s_total,
               coalesce(c1.xx, 0) + coalesce(c2.xx, 0) + coalesce(c3.xx, 0) AS dd
        FROM dense d JOIN mom m USING (t)
        LEFT JOIN cum c1 ON c1.t = d.t AND c1.cell_lat = d.cell_lat - 1 AND c1.cell_lon = d.cell_lon - 1
        LEFT JOIN cum c2 ON c2.t = d.t AND c2.cell_lat = d.cell_lat AND c2.cell_lon = d.cell_lon
        LEFT JOIN cum c3 ON c3.t = d.t AND c3.cell_lat = d.cell_lat + 1 AND c3.cell_lon = d.cell_lon + 1),
gleg AS (SELECT t, cell_lat, cell_lon,
                CASE WHEN s_total = 0 THEN 0.0
                     ELSE (3.0 * dd - 9.0 * (s_total / {n}.0))
                          / (sqrt(s_total * s_total / {n}.0 - (s_total / {n}.0) * (s_total / {n}.0))
                             * sqrt((9.0 * {n} - 81.0) / {divisor}.0)) END AS gscore
         FROM leg)"""


_FED = r"""
fed AS (SELECT DISTINCT cell_lat, cell_lon FROM (
          SELECT TRY_CAST(regexp_extract(b, '^([+-]?[0-9]+)(,|##)([+-]?[0-9]+)$', 1) AS INTEGER) AS cell_lat,
                 TRY_CAST(regexp_extract(b, '^([+-]?[0-9]+)(,|##)([+-]?[0-9]+)$', 3) AS INTEGER) AS cell_lon
          FROM (SELECT regexp_replace(line, '[()"\s]', '', 'g') AS b FROM grid_lines)
          WHERE regexp_matches(b, '^([+-]?[0-9]+)(,|##)([+-]?[0-9]+)$'))
        WHERE cell_lat BETWEEN 4050 AND 4090 AND cell_lon BETWEEN -7425 AND -7370)"""


def _ordered(src: str, line: bool = False) -> str:
    extra = (", CAST(t // 1000 AS VARCHAR) || '##' || CAST(cell_lat AS VARCHAR) || '##' || "
             "CAST(cell_lon AS VARCHAR) || '##' || printf('%.6f', gscore) AS line") if line else ""
    return f"""
SELECT {as_ts('t')} AS tick,
       CAST(row_number() OVER (PARTITION BY t ORDER BY round(gscore, 6), cell_lat, cell_lon)
            AS INTEGER) AS position,
       cell_lat, cell_lon, gscore{extra}
FROM {src}"""


BOX_ATTACKS_SQL = f"""
SELECT event_id, event_ts, attack_type, latitude, longitude, cell_lat, cell_lon,
       CAST(cell_lat AS VARCHAR) || '##' || CAST(cell_lon AS VARCHAR) AS coords
FROM ({_BOX_CELLS})
"""

CELL_COUNTS_SQL = f"WITH {_base(10_000_000)} SELECT {as_ts('t')} AS tick, cell_lat, cell_lon, x AS count FROM cc"

CUMULATIVE_CELL_COUNTS_SQL = f"""
WITH {_base(10_000_000)},
cum AS (SELECT ticks.t, cc.cell_lat, cc.cell_lon, sum(cc.x) AS xx FROM ticks
        JOIN cc ON cc.t <= ticks.t GROUP BY 1, 2, 3)
SELECT {as_ts('t')} AS tick, cell_lat, cell_lon, CAST(xx AS BIGINT) AS count FROM cum
"""

GRID_MOMENTS_SQL = f"""
WITH {_base(10_000_000)}
SELECT {as_ts('t')} AS tick, CAST(s1 AS BIGINT) AS total, s1 / 2296.0 AS mean,
       sqrt(s2 / 2296.0 - (s1 / 2296.0) * (s1 / 2296.0)) AS stddev FROM mom
"""

GRID_MOMENTS_LEGACY_SQL = f"""
WITH {_base(10_000_000)}
SELECT {as_ts('t')} AS tick, CAST(s1 AS BIGINT) AS total, s1 / 2200.0 AS mean,
       sqrt(s1 * s1 / 2200.0 - (s1 / 2200.0) * (s1 / 2200.0)) AS stddev FROM mom
"""

NEIGHBORHOOD_SUMS_SQL = f"""
WITH {_base(10_000_000)}
SELECT {as_ts('t')} AS tick, cell_lat, cell_lon, CAST(l AS BIGINT) AS sum_wx,
       CAST(w AS INTEGER) AS sum_w, CAST(w AS INTEGER) AS sum_ww
FROM std WHERE l > 0
"""

GETIS_ORD_SCORES_SQL = f"""
WITH {_base(10_000_000)}
SELECT {as_ts('t')} AS tick, cell_lat, cell_lon, gscore FROM gstd
"""

POSITIVE_HOTSPOTS_SQL = f"""
WITH {_base(10_000_000)}
SELECT {as_ts('t')} AS tick, cell_lat, cell_lon, gscore FROM gstd
WHERE gscore IS NOT NULL AND NOT isnan(gscore) AND gscore > 0
"""

ORDERED_HOTSPOTS_SQL = f"""
WITH {_base(10_000_000)},
pos AS (SELECT * FROM gstd WHERE gscore IS NOT NULL AND NOT isnan(gscore) AND gscore > 0)
{_ordered('pos')}
"""

DAILY_HOTSPOTS_SQL = f"""
WITH {_base(86_400_000_000)},
pos AS (SELECT * FROM gstd WHERE gscore IS NOT NULL AND NOT isnan(gscore) AND gscore > 0)
{_ordered('pos')}
"""

DAILY_HOTSPOT_AREAS_SQL = f"""
WITH RECURSIVE hot AS ({DAILY_HOTSPOTS_SQL}),
reach AS (SELECT tick, cell_lat AS a, cell_lon AS b, cell_lat, cell_lon FROM hot
          UNION
          SELECT r.tick, r.a, r.b, h.cell_lat, h.cell_lon FROM reach r JOIN hot h
          ON h.tick = r.tick AND abs(h.cell_lat - r.cell_lat) <= 1 AND abs(h.cell_lon - r.cell_lon) <= 1),
area AS (SELECT tick, cell_lat, cell_lon, min((a, b)) AS first FROM reach GROUP BY ALL),
attacks AS (SELECT {as_ts(tick_us('event_ts', 86_400_000_000))} AS tick, cell_lat, cell_lon, count(*) AS n
            FROM ({_BOX_CELLS}) GROUP BY ALL)
SELECT tick, first[1] AS area_lat, first[2] AS area_lon, count(*) AS cells,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS attacks, arg_max(cell_lat, position) AS peak_lat,
       arg_max(cell_lon, position) AS peak_lon, arg_max(gscore, position) AS peak_gscore
FROM area JOIN hot USING (tick, cell_lat, cell_lon) LEFT JOIN attacks USING (tick, cell_lat, cell_lon)
GROUP BY tick, first
"""

_AT_CLOSE = f"{_BOX_CELLS} AND epoch_us(ingested_at) < {tick_us('event_ts', 86_400_000_000)}"

DAILY_HOTSPOT_RESTATEMENTS_SQL = f"""
WITH fin AS (WITH {_base(86_400_000_000)} SELECT * FROM gstd),
clo AS (WITH {_base(86_400_000_000, _AT_CLOSE)} SELECT * FROM gstd)
SELECT {as_ts('t')} AS tick, cell_lat, cell_lon, clo.gscore AS gscore_at_close, fin.gscore AS gscore_final,
       CASE WHEN clo.gscore > 0 AND fin.gscore > 0 THEN 'kept' WHEN fin.gscore > 0 THEN 'added'
            ELSE 'withdrawn' END AS change
FROM fin LEFT JOIN clo USING (t, cell_lat, cell_lon) WHERE fin.gscore > 0 OR clo.gscore > 0
"""

FED_CELL_HOTSPOTS_SQL = f"""
WITH {_base(10_000_000)}, {_FED}
SELECT {as_ts('t')} AS tick, cell_lat, cell_lon, gscore FROM gstd JOIN fed USING (cell_lat, cell_lon)
WHERE gscore IS NOT NULL AND NOT isnan(gscore) AND gscore > 0
"""

HOTSPOT_JOB_SQL = f"""
WITH {_base(10_000_000)}, {_FED},
pos AS (SELECT gstd.* FROM gstd JOIN fed USING (cell_lat, cell_lon)
        WHERE gscore IS NOT NULL AND NOT isnan(gscore) AND gscore > 0)
{_ordered('pos', line=True)}
"""

GETIS_ORD_LEGACY_SCORES_SQL = f"""
WITH {_base(10_000_000)}, {_legacy(2200, 2200)}
SELECT {as_ts('t')} AS tick, cell_lat, cell_lon, gscore FROM gleg
"""

HOTSPOT_LEGACY_JOB_SQL = f"""
WITH {_base(10_000_000)}, {_legacy(2200, 2200)}, {_FED},
pos AS (SELECT gleg.* FROM gleg JOIN fed USING (cell_lat, cell_lon)
        WHERE gscore IS NOT NULL AND NOT isnan(gscore) AND gscore > 0)
{_ordered('pos', line=True)}
"""

HOTSPOT_LEGACY_ALL_CELLS_JOB_SQL = f"""
WITH {_base(10_000_000)}, {_legacy(2276, 2275)}, {_FED}
SELECT {as_ts('t')} AS tick, cell_lat, cell_lon, gscore,
       CAST(t // 1000 AS VARCHAR) || '##' || CAST(cell_lat AS VARCHAR) || '##' ||
       CAST(cell_lon AS VARCHAR) || '##' ||
       CASE WHEN gscore IS NULL THEN 'null' ELSE printf('%.6f', gscore) END AS line
FROM gleg JOIN fed USING (cell_lat, cell_lon)
"""

LEGACY_SCORE_COMPARISON_SQL = f"""
WITH {_base(10_000_000)}, {_legacy(2200, 2200)}
SELECT {as_ts('t')} AS tick, cell_lat, cell_lon, gstd.gscore AS standard, gleg.gscore AS legacy,
       coalesce(gstd.gscore > 0 AND gleg.gscore > 0, FALSE) AS both_positive
FROM gstd JOIN gleg USING (t, cell_lat, cell_lon)
WHERE gstd.gscore > 0 OR gleg.gscore > 0
"""


def _feed_hotspots_sql() -> str:
    rows = f"""
  SELECT received_at, cell_lat, cell_lon
  FROM (SELECT *, {cell('latitude')} AS cell_lat, {cell('longitude')} AS cell_lon
        FROM decoded WHERE {NOISE_FREE}) WHERE {IN_BOX}"""
    return f"""
WITH {DECODED_FEED_CTE}, {_base(10_000_000, rows=rows, ts='received_at')},
pos AS (SELECT * FROM gstd WHERE gscore IS NOT NULL AND NOT isnan(gscore) AND gscore > 0)
{_ordered('pos')}
"""


FEED_HOTSPOTS_SQL = _feed_hotspots_sql()

# Every row of an earlier tick is compared at the hours that bring new ones.
HOTSPOT_REVISIONS_JOB_SQL = f"""
WITH a AS (SELECT {cell('latitude')} AS cell_lat, {cell('longitude')} AS cell_lon, {tick_us('event_ts', 10_000_000)} AS t,
                  {tick_us('ingested_at', 3_600_000_000)} AS known FROM attack_events WHERE {NOISE_FREE}),
r AS (SELECT *, greatest(known, (t + 3599999999) // 3600000000 * 3600000000) AS p FROM a WHERE {IN_BOX}),
v AS (SELECT DISTINCT t, p FROM r),
c AS (SELECT v.t, v.p, cell_lat, cell_lon, count(*) AS x FROM v JOIN r ON r.t = v.t AND r.p <= v.p GROUP BY ALL),
m AS (SELECT t, p, sum(x) / 2296.0 AS mean, sqrt(sum(x * x) / 2296.0 - (sum(x) / 2296.0) * (sum(x) / 2296.0)) AS s FROM c GROUP BY ALL),
l AS (SELECT t, p, cell_lat + i AS cell_lat, cell_lon + j AS cell_lon, sum(x) AS l
      FROM c, range(-1, 2) a(i), range(-1, 2) b(j) GROUP BY ALL),
w AS (SELECT *, (least(cell_lat + 1, 4090) - greatest(cell_lat - 1, 4050) + 1)
                * (least(cell_lon + 1, -7370) - greatest(cell_lon - 1, -7425) + 1) AS w FROM l WHERE {IN_BOX}),
g AS (SELECT t, p, cell_lat, cell_lon, (l - mean * w) / (s * sqrt((2296.0 * w - w * w) / 2295.0)) AS gscore
      FROM w JOIN m USING (t, p) WHERE l > mean * w AND s > 0),
o AS (SELECT t, p, lead(p) OVER (PARTITION BY t ORDER BY p) AS later FROM v),
b AS (SELECT t, later AS p, cell_lat, cell_lon, gscore AS was FROM g JOIN o USING (t, p) WHERE later IS NOT NULL)
SELECT {as_ts('p')} AS published_at, {as_ts('t')} AS tick, cell_lat, cell_lon,
       CASE WHEN was IS NULL THEN 'added' WHEN gscore IS NULL THEN 'withdrawn' ELSE 'rescored' END AS change, gscore
FROM g FULL JOIN b USING (t, p, cell_lat, cell_lon)
WHERE was IS NULL OR gscore IS NULL OR round(was, 6) <> round(gscore, 6)
"""

WORLD_DAILY_HOTSPOTS_SQL = f"""
WITH c AS (SELECT {tick_us('event_ts', 86_400_000_000)} AS t, {cell('latitude')} AS cell_lat, {cell('longitude')} AS cell_lon,
                  count(*) AS x
           FROM attack_events WHERE {NOISE_FREE} AND abs(latitude) <= 90 AND abs(longitude) <= 180
                                    AND NOT (latitude = 0 AND longitude = 0) GROUP BY ALL),
grid AS (SELECT DISTINCT cell_lat, cell_lon FROM c), size AS (SELECT count(*) AS n FROM grid),
m AS (SELECT t, sum(x) AS s1, sum(x * x) AS s2 FROM c GROUP BY t),
near AS (SELECT g.cell_lat, g.cell_lon, g.cell_lat + i AS near_lat, g.cell_lon + j AS near_lon
         FROM grid g, range(-1, 2) a(i), range(-1, 2) b(j)),
w AS (SELECT near.cell_lat, near.cell_lon, count(*) AS w FROM near JOIN grid ON grid.cell_lat = near_lat AND grid.cell_lon = near_lon
      GROUP BY ALL),
l AS (SELECT t, near.cell_lat, near.cell_lon, sum(x) AS l, sum(CASE WHEN c.cell_lat = near.cell_lat AND c.cell_lon = near.cell_lon
                                                              THEN x ELSE 0 END) AS own
      FROM near JOIN c ON c.cell_lat = near_lat AND c.cell_lon = near_lon GROUP BY ALL)
SELECT {as_ts('t')} AS tick, cell_lat, cell_lon, CAST(own AS BIGINT) AS attacks,
       (l - s1 / n * w) / (sqrt(s2 / n - (s1 / n) * (s1 / n)) * sqrt((n * w - w * w) / (n - 1))) AS gscore
FROM l JOIN w USING (cell_lat, cell_lon) JOIN m USING (t), size WHERE n * l > w * s1
"""

HOTSPOT_TRENDS_SQL = f"""
WITH hot AS (SELECT tick, cell_lat, cell_lon, round(gscore, 6) AS g FROM ({DAILY_HOTSPOTS_SQL})),
days AS (SELECT tick FROM (WITH {_base(86_400_000_000)} SELECT DISTINCT {as_ts('t')} AS tick FROM cc)),
cells AS (SELECT cell_lat, cell_lon, count(*) AS hot_days FROM hot GROUP BY ALL),
s AS (SELECT tick, cell_lat, cell_lon, coalesce(g, 0) AS g FROM days CROSS JOIN cells LEFT JOIN hot USING (tick, cell_lat, cell_lon)),
t AS (SELECT cell_lat, cell_lon, sum(t * (t - 1) * (2 * t + 5)) AS ties
      FROM (SELECT cell_lat, cell_lon, g, count(*) AS t FROM s GROUP BY ALL) GROUP BY ALL),
p AS (SELECT cell_lat, cell_lon, coalesce(sum(sign(y.g - x.g)), 0) AS trend
      FROM s x JOIN s y USING (cell_lat, cell_lon) WHERE y.tick > x.tick GROUP BY ALL)
SELECT cell_lat, cell_lon, hot_days, CAST(coalesce(trend, 0) AS BIGINT) AS trend,
       CASE WHEN coalesce(trend, 0) = 0 THEN 0 ELSE (trend - sign(trend)) / sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18) END AS z
FROM cells JOIN t USING (cell_lat, cell_lon) LEFT JOIN p USING (cell_lat, cell_lon), (SELECT count(*) AS n FROM days)
"""
