"""Small hand-built cases for the operators, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cyberpulse.functions import columns as C
from cyberpulse.operators import spatial as G
from cyberpulse.operators import ticks as T
from cyberpulse.operators.filters import drop_protocol_noise
from cyberpulse.operators.recent import last_attacks, rank_recent
from cyberpulse.operators.windows import hopping_counts

EPOCH = dt.datetime(2024, 1, 1)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


TICK_ROWS = [
    (1, 1, "MALWARE", 40.705, -74.005, '"US"'),
    (2, 2, "MALWARE", 40.705, -74.005, '["US"]'),
    (3, 3, "DDOS", 40.715, -73.995, '"US"'),
    (4, 4, "TELNET", 40.605, -73.805, '"US"'),
    (5, 10, "MALWARE", 51.5, -0.12, '["GB","IE"]'),
    (6, 12, "BACKDOOR", 40.705, -74.005, '"US"'),
    (7, 35, "DDOS", 40.715, -73.995, '"US"'),
]
SCHEMA = ("event_id long, event_ts timestamp, ingested_at timestamp, attack_type string, "
          "attack_subtype string, timestamp string, latitude double, longitude double, "
          "country_target string, city_target string")


@pytest.fixture(scope="module")
def ticks_df(spark):
    rows = [(seq, at(s), at(s), t, "sub", None, lat, lon, c, "CITY")
            for seq, s, t, lat, lon, c in TICK_ROWS]
    return spark.createDataFrame(rows, SCHEMA)


def as_dict(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def by_tick(df, value_col="count", key="attack_type"):
    out = {}
    for r in df.collect():
        out.setdefault(int((r["tick"] - EPOCH).total_seconds()), {})[r[key]] = r[value_col]
    return out


def test_touching_cells_form_areas(spark):
    cells = [(1, 5, 5), (1, 6, 6), (1, 7, 5), (1, 5, 8), (1, 9, 5), (2, 6, 5)]
    df = spark.createDataFrame(cells, "tick long, cell_lat int, cell_lon int").withColumn("tick", F.timestamp_seconds("tick"))
    got = {(r.t, r.cell_lat, r.cell_lon): (r.area_lat, r.area_lon)
           for r in G.touching_areas(df).withColumn("t", F.unix_seconds("tick")).collect()}
    assert got == {(1, 5, 5): (5, 5), (1, 6, 6): (5, 5), (1, 7, 5): (5, 5), (1, 5, 8): (5, 8), (1, 9, 5): (9, 5),
                   (2, 6, 5): (6, 5)}


def test_interval_counts_zero_fill_and_cumulative(ticks_df):
    clean = drop_protocol_noise(ticks_df)
    w4 = T.interval_counts(clean, ["attack_type"], "ingested_at", "10 seconds")
    assert by_tick(w4) == {10: {"MALWARE": 2, "DDOS": 1}, 20: {"MALWARE": 1, "BACKDOOR": 1},
                           40: {"DDOS": 1}}
    w5 = T.zero_filled(w4, ["attack_type"], "10 seconds")
    assert by_tick(w5) == {10: {"MALWARE": 2, "DDOS": 1},
                           20: {"MALWARE": 1, "DDOS": 0, "BACKDOOR": 1},
                           40: {"MALWARE": 0, "DDOS": 1, "BACKDOOR": 0}}
    w6 = T.snapshot_totals(w4, ["attack_type"], "10 seconds", "count", "total")
    cumulative = {10: {"MALWARE": 2, "DDOS": 1}, 20: {"MALWARE": 3, "DDOS": 1, "BACKDOOR": 1},
                  40: {"MALWARE": 3, "DDOS": 2, "BACKDOOR": 1}}
    assert by_tick(w6, "total") == cumulative
    # Fed with the interval counts timed at their window start, the running
    # sums give the same totals.
    started = w4.withColumn("at", F.col("tick") - F.expr("INTERVAL 10 SECONDS"))
    sums = T.interval_counts(started, ["attack_type"], "at", "10 seconds", value="count")
    w7 = T.snapshot_totals(sums, ["attack_type"], "10 seconds", "count", "total")
    assert by_tick(w7, "total") == cumulative


def test_running_sum_adds_values_as_given(spark):
    rows = spark.createDataFrame([(at(1), "K", 1), (at(2), "K", 2), (at(3), "K", 3)],
                                 "ts timestamp, k string, v long")
    sums = T.interval_counts(rows, ["k"], "ts", "10 seconds", value="v")
    out = T.snapshot_totals(sums, ["k"], "10 seconds", "count", "total")
    assert [r["total"] for r in out.collect()] == [6]


def test_recent_locations_carried_over_many_chunks(spark):
    rng = random.Random(4)
    # A chunk for each one-second tick; a few of the seven locations are silent for long.
    rows = [(at(rng.randrange(45) + rng.random() / 2), i, min(rng.randrange(40), 6) * 1.0, 0.0) for i in range(60)]
    rows += [(at(0.9 + i), 100 + i, 7.0 + i, 0.0) for i in range(2)]
    df = spark.createDataFrame(rows, "ts timestamp, event_id long, latitude double, longitude double")
    last = last_attacks(df, "1 second", ts="ts")
    got = {}
    for r in rank_recent(last, "1 second", 5, chunk="1 second").collect():
        got.setdefault(r["tick"], {})[r["rank"]] = r["latitude"]
    want = {}
    for tick in got:
        end = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=tick)
        seen = {place: (ts, i) for ts, i, place, _ in sorted(rows) if ts < end}
        want[tick] = dict(enumerate(sorted(seen, key=seen.get, reverse=True)[:5], 1))
    assert len(got) > 25 and got == want


def test_noise_rule(spark):
    types = ["TELNET", "SMTP", "MICROSOFT-DS", "HTTPS", "MS-SQL-S", "WORMS", "SSH", None,
             "MALWARE", "SMTPS", "TELNETS", "telnet", ""]
    df = spark.createDataFrame([(t,) for t in types], "attack_type string")
    kept = sorted(r[0] for r in drop_protocol_noise(df).collect())
    assert kept == sorted(["MALWARE", "SMTPS", "TELNETS", "telnet", ""])


def test_scalar_functions(spark):
    df = spark.createDataFrame([(40.0, 0.0001, '"US"'), (40.55, -73.999, '["US"]'),
                                (-74.259, 1.0, '["US","CN"]'), (float("nan"), 2.0, "23")],
                               "a double, b double, c string")
    r = df.select(C.location_key("a", "b").alias("k"), C.grid_cell_lat("a").alias("cell"),
                  C.clean_country("c").alias("country")).collect()
    assert r[0]["k"] == "40.0_1.0E-4"
    assert [x["cell"] for x in r] == [4000, 4054, -7425, None]
    assert [x["country"] for x in r] == ["US", "US", "US, CN", "23"]
    assert df.select(C.grid_cell_lon("b")).collect()[1][0] == -7399


def test_grid_line_forms(spark):
    # Made-up feed lines covering every accepted spelling and some junk.
    lines = ["(4050, -7425)", '"(4050,-7425)"', "4050,-7425", "4050## -7425", "  ", None,
             "lat,lon", "4050.5,-7425", "4050 -7425"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    cells = G.distinct_grid_cells(df).collect()
    assert [(c["cell_lat"], c["cell_lon"], c["lines"]) for c in cells] == [(4050, -7425, 4)]


def test_neighbourhoods(spark):
    cells = spark.createDataFrame([(4070, -7400), (4050, -7400), (4050, -7425), (4000, -7400)],
                                  "cell_lat int, cell_lon int")
    n = as_dict(G.grid_neighbors(cells).groupBy("cell_lat", "cell_lon").count(),
                ["cell_lat", "cell_lon"], "count")
    assert n == {(4070, -7400): 9, (4050, -7400): 6, (4050, -7425): 4}
    legacy = as_dict(G.grid_neighbors_legacy(cells).groupBy("cell_lat", "cell_lon").count(),
                     ["cell_lat", "cell_lon"], "count")
    assert legacy == {(4070, -7400): 9, (4050, -7400): 9, (4050, -7425): 9}
    m = {(r["cell_lat"], r["cell_lon"]): r["neighbors"] for r in G.grid_map(cells).collect()}
    assert m[(4000, -7400)] == []
    assert m[(4050, -7425)] == ["4050##-7425", "4050##-7424", "4051##-7425", "4051##-7424"]


def test_hopping_window_covers_ten_windows(spark):
    df = spark.createDataFrame([(at(5.5), "A")], "ts timestamp, letter string")
    out = hopping_counts(df, ["letter"], "ts", "10 seconds", "1 second").collect()
    assert len(out) == 10 and all(r["count"] == 1 for r in out)


def _hotspot_counts(spark, cells_by_interval):
    rows = []
    for second, cells in cells_by_interval:
        for (a, b), n in cells.items():
            rows += [(at(second), (a + 0.5) / 100, (b - 0.5) / 100)] * n
    df = spark.createDataFrame(rows, "event_ts timestamp, latitude double, longitude double")
    return G.cell_counts(df, "event_ts", "10 seconds")


def test_getis_ord_worked_values(spark):
    counts = _hotspot_counts(spark, [(1, {(4070, -7400): 5, (4071, -7399): 3,
                                         (4070, -7399): 2})])
    std = {(r["cell_lat"], r["cell_lon"]): r["gscore"]
           for r in G.getis_ord_dense(counts).collect()}
    expect = {(4070, -7400): 25.868691, (4070, -7399): 25.868691, (4071, -7400): 25.868691,
              (4069, -7401): 12.883445, (4072, -7398): 7.689347, (4050, -7425): -0.067793}
    for cell, g in expect.items():
        assert std[cell] == pytest.approx(g, abs=1e-6)
    assert sum(1 for g in std.values() if g > 0) == 15
    sparse = {(r["cell_lat"], r["cell_lon"]): r["gscore"] for r in G.getis_ord(counts).collect()}
    assert all(std[c] == pytest.approx(g) for c, g in sparse.items())
    for n, d, want in [(2200, 2200, {(4070, -7400): 37.544757, (4070, -7399): 9.338110,
                                     (4071, -7400): -0.064106, (4069, -7401): 23.441433,
                                     (4072, -7398): 14.039218, (4050, -7425): -0.064106}),
                       (2276, 2275, {(4070, -7400): 38.178630, (4070, -7399): 9.497401,
                                     (4071, -7400): -0.063008, (4069, -7401): 23.838016,
                                     (4072, -7398): 14.277606, (4050, -7425): -0.063008})]:
        leg = {(r["cell_lat"], r["cell_lon"]): r["gscore"]
               for r in G.getis_ord_legacy_dense(counts, "10 seconds", n=n, divisor=d).collect()}
        for cell, g in want.items():
            assert leg[cell] == pytest.approx(g, abs=1e-6)
    leg = G.getis_ord_legacy_dense(counts, "10 seconds").collect()
    assert sum(1 for r in leg if r["gscore"] > 0) == 7


def test_legacy_score_drifts(spark):
    counts = _hotspot_counts(spark, [(1, {(4070, -7400): 5, (4071, -7399): 3,
                                         (4070, -7399): 2}),
                                     (11, {(4060, -7380): 1})])
    leg = {(int((r["tick"] - EPOCH).total_seconds()), r["cell_lat"], r["cell_lon"]): r["gscore"]
           for r in G.getis_ord_legacy_dense(counts, "10 seconds").collect()}
    assert leg[(20, 4060, -7380)] == pytest.approx(46.946973, abs=1e-6)
    assert leg[(20, 4070, -7400)] == pytest.approx(376.024525, abs=1e-6)


def test_scale_settings_grow_with_input():
    from cyberpulse.session import scale_conf
    small = scale_conf(10 * 1024**3, 8, 4)
    large = scale_conf(100 * 1024**4, 8, 1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 64
    assert int(large["spark.sql.shuffle.partitions"]) == 409_600     # 256 MB each
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 * 1024)


@pytest.mark.parametrize("line,words", [
    ("", [""]), ("!!! ???", []), (" \t", []), ("... ab c!", ["", "ab", "c"]), ("ab", ["ab"]), (None, None)])
def test_empty_tokens_of_a_java_style_split(spark, line, words):
    row = spark.createDataFrame([(line,)], "line string").select(C.tokenize("line", keep_leading_empty=True)).first()
    assert row[0] == words
