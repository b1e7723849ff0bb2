"""Alerting jobs agree with their reference SQL and with hand-worked cases."""

from __future__ import annotations

import datetime

import pytest

from cyberpulse.plans import alerts, hotspots


def _at(seconds: int) -> datetime.datetime:
    return datetime.datetime(2025, 3, 3) + datetime.timedelta(seconds=seconds)


def test_shares_and_sessions_by_hand(spark, tmp_path):
    # Made-up attacks: (second, address, latitude).
    rows = [(1, "a", 1.0), (2, "a", 0.0), (3, "b", 1.0), (4, None, 1.0), (1802, "a", -0.0), (3603, "a", 1.0)]
    spark.createDataFrame([(i, _at(s), _at(s), "MALWARE", ip, lat, 0.0) for i, (s, ip, lat) in enumerate(rows)],
                          "event_id long, event_ts timestamp, ingested_at timestamp, attack_type string, "
                          "attacker_ip string, latitude double, longitude double").write.parquet(
                              f"{tmp_path}/attack_events.parquet")
    share = {(r.tick, r.attacker_ip): (r["count"], r.total, r.share)
             for r in alerts.attacker_ip_tick_share(spark, str(tmp_path)).collect()}
    assert share[_at(10), "a"] == (2, 4, 0.5)
    assert share[_at(10), "b"] == (1, 4, 0.25)
    assert len(share) == 4
    sessions = {tuple(r) for r in alerts.attacker_sessions(spark, str(tmp_path)).collect()}
    # 30 minutes of silence still belong to the session; a second more doesn't.
    assert sessions == {("a", _at(1), _at(1802), 3, 2), ("a", _at(3603), _at(3603), 1, 1), ("b", _at(3), _at(3), 1, 1)}


def test_changes_rebuild_the_hot_spots(spark, sf001):
    hot = {}
    for r in hotspots.positive_hotspots(spark, sf001).collect():
        hot.setdefault(r.tick, {})[r.cell_lat, r.cell_lon] = r.gscore
    changes = {}
    for r in alerts.hotspot_changes(spark, sf001).collect():
        changes.setdefault(r.tick, []).append(r)
    now = {}
    for tick in sorted({r.tick for r in hotspots.cell_counts(spark, sf001).select("tick").distinct().collect()}):
        for r in changes.pop(tick, []):
            cell = r.cell_lat, r.cell_lon
            assert (r.change == "started") == (cell not in now)
            now.pop(cell) if cell in now else now.update({cell: r.gscore})
        assert now.keys() == hot.get(tick, {}).keys()
    assert not changes


def test_surges_of_large_steady_counts_have_no_spread(spark, tmp_path, monkeypatch):
    # Steady counts: their squares are beyond what a double holds exactly.
    steady = 1_000_000_007
    hours = [(_at(3600 * h), "MALWARE", steady + (5 if h == 30 else 0)) for h in range(1, 32)]
    monkeypatch.setattr(alerts, "hourly_type_counts", lambda *_: spark.createDataFrame(hours, "tick timestamp, attack_type string, count long"))
    assert [tuple(r)[2:] for r in alerts.attack_surge_alerts(spark, "").collect()] == [(steady + 5, float(steady), 0.0)]


def test_botnets_join_over_chains_and_days_stay_apart(spark, tmp_path):
    # Made-up attacks: (event, day, named addresses).
    rows = [(1, 0, '["b","c"]'), (1, 0, '["b","c"]'), (2, 0, '["c", "d", null]'), (3, 0, "d"), (4, 0, "z"), (5, 1, '["d","e"]'),
            (6, 0, None), (7, 0, ""), (8, 0, "[]"), (9, 0, "[1]")]
    spark.createDataFrame([(i, _at(86400 * d), "DDOS", text) for i, d, text in rows],
                          "event_id long, event_ts timestamp, attack_type string, ddos_origin string").write.parquet(f"{tmp_path}/attack_events.parquet")
    got = {(r.day.day, r.address): tuple(r)[2:] for r in alerts.ddos_botnets(spark, str(tmp_path)).collect()}
    assert got == {(3, "b"): ("b", 3, 3), (3, "c"): ("b", 3, 3), (3, "d"): ("b", 3, 3), (3, "z"): ("z", 1, 1), (3, "[1]"): ("[1]", 1, 1),
                   (4, "d"): ("d", 2, 1), (4, "e"): ("d", 2, 1)}
