"""Feed values that are easy to decode wrongly, and other texts that once were."""

from __future__ import annotations

import pytest

from cyberpulse.functions.columns import clean_country, tick_text

# Made-up feed values: the expected reason, or a field and its value.
VALUES = [
    ('{"attack_type":"A"}\n', ("attack_type", "A")),
    ('\t{"attack_type":"A"}\t', ("attack_type", "A")),
    ('{"attack_type":"A"}{"attack_type":"B"}', "malformed"),
    ('{"attack_type":"A"} junk}', "malformed"),
    ("{'attack_type':'A'}", "malformed"),
    ('{"attack_type":"A",}', "malformed"),
    ('{"latitude":NaN}', "malformed"),
    ("", "malformed"),
    ("[1]", "not_object"),
    ("null", "not_object"),
    (None, "null"),
    ('{"latitude":true,"latitude":true}', "bad_number"),
    ('{"latitude":"4e1"}', ("latitude", 40.0)),
    ('{"ddos_attack_length":99999999999}', "bad_number"),
    ('{"attack_port":{"ddos_origin":5},"ddos_origin":7}', ("ddos_origin", "7")),
    ('{"country_target":["US]","CN"]}', ("country_target", '["US]","CN"]')),
    ('{"ddos_origin":{"a": 1}}', ("ddos_origin", '{"a": 1}')),
    ('{"Attack_type":"A"}', "unknown_field"),
    ("{}", ("latitude", 0.0)),
]


def test_long_country_array(spark):
    long = "a" * 20_000
    df = spark.createDataFrame([(f'["{long}"]',), ('["U\\"S", "CN"]',), ("[US",), ('["US" "CN"]',)], "c string")
    assert [r[0] for r in df.select(clean_country("c")).collect()] == [long, "US, CN", "US", "US CN"]


@pytest.mark.parametrize("zone", ["America/New_York", "UTC"])
def test_tick_text_is_utc(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT timestamp_seconds(1741017510) AS t UNION ALL SELECT timestamp_seconds(-1)")
        assert sorted(r[0] for r in df.select(tick_text("t")).collect()) == ["1969-12-31 23:59:59", "2025-03-03 15:58:30"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
