"""Counting jobs agree with their reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from cyberpulse.plans import counting as C
from tests.oracle import assert_same

CASES = [
    (C.attack_type_counts, C.ATTACK_TYPE_COUNTS_SQL),
    (C.attack_type_counts_unfiltered, C.ATTACK_TYPE_COUNTS_UNFILTERED_SQL),
    (C.type_country_counts, C.TYPE_COUNTRY_COUNTS_SQL),
    (C.target_counts, C.TARGET_COUNTS_SQL),
    (C.records_keyed_by_type, C.RECORDS_KEYED_BY_TYPE_SQL),
    (C.targets_by_subtype, C.TARGETS_BY_SUBTYPE_SQL),
    (C.region_records, C.REGION_RECORDS_SQL),
    (C.count_summaries, C.COUNT_SUMMARIES_SQL),
    (C.running_type_counts_job, C.ATTACK_TYPE_COUNTS_SQL),
    (C.type_country_counts_job, C.TYPE_COUNTRY_COUNTS_JOB_SQL),
    (C.tumbling_type_counts, C.TUMBLING_TYPE_COUNTS_SQL),
    (C.tumbling_type_counts_job, C.TUMBLING_TYPE_COUNTS_SQL),
    (C.interval_type_counts, C.INTERVAL_TYPE_COUNTS_SQL),
    (C.hourly_type_counts, C.HOURLY_TYPE_COUNTS_SQL),
    (C.interval_type_counts_job, C.INTERVAL_TYPE_COUNTS_JOB_SQL),
    (C.interval_type_counts_zero_filled, C.INTERVAL_TYPE_COUNTS_ZERO_FILLED_SQL),
    (C.interval_type_counts_zero_filled_job, C.INTERVAL_TYPE_COUNTS_ZERO_FILLED_JOB_SQL),
    (C.cumulative_type_counts, C.CUMULATIVE_TYPE_COUNTS_SQL),
    (C.running_sum_snapshots, C.RUNNING_SUM_SNAPSHOTS_SQL),
    (C.running_sum_snapshot_job, C.RUNNING_SUM_SNAPSHOTS_SQL),
    (C.count_update_sums, C.COUNT_UPDATE_SUMS_SQL),
    (C.type_count_update_stream, C.TYPE_COUNT_UPDATE_STREAM_SQL),
    (C.changelog_latest_counts, C.CHANGELOG_LATEST_COUNTS_SQL),
    (C.changelog_snapshots_job, C.CHANGELOG_SNAPSHOTS_JOB_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_counting_job_matches_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), data, sql)


MORE = [
    (C.origin_country_counts, C.ORIGIN_COUNTRY_COUNTS_SQL),
    (C.attacker_ip_counts, C.ATTACKER_IP_COUNTS_SQL),
    (C.ddos_volume_windows, C.DDOS_VOLUME_WINDOWS_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_added_counting_job_matches_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), data, sql)
