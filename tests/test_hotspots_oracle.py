"""Hot-spot jobs agree with dense reference SQL over the whole grid."""

from __future__ import annotations

import pytest

from cyberpulse.plans import hotspots as H
from tests.oracle import assert_same

CASES = [
    (H.box_attacks, H.BOX_ATTACKS_SQL, "sf01"),
    (H.cell_counts, H.CELL_COUNTS_SQL, "sf01"),
    (H.cumulative_cell_counts, H.CUMULATIVE_CELL_COUNTS_SQL, "sf001"),
    (H.grid_moments, H.GRID_MOMENTS_SQL, "sf01"),
    (H.grid_moments_legacy, H.GRID_MOMENTS_LEGACY_SQL, "sf01"),
    (H.neighborhood_sums, H.NEIGHBORHOOD_SUMS_SQL, "sf01"),
    (H.positive_hotspots, H.POSITIVE_HOTSPOTS_SQL, "sf01"),
    (H.ordered_hotspots, H.ORDERED_HOTSPOTS_SQL, "sf01"),
    (H.daily_hotspots, H.DAILY_HOTSPOTS_SQL, "sf01"),
    (H.daily_hotspots, H.DAILY_HOTSPOTS_SQL, "odd"),
    (H.daily_hotspot_areas, H.DAILY_HOTSPOT_AREAS_SQL, "sf01"),
    (H.daily_hotspot_areas, H.DAILY_HOTSPOT_AREAS_SQL, "odd"),
    (H.daily_hotspot_restatements, H.DAILY_HOTSPOT_RESTATEMENTS_SQL, "sf01"),
    (H.daily_hotspot_restatements, H.DAILY_HOTSPOT_RESTATEMENTS_SQL, "odd"),
    (H.hotspot_revisions_job, H.HOTSPOT_REVISIONS_JOB_SQL, "sf01"),
    (H.hotspot_revisions_job, H.HOTSPOT_REVISIONS_JOB_SQL, "odd"),
    (H.world_daily_hotspots, H.WORLD_DAILY_HOTSPOTS_SQL, "sf01"),
    (H.world_daily_hotspots, H.WORLD_DAILY_HOTSPOTS_SQL, "odd"),
    (H.hotspot_trends, H.HOTSPOT_TRENDS_SQL, "sf01"),
    (H.hotspot_trends, H.HOTSPOT_TRENDS_SQL, "odd"),
    (H.fed_cell_hotspots, H.FED_CELL_HOTSPOTS_SQL, "sf01"),
    (H.hotspot_job, H.HOTSPOT_JOB_SQL, "sf01"),
    (H.getis_ord_scores, H.GETIS_ORD_SCORES_SQL, "sf001"),
    (H.getis_ord_legacy_scores, H.GETIS_ORD_LEGACY_SCORES_SQL, "sf001"),
    (H.hotspot_legacy_job, H.HOTSPOT_LEGACY_JOB_SQL, "sf001"),
    (H.hotspot_legacy_all_cells_job, H.HOTSPOT_LEGACY_ALL_CELLS_JOB_SQL, "sf001"),
    (H.legacy_score_comparison, H.LEGACY_SCORE_COMPARISON_SQL, "sf001"),
]


@pytest.mark.parametrize("job,sql,folder", CASES,
                         ids=[f"{c[0].__name__}-{c[2]}" for c in CASES])
def test_hotspot_job_matches_sql(spark, request, job, sql, folder):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), data, sql)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_feed_hotspots_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(H.feed_hotspots(spark, data), data, H.FEED_HOTSPOTS_SQL)
