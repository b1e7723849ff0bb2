"""Hot-spot publications: how the work is dealt over tasks."""

from __future__ import annotations

import datetime as dt

from cyberpulse.operators import hotspot_changes as H


def test_tasks_grow_with_the_counts(spark, monkeypatch):
    monkeypatch.setattr(H, "COUNTS_PER_TASK", 10, raising=False)
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(seconds=10 * i), 4070, -7400, start + dt.timedelta(hours=h), 1)
            for i in range(100) for h in (1, 2)]
    counts = spark.createDataFrame(rows, "tick timestamp, cell_lat int, cell_lon int, published_at timestamp, count long")
    changes = H.hotspot_revisions(counts)
    assert changes.where("change = 'added'").count() == 900     # the cell and its neighbours, once for each tick
    assert changes.rdd.getNumPartitions() >= 20
