"""How hot spots differ from tick to tick and from one publication to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyberpulse.functions.columns import interval_end
from cyberpulse.operators.spatial import block_increments, block_scale, block_weight, box_moments
from cyberpulse.operators.ticks import next_tick
from cyberpulse.schemas import NYC_BOX, Box

CELL = ["cell_lat", "cell_lon"]

# Counts that one task scatters and sums when publications are compared.
COUNTS_PER_TASK = 50_000


def changes_between_ticks(hot: DataFrame, ticks: DataFrame, every: str | int) -> DataFrame:
    """The cells of ``hot`` (tick, cell, gscore) that started or stopped since the
    tick before.  At the first of ``ticks`` every hot cell starts."""
    following = next_tick(ticks.withColumn("grid", F.lit(0)), ["grid"], every).select("tick", "next_tick")
    hot = hot.select("tick", *CELL, "gscore")
    before = (hot.join(following, "tick").where(F.col("next_tick").isNotNull())
              .select(F.col("next_tick").alias("tick"), *CELL, F.lit(True).alias("was_hot")))
    return (hot.join(before, ["tick", *CELL], "full")
            .where(F.col("gscore").isNull() | F.col("was_hot").isNull())
            .select("tick", *CELL, F.when(F.col("was_hot").isNull(), "started").otherwise("stopped").alias("change"), "gscore"))


def published_counts(attacks: DataFrame, event_ts: str, arrival_ts: str, every: str | int,
                     publish: str | int) -> DataFrame:
    """``tick, cell, published_at, count``: the rows of each cell and tick by the
    first publication that knows them, the end of the ``publish`` interval in which
    they arrived, but none before the tick."""
    tick = interval_end(event_ts, every)
    last_moment = tick - F.expr("INTERVAL 1 MICROSECOND")
    known = F.greatest(interval_end(arrival_ts, publish), interval_end(last_moment, publish))
    return (attacks.groupBy(tick.alias("tick"), *CELL, known.alias("published_at"))
            .agg(F.count(F.lit(1)).alias("count")))


def _publications(counts: DataFrame, box: Box) -> DataFrame:
    """``tick, version, mean, spread, was_mean, was_spread``: the publications of each tick,
    with the moments of its cell counts as of that one and of the one before."""
    arrived = counts.groupBy("tick", *CELL, "published_at").agg(F.sum("count").alias("count"))
    so_far = F.sum("count").over(Window.partitionBy("tick", *CELL).orderBy("published_at"))
    steps = (arrived.withColumn("squares", F.col("count") * (2 * so_far - F.col("count")))
             .groupBy("tick", F.col("published_at").alias("version"))
             .agg(F.sum("count").alias("s1"), F.sum("squares").alias("s2")))
    by_tick = Window.partitionBy("tick").orderBy("version")
    steps = steps.withColumns({"all1": F.sum("s1").over(by_tick), "all2": F.sum("s2").over(by_tick)})
    mean, spread = box_moments(F.col("all1"), F.col("all2"), box)
    was_mean, was_spread = box_moments(F.col("all1") - F.col("s1"), F.col("all2") - F.col("s2"), box)
    return steps.select("tick", "version", mean.alias("mean"), spread.alias("spread"),
                        was_mean.alias("was_mean"), was_spread.alias("was_spread"))


def hotspot_revisions(counts: DataFrame, box: Box = NYC_BOX) -> DataFrame:
    """What each publication adds to, withdraws from and rescores among the hot spots.

    ``counts`` are :func:`published_counts`.  A tick is scored again only at the
    publications that bring it new rows.  The neighbourhood sums are kept as steps,
    one row for each publication that changes them, and meet the publications only
    to be scored: the score before comes from the same row, so that no sort or
    aggregate holds a tick's cells once for every publication.  Tasks are as many as
    the rows need, as each row takes far more memory than its size in a shuffle shows.
    Returns ``published_at, tick, cell, change, gscore``.
    """
    counts = counts.repartition(counts.count() // COUNTS_PER_TASK + 1, "tick")
    cells = Window.partitionBy("tick", *CELL).orderBy("published_at")
    sums = (block_increments(counts, box)
            .withColumns({"L": F.sum("added").over(cells), "until": F.lead("published_at").over(cells)})
            .withColumn("was_L", F.col("L") - F.col("added")))
    version, since = F.col("version"), F.col("published_at")
    known = (version >= since) & (F.col("until").isNull() | (version < F.col("until")))
    was_sum = F.when(version == since, F.col("was_L")).otherwise(F.col("L"))
    above, was_above = F.col("L") - F.col("mean") * F.col("w"), was_sum - F.col("was_mean") * F.col("w")
    hot, was_hot = (above > 0) & (F.col("spread") > 0), (was_above > 0) & (F.col("was_spread") > 0)
    scored = (sums.withColumns({"w": block_weight(box=box).cast("double"), "scale": block_scale(box)})
              .join(_publications(counts, box), "tick").where(known & (hot | was_hot))
              .select("tick", "version", *CELL,
                      F.when(hot, F.try_divide(above, F.col("spread") * F.col("scale"))).alias("gscore"),
                      F.when(was_hot, F.try_divide(was_above, F.col("was_spread") * F.col("scale"))).alias("was")))
    # Scores this far apart differ in their sixth place without being rounded.
    differs = (F.abs(F.col("was") - F.col("gscore")) > 1e-5) | (F.round("was", 6) != F.round("gscore", 6))
    change = F.when(F.col("was").isNull(), "added").when(F.col("gscore").isNull(), "withdrawn").otherwise("rescored")
    return (scored.where(F.col("was").isNull() | F.col("gscore").isNull() | differs)
            .select(version.alias("published_at"), "tick", *CELL, change.alias("change"), "gscore"))


def score_trends(hot: DataFrame, ticks: DataFrame) -> DataFrame:
    """``cell, hot_days, trend, z``: the Mann-Kendall statistic of every cell's scores.

    ``hot`` holds ``tick, cell, g`` and a tick of ``ticks`` without a row counts as 0.
    ``trend`` is the number of pairs of ticks whose later score is greater minus those
    whose later one is smaller, and ``z`` its normal score with ties allowed for.  Only
    the positive scores of a cell are compared with each other; pairs with the zeros
    between them follow from the number of each before and after.
    """
    days = ticks.distinct().agg(F.array_sort(F.collect_list("tick")).alias("all")).select(     # one for each day
        F.size("all").cast("long").alias("n"), F.posexplode("all").alias("day", "tick"))
    own = (hot.join(F.broadcast(days), "tick").groupBy(*CELL)
           .agg(F.first("n").alias("n"), F.count(F.lit(1)).alias("hot_days"),
                F.array_sort(F.collect_list(F.when(F.col("g") > 0, F.struct("day", "g")))).alias("p")))
    n = F.col("n")
    held = F.size("p").cast("long")
    # With ``i`` positive scores before it, a score has ``day - i`` zeros before and the other zeros after it.
    against_zeros = F.aggregate(F.transform("p", lambda s, i: 2 * (s["day"] - i) - (n - held)), F.lit(0).cast("long"), lambda a, x: a + x)
    with_earlier = F.aggregate(F.transform("p", lambda s, i: F.aggregate(
        F.slice("p", F.lit(1), i), F.lit(0).cast("long"), lambda a, x: a + F.signum(s["g"] - x["g"]).cast("long"))), F.lit(0).cast("long"), lambda a, x: a + x)
    t = F.col("t")
    ties = hot.where("g > 0").groupBy(*CELL, "g").agg(F.count(F.lit(1)).alias("t")).groupBy(*CELL).agg(
        F.sum(t * (t - 1) * (2 * t + 5)).alias("ties"))
    zeros = n - held
    variance = (n * (n - 1) * (2 * n + 5) - F.coalesce("ties", F.lit(0)) - zeros * (zeros - 1) * (2 * zeros + 5)) / 18
    trend = F.col("trend")
    return (own.join(ties, CELL, "left").withColumn("trend", against_zeros + with_earlier).withColumn("variance", variance)
            .select(*CELL, "hot_days", "trend", F.when(trend == 0, F.lit(0.0)).otherwise(
                (trend - F.signum(trend.cast("double"))) / F.sqrt("variance")).alias("z")))
