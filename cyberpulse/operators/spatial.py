"""Grid cells, neighbourhoods and the Getis-Ord Gi* hot-spot statistic.

Cells are 0.01-degree squares named by two integers (degrees x 100, truncated
toward zero).  Scores are computed per tick over a rectangular box of ``n``
cells.  The sparse plan scatters each non-empty cell's count to its
neighbours and sums, so only cells near an attack are touched; a cell whose
neighbourhood is empty cannot score above 0.  Dense results (every box cell at
every tick) are generated per tick from a map of the non-empty cells, which
holds at most ``n`` entries whatever the data volume, so no dense table is
ever shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyberpulse.functions.columns import cell_label, grid_cell_lat, grid_cell_lon, parse_grid_cell
from cyberpulse.operators.filters import in_box
from cyberpulse.operators.ticks import interval_counts, snapshot_totals, ticks_of
from cyberpulse.schemas import CELL_SCALE, NYC_BOX, Box
from cyberpulse.session import cut_lineage

# Offsets of the 3x3 block around a cell, the cell itself included.
BLOCK_OFFSETS = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
# The as-coded neighbour list: the three diagonal cells, each listed three times.
LEGACY_OFFSETS = [(i, i) for i in (-1, 0, 1) for _ in range(3)]


def with_cells(records: DataFrame, scale: int = CELL_SCALE) -> DataFrame:
    """Add ``cell_lat, cell_lon`` of the target position."""
    return records.select("*", grid_cell_lat("latitude", scale).alias("cell_lat"),
                          grid_cell_lon("longitude", scale).alias("cell_lon"))


def box_attacks(records: DataFrame, box: Box = NYC_BOX, scale: int = CELL_SCALE) -> DataFrame:
    """Records whose target cell lies in ``box``, with the cell and its ``coords`` label."""
    cells = with_cells(records, scale).filter(in_box("cell_lat", "cell_lon", box))
    return cells.withColumn("coords", cell_label("cell_lat", "cell_lon"))


def cell_counts(records: DataFrame, ts: str = "event_ts", every: str | int = "10 seconds",
                box: Box = NYC_BOX, scale: int = CELL_SCALE) -> DataFrame:
    """``tick, cell_lat, cell_lon, count``: in-box attacks per cell and interval."""
    cells = (with_cells(records.select(ts, "latitude", "longitude"), scale)
             .filter(in_box("cell_lat", "cell_lon", box)))
    return interval_counts(cells, ["cell_lat", "cell_lon"], ts, every)


def tick_moments(counts: DataFrame) -> DataFrame:
    """``tick, total, sumsq``: sum and sum of squares of the cell counts."""
    x = F.col("count")
    return counts.groupBy("tick").agg(F.sum(x).alias("total"), F.sum(x * x).alias("sumsq"))


def grid_moments(counts: DataFrame, box: Box = NYC_BOX) -> DataFrame:
    """Per tick: in-box total, and mean and population spread over all ``n``
    box cells, empty cells as 0."""
    n = float(box.n_cells)
    m = tick_moments(counts)
    mean = F.col("total") / F.lit(n)
    return m.select("tick", F.col("total").cast("long").alias("total"), mean.alias("mean"),
                    F.sqrt(F.col("sumsq") / F.lit(n) - mean * mean).alias("stddev"))


def grid_moments_legacy(counts: DataFrame, n: int = 2200) -> DataFrame:
    """Per tick: total S, mean S/n and the as-coded spread sqrt(S^2/n - mean^2)."""
    m = tick_moments(counts)
    s = F.col("total").cast("double")
    mean = s / F.lit(float(n))
    return m.select("tick", F.col("total").cast("long").alias("total"), mean.alias("mean"),
                    F.sqrt(s * s / F.lit(float(n)) - mean * mean).alias("stddev"))


def _offsets(pairs: list[tuple[int, int]], with_repeat: bool = False) -> Column:
    if with_repeat:
        return F.array(*[F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj"),
                                  F.lit(k % 3 + 1).alias("repeat"))
                         for k, (i, j) in enumerate(pairs)])
    return F.array(*[F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj")) for i, j in pairs])


def block_weight(cell_lat: Column | str = "cell_lat", cell_lon: Column | str = "cell_lon",
                 box: Box = NYC_BOX) -> Column:
    """Number of box cells in the 3x3 block of a box cell: 9, 6 or 4."""
    a = F.col(cell_lat) if isinstance(cell_lat, str) else cell_lat
    b = F.col(cell_lon) if isinstance(cell_lon, str) else cell_lon
    rows = F.least(a + 1, F.lit(box.lat_max)) - F.greatest(a - 1, F.lit(box.lat_min)) + 1
    cols = F.least(b + 1, F.lit(box.lon_max)) - F.greatest(b - 1, F.lit(box.lon_min)) + 1
    return (rows * cols).cast("int")


# ---------------------------------------------------------------- grid feed

def parse_grid_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``cell_lat, cell_lon`` of every line that names a cell; others are dropped."""
    lat, lon = parse_grid_cell(line)
    return (lines.select(lat.alias("cell_lat"), lon.alias("cell_lon"))
            .filter(F.col("cell_lat").isNotNull() & F.col("cell_lon").isNotNull()))


def distinct_grid_cells(lines: DataFrame, box: Box = NYC_BOX, line: str = "line") -> DataFrame:
    """Distinct cells of the grid feed: ``cell_lat, cell_lon, lines, in_box``."""
    return (parse_grid_lines(lines, line).groupBy("cell_lat", "cell_lon")
            .agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("in_box", in_box("cell_lat", "cell_lon", box)))


def fed_box_cells(lines: DataFrame, box: Box = NYC_BOX, line: str = "line") -> DataFrame:
    """The distinct in-box cells of the grid feed; at most ``box.n_cells`` rows."""
    return (parse_grid_lines(lines, line).filter(in_box("cell_lat", "cell_lon", box))
            .distinct())


def fed_cell_times(lines: DataFrame, ts: str, box: Box = NYC_BOX, line: str = "line") -> DataFrame:
    """``cell_lat, cell_lon, fed_at`` of the in-box cells: when each was first fed."""
    lat, lon = parse_grid_cell(line)
    return (lines.select(lat.alias("cell_lat"), lon.alias("cell_lon"), F.col(ts).alias("fed_at"))
            .filter(in_box("cell_lat", "cell_lon", box)).groupBy("cell_lat", "cell_lon").agg(F.min("fed_at").alias("fed_at")))


def hotspots_of_fed_cells(scores: DataFrame, fed: DataFrame) -> DataFrame:
    """The scores of the cells fed before the tick, ranked within it, with
    ``fed_at``.  ``fed`` holds at most one row for each box cell and is broadcast."""
    shown = scores.join(F.broadcast(fed), ["cell_lat", "cell_lon"]).where(F.col("fed_at") < F.col("tick"))
    return ordered_hotspots(shown).join(F.broadcast(fed), ["cell_lat", "cell_lon"]).select(
        "tick", "position", "cell_lat", "cell_lon", "gscore", "fed_at")


def grid_neighbors(cells: DataFrame, box: Box = NYC_BOX) -> DataFrame:
    """The clipped 3x3 neighbourhood of each cell, itself included; a cell
    outside the box has none."""
    o = F.explode(_offsets(BLOCK_OFFSETS)).alias("o")
    return (cells.filter(in_box("cell_lat", "cell_lon", box))
            .select("cell_lat", "cell_lon", o)
            .select("cell_lat", "cell_lon",
                    (F.col("cell_lat") + F.col("o.di")).alias("neighbor_lat"),
                    (F.col("cell_lon") + F.col("o.dj")).alias("neighbor_lon"))
            .filter(in_box("neighbor_lat", "neighbor_lon", box)))


def grid_neighbors_legacy(cells: DataFrame, box: Box = NYC_BOX) -> DataFrame:
    """The as-coded neighbour list of each in-box cell: (a+i, b+i) for i in
    -1..1, each three times, unclipped."""
    o = F.explode(_offsets(LEGACY_OFFSETS, with_repeat=True)).alias("o")
    return (cells.filter(in_box("cell_lat", "cell_lon", box))
            .select("cell_lat", "cell_lon", o)
            .select("cell_lat", "cell_lon",
                    (F.col("cell_lat") + F.col("o.di")).alias("neighbor_lat"),
                    (F.col("cell_lon") + F.col("o.dj")).alias("neighbor_lon"),
                    F.col("o.repeat").alias("repeat")))


def grid_map(cells: DataFrame, box: Box = NYC_BOX) -> DataFrame:
    """Each distinct cell with its ``label`` and the sorted labels of its
    clipped 3x3 neighbourhood (empty outside the box)."""
    neighbours = F.filter(
        F.transform(_offsets(BLOCK_OFFSETS),
                    lambda o: F.struct((F.col("cell_lat") + o["di"]).alias("a"),
                                       (F.col("cell_lon") + o["dj"]).alias("b"))),
        lambda c: in_box(c["a"], c["b"], box))
    labels = F.transform(F.array_sort(neighbours), lambda c: F.concat_ws("##", c["a"], c["b"]))
    return cells.select("cell_lat", "cell_lon", cell_label("cell_lat", "cell_lon").alias("label"),
                        labels.alias("neighbors"))


# ------------------------------------------------------- Gi*, standard form

def neighborhood_sums(counts: DataFrame, box: Box = NYC_BOX) -> DataFrame:
    """Per tick and box cell whose block holds a row: ``sum_wx`` (the block's
    count), ``sum_w`` and ``sum_ww`` (the block's number of box cells)."""
    sums = _scatter_block(counts, box)
    w = block_weight("cell_lat", "cell_lon", box)
    return sums.select("tick", "cell_lat", "cell_lon", F.col("L").cast("long").alias("sum_wx"),
                       w.alias("sum_w"), w.alias("sum_ww"))


def _scatter_block(counts: DataFrame, box: Box, keep_moments: bool = False) -> DataFrame:
    """Scatter each cell count to the box cells of its 3x3 block and sum: ``L``.

    With ``keep_moments`` the per-tick sum and sum of squares ride along; they
    are attached with a window over the tick, whose partition holds at most
    ``n`` cell rows, and the scatter aggregate reuses that partitioning.
    """
    src = counts.select("tick", "cell_lat", "cell_lon", "count")
    if keep_moments:
        by_tick = Window.partitionBy("tick")
        src = src.select("*", F.sum("count").over(by_tick).alias("s1"),
                         F.sum(F.col("count") * F.col("count")).over(by_tick).alias("s2"))
    extra = ["s1", "s2"] if keep_moments else []
    spread = (src.select("tick", "count", *extra, "cell_lat", "cell_lon",
                         F.explode(_offsets(BLOCK_OFFSETS)).alias("o"))
              .select("tick", "count", *extra,
                      (F.col("cell_lat") + F.col("o.di")).alias("cell_lat"),
                      (F.col("cell_lon") + F.col("o.dj")).alias("cell_lon"))
              .filter(in_box("cell_lat", "cell_lon", box)))
    aggs = [F.sum("count").alias("L")] + [F.max(c).alias(c) for c in extra]
    return spread.groupBy("tick", "cell_lat", "cell_lon").agg(*aggs)


def _gi_parts(L: Column, w: Column, s1: Column, s2: Column, n: int) -> tuple[Column, Column]:
    """Numerator and denominator of Gi*."""
    nd = F.lit(float(n))
    mean = s1 / nd
    s = F.sqrt(s2 / nd - mean * mean)
    wd = w.cast("double")
    denom = s * F.sqrt((nd * wd - wd * wd) / F.lit(float(n - 1)))
    return L.cast("double") - mean * wd, denom


def _gi_star(L: Column, w: Column, s1: Column, s2: Column, n: int) -> Column:
    num, denom = _gi_parts(L, w, s1, s2, n)
    return F.try_divide(num, denom)


def _strictly_positive(num: Column, denom: Column) -> Column:
    """num / denom is defined and above 0, tested without dividing: a cheap
    filter that keeps the generated code of the stage small."""
    return (num > 0) & (denom > 0) & ~F.isnan(num) & ~F.isnan(denom)


def getis_ord(counts: DataFrame, box: Box = NYC_BOX, positive_only: bool = False) -> DataFrame:
    """Gi* of every box cell whose 3x3 block held a row in the tick's interval.

    Cells with an empty block score ``-mean*W/denominator`` < 0 and are
    omitted; :func:`getis_ord_dense` gives every cell.  ``positive_only``
    keeps the defined scores above 0.
    """
    sums = _scatter_block(counts, box, keep_moments=True)
    num, denom = _gi_parts(F.col("L"), block_weight("cell_lat", "cell_lon", box), F.col("s1"),
                           F.col("s2"), box.n_cells)
    if positive_only:
        sums = sums.filter(_strictly_positive(num, denom))
    return sums.select("tick", "cell_lat", "cell_lon", F.try_divide(num, denom).alias("gscore"))


def box_moments(total: Column, sumsq: Column, box: Box = NYC_BOX) -> tuple[Column, Column]:
    """Mean and spread of the cell counts over the whole box; a spread that rounding
    made undefined is 0."""
    n = F.lit(float(box.n_cells))
    mean = total / n
    return mean, F.nanvl(F.sqrt(sumsq / n - mean * mean), F.lit(0.0))


def block_scale(box: Box = NYC_BOX) -> Column:
    """What the spread is multiplied by in the denominator of a box cell's Gi*."""
    n, w = F.lit(float(box.n_cells)), block_weight(box=box).cast("double")
    return F.sqrt((n * w - w * w) / F.lit(float(box.n_cells - 1)))


def block_increments(counts: DataFrame, box: Box = NYC_BOX) -> DataFrame:
    """``tick, cell, published_at, added``: what each publication adds to the count of a
    cell's 3x3 block."""
    return (counts.select("tick", "published_at", "count", "cell_lat", "cell_lon", F.explode(_offsets(BLOCK_OFFSETS)).alias("o"))
            .select("tick", "published_at", "count", (F.col("cell_lat") + F.col("o.di")).alias("cell_lat"),
                    (F.col("cell_lon") + F.col("o.dj")).alias("cell_lon"))
            .filter(in_box("cell_lat", "cell_lon", box))
            .groupBy("tick", "cell_lat", "cell_lon", "published_at").agg(F.sum("count").alias("added")))


def open_grid_hotspots(counts: DataFrame) -> DataFrame:
    """``tick, cell_lat, cell_lon, attacks, gscore`` of the positive hot spots on a
    grid without borders: every cell that ``counts`` names at any tick.

    Such a grid can span the world, so no step gathers a tick's cells: counts are
    scattered to the neighbouring cells and summed there, and a tick's moments are
    summed apart and joined.  Scores are compared with 0 in whole numbers.
    """
    grid = cut_lineage(counts.select("cell_lat", "cell_lon").distinct())
    n = grid.count()
    cell = [(F.col(name) + F.col(f"o.{step}")).alias(name) for name, step in (("cell_lat", "di"), ("cell_lon", "dj"))]
    around = F.explode(_offsets(BLOCK_OFFSETS)).alias("o")
    weights = (grid.select("*", around).select(*cell).groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("w"))
               .join(grid, ["cell_lat", "cell_lon"]))
    own = F.when((F.col("o.di") == 0) & (F.col("o.dj") == 0), F.col("count")).otherwise(F.lit(0)).alias("own")
    sums = (counts.select("*", around).select("tick", *cell, "count", own).groupBy("tick", "cell_lat", "cell_lon")
            .agg(F.sum("count").alias("L"), F.sum("own").alias("attacks")))
    whole = {name: F.col(name).cast("decimal(19,0)") for name in ("L", "w", "total", "sumsq")}
    size = F.lit(n).cast("decimal(19,0)")
    excess = size * whole["L"] - whole["w"] * whole["total"]
    spread = F.sqrt((size * whole["sumsq"] - whole["total"] * whole["total"]).cast("double"))
    w = F.col("w").cast("double")
    return (sums.join(weights, ["cell_lat", "cell_lon"]).join(tick_moments(counts), "tick").where(excess > 0)
            .select("tick", "cell_lat", "cell_lon", "attacks",
                    (excess.cast("double") / (spread * F.sqrt((n * w - w * w) / F.lit(n - 1.0)))).alias("gscore")))


def _tick_vectors(sums: DataFrame, value: str, box: Box, extra: list[str]) -> DataFrame:
    """One row per tick with ``v``: the dense vector of ``value`` over the box
    cells (0 for cells absent from ``sums``), built in linear time.

    The non-empty cells of a tick (at most ``n``, whatever the data volume)
    are sorted by cell index; each contributes the zeros of the gap before it
    and then its value, so no per-cell lookup is needed.
    """
    idx = (F.col("cell_lat") - box.lat_min) * box.n_lon + (F.col("cell_lon") - box.lon_min)
    by = ["tick_bucket", "tick"] if "tick_bucket" in sums.columns else ["tick"]
    per_tick = (sums.groupBy(*by)
                .agg(F.array_sort(F.collect_list(F.struct(idx.alias("i"),
                                                          F.col(value).cast("long").alias("x"))))
                     .alias("e"),
                     *[F.max(c).alias(c) for c in extra]))
    e = F.col("e")
    pieces = F.transform(e, lambda c, k: F.concat(
        F.array_repeat(F.lit(0).cast("long"),
                       (c["i"] - F.when(k == 0, F.lit(-1)).otherwise(e[k - 1]["i"]) - 1)
                       .cast("int")),
        F.array(c["x"])))
    tail = F.array_repeat(F.lit(0).cast("long"),
                          (F.lit(box.n_cells - 1) - F.element_at(e, -1)["i"]).cast("int"))
    return per_tick.select("tick", *extra, F.concat(F.flatten(pieces), tail).alias("v"))


def _explode_box(per_tick: DataFrame, box: Box, keep: list[str], value: str = "x") -> DataFrame:
    """Every box cell at every tick, with its entry of the dense vector ``v``."""
    return per_tick.select("tick", *keep, F.posexplode("v").alias("idx", value)).select(
        "tick", *keep, "idx", value,
        (F.lit(box.lat_min) + F.floor(F.col("idx") / box.n_lon)).cast("int").alias("cell_lat"),
        (F.lit(box.lon_min) + F.col("idx") % box.n_lon).cast("int").alias("cell_lon"))


def getis_ord_dense(counts: DataFrame, box: Box = NYC_BOX) -> DataFrame:
    """Gi* of every box cell at every tick (empty neighbourhoods included)."""
    per_tick = _tick_vectors(_scatter_block(counts, box, keep_moments=True), "L", box,
                             ["s1", "s2"])
    cells = _explode_box(per_tick, box, ["s1", "s2"], "L")
    g = _gi_star(F.col("L"), block_weight("cell_lat", "cell_lon", box), F.col("s1"), F.col("s2"),
                 box.n_cells)
    return cells.select("tick", "cell_lat", "cell_lon", g.alias("gscore"))


def touching_areas(cells: DataFrame) -> DataFrame:
    """``tick, cell_lat, cell_lon`` with ``area_lat, area_lon``: the first cell
    of the area that the cell belongs to.

    An area links the cells of one tick that share an edge or a corner, however
    long the chain.  A tick holds at most the cells of the box, so they fit in
    one array: each cell joins the areas it touches into one.
    """
    def add(areas: Column, cell: Column) -> Column:
        def touches(area: Column) -> Column:
            return F.exists(area, lambda c: (F.abs(c["cell_lat"] - cell["cell_lat"]) <= 1)
                            & (F.abs(c["cell_lon"] - cell["cell_lon"]) <= 1))
        joined = F.concat(F.flatten(F.filter(areas, touches)), F.array(cell))
        return F.concat(F.filter(areas, lambda area: ~touches(area)), F.array(joined))

    none = F.array().cast("array<array<struct<cell_lat:int,cell_lon:int>>>")
    areas = F.aggregate(F.collect_set(F.struct("cell_lat", "cell_lon")), none, add)
    return (cells.groupBy("tick").agg(areas.alias("areas")).select("tick", F.explode("areas").alias("area"))
            .select("tick", F.array_min("area").alias("first"), F.inline("area"))
            .select("tick", "cell_lat", "cell_lon", F.col("first.cell_lat").alias("area_lat"),
                    F.col("first.cell_lon").alias("area_lon")))


# --------------------------------------------------------- Gi*, as coded

def cumulative_cell_counts(counts: DataFrame, every: str | int) -> DataFrame:
    """All-time count per cell as of each tick, for cells seen so far."""
    return snapshot_totals(counts, ["cell_lat", "cell_lon"], every, "count", "count_total") \
        .withColumnRenamed("count_total", "count")


def diagonal_increments(counts: DataFrame, box: Box = NYC_BOX) -> DataFrame:
    """``tick, cell_lat, cell_lon, d``: each interval count scattered to the
    three diagonal box cells it feeds, (a-1, b-1), (a, b) and (a+1, b+1)."""
    return (counts.select("tick", "count", "cell_lat", "cell_lon",
                          F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("k"))
            .select("tick", "count", (F.col("cell_lat") + F.col("k")).alias("cell_lat"),
                    (F.col("cell_lon") + F.col("k")).alias("cell_lon"))
            .filter(in_box("cell_lat", "cell_lon", box))
            .groupBy("tick", "cell_lat", "cell_lon").agg(F.sum("count").alias("d")))


def carried_diagonal_totals(d: DataFrame, ticks: DataFrame, every: str | int) -> DataFrame:
    """Accumulate diagonal increments across ``ticks`` (with their ``S``)."""
    return snapshot_totals(d, ["cell_lat", "cell_lon"], every, "d", "D", ticks=ticks,
                           keep_bucket=True)


def diagonal_totals(counts: DataFrame, every: str | int, box: Box = NYC_BOX) -> DataFrame:
    """``tick, cell_lat, cell_lon, D, S`` for box cells with D > 0.

    D = X(a-1, b-1) + X(a, b) + X(a+1, b+1) over all-time cell counts X as of
    the tick; S is the tick's in-box total.  Each interval count is scattered
    to the three diagonal cells it feeds, and the sums are carried and
    accumulated across ticks.
    """
    counts = cut_lineage(counts)
    ticks = tick_moments(counts).select("tick", F.col("total").alias("S"))
    return carried_diagonal_totals(diagonal_increments(counts, box), ticks, every)


def _legacy_parts(D: Column, S: Column, n: int, divisor: int) -> tuple[Column, Column]:
    nd = F.lit(float(n))
    s_total = S.cast("double")
    mean = s_total / nd
    s = F.sqrt(s_total * s_total / nd - mean * mean)
    return (F.lit(3.0) * D.cast("double") - F.lit(9.0) * mean,
            s * F.sqrt(F.lit(9.0 * n - 81.0) / F.lit(float(divisor))))


def legacy_score(D: Column, S: Column, n: int, divisor: int) -> Column:
    """The as-coded score; 0 when the interval had no in-box row."""
    num, denom = _legacy_parts(D, S, n, divisor)
    return F.when(S == 0, F.lit(0.0)).otherwise(F.try_divide(num, denom))


def getis_ord_legacy(counts: DataFrame, every: str | int, box: Box = NYC_BOX,
                     n: int = 2200, divisor: int = 2200, positive_only: bool = False) -> DataFrame:
    """The as-coded score for box cells with D > 0 (every other cell scores
    ``-9*mean/denominator``, below 0)."""
    dt = diagonal_totals(counts, every, box)
    if positive_only:
        num, denom = _legacy_parts(F.col("D"), F.col("S"), n, divisor)
        dt = dt.filter((F.col("S") != 0) & _strictly_positive(num, denom))
    return dt.select("tick", "cell_lat", "cell_lon",
                     legacy_score(F.col("D"), F.col("S"), n, divisor).alias("gscore"),
                     "tick_bucket")


def getis_ord_legacy_dense(counts: DataFrame, every: str | int, box: Box = NYC_BOX,
                           n: int = 2200, divisor: int = 2200) -> DataFrame:
    """The as-coded score of every box cell at every tick."""
    per_tick = _tick_vectors(diagonal_totals(counts, every, box), "D", box, ["S"])
    cells = _explode_box(per_tick, box, ["S"], "D")
    return cells.select("tick", "cell_lat", "cell_lon",
                        legacy_score(F.col("D"), F.col("S"), n, divisor).alias("gscore"))


def getis_ord_legacy_cells(counts: DataFrame, cells: DataFrame, every: str | int,
                           box: Box = NYC_BOX, n: int = 2276, divisor: int = 2275) -> DataFrame:
    """The as-coded score of each of ``cells`` (in-box cells, at most ``n``
    box cells, broadcast) at every tick, whatever its sign."""
    return fed_cells_only(getis_ord_legacy_dense(counts, every, box, n, divisor), cells)


def score_comparison(counts: DataFrame, every: str | int, box: Box = NYC_BOX,
                     n: int = 2200, divisor: int = 2200) -> DataFrame:
    """Standard and as-coded scores side by side wherever either is positive.

    Only cells with a non-empty block (L > 0) can score a positive standard
    Gi*, and only cells with D > 0 a positive as-coded one, so the sparse
    block sums are outer-joined to the carried diagonal totals; every other
    cell scores below 0 in both and is never generated.
    """
    std = _scatter_block(counts, box, keep_moments=True)
    moments = tick_moments(counts).select("tick", F.col("total").alias("box_total"),
                                          F.col("sumsq").alias("box_sumsq"))
    leg = carried_diagonal_totals(diagonal_increments(counts, box), moments, every) \
        .drop("tick_bucket")
    both = std.join(leg, ["tick", "cell_lat", "cell_lon"], "full")
    L = F.coalesce(F.col("L"), F.lit(0))
    D = F.coalesce(F.col("D"), F.lit(0))
    s1 = F.coalesce(F.col("s1"), F.col("box_total"))
    s2 = F.coalesce(F.col("s2"), F.col("box_sumsq"))
    S = F.coalesce(F.col("box_total"), F.col("s1"))
    cells = both.select("tick", "cell_lat", "cell_lon", L.alias("L"), D.alias("D"),
                        s1.alias("s1"), s2.alias("s2"), S.alias("S"))
    w = block_weight("cell_lat", "cell_lon", box)
    num_s, den_s = _gi_parts(F.col("L"), w, F.col("s1"), F.col("s2"), box.n_cells)
    num_l, den_l = _legacy_parts(F.col("D"), F.col("S"), n, divisor)
    # Positivity is tested on numerators and denominators, without dividing,
    # so the filter stays small once Catalyst inlines it.
    pos_s = _strictly_positive(num_s, den_s)
    pos_l = (F.col("S") != 0) & _strictly_positive(num_l, den_l)
    kept = cells.filter(pos_s | pos_l)
    return kept.select("tick", "cell_lat", "cell_lon",
                       F.try_divide(num_s, den_s).alias("standard"),
                       legacy_score(F.col("D"), F.col("S"), n, divisor).alias("legacy"),
                       (pos_s & pos_l).alias("both_positive"))


# ------------------------------------------------------------ ordering

def ordered_hotspots(scores: DataFrame, score: str = "gscore") -> DataFrame:
    """Number every scored cell of a tick in ascending order of its score
    (rounded to 6 places), ties broken by cell.  Nothing is cut: the window
    partition of a tick holds at most one row per box cell."""
    by = ["tick_bucket", "tick"] if "tick_bucket" in scores.columns else ["tick"]
    w = Window.partitionBy(*by).orderBy(F.round(score, 6), "cell_lat", "cell_lon")
    return scores.select("tick", F.row_number().over(w).alias("position"),
                         "cell_lat", "cell_lon", score)


def score_line(tick: str = "tick", score: str = "gscore") -> Column:
    """``tickMillis##cell_lat##cell_lon##score`` with the score to 6 decimals."""
    g = F.col(score)
    # A decimal cast rounds like Java's %.6f and is much cheaper; only a
    # negative value that rounds to zero needs its sign put back.
    fixed = g.try_cast("decimal(38,6)").cast("string")
    text = (F.when(g.isNull(), F.lit("null"))
            .when(fixed.isNull(), F.format_string("%.6f", g))
            .when((g < 0) & (fixed == "0.000000"), F.lit("-0.000000"))
            .otherwise(fixed))
    return F.concat_ws("##", F.unix_millis(tick).cast("string"), F.col("cell_lat").cast("string"),
                       F.col("cell_lon").cast("string"), text)


def fed_cells_only(scores: DataFrame, cells: DataFrame) -> DataFrame:
    """Scores restricted to the given cells (a box-bounded set, broadcast)."""
    return scores.join(F.broadcast(cells.select("cell_lat", "cell_lon")),
                       ["cell_lat", "cell_lon"], "left_semi").select(*scores.columns)
