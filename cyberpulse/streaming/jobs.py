"""Streaming jobs.

Each ``start_*`` function reads its input as a stream, applies the same
operators as the batch job, and publishes through an idempotent sink (output
of micro-batch ``N`` lands under ``batch_id=N`` and is replaced on retry), with
the query's progress and state kept in ``checkpoint``.  Restarting with the
same checkpoint resumes at the next unread input and never counts a record
twice.

* Stateless jobs (decode, ingest, grid parsing) run the batch function per
  micro-batch.
* Running counts and window counts keep their state in Spark's state store
  and publish in ``update`` mode as changelogs.
* Tick jobs aggregate per interval in ``append`` mode with a watermark on the
  tick, so each interval is emitted exactly once, after it closes; a
  finisher in ``foreachBatch`` then scores or formats the closed ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cyberpulse.functions.columns import line_field
from cyberpulse.operators import spatial as G
from cyberpulse.operators.counts import type_and_country_keys, words
from cyberpulse.operators.filters import drop_protocol_noise, in_box
from cyberpulse.operators.projections import count_summaries, summary_json
from cyberpulse.plans.ingest import FEED_POSITION, region_rows
from cyberpulse.schemas import FIELD_NAMES, NYC_BOX, Box
from cyberpulse.sinks.writers import stream_to, write_count_changelog, write_windowed_counts
from cyberpulse.sources import feed as S


def closed_intervals(df: DataFrame, ts: str, every: str, lateness: str, keys: list,
                     *aggs) -> DataFrame:
    """Aggregate per epoch-aligned interval of ``ts`` and key, emitted once in
    ``append`` mode when the watermark on ``ts`` passes the interval's end.

    The watermark sits on the event time itself, so the newest interval stays
    open until a later row arrives; ``tick`` is the interval end.
    """
    w = F.window(ts, every)
    out = df.withWatermark(ts, lateness).groupBy(w.alias("_w"), *keys).agg(*aggs)
    rest = [c for c in out.columns if c != "_w"]
    return out.select(F.col("_w.end").alias("tick"), *rest)


def read_stream(spark: SparkSession, path: str, schema=None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream; each new file becomes input."""
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_ingest(feed: DataFrame, out: str, checkpoint: str, noise_free: bool = True,
                 trigger: dict | None = None) -> StreamingQuery:
    """Decode the feed stream, write undecodable records with their reason to
    ``out/quarantine`` and region records keyed by location to
    ``out/records``, the staged table that downstream jobs read."""
    def finish(batch: DataFrame, batch_id: int) -> None:
        parsed = S.parse_messages(batch.select(*FEED_POSITION, "received_at", "msg_value"),
                                  "msg_value").persist()
        bad = (parsed.filter(F.col("decode_error").isNotNull())
               .select(*FEED_POSITION, "received_at", "msg_value",
                       F.col("decode_error").alias("reason")))
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        good = parsed.filter(F.col("decode_error").isNull()).select(
            *FEED_POSITION, "received_at", *FIELD_NAMES)
        if noise_free:
            good = drop_protocol_noise(good)
        region_rows(good).write.mode("overwrite").parquet(f"{out}/records/batch_id={batch_id}")
        parsed.unpersist()

    writer = (feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(finish)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def start_running_type_counts(events: DataFrame, out: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Running count per noise-free attack type, published as a changelog."""
    counts = drop_protocol_noise(events).groupBy("attack_type").agg(F.count(F.lit(1)).alias("count"))
    return write_count_changelog(counts, "attack_type", "count", out, checkpoint, trigger)


def start_type_country_counts(events: DataFrame, out: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Running counts per type and per type and country of every record,
    published as two changelogs: ``out/type`` and ``out/type_country``."""
    counts = type_and_country_keys(events).groupBy("kind", "key").count()

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for kind in ("type", "type_country"):
            (batch.where(F.col("kind") == kind).select("key", "count")
             .write.mode("overwrite").parquet(f"{out}/{kind}/batch_id={batch_id}"))
        batch.unpersist()

    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(publish).trigger(**(trigger or {"availableNow": True})).start())


def start_type_summaries(records: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running type counts of decoded records published as count-summary JSON,
    keyed by type; a count beyond 32 bits stops the job."""
    counts = drop_protocol_noise(records).groupBy("attack_type").agg(
        F.count(F.lit(1)).alias("count"))

    def publish(batch: DataFrame) -> DataFrame:
        s = summary_json(count_summaries(batch))
        return s.select(F.col("attack_type").alias("key"), "count", F.col("summary").alias("value"))
    return stream_to(counts, out, checkpoint, "update", to_records=publish, trigger=trigger)


def start_tumbling_counts(events: DataFrame, out: str, checkpoint: str,
                          size: str = "100 seconds", lateness: str | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Count per type in tumbling windows of record time, updated as rows
    arrive.  Without ``lateness`` every late row still updates its window
    (state is kept for all windows); with it, rows later than that are
    dropped and old windows are released."""
    src = events.filter(F.col("attack_type").isNotNull())
    if lateness:
        src = src.withWatermark("event_ts", lateness)
    w = F.window("event_ts", size)
    counts = (src.groupBy(w.alias("w"), "attack_type").agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "attack_type", "count"))
    return write_windowed_counts(counts, "attack_type", out, checkpoint, trigger)


def start_word_count(lines: DataFrame, out: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Running count of every word of a line stream, published as a changelog."""
    counts = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return write_count_changelog(counts, "word", "count", out, checkpoint, trigger)


def start_letter_hopping(lines: DataFrame, out: str, checkpoint: str, index: int = 2,
                         trigger: dict | None = None) -> StreamingQuery:
    """Counts of a line field in 10-second windows sliding every second."""
    keyed = (lines.select("received_at", line_field("line", index).alias("letter"))
             .filter(F.col("letter").isNotNull()))
    w = F.window("received_at", "10 seconds", "1 second")
    counts = (keyed.groupBy(w.alias("w"), "letter").agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "letter", "count"))
    return write_windowed_counts(counts, "letter", out, checkpoint, trigger)


def start_grid_map(lines: DataFrame, out: str, checkpoint: str, box: Box = NYC_BOX,
                   trigger: dict | None = None) -> StreamingQuery:
    """Parse the grid feed, ignore cells already seen, and store each new
    cell's label and neighbour labels."""
    cells = G.parse_grid_lines(lines).dropDuplicates(["cell_lat", "cell_lon"])
    table = G.grid_map(cells, box)
    return stream_to(table, out, checkpoint, "append", trigger=trigger)


def start_interval_counts(records: DataFrame, out: str, checkpoint: str,
                          *, ts: str = "ingested_at", every: str = "10 seconds",
                          lateness: str, noise_free: bool = True,
                          trigger: dict | None = None) -> StreamingQuery:
    """Count per type in each interval, emitted once when the interval closes,
    as ``type##count`` lines keyed by type."""
    src = drop_protocol_noise(records) if noise_free else records
    counts = closed_intervals(src.select(ts, "attack_type"), ts, every, lateness,
                              ["attack_type"], F.count(F.lit(1)).alias("count"))

    def publish(batch: DataFrame) -> DataFrame:
        return batch.select("tick", F.col("attack_type").alias("key"), "count",
                            F.concat_ws("##", "attack_type", F.col("count").cast("string"))
                            .alias("value"))
    return stream_to(counts, out, checkpoint, "append", to_records=publish, trigger=trigger)


def start_hotspots(records: DataFrame, fed_cells: DataFrame | None, out: str, checkpoint: str,
                   *, ts: str = "event_ts", every: str = "10 seconds", lateness: str,
                   box: Box = NYC_BOX, trigger: dict | None = None) -> StreamingQuery:
    """Positive Gi* hot spots per tick, published once the tick's interval
    closes as ``tickMillis##lat##lon##score`` lines keyed by cell.

    Cell counts are a windowed aggregate in ``append`` mode; all cells of a
    tick are emitted in the same micro-batch, so the finisher scores whole
    ticks.  ``fed_cells`` (the distinct in-box cells of the grid feed)
    restricts the published cells; ``None`` publishes every box cell.
    """
    cells = (G.with_cells(drop_protocol_noise(records).select(ts, "latitude", "longitude"))
             .filter(in_box("cell_lat", "cell_lon", box))
             .select(ts, "cell_lat", "cell_lon"))
    cells = closed_intervals(cells, ts, every, lateness, ["cell_lat", "cell_lon"],
                             F.count(F.lit(1)).alias("count"))

    def publish(batch: DataFrame) -> DataFrame:
        scores = G.getis_ord(batch, box, positive_only=True)
        if fed_cells is not None:
            scores = G.fed_cells_only(scores, fed_cells)
        ordered = G.ordered_hotspots(scores)
        return ordered.select("tick", "position", "cell_lat", "cell_lon", "gscore",
                              G.cell_label("cell_lat", "cell_lon").alias("key"),
                              G.score_line().alias("value"))
    return stream_to(cells, out, checkpoint, "append", to_records=publish, trigger=trigger)
