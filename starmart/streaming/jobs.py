"""Streaming jobs: each runs a query to the end of the available input.

Every job keeps its progress (and any state) in a checkpoint folder, so it
can be stopped and started again: files already processed are not read
again and nothing is written twice. Table sinks that must be merged use
``foreachBatch``; each batch's merge is idempotent, so a batch replayed
after a failure leaves the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.time import from_epoch_ms
from starmart.operators.identity import with_identity
from starmart.operators.records import first_deliveries, record_key
from starmart.plans.star import missing_facts, songplay_rows
from starmart.schemas import FACT_COLUMNS, STAGING_EVENTS
from starmart.session import default_parallelism, saved
from starmart.sources import json_load
from starmart.sources.staging import stage_events
from starmart.sources.warehouse import Warehouse

# Records arrive at most seven days after their event time; one more day of
# slack keeps every late record inside the state.
LATENESS = "8 days"
LATENESS_MS = 8 * 86_400_000
VISIT_GAP_MS = 1_800_000


def _event_time(df: DataFrame) -> DataFrame:
    """Event time as an instant (``TIMESTAMP``), which watermarks require."""
    return df.withColumn("event_time", F.timestamp_millis("ts"))


def _wall_clock(instant) -> DataFrame:
    """A ``TIMESTAMP`` instant as its UTC wall clock, whatever the session zone."""
    return from_epoch_ms(F.unix_millis(instant))


def _run(writer, checkpoint: str):
    """Start a query that processes all available input, wait for it."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def stream_dedupe_records(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Pass each record on once, as first delivered; copies are dropped. Returns the records passed on.

    Records are compared on every column but ``log_file``, through a 128-bit
    record key kept beside each record in the sink. They are stored by event
    day, and a batch reads only the keys of the days that it holds, so no
    record is too late to be compared. Of copies in one batch the first
    delivery is passed on, so batches may hold any number of files. Each
    batch writes a folder of its own, which a replay replaces.
    """
    keys = ["_rk1", "_rk2"]
    spark = stream.sparkSession

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        first = first_deliveries(batch)
        first = saved(first.select("*", *record_key(first), F.to_date(from_epoch_ms("ts")).alias("_day")), "first-deliveries")
        folders = [f"{sink}/batch={i}" for i in range(batch_id)]
        if folders:
            days = [row["_day"] for row in first.select("_day").distinct().collect()]
            seen = spark.read.schema(first.schema).option("basePath", sink).parquet(*folders)
            first = first.join(seen.where(F.col("_day").isin(days)).select(*keys), keys, "left_anti").select(*first.columns)
        first.write.mode("overwrite").partitionBy("_day").parquet(f"{sink}/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(pass_on), checkpoint)
    return spark.read.parquet(sink).select(*stream.columns)


# Rows added by micro-batch b take ids b * BATCH_ID_SPAN + position, so no
# batch has to read the largest id of the whole table.
BATCH_ID_SPAN = 1 << 32


def merge_songplays(wh: Warehouse, batch_rows: DataFrame, batch_id: int) -> None:
    """Append fact rows not already in songplays, with ids in the batch's range.

    Only stored rows inside the batch's start-time range can equal a batch
    row, so the comparison reads that range, not the whole table. A replayed
    batch skips rows it already stored and numbers the rest after them.
    """
    from starmart.functions.time import epoch_ms_of

    batch_rows = batch_rows.checkpoint()
    ms = epoch_ms_of("start_time")
    b = batch_rows.agg(F.min(ms).alias("lo"), F.max(ms).alias("hi")).first()
    if b["lo"] is None:
        return
    table = wh.read("songplays")
    in_range = F.col("start_time").between(from_epoch_ms(F.lit(b["lo"])), from_epoch_ms(F.lit(b["hi"])))
    # Merged, not broadcast: the stored rows of a range grow with the log.
    new_rows = missing_facts(batch_rows, table.where(in_range).hint("merge"))
    base = batch_id * BATCH_ID_SPAN
    mine = F.col("songplay_id").between(base, base + BATCH_ID_SPAN - 1)
    top = table.where(mine).agg(F.max("songplay_id").alias("m")).first()["m"]
    start = base if top is None else int(top) + 1
    numbered = with_identity(new_rows, "songplay_id", FACT_COLUMNS, default_parallelism(wh.spark), start)
    wh.insert(numbered.checkpoint(), "songplays", overwrite=False)


def stream_songplays(stream: DataFrame, songs: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Keep songplays current from the log stream, each play added once.

    Each micro-batch is matched against the static catalogue and merged:
    rows equal to a fact row already stored (from this or any earlier batch,
    late records included) are skipped, so a replayed batch adds nothing. As
    the table tells what is known, the stream itself keeps no state.
    """
    wh.create_tables()
    staged = stage_events(stream.drop("log_file"))
    # Not broadcast: each micro-batch would send the whole catalogue through Spark's driver again.
    songs = songs.hint("shuffle_hash")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_songplays(wh, songplay_rows(batch, songs), batch_id)

    _run(staged.writeStream.foreachBatch(merge), checkpoint)
    return wh.read("songplays")


def stream_plays_per_hour(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Hourly play counts by event time, late records (up to 7 days) included.

    Plays are de-duplicated with event-time state kept until the watermark
    passes the lateness bound. Each micro-batch then writes per (hour,
    listener) partial counts into its own ``batch=<id>`` folder, replaced if
    the batch is replayed. The hourly result sums the partials, so a late
    record simply adds to its hour, and distinct listeners are counted by a
    distributed aggregate instead of a growing set per window.
    """
    p = stream.where(F.col("page") == "NextSong")
    plays = (
        _event_time(p.select("*", *record_key(p)))
        .withWatermark("event_time", LATENESS)
        .dropDuplicatesWithinWatermark(["_rk1", "_rk2"])
    )
    hour_ms = 3_600_000

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(
            (F.floor(F.col("ts") / F.lit(hour_ms)) * F.lit(hour_ms)).alias("hour_ms"),
            F.when(F.col("userId") != "", F.col("userId")).alias("listener"),
        ).agg(
            F.count(F.lit(1)).alias("plays"),
            F.count(F.when(F.col("level") == "paid", F.lit(1))).alias("paid_plays"),
        )
        partial.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    _run(plays.writeStream.foreachBatch(write_partials), checkpoint)
    return plays_per_hour_from_partials(stream.sparkSession, sink)


def plays_per_hour_from_partials(spark, sink: str) -> DataFrame:
    """The hourly result from the per-batch partial counts under ``sink``."""
    parts = spark.read.parquet(sink)
    per_hour = parts.groupBy("hour_ms").agg(
        F.sum("plays").alias("plays"),
        F.count_distinct("listener").alias("listeners"),
        F.sum("paid_plays").alias("paid_plays"),
    )
    return per_hour.select(
        from_epoch_ms("hour_ms").alias("window_start"),
        from_epoch_ms(F.col("hour_ms") + F.lit(3_600_000)).alias("window_end"),
        F.col("plays").cast("long"),
        F.col("listeners").cast("long"),
        F.col("paid_plays").cast("long"),
    )


def stream_plays_with_watermark(
    stream: DataFrame, sink: str, checkpoint: str, watermark: str = "1 hour"
) -> None:
    """Hourly play counts emitted once per window after a short watermark.

    Records arriving after the watermark has passed their window are
    discarded; each closed window is appended exactly once.
    """
    plays = _event_time(stream.where(F.col("page") == "NextSong")).withWatermark("event_time", watermark)
    per_hour = plays.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("level") == "paid", F.lit(1))).alias("paid_plays"),
    )
    out = per_hour.select(
        _wall_clock(F.col("w.start")).alias("window_start"),
        _wall_clock(F.col("w.end")).alias("window_end"),
        "plays",
        "paid_plays",
    )
    _run(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def stream_user_levels(stream: DataFrame, wh: Warehouse, checkpoint: str, table: str = "user_levels") -> DataFrame:
    """Each listener's newest level, page and time, upserted as it changes.

    The state per listener is the newest row by (ts, sessionId,
    itemInSession); a late record older than it changes nothing.
    """
    u = stream.where(F.col("userId") != "")
    latest = u.groupBy("userId").agg(
        F.max_by(
            F.struct("level", "page", "ts"), F.struct("ts", "sessionId", "itemInSession", "level", "page")
        ).alias("n")
    )
    out = latest.select(
        F.col("userId").cast("int").alias("user_id"),
        F.col("n.level").alias("level"),
        F.col("n.page").alias("page"),
        from_epoch_ms(F.col("n.ts")).alias("last_seen"),
    )
    _upsert_stream(out, wh, table, ["user_id"], checkpoint)
    return read_upserted(wh, table)


def follow_open(stream: DataFrame, sink: str, checkpoint: str, spans_of: Callable, regroup: Callable) -> DataFrame:
    """Follow listeners' spans of time that several micro-batches add to. Returns the finished rows.

    ``spans_of`` takes a batch without records behind the watermark and the spans
    that earlier batches brought since then (None at first), and returns the
    new spans (``first``, ``last``). ``regroup`` takes these, the rows that the
    batch before left open (None at first) and the new watermark in
    milliseconds, and returns the rows of now with a column ``open``. Each
    batch writes folders of its own, which a replay replaces, so a restart
    goes on from the last one.
    """
    spark = stream.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        known, brought, newest = None, None, None
        if batch_id:
            known = spark.read.parquet(f"{sink}/batch={batch_id - 1}").where("open").drop("open")
            # The newest record of all is always in an open row.
            newest = known.agg(F.max("last")).first()[0]
        if newest is not None:
            batch = batch.where(F.col("ts") >= newest - LATENESS_MS)
            brought = spark.read.parquet(*[f"{sink}-spans/batch={i}" for i in range(batch_id)]).where(F.col("last") >= newest - LATENESS_MS)
        folder = f"{sink}-spans/batch={batch_id}"
        # Written once, as each further use of the batch would read its files again.
        spans_of(batch, brought).write.mode("overwrite").parquet(folder)
        spans = spark.read.parquet(folder)
        newest = max((ts for ts in (newest, spans.agg(F.max("last")).first()[0]) if ts is not None), default=0)
        regroup(spans, known, newest - LATENESS_MS).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(step), checkpoint)
    return spark.read.parquet(sink).where(~F.col("open")).drop("open", "batch")


def number_groups(spans: DataFrame, gap_ms: int = 0) -> DataFrame:
    """Number each listener's groups of spans (``first``, ``last``) as ``group``; more than ``gap_ms`` lies between two.

    ``leads`` marks one span of each group.
    """
    in_order = Window.partitionBy("userId").orderBy("first", "last")
    ended = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    leads = spans.withColumn("leads", F.coalesce(F.col("first") - ended > gap_ms, F.lit(True)))
    return leads.withColumn("group", F.sum(F.col("leads").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))


def stream_session_windows(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Visits per listener with a 30-minute inactivity gap, emitted once closed.

    Late records (up to 7 days) extend or join the visits that are still open.
    Copies of a record count once: the 128-bit keys of the records are kept
    beside the visits, and a batch is compared with those that the watermark
    has not passed.
    """
    keys = ["_rk1", "_rk2"]
    u = stream.where(F.col("userId") != "")
    is_play = F.col("page").eqNullSafe("NextSong").cast("long")

    def new_records(batch: DataFrame, brought: DataFrame | None) -> DataFrame:
        new = batch.distinct()
        if brought is not None:
            new = new.join(brought.select(*keys), keys, "left_anti")
        return new.select("userId", F.col("ts").alias("first"), F.col("ts").alias("last"), F.lit(1).cast("long").alias("records"), "plays", *keys)

    def visits(records: DataFrame, known: DataFrame | None, watermark: int) -> DataFrame:
        spans = records.drop(*keys)
        spans = number_groups(spans if known is None else spans.unionByName(known), VISIT_GAP_MS)
        merged = spans.groupBy("userId", "group").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("records").alias("records"), F.sum("plays").alias("plays")
        )
        return merged.drop("group").withColumn("open", F.col("last") + VISIT_GAP_MS >= watermark)

    closed = follow_open(u.select("userId", "ts", is_play.alias("plays"), *record_key(u)), sink, checkpoint, new_records, visits)
    return closed.select(
        F.col("userId").cast("int").alias("user_id"), from_epoch_ms("first").alias("started"), from_epoch_ms("last").alias("ended"), "records", "plays"
    )


def stream_log_lines_ingest(lines: DataFrame, mapping_rows: list, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Parse raw log lines as files land, into ``staging_events`` and ``quarantine_log_lines``. Returns the staged rows.

    Both tables are partitioned by micro-batch. A replayed batch replaces its
    partition, so every file's lines are written exactly once even across
    restarts. The stream needs a warehouse whose events no other load writes.
    """
    fields = json_load.log_fields(mapping_rows)
    names = [f.name for f in STAGING_EVENTS.fields]

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = json_load.parse_documents(
            batch, "line", fields, ["file_path", "line_no"], empty_is_null=("userId",), skip_blank=True
        ).persist()
        wh.write_batch(parsed.where(F.col("reason").isNull()).select(*names), "staging_events", batch_id)
        wh.write_batch(parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason"), "quarantine_log_lines", batch_id)
        parsed.unpersist()

    _run(lines.writeStream.foreachBatch(write), checkpoint)
    return wh.read("staging_events").select(*names)


UPSERT_BUCKETS = 16


def _upsert_stream(out: DataFrame, wh: Warehouse, table: str, keys: list[str], checkpoint: str) -> None:
    """Run an update-mode aggregate, upserting each updated key's row.

    The result table is stored in hash buckets of the key; a micro-batch
    rewrites only the buckets its keys fall in (dynamic partition
    overwrite), merging their stored rows with the updates, so a batch costs
    the buckets it touches rather than the whole table.
    """
    path = wh.path(table)
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(UPSERT_BUCKETS)).alias("_bucket")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Written once: each further use of the batch would run the whole aggregation and its state again.
        b = saved(batch.select("*", bucket), "updates")
        current = wh.read_path_if_exists(path)
        if current is None:
            merged = b
        else:
            touched = b.select("_bucket").distinct()
            kept = current.join(touched, "_bucket", "left_semi").join(b.select(*keys), keys, "left_anti")
            merged = saved(kept.unionByName(b), "upserted")
        merged.repartition("_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(path)

    _run(out.writeStream.foreachBatch(upsert).outputMode("update"), checkpoint)


def read_upserted(wh: Warehouse, table: str) -> DataFrame:
    """The current rows of a table kept by ``_upsert_stream``."""
    return wh.spark.read.parquet(wh.path(table)).drop("_bucket")
