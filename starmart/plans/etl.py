"""The warehouse load: stage both inputs, then fill the five star tables.

Steps run in a fixed order; ``time`` is built from the written fact. Each
finished step is recorded in a progress table, so a stopped run can resume
where it stopped: finished steps are skipped and the unfinished one is
redone from scratch (overwrite), never leaving a half-written table as the
final state.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.records import delivery_date
from starmart.plans.star import (
    ARTISTS_SQL,
    SONGPLAY_ROWS_CTE,
    SONGS_SQL,
    USERS_SQL,
    build_artists,
    build_songplays,
    build_songs,
    build_time,
    avg_paid_plays_per_city,
    build_users,
    missing_facts,
    paid_plays_by_city,
    songplay_rows,
    staged_inputs,
)
from starmart.schemas import FACT_COLUMNS
from starmart.sources import csv_export, json_load, tables
from starmart.sources.staging import stage_events, stage_songs
from starmart.sources.warehouse import Warehouse
from starmart.session import default_parallelism, saved

STEPS = ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"]
PROGRESS_TABLE = "etl_progress"


class PipelineStopped(RuntimeError):
    """Raised when a run is told to stop after a given step."""


def _finished_steps(wh: Warehouse, run_id: str) -> set[str]:
    prog = wh.read_if_exists(PROGRESS_TABLE)
    if prog is None:
        return set()
    rows = prog.where(F.col("run_id") == run_id).select("step").distinct().collect()
    return {r["step"] for r in rows}


def _mark_finished(wh: Warehouse, run_id: str, step: str) -> None:
    """Append one (run, step, time) row to the progress table's folder."""
    row = wh.spark.createDataFrame(
        [(run_id, step, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "run_id string, step string, finished_at timestamp_ntz",
    )
    row.coalesce(1).write.mode("append").parquet(wh.path(PROGRESS_TABLE))


def _next_songplay_id(wh: Warehouse) -> int:
    top = wh.read("songplays").agg(F.max("songplay_id").alias("m")).first()["m"]
    return 0 if top is None else int(top) + 1


def run_pipeline(
    wh: Warehouse,
    play_log: DataFrame | None = None,
    song_catalog: DataFrame | None = None,
    *,
    staged_events: DataFrame | None = None,
    staged_songs: DataFrame | None = None,
    mode: str = "overwrite",
    run_id: str | None = None,
    stop_after: str | None = None,
    buckets: int | None = None,
    steps: list[str] | None = None,
    as_written: bool = False,
) -> DataFrame:
    """Load both staging tables, then songplays, users, songs, artists, time.

    Inputs are the delivered tables (coerced on staging) or already staged
    DataFrames. ``mode="append"`` appends every insert, continuing fact ids
    after the largest existing one, as a rerun without reset does.
    ``run_id`` names the run in the progress table: steps it already
    finished are skipped, and each finished step is recorded; an unnamed run
    records nothing. ``stop_after`` stops the run after that step.
    ``steps`` limits the run to some steps (in their fixed order), for
    example the star tables when staging was loaded another way.
    ``as_written`` builds songs, artists and time with the original load's
    mix-ups and rounding.
    Returns (table_name, row_count) for the seven tables.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    overwrite = mode == "overwrite"
    # Progress is recorded only for a named run: nobody can resume the rest.
    resumable = run_id is not None
    run_id = run_id or uuid.uuid4().hex
    wh.create_tables()
    done = _finished_steps(wh, run_id) if resumable else set()
    buckets = buckets or default_parallelism(wh.spark)

    def ev():
        return staged_events if staged_events is not None else stage_events(play_log)

    def so():
        return staged_songs if staged_songs is not None else stage_songs(song_catalog)

    actions = {
        "staging_events": lambda: wh.insert(ev(), "staging_events", overwrite=overwrite),
        "staging_songs": lambda: wh.insert(so(), "staging_songs", overwrite=overwrite),
        "songplays": lambda: wh.insert(
            build_songplays(
                wh.read("staging_events"),
                wh.read("staging_songs"),
                buckets,
                start=0 if overwrite else _next_songplay_id(wh),
            ),
            "songplays",
            overwrite=overwrite,
        ),
        "users": lambda: wh.insert(build_users(wh.read("staging_events")), "users", overwrite=overwrite),
        "songs": lambda: wh.insert(build_songs(wh.read("staging_songs"), as_written), "songs", overwrite=overwrite),
        "artists": lambda: wh.insert(build_artists(wh.read("staging_songs"), as_written), "artists", overwrite=overwrite),
        "time": lambda: wh.insert(build_time(wh.read("songplays"), as_written), "time", overwrite=overwrite),
    }
    for step in STEPS:
        if steps is not None and step not in steps:
            continue
        if step not in done:
            actions[step]()
            if resumable:
                _mark_finished(wh, run_id, step)
        if step == stop_after:
            raise PipelineStopped(f"stopped after {step}")
    return table_counts(wh, STEPS)


def table_counts(wh: Warehouse, names: list[str]) -> DataFrame:
    """(table_name, row_count) of the named tables, one small row each.

    The counts are one union of per-table aggregates, so a single job
    counts every table.
    """
    parts = [
        wh.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), F.col("row_count").cast("long")
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- loading from raw JSON ----------------------------------------------------------


def run_pipeline_from_json(
    wh: Warehouse, lines: DataFrame, mapping: DataFrame, files: DataFrame, buckets: int | None = None, as_written: bool = False
) -> DataFrame:
    """Parse log lines and song files into staging (bad input quarantined),
    then build the star tables from the staged rows.

    Returns nine rows: the seven tables and the two quarantine tables.
    """
    from starmart.plans.load import load_log_lines, load_song_files

    wh.create_tables()
    load_log_lines(wh, lines, mapping)
    load_song_files(wh, files, as_written)
    run_pipeline(wh, buckets=buckets, steps=STEPS[2:], as_written=as_written)
    return table_counts(wh, STEPS + ["quarantine_events", "quarantine_songs"])


def run_pipeline_from_files(
    wh: Warehouse, log_prefix: str, song_prefix: str, mapping: DataFrame, as_written: bool = False
) -> DataFrame:
    """The whole load from every file under two storage prefixes, nested folders included."""
    lines = json_load.read_log_files(wh.spark, log_prefix)
    return run_pipeline_from_json(wh, lines, mapping, json_load.read_song_files(wh.spark, song_prefix), as_written=as_written)


# -- daily incremental merge -----------------------------------------------------------


DELIVERIES = "staged_deliveries"
USER_STATE = "listener_state"
# Fact rows merged on one delivery day take ids in that day's own range:
# day number * DAY_ID_SPAN + position. No count is needed before numbering,
# and ids stay unique across days.
DAY_ID_SPAN = 1 << 32


def _state_path(wh: Warehouse, day: dt.date) -> str:
    return f"{wh.path(USER_STATE)}/day={day.isoformat()}"


def merge_day(
    wh: Warehouse,
    day: dt.date,
    day_events: DataFrame,
    songs: DataFrame,
    buckets: int,
    previous_day: dt.date | None,
    resumed: bool,
    play_bounds: tuple | None = None,
) -> None:
    """Merge one delivery day's staged events into songplays, time and users.

    New fact rows are those not already present (null-safe on the eight fact
    columns); only stored rows in the day's start-time range are compared, so
    the work follows the day's size, not the table's. When ``resumed`` (the
    day may have been half-merged by a stopped run), numbering continues
    after the day's largest stored id. ``play_bounds`` is the day's (first,
    last) play time when known, ``()`` for a day without plays.

    Listener state is one small table per day: every name version of a
    listener with the level and time of their newest play, merged from the
    previous day's state. Writing it is the day's last step, so a day counts
    as finished exactly when its state exists.
    """
    from starmart.functions.time import from_epoch_ms
    from starmart.operators.identity import with_identity

    spark = wh.spark
    base = (day - dt.date(1970, 1, 1)).days * DAY_ID_SPAN
    start = base
    if resumed:
        day_ids = F.col("songplay_id").between(base, base + DAY_ID_SPAN - 1)
        top = wh.read("songplays").where(day_ids).agg(F.max("songplay_id").alias("m")).first()["m"]
        start = base if top is None else int(top) + 1
    plays_day = day_events.where(F.col("page") == "NextSong")
    if play_bounds is None:
        b = plays_day.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
        play_bounds = None if b["lo"] is None else (b["lo"], b["hi"])
    if play_bounds:
        lo, hi = play_bounds
        in_range = F.col("start_time").between(
            from_epoch_ms(F.lit(lo).cast("long")), from_epoch_ms(F.lit(hi).cast("long"))
        )
        new_rows = missing_facts(songplay_rows(day_events, songs), wh.read("songplays").where(in_range))
        wh.insert(with_identity(new_rows, "songplay_id", FACT_COLUMNS, buckets, start), "songplays", overwrite=False)
        # All facts of the day, those of a run that stopped before it wrote their times too.
        added = wh.read("songplays").where(F.col("songplay_id").between(base, base + DAY_ID_SPAN - 1))
        new_times = build_time(added).join(
            wh.read("time").where(in_range).select("start_time"), "start_time", "left_anti"
        )
        wh.insert(new_times, "time", overwrite=False)

    listener_plays = plays_day.where(F.col("userId").isNotNull())
    latest = listener_plays.select(F.col("userId").alias("user_id"), "level", "ts")
    versions = listener_plays.select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
    )
    if previous_day is not None:
        old = spark.read.parquet(_state_path(wh, previous_day))
        latest = old.select("user_id", "level", "ts").unionByName(latest)
        versions = old.select("user_id", "first_name", "last_name", "gender").unionByName(versions)
    newest = latest.groupBy("user_id").agg(
        F.max_by("level", F.struct("ts", "level")).alias("level"), F.max("ts").alias("ts")
    )
    state = versions.distinct().join(newest, "user_id")
    state.write.mode("overwrite").parquet(_state_path(wh, day))


def _finished_days(wh: Warehouse) -> list[dt.date]:
    """Days whose listener state was written (the last step of a day)."""
    import datetime as _dt

    from pyspark.errors import AnalysisException

    try:
        parts = wh.spark.read.parquet(wh.path(USER_STATE)).select("day").distinct().collect()
    except AnalysisException:
        return []
    out = []
    for r in parts:
        d = r["day"]
        out.append(d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d)))
    return sorted(out)


def incremental_daily_load(
    wh: Warehouse, play_log: DataFrame, song_catalog: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Load deliveries one day at a time, in date order, merging each day.

    Every run stages the deliveries of unfinished days, partitioned by day,
    so each day reads only its own partition, and loads songs and artists
    anew. A day is finished when its listener state is written; a rerun skips
    finished days and resumes from the last finished day's state. If a day
    arrives after a later one was finished, the later ones are merged again
    on top of it; rows they stored already are not added twice. The users
    table is written once at the end, from the newest state, and keeps files of
    its own. Returns row counts of the five star tables.
    """
    spark = wh.spark
    buckets = buckets or default_parallelism(spark)
    wh.create_tables()
    run_key = "daily"
    songs = stage_songs(song_catalog)
    wh.insert(build_songs(songs), "songs")
    wh.insert(build_artists(songs), "artists")
    if "setup" not in _finished_steps(wh, run_key):
        for t in ("songplays", "time"):
            wh.insert(spark.createDataFrame([], wh.schema_of(t)), t)
        _mark_finished(wh, run_key, "setup")
    done = set(_finished_days(wh))
    fresh = play_log.where(~delivery_date().isin(sorted(done))) if done else play_log
    staged = stage_events(fresh, keep={"_day": delivery_date()})
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_day").parquet(wh.path(DELIVERIES))
    deliveries = spark.read.parquet(wh.path(DELIVERIES))
    # One small row per delivery day, read from the partition folders, and
    # the time range of each day's plays, all from one aggregate.
    days = [r["_day"] for r in deliveries.select("_day").distinct().orderBy("_day").collect()]
    ranges = {
        r["_day"]: (r["lo"], r["hi"])
        for r in deliveries.where(F.col("page") == "NextSong")
        .groupBy("_day")
        .agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
        .collect()
    }
    first_pending = min((day for day in days if day not in done), default=None)
    previous = None
    for day in days:
        if first_pending is not None and day >= first_pending:
            day_events = deliveries.where(F.col("_day") == F.lit(day)).drop("_day")
            merge_day(
                wh,
                day,
                day_events,
                songs,
                buckets,
                previous,
                resumed=day == first_pending or day in done,
                play_bounds=ranges.get(day, ()),
            )
        previous = day
    if previous is not None:
        wh.insert(spark.read.parquet(_state_path(wh, previous)), "users")
    return table_counts(wh, ["songplays", "users", "songs", "artists", "time"])


# -- jobs over a folder of raw tables ----------------------------------------------------


def run_warehouse_etl_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The whole load in overwrite mode, returning row counts per table."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    return run_pipeline(
        wh, tables.play_log(spark, source_dir), tables.song_catalog(spark, source_dir)
    )


def run_etl_from_json_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The whole load from raw log lines and song files."""
    wh = warehouse or Warehouse.for_source(spark, source_dir, "json")
    return run_pipeline_from_json(
        wh,
        tables.log_lines(spark, source_dir),
        tables.log_jsonpaths(spark, source_dir),
        tables.song_files(spark, source_dir),
    )


def reset_warehouse_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the warehouse from the input, reset it, and report what is left.

    A reset drops both namespaces and the seven tables and creates them
    again empty, so every count is 0 afterwards whatever was loaded.
    """
    wh = warehouse or Warehouse.for_source(spark, source_dir, "reset")
    run_pipeline(wh, tables.play_log(spark, source_dir), tables.song_catalog(spark, source_dir))
    wh.reset()
    return table_counts(wh, STEPS)


def rerun_etl_append_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Reset, then run the load twice in append mode, as a rerun without reset."""
    wh = warehouse or Warehouse.for_source(spark, source_dir, "append")
    wh.reset()
    log, cat = tables.play_log(spark, source_dir), tables.song_catalog(spark, source_dir)
    run_pipeline(wh, log, cat, mode="append")
    return run_pipeline(wh, log, cat, mode="append")


def incremental_daily_load_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.for_source(spark, source_dir, "daily")
    return incremental_daily_load(
        wh, tables.play_log(spark, source_dir), tables.song_catalog(spark, source_dir)
    )


def export_city_report_csv_job(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write paid plays by city as CSV (replacing earlier output), read it back."""
    events, songs = staged_inputs(spark, source_dir)
    report = paid_plays_by_city(songplay_rows(events, songs))
    target = path or Warehouse.for_source(spark, source_dir).path("city-report")
    csv_export.export_csv(report, target, single_file=True)
    return csv_export.read_csv(spark, target, "city string, listener_count bigint")


def export_reports(fact: DataFrame, folder: str, city_header: list[str], average_header: list[str]) -> DataFrame:
    """Write both reports on paid plays as CSV files under ``folder``, with the given header fields.

    Returns every record of the written files: file_name and record (its exact text).
    """
    cities = saved(paid_plays_by_city(fact), "cities")
    by_plays = [-F.col("listener_count"), F.col("city").isNull(), F.col("city")]
    written = None
    for name, report, header, order in (
        ("test_query_1.csv", cities, city_header, by_plays),
        ("test_query_2.csv", avg_paid_plays_per_city(cities), average_header, []),
    ):
        csv_export.write_report(report, f"{folder}/{name}", header, order)
        records = csv_export.read_records(fact.sparkSession, f"{folder}/{name}").select(F.lit(name).alias("file_name"), "record")
        written = records if written is None else written.union(records)
    return written


def export_reports_csv_job(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Both reports on paid plays as CSV files, record by record."""
    target = folder or Warehouse.for_source(spark, source_dir).path("reports")
    return export_reports(songplay_rows(*staged_inputs(spark, source_dir)), target, ["city", "listener_count"], ["avg_play_each_city", ""])


# -- DuckDB statements of the same results ----------------------------------------------


_COUNTS = """
SELECT 'staging_events' AS table_name, (SELECT COUNT(*) FROM play_log) * {k} AS row_count
UNION ALL SELECT 'staging_songs', (SELECT COUNT(*) FROM song_catalog) * {k}
UNION ALL SELECT 'songplays', (SELECT COUNT(*) FROM sp) * {k}
UNION ALL SELECT 'users', (SELECT COUNT(*) FROM (""" + USERS_SQL + """)) * {k}
UNION ALL SELECT 'songs', (SELECT COUNT(*) FROM (""" + SONGS_SQL + """)) * {k}
UNION ALL SELECT 'artists', (SELECT COUNT(*) FROM (""" + ARTISTS_SQL + """)) * {k}
UNION ALL SELECT 'time', (SELECT COUNT(DISTINCT start_time) FROM sp) * {k}"""

RUN_WAREHOUSE_ETL_SQL = "WITH" + SONGPLAY_ROWS_CTE + _COUNTS.format(k=1)

RERUN_ETL_APPEND_SQL = "WITH" + SONGPLAY_ROWS_CTE + _COUNTS.format(k=2)

RESET_WAREHOUSE_SQL = "SELECT table_name, CAST(0 AS BIGINT) AS row_count FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name" for t in STEPS
) + ")"

INCREMENTAL_DAILY_LOAD_SQL = (
    "WITH" + SONGPLAY_ROWS_CTE + ", c AS (" + _COUNTS.format(k=1) + ")\n"
    "SELECT * FROM c WHERE table_name NOT LIKE 'staging%'"
)
