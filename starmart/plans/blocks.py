"""Single-operator jobs: each building block of the load, run on whole tables.

These expose the steps the transforms are made of (filters, projections,
the newest-value window, epoch conversion, catalog reads and positional
inserts) so each can be run, inspected and timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.time import from_epoch_ms
from starmart.operators.records import plays
from starmart.plans.star import build_songs, paid_plays_by_city, songplay_rows, staged_inputs
from starmart.sources import tables
from starmart.sources.staging import stage_songs
from starmart.sources.warehouse import Warehouse


def read_table(spark: SparkSession, name: str, namespace: str | None = None) -> DataFrame:
    """A stored table by qualified name, or by bare name in the current namespace."""
    if namespace is not None:
        return spark.table(f"`{namespace}`.`{name}`")
    return spark.table(f"`{name}`")


def filter_equals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Play records: rows whose page equals 'NextSong' (NULL never passes)."""
    return plays(tables.play_log(spark, source_dir))


def filter_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Play records of known listeners: page = 'NextSong' AND userId NOT NULL."""
    events, _ = staged_inputs(spark, source_dir)
    return plays(events).where(F.col("userId").isNotNull())


def project_rename_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Play events projected and renamed to the fact's listener columns."""
    events, _ = staged_inputs(spark, source_dir)
    p = plays(events).select(
        from_epoch_ms("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("sessionId").cast("string").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )
    return p


def epoch_ms_to_timestamp_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record's epoch-millisecond time and its UTC wall clock."""
    log = tables.play_log(spark, source_dir)
    return log.select("ts", from_epoch_ms("ts").alias("start_time"))


def latest_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listener play with the level of the listener's newest play.

    The newest level is a per-listener aggregate joined back to the rows,
    which gives every row the value a whole-partition window would, without
    sorting a whole listener on one task.
    """
    events, _ = staged_inputs(spark, source_dir)
    p = plays(events).where(F.col("userId").isNotNull())
    newest = p.groupBy("userId").agg(F.max_by("level", F.struct("ts", "level")).alias("newest_level"))
    return p.select("userId", "ts", "level").join(newest, "userId")


def global_sum_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total paid plays and number of known cities: always one row."""
    events, songs = staged_inputs(spark, source_dir)
    q1 = paid_plays_by_city(songplay_rows(events, songs))
    return q1.agg(F.sum("listener_count").alias("total"), F.count("city").alias("cities"))


def scan_table_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stage the catalogue into the warehouse, then read it back by name."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    wh.insert(stage_songs(tables.song_catalog(spark, source_dir)), "staging_songs")
    spark.catalog.refreshTable(f"{wh.staging}.staging_songs")
    return read_table(spark, "staging_songs", wh.staging)


def insert_select_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Insert the songs query through a positional column list, read the table."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    songs = build_songs(stage_songs(tables.song_catalog(spark, source_dir)))
    q = songs.select("song_id", "title", "artist_id", "year", F.col("duration").cast("double"))
    wh.insert(q, "songs", columns=["song_id", "title", "artist_id", "year", "duration"])
    return wh.read("songs")


FILTER_EQUALS_SQL = "SELECT * FROM play_log WHERE page = 'NextSong'"

FILTER_NOT_NULL_SQL = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
       CAST(registration AS DECIMAL(18,0)) AS registration, CAST(sessionId AS INTEGER) AS sessionId, song,
       status, ts, userAgent, CAST(userId AS INTEGER) AS userId
FROM play_log WHERE page = 'NextSong' AND userId <> ''"""

PROJECT_RENAME_SQL = """
SELECT epoch_ms(ts) AS start_time, CAST(NULLIF(userId, '') AS INTEGER) AS user_id, level,
       CAST(sessionId AS VARCHAR) AS session_id, location, userAgent AS user_agent
FROM play_log WHERE page = 'NextSong'"""

EPOCH_MS_TO_TIMESTAMP_SQL = "SELECT ts, epoch_ms(ts) AS start_time FROM play_log"

LATEST_VALUE_SQL = """
WITH p AS (SELECT CAST(userId AS INTEGER) AS userId, ts, level FROM play_log
           WHERE page = 'NextSong' AND userId <> '')
SELECT userId, ts, level,
       FIRST_VALUE(level) OVER (PARTITION BY userId ORDER BY ts DESC, level DESC NULLS LAST) AS newest_level
FROM p"""

SCAN_TABLE_SQL = """
SELECT num_songs, artist_id, CAST(artist_latitude AS DECIMAL(18,5)) AS artist_latitude,
       CAST(artist_longitude AS DECIMAL(18,5)) AS artist_longitude, artist_location,
       artist_name, song_id, title, duration, year
FROM song_catalog"""
