"""Data-quality jobs over the delivered log and catalogue.

Gate a load on rule violations, size the re-deliveries and late arrivals,
measure how plays match the catalogue and how consistent the catalogue is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.time import utc_date
from starmart.operators.match import MATCH_KEYS, match_flags
from starmart.operators.records import (
    delivery_date,
    distinct_records,
    first_deliveries,
    plays,
    record_key,
)
from starmart.sources import tables
from starmart.sources.warehouse import Warehouse

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _valid_user_id(c):
    digits = F.regexp_like(c, F.lit(r"^-?[0-9]+$"))
    as_long = c.try_cast("decimal(38,0)")
    return (c == F.lit("")) | (digits & as_long.between(INT_MIN, INT_MAX))


def rule_conditions() -> dict:
    """Per-row rules a delivered log record must satisfy (True = broken)."""
    return {
        "play_missing_track": (F.col("page") == "NextSong")
        & (F.col("song").isNull() | F.col("artist").isNull() | F.col("length").isNull()),
        "bad_user_id": ~F.coalesce(_valid_user_id(F.col("userId")), F.lit(False)),
        "logged_in_without_user": (F.col("auth") == "Logged In") & (F.col("userId") == ""),
        "unknown_level": ~F.coalesce(F.col("level").isin("free", "paid"), F.lit(False)),
        "late_record": delivery_date() > utc_date("ts"),
    }


RULES = [
    "play_missing_track",
    "bad_user_id",
    "logged_in_without_user",
    "unknown_level",
    "repeated_record",
    "late_record",
]


def validate_play_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(counts per rule, offending rows) for the six load-gating rules.

    Row rules are counted in one pass. ``repeated_record`` counts k-1 for a
    group of k equal records; its quarantine rows are the repeated records
    with ``extra_copies`` = k-1. Records are compared by their 128-bit keys, so
    that only a join with the repeated ones moves their texts.
    """
    conds = rule_conditions()
    counts = log.agg(
        *[F.count(F.when(F.coalesce(c, F.lit(False)), F.lit(1))).alias(n) for n, c in conds.items()],
        F.count(F.lit(1)).alias("_rows"),
    )
    n_distinct = log.select(*record_key(log)).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    both = counts.join(F.broadcast(n_distinct), F.lit(True))
    rows = both.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(r).alias("rule"),
                        (F.col("_rows") - F.col("_distinct") if r == "repeated_record" else F.col(r))
                        .cast("long")
                        .alias("violations"),
                    )
                    for r in RULES
                ]
            )
        )
    )
    row_rules = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in conds.items()]),
        lambda x: x.isNotNull(),
    )
    offending = (
        log.select("*", F.explode(row_rules).alias("rule"))
        .select("rule", *log.columns, F.lit(None).cast("long").alias("extra_copies"))
    )
    # Later copies of a record, with the files that they came in; the first copy is good.
    keys = ["_rk1", "_rk2", "log_file"]
    keyed = log.select("*", *record_key(log))
    in_file = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    first_file = F.min("log_file").over(Window.partitionBy("_rk1", "_rk2"))
    extra = in_file.select(*keys, (F.col("copies") - (F.col("log_file") == first_file).cast("long")).alias("extra_copies"))
    repeats = (
        keyed.join(extra.where(F.col("extra_copies") > 0), keys)
        .dropDuplicates(keys)
        .select(F.lit("repeated_record").alias("rule"), *log.columns, "extra_copies")
    )
    return rows, offending.unionByName(repeats)


def validate_play_log_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rule counts; the offending rows replace the quarantine_log_rules table."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    counts, offending = validate_play_log(tables.play_log(spark, source_dir))
    wh.write(offending, "quarantine_log_rules")
    return counts


def late_arrivals_report(log: DataFrame) -> DataFrame:
    """Per delivery date: rows, rows of earlier event days, worst lateness."""
    d = log.select(delivery_date().alias("delivery_date"), utc_date("ts").alias("event_date"))
    late = F.datediff("delivery_date", "event_date")
    return d.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late > 0, F.lit(1))).alias("late_rows"),
        F.greatest(F.max(late), F.lit(0)).cast("int").alias("max_days_late"),
    )


def repeated_deliveries_report(log: DataFrame) -> DataFrame:
    """Per log file: rows, rows whose record repeats anywhere, distinct records.

    Rows are first combined per (record, file); the copy count of a record
    is then summed over its files. Records are compared by their 128-bit keys,
    so that no shuffle carries their texts.
    """
    keyed = log.select("log_file", *record_key(log))
    per_file = keyed.groupBy("_rk1", "_rk2", "log_file").agg(F.count(F.lit(1)).alias("n"))
    with_total = per_file.withColumn("copies", F.sum("n").over(Window.partitionBy("_rk1", "_rk2")))
    return with_total.groupBy("log_file").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("copies") > 1, F.col("n"))), F.lit(0)).alias("repeated_rows"),
        F.count(F.lit(1)).alias("distinct_records"),
    )


def dedupe_play_records(log: DataFrame) -> DataFrame:
    """One row per distinct record with the file it first arrived in."""
    return first_deliveries(log)


def song_match_report(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC play date: distinct plays, matched, unmatched, multi-matched."""
    p = distinct_records(plays(log))
    flagged = match_flags(p, catalog)
    return (
        flagged.groupBy(utc_date("ts").alias("play_date"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count(F.when(F.col("matched"), F.lit(1))).alias("matched"),
            F.count(F.when(F.col("matched_ids") >= 2, F.lit(1))).alias("multi_matched"),
        )
        .select("play_date", "plays", "matched", (F.col("plays") - F.col("matched")).alias("unmatched"), "multi_matched")
    )


def _catalog_keys(catalog: DataFrame) -> DataFrame:
    return catalog.select(*[s for _, s in MATCH_KEYS]).where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    ).distinct()


def unmatched_tracks_report(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Most played (song, artist) pairs whose plays find no catalogue song.

    Copies are told by 128-bit record keys, and only among plays without a
    song, so that tasks hold neither whole records nor the matched plays.
    """
    p = plays(log)
    p = p.select(*record_key(p), "song", "artist", "length", "userId")
    keys = _catalog_keys(catalog)
    cond = [p[e] == keys[s] for e, s in MATCH_KEYS]
    unmatched = p.join(keys, cond, "left_anti").distinct()
    return (
        unmatched.groupBy("song", "artist")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
            F.count_distinct("length").alias("lengths"),
        )
        .orderBy(F.desc("plays"), F.asc_nulls_first("song"), F.asc_nulls_first("artist"))
    )


def catalog_never_played(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue songs no play matched, with their smallest artist id and title."""
    play_keys = plays(log).select(*[e for e, _ in MATCH_KEYS]).distinct()
    songs = catalog.where(F.col("song_id").isNotNull())
    cond = [songs[s] == play_keys[e] for e, s in MATCH_KEYS]
    played = songs.join(play_keys, cond, "left_semi").select("song_id").distinct()
    return (
        songs.join(played, "song_id", "left_anti")
        .groupBy("song_id")
        .agg(F.min("artist_id").alias("artist_id"), F.min("title").alias("title"))
    )


def song_id_conflicts(catalog: DataFrame) -> DataFrame:
    """Song ids whose delivered records disagree, with how they differ."""
    versions = catalog.where(F.col("song_id").isNotNull()).groupBy(*catalog.columns).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        versions.groupBy("song_id")
        .agg(
            F.sum("n").alias("records"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("year").alias("years"),
            F.count_distinct("duration").alias("durations"),
        )
        .where(F.col("versions") >= 2)
    )


def artist_catalog_quality(catalog: DataFrame) -> DataFrame:
    """Per artist: completeness and consistency of the catalogue's artist fields."""
    c = catalog.where(F.col("artist_id").isNotNull())
    version = F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")
    return c.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct("artist_name").alias("names"),
        F.count_distinct("artist_location").alias("locations"),
        F.count(F.when(F.col("artist_location") == "", F.lit(1))).alias("empty_location"),
        F.count(
            F.when(F.col("artist_latitude").isNull() | F.col("artist_longitude").isNull(), F.lit(1))
        ).alias("no_coordinates"),
        F.count(F.when(F.col("year") == 0, F.lit(1))).alias("unknown_year"),
        F.count_distinct(version).alias("versions"),
    )


# -- jobs ---------------------------------------------------------------------


def late_arrivals_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrivals_report(tables.play_log(spark, source_dir))


def repeated_deliveries_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_deliveries_report(tables.play_log(spark, source_dir))


def dedupe_play_records_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """De-duplicated records; replaces the play_records table and returns it."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    wh.write(dedupe_play_records(tables.play_log(spark, source_dir)), "play_records")
    return wh.read("play_records")


def song_match_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return song_match_report(tables.play_log(spark, source_dir), tables.song_catalog(spark, source_dir))


def unmatched_tracks_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched_tracks_report(tables.play_log(spark, source_dir), tables.song_catalog(spark, source_dir))


def catalog_never_played_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog_never_played(tables.play_log(spark, source_dir), tables.song_catalog(spark, source_dir))


def song_id_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return song_id_conflicts(tables.song_catalog(spark, source_dir))


def artist_catalog_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return artist_catalog_quality(tables.song_catalog(spark, source_dir))


# -- DuckDB statements of the same results --------------------------------------

_RECORDS = "(SELECT DISTINCT * EXCLUDE (log_file) FROM play_log)"
_DELIVERY_DATE = "CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)"
_EVENT_DATE = "CAST(epoch_ms(ts) AS DATE)"

VALIDATE_PLAY_LOG_SQL = f"""
WITH c AS (
  SELECT
    COUNT(CASE WHEN page = 'NextSong' AND (song IS NULL OR artist IS NULL OR length IS NULL) THEN 1 END) AS play_missing_track,
    COUNT(CASE WHEN NOT COALESCE(userId = '' OR (regexp_matches(userId, '^-?[0-9]+$')
           AND TRY_CAST(userId AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647), FALSE) THEN 1 END) AS bad_user_id,
    COUNT(CASE WHEN auth = 'Logged In' AND userId = '' THEN 1 END) AS logged_in_without_user,
    COUNT(CASE WHEN NOT COALESCE(level IN ('free', 'paid'), FALSE) THEN 1 END) AS unknown_level,
    COUNT(*) - (SELECT COUNT(*) FROM {_RECORDS}) AS repeated_record,
    COUNT(CASE WHEN {_DELIVERY_DATE} > {_EVENT_DATE} THEN 1 END) AS late_record
  FROM play_log)
SELECT 'play_missing_track' AS rule, CAST(play_missing_track AS BIGINT) AS violations FROM c
UNION ALL SELECT 'bad_user_id', bad_user_id FROM c
UNION ALL SELECT 'logged_in_without_user', logged_in_without_user FROM c
UNION ALL SELECT 'unknown_level', unknown_level FROM c
UNION ALL SELECT 'repeated_record', repeated_record FROM c
UNION ALL SELECT 'late_record', late_record FROM c"""

LATE_ARRIVALS_REPORT_SQL = f"""
SELECT {_DELIVERY_DATE} AS delivery_date, COUNT(*) AS rows,
       COUNT(CASE WHEN {_DELIVERY_DATE} > {_EVENT_DATE} THEN 1 END) AS late_rows,
       CAST(GREATEST(MAX({_DELIVERY_DATE} - {_EVENT_DATE}), 0) AS INTEGER) AS max_days_late
FROM play_log GROUP BY 1"""

REPEATED_DELIVERIES_REPORT_SQL = """
WITH r AS (
  SELECT *, COUNT(*) OVER (PARTITION BY artist, auth, firstName, gender, itemInSession, lastName,
         length, level, location, method, page, registration, sessionId, song, status, ts,
         userAgent, userId) AS copies
  FROM play_log)
SELECT log_file, COUNT(*) AS rows, COUNT(CASE WHEN copies > 1 THEN 1 END) AS repeated_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (log_file, copies) FROM r r2
                              WHERE r2.log_file = r.log_file)) AS distinct_records
FROM r GROUP BY log_file"""

DEDUPE_PLAY_RECORDS_SQL = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
       page, registration, sessionId, song, status, ts, userAgent, userId, MIN(log_file) AS log_file
FROM play_log
GROUP BY ALL"""

_MATCH = "e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration"

SONG_MATCH_REPORT_SQL = f"""
WITH p AS (SELECT * FROM {_RECORDS} WHERE page = 'NextSong'),
m AS (
  SELECT e.*, (SELECT COUNT(*) FROM song_catalog s WHERE {_MATCH}) AS hits,
         (SELECT COUNT(DISTINCT s.song_id) FROM song_catalog s WHERE {_MATCH}) AS ids
  FROM p e)
SELECT {_EVENT_DATE} AS play_date, COUNT(*) AS plays,
       COUNT(CASE WHEN hits > 0 THEN 1 END) AS matched,
       COUNT(CASE WHEN hits = 0 THEN 1 END) AS unmatched,
       COUNT(CASE WHEN ids >= 2 THEN 1 END) AS multi_matched
FROM m GROUP BY 1"""

UNMATCHED_TRACKS_REPORT_SQL = f"""
WITH p AS (SELECT * FROM {_RECORDS} WHERE page = 'NextSong'),
u AS (SELECT * FROM p e WHERE NOT EXISTS (SELECT 1 FROM song_catalog s WHERE {_MATCH}))
SELECT song, artist, COUNT(*) AS plays,
       COUNT(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners,
       COUNT(DISTINCT length) AS lengths
FROM u GROUP BY song, artist
ORDER BY plays DESC, song NULLS FIRST, artist NULLS FIRST"""

CATALOG_NEVER_PLAYED_SQL = f"""
WITH played AS (
  SELECT DISTINCT s.song_id FROM song_catalog s
  JOIN play_log e ON {_MATCH} WHERE e.page = 'NextSong' AND s.song_id IS NOT NULL)
SELECT song_id, MIN(artist_id) AS artist_id, MIN(title) AS title
FROM song_catalog
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM played)
GROUP BY song_id"""

SONG_ID_CONFLICTS_SQL = """
WITH v AS (SELECT *, COUNT(*) AS n FROM song_catalog WHERE song_id IS NOT NULL GROUP BY ALL)
SELECT song_id, CAST(SUM(n) AS BIGINT) AS records, COUNT(*) AS versions,
       COUNT(DISTINCT year) AS years, COUNT(DISTINCT duration) AS durations
FROM v GROUP BY song_id HAVING COUNT(*) >= 2"""

ARTIST_CATALOG_QUALITY_SQL = """
WITH c AS (SELECT * FROM song_catalog WHERE artist_id IS NOT NULL)
SELECT artist_id, COUNT(*) AS records, COUNT(DISTINCT song_id) AS songs,
       COUNT(DISTINCT artist_name) AS names, COUNT(DISTINCT artist_location) AS locations,
       COUNT(CASE WHEN artist_location = '' THEN 1 END) AS empty_location,
       COUNT(CASE WHEN artist_latitude IS NULL OR artist_longitude IS NULL THEN 1 END) AS no_coordinates,
       COUNT(CASE WHEN year = 0 THEN 1 END) AS unknown_year,
       (SELECT COUNT(*) FROM (SELECT DISTINCT artist_name, artist_location, artist_latitude, artist_longitude
                              FROM song_catalog c2 WHERE c2.artist_id = c.artist_id)) AS versions
FROM c GROUP BY artist_id"""
