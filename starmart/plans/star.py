"""The star schema: the songplays fact and the four dimensions.

Every builder takes staged DataFrames and returns a DataFrame; the ``*_job``
functions read the raw tables from a folder, stage them, build, write the
warehouse table and return what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numeric import round_whole
from starmart.functions.time import from_epoch_ms, time_parts
from starmart.operators.identity import with_identity
from starmart.operators.match import match_songs
from starmart.operators.records import plays, record_key
from starmart.schemas import COORD, FACT_COLUMNS
from starmart.session import default_parallelism, saved
from starmart.sources import tables
from starmart.sources.staging import stage_events, stage_songs
from starmart.sources.warehouse import Warehouse

# -- builders ---------------------------------------------------------------


def songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct matched plays as the eight fact columns, without an id.

    ``start_time`` is the UTC wall clock of ``ts``; ``session_id`` is the
    session number as text. Rows with NULL user or song ids are kept.
    """
    return _matched_plays(events, songs).distinct()


def _matched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    return match_songs(plays(events), songs).select(*fact_columns())


def missing_facts(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The fact rows that equal none of the stored ones. Only 128-bit keys of these are moved."""
    keyed = rows.select("*", *record_key(rows, FACT_COLUMNS))
    return keyed.join(stored.select(*record_key(stored, FACT_COLUMNS)), ["_rk1", "_rk2"], "left_anti").select(*rows.columns)


def fact_columns() -> list[Column]:
    """The eight fact columns of a staged play joined to its song."""
    return [
        from_epoch_ms("ts").alias("start_time"),
        F.col("userId").cast("int").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").cast("string").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


def build_songplays(
    events: DataFrame, songs: DataFrame, buckets: int | None = None, start=0
) -> DataFrame:
    """The songplays fact: distinct matched plays numbered 0 to n-1."""
    buckets = buckets or default_parallelism(events.sparkSession)
    return with_identity(_matched_plays(events, songs), "songplay_id", FACT_COLUMNS, buckets, start, distinct=True)


def build_users(events: DataFrame) -> DataFrame:
    """Users dimension: name and gender versions with the newest play's level.

    The newest level is a per-user aggregate (largest ts, then 'paid' over
    'free', NULL levels last), computed with map-side partial aggregation so
    a very active user never becomes one large task.
    """
    p = plays(events).where(F.col("userId").isNotNull())
    newest = p.groupBy("userId").agg(
        F.max_by("level", F.struct("ts", "level")).alias("newest_level")
    )
    versions = p.select("userId", "firstName", "lastName", "gender").distinct()
    return versions.join(newest, "userId").select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("gender"),
        F.col("newest_level").alias("level"),
    )


def build_songs(songs: DataFrame, as_written: bool = False) -> DataFrame:
    """Songs dimension: distinct song records with a song id.

    Durations keep five decimals; ``as_written`` rounds them to whole seconds
    after the distinct, so rows equal after rounding stay separate.
    """
    d = (
        songs.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", "duration")
        .distinct()
    )
    dur = round_whole(F.col("duration")) if as_written else F.col("duration").cast(COORD)
    return d.select("song_id", "title", "artist_id", "year", dur.alias("duration"))


def build_artists(songs: DataFrame, as_written: bool = False) -> DataFrame:
    """Artists dimension: distinct artist records with a known artist id.

    ``as_written`` reproduces the original load: the name column receives the
    song title and coordinates are rounded to whole degrees before the
    distinct.
    """
    s = songs.where(F.col("artist_id").isNotNull())
    if as_written:
        lat, lon = round_whole(F.col("artist_latitude")), round_whole(F.col("artist_longitude"))
        name = F.col("title")
    else:
        lat, lon = F.col("artist_latitude").cast(COORD), F.col("artist_longitude").cast(COORD)
        name = F.col("artist_name")
    return s.select(
        F.col("artist_id"),
        name.alias("name"),
        F.col("artist_location").alias("location"),
        lat.alias("latitude"),
        lon.alias("longitude"),
    ).distinct()


def build_time(songplays: DataFrame, as_written: bool = False) -> DataFrame:
    """Time dimension: calendar parts of each distinct fact start time."""
    st = songplays.select("start_time").distinct()
    return st.select("start_time", *time_parts(F.col("start_time"), month_from_day=as_written))


def build_star(events: DataFrame, songs: DataFrame, buckets: int | None = None) -> dict:
    """All five star tables as DataFrames. The fact is written once, as ``time`` and every join read it again."""
    fact = saved(build_songplays(events, songs, buckets), "fact")
    return {
        "songplays": fact,
        "users": build_users(events),
        "songs": build_songs(songs),
        "artists": build_artists(songs),
        "time": build_time(fact),
    }


# -- reports on the fact ----------------------------------------------------


def paid_plays_by_city(songplays: DataFrame) -> DataFrame:
    """Paid plays per listener location, largest first.

    ``listener_count`` counts plays (non-NULL locations), so the NULL city is
    kept with count 0.
    """
    return (
        songplays.where(F.col("level") == "paid")
        .groupBy(F.col("location").alias("city"))
        .agg(F.count("location").alias("listener_count"))
        .orderBy(F.desc("listener_count"), F.asc_nulls_last("city"))
    )


def avg_paid_plays_per_city(city_counts: DataFrame) -> DataFrame:
    """Total paid plays over the number of non-NULL cities, truncated.

    Always one row; NULL when there are no cities.
    """
    totals = city_counts.agg(
        F.sum("listener_count").alias("total"), F.count("city").alias("cities")
    )
    return totals.select(F.expr("total div nullif(cities, 0)").cast("long").alias("avg_play_each_city"))


def star_join(star: dict, keep_id: bool = False) -> DataFrame:
    """The fact left-joined to all four dimensions, prefixed columns.

    A NULL key matches nothing; a key held by several dimension rows
    multiplies the play. No broadcast is forced: ``time`` and the catalogue
    grow with the data, so Spark sizes each join at run time.
    """
    fact = star["songplays"]
    if not keep_id:
        fact = fact.select(*FACT_COLUMNS)
    users = star["users"].select(
        F.col("user_id").alias("_u"),
        F.col("first_name").alias("user_first_name"),
        F.col("last_name").alias("user_last_name"),
        F.col("gender").alias("user_gender"),
        F.col("level").alias("user_level"),
    )
    songs = star["songs"].select(
        F.col("song_id").alias("_s"),
        F.col("title").alias("song_title"),
        F.col("year").alias("song_year"),
        F.col("duration").alias("song_duration"),
    )
    artists = star["artists"].select(
        F.col("artist_id").alias("_a"),
        F.col("name").alias("artist_name"),
        F.col("location").alias("artist_location"),
        F.col("latitude").alias("artist_latitude"),
        F.col("longitude").alias("artist_longitude"),
    )
    time = star["time"].withColumnRenamed("start_time", "_t")
    # Songs and artists are joined to the distinct pairs of ids first, so that the plays move once for both.
    pairs = fact.select(F.col("song_id").alias("_song"), F.col("artist_id").alias("_artist")).distinct()
    catalog = pairs.join(songs, F.col("_song") == F.col("_s"), "left").join(artists, F.col("_artist") == F.col("_a"), "left")
    same_pair = F.col("song_id").eqNullSafe(F.col("_song")) & F.col("artist_id").eqNullSafe(F.col("_artist"))
    # The widest columns come last, as each join may move all rows.
    out = (
        fact.join(time, F.col("start_time") == F.col("_t"), "left")
        .join(users, F.col("user_id") == F.col("_u"), "left")
        .join(catalog, same_pair, "left")
    )
    added = [c for table in (users, songs, artists, time) for c in table.columns if not c.startswith("_")]
    return out.select(*fact.columns, *added)


def key_audit(star: dict) -> DataFrame:
    """Null keys, duplicated keys and orphan references of the star tables.

    Each table is reduced to its key counts first (a partial aggregate), so
    the anti-joins for orphans move one row per distinct key, not per row.
    """
    from starmart.schemas import FOREIGN_KEYS, PRIMARY_KEYS

    parts = []
    for table, key in PRIMARY_KEYS.items():
        counts = star[table].groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        agg = counts.agg(
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_key"),
            F.count(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.lit(1))).alias("duplicate_key"),
        )
        parts.append(
            agg.select(
                F.lit(table).alias("table_name"),
                F.inline(
                    F.array(
                        F.struct(F.lit("null_key").alias("check_name"), F.col("null_key").alias("violations")),
                        F.struct(F.lit("duplicate_key").alias("check_name"), F.col("duplicate_key").alias("violations")),
                    )
                ),
            )
        )
    for child, col, parent in FOREIGN_KEYS:
        refs = (
            star[child]
            .where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("k"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        pkeys = star[parent].select(F.col(PRIMARY_KEYS[parent]).alias("k")).where(F.col("k").isNotNull())
        orphans = refs.join(pkeys, "k", "left_anti").agg(F.sum("n").alias("v"))
        parts.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.lit(f"orphan_{col}").alias("check_name"),
                F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check_name", F.col("violations").cast("long"))


def bucketed_user_plays(wh: Warehouse, songplays: DataFrame, users: DataFrame, buckets: int) -> DataFrame:
    """Store fact and users bucketed by ``user_id`` and join them.

    Both tables get the same bucket count, so the sort-merge join reads each
    bucket pair locally with no exchange on either side.
    """
    wh.write_bucketed(songplays, "songplays_by_user", "user_id", buckets)
    wh.write_bucketed(users, "users_by_user", "user_id", buckets)
    sp = wh.read("songplays_by_user").select(*FACT_COLUMNS)
    us = wh.read("users_by_user").select(
        "user_id",
        "first_name",
        "last_name",
        "gender",
        F.col("level").alias("user_level"),
    )
    return sp.hint("merge").join(us, "user_id").select(
        *FACT_COLUMNS, "first_name", "last_name", "gender", "user_level"
    )


# -- jobs over a folder of raw tables -----------------------------------------


def staged_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Delivered log and catalogue, coerced to the staging types."""
    return (
        stage_events(tables.play_log(spark, source_dir)),
        stage_songs(tables.song_catalog(spark, source_dir)),
    )


def match_plays_to_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (play event, catalogue record) pair with equal title, artist and length."""
    events = tables.play_log(spark, source_dir)
    songs = tables.song_catalog(spark, source_dir)
    return match_songs(plays(events), songs).select(
        "sessionId", "itemInSession", "ts", "userId", "song_id", "artist_id"
    )


def songplays_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the fact, replace the warehouse's songplays table, return it."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    events, songs = staged_inputs(spark, source_dir)
    wh.insert(build_songplays(events, songs), "songplays")
    return wh.read("songplays")


def users_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    events, _ = staged_inputs(spark, source_dir)
    wh.insert(build_users(events), "users")
    return wh.read("users")


def songs_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    _, songs = staged_inputs(spark, source_dir)
    wh.insert(build_songs(songs), "songs")
    return wh.read("songs")


def artists_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    _, songs = staged_inputs(spark, source_dir)
    wh.insert(build_artists(songs), "artists")
    return wh.read("artists")


def time_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the fact, write it, then build time from the written fact."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    songplays_job(spark, source_dir, wh)
    wh.insert(build_time(wh.read("songplays")), "time")
    return wh.read("time")


def songs_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, songs = staged_inputs(spark, source_dir)
    return build_songs(songs, as_written=True)


def artists_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, songs = staged_inputs(spark, source_dir)
    return build_artists(songs, as_written=True)


def time_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staged_inputs(spark, source_dir)
    return build_time(songplay_rows(events, songs), as_written=True)


def paid_plays_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staged_inputs(spark, source_dir)
    return paid_plays_by_city(songplay_rows(events, songs))


def avg_paid_plays_per_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staged_inputs(spark, source_dir)
    return avg_paid_plays_per_city(paid_plays_by_city(songplay_rows(events, songs)))


def star_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staged_inputs(spark, source_dir)
    return star_join(build_star(events, songs))


def key_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staged_inputs(spark, source_dir)
    return key_audit(build_star(events, songs))


def bucketed_user_plays_job(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, buckets: int | None = None
) -> DataFrame:
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    events, songs = staged_inputs(spark, source_dir)
    n = buckets or default_parallelism(spark)
    return bucketed_user_plays(wh, build_songplays(events, songs), build_users(events), n)


# -- DuckDB statements of the same results, over the raw tables ---------------

# Distinct matched plays (the fact without its id), as the CTE ``sp``.
SONGPLAY_ROWS_CTE = """
sp AS (
  SELECT DISTINCT epoch_ms(e.ts) AS start_time,
         CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id,
         e.level, s.song_id, s.artist_id,
         CAST(e.sessionId AS VARCHAR) AS session_id,
         e.location, e.userAgent AS user_agent
  FROM play_log e
  JOIN song_catalog s
    ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
  WHERE e.page = 'NextSong')"""

MATCH_PLAYS_TO_SONGS_SQL = """
SELECT e.sessionId, e.itemInSession, e.ts, e.userId, s.song_id, s.artist_id
FROM play_log e
JOIN song_catalog s
  ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
WHERE e.page = 'NextSong'"""

USERS_SQL = """
WITH p AS (
  SELECT CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level, ts
  FROM play_log WHERE page = 'NextSong' AND userId <> ''),
n AS (
  SELECT DISTINCT user_id,
         FIRST_VALUE(level) OVER (PARTITION BY user_id ORDER BY ts DESC, level DESC NULLS LAST) AS level
  FROM p)
SELECT DISTINCT p.user_id, p.firstName AS first_name, p.lastName AS last_name, p.gender, n.level
FROM p JOIN n ON p.user_id = n.user_id"""

SONGS_SQL = """
SELECT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,5)) AS duration
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration
      FROM song_catalog WHERE song_id IS NOT NULL)"""

SONGS_AS_WRITTEN_SQL = """
SELECT song_id, title, artist_id, year, CAST(ROUND(duration) AS DECIMAL(18,0)) AS duration
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration
      FROM song_catalog WHERE song_id IS NOT NULL)"""

ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS DECIMAL(18,5)) AS latitude,
       CAST(artist_longitude AS DECIMAL(18,5)) AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL"""

ARTISTS_AS_WRITTEN_SQL = """
SELECT DISTINCT artist_id, title AS name, artist_location AS location,
       CAST(ROUND(artist_latitude) AS DECIMAL(18,0)) AS latitude,
       CAST(ROUND(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL"""

_TIME_PARTS = """
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST({month}(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT start_time FROM sp) t"""

TIME_SQL = "WITH" + SONGPLAY_ROWS_CTE + _TIME_PARTS.format(month="month")

TIME_AS_WRITTEN_SQL = "WITH" + SONGPLAY_ROWS_CTE + _TIME_PARTS.format(month="day")

PAID_PLAYS_BY_CITY_SQL = "WITH" + SONGPLAY_ROWS_CTE + """
SELECT location AS city, COUNT(location) AS listener_count
FROM sp WHERE level = 'paid'
GROUP BY location
ORDER BY listener_count DESC"""

AVG_PAID_PLAYS_PER_CITY_SQL = "WITH" + SONGPLAY_ROWS_CTE + """,
q1 AS (SELECT location AS city, COUNT(location) AS listener_count
       FROM sp WHERE level = 'paid' GROUP BY location)
SELECT CAST(SUM(listener_count) // NULLIF(COUNT(city), 0) AS BIGINT) AS avg_play_each_city
FROM q1"""

STAR_JOIN_SQL = "WITH" + SONGPLAY_ROWS_CTE + """,
u AS (""" + USERS_SQL + """),
s AS (""" + SONGS_SQL + """),
a AS (""" + ARTISTS_SQL + """),
t AS (""" + _TIME_PARTS.format(month="month") + """)
SELECT sp.*, u.first_name AS user_first_name, u.last_name AS user_last_name,
       u.gender AS user_gender, u.level AS user_level,
       s.title AS song_title, s.year AS song_year, s.duration AS song_duration,
       a.name AS artist_name, a.location AS artist_location,
       a.latitude AS artist_latitude, a.longitude AS artist_longitude,
       t.hour, t.day, t.week, t.month, t.year, t.weekday
FROM sp
LEFT JOIN u ON sp.user_id = u.user_id
LEFT JOIN s ON sp.song_id = s.song_id
LEFT JOIN a ON sp.artist_id = a.artist_id
LEFT JOIN t ON sp.start_time = t.start_time"""

BUCKETED_USER_PLAYS_SQL = "WITH" + SONGPLAY_ROWS_CTE + """,
u AS (""" + USERS_SQL + """)
SELECT sp.*, u.first_name, u.last_name, u.gender, u.level AS user_level
FROM sp JOIN u ON sp.user_id = u.user_id"""

KEY_AUDIT_SQL = "WITH" + SONGPLAY_ROWS_CTE + """,
f AS (SELECT ROW_NUMBER() OVER () - 1 AS songplay_id, * FROM sp),
u AS (""" + USERS_SQL + """),
s AS (""" + SONGS_SQL + """),
a AS (""" + ARTISTS_SQL + """),
t AS (""" + _TIME_PARTS.format(month="month") + """),
keys AS (
  SELECT 'songplays' AS tbl, CAST(songplay_id AS VARCHAR) AS k FROM f
  UNION ALL SELECT 'users', CAST(user_id AS VARCHAR) FROM u
  UNION ALL SELECT 'songs', song_id FROM s
  UNION ALL SELECT 'artists', artist_id FROM a
  UNION ALL SELECT 'time', CAST(start_time AS VARCHAR) FROM t),
kc AS (SELECT tbl, k, COUNT(*) AS n FROM keys GROUP BY tbl, k)
SELECT tbl AS table_name, 'null_key' AS check_name,
       CAST(COALESCE(SUM(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS violations
FROM kc GROUP BY tbl
UNION ALL
SELECT tbl, 'duplicate_key', CAST(COUNT(CASE WHEN k IS NOT NULL AND n > 1 THEN 1 END) AS BIGINT)
FROM kc GROUP BY tbl
UNION ALL
SELECT 'songplays', 'orphan_user_id', COUNT(*) FROM f
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'songplays', 'orphan_song_id', COUNT(*) FROM f
  WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM s WHERE song_id IS NOT NULL)
UNION ALL
SELECT 'songplays', 'orphan_artist_id', COUNT(*) FROM f
  WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM a WHERE artist_id IS NOT NULL)
UNION ALL
SELECT 'songplays', 'orphan_start_time', COUNT(*) FROM f
  WHERE start_time NOT IN (SELECT start_time FROM t)
UNION ALL
SELECT 'songs', 'orphan_artist_id', COUNT(*) FROM s
  WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM a WHERE artist_id IS NOT NULL)"""
