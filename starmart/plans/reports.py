"""Listening reports on the songplays fact and on the raw log.

Fact reports start from the distinct matched plays (``songplay_rows``);
log reports count distinct records, so re-deliveries never inflate them.
Everything is a grouped aggregate with map-side combining; rankings avoid
global sorts (see ``operators.ranking``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import browser_family, platform_family, state_codes
from starmart.functions.time import iso_week_start, utc_date, utc_hour_start, weekday_sunday0
from starmart.operators.ranking import dense_rank_desc, top_k_per_group
from starmart.operators.records import distinct_records, plays
from starmart.plans.star import SONGPLAY_ROWS_CTE, songplay_rows, staged_inputs
from starmart.sources import tables


def _user_nonempty():
    return F.when(F.col("userId") != "", F.col("userId"))


# -- on the fact ---------------------------------------------------------------


def top_songs_by_plays(fact: DataFrame) -> DataFrame:
    per = fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    return dense_rank_desc(per, "plays").select("song_id", "plays", "listeners", F.col("rank").cast("int"))


def top_artists_by_plays(fact: DataFrame) -> DataFrame:
    per = fact.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs_played"),
        F.count(F.when(F.col("level") == "paid", F.lit(1))).alias("paid"),
    )
    per = per.withColumn("paid_share", (F.col("paid") / F.col("plays")).cast("double"))
    return dense_rank_desc(per, "plays").select(
        "artist_id", "plays", "listeners", "songs_played", "paid_share", F.col("rank").cast("int")
    )


def plays_by_hour(fact: DataFrame) -> DataFrame:
    """Plays per UTC hour of day (the time dimension's hour of each play)."""
    return fact.groupBy(F.hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("level") == "paid", F.lit(1))).alias("paid_plays"),
        F.count(F.when(F.col("level") == "free", F.lit(1))).alias("free_plays"),
    )


def plays_by_weekday_and_week(fact: DataFrame) -> DataFrame:
    """Plays per (calendar year, ISO week, weekday from Sunday = 0)."""
    return fact.groupBy(
        F.year("start_time").alias("year"),
        F.weekofyear("start_time").alias("week"),
        weekday_sunday0("start_time").alias("weekday"),
    ).agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))


def top_songs_per_city(fact: DataFrame, k: int = 3) -> DataFrame:
    per = (
        fact.where(F.col("location").isNotNull() & F.col("song_id").isNotNull())
        .groupBy(F.col("location").alias("city"), "song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    top = top_k_per_group(per, ["city"], [F.desc("plays"), F.asc("song_id")], k, salt_col="song_id")
    return top.select("city", "song_id", "plays", F.col("rank").cast("int"))


def plays_by_state(fact: DataFrame) -> DataFrame:
    """Plays and listeners per state code; a multi-state metro credits each."""
    f = fact.where(F.col("location").isNotNull()).select(
        "user_id", "level", F.explode(state_codes(F.col("location"))).alias("state")
    )
    return f.groupBy("state").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count(F.when(F.col("level") == "paid", F.lit(1))).alias("paid_plays"),
    )


def plays_by_platform(fact: DataFrame) -> DataFrame:
    ua = F.col("user_agent")
    return fact.groupBy(platform_family(ua).alias("platform"), browser_family(ua).alias("browser")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def artist_city_reach(fact: DataFrame) -> DataFrame:
    f = fact.where(F.col("artist_id").isNotNull())
    per_city = f.where(F.col("location").isNotNull()).groupBy("artist_id", "location").agg(
        F.count(F.lit(1)).alias("plays")
    )
    top = per_city.groupBy("artist_id").agg(
        F.min_by("location", F.struct((-F.col("plays")).alias("p"), F.col("location").alias("l"))).alias("top_city"),
        F.count(F.lit(1)).alias("cities"),
    )
    listeners = f.groupBy("artist_id").agg(F.count_distinct("user_id").alias("listeners"))
    out = listeners.join(top, "artist_id", "left")
    return out.select(
        "artist_id", F.coalesce(F.col("cities"), F.lit(0)).alias("cities"), "listeners", "top_city"
    )


def user_top_artist(fact: DataFrame) -> DataFrame:
    per = (
        fact.where(F.col("user_id").isNotNull() & F.col("artist_id").isNotNull())
        .groupBy("user_id", "artist_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return per.groupBy("user_id").agg(
        F.min_by(F.struct("artist_id", "plays"), F.struct((-F.col("plays")).alias("p"), F.col("artist_id").alias("a"))).alias("top"),
        F.sum("plays").alias("total"),
    ).select(
        "user_id",
        F.col("top.artist_id").alias("artist_id"),
        F.col("top.plays").alias("plays"),
        (F.col("top.plays") / F.col("total")).cast("double").alias("share"),
    )


def repeat_listens(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
        .groupBy("user_id", "song_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct(F.to_date("start_time")).alias("days"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
        )
        .where(F.col("plays") >= 2)
    )


# -- on the raw log --------------------------------------------------------------


def daily_active_users(log: DataFrame) -> DataFrame:
    r = distinct_records(log)
    uid = _user_nonempty()
    return r.groupBy(utc_date("ts").alias("day")).agg(
        F.count_distinct(uid).alias("active_users"),
        F.count_distinct(F.when(F.col("level") == "paid", uid)).alias("paying_users"),
        F.count(F.when(F.col("page") == "NextSong", F.lit(1))).alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count(F.when(F.col("userId") == "", F.lit(1))).alias("guest_records"),
    )


def weekly_active_users(log: DataFrame) -> DataFrame:
    u = log.where(F.col("userId") != "").select("userId", "ts")
    week = iso_week_start(utc_date("ts"))
    active = u.select("userId", week.alias("week_start")).distinct()
    first = u.groupBy("userId").agg(F.min("ts").alias("first_ts")).select(
        "userId", iso_week_start(utc_date("first_ts")).alias("first_week")
    )
    j = active.join(first, "userId")
    return j.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count(F.when(F.col("week_start") == F.col("first_week"), F.lit(1))).alias("new_users"),
    ).select("week_start", "active_users", "new_users", (F.col("active_users") - F.col("new_users")).alias("returning_users"))


def session_summary(log: DataFrame) -> DataFrame:
    r = distinct_records(log)
    is_play = F.col("page") == "NextSong"
    from starmart.functions.time import from_epoch_ms

    return r.groupBy("sessionId").agg(
        F.max("userId").alias("_uid"),
        F.min("ts").alias("_min"),
        F.max("ts").alias("_max"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(is_play, F.lit(1))).alias("plays"),
        F.count_distinct("song", "artist").alias("distinct_songs"),
        F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).alias("listened_seconds"),
        F.max_by("level", F.struct("ts", "itemInSession", "level")).alias("_last_level"),
    ).select(
        "sessionId",
        F.when(F.col("_uid") != "", F.col("_uid")).cast("int").alias("user_id"),
        from_epoch_ms("_min").alias("started"),
        from_epoch_ms("_max").alias("ended"),
        ((F.col("_max") - F.col("_min")) / F.lit(1000.0)).alias("duration_seconds"),
        "records",
        "plays",
        "distinct_songs",
        F.col("listened_seconds").cast("double"),
        F.coalesce(F.col("_last_level") == "paid", F.lit(False)).alias("ended_paid"),
    )


def user_listening_time(log: DataFrame) -> DataFrame:
    from starmart.functions.time import from_epoch_ms

    r = plays(distinct_records(log)).where(F.col("userId") != "")
    return r.groupBy(F.col("userId").cast("int").alias("user_id"), "level").agg(
        F.count(F.lit(1)).alias("plays"),
        (F.coalesce(F.sum("length"), F.lit(0.0)) / F.lit(3600.0)).alias("listened_hours"),
        F.count_distinct(utc_date("ts")).alias("active_days"),
        from_epoch_ms(F.min("ts")).alias("first_play"),
        from_epoch_ms(F.max("ts")).alias("last_play"),
    )


def page_action_counts(log: DataFrame) -> DataFrame:
    r = distinct_records(log)
    return r.groupBy(utc_date("ts").alias("day"), "page", "level").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(_user_nonempty()).alias("users"),
        F.count(F.when(F.col("status") == 404, F.lit(1))).alias("errors"),
    )


def hourly_concurrent_listeners(log: DataFrame) -> DataFrame:
    r = distinct_records(log)
    return r.groupBy(utc_hour_start("ts").alias("hour_start")).agg(
        F.count_distinct(_user_nonempty()).alias("listeners"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count(F.when(F.col("page") == "NextSong", F.lit(1))).alias("plays"),
    )


# -- jobs -------------------------------------------------------------------------


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staged_inputs(spark, source_dir)
    return songplay_rows(events, songs)


def top_songs_by_plays_job(spark, source_dir):
    return top_songs_by_plays(_fact(spark, source_dir))


def top_artists_by_plays_job(spark, source_dir):
    return top_artists_by_plays(_fact(spark, source_dir))


def plays_by_hour_job(spark, source_dir):
    return plays_by_hour(_fact(spark, source_dir))


def plays_by_weekday_and_week_job(spark, source_dir):
    return plays_by_weekday_and_week(_fact(spark, source_dir))


def top_songs_per_city_job(spark, source_dir):
    return top_songs_per_city(_fact(spark, source_dir))


def plays_by_state_job(spark, source_dir):
    return plays_by_state(_fact(spark, source_dir))


def plays_by_platform_job(spark, source_dir):
    return plays_by_platform(_fact(spark, source_dir))


def artist_city_reach_job(spark, source_dir):
    return artist_city_reach(_fact(spark, source_dir))


def user_top_artist_job(spark, source_dir):
    return user_top_artist(_fact(spark, source_dir))


def repeat_listens_job(spark, source_dir):
    return repeat_listens(_fact(spark, source_dir))


def daily_active_users_job(spark, source_dir):
    return daily_active_users(tables.play_log(spark, source_dir))


def weekly_active_users_job(spark, source_dir):
    return weekly_active_users(tables.play_log(spark, source_dir))


def session_summary_job(spark, source_dir):
    return session_summary(tables.play_log(spark, source_dir))


def user_listening_time_job(spark, source_dir):
    return user_listening_time(tables.play_log(spark, source_dir))


def page_action_counts_job(spark, source_dir):
    return page_action_counts(tables.play_log(spark, source_dir))


def hourly_concurrent_listeners_job(spark, source_dir):
    return hourly_concurrent_listeners(tables.play_log(spark, source_dir))


# -- DuckDB statements of the same results -------------------------------------------

_SP = "WITH" + SONGPLAY_ROWS_CTE
_RECORDS = "(SELECT DISTINCT * EXCLUDE (log_file) FROM play_log)"
_DATE = "CAST(epoch_ms(ts) AS DATE)"
_UID = "CASE WHEN userId <> '' THEN userId END"

TOP_SONGS_BY_PLAYS_SQL = _SP + """
SELECT song_id, plays, listeners, CAST(DENSE_RANK() OVER (ORDER BY plays DESC) AS INTEGER) AS rank
FROM (SELECT song_id, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners
      FROM sp WHERE song_id IS NOT NULL GROUP BY song_id)"""

TOP_ARTISTS_BY_PLAYS_SQL = _SP + """
SELECT artist_id, plays, listeners, songs_played, paid / plays AS paid_share,
       CAST(DENSE_RANK() OVER (ORDER BY plays DESC) AS INTEGER) AS rank
FROM (SELECT artist_id, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners,
             COUNT(DISTINCT song_id) AS songs_played,
             CAST(COUNT(CASE WHEN level = 'paid' THEN 1 END) AS DOUBLE) AS paid
      FROM sp WHERE artist_id IS NOT NULL GROUP BY artist_id)"""

PLAYS_BY_HOUR_SQL = _SP + """
SELECT CAST(hour(start_time) AS INTEGER) AS hour, COUNT(*) AS plays,
       COUNT(CASE WHEN level = 'paid' THEN 1 END) AS paid_plays,
       COUNT(CASE WHEN level = 'free' THEN 1 END) AS free_plays
FROM sp GROUP BY 1"""

PLAYS_BY_WEEKDAY_AND_WEEK_SQL = _SP + """
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday, COUNT(*) AS plays,
       COUNT(DISTINCT user_id) AS listeners
FROM sp GROUP BY 1, 2, 3"""

TOP_SONGS_PER_CITY_SQL = _SP + """
SELECT city, song_id, plays, CAST(rank AS INTEGER) AS rank FROM (
  SELECT location AS city, song_id, COUNT(*) AS plays,
         ROW_NUMBER() OVER (PARTITION BY location ORDER BY COUNT(*) DESC, song_id) AS rank
  FROM sp WHERE location IS NOT NULL AND song_id IS NOT NULL
  GROUP BY location, song_id)
WHERE rank <= 3"""

PLAYS_BY_STATE_SQL = _SP + """,
st AS (
  SELECT user_id, level,
         UNNEST(CASE WHEN strpos(location, ', ') > 0
                     THEN string_split(regexp_extract(location, '.*, (.*)$', 1), '-')
                     ELSE [NULL::VARCHAR] END) AS state
  FROM sp WHERE location IS NOT NULL)
SELECT state, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners,
       COUNT(CASE WHEN level = 'paid' THEN 1 END) AS paid_plays
FROM st GROUP BY state"""

PLAYS_BY_PLATFORM_SQL = _SP + """
SELECT CASE WHEN user_agent LIKE '%iPhone%' OR user_agent LIKE '%iPad%' THEN 'iOS'
            WHEN user_agent LIKE '%Android%' THEN 'Android'
            WHEN user_agent LIKE '%Windows%' THEN 'Windows'
            WHEN user_agent LIKE '%Macintosh%' THEN 'macOS'
            WHEN user_agent LIKE '%Linux%' THEN 'Linux' ELSE 'Other' END AS platform,
       CASE WHEN user_agent LIKE '%Edg/%' THEN 'Edge'
            WHEN user_agent LIKE '%Firefox/%' THEN 'Firefox'
            WHEN user_agent LIKE '%Chrome/%' THEN 'Chrome'
            WHEN user_agent LIKE '%Safari/%' THEN 'Safari'
            WHEN user_agent LIKE '%Trident/%' THEN 'Internet Explorer' ELSE 'Other' END AS browser,
       COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners
FROM sp GROUP BY 1, 2"""

ARTIST_CITY_REACH_SQL = _SP + """,
f AS (SELECT * FROM sp WHERE artist_id IS NOT NULL),
pc AS (SELECT artist_id, location, COUNT(*) AS plays FROM f WHERE location IS NOT NULL GROUP BY 1, 2),
top AS (SELECT artist_id, location AS top_city FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY artist_id ORDER BY plays DESC, location) AS r FROM pc)
        WHERE r = 1)
SELECT f.artist_id, COUNT(DISTINCT f.location) AS cities, COUNT(DISTINCT f.user_id) AS listeners,
       ANY_VALUE(top.top_city) AS top_city
FROM f LEFT JOIN top ON f.artist_id = top.artist_id
GROUP BY f.artist_id"""

USER_TOP_ARTIST_SQL = _SP + """,
pa AS (SELECT user_id, artist_id, COUNT(*) AS plays FROM sp
       WHERE user_id IS NOT NULL AND artist_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_id) AS rn,
             SUM(plays) OVER (PARTITION BY user_id) AS total FROM pa)
SELECT user_id, artist_id, plays, plays / total AS share FROM r WHERE rn = 1"""

REPEAT_LISTENS_SQL = _SP + """
SELECT user_id, song_id, COUNT(*) AS plays, COUNT(DISTINCT CAST(start_time AS DATE)) AS days,
       MIN(start_time) AS first_play, MAX(start_time) AS last_play
FROM sp WHERE user_id IS NOT NULL AND song_id IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 2"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DATE} AS day, COUNT(DISTINCT {_UID}) AS active_users,
       COUNT(DISTINCT CASE WHEN level = 'paid' THEN {_UID} END) AS paying_users,
       COUNT(CASE WHEN page = 'NextSong' THEN 1 END) AS plays,
       COUNT(DISTINCT sessionId) AS sessions,
       COUNT(CASE WHEN userId = '' THEN 1 END) AS guest_records
FROM {_RECORDS} GROUP BY 1"""

WEEKLY_ACTIVE_USERS_SQL = f"""
WITH u AS (SELECT userId, ts, date_trunc('week', {_DATE}) AS wk FROM play_log WHERE userId <> ''),
first AS (SELECT userId, date_trunc('week', CAST(epoch_ms(MIN(ts)) AS DATE)) AS fw FROM u GROUP BY 1),
a AS (SELECT DISTINCT userId, wk FROM u)
SELECT CAST(a.wk AS DATE) AS week_start, COUNT(*) AS active_users,
       COUNT(CASE WHEN a.wk = first.fw THEN 1 END) AS new_users,
       COUNT(*) - COUNT(CASE WHEN a.wk = first.fw THEN 1 END) AS returning_users
FROM a JOIN first USING (userId) GROUP BY 1"""

SESSION_SUMMARY_SQL = f"""
SELECT sessionId, CAST(NULLIF(MAX(userId), '') AS INTEGER) AS user_id,
       epoch_ms(MIN(ts)) AS started, epoch_ms(MAX(ts)) AS ended,
       (MAX(ts) - MIN(ts)) / 1000.0 AS duration_seconds, COUNT(*) AS records,
       COUNT(CASE WHEN page = 'NextSong' THEN 1 END) AS plays,
       COUNT(DISTINCT CASE WHEN song IS NOT NULL AND artist IS NOT NULL THEN (song, artist) END) AS distinct_songs,
       COALESCE(SUM(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS listened_seconds,
       COALESCE(arg_max(level, (ts, itemInSession, level)) = 'paid', FALSE) AS ended_paid
FROM {_RECORDS} GROUP BY sessionId"""

USER_LISTENING_TIME_SQL = f"""
SELECT CAST(userId AS INTEGER) AS user_id, level, COUNT(*) AS plays,
       COALESCE(SUM(length), 0.0) / 3600.0 AS listened_hours,
       COUNT(DISTINCT {_DATE}) AS active_days, epoch_ms(MIN(ts)) AS first_play, epoch_ms(MAX(ts)) AS last_play
FROM {_RECORDS} WHERE page = 'NextSong' AND userId <> ''
GROUP BY 1, 2"""

PAGE_ACTION_COUNTS_SQL = f"""
SELECT {_DATE} AS day, page, level, COUNT(*) AS records, COUNT(DISTINCT {_UID}) AS users,
       COUNT(CASE WHEN status = 404 THEN 1 END) AS errors
FROM {_RECORDS} GROUP BY 1, 2, 3"""

HOURLY_CONCURRENT_LISTENERS_SQL = f"""
SELECT epoch_ms((ts // 3600000) * 3600000) AS hour_start, COUNT(DISTINCT {_UID}) AS listeners,
       COUNT(DISTINCT sessionId) AS sessions, COUNT(CASE WHEN page = 'NextSong' THEN 1 END) AS plays
FROM {_RECORDS} GROUP BY 1"""
