"""Listener behaviour: sessions, level changes, funnels, retention, streaks.

Per-listener and per-session sequences use the chunked ordered scans of
``operators.ordered``, so a shared account with a large share of all rows
is still spread over many tasks. Everything else is grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.time import from_epoch_ms, iso_week_start, utc_date
from starmart.operators.ordered import previous_value, running_count
from starmart.operators.records import distinct_records, record_columns, record_key
from starmart.session import saved
from starmart.sources import tables
from starmart.sources.warehouse import Warehouse

USER_ORDER = ["ts", "sessionId", "itemInSession"]
SESSION_ORDER = ["ts", "itemInSession"]
VISIT_GAP_MS = 1_800_000
# A listener's sessions are scanned a day at a time.
SESSIONS_CHUNK_MS = 86_400_000


def _listeners(log: DataFrame) -> DataFrame:
    return log.where(F.col("userId") != "")


def level_changes_by_week(log: DataFrame) -> DataFrame:
    """Submitted and observed upgrades and downgrades per ISO week."""
    r = distinct_records(_listeners(log))
    r = previous_value(r, ["userId"], USER_ORDER + ["level"], ["level"])
    week = iso_week_start(utc_date("ts")).alias("week_start")
    out = r.groupBy(week).agg(
        F.count(F.when(F.col("page") == "Submit Upgrade", F.lit(1))).alias("submitted_upgrades"),
        F.count(F.when(F.col("page") == "Submit Downgrade", F.lit(1))).alias("submitted_downgrades"),
        F.count(F.when((F.col("level") == "paid") & (F.col("prev_level") == "free"), F.lit(1))).alias(
            "observed_upgrades"
        ),
        F.count(F.when((F.col("level") == "free") & (F.col("prev_level") == "paid"), F.lit(1))).alias(
            "observed_downgrades"
        ),
    )
    total = sum(F.col(c) for c in out.columns[1:])
    return out.where(total > 0)


def churned_users(log: DataFrame) -> DataFrame:
    """Listeners with a cancellation confirmation, when, level and prior activity."""
    u = _listeners(log)
    cancels = u.where(F.col("page") == "Cancellation Confirmation").groupBy("userId").agg(
        F.min_by(F.struct("ts", "level", "registration"), F.col("ts")).alias("c")
    ).select("userId", F.col("c.ts").alias("churn_ts"), F.col("c.level").alias("level"), F.col("c.registration").alias("reg"))
    p = distinct_records(u.where(F.col("page") == "NextSong")).select("userId", "ts")
    before = p.join(cancels.select("userId", "churn_ts"), "userId").where(F.col("ts") < F.col("churn_ts"))
    counts = before.groupBy("userId").agg(F.count(F.lit(1)).alias("plays_before"))
    out = cancels.join(counts, "userId", "left")
    return out.select(
        F.col("userId").cast("int").alias("user_id"),
        from_epoch_ms("churn_ts").alias("churned_at"),
        "level",
        F.coalesce(F.col("plays_before"), F.lit(0)).cast("long").alias("plays_before"),
        ((F.col("churn_ts") - F.col("reg")) / F.lit(86_400_000)).cast("int").alias("days_registered"),
    )


def weekly_retention_cohorts(log: DataFrame) -> DataFrame:
    """Of listeners first seen in a week, how many are active in later weeks."""
    u = _listeners(log).select("userId", "ts")
    active = u.select("userId", iso_week_start(utc_date("ts")).alias("week")).distinct()
    first = u.groupBy("userId").agg(F.min("ts").alias("t0")).select(
        "userId", iso_week_start(utc_date("t0")).alias("cohort_week")
    )
    j = active.join(first, "userId")
    per = j.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = per.join(sizes, "cohort_week")
    return out.select(
        "cohort_week",
        "weeks_after",
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def thumbs_by_song(log: DataFrame) -> DataFrame:
    """Thumbs given while a song played, credited to that song."""
    r = distinct_records(log)
    is_play = (F.col("page") == "NextSong") & F.col("song").isNotNull()
    r = previous_value(
        r, ["sessionId"], SESSION_ORDER + ["page", "song", "artist"], ["song", "artist"], where=is_play, prefix="playing_"
    )
    t = r.where(F.col("page").isin("Thumbs Up", "Thumbs Down") & F.col("playing_song").isNotNull())
    out = t.groupBy(F.col("playing_song").alias("song"), F.col("playing_artist").alias("artist")).agg(
        F.count(F.when(F.col("page") == "Thumbs Up", F.lit(1))).alias("thumbs_up"),
        F.count(F.when(F.col("page") == "Thumbs Down", F.lit(1))).alias("thumbs_down"),
    )
    return out.withColumn(
        "score",
        ((F.col("thumbs_up") - F.col("thumbs_down")) / (F.col("thumbs_up") + F.col("thumbs_down"))).cast("double"),
    )


def adverts_per_free_user(log: DataFrame) -> DataFrame:
    r = distinct_records(_listeners(log).where(F.col("level") == "free"))
    out = r.groupBy(F.col("userId").cast("int").alias("user_id"), utc_date("ts").alias("day")).agg(
        F.count(F.when(F.col("page") == "Roll Advert", F.lit(1))).alias("adverts"),
        F.count(F.when(F.col("page") == "NextSong", F.lit(1))).alias("plays"),
    )
    return out.withColumn(
        "adverts_per_play", F.when(F.col("plays") > 0, (F.col("adverts") / F.col("plays")).cast("double"))
    )


def listening_streaks(log: DataFrame) -> DataFrame:
    """Longest run of consecutive play days per listener.

    Days are first reduced to one row per (listener, date), so the per-user
    window sees at most one row per calendar day.
    """
    days = (
        _listeners(log)
        .where(F.col("page") == "NextSong")
        .select(F.col("userId").cast("int").alias("user_id"), utc_date("ts").alias("d"))
        .distinct()
    )
    w = Window.partitionBy("user_id").orderBy("d")
    island = F.date_sub(F.col("d"), F.row_number().over(w).cast("int"))
    runs = days.withColumn("_island", island).groupBy("user_id", "_island").agg(
        F.count(F.lit(1)).alias("len"), F.min("d").alias("start")
    )
    return runs.groupBy("user_id").agg(
        F.min_by(F.struct("len", "start"), F.struct((-F.col("len")).alias("l"), F.col("start").alias("s"))).alias("best"),
        F.sum("len").alias("active_days"),
    ).select(
        "user_id",
        F.col("best.len").cast("int").alias("longest_streak"),
        F.col("best.start").alias("streak_start"),
        F.col("active_days").cast("int"),
    )


def song_transitions(log: DataFrame) -> DataFrame:
    """Counts of consecutive play pairs within sessions."""
    p = distinct_records(log).where((F.col("page") == "NextSong") & F.col("song").isNotNull())
    p = previous_value(p, ["sessionId"], SESSION_ORDER + ["song", "artist"], ["song", "artist"], reverse=True, prefix="next_")
    pairs = p.where(F.col("next_song").isNotNull())
    return pairs.groupBy(
        F.col("song").alias("from_song"),
        F.col("artist").alias("from_artist"),
        F.col("next_song").alias("to_song"),
        F.col("next_artist").alias("to_artist"),
    ).agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct("sessionId").alias("sessions"))


def visits(log: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Distinct listener records numbered into visits split by inactivity gaps."""
    r = distinct_records(_listeners(log))
    r = previous_value(r, ["userId"], USER_ORDER, ["ts"], keep_chunk=True)
    r = r.withColumn(
        "_new", F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) > F.lit(gap_ms))
    )
    return running_count(r, ["userId"], USER_ORDER, "_new", "visit_no")


def sessionize_by_inactivity(log: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    v = visits(log, gap_ms)
    return v.groupBy(F.col("userId").cast("int").alias("user_id"), F.col("visit_no").cast("int").alias("visit_no")).agg(
        from_epoch_ms(F.min("ts")).alias("started"),
        from_epoch_ms(F.max("ts")).alias("ended"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("page") == "NextSong", F.lit(1))).alias("plays"),
        F.count_distinct("sessionId").alias("source_sessions"),
    )


def session_gap_histogram(log: DataFrame) -> DataFrame:
    """How long listeners pause between records, in whole minutes rounded up.

    ``visits`` is the number of visits in the log if only longer pauses
    started a new one, which helps to choose the inactivity threshold.
    """
    r = previous_value(distinct_records(_listeners(log)), ["userId"], USER_ORDER, ["ts"])
    minutes = F.ceil((F.col("ts") - F.col("prev_ts")) / 60_000).cast("long")
    per_listener = r.groupBy("userId", minutes.alias("gap_minutes")).agg(F.count(F.lit(1)).alias("gaps"))
    rows = per_listener.groupBy("gap_minutes").agg(F.sum("gaps").alias("gaps"), F.count(F.lit(1)).alias("listeners"))
    # One row per number of minutes, at most as many as the log's time span has; each listener's first record has none.
    longer = Window.orderBy(F.desc_nulls_last("gap_minutes")).rowsBetween(Window.unboundedPreceding, -1)
    first = F.sum(F.when(F.col("gap_minutes").isNull(), F.col("gaps"))).over(Window.partitionBy())
    visits_if = first + F.coalesce(F.sum("gaps").over(longer), F.lit(0))
    return rows.withColumn("visits", visits_if).where(F.col("gap_minutes").isNotNull())


FUNNEL_STAGES = ["free_users", "saw_upgrade", "submitted", "converted"]


def upgrade_funnel(log: DataFrame) -> DataFrame:
    """Free listeners reaching each upgrade stage (stages counted independently)."""
    u = _listeners(log)
    per = u.groupBy("userId").agg(
        F.max((F.col("level") == "free").cast("int")).alias("free"),
        F.max((F.col("page") == "Upgrade").cast("int")).alias("saw"),
        F.min(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("first_submit"),
        F.max(F.when((F.col("level") == "paid") & (F.col("page") == "NextSong"), F.col("ts"))).alias("last_paid_play"),
    ).where(F.col("free") == 1)
    counts = per.agg(
        F.count(F.lit(1)).alias("free_users"),
        F.count(F.when(F.col("saw") == 1, F.lit(1))).alias("saw_upgrade"),
        F.count(F.col("first_submit")).alias("submitted"),
        F.count(F.when(F.col("last_paid_play") > F.col("first_submit"), F.lit(1))).alias("converted"),
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("users"), F.lit(i).alias("_o"))
                    for i, s in enumerate(FUNNEL_STAGES)
                ]
            )
        )
    ).orderBy("_o").select("stage", "users")


def page_transition_matrix(log: DataFrame) -> DataFrame:
    """First-order page navigation probabilities within sessions."""
    # ``_has`` marks that a next record exists even when its page is NULL.
    r = distinct_records(log).withColumn("_has", F.lit(True))
    r = previous_value(r, ["sessionId"], SESSION_ORDER + ["page"], ["page", "_has"], reverse=True, prefix="next")
    t = r.where(F.col("next_has").isNotNull())
    per = t.groupBy(F.col("page").alias("from_page"), F.col("nextpage").alias("to_page")).agg(
        F.count(F.lit(1)).alias("transitions")
    )
    return per.withColumn(
        "probability",
        (F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_page"))).cast("double"),
    )


def _level_records(log: DataFrame) -> DataFrame:
    """What the level history needs of each distinct record: its listener, place in time, level and 128-bit key."""
    u = _listeners(log)
    return u.select("userId", *USER_ORDER, "level", *record_key(u)).distinct()


def user_level_history(log: DataFrame) -> DataFrame:
    """One row per period in which a listener's level stayed the same."""
    return _level_periods(_level_records(log))


def _level_periods(records: DataFrame) -> DataFrame:
    order = USER_ORDER + ["level"]
    r = previous_value(records.drop("_rk1", "_rk2"), ["userId"], order, ["level"], keep_chunk=True)
    r = r.withColumn("_new", F.col("prev_level").isNull() | ~F.col("level").eqNullSafe(F.col("prev_level")))
    r = running_count(r, ["userId"], order, "_new", "_period")
    periods = r.groupBy("userId", "_period").agg(
        F.first("level").alias("level"),
        F.min("ts").alias("from_ts"),
        F.count(F.lit(1)).alias("records"),
    )
    periods = previous_value(periods, ["userId"], ["from_ts", "_period"], ["from_ts"], reverse=True, prefix="next_")
    return periods.select(
        F.col("userId").cast("int").alias("user_id"),
        "level",
        from_epoch_ms("from_ts").alias("valid_from"),
        from_epoch_ms("next_from_ts").alias("valid_to"),
        F.col("next_from_ts").isNull().alias("is_current"),
        "records",
    )


HISTORY_RECORDS = "level_history_records"
HISTORY_TABLE = "user_level_history"


def merge_level_history(wh: Warehouse, log: DataFrame) -> DataFrame:
    """Merge newly delivered records into the level-history table (SCD2).

    Records already merged are recognised by their 128-bit record key and
    skipped. Only listeners with new records have their periods rebuilt,
    from all their records so far, so a level change closes the open period
    and starts a new one, and a late record lands in the right period. The
    history is written before the new records are remembered, so a merge
    stopped in between is redone in full by the next run.
    """
    records = _level_records(log)
    seen = wh.read_if_exists(HISTORY_RECORDS)
    if seen is None:
        fresh = everything = saved(records, "level-records")
    else:
        seen = seen.select(*records.columns)
        fresh = records.join(seen.select("_rk1", "_rk2"), ["_rk1", "_rk2"], "left_anti").select(*records.columns)
        fresh = saved(fresh, "level-records")
        # A merge that stopped may have remembered copies of a record.
        everything = seen.unionByName(fresh).distinct()
    affected = fresh.select("userId").distinct()
    rebuilt = _level_periods(everything if seen is None else everything.join(affected, "userId", "left_semi"))
    old = wh.read_if_exists(HISTORY_TABLE)
    if old is not None:
        ids = affected.select(F.col("userId").cast("int").alias("user_id"))
        rebuilt = old.join(ids, "user_id", "left_anti").unionByName(rebuilt)
    wh.write(saved(rebuilt, "level-history"), HISTORY_TABLE)
    wh.write(fresh, HISTORY_RECORDS, mode="append")
    return wh.read(HISTORY_TABLE)


PROFILE_ATTRIBUTES = ["firstName", "lastName", "gender", "location"]


def user_profile_changes(log: DataFrame) -> DataFrame:
    """Each new name, gender or location value a listener showed, and when."""
    u = _listeners(log)
    long = u.select(
        "userId",
        F.struct(*USER_ORDER).alias("_o"),
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in PROFILE_ATTRIBUTES])
        ).alias("kv"),
    ).select("userId", "_o", "kv.attribute", "kv.value")
    first = long.groupBy("userId", "attribute", "value").agg(F.min("_o").alias("_first"))
    w = Window.partitionBy("userId", "attribute").orderBy("_first", F.col("value").asc_nulls_first())
    ordered = first.withColumn("old_value", F.lag("value").over(w)).withColumn("_n", F.row_number().over(w))
    return ordered.where(F.col("_n") > 1).select(
        F.col("userId").cast("int").alias("user_id"),
        "attribute",
        "old_value",
        F.col("value").alias("new_value"),
        from_epoch_ms(F.col("_first.ts")).alias("first_seen"),
    )


def upsert_users_latest(log: DataFrame) -> DataFrame:
    """One current row per listener, from their newest play.

    ``newest`` orders a listener's plays; rows of several batches are merged by it.
    """
    p = _listeners(log).where(F.col("page") == "NextSong")
    order = F.struct(*USER_ORDER, "level", "location", "lastName", "firstName", "gender")
    newest = p.groupBy("userId").agg(
        F.max_by(
            F.struct("firstName", "lastName", "gender", "level", "location", "ts"),
            order,
        ).alias("n"),
        F.max(order).alias("newest"),
    )
    plays = distinct_records(p).groupBy("userId").agg(F.count(F.lit(1)).alias("plays"))
    return newest.join(plays, "userId").select(
        F.col("userId").cast("int").alias("user_id"),
        F.col("n.firstName").alias("first_name"),
        F.col("n.lastName").alias("last_name"),
        F.col("n.gender").alias("gender"),
        F.col("n.level").alias("level"),
        F.col("n.location").alias("location"),
        from_epoch_ms(F.col("n.ts")).alias("last_play"),
        "plays",
        "newest",
    )


def merge_users_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge the rows of two batches that share no record: the newest values and the sum of the plays."""
    kept = [c for c in current.columns if c not in ("user_id", "plays")]
    best = (
        current.unionByName(incoming)
        .groupBy("user_id")
        .agg(F.max_by(F.struct(*kept), "newest").alias("b"), F.sum("plays").alias("plays"))
    )
    return best.select(*[c if c in ("user_id", "plays") else F.col(f"b.{c}").alias(c) for c in current.columns])


def load_users_latest(wh: Warehouse, log: DataFrame) -> DataFrame:
    """Merge a batch of log records into the users_latest table and return it.

    The table users_latest_seen keeps the keys of the plays seen so far, so
    that a record delivered again, in this batch or another, counts once. It is
    written first and the plays are counted from it: a batch repeated after a
    stop between the two writes changes nothing that is right already.
    Batches give the same table in any order.
    """
    plays = _listeners(log).where(F.col("page") == "NextSong")
    plays = plays.select("*", *record_key(plays))
    seen, current = wh.read_if_exists("users_latest_seen"), wh.read_if_exists("users_latest")
    keys = ["_rk1", "_rk2"]
    incoming = plays.select(F.col("userId").cast("int").alias("user_id"), *keys)
    all_keys = saved((incoming if seen is None else seen.union(incoming)).distinct(), "users-latest-seen")
    rows = upsert_users_latest(plays.drop(*keys))
    merged = rows if current is None else merge_users_latest(current, rows)
    counts = all_keys.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    merged = saved(merged.drop("plays").join(counts, "user_id").select(*rows.columns), "users-latest")
    wh.write(all_keys, "users_latest_seen")
    wh.write(merged, "users_latest")
    return wh.read("users_latest").drop("newest")


def account_sharing_report(log: DataFrame) -> DataFrame:
    """Per listener: sessions, how many overlap another, and the most at once.

    A session lasts from its first to its last record, both included. Two
    running counts over the sessions' starts and ends tell how many sessions
    began up to a session's end, and how many had ended before its start; the
    difference is the number of sessions it shares time with, itself included.
    """
    sessions = _listeners(log).groupBy("userId", "sessionId").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    # Within a millisecond, starts come before ends.
    start = F.struct(F.col("first").alias("ms"), F.lit(0).alias("end"))
    end = F.struct(F.col("last").alias("ms"), F.lit(1).alias("end"))
    marks = sessions.select("userId", "sessionId", F.inline(F.array(start, end)))
    marks = marks.withColumn("_start", F.col("end") == 0).withColumn("_end", F.col("end") == 1)
    for flag, name in (("_start", "begun"), ("_end", "ended")):
        marks = running_count(marks, ["userId"], ["ms", "end", "sessionId"], flag, name, chunk_ms=SESSIONS_CHUNK_MS)
    shared = marks.groupBy("userId", "sessionId").agg(
        (F.max(F.when(F.col("_end"), F.col("begun"))) - F.max(F.when(F.col("_start"), F.col("ended")))).alias("together"),
        F.max(F.when(F.col("_start"), F.col("begun") - F.col("ended"))).alias("at_once"),
    )
    return shared.groupBy(F.col("userId").cast("int").alias("user_id")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("together") > 1, F.lit(1))).alias("overlapping_sessions"),
        F.max("at_once").alias("most_at_once"),
    )


# -- jobs ---------------------------------------------------------------------------


def _log(spark, source_dir):
    return tables.play_log(spark, source_dir)


def level_changes_by_week_job(spark, source_dir):
    return level_changes_by_week(_log(spark, source_dir))


def churned_users_job(spark, source_dir):
    return churned_users(_log(spark, source_dir))


def weekly_retention_cohorts_job(spark, source_dir):
    return weekly_retention_cohorts(_log(spark, source_dir))


def thumbs_by_song_job(spark, source_dir):
    return thumbs_by_song(_log(spark, source_dir))


def adverts_per_free_user_job(spark, source_dir):
    return adverts_per_free_user(_log(spark, source_dir))


def listening_streaks_job(spark, source_dir):
    return listening_streaks(_log(spark, source_dir))


def song_transitions_job(spark, source_dir):
    return song_transitions(_log(spark, source_dir))


def sessionize_by_inactivity_job(spark, source_dir):
    return sessionize_by_inactivity(_log(spark, source_dir))


def upgrade_funnel_job(spark, source_dir):
    return upgrade_funnel(_log(spark, source_dir))


def page_transition_matrix_job(spark, source_dir):
    return page_transition_matrix(_log(spark, source_dir))


def user_level_history_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Level periods, merged into the user_level_history table and returned."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    return merge_level_history(wh, _log(spark, source_dir))


def session_gap_histogram_job(spark, source_dir):
    return session_gap_histogram(_log(spark, source_dir))


def user_profile_changes_job(spark, source_dir):
    return user_profile_changes(_log(spark, source_dir))


def account_sharing_report_job(spark, source_dir):
    return account_sharing_report(_log(spark, source_dir))


def upsert_users_latest_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Newest row per listener, merged into the users_latest table."""
    return load_users_latest(warehouse or Warehouse.for_source(spark, source_dir), _log(spark, source_dir))


# -- DuckDB statements of the same results --------------------------------------------

_RECORDS = "(SELECT DISTINCT * EXCLUDE (log_file) FROM play_log)"
_DATE = "CAST(epoch_ms(ts) AS DATE)"
_WEEK = f"CAST(date_trunc('week', {_DATE}) AS DATE)"

LEVEL_CHANGES_BY_WEEK_SQL = f"""
WITH o AS (
  SELECT *, LAG(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level NULLS FIRST) AS prev
  FROM {_RECORDS} WHERE userId <> ''),
g AS (
  SELECT {_WEEK} AS week_start,
         COUNT(CASE WHEN page = 'Submit Upgrade' THEN 1 END) AS submitted_upgrades,
         COUNT(CASE WHEN page = 'Submit Downgrade' THEN 1 END) AS submitted_downgrades,
         COUNT(CASE WHEN level = 'paid' AND prev = 'free' THEN 1 END) AS observed_upgrades,
         COUNT(CASE WHEN level = 'free' AND prev = 'paid' THEN 1 END) AS observed_downgrades
  FROM o GROUP BY 1)
SELECT * FROM g
WHERE submitted_upgrades + submitted_downgrades + observed_upgrades + observed_downgrades > 0"""

CHURNED_USERS_SQL = f"""
WITH c AS (
  SELECT userId, arg_min(level, ts) AS level, MIN(ts) AS cts, arg_min(registration, ts) AS reg
  FROM play_log WHERE userId <> '' AND page = 'Cancellation Confirmation' GROUP BY userId),
p AS (SELECT DISTINCT * EXCLUDE (log_file) FROM play_log WHERE userId <> '' AND page = 'NextSong')
SELECT CAST(c.userId AS INTEGER) AS user_id, epoch_ms(c.cts) AS churned_at, c.level,
       (SELECT COUNT(*) FROM p WHERE p.userId = c.userId AND p.ts < c.cts) AS plays_before,
       CAST(trunc((c.cts - c.reg) / 86400000) AS INTEGER) AS days_registered
FROM c"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH u AS (SELECT userId, ts FROM play_log WHERE userId <> ''),
f AS (SELECT userId, CAST(date_trunc('week', CAST(epoch_ms(MIN(ts)) AS DATE)) AS DATE) AS cohort_week
      FROM u GROUP BY userId),
a AS (SELECT DISTINCT userId, {_WEEK} AS wk FROM u),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_week, CAST((a.wk - f.cohort_week) / 7 AS INTEGER) AS weeks_after, s.cohort_size,
       COUNT(*) AS active_users, COUNT(*) / s.cohort_size AS retention
FROM a JOIN f USING (userId) JOIN s USING (cohort_week)
GROUP BY 1, 2, 3"""

THUMBS_BY_SONG_SQL = f"""
WITH r AS (SELECT * FROM {_RECORDS}),
o AS (
  SELECT *, LAST_VALUE(CASE WHEN page = 'NextSong' AND song IS NOT NULL THEN {{'s': song, 'a': artist}} END IGNORE NULLS)
           OVER (PARTITION BY sessionId
                 ORDER BY ts, itemInSession, page NULLS FIRST, song NULLS FIRST, artist NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cur
  FROM r)
SELECT cur.s AS song, cur.a AS artist,
       COUNT(CASE WHEN page = 'Thumbs Up' THEN 1 END) AS thumbs_up,
       COUNT(CASE WHEN page = 'Thumbs Down' THEN 1 END) AS thumbs_down,
       (COUNT(CASE WHEN page = 'Thumbs Up' THEN 1 END) - COUNT(CASE WHEN page = 'Thumbs Down' THEN 1 END))
         / COUNT(*) AS score
FROM o WHERE page IN ('Thumbs Up', 'Thumbs Down') AND cur IS NOT NULL
GROUP BY 1, 2"""

ADVERTS_PER_FREE_USER_SQL = f"""
SELECT CAST(userId AS INTEGER) AS user_id, {_DATE} AS day,
       COUNT(CASE WHEN page = 'Roll Advert' THEN 1 END) AS adverts,
       COUNT(CASE WHEN page = 'NextSong' THEN 1 END) AS plays,
       CASE WHEN COUNT(CASE WHEN page = 'NextSong' THEN 1 END) > 0
            THEN COUNT(CASE WHEN page = 'Roll Advert' THEN 1 END) / COUNT(CASE WHEN page = 'NextSong' THEN 1 END) END
         AS adverts_per_play
FROM {_RECORDS} WHERE userId <> '' AND level = 'free'
GROUP BY 1, 2"""

LISTENING_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT CAST(userId AS INTEGER) AS user_id, {_DATE} AS d
           FROM play_log WHERE page = 'NextSong' AND userId <> ''),
i AS (SELECT user_id, d, d - CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS island FROM d),
r AS (SELECT user_id, COUNT(*) AS len, MIN(d) AS start FROM i GROUP BY user_id, island)
SELECT user_id, CAST(arg_min(len, (-len, start)) AS INTEGER) AS longest_streak,
       arg_min(start, (-len, start)) AS streak_start, CAST(SUM(len) AS INTEGER) AS active_days
FROM r GROUP BY user_id"""

SONG_TRANSITIONS_SQL = f"""
WITH p AS (SELECT * FROM {_RECORDS} WHERE page = 'NextSong' AND song IS NOT NULL),
o AS (SELECT *, LEAD(song) OVER w AS to_song, LEAD(artist) OVER w AS to_artist,
             LEAD(1) OVER w AS has_next
      FROM p WINDOW w AS (PARTITION BY sessionId ORDER BY ts, itemInSession, song NULLS FIRST, artist NULLS FIRST))
SELECT song AS from_song, artist AS from_artist, to_song, to_artist, COUNT(*) AS pairs,
       COUNT(DISTINCT sessionId) AS sessions
FROM o WHERE has_next IS NOT NULL GROUP BY 1, 2, 3, 4"""

SESSIONIZE_BY_INACTIVITY_SQL = f"""
WITH r AS (SELECT * FROM {_RECORDS} WHERE userId <> ''),
o AS (SELECT *, LAG(ts) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS pts FROM r),
v AS (SELECT *, SUM(CASE WHEN pts IS NULL OR ts - pts > 1800000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no FROM o)
SELECT CAST(userId AS INTEGER) AS user_id, CAST(visit_no AS INTEGER) AS visit_no,
       epoch_ms(MIN(ts)) AS started, epoch_ms(MAX(ts)) AS ended, COUNT(*) AS records,
       COUNT(CASE WHEN page = 'NextSong' THEN 1 END) AS plays, COUNT(DISTINCT sessionId) AS source_sessions
FROM v GROUP BY 1, 2"""

UPGRADE_FUNNEL_SQL = """
WITH u AS (
  SELECT userId, MAX(CASE WHEN level = 'free' THEN 1 ELSE 0 END) AS free,
         MAX(CASE WHEN page = 'Upgrade' THEN 1 ELSE 0 END) AS saw,
         MIN(CASE WHEN page = 'Submit Upgrade' THEN ts END) AS fs,
         MAX(CASE WHEN level = 'paid' AND page = 'NextSong' THEN ts END) AS lp
  FROM play_log WHERE userId <> '' GROUP BY userId),
f AS (SELECT * FROM u WHERE free = 1)
SELECT 'free_users' AS stage, COUNT(*) AS users FROM f
UNION ALL SELECT 'saw_upgrade', COUNT(CASE WHEN saw = 1 THEN 1 END) FROM f
UNION ALL SELECT 'submitted', COUNT(fs) FROM f
UNION ALL SELECT 'converted', COUNT(CASE WHEN lp > fs THEN 1 END) FROM f"""

PAGE_TRANSITION_MATRIX_SQL = f"""
WITH o AS (SELECT page AS from_page, LEAD(page) OVER w AS to_page, LEAD(1) OVER w AS has_next
           FROM {_RECORDS} WINDOW w AS (PARTITION BY sessionId ORDER BY ts, itemInSession, page NULLS FIRST)),
t AS (SELECT from_page, to_page, COUNT(*) AS transitions FROM o WHERE has_next IS NOT NULL GROUP BY 1, 2)
SELECT *, transitions / SUM(transitions) OVER (PARTITION BY from_page) AS probability FROM t"""

USER_LEVEL_HISTORY_SQL = """
WITH u AS (SELECT * FROM play_log WHERE userId <> ''),
o AS (SELECT *, LAG(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level NULLS FIRST) AS prev
      FROM u),
n AS (SELECT *, SUM(CASE WHEN prev IS NULL OR prev IS DISTINCT FROM level THEN 1 ELSE 0 END)
                 OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level NULLS FIRST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period FROM o),
p AS (SELECT userId, period, ANY_VALUE(level) AS level, MIN(ts) AS from_ts,
             (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (log_file, prev, period)
                                    FROM n n2 WHERE n2.userId = n.userId AND n2.period = n.period)) AS records
      FROM n GROUP BY userId, period)
SELECT CAST(userId AS INTEGER) AS user_id, level, epoch_ms(from_ts) AS valid_from,
       epoch_ms(LEAD(from_ts) OVER (PARTITION BY userId ORDER BY from_ts, period)) AS valid_to,
       LEAD(from_ts) OVER (PARTITION BY userId ORDER BY from_ts, period) IS NULL AS is_current,
       records
FROM p"""

USER_PROFILE_CHANGES_SQL = """
WITH u AS (SELECT * FROM play_log WHERE userId <> ''),
l AS (
  SELECT userId, ts, sessionId, itemInSession, 'firstName' AS attribute, firstName AS value FROM u
  UNION ALL SELECT userId, ts, sessionId, itemInSession, 'lastName', lastName FROM u
  UNION ALL SELECT userId, ts, sessionId, itemInSession, 'gender', gender FROM u
  UNION ALL SELECT userId, ts, sessionId, itemInSession, 'location', location FROM u),
f AS (SELECT userId, attribute, value, MIN((ts, sessionId, itemInSession)) AS first FROM l GROUP BY ALL),
o AS (SELECT *, LAG(value) OVER w AS old_value, ROW_NUMBER() OVER w AS n
      FROM f WINDOW w AS (PARTITION BY userId, attribute ORDER BY first, value NULLS FIRST))
SELECT CAST(userId AS INTEGER) AS user_id, attribute, old_value, value AS new_value,
       epoch_ms(first[1]) AS first_seen
FROM o WHERE n > 1"""

UPSERT_USERS_LATEST_SQL = """
WITH p AS (SELECT * FROM play_log WHERE userId <> '' AND page = 'NextSong'),
n AS (SELECT userId, arg_max({'f': firstName, 'l': lastName, 'g': gender, 'v': level, 'c': location, 't': ts},
                             (ts, sessionId, itemInSession, level, location, lastName, firstName, gender)) AS r
      FROM p GROUP BY userId),
c AS (SELECT userId, COUNT(*) AS plays FROM (SELECT DISTINCT * EXCLUDE (log_file) FROM p) GROUP BY userId)
SELECT CAST(n.userId AS INTEGER) AS user_id, r.f AS first_name, r.l AS last_name, r.g AS gender,
       r.v AS level, r.c AS location, epoch_ms(r.t) AS last_play, c.plays
FROM n JOIN c USING (userId)"""

SESSION_GAP_HISTOGRAM_SQL = f"""
WITH r AS (SELECT userId, ts, LAG(ts) OVER (PARTITION BY userId ORDER BY ts) AS before
           FROM {_RECORDS} WHERE userId <> ''),
g AS (SELECT userId, (ts - before + 59999) // 60000 AS gap_minutes FROM r WHERE before IS NOT NULL),
h AS (SELECT gap_minutes, COUNT(*) AS gaps, COUNT(DISTINCT userId) AS listeners FROM g GROUP BY gap_minutes)
SELECT gap_minutes, gaps, listeners,
       (SELECT COUNT(DISTINCT userId) FROM r) + (SELECT COUNT(*) FROM g WHERE g.gap_minutes > h.gap_minutes) AS visits
FROM h"""

ACCOUNT_SHARING_REPORT_SQL = """
WITH s AS (SELECT userId, sessionId, MIN(ts) AS a, MAX(ts) AS b FROM play_log WHERE userId <> '' GROUP BY ALL),
o AS (
  SELECT s.userId, s.sessionId, COUNT(*) AS together, COUNT(CASE WHEN t.a <= s.a THEN 1 END) AS at_start
  FROM s JOIN s t ON s.userId = t.userId AND t.a <= s.b AND t.b >= s.a GROUP BY ALL)
SELECT CAST(userId AS INTEGER) AS user_id, COUNT(*) AS sessions, COUNT(CASE WHEN together > 1 THEN 1 END) AS overlapping_sessions,
       MAX(at_start) AS most_at_once
FROM o GROUP BY userId"""
