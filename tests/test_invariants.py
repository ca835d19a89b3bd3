"""Results do not depend on the session time zone, input order or layout,
or on repeated input rows where the query de-duplicates."""

import pytest

from compare import assert_same_rows, rows_of_spark
from starmart.plans import behaviour, reports, star
from starmart.sources import tables

ZONE_JOBS = [
    star.time_as_written_job,
    star.paid_plays_by_city_job,
    reports.plays_by_hour_job,
    reports.daily_active_users_job,
    reports.hourly_concurrent_listeners_job,
    reports.session_summary_job,
    behaviour.weekly_retention_cohorts_job,
]


@pytest.mark.parametrize("job", ZONE_JOBS, ids=[j.__name__ for j in ZONE_JOBS])
def test_session_time_zone_does_not_matter(spark, sf0001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of_spark(job(spark, sf0001))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = rows_of_spark(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(utc, other)


def test_order_layout_and_repeats_do_not_change_the_star(spark, sf0001):
    log = tables.play_log(spark, sf0001)
    cat = tables.song_catalog(spark, sf0001)
    from starmart.sources.staging import stage_events, stage_songs

    base = star.build_star(stage_events(log), stage_songs(cat), buckets=3)
    shuffled_log = log.unionByName(log.sample(0.3, seed=1)).repartition(7).orderBy("ts", ascending=False)
    other = star.build_star(stage_events(shuffled_log), stage_songs(cat.repartition(5)), buckets=3)
    for t in ("songplays", "users", "songs", "artists", "time"):
        assert_same_rows(rows_of_spark(base[t]), rows_of_spark(other[t]))


def test_distinct_record_reports_ignore_redeliveries(spark, sf0001):
    log = tables.play_log(spark, sf0001)
    doubled = log.unionByName(log.withColumn("log_file", log.log_file.substr(1, 30)))
    for fn in (reports.daily_active_users, reports.page_action_counts, behaviour.sessionize_by_inactivity):
        assert_same_rows(rows_of_spark(fn(log)), rows_of_spark(fn(doubled)))
