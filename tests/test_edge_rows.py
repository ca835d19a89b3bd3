"""The star build over hand-built rows with known answers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

import edge_rows
from starmart.plans import star
from starmart.sources.staging import stage_events, stage_songs


def _staged(spark, events=edge_rows.EVENTS):
    return stage_events(edge_rows.play_log(spark, events)), stage_songs(edge_rows.song_catalog(spark))


def test_songplays_rows_and_ids(spark):
    events, songs = _staged(spark)
    fact = star.build_songplays(events, songs, buckets=3).collect()
    assert len(fact) == 5
    assert sorted(r.songplay_id for r in fact) == [0, 1, 2, 3, 4]
    blank = [r for r in fact if r.user_id is None]
    assert len(blank) == 1 and blank[0].song_id is None and blank[0].artist_id is None
    assert {r.start_time for r in fact} == {
        dt.datetime(2018, 11, 2, 1, 25, 34, 796000),
        dt.datetime(2018, 11, 4, 0, 0, 0),
        dt.datetime(2018, 11, 4, 0, 0, 1),
        dt.datetime(2018, 12, 31, 0, 0, 0),
    }


def test_songplay_ids_do_not_depend_on_layout(spark):
    events, songs = _staged(spark)
    a = {tuple(r[1:]): r[0] for r in star.build_songplays(events, songs, buckets=4).collect()}
    b = {tuple(r[1:]): r[0] for r in star.build_songplays(events.repartition(7), songs.repartition(3), buckets=4).collect()}
    assert a == b


def test_users_take_newest_level_with_paid_winning_ties(spark):
    events, _ = _staged(spark)
    users = {r.user_id: r for r in star.build_users(events).collect()}
    assert set(users) == {1, 2, 3}
    assert all(u.level == "paid" for u in users.values())


def test_users_keep_name_versions(spark):
    events = list(edge_rows.EVENTS)
    staged = stage_events(edge_rows.play_log(spark, events))
    renamed = staged.withColumn(
        "lastName", F.when(staged.ts == 1541289600000, "Ray").otherwise(staged.lastName)
    )
    users = star.build_users(renamed).where("user_id = 1").collect()
    assert sorted(u.last_name for u in users) == ["Ray", "Reed"]
    assert {u.level for u in users} == {"paid"}


def test_songs_both_modes(spark):
    _, songs = _staged(spark)
    exact = sorted(r.duration for r in star.build_songs(songs).collect())
    assert exact == [Decimal("152.92036"), Decimal("200.50000"), Decimal("288.99220")]
    whole = sorted(r.duration for r in star.build_songs(songs, as_written=True).collect())
    assert whole == [Decimal("153"), Decimal("201"), Decimal("289")]


def test_artists_both_modes(spark):
    _, songs = _staged(spark)
    exact = sorted((r.artist_id, r.name, r.latitude, r.longitude) for r in star.build_artists(songs).collect())
    assert exact == [("AR1", "Ann", None, None), ("AR2", "Bo", Decimal("59.91000"), Decimal("10.75000"))]
    written = sorted((r.artist_id, r.name, r.latitude, r.longitude) for r in star.build_artists(songs, as_written=True).collect())
    assert written == [
        ("AR1", "Alpha", None, None),
        ("AR1", "Beta", None, None),
        ("AR2", "Gamma", Decimal("60"), Decimal("11")),
    ]


def test_time_parts(spark):
    events, songs = _staged(spark)
    rows = sorted(tuple(r) for r in star.build_time(star.songplay_rows(events, songs)).collect())
    assert rows == [
        (dt.datetime(2018, 11, 2, 1, 25, 34, 796000), 1, 2, 44, 11, 2018, 5),
        (dt.datetime(2018, 11, 4, 0, 0, 0), 0, 4, 44, 11, 2018, 0),
        (dt.datetime(2018, 11, 4, 0, 0, 1), 0, 4, 44, 11, 2018, 0),
        (dt.datetime(2018, 12, 31, 0, 0, 0), 0, 31, 1, 12, 2018, 1),
    ]
    written = star.build_time(star.songplay_rows(events, songs), as_written=True).collect()
    assert all(r.month == r.day for r in written)


def test_city_reports(spark):
    events, songs = _staged(spark)
    q1 = star.paid_plays_by_city(star.songplay_rows(events, songs)).collect()
    assert [(r.city, r.listener_count) for r in q1] == [("X, CA", 2), ("Y, NY", 1), (None, 0)]
    q2 = star.avg_paid_plays_per_city(star.paid_plays_by_city(star.songplay_rows(events, songs))).collect()
    assert [r.avg_play_each_city for r in q2] == [1]


def test_average_is_truncated_from_recorded_counts(spark):
    counts = [39, 31, 28, 20, 18, 16, 16, 15, 13, 10, 10, 9, 8, 7, 7, 5, 5, 2, 2]
    rows = [(f"City {i}, ST", n) for i, n in enumerate(counts)]
    df = spark.createDataFrame(rows, "city string, listener_count bigint")
    assert star.avg_paid_plays_per_city(df).collect()[0].avg_play_each_city == 13


def test_average_of_nothing_is_null(spark):
    empty = spark.createDataFrame([], "city string, listener_count bigint")
    assert star.avg_paid_plays_per_city(empty).collect()[0].avg_play_each_city is None
    only_null = spark.createDataFrame([(None, 0)], "city string, listener_count bigint")
    assert star.avg_paid_plays_per_city(only_null).collect()[0].avg_play_each_city is None


def test_empty_log_gives_empty_report(spark):
    events = stage_events(edge_rows.play_log(spark, []))
    _, songs = _staged(spark)
    assert star.paid_plays_by_city(star.songplay_rows(events, songs)).count() == 0


def test_song_ids_sharing_a_key_multiply_plays(spark):
    events, songs = _staged(spark)
    twin = songs.where("song_id = 'SO3'").withColumn("song_id", F.lit("SO3B"))
    fact = star.songplay_rows(events, songs.unionByName(twin)).where("user_id = 2").collect()
    assert sorted(r.song_id for r in fact) == ["SO3", "SO3B"]


def test_key_audit_is_clean_and_complete(spark):
    events, songs = _staged(spark)
    audit = star.key_audit(star.build_star(events, songs, buckets=2)).collect()
    assert len(audit) == 15
    assert all(r.violations == 0 for r in audit)
