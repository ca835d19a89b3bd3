"""What heavy jobs move between tasks: texts such as the user agent are most of a record's size."""

from __future__ import annotations

import re

import pytest
from edge_rows import play_log, song_catalog

from starmart.operators import graph
from starmart.plans import behaviour, quality, star
from starmart.sources.staging import stage_events, stage_songs
from starmart.sources.warehouse import Warehouse
from starmart.streaming import jobs
from starmart.streaming.sources import delivered_log_stream


@pytest.fixture()
def large_tables(spark):
    """Plans joins as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffles_with(df, column: str) -> int:
    """How many shuffles of the plan carry the column."""
    plan = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]$", plan, re.MULTILINE)
    assert inputs
    return sum(column in re.findall(r"(\w+)#", columns) for columns in inputs)


def test_validation_moves_texts_of_records_once(spark, large_tables):
    counts, offending = quality.validate_play_log(play_log(spark))
    assert shuffles_with(counts, "userAgent") == 0
    assert shuffles_with(offending, "userAgent") == 1


def test_level_history_moves_no_texts_of_records(spark, large_tables):
    assert shuffles_with(behaviour.user_level_history(play_log(spark)), "userAgent") == 0


def test_star_join_moves_plays_once_per_kind_of_dimension(spark, large_tables):
    events, songs = stage_events(play_log(spark)), stage_songs(song_catalog(spark))
    # Rows are read for their number and for the sizes of the buckets, both from one shuffle when it runs.
    assert shuffles_with(star.build_songplays(events, songs), "user_agent") == 2
    assert shuffles_with(star.star_join(star.build_star(events, songs)), "user_agent") == 3


def test_new_facts_are_found_without_moving_stored_texts(spark, large_tables):
    rows = star.songplay_rows(stage_events(play_log(spark)), stage_songs(song_catalog(spark)))
    stored = rows.where("level = 'paid'").toDF(*rows.columns).localCheckpoint()
    rows = rows.localCheckpoint()
    missing = star.missing_facts(rows, stored)
    assert shuffles_with(missing, "user_agent") == 1
    assert sorted(map(str, missing.collect())) == sorted(map(str, rows.where("level = 'free'").collect()))


def test_unmatched_tracks_move_no_texts_of_records(spark, large_tables):
    assert shuffles_with(quality.unmatched_tracks_report(play_log(spark), song_catalog(spark)), "userAgent") == 0


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_streamed_plays_find_songs_without_a_broadcast_of_the_catalogue(spark, scratch_dir, monkeypatch):
    play_log(spark).write.parquet(f"{scratch_dir}/log")
    plans = []
    monkeypatch.setattr(jobs, "merge_songplays", lambda wh, rows, batch: plans.append(plan_of(rows)))
    stream = delivered_log_stream(spark, f"{scratch_dir}/log", max_files_per_trigger=100)
    jobs.stream_songplays(stream, stage_songs(song_catalog(spark)), Warehouse.for_source(spark, scratch_dir), f"{scratch_dir}/checkpoint")
    assert plans and not [plan for plan in plans if "Broadcast" in plan]


def test_community_search_leaves_the_links_where_they_are(spark, monkeypatch):
    plans, moved = [], graph._moved

    def step(*args):
        plans.append(plan_of(moved(*args)))
        return moved(*args)

    monkeypatch.setattr(graph, "_moved", step)
    # More links than nodes by far, as among artists.
    links = spark.range(3600).selectExpr("string(id div 60) AS a", "string(id % 60) AS b", "1L AS weight").where("a < b")
    assert graph.modularity_communities(links).count() == 60
    assert not re.search(r"hashpartitioning\((a|node)#\w+, community#", plans[0])
