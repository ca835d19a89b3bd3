"""Physical plans: pushed filters, pruned columns, no Python in the hot path,
and a bucketed join without exchanges."""

import contextlib
import io

import pytest

from starmart.plans import behaviour, quality, reports, star
from starmart.sources import tables
from starmart.sources.warehouse import Warehouse


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [
    star.match_plays_to_songs_job,
    star.star_join_job,
    star.key_audit_job,
    star.paid_plays_by_city_job,
    quality.song_match_report_job,
    reports.session_summary_job,
    reports.top_songs_per_city_job,
    behaviour.sessionize_by_inactivity_job,
    behaviour.thumbs_by_song_job,
    behaviour.user_level_history_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_fact_scan_prunes_and_pushes_down(spark, sf0001):
    events, songs = star.staged_inputs(spark, sf0001)
    plan = plan_of(star.songplay_rows(events, songs))
    assert "EqualTo(page,NextSong)" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "ts:bigint" in line][0]
    for unused in ("auth", "firstName", "method", "status", "registration", "log_file"):
        assert unused not in scan


def test_bucketed_join_reads_without_exchange(spark, sf0001, scratch_dir):
    wh = Warehouse(spark, root=scratch_dir, staging="bk_s", dwh="bk_d")
    df = star.bucketed_user_plays_job(spark, sf0001, wh, buckets=4)
    plan = plan_of(df)
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan
    assert df.count() > 0


def test_ordered_scan_splits_keys_by_time(spark, sf0001):
    plan = plan_of(behaviour.sessionize_by_inactivity(tables.play_log(spark, sf0001)))
    assert "_chunk" in plan


def test_repeated_deliveries_shuffle_no_texts(spark, sf0001):
    plan = plan_of(quality.repeated_deliveries_report(tables.play_log(spark, sf0001)))
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("userAgent" in line for line in shuffles)
