"""The warehouse load: modes, resume, daily merge, JSON input and CSV export."""

import json
import os

import pytest
import edge_rows
from starmart.plans import behaviour, etl, star
from starmart.schemas import FACT_COLUMNS, STAGING_EVENTS
from starmart.sources import csv_export
from starmart.sources.staging import stage_events, stage_songs
from starmart.sources.warehouse import Warehouse

EXPECTED = {
    "staging_events": 10,
    "staging_songs": 5,
    "songplays": 5,
    "users": 3,
    "songs": 3,
    "artists": 2,
    "time": 4,
}


def _wh(spark, scratch_dir, name):
    wh = Warehouse(spark, root=os.path.join(scratch_dir, "wh"), staging=f"{name}_s", dwh=f"{name}_d")
    wh.reset()
    return wh


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_create_tables_declares_types(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "ddl")
    cols = {f.name: f.dataType.simpleString() for f in wh.read("songplays").schema.fields}
    assert cols["songplay_id"] == "bigint" and cols["start_time"] == "timestamp_ntz"
    assert wh.read("staging_events").schema.fieldNames() == STAGING_EVENTS.fieldNames()
    assert all(wh.read(t).count() == 0 for t in etl.STEPS)


def test_overwrite_runs_are_repeatable(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "ow")
    log, cat = edge_rows.play_log(spark), edge_rows.song_catalog(spark)
    assert _counts(etl.run_pipeline(wh, log, cat)) == EXPECTED
    first = sorted(tuple(r) for r in wh.read("songplays").collect())
    assert _counts(etl.run_pipeline(wh, log, cat)) == EXPECTED
    assert sorted(tuple(r) for r in wh.read("songplays").collect()) == first


def test_append_rerun_doubles_and_continues_ids(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "ap")
    log, cat = edge_rows.play_log(spark), edge_rows.song_catalog(spark)
    etl.run_pipeline(wh, log, cat, mode="append")
    counts = _counts(etl.run_pipeline(wh, log, cat, mode="append"))
    assert counts == {k: 2 * v for k, v in EXPECTED.items()}
    ids = sorted(r.songplay_id for r in wh.read("songplays").collect())
    assert ids == list(range(10))


def test_resume_after_stop(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "rs")
    log, cat = edge_rows.play_log(spark), edge_rows.song_catalog(spark)
    with pytest.raises(etl.PipelineStopped):
        etl.run_pipeline(wh, log, cat, run_id="r1", stop_after="songplays")
    # A step that died half-way leaves a partial table and no finished mark.
    wh.insert(spark.createDataFrame([], wh.schema_of("users")), "users")
    assert _counts(etl.run_pipeline(wh, log, cat, run_id="r1")) == EXPECTED
    assert sorted(r.songplay_id for r in wh.read("songplays").collect()) == [0, 1, 2, 3, 4]


def _daily_events():
    """Made-up deliveries over three days: a late record and a re-delivery."""
    evs = list(edge_rows.EVENTS)
    rows = edge_rows.log_rows(evs)
    days = ["2018-11-03", "2018-11-05", "2018-12-31"]
    out = []
    for i, r in enumerate(rows):
        day = days[0] if i < 4 else (days[1] if i < 8 else days[2])
        out.append(r[:-1] + (f"log_data/{day[:4]}/{day[5:7]}/{day}-events-0000.json",))
    out.append(rows[2][:-1] + ("log_data/2018/12/2018-12-31-events-0000.json",))
    return out


def test_daily_merge_equals_batch(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "dl")
    log = spark.createDataFrame(_daily_events(), edge_rows.PLAY_LOG_SCHEMA)
    cat = edge_rows.song_catalog(spark)
    counts = _counts(etl.incremental_daily_load(wh, log, cat, buckets=2))
    events, songs = stage_events(log), stage_songs(cat)
    batch = star.build_star(events, songs, buckets=2)
    for t in ("songplays", "users", "songs", "artists", "time"):
        cols = FACT_COLUMNS if t == "songplays" else batch[t].columns
        got = sorted((tuple(r) for r in wh.read(t).select(*cols).collect()), key=repr)
        want = sorted((tuple(r) for r in batch[t].select(*cols).collect()), key=repr)
        assert got == want, t
        assert counts[t] == len(want)
    ids = [r.songplay_id for r in wh.read("songplays").collect()]
    assert len(ids) == len(set(ids))
    again = _counts(etl.incremental_daily_load(wh, log, cat, buckets=2))
    assert again == counts


def test_daily_merge_takes_days_that_arrive_later(spark, scratch_dir):
    log, cat = spark.createDataFrame(_daily_events(), edge_rows.PLAY_LOG_SCHEMA), edge_rows.song_catalog(spark)
    whole = _wh(spark, scratch_dir, "whole")
    want = _counts(etl.incremental_daily_load(whole, log, cat, buckets=2))
    for name, first in (("grown", "2018-11-03"), ("gap", "2018-12-31")):
        wh = _wh(spark, scratch_dir, name)
        etl.incremental_daily_load(wh, log.where(log.log_file.contains(first)), cat, buckets=2)
        assert _counts(etl.incremental_daily_load(wh, log, cat, buckets=2)) == want
        for t, cols in (("songplays", FACT_COLUMNS), ("users", wh.schema_of("users").fieldNames())):
            got, expected = (sorted(map(tuple, w.read(t).select(*cols).collect()), key=repr) for w in (wh, whole))
            assert got == expected, (name, t)


def test_csv_keeps_texts_exactly(spark, scratch_dir):
    # Cities made up for the test.
    rows = [(" outer spaces ", 1), ("two\nlines", 2), ('a "quote"', 3), (None, 4)]
    path = os.path.join(scratch_dir, "exact")
    csv_export.export_csv(spark.createDataFrame(rows, "city string, n bigint"), path, header=["Place", "Count"])
    assert sorted(map(tuple, csv_export.read_csv(spark, path, "city string, n bigint").collect()), key=lambda r: r[1]) == rows
    files = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")]
    assert {open(f, encoding="utf-8").readline() for f in files} == {"Place,Count\n"}


def test_users_latest_does_not_depend_on_batches(spark, scratch_dir):
    log = spark.createDataFrame(_daily_events(), edge_rows.PLAY_LOG_SCHEMA)
    parts = [log.where("log_file LIKE '%2018-11%'"), log.where("log_file LIKE '%2018-12%'")]
    results = []
    for name, batches in (("one", [log]), ("two", parts), ("back", parts[::-1]), ("again", [log, parts[0]])):
        wh = _wh(spark, scratch_dir, f"latest_{name}")
        for batch in batches:
            table = behaviour.load_users_latest(wh, batch)
        results.append(sorted(map(tuple, table.collect())))
    assert results[0] and all(result == results[0] for result in results)


def test_csv_round_trip(spark, scratch_dir):
    # Cities made up for the test, with a comma, a quote and a NULL.
    rows = [('Dale, "Old" Town, ST', 3), ("Plain, ST", 2), (None, 0)]
    df = spark.createDataFrame(rows, "city string, listener_count bigint")
    path = os.path.join(scratch_dir, "report")
    csv_export.export_csv(df, path)
    csv_export.export_csv(df, path, single_file=True)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    text = open(os.path.join(path, files[0]), encoding="utf-8").read().splitlines()
    assert text[0] == "city,listener_count"
    assert '"Dale, ""Old"" Town, ST",3' in text
    assert '"Plain, ST",2' in text
    assert ",0" in text
    back = sorted((r.city or "", r.listener_count) for r in csv_export.read_csv(spark, path, "city string, listener_count bigint").collect())
    assert back == sorted((c or "", n) for c, n in rows)


def test_json_pipeline(spark, scratch_dir):
    wh = _wh(spark, scratch_dir, "js")
    keys = [f.name for f in STAGING_EVENTS.fields]
    lines = []
    for i, r in enumerate(edge_rows.log_rows()):
        doc = dict(zip(keys, r[:-1]))
        lines.append(("log_data/a.json", i + 1, json.dumps(doc)))
    lines.append(("log_data/a.json", 99, '{"artist": "truncated'))
    lines.append(("log_data/a.json", 100, "  "))
    ldf = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    mapping = spark.createDataFrame(
        [(i, k, f"$['{k}']") for i, k in enumerate(keys)], "position int, column_name string, json_path string"
    )
    songs = []
    for i, r in enumerate(edge_rows.catalog_rows()):
        names = ["num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location", "artist_name", "song_id", "title", "duration", "year"]
        songs.append((f"song_data/{i}.json", json.dumps(dict(zip(names, r)), indent=2)))
    songs.append(("song_data/bad.json", "{"))
    sdf = spark.createDataFrame(songs, "file_path string, content string")
    counts = _counts(etl.run_pipeline_from_json(wh, ldf, mapping, sdf, buckets=2))
    assert counts == {**EXPECTED, "quarantine_events": 1, "quarantine_songs": 1}
    assert wh.read("quarantine_events").select("line_no", "reason").collect()[0].asDict() == {
        "line_no": 99,
        "reason": "not_json",
    }


def test_level_history_merges_batches(spark, sf0001, scratch_dir):
    from pyspark.sql import functions as F

    from compare import assert_same_rows, rows_of_spark
    from starmart.plans import behaviour
    from starmart.sources import tables

    log = tables.play_log(spark, sf0001)
    wh = Warehouse(spark, root=os.path.join(scratch_dir, "hist"), staging="h_s", dwh="h_d")
    cut = log.agg(F.expr("percentile_approx(ts, 0.5)").alias("m")).first()["m"]
    behaviour.merge_level_history(wh, log.where(F.col("ts") <= cut))
    behaviour.merge_level_history(wh, log.where(F.col("ts") > cut))
    merged = behaviour.merge_level_history(wh, log)
    assert_same_rows(rows_of_spark(merged), rows_of_spark(behaviour.user_level_history(log)))


def test_daily_merge_survives_a_stop_at_any_write(spark, scratch_dir, monkeypatch):
    log, cat = spark.createDataFrame(_daily_events(), edge_rows.PLAY_LOG_SCHEMA), edge_rows.song_catalog(spark)
    events, songs = stage_events(log), stage_songs(cat)
    fact = star.songplay_rows(events, songs)
    want = {"songplays": fact, "time": star.build_time(fact), "users": star.build_users(events), "songs": star.build_songs(songs), "artists": star.build_artists(songs)}
    want = {table: sorted(map(str, rows.collect())) for table, rows in want.items()}
    insert, stop_at = Warehouse.insert, 4  # the writes before are songs, artists and the two empty tables
    while True:
        wh = _wh(spark, scratch_dir, f"stop{stop_at}")
        calls = []

        def stopping(self, *args, **kwargs):
            calls.append(args)
            if len(calls) > stop_at:
                raise RuntimeError("stopped")
            return insert(self, *args, **kwargs)

        monkeypatch.setattr(Warehouse, "insert", stopping)
        try:
            etl.incremental_daily_load(wh, log, cat, buckets=2)
            break
        except RuntimeError:
            monkeypatch.setattr(Warehouse, "insert", insert)
        etl.incremental_daily_load(wh, log, cat, buckets=2)
        got = {table: sorted(map(str, wh.read(table).drop("songplay_id").collect())) for table in want}
        assert got == want, stop_at
        stop_at += 1
    assert stop_at > 8


def test_users_latest_after_a_stop_between_its_writes(spark, scratch_dir, monkeypatch):
    log = spark.createDataFrame(_daily_events(), edge_rows.PLAY_LOG_SCHEMA)
    wh, write = _wh(spark, scratch_dir, "latest_stop"), Warehouse.write

    def stopping(self, df, table, mode="overwrite"):
        if table == "users_latest":
            raise RuntimeError("stopped")
        write(self, df, table, mode)

    monkeypatch.setattr(Warehouse, "write", stopping)
    with pytest.raises(RuntimeError):
        behaviour.load_users_latest(wh, log)
    monkeypatch.setattr(Warehouse, "write", write)
    want = behaviour.upsert_users_latest(log).drop("newest")
    for _ in range(2):
        assert sorted(map(str, behaviour.load_users_latest(wh, log).collect())) == sorted(map(str, want.collect()))
