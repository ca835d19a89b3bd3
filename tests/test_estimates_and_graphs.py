"""Approximate jobs within their error laws; graph jobs against direct computations."""

import math
import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.plans import approx
from starmart.sources import tables


@pytest.fixture(scope="module")
def con(sf0001):
    c = duckdb.connect()
    for t in ("play_log", "song_catalog"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf0001, t + '.parquet')}')")
    return c


def test_daily_listener_estimates_within_five_percent(spark, sf0001, con):
    est = {r.day: r for r in approx.approx_daily_listeners_job(spark, sf0001).collect()}
    exact = con.execute(
        """SELECT CAST(epoch_ms(ts) AS DATE), COUNT(DISTINCT CASE WHEN userId <> '' THEN userId END),
                  COUNT(DISTINCT sessionId) FROM play_log GROUP BY 1"""
    ).fetchall()
    assert len(exact) == len(est)
    for day, users, sessions in exact:
        assert abs(est[day].listeners_estimate - users) <= 0.05 * users
        assert abs(est[day].sessions_estimate - sessions) <= 0.05 * sessions


def test_session_length_quantiles_within_one_percent_rank(spark, sf0001, con):
    got = {r.level: r for r in approx.approx_session_length_quantiles_job(spark, sf0001).collect()}
    rows = con.execute(
        """SELECT arg_max(level, (ts, itemInSession)) AS level, (MAX(ts) - MIN(ts)) / 1000.0 AS len
           FROM play_log GROUP BY sessionId"""
    ).fetchall()
    by_level = defaultdict(list)
    for level, length in rows:
        by_level[level].append(length)
    for level, lengths in by_level.items():
        lengths.sort()
        n = len(lengths)
        assert got[level].sessions == n
        for q, v in ((0.5, got[level].p50), (0.9, got[level].p90), (0.99, got[level].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
            assert ranks, (level, q)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_sample_law_and_membership(spark, sf0001):
    log = tables.play_log(spark, sf0001)
    sample = approx.sample_plays_by_level(log, seed=3)
    again = approx.sample_plays_by_level(log, seed=3)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    pop = {r.level: r["count"] for r in log.where("page = 'NextSong'").groupBy("level").count().collect()}
    got = {r.level: r["count"] for r in sample.groupBy("level").count().collect()}
    for level, rate in approx.SAMPLE_RATES.items():
        n = pop.get(level, 0)
        assert abs(got.get(level, 0) - n * rate) <= 4 * math.sqrt(n * rate * (1 - rate)) + 1
    cols = sample.columns
    assert sample.join(log.select(*cols), cols, "left_anti").count() == 0


def _made_up_log(spark, users=240, seed=5):
    """Made-up listeners: those who later cancel see many adverts and give
    thumbs down; the others mostly play and give thumbs up."""
    import random

    import edge_rows

    rnd = random.Random(seed)
    rows = []
    for u in range(1, users + 1):
        churner = u % 4 == 0
        t = 1_700_000_000_000 + u * 1000
        pages = ["NextSong"] * 20 + (["Roll Advert"] * 8 + ["Thumbs Down"] * 6 if churner else ["Thumbs Up"] * 6)
        rnd.shuffle(pages)
        if churner:
            pages += ["Cancel", "Cancellation Confirmation"]
        for i, page in enumerate(pages):
            t += rnd.randint(1_000, 600_000)
            song = "Song" if page == "NextSong" else None
            rows.append(
                (song and "Artist", "Logged In", "F", "M", i, "L", 200.0 if song else None, "free", "Place, ST",
                 "PUT", page, 1.6e12, u, song, 200, t, '"agent"', str(u), "log_data/2023/11/2023-11-14-events-0000.json")
            )
    return spark.createDataFrame(rows, edge_rows.PLAY_LOG_SCHEMA)


def test_long_chain_is_one_component(spark):
    chain = [(min(i, i + 1) * 7919 % 601, (i + 1) * 7919 % 601) for i in range(600)]
    links = spark.createDataFrame(chain + [(1000, 1000), (2000, 2001), (None, 5)], "a long, b long")
    parts = {r.node: r.component for r in connected_components(links).collect()}
    assert {parts[i] for i in range(601)} == {0}
    assert (parts[1000], parts[2000], parts[2001]) == (1000, 2000, 2000) and len(parts) == 604
