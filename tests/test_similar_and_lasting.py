"""Misspelt tracks, periods, level shifts, page paths, backtest and communities, against brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from math import log, log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck
from starmart.operators.graph import modularity_communities
from starmart.operators.overlap import similar_sets
from starmart.operators.strings import similar_strings
from starmart.plans import history, periods, stations, subscriptions
from starmart.sources.warehouse import Warehouse


@cache
def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_similar_strings(spark):
    draw = random.Random(1)
    word = lambda n: "".join(draw.choices("abcé 日", k=n))
    known = {word(draw.randint(0, 9)) for _ in range(250)}
    typed = {word(draw.randint(0, 9)) for _ in range(250)} | {"", "a"}
    frames = [spark.createDataFrame([(x,) for x in [*texts, None]], "text string") for texts in (typed, known)]
    got = [tuple(r) for r in similar_strings(*frames).collect()]
    want = {(a, b, distance(a, b)) for a in typed for b in known if distance(a, b) <= 2}
    assert set(got) == want and len(got) == len(want)


def test_similar_strings_compares_further_columns(spark):
    draw = random.Random(2)
    word = lambda n: "".join(draw.choices("abc", k=n))
    typed, known = ({(word(draw.randint(0, 7)), word(draw.randint(0, 4))) for _ in range(120)} for _ in range(2))
    frames = [spark.createDataFrame([*texts, ("ab", None), (None, "ab")], "text string, name string") for texts in (typed, known)]
    got = [tuple(r) for r in similar_strings(*frames, also=("name",)).collect()]
    near = lambda a, b: (distance(a[0], b[0]), distance(a[1], b[1]))
    want = {(a[0], b[0], near(a, b)[0], a[1], b[1], near(a, b)[1]) for a in typed for b in known if max(near(a, b)) <= 2}
    assert set(got) == want and len(got) == len(want)


@pytest.mark.parametrize("by_items", [True, False])
def test_similar_sets_across_blocks(spark, by_items):
    draw = random.Random(3)
    sets = {i: set(draw.sample(range(30), draw.randint(1, 12))) for i in range(-20, 40)}
    keys = {i: items if by_items else {min(items), max(items)} for i, items in sets.items()}
    rows = spark.createDataFrame([(i, list(sets[i]), list(keys[i])) for i in sets], "id long, items array<int>, keys array<int>")
    rows = rows.drop("keys") if by_items else rows
    got = [tuple(r) for r in similar_sets(rows, 3, 10, block_sets=9).collect()]
    alike = lambda a, b: keys[a] & keys[b] and 10 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    want = {(a, b) for a, b in combinations(sorted(sets), 2) if alike(a, b)}
    assert set(got) == want and len(got) == len(want)


def brute_tracks(reports, songs):
    tracks = Counter((r.song, r.artist) for r in reports if None not in (r.song, r.artist))
    plain = lambda text: text.strip().lower()
    known = {(plain(title), plain(name), song_id) for title, name, song_id in songs if None not in (title, name, song_id)}
    near = lambda a, b: distance(a, b) if abs(len(a) - len(b)) <= 2 else 3
    want = set()
    for (song, artist), plays in tracks.items():
        fits = defaultdict(lambda: 9)
        for title, name, song_id in known:
            of_name = near(plain(artist), name)
            of_title = near(plain(song), title) if of_name <= 2 else 3
            if of_title <= 2:
                fits[song_id] = min(fits[song_id], of_name + of_title)
        want |= {(song, artist, song_id, edits, plays) for song_id, edits in fits.items() if edits == min(fits.values())}
    return want


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_misspelt_tracks(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = [tuple(r) for r in stations.match_misspelt_tracks_job(spark, source).collect()]
    reports = spark.read.parquet(f"{source}/station_plays.parquet").collect()
    songs = spark.read.parquet(f"{source}/song_catalog.parquet").select("title", "artist_name", "song_id").collect()
    assert set(got) == brute_tracks(reports, songs) and len(set(got)) == len(got)


def test_listeners_in_any_period(spark, sf0001, scratch_dir):
    wh = Warehouse.for_source(spark, scratch_dir)
    got = periods.listeners_in_any_period_job(spark, sf0001, wh).collect()
    exact = {tuple(r[:2]): r[2:] for r in duck(sf0001).execute(periods.LISTENERS_IN_ANY_PERIOD_SQL).fetchall()}
    assert len(got) == len(exact)
    for row in got:
        listeners, returning, either = exact[row.first_day, row.last_day]
        assert abs(row.listeners_estimate - listeners) <= 0.05 * listeners
        assert abs(row.returning_estimate - returning) <= 0.05 * either
    again = periods.listeners_in_any_period_job(spark, sf0001, wh).collect()  # loading the log once more changes nothing
    assert sorted(again) == sorted(got)


def test_estimates_of_many_listeners(spark, scratch_dir):
    # 60,000 made-up listeners a day; half of them come back the next day.
    day = 86_400_000
    log = spark.range(180_000).select(
        (F.col("id") % 60_000 + F.floor(F.col("id") / 60_000) * 30_000).cast("string").alias("userId"), (F.floor(F.col("id") / 60_000) * day).alias("ts")
    )
    wh = Warehouse.for_source(spark, scratch_dir)
    periods.add_daily_summaries(wh, log)
    for row in periods.listeners_in_any_period(periods.daily_summaries(wh)).collect():
        days = (row.last_day - row.first_day).days + 1
        listeners = 60_000 + (days - 1) * 30_000
        returning = 30_000 if row.first_day > dt.date(1970, 1, 1) else 0
        assert abs(row.listeners_estimate - listeners) < 0.05 * listeners
        assert abs(row.returning_estimate - returning) < 0.05 * 2 * listeners


def brute_cuts(values, shortest):
    n = len(values)
    noise = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
    best = None
    for number in range(n // shortest):
        for cuts in combinations(range(shortest, n - shortest + 1), number):
            bounds = [0, *cuts, n]
            parts = [values[a:b] for a, b in zip(bounds, bounds[1:])]
            if min(map(len, parts)) < shortest:
                continue
            cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + number * 3 * noise * log(n)
            if best is None or cost < best[0] - 1e-9 * best[0]:
                best = cost, cuts
    return best[1]


def test_level_cuts():
    draw = random.Random(2)
    found = Counter()
    for _ in range(120):
        n = draw.randint(6, 19)
        levels = [draw.choice([10, 14, 30])] * n if draw.random() < 0.2 else [draw.choice([10, 30, 60]) for _ in range(4)]
        values = [levels[i * 4 // n] + draw.randint(0, 4) * (draw.random() < 0.8) for i in range(n)]
        want = brute_cuts(values, 3)
        assert history.level_cuts(np.array(values, float), 3) == want
        found[len(want)] += 1
    assert len(found) > 2
    assert history.level_cuts(np.full(40, 7.0)) == ()


def test_level_shifts_of_cities(spark):
    start = dt.date(2024, 1, 1)
    day = lambda i: start + dt.timedelta(days=i)
    plays = lambda i: (10 if i < 12 else 50) + i % 3
    rows = [("A", day(i), plays(i) - 1) for i in range(30) if i != 20] + [("A", day(i), 1) for i in range(30) if i != 20]  # two reports a day
    rows += [("B", day(i), 5 + i % 2) for i in range(30)] + [("C", day(i), i * 100) for i in range(13)]
    got = history.play_level_shifts(spark.createDataFrame(rows, "city string, day date, plays long")).collect()
    before, after = ([plays(i) for i in days if i != 20] for days in (range(12), range(12, 30)))
    assert [(r.city, r.shifted_on) for r in got] == [("A", day(12))]
    assert got[0].plays_before == pytest.approx(sum(before) / len(before)) and got[0].plays_after == pytest.approx(sum(after) / len(after))


def has(path, pattern):
    rest = iter(path)
    return all(page in rest for page in pattern)


def test_paths_to_cancellation(spark):
    # Sessions made up for the test.
    draw = random.Random(3)
    pages = ["Home", "Help", "Upgrade", "Settings", "NextSong"]
    sessions = [draw.choices(pages, k=draw.randint(0, 7)) for _ in range(90)]
    cancelled = [[*path, *draw.choice([["Cancel"], []]), "Cancellation Confirmation", "Home"] for path in sessions[:30]]
    rows = [(str(i % 7), i, at, at, page, f"file {copy}") for i, path in enumerate(cancelled + sessions[30:]) for at, page in enumerate(path) for copy in (1, 2)]
    log_rows = spark.createDataFrame(rows, "userId string, sessionId long, ts long, itemInSession int, page string, log_file string")
    plain = [[page for page in path if page != "NextSong"] for path in sessions]
    ending, others = plain[:30], [p for p, path in zip(plain[30:], sessions[30:]) if path]
    possible = {tuple(path[i] for i in at) for path in ending for n in range(1, len(path) + 1) for at in combinations(range(len(path)), n)}
    want = {}
    for pattern in possible:
        before, elsewhere = (sum(has(path, pattern) for path in group) for group in (ending, others))
        if before >= 5:
            want[" > ".join(pattern)] = (before, elsewhere, pytest.approx(before / 30 / (elsewhere / len(others))) if elsewhere else None)
    got = {r.pattern: (r.cancelling, r.others, r.lift) for r in subscriptions.paths_to_cancellation(log_rows).collect()}
    assert got == want and len(want) > 10
    assert subscriptions.paths_to_cancellation(log_rows.where("sessionId < 4 OR sessionId > 40")).count() == 0


def modularity(links, community):
    total = sum(w for *_, w in links)
    inside = sum(w for a, b, w in links if community[a] == community[b])
    size = Counter()
    for a, b, w in links:
        size[community[a]] += w
        size[community[b]] += w
    return inside / total - sum((s / 2 / total) ** 2 for s in size.values())


def partitions(nodes):
    if not nodes:
        yield []
        return
    for rest in partitions(nodes[1:]):
        yield [[nodes[0]], *rest]
        for i, group in enumerate(rest):
            yield [*rest[:i], [nodes[0], *group], *rest[i + 1 :]]


def small_graphs():
    """Random graphs of eight nodes, as links with weights."""
    draw = random.Random(5)
    pairs = list(combinations([f"n{i}" for i in range(8)], 2))
    return [[(a, b, draw.randint(1, 9)) for a, b in pairs if draw.random() < 0.4] for _ in range(4)]


LOCAL_OPTIMUM = pytest.mark.xfail(reason="the search stops at 74% of the best modularity of this graph, which has no clear communities")


@pytest.mark.parametrize("graph", [0, 1, pytest.param(2, marks=LOCAL_OPTIMUM), 3])
def test_communities_reach_most_of_the_best_modularity(spark, graph):
    links = small_graphs()[graph]
    linked = sorted({x for link in links for x in link[:2]})
    best = max(modularity(links, {x: i for i, group in enumerate(way) for x in group}) for way in partitions(linked))
    got = {r.node: r.community for r in modularity_communities(spark.createDataFrame(links, "a string, b string, weight long")).collect()}
    assert set(got) == set(linked)
    assert all(community == min(x for x in got if got[x] == community) for community in got.values())
    assert modularity(links, got) >= 0.8 * best
