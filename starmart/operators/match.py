"""Matching play events to catalogue songs (the fact build's join)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Event columns and the catalogue columns they must equal, exactly.
MATCH_KEYS = [("song", "title"), ("artist", "artist_name"), ("length", "duration")]


def match_songs(events: DataFrame, songs: DataFrame, song_columns=("song_id", "artist_id")) -> DataFrame:
    """Inner equi-join of events and catalogue records on title, artist, length.

    Text and length must be exactly equal (case, spaces and every digit
    count); a NULL key never matches. Every matching pair is kept, so repeated
    records on either side multiply rows.

    No broadcast hint is given: the catalogue grows with the data, so Spark
    chooses the strategy from sizes and adaptive execution splits a skewed
    (hot-track) partition of the join.
    """
    keep = list(dict.fromkeys([*song_columns, *(s for _, s in MATCH_KEYS)]))
    cat = songs.select(*keep)
    cond = [events[e] == cat[s] for e, s in MATCH_KEYS]
    return events.join(cat, cond, "inner")


def match_flags(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Per distinct play, whether it matches and how many song ids it hits.

    Adds ``matched_ids`` (distinct non-null song ids among matching catalogue
    rows) and ``matched`` (at least one matching catalogue row). The
    catalogue side is first reduced to distinct match keys with their song
    ids, so repeated catalogue rows do not multiply the plays.
    """
    keys = [s for _, s in MATCH_KEYS]
    per_key = songs.where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    ).groupBy(*keys).agg(F.count_distinct("song_id").alias("matched_ids"))
    cond = [plays[e] == per_key[s] for e, s in MATCH_KEYS]
    joined = plays.join(per_key, cond, "left")
    return joined.select(
        *[plays[c] for c in plays.columns],
        F.coalesce(per_key["matched_ids"], F.lit(0)).alias("matched_ids"),
        per_key["title"].isNotNull().alias("matched"),
    )
