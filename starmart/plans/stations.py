"""Catalogue songs of tracks that partner stations typed by hand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.strings import EDITS, similar_strings
from starmart.session import saved
from starmart.sources import tables


def _typed(text: Column) -> Column:
    """Text without regard to letter case and white space at either end."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def match_misspelt_tracks(reports: DataFrame, catalog: DataFrame, edits: int = EDITS) -> DataFrame:
    """The catalogue songs closest to each typed track.

    ``reports`` holds song and artist as typed, one row per play. A song fits
    if at most ``edits`` typing errors lie in its title and as many in its
    artist's name. Of the songs that fit a track, those with the fewest errors
    in all are returned, each with the track's number of plays.

    Titles and artists' names are compared in one step. Many artists have short
    names, which are few edits from each other, so pairs of names alone would
    be far more than the tracks.
    """
    tracks = reports.where(F.col("song").isNotNull() & F.col("artist").isNotNull()).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    tracks = saved(tracks.withColumns({"_song": _typed(F.col("song")), "_artist": _typed(F.col("artist"))}), "typed-tracks")
    songs = catalog.where(F.col("song_id").isNotNull()).select("song_id", _typed(F.col("title")).alias("_title"), _typed(F.col("artist_name")).alias("_name"))
    songs = saved(songs.distinct(), "catalogue-names")
    pairs = similar_strings(
        tracks.select(F.col("_song").alias("text"), F.col("_artist").alias("artist")),
        songs.select(F.col("_title").alias("text"), F.col("_name").alias("artist")),
        edits=edits,
        also=("artist",),
    ).select(
        F.col("typed").alias("_song"),
        F.col("typed_artist").alias("_artist"),
        F.col("known").alias("_title"),
        F.col("known_artist").alias("_name"),
        (F.col("edits") + F.col("edits_artist")).alias("_edits"),
    )
    fitting = (
        tracks.join(pairs, ["_song", "_artist"])
        .join(songs, ["_title", "_name"])
        .groupBy("song", "artist", "song_id", "plays")
        .agg(F.min("_edits").alias("edits"))
    )
    fewest = F.min("edits").over(Window.partitionBy("song", "artist"))
    return fitting.withColumn("_fewest", fewest).where("edits = _fewest").select("song", "artist", "song_id", "edits", "plays")


def match_misspelt_tracks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songs of the catalogue for every track that the stations reported."""
    return match_misspelt_tracks(tables.read_raw(spark, source_dir, "station_plays"), tables.song_catalog(spark, source_dir))
