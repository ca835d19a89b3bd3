"""Cheap estimates and samples for exploratory analysis and dashboards.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles Greenwald-Khanna summaries (``percentile_approx``); both merge
partial states across tasks, so memory stays bounded per task whatever the
data size. The heavy-hitters list is an exact grouped count, combined on
the map side, followed by a bounded top-k: every task keeps only its best
``k`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.time import utc_date
from starmart.sources import tables

# Relative standard deviation of the distinct-count sketches; 1% keeps every
# estimate well inside a 5% error band.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_daily_listeners(log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct listeners and sessions per UTC day."""
    uid = F.when(F.col("userId") != "", F.col("userId"))
    return log.groupBy(utc_date("ts").alias("day")).agg(
        F.approx_count_distinct(uid, rsd).alias("listeners_estimate"),
        F.approx_count_distinct("sessionId", rsd).alias("sessions_estimate"),
    )


def approx_session_length_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile session length per level."""
    sessions = log.groupBy("sessionId").agg(
        ((F.max("ts") - F.min("ts")) / F.lit(1000.0)).alias("length"),
        F.max_by("level", F.struct("ts", "itemInSession")).alias("level"),
    )
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return sessions.groupBy("level").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q")).select(
        "level",
        "sessions",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_top_songs(log: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most played (song, artist) tracks with their play counts."""
    p = log.where((F.col("page") == "NextSong") & F.col("song").isNotNull())
    counts = p.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays_estimate"))
    return counts.orderBy(F.desc("plays_estimate"), F.asc("song"), F.asc_nulls_first("artist")).limit(k)


SAMPLE_RATES = {"free": 0.01, "paid": 0.05}


def sample_plays_by_level(log: DataFrame, rates: dict | None = None, seed: int = 42) -> DataFrame:
    """Stratified Bernoulli sample of play records by subscription level.

    Each row is kept independently with its level's rate; levels without a
    rate are never kept. The same seed over the same input gives the same
    sample.
    """
    p = log.where(F.col("page") == "NextSong").select(
        "sessionId", "itemInSession", "ts", "userId", "level", "song", "artist", "length"
    )
    return p.sampleBy("level", fractions=rates or SAMPLE_RATES, seed=seed)


def approx_daily_listeners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_listeners(tables.play_log(spark, source_dir))


def approx_session_length_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_session_length_quantiles(tables.play_log(spark, source_dir))


def approx_top_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_songs(tables.play_log(spark, source_dir))


def sample_plays_by_level_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sample_plays_by_level(tables.play_log(spark, source_dir))


APPROX_TOP_SONGS_SQL = """
SELECT song, artist, COUNT(*) AS plays_estimate
FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL
GROUP BY song, artist
ORDER BY plays_estimate DESC, song, artist NULLS FIRST
LIMIT 50"""
