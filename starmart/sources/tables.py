"""Reading the raw input tables, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("play_log", "song_catalog", "log_lines", "song_files", "log_jsonpaths")


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; column pruning and filters push down."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def play_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "play_log")


def song_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "song_catalog")


def log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "log_lines")


def song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "song_files")


def log_jsonpaths(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "log_jsonpaths")
