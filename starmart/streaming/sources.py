"""Streaming sources: delivered log files and raw log text landing in folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema of a delivered log record as it lands (the play_log table's types).
DELIVERED_LOG = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("log_file", T.StringType()),
    ]
)


def delivered_log_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Delivered log records from Parquet files landing under ``landing``.

    Files are taken oldest first; with ``max_files_per_trigger`` = 1 every
    micro-batch holds exactly one delivery, so arrival order is delivery
    order.
    """
    r = spark.readStream.schema(DELIVERED_LOG).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(landing)


def raw_log_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of raw log files landing under ``landing``: (file_path, line_no, line).

    Each file is read whole and split into numbered lines, so line numbers
    are exact whatever the file size.
    """
    r = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    files = r.text(landing, wholetext=True).select(F.col("_metadata.file_path").alias("file_path"), "value")
    return files.select("file_path", F.posexplode(F.split("value", "\n")).alias("pos", "line")).select(
        "file_path", (F.col("pos") + 1).cast("int").alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line")
    )
