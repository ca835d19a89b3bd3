"""Delivered log records: identity, re-deliveries and the plays among them.

A *record* is a log row's values in every column except ``log_file``, which
only names the delivery. Re-delivered records are equal records in the same
or another file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"
DELIVERY_COLUMN = "log_file"


def record_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != DELIVERY_COLUMN]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per distinct record, ``log_file`` dropped; NULLs compare equal.

    Spark's distinct combines partially on the map side, so re-deliveries
    collapse before the shuffle and a hot record never lands whole on one
    task.
    """
    return df.select(*record_columns(df)).distinct()


def record_key(df: DataFrame, cols: list[str] | None = None):
    """A compact 128-bit identity of a record: two 64-bit hashes.

    Both hashes also cover which columns are NULL, so records that differ
    only in where their NULLs sit never share a key. State keyed by this pair
    is a small fraction of the record's size, and with 128 bits an
    accidental collision is negligible even over hundreds of billions of
    records.
    """
    cols = cols or record_columns(df)
    nulls = F.concat_ws("", *[F.col(c).isNull().cast("int").cast("string") for c in cols])
    return (
        F.xxhash64(nulls, *[F.col(c) for c in cols]).alias("_rk1"),
        F.xxhash64(F.lit("second"), nulls, *[F.col(c) for c in cols]).alias("_rk2"),
    )


def first_deliveries(df: DataFrame) -> DataFrame:
    """One row per distinct record with the smallest ``log_file`` it came in.

    File names sort by delivery date, so the smallest is the first delivery.
    """
    cols = record_columns(df)
    return df.groupBy(*cols).agg(F.min(DELIVERY_COLUMN).alias(DELIVERY_COLUMN)).select(
        *df.columns
    )


def plays(df: DataFrame) -> DataFrame:
    """Rows of the play page; NULL pages never pass."""
    return df.where(F.col("page") == F.lit(PLAY_PAGE))


def delivery_date(log_file=None):
    """The YYYY-MM-DD date in a log file's name."""
    name = F.col(DELIVERY_COLUMN) if log_file is None else log_file
    return F.to_date(F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})", 1))
