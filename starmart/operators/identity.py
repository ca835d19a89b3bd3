"""Dense surrogate keys without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_identity(
    df: DataFrame,
    name: str,
    order_by: list[str],
    buckets: int,
    start: int | Column = 0,
    distinct: bool = False,
) -> DataFrame:
    """Number rows ``start``, ``start``+1, ... once each, deterministically.

    Rows are spread over ``buckets`` hash buckets of their ``order_by``
    columns; each bucket numbers its rows in ``order_by`` order (NULLs last)
    and adds the number of rows in all lower buckets. The per-bucket count
    table has at most ``buckets`` rows, which bounds the broadcast. The
    numbers depend only on the rows, never on input order or partitioning,
    and no task ever holds more than one bucket. With ``distinct``, of equal
    rows only one is numbered; they meet in their bucket, so the rows move once
    for both.
    """
    bucket = F.pmod(F.xxhash64(*order_by), F.lit(buckets)).alias("_bucket")
    keyed = df.select("*", bucket)
    if distinct:
        keyed = keyed.repartition("_bucket").distinct()
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    order = [F.col(c).asc_nulls_last() for c in order_by]
    numbered = keyed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = numbered.join(F.broadcast(offsets), "_bucket", "left").withColumn(
        name, (start_col + F.col("_offset") + F.col("_rn") - F.lit(1)).cast("long")
    )
    return out.select(name, *df.columns)
