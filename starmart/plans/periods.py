"""Distinct listeners of any period, from one small sketch per day.

A sketch of a day's listeners can be united with those of other days and
intersected with those of another period, so questions about any range of
days are answered without reading the log again. Uniting a sketch with itself
changes nothing: records delivered twice, or loaded twice, do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.time import utc_date
from starmart.session import saved
from starmart.sources import tables
from starmart.sources.warehouse import Warehouse

SUMMARIES = "listeners_by_day"
# Base-2 logarithm of the entries of a sketch: 32,768, an error of about 0.6%. Smaller sets are counted exactly.
ENTRIES = 15


def add_daily_summaries(wh: Warehouse, log: DataFrame) -> None:
    """Store a sketch of the listeners of every day in ``log``, beside those stored before."""
    daily = log.where(F.col("userId") != "").groupBy(utc_date("ts").alias("day")).agg(F.theta_sketch_agg("userId", ENTRIES).alias("listeners"))
    daily.write.mode("append").parquet(wh.path(SUMMARIES))


def daily_summaries(wh: Warehouse) -> DataFrame:
    """One sketch per day, united from all loads that brought records of that day."""
    stored = wh.spark.read.parquet(wh.path(SUMMARIES))
    return stored.groupBy("day").agg(F.theta_union_agg("listeners", ENTRIES).alias("listeners"))


def listeners_in_any_period(summaries: DataFrame) -> DataFrame:
    """Listeners of every period between two days with records, and how many came back.

    ``summaries`` comes from :func:`daily_summaries`. Returning listeners are
    those who were also there in the equally long period right before.
    """
    days = summaries.select(F.col("day").alias("last_day"), "listeners")
    first_days = summaries.select(F.col("day").alias("first_day"))
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    united = F.theta_union_agg("listeners", ENTRIES).over(so_far)
    periods = first_days.join(days, F.col("first_day") <= F.col("last_day")).select("first_day", "last_day", united.alias("listeners"))
    periods = saved(periods, "periods")

    # The days with records around each period's predecessor: the first one in it and the last one in it.
    length = F.datediff("last_day", "first_day") + 1
    wanted = periods.select("first_day", "last_day", F.date_sub("first_day", length).alias("_from"), F.date_sub("first_day", 1).alias("_to"))
    day = first_days.select(F.col("first_day").alias("_day"))
    inside = wanted.join(F.broadcast(day), F.col("_day").between(F.col("_from"), F.col("_to")))
    before = inside.groupBy("first_day", "last_day").agg(F.min("_day").alias("_first"), F.max("_day").alias("_last"))
    earlier = periods.select(F.col("first_day").alias("_first"), F.col("last_day").alias("_last"), F.col("listeners").alias("_earlier"))
    both = periods.join(before.join(earlier, ["_first", "_last"]), ["first_day", "last_day"], "left")
    returning = F.theta_sketch_estimate(F.theta_intersection("listeners", "_earlier"))
    return both.select(
        "first_day",
        "last_day",
        F.theta_sketch_estimate("listeners").alias("listeners_estimate"),
        F.coalesce(returning, F.lit(0)).cast("long").alias("returning_estimate"),
    )


def listeners_in_any_period_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the summaries of the whole log and answer all periods from them."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    add_daily_summaries(wh, tables.play_log(spark, source_dir))
    return listeners_in_any_period(daily_summaries(wh))


# The exact numbers that the estimates approximate.
LISTENERS_IN_ANY_PERIOD_SQL = """
WITH d AS (SELECT DISTINCT userId, CAST(epoch_ms(ts) AS DATE) AS day FROM play_log WHERE userId <> ''),
p AS (SELECT a.day AS first_day, b.day AS last_day FROM (SELECT DISTINCT day FROM d) a JOIN (SELECT DISTINCT day FROM d) b ON a.day <= b.day),
u AS (SELECT first_day, last_day, userId, BOOL_OR(day >= first_day) AS now, BOOL_OR(day < first_day) AS before
      FROM p JOIN d ON day BETWEEN first_day - (last_day - first_day + 1)::INTEGER AND last_day GROUP BY ALL)
SELECT first_day, last_day, COUNT(CASE WHEN now THEN 1 END) AS listeners,
       COUNT(CASE WHEN now AND before THEN 1 END) AS returning_listeners, COUNT(*) AS in_either
FROM u GROUP BY ALL"""
