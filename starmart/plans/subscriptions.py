"""How long paid subscriptions last, and which paths through the app lead to a cancellation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.ordered import previous_value
from starmart.operators.records import PLAY_PAGE, distinct_records
from starmart.session import saved
from starmart.sources import tables

DAY_MS = 86_400_000
STARTS = ("Submit Upgrade",)
ENDS = ("Submit Downgrade", "Cancellation Confirmation")


def subscriptions(log: DataFrame) -> DataFrame:
    """Paid subscriptions that began within the log: userId, started, ended (NULL if still running).

    An upgrade starts one unless one is running, and the listener's next
    downgrade or cancellation ends it. Within a millisecond, ends come first.
    """
    steps = log.where((F.col("userId") != "") & F.col("page").isin(*STARTS, *ENDS))
    steps = steps.select("userId", "ts", F.col("page").isin(*STARTS).cast("int").alias("start")).distinct()
    order = ["ts", "start"]
    steps = previous_value(steps, ["userId"], order, ["start"], chunk_ms=DAY_MS)
    steps = previous_value(steps, ["userId"], order, ["ts"], where=F.col("start") == 0, reverse=True, prefix="end_", chunk_ms=DAY_MS)
    begins = (F.col("start") == 1) & (F.coalesce("prev_start", F.lit(0)) == 0)
    return steps.where(begins).select("userId", F.col("ts").alias("started"), F.col("end_ts").alias("ended"))


def subscription_survival(log: DataFrame) -> DataFrame:
    """The share of subscriptions that last longer than each number of days (Kaplan-Meier).

    Subscriptions still running at the end of the log count as at risk up to
    then, and never as ended.
    """
    log_end = log.where(F.col("userId") != "").agg(F.max("ts").alias("log_end"))
    lasting = subscriptions(log).join(F.broadcast(log_end))
    days = F.floor((F.coalesce("ended", "log_end") - F.col("started")) / DAY_MS).cast("int")
    per_days = lasting.groupBy(days.alias("days")).agg(F.count("ended").alias("ended"), F.count(F.when(F.col("ended").isNull(), 1)).alias("still_running"))
    # One row per number of days that occurs, so the windows below are as long as the log has days.
    from_here = Window.orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    up_to_here = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_days.withColumn("at_risk", F.sum(F.col("ended") + F.col("still_running")).over(from_here))
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(up_to_here)
    return at_risk.select("days", "at_risk", "ended", "still_running", survival.alias("survival"))


# -- paths to a cancellation -------------------------------------------------------------

CONFIRMED = "Cancellation Confirmation"
CANCEL_PAGES = ("Cancel", CONFIRMED)
# Cancelling sessions that must have a pattern: this many and this share of them.
MIN_SESSIONS = 5
MIN_SHARE = 0.05


def session_paths(log: DataFrame) -> DataFrame:
    """Each session's path through the app: its pages in order, without plays.

    Returns ``path`` and ``cancelling``. The path of a session with a confirmed
    cancellation stops before its first cancellation page.
    """
    records = distinct_records(log.where(F.col("userId") != ""))
    steps = F.sort_array(F.collect_list(F.struct("ts", "itemInSession", "page")))
    sessions = records.groupBy("userId", "sessionId").agg(F.transform(steps, lambda step: step["page"]).alias("pages"))
    pages = F.filter("pages", lambda page: page != PLAY_PAGE)
    cancelling = F.array_contains("pages", CONFIRMED)
    stops = F.array_compact(F.transform(F.array(*map(F.lit, CANCEL_PAGES)), lambda page: F.nullif(F.array_position(pages, page), F.lit(0))))
    before = F.slice(pages, F.lit(1), F.array_min(stops).cast("int") - 1)
    return sessions.select(F.when(cancelling, before).otherwise(pages).alias("path"), cancelling.alias("cancelling"))


def _tree(patterns: list[list[str]]) -> dict:
    """Patterns as a tree of pages; a part of a frequent pattern is frequent too, so every node is one."""
    tree: dict = {}
    for pattern in patterns:
        node = tree
        for page in pattern:
            node = node.setdefault(page, {})
    return tree


def _patterns_in(path: list[str], tree: dict, start: int = 0, before: str = "") -> Iterator[str]:
    """The patterns of the tree that a path has, other pages in between or not."""
    for page, below in tree.items():
        if page in path[start:]:
            pattern = before + page
            yield pattern
            yield from _patterns_in(path, below, path.index(page, start) + 1, pattern + " > ")


def paths_to_cancellation(log: DataFrame, min_sessions: int = MIN_SESSIONS, min_share: float = MIN_SHARE) -> DataFrame:
    """Page sequences that often precede a cancellation, beside how common they are elsewhere.

    The patterns are mined from the cancelling sessions. As each is in a fixed
    share of these, their number follows how people move through the app, not
    the size of the log, and all of them are sent along to the tasks that count
    them in the other sessions.
    """
    spark = log.sparkSession
    paths = saved(session_paths(log), "session-paths")
    totals = {row["cancelling"]: row["count"] for row in paths.groupBy("cancelling").count().collect()}
    cancelling, others = totals.get(True, 0), totals.get(False, 0)
    needed = max(min_sessions, ceil(min_share * cancelling))
    schema = "pattern string, cancelling long"
    if needed > cancelling:
        frequent = []
    else:
        sequences = paths.where("cancelling").select(F.transform("path", lambda page: F.array(page)).alias("sequence"))
        miner = PrefixSpan(minSupport=(needed - 0.5) / cancelling, maxPatternLength=2**31 - 1, sequenceCol="sequence")
        found = miner.findFrequentSequentialPatterns(sequences)
        frequent = [([page for step in row["sequence"] for page in step], row["freq"]) for row in found.collect()]
    tree = _tree([pattern for pattern, _ in frequent])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for path in batch["path"]:
                counts.update(_patterns_in(list(path), tree))
        yield pd.DataFrame(counts.items(), columns=["pattern", "others"])

    elsewhere = paths.where("NOT cancelling").select("path").mapInPandas(count, "pattern string, others long").groupBy("pattern").agg(F.sum("others").alias("others"))
    patterns = spark.createDataFrame([(" > ".join(pattern), freq) for pattern, freq in frequent], schema)
    lift = (F.col("cancelling") / F.lit(cancelling)) / (F.nullif(F.col("others"), F.lit(0)) / F.lit(others))
    return patterns.join(elsewhere, "pattern", "left").fillna(0, ["others"]).select("pattern", "cancelling", "others", lift.alias("lift"))


# -- jobs --------------------------------------------------------------------------------


def subscription_survival_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return subscription_survival(tables.play_log(spark, source_dir))


def paths_to_cancellation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return paths_to_cancellation(tables.play_log(spark, source_dir))


SUBSCRIPTION_SURVIVAL_SQL = """
WITH e AS (
  SELECT DISTINCT userId, ts, CASE WHEN page = 'Submit Upgrade' THEN 1 ELSE 0 END AS start
  FROM play_log WHERE userId <> '' AND page IN ('Submit Upgrade', 'Submit Downgrade', 'Cancellation Confirmation')),
o AS (SELECT *, LAG(start, 1, 0) OVER (PARTITION BY userId ORDER BY ts, start) AS before FROM e),
s AS (SELECT a.userId, a.ts, (SELECT MIN(b.ts) FROM e b WHERE b.userId = a.userId AND b.start = 0 AND b.ts > a.ts) AS ended
      FROM o a WHERE start = 1 AND before = 0),
d AS (SELECT CAST((COALESCE(ended, (SELECT MAX(ts) FROM play_log WHERE userId <> '')) - ts) // 86400000 AS INTEGER) AS days, ended FROM s),
g AS (SELECT days, COUNT(ended) AS ended, COUNT(*) - COUNT(ended) AS still_running FROM d GROUP BY days),
r AS (SELECT *, CAST(SUM(ended + still_running) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk FROM g)
SELECT days, at_risk, ended, still_running, product(1 - ended / at_risk) OVER (ORDER BY days) AS survival FROM r"""
