"""Lasting changes in the daily plays of cities."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources import tables

# Days that a level lasts at least, and what a cut costs in multiples of the noise times ln(days).
SHORTEST = 7
CUT_COST = 3.0
# Costs this close to each other, relative to their size, are equal.
EQUAL = 1e-9

SHIFTS = "city string, shifted_on date, plays_before double, plays_after double"


def level_cuts(values: np.ndarray, shortest: int = SHORTEST) -> tuple[int, ...]:
    """Where to cut a series into stretches of one level each, at the lowest total cost.

    A stretch costs the squared differences from its mean. Each cut costs
    ``CUT_COST`` times the noise, half the mean squared difference between
    neighbours, times ln(n). At equal cost, fewer cuts win, then earlier ones.
    Takes time that grows with the square of the series' length.
    """
    n = len(values)
    if n < 2 * shortest:
        return ()
    values = values - values[0]
    penalty = CUT_COST * np.mean(np.diff(values) ** 2) / 2 * log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = -penalty  # the first stretch has no cut before it
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        inside = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        totals = cost[start] + penalty + np.maximum(inside, 0)
        lowest = totals.min()
        equal = np.flatnonzero(totals <= lowest + EQUAL * abs(lowest))
        ways = [(*cuts[i], int(i)) if i else () for i in equal]
        best = min(range(len(ways)), key=lambda k: (len(ways[k]), ways[k]))
        cost[end], cuts[end] = totals[equal[best]], ways[best]
    return cuts[n]


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    """The cuts of one city's series, with the level on either side."""
    series = series.sort_values("day")
    plays = series["plays"].to_numpy(float)
    cuts = level_cuts(plays)
    bounds = [0, *cuts, len(plays)]
    levels = [plays[start:end].mean() for start, end in zip(bounds, bounds[1:], strict=False)] if len(plays) else []
    rows = [(series["city"].iloc[0], series["day"].iloc[cut], levels[k], levels[k + 1]) for k, cut in enumerate(cuts)]
    return pd.DataFrame(rows, columns=["city", "shifted_on", "plays_before", "plays_after"])


def play_level_shifts(history: DataFrame) -> DataFrame:
    """The days on which a city's daily plays rose or fell for good.

    ``history`` holds city, day and plays; several rows of a city and day are
    added up first, so what one task gets is a city's days, however many
    reports they came in. Days without a report are skipped.
    """
    days = history.groupBy("city", "day").agg(F.sum("plays").alias("plays"))
    return days.groupBy("city").applyInPandas(_shifts, SHIFTS)


def play_level_shifts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return play_level_shifts(tables.read_raw(spark, source_dir, "city_history"))
