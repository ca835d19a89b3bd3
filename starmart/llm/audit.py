"""How quality filters overlap, and what each removes in every order of applying them.

Every document is checked once against all filters. Documents of one part that
fail the same filters fall into one cell, so 32 cells hold all that five
filters do to a part. A walk through all subsets of filters in Gray-code order
switches one filter on or off at a time and keeps two things up to date: how
many active filters each cell fails, and how many documents survive. From the
survivors of the 32 subsets, every step of every order is a difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.words import UPPER, documents
from starmart.sources.tables import read_raw

# The filters on a text alone, one bit each, then the one on copies.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT = 65  # distinct words in 100 words
MAX_UPPER = 5  # capital letters A-Z in 100 characters
SYMBOLS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")

REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: str | None) -> int:
    """The filters that a text fails by itself, as bits.

    A: fewer than ``MIN_WORDS`` words. B: words repeat too often. C: too many
    capital letters. D: holds one of ``SYMBOLS``. NULL counts as empty.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, UPPER.encode()))
    fails = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT * len(words),
        100 * capitals > MAX_UPPER * len(text),
        len(data.translate(None, SYMBOLS)) < len(data),
    )
    return sum(1 << bit for bit, failed in enumerate(fails) if failed)


def _failures(text: Column) -> Column:
    return F.pandas_udf(lambda texts: pd.Series([text_failures(text) for text in texts], dtype="int32"), "int")(text)


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part and by the filters they fail.

    ``docs`` holds doc_id, text and source, ``labels`` doc_id, quality and
    toxic; a document without labels is neither good nor toxic. Returns part
    (the source, '' for NULL), fails (bits), docs, good and toxic.

    Filter E fails every document whose text a smaller doc_id has too. Copies
    are counted together before their texts are compared, so that a text
    that very many documents share stays a few rows.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select(
        F.col("doc_id").alias("doc"),
        F.coalesce("source", F.lit("")).alias("part"),
        _failures(F.col("text")).alias("fails"),
        F.sha2(text.cast("binary"), 256).alias("content"),
    )
    judged = labels.groupBy(F.col("doc_id").alias("doc")).agg(F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic"))
    marks = ["is_good", "is_toxic"]
    cell = ["content", "part", "fails", *marks]
    rows = read.join(judged, "doc", "left").fillna(False, marks).groupBy("doc", *cell).agg(F.count(F.lit(1)).alias("rows"))
    alike = rows.groupBy(*cell).agg(F.sum("rows").alias("rows"), F.min(F.struct("doc", "rows")).alias("first"))
    alike = alike.withColumn("smallest", F.min("first.doc").over(Window.partitionBy("content")))
    stays = F.when(F.col("first.doc").eqNullSafe(F.col("smallest")), F.col("first.rows")).otherwise(0)
    split = F.array(F.struct(F.col("fails"), stays.alias("docs")), F.struct((F.col("fails") + COPY).alias("fails"), (F.col("rows") - stays).alias("docs")))
    return (
        alike.select("part", *marks, F.explode(split).alias("s"))
        .select("part", *marks, "s.*")
        .groupBy("part", "fails")
        .agg(F.sum("docs").alias("docs"), *[F.sum(F.when(F.col(mark), F.col("docs")).otherwise(0)).alias(mark[3:]) for mark in marks])
    )


def survivors(cells: np.ndarray) -> np.ndarray:
    """What passes every filter of a subset, for each subset of filters.

    ``cells`` has one row per set of failed filters (its bits are the index)
    on its second-last axis; so has the result per set of active filters.
    """
    count = cells.shape[-2]
    cell = np.arange(count)
    active_failures = np.zeros(count, int)
    running = cells.sum(axis=-2)
    states = np.empty_like(cells)
    states[..., 0, :] = running
    subset = 0
    for step in range(1, count):
        toggled = step & -step
        subset ^= toggled
        fails = cell & toggled != 0
        if subset & toggled:
            running = running - cells[..., fails & (active_failures == 0), :].sum(axis=-2)
            active_failures[fails] += 1
        else:
            active_failures[fails] -= 1
            running = running + cells[..., fails & (active_failures == 0), :].sum(axis=-2)
        states[..., subset, :] = running
    return states


def _report(part: str, states: np.ndarray, filters: str) -> pd.DataFrame:
    """Every step of every order, as differences between the survivors of subsets."""
    orders = np.array(list(permutations(range(len(filters)))))
    bits = 1 << orders
    after = np.cumsum(bits, axis=1)
    before = after - bits
    lost = states[before] - states[after]
    removed = lost[..., 0]
    everything = len(states) - 1
    one = 1 << np.arange(len(filters))
    failing = states[0, 0] - states[one, 0]
    alone = states[everything - one, 0] - states[everything, 0]
    shapley = np.bincount(orders.ravel(), removed.ravel(), len(filters)).astype(int)
    steps = len(filters)
    return pd.DataFrame(
        {
            "part": part,
            "filter_order": np.repeat(["".join(filters[i] for i in order) for order in orders], steps),
            "step": np.tile(np.arange(1, steps + 1, dtype="int32"), len(orders)),
            "kept": states[after, 0].ravel(),
            "removed": removed.ravel(),
            "redundant": (failing[orders] - removed).ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": lost[..., 1].ravel(),
            "toxic_lost": lost[..., 2].ravel(),
            "shapley": shapley[orders].ravel(),
        }
    )


def audit(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order, per part.

    ``failed`` comes from :func:`failed_filters`, or holds the same columns
    for other filters, one letter each. Returns one row per part, order and
    step: documents kept after the step and removed by it; those that fail
    its filter but were gone before (redundant); those that fail no other
    filter (unique_fails); good and toxic ones removed; and the filter's
    removals over all orders (shapley). A table without documents gives no
    rows. Repeated rows of documents count as often as they occur.
    """
    cells = failed.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("cells"))

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, found in zip(batch["part"], batch["cells"], strict=True):
                counts = np.zeros((1 << len(filters), 3), int)
                for cell in found:
                    counts[cell["fails"]] += (cell["docs"], cell["good"], cell["toxic"])
                yield _report(part, survivors(counts), filters)

    return cells.mapInPandas(report, REPORT)


def audit_filters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The interaction of five quality filters over all documents, per source."""
    return audit(failed_filters(documents(spark, source_dir), read_raw(spark, source_dir, "labels")))
