"""Mixing sources to target weights by balanced sampling.

Every source gets a target number of words. A document of a source that is
to appear r times on average is taken floor(r) times for certain and once
more with probability r - floor(r). Which documents get the extra copy is
decided by the cube method: the probabilities of three documents at a time
move along the direction that changes neither the expected number of words
nor of documents, until one of them is 0 or 1. A handful stay undecided, and
for these the choice that comes nearest to the target is made.

The work is split into blocks of documents of one source, so a large source
is spread over many tasks. What the blocks leave undecided is gathered into
fewer blocks, until one per source is left.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import documents, whole_rows, word_count
from starmart.session import saved

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2.0
# Documents per block, and how many of them a block may leave undecided.
BLOCK = 2_000
UNDECIDED = 12
# Up to so many sources, their table is broadcast.
FEW_SOURCES = 50_000


def targets(sizes: list[int], weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> list[float]:
    """Words to take from each source, given the sources' sizes in order.

    ``share`` times all words are dealt out by the weights, which repeat along
    the list. No source gives more than ``most`` times its size; what it can't
    take is dealt to the others by their weights, until none is above.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    result = [most * size for size in sizes]
    rest, budget = set(range(len(sizes))), share * sum(sizes)
    while rest:
        unit = budget / sum(weight[i] for i in rest)
        full = {i for i in rest if unit * weight[i] > result[i]}
        if not full:
            result = [unit * weight[i] if i in rest else result[i] for i in range(len(sizes))]
            break
        budget -= sum(result[i] for i in full)
        rest -= full
    return result


def balance(sizes: list[int], chances: list[float], random: np.random.Generator, leave: int) -> list[float]:
    """Turn chances into 0 or 1, keeping the expected words and documents; up to ``leave`` stay between."""
    chances = list(chances)
    waiting = iter(range(len(sizes)))
    active: list[int] = []
    undecided = len(sizes)
    while undecided > leave:
        active += [i for _, i in zip(range(3 - len(active)), waiting, strict=False)]
        if len(active) < 3:
            break
        a, b, c = (sizes[i] for i in active)
        move = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        moved = [(i, m) for i, m in zip(active, move, strict=True) if m]
        ahead = min((1 - chances[i]) / m if m > 0 else chances[i] / -m for i, m in moved)
        back = min(chances[i] / m if m > 0 else (1 - chances[i]) / -m for i, m in moved)
        step = ahead if random.random() * (ahead + back) < back else -back
        for i, m in moved:
            chances[i] += step * m
            if not 1e-9 < chances[i] < 1 - 1e-9:
                chances[i] = float(round(chances[i]))
                active.remove(i)
                undecided -= 1
    return chances


def land(sizes: list[int], chances: list[float]) -> list[float]:
    """Of all ways to decide a few documents, the one nearest to the expected words, then documents."""
    ways = np.arange(2 ** len(sizes))[:, None] >> np.arange(len(sizes)) & 1
    off = ways - np.array(chances)
    words, count = np.abs(off @ np.array(sizes, float)), np.abs(off.sum(axis=1))
    return ways[np.lexsort((count, np.round(words, 6)))[0]].astype(float).tolist()


def _decide(block: pd.DataFrame, last: bool) -> pd.DataFrame:
    """Documents in random order, so that short and long ones are left to land on the target."""
    random = np.random.default_rng([int(block["block"].iloc[0]), len(block), int(block["size"].sum())])
    block = block.sort_values(["doc_id", "size"], ignore_index=True).iloc[random.permutation(len(block))].reset_index(drop=True)
    sizes = block["size"].tolist()
    chances = balance(sizes, block["chance"].tolist(), random, UNDECIDED)
    if last:
        left = [i for i, x in enumerate(chances) if 0 < x < 1]
        for i, x in zip(left, land([sizes[i] for i in left], [chances[i] for i in left]), strict=True):
            chances[i] = x
    return block.assign(chance=chances)


def _fly(block: pd.DataFrame) -> pd.DataFrame:
    return _decide(block, last=False)


def _land(block: pd.DataFrame) -> pd.DataFrame:
    return _decide(block, last=True)


def mix(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """How often to take each document so that the sources come near their targets.

    ``docs`` holds doc_id, source and text. Sources are ordered by code
    point, NULL last, and ``weights`` repeat along that order. Returns one row
    per document: doc_id, source, size (words), source_size, target (words to
    take from the source), copies (0 up to ``most``, rounded up) and taken
    (size times copies).

    The same table gives the same result, however it is partitioned. Rows
    that share a doc_id and source are taken together. A NULL text has size
    0. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    units = sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    sources = units.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("units")).collect()
    sources.sort(key=lambda s: (s["source"] is None, s["source"] or ""))
    aims = targets([s["size"] for s in sources], weights, share, most)
    plan = spark.createDataFrame(
        [
            (s["source"], s["size"], aim, aim / s["size"] if s["size"] else 0.0, ceil(s["units"] / BLOCK))
            for s, aim in zip(sources, aims, strict=True)
        ],
        "of string, source_size long, target double, times double, blocks long",
    )
    if len(sources) <= FEW_SOURCES:
        plan = F.broadcast(plan)
    whole = F.floor("times")
    chosen = _choose(
        units.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .where(F.col("times") > whole)
        .select("doc_id", "source", "size", (F.col("times") - whole).alias("chance"), "blocks"),
        max((ceil(s["units"] / BLOCK) for s in sources), default=0),
    )
    extra = chosen.select(F.col("doc_id").alias("id"), F.col("source").alias("from"), F.col("chance").cast("long").alias("extra"))
    return (
        sizes.join(extra, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("from")), "left")
        .join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", whole + F.coalesce("extra", F.lit(0)))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def _choose(units: DataFrame, blocks: int) -> DataFrame:
    """Decide every unit's extra copy; ``blocks`` is the largest number of blocks of a source."""
    schema = "doc_id long, source string, size long, chance double, blocks long, block long"
    decided = None
    while True:
        last = blocks <= 1
        dealt = units.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        flown = saved(dealt.groupBy("source", "block").applyInPandas(_land if last else _fly, schema), "flown")
        done = flown.where(F.col("chance").isin(0.0, 1.0))
        decided = done if decided is None else decided.union(done)
        if last:
            return decided
        blocks = ceil(blocks * UNDECIDED / BLOCK)
        units = flown.where(~F.col("chance").isin(0.0, 1.0)).select(
            "doc_id", "source", "size", "chance", F.ceil(F.col("blocks") * UNDECIDED / BLOCK).alias("blocks")
        )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents with every row repeated as often as :func:`mix` takes it."""
    copies = mix(docs, **settings).where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_from"), "copies").distinct()
    same = F.col("doc.doc_id").eqNullSafe(F.col("_id")) & F.col("doc.source").eqNullSafe(F.col("_from"))
    taken = whole_rows(docs).join(copies.hint("shuffle_hash"), same)
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def mix_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed 3 : 1 : 2, half as many again as there are."""
    return mix(documents(spark, source_dir)).select("doc_id", "size", "source_size", "target", "taken", "copies")
