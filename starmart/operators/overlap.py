"""Finding similar sets a pair of blocks at a time.

Sets that share a well-known item form as many pairs as there are such sets,
squared. Joined as rows, these pairs have to be counted through a shuffle.
Here the sets are dealt into blocks, and a task compares the sets of two
blocks. It counts overlaps in memory and returns similar pairs alone, so disk
and memory follow the sets, not the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import saved

BLOCK_SETS = 8192


def similar_sets(sets: DataFrame, num: int, den: int, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Pairs (a, b), a < b, of sets that may reach a Jaccard similarity of ``num / den``.

    ``sets`` holds one row per set: ``id`` and ``items`` (32-bit hashes). With
    a further column ``keys``, only sets with a key in common are compared. As
    different items may share a hash, a few of the pairs can fall short of the
    similarity; none that reaches it and has a common key is missing.
    """
    columns = ["items", "keys"] if "keys" in sets.columns else ["items"]
    sets = saved(sets.select(F.col("id").cast("long").alias("id"), *columns), "sets")
    blocks = 1 + sets.count() // block_sets
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    dealt = sets.withColumn("block", block).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.select("id", *columns, "block", F.least("block", "_other").alias("first"), F.greatest("block", "_other").alias("second"))

    def compare(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        left, right = (rows[rows["block"] == part] for part in key)
        pairs = _similar(left, right, num, den)
        return pairs[pairs["a"] < pairs["b"]] if key[0] == key[1] else pd.DataFrame({"a": pairs.min(axis=1), "b": pairs.max(axis=1)})

    return dealt.groupBy("first", "second").applyInPandas(compare, "a long, b long")


def _similar(left: pd.DataFrame, right: pd.DataFrame, num: int, den: int) -> pd.DataFrame:
    """Each similar pair of a left (``a``) and a right (``b``) set."""
    by = "keys" if "keys" in right else "items"
    ids = right["id"].to_numpy()
    sizes = right["items"].str.len().to_numpy(dtype="int64")
    starts = np.cumsum(sizes) - sizes
    items = np.concatenate([*right["items"], np.empty(0, "int32")])
    keys = np.concatenate([*right[by], np.empty(0, "int32")])
    owners = np.repeat(np.arange(len(ids)), right[by].str.len().to_numpy(dtype="int64"))
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    found = [(np.empty(0, "int64"), np.empty(0, "int64"))]
    for a, own, own_keys in zip(left["id"], left["items"], left[by], strict=True):
        first = np.searchsorted(keys, own_keys)
        shared = np.bincount(owners[_ranges(first, np.searchsorted(keys, own_keys, "right") - first)], minlength=len(ids))
        near = np.flatnonzero(shared)
        if by == "items":
            shared = shared[near]
        else:
            common = np.isin(items[_ranges(starts[near], sizes[near])], own)
            shared = np.bincount(np.repeat(np.arange(len(near)), sizes[near])[common], minlength=len(near))
        b = ids[near[shared * (den + num) >= (len(own) + sizes[near]) * num]]
        found.append((np.full(len(b), a), b))
    return pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each range, one range after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
