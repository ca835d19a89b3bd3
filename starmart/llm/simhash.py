"""Near duplicates by SimHash and a self-join of binary tries.

Fingerprints that differ in at most three bits are linked. Cut into four
blocks of bits, two such fingerprints agree in a block, so they meet in one
of four tables keyed by a block. Below a key, the fingerprints form a binary
trie, which is joined with itself: pairs of nodes go down together, adding up
the bits in which they differ, and are dropped once these are too many.
Documents with one fingerprint take part as one.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.words import documents, whole_rows
from starmart.operators.graph import connected_components
from starmart.session import saved

SHINGLE = 3
DISTANCE = 3
SEED = 42
# Fingerprints that one task joins, and node pairs it holds at a time.
BUCKET = 20_000
PAIRS = 1 << 18
# Fingerprints that may share a key before keys get longer.
PER_KEY = 1_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the text's word shingles, with repeats; 0 without a word.

    The case of A-Z does not count. A text shorter than a shingle is one.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    last = max(len(words) - shingle, 0)
    hashes = np.array([xxh64_intdigest(b" ".join(words[i : i + shingle]), SEED) for i in range(last + 1)], "<u8")
    ones = np.zeros(64, int)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=int)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """:func:`fingerprint` of a column, as a signed 64-bit integer."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, shingle) for text in texts], "u8").view("i8"))

    return F.pandas_udf(of, "long")(text)


def key_masks(count: int, distance: int = DISTANCE) -> list[int]:
    """Bits that make up the key in each table.

    With ``distance`` + k blocks, two close fingerprints agree in k blocks.
    More fingerprints take larger k, so that keys stay selective.
    """
    k = 1
    while k < 3 and count > PER_KEY << 64 * k // (distance + k):
        k += 1
    ends = [64 * i // (distance + k) for i in range(distance + k + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(ends, ends[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, k)]


class TrieJoin:
    """Links between close fingerprints of the same group.

    ``prints`` is sorted within each group, so a node of the group's trie is
    a range of it. ``part`` holds, for each fingerprint, the smallest index it
    is known to be linked to. Pairs of nodes that are linked throughout are
    not followed any further, which keeps large groups of near copies cheap.
    """

    def __init__(self, groups: np.ndarray, prints: np.ndarray, distance: int):
        self.prints, self.distance = prints, distance
        self.part = np.arange(len(prints))
        self.below: dict[int, np.ndarray] = {}
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.array([], int)
        ends = np.r_[starts[1:], len(groups)][: len(starts)]
        todo = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
        while todo:
            bit, pairs = todo.pop()
            pairs = self._open(pairs)
            if pairs.shape[1] > PAIRS:
                todo += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
            elif pairs.shape[1]:
                todo.append((bit - 1, self._descend(bit, pairs)))

    def _open(self, pairs: np.ndarray) -> np.ndarray:
        """Link the pairs of single fingerprints that are close; return the pairs still to be followed."""
        a, a_end, b, b_end, differ = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        close = np.bitwise_count(self.prints[x] ^ self.prints[y]) <= self.distance
        self._link(x[close], y[close])
        pairs = pairs[:, ~single]
        a, a_end, b, b_end, differ = pairs
        changes = np.r_[0, np.cumsum(self.part[1:] != self.part[:-1])]
        linked = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (self.part[a] == self.part[b])
        return pairs[:, ~linked]

    def _descend(self, bit: int, pairs: np.ndarray) -> np.ndarray:
        if bit not in self.below:
            self.below[bit] = np.r_[0, np.cumsum(self.prints >> np.uint64(bit) & np.uint64(1), dtype=np.int64)]
        ones = self.below[bit]
        a, a_end, b, b_end, differ = pairs
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        other = a != b
        children = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, differ]),
                np.stack([a_mid, a_end, b_mid, b_end, differ]),
                np.stack([a, a_mid, b_mid, b_end, differ + 1]),
                np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, other],
            ],
            axis=1,
        )
        a, a_end, b, b_end, differ = children
        return children[:, (a < a_end) & (b < b_end) & (differ <= self.distance)]

    def _link(self, x: np.ndarray, y: np.ndarray) -> None:
        while len(x):
            x, y = self.part[x], self.part[y]
            apart = x != y
            x, y = x[apart], y[apart]
            to = np.arange(len(self.part))
            np.minimum.at(to, np.maximum(x, y), np.minimum(x, y))
            while (to != to[to]).any():
                to = to[to]
            self.part = to[self.part]


def _links(bucket: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Each document's link to the first one it is near to, over all keys of the bucket."""
    prints, docs = bucket["print"].to_numpy().view("u8"), bucket["doc"].to_numpy()
    order = np.lexsort((prints, bucket["key"], bucket["table"]))
    groups = pd.MultiIndex.from_frame(bucket[["table", "key"]]).factorize()[0]
    join = TrieJoin(groups[order], prints[order], distance)
    linked = np.flatnonzero(join.part != np.arange(len(order)))
    docs = docs[order]
    return pd.DataFrame({"a": docs[linked], "b": docs[join.part[linked]]})


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all documents with close fingerprints.

    ``prints`` holds one row per distinct fingerprint: ``print`` and ``doc``.
    Not every close pair is returned, but every one is connected by links.
    """
    count = prints.count()
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in key_masks(count, distance)]
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(mask)).alias("key")) for i, mask in enumerate(masks)])
    keyed = prints.select("print", "doc", F.inline(keys))
    bucket = F.pmod(F.xxhash64("table", "key"), F.lit(max(1, ceil(count * len(masks) / BUCKET))))
    return keyed.groupBy(bucket.alias("bucket")).applyInPandas(lambda rows: _links(rows, distance), "a long, b long")


def near_copies(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Group documents connected by links between close fingerprints.

    ``docs`` holds doc_id and text. Returns one row per document: doc_id,
    fingerprint (16 hex digits) and component_id, the smallest doc_id in its
    group. A NULL text counts as empty, and texts without words have
    fingerprint zero, which is linked like any other. An empty table gives an
    empty result.
    """
    prints = saved(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("print")), "fingerprints")
    distinct = saved(prints.groupBy("print").agg(F.min("doc_id").alias("doc")), "distinct")
    groups = connected_components(near_links(distinct.where("doc IS NOT NULL"), distance))
    parts = distinct.join(groups, F.col("doc") == F.col("node"), "left").select("print", F.coalesce("component", "doc").alias("component_id"))
    return prints.join(parts, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents with only the smallest doc_id of each group of near copies."""
    others = near_copies(docs, shingle, distance).where("doc_id <> component_id").select(F.col("doc_id").alias("_id"))
    return whole_rows(docs).join(others.hint("shuffle_hash"), F.col("doc.doc_id") == F.col("_id"), "left_anti").select("doc.*")


def find_near_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near copies."""
    return near_copies(documents(spark, source_dir))
