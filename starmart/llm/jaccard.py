"""Documents whose sets of word shingles overlap almost wholly, by exact Jaccard similarity.

1. Sets are dealt into bands of sizes, such that sets in bands further apart
   than neighbours can't be similar.
2. Two similar sets differ in few shingles. Cut into one part more than that by
   the shingles' hashes, they agree in a part, so they meet under its key. All
   sets that meet under some key form a cluster around the smallest doc_id there.
3. In a cluster, sets are compared by size: a signature of bits bounds the
   overlap from above, and where the bound allows a link, the sorted sets are
   intersected. Sets that are already connected are not compared again.

Documents with equal sets take part as one.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.words import documents, mixed
from starmart.operators.graph import connected_components
from starmart.session import saved

SHINGLE = 3
PERCENT = 90
SIGNATURE = 1024
# Shingles that one task holds at a time.
BLOCK = 4_000_000

# Bits of a key. Sets that share one by chance are told apart when they are compared.
KEY_BITS = 48


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The text's distinct word shingles as sorted 64-bit hashes; the case of A-Z does not count.

    A text with fewer words than a shingle is one; without words there are none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.array([], "u8")
    hashes = np.array([xxh64_intdigest(word) for word in words], "u8")
    length = min(size, len(words))
    found = np.full(len(words) - length + 1, length, "u8")
    for i in range(length):
        found = mixed(found + hashes[i : i + len(found)])
    return np.unique(found)


@cache
def bands(percent: int) -> list[int]:
    """The smallest size of each band, up to 2^40: a set can only be similar to sets of its own band and those beside it."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(100 * starts[-1] // percent + 1)
    return starts


def keys(found: np.ndarray, percent: int = PERCENT) -> list[tuple[int, bool]]:
    """A key for each part of a set, in its own band and in the next larger one; the flag marks its own.

    Within a band and the one below, similar sets differ in at most ``parts`` - 1
    shingles, so one part or more is equal.
    """
    if not len(found):
        return []
    starts = bands(percent)
    own = bisect_right(starts, len(found)) - 1
    result = []
    for band in (own, own + 1):
        largest = starts[band + 1] - 1
        parts = 2 * largest * (100 - percent) // (100 + percent) + 1
        part = ((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        sums = np.zeros(parts, "u8")
        sums[part[first]] = np.add.reduceat(mixed(found), first)
        place = np.arange(parts, dtype="u8") + np.uint64(band << 40)
        result += [(key, band == own) for key in (mixed(sums + mixed(place)) >> np.uint64(64 - KEY_BITS)).tolist()]
    return result


def _sets(text: Column, shingle: int, percent: int) -> Column:
    """Size, hash and keys of each text's set."""

    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text, shingle)
            named = keys(found, percent)
            content = int(mixed(np.array([mixed(found).sum(dtype="u8")], "u8"))[0]) & (1 << 63) - 1
            rows.append((len(found), content, [k for k, own in named if own], [k for k, own in named if not own]))
        return pd.DataFrame(rows, columns=["n_shingles", "content", "own_keys", "next_keys"])

    return F.pandas_udf(of, "n_shingles long, content long, own_keys array<long>, next_keys array<long>")(text)


def _signature(found: np.ndarray) -> np.ndarray:
    """One bit per group of hashes: whether the set holds an odd number of them. Sets differ in a shingle for every bit that differs."""
    odd = np.bincount((found % np.uint64(SIGNATURE)).astype(int), minlength=SIGNATURE) & 1
    return np.packbits(odd.astype(bool)).view("u8")


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    if len(a) > len(b):
        a, b = b, a
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())


def similar(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between similar sets that connect all of them that are connected at all, as index pairs."""
    sizes = np.array([len(found) for found in sets])
    signatures = np.array([_signature(found) for found in sets])
    links = []
    unreached = np.arange(len(sets))
    while len(unreached):
        reached, unreached = [unreached[0]], unreached[1:]
        while reached and len(unreached):
            x = reached.pop()
            total = sizes[unreached] + sizes[x]
            differing = np.bitwise_count(signatures[unreached] ^ signatures[x]).sum(axis=1, dtype=int)
            bound = np.minimum((total - differing) // 2, np.minimum(sizes[unreached], sizes[x]))
            near = np.flatnonzero(100 * bound >= percent * (total - bound))
            overlap = np.array([_overlap(sets[x], sets[y]) for y in unreached[near]], int)
            linked = near[100 * overlap >= percent * (total[near] - overlap)]
            links += [(int(x), int(y)) for y in unreached[linked]]
            reached += unreached[linked].tolist()
            unreached = np.delete(unreached, linked)
    return links


def _clusters(rows: pd.DataFrame, shingle: int, percent: int) -> pd.DataFrame:
    """Links within each cluster of a task, and the documents that its first one doesn't reach there (b is NULL)."""
    result = []
    for _, cluster in rows.groupby(["first", "block"]):
        docs = cluster["doc"].to_numpy()
        first = cluster["first"].iloc[0]
        links = [(int(docs[i]), int(docs[j])) for i, j in similar([shingles(text, shingle) for text in cluster["text"]], percent)]
        result += [(first, a, b) for a, b in links]
        if cluster["blocks"].iloc[0] > 1:
            reached = {first}
            for a, b in links:  # links come in the order in which they reach documents, from one start to the next
                if a in reached or b in reached:
                    reached |= {a, b}
            result += [(first, doc, None) for doc in set(docs.tolist()) - reached]
    return pd.DataFrame(result, columns=["first", "a", "b"]).astype({"b": "Int64"})


def _compare(members: DataFrame, docs: DataFrame, shingle: int, percent: int, block: int) -> DataFrame:
    """Compare the members (first, block, blocks, doc, n_shingles) of each cluster's block."""
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    task = F.pmod(F.xxhash64("first", "block"), F.lit(total // block + 1)).alias("task")
    texts = docs.select(F.col("doc_id").alias("doc"), "text").join(members.hint("shuffle_hash"), "doc")
    found = texts.groupBy(task).applyInPandas(lambda rows: _clusters(rows, shingle, percent), "first long, a long, b long")
    return saved(found, "compared")


def similar_links(sets: DataFrame, classes: DataFrame, docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all documents with similar sets.

    ``sets`` holds doc_id, own_keys and next_keys, ``classes`` the first ``doc``
    with each set and its n_shingles, ``docs`` the texts.
    Not every similar pair is returned, but every one is connected by links. A
    cluster too large for one task is dealt into blocks that all hold its first
    document. What that one does not reach is then compared with every block.
    """
    keyed = sets.select(F.col("doc_id").alias("doc"), F.explode("own_keys").alias("key"), F.lit(True).alias("own")).union(
        sets.select("doc_id", F.explode("next_keys"), F.lit(False))
    )
    shared = keyed.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.max("own").alias("own"))
    shared = shared.where(F.col("own") & (F.col("first") != F.col("last"))).select("key", "first")
    others = keyed.join(shared.hint("shuffle_hash"), "key").where("doc <> first").select("first", "doc").distinct()
    members = others.union(others.select("first", "first")).distinct().join(classes.select("doc", "n_shingles"), "doc")
    members = saved(members, "members")
    large = members.groupBy("first").agg((F.floor(F.sum("n_shingles") / block) + 1).alias("blocks")).where("blocks > 1")
    sized = members.join(large, "first", "left").fillna(1, ["blocks"])
    everywhere = F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)
    own_block = F.array(F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
    dealt = sized.withColumn("block", F.explode(F.when(F.col("doc") == F.col("first"), everywhere).otherwise(own_block)))
    found = _compare(dealt, docs, shingle, percent, block)
    links = found.where("b IS NOT NULL").select("a", "b")
    apart = found.where("b IS NULL").select("first", F.col("a").alias("doc")).distinct()
    if apart.isEmpty():
        return links
    apart = apart.join(sized, ["first", "doc"])
    pieces = apart.groupBy("first").agg((F.floor(F.sum("n_shingles") / block) + 1).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64(F.lit(1), "doc"), F.col("pieces")).cast("int")
    each_piece = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")
    columns = ["first", "doc", "n_shingles", "block", "piece"]
    with_all = apart.join(pieces, "first").withColumn("piece", piece).withColumn("block", F.explode(everywhere)).select(columns)
    all_blocks = dealt.join(pieces, "first").select(*columns[:-1], each_piece)
    tiles = with_all.union(all_blocks).distinct()
    tiles = tiles.select("first", "doc", "n_shingles", F.struct("block", "piece").cast("string").alias("block"), F.lit(1).alias("blocks"))
    return links.union(_compare(tiles, docs, shingle, percent, block).select("a", "b"))


def similar_documents(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """Group documents connected by links between similar sets of shingles.

    Two documents are linked if the shingles that both have are at least
    ``percent`` in 100 of those that either has. ``docs`` holds doc_id and text.
    Returns one row per document: doc_id, n_shingles and component_id, the
    smallest doc_id in its group.

    A text without words is linked with nothing. Rows that repeat a doc_id
    count as one document in links, and a row without one is in no group. An
    empty table gives an empty result. Shingles stand for their 64-bit hashes.
    """
    sets = saved(docs.select("doc_id", _sets(F.col("text"), shingle, percent).alias("s")).select("doc_id", "s.*"), "sets")
    class_of = ["content", "n_shingles"]
    classes = sets.where("n_shingles > 0").groupBy(*class_of).agg(F.min("doc_id").alias("doc"))
    classes = saved(classes.where("doc IS NOT NULL"), "classes")
    groups = connected_components(similar_links(sets, classes, docs, shingle, percent, block))
    parts = classes.join(groups, F.col("doc") == F.col("node"), "left").select(*class_of, F.coalesce("component", "doc").alias("component_id"))
    return sets.select("doc_id", *class_of).join(parts, class_of, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of documents with almost the same shingles."""
    return similar_documents(documents(spark, source_dir))
