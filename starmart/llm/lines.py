"""Removal of passages that repeat across documents.

A document's lines are grouped into chunks. Whether a chunk ends between two
lines is decided by a hash rolling over the hashes of the lines, so a passage
is cut alike wherever it stands. Chunks found more than once are passages, and
so is every run of over 50 words, wherever in a line it begins or ends.

Such a run is found by its anchors: of every 36 neighbouring runs of 16 words,
the one with the smallest hash. Equal texts have equal anchors. A chunk or
anchor leads to the first document that has it, and all that lead to one place
there become one row, however long the passage is. Both texts are then
compared word by word, which also shows where the passage begins and ends.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.words import WORD, documents, mixed, whole_rows
from starmart.session import saved

# A cut falls between two lines if their rolling hash is divisible by this: the mean number of lines in a chunk.
LINES = 2
LONG_LINE = 50
# A run of so many words is a passage wherever it begins.
WINDOW = 51
# Words of an anchor. Every window holds WINDOW - ANCHOR + 1 runs of so many words.
ANCHOR = 16
# A passage that reaches less far into a line leaves that line whole.
FEW = 8

# Factors that make a run's hash depend on the order of its words.
_ODD = {step: np.uint64(0x9E3779B97F4A7C15 + 2 * step) for step in (1, 2, 4, 8)}

_WORD_AND_SPACE = re.compile(rf"(?:\A[\x20\x09-\x0D]+)?{WORD}[\x20\x09-\x0D]*")
_SPACE_BEHIND = re.compile(r"[\x20\x09-\x0D]+\Z")

ANCHORS = "keys array<long>, starts array<int>, ends array<int>, chunks int, repeats boolean"


def line_chunks(text: str, lines: int = LINES, long_line: int = LONG_LINE) -> list[tuple[str, int, bool]]:
    """A text's chunks of lines in order; joined by newlines they give the text again.

    Each has its content, its number of words and whether it is a passage:
    several lines with words, or one long line. An empty text is one empty chunk.
    """
    rows = text.split("\n")
    words = [len(row.encode().split()) for row in rows]
    hashes = [xxh64_intdigest(row.encode()) for row in rows]
    cut = lambda i: (hashes[i - 1] ^ hashes[i] >> 1) % lines == 0 or max(words[i - 1], words[i]) >= long_line
    starts = [0, *[i for i in range(1, len(rows)) if cut(i)]]
    chunks = []
    for start, end in zip(starts, [*starts[1:], len(rows)], strict=True):
        several = sum(n > 0 for n in words[start:end]) > 1
        chunks.append(("\n".join(rows[start:end]), sum(words[start:end]), several or words[start] >= long_line))
    return chunks


def _anchor_runs(words: list[bytes]) -> np.ndarray:
    """For each word, a hash of the ``ANCHOR`` words from there on, as far as there are so many."""
    runs = np.array([xxh64_intdigest(word) for word in words], "u8")
    step = 1
    while step < ANCHOR:
        runs = runs[:-step] * _ODD[step] + runs[step:]
        step *= 2
    return mixed(runs)


def _windows(runs: np.ndarray) -> np.ndarray:
    """For each word, a hash of the ``WINDOW`` words from there on: anchors that cover them."""
    last = WINDOW - ANCHOR
    hashes = runs[last:].copy()
    for at in range(0, last, ANCHOR):
        hashes = hashes * _ODD[1] + runs[at : at + len(hashes)]
    return hashes


def _said_before(words: list[bytes], windows: np.ndarray) -> np.ndarray:
    """Marks the words of a text that repeat a window of the same text; what overlaps its first copy stays."""
    gone = np.zeros(len(words), bool)
    in_order = np.sort(windows)
    if (in_order[1:] != in_order[:-1]).all():
        return gone
    _, first, which = np.unique(windows, return_index=True, return_inverse=True)
    before = first[which]
    again = np.flatnonzero(before < np.arange(len(windows)))
    change = np.zeros(len(words) + 1, int)
    np.add.at(change, np.maximum(again, before[again] + WINDOW), 1)
    np.add.at(change, again + WINDOW, -1)
    return np.cumsum(change[:-1]) > 0


def _chosen(runs: np.ndarray) -> np.ndarray:
    """The places of runs that have the smallest hash in a window."""
    width = WINDOW - ANCHOR + 1
    smallest = _over(np.minimum, runs, width)
    around = np.r_[np.zeros(width - 1, "u8"), smallest, np.zeros(width - 1, "u8")]
    return np.flatnonzero(_over(np.maximum, around, width) == runs)


def _over(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbouring values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = choose(values[:-step], values[step:])
        covered += step
    return values


def anchors(text: str | None, lines: int = LINES, long_line: int = LONG_LINE) -> tuple[list[int], list[int], list[int], int, bool]:
    """Keys, starts and ends of a text's passages of lines, then of its anchors, placed by its words.

    Also the number of passages of lines, and whether the text repeats itself.
    What it says again in itself has no anchors.
    """
    keys, starts, ends, at = [], [], [], 0
    for content, words, passage in line_chunks(text or "", lines, long_line):
        if passage:
            keys.append(xxh64_intdigest(content.encode()) - (1 << 63))
            starts.append(at)
            ends.append(at + words)
        at += words
    chunks = len(keys)
    words = (text or "").encode().split()
    if len(words) < WINDOW:
        return keys, starts, ends, chunks, False
    runs = _anchor_runs(words)
    gone = _said_before(words, _windows(runs))
    chosen = _chosen(runs)
    chosen = chosen[~gone[chosen]]
    return keys + runs[chosen].view("i8").tolist(), starts + chosen.tolist(), ends + (chosen + ANCHOR).tolist(), chunks, bool(gone.any())


def _parts(mask: np.ndarray) -> list[tuple[int, int]]:
    """The stretches in which a mask holds, as (start, end)."""
    edges = np.flatnonzero(np.diff(np.r_[False, mask, False]))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _repeated(words: list[bytes], copies: list[dict]) -> np.ndarray:
    """Marks the words that stand in an earlier text, or before in the same one.

    A copy is a passage of another text, or a chunk of lines of the same one.
    Without a passage it stands for what the text says again in itself.
    """
    gone = np.zeros(len(words), bool)
    for copy in copies:
        if copy["passage"] is None:
            gone |= _said_before(words, _windows(_anchor_runs(words)))
            continue
        theirs, start = copy["passage"].encode().split(), copy["start"]
        ours = words[max(start, 0) : start + len(theirs)]
        equal = np.array([a == b for a, b in zip(ours, theirs[max(-start, 0) :], strict=False)], bool)
        for low, high in _parts(equal):
            low, high = low + max(start, 0), high + max(start, 0)
            if high - low >= WINDOW and not copy["same"]:
                gone[low:high] = True
            for chunk in copy["chunks"]:
                if low <= chunk["start"] and chunk["end"] <= high:
                    gone[chunk["start"] : chunk["end"]] = True
    return gone


def _to_line_ends(words: list[str], start: int, end: int) -> tuple[int, int]:
    """A run without ends that reach under ``FEW`` words into a line: a few equal words are chance."""
    if start:
        start += next((i for i, word in enumerate(words[start - 1 : start - 1 + FEW]) if "\n" in word), 0)
    if end < len(words):
        end -= next((i for i, word in enumerate(reversed(words[max(end - FEW, 0) : end])) if "\n" in word), 0)
    return start, end


def without(text: str, copies: list[dict]) -> tuple[str, int]:
    """The text without what it shares with earlier ones, and the number of runs taken out; a line ends where one was."""
    gone = _parts(_repeated(text.encode().split(), copies))
    words = _WORD_AND_SPACE.findall(text) if gone else []
    runs = [run for run in (_to_line_ends(words, *run) for run in gone) if run[0] < run[1]]
    if not runs:
        return text, 0
    starts, ends = zip(*runs, strict=True)
    kept = ["".join(words[a:b]) for a, b in zip([0, *ends], [*starts, len(words)], strict=True)]
    kept = [_SPACE_BEHIND.sub("", part) for part in kept[:-1]] + kept[-1:]
    return "\n".join(part for part in kept if part), len(runs)


def _anchors(text: Column, lines: int, long_line: int) -> Column:
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([anchors(text, lines, long_line) for text in texts], columns=["keys", "starts", "ends", "chunks", "repeats"])

    return F.pandas_udf(of, ANCHORS)(text)


def _passages(text: Column, places: Column) -> Column:
    """The words of a text at each of the places, with spaces between."""

    def of(texts: pd.Series, all_places: pd.Series) -> pd.Series:
        found = []
        for text, places in zip(texts, all_places, strict=True):
            words = text.encode().split()
            found.append([{"copy": place["copy"], "passage": b" ".join(words[place["low"] : place["high"]]).decode()} for place in places])
        return pd.Series(found)

    return F.pandas_udf(of, "array<struct<copy:long,passage:string>>")(text, places)


def _shortened(text: Column, copies: Column) -> Column:
    def of(texts: pd.Series, all_copies: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if copies is None else without(text, list(copies)) for text, copies in zip(texts, all_copies, strict=True)]
        return pd.DataFrame(rows, columns=["text", "n_removed"])

    return F.pandas_udf(of, "text string, n_removed int")(text, copies)


def remove_repeats(docs: DataFrame, lines: int = LINES, long_line: int = LONG_LINE) -> DataFrame:
    """The documents without the passages that an earlier document, or the same one, has already.

    ``docs`` holds doc_id, text and any other columns, which are kept. Adds
    ``n_removed``, the number of runs of words taken out, in place of any such
    column. The copy that stays is the first one in the document with the
    smallest doc_id. Up to ``FEW`` - 1 words at an end of a passage stay with
    the line they belong to.

    A text that consists of repeats becomes empty and its row stays; a NULL
    text stays NULL. Rows with equal doc_id and text are changed alike.
    """
    own = ["_id", "_text"]
    keyed = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"), _anchors(F.col("text"), lines, long_line).alias("a"))
    placed = F.posexplode(F.arrays_zip("a.keys", "a.starts", "a.ends")).alias("i", "a")
    found = keyed.select(*own, "a.repeats", "a.chunks", placed)
    columns = [F.col("a.keys").alias("key"), F.col("a.starts").alias("start"), F.col("a.ends").alias("end")]
    found = saved(found.select(*own, "repeats", *columns, (F.col("i") < F.col("chunks")).alias("chunk")), "anchors")
    place = F.struct("_id", "_text", "start")
    firsts = found.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first")).where("copies > 1")
    later = found.join(firsts.select("key", "first").hint("shuffle_hash"), "key").where(~place.eqNullSafe(F.col("first")))
    holder, same = F.struct("first._id", "first._text"), F.struct("first._id", "first._text").eqNullSafe(F.struct(*own))
    later = later.where(F.col("chunk") | ~same)
    # All anchors that lead to one place of one earlier text, as one row.
    shift = (F.col("start") - F.col("first.start")).alias("shift")
    copies = (
        later.select(*own, holder.alias("holder"), same.alias("same"), shift, "start", "end", "chunk")
        .groupBy(*own, "holder", "same", "shift")
        .agg(F.min("start").alias("low"), F.max("end").alias("high"), F.collect_set(F.when(F.col("chunk"), F.struct("start", "end"))).alias("chunks"))
    )
    low, high = F.greatest(F.col("low") - F.col("shift") - WINDOW, F.lit(0)), F.col("high") - F.col("shift") + WINDOW
    copies = copies.withColumns({"low": low, "high": high, "copy": F.xxhash64("holder", low, high)})
    copies = saved(copies, "copies")
    wanted = copies.select(F.col("holder._id").alias("_id"), F.col("holder._text").alias("_text"), F.struct("copy", "low", "high").alias("place"))
    wanted = wanted.groupBy(*own).agg(F.collect_set("place").alias("places"))
    whole = whole_rows(docs).select("doc", F.col("doc.doc_id").alias("_id"), F.xxhash64("doc.text").alias("_text"))
    # The document is used as a whole, so that Spark deals the documents out once for this join and the last one.
    text = F.transform(F.array("doc"), lambda doc: doc["text"])[0]
    passages = _join_own(whole, wanted, "inner").select(F.explode(_passages(text, F.col("places"))).alias("p")).select("p.*").dropDuplicates(["copy"])
    compared = copies.join(passages, "copy").select(*own, F.struct("passage", (F.col("low") + F.col("shift")).alias("start"), "chunks", "same").alias("c"))
    no_chunks = F.array().cast("array<struct<start:int,end:int>>")
    itself = F.struct(F.lit(None).cast("string").alias("passage"), F.lit(0).alias("start"), no_chunks.alias("chunks"), F.lit(True).alias("same"))
    again = found.where("repeats").select(*own).distinct().select(*own, itself.alias("c"))
    joined = _join_own(whole, compared.union(again).groupBy(*own).agg(F.collect_list("c").alias("copies")), "left")
    changed = _shortened(F.when(F.col("copies").isNotNull(), F.col("doc.text")), F.col("copies"))
    result = joined.select("doc", F.col("copies").isNotNull().alias("_compared"), changed.alias("new"))
    text = F.when(F.col("_compared"), F.col("new.text")).otherwise(F.col("doc.text")).alias("text")
    kept = [text if c == "text" else F.col(f"doc.{c}") for c in docs.columns if c != "n_removed"]
    return result.select(*kept, "new.n_removed")


def _join_own(whole: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Whole documents with what was found in them."""
    found = found.withColumnsRenamed({"_id": "_id2", "_text": "_text2"})
    same = F.col("_id").eqNullSafe(F.col("_id2")) & F.col("_text").eqNullSafe(F.col("_text2"))
    return whole.join(found.hint("shuffle_hash"), same, how)


def remove_repeated_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without repeated passages."""
    return remove_repeats(documents(spark, source_dir)).select("doc_id", "text", "n_removed")
