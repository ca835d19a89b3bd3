"""Which tokens of two vocabularies stand for the same text, and how often.

The bytes of the tokens say where each of them ends. That also tells apart the
tokens that make up one character, whose spans in the text are the same. Where
tokens of both end at one byte, the text is cut into groups.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from starmart.llm.words import documents, encoding, read_vocabulary, token_ids
from starmart.session import saved

BYTE_LEVEL = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"

# Pairs of tokens whose counts are sent to every task; all others are joined by a shuffle.
FREQUENT_PAIRS = 1_000_000
# Pairs that a task holds at a time while it counts them.
HELD_PAIRS = 4_000_000
# Rows whose links are added up at a time.
ROWS = 500

ALIGNMENT = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


class Aligner:
    """Aligns a byte-level vocabulary (A) with one of pieces and single bytes (B)."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = encoding(byte_level)
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.b_size = self.b.get_piece_size()
        self.a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        self.b_bytes = [piece(i) for i in range(self.b_size)]
        self.a_sizes, self.b_sizes = (np.array([len(token) for token in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        self.names = [str(i) for i in range(max(len(self.a_bytes), self.b_size))]

    def text(self, text: str | None) -> tuple:
        """One row of ``ALIGNMENT``; a text that can't be aligned has no tokens."""
        nothing = (0, 0, 0, 0, "", [], [])
        if not text:
            return nothing
        a_ids, b_ids = token_ids(" " + text, self.a), self.b.encode(text)
        data = b" " + text.encode()
        if b"".join([self.a_bytes[i] for i in a_ids]) != data or b"".join([self.b_bytes[i] for i in b_ids]) != data:
            return nothing
        a, b = np.array(a_ids), np.array(b_ids)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        # Between two neighbouring ends of either, one token of A and one of B share bytes.
        ends = np.sort(np.concatenate([a_ends, b_ends]))
        again = np.concatenate([[False], ends[1:] == ends[:-1]])
        common, ends = ends[again], ends[~again]
        links = a[np.searchsorted(a_ends, ends)] * self.b_size + b[np.searchsorted(b_ends, ends)]
        pairs, times = np.unique(links, return_counts=True)
        groups = self._groups(a, b, np.searchsorted(common, a_ends), np.searchsorted(common, b_ends))
        return len(a), len(b), len(common), len(links), groups, pairs, times

    def _groups(self, a: np.ndarray, b: np.ndarray, group_of_a: np.ndarray, group_of_b: np.ndarray) -> str:
        place = np.r_[2 * group_of_a, 2 * group_of_b + 1]
        order = np.argsort(place, kind="stable")
        place = place[order]
        marks = np.where(place[1:] == place[:-1], 0, 1 + (place[:-1] & 1))
        parts = [""] * (2 * len(order) - 1)
        parts[::2] = [self.names[i] for i in np.r_[a, b][order].tolist()]
        parts[1::2] = [",|;"[i] for i in marks.tolist()]
        return "".join(parts)


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def read_pieces(name: str = PIECES, folder: str | None = None) -> bytes:
    """The file of a vocabulary of pieces (half a megabyte), from the folder that TOKENIZER_DIR names by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def alignment(text: Column, byte_level: str, pieces: bytes) -> Column:
    """How the tokens of two vocabularies align over each text, as a struct.

    ``byte_level`` and ``pieces`` are the contents of the vocabulary files. A
    text is encoded with a space before it. Where tokens of both end at one
    byte, a group ends. ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``. A and B
    tokens with bytes in common are linked: ``pairs`` holds each pair of ids
    once (A's id times the size of B's vocabulary plus B's id) and ``times``
    how often it is linked. NULL and empty texts, and texts whose bytes a
    vocabulary changes, have no tokens.
    """

    def align(texts: pd.Series) -> pd.DataFrame:
        aligner = _aligner(byte_level, pieces)
        return pd.DataFrame([aligner.text(text) for text in texts], columns=[field.split()[0] for field in ALIGNMENT.split(", ")])

    return F.pandas_udf(align, ALIGNMENT)(text)


def _rows_per_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many rows hold each pair, counted over many rows at a time."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, rows = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(rows)], ["pairs", "rows"])

    held, size = [], 0
    for batch in batches:
        held.append(batch.column("pairs").flatten().to_numpy())
        size += len(held[-1])
        if size >= HELD_PAIRS:
            yield counted(held)
            held, size = [], 0
    if held:
        yield counted(held)


def _sum_frequent(rows: DataFrame, frequent: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by the sums over frequent pairs and the links that are ``left`` to count."""
    table = frequent.orderBy("pairs").toArrow()
    known = rows.sparkSession.sparkContext.broadcast([table.column(name).to_numpy() for name in ("pairs", "rows", "best")])
    others = [name for name in rows.columns if name not in ("pairs", "times")]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One more entry for pairs behind the last frequent one.
        frequent, counts, best = (np.r_[values, -1] for values in known.value)
        for batch in (batch.slice(start, ROWS) for batch in batches for start in range(0, batch.num_rows, ROWS)):
            pairs, times = (batch.column(name).flatten().to_numpy() for name in ("pairs", "times"))
            ends = np.cumsum(np.r_[0, pc.list_value_length(batch.column("pairs")).to_numpy(zero_copy_only=False)])
            place = np.searchsorted(frequent[:-1], pairs)
            found = frequent[place] == pairs
            sums = []
            for values in (best[place], counts[place]):
                total = np.r_[0, np.cumsum(times * values * found)]
                sums.append(pa.array(total[ends[1:]] - total[ends[:-1]]))
            offsets = pa.array(np.r_[0, np.cumsum(~found)][ends], pa.int32())
            left = [pa.ListArray.from_arrays(offsets, pa.array(values[~found])) for values in (pairs, times)]
            yield pa.RecordBatch.from_arrays([batch.column(name) for name in others] + sums + left, names)

    fields = [rows.schema[name] for name in others]
    fields += [T.StructField(name, T.LongType()) for name in ("n_best", "count_sum")]
    fields += [T.StructField(name, T.ArrayType(T.LongType())) for name in ("left_pairs", "left_times")]
    names = [field.name for field in fields]
    return rows.mapInArrow(add_up, T.StructType(fields))


def count_links(aligned: DataFrame, b_size: int, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Add to each row how common its links are over all rows.

    ``aligned`` holds ``pairs`` and ``times`` of :func:`alignment`, which are
    replaced by ``n_best``, the links to the partner that their A token has in
    most rows (ties included), and ``count_sum``, the number of rows that hold
    a link, added up over the links. Repeated rows count as often as they occur.

    Of all pairs, at most ``frequent`` can stand in one ``frequent``-th or
    more of all rows with a pair. Their counts are sent to every task, which
    spares most links a shuffle, those of very common tokens above all.
    """
    rows = saved(aligned.withColumn("_row", F.monotonically_increasing_id()), "alignments")
    counts = rows.select("pairs").mapInArrow(_rows_per_pair, "pairs long, rows long").groupBy("pairs").agg(F.sum("rows").alias("rows"))
    counts = saved(counts.withColumn("a", F.floor(F.col("pairs") / b_size)), "pairs")
    total = counts.agg(F.sum("rows")).first()[0] or 0
    best = counts.groupBy("a").agg(F.max("rows").alias("most"))
    counts = counts.join(F.broadcast(best), "a").select("pairs", "rows", (F.col("rows") == F.col("most")).alias("best"))
    is_frequent = F.col("rows") * frequent >= total
    summed = saved(_sum_frequent(rows, counts.where(is_frequent)), "frequent-links")
    left = summed.select("_row", F.inline(F.arrays_zip(F.col("left_pairs").alias("pairs"), F.col("left_times").alias("times"))))
    rest = left.join(counts.where(~is_frequent), "pairs").groupBy(F.col("_row").alias("_of")).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("rows")).alias("_sum")
    )
    sums = {name: F.col(name) + F.coalesce(more, F.lit(0)) for name, more in (("n_best", "_best"), ("count_sum", "_sum"))}
    joined = summed.join(rest, F.col("_row") == F.col("_of"), "left").withColumns(sums)
    return joined.drop("_row", "_of", "_best", "_sum", "left_pairs", "left_times")


def align_tokenizers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How a byte-level vocabulary and one of pieces align over every document."""
    pieces = read_pieces()
    aligned = documents(spark, source_dir).select("doc_id", alignment(F.col("text"), read_vocabulary(BYTE_LEVEL), pieces).alias("t")).select("doc_id", "t.*")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    counted = count_links(aligned.withColumn("groups_sha256", digest).drop("groups"), SentencePieceProcessor(model_proto=pieces).get_piece_size())
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
