"""Packing of documents into training sequences with few open windows.

Every task keeps a fixed number of windows open. A document goes whole into
the window that it fills best. If none has room, the fullest one is filled up
with the document's beginning and given out, and the rest goes on. What is
left open in the end is packed again, together with that of other tasks.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import documents, encoding, read_vocabulary, token_ids
from starmart.session import saved

VOCABULARY = "byte_bpe_50k.tiktoken"
WINDOW = 2048
OPEN = 16
END = 1  # id that ends every document
AGAIN = 64  # tasks whose open windows one task packs again
ID = 4  # bytes
PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


class Packer:
    """Packs pieces of documents one after another; ``rows`` are those of windows given out.

    Sequences are numbered from ``number``. A piece is (doc_id, start,
    doc_tokens, ids as bytes).
    """

    def __init__(self, number: int, window: int, most: int):
        self.number, self.size, self.most = number, window * ID, most
        self.windows: list[tuple[list, int]] = []  # pieces and bytes in each open window
        self.rows: list[tuple] = []

    def add(self, doc_id, start: int, doc_tokens: int, ids: bytes) -> None:
        at = 0
        while at < len(ids):
            rest = len(ids) - at
            fits = [i for i, (_, used) in enumerate(self.windows) if used + rest <= self.size]
            if rest >= self.size or not fits and len(self.windows) < self.most:
                pieces, used = [], 0
            else:
                best = max(fits or range(len(self.windows)), key=lambda i: self.windows[i][1])
                pieces, used = self.windows.pop(best)
            end = at + min(rest, self.size - used)
            pieces.append((doc_id, start + at // ID, doc_tokens, ids[at:end]))
            used += end - at
            at = end
            if used == self.size:
                self.give_out(pieces)
            else:
                self.windows.append((pieces, used))

    def give_out(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            self.rows.append((doc_id, start, doc_tokens, self.number, offset, ids))
            offset += len(ids) // ID
        self.number += 1

    def take(self) -> pd.DataFrame:
        """The rows given out since the last call."""
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=[part.split()[0] for part in PIECES.split(", ")]).astype(
            {"doc_id": "Int64", "sequence_id": "Int64", "offset": "Int64"}
        )

    def leftovers(self) -> pd.DataFrame:
        """The pieces in open windows, which have no sequence yet."""
        self.rows += [(*piece[:3], None, None, piece[3]) for pieces, _ in self.windows for piece in pieces]
        return self.take()


def _pack_texts(batches: Iterator[pd.DataFrame], ranks: str, window: int, most: int) -> Iterator[pd.DataFrame]:
    vocabulary = encoding(ranks)
    packer = Packer(TaskContext.get().partitionId() << 32, window, most)
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
            ids = array("I", token_ids(text or "", vocabulary, special=True))
            ids.append(END)
            packer.add(None if pd.isna(doc_id) else doc_id, 0, len(ids), ids.tobytes())
            if len(packer.rows) >= 5_000:
                yield packer.take()
    yield packer.leftovers()


def _again(turn: int, window: int, most: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pack the pieces that earlier tasks left over; with one open window, all but the last one get full."""

    def pack_rows(rows: pd.DataFrame) -> pd.DataFrame:
        packer = Packer((turn << 56) + (int(rows["part"][0]) << 32), window, most)
        rows = rows.sort_values(["doc_id", "start", "doc_tokens"])
        for doc_id, start, doc_tokens, ids in zip(rows["doc_id"], rows["start"], rows["doc_tokens"], rows["ids"], strict=True):
            packer.add(None if pd.isna(doc_id) else int(doc_id), int(start), int(doc_tokens), ids)
        if most == 1:
            for pieces, _ in packer.windows:
                packer.give_out(pieces)
            packer.windows = []
        return packer.leftovers()

    return pack_rows


def pack(docs: DataFrame, ranks: str, window: int = WINDOW, most: int = OPEN) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``docs`` holds doc_id and text; ``ranks`` is a vocabulary in rank form.
    Returns one row per piece of a document: doc_id, start (tokens of the
    document before it), doc_tokens (tokens of the document with the one that
    ends it), sequence_id, offset (tokens before it in the sequence) and ids
    (its tokens as little-endian 32-bit integers).

    All sequences but the last one are full. A NULL text counts as empty and
    takes one token. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    pieces = saved(texts.mapInPandas(partial(_pack_texts, ranks=ranks, window=window, most=most), PIECES), "packed")
    full = pieces.where("sequence_id IS NOT NULL")
    left = pieces.where("sequence_id IS NULL")
    turn = 0
    while True:
        turn += 1
        tokens = left.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
        tasks = tokens // (AGAIN * most * window * ID) + 1
        parts = left.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(tasks)))
        packed = saved(parts.groupBy("part").applyInPandas(_again(turn, window, most if tasks > 1 else 1), PIECES), "packed")
        full = full.union(packed.where("sequence_id IS NOT NULL"))
        if tasks == 1:
            return full
        left = packed.where("sequence_id IS NULL")


def pack_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its tokens."""
    return pack(documents(spark, source_dir), read_vocabulary(VOCABULARY)).select(
        "doc_id",
        "start",
        F.expr(f"octet_length(ids) div {ID}").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
