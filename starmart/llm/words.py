"""What the text operators share: the table of documents and token ids of texts."""

from __future__ import annotations

import os
import re
from base64 import b64decode
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from starmart.sources.tables import read_raw

# A word: a run of characters other than ASCII white space. In Python,
# ``bytes.split()`` cuts UTF-8 text into the same words.
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# How byte-level vocabularies split text before merging bytes into tokens.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "documents")


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one column ``doc``, so that no column of the table clashes with those it is joined to."""
    return docs.select(F.struct(*docs.columns).alias("doc"))


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character kept; NULL becomes empty.

    For text without other letters than ASCII, ``lower`` does the same faster.
    """
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """A vocabulary file's content, read where the job starts and sent along with its tasks.

    ``folder`` defaults to the one that the environment variable
    TOKENIZER_DIR names. The file has a fixed size of a few megabytes.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


# White space that the split rule takes in one go. Beyond this length that exhausts the tokenizer's regular expressions.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def token_ids(text: str, vocabulary: Encoding, special: bool = False) -> list[int]:
    """The text's token ids; with ``special``, the name of a special token in the text is that token.

    Of white space before a word, all but the last character is one piece to
    be merged, so long white space is cut out there and merged by itself.
    """
    encode = (lambda part: vocabulary.encode(part, allowed_special="all")) if special else vocabulary.encode_ordinary
    ids, at = [], 0
    for space in _LONG_SPACE.finditer(text):
        end = space.end() if space.end() == len(text) else space.end() - 1
        ids += encode(text[at : space.start()])
        ids += vocabulary._encode_single_piece(text[space.start() : end])
        at = end
    return ids + encode(text[at:])


@lru_cache(maxsize=2)
def encoding(ranks: str) -> Encoding:
    """A byte-level vocabulary, built once per process and kept from task to task.

    ``ranks`` is the content of a vocabulary file in rank form: one token in
    base64 and its id per line. The special token has the id after the last;
    ``encode_ordinary`` takes its name in a text as ordinary text.
    """
    tokens = {b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=tokens, special_tokens={"<|endoftext|>": len(tokens)})
