"""Quality rules: plain counts, and how a public vocabulary takes to a text.

Text that a vocabulary was not made for, such as encoded data or broken
characters, breaks into many short tokens. Three figures show it: characters
per token, the share of tokens that are only part of a character, and the
entropy of the tokens. Each script has fixed bands that these figures must lie
in. Each language of the corpus has a narrower one for its characters per
token, set by the corpus itself: most texts of a language need about as many
tokens, while word lists, markup and shuffled letters need more.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from starmart.llm.words import documents, encoding, read_vocabulary, token_ids
from starmart.session import saved

VOCABULARY = "byte_bpe_50k.tiktoken"
SYMBOLS = "#*$%&|<>"
# A text fails below so many words, or if over half of them lie in repeated windows.
FEWEST_WORDS = 50
WINDOW = 3


class Band(NamedTuple):
    """What a text of a script may show."""

    chars_per_token: tuple[float, float]
    most_fallback: float
    entropy: tuple[float, float]


# Bands by script, just outside what clean text showed: program messages in 40
# languages, about 100 words at a time. The vocabulary was made mostly from
# English: other scripts need more tokens, and many of their characters are put
# together from single bytes. Clean text had an entropy from 3.3 (Georgian) or
# 4.8 (others); the bands reach lower for texts of few different words.
BANDS = {
    "latin": Band((0.95, 7.0), 0.6, (3.5, 12.0)),
    "greek or cyrillic": Band((0.75, 2.5), 0.6, (3.5, 12.0)),
    "other": Band((0.36, 2.5), 1.0, (3.0, 12.0)),
}
# Latin text with hardly any accents had 1.9 characters per token at least, encoded data and random letters have fewer.
PLAIN_LATIN = 1.85
FEW_ACCENTS = 0.01
# The largest share of replacement and private-use characters, which belong to no script.
MOST_BROKEN = 0.01
# How far from their language's median texts may lie, in standard deviations told from
# the quartiles. These count as at least 2% of the median, so that many versions of
# one text can't make the band too narrow. A language needs so many different texts for a band.
DEVIATIONS = 4
LEAST_DEVIATION = 0.02
FEWEST_TEXTS = 100
MEASURES = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string,
    chars_per_token double, fallback_share double, token_entropy double"""


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    if len(words) <= WINDOW:
        return 0
    ids: dict[bytes, int] = {}
    code = np.array([ids.setdefault(word, len(ids)) for word in words])
    _, first = np.unique(code[:-2] * len(ids) + code[1:-1], return_inverse=True)
    _, window, times = np.unique(first * len(ids) + code[2:], return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), bool)
    again = times[window] > 1
    for k in range(WINDOW):
        inside[k : len(words) - WINDOW + 1 + k] |= again
    return int(inside.sum())


def broken_characters(points: np.ndarray) -> np.ndarray:
    """Which code points are the replacement character or for private use."""
    return (points == 0xFFFD) | (points >= 0xE000) & (points < 0xF900) | (points >= 0xF0000)


def broken_share(text: str | None) -> float:
    """The share of broken characters in a text."""
    return float(broken_characters(np.frombuffer(text.encode("utf-32-le"), "<u4")).mean()) if text else 0.0


def script_of(text: str) -> str:
    """The script of most letters, told by ranges of code points."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    latin = ((points | 32) - 97 < 26) | (points >= 0xC0) & (points < 0x250)
    east = (points >= 0x370) & (points < 0x530)
    other = (points >= 0x530) & ~broken_characters(points)
    counts = [int(latin.sum()), int(east.sum()), int(other.sum())]
    return list(BANDS)[counts.index(max(counts))]


@lru_cache(maxsize=2)
def partial_tokens(vocabulary: Encoding) -> np.ndarray:
    """For each id, whether its bytes are not whole characters."""

    def broken(token: bytes) -> bool:
        try:
            return not token.decode()
        except UnicodeDecodeError:
            return True

    return np.array([broken(vocabulary.decode_single_token_bytes(i)) for i in range(vocabulary.n_vocab)])


def measure(text: str | None, vocabulary: Encoding, partial: np.ndarray) -> tuple:
    """The figures named in ``MEASURES``; for a text without words all are 0, and its script is latin."""
    text = text or ""
    words = text.encode().split()
    if not words:
        return 0, 0, sum(map(text.count, SYMBOLS)), 0, 0, "latin", 0.0, 0.0, 0.0
    lines = [line for line in text.split("\n") if line.encode().split()]
    tokens = np.array(token_ids(text, vocabulary))
    shares = np.array(list(Counter(tokens.tolist()).values())) / len(tokens)
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        script_of(text),
        len(text) / len(tokens),
        float(partial[tokens].mean()),
        float(-(shares * np.log2(shares)).sum()),
    )


def language_bands(figures: DataFrame) -> DataFrame:
    """The least and most characters per token of each language, from its texts that pass the plain rules.

    ``figures`` holds language, n_words, word_chars, chars_per_token and
    base_failed. Copies of a text have the same figures and count once.
    """
    texts = figures.where("NOT base_failed").select("language", "n_words", "word_chars", "chars_per_token").distinct()
    quartiles = F.percentile_approx("chars_per_token", [0.25, 0.5, 0.75], 10_000).alias("q")
    languages = texts.groupBy("language").agg(quartiles, F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= FEWEST_TEXTS)
    middle = F.col("q")[1]
    # The quartiles of a normal distribution lie 1.349 standard deviations apart.
    reach = DEVIATIONS * F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, LEAST_DEVIATION * middle)
    return languages.select("language", (middle - reach).alias("least"), (middle + reach).alias("most"))


def check_rules(docs: DataFrame, ranks: str, bands: dict[str, Band] = BANDS) -> DataFrame:
    """Measure every document and decide which to keep.

    ``docs`` holds doc_id, text and, if known, lang; texts without one are
    grouped by script. ``ranks`` is a vocabulary in rank form. Returns one row
    per document with its doc_id, the figures named in ``MEASURES``,
    base_failed (too short or too repetitive) and kept. A NULL text counts as
    empty; it fails as too short. Repeated rows are all returned, with the
    same verdict, and an empty table gives an empty one.
    """

    def measured(texts: pd.Series) -> pd.DataFrame:
        vocabulary = encoding(ranks)
        partial = partial_tokens(vocabulary)
        names = [part.split()[0] for part in MEASURES.split(",")]
        return pd.DataFrame([(*measure(text, vocabulary, partial), broken_share(text)) for text in texts], columns=[*names, "_broken"])

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    figures = docs.select("doc_id", lang.alias("lang"), F.pandas_udf(measured, f"{MEASURES}, _broken double")("text").alias("m"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measures = figures.select("doc_id", F.coalesce("lang", "m.script").alias("language"), "m.*").withColumn("base_failed", failed)
    rows = saved(measures, "rule-figures")
    inside = F.lit(False)
    for script, band in bands.items():
        inside |= (
            (F.col("script") == script)
            & F.col("chars_per_token").between(*band.chars_per_token)
            & (F.col("fallback_share") <= band.most_fallback)
            & F.col("token_entropy").between(*band.entropy)
        )
    encoded = (F.col("script") == "latin") & (F.col("fallback_share") < FEW_ACCENTS) & (F.col("chars_per_token") < PLAIN_LATIN)
    inside &= ~encoded & (F.col("_broken") <= MOST_BROKEN)
    usual = F.col("least").isNull() | F.col("chars_per_token").between(F.col("least"), F.col("most"))
    judged = rows.join(language_bands(rows), "language", "left").withColumn("kept", ~F.col("base_failed") & inside & usual)
    return judged.drop("language", "least", "most", "_broken")


def check_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality figures of every document and whether it passes the rules."""
    return check_rules(documents(spark, source_dir), read_vocabulary(VOCABULARY))
