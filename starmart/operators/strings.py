"""Joining strings that differ by a few typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2


def _pieces(text: Column, edits: int) -> Column:
    """Keys of a string's ``edits`` + 1 pieces: the string's length, the piece's place and its text."""
    length = F.length(text)
    return F.array(
        *[
            F.xxhash64(length, F.lit(i), F.substring(text, _start(length, i, edits) + 1, _size(length, i, edits)))
            for i in range(edits + 1)
        ]
    )


def _start(length: Column, piece: int, edits: int) -> Column:
    return F.floor(length * piece / (edits + 1)).cast("int")


def _size(length: Column, piece: int, edits: int) -> Column:
    return _start(length, piece + 1, edits) - _start(length, piece, edits)


def _places(text: Column, edits: int) -> Column:
    """Keys under which a string within ``edits`` may have a piece left whole.

    Edits before the piece shift it, those behind it make up the rest of the
    difference in length; both together are at most ``edits``.
    """
    keys = []
    for longer in range(-edits, edits + 1):
        length = F.length(text) - longer
        for shift in range(-edits, edits + 1):
            if abs(shift) + abs(longer - shift) > edits:
                continue
            for i in range(edits + 1):
                start, size = _start(length, i, edits) + shift, _size(length, i, edits)
                fits = (length >= 0) & (start >= 0) & (start + size <= F.length(text))
                keys.append(F.when(fits, F.xxhash64(length, F.lit(i), F.substring(text, start + 1, size))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def similar_strings(typed: DataFrame, known: DataFrame, by: tuple[str, ...] = (), edits: int = EDITS, also: tuple[str, ...] = ()) -> DataFrame:
    """All pairs of a typed and a known string at most ``edits`` edits apart.

    ``typed`` and ``known`` hold ``text`` and the columns ``by``, in which the
    two of a pair must be equal. An edit adds, removes or replaces a character.
    Returns each pair once: ``by``, typed, known and edits. NULLs match nothing.

    A known string is cut into ``edits`` + 1 pieces. A string that few edits
    away leaves one of them whole, so only strings that share a piece in the
    right place are compared.

    The columns ``also`` hold further strings, each at most ``edits`` apart too.
    They are compared in the same step, so that pairs which only agree in
    ``text`` are never stored, and are returned as typed_, known_ and edits_
    with the column's name.
    """
    left = typed.select(*by, F.col("text").alias("typed"), *[F.col(c).alias(f"typed_{c}") for c in also]).dropna(subset=["typed", *[f"typed_{c}" for c in also]]).distinct()
    right = known.select(*by, F.col("text").alias("known"), *[F.col(c).alias(f"known_{c}") for c in also]).dropna(subset=["known", *[f"known_{c}" for c in also]]).distinct()
    left = left.withColumn("_key", F.explode(_places(F.col("typed"), edits)))
    right = right.withColumn("_key", F.explode(_pieces(F.col("known"), edits)))
    pairs = left.join(right, [*by, "_key"])
    for c in also:
        near = F.abs(F.length(f"typed_{c}") - F.length(f"known_{c}")) <= edits
        pairs = pairs.where(near & (F.levenshtein(f"typed_{c}", f"known_{c}", edits) >= 0))
    pairs = pairs.where(F.levenshtein("typed", "known", edits) >= 0).drop("_key").distinct()
    apart = [F.levenshtein(f"typed_{c}", f"known_{c}").alias(f"edits_{c}") for c in also]
    return pairs.select(*by, "typed", "known", F.levenshtein("typed", "known").alias("edits"), *[f"{side}_{c}" for c in also for side in ("typed", "known")], *apart)
