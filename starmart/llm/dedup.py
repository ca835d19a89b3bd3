"""Exact duplicates found by comparing recipes of content-defined chunks.

A text is cut where its own characters say so, which cuts equal texts alike.
Every distinct chunk is moved once, to verify that its 64-bit hash stands for
one content only. From then on a document is its recipe: the list of its
chunks' hashes. Equal recipes are equal texts, and long documents are not
moved again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import documents, lower_ascii
from starmart.session import saved

# A chunk has 512 to 8,192 characters and ends after one of a few letter pairs if it can.
CHUNK = r"(?s).{512,8191}?(?<=[aeo][nrs][ .,]|\n)|.{1,8192}"


def chunks(text: Column) -> Column:
    """The text's content-defined chunks, in order; none for an empty text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def ambiguous_hashes(pieces: DataFrame) -> DataFrame:
    """Of (hash, content) rows, the hashes that stand for several contents. With 64 bits there are next to none."""
    return pieces.distinct().groupBy("hash").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1").select("hash")


def find_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    ``docs`` holds doc_id and text. Returns one row per document: doc_id,
    keep_id (the largest doc_id of its group), group_size, kept and
    text_sha256 (of the text compared, in lowercase hex).

    A NULL text counts as empty, and empty texts are equal. Of rows that
    repeat a doc_id and text, all are marked as kept if that doc_id is. An
    empty table gives an empty result.
    """
    texts = docs.select("doc_id", lower_ascii(F.col("text")).alias("text"))
    pieces = texts.select(F.explode(chunks(F.col("text"))).alias("content"))
    clashes = [row["hash"] for row in ambiguous_hashes(pieces.select(F.xxhash64("content").alias("hash"), "content")).collect()]
    digest = F.sha2(F.col("text").cast("binary"), 256)
    recipes = texts.select("doc_id", F.transform(chunks(F.col("text")), lambda chunk: F.xxhash64(chunk)).alias("recipe"), digest.alias("text_sha256"))
    if clashes:  # their documents are told apart by the text's digest as well
        clash = F.arrays_overlap("recipe", F.array(*map(F.lit, clashes)))
        recipes = recipes.withColumn("also", F.when(clash, F.col("text_sha256")).otherwise(""))
    else:
        recipes = recipes.withColumn("also", F.lit(""))
    recipes = saved(recipes, "recipes")
    groups = recipes.groupBy("recipe", "also").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    several = groups.where("group_size > 1")
    return recipes.join(several, ["recipe", "also"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def find_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return find_copies(documents(spark, source_dir))
