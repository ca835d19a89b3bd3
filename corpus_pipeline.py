"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept. Its result is
written to the shared folder and read again, so a stage that fails can be
repeated without the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import lines, mixing, packing, scoring, simhash, words
from starmart.session import saved, temporary_tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(scoring.score(F.col("text"), scoring.ranker_for(docs, sf_dir)) >= scoring.ACCEPT)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that another one has already."""
    shorter = lines.remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences, with their tokens."""
    return packing.pack(docs, words.read_vocabulary(packing.VOCABULARY))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the packed pieces.

    What the stages write on the way is removed at the end.
    """
    docs = words.documents(spark, sf_dir)
    with temporary_tables(spark):
        for name, stage in STAGES:
            docs = saved(stage(spark, docs, sf_dir), "stage", keep=name == STAGES[-1][0])
    return docs
