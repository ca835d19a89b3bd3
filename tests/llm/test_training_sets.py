"""Mixing and packing, and the whole pipeline."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import mixing, packing
from starmart.llm.words import encoding, read_vocabulary, token_ids


def test_targets():
    assert mixing.targets([100, 100, 100]) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.targets([10, 1000, 10]) == pytest.approx([20, 1490, 20])
    assert mixing.targets([0, 0]) == [0, 0] and mixing.targets([]) == []


def test_balance_keeps_words_and_documents():
    random = np.random.default_rng(0)
    sizes = random.integers(1, 500, 3_000).tolist()
    chances = mixing.balance(sizes, [0.3] * 3_000, random, 12)
    assert sum(0 < x < 1 for x in chances) <= 12
    assert sum(chances) == pytest.approx(900) and np.dot(sizes, chances) == pytest.approx(0.3 * sum(sizes))


def test_mix_is_near_its_targets(spark, empty, monkeypatch):
    random = np.random.default_rng(1)
    rows = [(i, "w " * int(random.integers(0, 300)), None if i % 5 == 0 else "big" if i % 5 < 4 else "small") for i in range(6_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs)
    taken, target = defaultdict(int), {}
    for r in got.collect():
        assert r.size == rows[r.doc_id][1].count("w") and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(taken[s] == pytest.approx(target[s], rel=1e-3) for s in target)
    order = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert order(mixing.mix(docs.repartition(7))) == order(got)
    assert mixing.mix(empty).count() == 0


def test_packing_round_trip(docs, texts, rows, empty):
    tokenizer = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json"))
    ranks = read_vocabulary(packing.VOCABULARY)
    pieces = packing.pack(docs, ranks, window=256, most=3).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [packing.END]
        lengths = own["ids"].str.len() // 4
        assert own["start"].tolist() == (lengths.cumsum() - lengths).tolist() and set(own["doc_tokens"]) == {len(ids)}
    assert set(pieces["doc_id"]) == set(texts)
    pieces["length"] = pieces["ids"].str.len() // 4
    sequences = pieces.sort_values("offset").groupby("sequence_id")
    assert all((s["offset"] == s["length"].cumsum() - s["length"]).all() for _, s in sequences)
    filled = sequences["length"].sum()
    assert (filled <= 256).all() and (filled < 256).sum() <= 1
    assert packing.pack(empty, ranks).count() == 0


def test_pipeline_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    odd = docs.limit(3).select((-F.col("doc_id") - 1).alias("doc_id"), F.lit(None).cast("string").alias("text"), "lang", F.lit(None).cast("string").alias("source"), "n_chars")
    kept = docs.union(odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns and 0 < kept.count()
    assert corpus_pipeline.run(spark, folder).where("sequence_id IS NULL").count() == 0
    assert all(stage(spark, docs.limit(0), folder).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_long_white_space_has_the_tokenizers_ids():
    vocabulary = encoding(read_vocabulary(packing.VOCABULARY))
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in (" " * 2_000_000 + "x y", "a" + "\n" * 15_000 + "\x1c b", "a b" + " \n" * 10_000, "\t" * 30_000 + " end"):
        assert token_ids(text, vocabulary) == reference.encode(text, add_special_tokens=False).ids
