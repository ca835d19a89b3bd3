"""Exact and near copies and repeated passages, against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm import dedup, lines, simhash


def test_exact_copies(docs, texts, empty):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text.encode().lower()].append(doc_id)
    want = {d: (max(ids), len(ids), d == max(ids), hashlib.sha256(t).hexdigest()) for t, ids in groups.items() for d in ids}
    assert {r[0]: tuple(r)[1:] for r in dedup.find_copies(docs).collect()} == want
    assert dedup.find_copies(empty).count() == 0


def test_chunks_give_the_text_again_and_survive_a_shift(spark, texts):
    long = max(texts.values(), key=len)
    rows = spark.createDataFrame([("shifted " + long,), (long,), ("y" * 20_000,)], "text string")
    shifted, plain, same = (r for r in rows.select("text", dedup.chunks(F.col("text")).alias("c")).collect())
    assert all("".join(r.c) == r.text for r in (shifted, plain, same))
    assert len(set(shifted.c) & set(plain.c)) > 0.8 * len(plain.c) > 8


def brute_fingerprint(text):
    words = [w.encode().lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(prints, distance):
    """Smallest reachable index of each fingerprint."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(prints):
            for j, y in enumerate(prints):
                if (x ^ y).bit_count() <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_near_copies(docs, texts, empty):
    ids = sorted(texts)
    prints = [brute_fingerprint(texts[i]) for i in ids]
    want = {i: (f"{p:016x}", ids[g]) for i, p, g in zip(ids, prints, brute_groups(prints, 3), strict=True)}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copies(docs).collect()} == want
    kept = {r.doc_id for r in simhash.one_of_each(docs.withColumn("component_id", F.lit("own"))).collect()}
    assert kept == {first for _, first in want.values()}
    assert simhash.near_copies(empty).count() == 0


def test_trie_join_links_all_close_fingerprints():
    random = np.random.default_rng(1)
    centres = random.integers(0, 1 << 63, 12, dtype=np.uint64)
    flips = [np.bitwise_xor.reduce(np.uint64(1) << random.integers(0, 64, n, dtype=np.uint64)) for n in random.integers(1, 6, 400)]
    prints = np.unique(centres[random.integers(0, 12, 400)] ^ np.array(flips, np.uint64))
    part = simhash.TrieJoin(np.zeros(len(prints), int), prints, 3).part
    assert part.tolist() == brute_groups([int(p) for p in prints], 3)


def test_every_close_pair_shares_a_key():
    random = np.random.default_rng(2)
    for count in (10, 10**9, 10**13):
        masks = simhash.key_masks(count)
        for _ in range(300):
            flipped = sum(1 << int(b) for b in set(random.integers(0, 64, 3)))
            assert any(mask & flipped == 0 for mask in masks)


def test_repeated_passages_go(spark, empty):
    # Passages made up for the test: one long line, and one of several lines.
    long = " ".join(f"w{i}" for i in range(60))
    several = "\n".join(f"line {i} of the shared passage" for i in range(12))
    own = lambda i: "\n".join(f"text {i} has its own line {k}" for k in range(6))
    texts = [f"{own(0)}\n{long}\n{own(10)}", f"{own(1)}\n{several}\n{own(11)}", f"{long}\n{own(2)}", f"{own(3)}\n{several}", own(4), None, "", long, long]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("_gone", F.lit(1))
    got = {r.doc_id: r for r in lines.remove_repeats(rows).collect()}
    assert [got[i].text for i in (0, 1, 4, 5, 6)] == [texts[i] for i in (0, 1, 4, 5, 6)]
    assert got[2].text == own(2) and got[7].text == "" == got[8].text and got[7].n_removed == 1
    assert got[3].text.startswith(own(3)[:60]) and len(got[3].text) < len(texts[3]) - len(several) / 2
    assert lines.remove_repeats(empty).count() == 0


def long_runs_again(texts, size=51):
    """Windows of words that stand in the texts more than once."""
    windows = Counter(tuple(w[i : i + size]) for w in map(str.split, texts) for i in range(len(w) - size + 1))
    return sum(n - 1 for n in windows.values())


def test_no_run_of_over_50_words_stays_twice(spark):
    # Texts made up for the test: passages of short lines, passages within longer lines, and a text that repeats itself.
    draw = random.Random(8)
    words = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    short_lines = ["\n".join(" ".join(words(14)) for _ in range(4)) for _ in range(20)]
    inside = [" ".join(words(draw.randint(51, 90))) for _ in range(20)]
    own = lambda: " ".join(words(30))
    texts = [f"{own()}\n{p}\n{own()}" for p in short_lines] + [f"{own()} {p} {own()}" for p in inside]
    later = [f"{own()}\n{p}\n{own()}" for p in short_lines] + [f"{own()} {p} {own()}" for p in inside]
    periodic = " ".join(["over", "and", "again"] * 60)
    rows = list(enumerate([*texts, *later, periodic]))
    got = {r.doc_id: r.text for r in lines.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(40)] == texts
    for i in range(40, 80):
        before, after = rows[i][1].split()[:30], rows[i][1].split()[-30:]
        assert got[i] == " ".join(before) + "\n" + " ".join(after)
    assert got[80].split() == periodic.split()[:51]
    assert long_runs_again(got.values()) == 0


def test_line_chunks_give_the_text_again(texts):
    for text in texts.values():
        assert "\n".join(content for content, *_ in lines.line_chunks(text)) == text
