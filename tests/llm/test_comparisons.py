"""Similar sets of shingles, aligned tokens and overlapping filters, against brute force."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm import alignment, audit, jaccard
from starmart.llm.words import read_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return text.encode().lower().decode()


def brute_set(text):
    words = WORD.findall(lower(text))
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def brute_components(sets, percent=90):
    group = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def edited_family(size, edits):
    """Texts made up for the test: one of 300 words and copies with a few words replaced, so that some are similar only through others."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(5000)}" for _ in range(300)]
    family = []
    for _ in range(size):
        text = list(base)
        for at in draw.sample(range(300), draw.randint(0, edits)):
            text[at] = f"x{draw.randrange(10**6)}"
        family.append(" ".join(text))
    return family


@pytest.mark.parametrize("block", [jaccard.BLOCK, 3_000])
def test_similar_sets(spark, texts, block):
    family = dict(enumerate(edited_family(60, 9), start=1000))
    short = dict(enumerate(["a b c d e f g h i j k l", "a b c d e f g h i j k l m", "a b", "A b", "b a"], start=2000))
    all_texts = texts | family | short
    docs = spark.createDataFrame(list(all_texts.items()), "doc_id long, text string").withColumn("first", F.lit("own"))
    sets = {i: brute_set(t) for i, t in all_texts.items()}
    groups = brute_components(sets)
    assert len({groups[i] for i in family}) > 1 and max(Counter(groups.values()).values()) > 20
    got = jaccard.similar_documents(docs, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), groups[i]) for i in sets}


def test_similar_sets_of_odd_rows(spark, empty):
    assert jaccard.similar_documents(empty).count() == 0
    rows = [(None, "some words here"), (1, None), (2, "some words here"), (2, "some words here"), (3, "")]
    got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 1, 2), (1, 0, 1), (2, 1, 2), (2, 1, 2), (3, 0, 3)], key=str)


def test_similar_sets_share_a_key():
    draw = np.random.default_rng(4)
    for size in [*range(1, 60), 400, 5000]:
        small = np.unique(draw.integers(0, 1 << 64, size, dtype="u8"))
        added = draw.integers(0, 1 << 64, size * 100 // 90 - size, dtype="u8")
        larger = np.unique(np.r_[small, added])
        a, b = dict(jaccard.keys(small)), dict(jaccard.keys(larger))
        assert any(a[key] or b[key] for key in a.keys() & b.keys())


def brute_alignment(text, a, b):
    """Groups of token ids and links, from the tokens' bytes over the whole text."""
    decode = {c: i for i, c in enumerate(sorted(range(256), key=lambda x: (not (33 <= x <= 126 or 161 <= x <= 172 or x >= 174), x)))}
    shown = {chr(x) if decode[x] < 188 else chr(256 + decode[x] - 188): x for x in range(256)}
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(shown[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [b.id_to_piece(i)]]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], "", []
    spans = lambda parts: [(sum(map(len, parts[:i])), sum(map(len, parts[: i + 1]))) for i in range(len(parts))]
    a_spans, b_spans = spans(a_bytes), spans(b_bytes)
    links = [(i, j) for i, (s, e) in zip(a_ids, a_spans) for j, (s2, e2) in zip(b_ids, b_spans) if s < e2 and s2 < e]
    ends = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
    inside = lambda ids, found, low, high: ",".join(str(i) for i, (s, e) in zip(ids, found) if low <= s and e <= high)
    groups = [inside(a_ids, a_spans, low, high) + "|" + inside(b_ids, b_spans, low, high) for low, high in zip([0, *ends], ends)]
    return a_ids, b_ids, ";".join(groups), links


def token_texts(texts):
    """Short texts, and some made up for the test from parts that tokenizers treat in their own ways."""
    draw = random.Random(6)
    parts = ["a", "tion", "é", "日本", "😀", " ", " ", "  ", "\n", "\t", ".", "'s", "12", " The", "<s>", "<|endoftext|>", "\x1c", "　", "퟿", "ﬁ", "é"]
    mixed = ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(150)]
    return [t for t in texts.values() if len(t) < 900] + mixed + ["▁x", "a▁b"]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 5])
def test_aligned_tokens(spark, texts, frequent):
    rows = list(enumerate(token_texts(texts)))
    a = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECES))
    want = {i: brute_alignment(text, a, b) for i, text in rows}
    docs_with = Counter(link for *_, links in want.values() for link in set(links))
    most = defaultdict(int)
    for (x, _), n in docs_with.items():
        most[x] = max(most[x], n)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", alignment.alignment(F.col("text"), read_vocabulary(alignment.BYTE_LEVEL), alignment.read_pieces()).alias("t"))
    got = alignment.count_links(found.select("doc_id", "t.*"), b.get_piece_size(), frequent).collect()
    assert len(got) == len(rows)
    for row in got:
        a_ids, b_ids, groups, links = want[row.doc_id]
        counts = [docs_with[link] for link in links]
        best = sum(n == most[x] for (x, _), n in zip(links, counts))
        assert (row.n_a, row.n_b, row.groups, row.n_links) == (len(a_ids), len(b_ids), groups, len(links))
        assert (row.n_groups, row.n_best, row.count_sum) == (groups.count("|"), best, sum(counts))


def test_alignment_job(spark, texts, tmp_path):
    rows = [(i, t) for i, t in enumerate(["", "one two", "▁", None, "one"])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in alignment.align_tokenizers_job(spark, str(tmp_path)).collect()}
    assert [got[i].groups_sha256 for i in (0, 2, 3)] == [""] * 3 and got[3].count_sum == 0
    a = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json"))
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECES))
    assert got[1].groups_sha256 == hashlib.sha256(brute_alignment("one two", a, b)[2].encode()).hexdigest()


def brute_filters(text, earlier):
    words = WORD.findall(text)
    capitals = len(re.findall("[A-Z]", text))
    fails = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text), bool(re.search("[#$%&*|]", text)), earlier]
    return {name for name, failed in zip("ABCDE", fails) if failed}


def test_filter_audit(spark, rows, empty):
    draw = random.Random(7)
    labels = [(row[0], draw.choice([0, 1, None]), draw.choice([0, 1])) for row in rows if draw.random() < 0.7]
    judged = {i: (quality == 1, toxic == 1) for i, quality, toxic in labels}
    repeated = [*rows, rows[0]]  # a repeated row counts twice and is no copy of itself
    docs = spark.createDataFrame(repeated, "doc_id long, text string, lang string, source string, n_chars long").withColumn("part", F.lit("own"))
    tables = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    found = [(source or "", brute_filters(text or "", first[text or ""] < i), *judged.get(i, (False, False))) for i, text, _, source, _ in repeated]
    want = {}
    for part in {row[0] for row in found}:
        mine = [row[1:] for row in found if row[0] == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, start=1):
                gone = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                failing = sum(name in row[0] for row in mine)
                total[name] += len(gone)
                values = (len(left), len(gone), failing - len(gone), sum(row[0] == {name} for row in mine), sum(r[1] for r in gone), sum(r[2] for r in gone))
                want[part, "".join(order), step] = values
        for key in [k for k in want if k[0] == part]:
            want[key] += (total[key[1][key[2] - 1]],)
    got = audit.audit(audit.failed_filters(docs, tables)).collect()
    assert len(got) == len(want) == 600 * len({row[0] for row in found})
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want
    assert audit.audit(audit.failed_filters(empty, tables)).count() == 0
