"""Secrets in texts: rules, and automata inferred from known credentials.

Assigned passwords and tokens, access keys and long hexadecimal strings that
follow the rules are always reported. Further strings are judged by how
likely their format is for a credential. The formats are learned as
probabilistic automata: the known credentials form a prefix tree, and states
whose continuations do not differ significantly are merged (ALERGIA). Known
credentials are also learned in capitals and in groups, as other systems
write them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import log, sqrt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import documents

# Each kind's pattern, the group that holds the secret, and its least length.
KINDS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
ASSIGNED = re.compile(r"(?ai:passw|secret|token|api)")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# Documents to learn from, strings learned per kind, and the share of known credentials that must be recognised.
SAMPLE = 20_000
STRINGS = 1_000
RECOGNISED = 0.99
# Characters are learned as classes, so that an automaton holds a format and not single secrets.
CLASSES = str.maketrans(
    {c: s for characters, s in (("0123456789", "0"), ("abcdef", "a"), ("ghijklmnopqrstuvwxyz", "g"), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A")) for c in characters}
)
SYMBOLS = 12  # classes, signs and the end: what a state could continue with


class Automaton:
    """A probabilistic automaton merged from the prefix tree of strings.

    ``certainty`` is the error probability of the test that keeps two states
    apart: a smaller one merges more.
    """

    def __init__(self, strings: Iterable[str], certainty: float = 0.01):
        self.seen, self.ends, self.to = [0], [0], [{}]
        self.margin = sqrt(0.5 * log(2 / certainty))
        for string in strings:
            self._add(string.translate(CLASSES))
        self._merge_all()

    def _add(self, string: str) -> None:
        state = 0
        self.seen[0] += 1
        for symbol in string:
            if symbol not in self.to[state]:
                self.to[state][symbol] = (len(self.seen), 0)
                self.seen.append(0)
                self.ends.append(0)
                self.to.append({})
            following, times = self.to[state][symbol]
            self.to[state][symbol] = following, times + 1
            self.seen[following] += 1
            state = following
        self.ends[state] += 1

    def _merge_all(self) -> None:
        """Merge each state next to the finished ones into the first compatible one, else finish it."""
        finished = [0]
        while True:
            known = set(finished)
            edges = [(state, symbol, to) for state in finished for symbol, (to, _) in self.to[state].items() if to not in known]
            if not edges:
                return
            state, symbol, new = max(edges, key=lambda edge: self.seen[edge[2]])
            same = next((old for old in finished if self._alike(old, new)), None)
            if same is None:
                finished.append(new)
            else:
                self.to[state][symbol] = same, self.to[state][symbol][1]
                self._fold(same, new)

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states continue alike, and the states that follow them too."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.seen[a], self.seen[b]
            if not n or not m:
                continue
            most = self.margin * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            for symbol in self.to[a].keys() | self.to[b].keys():
                (c, x), (d, y) = self.to[a].get(symbol, (None, 0)), self.to[b].get(symbol, (None, 0))
                if abs(x / n - y / m) > most:
                    return False
                if c is not None and d is not None:
                    todo.append((c, d))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to the automaton at ``a``."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for symbol, (d, times) in self.to[b].items():
                if symbol in self.to[a]:
                    c, before = self.to[a][symbol]
                    self.to[a][symbol] = c, before + times
                    todo.append((c, d))
                else:
                    self.to[a][symbol] = d, times

    def likelihood(self, string: str) -> float:
        """Mean log-probability per character, the end included; unseen continuations count as half a time."""
        state, total = 0, 0.0
        for symbol in string.translate(CLASSES):
            following, times = self.to[state].get(symbol, (state, 0))
            total += log((times + 0.5) / (self.seen[state] + 0.5 * SYMBOLS))
            state = following
        total += log((self.ends[state] + 0.5) / (self.seen[state] + 0.5 * SYMBOLS))
        return total / (len(string) + 1)


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """What follows the rules, as (start, end, kind) kind by kind."""
    spans = []
    for kind, (pattern, group, least) in KINDS.items():
        if kind == "assign" and not ASSIGNED.search(text) or kind == "access" and "AKIA" not in text:
            continue
        spans += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return spans


def other_strings(text: str, spans: list[tuple[int, int, str]]) -> Iterator[re.Match]:
    """Long strings without spaces that touch none of the spans."""
    spans, i = sorted(spans), 0
    for match in CANDIDATE.finditer(text):
        while i < len(spans) and spans[i][1] <= match.start():
            i += 1
        if i == len(spans) or spans[i][0] >= match.end():
            yield match


def ways_to_write(secret: str) -> list[str]:
    """A secret as it stands, in capitals, and in capitals grouped by hyphens."""
    capitals = secret.upper()
    return list(dict.fromkeys((secret, capitals, "-".join(capitals[i : i + 4] for i in range(0, len(capitals), 4)))))


class Formats:
    """Automata of each kind of credential and of ordinary strings, with the score a credential must reach."""

    def __init__(self, known: dict[str, list[str]], ordinary: list[str]):
        known = {kind: [way for string in strings for way in ways_to_write(string)] for kind, strings in known.items()}
        self.kinds = {kind: Automaton(strings) for kind, strings in known.items() if strings}
        self.ordinary = Automaton(way for string in ordinary for way in (string, string.upper()))
        scores = sorted(self.judge(string)[0] for strings in known.values() for string in strings)
        self.threshold = max(0.0, scores[int((1 - RECOGNISED) * len(scores))]) if scores else float("inf")

    def judge(self, string: str) -> tuple[float, str]:
        """How much likelier the string is as a credential than as an ordinary one, and its likeliest kind."""
        if not self.kinds:
            return float("-inf"), ""
        score, kind = max((automaton.likelihood(string), kind) for kind, automaton in self.kinds.items())
        return score - self.ordinary.likelihood(string), kind


def learn(docs: DataFrame, sample: int = SAMPLE, strings: int = STRINGS) -> Formats:
    """Learn formats from about ``sample`` documents, those with the smallest hashes of their doc_id.

    The credentials that follow the rules are the known ones. Of each kind,
    and of other long strings, up to ``strings`` different ones are used.
    """

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"].dropna():
                spans = rule_spans(text)
                rows += [(kind, KINDS[kind][0].match(text, start)[KINDS[kind][1]]) for start, _, kind in spans]
                rows += [("", match[0]) for match in other_strings(text, spans)]
            yield pd.DataFrame(rows, columns=["kind", "string"]).drop_duplicates()

    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample / max(docs.count(), 1)))
    found = docs.where(part).select("text").mapInPandas(collect, "kind string, string string").where("length(string) < 200").distinct()
    known = {
        kind: [row["string"] for row in found.where(F.col("kind") == kind).orderBy(F.xxhash64("string"), "string").limit(strings).collect()]
        for kind in ("", *KINDS)
    }
    return Formats({kind: known[kind] for kind in KINDS}, known[""])


def find_credentials(docs: DataFrame, formats: Formats) -> DataFrame:
    """Find secrets in every document.

    ``docs`` holds doc_id and text. Returns one row per document: doc_id,
    ``rules`` (what follows the rules) and ``spans`` (that and the strings
    whose format is likely enough), both arrays of (kind, start, end) in
    order, with positions in characters, the end exclusive. A NULL text
    counts as empty, repeated rows are searched one by one, and an empty
    table gives an empty one.
    """
    order = list(KINDS)
    place = lambda span: (span[0], order.index(span[2]))

    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts.fillna(""):
            rules = rule_spans(text)
            judged = ((match, *formats.judge(match[0])) for match in other_strings(text, rules))
            more = [(match.start(), match.end(), kind) for match, score, kind in judged if score > formats.threshold]
            rows.append([[{"kind": k, "start": a, "end": b} for a, b, k in sorted(spans, key=place)] for spans in (rules, rules + more)])
        return pd.DataFrame(rows, columns=["rules", "spans"])

    span = "array<struct<kind:string,start:int,end:int>>"
    return docs.select("doc_id", F.pandas_udf(scan, f"rules {span}, spans {span}")("text").alias("found")).select("doc_id", "found.*")


def find_credentials_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: how many the rules find of each kind, and where everything found stands."""
    docs = documents(spark, source_dir)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("rules", lambda s: s["kind"] == kind)).cast("long")
    return find_credentials(docs, learn(docs)).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS], F.sha2(written("rules").cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans")
    )
