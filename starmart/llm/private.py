"""Personal data in texts: rules, and boosted trees over wider candidates.

E-mail addresses, IP addresses, payment cards and phone numbers that follow
the rules are always reported. Wider patterns propose further candidates, such
as addresses written out and numbers in other groupings. Boosted trees judge
these by their format and surroundings. They learn from the candidates of all
documents, where the rules say which ones are personal data. Each
of these is also learned as people write it outside the rules, such as a phone
number without its country code, and beside numbers that only look alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import documents
from starmart.session import saved

# Each kind's pattern. A match starts where a run of its first characters
# starts or the last match ended, so long runs are read once.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Wider patterns: addresses with signs written out, and groups of digits.
CANDIDATES = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++",
    r"[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+",
)
FOUND = "array<struct<start:int,end:int,hit:string,before:string,after:string>>"
SPANS = "array<struct<start:int,kind:int,end:int>>"
# Positions are added up in stretches of so many matches, so that time grows in proportion to them.
STRETCH = 256

# The precision that the threshold must reach on half of the documents.
PRECISION = 0.98
TREES = 12
# Words that announce personal data, just before it.
ANNOUNCED = r"(?i)(?:call|ring|phone|tel|fax|mobil|handy|mail|card|karte|tarjeta|carte)[^0-9@]*$"
NEARBY = 12
FEATURES = ("digits", "length", "groups", "dots", "hyphens", "brackets", "plus", "at", "zero", "luhn", "announced", "joined_before", "joined_after")


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _valid(kind: str, hit: Column) -> Column:
    digits = _digits(hit)
    if kind == "ip":
        return hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def find_all(text: Column, pattern: str) -> Column:
    """All matches from left to right with their positions in characters, the text just before and the character after them."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.transform(F.array(hits), lambda h: F.when(F.size(h) > 0, _positions(text, pattern, h)).otherwise(F.array().cast(FOUND)))[0]


def _positions(text: Column, pattern: str, hits: Column) -> Column:
    """The texts between the matches tell where the matches are."""
    parts = F.transform(
        F.array(F.split(text, pattern, -1)),
        lambda gaps: F.transform(
            hits,
            lambda hit, i: F.struct(
                F.length(F.get(gaps, i)).alias("gap"),
                F.length(hit).alias("length"),
                hit.alias("hit"),
                F.right(F.get(gaps, i), F.lit(NEARBY)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(1)).alias("after"),
            ),
        ),
    )[0]

    def place(done: Column, part: Column) -> Column:
        start = done["end"] + part["gap"]
        found = F.struct(start.alias("start"), (start + part["length"]).alias("end"), part["hit"], part["before"], part["after"])
        return F.struct((start + part["length"]).alias("end"), F.concat(done["found"], F.array(found)).cast(FOUND).alias("found"))

    def stretch(done: Column, rows: Column) -> Column:
        inner = F.aggregate(rows, F.struct(done["end"].alias("end"), F.array().cast(FOUND).alias("found")), place)
        return F.transform(
            F.array(inner), lambda r: F.struct(r["end"].alias("end"), F.concat(done["found"], F.array(r["found"])).cast(f"array<{FOUND}>").alias("found"))
        )[0]

    stretches = F.transform(
        F.array(parts), lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(STRETCH)), lambda i: F.slice(p, i, F.lit(STRETCH)))
    )[0]
    return F.aggregate(stretches, F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{FOUND}>").alias("found")), stretch, lambda r: F.flatten(r["found"]))


def rule_spans(text: Column) -> Column:
    """Everything that follows the rules, as structs of start, kind (its place in ``KINDS``) and end."""

    def of(kind: str) -> Column:
        valid = F.filter(find_all(text, KINDS[kind]), lambda m: _valid(kind, m["hit"]))
        place = F.lit(list(KINDS).index(kind))
        return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), place.alias("kind"), m["end"].alias("end")))

    return F.array_sort(F.concat(*map(of, KINDS)))


def count_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == list(KINDS).index(kind))).cast("long")


def _features(found: Column) -> list[Column]:
    hit = found["hit"]
    digits = _digits(hit)
    count = lambda characters: F.length(hit) - F.length(F.regexp_replace(hit, characters, ""))
    values = (
        F.length(digits),
        F.length(hit),
        F.regexp_count(hit, F.lit("[0-9]+")),
        count("[.]"),
        count("-"),
        count("[()]"),
        count("[+]"),
        hit.rlike(r"@|\(at\)|\[at\]"),
        digits.startswith("0"),
        F.call_function("luhn_check", digits),
        found["before"].rlike(ANNOUNCED),
        found["before"].rlike(r"[\p{L}_]$"),
        found["after"].rlike(r"^[\p{L}_]"),
    )
    return [F.coalesce(value.cast("double"), F.lit(0.0)).alias(name) for name, value in zip(FEATURES, values, strict=True)]


def _candidates(text: Column) -> Column:
    return F.concat(*[find_all(text, pattern) for pattern in CANDIDATES])


def _overlaps(spans: Column, found: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < found["end"]) & (found["start"] < s["end"]))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _told_apart(found: Column, spans: Column) -> Column:
    """Each candidate with whether it overlaps a span (``known``); NULL without candidates.

    Candidates are taken in order, a stretch at a time, and compared only with
    the spans near their stretch.
    """

    def stretch(part: Column) -> Column:
        near = F.struct(part[0]["start"].alias("start"), F.array_max(F.transform(part, lambda f: f["end"])).alias("end"))
        close = _once(near, lambda n: F.filter(spans, lambda s: (s["start"] < n["end"]) & (n["start"] < s["end"])))
        return _once(close, lambda c: F.transform(part, lambda f: F.struct(_overlaps(c, f).alias("known"), f.alias("found"))))

    def stretches(f: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(f), F.lit(STRETCH)), lambda i: stretch(F.slice(f, i, F.lit(STRETCH))))

    return _once(F.array_sort(found), lambda f: F.when(F.size(f) > 0, F.flatten(stretches(f))))


def _examples(hit: Column, known: Column) -> Column:
    """What a candidate teaches: (hit, label) for itself and, if it is personal data, for other ways to write it and for lookalikes.

    Addresses get their signs written out, phone numbers lose their country
    code, card numbers are grouped by dots. Lookalikes are card numbers with a
    wrong last digit, dates, amounts and plain numbers, made of the same digits.
    """
    digits = _digits(hit)
    email, phone = hit.contains("@"), hit.startswith("+")
    card = ~email & ~phone & F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    national = F.regexp_replace(hit, r"^\+[0-9]{1,2}[ .-]?", "")
    wrong = F.concat(F.regexp_replace(hit, "[0-9]$", ""), ((F.right(digits, F.lit(1)).try_cast("int") + 5) % 10).cast("string"))
    part = lambda start, length: F.substring(digits, start, length)
    long = ~email & (F.length(digits) >= 9)
    others = (
        (email, F.regexp_replace(F.regexp_replace(hit, "[.](?=[^@]*$)", " (dot) "), "@", " (at) "), 1),
        (phone, national, 1),
        (phone, F.regexp_replace(_digits(national), "^([0-9]{3})([0-9]{3})", "($1) $2-"), 1),
        (phone, F.concat(F.lit("0"), F.regexp_replace(national, "[()]", "")), 1),
        (card, F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", "$1."), 1),
        (card, wrong, 0),
        (long, F.concat(F.lit("20"), part(1, 2), F.lit("-0"), part(3, 1), F.lit("-1"), part(4, 1)), 0),
        (long, F.concat_ws(".", part(1, 3), part(4, 3), part(7, 3)), 0),
        (long, F.concat(F.lit("1"), part(2, 7)), 0),
    )
    example = lambda text, label: F.struct(text.alias("hit"), label.cast("double").alias("label"))
    made = F.array(*[F.when(known & when, example(text, F.lit(label))) for when, text, label in others])
    return F.concat(F.array(example(hit, known)), F.filter(made, lambda m: m.isNotNull()))


def margin(model: GBTClassificationModel, features: list[Column]) -> Column:
    """The boosted trees' verdict as one SQL expression: above 0 for what is more likely personal data."""

    def walk(node) -> Column:
        if node.getClass().getSimpleName() == "LeafNode":
            return F.lit(node.prediction())
        split = node.split()
        return F.when(features[split.featureIndex()] <= split.threshold(), walk(node.leftChild())).otherwise(walk(node.rightChild()))

    trees = zip(model.treeWeights, model.trees, strict=True)
    return sum((walk(tree._call_java("rootNode")) * weight for weight, tree in trees), F.lit(0.0))


def learn(docs: DataFrame, precision: float = PRECISION) -> tuple[GBTClassificationModel, float] | None:
    """Learn from the candidates in all documents.

    Returns the trees, learned from half of the documents, and the threshold
    of their margin, which the other half sets: the lowest from which on at least ``precision`` of the
    examples are personal data. Returns None where examples of both sorts are
    lacking or no threshold will do.
    """
    text = F.coalesce("text", F.lit(""))
    half = (F.xxhash64(F.lit("half"), "doc_id") % 2 == 0).alias("learn")
    told_apart = _once(rule_spans(text), lambda spans: _told_apart(_candidates(text), spans))
    found = docs.select(half, F.explode(told_apart).alias("c"))
    examples = found.select("learn", "c.found.before", "c.found.after", F.explode(_examples(F.col("c.found.hit"), F.col("c.known"))).alias("e"))
    shown = F.struct("e.hit", "before", "after")
    rows = saved(examples.select("learn", "e.label", *_features(shown)), "candidates")
    if rows.where("learn").agg(F.count_distinct("label")).first()[0] < 2:
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.where("learn"))
    model = GBTClassifier(maxIter=TREES, maxDepth=3, seed=0).fit(vectors.select("label", "features"))
    judged = rows.where("NOT learn").select(F.round(margin(model, [F.col(f) for f in FEATURES]), 6).alias("margin"), "label")
    threshold, right, total = None, 0.0, 0
    for row in judged.groupBy("margin").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).orderBy(F.desc("margin")).collect():
        right, total = right + row["right"], total + row["all"]
        if right >= precision * total:
            threshold = row["margin"]
    return None if threshold is None else (model, threshold)


def find_private(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Find personal data in every document.

    ``docs`` holds doc_id and text. Returns one row per document: doc_id,
    ``rules`` (what follows the rules) and ``spans`` (that and the candidates
    which the trees accept), both arrays of (start, kind, end) in order, with
    positions in characters, the end exclusive, and the kind's place in
    ``KINDS``. A candidate that overlaps a span of the rules adds nothing. A
    NULL text counts as empty, repeated rows are searched one by one, and an
    empty table gives an empty one.
    """
    learned = learn(docs, precision)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rules = texts.select("doc_id", "text", rule_spans(F.col("text")).alias("rules"))
    if learned is None:
        return rules.select("doc_id", "rules", F.col("rules").alias("spans"))
    model, threshold = learned

    def accepted(found: Column) -> Column:
        judged = F.transform(F.array(F.struct(*_features(found))), lambda f: F.round(margin(model, [f[name] for name in FEATURES]), 6))
        return judged[0] >= threshold

    kinds = list(KINDS)

    def span(found: Column) -> Column:
        digits = F.length(_digits(found["hit"]))
        kind = (
            F.when(found["hit"].rlike(r"@|\(at\)|\[at\]"), kinds.index("email"))
            .when(found["hit"].rlike(KINDS["ip"]), kinds.index("ip"))
            .when(digits >= 12, kinds.index("card"))
            .otherwise(kinds.index("phone"))
        )
        return F.struct(found["start"].alias("start"), kind.alias("kind"), found["end"].alias("end"))

    candidates = F.filter(_told_apart(_candidates(F.col("text")), F.col("rules")), lambda c: ~c["known"] & accepted(c["found"]))
    more = F.coalesce(F.transform(candidates, lambda c: span(c["found"])), F.array().cast(SPANS))
    return rules.select("doc_id", "rules", F.array_sort(F.array_distinct(F.concat("rules", more))).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_private_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: how much the rules find of each kind, and where everything found stands."""
    counts = [count_kind(F.col("rules"), kind).alias(f"n_{kind}") for kind in KINDS]
    return find_private(documents(spark, source_dir)).select(
        "doc_id",
        *counts,
        F.sha2(written(F.col("rules")).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
