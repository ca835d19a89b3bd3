"""Building blocks checked against direct pandas computations."""

import random

import pandas as pd

from starmart.operators.identity import with_identity


def _events(n=3000, seed=1):
    """Made-up rows: one hot key holds a third of them; NULL values included."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 40)}"
        ts = rnd.randint(0, 5 * 3_600_000)
        val = None if rnd.random() < 0.1 else rnd.choice(["a", "b", "c"])
        rows.append((key, ts, i, val, rnd.random() < 0.3))
    return rows


SCHEMA = "k string, ts long, seq int, v string, flag boolean"


def test_identity_is_dense_unique_and_stable(spark):
    df = spark.createDataFrame(_events(), SCHEMA)
    a = with_identity(df, "id", ["k", "ts", "seq"], buckets=5, start=10).collect()
    ids = sorted(r.id for r in a)
    assert ids == list(range(10, 10 + len(a)))
    b = with_identity(df.repartition(9), "id", ["k", "ts", "seq"], buckets=5, start=10).collect()
    assert {(r.k, r.ts, r.seq): r.id for r in a} == {(r.k, r.ts, r.seq): r.id for r in b}
