"""Fingerprints against the laws of a sum and exact counts of shared lines."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from snaplog.llm.fingerprints import added, fingerprint, likeness, removed


def some_lines(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefg ñ😀", k=rng.randint(0, 30))) for _ in range(n)]


def test_lines_can_be_put_in_and_taken_out_in_any_order(spark):
    rng = random.Random(3)
    rows = []
    for n in (1, 2, 5, 5_000):
        kept, other = some_lines(rng, n), some_lines(rng, 3)
        mixed = kept + other
        rng.shuffle(mixed)
        rows.append(("\n".join(kept), "\n".join(other), "\n".join(mixed)))
    a, b, both = (fingerprint(F.col(c)) for c in ("kept", "other", "mixed"))
    result = spark.createDataFrame(rows, "kept string, other string, mixed string").select(a.alias("a"), b.alias("b"), both.alias("both"))
    for row in result.select("a", "both", added(F.col("a"), F.col("b")).alias("more"), removed(F.col("both"), F.col("b")).alias("less")).collect():
        assert row.more == row.both != row.a == row.less


def test_likeness_is_near_the_share_of_common_lines(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(200):
        pool = some_lines(rng, 30)
        rows.append(tuple(rng.choices(pool[start:], k=rng.randint(1, 40)) for start in (0, rng.choice([0, 15, 29]))))
    texts = spark.createDataFrame([tuple("\n".join(lines) for lines in row) for row in rows], "a string, b string")
    found = texts.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()
    errors = []
    for (a, b), (like,) in zip(rows, found, strict=True):
        x, y = Counter(a), Counter(b)
        exact = sum(x[k] * y[k] for k in x) / max(sum(v * v for v in x.values()), sum(v * v for v in y.values()))
        errors.append(abs(like - exact))
    assert max(errors) < 0.3 and sum(errors) / len(errors) < 0.07


def test_texts_without_lines(spark):
    rows = spark.createDataFrame([(None, ""), (None, None), ("", "\n"), ("a", ""), ("a\n", "\na"), ("a\na", "a")], "a string, b string")
    same = rows.select((fingerprint(F.col("a")) == fingerprint(F.col("b"))), likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()
    assert [r[0] for r in same] == [True, True, False, False, True, False]
    assert [r[1] == 1 for r in same] == [True, True, False, False, True, False]
    assert same[3][1] == 0
