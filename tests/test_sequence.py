"""Both numbering strategies agree with a plain count (rows made up for the test)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from snaplog.operators.sequence import link_neighbours, running_count


def test_range_and_window_numbering_agree(spark):
    rng = random.Random(7)
    # One hot group holding most rows, several small ones.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randrange(5)}", i, rng.random() < 0.8) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, ok boolean")
    expected, seen = {}, {}
    for g, t, ok in sorted(rows, key=lambda r: (r[0], r[1])):
        seen[g] = seen.get(g, 0) + (1 if ok else 0)
        expected[(g, t)] = seen[g]
    for limit in (0, 10_000):
        out = running_count(df, "g", ["t"], F.col("ok"), "n", partitions=8, window_group_limit=limit)
        got = {(r["g"], r["t"]): r["n"] for r in out.collect()}
        assert got == expected


def test_link_neighbours(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 3, "z"), ("b", 1, "w")], "g string, s int, v string")
    got = {(r["g"], r["s"]): (r["prev_v"], r["next_v"]) for r in link_neighbours(df, "g", "s", ["v"]).collect()}
    assert got == {("a", 1): (None, "y"), ("a", 2): ("x", "z"), ("a", 3): ("y", None), ("b", 1): (None, None)}


def test_max_before_both_ways(spark):
    from snaplog.operators.sequence import max_before

    rng = random.Random(11)
    rows = [("hot" if rng.random() < 0.7 else "cold", i, rng.randrange(1000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, t int, v int")
    expected, best = {}, {}
    for g, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[(g, t)] = best.get(g)
        best[g] = v if best.get(g) is None else max(best[g], v)
    for limit in (0, 10_000):
        out = max_before(df, "g", ["t"], "v", "m", partitions=8, window_group_limit=limit)
        assert {(r["g"], r["t"]): r["m"] for r in out.collect()} == expected
