"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

from snaplog.llm.repeats import find_runs, repeats


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs by comparing each word with the one a period later."""
    periods: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words)):
            if i + period < len(words) and words[i] == words[i + period]:
                continue
            length = i + period - start
            if i > start and i + period <= len(words) and length >= max(24, 3 * period):
                periods.setdefault((start, length), period)
            start = i + 1
    return sorted((s, n, p) for (s, n), p in periods.items())


def some_text(rng: random.Random) -> list[str]:
    letters, words = "abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 26])], []
    size = rng.choice([0, 5, 23, 24, 60, 300])
    while len(words) < size:
        words += [rng.choice(letters) for _ in range(rng.randint(1, 30))] * rng.choice([1, 1, 2, 3, 4, 9])
    return words[:size]


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(7)
    for _ in range(150):
        texts = [some_text(rng) for _ in range(rng.randint(1, 8))]
        for words, runs in zip(texts, find_runs(texts), strict=True):
            assert [tuple(r) for r in runs.tolist()] == every_run(words)


def test_a_run_is_cut_to_its_first_period(spark):
    texts = ["x " + "a b c\td\n" * 7 + "a y", "a b " * 11 + "z", "a b " * 12, "w " * 5_000, "", " \n", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", repeats(texts_column()).alias("r")).orderBy("id").collect()
    found = [([tuple(x) for x in row.r.runs], row.r.collapsed) for row in rows]
    assert found == [
        ([], " ".join(texts[0].replace("\t", " ").replace("\n", " ").split(" "))),
        ([], texts[1]),
        ([(0, 24, 2)], "a b"),
        ([(0, 5_000, 1)], "w"),
        ([], ""), ([], ""), ([], ""),
    ]


def texts_column():
    from pyspark.sql import functions as F

    return F.col("text")
