"""Upserts against a dictionary, and what they write (rows made up for the tests)."""

from __future__ import annotations

import os
import random

import pytest

from snaplog.session import job_dir
from snaplog.sinks import keyed_table
from snaplog.sinks.keyed_table import create_keyed_table, read_keyed_table, upsert

from .compare import assert_same

SCHEMA = "id string, places array<string>, expires_on long"


def test_every_write_counts_and_the_table_is_merged_now_and_then(spark, monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGED_EVERY", 5)
    rng, folder = random.Random(3), job_dir(spark, "keyed")
    table = {f"k{i}": ([], 0) for i in range(20)}
    create_keyed_table(spark.createDataFrame([(k, *v) for k, v in table.items()], SCHEMA), folder)
    for n in range(1, 13):
        writes = {f"k{rng.randrange(40)}": (None if i == 0 else [f"p{n}"], n) for i in range(0 if n == 4 else 6)}
        written = upsert(spark.createDataFrame([(k, *v) for k, v in writes.items()], SCHEMA), folder, "id")
        assert_same(written, [(k, k in table) for k in writes])
        table |= writes
        if n % 4 == 0:
            assert_same(read_keyed_table(spark, folder, "id"), [(k, *v) for k, v in table.items()])
    assert sorted(os.listdir(f"{folder}/whole".removeprefix("file:"))) == ["write=0", "write=10", "write=5"]


def test_an_unfinished_write_is_not_seen_and_is_done_again(spark):
    folder = job_dir(spark, "keyed")
    create_keyed_table(spark.createDataFrame([("a", [], 1)], SCHEMA), folder)
    create_keyed_table(spark.createDataFrame([("other", [], 1)], SCHEMA), folder)  # there is a table already
    new = spark.createDataFrame([("a", ["x"], 2), ("b", [], 2)], SCHEMA)
    new.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/changes/write=1")
    assert_same(read_keyed_table(spark, folder, "id"), [("a", [], 1)])
    upsert(new.where("id = 'b'"), folder, "id")
    assert_same(read_keyed_table(spark, folder, "id"), [("a", [], 1), ("b", [], 2)])


def test_a_missing_table_is_an_error(spark):
    with pytest.raises(ValueError, match="no table"):
        read_keyed_table(spark, job_dir(spark, "keyed"), "id")
