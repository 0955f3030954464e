"""Feeds given as rows: the work is split by the number of entries (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from snaplog.operators import diff as diff_ops
from snaplog.plans.feed import change_log_from_rows
from snaplog.schemas import CALL_FIELDS

from .compare import assert_same
from .scenario import SNAPSHOTS, utc


def test_more_entries_are_paired_by_more_tasks(spark, monkeypatch):
    entries = [(seq, *[c[f] for f in CALL_FIELDS]) for seq, (_, _, body) in enumerate(SNAPSHOTS, 1) for c in body]
    schema = ", ".join(["snapshot_seq int", *[f"{f} string" for f in CALL_FIELDS]])
    rows = spark.createDataFrame(entries, schema).withColumn("feed", F.lit("f"))
    manifest = spark.createDataFrame(
        [("f", seq, utc(dt.datetime(2024, 9, 1, seq))) for seq in (1, 2, 3)], "feed string, snapshot_seq int, snapshot_ts timestamp")
    want = [tuple(r) for r in change_log_from_rows(rows, manifest).collect()]
    monkeypatch.setattr(diff_ops, "ENTRIES_PER_TASK", 1)
    log = change_log_from_rows(rows, manifest)
    assert log.rdd.getNumPartitions() == len(entries)
    assert want
    assert_same(log, want)
