"""Late, broken, repeated and unnamed input; all of it is made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import json
import shutil

import pytest
from pyspark.sql import functions as F

from snaplog.functions.text import int_from_text
from snaplog.operators.sequence import max_before, running_count
from snaplog.plans import staging
from snaplog.schemas import CHANGE_COLUMNS, STAGE_COLUMNS
from snaplog.sinks.tables import append_new
from snaplog.sources.snapshots import body_of
from snaplog.sources.text_tables import changes_of_files, stage_rows_of_files
from snaplog.streaming import jobs

CASES = [
    ('{"body": []}', 0), (' {"body": [{"a": 1}, {}]} ', 2), ('{"body": [5, null, "x"]}', 3), ("", None), ("{", None),
    ('{"body": []}{"body": []}', None), ('{"body": []} and more', None), ('{"body": "down"}', None), ('{"error": 1}', None),
    ('[{"body": []}]', None), (None, None),
]


def test_valid_documents(spark):
    rows = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, payload string")
    body = body_of(F.col("payload"))
    got = {r.i: r.n for r in rows.select("i", F.when(body.isNotNull(), F.size(body)).alias("n")).collect()}
    assert got == {i: c[1] for i, c in enumerate(CASES)}


@pytest.mark.parametrize("limit", [100, 0])
def test_rows_without_a_group_are_numbered(spark, limit):
    rows = spark.createDataFrame([(None, 1), (None, 2), ("a", 1), ("a", 3)], "g string, t int")
    counted = running_count(rows, "g", ["t"], F.lit(True), "n", 2, limit).collect()
    assert sorted((str(r.g), r.t, r.n) for r in counted) == [("None", 1, 1), ("None", 2, 2), ("a", 1, 1), ("a", 3, 2)]
    before = max_before(rows, "g", ["t"], "t", "m", 2, limit).collect()
    assert sorted((str(r.g), r.t, r.m) for r in before) == [("None", 1, None), ("None", 2, 1), ("a", 1, None), ("a", 3, 1)]


def test_appending_again_adds_nothing(spark, tmp_path):
    rows = spark.createDataFrame([("a", None), ("b", 1)], "k string, pos int")
    for _ in range(3):
        append_new(spark, rows, str(tmp_path / "t"), ["k", "pos"])
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2


def test_only_digits_are_an_integer(spark):
    row = spark.createDataFrame([("2\n", " 2 ")], "a string, b string").select(int_from_text(F.col("a")), int_from_text(F.col("b"))).first()
    assert tuple(row) == (None, 2)


def test_late_documents_are_delivered_once(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    day = lambda d: dt.datetime(2024, 11, d, 12)
    (tmp_path / "in").mkdir()
    for i, batch in enumerate([[(20, "x")], [(3, "late")], [(20, "x"), (3, "late"), (21, "y")]]):
        rows = [(f"raw/f/active_calls_202411{d:02d}1200.json", day(d), json.dumps({"body": [{"incident_number": n}]})) for d, n in batch]
        written = str(tmp_path / f"batch{i}")
        spark.createDataFrame(rows, "object_key string, fetched_at timestamp, payload string").coalesce(1).write.parquet(written)
        shutil.copy(glob.glob(f"{written}/*.parquet")[0], f"{source}/feed_snapshots_{i}.parquet")
        jobs.stream_snapshots(spark, source, out, ("one",))
    got = spark.read.parquet(f"{out}/one/rows").select("incident_number").collect()
    assert sorted(r[0] for r in got) == ["late", "x", "y"]


def test_text_archives(spark):
    head, plain = "|".join(CHANGE_COLUMNS), ["v"] * (len(CHANGE_COLUMNS) - 1)
    quoted = '"say \\"hi\\" | back\\\\\nnext "'
    text = "\n".join([head, "|".join([quoted, *plain]), "|".join(["", *plain[:-1], ""]), ""])
    files = spark.createDataFrame(
        [("updates/active_calls/a.psv", text), ("updates/active_calls/b.psv", head + "\n"),
         ("stage/a.psv", "|".join(STAGE_COLUMNS) + '\n"a\\| b |' + "|" * 12 + "\nshort|x")], "path string, content string")
    changes = [tuple(r) for r in changes_of_files(files).collect()]
    assert sorted(changes) == sorted([('say "hi" | back\\\nnext ', *plain), ("", *plain[:-1], "")])
    staged = sorted(tuple(r)[:3] for r in stage_rows_of_files(files).collect())
    assert staged == [('"a\\', " b ", ""), ("short", "x", None)]


def test_partition_scan_reads_two_days_only(spark, small_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = staging.partition_scan(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(partition_key,2024-11-03)" in plan and "LessThanOrEqual(partition_key,2024-11-04)" in plan
