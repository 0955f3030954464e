"""Round trips through the writers, and the laws of the outbox and the merge (inputs made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from snaplog.operators import messages as msg_ops
from snaplog.plans import messages as M
from snaplog.plans import staging as S
from snaplog.schemas import CHANGE_COLUMNS, LATEST_SCHEMA
from snaplog.session import job_dir
from snaplog.sinks import latest_table as latest
from snaplog.sinks.day_table import days_of
from snaplog.sinks.text import read_pipe_text, write_pipe_text
from snaplog.sources.catalog import run_database

from .compare import assert_same


def test_pipe_text_round_trip(spark):
    awkward = ["a|b", 'say "hi"', "two\nlines", "  padded  ", "\ttab", "", None, "ñç", "back\\slash\""]
    rows = [tuple(awkward[(i + j) % len(awkward)] for j in range(len(CHANGE_COLUMNS))) for i in range(len(awkward))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CHANGE_COLUMNS))
    path = job_dir(spark, "pipe_round_trip")
    write_pipe_text(df, path)
    back = read_pipe_text(spark, path, CHANGE_COLUMNS)
    expected = [tuple("" if v is None else v for v in r) for r in rows]
    assert_same(back, expected)
    local = path.removeprefix("file:")
    with open(next(os.path.join(local, f) for f in os.listdir(local) if f.endswith(".csv"))) as fh:
        assert fh.readline().rstrip("\n") == "|".join(CHANGE_COLUMNS)


def test_tagged_items_round_trip(spark, medium_root):
    cache = spark.read.parquet(f"{medium_root}/address_cache.parquet")
    items = msg_ops.encode_cache_items(cache)
    routed = items.select(
        F.col("address_id").alias("event_id"), F.lit(0).cast("long").alias("sequence_number"),
        F.lit("addresses").alias("route"), F.col("item").alias("new_image"),
    )
    back = msg_ops.decode_address_images(routed).drop("event_id")
    assert_same(back, [tuple(r) for r in cache.select("address_id", "addresses", "expires_on").collect()])
    one = json.loads(items.first()["item"])
    assert set(one) == {"address_id", "expires_on", "addresses"} and "S" in one["address_id"]


def test_call_images_decode_every_tag(spark):
    image = {"call_id": {"S": "c1"}, "update_date": {"S": "2024-09-01 10:00:00"}, "priority": {"N": "3"},
             "block": {"NULL": True}, "status": {"BOOL": True}, "expires_on": {"N": "1730000000.0"},
             "extra": {"S": "ignored"}}
    df = spark.createDataFrame([("e1", 1, "calls", json.dumps(image))],
                               "event_id string, sequence_number long, route string, new_image string")
    r = msg_ops.decode_call_images(df).first()
    assert (r["call_id"], r["priority"], r["block"], r["status"], r["expires_on"]) == ("c1", "3", None, "true",
                                                                                       1730000000)
    assert r["location"] is None


def test_outbox_laws(spark, medium_root):
    routed = msg_ops.insert_routing(spark.read.parquet(f"{medium_root}/store_changes.parquet"))
    calls = msg_ops.decode_call_images(routed)
    cache_rows = msg_ops.decode_address_images(routed)
    msgs = msg_ops.event_outbox(calls, cache_rows, limit=5_000).collect()
    seen = {"call_changes": [], "address_changes": []}
    for m in msgs:
        payload = json.loads(m["payload"])
        assert payload["event"] == m["event"] and payload["data"]
        assert len(m["payload"].encode("utf-8")) <= 5_000
        seen[m["event"]].extend(d["event_id"] for d in payload["data"])
    assert sorted(seen["call_changes"]) == sorted(r[0] for r in calls.select("event_id").collect())
    assert sorted(seen["address_changes"]) == sorted(r[0] for r in cache_rows.select("event_id").collect())
    assert len(msgs) > 2
    assert sum(len(m["payload"]) for m in msgs) / len(msgs) > 2_500


def test_outbox_sends_long_rows_alone(spark):
    sizes = [10, 900, 10, 5_000, 450, 450, 450, 10, 0, 480]
    calls = spark.createDataFrame([(i, "é" * (n // 2)) for i, n in enumerate(sizes)], "id int, text string").coalesce(1)
    packed = msg_ops.event_outbox(calls, calls.limit(0), limit=1_000)
    msgs = [(len(m["payload"].encode("utf-8")), json.loads(m["payload"])["data"]) for m in packed.collect()]
    assert sorted(d["id"] for _, data in msgs for d in data) == list(range(len(sizes)))
    assert [[d["id"] for d in data] for size, data in msgs if size > 1_000] == [[3]]
    assert len(msgs) < len(sizes)
    assert "Python" not in packed._jdf.queryExecution().toString() and "InPandas" not in packed._jdf.queryExecution().toString()
    assert msg_ops.event_outbox(calls.limit(0), calls.limit(0)).count() == 0


def _table_rows(spark, name):
    return sorted((tuple(r) for r in spark.table(name).collect()), key=repr)


def test_incremental_merge_laws(spark, medium_root):
    folder = job_dir(spark, "merge_laws")
    name = S._existing_latest_table(spark, medium_root, folder)
    versions = S.ops.latest_version(S.ops.stage_clean(S._stage(spark, medium_root)))
    recent = S.ops.recent_updates(versions, S.RUN_DATE)
    latest.incremental_merge(spark, name, recent)
    once = _table_rows(spark, name)
    latest.incremental_merge(spark, name, recent)
    assert _table_rows(spark, name) == once
    table = spark.table(name)
    new_keys = latest.one_per_key(recent).select("incident_number", "unit_number")
    dupes = table.join(new_keys, ["incident_number", "unit_number"]).groupBy("incident_number", "unit_number").count()
    assert dupes.where("count > 1").count() == 0
    assert table.where(F.col("partition_key").isNull()).count() == 0


def test_emptied_partition_disappears(spark):
    folder = job_dir(spark, "emptied")
    old = spark.createDataFrame(
        [("i1", None, None, 1, "u1", None, "L", None, None, "Old", None, dt.datetime(2024, 11, 1, 10, 0),
          dt.date(2024, 11, 1))], LATEST_SCHEMA)
    name = f"{run_database(spark, folder)}.transformed"
    latest.create_latest_table(spark, name, f"{folder}/t", old)
    new = spark.createDataFrame(
        [("i1", None, None, None, "u1", None, None, None, None, "New", None, dt.datetime(2024, 11, 4, 9, 0),
          dt.date(2024, 11, 4))], LATEST_SCHEMA)
    latest.incremental_merge(spark, name, new)
    rows = spark.table(name).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["status"], r["priority"], r["location"], r["partition_key"]) == ("New", 1, "L", dt.date(2024, 11, 4))
    assert days_of(spark, name) == {"2024-11-04"}


def test_full_refresh_leaves_no_stale_partition(spark, medium_root):
    out = S.stage_full_refresh(spark, medium_root)
    expected = S.ops.latest_version(S.ops.stage_clean(S._stage(spark, medium_root)))
    assert_same(out, [tuple(r) for r in expected.collect()])


def test_change_export_appends(spark, medium_root):
    path = job_dir(spark, "export_twice")
    M.change_export(spark, medium_root, out=path)
    twice = M.change_export(spark, medium_root, out=path).count()
    once = M.tagged_item_import(spark, medium_root).count()
    assert twice == 2 * once
