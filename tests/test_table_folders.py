"""Streams over tables stored as folders of part files, as Spark writes them (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from snaplog.plans import feed, streams
from snaplog.schemas import FEED_SNAPSHOTS_SCHEMA, OBJECT_NOTICES_SCHEMA, STORE_CHANGES_SCHEMA

from .compare import assert_same
from .scenario import A, call, feed_frame, snapshot_rows, utc


def test_late_snapshots_of_a_folder(spark, tmp_path):
    rows = [(f"raw/f/active_calls_20240901{h:02d}00.json", utc(dt.datetime(2024, 9, 1, h)), "{}") for h in (10, 12, 11)]
    spark.createDataFrame(rows, FEED_SNAPSHOTS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/feed_backlog.parquet")
    got = streams.late_snapshots(spark, str(tmp_path)).select("object_key", "behind_seconds").collect()
    assert [tuple(r) for r in got] == [(rows[2][0], 3600)]


def test_change_export_of_a_folder(spark, tmp_path):
    at = utc(dt.datetime(2024, 9, 1))
    rows = [(f"e{i}", "INSERT", "table/active_calls", i, at, json.dumps({"call_id": {"S": f"c{i}"}})) for i in range(4)]
    spark.createDataFrame(rows, STORE_CHANGES_SCHEMA).repartition(2).write.parquet(f"{tmp_path}/store_changes.parquet")
    got = streams.stream_change_export(spark, str(tmp_path)).select("call_id").collect()
    assert sorted(r[0] for r in got) == ["c0", "c1", "c2", "c3"]


def test_change_log_of_a_folder(spark, tmp_path):
    feed_frame(spark, snapshot_rows()).coalesce(1).write.parquet(f"{tmp_path}/feed_snapshots.parquet")
    want = feed.snapshot_change_log(spark, str(tmp_path)).collect()
    assert want
    assert_same(streams.stream_change_log(spark, str(tmp_path)), [tuple(r) for r in want])


def test_notifications_of_a_folder(spark, tmp_path):
    def body(key):
        record = {"eventName": "ObjectCreated:Put", "eventTime": "2024-09-01T10:00:00.000Z",
                  "s3": {"bucket": {"name": "b"}, "object": {"key": key}}}
        return json.dumps({"Message": json.dumps({"Records": [record]})})

    rows = [(f"m{i}", utc(dt.datetime(2024, 9, 1)), body(f"raw/f/{i}.json")) for i in range(4)]
    spark.createDataFrame(rows, OBJECT_NOTICES_SCHEMA).repartition(2).write.parquet(f"{tmp_path}/object_notices.parquet")
    got = streams.stream_notifications(spark, str(tmp_path)).select("object_key").collect()
    assert sorted(r[0] for r in got) == [f"raw/f/{i}.json" for i in range(4)]


def test_snapshots_of_a_folder(spark, tmp_path):
    feed_frame(spark, snapshot_rows()).repartition(2).write.parquet(f"{tmp_path}/feed_snapshots.parquet")
    want = [tuple(r) for r in feed.snapshot_scan(spark, str(tmp_path)).collect()]
    assert len(want) == 10
    assert_same(streams.stream_snapshots(spark, str(tmp_path)), [(name, *r) for name in ("changes", "addresses") for r in want])


def test_waiting_alerts_of_a_folder(spark, tmp_path):
    start = dt.datetime(2024, 9, 1, 15)
    snapshots = [(f"raw/f/active_calls_2024090110{m:02d}.json", start + dt.timedelta(minutes=m), [call(*A)]) for m in (0, 3, 6)]
    feed_frame(spark, snapshot_rows(snapshots)).coalesce(1).write.parquet(f"{tmp_path}/feed_snapshots.parquet")
    got = streams.stream_waiting_alerts(spark, str(tmp_path)).selectExpr("incident_number", "minute(alerted_at)", "units").collect()
    assert [tuple(r) for r in got] == [(A[0], 6, 1)]
