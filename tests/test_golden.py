"""The hand-worked three-snapshot scenario, end to end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snaplog.operators import addresses as addr_ops
from snaplog.operators import diff as diff_ops
from snaplog.operators import history as hist
from snaplog.plans.feed import FeedFrames

from .scenario import ADDRESS_IDS, CALL_IDS, feed_frame, snapshot_rows

NAMES = {v: k for k, v in CALL_IDS.items()}


@pytest.fixture(scope="module")
def frames(spark):
    return FeedFrames(feed_frame(spark, snapshot_rows()))


@pytest.fixture(scope="module")
def changes(frames):
    log = diff_ops.change_log(frames.diff).drop("feed")
    return log.withColumn("expires_on", F.col("expires_on").cast("string")).cache()


def by_snapshot(changes):
    out = {}
    for r in changes.collect():
        out.setdefault(r["update_date"], set()).add((r["change_type"], NAMES[r["call_id"]]))
    return out


def test_changes_per_snapshot(changes):
    got = by_snapshot(changes)
    assert got == {
        "2024-09-01 15:00:00": {("add", "A"), ("add", "B"), ("add", "C")},
        "2024-09-01 15:02:00": {("update", "A"), ("delete", "C"), ("add", "D")},
        "2024-09-01 15:04:00": {("delete", "A"), ("add", "C"), ("update", "D")},
    }


def test_change_values(changes):
    rows = {(r["update_date"][11:16], NAMES[r["call_id"]]): r for r in changes.collect()}
    assert rows[("15:02", "D")]["priority"] == "1"  # the last entry in array order wins
    assert rows[("15:04", "A")]["status"] == "At Scene"  # deletes carry the previous values
    assert rows[("15:02", "D")]["address_id"] != rows[("15:04", "D")]["address_id"]
    assert rows[("15:04", "D")]["address_id"] == ADDRESS_IDS["intersection||pine rd|dallas|tx"]
    assert rows[("15:00", "A")]["expires_on"] == str(1725202800 + 129600)


def test_call_ids(changes):
    assert {r["call_id"] for r in changes.collect()} == set(CALL_IDS.values())


def test_current_views(changes, spark):
    def calls(df):
        return sorted(NAMES[r["call_id"]] for r in df.select("call_id").distinct().collect())

    assert calls(hist.current_active_calls(changes)) == ["B", "D"]
    assert calls(hist.current_active_calls_reopened(changes)) == ["B", "C", "D"]
    empty_cache = spark.createDataFrame([], "address_id string, addresses array<struct<label:string,"
                                            "latitude:double,longitude:double>>, expires_on bigint")
    as_of = 1725202800 + 240  # 15:04 UTC
    assert calls(hist.current_calls_enriched(changes, empty_cache, as_of)) == ["A", "B", "C", "D"]
    assert calls(hist.current_calls_enriched(changes, empty_cache, as_of, drop_closed=True)) == ["B", "C", "D"]


def test_durations(changes):
    got = {NAMES[r["call_id"]]: r["call_duration_minutes"] for r in hist.call_durations(changes).collect()}
    assert got == {"A": 13, "B": 9, "C": 9, "D": 3}


def test_addresses(frames):
    addrs = addr_ops.distinct_addresses(addr_ops.address_normalize(frames.dedup)).collect()
    got = {"|".join([r["address_type"], r["block"], r["location"], r["city"], r["state"]]): r["address_id"]
           for r in addrs}
    assert got == ADDRESS_IDS


def test_one_pass_diff_equals_union(frames):
    a = sorted(map(tuple, frames.diff.collect()))
    b = sorted(map(tuple, diff_ops.change_union(frames.pairs).collect()))
    assert a == b


def test_replay_rebuilds_every_snapshot(frames):
    replay = diff_ops.snapshot_replay(frames.diff, frames.dedup, frames.manifest)
    assert replay.count() == frames.dedup.count()
    assert replay.where(~F.col("matches_snapshot")).count() == 0


def test_snapshot_diffed_with_itself_is_empty(spark):
    from .scenario import SNAPSHOTS, utc
    import json

    key, ts, body = SNAPSHOTS[0]
    rows = [(key, utc(ts), json.dumps({"body": body})),
            (key.replace("1000", "1002"), utc(ts.replace(minute=2)), json.dumps({"body": list(reversed(body))}))]
    frames = FeedFrames(feed_frame(spark, rows))
    assert frames.diff.where(F.col("snapshot_seq") == 2).count() == 0
