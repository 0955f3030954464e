"""Reports over the whole snapshot archive, each against plain Python over the same documents."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import shutil
from collections import defaultdict
from statistics import median
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from snaplog.functions.clock import epoch_of
from snaplog.operators.addresses import address_aliases
from snaplog.operators.diff import CHANGE_LOG_COLUMNS, log_repair
from snaplog.operators.incidents import local_instant
from snaplog.plans import archive_reports as R
from snaplog.plans import history as H
from snaplog.plans import streams as S
from snaplog.plans.feed import FeedFrames
from snaplog.plans.live import live_calls_refresh
from snaplog.plans.messages import notification_ingest
from snaplog.schemas import ADDRESS_CACHE_SCHEMA
from snaplog.sinks.change_log import read_change_log

from .compare import duck

ARCHIVE = "SELECT object_key, epoch_us(fetched_at), payload FROM {}"


def feed_of(key):
    found = re.match(r"raw/([^/]+)/", key)
    return found and found[1]


@pytest.fixture(scope="module")
def feeds(small_root):
    """Per feed its valid snapshots in order: microseconds and the listed calls, nulls in a key left out."""
    docs = {(t, k): p for table in ("feed_snapshots", "feed_backlog") for k, t, p in duck(small_root, ARCHIVE.format(table))}
    out = defaultdict(list)
    for (at, key), payload in sorted(docs.items()):
        try:
            body = json.loads(payload)["body"]
        except (ValueError, KeyError, TypeError):
            continue
        if isinstance(body, list):
            calls = {(c["incident_number"], c["unit_number"]): c for c in body if c.get("incident_number") is not None and c.get("unit_number") is not None}
            out[feed_of(key)].append((at, calls))
    return out


def rows_of(df):
    return sorted((tuple(round(v, 5) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def day_of(micros):
    return dt.date(1970, 1, 1) + dt.timedelta(days=micros // 86_400_000_000)


def test_status_dwell_times(spark, small_root, feeds):
    stays = defaultdict(list)
    for feed, snapshots in feeds.items():
        running = {}
        for at, calls in snapshots:
            status = {k: (c.get("status") or "").lower() if c.get("status") is not None else None for k, c in calls.items()}
            for key in [k for k, (s, *_) in running.items() if k not in calls or status[k] != s]:
                was, division, start = running.pop(key)
                stays[feed, division, was].append((at - start) / 1e6)
            for key, call in calls.items():
                running.setdefault(key, (status[key], call.get("division"), at))
    want = sorted(((*k, len(v), round(median(v), 5), round(max(v), 5)) for k, v in stays.items()), key=repr)
    assert want and rows_of(R.status_dwell_times(spark, small_root)) == want


def test_snapshot_churn(spark, small_root, feeds):
    opened, lifetimes = defaultdict(int), defaultdict(list)
    for feed, snapshots in feeds.items():
        running = {}
        for at, calls in snapshots:
            at -= at % 1_000_000
            for key in running.keys() - calls.keys():
                lifetimes[feed, day_of(at)].append((at - running.pop(key)) / 1e6)
            for key in calls.keys() - running.keys():
                running[key] = at
                opened[feed, day_of(at)] += 1
    days = opened.keys() | lifetimes.keys()
    want = sorted(((*k, opened[k], len(lifetimes[k]), round(median(lifetimes[k]), 5) if lifetimes[k] else None) for k in days), key=repr)
    assert want and rows_of(R.snapshot_churn(spark, small_root)) == want


def test_unit_workload(spark, small_root, feeds):
    busy, incidents = defaultdict(int), defaultdict(set)
    for feed, snapshots in feeds.items():
        for (at, calls), (until, _) in zip(snapshots, snapshots[1:]):
            units = defaultdict(set)
            for incident, unit in calls:
                units[unit].add(incident)
            while at < until:
                end = min(until, at - at % 86_400_000_000 + 86_400_000_000)
                for unit, on in units.items():
                    busy[feed, unit, day_of(at)] += end - at
                    incidents[feed, unit, day_of(at)] |= on
                at = end
    want = sorted(((*k, round(v / 1e6, 5), len(incidents[k])) for k, v in busy.items()), key=repr)
    assert want and rows_of(R.unit_workload(spark, small_root)) == want


def test_latest_from_snapshots(spark, small_root, feeds):
    want = {}
    for feed, snapshots in feeds.items():
        for at, calls in snapshots:
            for (incident, unit), call in calls.items():
                status = call.get("status")
                want[feed, incident.strip(" "), unit.strip(" ")] = (status and status.strip(" "), day_of(at))
    rows = R.latest_from_snapshots(spark, small_root).collect()
    got = {(r["feed"], r["incident_number"], r["unit_number"]): r for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    assert all(r["partition_key"] == r["download_datetime"].date() for r in rows)
    assert all(want[k][0] == r["status"] and 0 <= (want[k][1] - r["partition_key"]).days <= 1 for k, r in got.items())


def test_late_snapshots(spark, small_root):
    newest, want = {}, []
    for key, at, _ in duck(small_root, ARCHIVE.format("feed_backlog")):
        feed = feed_of(key)
        if feed in newest and at <= newest[feed]:
            want.append((feed, key, (newest[feed] - at) // 1_000_000))
        newest[feed] = max(at, newest.get(feed, at))
    assert want and rows_of(S.late_snapshots(spark, small_root).select("feed", "object_key", "behind_seconds")) == sorted(want, key=repr)


def test_change_log_repair(spark, small_root, tmp_path):
    folder = str(tmp_path / "repair")
    repair = rows_of(S.change_log_repair(spark, small_root, folder))
    streamed = set(map(tuple, spark.read.parquet(f"{folder}/changes").where("revision = 0").select(*CHANGE_LOG_COLUMNS).collect()))
    repaired = [tuple(r) for r in read_change_log(spark, folder).select(*CHANGE_LOG_COLUMNS).collect()]
    removed, inserted = ({r[1:] for r in repair if r[0] == action} for action in ("remove", "insert"))
    assert removed and inserted and removed <= streamed and not inserted & streamed
    assert len(repaired) == len(set(repaired)) and set(repaired) == streamed - removed | inserted
    assert S.change_log_repair(spark, small_root, folder).isEmpty()

    # The same archive without a late document needs no repair.
    ordered = str(tmp_path / "ordered")
    docs = spark.read.parquet(f"{small_root}/feed_backlog.parquet").distinct()
    docs.coalesce(1).sortWithinPartitions("fetched_at", "object_key").write.parquet(f"{ordered}/all")
    part = next(f for f in os.listdir(f"{ordered}/all") if f.endswith(".parquet"))
    shutil.copy(f"{ordered}/all/{part}", f"{ordered}/feed_backlog.parquet")
    assert S.change_log_repair(spark, ordered, f"{folder}_ordered").count() == 0
    assert sorted(map(tuple, spark.read.parquet(f"{folder}_ordered/changes").select(*CHANGE_LOG_COLUMNS).collect()), key=repr) == sorted(repaired, key=repr)


def test_log_repair(spark):
    rows = lambda *r: spark.createDataFrame(r, "id int, status string")
    old, new = rows((1, "a"), (2, None), (3, "c"), (3, "c")), rows((2, None), (3, "d"), (1, "a"), (4, None))
    repair = log_repair(old, new)
    assert rows_of(repair) == sorted([("remove", 3, "c"), ("insert", 3, "d"), ("insert", 4, None)], key=repr)
    assert log_repair(new, new).isEmpty()


def test_geocode_coverage(spark, medium_root):
    as_of = epoch_of(H.REPORT_AS_OF)
    cached = {a for a, in duck(medium_root, f"SELECT address_id FROM address_cache WHERE expires_on > {as_of}")}
    newest = defaultdict(list)
    for call, at, kind, expires, division, address in duck(
            medium_root, "SELECT call_id, update_date, change_type, expires_on, division, address_id FROM change_history"):
        if kind != "delete" and float(expires) >= as_of + 1:
            newest[call].append((at, division, address))
    groups = defaultdict(dict)
    for call, changes in newest.items():
        last = max(c[0] for c in changes)
        for at, division, address in changes:
            if at == last:
                calls = groups[division, dt.date.fromisoformat(at[:10])]
                calls[call] = calls.get(call, False) or address in cached
    want = sorted(((*k, len(v), sum(v.values()), round(sum(v.values()) / len(v), 5)) for k, v in groups.items()), key=repr)
    assert want and rows_of(H.geocode_coverage(spark, medium_root)) == want


CHICAGO = ZoneInfo("America/Chicago")


def reported(call, listed):
    try:
        wall = dt.datetime.strptime(f"{call['date'][:10]} {call['time']}", "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError, KeyError):
        return None
    instants = {int(wall.replace(tzinfo=CHICAGO, fold=f).timestamp()) for f in (0, 1)}
    instants = {t for t in instants if dt.datetime.fromtimestamp(t, CHICAGO).replace(tzinfo=None) == wall}
    return max((t for t in instants if t * 1_000_000 <= listed), default=min(instants, default=None))


def test_incident_facts(spark, small_root, feeds):
    want = {}
    for feed, snapshots in feeds.items():
        for n, (at, calls) in enumerate(snapshots):
            for (incident, unit), call in sorted(calls.items(), key=lambda c: c[0][1].encode()):
                fact = want.setdefault((feed, incident), [call.get("division"), reported(call, at), at, None, None, set()])
                fact[5].add(unit)
                if fact[3] is None and (call.get("status") or "").lower() in ("at scene", "report writing"):
                    fact[3] = at
                fact[4] = snapshots[n + 1][0] if n + 1 < len(snapshots) else None
    micros = lambda c: F.unix_micros(c)
    got = R.incident_facts(spark, small_root).select(
        "feed", "incident_number", "division", F.unix_seconds("reported_at"), micros("first_listed"), micros("arrived_at"), micros("closed_at"), "units")
    assert want and rows_of(got) == sorted(((*k, *v[:5], len(v[5])) for k, v in want.items()), key=repr)
    assert R.incident_facts(spark, small_root).where("latitude is not null").count() > 0


def test_repeated_and_skipped_hours(spark):
    cases = [("2024-11-03 01:30:00", "2024-11-03 12:00:00", "2024-11-03 07:30:00"), ("2024-11-03 01:30:00", "2024-11-03 07:00:00", "2024-11-03 06:30:00"),
             ("2024-03-10 02:30:00", "2024-11-03 07:00:00", None), ("2024-07-01 00:00:00", "2024-01-01 00:00:00", "2024-07-01 05:00:00"), ("x", "2024-01-01 00:00:00", None)]
    rows = spark.createDataFrame(cases, "wall string, listed string, want string")
    got = rows.select("want", F.date_format(local_instant(F.col("wall"), F.to_timestamp("listed"), "America/Chicago"), "yyyy-MM-dd HH:mm:ss").alias("got"))
    assert all(r.want == r.got for r in got.collect())


def test_feed_fields(spark, tmp_path):
    """Made-up documents with renamed, repeated and missing fields."""
    at = lambda minute: dt.datetime(2024, 5, 1, 12, minute)
    docs = [("raw/a/1.json", at(0), '{"body": [{"x": "1", "y": null}, {"x": " ", "X": "v", "x": "2"}, "text", {}]}'),
            ("raw/a/2.json", at(2), '{"body": [{"z": {"k": 1}, "y": "\\u00a0"}]}'), ("raw/a/3.json", at(4), '{"body": []}'), ("raw/a/4.json", at(6), '{"body"'),
            ("b", at(1), '{"body": [{"x": 3}]}')]
    schema = "object_key string, fetched_at timestamp, payload string"
    spark.createDataFrame(docs + docs[:1], schema).write.parquet(f"{tmp_path}/feed_snapshots.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/feed_backlog.parquet")
    assert rows_of(R.feed_fields(spark, str(tmp_path))) == sorted([
        ("a", "x", 2, 2, at(0), at(0), False), ("a", "X", 1, 1, at(0), at(0), False), ("a", "y", 2, 0, at(0), at(2), True),
        ("a", "z", 1, 1, at(2), at(2), True), (None, "x", 1, 1, at(1), at(1), True)], key=repr)


def test_address_aliases(spark):
    cached = lambda name: [(name, 1.0, 2.0)]
    addresses = [("1", "", "elm st,oak ave"), ("2", "", "oak  ave,elm st,"), ("3", " ", "elm st,oak ave,elm st"), ("4", "", ","), ("5", "", " ,"), ("6", "7", "elm st"), ("7", "8", "elm st")]
    cache = [("1", [], 9), ("2", cached("two"), 5), ("3", cached("three"), 5), ("6", cached("six"), 5)]
    found = address_aliases(spark.createDataFrame(addresses, "address_id string, block string, location string"), spark.createDataFrame(cache, ADDRESS_CACHE_SCHEMA))
    assert sorted((r.address_id, r.place_id, [a.label for a in r.addresses], r.borrowed) for r in found.collect()) == [
        ("1", "1", ["two"], True), ("2", "1", ["two"], False), ("3", "1", ["three"], False)]


def test_live_calls_refresh(spark, small_root, tmp_path):
    folder = str(tmp_path / "live")
    live = live_calls_refresh(spark, small_root, folder)
    rows = {(r.feed, r.call_id): r for r in live.collect()}
    announced = {r[0] for r in notification_ingest(spark, small_root).select("object_key").collect()}
    docs = spark.read.parquet(f"{small_root}/feed_snapshots.parquet").where(F.col("object_key").isin(announced))
    frames = FeedFrames(docs)
    last = frames.manifest.where("state = 'valid'").groupBy("feed").agg(F.max("snapshot_seq").alias("snapshot_seq"))
    listed = frames.dedup.join(last, ["feed", "snapshot_seq"]).select("feed", F.sha1(F.concat_ws("|", "incident_number", "unit_number")))
    assert {k for k, r in rows.items() if r.is_open} == {tuple(r) for r in listed.collect()}
    assert any(not r.is_open for r in rows.values()) and all((r.address is None) == (r.address_id is None) for r in rows.values())
    changes = read_change_log(spark, folder).where("change_type != 'delete'")
    newest = {(r.feed, r.call_id): r.u for r in changes.groupBy("feed", "call_id").agg(F.max("update_date").alias("u")).collect()}
    assert {k: r.update_date for k, r in rows.items()}.items() <= newest.items()

    sizes = lambda: [spark.read.parquet(f"{folder}/{name}").count() for name in ("changes", "resolved", "outbox")]
    before = sizes()
    assert {(r.feed, r.call_id): r for r in live_calls_refresh(spark, small_root, folder).collect()} == rows
    assert min(before) > 0 and sizes() == before
    sent = sum(len(json.loads(r.payload)["data"]) for r in spark.read.parquet(f"{folder}/outbox").collect())
    assert sent == before[0] + before[1]
