"""Jobs without an exact SQL statement, checked against brute force or their laws."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from snaplog.functions.clock import epoch_of
from snaplog.plans import feed as P
from snaplog.plans import history as H
from snaplog.plans import streams as ST
from snaplog.plans.feed import FeedFrames
from snaplog.session import job_dir

from .compare import assert_same, duck


def test_replay_rebuilds_every_snapshot(spark, medium_root):
    frames = FeedFrames.load(spark, medium_root)
    replay = P.snapshot_replay(spark, medium_root)
    keys = ["feed", "snapshot_seq", "incident_number", "unit_number"]
    assert replay.where(~F.col("matches_snapshot")).count() == 0
    assert_same(replay.select(*keys), [tuple(r) for r in frames.dedup.select(*keys).collect()])


def test_change_log_rerun_adds_nothing(spark, medium_root):
    folder = job_dir(spark, "rerun")
    first = P.snapshot_change_log(spark, medium_root, folder).count()
    stored = spark.read.parquet(f"{folder}/changes").count()
    assert P.snapshot_change_log(spark, medium_root, folder).count() == first == stored
    assert spark.read.parquet(f"{folder}/changes").count() == stored
    assert spark.read.parquet(f"{folder}/rejects").count() > 0


def test_open_calls_as_of_by_brute_force(spark, medium_root):
    at = dt.datetime(2024, 11, 1, 18, 0)
    rows = duck(medium_root, "SELECT call_id, update_date, change_type FROM change_history")
    per_call = defaultdict(list)
    for call_id, update_date, change_type in rows:
        try:
            ts = dt.datetime.strptime(update_date, "%Y-%m-%d %H:%M:%S")
        except (TypeError, ValueError):
            continue
        if ts <= at:
            per_call[call_id].append((ts, update_date, change_type))
    want = {}
    for call_id, items in per_call.items():
        last = max(i[0] for i in items)
        if any(i[2] == "delete" for i in items if i[0] == last):
            continue
        want[call_id] = (next(i[1] for i in items if i[0] == last), len({(i[1], i[2]) for i in items}))
    got = {r["call_id"]: (r["last_change"], r["changes_so_far"]) for r in H.open_calls_as_of(spark, medium_root).collect()}
    assert got == want


def test_live_view_by_brute_force(spark, medium_root):
    as_of = epoch_of(H.REPORT_AS_OF)
    rows = duck(medium_root, "SELECT call_id, update_date, change_type, expires_on FROM change_history")
    live = defaultdict(list)
    for call_id, update_date, change_type, expires_on in rows:
        try:
            e = int(float(expires_on)) if expires_on not in (None, "") else None
        except ValueError:
            e = None
        if e is not None and e <= as_of:
            continue
        live[call_id].append((update_date, change_type))
    enriched, open_only = {}, set()
    for call_id, items in live.items():
        kept = [i for i in items if i[1] != "delete"]
        if kept:
            enriched[call_id] = max(i[0] for i in kept)
        newest = max(i[0] for i in items)
        if kept and not any(i[1] == "delete" for i in items if i[0] == newest):
            open_only.add(call_id)
    got = {r["call_id"]: r["update_date"] for r in H.current_calls_enriched(spark, medium_root).collect()}
    assert got == enriched
    assert {r["call_id"] for r in H.current_calls_open_only(spark, medium_root).collect()} == open_only


def test_stream_address_cache_by_brute_force(spark, medium_root):
    ttl = 129_600
    frames = FeedFrames.load(spark, medium_root)
    from snaplog.operators.addresses import address_normalize

    seen = address_normalize(frames.dedup).where(F.col("address_id").isNotNull()).select(
        "address_id", F.unix_seconds("snapshot_ts").alias("s")).distinct().collect()
    cache = {r["address_id"]: (r["addresses"], r["expires_on"])
             for r in spark.read.parquet(f"{medium_root}/address_cache.parquet").collect()}
    gaz = defaultdict(list)
    for r in duck(medium_root, "SELECT DISTINCT address_id, candidate_rank, label, latitude, longitude FROM gazetteer"):
        gaz[r[0]].append(r[1:])
    times = defaultdict(list)
    for r in seen:
        times[r["address_id"]].append(r["s"])
    want = {k: (v[0], v[1]) for k, v in cache.items()}
    for address, ts in times.items():
        expires = cache.get(address, (None, None))[1]
        refreshed = None
        for s in sorted(ts):
            if expires is None or expires <= s:
                refreshed, expires = s, s + ttl
        if refreshed is not None:
            cands = [{"label": c[1], "latitude": c[2], "longitude": c[3]} for c in sorted(gaz[address])]
            want[address] = (cands, expires)
    got = {r["address_id"]: ([c.asDict() for c in r["addresses"]] if r["addresses"] is not None else None,
                             r["expires_on"]) for r in ST.stream_address_cache(spark, medium_root).collect()}
    norm = {k: ([dict(c) if not hasattr(c, "asDict") else c.asDict() for c in v[0]] if v[0] is not None else None,
                v[1]) for k, v in want.items()}
    assert got == norm


def test_stream_change_rates_by_brute_force(spark, medium_root):
    want = duck(medium_root, """
        WITH u AS (SELECT DISTINCT event_id, event_name, event_source_arn, approx_created FROM store_changes)
        SELECT time_bucket(INTERVAL 10 MINUTE, approx_created) AS window_start,
          CASE WHEN contains(event_source_arn, 'active_calls') THEN 'calls'
               WHEN contains(event_source_arn, 'address_cache') THEN 'addresses' ELSE 'unmatched' END AS route,
          event_name, CAST(count(*) AS BIGINT) AS records
        FROM u GROUP BY ALL""")
    assert_same(ST.stream_change_rate_windows(spark, medium_root), want)
