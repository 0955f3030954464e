"""The change log after any order of arrival equals one built at once. All calls are made up."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from snaplog.functions.address import address_id
from snaplog.operators import diff as diff_ops
from snaplog.operators.diff import CHANGE_LOG_COLUMNS
from snaplog.plans import feed
from snaplog.plans.feed import FeedFrames
from snaplog.schemas import ADDRESS_CACHE_SCHEMA
from snaplog.sinks import change_log
from snaplog.sinks.archive import archive_by_minute, write_archive
from snaplog.sinks.change_log import documents_to_read, known_snapshots, out_of_date, read_change_log, update_change_log
from snaplog.sources import snapshots as snap
from snaplog.sources.catalog import run_database
from snaplog.streaming import jobs
from snaplog.streaming.address_cache import read_cache, stream_address_cache
from snaplog.streaming.common import last_batch, latest_state

from .compare import assert_same

SCHEMA = "object_key string, fetched_at timestamp, payload string"
START = datetime(2024, 5, 1, 12)


def document(prefix: str, minute: int, statuses: dict[str, str] | None) -> tuple[str, datetime, str]:
    """A snapshot with a status for each unit, or a broken one."""
    at = START + timedelta(minutes=minute, microseconds=123_456)
    calls = [{"incident_number": "i1", "unit_number": u, "status": s, "location": "A / B"} for u, s in (statuses or {}).items()]
    return f"{prefix}active_calls_{at:%Y%m%d%H%M}.json", at, json.dumps({"body": calls}) if statuses is not None else "{"


def archive(rng: random.Random, prefixes: list[str], n: int) -> list[tuple[str, datetime, str]]:
    units = [f"u{i}" for i in range(4)]
    state = lambda: None if rng.random() < 0.1 else {u: rng.choice("ab") for u in units if rng.random() < 0.7}
    return [document(p, 2 * i, state()) for p in prefixes for i in range(n)]


def written(spark, docs, folder):
    spark.createDataFrame(docs, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def tuples(df):
    return [tuple(r) for r in df.collect()]


def at_once(docs):
    return tuples(diff_ops.change_log(FeedFrames(docs).diff))


def test_documents_in_any_order(spark, tmp_path):
    rng = random.Random(2)
    docs = archive(rng, ["raw/north/", "raw/south/", "other/"], 9)
    rng.shuffle(docs)
    folder = str(tmp_path / "log")
    for end in (1, 12, 13, 20, len(docs)):
        arrived = spark.createDataFrame(docs[:end] + docs[:2], SCHEMA)
        assert update_change_log(arrived, folder) is not None
        assert_same(read_change_log(spark, folder).select(*CHANGE_LOG_COLUMNS), at_once(arrived))
    assert update_change_log(arrived, folder) is None


def test_a_late_document_reads_its_neighbours_only(spark, tmp_path):
    docs = archive(random.Random(3), ["raw/north/"], 40)
    late, folder = docs.pop(17), str(tmp_path / "log")
    update_change_log(spark.createDataFrame(docs, SCHEMA), folder)
    known = known_snapshots(spark, folder)
    arrived = snap.documents_listed(snap.parse_documents(spark.createDataFrame([late], SCHEMA)))
    manifest = snap.ordered_manifest(known.select(*arrived.columns).unionByName(arrived))
    stale = out_of_date(manifest, known)
    assert documents_to_read(stale).count() == 3 and stale.count() == 2


@pytest.mark.parametrize("parts", [1, 5])
def test_documents_without_a_feed(spark, tmp_path, parts):
    docs = archive(random.Random(4), ["elsewhere/"], 10)
    folder, root = str(tmp_path / "job"), str(tmp_path / "root")
    for part in range(parts):
        written(spark, docs[part::parts] if parts == 1 else docs[2 * part: 2 * part + 2], f"{root}/feed_snapshots.parquet")
        jobs.stream_change_log(spark, f"{root}/feed_snapshots.parquet", folder, table="part-")
        jobs.stream_open_calls_by_division(spark, root + "/feed_snapshots.parquet", f"{folder}/open")
    want = at_once(spark.createDataFrame(docs, SCHEMA))
    assert want and len(want) == feed.snapshot_diff(spark, root).count()
    assert_same(spark.read.parquet(f"{folder}/changes").select(*CHANGE_LOG_COLUMNS), want)
    frames = FeedFrames.load(spark, root)
    cache = spark.createDataFrame([], "address_id string")
    counted = diff_ops.change_counts(frames.manifest, frames.diff, frames.dedup, cache).selectExpr("sum(adds + updates + deletes)").first()[0]
    assert counted == len(want)
    replay = feed.snapshot_replay(spark, root)
    assert replay.count() == frames.dedup.count() and replay.where("not matches_snapshot").isEmpty()


def test_state_is_found_without_searching(spark, tmp_path):
    source, folder = str(tmp_path / "source"), str(tmp_path / "job")
    docs = archive(random.Random(5), ["raw/north/"], 12)
    for doc in docs:
        written(spark, [doc], source)
    jobs.stream_late_snapshots(spark, source, folder, table="part-", max_files_per_trigger=1)
    assert last_batch(spark, f"{folder}/checkpoint") == 11
    assert latest_state(spark, folder, "state/max", jobs.FEED_MAX_SCHEMA).first().max_fetched_at == docs[-1][1]
    assert len(list((tmp_path / "job/state/max").iterdir())) == 8


def test_the_cache_is_the_same_in_any_order_of_arrival(spark, tmp_path):
    """Documents over twelve days, some of them days late, against all sightings in order."""
    rng = random.Random(6)
    at = lambda hour: START + timedelta(hours=hour)
    places = ["A / B", "C / D", "E / F", "G / H"]
    docs = []
    for hour in sorted(rng.sample(range(288), 40)):
        calls = [{"incident_number": p, "unit_number": "u", "location": p} for p in places if rng.random() < 0.5]
        docs.append((f"raw/north/{hour}.json", at(hour), json.dumps({"body": calls})))
    ids = {p: i for p, i in tuples(spark.createDataFrame([(p,) for p in places], "p string").select("p", address_id(F.lit(None), F.col("p"), "dallas", "tx")))}
    epoch = lambda t: int(t.replace(tzinfo=UTC).timestamp())
    expiry = {ids["A / B"]: epoch(at(50)), "untouched": 5}
    initial = spark.createDataFrame([(k, [], e) for k, e in expiry.items()], ADDRESS_CACHE_SCHEMA)
    for _, seen, payload in docs:
        for call in json.loads(payload)["body"]:
            key = ids[call["location"]]
            if expiry.get(key, 0) <= epoch(seen):
                expiry[key] = epoch(seen) + 129_600
    rng.shuffle(docs)
    source, folder = str(tmp_path / "source"), str(tmp_path / "job")
    gazetteer = spark.createDataFrame([], "address_id string, candidate_rank int, label string, latitude double, longitude double")
    for start in range(0, 40, 8):
        written(spark, docs[start:start + 8], source)
        stream_address_cache(spark, source, folder, initial, gazetteer, table="part-")
    assert dict(tuples(read_cache(spark, folder, initial).select("address_id", "expires_on"))) == expiry


def test_the_archive_keeps_microseconds(spark, tmp_path):
    docs = spark.createDataFrame(archive(random.Random(7), ["raw/north/"], 5), SCHEMA)
    name = f"{run_database(spark, str(tmp_path))}.archive"
    write_archive(archive_by_minute(docs), name, str(tmp_path / "archive"))
    assert_same(spark.table(name).select("object_key", "fetched_at", "payload"), tuples(docs))


def test_payloads_of_few_documents_are_not_shuffled(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = [document("raw/f/", 2 * i, {"u": "a"}) for i in range(6)]
    stored = session.createDataFrame([*docs, docs[2]], SCHEMA)  # one document is there twice
    wanted = session.createDataFrame([d[:2] for d in docs[1:4]], "object_key string, snapshot_ts timestamp")
    for limit, shuffled in ((3, False), (2, True)):
        monkeypatch.setattr(snap, "BROADCAST_SNAPSHOTS", limit)
        found = change_log._fetched(stored, wanted)
        assert ("Exchange hashpartitioning" in found._jdf.queryExecution().executedPlan().toString()) == shuffled
        assert sorted(r.object_key for r in found.collect()) == sorted(d[0] for d in [*docs[1:4], docs[2]])
