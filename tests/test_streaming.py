"""Streams equal their batch counterparts whatever the batch split, and across a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snaplog.operators import diff as diff_ops
from snaplog.plans import feed as P
from snaplog.plans import messages as M
from snaplog.plans.feed import FeedFrames
from snaplog.streaming import jobs
from snaplog.streaming.common import latest_state

from .compare import assert_same


def split_table(src_root: str, table: str, dest: str, parts: int) -> list[str]:
    """Write the table's rows, in stored order, as ``parts`` files with increasing modification times."""
    t = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    os.makedirs(dest, exist_ok=True)
    step = -(-t.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(dest, f"{table}_{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        files.append(path)
    return files


def staged(src_root, table, tmp_path, parts):
    """Files split into a hidden folder, released into the source folder in two rounds."""
    hidden, source = str(tmp_path / "all"), str(tmp_path / "source")
    files = split_table(src_root, table, hidden, parts)
    os.makedirs(source, exist_ok=True)

    def release(count):
        for f in files[:count]:
            target = os.path.join(source, os.path.basename(f))
            if not os.path.exists(target):
                os.link(f, target)
                st = os.stat(f)
                os.utime(target, (st.st_atime, st.st_mtime))

    return source, release, len(files)


@pytest.mark.parametrize("parts", [1, 4])
def test_stream_change_log_equals_batch(spark, medium_root, tmp_path, parts):
    source, release, n = staged(medium_root, "feed_snapshots", tmp_path, parts)
    folder = str(tmp_path / "job")
    release(max(1, n // 2))
    jobs.stream_change_log(spark, source, folder, max_files_per_trigger=1)
    release(n)  # a restart from the checkpoint with the rest of the files
    jobs.stream_change_log(spark, source, folder, max_files_per_trigger=1)
    got = spark.read.parquet(f"{folder}/changes").select(*diff_ops.CHANGE_LOG_COLUMNS)
    want = P.snapshot_change_log(spark, medium_root)
    assert_same(got, [tuple(r) for r in want.collect()])


def test_stream_change_log_sets_late_rows_aside(spark, odd_root, tmp_path):
    source, release, n = staged(odd_root, "feed_snapshots", tmp_path, 3)
    release(n)
    folder = str(tmp_path / "job")
    jobs.stream_change_log(spark, source, folder, max_files_per_trigger=1)
    # Stored order puts 06:04 first, so only the 06:06 and 06:08 fetches are on time after it.
    on_time = spark.read.parquet(f"{odd_root}/feed_snapshots.parquet").where(
        F.col("fetched_at") >= F.lit("2024-11-03 06:04:28").cast("timestamp")
    ).dropDuplicates(["object_key", "fetched_at"])
    want = diff_ops.change_log(FeedFrames(on_time).diff)
    got = spark.read.parquet(f"{folder}/changes").select(*diff_ops.CHANGE_LOG_COLUMNS)
    assert_same(got, [tuple(r) for r in want.collect()])
    assert spark.read.parquet(f"{folder}/late").count() == 18


def test_stream_notifications_equals_batch(spark, medium_root, tmp_path):
    source, release, n = staged(medium_root, "object_notices", tmp_path, 3)
    folder = str(tmp_path / "job")
    release(1)
    jobs.stream_notifications(spark, source, folder)
    release(n)
    jobs.stream_notifications(spark, source, folder)
    got = spark.read.parquet(f"{folder}/rows").select("message_id", "record_pos", "event_time", "bucket", "object_key")
    assert_same(got, [tuple(r) for r in M.raw_object_filter(spark, medium_root).collect()])


def test_stream_change_export_equals_batch(spark, medium_root, tmp_path):
    from snaplog.schemas import CHANGE_COLUMNS
    from snaplog.sinks.text import read_pipe_text

    source, release, n = staged(medium_root, "store_changes", tmp_path, 3)
    folder = str(tmp_path / "job")
    release(2)
    jobs.stream_change_export(spark, source, folder, max_files_per_trigger=1)
    release(n)
    jobs.stream_change_export(spark, source, folder, max_files_per_trigger=1)
    got = read_pipe_text(spark, f"{folder}/changes", CHANGE_COLUMNS).select(*CHANGE_COLUMNS)
    assert_same(got, [tuple(r) for r in M.change_export(spark, medium_root).collect()])


def test_stream_snapshots_each_consumer_gets_every_entry(spark, medium_root, tmp_path):
    source, release, n = staged(medium_root, "feed_snapshots", tmp_path, 2)
    release(n)
    folder = str(tmp_path / "job")
    jobs.stream_snapshots(spark, source, folder)
    want = [tuple(r) for r in P.snapshot_scan(spark, medium_root).collect()]
    for name in ("changes", "addresses"):
        got = spark.read.parquet(f"{folder}/{name}/rows").select(*[c for c in P.snap.SCAN_COLUMNS])
        assert_same(got, want)


def test_stream_open_calls_by_division(spark, medium_root, tmp_path):
    source, release, n = staged(medium_root, "feed_snapshots", tmp_path, 4)
    release(n)
    folder = str(tmp_path / "job")
    jobs.stream_open_calls_by_division(spark, source, folder, max_files_per_trigger=1)
    got = latest_state(spark, folder, "state/counts", jobs.DIVISION_SCHEMA)
    frames = FeedFrames.load(spark, medium_root)
    last = frames.manifest.where("state = 'valid'").groupBy("feed").agg(F.max("snapshot_seq").alias("snapshot_seq"))
    want = frames.dedup.join(last, ["feed", "snapshot_seq"]).groupBy("feed", "division").count()
    assert_same(got, [tuple(r) for r in want.collect()])


def test_stream_address_cache_split_equals_one_batch(spark, medium_root, tmp_path):
    from snaplog.plans import streams as ST
    from snaplog.streaming.address_cache import read_cache, stream_address_cache

    source, release, n = staged(medium_root, "feed_snapshots", tmp_path, 4)
    folder = str(tmp_path / "job")
    cache = spark.read.parquet(f"{medium_root}/address_cache.parquet")
    gazetteer = spark.read.parquet(f"{medium_root}/gazetteer.parquet")
    release(2)
    stream_address_cache(spark, source, folder, cache, gazetteer, max_files_per_trigger=1)
    release(n)
    stream_address_cache(spark, source, folder, cache, gazetteer, max_files_per_trigger=1)
    got = read_cache(spark, folder, cache)
    assert_same(got, [tuple(r) for r in ST.stream_address_cache(spark, medium_root).collect()])
