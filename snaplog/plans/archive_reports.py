"""Reports over the whole snapshot archive: busy feeds and thinly polled ones, late documents in their place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import DOWNLOAD_FORMAT, local_wall_clock
from ..operators import incidents, linked, staging, timelines
from ..schemas import LATEST_COLUMNS, LATEST_SCHEMA, STAGE_COLUMNS
from ..session import job_dir, use_utc
from ..sources.tables import read_table
from ..spec import CALL_FEED
from .feed import FeedFrames


def whole_archive(spark: SparkSession, root: str) -> FeedFrames:
    use_utc(spark)
    return FeedFrames(read_table(spark, root, "feed_snapshots").unionByName(read_table(spark, root, "feed_backlog")))


def status_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    """How long calls stay in each status, per feed and division."""
    return timelines.status_dwell_times(whole_archive(spark, root).pairs)


def snapshot_churn(spark: SparkSession, root: str) -> DataFrame:
    """Calls opened and closed per feed and day."""
    return timelines.snapshot_churn(whole_archive(spark, root).diff)


def unit_workload(spark: SparkSession, root: str) -> DataFrame:
    """How long each unit was busy on each day, and on how many incidents."""
    return timelines.unit_workload(whole_archive(spark, root).entries)


def latest_from_snapshots(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The typed latest-version table of every feed, built from its documents.

    Entries are first stored as staged rows, with the feed and their place in it beside
    the staged columns: local download times repeat in autumn and can't order versions.
    """
    folder = folder or job_dir(spark, "latest_from_snapshots")
    place = ["feed", "snapshot_seq", "pos"]
    local = local_wall_clock(F.col("snapshot_ts").cast("timestamp_ntz"), CALL_FEED.zone)
    staged = whole_archive(spark, root).entries.withColumn("download_date", F.date_format(local, DOWNLOAD_FORMAT))
    staged.select(*place, *STAGE_COLUMNS).write.mode("overwrite").parquet(f"{folder}/stage")

    keys = ["feed", *CALL_FEED.keys]
    typed = staging.stage_clean(spark.read.parquet(f"{folder}/stage"), keep=place).dropna(subset=list(CALL_FEED.keys))
    others = [c for c in staging.CLEAN_COLUMNS if c not in keys]
    newest = typed.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct("snapshot_seq", "pos")).alias("_r")).select(
        *keys, *[F.col("_r")[c].alias(c) for c in others]).withColumn("partition_key", F.to_date("download_datetime"))
    newest.hint("rebalance", "partition_key").write.mode("overwrite").partitionBy("partition_key").parquet(f"{folder}/latest")
    return spark.read.schema(f"feed STRING, {LATEST_SCHEMA.toDDL()}").parquet(f"{folder}/latest").select("feed", *LATEST_COLUMNS)


def incident_facts(spark: SparkSession, root: str) -> DataFrame:
    """The analysts' table: one row per incident, from its report through the first arrival to its close."""
    return incidents.incident_facts(whole_archive(spark, root).dedup, read_table(spark, root, "gazetteer"))


def linked_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents that are probably one event, reported several times or to several feeds."""
    return linked.linked_incidents(incident_facts(spark, root))


def feed_fields(spark: SparkSession, root: str) -> DataFrame:
    """The fields that each feed's entries carry, to notice when a publisher adds, renames or drops one."""
    return incidents.feed_fields(whole_archive(spark, root).docs)
