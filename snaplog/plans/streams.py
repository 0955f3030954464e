"""Streaming jobs run over the stored tables as their sources, to completion.

Each job streams the table files under the data root, writes its outputs and
state under a fresh job folder, and returns the final output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.diff import CHANGE_LOG_COLUMNS, log_repair
from ..schemas import CHANGE_COLUMNS
from ..session import job_dir, use_utc
from ..sinks.change_log import read_change_log, update_change_log
from ..sinks.text import read_pipe_text
from ..sources.snapshots import SCAN_COLUMNS
from ..sources.tables import read_table
from ..streaming import address_cache, alerts, jobs
from ..streaming.common import latest_state


def stream_snapshots(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    use_utc(spark)
    folder = folder or job_dir(spark, "stream_snapshots")
    jobs.stream_snapshots(spark, root, folder)
    outs = [
        spark.read.parquet(f"{folder}/{name}/rows").select(F.lit(name).alias("consumer"), *SCAN_COLUMNS)
        for name in ("changes", "addresses")
    ]
    return outs[0].unionByName(outs[1])


def stream_change_log(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    use_utc(spark)
    folder = folder or job_dir(spark, "stream_change_log")
    jobs.stream_change_log(spark, root, folder)
    return spark.read.parquet(f"{folder}/changes").select(*CHANGE_LOG_COLUMNS)


def change_log_repair(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring a streamed change log up to date with the documents that it had set aside as late.

    The thinly polled feeds are streamed in the order of arrival. Then late documents take their
    place in the log: only these and the snapshots after them are compared again. Returns the
    records that this removed and inserted; run again in the same folder, none.
    """
    use_utc(spark)
    folder = folder or job_dir(spark, "change_log_repair")
    jobs.stream_change_log(spark, root, folder, table="feed_backlog")
    revision = update_change_log(read_table(spark, root, "feed_backlog"), folder)
    log = read_change_log(spark, folder)
    if revision is None:
        return log_repair(log.select(*CHANGE_LOG_COLUMNS).limit(0), log.select(*CHANGE_LOG_COLUMNS).limit(0))
    replaced = read_change_log(spark, folder, before=revision)
    return log_repair(replaced.select(*CHANGE_LOG_COLUMNS), log.where(F.col("revision") == revision).select(*CHANGE_LOG_COLUMNS))


def late_snapshots(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Documents of the thinly polled feeds that were stored late, in the order of arrival."""
    use_utc(spark)
    folder = folder or job_dir(spark, "late_snapshots")
    jobs.stream_late_snapshots(spark, root, folder, "feed_backlog")
    return spark.read.schema(jobs.LATE_SCHEMA).parquet(f"{folder}/late")


def stream_open_calls_by_division(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    use_utc(spark)
    folder = folder or job_dir(spark, "stream_open_calls_by_division")
    jobs.stream_open_calls_by_division(spark, root, folder)
    return latest_state(spark, folder, "state/counts", jobs.DIVISION_SCHEMA)


def stream_waiting_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One alert for each incident still without a unit on scene after five minutes."""
    use_utc(spark)
    folder = folder or job_dir(spark, "stream_waiting_alerts")
    alerts.stream_waiting_alerts(spark, root, folder)
    return spark.read.schema(alerts.ALERT_SCHEMA).parquet(f"{folder}/alerts")


def stream_address_cache(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    use_utc(spark)
    folder = folder or job_dir(spark, "stream_address_cache")
    cache = read_table(spark, root, "address_cache")
    address_cache.stream_address_cache(spark, root, folder, cache, read_table(spark, root, "gazetteer"))
    return address_cache.read_cache(spark, folder, cache)


def stream_change_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    use_utc(spark)
    folder = folder or job_dir(spark, "stream_change_export")
    jobs.stream_change_export(spark, root, folder)
    return read_pipe_text(spark, f"{folder}/changes", CHANGE_COLUMNS).select(*CHANGE_COLUMNS)


def stream_notifications(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    use_utc(spark)
    folder = folder or job_dir(spark, "stream_notifications")
    jobs.stream_notifications(spark, root, folder)
    return spark.read.parquet(f"{folder}/rows").select("message_id", "record_pos", "event_time", "bucket",
                                                       "object_key")


def stream_change_rate_windows(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    use_utc(spark)
    folder = folder or job_dir(spark, "stream_change_rate_windows")
    jobs.stream_change_rate_windows(spark, root, folder)
    return latest_state(spark, folder, "counts", jobs.RATE_SCHEMA)

