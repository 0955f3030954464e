"""The snapshot archive: one document per feed and UTC minute, partitioned by UTC day.

Fetches are grouped by the UTC minute they happened in, and the last fetch of a
minute wins. The local-minute label (which repeats in the autumn hour) is kept
beside the UTC minute as a label but never used as a key.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clock import local_wall_clock
from ..sources.snapshots import feed_of
from ..spec import CALL_FEED, FeedSpec
from .day_table import change_days, create_day_table, days_of

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("minute_utc", T.TimestampType()),
        T.StructField("local_label", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("archive_day", T.DateType()),
    ]
)


def archive_by_minute(fetches: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """The last fetch per feed and UTC minute, with its local label and UTC day."""
    rows = fetches.select(
        feed_of(F.col("object_key")).alias("feed"),
        F.date_trunc("minute", F.col("fetched_at")).alias("minute_utc"),
        "object_key",
        "fetched_at",
        "payload",
    )
    last = rows.groupBy("feed", "minute_utc").agg(
        F.max(F.struct("fetched_at", "object_key", "payload")).alias("_k")
    )
    local = local_wall_clock(F.col("minute_utc").cast("timestamp_ntz"), spec.zone)
    return last.select(
        "feed",
        F.col("_k.object_key").alias("object_key"),
        "minute_utc",
        F.date_format(local, "yyyyMMddHHmm").alias("local_label"),
        F.to_date("minute_utc").alias("archive_day"),
        F.col("_k.fetched_at").alias("fetched_at"),
        F.col("_k.payload").alias("payload"),
    )


def write_archive(archive: DataFrame, name: str, location: str) -> None:
    """Add rows to the archive table ``name``, which is made with files under ``location`` if absent."""
    spark = archive.sparkSession
    if not spark.catalog.tableExists(name):
        create_day_table(spark, name, ARCHIVE_SCHEMA, "archive_day", location)
    change_days(spark, name, archive)


def apply_retention(spark: SparkSession, name: str, as_of: str, days: int) -> None:
    """Keep what was fetched in the ``days`` days up to ``as_of`` (UTC, ``yyyy-MM-dd HH:mm:ss``).

    Days outside that time leave the table without being read, and days inside it stay as
    they are. Only the first and the last day are written anew.
    """
    end = datetime.fromisoformat(as_of)
    start = end - timedelta(days=days)
    edges = [start.date(), end.date()]
    kept = spark.table(name).where(F.col("archive_day").isin(edges)).where(
        (F.col("fetched_at") > F.lit(str(start)).cast("timestamp")) & (F.col("fetched_at") <= F.lit(str(end)).cast("timestamp")))
    inside = lambda day: str(edges[0]) < day < str(edges[1])
    change_days(spark, name, kept, dropped=[day for day in days_of(spark, name) if not inside(day)])
