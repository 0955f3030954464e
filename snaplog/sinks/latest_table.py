"""The typed latest-version table, kept by ``partition_key`` (download day).

Two refresh modes exist:

* **full refresh** puts new rows in place of all days, so days that no longer occur disappear;
* **incremental merge** merges recent versions column by column into the existing rows and
  writes only the days it touches: those of the new rows and those holding older copies of
  the merged keys. Days whose rows all moved elsewhere disappear.

Readers see either refresh whole or not at all (see :mod:`snaplog.sinks.day_table`). A rerun
with the same input gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import LATEST_COLUMNS, LATEST_SCHEMA
from ..session import shared_dir
from ..spec import CALL_FEED, FeedSpec
from .day_table import change_days, create_day_table, days_of


def create_latest_table(spark: SparkSession, name: str, location: str, rows: DataFrame) -> None:
    """A new table ``name`` with files under ``location`` that holds ``rows``."""
    create_day_table(spark, name, LATEST_SCHEMA, "partition_key", location)
    change_days(spark, name, rows)


def write_partitioned(rows: DataFrame, location: str) -> None:
    """Lay rows out under ``location`` partitioned by ``partition_key``."""
    rows.select(*LATEST_COLUMNS).hint("rebalance", "partition_key").write.mode("overwrite").partitionBy(
        "partition_key"
    ).parquet(location)


def full_refresh(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Replace the whole table with ``rows``."""
    change_days(spark, name, rows, dropped=days_of(spark, name))


def one_per_key(rows: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """One row per key: the greatest ``download_datetime`` (any one when tied)."""
    others = [c for c in LATEST_COLUMNS if c not in spec.keys]
    # Rows tied on download time are told apart by their values, so reruns agree.
    newest = rows.groupBy(*spec.keys).agg(
        F.max_by(F.struct(*others), F.struct("download_datetime", F.struct(*others))).alias("_r")
    )
    return newest.select(*spec.keys, *[F.col("_r")[c].alias(c) for c in others]).select(*LATEST_COLUMNS)


def coalesce_merge(old: DataFrame, new: DataFrame, spec: FeedSpec = CALL_FEED) -> DataFrame:
    """Column-by-column upsert: the new value unless it is null, else the old one.

    Both sides must hold one row per key. Keys only in ``old`` come back as they
    were; merging the result with the same ``new`` again changes nothing.
    """
    o = old.select(*spec.keys, F.struct(*[c for c in LATEST_COLUMNS if c not in spec.keys]).alias("_o"))
    n = new.select(*spec.keys, F.struct(*[c for c in LATEST_COLUMNS if c not in spec.keys]).alias("_n"))
    j = o.join(n, list(spec.keys), "full_outer")
    return j.select(
        *spec.keys,
        *[F.coalesce(F.col(f"_n.{c}"), F.col(f"_o.{c}")).alias(c) for c in LATEST_COLUMNS if c not in spec.keys],
    ).select(*LATEST_COLUMNS)


def incremental_merge(spark: SparkSession, name: str, recent: DataFrame, spec: FeedSpec = CALL_FEED) -> None:
    """Merge ``recent`` latest-version rows into table ``name``, touching only needed days.

    ``recent`` may hold ties; one row per key is kept.
    """
    keys = list(spec.keys)
    shared_dir(spark)
    new = one_per_key(recent, spec).checkpoint()
    table = spark.table(name)
    # Days holding older copies of the new keys: a scan of the key columns only.
    holding = table.select(*keys, "partition_key").join(new.select(*keys), keys, "left_semi")
    touched = sorted(r[0] for r in holding.select("partition_key").distinct().collect())
    affected = table.where(F.col("partition_key").isin(touched)) if touched else table.limit(0)
    old = one_per_key(affected.join(new.select(*keys), keys, "left_semi"), spec)
    stays = affected.join(new.select(*keys), keys, "left_anti")
    # New rows never lack partition_key or download_datetime, so both come from them.
    merged = coalesce_merge(old, new, spec)
    change_days(spark, name, stays.select(*LATEST_COLUMNS).unionByName(merged), dropped=[day.isoformat() for day in touched])
