"""Readers of the feed's stored tables.

Each table is one Parquet dataset named after the table under a root folder.
Only the columns a job selects are read: Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "stage_rows",
    "feed_snapshots",
    "change_history",
    "latest_calls",
    "address_cache",
    "gazetteer",
    "store_changes",
    "object_notices",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
