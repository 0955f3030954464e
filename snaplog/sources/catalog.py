"""Named catalog tables over files: created only if absent, partitions discovered."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def register_external(spark: SparkSession, name: str, schema: T.StructType, location: str,
                      partition_columns: list[str] | None = None, fmt: str = "parquet") -> None:
    """``CREATE TABLE IF NOT EXISTS`` with declared columns; then recover partitions."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_columns)})" if partition_columns else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt}{parts} LOCATION '{location}'")
    if partition_columns:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def run_database(spark: SparkSession, folder: str) -> str:
    """A database of this run's own, so its table names cannot meet another run's."""
    name = "snaplog_" + uuid.uuid4().hex[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{folder}/warehouse'")
    return name
